"""Expression of loci in each read group, and which loci differ between lanes, replicates or conditions."""

from __future__ import annotations

from math import erfc, lgamma, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusframe.functions.alignment import is_primary, tag_value
from locusframe.operators.loci import DEFAULT_MAX_GAP, mapped_alignments, position_loci, with_locus
from locusframe.operators.ordering import number_rows
from locusframe.operators.quantify import locus_exons, quantify_sql, transcript_shapes
from locusframe.session import cut_lineage, ship_package


def expression_matrix(alignments: DataFrame, contigs: DataFrame | None = None, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """One row for every locus and read group: bounds, ``length``, ``n_primary``, ``fpkm`` and ``tpm``.

    Loci and their exon length come from the mapped rows of all groups together,
    so the groups share one set of loci.  A row's group is the value of its first
    ``RG`` tag, null without one.  ``fpkm`` is per million primary rows of the
    group and 1,000 bases; ``tpm`` adds up to a million in each group with reads.

    Reads are counted per locus and group, and only these counts are turned into
    the full grid: each locus is repeated for the list of groups, which has one
    entry for each read group of the headers.
    """
    position_map, loci = position_loci(alignments, contigs, max_gap)
    loci = cut_lineage(loci)
    tagged = with_locus(mapped_alignments(alignments), loci, position_map)
    lengths = transcript_shapes(locus_exons(tagged)).select("locus_id", "length")
    table = cut_lineage(
        loci.join(lengths, "locus_id", "left").select(
            "locus_id", "contig", "locus_start", "locus_end", F.coalesce("length", F.lit(0)).cast("bigint").alias("length")
        )
    )
    counts = (
        tagged.filter(is_primary())
        .groupBy("locus_id", tag_value("tags", "RG").alias("read_group"))
        .agg(F.count(F.lit(1)).alias("n_primary"))
    )
    counts = cut_lineage(counts.join(table.select("locus_id", "length"), "locus_id"))

    def fpkm(reads: Column) -> Column:
        bases = F.col("length").cast("double") * reads
        return F.when(bases > 0, 1e9 * F.coalesce("n_primary", F.lit(0)) / bases).otherwise(F.lit(0.0))

    same_group = F.col("read_group").eqNullSafe(F.col("_group"))
    sizes = counts.groupBy("read_group").agg(F.sum("n_primary").alias("reads"))
    totals = counts.join(sizes.withColumnRenamed("read_group", "_group"), same_group).groupBy("read_group", "reads").agg(
        F.sum(fpkm(F.col("reads"))).alias("fpkm")
    )
    every = totals.agg(F.collect_list(F.struct("read_group", "reads", "fpkm"))).scalar()
    found = counts.select(F.col("locus_id").alias("_locus"), F.col("read_group").alias("_group"), "n_primary")
    same = (F.col("locus_id") == F.col("_locus")) & F.col("group.read_group").eqNullSafe(F.col("_group"))
    grid = table.withColumn("group", F.explode(every)).join(found, same, "left").withColumn("fpkm", fpkm(F.col("group.reads")))
    return grid.select(
        "locus_id",
        F.col("group.read_group").alias("read_group"),
        "contig",
        "locus_start",
        "locus_end",
        "length",
        F.coalesce("n_primary", F.lit(0)).cast("bigint").alias("n_primary"),
        "fpkm",
        F.when(F.col("group.fpkm") > 0, 1e6 * F.col("fpkm") / F.col("group.fpkm")).otherwise(F.lit(0.0)).alias("tpm"),
    )


def upper_tail(x: np.ndarray, df: int) -> np.ndarray:
    """Probability that a chi-square value with ``df`` degrees of freedom is ``x`` or more; 1 without any.

    A recurrence over half the degrees of freedom, all of whose terms are positive.
    """
    if df < 1:
        return np.ones(len(x))
    half = np.maximum(np.asarray(x, float), 0) / 2
    total = np.exp(-half) if df % 2 == 0 else np.array([erfc(sqrt(h)) for h in half])
    with np.errstate(divide="ignore"):
        logs = np.log(half)
    for a in np.arange(1 if df % 2 == 0 else 0.5, df / 2):
        total = total + np.exp(a * logs - half - lgamma(a + 1))
    return np.minimum(total, 1.0)


def adjusted(tests: DataFrame, block: int = 100_000) -> DataFrame:
    """``tests`` with ``q_value``, the false discovery rate by Benjamini and Hochberg over all rows.

    That is the least ``p_value * rows / rank`` of a row and all later ones.
    Ranks are cut into blocks, and only the least value of each block is passed on.
    """
    ranked = number_rows(tests, [F.col("p_value"), F.col("locus_id")], rank_col="_rank")
    ranked = ranked.withColumn("_value", F.col("p_value") * tests.count() / F.col("_rank")).withColumn("_block", F.expr(f"_rank div {int(block)}"))
    blocks = ranked.groupBy("_block").agg(F.min("_value").alias("_least"))
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.min("_least").over(later).alias("_later"))
    here = Window.partitionBy("_block").orderBy(F.desc("_rank")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = ranked.withColumn("_here", F.min("_value").over(here)).join(blocks, "_block")
    return least.withColumn("q_value", F.least("_here", "_later")).drop("_rank", "_value", "_block", "_here", "_later")


def differential_expression(alignments: DataFrame, contigs: DataFrame | None = None, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Per locus with reads: ``n_reads, chi2, p_value, q_value`` of a test for equal shares in all read groups.

    Reads are distinct names of mapped primary rows with a read group, so mates and
    repeated records count once.  The test compares each group's reads in a locus
    with what the group's share of all reads gives, by Pearson's chi-square.
    """
    position_map, loci = position_loci(alignments, contigs, max_gap)
    loci = cut_lineage(loci)
    primary = mapped_alignments(alignments).filter(is_primary()).withColumn("read_group", tag_value("tags", "RG")).filter("read_group IS NOT NULL")
    reads = with_locus(primary.select("qname", "contig", "ref_start", "read_group"), loci, position_map)
    counts = cut_lineage(reads.select("locus_id", "read_group", "qname").distinct().groupBy("locus_id", "read_group").agg(F.count(F.lit(1)).alias("n")))

    groups = counts.groupBy("read_group").agg(F.sum("n").alias("of_group"))
    everything, n_groups = groups.agg(F.coalesce(F.sum("of_group"), F.lit(0)), F.count(F.lit(1))).first()
    totals = counts.groupBy("locus_id").agg(F.sum("n").alias("n_reads"))
    expected = F.col("n_reads") * F.col("of_group") / F.lit(float(max(1, everything)))
    cells = counts.join(totals, "locus_id").join(groups, "read_group").withColumn("expected", expected)
    # A group without reads in a locus adds what was expected of it.
    absent = F.when(F.count(F.lit(1)) < n_groups, F.col("n_reads") - F.sum("expected")).otherwise(F.lit(0.0))
    tests = cells.groupBy("locus_id", "n_reads").agg((F.sum((F.col("n") - F.col("expected")) ** 2 / F.col("expected")) + absent).alias("chi2"))

    ship_package(alignments.sparkSession)
    tail = F.arrow_udf(lambda chi2: pa.array(upper_tail(chi2.to_numpy(zero_copy_only=False), n_groups - 1)), "double")
    tests = adjusted(cut_lineage(tests.withColumn("p_value", tail("chi2"))))
    return loci.join(tests, "locus_id").select("locus_id", "contig", "locus_start", "locus_end", "n_reads", "chi2", "p_value", "q_value")


# Reference SQL (DuckDB) for max_gap = 100.
EXPRESSION_MATRIX_SQL = quantify_sql() + """,
c AS (
  SELECT locus_id, list_filter(tags, lambda t: t.tag = 'RG')[1].value AS read_group, count(*) AS n
  FROM tagged WHERE flag & 2304 = 0 GROUP BY ALL),
r AS (SELECT read_group, sum(n) AS total FROM c GROUP BY read_group),
f AS (
  SELECT s.locus_id, r.read_group, s.contig, s.locus_start, s.locus_end, coalesce(sh.length, 0) AS length,
         coalesce(c.n, 0) AS n_primary,
         CASE WHEN sh.length * r.total > 0 THEN 1e9 * coalesce(c.n, 0) / (CAST(sh.length AS DOUBLE) * r.total) ELSE 0.0 END AS fpkm
  FROM summary s CROSS JOIN r LEFT JOIN shape sh USING (locus_id)
  LEFT JOIN c ON c.locus_id = s.locus_id AND c.read_group IS NOT DISTINCT FROM r.read_group),
t AS (SELECT *, sum(fpkm) OVER (PARTITION BY read_group) AS all_fpkm FROM f)
SELECT locus_id, read_group, contig, locus_start, locus_end, length, n_primary, fpkm,
       CASE WHEN all_fpkm > 0 THEN 1e6 * fpkm / all_fpkm ELSE 0.0 END AS tpm
FROM t
"""

# The test statistic alone; SQL has no chi-square distribution.
LOCUS_CHI_SQUARE_SQL = quantify_sql() + """,
g AS (
  SELECT locus_id, qname, list_filter(tags, lambda t: t.tag = 'RG')[1].value AS read_group FROM tagged WHERE flag & 2304 = 0),
c AS (SELECT locus_id, read_group, count(DISTINCT qname) AS n FROM g WHERE read_group IS NOT NULL GROUP BY ALL),
a AS (SELECT CAST(sum(n) AS DOUBLE) AS everything FROM c),
l AS (SELECT locus_id, sum(n) AS n_reads FROM c GROUP BY locus_id),
r AS (SELECT read_group, sum(n) AS total FROM c GROUP BY read_group),
x AS (
  SELECT l.locus_id, l.n_reads, coalesce(c.n, 0) AS n, l.n_reads * r.total / a.everything AS expected
  FROM l CROSS JOIN r CROSS JOIN a LEFT JOIN c ON c.locus_id = l.locus_id AND c.read_group = r.read_group)
SELECT x.locus_id, s.contig, s.locus_start, s.locus_end, CAST(x.n_reads AS BIGINT) AS n_reads, sum((n - expected) ** 2 / expected) AS chi2
FROM x JOIN summary s USING (locus_id) GROUP BY ALL
"""
