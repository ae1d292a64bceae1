"""A built-in expression model: one transcript per locus, exons from read blocks.

This stands in for an external assembler when none is given.  It finds no
isoforms: every locus is one transcript whose exons are the merged reference
blocks of its reads.

* Each mapped row is cut at CIGAR ``N`` into reference blocks (M, D, = and X
  extend a block; S, H, I and P add nothing).
* Per locus, blocks that overlap or touch merge into exons, by the same
  interval-union job as loci with a gap of 0.  Blocks are first reduced to one
  row per distinct start, so read depth never reaches a window.
* ``length`` is the total exon length.  Within shard ``s`` of size ``S``
  (primary mapped rows): ``fpkm = 1e9 * n_primary / (length * S)`` and
  ``tpm = 1e6 * fpkm / sum(fpkm in s)``; 0 on a zero denominator.

After merging shards to whole-sample values the shard size cancels, so the
result does not depend on the number of shards.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusframe.functions.alignment import reference_blocks
from locusframe.operators.loci import DEFAULT_TILE_SIZE, merge_positions
from locusframe.operators.ordering import number_rows

SOURCE = "locusframe"
# Line numbers of generated GTF are locus_id * LINE_STRIDE + exon_no.
LINE_STRIDE = 1 << 24


def locus_exons(labelled: DataFrame, tile_size: int = DEFAULT_TILE_SIZE) -> DataFrame:
    """``locus_id, contig, exon_no, start, end`` (0-based, half-open) of every locus."""
    blocks = labelled.select(
        "locus_id", "contig", F.explode(reference_blocks("ref_start", "cigar")).alias("b")
    ).select("locus_id", "contig", F.col("b.start").alias("ref_start"), F.col("b.end").alias("ref_end"))
    positions = blocks.groupBy("locus_id", "contig", "ref_start").agg(
        F.max("ref_end").alias("max_end"),
        F.count(F.lit(1)).alias("n_alignments"),
        F.lit(0).cast("bigint").alias("n_primary"),
    )
    _, runs = merge_positions(positions, 0, tile_size, keys=("locus_id",))
    exons = runs.groupBy("locus_id", "contig", F.col("locus_start").alias("start")).agg(
        F.max("_run_end").alias("end")
    )
    # One window per locus, over its exons only (bounded by the locus span).
    order = Window.partitionBy("locus_id").orderBy("start")
    return exons.select(
        "locus_id", "contig", F.row_number().over(order).cast("int").alias("exon_no"), "start", "end"
    )


def transcript_shapes(exons: DataFrame) -> DataFrame:
    """Per locus with exons: ``n_exons``, ``length``, ``start`` and ``end``."""
    return exons.groupBy("locus_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_exons"),
        F.sum(F.col("end") - F.col("start")).cast("bigint").alias("length"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def _fpkm(n_primary: Column, length: Column, size: Column) -> Column:
    denominator = length.cast("double") * size.cast("double")
    return F.when(denominator > 0, F.lit(1e9) * n_primary / denominator).otherwise(F.lit(0.0))


def _share(value: Column, total: Column, scale: float) -> Column:
    return F.when(total > 0, F.lit(scale) * value / total).otherwise(F.lit(0.0))


def transcripts(loci: DataFrame, labels: DataFrame, exons: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per locus: shard, shape, ``n_primary`` and shard-local ``fpkm`` and ``tpm``.

    ``sizes`` has one row per shard; it is broadcast (``k`` rows).
    """
    shapes = transcript_shapes(exons)
    rows = (
        loci.select("locus_id", "contig", "locus_start", "locus_end", "n_primary")
        .join(labels.select("locus_id", F.col("shard_id").cast("int").alias("shard_id")), "locus_id")
        .join(shapes, "locus_id", "left")
        .join(F.broadcast(sizes.select(F.col("shard_id").cast("int").alias("shard_id"), "size")), "shard_id")
        .withColumn("n_exons", F.coalesce("n_exons", F.lit(0)))
        .withColumn("length", F.coalesce("length", F.lit(0).cast("bigint")))
        .withColumn("fpkm", _fpkm(F.col("n_primary"), F.col("length"), F.col("size")))
    )
    shard_sum = rows.groupBy("shard_id").agg(F.sum("fpkm").alias("_fpkm_sum"))
    return rows.join(F.broadcast(shard_sum), "shard_id").withColumn(
        "tpm", _share(F.col("fpkm"), F.col("_fpkm_sum"), 1e6)
    ).drop("_fpkm_sum")


def quantify_loci(transcript_rows: DataFrame, exons: DataFrame) -> DataFrame:
    """Transcript rows (``exon_no`` 0) and exon rows carrying the transcript's values."""
    t = transcript_rows.select(
        "shard_id",
        "locus_id",
        F.lit("transcript").alias("feature"),
        F.lit(0).alias("exon_no"),
        "contig",
        "start",
        "end",
        "fpkm",
        "tpm",
    )
    e = exons.join(transcript_rows.select("locus_id", "shard_id", "fpkm", "tpm"), "locus_id").select(
        "shard_id",
        "locus_id",
        F.lit("exon").alias("feature"),
        "exon_no",
        "contig",
        "start",
        "end",
        "fpkm",
        "tpm",
    )
    return t.unionByName(e)


def whole_sample(transcript_rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Merge shard-local values to whole-sample ones, as the GTF merge does.

    ``fpkm' = fpkm * S / N`` and ``tpm' = tpm * mass_s / sum(mass)`` with
    ``mass_s = S * sum(fpkm in s)``; 0 when ``N`` or the total mass is 0.
    The per-shard factors have one row per shard and the totals one row, so
    both are broadcast.
    """
    per_shard = transcript_rows.groupBy("shard_id").agg(F.sum("fpkm").alias("_fpkm_sum"))
    factors = (
        sizes.select(F.col("shard_id").cast("int").alias("shard_id"), "size")
        .join(per_shard, "shard_id", "left")
        .select("shard_id", (F.col("size") * F.coalesce("_fpkm_sum", F.lit(0.0))).alias("_mass"))
    )
    totals = factors.agg(F.coalesce(F.sum("_mass"), F.lit(0.0)).alias("_total_mass")).crossJoin(
        sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("_total_size"))
    )
    total_size, total_mass = F.col("_total_size"), F.col("_total_mass")
    return (
        transcript_rows.join(F.broadcast(factors), "shard_id")
        .crossJoin(F.broadcast(totals))
        .select(
            "locus_id",
            "contig",
            "locus_start",
            "locus_end",
            "n_exons",
            "length",
            "n_primary",
            F.when(total_size > 0, F.col("fpkm") * F.col("size") / total_size).otherwise(F.lit(0.0)).alias("fpkm"),
            F.when(total_mass > 0, F.col("tpm") * F.col("_mass") / total_mass).otherwise(F.lit(0.0)).alias("tpm"),
        )
    )


def _attribute(key: str, value: Column) -> Column:
    return F.concat(F.lit(f'{key} "'), value, F.lit('";'))


def gtf_text(quantified: DataFrame) -> DataFrame:
    """Quantified rows as GTF lines ``(shard_id, line_no, line)``.

    ``line_no`` orders the lines of a shard (genome order, each transcript
    line before its exon lines); it is ``locus_id * LINE_STRIDE + exon_no``,
    increasing but not dense.

    Transcript lines carry ``FPKM`` and ``TPM`` at full precision (shortest
    round-trip text), exon lines only ``exon_number``, as assemblers write
    them.  Coordinates become 1-based inclusive.  Loci without exons (reads
    that cover no reference base) give no line.
    """
    gene = F.concat(F.lit("L"), F.col("locus_id").cast("string"))
    ids = F.concat_ws(" ", _attribute("gene_id", gene), _attribute("transcript_id", F.concat(gene, F.lit(".1"))))
    attrs = F.when(
        F.col("feature") == "transcript",
        F.concat_ws(
            " ",
            ids,
            _attribute("FPKM", F.col("fpkm").cast("string")),
            _attribute("TPM", F.col("tpm").cast("string")),
        ),
    ).otherwise(F.concat_ws(" ", ids, _attribute("exon_number", F.col("exon_no").cast("string"))))
    line = F.concat_ws(
        "\t",
        "contig",
        F.lit(SOURCE),
        "feature",
        (F.col("start") + 1).cast("string"),
        F.col("end").cast("string"),
        F.lit("."),
        F.lit("."),
        F.lit("."),
        attrs,
    )
    # Locus ids are dense in genome order, so (locus_id, exon_no) is the line
    # order within a shard; no global numbering pass is needed.
    too_many = F.raise_error(F.lit(f"a locus has {LINE_STRIDE} exons or more"))
    line_no = F.when(F.col("exon_no") < LINE_STRIDE, F.col("locus_id") * LINE_STRIDE + F.col("exon_no")).otherwise(
        too_many
    )
    return quantified.filter(F.col("start").isNotNull()).select(
        F.col("shard_id").cast("bigint").alias("shard_id"),
        line_no.cast("bigint").alias("line_no"),
        line.alias("line"),
    )


def output_name(input_name: str) -> str:
    """``<stem>.gtf``: only a final ``.bam`` or ``.sam`` is replaced (``mouse.bam`` gives ``mouse.gtf``)."""
    base = posixpath.basename(input_name.rstrip("/"))
    return re.sub(r"\.(bam|sam)$", "", base) + ".gtf"


def write_gtf(merged: DataFrame, folder: str, input_name: str) -> str:
    """Write merged lines in shard and line order to the new folder ``<folder>/<stem>.gtf``; return its path.

    The output is a folder of part files whose name order is line order:
    lines are range-partitioned on ``(shard_id, line_no)`` and sorted within
    each partition, so no task holds more than its range.  An absolute
    folder stays absolute.
    """
    path = f"{folder.rstrip('/')}/{output_name(input_name)}"
    n = int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("shard_id"), F.col("line_no")]
    (
        merged.select("shard_id", "line_no", "line")
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )
    return path


def numbered_gtf_lines(merged: DataFrame) -> DataFrame:
    """``(ord, line)``: merged lines numbered from 1 in shard and line order, as written."""
    return number_rows(
        merged.select("shard_id", "line_no", "line"), [F.col("shard_id"), F.col("line_no")], rank_col="ord"
    ).select("ord", "line")


# Reference SQL (DuckDB) of the whole-sample values computed directly, with no shards.
# Blocks: CIGAR operations numbered per read; a segment runs between two N
# operations, starts at the reference position reached so far and is as long
# as its M, D, = and X operations.
LOCUS_BLOCKS_SQL = """
ops AS (
  SELECT rid, locus_id, contig, ref_start, i, CAST(o[1:-2] AS BIGINT) AS len, o[-1:] AS op
  FROM (SELECT rid, locus_id, contig, ref_start, unnest(ol) AS o, generate_subscripts(ol, 1) AS i
        FROM (SELECT row_number() OVER () AS rid, locus_id, contig, ref_start,
                     regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]') AS ol FROM tagged))),
walk AS (
  SELECT *,
         ref_start + coalesce(sum(CASE WHEN op IN ('M', 'D', 'N', '=', 'X') THEN len ELSE 0 END)
             OVER (PARTITION BY rid ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos,
         coalesce(sum(CASE WHEN op = 'N' THEN 1 ELSE 0 END)
             OVER (PARTITION BY rid ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM ops),
blocks AS (
  SELECT locus_id, contig, min(pos) AS s,
         min(pos) + sum(CASE WHEN op IN ('M', 'D', '=', 'X') THEN len ELSE 0 END) AS e
  FROM walk GROUP BY rid, locus_id, contig, seg
  HAVING sum(CASE WHEN op IN ('M', 'D', '=', 'X') THEN len ELSE 0 END) > 0),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY locus_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM (SELECT locus_id, contig, s, max(e) AS e FROM blocks GROUP BY locus_id, contig, s)),
grp AS (
  SELECT *, sum(CASE WHEN before IS NULL OR s > before THEN 1 ELSE 0 END)
              OVER (PARTITION BY locus_id ORDER BY s ROWS UNBOUNDED PRECEDING) AS g FROM ordered),
exons AS (SELECT locus_id, contig, g, min(s) AS s, max(e) AS e FROM grp GROUP BY locus_id, contig, g),
shape AS (SELECT locus_id, CAST(count(*) AS INTEGER) AS n_exons, CAST(sum(e - s) AS BIGINT) AS length,
                 min(s) AS t_start, max(e) AS t_end
          FROM exons GROUP BY locus_id)
"""


def quantify_sql() -> str:
    from locusframe.operators.pipeline import PIPELINE_SQL

    return PIPELINE_SQL + "," + LOCUS_BLOCKS_SQL


LOCUS_EXPRESSION_SQL = quantify_sql() + """,
n AS (SELECT count(*) AS n FROM mapped WHERE flag & 2304 = 0),
f AS (
  SELECT s.locus_id, s.contig, s.locus_start, s.locus_end, coalesce(sh.n_exons, 0) AS n_exons,
         coalesce(sh.length, 0) AS length, s.n_primary,
         CASE WHEN coalesce(sh.length, 0) * n.n > 0
              THEN 1e9 * s.n_primary / (CAST(sh.length AS DOUBLE) * n.n) ELSE 0.0 END AS fpkm
  FROM summary s LEFT JOIN shape sh USING (locus_id), n)
SELECT locus_id, contig, locus_start, locus_end, n_exons, length, n_primary, fpkm,
       CASE WHEN (SELECT sum(fpkm) FROM f) > 0 THEN 1e6 * fpkm / (SELECT sum(fpkm) FROM f) ELSE 0.0 END AS tpm
FROM f
"""

LOCUS_QUANTIFICATION_SQL = quantify_sql() + """,
sizes AS (
  SELECT l.shard_id, count(*) FILTER (WHERE t.flag & 2304 = 0) AS size
  FROM tagged t JOIN labels l USING (locus_id) GROUP BY l.shard_id),
tq AS (
  SELECT l.shard_id, s.locus_id, s.contig, sh.t_start AS start, sh.t_end AS "end",
         CASE WHEN coalesce(sh.length, 0) * z.size > 0
              THEN 1e9 * s.n_primary / (CAST(sh.length AS DOUBLE) * z.size) ELSE 0.0 END AS fpkm
  FROM summary s JOIN labels l USING (locus_id) LEFT JOIN shape sh USING (locus_id)
  JOIN sizes z ON z.shard_id = l.shard_id),
tq2 AS (
  SELECT *, CASE WHEN sum(fpkm) OVER (PARTITION BY shard_id) > 0
                 THEN 1e6 * fpkm / sum(fpkm) OVER (PARTITION BY shard_id) ELSE 0.0 END AS tpm
  FROM tq)
SELECT CAST(shard_id AS INTEGER) AS shard_id, locus_id, 'transcript' AS feature, 0 AS exon_no, contig, start, "end",
       fpkm, tpm
FROM tq2
UNION ALL
SELECT CAST(q.shard_id AS INTEGER), e.locus_id, 'exon',
       CAST(row_number() OVER (PARTITION BY e.locus_id ORDER BY e.s) AS INTEGER), e.contig, e.s, e.e, q.fpkm, q.tpm
FROM exons e JOIN tq2 q USING (locus_id)
"""
