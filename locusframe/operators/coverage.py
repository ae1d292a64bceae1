"""Read depth along loci, and read pairs whose mates lie in different loci.

Both help to choose how loci are split over shards: the depth profile shows
where a locus is dense, and the pair report shows which loci should stay
together, since an assembler loses a pair whose mates go to different shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusframe.functions.alignment import FLAG_NOT_PRIMARY, flag_set, is_primary, reference_blocks
from locusframe.operators.loci import with_locus
from locusframe.operators.pipeline import PIPELINE_SQL

FLAG_PAIRED = 1
FLAG_FIRST_MATE = 64
FLAG_SECOND_MATE = 128


def coverage_profile(mapped: DataFrame, loci: DataFrame, position_map: DataFrame, window: int = 1000) -> DataFrame:
    """Covered bases and mean depth of every window of every locus, introns left out.

    Windows start at the locus start; the last one ends with the locus.  A window
    without reads has depth 0, and a locus of length 0 has no window.  Bases are
    summed per window before the shuffle, so a deep locus costs no single task.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    starts = loci.select("locus_id", F.col("locus_start").alias("_from"))
    reads = with_locus(mapped.select("contig", "ref_start", "cigar"), loci, position_map, starts)
    blocks = reads.select("locus_id", "_from", F.explode(reference_blocks()).alias("b")).select(
        "locus_id", (F.col("b.start") - F.col("_from")).alias("_start"), (F.col("b.end") - F.col("_from")).alias("_end")
    )
    parts = blocks.select("*", F.explode(F.expr(f"sequence(_start div {window}, (_end - 1) div {window})")).alias("window_no"))
    inside = F.least("_end", (F.col("window_no") + 1) * window) - F.greatest("_start", F.col("window_no") * window)
    covered = parts.groupBy("locus_id", "window_no").agg(F.sum(inside).alias("n_bases"))
    windows = loci.filter("locus_end > locus_start").select(
        "locus_id",
        F.explode(F.expr(f"sequence(0L, (locus_end - locus_start - 1) div {window})")).alias("window_no"),
        "contig",
        "locus_start",
        "locus_end",
    )
    start = F.col("locus_start") + F.col("window_no") * window
    return (
        windows.select(
            "locus_id", "window_no", "contig", start.alias("window_start"), F.least("locus_end", start + window).alias("window_end")
        )
        .join(covered, ["locus_id", "window_no"], "left")
        .withColumn("n_bases", F.coalesce("n_bases", F.lit(0).cast("bigint")))
        .withColumn("depth", F.col("n_bases") / (F.col("window_end") - F.col("window_start")))
    )


def split_pairs(labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of loci joined by the two mates of a read name, and whether shards separate them.

    Only primary rows of paired reads count, and repeated records change nothing.
    ``labels`` has the shard of each locus.
    """
    mates = labelled.filter(flag_set("flag", FLAG_PAIRED) & is_primary())
    first = mates.filter(flag_set("flag", FLAG_FIRST_MATE)).select("qname", F.col("locus_id").alias("_x")).distinct()
    second = mates.filter(flag_set("flag", FLAG_SECOND_MATE)).select("qname", F.col("locus_id").alias("_y")).distinct()
    names = (
        first.join(second, "qname")
        .filter("_x <> _y")
        .select("qname", F.least("_x", "_y").alias("locus_a"), F.greatest("_x", "_y").alias("locus_b"))
        .distinct()
    )
    shards = labels.select("locus_id", F.col("shard_id").cast("int").alias("shard_id"))
    return (
        names.groupBy("locus_a", "locus_b")
        .agg(F.count(F.lit(1)).alias("n_pairs"))
        .join(shards.toDF("locus_a", "shard_a"), "locus_a")
        .join(shards.toDF("locus_b", "shard_b"), "locus_b")
        .select("locus_a", "locus_b", "n_pairs", "shard_a", "shard_b", (F.col("shard_a") != F.col("shard_b")).alias("is_split"))
    )


# Reference SQL (DuckDB): every CIGAR operation against every window of its locus.
COVERAGE_PROFILE_SQL = PIPELINE_SQL + """,
reads AS (
  SELECT row_number() OVER () AS r, locus_id, ref_start,
         regexp_extract_all(cigar, '([0-9]+)[MIDNSHP=X]', 1) AS n, regexp_extract_all(cigar, '[0-9]+([MIDNSHP=X])', 1) AS k
  FROM tagged),
ops AS (
  SELECT r, locus_id, ref_start, unnest(range(1, len(n) + 1)) AS i, CAST(unnest(n) AS BIGINT) AS n, unnest(k) AS k FROM reads),
placed AS (
  SELECT locus_id, k, n, ref_start - CASE WHEN k IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END
         + sum(CASE WHEN k IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END) OVER (PARTITION BY r ORDER BY i) AS s
  FROM ops),
covered AS (SELECT locus_id, s, s + n AS e FROM placed WHERE k IN ('M', 'D', '=', 'X')),
numbered AS (
  SELECT locus_id, contig, locus_start, locus_end, unnest(range(0, CAST((locus_end - locus_start + 999) // 1000 AS BIGINT))) AS i FROM summary),
windows AS (
  SELECT locus_id, i, contig, locus_start + 1000 * i AS ws, least(locus_end, locus_start + 1000 * (i + 1)) AS we FROM numbered)
SELECT w.locus_id, CAST(w.i AS BIGINT) AS window_no, w.contig, CAST(w.ws AS BIGINT) AS window_start, CAST(w.we AS BIGINT) AS window_end,
       CAST(coalesce(sum(least(c.e, w.we) - greatest(c.s, w.ws)) FILTER (c.s IS NOT NULL), 0) AS BIGINT) AS n_bases,
       CAST(coalesce(sum(least(c.e, w.we) - greatest(c.s, w.ws)) FILTER (c.s IS NOT NULL), 0) AS DOUBLE) / (w.we - w.ws) AS depth
FROM windows w LEFT JOIN covered c ON c.locus_id = w.locus_id AND c.s < w.we AND c.e > w.ws
GROUP BY w.locus_id, w.i, w.contig, w.ws, w.we
"""

SPLIT_PAIRS_SQL = PIPELINE_SQL + f""",
mates AS (
  SELECT DISTINCT qname, locus_id, flag & {FLAG_FIRST_MATE} AS is_first, flag & {FLAG_SECOND_MATE} AS is_second
  FROM tagged WHERE flag & {FLAG_PAIRED} <> 0 AND flag & {FLAG_NOT_PRIMARY} = 0),
pairs AS (
  SELECT least(a.locus_id, b.locus_id) AS locus_a, greatest(a.locus_id, b.locus_id) AS locus_b,
         count(DISTINCT a.qname) AS n_pairs
  FROM mates a JOIN mates b ON a.qname = b.qname AND a.locus_id <> b.locus_id
  WHERE a.is_first <> 0 AND b.is_second <> 0 GROUP BY 1, 2)
SELECT p.locus_a, p.locus_b, CAST(p.n_pairs AS BIGINT) AS n_pairs, CAST(a.shard_id AS INTEGER) AS shard_a,
       CAST(b.shard_id AS INTEGER) AS shard_b, a.shard_id <> b.shard_id AS is_split
FROM pairs p JOIN labels a ON a.locus_id = p.locus_a JOIN labels b ON b.locus_id = p.locus_b
"""
