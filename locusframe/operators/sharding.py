"""Weighted sharding: spread whole components over ``k`` shards of similar weight.

The greedy rule (heaviest remaining component to the least loaded shard) is
sequential, so it is applied only to the ``head`` heaviest components: they
are gathered into one row (at most ``head`` elements) and folded with the SQL
``aggregate`` function.  The rest follow a rule that needs only a global
running total:

* ``T = ceil(total weight / k)``; shard ``s`` has spare ``max(0, T - load_s)``.
* a remaining component, with exclusive running total ``P`` of weight among
  the remaining ones in rank order, goes to the first shard whose running
  sum of spare exceeds ``P``, else to shard ``k - 1``.

With at most ``head`` components this is the greedy rule; beyond that the
largest load is at most ``T`` plus the largest tail weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusframe.operators.ordering import local_rank, number_rows, rank_components

DEFAULT_SHARDS = 10
DEFAULT_HEAD = 1024


def check_shards(num_shards: int) -> None:
    if num_shards is None or int(num_shards) != num_shards or num_shards < 1:
        raise ValueError(f"the number of shards must be an integer of 1 or more, got {num_shards!r}")


def _greedy_step(acc: Column, item: Column) -> Column:
    target = F.array_position(acc["loads"], F.array_min(acc["loads"])) - F.lit(1)
    loads = F.transform(
        acc["loads"], lambda load, i: F.when(i == target, load + item["weight"]).otherwise(load)
    )
    shards = F.concat(acc["shards"], F.array(target.cast("int")))
    return F.struct(loads.alias("loads"), shards.alias("shards"))


def balanced_shards(
    weights: DataFrame, num_shards: int = DEFAULT_SHARDS, head: int = DEFAULT_HEAD
) -> DataFrame:
    """``(component_id, shard_id)`` for every row of ``weights(component_id, weight)``."""
    check_shards(num_shards)
    if head < 0:
        raise ValueError("head must be 0 or more")
    k = int(num_shards)
    ranked = rank_components(weights)

    items = ranked.filter(F.col("rank") <= head).agg(
        F.array_sort(F.collect_list(F.struct("rank", "component_id", "weight"))).alias("items")
    )
    init = F.struct(
        F.array_repeat(F.lit(0).cast("bigint"), k).alias("loads"),
        F.array().cast("array<int>").alias("shards"),
    )
    folded = items.select("items", F.aggregate("items", init, _greedy_step).alias("fold"))
    head_rows = folded.select(F.explode(F.arrays_zip(F.col("items"), F.col("fold.shards"))).alias("z")).select(
        F.col("z.items.component_id").alias("component_id"), F.col("z.shards").alias("shard_id")
    )

    total = ranked.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint")).scalar()
    head_total = ranked.filter(F.col("rank") <= head).agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint")
    ).scalar()
    loads = folded.select(F.col("fold.loads")).scalar()

    tail = (
        ranked.filter(F.col("rank") > head)
        .withColumn("_loads", loads)
        .withColumn("_target", F.floor((total + F.lit(k - 1)) / F.lit(k)).cast("bigint"))
        .withColumn("_prefix", F.col("cum_weight") - F.col("weight") - head_total)
    )
    spare = F.transform("_loads", lambda load: F.greatest(F.lit(0).cast("bigint"), F.col("_target") - load))
    running = F.aggregate(
        spare,
        F.struct(F.lit(0).cast("bigint").alias("s"), F.array().cast("array<bigint>").alias("cs")),
        lambda acc, x: F.struct((acc["s"] + x).alias("s"), F.concat(acc["cs"], F.array(acc["s"] + x)).alias("cs")),
    )["cs"]
    first = F.array_position(F.transform(running, lambda c: c > F.col("_prefix")), True)
    tail_rows = tail.select(
        "component_id", F.when(first > 0, first - 1).otherwise(F.lit(k - 1)).cast("int").alias("shard_id")
    )
    return head_rows.unionByName(tail_rows)


def shard_loads(weights: DataFrame, shards: DataFrame, num_shards: int) -> DataFrame:
    """One row per shard ``0..k-1``: ``n_components``, ``load`` and ``ratio`` to an even split."""
    spark = weights.sparkSession
    k = int(num_shards)
    per_shard = (
        shards.join(weights.select("component_id", "weight"), "component_id")
        .groupBy("shard_id")
        .agg(F.count(F.lit(1)).alias("n_components"), F.sum("weight").cast("bigint").alias("load"))
    )
    every = spark.range(k).select(F.col("id").cast("int").alias("shard_id"))
    total = weights.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint")).scalar()
    return (
        F.broadcast(every)
        .join(per_shard, "shard_id", "left")
        .select(
            "shard_id",
            F.coalesce("n_components", F.lit(0)).cast("bigint").alias("n_components"),
            F.coalesce("load", F.lit(0)).cast("bigint").alias("load"),
        )
        .withColumn(
            "ratio",
            F.when(total == 0, F.lit(0.0)).otherwise(F.col("load") / (total / F.lit(float(k)))),
        )
    )


def locus_labels(components: DataFrame, shards: DataFrame) -> DataFrame:
    """``(locus_id, component_id, shard_id)`` from components and their shards."""
    return components.join(shards, "component_id").select("locus_id", "component_id", "shard_id")


def shard_sizes(loci: DataFrame, labels: DataFrame, num_shards: int) -> DataFrame:
    """Primary mapped alignments per shard ``0..k-1``, empty shards with 0.

    Summed from the per-locus primary counts, so no read is touched again.
    """
    spark = loci.sparkSession
    per_shard = (
        labels.join(loci.select("locus_id", "n_primary"), "locus_id")
        .groupBy("shard_id")
        .agg(F.sum("n_primary").cast("bigint").alias("size"))
    )
    every = spark.range(int(num_shards)).select(F.col("id").cast("int").alias("shard_id"))
    return F.broadcast(every).join(per_shard, "shard_id", "left").select(
        "shard_id", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )


def with_contig_order(df: DataFrame, contigs: DataFrame | None) -> DataFrame:
    if contigs is None:
        return df.withColumn("contig_order", F.lit(None).cast("int"))
    return df.join(contigs.select("contig", "contig_order"), "contig", "left")


def coordinate_order(prefix: list[str] | None = None) -> list[Column]:
    """Header order, then position, then qname, flag and CIGAR; nulls last in each."""
    cols = list(prefix or []) + ["contig_order", "contig", "ref_start", "qname", "flag", "cigar"]
    return [F.col(c).asc_nulls_last() for c in cols]


def coordinate_sort(alignments: DataFrame, contigs: DataFrame | None) -> DataFrame:
    """All rows with ``ord`` from 1 in header order, position and tie-break; unplaced last.

    Repeated records are equal in every sort column; a last key from the
    scan order (taken before any shuffle, so it is the same on every
    recompute) lets the range partitioner spread even a large group of
    copies over many tasks.  Copies are indistinguishable, so the numbering
    is unchanged as a set of rows.
    """
    rows = with_contig_order(
        alignments.select(
            "qname", "flag", "contig", "ref_start", "cigar", F.monotonically_increasing_id().alias("_copy")
        ),
        contigs,
    )
    return number_rows(rows, coordinate_order() + [F.col("_copy")], rank_col="ord").select(
        "ord", "qname", "flag", "contig", "ref_start", "cigar"
    )


def partition_by_shard(labelled: DataFrame, num_shards: int, contigs: DataFrame | None) -> DataFrame:
    """Exactly ``k`` partitions, partition ``i`` holding shard ``i``, each sorted by position.

    ``repartitionById`` places a row by the value of ``shard_id`` itself, so no
    two shards share a partition (a hash would); the sort is per partition.
    """
    rows = with_contig_order(labelled, contigs)
    return rows.repartitionById(int(num_shards), F.col("shard_id").cast("int")).sortWithinPartitions(
        *coordinate_order()
    )



def shard_layout(labelled: DataFrame, num_shards: int, contigs: DataFrame | None) -> DataFrame:
    """:func:`partition_by_shard` plus ``pos``, the 1-based rank of each row within its shard.

    Partition ``i`` holds exactly shard ``i``, so the partition-local row
    number of each sorted partition is the rank; no further shuffle, and no
    Python.
    """
    parted = partition_by_shard(
        labelled.select(F.col("shard_id").cast("int").alias("shard_id"), "qname", "flag", "contig", "ref_start", "cigar"),
        num_shards,
        contigs,
    )
    return parted.withColumn("pos", local_rank())

# Reference SQL (DuckDB) for k = 10 and head = 1024: a recursive fold over the
# head carrying the list of loads, then the spare-capacity rule for the rest.
BALANCED_SHARDS_SQL = """
WITH RECURSIVE ranked AS (
  SELECT component_id, weight,
         row_number() OVER (ORDER BY weight DESC, component_id) AS rk,
         sum(weight) OVER (ORDER BY weight DESC, component_id ROWS UNBOUNDED PRECEDING) AS cum
  FROM component_weights),
greedy(step, loads, component_id, shard_id) AS (
  SELECT 0, [0, 0, 0, 0, 0, 0, 0, 0, 0, 0]::BIGINT[], NULL::BIGINT, NULL::INTEGER
  UNION ALL
  SELECT g.step + 1,
         list_transform(g.loads, lambda x, i: CASE WHEN i = list_position(g.loads, list_min(g.loads))
                                                   THEN x + r.weight ELSE x END),
         r.component_id,
         CAST(list_position(g.loads, list_min(g.loads)) - 1 AS INTEGER)
  FROM greedy g JOIN ranked r ON r.rk = g.step + 1
  WHERE g.step < 1024),
final_loads AS (SELECT loads FROM greedy ORDER BY step DESC LIMIT 1),
totals AS (
  SELECT CAST((sum(weight) + 9) // 10 AS BIGINT) AS t,
         CAST(coalesce(sum(weight) FILTER (WHERE rk <= 1024), 0) AS BIGINT) AS head_total
  FROM ranked),
spare AS (
  SELECT list_transform(range(1, 11), lambda i: list_sum(list_transform(
           f.loads[1:i], lambda l: greatest(0, t.t - l)))) AS cs, t.head_total
  FROM final_loads f, totals t),
tail AS (
  SELECT r.component_id,
         list_position(list_transform(s.cs, lambda c: c > r.cum - r.weight - s.head_total), true) AS p
  FROM ranked r, spare s WHERE r.rk > 1024)
SELECT component_id, shard_id FROM greedy WHERE step > 0
UNION ALL
SELECT component_id, CAST(CASE WHEN p IS NULL OR p = 0 THEN 9 ELSE p - 1 END AS INTEGER) FROM tail
"""

SHARD_LOAD_REPORT_SQL = f"""
WITH a AS ({BALANCED_SHARDS_SQL}),
per AS (SELECT a.shard_id, count(*) AS n, sum(w.weight) AS load
        FROM a JOIN component_weights w USING (component_id) GROUP BY a.shard_id),
tot AS (SELECT sum(weight) AS total FROM component_weights)
SELECT CAST(s.shard_id AS INTEGER) AS shard_id, CAST(coalesce(per.n, 0) AS BIGINT) AS n_components,
       CAST(coalesce(per.load, 0) AS BIGINT) AS load,
       CASE WHEN tot.total = 0 OR tot.total IS NULL THEN 0.0
            ELSE coalesce(per.load, 0) / (tot.total / 10.0) END AS ratio
FROM range(10) s(shard_id) LEFT JOIN per ON per.shard_id = s.shard_id, tot
"""

COORDINATE_SORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c.contig_order NULLS LAST, a.contig NULLS LAST,
                               a.ref_start NULLS LAST, a.qname NULLS LAST, a.flag NULLS LAST,
                               a.cigar NULLS LAST) AS BIGINT) AS ord,
       a.qname, a.flag, a.contig, a.ref_start, a.cigar
FROM alignments a LEFT JOIN contigs c ON c.contig = a.contig
"""
