"""Global row numbers and running totals without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` runs in one task, so it does
not scale.  ``number_rows`` instead

1. range-partitions the rows on the full sort key (Spark samples the key, so
   even a hot value is spread when the key has a tie-break),
2. sorts each partition and numbers its rows in the JVM, from the row index
   that ``monotonically_increasing_id`` keeps in its lower 33 bits (a
   weight's running sum, needed only for small tables such as component
   weights, uses a vectorised Arrow pass),
3. checkpoints that result so the partition assignment is fixed, and
4. adds, per partition, the count and weight of all earlier partitions, taken
   from a table with one row per partition.

The result is the exact global position and inclusive running total.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusframe.session import cut_lineage, ship_package

_PART = "_part"
LOCAL_RANK = "_local_rank"
_LOCAL_SUM = "_local_sum"


def local_rank() -> Column:
    """1-based position of each row within its partition, in the order rows arrive.

    ``monotonically_increasing_id`` is the partition id shifted left by 33
    bits plus the row's index in the partition; evaluated right after a
    per-partition sort it numbers the sorted rows without leaving the JVM.
    """
    return (
        F.monotonically_increasing_id()
        - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
        + F.lit(1)
    )


def local_numbering(weight: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        total = 0
        for batch in batches:
            n = batch.num_rows
            ranks = np.arange(seen + 1, seen + n + 1, dtype=np.int64)
            seen += n
            cols = list(batch.columns) + [pa.array(ranks, pa.int64())]
            names = list(batch.schema.names) + [LOCAL_RANK]
            if weight is not None:
                w = batch.column(weight).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                sums = np.cumsum(w) + total
                if n:
                    total = int(sums[-1])
                cols.append(pa.array(sums, pa.int64()))
                names.append(_LOCAL_SUM)
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return run


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    weight: str | None = None,
    running_col: str | None = None,
    num_partitions: int | None = None,
    first: int = 1,
) -> DataFrame:
    """Add ``rank_col`` = position in ``order`` (from ``first``), and optionally
    ``running_col`` = inclusive running sum of the integer column ``weight``.

    Rows equal in every ``order`` column are numbered in an arbitrary order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
    )
    if weight is None:
        local = cut_lineage(ordered.withColumn(LOCAL_RANK, local_rank()))
    else:
        fields = list(ordered.schema.fields) + [
            T.StructField(LOCAL_RANK, T.LongType(), False),
            T.StructField(_LOCAL_SUM, T.LongType(), False),
        ]
        ship_package(ordered.sparkSession)
        local = cut_lineage(ordered.mapInArrow(local_numbering(weight), T.StructType(fields)))

    sums = [F.count(F.lit(1)).alias("_n")]
    if weight is not None:
        sums.append(F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("_w"))
    per_part = local.groupBy(_PART).agg(*sums)
    # One row per partition: the offsets come from a window over that small table.
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before")]
    if weight is not None:
        offsets.append(F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_w_before"))
    offsets_df = per_part.select(_PART, *offsets)

    out = local.join(F.broadcast(offsets_df), _PART)
    out = out.withColumn(rank_col, F.col(LOCAL_RANK) + F.col("_n_before") + F.lit(first - 1))
    if weight is not None:
        out = out.withColumn(running_col or f"cum_{weight}", F.col(_LOCAL_SUM) + F.col("_w_before"))
    drop = [_PART, LOCAL_RANK, "_n_before"] + ([_LOCAL_SUM, "_w_before"] if weight is not None else [])
    return out.drop(*drop)


def rank_components(weights: DataFrame) -> DataFrame:
    """Components heaviest first: ``rank`` from 1 by (weight desc, component_id asc)
    and ``cum_weight``, the inclusive running total of weight in that order."""
    return number_rows(
        weights.select("component_id", "weight"),
        [F.col("weight").desc_nulls_last(), F.col("component_id").asc_nulls_last()],
        rank_col="rank",
        weight="weight",
        running_col="cum_weight",
    ).select("component_id", "weight", "rank", "cum_weight")


COMPONENT_RANKING_SQL = """
SELECT component_id, weight,
       CAST(row_number() OVER (ORDER BY weight DESC, component_id) AS BIGINT) AS rank,
       CAST(sum(weight) OVER (ORDER BY weight DESC, component_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_weight
FROM component_weights
"""
