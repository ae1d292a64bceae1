"""A table of assembler output per shard, where a rerun replaces a shard.

Lines are only ever added, each batch under a folder of its own.  Which batch
counts for a shard is told by the manifest: small Parquet files with one row for
each shard of a batch.  A batch writes all its lines first and then its manifest
as a single file, which appears at once.  So a reader sees a shard either as it
was or as it is, and a batch that fails on the way is never seen.

Batches that no longer count stay on disk, as readers may still be at them;
:func:`live_batches` tells which ones are in use.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusframe.schemas import GTF_LINES

_MANIFEST = T.StructType().add("version", "long").add("batch", "string").add("shard_id", "long")
_LINES = T.StructType().add("line_no", "long").add("line", "string").add("batch", "string").add("shard_id", "long")
# Most shards whose newest batch is broadcast to the lines.
MAX_BROADCAST_SHARDS = 200_000


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in (missing.getCondition() or ""):
            raise
        return spark.createDataFrame([], _MANIFEST)


def live_batches(spark: SparkSession, path: str) -> DataFrame:
    """``shard_id, batch``: the batch whose lines count for each shard, the one written last."""
    # Versions start at 1; the filter tells Spark that pruning the lines by this table pays.
    newest = _manifest(spark, path).filter("version >= 1").groupBy("shard_id").agg(F.max_by("batch", F.struct("version", "batch")).alias("batch"))
    return newest.select("shard_id", "batch")


def upsert_shard_lines(batch: DataFrame, path: str) -> None:
    """Write ``batch(shard_id, line_no, line)`` into the table at ``path``, replacing its shards.

    Shards that are not in the batch keep their lines, and writing a batch again
    leaves the table as it was.  A shard with most of the lines is written by
    several tasks.  One writer at a time: of two at once, one wins as a whole for
    each shard.
    """
    spark, name = batch.sparkSession, uuid.uuid4().hex
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        batch.select("shard_id", "line_no", "line")
        .repartitionByRange(parts, "shard_id", "line_no")
        .sortWithinPartitions("shard_id", "line_no")
        .write.mode("errorifexists")
        .partitionBy("shard_id")
        .parquet(f"{path}/lines/batch={name}")
    )
    version = (_manifest(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    shards = _lines(spark, path).filter(F.col("batch") == name).select("shard_id").distinct()
    row = shards.select(F.lit(version).cast("long").alias("version"), F.lit(name).alias("batch"), "shard_id")
    row.coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LINES).parquet(f"{path}/lines")


def read_shard_lines(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as ``(shard_id, line_no, line)``; only files of live batches are read."""
    live = live_batches(spark, path)
    if live.isEmpty():
        return spark.createDataFrame([], GTF_LINES)
    if live.limit(MAX_BROADCAST_SHARDS + 1).count() <= MAX_BROADCAST_SHARDS:
        live = F.broadcast(live)
    return _lines(spark, path).join(live, ["batch", "shard_id"], "left_semi").select("shard_id", "line_no", "line")
