"""Merging assembler output as shards finish, run by run.

Output arrives as ``(shard_id, run_no, line_no, line)`` rows.  A shard can be
run again under a greater ``run_no``, a run can arrive in several pieces and a
piece can arrive twice.  A run that came to its end closes with a row whose
``line`` is null.

Every micro-batch is appended as it is, and a small running state, one row for each
shard, keeps the newest finished run.  So it does not matter how rows fall into files
and batches, and a batch costs its own rows, however many have arrived before.  Once
every shard with reads has a finished run, the lines of those runs are published,
each once, merged and rescaled (see
:func:`locusframe.operators.expression.merge_gtfs`).  A later batch publishes again
if it holds rows of a run that counts: a newer run's end, or a piece that came late.

Batches, states and published versions are ``batch_id`` partitions, so a replayed batch
rewrites its own and readers take the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusframe.operators.expression import GTF_MERGE_SQL, merge_gtfs
from locusframe.schemas import GTF_LINES, RUN_LINES
from locusframe.streaming.common import BATCH_COL, latest_batch, read_batches, start, write_batch

RUNS = T.StructType().add("shard_id", "long").add("run_no", "long")


def run_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files landing in ``folder`` (a glob is allowed)."""
    reader = spark.readStream.schema(RUN_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def finished_runs(rows: DataFrame) -> DataFrame:
    """``(shard_id, run_no)``: the newest finished run of each shard that has one."""
    return rows.filter(F.col("line").isNull()).groupBy("shard_id").agg(F.max("run_no").alias("run_no"))


def missing_shards(runs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Shards with reads that have no finished run yet."""
    return sizes.filter("size > 0").select("shard_id").join(runs, "shard_id", "left_anti")


def current_lines(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines of the runs that count, each once."""
    lines = rows.filter(F.col("line").isNotNull()).join(runs, ["shard_id", "run_no"], "left_semi")
    return lines.dropDuplicates(["shard_id", "line_no"]).select("shard_id", "line_no", "line")


def start_gtf_merge(
    stream: DataFrame, sizes: DataFrame, arrived: str, published: str, checkpoint: str, available_now: bool = True
):
    """Append arriving rows to ``arrived``; publish the merge into ``published`` once all shards are in.

    The newest finished runs are kept beside the rows, in ``<arrived>_runs``.  A
    shard that is missing from ``sizes`` is an error, even if it printed nothing.
    """
    state = f"{arrived.rstrip('/')}_runs"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.select(*RUN_LINES.names), arrived, batch_id)
        rows = read_batches(spark, arrived, RUN_LINES)
        new = rows.filter(F.col(BATCH_COL) == batch_id)
        unknown = new.join(sizes, "shard_id", "left_anti").select("shard_id").first()
        if unknown is not None:
            raise ValueError(f"no size for shard {unknown['shard_id']}")
        runs = finished_runs(new).unionByName(latest_batch(spark, state, RUNS, before=batch_id))
        write_batch(runs.groupBy("shard_id").agg(F.max("run_no").alias("run_no")), state, batch_id)
        runs = latest_batch(spark, state, RUNS, before=batch_id + 1)
        if not new.join(runs, ["shard_id", "run_no"], "left_semi").isEmpty() and missing_shards(runs, sizes).isEmpty():
            write_batch(merge_gtfs(current_lines(rows, runs), sizes), published, batch_id)

    return start(stream, handle, checkpoint, available_now)


def read_published(spark: SparkSession, published: str) -> DataFrame:
    """The newest published merge; empty while some shard is still missing."""
    return latest_batch(spark, published, GTF_LINES)


# Reference SQL (DuckDB): the merge over the lines of each shard's newest finished run.
RUN_MERGE_SQL = GTF_MERGE_SQL.replace(
    "gtf_lines",
    """(SELECT DISTINCT shard_id, line_no, line FROM run_lines
        JOIN (SELECT shard_id, max(run_no) AS run_no FROM run_lines WHERE line IS NULL GROUP BY shard_id)
        USING (shard_id, run_no) WHERE line IS NOT NULL)""",
)
