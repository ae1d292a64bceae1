"""Shared helpers of the named jobs: table access and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusframe.session import scratch_path
from locusframe.tables import read_table

MAX_GAP = 100
NUM_SHARDS = 10
HEAD = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for this job's output under the checkpoint folder."""
    return scratch_path(spark, name)
