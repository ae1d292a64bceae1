"""The per-shard output store: a shard in a batch replaces all its rows; reruns change nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from locusframe.schemas import GTF_LINES
from locusframe.sources.shard_store import live_batches, read_shard_lines, upsert_shard_lines


def _rows(store):
    return sorted(tuple(r) for r in store.collect())


def test_upsert_replaces_whole_shards_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-test-"), "store")
    first = spark.createDataFrame([(0, 1, "a"), (0, 2, "b"), (1, 1, "c"), (2, 1, "")], GTF_LINES)
    rerun = spark.createDataFrame([(1, 1, "c2"), (1, 2, "# comment")], GTF_LINES)
    upsert_shard_lines(first, path)
    upsert_shard_lines(rerun, path)
    once = _rows(read_shard_lines(spark, path))
    assert once == [(0, 1, "a"), (0, 2, "b"), (1, 1, "c2"), (1, 2, "# comment"), (2, 1, "")]
    upsert_shard_lines(rerun, path)
    assert _rows(read_shard_lines(spark, path)) == once
    shorter = spark.createDataFrame([(0, 1, "only")], GTF_LINES)
    upsert_shard_lines(shorter, path)
    assert [r for r in _rows(read_shard_lines(spark, path)) if r[0] == 0] == [(0, 1, "only")]


def test_readers_see_a_batch_as_a_whole(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-test-"), "store")
    assert _rows(read_shard_lines(spark, path)) == []
    upsert_shard_lines(spark.createDataFrame([(0, 1, "a"), (1, 1, "b")], GTF_LINES), path)
    before = read_shard_lines(spark, path)
    failing = spark.createDataFrame([(0, 1, "x"), (1, 1, "y")], GTF_LINES)
    failing = failing.withColumn("line", F.when(F.col("shard_id") == 1, F.raise_error(F.lit("lost"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="lost"):
        upsert_shard_lines(failing, path)
    assert _rows(read_shard_lines(spark, path)) == [(0, 1, "a"), (1, 1, "b")]
    upsert_shard_lines(spark.createDataFrame([(1, 1, "c")], GTF_LINES), path)
    # A reader that began before the batch goes on with the lines it found.
    assert _rows(before) == [(0, 1, "a"), (1, 1, "b")]
    assert _rows(read_shard_lines(spark, path)) == [(0, 1, "a"), (1, 1, "c")]
    assert live_batches(spark, path).select("batch").distinct().count() == 2
