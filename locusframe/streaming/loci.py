"""Loci maintained over a stream of alignment batches.

Loci are the connected parts of the union of the closed intervals
``[ref_start, ref_end + max_gap]`` of mapped rows, and an interval union can
be built from any split of its intervals.  So each micro-batch:

1. summarises its own mapped rows into partial loci (bounds and counts);
2. adds the running loci of the previous batch, treats every locus as one
   interval with its counts, and merges them again with the same gap.

A late row that fills a gap therefore joins or merges earlier loci, and the
counts add up.  The running state is a table with one full version per
batch (``batch_id`` partitions); a batch reads the newest version older
than itself, so a replayed batch recomputes the same version and a restart
neither loses nor double-counts rows.  The state holds one row per locus,
bounded by the genome and not by the number of reads.  Locus ids are given
when the table is read: dense from 0 by header order, then start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusframe.operators.loci import (
    DEFAULT_MAX_GAP,
    DEFAULT_TILE_SIZE,
    check_max_gap,
    mapped_alignments,
    merge_positions,
    position_table,
)
from locusframe.streaming.common import latest_batch, start, write_batch

STATE_SCHEMA = T.StructType(
    [
        T.StructField("contig", T.StringType()),
        T.StructField("locus_start", T.LongType()),
        T.StructField("locus_end", T.LongType()),
        T.StructField("n_alignments", T.LongType()),
        T.StructField("n_primary", T.LongType()),
    ]
)


def merge_loci(intervals: DataFrame, max_gap: int, tile_size: int = DEFAULT_TILE_SIZE) -> DataFrame:
    """Merge ``(contig, locus_start, locus_end, n_alignments, n_primary)`` rows into loci."""
    positions = intervals.groupBy("contig", F.col("locus_start").alias("ref_start")).agg(
        F.max("locus_end").alias("max_end"),
        F.sum("n_alignments").alias("n_alignments"),
        F.sum("n_primary").alias("n_primary"),
    )
    _, runs = merge_positions(positions, max_gap, tile_size)
    return runs.groupBy("contig", "locus_start").agg(
        F.max("_run_end").alias("locus_end"),
        F.sum("n_alignments").cast("bigint").alias("n_alignments"),
        F.sum("n_primary").cast("bigint").alias("n_primary"),
    )


def batch_loci(alignments: DataFrame, max_gap: int) -> DataFrame:
    """Partial loci of one batch of alignment rows."""
    positions = position_table(mapped_alignments(alignments)).select(
        "contig",
        F.col("ref_start").alias("locus_start"),
        F.col("max_end").alias("locus_end"),
        "n_alignments",
        "n_primary",
    )
    return merge_loci(positions, max_gap)


def alignment_stream_for_loci(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alignment rows of Parquet files landing in ``folder`` (a glob is allowed)."""
    from locusframe.streaming.ingest import alignment_stream

    return alignment_stream(spark, folder, max_files_per_trigger)


def start_locus_summary(
    stream: DataFrame, state: str, checkpoint: str, max_gap: int = DEFAULT_MAX_GAP, available_now: bool = True
):
    """Keep the running loci of the alignment rows of ``stream`` in the table ``state``."""
    check_max_gap(max_gap)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_batch(spark, state, STATE_SCHEMA, before=batch_id)
        merged = merge_loci(previous.unionByName(batch_loci(batch, max_gap)), max_gap)
        write_batch(merged, state, batch_id)

    # A batch comes with every column of its stream, so those that loci don't need are left out before.
    return start(stream.select("flag", "contig", "ref_start", "cigar"), handle, checkpoint, available_now)


def read_locus_summary(spark: SparkSession, state: str, contigs: DataFrame | None) -> DataFrame:
    """The newest loci with ids: ``locus_id, contig, locus_start, locus_end, n_alignments, n_primary``."""
    from locusframe.operators.ordering import number_rows
    from locusframe.operators.sharding import with_contig_order

    loci = with_contig_order(latest_batch(spark, state, STATE_SCHEMA), contigs)
    order = [F.col("contig_order").asc_nulls_last(), F.col("contig").asc_nulls_last(), F.col("locus_start")]
    numbered = number_rows(loci, order, rank_col="locus_id", first=0)
    return numbered.select(
        F.col("locus_id").cast("bigint").alias("locus_id"),
        "contig",
        "locus_start",
        "locus_end",
        "n_alignments",
        "n_primary",
    )
