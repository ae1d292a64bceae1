"""Jobs that hand each shard to a user's assembler command.

``external_assembler_run`` labels and shards the alignments, writes each
shard as coordinate-sorted SAM text with the header, pipes it through the
command and returns the command's output lines.  ``expression_run_with_assembler``
adds the merge: shard sizes are the shards' primary mapped alignments, and
the per-shard FPKM and TPM become whole-sample values.  Both take the command
as an argument; ``{shard}`` in it is replaced by the shard id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusframe.operators.end_to_end import run_pipeline
from locusframe.operators.external import pipe_shards
from locusframe.operators.pipeline import label_reads
from locusframe.operators.quantify import write_gtf
from locusframe.plans.common import HEAD, MAX_GAP, NUM_SHARDS, output_folder, table
from locusframe.sources.sam_text import shard_sam_lines


def external_assembler_run(
    spark: SparkSession, data_dir: str, command: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """``(shard_id, line_no, line)``: every line the command printed for every shard."""
    alignments, contigs = table(spark, data_dir, "alignments"), table(spark, data_dir, "contigs")
    run = label_reads(alignments, contigs, MAX_GAP, num_shards, HEAD)
    return pipe_shards(shard_sam_lines(run.labelled, contigs, num_shards), command)


def expression_run_with_assembler(
    spark: SparkSession,
    data_dir: str,
    command: str,
    num_shards: int = NUM_SHARDS,
    input_name: str = "alignments.bam",
) -> DataFrame:
    """Merged GTF lines with whole-sample FPKM and TPM; also written as ``<stem>.gtf``."""
    alignments, contigs = table(spark, data_dir, "alignments"), table(spark, data_dir, "contigs")
    out = run_pipeline(alignments, contigs, MAX_GAP, num_shards, command=command, head=HEAD)
    write_gtf(out.gtf_lines, output_folder(spark, "expression_run_with_assembler"), input_name)
    return out.gtf_lines
