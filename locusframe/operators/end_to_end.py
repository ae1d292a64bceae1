"""The whole run: alignments in, whole-sample GTF lines out.

``run_pipeline`` chains the steps: loci, the locus graph and its components,
balanced shards, labels on every mapped row, then per-shard quantification
and the merge to whole-sample FPKM and TPM.  Quantification is the built-in
one-transcript-per-locus model, or, when ``command`` is given, the user's
assembler run once per shard on that shard's coordinate-sorted SAM text.
Tables that several later steps read are materialised once in the
checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusframe.operators.expression import merge_gtfs
from locusframe.operators.external import pipe_shards
from locusframe.operators.loci import DEFAULT_MAX_GAP
from locusframe.operators.pipeline import LabelledReads, label_reads
from locusframe.operators.quantify import gtf_text, locus_exons, quantify_loci, transcripts
from locusframe.operators.sharding import DEFAULT_HEAD, DEFAULT_SHARDS
from locusframe.session import cut_lineage
from locusframe.sources.sam_text import shard_sam_lines


@dataclass
class PipelineOutput:
    """``gtf_lines`` (merged, whole-sample), per-shard ``sizes``, the labelled run, and
    the built-in model's per-locus rows and exons (None when a command quantified)."""

    gtf_lines: DataFrame
    sizes: DataFrame
    run: LabelledReads
    transcripts: DataFrame | None
    exons: DataFrame | None


def run_pipeline(
    alignments: DataFrame,
    contigs: DataFrame | None,
    max_gap: int = DEFAULT_MAX_GAP,
    num_shards: int = DEFAULT_SHARDS,
    command: str | None = None,
    head: int = DEFAULT_HEAD,
) -> PipelineOutput:
    """Run every step; see the module docstring."""
    run = label_reads(alignments, contigs, max_gap, num_shards, head)
    sizes = cut_lineage(run.sizes())
    rows = exons = None
    if command is not None:
        if contigs is None:
            raise ValueError("piping shards to a command needs the contigs for the SAM header")
        lines = cut_lineage(pipe_shards(shard_sam_lines(run.labelled, contigs, num_shards), command))
    else:
        exons = cut_lineage(locus_exons(run.labelled))
        rows = cut_lineage(transcripts(run.loci, run.labels, exons, sizes))
        lines = gtf_text(quantify_loci(rows, exons))
    merged = merge_gtfs(lines, sizes.select(F.col("shard_id").cast("bigint").alias("shard_id"), "size"))
    return PipelineOutput(gtf_lines=merged, sizes=sizes, run=run, transcripts=rows, exons=exons)
