"""Jobs from alignments to loci, the locus graph, components, shards and expression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusframe.operators import coverage as V
from locusframe.operators import graph as G
from locusframe.operators import loci as L
from locusframe.operators import multimap as M
from locusframe.operators import quantify as Q
from locusframe.operators import read_groups as RG
from locusframe.operators.assembly import assemble_transcripts
from locusframe.operators.end_to_end import run_pipeline
from locusframe.operators.pipeline import component_weights, label_reads, locus_graph, multimapped_tagged
from locusframe.operators.sharding import shard_layout
from locusframe.plans.common import HEAD, MAX_GAP, NUM_SHARDS, output_folder, table
from locusframe.session import cut_lineage
from locusframe.sources.sam_text import shard_sam_lines, write_shard_sam


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "alignments"), table(spark, data_dir, "contigs")


def locus_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mapped row with its locus id."""
    alignments, contigs = _inputs(spark, data_dir)
    return L.assign_loci(alignments, contigs, MAX_GAP).select(
        "qname", "flag", "contig", "ref_start", "ref_end", "cigar", "locus_id"
    )


def locus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per locus: bounds and counts."""
    alignments, contigs = _inputs(spark, data_dir)
    return L.summarize_loci(alignments, contigs, MAX_GAP)


def locus_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loci count and largest locus for gaps 0, 50, 100, 500 and 1000."""
    return L.gap_sweep(table(spark, data_dir, "alignments"), (0, 50, 100, 500, 1000))


def locus_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense genome-order ids for the given loci."""
    return L.number_loci(table(spark, data_dir, "locus_nodes"), table(spark, data_dir, "contigs"))


def _multi_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    alignments, contigs = _inputs(spark, data_dir)
    position_map, loci = L.position_loci(alignments, contigs, MAX_GAP)
    return multimapped_tagged(alignments, position_map, loci)


def multimap_locus_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per multi-mapped read name, its sorted distinct loci."""
    return G.read_locus_sets(_multi_tagged(spark, data_dir))


def locus_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct pairs of loci sharing a multi-mapped read name."""
    return G.locus_edges(_multi_tagged(spark, data_dir))


def multimap_hit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read names by number of loci hit, and the pairs they make."""
    return G.multimap_hit_histogram(_multi_tagged(spark, data_dir))


def locus_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every locus in the graph of shared multi-mapped reads."""
    alignments, contigs = _inputs(spark, data_dir)
    _, _, loci, edges = locus_graph(alignments, contigs, MAX_GAP)
    return G.connected_components(loci, edges)


def component_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary alignments and loci per locus component."""
    alignments, contigs = _inputs(spark, data_dir)
    _, _, loci, edges = locus_graph(alignments, contigs, MAX_GAP)
    return component_weights(G.connected_components(loci, edges), loci)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every locus component."""
    alignments, contigs = _inputs(spark, data_dir)
    return label_reads(alignments, contigs, MAX_GAP, NUM_SHARDS, HEAD).shards.select("component_id", "shard_id")


def label_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locus, component and shard of every mapped row."""
    alignments, contigs = _inputs(spark, data_dir)
    run = label_reads(alignments, contigs, MAX_GAP, NUM_SHARDS, HEAD)
    return run.labelled.select(
        "qname", "flag", "contig", "ref_start", "cigar", "locus_id", "component_id", "shard_id"
    )


def split_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of loci that hold the two mates of a read, and whether sharding separates them."""
    alignments, contigs = _inputs(spark, data_dir)
    run = label_reads(alignments, contigs, MAX_GAP, NUM_SHARDS, HEAD)
    return V.split_pairs(run.labelled, run.labels)


def locus_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read depth of every locus in windows of 1000 bases."""
    alignments, contigs = _inputs(spark, data_dir)
    position_map, loci = L.position_loci(alignments, contigs, MAX_GAP)
    return V.coverage_profile(L.mapped_alignments(alignments), cut_lineage(loci), position_map, window=1000)


def alignment_shard_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary mapped alignments per shard."""
    alignments, contigs = _inputs(spark, data_dir)
    return label_reads(alignments, contigs, MAX_GAP, NUM_SHARDS, HEAD).sizes()


def shard_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows laid out one shard per partition, numbered by position."""
    alignments, contigs = _inputs(spark, data_dir)
    run = label_reads(alignments, contigs, MAX_GAP, NUM_SHARDS, HEAD)
    return shard_layout(run.labelled, NUM_SHARDS, contigs).select(
        "shard_id", "pos", "qname", "flag", "contig", "ref_start", "cigar"
    )


def sharded_sam_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coordinate-sorted SAM file per shard, header included; returns the lines."""
    alignments, contigs = _inputs(spark, data_dir)
    run = label_reads(alignments, contigs, MAX_GAP, NUM_SHARDS, HEAD)
    lines = cut_lineage(shard_sam_lines(run.labelled, contigs, NUM_SHARDS))
    folder = output_folder(spark, "sharded_sam_export")
    write_shard_sam(lines, folder)
    return lines


def _quantified(spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS):
    alignments, contigs = _inputs(spark, data_dir)
    run = label_reads(alignments, contigs, MAX_GAP, num_shards, HEAD)
    # Exons and transcript rows (one row per exon or locus) feed several
    # outputs; materialise each once.
    exons = cut_lineage(Q.locus_exons(run.labelled))
    sizes = cut_lineage(run.sizes())
    rows = cut_lineage(Q.transcripts(run.loci, run.labels, exons, sizes))
    return run, exons, sizes, rows, contigs


def locus_quantification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard, one transcript and its exons per locus with shard-local FPKM and TPM."""
    _, exons, _, rows, _ = _quantified(spark, data_dir)
    return Q.quantify_loci(rows, exons)


def locus_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignments in, whole-sample expression per locus out; also writes the merged GTF."""
    alignments, contigs = _inputs(spark, data_dir)
    out = run_pipeline(alignments, contigs, MAX_GAP, NUM_SHARDS, head=HEAD)
    Q.write_gtf(out.gtf_lines, output_folder(spark, "locus_expression"), "alignments.bam")
    return Q.whole_sample(out.transcripts, out.sizes)


def expression_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expression of every locus in every read group."""
    return RG.expression_matrix(*_inputs(spark, data_dir), MAX_GAP)


def differential_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test of every locus for expression that differs between read groups."""
    return RG.differential_expression(*_inputs(spark, data_dir), MAX_GAP)


def multimap_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expression of every locus with multi-mapped reads shared among the loci they hit."""
    return M.multimap_expression(*_inputs(spark, data_dir), MAX_GAP)


def transcript_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The isoforms of every locus with their expression."""
    return assemble_transcripts(*_inputs(spark, data_dir), MAX_GAP)
