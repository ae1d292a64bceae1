"""Jobs over assembler output (``gtf_lines``) and shard sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusframe.operators import expression as E
from locusframe.operators import transcripts as T
from locusframe.operators.quantify import numbered_gtf_lines, write_gtf
from locusframe.plans.common import output_folder, table
from locusframe.session import cut_lineage


def _lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "gtf_lines"), table(spark, data_dir, "shard_sizes")


def gtf_comment_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither blank nor comments, unchanged."""
    return E.drop_comments(table(spark, data_dir, "gtf_lines"))


def expression_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPKM and TPM of every line."""
    return E.extract_expression(table(spark, data_dir, "gtf_lines"))


def expression_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-sample FPKM and TPM of every expression line."""
    return E.rescale_expression(*_lines(spark, data_dir))


def attach_shard_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its shard's size and the total size."""
    return E.attach_shard_sizes(*_lines(spark, data_dir))


def shard_expression_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: size, FPKM sum, mass and TPM factor."""
    return E.shard_expression_mass(*_lines(spark, data_dir))


def gtf_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged shard output with whole-sample FPKM and TPM."""
    return E.merge_gtfs(*_lines(spark, data_dir))


def gtf_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed GTF features with ordered attributes; features and quarantine are written as tables."""
    features, quarantine = E.parse_gtf(table(spark, data_dir, "gtf_lines"))
    folder = output_folder(spark, "gtf_parse")
    features.write.parquet(f"{folder}/features")
    quarantine.write.parquet(f"{folder}/quarantine")
    return spark.read.schema(features.schema).parquet(f"{folder}/features")


def gtf_shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard counts of line kinds and FPKM sum."""
    return E.gtf_shard_report(*_lines(spark, data_dir))


def transcript_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-sample expression of every transcript line."""
    return E.transcript_expression(*_lines(spark, data_dir))


def gtf_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and write ``sample.gtf`` in shard and line order; return the numbered lines."""
    merged = cut_lineage(E.merge_gtfs(*_lines(spark, data_dir)))
    write_gtf(merged, output_folder(spark, "gtf_write"), "sample.bam")
    return numbered_gtf_lines(merged)


def transcript_read_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many introns of each assembled transcript spliced reads confirm."""
    return T.read_support(table(spark, data_dir, "gtf_lines"), table(spark, data_dir, "alignments"))


def transcript_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct transcripts of all shards under new ids, also written as ``catalog.gtf``."""
    catalog = cut_lineage(T.transcript_catalog(*_lines(spark, data_dir)))
    write_gtf(T.catalog_gtf(catalog), output_folder(spark, "transcript_catalog"), "catalog")
    return catalog


def region_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-sample expression of the transcripts in each annotated region."""
    return T.region_expression(*_lines(spark, data_dir), table(spark, data_dir, "regions"))
