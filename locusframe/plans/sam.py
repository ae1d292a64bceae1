"""Jobs over raw SAM text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusframe.functions.text import normalize_delimiters
from locusframe.plans.common import output_folder, table
from locusframe.session import cut_lineage
from locusframe.sources import sam_text as S
from locusframe.sources.sam_merge import merge_sam_lines, write_sam


def sam_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every valid SAM line; the records and quarantine are written as tables."""
    records, quarantine = S.parse_sam_lines(table(spark, data_dir, "sam_lines"))
    folder = output_folder(spark, "sam_text_ingest")
    records.write.mode("errorifexists").parquet(f"{folder}/records")
    quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return spark.read.schema(records.schema).parquet(f"{folder}/records")


def sam_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAM lines that are not valid records, with a reason."""
    return S.quarantine_report(table(spark, data_dir, "sam_lines"))


def sam_header_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``@SQ`` dictionary of every file; lengths on which files disagree are written as a report."""
    contigs = S.header_contigs(table(spark, data_dir, "sam_lines"))
    S.header_conflicts(contigs).write.parquet(f"{output_folder(spark, 'sam_header_contigs')}/conflicts")
    return contigs


def delimiter_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with runs of blanks turned into single tabs."""
    lines = table(spark, data_dir, "sam_lines")
    return lines.select("file_name", "line_no", normalize_delimiters("line").alias("line"))


def sam_line_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alignment as one SAM record line."""
    return S.render_sam_lines(table(spark, data_dir, "alignments"))


def sam_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All files as one coordinate-sorted SAM file; the file and the lines left out are written."""
    merged, quarantine = merge_sam_lines(table(spark, data_dir, "sam_lines"))
    folder = output_folder(spark, "sam_file_merge")
    quarantine.write.parquet(f"{folder}/quarantine")
    merged = cut_lineage(merged)
    write_sam(merged, folder, "merged")
    return merged
