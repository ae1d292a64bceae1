"""GTF text files of assembler runs: one file (or folder of part files) per shard.

``write_shard_gtf`` stores ``(shard_id, line_no, line)`` rows as one text
file per shard under ``<path>/shard_id=<id>/``, lines in order.
``read_gtf_files`` reads such files back, or the files an assembler wrote,
as ``(shard_id, line_no, line)``: the shard id comes from the file's path
(the first number after ``shard`` by default) and ``line_no`` counts lines
from 1 within each file.  Files are read as splittable text with exact line
numbers (see :func:`locusframe.sources.sam_text.numbered_text_lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusframe.sources.sam_text import numbered_text_lines

# Shard id in a file path: the digits after "shard", with an optional separator.
SHARD_IN_PATH = r"shard[_=-]?(?:id=)?(\d+)"


def read_gtf_files(spark: SparkSession, path: str, shard_pattern: str = SHARD_IN_PATH) -> DataFrame:
    """``(shard_id, line_no, line)`` of every GTF text file under ``path``.

    A file whose path does not give a shard id fails the job, because its
    lines could not be rescaled with the right shard size.
    """
    lines = numbered_text_lines(spark, path, recursive=True)
    digits = F.regexp_extract("file_path", shard_pattern, 1)
    shard = F.when(digits != "", digits.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("no shard id in path "), F.col("file_path")))
    )
    return lines.select(shard.alias("shard_id"), "line_no", "line")


def write_shard_gtf(gtf_lines: DataFrame, path: str) -> None:
    """One text file per shard under ``path/shard_id=<id>/``, lines in ``line_no`` order."""
    (
        gtf_lines.select("shard_id", "line_no", "line")
        .repartition("shard_id")
        .sortWithinPartitions("shard_id", "line_no")
        .select("shard_id", "line")
        .write.mode("errorifexists")
        .partitionBy("shard_id")
        .text(path)
    )
