"""Marking the copies that PCR makes of a fragment, over the whole input at once.

Copies of a fragment start and end in the same places, clipped bases included, so
read names are compared by the set of their reads' 5' ends.  Of equal ones the best
read name is kept and all rows of the others are flagged as duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusframe.functions.alignment import FLAG_DUPLICATE, FLAG_REVERSE, alignment_end, flag_set, is_mapped, is_primary, tag_value
from locusframe.operators.loci import MAPPED_ALIGNMENTS_SQL
from locusframe.session import ship_package


@F.arrow_udf(T.LongType())
def quality_sum(qual: pa.Array) -> pa.Array:
    """Sum of the Phred values of each quality string (character code less 33); 0 for null."""
    values = qual.cast(pa.large_binary()).fill_null(b"")
    codes = np.frombuffer(b"".join(values.to_pylist()), np.uint8)
    sizes = np.fromiter(map(len, values.to_pylist()), np.int64, len(values))
    ends = np.cumsum(sizes)
    sums = np.append(0, np.cumsum(codes, dtype=np.int64) - 33 * np.arange(1, len(codes) + 1))
    return pa.array(sums[ends] - sums[ends - sizes])


def _clipped(cigar: Column, pattern: str) -> Column:
    """Total length of the S and H operations that ``pattern`` finds at one end of a CIGAR."""
    lengths = F.regexp_extract_all(F.regexp_extract(cigar, pattern, 0), F.lit("([0-9]+)"), 1)
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, n: total + n.cast("bigint"))


def five_prime() -> Column:
    """Reference position of a read's first base, clipped bases included."""
    before = F.col("ref_start") - _clipped(F.col("cigar"), r"^([0-9]+[SH])*")
    after = alignment_end() + _clipped(F.col("cigar"), r"([0-9]+[SH])*$")
    return F.when(flag_set("flag", FLAG_REVERSE), after).otherwise(before)


def fragment_copies(alignments: DataFrame) -> DataFrame:
    """``qname`` of every read name that is a copy of a better one.

    A read's end is its read group, contig, strand and 5' position, taken from
    mapped primary rows.  The name with the greatest quality is kept, the sum over
    its ends of the best row's qualities; of equal ones the least name.
    """
    ship_package(alignments.sparkSession)
    end = F.struct(
        tag_value("tags", "RG").alias("read_group"), "contig", flag_set("flag", FLAG_REVERSE).alias("reverse"), five_prime().alias("position")
    )
    rows = alignments.filter(is_mapped() & is_primary()).select("qname", end.alias("end"), "qual").withColumn("quality", quality_sum("qual"))
    ends = rows.groupBy("qname", "end").agg(F.max("quality").alias("quality"))
    names = ends.groupBy("qname").agg(F.array_sort(F.collect_list("end")).alias("ends"), F.sum("quality").alias("quality"))
    # Best first: a partial aggregate, so a fragment with very many copies is one row from each task.
    best = names.groupBy("ends").agg(F.min(F.struct((-F.col("quality")).alias("order"), "qname")).alias("best"), F.count(F.lit(1)).alias("n"))
    best = best.filter("n > 1").select("ends", F.col("best.qname").alias("kept"))
    return names.join(best, "ends").filter("qname != kept").select("qname")


def mark_duplicates(alignments: DataFrame) -> DataFrame:
    """All rows with flag bit 1024 set for copies of a fragment and cleared for all others.

    Secondary, supplementary and unmapped rows follow their read name.  Names
    without a mapped primary row are no copies.  Other columns stay as they are.
    """
    copies = fragment_copies(alignments).withColumn("_copy", F.lit(True))
    cleared = F.col("flag").bitwiseAND(F.lit(~FLAG_DUPLICATE))
    flag = F.when(F.col("_copy"), cleared.bitwiseOR(F.lit(FLAG_DUPLICATE))).otherwise(cleared)
    return alignments.join(copies, "qname", "left").withColumn("flag", flag.cast("int")).select(*alignments.columns)


# Reference SQL (DuckDB).
DUPLICATE_MARKING_SQL = f"""
WITH p AS (
  SELECT qname, list_filter(tags, lambda t: t.tag = 'RG')[1].value AS read_group, contig, flag & 16 AS reverse,
         CASE WHEN flag & 16 = 0
              THEN ref_start - coalesce(list_sum(list_transform(regexp_extract_all(
                     regexp_extract(cigar, '^([0-9]+[SH])*'), '[0-9]+'), lambda x: CAST(x AS BIGINT))), 0)
              ELSE ref_end + coalesce(list_sum(list_transform(regexp_extract_all(
                     regexp_extract(cigar, '([0-9]+[SH])*$'), '[0-9]+'), lambda x: CAST(x AS BIGINT))), 0) END AS position,
         coalesce(list_sum(list_transform(string_split(qual, ''), lambda c: ascii(c) - 33)), 0) AS quality
  FROM ({MAPPED_ALIGNMENTS_SQL}) WHERE flag & 2304 = 0),
e AS (SELECT qname, read_group, contig, reverse, position, max(quality) AS quality FROM p GROUP BY ALL),
n AS (
  SELECT qname, sum(quality) AS quality,
         list_sort(list(concat_ws('|', coalesce(read_group, '-null-'), contig, reverse, position))) AS ends
  FROM e GROUP BY qname),
k AS (SELECT *, row_number() OVER (PARTITION BY ends ORDER BY quality DESC, encode(qname)) AS place FROM n)
SELECT a.qname, CAST(CASE WHEN k.place > 1 THEN a.flag | 1024 ELSE a.flag & ~1024 END AS INTEGER) AS flag,
       a.contig, a.ref_start, a.cigar
FROM alignments a LEFT JOIN k ON k.qname = a.qname
"""
