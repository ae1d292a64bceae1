"""Splice junctions and per-read-group counts of an alignment table.

A spliced alignment skips an intron with each CIGAR ``N`` operation; the
skipped span ``[intron_start, intron_end)`` (0-based, half-open) is a splice
junction.  ``splice_junctions`` counts the mapped rows supporting each
junction, split by primary, multi-mapped and the ``XS`` strand tag that
aligners add to spliced reads; these are the junctions an assembler builds
transcripts from, and a quick check of an alignment run.

``read_group_stats`` counts rows per read group (``RG`` tag) by status, to
compare lanes or libraries before they are pooled.

Both are one partial aggregation before the shuffle, so a hot junction or
read group costs one row per task, not one row per read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusframe.functions.alignment import (
    FLAG_DUPLICATE,
    flag_set,
    is_mapped,
    is_multimapped,
    is_primary,
    tag_value,
)

_INTRONS = "array<struct<start:bigint,end:bigint>>"


def introns(ref_start: Column | str = "ref_start", cigar: Column | str = "cigar") -> Column:
    """``array<struct<start, end>>`` of the reference spans skipped by each ``N`` of the CIGAR."""
    ops = F.regexp_extract_all(F.col(cigar) if isinstance(cigar, str) else cigar, F.lit("([0-9]+[MIDNSHP=X])"), 1)
    start = (F.col(ref_start) if isinstance(ref_start, str) else ref_start).cast("bigint")
    init = F.struct(start.alias("pos"), F.array().cast(_INTRONS).alias("found"))

    def step(acc: Column, op: Column) -> Column:
        kind = F.regexp_extract(op, r"([MIDNSHP=X])$", 1)
        length = F.regexp_extract(op, r"^([0-9]+)", 1).cast("bigint")
        moved = (acc["pos"] + length).alias("pos")
        gap = F.struct(acc["pos"].alias("start"), (acc["pos"] + length).alias("end"))
        return (
            F.when((kind == "N") & (length > 0), F.struct(moved, F.concat(acc["found"], F.array(gap)).alias("found")))
            .when(kind.isin("M", "D", "=", "X"), F.struct(moved, acc["found"].alias("found")))
            .otherwise(acc)
        )

    return F.aggregate(ops, init, step)["found"]


def splice_junctions(alignments: DataFrame) -> DataFrame:
    """One row per junction: ``contig, intron_start, intron_end, length, n_alignments,
    n_primary, n_multi, n_plus, n_minus`` (rows with XS ``+`` and ``-``)."""
    spliced = alignments.filter(is_mapped() & F.col("cigar").contains("N")).select(
        "contig",
        F.explode(introns()).alias("j"),
        is_primary().alias("_primary"),
        is_multimapped().alias("_multi"),
        tag_value("tags", "XS").alias("_xs"),
    )
    return spliced.groupBy("contig", F.col("j.start").alias("intron_start"), F.col("j.end").alias("intron_end")).agg(
        F.count(F.lit(1)).alias("n_alignments"),
        F.count_if("_primary").alias("n_primary"),
        F.count_if("_multi").alias("n_multi"),
        F.count_if(F.col("_xs") == "+").alias("n_plus"),
        F.count_if(F.col("_xs") == "-").alias("n_minus"),
    ).select(
        "contig",
        "intron_start",
        "intron_end",
        (F.col("intron_end") - F.col("intron_start")).alias("length"),
        "n_alignments",
        "n_primary",
        "n_multi",
        "n_plus",
        "n_minus",
    )


def read_group_stats(alignments: DataFrame) -> DataFrame:
    """Per read group (``RG`` tag; null when absent): ``n_alignments, n_mapped, n_primary,
    n_unmapped, n_duplicate, n_multi`` (mapped rows with NH above 1)."""
    mapped = is_mapped()
    return (
        alignments.select(
            tag_value("tags", "RG").alias("read_group"),
            mapped.alias("_mapped"),
            (mapped & is_primary()).alias("_primary"),
            flag_set("flag", FLAG_DUPLICATE).alias("_dup"),
            (mapped & is_multimapped()).alias("_multi"),
        )
        .groupBy("read_group")
        .agg(
            F.count(F.lit(1)).alias("n_alignments"),
            F.count_if("_mapped").alias("n_mapped"),
            F.count_if("_primary").alias("n_primary"),
            F.count_if(~F.col("_mapped")).alias("n_unmapped"),
            F.count_if("_dup").alias("n_duplicate"),
            F.count_if("_multi").alias("n_multi"),
        )
    )


# Reference SQL (DuckDB).  CIGAR operations are numbered per row; an N starts at
# the row's start plus the reference length of the operations before it.
SPLICE_JUNCTIONS_SQL = """
WITH m AS (
  SELECT row_number() OVER () AS rid, contig, ref_start, cigar, flag, tags FROM alignments
  WHERE flag & 4 = 0 AND contig IS NOT NULL AND ref_start IS NOT NULL AND cigar IS NOT NULL),
ops AS (
  SELECT rid, contig, ref_start, flag, tags, i, CAST(o[1:-2] AS BIGINT) AS len, o[-1:] AS op
  FROM (SELECT rid, contig, ref_start, flag, tags, unnest(ol) AS o, generate_subscripts(ol, 1) AS i
        FROM (SELECT *, regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]') AS ol FROM m))),
walk AS (
  SELECT *, ref_start + coalesce(sum(CASE WHEN op IN ('M', 'D', 'N', '=', 'X') THEN len ELSE 0 END)
                OVER (PARTITION BY rid ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos
  FROM ops),
j AS (
  SELECT contig, pos AS intron_start, pos + len AS intron_end, flag,
         CASE WHEN regexp_full_match(list_filter(tags, lambda t: t.tag = 'NH')[1].value, '[+-]?[0-9]+')
              THEN TRY_CAST(list_filter(tags, lambda t: t.tag = 'NH')[1].value AS BIGINT) END AS nh,
         list_filter(tags, lambda t: t.tag = 'XS')[1].value AS xs
  FROM walk WHERE op = 'N' AND len > 0)
SELECT contig, intron_start, intron_end, intron_end - intron_start AS length,
       CAST(count(*) AS BIGINT) AS n_alignments,
       CAST(count_if(flag & 2304 = 0) AS BIGINT) AS n_primary,
       CAST(count_if(coalesce(nh > 1, false)) AS BIGINT) AS n_multi,
       CAST(count_if(coalesce(xs = '+', false)) AS BIGINT) AS n_plus,
       CAST(count_if(coalesce(xs = '-', false)) AS BIGINT) AS n_minus
FROM j GROUP BY contig, intron_start, intron_end
"""

READ_GROUP_STATS_SQL = """
WITH a AS (
  SELECT list_filter(tags, lambda t: t.tag = 'RG')[1].value AS read_group,
         (flag & 4 = 0 AND contig IS NOT NULL AND ref_start IS NOT NULL AND cigar IS NOT NULL) AS mapped,
         flag,
         CASE WHEN regexp_full_match(list_filter(tags, lambda t: t.tag = 'NH')[1].value, '[+-]?[0-9]+')
              THEN TRY_CAST(list_filter(tags, lambda t: t.tag = 'NH')[1].value AS BIGINT) END AS nh
  FROM alignments)
SELECT read_group, CAST(count(*) AS BIGINT) AS n_alignments,
       CAST(count_if(mapped) AS BIGINT) AS n_mapped,
       CAST(count_if(mapped AND flag & 2304 = 0) AS BIGINT) AS n_primary,
       CAST(count_if(NOT mapped) AS BIGINT) AS n_unmapped,
       CAST(count_if(flag & 1024 <> 0) AS BIGINT) AS n_duplicate,
       CAST(count_if(mapped AND coalesce(nh > 1, false)) AS BIGINT) AS n_multi
FROM a GROUP BY read_group
"""
