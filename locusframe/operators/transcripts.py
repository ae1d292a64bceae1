"""Assembled transcripts and their exons: one catalogue, support by reads, expression of regions.

Transcripts are the transcript lines of assembler output.  Their exons are the
exon lines with the same shard and transcript id, wherever those lines stand,
since ids restart in every shard.  Expression is whole-sample, as in
:func:`locusframe.operators.expression.merge_gtfs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusframe.functions import gtf as G
from locusframe.operators.expression import CONTENT_SQL, STRIPPED_SQL, TRANSCRIPT_EXPRESSION_SQL, drop_comments, rescaled_lines
from locusframe.operators.intervals import DEFAULT_BIN_SIZE, overlap_pairs
from locusframe.operators.junctions import SPLICE_JUNCTIONS_SQL, splice_junctions
from locusframe.operators.ordering import number_rows

SOURCE = "locusframe"


def _features(lines: DataFrame, feature: str) -> DataFrame:
    """Lines of one feature with their fields; ``start`` and ``end`` keep GTF's 1-based inclusive form."""
    stripped = G.strip("line")
    kept = lines.filter(~stripped.startswith("#") & (G.field(stripped, 2) == feature))
    return kept.withColumns(
        {
            "transcript_id": G.attribute_text("line", "transcript_id"),
            "contig": G.field(stripped, 0),
            "start": G.field(stripped, 3).try_cast("bigint"),
            "end": G.field(stripped, 4).try_cast("bigint"),
            "strand": G.field(stripped, 6),
        }
    )


def transcript_lines(gtf_lines: DataFrame) -> DataFrame:
    """``shard_id, line_no, transcript_id, contig, strand, start, end`` of every transcript line."""
    rows = _features(drop_comments(gtf_lines), "transcript")
    return rows.select("shard_id", "line_no", "transcript_id", "contig", "strand", "start", "end")


def expressed_transcripts(gtf_lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """:func:`transcript_lines` with whole-sample ``fpkm`` and ``tpm``, null where a line has none."""
    rows = _features(rescaled_lines(gtf_lines, sizes), "transcript")
    values = [F.col("fpkm_new").alias("fpkm"), F.col("tpm_new").alias("tpm")]
    return rows.select("shard_id", "line_no", "transcript_id", "contig", "strand", "start", "end", *values)


def transcript_exons(gtf_lines: DataFrame) -> DataFrame:
    """``shard_id, transcript_id, start, end`` of every exon with an id, each distinct exon once."""
    exons = _features(drop_comments(gtf_lines), "exon").filter("transcript_id IS NOT NULL AND start <= end")
    return exons.select("shard_id", "transcript_id", "start", "end").distinct()


def transcript_introns(exons: DataFrame) -> DataFrame:
    """``shard_id, transcript_id, intron_start, intron_end`` (0-based, half-open): gaps between merged exons.

    Exons that overlap or touch are one.  A window over a transcript's exons
    keeps the greatest end so far; nothing is collected.
    """
    before = Window.partitionBy("shard_id", "transcript_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return (
        exons.withColumn("intron_start", F.max("end").over(before))
        .withColumn("intron_end", F.col("start") - 1)
        .filter("intron_end > intron_start")
        .select("shard_id", "transcript_id", "intron_start", "intron_end")
    )


def read_support(gtf_lines: DataFrame, alignments: DataFrame) -> DataFrame:
    """Per transcript line: ``n_introns``, ``n_supported`` and ``min_support``.

    A mapped row supports an intron that one of its CIGAR ``N`` operations skips
    exactly, on the transcript's contig.  Reads are first counted per distinct
    junction, so what is joined grows with the junctions and not with the depth.
    ``min_support`` is null for a transcript without introns.
    """
    junctions = splice_junctions(alignments).select("contig", "intron_start", "intron_end", "n_alignments")
    introns = transcript_introns(transcript_exons(gtf_lines))
    return (
        transcript_lines(gtf_lines)
        .select("shard_id", "line_no", "transcript_id", "contig")
        .join(introns, ["shard_id", "transcript_id"], "left")
        .join(junctions, ["contig", "intron_start", "intron_end"], "left")
        .groupBy("shard_id", "line_no", "transcript_id")
        .agg(
            F.count("intron_start").alias("n_introns"),
            F.count("n_alignments").alias("n_supported"),
            F.min(F.when(F.col("intron_start").isNotNull(), F.coalesce("n_alignments", F.lit(0)))).cast("bigint").alias("min_support"),
        )
    )


def _exon_text(exons: Column) -> Column:
    pairs = F.transform(exons, lambda e: F.concat_ws("-", e["start"].cast("string"), e["end"].cast("string")))
    return F.array_join(pairs, ",")


def transcript_catalog(gtf_lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row for each distinct transcript of all shards, under a new id.

    Transcripts are the same when contig, strand and exons are equal.  ``exons``
    is the text of their exons, such as ``11-20,31-45``; a transcript without
    exon lines is its own one exon.  ``n_transcripts`` and ``n_shards`` count what
    a row stands for; ``fpkm`` and ``tpm`` are sums.  ``catalog_id`` is ``T`` and
    a number from 1 in the order of contig, start, end, strand and exons, so it
    doesn't depend on the order of lines.
    """
    exons = transcript_exons(gtf_lines).groupBy("shard_id", "transcript_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("exons")
    )
    rows = expressed_transcripts(gtf_lines, sizes).join(exons, ["shard_id", "transcript_id"], "left")
    rows = rows.withColumn("exons", F.coalesce("exons", F.array(F.struct("start", "end"))))
    # Copies within a shard are added up first: a transcript that all shards share has one row for each of them.
    shards = rows.groupBy("contig", "strand", "exons", "shard_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fpkm").alias("fpkm"), F.sum("tpm").alias("tpm")
    )
    distinct = shards.groupBy("contig", "strand", "exons").agg(
        F.sum("n").alias("n_transcripts"),
        F.count(F.lit(1)).alias("n_shards"),
        F.coalesce(F.sum("fpkm"), F.lit(0.0)).alias("fpkm"),
        F.coalesce(F.sum("tpm"), F.lit(0.0)).alias("tpm"),
    )
    place = [F.col("contig"), F.col("exons")[0]["start"], F.array_max(F.col("exons.end")), F.col("strand"), F.col("exons")]
    return number_rows(distinct, place, rank_col="number").select(
        F.concat(F.lit("T"), F.col("number").cast("string")).alias("catalog_id"),
        "contig",
        "strand",
        _exon_text(F.col("exons")).alias("exons"),
        "n_transcripts",
        "n_shards",
        "fpkm",
        "tpm",
    )


def catalog_gtf(catalog: DataFrame) -> DataFrame:
    """The catalogue as GTF lines ``(shard_id, line_no, line)``, each transcript before its exons.

    ``shard_id`` is the transcript's number in the catalogue, so the lines can be
    written with :func:`locusframe.operators.quantify.write_gtf`.
    """
    number = F.substring("catalog_id", 2, 20).cast("bigint")
    exons = F.transform(F.split("exons", ","), lambda e: F.transform(F.split(e, "-"), lambda x: x.cast("bigint")))
    rows = catalog.withColumn("_exons", exons)
    whole = F.array(F.array(F.array_min(F.transform("_exons", lambda e: e[0])), F.array_max(F.transform("_exons", lambda e: e[1]))))
    lines = rows.select("*", F.posexplode(F.concat(whole, "_exons")).alias("_at", "_span"))
    ids = F.format_string('gene_id "%s"; transcript_id "%s.1";', "catalog_id", "catalog_id")
    values = F.concat(F.lit(' FPKM "'), G.format_six(F.col("fpkm")), F.lit('"; TPM "'), G.format_six(F.col("tpm")), F.lit('";'))
    numbered = F.format_string(' exon_number "%d";', F.col("_at"))
    return lines.select(
        number.alias("shard_id"),
        F.col("_at").cast("bigint").alias("line_no"),
        F.concat_ws(
            "\t",
            "contig",
            F.lit(SOURCE),
            F.when(F.col("_at") == 0, "transcript").otherwise("exon"),
            F.col("_span")[0].cast("string"),
            F.col("_span")[1].cast("string"),
            F.lit("."),
            F.coalesce("strand", F.lit(".")),
            F.lit("."),
            F.concat(ids, F.when(F.col("_at") == 0, values).otherwise(numbered)),
        ).alias("line"),
    )


def region_expression(gtf_lines: DataFrame, sizes: DataFrame, regions: DataFrame, bin_size: int = DEFAULT_BIN_SIZE) -> DataFrame:
    """Per region: ``region_id, name, n_transcripts, fpkm, tpm`` of the transcripts with an exon in it.

    Contigs have to be equal and strands must not contradict: they are equal, or
    one is ``.`` or null.  A transcript counts once, however many of its exons
    share bases with the region.  Every region has a row.
    """
    transcripts = expressed_transcripts(gtf_lines, sizes).drop("start", "end")
    exons = transcripts.join(transcript_exons(gtf_lines), ["shard_id", "transcript_id"]).select(
        "shard_id",
        "line_no",
        "contig",
        F.nullif("strand", F.lit(".")).alias("_strand"),
        "fpkm",
        "tpm",
        (F.col("start") - 1).alias("ref_start"),
        F.col("end").alias("ref_end"),
    )
    spans = regions.select("region_id", "contig", "region_start", "region_end", F.nullif("strand", F.lit(".")).alias("_region_strand"))
    pairs = overlap_pairs(exons, spans, bin_size, region_cols=("region_id", "_region_strand"))
    agree = F.coalesce(F.col("_strand") == F.col("_region_strand"), F.lit(True))
    once = pairs.filter(agree).groupBy("region_id", "shard_id", "line_no").agg(F.first("fpkm").alias("fpkm"), F.first("tpm").alias("tpm"))
    sums = once.groupBy("region_id").agg(F.count(F.lit(1)).alias("n_transcripts"), F.sum("fpkm").alias("fpkm"), F.sum("tpm").alias("tpm"))
    return regions.select("region_id", "name").join(sums, "region_id", "left").select(
        "region_id",
        "name",
        F.coalesce("n_transcripts", F.lit(0)).cast("bigint").alias("n_transcripts"),
        F.coalesce("fpkm", F.lit(0.0)).alias("fpkm"),
        F.coalesce("tpm", F.lit(0.0)).alias("tpm"),
    )


# Reference SQL (DuckDB): transcripts, their exons and what is joined to them.
_MODELS_SQL = f"""
g AS (
  SELECT shard_id, line_no, string_split({STRIPPED_SQL}, chr(9)) AS f,
         CASE WHEN regexp_matches(line, '(^|[\\s;])transcript_id\\s+"')
              THEN regexp_extract(line, '(^|[\\s;])transcript_id\\s+"([^"]*)"', 2) END AS transcript_id
  FROM gtf_lines WHERE {CONTENT_SQL}),
t AS (
  SELECT shard_id, line_no, transcript_id, f[1] AS contig, f[7] AS strand,
         TRY_CAST(f[4] AS BIGINT) AS s, TRY_CAST(f[5] AS BIGINT) AS e
  FROM g WHERE f[3] = 'transcript'),
x AS (
  SELECT DISTINCT shard_id, transcript_id, TRY_CAST(f[4] AS BIGINT) AS s, TRY_CAST(f[5] AS BIGINT) AS e
  FROM g WHERE f[3] = 'exon' AND transcript_id IS NOT NULL)
"""

TRANSCRIPT_READ_SUPPORT_SQL = f"""
WITH {_MODELS_SQL},
j AS ({SPLICE_JUNCTIONS_SQL}),
m AS (
  SELECT *, max(e) OVER (PARTITION BY shard_id, transcript_id ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM x),
i AS (SELECT shard_id, transcript_id, before AS a, s - 1 AS b FROM m WHERE s > before + 1)
SELECT t.shard_id, t.line_no, t.transcript_id, count(i.a) AS n_introns, count(j.n_alignments) AS n_supported,
       min(CASE WHEN i.a IS NOT NULL THEN coalesce(j.n_alignments, 0) END) AS min_support
FROM t LEFT JOIN i ON i.shard_id = t.shard_id AND i.transcript_id = t.transcript_id
LEFT JOIN j ON j.contig = t.contig AND j.intron_start = i.a AND j.intron_end = i.b
GROUP BY t.shard_id, t.line_no, t.transcript_id
"""

TRANSCRIPT_CATALOG_SQL = f"""
WITH {_MODELS_SQL},
v AS ({TRANSCRIPT_EXPRESSION_SQL}),
e AS (SELECT shard_id, transcript_id, string_agg(s || '-' || e, ',' ORDER BY s, e) AS exons FROM x GROUP BY ALL)
SELECT t.contig, t.strand, coalesce(e.exons, t.s || '-' || t.e) AS exons, count(*) AS n_transcripts,
       count(DISTINCT t.shard_id) AS n_shards, coalesce(sum(v.fpkm), 0.0) AS fpkm, coalesce(sum(v.tpm), 0.0) AS tpm
FROM t JOIN v ON v.shard_id = t.shard_id AND v.line_no = t.line_no
LEFT JOIN e ON e.shard_id = t.shard_id AND e.transcript_id = t.transcript_id
GROUP BY ALL
"""

REGION_EXPRESSION_SQL = f"""
WITH {_MODELS_SQL},
v AS ({TRANSCRIPT_EXPRESSION_SQL}),
p AS (
  SELECT DISTINCT r.region_id, t.shard_id, t.line_no
  FROM t JOIN x ON x.shard_id = t.shard_id AND x.transcript_id = t.transcript_id
  JOIN regions r ON r.contig = t.contig AND r.region_end > r.region_start AND x.s - 1 < r.region_end AND x.e > r.region_start
   AND (r.strand = t.strand OR r.strand IS NULL OR t.strand IS NULL OR r.strand = '.' OR t.strand = '.'))
SELECT r.region_id, r.name, count(p.line_no) AS n_transcripts, coalesce(sum(v.fpkm), 0.0) AS fpkm, coalesce(sum(v.tpm), 0.0) AS tpm
FROM regions r LEFT JOIN p ON p.region_id = r.region_id
LEFT JOIN v ON v.shard_id = p.shard_id AND v.line_no = p.line_no
GROUP BY r.region_id, r.name
"""
