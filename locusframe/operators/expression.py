"""Merging per-shard assembler output into whole-sample expression values.

Each shard is assembled on its own, so its FPKM and TPM are relative to that
shard.  With ``size_s`` the primary mapped reads of shard ``s`` and
``N = sum(size)`` over all shards (empty shards included):

* ``FPKM' = FPKM * size_s / N``
* ``mass_s = size_s * sum(FPKM over the shard's lines)``
* ``TPM'  = TPM * mass_s / sum(mass)``

Both are 0 when ``N`` or the total mass is 0.  Each attribute is rescaled on
its own row.  The per-shard tables have one row per shard; they are
broadcast only after the shard table is checked to be small, otherwise the
join shuffles and adaptive execution splits the hot shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusframe.functions import gtf as G

MAX_BROADCAST_SHARDS = 200_000


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def shard_table_is_small(sizes: DataFrame, limit: int = MAX_BROADCAST_SHARDS) -> bool:
    """True when the shard table has at most ``limit`` rows (checked with one small job)."""
    return sizes.limit(limit + 1).count() <= limit


def drop_comments(gtf_lines: DataFrame) -> DataFrame:
    """Rows whose line is not blank after stripping and does not start with ``#``; lines unchanged."""
    return gtf_lines.filter(G.is_content_line("line"))


def extract_expression(gtf_lines: DataFrame) -> DataFrame:
    """``fpkm`` and ``tpm`` of every row; null when absent, not a number, or on comment and blank lines."""
    content = G.is_content_line("line")
    return gtf_lines.select(
        "shard_id",
        "line_no",
        F.when(content, G.fpkm("line")).alias("fpkm"),
        F.when(content, G.tpm("line")).alias("tpm"),
    )


def _checked_size(size: Column, shard_id: Column) -> Column:
    message = F.concat(F.lit("no size for shard "), shard_id.cast("string"))
    return F.when(size.isNull(), F.raise_error(message)).otherwise(size)


def attach_shard_sizes(gtf_lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every line with its shard's ``size`` and ``total_size`` over all shards.

    A line whose shard has no size row fails the job with a clear message.
    """
    small = shard_table_is_small(sizes)
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).cast("bigint")).scalar()
    joined = gtf_lines.join(_maybe_broadcast(sizes.select("shard_id", "size"), small), "shard_id", "left")
    return joined.select(
        "shard_id",
        "line_no",
        "line",
        _checked_size(F.col("size"), F.col("shard_id")).cast("bigint").alias("size"),
        total.alias("total_size"),
    )


def shard_factors(lines: DataFrame, sizes: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Per shard of ``sizes``: ``size, fpkm_sum, mass, tpm_factor``; plus ``N`` and total mass.

    ``lines`` holds all lines, comments included: a shard without a size is an
    error whatever it printed.
    """
    fpkm_sums = lines.groupBy("shard_id").agg(F.sum("_fpkm").alias("_fpkm_sum"))
    factors = sizes.select("shard_id", "size").join(fpkm_sums, "shard_id", "full_outer").select(
        "shard_id",
        _checked_size(F.col("size"), F.col("shard_id")).alias("size"),
        F.coalesce("_fpkm_sum", F.lit(0.0)).alias("fpkm_sum"),
    )
    factors = factors.withColumn("mass", F.col("size").cast("double") * F.col("fpkm_sum"))
    total_size = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).cast("bigint")).scalar()
    total_mass = factors.agg(F.coalesce(F.sum("mass"), F.lit(0.0))).scalar()
    factors = factors.withColumn(
        "tpm_factor", F.when(total_mass == 0, F.lit(0.0)).otherwise(F.col("mass") / total_mass)
    )
    return factors, total_size, total_mass


def _with_values(gtf_lines: DataFrame) -> DataFrame:
    """Every line with its FPKM and TPM, null on comments and blank lines."""
    content = G.is_content_line("line")
    return gtf_lines.withColumn("_fpkm", F.when(content, G.fpkm("line"))).withColumn("_tpm", F.when(content, G.tpm("line")))


def shard_expression_mass(gtf_lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per shard of ``sizes``: ``size, fpkm_sum, mass, tpm_factor``."""
    factors, _, _ = shard_factors(_with_values(gtf_lines), sizes)
    return factors.select("shard_id", "size", "fpkm_sum", "mass", "tpm_factor")


def rescaled_lines(gtf_lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Content lines with ``_fpkm, _tpm`` (shard-local) and ``fpkm_new, tpm_new`` (whole-sample)."""
    small = shard_table_is_small(sizes)
    lines = _with_values(gtf_lines)
    factors, total_size, _ = shard_factors(lines, sizes)
    joined = drop_comments(lines).join(
        _maybe_broadcast(factors.select("shard_id", "size", "tpm_factor"), small), "shard_id", "left"
    )
    size = _checked_size(F.col("size"), F.col("shard_id"))
    return joined.withColumn("_size", size).select(
        "shard_id",
        "line_no",
        "line",
        "_fpkm",
        "_tpm",
        "_size",
        F.when(
            F.col("_fpkm").isNotNull(),
            F.when(total_size == 0, F.lit(0.0)).otherwise(F.col("_fpkm") * F.col("_size") / total_size),
        ).alias("fpkm_new"),
        F.when(F.col("_tpm").isNotNull(), F.col("_tpm") * F.col("tpm_factor")).alias("tpm_new"),
    )


def rescale_expression(gtf_lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Whole-sample ``fpkm_new`` and ``tpm_new`` of every line carrying FPKM or TPM."""
    return (
        rescaled_lines(gtf_lines, sizes)
        .filter(F.col("_fpkm").isNotNull() | F.col("_tpm").isNotNull())
        .select("shard_id", "line_no", "fpkm_new", "tpm_new")
    )


def rewrite_lines(lines: DataFrame, fpkm_new: Column, tpm_new: Column) -> DataFrame:
    """Strip each line and write ``fpkm_new``/``tpm_new`` into its FPKM/TPM attributes."""
    return lines.select("shard_id", "line_no", G.rewrite_expression("line", fpkm_new, tpm_new).alias("line"))


def merge_gtfs(gtf_lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Concatenated shard outputs with whole-sample FPKM and TPM, comments and blanks dropped.

    Lines are stripped; all other text, exon lines included, is unchanged; ids
    that repeat across shards are kept apart by ``shard_id``.
    """
    rescaled = rescaled_lines(gtf_lines, sizes)
    line = F.when(
        F.col("_size").isNotNull(),
        G.rewrite_expression("line", F.col("fpkm_new"), F.col("tpm_new")),
    )
    return rescaled.select("shard_id", "line_no", line.alias("line"))


def transcript_expression(gtf_lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Whole-sample expression of each transcript line, with its gene and transcript ids."""
    rescaled = rescaled_lines(gtf_lines, sizes)
    stripped = G.strip("line")
    is_transcript = (~stripped.startswith("#")) & (G.field(stripped, 2) == "transcript")
    return rescaled.filter(is_transcript).select(
        "shard_id",
        "line_no",
        G.attribute_text("line", "gene_id").alias("gene_id"),
        G.attribute_text("line", "transcript_id").alias("transcript_id"),
        F.col("fpkm_new").alias("fpkm"),
        F.col("tpm_new").alias("tpm"),
    )


def gtf_shard_report(gtf_lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per shard in either table: size and counts of line kinds, to spot odd shards."""
    stripped = G.strip("line")
    feature = G.field(stripped, 2)
    fpkm_only = G.has_attribute("line", "FPKM") & ~G.has_attribute("line", "TPM")
    stats = gtf_lines.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(G.starts_with_hash("line")).alias("n_comments"),
        F.count_if(stripped == "").alias("n_blank"),
        F.count_if(F.coalesce(feature == "transcript", F.lit(False))).alias("n_transcripts"),
        F.count_if(F.coalesce(feature == "exon", F.lit(False))).alias("n_exons"),
        F.count_if(fpkm_only).alias("n_fpkm_only"),
        F.coalesce(F.sum(G.fpkm("line")), F.lit(0.0)).alias("fpkm_sum"),
    )
    joined = sizes.select("shard_id", "size").join(stats, "shard_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "shard_id",
        "size",
        *[F.coalesce(c, zero).alias(c) for c in ["n_lines", "n_comments", "n_blank", "n_transcripts", "n_exons", "n_fpkm_only"]],
        F.coalesce("fpkm_sum", F.lit(0.0)).alias("fpkm_sum"),
    )


def parse_gtf(gtf_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed features and a quarantine of lines with fewer than nine fields.

    Lines blank after stripping or whose first non-blank character is ``#``
    give no row.  Coordinates keep GTF's 1-based inclusive convention.
    """
    stripped = G.strip("line")
    kept = gtf_lines.filter((stripped != "") & ~stripped.startswith("#")).withColumn(
        "_fields", F.split(G.strip("line"), "\t")
    )
    n = F.size("_fields")
    quarantine = kept.filter(n < 9).select(
        "shard_id", "line_no", "line", F.lit("fields").alias("reason")
    )
    good = kept.filter(n >= 9)

    def f(i: int) -> Column:
        return F.col("_fields")[i]

    attrs_text = F.array_join(F.slice("_fields", F.lit(9), F.size("_fields")), "\t")
    features = good.select(
        "shard_id",
        "line_no",
        f(0).alias("contig"),
        f(1).alias("source"),
        f(2).alias("feature"),
        f(3).try_cast("bigint").alias("start"),
        f(4).try_cast("bigint").alias("end"),
        F.when(f(5) != ".", G.parse_number(f(5))).alias("score"),
        f(6).alias("strand"),
        f(7).alias("frame"),
        G.attributes(attrs_text).alias("attributes"),
        G.fpkm(attrs_text).alias("fpkm"),
        G.tpm(attrs_text).alias("tpm"),
    )
    return features, quarantine


# Reference SQL (DuckDB).  Attribute values: the key must start the field or
# follow a blank or ';', so ref_FPKM never matches.
_FPKM_SQL = (
    "CASE WHEN regexp_matches(regexp_extract(line, '(^|[\\s;])FPKM\\s+\"([^\"]*)\"', 2), "
    "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN CAST(regexp_extract(line, '(^|[\\s;])FPKM\\s+\"([^\"]*)\"', 2) AS DOUBLE) END"
)
_TPM_SQL = _FPKM_SQL.replace("FPKM", "TPM")
CONTENT_SQL = "trim(line, ' \t\r\n\x0b\x0c') <> '' AND NOT starts_with(line, '#')"

EXPRESSION_EXTRACT_SQL = f"""
SELECT shard_id, line_no,
       CASE WHEN {CONTENT_SQL} THEN {_FPKM_SQL} END AS fpkm,
       CASE WHEN {CONTENT_SQL} THEN {_TPM_SQL} END AS tpm
FROM gtf_lines
"""

GTF_COMMENT_DROP_SQL = f"SELECT shard_id, line_no, line FROM gtf_lines WHERE {CONTENT_SQL}"

SHARD_EXPRESSION_MASS_SQL = f"""
WITH c AS (SELECT shard_id, {_FPKM_SQL} AS fpkm FROM gtf_lines WHERE {CONTENT_SQL}),
f AS (SELECT shard_id, sum(fpkm) AS s FROM c GROUP BY shard_id),
m AS (SELECT z.shard_id, z.size, coalesce(f.s, 0.0) AS fpkm_sum, z.size * coalesce(f.s, 0.0) AS mass
      FROM shard_sizes z LEFT JOIN f ON f.shard_id = z.shard_id)
SELECT shard_id, size, fpkm_sum, mass,
       CASE WHEN (SELECT sum(mass) FROM m) = 0 THEN 0.0 ELSE mass / (SELECT sum(mass) FROM m) END AS tpm_factor
FROM m
"""

EXPRESSION_RESCALE_SQL = f"""
WITH mass AS ({SHARD_EXPRESSION_MASS_SQL}),
c AS (SELECT shard_id, line_no, {_FPKM_SQL} AS fpkm, {_TPM_SQL} AS tpm FROM gtf_lines WHERE {CONTENT_SQL}),
n AS (SELECT sum(size) AS total FROM shard_sizes)
SELECT c.shard_id, c.line_no,
       CASE WHEN c.fpkm IS NULL THEN NULL WHEN n.total = 0 THEN 0.0 ELSE c.fpkm * m.size / n.total END AS fpkm_new,
       c.tpm * m.tpm_factor AS tpm_new
FROM c JOIN mass m ON m.shard_id = c.shard_id, n
WHERE c.fpkm IS NOT NULL OR c.tpm IS NOT NULL
"""

ATTACH_SHARD_SIZES_SQL = """
SELECT g.shard_id, g.line_no, g.line, s.size, (SELECT CAST(sum(size) AS BIGINT) FROM shard_sizes) AS total_size
FROM gtf_lines g JOIN shard_sizes s ON s.shard_id = g.shard_id
"""

TRANSCRIPT_EXPRESSION_SQL = f"""
WITH r AS ({EXPRESSION_RESCALE_SQL.replace("WHERE c.fpkm IS NOT NULL OR c.tpm IS NOT NULL", "")}),
t AS (SELECT shard_id, line_no, line FROM gtf_lines
      WHERE {CONTENT_SQL} AND NOT starts_with(trim(line, ' \t\r\n\x0b\x0c'), '#')
        AND split_part(trim(line, ' \t\r\n\x0b\x0c'), '\t', 3) = 'transcript')
SELECT t.shard_id, t.line_no,
       CASE WHEN regexp_matches(t.line, '(^|[\\s;])gene_id\\s+"')
            THEN regexp_extract(t.line, '(^|[\\s;])gene_id\\s+"([^"]*)"', 2) END AS gene_id,
       CASE WHEN regexp_matches(t.line, '(^|[\\s;])transcript_id\\s+"')
            THEN regexp_extract(t.line, '(^|[\\s;])transcript_id\\s+"([^"]*)"', 2) END AS transcript_id,
       r.fpkm_new AS fpkm, r.tpm_new AS tpm
FROM t JOIN r ON r.shard_id = t.shard_id AND r.line_no = t.line_no
"""

STRIPPED_SQL = "regexp_replace(line, '^\\s+|\\s+$', '', 'g')"


def _replace_sql(text: str, key: str, value: str) -> str:
    pattern = f"((?:^|[\\s;]){key}\\s+\")[^\"]*\""
    return (
        f"CASE WHEN {value} IS NOT NULL AND regexp_matches({text}, '{pattern}') "
        f"THEN regexp_replace({text}, '{pattern}', '\\1' || printf('%.6f', round_even({value}, 6)) || '\"') "
        f"ELSE {text} END"
    )


GTF_MERGE_SQL = f"""
WITH r AS ({EXPRESSION_RESCALE_SQL.replace("WHERE c.fpkm IS NOT NULL OR c.tpm IS NOT NULL", "")}),
s AS (SELECT g.shard_id, g.line_no, {STRIPPED_SQL} AS line, r.fpkm_new, r.tpm_new
      FROM gtf_lines g JOIN r ON r.shard_id = g.shard_id AND r.line_no = g.line_no),
f AS (SELECT shard_id, line_no, {_replace_sql("line", "FPKM", "fpkm_new")} AS line, tpm_new FROM s)
SELECT shard_id, line_no, {_replace_sql("line", "TPM", "tpm_new")} AS line FROM f
"""

GTF_WRITE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY shard_id, line_no) AS BIGINT) AS ord, line FROM ({GTF_MERGE_SQL})
"""

GTF_SHARD_REPORT_SQL = f"""
WITH g AS (
  SELECT shard_id, line, {STRIPPED_SQL} AS st,
         {_FPKM_SQL} AS fpkm,
         regexp_matches(line, '(^|[\\s;])FPKM\\s+"([^"]*)"') AS has_f,
         regexp_matches(line, '(^|[\\s;])TPM\\s+"([^"]*)"') AS has_t
  FROM gtf_lines),
a AS (
  SELECT shard_id, count(*) AS n_lines, count_if(starts_with(line, '#')) AS n_comments, count_if(st = '') AS n_blank,
         count_if(split_part(st, chr(9), 3) = 'transcript') AS n_transcripts,
         count_if(split_part(st, chr(9), 3) = 'exon') AS n_exons,
         count_if(has_f AND NOT has_t) AS n_fpkm_only, coalesce(sum(fpkm), 0.0) AS fpkm_sum
  FROM g GROUP BY shard_id)
SELECT coalesce(s.shard_id, a.shard_id) AS shard_id, s.size,
       CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines, CAST(coalesce(n_comments, 0) AS BIGINT) AS n_comments,
       CAST(coalesce(n_blank, 0) AS BIGINT) AS n_blank, CAST(coalesce(n_transcripts, 0) AS BIGINT) AS n_transcripts,
       CAST(coalesce(n_exons, 0) AS BIGINT) AS n_exons, CAST(coalesce(n_fpkm_only, 0) AS BIGINT) AS n_fpkm_only,
       coalesce(fpkm_sum, 0.0) AS fpkm_sum
FROM shard_sizes s FULL OUTER JOIN a ON a.shard_id = s.shard_id
"""

GTF_PARSE_SQL = f"""
WITH s AS (SELECT shard_id, line_no, {STRIPPED_SQL} AS st FROM gtf_lines),
k AS (SELECT *, string_split(st, chr(9)) AS f, regexp_extract(st, '^(?:[^\\t]*\\t){{8}}(.*)$', 1) AS attrs
      FROM s WHERE st <> '' AND NOT starts_with(st, '#'))
SELECT shard_id, line_no, f[1] AS contig, f[2] AS source, f[3] AS feature,
       TRY_CAST(f[4] AS BIGINT) AS start, TRY_CAST(f[5] AS BIGINT) AS "end",
       CASE WHEN f[6] <> '.' AND regexp_full_match(f[6], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(f[6] AS DOUBLE) END AS score,
       f[7] AS strand, f[8] AS frame,
       list_transform(list_zip(regexp_extract_all(attrs, '([^\\s;"]+)\\s+"([^"]*)"', 1),
                               regexp_extract_all(attrs, '([^\\s;"]+)\\s+"([^"]*)"', 2)),
                      lambda p: {{'key': p[1], 'value': p[2]}}) AS attributes,
       {_FPKM_SQL.replace('line', 'attrs')} AS fpkm,
       {_TPM_SQL.replace('line', 'attrs')} AS tpm
FROM k WHERE len(f) >= 9
"""
