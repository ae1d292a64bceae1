"""Merging SAM text files into one, headers included.

Files of several lanes repeat most header lines and may use one id for different
read groups or programs.  The merged header keeps each contig and each other line
once; where different ``@RG`` or ``@PG`` lines share an id, the later ones get a
new one, which their files' records and program chains then use too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusframe.operators.ordering import number_rows
from locusframe.sources.sam_text import SAM_HEADER_HD, classify_sam_lines

# Most contigs, or files with new ids, that are broadcast to the records; beyond it both sides are shuffled.
MAX_BROADCAST_ROWS = 100_000
# Header lines whose ids are kept apart.
RENAMED = ("@RG", "@PG")


def _tag(fields: Column, name: str) -> Column:
    """Value of the first field ``name:value``; null when absent."""
    found = F.try_element_at(F.filter(fields, lambda f: f.startswith(f"{name}:")), F.lit(1))
    return F.substring(found, len(name) + 2, 1 << 30)


def _with_tag(fields: Column, name: str, value: Column) -> Column:
    """The fields with ``value`` in every field ``name:...``; unchanged where ``value`` is null."""
    return F.transform(fields, lambda f: F.when(f.startswith(f"{name}:") & value.isNotNull(), F.concat(F.lit(f"{name}:"), value)).otherwise(f))


def _contig_lines(header: DataFrame) -> DataFrame:
    """The first ``@SQ`` line of each contig with its place; contigs with two lengths are an error."""
    sq = header.filter("_type = '@SQ'").withColumns({"contig": _tag(F.col("_fields"), "SN"), "_length": _tag(F.col("_fields"), "LN")})
    length = F.coalesce(F.col("_length").try_cast("bigint").cast("string"), F.col("_length"))
    first = sq.groupBy("contig").agg(
        F.min_by("_line", "_at").alias("line"), F.min("_at").alias("_at"), F.min(length).alias("_least"), F.max(length).alias("_most")
    )
    message = F.concat(F.lit("files disagree on the length of contig "), F.col("contig"))
    line = F.when(F.col("_least") != F.col("_most"), F.raise_error(message)).otherwise(F.col("line"))
    order = Window.orderBy("_at")  # one row per contig
    return first.select("contig", line.alias("line"), F.row_number().over(order).alias("_place"))


def _new_ids(header: DataFrame) -> DataFrame:
    """``_type, _id, _line, _new``: the id that each distinct ``@RG`` and ``@PG`` line gets.

    The first line of an id keeps it, later ones get ``-2``, ``-3`` and so on; an
    id that another line has from the start is passed over.
    """
    lines = header.filter(F.col("_type").isin(*RENAMED)).withColumn("_id", _tag(F.col("_fields"), "ID")).filter("_id IS NOT NULL")
    lines = lines.groupBy("_type", "_id", "_line").agg(F.min("_at").alias("_at"))
    numbered = lines.withColumn("_n", F.row_number().over(Window.partitionBy("_type", "_id").orderBy("_at")))
    parts = F.regexp_extract("_id", r"^(.*)-([0-9]{1,9})$", 1), F.regexp_extract("_id", r"^(.*)-([0-9]{1,9})$", 2).try_cast("int")
    taken = lines.select("_type", parts[0].alias("_base"), parts[1].alias("_k")).filter("_k >= 2")
    taken = taken.groupBy("_type", F.col("_base").alias("_id")).agg(F.array_sort(F.collect_set("_k")).alias("_taken"))
    free = F.aggregate(F.coalesce("_taken", F.array().cast("array<int>")), F.col("_n"), lambda n, k: F.when(k <= n, n + 1).otherwise(n))
    new = F.when(F.col("_n") == 1, F.col("_id")).otherwise(F.concat_ws("-", "_id", free.cast("string")))
    return numbered.join(taken, ["_type", "_id"], "left").select("_type", "_id", "_line", new.alias("_new"))


def _renamed(header: DataFrame, new_ids: DataFrame) -> DataFrame:
    """``file_name, RG, PG``: maps from old to new ids of the files in which any id changes."""
    own = header.withColumn("_id", _tag(F.col("_fields"), "ID")).join(new_ids, ["_type", "_id", "_line"])
    own = own.groupBy("file_name", "_type", "_id").agg(F.min_by("_new", "_at").alias("_new")).filter("_new != _id")
    maps = [
        F.map_from_entries(F.collect_list(F.when(F.col("_type") == f"@{kind}", F.struct("_id", "_new")))).alias(kind) for kind in ("RG", "PG")
    ]
    return own.groupBy("file_name").agg(*maps)


def _small(table: DataFrame) -> DataFrame:
    """``table`` hinted for broadcast when it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return F.broadcast(table) if table.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS else table


#: What the lines of the merged file are ordered by, besides their text.
_ORDER = {"_place": "bigint", "_at": "struct<file_name:string,line_no:bigint>", "_pos": "bigint", "_copy": "bigint"}


def _part(number: int, rows: DataFrame, line: Column, **given: str) -> DataFrame:
    """One part of the merged file; order columns that it lacks are null."""
    keys = [(F.col(given[name]) if name in given else F.lit(None)).cast(kind).alias(name) for name, kind in _ORDER.items()]
    return rows.select(F.lit(number).alias("_part"), *keys, line.alias("line"))


def merge_sam_lines(sam_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(merged, quarantine)`` of SAM text ``(file_name, line_no, line)``.

    ``merged`` has ``line_no`` from 1 and ``line``: ``@HD`` for coordinate order,
    an ``@SQ`` line for each contig, the other header lines by first appearance,
    then all valid records by contig, position and text; records that repeat stay.
    "First" is by file name, then line number.  ``quarantine`` has ``file_name,
    line_no, reason`` of lines that are neither header nor record nor blank.
    White space that ends a line is dropped.  A ``PP`` field follows the ids of the
    file in which its line appears first.

    The header is reduced to distinct lines before any of it is ordered.  Records
    are range-partitioned by their place in the file, copies of a record included.
    """
    lines = classify_sam_lines(sam_lines).withColumn("_line", F.array_join("_fields", "\t"))
    header = lines.filter("_kind = 'header'").select(
        "file_name", F.struct("file_name", "line_no").alias("_at"), F.substring("line", 1, 3).alias("_type"), "_fields", "_line"
    )
    contigs = _contig_lines(header)
    new_ids = _new_ids(header)
    renamed = _small(_renamed(header, new_ids))

    others = header.filter(~F.col("_type").isin("@HD", "@SQ")).groupBy("_type", "_line").agg(F.min("_at").alias("_at"))
    others = others.join(new_ids.drop("_id"), ["_type", "_line"], "left").withColumn("file_name", F.col("_at.file_name"))
    others = others.join(renamed, "file_name", "left")
    fields = F.split("_line", "\t")
    chained = _with_tag(fields, "PP", F.try_element_at("PG", _tag(fields, "PP")))
    fields = F.when(F.col("_type") == "@PG", chained).otherwise(fields)
    fields = F.when(F.col("_new").isNotNull(), _with_tag(fields, "ID", F.col("_new"))).otherwise(fields)

    records = lines.filter("_kind = 'record'").withColumn("_copy", F.monotonically_increasing_id())
    records = records.withColumn("contig", F.col("_fields")[2]).withColumn("_pos", F.col("_fields")[3].try_cast("bigint"))
    records = records.join(renamed, "file_name", "left").join(_small(contigs.select("contig", "_place")), "contig", "left")
    tags = F.slice("_fields", F.lit(12), F.size("_fields"))
    for kind in ("RG", "PG"):
        tags = _with_tag(tags, f"{kind}:Z", F.try_element_at(kind, _tag(tags, f"{kind}:Z")))

    parts = [
        _part(0, sam_lines.sparkSession.range(1), F.lit(SAM_HEADER_HD)),
        _part(1, contigs, F.col("line"), _place="_place"),
        _part(2, others, F.array_join(fields, "\t"), _at="_at"),
        _part(3, records, F.array_join(F.concat(F.slice("_fields", 1, 11), tags), "\t"), _place="_place", _pos="_pos", _copy="_copy"),
    ]
    order = [F.col(c).asc_nulls_last() for c in ("_part", "_place", "_at", "_pos", "line", "_copy")]
    merged = number_rows(reduce(DataFrame.unionByName, parts), order, rank_col="line_no").select("line_no", "line")
    return merged, lines.filter("_kind = 'bad'").select("file_name", "line_no", F.col("_reason").alias("reason"))


def write_sam(merged: DataFrame, folder: str, name: str) -> str:
    """Write numbered lines in order to the new folder ``<folder>/<name>.sam``; return its path.

    The name order of its part files is line order, so no task holds more than
    its range of lines.
    """
    path = f"{folder.rstrip('/')}/{name}.sam"
    parts = int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged.repartitionByRange(parts, "line_no").sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(path)
    return path


# Reference SQL (DuckDB); ids are numbered without passing over names in use.
SAM_MERGE_SQL = """
WITH c AS (
  SELECT file_name, line_no, substr(line, 1, 3) AS kind, regexp_replace(line, '[ \\r\\n]+$', '') AS line FROM sam_lines
  WHERE regexp_replace(line, '\\s', '', 'g') <> ''),
h AS (
  SELECT *, regexp_extract(line, '\\t(ID|SN):([^\\t]*)', 2) AS id, row_number() OVER (ORDER BY file_name, line_no) AS seen
  FROM c WHERE starts_with(line, '@') AND kind <> '@HD'),
sq AS (SELECT id, arg_min(line, seen) AS line, row_number() OVER (ORDER BY min(seen)) AS place FROM h WHERE kind = '@SQ' GROUP BY id),
o AS (SELECT kind, id, line, min(seen) AS seen FROM h WHERE kind <> '@SQ' GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY seen) AS k FROM o),
w AS (SELECT *, CASE WHEN kind IN ('@RG', '@PG') AND k > 1 THEN id || '-' || k ELSE id END AS new FROM n),
m AS (
  SELECT h.file_name, map(list(substr(h.kind, 2) || ':Z:' || h.id), list(substr(h.kind, 2) || ':Z:' || w.new)) AS ids
  FROM h JOIN w ON w.kind = h.kind AND w.line = h.line WHERE h.kind IN ('@RG', '@PG') GROUP BY h.file_name),
r AS (
  SELECT c.file_name, string_split(c.line, chr(9)) AS f, m.ids FROM c LEFT JOIN m USING (file_name) WHERE NOT starts_with(c.line, '@')),
v AS (
  SELECT f[3] AS contig, CAST(f[4] AS BIGINT) AS pos,
         array_to_string(f[:11] || list_transform(f[12:], lambda t: coalesce(ids[t], t)), chr(9)) AS line
  FROM r WHERE len(f) >= 11 AND len(list_filter([f[2], f[4], f[5], f[8], f[9]], lambda x: regexp_full_match(x, '[+-]?[0-9]+'))) = 5),
a AS (
  SELECT 0 AS part, 0 AS place, 0 AS pos, '@HD' || chr(9) || 'VN:1.6' || chr(9) || 'SO:coordinate' AS line
  UNION ALL SELECT 1, place, 0, line FROM sq
  UNION ALL SELECT 2, seen, 0, replace(line, chr(9) || 'ID:' || id, chr(9) || 'ID:' || new) FROM w
  UNION ALL SELECT 3, coalesce(sq.place, 1000000000), v.pos, v.line FROM v LEFT JOIN sq ON sq.id = v.contig)
SELECT row_number() OVER (ORDER BY part, place, pos, encode(line)) AS line_no, line FROM a
"""
