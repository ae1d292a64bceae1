"""Declared schemas of the tables the jobs read and write.

Schemas are always explicit so that empty inputs keep their columns.
Coordinates in ``ref_*``, ``locus_*`` and ``region_*`` columns are 0-based and
half-open; SAM and GTF text keeps its own 1-based convention.
"""

from __future__ import annotations

from pyspark.sql import types as T

TAG = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
TAGS = T.ArrayType(TAG)

ALIGNMENTS = T.StructType(
    [
        T.StructField("qname", T.StringType()),
        T.StructField("flag", T.IntegerType()),
        T.StructField("contig", T.StringType()),
        T.StructField("ref_start", T.LongType()),
        T.StructField("mapq", T.IntegerType()),
        T.StructField("cigar", T.StringType()),
        T.StructField("mate_contig", T.StringType()),
        T.StructField("mate_start", T.LongType()),
        T.StructField("tlen", T.LongType()),
        T.StructField("seq", T.StringType()),
        T.StructField("qual", T.StringType()),
        T.StructField("tags", TAGS),
    ]
)
ALIGNMENT_COLUMNS = [f.name for f in ALIGNMENTS.fields]

CONTIGS = T.StructType(
    [
        T.StructField("contig", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("contig_order", T.IntegerType()),
    ]
)

SAM_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("contig", T.StringType()),
        T.StructField("region_start", T.LongType()),
        T.StructField("region_end", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("strand", T.StringType()),
    ]
)

RUN_LINES = T.StructType(
    [
        T.StructField("shard_id", T.LongType()),
        T.StructField("run_no", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

GTF_LINES = T.StructType(
    [
        T.StructField("shard_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SHARD_SIZES = T.StructType(
    [T.StructField("shard_id", T.LongType()), T.StructField("size", T.LongType())]
)

LOCUS_NODES = T.StructType(
    [
        T.StructField("locus_id", T.LongType()),
        T.StructField("contig", T.StringType()),
        T.StructField("locus_start", T.LongType()),
        T.StructField("locus_end", T.LongType()),
        T.StructField("n_alignments", T.LongType()),
        T.StructField("n_primary", T.LongType()),
    ]
)

LOCUS_LINKS = T.StructType(
    [T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())]
)

COMPONENT_WEIGHTS = T.StructType(
    [T.StructField("component_id", T.LongType()), T.StructField("weight", T.LongType())]
)

GTF_ATTRIBUTE = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

TABLE_SCHEMAS = {
    "alignments": ALIGNMENTS,
    "contigs": CONTIGS,
    "sam_lines": SAM_LINES,
    "regions": REGIONS,
    "gtf_lines": GTF_LINES,
    "run_lines": RUN_LINES,
    "shard_sizes": SHARD_SIZES,
    "locus_nodes": LOCUS_NODES,
    "locus_links": LOCUS_LINKS,
    "component_weights": COMPONENT_WEIGHTS,
}
