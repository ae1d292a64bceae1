"""Assembled transcripts: the catalogue of all shards, introns confirmed by reads, expression of regions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck
from locusframe.operators import transcripts as T
from locusframe.operators.expression import parse_gtf
from locusframe.plans import expression as pe
from locusframe.plans import loci as pl
from locusframe.schemas import ALIGNMENTS, GTF_LINES

SIZES = "shard_id bigint, size bigint"


def _line(feature, start, end, name, strand="+", values='FPKM "4"; TPM "9";'):
    ids = f'transcript_id "{name}"; ' if name else ""
    return f"c\tx\t{feature}\t{start}\t{end}\t.\t{strand}\t.\t{ids}{values if feature == 'transcript' else ''}"


def _table(spark, shards):
    rows = [(shard, i, line) for shard, lines in shards.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, GTF_LINES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_matches_sql(spark, folder):
    got = pe.transcript_catalog(spark, data_dir(folder))
    columns = ["contig", "strand", "exons", "n_transcripts", "n_shards", "fpkm", "tpm"]
    assert_same_rows(got, duck(data_dir(folder), T.TRANSCRIPT_CATALOG_SQL), columns)
    assert got.filter("catalog_id IS NULL").isEmpty() and got.select("catalog_id").distinct().count() == got.count()


def test_equal_transcripts_of_two_shards_are_one(spark):
    shards = {
        0: [_line("exon", 31, 45, "a"), _line("transcript", 11, 45, "a"), _line("exon", 11, 20, "a"), _line("exon", 11, 20, "a")],
        1: [_line("transcript", 11, 45, "b"), _line("exon", 11, 20, "b"), _line("exon", 31, 45, "b"), _line("transcript", 5, 9, None, ".")],
    }
    sizes = spark.createDataFrame([(0, 1), (1, 3)], SIZES)
    catalog = T.transcript_catalog(_table(spark, shards), sizes)
    got = [tuple(r) for r in catalog.orderBy("catalog_id").collect()]
    assert [r[:6] for r in got] == [("T1", "c", ".", "5-9", 1, 1), ("T2", "c", "+", "11-20,31-45", 2, 2)]
    assert abs(got[1][6] - (4 * 1 / 4 + 4 * 3 / 4)) < 1e-9
    features, bad = parse_gtf(T.catalog_gtf(catalog))
    assert bad.isEmpty()
    spans = [tuple(r) for r in features.orderBy("shard_id", "line_no").select("feature", "start", "end", "fpkm").collect()]
    assert spans == [("transcript", 5, 9, 3.0), ("exon", 5, 9, None), ("transcript", 11, 45, 4.0), ("exon", 11, 20, None), ("exon", 31, 45, None)]


def test_support_needs_the_exact_intron(spark):
    shards = {0: [_line("transcript", 1, 50, "a"), _line("exon", 1, 10, "a"), _line("exon", 11, 20, "a"), _line("exon", 31, 40, "a"), _line("exon", 46, 50, "a"), _line("transcript", 1, 9, "b")]}
    # Introns: 20-30 and 40-45, 0-based.  Reads made up for the test.
    cigars = [(10, "10M10N10M", 0), (15, "5M10N5M", 256), (15, "5M9N5M", 0), (35, "5M5N5M", 4), (35, "5M4N5M", 0)]
    reads = [(f"r{i}", flag, "c", start, 60, cigar, None, None, 0, None, None, []) for i, (start, cigar, flag) in enumerate(cigars)]
    got = T.read_support(_table(spark, shards), spark.createDataFrame(reads, ALIGNMENTS)).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [(0, 0, "a", 2, 1, 0), (0, 5, "b", 0, 0, None)]


def test_a_region_counts_a_transcript_once(spark):
    shards = {0: [_line("transcript", 11, 45, "a"), _line("exon", 11, 20, "a"), _line("exon", 31, 45, "a")]}
    regions = [(1, "c", 0, 100, "both", "+"), (2, "c", 20, 30, "intron", "+"), (3, "c", 44, 60, None, "."), (4, "c", 45, 60, "after", None), (5, "c", 15, 15, "empty", "+"), (6, "c", 0, 100, "other", "-"), (7, "d", 0, 100, "far", "+")]
    regions = spark.createDataFrame(regions, "region_id bigint, contig string, region_start bigint, region_end bigint, name string, strand string")
    sizes = spark.createDataFrame([(0, 1)], SIZES)
    for bin_size in (7, 100_000):
        got = T.region_expression(_table(spark, shards), sizes, regions, bin_size).orderBy("region_id").collect()
        assert [(r.n_transcripts, r.fpkm) for r in got] == [(1, 4.0), (0, 0.0), (1, 4.0), (0, 0.0), (0, 0.0), (0, 0.0), (0, 0.0)]


def test_groups_add_up_to_all_reads(spark, small_dir):
    matrix = pl.expression_matrix(spark, small_dir).cache()
    sums = matrix.groupBy("read_group").agg(F.sum("tpm").alias("tpm"), F.sum("fpkm").alias("fpkm")).collect()
    assert all(abs(r.tpm - 1e6) < 1e-3 for r in sums if r.fpkm > 0)
    counts = matrix.groupBy("locus_id").agg(F.sum("n_primary").alias("n_primary"))
    loci = pl.locus_summary(spark, small_dir).select("locus_id", "n_primary")
    assert counts.exceptAll(loci).isEmpty() and loci.exceptAll(counts).isEmpty()
