"""Single odd rows that whole tables rarely hold, and the errors that jobs must raise."""

import pytest

from locusframe.operators.expression import attach_shard_sizes, merge_gtfs, parse_gtf
from locusframe.operators.loci import summarize_loci
from locusframe.operators.sharding import balanced_shards
from locusframe.schemas import ALIGNMENTS, GTF_LINES, SHARD_SIZES

SAM = "file_name string, line_no long, line string"
CONTIGS = "contig string, length bigint, contig_order int"


def test_short_gtf_lines_are_quarantined(spark):
    features, quarantine = parse_gtf(spark.createDataFrame([(0, 1, "c\tx\texon\t1\t9"), (0, 2, "# c"), (0, 3, "c\tx\texon\t1\t9\t.\t+\t.\ta \"b\";")], GTF_LINES))
    assert [r.line_no for r in features.collect()] == [3] and [r.line_no for r in quarantine.collect()] == [1]


@pytest.mark.parametrize("line", ["# comment", "", "c\tx\texon"])
def test_a_shard_without_size_is_an_error(spark, line):
    lines, sizes = spark.createDataFrame([(4, 1, line), (5, 1, "c\tx")], GTF_LINES), spark.createDataFrame([(5, 10)], SHARD_SIZES)
    for job in (merge_gtfs, attach_shard_sizes):
        with pytest.raises(Exception, match="no size for shard 4"):
            job(lines, sizes).collect()


def test_invalid_gap_and_shard_count(spark):
    contigs = spark.createDataFrame([("c", 10, 0)], CONTIGS)
    with pytest.raises(ValueError):
        summarize_loci(spark.createDataFrame([], ALIGNMENTS), contigs, -1)
    with pytest.raises(ValueError):
        balanced_shards(spark.createDataFrame([(1, 2)], "component_id long, weight long"), 0)
