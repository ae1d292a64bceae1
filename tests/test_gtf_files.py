"""GTF files per shard: written and read back with shard ids and line numbers."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import assert_same_rows
from locusframe.sources.gtf_files import read_gtf_files, write_shard_gtf
from locusframe.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_round_trip_of_the_shard_outputs(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = read_table(spark, data, "gtf_lines")
    out = os.path.join(tempfile.mkdtemp(prefix="gtf-test-"), "gtf")
    write_shard_gtf(lines, out)
    assert_same_rows(read_gtf_files(spark, out), lines.toPandas())


def test_file_without_shard_id_fails(spark):
    folder = tempfile.mkdtemp(prefix="gtf-test-")
    with open(os.path.join(folder, "merged.gtf"), "w") as f:
        f.write("# no shard here\n")
    with pytest.raises(Exception, match="no shard id"):
        read_gtf_files(spark, folder).collect()


def test_assembler_style_names(spark):
    folder = tempfile.mkdtemp(prefix="gtf-test-")
    for shard, body in ((3, "a\nb\n"), (12, "c")):
        with open(os.path.join(folder, f"sample.shard-{shard}.gtf"), "w") as f:
            f.write(body)
    got = sorted(tuple(r) for r in read_gtf_files(spark, folder).collect())
    assert got == [(3, 1, "a"), (3, 2, "b"), (12, 1, "c")]
