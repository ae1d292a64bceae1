"""Merging SAM files whose headers use the same ids for different things; all lines are made up for the test."""

from __future__ import annotations

from pathlib import Path

import pytest

from locusframe.schemas import SAM_LINES
from locusframe.sources.sam_merge import merge_sam_lines, write_sam


def _files(spark, files):
    rows = [(name, i + 1, line.replace("|", "\t")) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SAM_LINES)


def _record(name, contig, pos, tags=""):
    return f"{name}|0|{contig}|{pos}|60|5M|*|0|0|ACGTA|IIIII{tags}"


FILES = {
    "b.sam": [
        "@HD|VN:1.5", "@SQ|SN:c2|LN:90", "@SQ|SN:c1|LN:100", "@RG|ID:x|SM:two", "@RG|ID:y|SM:one", "@PG|ID:p|VN:2", "@PG|ID:q|PP:p|VN:2", "@CO|same",
        _record("r4", "c1", 5, "|RG:Z:x|PG:Z:p"), _record("r5", "c9", 1, "|RG:Z:y"), _record("r6", "*", 0), "", "too|short", _record("r7", "c1", "five"),
    ],
    "a.sam": [
        "@SQ|SN:c1|LN:100|M5:ab", "@RG|ID:x|SM:one \r", "@RG|ID:x-2|SM:three", "@PG|ID:p|VN:1", "@CO|same",
        _record("r1", "c1", 30, "|RG:Z:x"), _record("r2", "c1", 5, "|RG:Z:x-2|PG:Z:p \r"), _record("r2", "c1", 5, "|RG:Z:x-2|PG:Z:p"), _record("r3", "c2", 1),
    ],
}
MERGED = [
    "@HD|VN:1.6|SO:coordinate", "@SQ|SN:c1|LN:100|M5:ab", "@SQ|SN:c2|LN:90",
    "@RG|ID:x|SM:one", "@RG|ID:x-2|SM:three", "@PG|ID:p|VN:1", "@CO|same", "@RG|ID:x-3|SM:two", "@RG|ID:y|SM:one", "@PG|ID:p-2|VN:2", "@PG|ID:q|PP:p-2|VN:2",
    _record("r2", "c1", 5, "|RG:Z:x-2|PG:Z:p"), _record("r2", "c1", 5, "|RG:Z:x-2|PG:Z:p"), _record("r4", "c1", 5, "|RG:Z:x-3|PG:Z:p-2"), _record("r1", "c1", 30, "|RG:Z:x"),
    _record("r3", "c2", 1), _record("r6", "*", 0), _record("r5", "c9", 1, "|RG:Z:y"),
]


def test_ids_are_kept_apart(spark, tmp_path):
    merged, quarantine = merge_sam_lines(_files(spark, FILES))
    got = merged.orderBy("line_no").collect()
    assert [r.line.replace("\t", "|") for r in got] == MERGED
    assert [r.line_no for r in got] == list(range(1, len(MERGED) + 1))
    assert sorted(tuple(r) for r in quarantine.collect()) == [("b.sam", 13, "fields"), ("b.sam", 14, "number")]
    parts = sorted(Path(write_sam(merged, str(tmp_path), "all")).glob("part-*"))
    assert "".join(p.read_text() for p in parts).replace("\t", "|").splitlines() == MERGED


def test_files_must_agree_on_lengths(spark):
    files = {"a.sam": ["@SQ|SN:c1|LN:100"], "b.sam": ["@SQ|SN:c1|LN:101"]}
    with pytest.raises(Exception, match="disagree on the length of contig c1"):
        merge_sam_lines(_files(spark, files))[0].collect()


def test_no_lines_give_a_header(spark):
    merged, quarantine = merge_sam_lines(_files(spark, {}))
    assert [r.line for r in merged.collect()] == ["@HD\tVN:1.6\tSO:coordinate"] and quarantine.isEmpty()
