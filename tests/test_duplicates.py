"""Copies of fragments, found by the ends of their reads; all reads are made up for the test."""

from __future__ import annotations

from locusframe.operators.duplicates import mark_duplicates
from locusframe.schemas import ALIGNMENTS


def test_best_copy_is_kept(spark):
    def row(name, flag, start, cigar, qual, group="g"):
        return (name, flag, "c", start, 60, cigar, None, None, 0, None, qual, [("RG", "Z", group)] if group else [])

    rows = [
        row("b", 0, 10, "5M", "IIIII"), row("b", 16 | 1024, 30, "5M", "IIIII"),  # the pair 10 and 35
        row("a", 0, 12, "2S3M", "IIIII"), row("a", 16, 28, "5M2H", "IIIII"), row("a", 256, 90, "5M", None), row("a", 4, None, None, "I"),
        row("c", 0, 10, "5M", "#####"), row("c", 16, 30, "5M", None), row("c", 0, 10, "5M", "IIIII"),  # the better of two rows counts
        row("d", 0, 10, "5M", "IIIII"),  # one end only
        row("e", 0, 10, "5M", "IIIII", "other"), row("f", 0, 10, "5M", "IIIII", None), row("g", 4 | 1024, None, None, "I"),
        row("h", 0, 8, "1H1S3M", "~~~~"), row("i", 0, 10, "5M", "IIIIJ"),
    ]
    got = mark_duplicates(spark.createDataFrame(rows, ALIGNMENTS))
    assert got.columns == ALIGNMENTS.names and got.count() == len(rows)
    marked = {(r.qname, bool(r.flag & 1024)) for r in got.collect()}
    assert marked == {("a", False), ("b", True), ("c", True), ("d", True), ("e", False), ("f", False), ("g", False), ("h", False), ("i", False)}
