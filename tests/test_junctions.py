"""Introns from CIGAR strings against a hand-written walk over the operations."""

from __future__ import annotations

import re

from locusframe.operators.junctions import introns, splice_junctions
from locusframe.schemas import ALIGNMENTS

CIGARS = ["10M", "5S10M100N20M", "3M2I4M50N1D6M7N2M5H", "4N10M", "10M0N5M", "2=3X10N1M", None, "1M1N1M1N1M"]


def _walk(start, cigar):
    out, pos = [], start
    for n, op in re.findall(r"(\d+)([MIDNSHP=X])", cigar or ""):
        n = int(n)
        if op == "N" and n > 0:
            out.append((pos, pos + n))
        if op in "MDN=X":
            pos += n
    return out


def test_introns_match_a_plain_walk(spark):
    df = spark.createDataFrame([(100 + i, c) for i, c in enumerate(CIGARS)], "ref_start bigint, cigar string")
    got = [[(j.start, j.end) for j in r.j] if r.j is not None else [] for r in df.select(introns().alias("j")).collect()]
    assert got == [_walk(100 + i, c) for i, c in enumerate(CIGARS)]


def test_junction_counts_and_strands(spark):
    def row(name, flag, cigar, nh, xs):
        tags = [{"tag": "NH", "type": "i", "value": str(nh)}] + ([{"tag": "XS", "type": "A", "value": xs}] if xs else [])
        return (name, flag, "c", 10, 60, cigar, None, None, 0, None, None, tags)

    rows = [row("a", 0, "5M20N5M", 1, "+"), row("b", 256, "5M20N5M", 2, "+"), row("c", 0, "5M20N5M", 1, None),
            row("d", 4, "5M20N5M", 1, "-"), row("e", 16, "3M20N5M", 1, "-")]
    got = sorted(tuple(r) for r in splice_junctions(spark.createDataFrame(rows, ALIGNMENTS)).collect())
    assert got == [("c", 13, 33, 20, 1, 1, 0, 0, 1), ("c", 15, 35, 20, 3, 2, 1, 2, 0)]
