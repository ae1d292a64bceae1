"""Finding each read's locus by broadcast bins, at locus and bin boundaries."""

from __future__ import annotations

import pytest

from locusframe.operators import loci as L
from locusframe.schemas import ALIGNMENTS


def _read(name, contig, start, cigar):
    return (name, 0, contig, start, 60, cigar, None, None, 0, None, None, [])


ROWS = [
    _read("first", "c", 0, "10M"),
    _read("zero_span_at_end", "c", 10, "5S"),
    _read("next_locus_start", "c", 200, "10M"),
    _read("across_bin_edge", "c", L.LOOKUP_BIN - 5, "20M"),
    _read("inside_wide_locus", "c", L.LOOKUP_BIN + 10, "1M"),
    _read("other_contig", "d", 0, "3M"),
]


@pytest.mark.parametrize("broadcast_limit", [L.MAX_BROADCAST_LOCUS_BINS, 0])
def test_every_mapped_read_gets_its_own_locus(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(L, "MAX_BROADCAST_LOCUS_BINS", broadcast_limit)
    got = {r.qname: r.locus_id for r in L.assign_loci(spark.createDataFrame(ROWS, ALIGNMENTS), None, 100).collect()}
    assert got == {
        "first": 0,
        "zero_span_at_end": 0,
        "next_locus_start": 1,
        "across_bin_edge": 2,
        "inside_wide_locus": 2,
        "other_contig": 3,
    }
