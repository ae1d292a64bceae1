"""Sharing multi-mapped reads against a plain loop over the same reads."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from compare import data_dir
from locusframe.operators.multimap import shared_reads
from locusframe.plans import loci as pl


def plain(reads, lengths, rounds=50):
    """Reads per locus: each read's distinct loci, shared again by rates."""
    shares = [{locus: 1 / len(loci) for locus in loci} for loci in reads]
    for _ in range(rounds):
        sums = defaultdict(float)
        for share in shares:
            for locus, part in share.items():
                sums[locus] += part
        rate = {locus: n / lengths[locus] if lengths[locus] else 0 for locus, n in sums.items()}
        for share in shares:
            whole = sum(rate[locus] for locus in share)
            share.update({locus: rate[locus] / whole if whole else 1 / len(share) for locus in share})
    sums = Counter()
    for share in shares:
        sums.update(share)
    return sums


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_reads_match_a_plain_loop(spark, folder):
    rows = pl.locus_assignment(spark, data_dir(folder)).filter("flag & 2048 = 0").select("qname", "flag", "locus_id").collect()
    reads = defaultdict(set)
    for r in rows:
        reads[r.qname, r.flag & 0xC0].add(r.locus_id)
    got = pl.multimap_expression(spark, data_dir(folder)).collect()
    want = plain(list(reads.values()), {r.locus_id: r.length for r in got})
    assert {r.locus_id: r.n_reads for r in got} == pytest.approx({r.locus_id: want[r.locus_id] for r in got}, rel=1e-6, abs=1e-9)
    unique = Counter(next(iter(loci)) for loci in reads.values() if len(loci) == 1)
    assert {r.locus_id: r.n_unique for r in got} == {r.locus_id: unique[r.locus_id] for r in got}
    assert sum(r.n_reads for r in got) == pytest.approx(len(reads)) and sum(r.tpm for r in got) == pytest.approx(1e6)


def test_loci_without_length_share_equally(spark):
    sets = spark.createDataFrame([([1, 2], 4), ([3, 4], 6), ([3], 1), ([5], 2)], "loci array<bigint>, n bigint")
    lengths = spark.createDataFrame([(1, 0), (2, 0), (3, 10), (4, 10), (5, 10)], "locus_id bigint, length bigint")
    got = {r.locus_id: (r.n_unique, r.n_reads) for r in shared_reads(sets, lengths, 1).collect()}
    assert got == {1: (0, 2.0), 2: (0, 2.0), 3: (1, pytest.approx(1 + 6 * 4 / 7)), 4: (0, pytest.approx(6 * 3 / 7)), 5: (2, 2.0)}
