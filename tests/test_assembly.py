"""Isoforms assembled from spliced reads; the reads are made up for the test."""

from __future__ import annotations

import pytest

from compare import data_dir
from locusframe.operators.assembly import assemble_transcripts
from locusframe.plans import loci as pl
from locusframe.schemas import ALIGNMENTS


def _row(name, start, cigar, flag=0, contig="c"):
    return (name, flag, contig, start, 60, cigar, None, None, 0, None, None, [])


def test_isoforms_and_their_reads(spark):
    rows = [_row(f"a{i}", 100, "10M20N10M20N10M") for i in range(6)]  # exons 100-110, 130-140, 160-170
    rows += [_row("b", 105, "5M20N10M"), _row("c", 132, "8M20N5M")]  # pieces of it
    rows += [_row(f"d{i}", 100, "10M50N10M") for i in range(3)]  # skips the middle exon
    rows += [_row("e", 131, "5M"), _row("e", 131, "5M", 256), _row("f", 5000, "50M"), _row("g", 5040, "50M")]
    got = assemble_transcripts(spark.createDataFrame(rows, ALIGNMENTS)).orderBy("transcript_id").collect()
    assert [(r.transcript_id, [tuple(e) for e in r.exons]) for r in got] == [
        ("L0.1", [(100, 110), (130, 140), (160, 170)]), ("L0.2", [(100, 110), (160, 170)]), ("L1.1", [(5000, 5090)]),
    ]
    assert [r.n_reads for r in got] == pytest.approx([9, 3, 2])
    assert sum(r.tpm for r in got) == pytest.approx(1e6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_read_is_counted_once(spark, folder):
    got = pl.transcript_assembly(spark, data_dir(folder)).collect()
    reads = pl.locus_assignment(spark, data_dir(folder)).filter("flag & 2304 = 0").count()
    assert sum(r.n_reads for r in got) == pytest.approx(reads)
    assert len({r.transcript_id for r in got}) == len(got)
