"""Properties of the pipeline that hold whatever the data: shard-count independence,
totals, unsplit components, the locus gap rule, tile-size invariance, the load
bound of balanced shards and convergence on long chains."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from locusframe.functions.alignment import is_mapped, is_primary
from locusframe.operators.end_to_end import run_pipeline
from locusframe.operators.graph import connected_components
from locusframe.operators.loci import summarize_loci
from locusframe.operators.quantify import whole_sample
from locusframe.operators.sharding import balanced_shards, shard_loads
from locusframe.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return read_table(spark, small_dir, "alignments"), read_table(spark, small_dir, "contigs")


def _expression(inputs, k):
    alignments, contigs = inputs
    out = run_pipeline(alignments, contigs, 100, k)
    rows = whole_sample(out.transcripts, out.sizes).select("locus_id", "fpkm", "tpm").collect()
    return {r.locus_id: (r.fpkm, r.tpm) for r in rows}, out


def test_expression_does_not_depend_on_shard_count(inputs):
    one, _ = _expression(inputs, 1)
    for k in (3, 10):
        other, _ = _expression(inputs, k)
        assert one.keys() == other.keys()
        for locus, (fpkm, tpm) in one.items():
            assert math.isclose(fpkm, other[locus][0], rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(tpm, other[locus][1], rel_tol=1e-9, abs_tol=1e-9)


def test_tpm_sums_to_a_million_and_sizes_to_primary_reads(inputs):
    values, out = _expression(inputs, 10)
    assert math.isclose(sum(t for _, t in values.values()), 1e6, rel_tol=1e-9)
    alignments, _ = inputs
    primary = alignments.filter(is_mapped() & is_primary()).count()
    assert out.sizes.agg(F.sum("size")).first()[0] == primary


def test_no_component_spans_two_shards(inputs):
    _, out = _expression(inputs, 10)
    spread = out.run.labelled.groupBy("component_id").agg(F.countDistinct("shard_id").alias("n"))
    assert spread.filter("n > 1").count() == 0


def test_every_mapped_row_in_one_locus_and_loci_apart(inputs):
    alignments, contigs = inputs
    loci = summarize_loci(alignments, contigs, 100)
    assert loci.agg(F.sum("n_alignments")).first()[0] == alignments.filter(is_mapped()).count()
    rows = loci.orderBy("locus_id").collect()
    for a, b in zip(rows, rows[1:]):
        if a.contig == b.contig:
            assert b.locus_start - a.locus_end > 100


@pytest.mark.parametrize("tile", [64, 700])
def test_tile_size_does_not_change_loci(inputs, tile):
    alignments, contigs = inputs
    want = sorted(tuple(r) for r in summarize_loci(alignments, contigs, 100).collect())
    got = sorted(tuple(r) for r in summarize_loci(alignments, contigs, 100, tile_size=tile).collect())
    assert got == want


@settings(max_examples=8, deadline=None)
@given(
    weights=st.lists(st.integers(0, 1000), min_size=1, max_size=60),
    k=st.integers(1, 7),
    head=st.sampled_from([0, 3, 1024]),
)
def test_balanced_shards_meet_the_load_bound(spark, weights, k, head):
    df = spark.createDataFrame(list(enumerate(weights)), "component_id bigint, weight bigint")
    shards = balanced_shards(df, k, head)
    assert shards.count() == len(weights)
    loads = [r.load for r in shard_loads(df, shards, k).collect()]
    assert len(loads) == k and sum(loads) == sum(weights)
    assert max(loads) <= math.ceil(sum(weights) / k) + max(weights)


def test_long_chain_in_random_id_order_converges(spark):
    ids = random.Random(7).sample(range(10**6), 3000)
    edges = [(ids[i], ids[i + 1]) for i in range(len(ids) - 1)]
    vertices = spark.createDataFrame([(i,) for i in ids] + [(-5,)], "locus_id bigint")
    labels = connected_components(vertices, spark.createDataFrame(edges, "src bigint, dst bigint"))
    got = {r.locus_id: r.component_id for r in labels.collect()}
    assert got[-5] == -5
    assert {got[i] for i in ids} == {min(ids)}


def test_locus_lookup_by_broadcast_bins_equals_the_position_join(inputs, monkeypatch):
    from locusframe.operators import loci as L
    from locusframe.operators import pipeline as P

    alignments, contigs = inputs

    def labelled():
        run = P.label_reads(alignments, contigs, 100, 10)
        cols = ["qname", "flag", "contig", "ref_start", "cigar", "locus_id", "component_id", "shard_id"]
        return sorted(tuple(r) for r in run.labelled.select(*cols).collect())

    broadcast = labelled()
    monkeypatch.setattr(L, "MAX_BROADCAST_LOCUS_BINS", 0)
    assert labelled() == broadcast


@pytest.mark.parametrize("command", [None, "cat > /dev/null; echo '# nothing'"])
def test_empty_unmapped_and_edgeless_inputs(spark, command):
    from locusframe.schemas import ALIGNMENTS

    contigs = spark.createDataFrame([("c", 1000, 0)], "contig string, length bigint, contig_order int")
    nh1 = [{"tag": "NH", "type": "i", "value": "1"}]
    cases = {
        "empty": ([], 0),
        "unmapped": ([("a", 4, None, None, 0, None, None, None, 0, None, None, [])], 0),
        "edgeless": (
            [("a", 0, "c", 10, 60, "10M", None, None, 0, None, None, nh1),
             ("b", 0, "c", 500, 60, "10M", None, None, 0, None, None, [])],
            2,
        ),
    }
    for rows, n_loci in cases.values():
        out = run_pipeline(spark.createDataFrame(rows, ALIGNMENTS), contigs, 100, 3, command=command)
        assert out.sizes.count() == 3
        assert out.sizes.agg(F.sum("size")).first()[0] == n_loci
        if command is None:
            values = whole_sample(out.transcripts, out.sizes).collect()
            assert len(values) == n_loci
            assert all(math.isclose(r.fpkm, 5e7) and math.isclose(r.tpm, 5e5) for r in values)
            assert out.gtf_lines.count() == 2 * n_loci
        else:
            assert out.gtf_lines.count() == 0
