"""Source targets against a plain loop, and the mix against its targets."""

import pytest
from pyspark.sql import functions as F

from locusframe.llm.source_mixing import mix_sources, source_targets, take_mix


def plain_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, total = {}, set(sizes), share * sum(sizes.values())
    while left:
        level = (total - sum(target.values())) / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] >= most * sizes[s]}
        target |= {s: most * sizes[s] for s in full} if full else {s: level * weight[s] for s in left}
        left = left - full if full else set()
    return target


@pytest.mark.parametrize("weights", [(5, 2, 1), (1,), (1, 30)])
def test_mix_meets_targets(spark, weights):
    rows = [(i, "word " * (1 + i * 7 % 40), f"s{i * i % 11}" if i % 13 else None) for i in range(900)]
    docs = spark.createDataFrame(rows + [(900, None, "s1"), (901, "", "s1")], "doc_id long, text string, source string")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want = plain_targets(sizes, weights, 1.5, 2)
    got = mix_sources(docs, weights=weights, steps=16).collect()
    assert len(got) == 902 and max(r.copies for r in got) <= 2
    for source, target in want.items():
        own = [r for r in got if r.row.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(target)
        assert abs(sum(r["size"] * r.copies for r in own) - target) <= 20.5  # half the longest document
    again = mix_sources(docs.repartition(7), weights=weights, steps=16).collect()
    assert sorted((r.row.doc_id, r.copies) for r in again) == sorted((r.row.doc_id, r.copies) for r in got)


def test_mixed_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b", None, 3), (1, "a b", None, 3), (None, None, "x", None)], "doc_id long, text string, source string, size int")
    assert take_mix(docs).columns == docs.columns
    assert take_mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [{"a": 1000, "b": 1, "c": 1, "d": 1000}, {"a": 10, "b": 10, "c": 10}, {None: 7, "a": 7, "b": 0}])
def test_equally_large_sources_share_alike(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long").selectExpr(
        "struct(source IS NULL AS none, coalesce(source, '') AS name) AS source", "source_size"
    )
    for weights in [(1,), (5, 2, 1), (5, 5, 1)]:
        got = {None if r.source.none else r.source.name: r.target for r in source_targets(table, weights, 1.5, 2).collect()}
        assert got == pytest.approx(plain_targets(sizes, weights, 1.5, 2))


def test_drawn_documents_match_a_plain_draw(spark):
    """One source whose keys all fall into the last steps, drawn document by document."""
    rows = [(i, "1 " * (1 + i % 5)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
    weight = F.when(F.col("doc_id") % 3 == 0, 0.1).otherwise(1.0)
    got = mix_sources(docs, weights=(1,), share=0.5, most=2, quality=weight, steps=8).collect()
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(0)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keys = {r.doc_id: r.key for r in docs.select("doc_id", (-F.log(uniform) / weight).alias("key")).collect()}
    left, want = sum(1 + i % 5 for i in range(400)) * 0.5, set()
    for i in sorted(keys, key=keys.get):
        if left - (1 + i % 5) / 2 < 0:
            break
        left -= 1 + i % 5
        want.add(i)
    assert {r.row.doc_id for r in got if r.copies} == want
