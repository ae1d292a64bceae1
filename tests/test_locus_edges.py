"""All locus pairs per read name, salted into buckets, against plain pairs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=10, deadline=None)
@given(
    members=st.lists(st.tuples(st.sampled_from(["n1", "n2", "n3"]), st.integers(0, 40)), max_size=60),
    bucket=st.sampled_from([1, 2, 3, 1024]),
)
def test_salted_locus_pairs_match_all_pairs(spark, members, bucket):
    from itertools import combinations

    from locusframe.operators.graph import locus_edges

    nh = [{"tag": "NH", "type": "i", "value": "2"}]
    rows = [(q, locus, nh) for q, locus in members]
    df = spark.createDataFrame(rows, "qname string, locus_id bigint, tags array<struct<tag:string,type:string,value:string>>")
    got = sorted(tuple(r) for r in locus_edges(df, bucket).collect())
    by_name = {}
    for q, locus in members:
        by_name.setdefault(q, set()).add(locus)
    want = sorted({(a, b) for loci in by_name.values() for a, b in combinations(sorted(loci), 2)})
    assert got == want
