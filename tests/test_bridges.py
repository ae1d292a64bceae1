"""Bridges of the locus graph on shapes whose answer is known, and against a plain search."""

from __future__ import annotations

import random

from locusframe.operators.bridges import component_bridges


def _plain(weights, edges):
    links = {(min(e), max(e)) for e in edges if e[0] != e[1] and set(e) <= weights.keys()}
    near = {x: set() for x in weights}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)

    def side(start, other):
        seen, todo = {start}, [start]
        while todo:
            x = todo.pop()
            new = {y for y in near[x] if {x, y} != {start, other}} - seen
            seen |= new
            todo += new
        return seen

    out = set()
    for a, b in links:
        left, right = side(a, b), side(b, a)
        if b not in left:
            out.add((a, b, min(left | right), len(left), sum(weights[x] for x in left), len(right), sum(weights[x] for x in right)))
    return out


def _found(spark, weights, edges):
    loci = spark.createDataFrame(list(weights.items()), "locus_id bigint, n_primary bigint")
    rows = component_bridges(loci, spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    found = {tuple(r) for r in rows}
    assert len(found) == len(rows)
    return found


def test_random_links_match_a_plain_search(spark):
    chance = random.Random(3)
    weights = {i: chance.randrange(50) for i in range(300)}
    edges = [(chance.randrange(300), chance.randrange(310)) for _ in range(260)]
    edges += [(b, a) for a, b in edges[:20]] + edges[:20]
    assert _found(spark, weights, edges) == _plain(weights, edges)


def test_long_chain_hub_and_ring(spark):
    chain = [(i, i + 1) for i in range(1500)]
    hub = [(5000, i) for i in range(4000, 4400)]
    ring = [(6000 + i, 6000 + (i + 1) % 50) for i in range(50)]
    edges = chain + hub + ring + [(6000, 7000)]
    weights = {x: x % 7 for e in edges for x in e}
    found = _found(spark, weights, edges)
    assert {r[:2] for r in found} == {(min(e), max(e)) for e in chain + hub + [(6000, 7000)]}
    by_link = {r[:2]: r[2:] for r in found}
    total = sum(x % 7 for x in range(1501))
    assert all(by_link[i, i + 1] == (0, i + 1, s := sum(x % 7 for x in range(i + 1)), 1500 - i, total - s) for i in range(1500))
    assert by_link[4007, 5000][:2] == (4000, 1)
    assert by_link[6000, 7000] == (6000, 50, sum((6000 + i) % 7 for i in range(50)), 1, 0)


def test_without_links(spark):
    assert _found(spark, {1: 1, 2: 5}, [(1, 1), (1, 9)]) == set()
