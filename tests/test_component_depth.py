"""Component depth against a plain breadth-first search, by both search paths."""

from __future__ import annotations

import collections

import pytest

from locusframe.operators.graph import component_depth, connected_components
from locusframe.tables import read_table


def _brute(nodes, edges):
    adjacency = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    seen, out = set(), {}
    for start in nodes:
        if start in seen:
            continue
        comp, queue = {start}, [start]
        while queue:
            x = queue.pop()
            for y in adjacency[x]:
                if y not in comp:
                    comp.add(y)
                    queue.append(y)
        seen |= comp
        if len(comp) < 2:
            continue
        root = min(comp)
        dist, frontier = {root: 0}, [root]
        while frontier:
            nxt = [y for x in frontier for y in adjacency[x] if y not in dist]
            for y in nxt:
                dist[y] = dist[next(x for x in frontier if y in adjacency[x])] + 1
            frontier = list(dict.fromkeys(nxt))
        out[root] = (len(comp), max(dist.values()))
    return out


@pytest.mark.parametrize("limit", [0, 5, 200_000])
def test_depth_matches_breadth_first_search(spark, small_dir, limit):
    nodes = read_table(spark, small_dir, "locus_nodes")
    links = read_table(spark, small_dir, "locus_links")
    components = connected_components(nodes, links)
    got = {r.component_id: (r.n_loci, r.depth) for r in component_depth(components, links, limit).collect()}
    want = _brute([r.locus_id for r in nodes.collect()], [(r.src, r.dst) for r in links.collect()])
    assert got == want


def test_chain_cycle_and_clique(spark):
    # A chain 10-11-...-20, a 4-cycle rooted at 1, a triangle, a self-loop, a repeat.
    edges = [(i, i + 1) for i in range(10, 20)] + [(1, 2), (2, 3), (3, 4), (4, 1), (30, 31), (31, 32), (32, 30)]
    edges += [(40, 40), (11, 10)]
    nodes = sorted({x for e in edges for x in e})
    n = spark.createDataFrame([(x,) for x in nodes], "locus_id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    comps = connected_components(n, e)
    for limit in (0, 100):
        got = {r.component_id: (r.n_loci, r.depth) for r in component_depth(comps, e, limit).collect()}
        assert got == {10: (11, 10), 1: (4, 2), 30: (3, 1)}
