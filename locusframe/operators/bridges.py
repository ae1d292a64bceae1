"""Bridges of the locus graph: single links that hold a component together.

Removing a bridge splits its component in two.  Both sides are found for all
links at once, in rounds whose number grows with the logarithm of the graph:

1. ``spanning_forest`` picks links that join every component without a cycle.
   In each round every group of loci links up with a neighbour that comes
   earlier in a random order, and linked groups become one.
2. ``closed_walks`` walks around each tree of the forest, along every link once
   in both directions.  The steps between the two passes of a link visit just
   the loci behind it, so sums over the rest of the walk, taken by pointer
   doubling, give the size and weight of what lies there.
3. Each locus also carries the XOR of its links' hashes.  Links inside a set of
   loci cancel out.  A tree link is a bridge when only its own hash is left.

No step gathers a component, or the links of one locus, in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusframe.operators.ordering import number_rows
from locusframe.session import stored

MAX_ROUNDS = 200


def _links_between(loci: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct links ``(a, b)`` with ``a < b``, both of them in ``loci``."""
    links = edges.filter("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    known = loci.select("locus_id")
    return links.join(known.withColumnRenamed("locus_id", "a"), "a", "left_semi").join(
        known.withColumnRenamed("locus_id", "b"), "b", "left_semi"
    ).select("a", "b")


def _both_ways(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every row, and again with the columns ``a`` and ``b`` exchanged."""
    rest = [c for c in links.columns if c not in (a, b)]
    return links.select(a, b, *rest).union(links.select(b, a, *rest))


def _follow(pointers: DataFrame) -> DataFrame:
    """``(u, to)`` with each ``to`` replaced by where it points itself, if anywhere."""
    onward = pointers.select(F.col("u").alias("to"), F.col("to").alias("_next"))
    return pointers.join(onward, "to", "left").select("u", F.coalesce("_next", "to").alias("to"), F.col("_next").isNotNull().alias("moved"))


def _to_the_end(pointers: DataFrame) -> DataFrame:
    """``(u, to)`` with every chain of pointers followed to its end."""
    while True:
        pointers = stored(_follow(pointers), "pointers")
        if pointers.filter("moved").isEmpty():
            return pointers.select("u", "to")
        pointers = pointers.select("u", "to")


def spanning_forest(links: DataFrame, max_rounds: int = MAX_ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Links ``(a, b)`` that join each component without a cycle, and ``(u, to)``:
    every locus but one of a component with that one, the tree's root.

    ``links(a, b)`` are distinct.  About half of the groups or more vanish in a
    round, whatever the graph looks like, since the order is drawn anew.
    """
    groups = stored(links.select(F.col("a").alias("u"), F.col("b").alias("v"), "a", "b"), "groups")
    trees, merged = [], []
    for turn in range(max_rounds):
        if groups.isEmpty():
            break

        def place(group: str) -> Column:
            return F.struct(F.xxhash64(group, F.lit(turn)).alias("h"), F.col(group).alias("g"))

        earlier = _both_ways(groups, "u", "v").filter(place("v") < place("u"))
        hooks = earlier.groupBy("u").agg(F.min(F.struct(place("v").alias("p"), "a", "b")).alias("m"))
        hooks = stored(hooks.select("u", F.col("m.p.g").alias("to"), "m.a", "m.b"), "hooks")
        trees.append(hooks.select("a", "b"))
        roots = _to_the_end(hooks.select("u", "to"))
        merged.append(roots)
        for end in ("u", "v"):
            new = roots.select(F.col("u").alias(end), F.col("to").alias("_root"))
            groups = groups.join(new, end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
        ends = (F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        groups = groups.filter("u <> v").groupBy(*ends).agg(F.min(F.struct("a", "b")).alias("m"))
        groups = stored(groups.select("u", "v", "m.a", "m.b"), "groups")
    else:
        raise RuntimeError(f"the spanning forest was not complete after {max_rounds} rounds")
    if not trees:
        return links.limit(0), links.select(F.col("a").alias("u"), F.col("b").alias("to")).limit(0)
    # A group is merged into another once, which may itself be merged later.
    return reduce(DataFrame.union, trees), _to_the_end(reduce(DataFrame.union, merged))


def closed_walks(forest: DataFrame, roots: DataFrame, values: DataFrame) -> DataFrame:
    """Steps ``(src, dst)`` of a walk around every tree, with ``left``, the number of
    steps from this one to the end, and ``n``, ``w``, ``x`` summed over these.

    ``values(locus_id, n, w, x)`` of a locus count at one of the steps that lead to
    it; ``x`` is combined by XOR.  After a step from ``u`` to ``v`` the walk goes on
    to the neighbour of ``v`` that follows ``u`` in ascending order, the last being
    followed by the first.
    """
    steps = number_rows(_both_ways(forest, "a", "b").toDF("src", "dst"), [F.col("src"), F.col("dst")], rank_col="at")
    steps = stored(steps.select("at", "src", "dst"), "steps")
    around = stored(steps.groupBy("src").agg(F.min("at").alias("first"), F.max("at").alias("last")), "around")
    carried = around.join(values, F.col("src") == F.col("locus_id")).select(F.col("first").alias("at"), "n", "w", "x")
    # A step out of a locus tells where the walk goes on after the step back into it.
    back = (
        steps.join(around.select(F.col("last").alias("at"), "first"), "at", "left")
        .join(carried, "at", "left")
        .select(
            F.col("dst").alias("src"),
            F.col("src").alias("dst"),
            F.coalesce("first", F.col("at") + 1).alias("next"),
            F.lit(1).cast("bigint").alias("left"),
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in "nwx"),
        )
    )
    # The walk ends where it would start again at the root.
    starts = around.join(roots, F.col("src") == F.col("u"), "left_anti").select(F.col("first").alias("next"), F.lit(True).alias("end"))
    walk = stored(
        back.join(steps, ["src", "dst"]).join(starts, "next", "left").withColumn("next", F.when(F.col("end").isNull(), F.col("next"))).drop("end"),
        "walk",
    )
    while True:
        going = walk.filter("next IS NOT NULL")
        if going.isEmpty():
            return walk.select("src", "dst", "left", "n", "w", "x")
        ahead = walk.select(F.col("at").alias("next"), F.struct("next", "left", "n", "w", "x").alias("t"))
        further = going.join(ahead, "next").select(
            "at",
            "src",
            "dst",
            F.col("t.next").alias("next"),
            *((F.col(c) + F.col(f"t.{c}")).alias(c) for c in ("left", "n", "w")),
            F.col("x").bitwiseXOR(F.col("t.x")).alias("x"),
        )
        walk = stored(further.unionByName(walk.filter("next IS NULL")), "walk")


def component_bridges(loci: DataFrame, edges: DataFrame) -> DataFrame:
    """Every bridge ``locus_a < locus_b`` with the loci and the weight on either side.

    ``loci(locus_id, n_primary)`` and undirected ``edges(src, dst)``.  Repeated links
    count once; loops and links to unknown loci are left out.  ``n_loci_a`` and
    ``weight_a`` are the number and the summed ``n_primary`` of the loci that stay
    connected with ``locus_a`` once the bridge is gone.

    Whether a link is a bridge rests on 64-bit hashes: a link on a cycle passes for
    one with a chance of 1 in 2^64.
    """
    links = stored(_links_between(loci, edges), "links")
    forest, roots = spanning_forest(links)
    mark = F.xxhash64("a", "b")
    marks = _both_ways(links.withColumn("x", mark), "a", "b").groupBy("a").agg(F.bit_xor("x").alias("x"))
    values = loci.join(marks.withColumnRenamed("a", "locus_id"), "locus_id").select(
        "locus_id", F.lit(1).alias("n"), F.coalesce("n_primary", F.lit(0)).alias("w"), "x"
    )
    values = stored(values, "values")
    walk = closed_walks(forest, roots, values)

    member = values.join(roots.withColumnRenamed("u", "locus_id"), "locus_id", "left").select(
        "locus_id", F.coalesce("to", "locus_id").alias("root"), "n", "w"
    )
    member = stored(member, "member")
    whole = member.groupBy("root").agg(F.min("locus_id").alias("component_id"), F.sum("n").alias("all_n"), F.sum("w").alias("all_w"))

    # Of the two passes of a link the one with more steps left came first and led away from the root.
    passes = walk.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.max(F.struct("left", "dst", "n", "w", "x")).alias("go"), F.min(F.struct("left", "n", "w", "x")).alias("come")
    )
    bridges = passes.filter(F.col("go.x").bitwiseXOR(F.col("come.x")) == mark).select(
        "a", "b", (F.col("go.dst") == F.col("a")).alias("a_behind"), *((F.col(f"go.{c}") - F.col(f"come.{c}")).alias(c) for c in "nw")
    )
    placed = stored(bridges.join(member.select(F.col("locus_id").alias("a"), "root"), "a"), "placed").join(stored(whole, "whole"), "root")

    def side(behind: Column, c: str) -> Column:
        return F.when(behind, F.col(c)).otherwise(F.col(f"all_{c}") - F.col(c)).cast("bigint")

    a_behind = F.col("a_behind")
    return placed.select(
        F.col("a").alias("locus_a"),
        F.col("b").alias("locus_b"),
        "component_id",
        side(a_behind, "n").alias("n_loci_a"),
        side(a_behind, "w").alias("weight_a"),
        side(~a_behind, "n").alias("n_loci_b"),
        side(~a_behind, "w").alias("weight_b"),
    )


# Reference SQL (DuckDB): for each link, everything that each of its ends reaches without it.
COMPONENT_BRIDGES_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM locus_links
  WHERE src <> dst AND src IN (SELECT locus_id FROM locus_nodes) AND dst IN (SELECT locus_id FROM locus_nodes)),
ways AS (SELECT a AS x, b AS y FROM links UNION ALL SELECT b, a FROM links),
reach(a, b, origin, node) AS (
  SELECT a, b, a, a FROM links UNION ALL SELECT a, b, b, b FROM links
  UNION
  SELECT r.a, r.b, r.origin, w.y FROM reach r JOIN ways w ON w.x = r.node
  WHERE NOT (least(w.x, w.y) = r.a AND greatest(w.x, w.y) = r.b)),
sides AS (
  SELECT a, b, origin, count(*) AS n, sum(n_primary) AS w, min(node) AS least_id, bool_or(node <> origin AND node IN (a, b)) AS joined
  FROM reach JOIN locus_nodes ON locus_id = node GROUP BY a, b, origin)
SELECT s.a AS locus_a, s.b AS locus_b, least(s.least_id, t.least_id) AS component_id,
       CAST(s.n AS BIGINT) AS n_loci_a, CAST(s.w AS BIGINT) AS weight_a,
       CAST(t.n AS BIGINT) AS n_loci_b, CAST(t.w AS BIGINT) AS weight_b
FROM sides s JOIN sides t ON t.a = s.a AND t.b = s.b AND t.origin = t.b
WHERE s.origin = s.a AND NOT s.joined
"""
