"""The locus graph: loci linked by shared multi-mapped reads, and its components.

Two loci are linked when one read name has rows with ``NH`` above 1 in both.
Mates share a name, but uniquely mapped rows never make a link.

Connected components use the alternating *large-star* / *small-star* rounds
of Kiveris et al. (SoCC 2014), written as joins and ``groupBy().min()``; the
number of rounds grows with the logarithm of the graph size, not with its
diameter, so chains thousands of hops long converge quickly.  Each round is
checkpointed so the plan stays small and a lost executor only repeats one
round.  The label of a component is its least locus id.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusframe.functions.alignment import is_multimapped
from locusframe.session import cut_lineage, ship_package

MAX_ROUNDS = 200


def multimapped_memberships(tagged: DataFrame) -> DataFrame:
    """Distinct ``(qname, locus_id)`` of mapped rows whose first NH tag is above 1."""
    return tagged.filter(is_multimapped()).select("qname", "locus_id").distinct()


def read_locus_sets(tagged: DataFrame) -> DataFrame:
    """Per multi-mapped read name: the ascending distinct ``locus_ids`` and ``n_loci``."""
    members = multimapped_memberships(tagged)
    return members.groupBy("qname").agg(
        F.array_sort(F.collect_list("locus_id")).alias("locus_ids"),
        F.count(F.lit(1)).cast("int").alias("n_loci"),
    )


# Members of one read name per pairing bucket in ``locus_edges``.
EDGE_BUCKET = 1024


def locus_edges(tagged: DataFrame, bucket_size: int = EDGE_BUCKET) -> DataFrame:
    """Every distinct pair ``src < dst`` of loci sharing a multi-mapped read name.

    A name in ``m`` loci gives all ``m(m-1)/2`` pairs: this is the graph as a
    report.  The component jobs use :func:`star_edges` instead, which gives the
    same components from ``m - 1`` edges per name.

    The pairs of one name are not made in one task: its loci are hashed into
    ``ceil(m / bucket_size)`` buckets, and bucket pair ``(i, j)`` with
    ``i <= j`` is its own join key, so a task makes at most about
    ``bucket_size**2`` pairs whatever the name.  Each unordered pair of a
    name comes from exactly one bucket pair.
    """
    if bucket_size < 1:
        raise ValueError("bucket_size must be at least 1")
    members = multimapped_memberships(tagged)
    counts = members.groupBy("qname").agg(F.count(F.lit(1)).alias("_m"))
    n_buckets = F.greatest(F.lit(1), F.ceil(F.col("_m") / F.lit(int(bucket_size)))).cast("int")
    keyed = (
        members.join(counts, "qname")
        .withColumn("_s", n_buckets)
        .withColumn("_b", F.pmod(F.xxhash64("locus_id"), F.col("_s")).cast("int"))
    )
    left = keyed.select(
        "qname",
        F.col("locus_id").alias("_x"),
        F.col("_b").alias("_i"),
        F.explode(F.sequence(F.col("_b"), F.col("_s") - 1)).alias("_j"),
    )
    right = keyed.select(
        "qname",
        F.col("locus_id").alias("_y"),
        F.col("_b").alias("_j"),
        F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_i"),
    )
    pairs = left.join(right, ["qname", "_i", "_j"]).filter(
        (F.col("_i") < F.col("_j")) | (F.col("_x") < F.col("_y"))
    )
    return pairs.select(F.least("_x", "_y").alias("src"), F.greatest("_x", "_y").alias("dst")).distinct()


def _one_per_key(rows: DataFrame) -> DataFrame:
    """Let a join shuffle these narrow rows anew, one for each key.

    Straight behind an aggregate they would be joined where they are, and
    adaptive execution then leaves a hub's rows on the other side in one task.
    Coalescing forgets the layout, so both sides are plain shuffles, which it splits.
    """
    return rows.coalesce(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def star_edges(tagged: DataFrame) -> DataFrame:
    """Link each locus of a multi-mapped name to that name's least locus.

    Linear in the number of memberships; the least locus per name is a
    partial aggregate, so a name with very many rows costs no single task.
    """
    members = multimapped_memberships(tagged)
    least = _one_per_key(members.groupBy("qname").agg(F.min("locus_id").alias("dst")))
    return (
        members.join(least, "qname")
        .filter(F.col("locus_id") != F.col("dst"))
        .select(F.col("locus_id").alias("src"), "dst")
        .distinct()
    )


def multimap_hit_histogram(tagged: DataFrame) -> DataFrame:
    """How many multi-mapped names hit each number of loci, and the pairs they make."""
    sets = multimapped_memberships(tagged).groupBy("qname").agg(F.count(F.lit(1)).alias("n_loci"))
    return sets.groupBy(F.col("n_loci").cast("int").alias("n_loci")).agg(
        F.count(F.lit(1)).alias("n_names")
    ).withColumn(
        "n_edges", F.expr("n_names * n_loci * (n_loci - 1) div 2")
    )


def _oriented(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(u, v)`` with ``u > v``; self-loops and repeats dropped."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.filter(F.col("v") > F.col("u"))
        .join(_one_per_key(least), "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    least = e.groupBy("u").agg(F.min("v").alias("m"))
    leaves = (
        e.join(_one_per_key(least), "u")
        .filter(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )
    return leaves.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one out-edge and no target has one."""
    roles = e.select(F.col("u").alias("n"), F.lit(1).alias("out"), F.lit(0).alias("inn")).unionByName(
        e.select(F.col("v").alias("n"), F.lit(0).alias("out"), F.lit(1).alias("inn"))
    )
    bad = roles.groupBy("n").agg(F.sum("out").alias("o"), F.max("inn").alias("i")).filter(
        (F.col("o") > 1) | ((F.col("o") >= 1) & (F.col("i") == 1))
    )
    return bad.isEmpty()


def component_roots(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(u, v)``: every non-root node ``u`` of an edge with ``v``, its component's least id."""
    e = cut_lineage(_oriented(edges))
    for _ in range(max_rounds):
        if _is_star_forest(e):
            return e
        e = cut_lineage(_small_star(_large_star(e)))
    if _is_star_forest(e):
        return e
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(locus_id, component_id)`` for every vertex; ``component_id`` is the least
    ``locus_id`` reachable from it, and an isolated vertex labels itself."""
    roots = component_roots(edges, max_rounds)
    return (
        vertices.select("locus_id")
        .join(roots.select(F.col("u").alias("locus_id"), F.col("v").alias("_root")), "locus_id", "left")
        .select("locus_id", F.coalesce("_root", "locus_id").alias("component_id"))
    )


def component_summary(components: DataFrame, loci: DataFrame) -> DataFrame:
    """Per component: weight (sum of n_primary), n_loci, n_alignments and n_contigs."""
    joined = components.join(loci.select("locus_id", "contig", "n_alignments", "n_primary"), "locus_id")
    return joined.groupBy("component_id").agg(
        F.sum("n_primary").cast("bigint").alias("weight"),
        F.count(F.lit(1)).alias("n_loci"),
        F.sum("n_alignments").cast("bigint").alias("n_alignments"),
        F.countDistinct("contig").alias("n_contigs"),
    )


def component_size_histogram(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n_components")).withColumn(
        "n_loci", F.col("size") * F.col("n_components")
    )


# Components with at most this many edges get their depth from one breadth-first
# search inside a single task; larger ones are searched in distributed rounds.
LOCAL_DEPTH_LIMIT = 1_000_000
# Frontier rounds between lineage cuts of the collected depths.
_DEPTH_FOLD_EVERY = 16


def _search_one_component(rows: pd.DataFrame) -> pd.DataFrame:
    """Depth of one component from its edge rows ``(component_id, u, v)``."""
    root = int(rows["component_id"].iloc[0])
    adjacency: dict[int, list[int]] = {}
    for a, b in zip(rows["u"].tolist(), rows["v"].tolist()):
        adjacency.setdefault(a, []).append(b)
        adjacency.setdefault(b, []).append(a)
    seen = {root}
    frontier = [root]
    depth = 0
    while True:
        nxt = []
        for node in frontier:
            for other in adjacency.get(node, ()):
                if other not in seen:
                    seen.add(other)
                    nxt.append(other)
        if not nxt:
            return pd.DataFrame({"component_id": [root], "depth": [depth]})
        depth += 1
        frontier = nxt


def _frontier_depths(roots: DataFrame, adjacency: DataFrame) -> DataFrame:
    """``(root, depth)`` by breadth-first rounds from every root at once.

    In an undirected graph a neighbour of a node at distance ``d`` is at
    ``d - 1``, ``d`` or ``d + 1``, so the next frontier is the neighbours of
    the current one minus the current and previous frontiers; no visited set
    is kept.  One round per hop, each cut from the lineage.
    """
    spark = roots.sparkSession
    frontier = cut_lineage(roots.select(F.col("component_id").alias("node"), F.col("component_id").alias("root")))
    previous = frontier.limit(0)
    found = spark.createDataFrame([], "root bigint, depth bigint")
    pending = []
    depth = 0
    while True:
        nxt = (
            frontier.join(adjacency, frontier["node"] == adjacency["u"])
            .select(F.col("v").alias("node"), "root")
            .distinct()
            .join(frontier, ["node", "root"], "left_anti")
            .join(previous, ["node", "root"], "left_anti")
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        depth += 1
        pending.append(nxt.select("root").distinct().withColumn("depth", F.lit(depth).cast("bigint")))
        if len(pending) >= _DEPTH_FOLD_EVERY:
            for part in pending:
                found = found.unionByName(part)
            found = cut_lineage(found.groupBy("root").agg(F.max("depth").alias("depth")))
            pending = []
        previous, frontier = frontier, nxt
    for part in pending:
        found = found.unionByName(part)
    return found.groupBy("root").agg(F.max("depth").alias("depth"))


def component_depth(
    components: DataFrame, edges: DataFrame, local_limit: int = LOCAL_DEPTH_LIMIT
) -> DataFrame:
    """Greatest hop distance from each component's least locus, for components of two or more.

    ``components(locus_id, component_id)`` with ``component_id`` the least
    locus id.  Each component with at most ``local_limit`` edges is searched
    whole in one task (its edges grouped by component, ``applyInPandas``);
    bigger components, which may hold a large share of the graph, are
    searched by distributed frontier rounds, whose number is the depth of the
    deepest big component only.  Both ways are exact.
    """
    both = _oriented(edges)
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_loci"))
    multi = sizes.filter(F.col("n_loci") >= 2)
    owner = components.select(F.col("locus_id").alias("u"), "component_id")
    labelled = cut_lineage(both.join(owner, "u").select("component_id", "u", "v"))
    n_edges = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_edges"))
    big_roots = cut_lineage(n_edges.filter(F.col("n_edges") > int(local_limit)).select("component_id"))

    ship_package(components.sparkSession)
    local = labelled.join(big_roots, "component_id", "left_anti").groupBy("component_id").applyInPandas(
        _search_one_component, "component_id bigint, depth bigint"
    )

    big_edges = labelled.join(big_roots, "component_id", "left_semi")
    adjacency = cut_lineage(
        big_edges.select("u", "v").unionByName(big_edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    )
    distributed = _frontier_depths(big_roots, adjacency).select(F.col("root").alias("component_id"), "depth")

    depths = local.unionByName(distributed)
    return multi.join(depths, "component_id", "left").select(
        "component_id", "n_loci", F.coalesce("depth", F.lit(0)).cast("bigint").alias("depth")
    )


# Reference SQL (DuckDB).  Labels flow only to greater ids, so the least id of a
# component reaches all of it while other labels stop early.
GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM locus_links WHERE src <> dst
  UNION SELECT dst AS a, src AS b FROM locus_links WHERE src <> dst),
reach(node, label) AS (
  SELECT locus_id, locus_id FROM locus_nodes
  UNION
  SELECT e.b, r.label FROM reach r JOIN e ON e.a = r.node WHERE e.b > r.label)
SELECT node AS locus_id, min(label) AS component_id FROM reach GROUP BY node
"""

GRAPH_COMPONENT_WEIGHTS_SQL = f"""
WITH c AS ({GRAPH_COMPONENTS_SQL})
SELECT c.component_id, CAST(sum(n.n_primary) AS BIGINT) AS weight, CAST(count(*) AS BIGINT) AS n_loci,
       CAST(sum(n.n_alignments) AS BIGINT) AS n_alignments, CAST(count(DISTINCT n.contig) AS BIGINT) AS n_contigs
FROM c JOIN locus_nodes n ON n.locus_id = c.locus_id
GROUP BY c.component_id
"""

COMPONENT_SIZE_HISTOGRAM_SQL = f"""
WITH c AS ({GRAPH_COMPONENTS_SQL}),
s AS (SELECT component_id, count(*) AS size FROM c GROUP BY component_id)
SELECT CAST(size AS BIGINT) AS size, CAST(count(*) AS BIGINT) AS n_components,
       CAST(size * count(*) AS BIGINT) AS n_loci
FROM s GROUP BY size
"""


def _balanced_on(weights: str) -> str:
    from locusframe.operators.sharding import BALANCED_SHARDS_SQL

    return BALANCED_SHARDS_SQL.replace("FROM component_weights", f"FROM {weights}")


GRAPH_SHARD_ASSIGNMENT_SQL = f"""
WITH RECURSIVE comp AS ({GRAPH_COMPONENTS_SQL}),
weights AS (SELECT c.component_id, CAST(sum(n.n_primary) AS BIGINT) AS weight
            FROM comp c JOIN locus_nodes n USING (locus_id) GROUP BY c.component_id),
shards AS ({_balanced_on("weights")})
SELECT c.locus_id, c.component_id, s.shard_id FROM comp c JOIN shards s USING (component_id)
"""

# Reference SQL (DuckDB) for component depth: walks from each root of length below the
# component's size, then the largest shortest distance.
COMPONENT_DEPTH_SQL = (
    GRAPH_COMPONENTS_SQL.strip().split("SELECT node AS locus_id, min(label) AS component_id FROM reach")[0].rstrip()
    + """,
comp AS (SELECT node AS locus_id, min(label) AS component_id FROM reach GROUP BY node),
sizes AS (SELECT component_id, count(*) AS n FROM comp GROUP BY component_id HAVING count(*) >= 2),
walk(node, root, d) AS (
  SELECT component_id, component_id, 0 FROM sizes
  UNION
  SELECT e.b, w.root, w.d + 1 FROM walk w JOIN e ON e.a = w.node JOIN sizes s ON s.component_id = w.root
  WHERE w.d + 1 < s.n)
SELECT s.component_id, CAST(s.n AS BIGINT) AS n_loci, CAST(max(m.md) AS BIGINT) AS depth
FROM sizes s JOIN (SELECT root, node, min(d) AS md FROM walk GROUP BY root, node) m ON m.root = s.component_id
GROUP BY s.component_id, s.n
"""
)
