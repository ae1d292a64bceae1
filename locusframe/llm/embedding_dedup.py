"""Near-duplicate embeddings by quantised tile products with exact results.

Vectors are compared within a label by cosine.  A label's vectors are hashed
into chunks of at most about ``TILE`` rows, and each pair of chunks is one tile
and one task's work, however large the label.

In a tile every unit vector ``u`` is rounded to 8-bit integers ``q`` with a
scale ``s``.  With ``e = u - s q``, the cosine of ``u`` and ``v`` differs from
the integer product by at most ``|e| |t r| + |s q| |f| + |e| |f|`` (Cauchy and
Schwarz), where ``t r`` and ``f`` are the same for ``v``.  A pair whose product
plus that bound is under the threshold is out, one whose product less the bound
is over it is in, and only the pairs between are computed in double precision.

A tile returns a count for each vector and one link for each vector that joins
it to its group, so thousands of equal vectors do not give millions of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusframe.llm.common import read_table, stored
from locusframe.llm.linking import join_labels, with_components
from locusframe.llm.vectors import is_finite_vector, matrix
from locusframe.session import ship_package

#: Rows of a chunk; a tile compares two.
TILE = 4096
#: Rows of a tile whose products are held at a time.
_STRIP = 512
#: Covers rounding in double precision: far more than it can be, far less than matters.
_SLACK = 1e-9
#: Products of 8-bit integers stay exact in single precision for so many components.
_EXACT = 1024


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale, the length of the rounded vector and of its error."""
    scale = np.abs(unit).max(axis=1, initial=1e-300) / 127
    rounded = np.rint(unit / scale[:, None]).astype(np.int8)
    back = rounded * scale[:, None]
    return rounded, scale, np.linalg.norm(back, axis=1), np.linalg.norm(unit - back, axis=1)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float):
    """Strip by strip, the rows of ``a`` and ``b`` (unit vectors) with cosine at or over the threshold."""
    qa, sa, la, ea = quantised(a)
    qb, sb, lb, eb = quantised(b)
    right = qb.astype(np.float32)
    for at in range(0, len(a), _STRIP):
        rows = slice(at, at + _STRIP)
        left = qa[rows].astype(np.float32)
        product = sum(
            (left[:, i : i + _EXACT] @ right[:, i : i + _EXACT].T).astype(np.float64) for i in range(0, a.shape[1], _EXACT)
        )
        product *= sa[rows, None] * sb
        bound = ea[rows, None] * lb + la[rows, None] * eb + ea[rows, None] * eb + _SLACK
        near = product - bound >= threshold
        i, j = np.nonzero((product + bound >= threshold) & ~near)
        for k in range(0, len(i), 1 << 16):
            x, y = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
            near[x, y] = np.einsum("ij,ij->i", a[at + x], b[y]) >= threshold
        x, y = np.nonzero(near)
        yield x + at, y


def _tile(threshold: float):
    def step(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_numpy()
        vectors = matrix(table.column("vector")).astype(np.float64)
        # Scaling first keeps the squares of very large and very small components finite.
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        part = table.column("part").to_numpy()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        a, b = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(a) and len(b):
            for x, y in close_pairs(vectors[a], vectors[b], threshold):
                x, y = a[x], b[y]
                if low == high:
                    x, y = x[x != y], y[x != y]
                else:
                    links += np.bincount(y, minlength=len(ids))
                links += np.bincount(x, minlength=len(ids))
                labels = join_labels(labels, x, y)
        some = np.flatnonzero(links)
        return pa.table({"node": ids[some], "links": links[some], "other": ids[labels[some]]})

    return step


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    tile: int = TILE,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors of one label and length are linked when their cosine in double
    precision is at least ``threshold``; ``n_links`` counts a vector's links,
    ``component_id`` is the smallest id that links reach and ``kept`` marks the
    vector with that id.  Null and zero vectors, vectors with null or non-finite
    components and vectors without label or id link with nothing.  Rows that
    repeat an id are one vector each in a comparison but do not link with one
    another, and each shows the links of all.  Other columns are not read.
    """
    # Components stay as narrow as they are stored until a tile computes with them.
    stored_as = vectors.select(F.col(vector)).schema[0].dataType
    narrow = stored_as if stored_as == T.ArrayType(T.FloatType(), stored_as.containsNull) else T.ArrayType(T.DoubleType())
    rows = vectors.select(F.col(vec_id).cast("long").alias("node"), F.col(label).alias("label"), F.col(vector).cast(narrow).alias("vector"))
    usable = is_finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    usable = rows.filter(usable & F.col("label").isNotNull() & F.col("node").isNotNull())
    usable = usable.dropDuplicates(["node"]).withColumn("size", F.size("vector"))
    parts = usable.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("parts"))
    dealt = usable.join(parts, ["label", "size"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select(
        "label", "size", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "vector"
    )
    ship_package(vectors.sparkSession)
    found = dealt.groupBy("label", "size", "low", "high").applyInArrow(_tile(threshold), "node long, links long, other long")
    found = stored(found, "vector-links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = with_components(rows.select("node"), found.select(F.col("node").alias("src"), F.col("other").alias("dst")), "node")
    return groups.join(counts, "node", "left").select(
        F.col("node").alias("vec_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        "component_id",
        F.coalesce(F.col("node") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of the stored embeddings at a cosine of 0.98 within a label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.98)
