"""Embedding groups and top-k search against plain products of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from locusframe.llm.embedding_dedup import near_duplicate_vectors
from locusframe.llm.vector_search import exact_type, top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, node int"


def test_groups_match_plain_cosines(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 12))
    values = np.concatenate([base, base[:20] * 5 + rng.normal(size=(20, 12)) * 0.35, base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2, 0) for i, v in enumerate(values)]
    odd = [(100, None, 1, 0), (101, [0.0] * 12, 1, 0), (102, [math.nan] * 12, 1, 0), (103, rows[0][1], None, 0), (104, [1.0, None], 1, 0), (105, [1.0], 1, 0)]
    unit = values.astype(float) / np.linalg.norm(values.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    np.fill_diagonal(linked, False)
    reach = np.linalg.matrix_power((linked | np.eye(len(unit), dtype=bool)).astype(float), 16) > 0
    want = {i: (int(linked[i].sum()), int(np.flatnonzero(reach[i])[0])) for i in range(len(unit))}
    want |= {row[0]: (0, row[0]) for row in odd}
    for tile in (7, 4096):
        got = near_duplicate_vectors(spark.createDataFrame(rows + odd, SCHEMA), tile=tile).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_search_matches_plain_products(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(-40, 40, size=(300, 9))
    values[50:90] = values[10]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(500, None), (510, [1, None]), (None, [1] * 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    scores = values @ values.T
    want = []
    for query in range(0, 300, 10):
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[query, i], i))[:5]
        want += [(query, rank + 1, i, int(scores[query, i])) for rank, i in enumerate(best)]
    for shard in (64, 8192):
        got = top_matches(vectors, F.col("vec_id") % 10 == 0, k=5, shard=shard, block=16)
        assert sorted(map(tuple, got.collect())) == want


def test_products_stay_exact_for_large_numbers(spark):
    near, far = np.array([[2**26 - 1, 2**26 - 1]]), np.array([[2**26, 2**26 + 1]])
    assert exact_type(near) is np.float64 and exact_type(far) is exact_type(-far) is np.int64
    # Scores that differ by one, where floating point knows even numbers only.
    rows = [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1]), (3, [2**30, -1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    got = top_matches(vectors, F.col("vec_id") == 0, k=3).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 2, 2**60 + 1), (0, 2, 1, 2**60), (0, 3, 3, 2**60 - 1)]


def test_search_scans_the_vectors_once(spark):
    vectors = spark.range(40).selectExpr("id AS vec_id", "array(id, 1L) AS embedding")
    plan = top_matches(vectors, F.col("vec_id") < 3, shard=8, block=2)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Range (") == 1


def test_repeated_ids_are_one_vector_and_null_never_asks(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3, 4]), (1, [3, 4]), (None, [9, 9]), (2, None), (3, [5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    asks = F.when(F.col("vec_id") != 1, True)
    for shard, block in ((1, 1), (8192, 2048)):
        got = top_matches(vectors, asks, shard=shard, block=block)
        assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 11)]


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, embedding array<long>")
    assert [tuple(r) for r in top_matches(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert top_matches(two.limit(0), F.lit(True)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
