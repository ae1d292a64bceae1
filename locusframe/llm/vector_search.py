"""Exact top-k search by inner product with MaxScore.

The index treats a vector as a document with signed terms: a positive component
``t`` puts it on the posting list ``(t, +)``, a negative one on ``(t, -)``.  A
query component scores above zero only on the list of its own sign, and there
by at most its size times the largest component of the list: the list's bound.

Lists are taken by falling bound.  Once the bounds of the remaining lists
together stay below the k-th best score so far, those lists are non-essential:
a vector on none of the essential ones cannot enter the result.  Vectors on an
essential list are scored on those lists first and probed on the others only
while their score plus the remaining bounds can still reach the k-th best.

Vectors are dealt over shards and queries over blocks; each pair of them is a
task's work, and the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusframe.llm.common import read_table
from locusframe.llm.vectors import is_finite_vector, matrix
from locusframe.session import ship_package

#: Vectors of a shard, queries of a block.
SHARD = 8192
BLOCK = 2048
#: Vectors scored before the bound of the k-th best is looked at again.
_CHUNK = 2048
#: Lists probed between two looks at the bound.
_PROBE = 8


class Shard:
    """Vectors of one shard as columns, with the bound of each posting list."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.columns = ids[order], np.ascontiguousarray(values[order].T)
        self.most = self.columns.max(axis=1, initial=0)  # of the lists (t, +)
        self.least = self.columns.min(axis=1, initial=0)  # of the lists (t, -)

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query itself; ties go to the smaller id."""
        bounds = np.where(query > 0, query * self.most, query * self.least)
        terms = np.argsort(-bounds, kind="stable")
        terms = terms[query[terms] != 0]
        left = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # bounds of a term and those after it
        ids, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        for at in range(0, len(self.ids), _CHUNK):
            columns = self.columns[:, at : at + _CHUNK]
            floor = scores[-1] if len(scores) == k else -np.inf
            # Essential: the terms before the first point where what is left can't reach the floor.
            essential = int(np.argmax(left < floor)) if (left < floor).any() else len(terms)
            first = query.copy()
            first[terms[essential:]] = 0
            total = first @ columns
            # A vector on no essential list has at most 0 here, so it can't reach the floor either.
            rows = np.flatnonzero((total + left[essential] >= floor) & (self.ids[at : at + _CHUNK] != own_id))
            total = total[rows]
            for done in range(essential, len(terms), _PROBE):
                able = total + left[done] >= floor
                rows, total = rows[able], total[able]
                if not len(rows):
                    break
                more = terms[done : done + _PROBE]
                total = total + query[more] @ columns[more].take(rows, axis=1)
            ids, scores = _best(np.append(ids, self.ids[at + rows]), np.append(scores, total), k)
        return ids, scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, best first; ties go to the smaller id."""
    if len(scores) > k:
        high = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[high], scores[high]
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def exact_type(values: np.ndarray) -> type:
    """Floating point where it holds the product of any two rows exactly, as it multiplies much faster; else integers."""
    largest = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return np.float64 if values.shape[1] * largest**2 <= 2**53 else np.int64


def _search(k: int):
    def step(table: pa.Table) -> pa.Table:
        asked = table.column("asked").to_numpy()
        ids, values = table.column("id").to_numpy(), matrix(table.column("vector"))
        values = values.astype(exact_type(values))
        out = []
        if not asked.all():
            shard = Shard(ids[~asked], values[~asked])
            for own, query in zip(ids[asked], values[asked]):
                found, scores = shard.search(own, query, k)
                out.append((np.full(len(found), own), found, scores))
        columns = [np.concatenate(c) if out else np.zeros(0, np.int64) for c in (zip(*out) if out else [()] * 3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (c.astype(np.int64) for c in columns))))

    return step


def top_matches(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    shard: int = SHARD,
    block: int = BLOCK,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the highest inner product.

    ``vector`` holds whole numbers; ``queries`` says which rows ask.  All rows but
    those with the query's own id are candidates, ties go to the smaller id, and
    a query with fewer than ``k`` candidates gets them all.  Only vectors of the
    query's length are candidates.  Rows with a null id, a null vector or null or
    non-finite components take no part.  Rows that repeat an id are one vector.
    """
    usable = vectors.filter(is_finite_vector(F.col(vector)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), queries.alias("asks")
    )
    usable = usable.dropDuplicates(["id"]).withColumn("size", F.size("vector"))
    count = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = -(-count[0] // shard) or 1, -(-count[1] // block) or 1
    place = lambda parts, salt: F.array(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(parts)).cast("int"))
    every = lambda parts: F.sequence(F.lit(0), F.lit(parts - 1))
    # Each vector is a candidate in its shard for every block; one that asks is also a query of its block in every shard.
    roles = F.when(F.col("asks"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    dealt = usable.withColumn("asked", F.explode(roles))
    dealt = dealt.withColumn("shard", F.explode(F.when(F.col("asked"), every(shards)).otherwise(place(shards, 1))))
    dealt = dealt.withColumn("block", F.explode(F.when(F.col("asked"), place(blocks, 2)).otherwise(every(blocks))))
    dealt = dealt.select("size", "shard", "block", "asked", "id", "vector")
    ship_package(vectors.sparkSession)
    found = dealt.groupBy("size", "shard", "block").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = read_table(spark, data_dir, "embeddings").filter(is_finite_vector(F.col("embedding")))
    return top_matches(rows.select("vec_id", steps.alias("embedding")), F.col("vec_id") % 50 == 0, k=5)
