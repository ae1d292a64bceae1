"""Whitening of embeddings: components of equal variance without correlation.

Means and covariances come from integer components, so they are exact whatever
the order in which tasks add them up.  Their products are taken bit-sliced: each
dimension is shifted to start at zero and its bit planes are packed across rows
into 64-bit words; the ones that two planes share, counted and weighted by the
planes' powers of two, add up to the product of the two dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusframe.llm.common import map_arrow, read_table, stored
from locusframe.llm.vectors import is_finite_vector, matrix

#: Rows whose bit planes are compared at a time: 64 words a plane.
BLOCK = 4096


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bits of non-negative ``values`` (rows, dimensions) as words: (bits, dimensions, rows / 64)."""
    rows, _ = values.shape
    padded = np.pad(values, ((0, -rows % 64), (0, 0)))
    bits = range(max(1, int(values.max(initial=0)).bit_length()))
    planes = [np.packbits((padded >> bit & 1).astype(bool), axis=0).T for bit in bits]
    return np.ascontiguousarray(planes).view(np.uint64)


def products(values: np.ndarray) -> np.ndarray:
    """Sums over rows of the products of any two columns of ``values``, as exact Python integers.

    A row starts with a one, so the first line of the result holds the number of rows and the sums.
    """
    values = np.pad(values, ((0, 0), (1, 0)), constant_values=1)
    low = values.min(axis=0)
    low[0] = 0
    planes = bit_planes(values - low)
    total = np.zeros((len(low), len(low)), object)
    for a, left in enumerate(planes):
        for b, right in enumerate(planes[: a + 1]):
            shared = np.bitwise_count(left[:, None] & right[None]).sum(axis=2, dtype=np.int64)
            total += (shared if a == b else shared + shared.T).astype(object) << (a + b)
    low, sums = low.astype(object), total[0]
    return total + np.outer(low, sums) + np.outer(sums, low) + total[0, 0] * np.outer(low, low)


def _summed(measure: Callable[[np.ndarray], np.ndarray], kind: pa.DataType):
    """One row for each entry of the symmetric matrix that ``measure`` gives for a task's vectors."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = matrix(pa.chunked_array([batch.column(0)]))
            for at in range(0, len(values), BLOCK):
                total = total + measure(values[at : at + BLOCK])
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j].tolist(), kind)], ["i", "j", "total"])

    return step


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: pa.DataType, sql_kind: str) -> np.ndarray:
    """The matrices of all tasks added up by Spark; as large as the dimensions squared, whatever the rows."""
    parts = map_arrow(vectors, _summed(measure, kind), f"i int, j int, total {sql_kind}")
    sums = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = 1 + max((r.i for r in sums), default=-1)
    out = np.zeros((size, size), object if sql_kind.startswith("decimal") else float)
    for r in sums:
        out[r.i, r.j] = out[r.j, r.i] = int(r.total) if out.dtype == object else r.total
    return out


class Whitening:
    """Projection of integer vectors on the components of their covariance, scaled to unit variance."""

    def __init__(self, totals: np.ndarray, components: int):
        self.n, self.sums = int(totals[0, 0]), totals[0, 1:]
        scatter = self.n * totals[1:, 1:] - np.outer(self.sums, self.sums)  # centred while still exact
        covariance = (scatter / self.n**2).astype(float)
        values, vectors = np.linalg.eigh(covariance)
        order = np.argsort(-values, kind="stable")[:components]
        values, spread = values[order], float(np.trace(covariance))
        #: Components without variance can't be scaled; rounding leaves them a value near zero.
        self.real = values > len(covariance) * np.finfo(float).eps * max(spread, 0)
        self.explained = np.where(self.real, values / (spread or 1.0), 0.0)
        self.projection = vectors[:, order] / np.sqrt(np.where(self.real, values, 1.0))

    def centred(self, values: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly."""
        return self.n * values - self.sums.astype(np.int64)

    def apply(self, values: np.ndarray) -> np.ndarray:
        return self.centred(values) / self.n @ self.projection


def _applied(fit: Whitening):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(fit.real)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                values = matrix(pa.chunked_array([rows.column(1)]))
                deviation = (fit.centred(values).astype(object) ** 2).sum(axis=1)
                whitened = fit.apply(values)
                ids = rows.column(0).take(pa.array(np.repeat(np.arange(len(values)), count)))
                yield pa.record_batch(
                    [
                        ids,
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(values))),
                        pa.array(np.repeat(deviation, count).tolist(), pa.decimal128(38, 0)),
                        pa.array(whitened.ravel(), mask=np.tile(~fit.real, len(values))),
                        pa.array(np.tile(fit.explained, len(values))),
                    ],
                    ["vec_id", "component", "deviation", "whitened", "explained"],
                )

    return step


def whiten(vectors: DataFrame, components: int = 16, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for each vector and component.

    ``vector`` is an array of integers.  The fit takes each distinct vector once:
    ``n`` of them.  Components are numbered from 1 by falling variance, up to
    ``components`` or the number of dimensions; ``explained`` is a component's
    share of all variance.  ``deviation`` is the squared length of ``n`` times
    the vector less the sum of all.  ``identity_error`` is measured on the
    whitened vectors themselves: the largest entry by which their covariance
    differs from the identity.

    Null and empty vectors, vectors with a null component and vectors of another
    length than the most frequent one (of equally frequent ones the longest)
    take no part.  Null and repeated ids stay as they are.  A component without
    variance, as when all vectors are equal, has a null ``whitened`` and explains
    0.  Other columns are not read.
    """
    columns = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("x"))
    rows = rows.filter((F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull()))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    if not lengths:
        return vectors.sparkSession.createDataFrame([], columns)
    rows = rows.filter(F.size("x") == lengths[0]["size"])

    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fit = Whitening(_total(distinct, products, pa.decimal128(38, 0), "decimal(38,0)"), components)

    def scatter(values: np.ndarray) -> np.ndarray:
        whitened = fit.apply(values)[:, fit.real]
        return whitened.T @ whitened

    error = 0.0
    if fit.real.any():
        covariance = _total(distinct, scatter, pa.float64(), "double") / fit.n
        error = float(np.abs(covariance - np.eye(len(covariance))).max())
    out = map_arrow(rows, _applied(fit), "vec_id long, component int, deviation decimal(38,0), whitened double, explained double")
    return out.select(
        "vec_id", "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings in steps of 1/64, whitened to 16 components."""
    vectors = read_table(spark, data_dir, "embeddings").filter(is_finite_vector(F.col("embedding")))
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(64 * c) + 1_000_000)
    whitened = whiten(vectors.select("vec_id", steps.alias("steps")), components=16, vector="steps")
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
