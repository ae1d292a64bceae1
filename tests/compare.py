"""Row comparison helpers: DuckDB over a folder of tables, and bag-of-rows equality."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "alignments",
    "sam_lines",
    "contigs",
    "regions",
    "gtf_lines",
    "run_lines",
    "shard_sizes",
    "locus_nodes",
    "locus_links",
    "component_weights",
]


def data_dir(scale: str = "sf0.001") -> str:
    """Folder of the test tables at a scale; ``TEST_DATA_DIR`` holds all scales."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer() and abs(value) < 2**53:
            return int(value)
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((3, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, float(v), ""))
        elif isinstance(v, str):
            out.append((1, 0.0, v))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    """Compare a Spark result with an expected pandas frame as bags of rows."""
    got = spark_df.toPandas()
    cols = columns or list(got.columns)
    assert list(got.columns)[: len(cols)] == cols or set(cols) <= set(got.columns)
    g = rows_of(got, cols)
    e = rows_of(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
