"""From links between documents to groups of documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusframe.operators.graph import component_roots


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking rows ``a[i]`` and ``b[i]``; equal labels mean one group.

    A label is the position of a row of the group, and that row's own label.
    """
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low != high
        if not open_.any():
            break
        a, b = a[open_], b[open_]
        np.minimum.at(labels, high[open_], low[open_])
        while True:
            further = labels[labels]
            if (further == labels).all():
                break
            labels = further
    return labels


def with_components(nodes: DataFrame, links: DataFrame, node: str) -> DataFrame:
    """``nodes`` with ``component_id``, the smallest ``node`` that ``links(src, dst)`` reach."""
    roots = component_roots(links)
    roots = roots.select(F.col("u").alias(node), F.col("v").alias("component_id"))
    return nodes.join(roots, node, "left").withColumn("component_id", F.coalesce("component_id", node))
