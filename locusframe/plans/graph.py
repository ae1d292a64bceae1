"""Jobs over a given locus graph (``locus_nodes``, ``locus_links``) and component weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusframe.operators import bridges
from locusframe.operators import graph as G
from locusframe.operators.ordering import rank_components
from locusframe.operators.pipeline import component_weights
from locusframe.operators.sharding import balanced_shards as _balanced_shards
from locusframe.operators.sharding import shard_loads
from locusframe.plans.common import HEAD, NUM_SHARDS, table
from locusframe.session import cut_lineage


def _components(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    nodes = table(spark, data_dir, "locus_nodes")
    links = table(spark, data_dir, "locus_links")
    return nodes, links, G.connected_components(nodes, links)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least reachable locus id of every locus."""
    return _components(spark, data_dir)[2]


def graph_component_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, size, alignments and contigs of each component."""
    nodes, _, components = _components(spark, data_dir)
    return G.component_summary(components, nodes)


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of components of each size."""
    return G.component_size_histogram(_components(spark, data_dir)[2])


def component_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest hop distance from each component's least locus."""
    _, links, components = _components(spark, data_dir)
    return G.component_depth(cut_lineage(components), links)


def component_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single links that hold a component together, with the weight on either side."""
    return bridges.component_bridges(table(spark, data_dir, "locus_nodes"), table(spark, data_dir, "locus_links"))


def graph_shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every locus, whole components balanced by primary count."""
    nodes, _, components = _components(spark, data_dir)
    components = cut_lineage(components)
    weights = component_weights(components, nodes)
    shards = _balanced_shards(weights, NUM_SHARDS, HEAD)
    return components.join(shards, "component_id").select("locus_id", "component_id", "shard_id")


def component_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components heaviest first with running totals."""
    return rank_components(table(spark, data_dir, "component_weights"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every weighted component."""
    return _balanced_shards(table(spark, data_dir, "component_weights"), NUM_SHARDS, HEAD)


def shard_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load of each shard after balanced assignment."""
    weights = table(spark, data_dir, "component_weights")
    shards = cut_lineage(_balanced_shards(weights, NUM_SHARDS, HEAD))
    return shard_loads(weights, shards, NUM_SHARDS).select(
        "shard_id", "n_components", "load", F.col("ratio").cast("double").alias("ratio")
    )
