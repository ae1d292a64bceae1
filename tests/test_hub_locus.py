"""A locus linked to very many others: its edges are spread over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from locusframe.operators.graph import _large_star, connected_components


def test_hub_is_split_and_labelled(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        n = 300_000
        edges = spark.range(1, n, numPartitions=8).select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
        star = _large_star(edges)
        assert star.count() == n - 1
        star.collect()
        assert "skew=true" in star._jdf.queryExecution().executedPlan().toString()
        found = connected_components(
            spark.range(n).withColumnRenamed("id", "locus_id"), edges.select(F.col("u").alias("src"), F.col("v").alias("dst"))
        )
        assert found.filter("component_id <> 0").isEmpty() and found.count() == n
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
