"""Reading the input tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Tables are read with their declared schema so that
column types are fixed whatever the writer chose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusframe.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, cast to the declared schema if known."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
