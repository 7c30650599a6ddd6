"""Raw table scans from a folder of Parquet drops (one ``<table>.parquet`` per dataset)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one raw table; projections and filters downstream reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))
