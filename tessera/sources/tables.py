"""Access to the landed Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``.

    Column pruning and filters of the caller's plan reach the Parquet scan, so
    callers select only what they need after this call.
    """
    return spark.read.parquet(table_path(root, name))
