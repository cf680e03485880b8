"""Reading source tables stored as one parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet``: filters and column selections reach the parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
