"""Reading a source table over JDBC in parallel.

Connection options always come from the caller (never from code). A partitioned read splits
the key range into ``num_partitions`` stride queries, so each executor pulls a slice; the
bounds come from one ``min``/``max`` query pushed to the database. Filters and column
selections applied to the result are pushed into each slice's SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               options: dict[str, str]) -> tuple[int, int] | None:
    """(min, max) of a numeric column, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = (
        spark.read.format("jdbc").option("url", url).option("dbtable", q).options(**options)
        .load().first()
    )
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str],
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A JDBC table as a DataFrame, read in ``num_partitions`` slices of the key range when
    ``partition_column`` is given."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
        .options(**options)
    )
    if partition_column:
        bounds = key_bounds(spark, url, table, partition_column, options)
        if bounds is not None:
            lo, hi = bounds
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi + 1))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load()
