"""Surrogate keys: the current maximum and dense numbering in a sort order.

A global ``row_number() OVER (ORDER BY k)`` moves every row into one task. Here the rows are
range-partitioned on the sort order instead (Spark samples the cut points), each range is
sorted locally, and a tiny table of per-range row counts gives every range its starting
offset. The rows never leave their range, the offsets table has one row per range (its size
is the partition count, not the data), and the result equals the global row number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargrain.session import new_work_dir, shuffle_partitions

_RANGE = "__range"
_POS = "__pos"


def max_key(df: DataFrame, key: str) -> int:
    """Largest key of a table, 0 for an empty table (one scalar reaches the driver)."""
    row = df.agg(F.coalesce(F.max(F.col(key)), F.lit(0)).cast("bigint").alias("m")).first()
    return int(row["m"])



def _sort_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def assign_dense_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key: str,
    start: int = 0,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``key`` = start + 1-based position of the row in ``order_by`` order (dense, no gaps).

    The ordering must be unique, otherwise tied rows are numbered in an arbitrary order. The
    range-partitioned rows are written once to the shared folder (so this function runs a
    job), and counts and numbering always agree, even if executors are lost and tasks rerun.
    """
    return assign_dense_keys_counted(df, order_by, key, start, num_ranges)[0]


def assign_dense_keys_counted(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key: str,
    start: int = 0,
    num_ranges: int | None = None,
) -> tuple[DataFrame, int]:
    """``assign_dense_keys`` that also returns how many keys it assigned."""
    spark = df.sparkSession
    n = num_ranges or shuffle_partitions(spark)
    cols = _sort_columns(order_by)
    # Range boundaries come from a sample, so two evaluations of the range exchange could cut
    # the rows differently. The ranged rows are therefore written once (to a new folder under
    # the shared checkpoint folder) and both the per-range counts and the numbering read them.
    staged = new_work_dir(spark, "dense-keys")
    (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_RANGE, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .write.parquet(staged)
    )
    ranged = spark.read.parquet(staged)
    # One row per range (at most ``n`` rows reach the driver): its size and the id of its
    # first row. Each range starts after the rows of all earlier ranges.
    sizes = sorted(
        (r[0], r[1], r[2])
        for r in ranged.groupBy(_RANGE)
        .agg(F.count(F.lit(1)), F.min(_POS))
        .collect()
    )
    offsets, before = [], 0
    for rng, count, first in sizes:
        offsets.append((rng, first, before))
        before += count
    table = spark.createDataFrame(offsets, f"{_RANGE} int, __first long, __before long")
    numbered = ranged.join(F.broadcast(table), _RANGE).withColumn(
        key,
        (F.lit(start) + F.col("__before") + (F.col(_POS) - F.col("__first")) + F.lit(1)).cast(
            "bigint"
        ),
    )
    return numbered.drop(_RANGE, _POS, "__first", "__before"), before


def resequence(
    df: DataFrame, order_by: Sequence[str | Column], id_col: str, start: int = 0
) -> DataFrame:
    """Renumber ``id_col`` from ``start + 1`` so that id order follows ``order_by``.

    Put the old id last in ``order_by`` to break ties, as the ordering must be unique.
    """
    out = assign_dense_keys(df, order_by, "__new_id", start=start)
    return out.drop(id_col).withColumnRenamed("__new_id", id_col).select(*df.columns)
