"""Full copies compared by checksums of key ranges, so that a daily run only joins what changed.

Two copies of a source table are mostly equal. Each is summed up to one row for each range of keys;
where the sums of a range agree, the run would leave its members as they are, so neither its
dimension rows nor its part of the copy are joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargrain.operators.dimensions import DimensionSpec, RunResult, apply_snapshot
from stargrain.operators.keys import max_key
from stargrain.session import new_work_dir

# Lists of at most so many changed ranges (one integer each) are broadcast; longer ones are shuffled.
BROADCAST_RANGES = 1_000_000


def range_start(key: str | Column, width: int) -> Column:
    """The first key of the range of ``width`` keys that holds ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    return key - F.pmod(key, F.lit(width))


def range_checksums(copy: DataFrame, key: str, attributes: Sequence[str], width: int) -> DataFrame:
    """(range_start, rows, bits, total) of each range that holds a row. Order doesn't matter; repeated
    rows do, as they are counted and summed besides the exclusive or, in which they would cancel out.
    """
    # A hash of several columns skips NULLs, so each column also tells whether it is NULL.
    row = F.xxhash64(key, *[c for a in attributes for c in (F.col(a), F.col(a).isNull())])
    return (
        copy.select(range_start(key, width).alias("range_start"), row.alias("row"))
        .groupBy("range_start")
        .agg(
            F.count("*").alias("rows"),
            F.bit_xor("row").alias("bits"),
            F.sum(F.col("row").bitwiseAND(F.lit(0x7FFFFFFF))).alias("total"),
        )
    )


def changed_ranges(
    before: DataFrame, after: DataFrame, key: str, attributes: Sequence[str], width: int
) -> DataFrame:
    """range_start of every range of keys whose rows differ between two copies."""
    sums = [range_checksums(copy, key, attributes, width) for copy in (before, after)]
    # Ranges that agree have the same row on both sides, which leaves a count of two.
    return (
        sums[0].union(sums[1])
        .groupBy("range_start", "rows", "bits", "total")
        .agg(F.count("*").alias("copies"))
        .where("copies = 1")
        .select("range_start")
        .distinct()
    )


def apply_changed_ranges(
    dim: DataFrame,
    before: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    run_date: dt.date,
    width: int = 100,
) -> RunResult:
    """One daily run like ``apply_snapshot``, over the ranges of ``width`` keys in which ``snapshot``
    differs from ``before``, the copy that was applied last.

    The result is the same, as a copy that repeats a member's rows changes nothing. Narrow ranges skip
    more where changes are scattered; their list has one row for each changed range.
    """
    spark, key = dim.sparkSession, spec.natural_key
    folder = new_work_dir(spark, "changed-ranges")
    changed_ranges(before, snapshot, key, spec.attributes, width).write.parquet(folder)
    ranges = spark.read.parquet(folder)
    if ranges.count() <= BROADCAST_RANGES:
        ranges = F.broadcast(ranges)

    def part(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(ranges, range_start(rows[key], width).eqNullSafe(ranges["range_start"]), how)

    start = max_key(dim, spec.surrogate_key)
    result = apply_snapshot(part(dim, "left_semi"), part(snapshot, "left_semi"), spec, run_date, start)
    untouched = part(dim, "left_anti").select(*spec.columns)
    return replace(result, next_dimension=result.next_dimension.unionByName(untouched))
