"""Full copies of a source table ("extracts") and how to read one cleanly.

An extract table holds many full copies of a source table, told apart by the time the copy
was taken. A copy can repeat a key: exact copies are harmless and count once, while a key
with differing rows is ambiguous and is quarantined (left out of the load) for that copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargrain.functions.compare import differs
from stargrain.functions.dates import wall_clock

SEEN = "__seen"
AMBIGUOUS = "__ambiguous"
NEW = "__new"


def copy_times(extracts: DataFrame, ts_col: str = "extracted_at") -> list[dt.datetime]:
    """Distinct copy times in ascending order (one value per copy reaches the driver)."""
    rows = extracts.select(ts_col).distinct().orderBy(ts_col).collect()
    return [r[0] for r in rows]


def latest_copy_time(
    extracts: DataFrame, not_after: dt.datetime, ts_col: str = "extracted_at"
) -> dt.datetime | None:
    """The greatest copy time at or before ``not_after``, or None if there is none."""
    row = extracts.where(F.col(ts_col) <= wall_clock(not_after)).agg(F.max(ts_col)).first()
    return row[0]


def copy_at(extracts: DataFrame, at: dt.datetime, ts_col: str = "extracted_at") -> DataFrame:
    """Rows of the copy taken at ``at``, without the copy-time column, kept exactly as stored.

    The time is a literal, so a table partitioned by copy time is pruned to one partition and
    a parquet scan skips row groups by their statistics. A missing copy is an error: taken as
    an empty one, it would expire every member.
    """
    copy = extracts.where(F.col(ts_col) == wall_clock(at))
    if copy.isEmpty():
        raise ValueError(f"no copy was taken at {at}")
    return copy.drop(ts_col)


def snapshot_state(snapshot: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row per key of a copy: (key, seen, ambiguous, new) where ``new`` is a struct of the
    attributes, NULL when the key is ambiguous.

    One shuffle on the key with map-side partial aggregation, so a key repeated many times
    collapses before the shuffle. Rows are equal when all attributes are equal, NULL equal to
    NULL; the smallest and largest row of a key are equal exactly when it has one variant.
    """
    row = F.struct(*[F.col(a) for a in attributes])
    agg = snapshot.groupBy(key).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    one_variant = F.col("__lo").eqNullSafe(F.col("__hi"))
    return agg.select(
        key,
        F.lit(True).alias(SEEN),
        (~one_variant).alias(AMBIGUOUS),
        F.when(one_variant, F.col("__lo")).alias(NEW),
    )


def clean_snapshot(snapshot: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row per unambiguous key with its attributes; ambiguous keys are left out."""
    state = snapshot_state(snapshot, key, attributes)
    return state.where(~F.col(AMBIGUOUS)).select(
        key, *[F.col(f"{NEW}.{a}").alias(a) for a in attributes]
    )


def ambiguous_keys(snapshot: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Keys of a copy with more than one distinct row (the quarantine list)."""
    return snapshot_state(snapshot, key, attributes).where(F.col(AMBIGUOUS)).select(key)


def key_violations(
    extracts: DataFrame, key: str, copy_col: str = "extracted_at"
) -> DataFrame:
    """Keys that occur more than once within one copy.

    Returns (copy_col, key, n_rows, n_variants): n_variants counts distinct rows over all
    columns, NULL equal to NULL; 1 means exact copies only. Two aggregations, both with
    partial aggregation, so a heavily repeated key never lands whole in one task.
    """
    cols = extracts.columns
    variants = extracts.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        variants.groupBy(copy_col, key)
        .agg(
            F.sum("__copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_variants"),
        )
        .where(F.col("n_rows") > 1)
    )


def change_summary(
    extracts: DataFrame,
    key: str,
    attributes: Sequence[str],
    moved_col: str,
    renamed_col: str,
    copy_col: str = "extracted_at",
) -> DataFrame:
    """Per copy after the first: how many keys appeared, disappeared, moved or were renamed.

    All copies are compared with their predecessor in one pass: the per-(copy, key) state is
    joined to the state of the same key in the previous copy. A key is present in a copy if
    it has any row there. ``moved``/``renamed`` compare ``moved_col``/``renamed_col``
    NULL-safely (NULL versus a value differs) for keys unambiguous in both copies.
    Returns (copy_col, new_members, gone_members, moved, renamed).
    """
    row = F.struct(*[F.col(a) for a in attributes])
    state = extracts.groupBy(copy_col, key).agg(
        F.min(row).alias("__lo"), F.max(row).alias("__hi")
    )
    state = state.select(
        copy_col,
        key,
        F.when(F.col("__lo").eqNullSafe(F.col("__hi")), F.col("__lo")).alias(NEW),
    )
    # Number the copies. The list has one row per copy, so it is broadcast.
    times = (
        extracts.select(copy_col)
        .distinct()
        .withColumn("__idx", F.row_number().over(Window.orderBy(copy_col)))
    )
    numbered = state.join(F.broadcast(times), copy_col)
    now = numbered.select(
        key, F.col("__idx").alias("__cmp"), F.lit(True).alias("__now_seen"),
        F.col(NEW).alias("__now"),
    )
    before = numbered.select(
        key, (F.col("__idx") + 1).alias("__cmp"), F.lit(True).alias("__before_seen"),
        F.col(NEW).alias("__before"),
    )
    pairs = now.join(before, [key, "__cmp"], "full_outer")
    both = F.col("__now").isNotNull() & F.col("__before").isNotNull()

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = pairs.groupBy("__cmp").agg(
        flag(F.col("__now_seen") & F.col("__before_seen").isNull()).alias("new_members"),
        flag(F.col("__before_seen") & F.col("__now_seen").isNull()).alias("gone_members"),
        flag(both & differs(F.col(f"__before.{moved_col}"), F.col(f"__now.{moved_col}"), True))
        .alias("moved"),
        flag(
            both & differs(F.col(f"__before.{renamed_col}"), F.col(f"__now.{renamed_col}"), True)
        ).alias("renamed"),
    )
    later = times.where(F.col("__idx") >= 2)
    # Both sides have one row per copy.
    return (
        later.join(counts, later["__idx"] == counts["__cmp"], "left")
        .select(
            copy_col,
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("new_members", "gone_members", "moved", "renamed")
            ],
        )
    )
