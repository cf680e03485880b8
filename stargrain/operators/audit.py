"""Integrity checks of a versioned dimension.

A healthy dimension has, per member: at most one current row, versions exactly 1..n,
non-overlapping half-open validity intervals and no reversed interval; and every surrogate
key appears once. All checks run per member with one shuffle on the natural key (the rows of
one member are few) plus one aggregation on the surrogate key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargrain.operators.dimensions import DimensionSpec


def integrity_violations(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per (natural key, violation) with n_rows, the member's rows involved.

    Violations: 'many_current', 'overlap' (two non-empty intervals intersect), 'reversed'
    (effective after expiry), 'version_gap' (versions not exactly 1..n) and 'key_repeat'
    (a surrogate key shared with another row).
    """
    nk, sk = spec.natural_key, spec.surrogate_key
    eff, exp = F.col(spec.effective), F.col(spec.expiry)

    repeated = (
        dim.groupBy(sk).agg(F.count(F.lit(1)).alias("__uses")).where(F.col("__uses") > 1)
    )
    rows = dim.join(repeated.select(sk, F.lit(True).alias("__key_repeat")), sk, "left")

    member = Window.partitionBy(nk)
    non_empty = eff < exp
    # Non-empty intervals in start order: a row overlaps an earlier one when it starts before
    # the latest end seen so far, and a later one when the next start is before its end.
    ordered = member.orderBy(eff, exp, sk)
    prior_end = F.max(F.when(non_empty, exp)).over(
        ordered.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = F.min(F.when(non_empty, eff)).over(
        ordered.rowsBetween(1, Window.unboundedFollowing)
    )
    overlap = non_empty & ((prior_end > eff) | (next_start < exp))

    flagged = rows.select(
        nk,
        (exp == F.lit(spec.max_date)).alias("__current"),
        F.coalesce(overlap, F.lit(False)).alias("__overlap"),
        (eff > exp).alias("__reversed"),
        F.coalesce(F.col("__key_repeat"), F.lit(False)).alias("__key_repeat"),
        F.col(spec.version).alias("__version"),
    )
    per_member = flagged.groupBy(nk).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.col("__current").cast("int")).alias("many_current"),
        F.sum(F.col("__overlap").cast("int")).alias("overlap"),
        F.sum(F.col("__reversed").cast("int")).alias("reversed"),
        F.sum(F.col("__key_repeat").cast("int")).alias("key_repeat"),
        F.min("__version").alias("__vmin"),
        F.max("__version").alias("__vmax"),
        F.count_distinct("__version").alias("__vdistinct"),
        F.count("__version").alias("__vcount"),
    )
    gap = ~(
        (F.col("__vmin") == 1)
        & (F.col("__vmax") == F.col("__n"))
        & (F.col("__vdistinct") == F.col("__n"))
        & (F.col("__vcount") == F.col("__n"))
    )
    checks = F.array(
        F.when(F.col("many_current") > 1, F.struct(F.lit("many_current").alias("v"),
                                                   F.col("many_current").alias("n"))),
        F.when(F.col("overlap") > 0, F.struct(F.lit("overlap").alias("v"),
                                              F.col("overlap").alias("n"))),
        F.when(F.col("reversed") > 0, F.struct(F.lit("reversed").alias("v"),
                                               F.col("reversed").alias("n"))),
        F.when(F.coalesce(gap, F.lit(True)), F.struct(F.lit("version_gap").alias("v"),
                                                       F.col("__n").alias("n"))),
        F.when(F.col("key_repeat") > 0, F.struct(F.lit("key_repeat").alias("v"),
                                                 F.col("key_repeat").alias("n"))),
    )
    found = per_member.select(nk, F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("c"))
    return found.select(
        nk,
        F.col("c.v").alias("violation"),
        F.col("c.n").cast("bigint").alias("n_rows"),
    )
