"""Slowly changing dimensions without row-level updates.

A dimension row is (surrogate key, natural key, attributes, version, effective_date,
expiry_date). Validity is half-open, ``effective_date <= d < expiry_date``; the current row of
a member has ``expiry_date = MAX_DATE``. Type 2 attributes start a new version when they
change; type 1 attributes are overwritten on every row of the member.

A daily run takes the whole dimension and one full copy of the source table (``plan_run``):
the copy is reduced to one state per member, the dimension is left-joined to it on the
natural key, and a window over each member's rows (a handful) decides expiries, new versions
and type 1 changes; members seen for the first time come from an anti join. Published
dimensions (``publish_run``) are stored bucketed on the natural key, so neither the join nor
the window moves the dimension: only the copy is shuffled. New versions are written first,
numbered with dense keys after the current maximum, and the whole next version is then
published in one write.

Rules of a run with run date R and P = R - 1 day, for a copy in which ambiguous members
(differing rows for one key) are left untouched:

1. A current row whose member is absent, or whose type 2 attributes differ, expires at P.
2. A present member expired for a change gets version (highest + 1), effective P.
3. A present member without a current row (new, or returning) gets version (highest + 1, or
   1), effective P.
4. Every row of a present member takes changed type 1 values.

New keys continue after the current maximum: rule 2 rows by natural key, then rule 3 rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargrain.functions.compare import any_differs, differs
from stargrain.functions.dates import MAX_DATE, previous_day
from stargrain.operators.keys import assign_dense_keys, assign_dense_keys_counted, max_key
from stargrain.operators.snapshots import NEW, SEEN, clean_snapshot, snapshot_state
from stargrain.sources.tables import VersionedTable

SUCCESSOR = 0
INSERT = 1


@dataclass(frozen=True)
class DimensionSpec:
    """Describes one dimension: its keys, attributes and which attributes keep history."""

    natural_key: str
    surrogate_key: str
    attributes: tuple[str, ...]
    type2: tuple[str, ...]
    type1: tuple[str, ...] = ()
    null_safe: bool = False
    version: str = "version"
    effective: str = "effective_date"
    expiry: str = "expiry_date"
    max_date: dt.date = MAX_DATE

    @property
    def columns(self) -> list[str]:
        return [
            self.surrogate_key,
            self.natural_key,
            *self.attributes,
            self.version,
            self.effective,
            self.expiry,
        ]

    def null_safe_variant(self, flag: bool = True) -> DimensionSpec:
        return replace(self, null_safe=flag)


@dataclass
class RunResult:
    """What one run changes, and the dimension it produces (all lazy DataFrames)."""

    expired: DataFrame  # sk, nk, reason ('deleted' | 'moved'), expiry_date
    successors: DataFrame  # new versions of members whose type 2 attributes changed
    inserts: DataFrame  # first or returning versions of members without a current row
    next_dimension: DataFrame  # the whole dimension after the run


def _typed(spec: DimensionSpec, df: DataFrame) -> DataFrame:
    """Bring key, version and date columns to their declared types, columns in order."""
    casts = {
        spec.surrogate_key: "bigint",
        spec.version: "int",
        spec.effective: "date",
        spec.expiry: "date",
    }
    return df.select(
        *[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in spec.columns]
    )


def initial_dimension(
    snapshot: DataFrame,
    spec: DimensionSpec,
    effective_date: dt.date,
    start_key: int = 0,
) -> DataFrame:
    """Version 1 of every unambiguous member, keys start_key + 1.. in natural-key order.

    Exact copies count once; a key with differing rows is quarantined (left out).
    """
    clean = clean_snapshot(snapshot, spec.natural_key, spec.attributes)
    keyed = assign_dense_keys(clean, [spec.natural_key], spec.surrogate_key, start=start_key)
    out = keyed.select(
        spec.surrogate_key,
        spec.natural_key,
        *spec.attributes,
        F.lit(1).alias(spec.version),
        F.lit(effective_date).alias(spec.effective),
        F.lit(spec.max_date).alias(spec.expiry),
    )
    return _typed(spec, out)


def current_rows(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows whose expiry is the open-end sentinel."""
    return dim.where(F.col(spec.expiry) == F.lit(spec.max_date))


def valid_on(dim: DataFrame, spec: DimensionSpec, day: dt.date | Column) -> DataFrame:
    """Rows valid on ``day``: effective_date <= day < expiry_date (empty intervals never)."""
    d = F.lit(day) if isinstance(day, dt.date) else day
    return dim.where((F.col(spec.effective) <= d) & (d < F.col(spec.expiry)))


GROUP = "__group"
REASON = "__reason"
PART = "__part"
KEPT = "dimension"
CANDIDATE = "candidate"


@dataclass
class RunPlan:
    """One run before new keys are assigned.

    ``rows`` holds every output row of the run in one frame, tagged by ``__part``: the
    dimension's own rows after expiry and type 1 changes (``'dimension'``, with ``__reason``
    set on rows the run expired) and one unkeyed new version per member that needs one
    (``'candidate'``, with ``__group`` 0 for successors and 1 for new or returning members).
    """

    rows: DataFrame
    expire_on: dt.date


def plan_run(
    dim: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    run_date: dt.date,
    partitions: int | None = None,
) -> RunPlan:
    """The rules of one daily run (see the module docstring), as a single frame.

    The dimension is left-joined to the copy's per-member state on the natural key, and a
    window over each member's rows (a handful) decides expiries and new versions. When the
    dimension is stored bucketed on the natural key and ``partitions`` equals its bucket
    count, neither the join nor the window moves the dimension: only the copy is shuffled.
    Members of the copy without any dimension row come from an anti join that reads only
    the dimension's key column.
    """
    nk, sk = spec.natural_key, spec.surrogate_key
    expire_on = previous_day(run_date)
    copy = snapshot.repartition(partitions, nk) if partitions else snapshot
    state = snapshot_state(copy, nk, spec.attributes)

    rows = _typed(spec, dim).join(state, nk, "left")
    member = Window.partitionBy(nk)
    is_current = F.col(spec.expiry) == F.lit(spec.max_date)
    tracked = F.struct(*[F.col(a).alias(a) for a in spec.type2])
    rows = rows.select(
        "*",
        F.max(F.when(is_current, tracked)).over(member).alias("__m_cur"),
        F.max(spec.version).over(member).alias("__m_ver"),
        F.min(sk).over(member).alias("__m_first"),
    )

    clean = F.col(NEW).isNotNull()
    changed = any_differs([(F.col(a), F.col(f"{NEW}.{a}")) for a in spec.type2], spec.null_safe)
    reason = (
        F.when(is_current & F.col(SEEN).isNull(), F.lit("deleted"))
        .when(is_current & clean & changed, F.lit("moved"))
    )

    def type1_value(a: str) -> Column:
        new = F.col(f"{NEW}.{a}")
        return F.when(clean & differs(F.col(a), new, spec.null_safe), new).otherwise(F.col(a))

    kept = rows.select(
        sk,
        nk,
        *[type1_value(a).alias(a) if a in spec.type1 else F.col(a) for a in spec.attributes],
        spec.version,
        spec.effective,
        F.when(reason.isNotNull(), F.lit(expire_on)).otherwise(F.col(spec.expiry))
        .alias(spec.expiry),
        F.lit(None).cast("int").alias(GROUP),
        reason.alias(REASON),
        F.lit(KEPT).alias(PART),
    )

    # Members with dimension rows: one candidate per member (taken on its first row) when it
    # moved, or when it is present but has no current row (it returns).
    cur = F.col("__m_cur")
    moved = cur.isNotNull() & any_differs(
        [(F.col(f"__m_cur.{a}"), F.col(f"{NEW}.{a}")) for a in spec.type2], spec.null_safe
    )
    known = rows.where(
        (F.col(sk) == F.col("__m_first")) & clean & (moved | cur.isNull())
    ).select(
        nk,
        F.when(moved, F.lit(SUCCESSOR)).otherwise(F.lit(INSERT)).alias(GROUP),
        (F.col("__m_ver") + 1).alias(spec.version),
        F.col(NEW).alias(NEW),
    )
    # Members seen for the first time.
    first_seen = state.where(F.col(NEW).isNotNull()).join(
        dim.select(nk), nk, "left_anti"
    ).select(nk, F.lit(INSERT).alias(GROUP), F.lit(1).alias(spec.version), NEW)
    candidates = known.unionByName(first_seen).select(
        F.lit(None).cast("bigint").alias(sk),
        nk,
        *[F.col(f"{NEW}.{a}").alias(a) for a in spec.attributes],
        F.col(spec.version).cast("int").alias(spec.version),
        F.lit(expire_on).alias(spec.effective),
        F.lit(spec.max_date).alias(spec.expiry),
        F.col(GROUP).cast("int").alias(GROUP),
        F.lit(None).cast("string").alias(REASON),
        F.lit(CANDIDATE).alias(PART),
    )
    return RunPlan(_with_types(spec, kept).unionByName(_with_types(spec, candidates)), expire_on)


def _with_types(spec: DimensionSpec, df: DataFrame) -> DataFrame:
    """Key, version and date columns in their declared types; other columns unchanged."""
    casts = {
        spec.surrogate_key: "bigint",
        spec.version: "int",
        spec.effective: "date",
        spec.expiry: "date",
    }
    return df.select(
        *[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns]
    )


def number_new_rows(candidates: DataFrame, spec: DimensionSpec, start_key: int) -> DataFrame:
    """Surrogate keys for new versions: start_key + 1.. over successors, then new or returning
    members, each in natural-key order. Keeps ``__group``."""
    return _number_new_rows(candidates, spec, start_key)[0]


def _number_new_rows(candidates: DataFrame, spec: DimensionSpec, start_key: int):
    keyed, added = assign_dense_keys_counted(
        candidates.drop(spec.surrogate_key), [GROUP, spec.natural_key], spec.surrogate_key,
        start=start_key,
    )
    return keyed.select(*spec.columns, GROUP), added


def _expired(kept: DataFrame, spec: DimensionSpec) -> DataFrame:
    return kept.where(F.col(REASON).isNotNull()).select(
        spec.surrogate_key, spec.natural_key, F.col(REASON).alias("reason"), spec.expiry
    )


def apply_snapshot(
    dim: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    run_date: dt.date,
    start_key: int | None = None,
) -> RunResult:
    """One daily run as frames, without publishing anything.

    Each output re-evaluates the run's plan; jobs that keep the dimension should use
    ``publish_run``. ``start_key`` is the current maximum surrogate key; it is computed when
    not given. New keys are assigned when this is called (see ``assign_dense_keys``).
    """
    if start_key is None:
        start_key = max_key(dim, spec.surrogate_key)
    plan = plan_run(dim, snapshot, spec, run_date)
    kept = plan.rows.where(F.col(PART) == KEPT)
    new_rows = number_new_rows(plan.rows.where(F.col(PART) == CANDIDATE), spec, start_key)
    return RunResult(
        expired=_expired(kept, spec),
        successors=_typed(spec, new_rows.where(F.col(GROUP) == SUCCESSOR)),
        inserts=_typed(spec, new_rows.where(F.col(GROUP) == INSERT)),
        next_dimension=_typed(spec, kept).unionByName(_typed(spec, new_rows)),
    )


def _publish(table, rows: DataFrame, spec: DimensionSpec, start_key: int, label: str,
             run_date: dt.date | None) -> RunResult:
    """Publish the next version from a run's rows in two passes over the (bucketed) input:
    the candidates are written alone and numbered from that small file; then the kept rows
    and the numbered candidates are written as the version, bucketed on the natural key."""
    spark = rows.sparkSession
    seq, folder = table.next_location()
    staged = f"{folder}-candidates"
    rows.where(F.col(PART) == CANDIDATE).drop(PART).write.parquet(staged)
    keyed, added = _number_new_rows(spark.read.parquet(staged), spec, start_key)
    kept = rows.where(F.col(PART) == KEPT)
    new_rows = _typed(spec, keyed)
    if table.bucket_by:
        # Hash the new rows into the table's buckets so each task writes one file per bucket.
        new_rows = new_rows.repartition(table.buckets, table.bucket_by)
    version = _typed(spec, kept).unionByName(new_rows)
    table.write_version(version, seq, folder)
    dimension = table.record(seq, folder, label, run_date, max_key=start_key + added)
    return RunResult(
        expired=_expired(kept, spec),
        successors=_typed(spec, keyed.where(F.col(GROUP) == SUCCESSOR)),
        inserts=_typed(spec, keyed.where(F.col(GROUP) == INSERT)),
        next_dimension=_typed(spec, dimension),
    )


def _start_key(table, dim: DataFrame, spec: DimensionSpec) -> int:
    last = table.latest()
    if last is not None and last.get("max_key") is not None:
        return int(last["max_key"])
    return max_key(dim, spec.surrogate_key)


def dimension_table(spark, root: str, spec: DimensionSpec, buckets: int | None = None):
    """The versioned store of a dimension: every version bucketed on the natural key."""
    return VersionedTable(spark, root, bucket_by=spec.natural_key, buckets=buckets)


def publish_run(
    table, dim: DataFrame, snapshot: DataFrame, spec: DimensionSpec, run_date: dt.date,
    label: str, in_buckets: bool = False,
) -> RunResult:
    """Apply one copy to the table's latest version ``dim`` and publish the next version.

    With the dimension bucketed on the natural key, the dimension is read twice (candidates,
    then all rows) and shuffled never; only the copy and the new versions move. A copy that is
    stored ``in_buckets`` like the dimension stays in place too.
    """
    start = _start_key(table, dim, spec)
    buckets = table.buckets if table.bucket_by == spec.natural_key and not in_buckets else None
    plan = plan_run(dim, snapshot, spec, run_date, partitions=buckets)
    return _publish(table, plan.rows, spec, start, label, run_date)


def publish_initial(
    table, snapshot: DataFrame, spec: DimensionSpec, effective_date: dt.date, label: str,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Publish version 1 of every unambiguous member of a copy as the table's first version
    (keys 1..n in natural-key order); the cleaned copy is written once, then numbered."""
    clean = clean_snapshot(snapshot, spec.natural_key, spec.attributes)
    rows = clean.select(
        F.lit(None).cast("bigint").alias(spec.surrogate_key),
        spec.natural_key,
        *spec.attributes,
        F.lit(1).alias(spec.version),
        F.lit(effective_date).alias(spec.effective),
        F.lit(spec.max_date).alias(spec.expiry),
        F.lit(INSERT).alias(GROUP),
        F.lit(None).cast("string").alias(REASON),
        F.lit(CANDIDATE).alias(PART),
    )
    return _publish(table, rows, spec, 0, label, run_date).next_dimension


def type1_changes(dim: DataFrame, snapshot: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every row (current or expired) of a member whose type 1 values changed in the copy,
    carrying the new values. Rows already equal to the new values are not returned."""
    return _type1(dim, snapshot, spec, changed_only=True)


def type1_apply(dim: DataFrame, snapshot: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The whole dimension with changed type 1 values written onto every row of the member;
    no row is added or removed and no key, version or date changes."""
    return _type1(dim, snapshot, spec, changed_only=False)


def _type1(dim: DataFrame, snapshot: DataFrame, spec: DimensionSpec, changed_only: bool):
    nk = spec.natural_key
    new = clean_snapshot(snapshot, nk, spec.attributes).select(
        nk, F.lit(True).alias("__matched"), *[F.col(a).alias(f"__new_{a}") for a in spec.type1]
    )
    joined = _typed(spec, dim).join(new, nk, "left")
    matched = F.col("__matched").isNotNull()
    hit = {
        a: matched & differs(F.col(a), F.col(f"__new_{a}"), spec.null_safe) for a in spec.type1
    }
    any_hit = F.lit(False)
    for h in hit.values():
        any_hit = any_hit | h
    out = joined.select(
        *[
            F.when(hit[a], F.col(f"__new_{a}")).otherwise(F.col(a)).alias(a) if a in hit
            else F.col(a)
            for a in spec.columns
        ],
        any_hit.alias("__hit"),
    )
    if changed_only:
        out = out.where(F.col("__hit"))
    return _typed(spec, out.drop("__hit"))
