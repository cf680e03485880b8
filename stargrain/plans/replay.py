"""Replay a dimension through a series of full source copies, one published version per run.

The first copy builds version 1 of every member; every later copy, in time order, is one
daily run with run date = the copy's date. The copies still to load are first written in a
partition each, in the buckets of the dimension, so that a run reads its own copy alone and
shuffles neither. Each run's dimension is written as a new version (cutting the lineage) and
read back for the next run. A rerun continues after the last published version, so an
interrupted replay converges to the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargrain.operators.dimensions import (
    DimensionSpec,
    dimension_table,
    publish_initial,
    publish_run,
)
from stargrain.functions.dates import wall_clock
from stargrain.operators.snapshots import copy_at, copy_times
from stargrain.session import new_work_dir
from stargrain.sources.tables import bucketed_parts

# Partition of a stored copy: its time as text, a type that every catalogue takes for partitions.
_COPY = "__copy"


def replay_dimension(
    extracts: DataFrame,
    spec: DimensionSpec,
    effective_date: dt.date,
    state_root: str,
    copy_col: str = "extracted_at",
    until: dt.datetime | None = None,
) -> DataFrame:
    """The dimension after the first copy and every later copy up to ``until`` (inclusive).

    ``state_root`` is the folder of the versioned dimension; reusing it resumes the replay.
    """
    spark = extracts.sparkSession
    table = dimension_table(spark, state_root, spec)
    times = [t for t in copy_times(extracts, copy_col) if until is None or t <= until]
    if not times:
        raise ValueError("no source copy to load")
    last = table.latest()
    done = None if last is None else dt.datetime.fromisoformat(last["label"])
    pending = [t for t in times if done is None or t > done]
    if pending:
        rows = extracts.where(F.col(copy_col).between(wall_clock(pending[0]), wall_clock(pending[-1])))
        stored = bucketed_parts(
            rows.withColumn(_COPY, F.col(copy_col).cast("string")), _COPY, len(pending),
            spec.natural_key, table.buckets, new_work_dir(spark, "copies"),
        )

    def copy(t: dt.datetime) -> DataFrame:
        part = stored.where(F.col(_COPY) == wall_clock(t).cast("string")).drop(_COPY)
        return copy_at(part, t, copy_col)

    if last is None:
        first = times[0]
        dim = publish_initial(
            table, copy(first), spec, effective_date,
            label=first.isoformat(), run_date=first.date(),
        )
        done = first
    else:
        dim = table.read(last)
    last_run = done.date()
    for t in times:
        if t <= done:
            continue
        run_date = t.date()
        if run_date < last_run:
            raise ValueError(f"run date {run_date} is earlier than the last run {last_run}")
        result = publish_run(
            table, dim, copy(t), spec, run_date, label=t.isoformat(), in_buckets=True
        )
        dim = result.next_dimension
        last_run = run_date
    return dim
