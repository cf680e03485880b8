"""Extracting source tables into staging.

- Full extract: the whole source table becomes the current staged copy.
- Incremental extract by key: rows whose check column is above the mark are appended; the
  mark is the largest check value already staged, so it advances with the data and a failed
  append is simply redone (rows above the mark are never staged twice).
- Incremental extract by time: as by key, on an entry timestamp, holding back rows entered on
  or after the run date.

The lower bound is strict: a row that arrives later with a check value at or below the mark is
not extracted by key; ``append_entries`` also takes rows by their entry time. Filters are plain column predicates, so a JDBC source receives them as a
WHERE clause and a parquet source skips row groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stargrain.functions.dates import wall_clock
from stargrain.sources.tables import VersionedTable


def snapshot_extract(source: DataFrame, staging_root: str, label: str = "snapshot") -> DataFrame:
    """Stage a whole source table as the new current copy of its staging table and read it
    back. The earlier copy stops being current (it is not deleted); readers of the staging
    table always see exactly one copy, never the two added together."""
    return VersionedTable(source.sparkSession, staging_root).publish(source, label)


def entered_by(source: DataFrame, entry_col: str, at: dt.datetime) -> DataFrame:
    """The source as it stood at ``at``: rows entered at or before it (unknown entry times are
    taken as already present)."""
    c = F.col(entry_col)
    return source.where(c.isNull() | (c <= wall_clock(at)))


def incremental_by_key(
    source: DataFrame, columns: Sequence[str], check_col: str, last_value
) -> DataFrame:
    """The listed columns of rows whose check column is above ``last_value``."""
    return source.select(*columns).where(F.col(check_col) > F.lit(last_value))


def incremental_by_time(
    source: DataFrame,
    columns: Sequence[str],
    check_col: str,
    last_value: dt.datetime,
    run_date: dt.date,
) -> DataFrame:
    """Rows entered after the mark and before the run date (today's rows wait a day)."""
    c = F.col(check_col)
    run_start = dt.datetime.combine(run_date, dt.time())
    return source.select(*columns).where((c > wall_clock(last_value)) & (c < wall_clock(run_start)))


def staged_mark(spark: SparkSession, staging_path: str, check_col: str, initial_value,
                fmt: str = "parquet"):
    """Largest check value already staged, or ``initial_value`` when nothing is staged."""
    try:
        staged = spark.read.format(fmt).load(staging_path)
    except AnalysisException:
        return initial_value
    m = staged.agg(F.max(check_col)).first()[0]
    return initial_value if m is None else m


def append_extract(
    source: DataFrame,
    staging_path: str,
    columns: Sequence[str],
    check_col: str,
    initial_value,
    fmt: str = "parquet",
):
    """Append the rows above the staged mark; returns the mark that was used."""
    spark = source.sparkSession
    mark = staged_mark(spark, staging_path, check_col, initial_value, fmt)
    batch = incremental_by_key(source, columns, check_col, mark)
    batch.write.mode("append").format(fmt).save(staging_path)
    return mark


def append_entries(
    source: DataFrame,
    staging_path: str,
    columns: Sequence[str],
    check_col: str,
    entry_col: str,
    batch: tuple[str, str] | None = None,
) -> None:
    """Append the rows that are new since the staged ones: check value above the mark, or
    entered later than any staged row (late rows can have lower numbers).

    The marks come from staged rows with an entry time alone. Rows without one may hold numbers
    far ahead of their time, which would hide all later rows. So of the staged rows only
    undated ones above the mark can come again; these are left out, and no others are compared.
    ``batch`` names a column and its value in all appended rows, which become a partition.
    """
    rows, entered = source.select(*columns), F.col(entry_col)
    staged = source.sparkSession.read.schema(rows.schema).parquet(staging_path)
    mark, last_entry = staged.where(entered.isNotNull()).agg(F.max(check_col), F.max(entry_col)).first()
    undated = staged.where(entered.isNull())
    if mark is not None:
        above = F.col(check_col) > F.lit(mark)
        rows = rows.where(above | F.coalesce(entered > wall_clock(last_entry), F.lit(False)))
        undated = undated.where(above)
    known = undated.select(F.col(check_col).alias("__check"))
    same = entered.isNull() & (F.col(check_col) == F.col("__check"))
    rows = rows.join(known, same, "left_anti")
    if batch:
        rows.withColumn(batch[0], F.lit(batch[1])).write.mode("append").partitionBy(batch[0]).parquet(staging_path)
    else:
        rows.write.mode("append").parquet(staging_path)
