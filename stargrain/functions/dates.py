"""Date helpers: run dates, wall-clock literals and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expiry date of a current dimension row (the "open end" sentinel).
MAX_DATE = dt.date(2200, 1, 1)



def wall_clock(at: dt.datetime) -> Column:
    """A zone-less timestamp literal. Tables hold wall-clock times without zone; a plain
    literal of a datetime would shift with the zones of the machine and the session."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def previous_day(run_date: dt.date) -> dt.date:
    """The day a run expires rows at: one day before the run date."""
    return run_date - dt.timedelta(days=1)


def calendar_parts(d: Column) -> list[Column]:
    """month (tinyint), English month name, quarter (tinyint) and year (smallint) of a date."""
    return [
        F.month(d).cast("tinyint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
    ]
