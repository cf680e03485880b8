"""The calendar (date) dimension.

One row per day from ``start`` to ``end``, both included; ``date_sk`` is the day's 1-based
position in the range, so an extended calendar must keep its start. A reversed range is
empty. Rows come from ``spark.range`` split over many tasks, with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargrain.functions.dates import calendar_parts


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """(date_sk int, calendar_date date, month tinyint, month_name, quarter tinyint, year smallint)."""
    days = max(0, (end - start).days + 1)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(
        (F.col("id") + 1).cast("int").alias("date_sk"),
        d.alias("calendar_date"),
        *calendar_parts(d),
    )
