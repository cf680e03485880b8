"""The load window: a one-row control table (last_load, current_load) for incremental loads.

A run opens the window at its run date (keeping last_load), loads the rows entered in
``[last_load, current_load)``, and closes the window last by moving last_load up to
current_load. A run that fails before closing leaves the window open, so the rerun loads the
same window again. Versions are kept with ``VersionedTable``, never overwritten in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from stargrain.sources.tables import VersionedTable

_SCHEMA = "last_load date, current_load date"


class LoadWindow:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)
        self._current: tuple[dt.date, dt.date] | None = None

    def _publish(self, last_load: dt.date, current_load: dt.date, label: str) -> None:
        row = self.spark.createDataFrame([(last_load, current_load)], _SCHEMA)
        self.table.publish(row.coalesce(1), label=label, run_date=current_load)
        self._current = (last_load, current_load)

    def current(self) -> tuple[dt.date, dt.date] | None:
        if self._current is not None:
            return self._current
        df = self.table.read()
        if df is None:
            return None
        r = df.first()
        self._current = (r["last_load"], r["current_load"])
        return self._current

    def init(self, run_date: dt.date) -> tuple[dt.date, dt.date]:
        """Both dates set to the day before ``run_date``."""
        p = run_date - dt.timedelta(days=1)
        self._publish(p, p, "init")
        return p, p

    def open(self, run_date: dt.date) -> tuple[dt.date, dt.date]:
        """Keep last_load, set current_load to ``run_date``; reject a run date earlier than
        the last one."""
        cur = self.current()
        if cur is None:
            raise RuntimeError("the load window was never initialised")
        last_load, current_load = cur
        if run_date < current_load:
            raise ValueError(f"run date {run_date} is earlier than the last run {current_load}")
        self._publish(last_load, run_date, "open")
        return last_load, run_date

    def close(self) -> tuple[dt.date, dt.date]:
        """Move last_load up to current_load."""
        cur = self.current()
        if cur is None:
            raise RuntimeError("the load window was never initialised")
        _, current_load = cur
        self._publish(current_load, current_load, "close")
        return current_load, current_load
