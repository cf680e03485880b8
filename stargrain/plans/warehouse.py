"""The sales warehouse: first load, daily load and the star report.

Each first load starts a new folder below the warehouse's own and becomes current when it is
complete, so it can be repeated at any time, also after a failure. Layout of such a folder:

- ``staging/customer``, ``staging/product``: the latest full copies; each run stages a new
  version and the previous one is no longer current.
- ``staging/orders``: orders appended above the key mark, a partition for each load.
- ``dw/customer_dim``, ``dw/product_dim``: versioned dimensions, one published version per run.
- ``dw/order_dim``: one row per order (append-only).
- ``dw/date_dim``: the calendar as headerless comma-separated text.
- ``dw/order_facts``: entries for every order with its surrogate keys, only ever appended. An
  order's first entry has ``entries = 1``. When a later extract brings another version of the
  order, an entry with ``entries = -1`` and the negated amount cancels the earlier one, and a new
  one follows, so sums over all entries are those of the latest versions. ``loaded = false`` rows
  carry the reason a lookup failed, so facts plus rejects equal the orders. ``load_label``, the
  partition, names the load that wrote the row ("initial", or the time of a daily load).
- ``dw/daily_sales``: sums of each load's facts by day and product, which the report adds up.
- ``control/load_window``: the (last_load, current_load) control row.

Restart rules: the order key mark is read from staging, orders are compared with the facts they
have before entries are appended, loads without sums are summed by the next one, dimensions are
published as new versions, and the load window closes last. Rerunning a failed run therefore converges. Nothing a run
wrote earlier is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stargrain.operators.calendar import date_dimension
from stargrain.operators.dimensions import (
    dimension_table,
    publish_initial,
    publish_run,
)
from stargrain.functions.dates import wall_clock
from stargrain.operators.facts import REJECT, latest_row_per_key, resolve_keys, small_side
from stargrain.operators.keys import assign_dense_keys, assign_dense_keys_counted, max_key
from stargrain.operators.snapshots import copy_at, copy_times
from stargrain.plans.sales import (
    CUSTOMER,
    DATE_DIM,
    INITIAL_EFFECTIVE_DATE,
    ORDER,
    PRODUCT,
    STAGED_ORDER,
)
from stargrain.session import new_work_dir, partition_values, shuffle_partitions
from stargrain.sources.extracts import append_entries, entered_by
from stargrain.sources.files import read_table
from stargrain.sources.load_window import LoadWindow
from stargrain.sources.tables import VersionedTable, delimited_table, read_delimited

# The calendar covers 21 years; order days outside it are rejected.
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)

ORDER_COLUMNS = [f.name for f in STAGED_ORDER.fields]
# The run date of the first daily load after the first load.
FIRST_DAILY_RUN = dt.date(2024, 6, 25)
FACT_MEASURES = ["order_amount"]
# Label of the rows that the first load wrote.
FIRST_LOAD = "initial"
# A first load writes no more files of facts than give each this many.
FACTS_PER_FILE = 100_000


# Without rows, a table with a partition for each load has no file to take its schema from.
_ORDERS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAGED_ORDER.fields)
_SCHEMAS = {
    "dw/order_dim": "order_sk long, order_number long, version int, effective_date date, expiry_date date",
    "staging/orders": f"{_ORDERS}, load_label string",
    "dw/order_facts": f"order_sk long, customer_sk long, product_sk long, order_date_sk int, {_ORDERS}, "
    f"{REJECT} string, entries int, revision int, loaded boolean, load_label string",
    "dw/daily_sales": "order_date_sk int, product_sk long, orders long, amount decimal(20,2), load_label string",
}


class Warehouse:
    """Paths and tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.first_loads = VersionedTable(spark, f"{self.root}/first_loads")
        current = self.first_loads.read()
        if current is None:
            self.start_over()
        else:
            self._use(current.first()["folder"])

    def _use(self, folder: str) -> None:
        self.folder = folder
        self.customer_dim = dimension_table(self.spark, self.path("dw/customer_dim"), CUSTOMER)
        self.product_dim = dimension_table(self.spark, self.path("dw/product_dim"), PRODUCT)
        self.window = LoadWindow(self.spark, self.path("control/load_window"))
        self.staged_customer = VersionedTable(self.spark, self.path("staging/customer"))
        self.staged_product = VersionedTable(self.spark, self.path("staging/product"))

    def start_over(self) -> None:
        """Use a new folder, which other sessions see once ``make_current`` has run."""
        self._use(f"{self.root}/{uuid.uuid4().hex[:12]}")

    def make_current(self, label: str) -> None:
        row = self.spark.createDataFrame([(self.folder,)], "folder string")
        self.first_loads.publish(row.coalesce(1), label)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))
        except AnalysisException:
            return None

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result to a new folder under the warehouse and read it back,
        so later steps read it from files instead of recomputing it (and its lineage is cut)."""
        path = self.path(f"{name}-{uuid.uuid4().hex[:8]}")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def stage_copy(self, table: VersionedTable, copy: DataFrame, label: str) -> DataFrame:
        """Stage a full source copy as the new current version of its staging table."""
        return table.publish(copy, label)

    def date_dim(self) -> DataFrame:
        return read_delimited(self.spark, self.path("dw/date_dim"), DATE_DIM)

    def order_dim(self) -> DataFrame | None:
        return self.read("dw/order_dim")

    def order_facts(self) -> DataFrame | None:
        return self.read("dw/order_facts")

    def loaded_facts(self) -> DataFrame:
        return self.order_facts().where(F.col("loaded")).select(
            "order_sk", "customer_sk", "product_sk", "order_date_sk", *FACT_MEASURES, "entries"
        )

    def loads(self, name: str) -> set[str]:
        """Labels of the loads that a partitioned table has rows of."""
        return partition_values(self.spark, self.path(name), "load_label")


def _side_by_side(*steps):
    """Run independent steps (each submits its own Spark jobs) from separate driver threads,
    so their jobs share the cluster instead of waiting for each other; results in order."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _latest_orders(orders: DataFrame, *ties: Column) -> DataFrame:
    """One row per order number: the latest re-extraction; remaining ties are broken on the
    other columns, then ``ties``, so that the choice is deterministic."""
    order = ("entry_date", "order_amount", "order_date", "customer_number", "product_code")
    return latest_row_per_key(orders, "order_number", [*map(F.desc_nulls_last, order), *ties])


def _order_dim_rows(keyed: DataFrame, effective: dt.date) -> DataFrame:
    return keyed.select(
        "order_sk",
        "order_number",
        F.lit(1).alias("version"),
        F.lit(effective).alias("effective_date"),
        F.lit(ORDER.max_date).alias("expiry_date"),
    )


_FACT_COLUMNS = [
    "order_sk", "customer_sk", "product_sk", "order_date_sk", *ORDER_COLUMNS, REJECT, "entries", "revision", "loaded",
]


def _by_key_range(facts: DataFrame, orders: int | None) -> DataFrame:
    """``facts`` with a range of order keys in each partition. Keys known to be 1 to ``orders`` are cut
    evenly; cut points from a sample would need every lookup to run once more."""
    if not orders:
        return facts.repartitionByRange("order_sk")
    files = min(shuffle_partitions(facts.sparkSession), -(-orders // FACTS_PER_FILE))
    return facts.repartitionById(files, F.floor((F.col("order_sk") - 1) * files / orders).cast("int"))


def _write_facts(
    wh: Warehouse, keyed_orders: DataFrame, customer_dim, product_dim, as_of: bool, load_label: str,
    cancelled: DataFrame | None = None, orders: int | None = None,
) -> None:
    """Append an entry for each order and for each of the earlier facts that are ``cancelled``, then
    the sums of all loads that have none yet. ``orders`` is the number of orders if their keys are all
    the numbers from 1 to it."""
    resolved = resolve_keys(
        keyed_orders, customer_dim, CUSTOMER, product_dim, PRODUCT, wh.date_dim(), as_of=as_of, total=orders
    )
    out = resolved.withColumns({"entries": F.lit(1), "loaded": F.col(REJECT).isNull()}).select(*_FACT_COLUMNS)
    if cancelled is not None:
        back = {c: -F.col(c) for c in FACT_MEASURES} | {"entries": F.lit(-1)}
        out = out.unionByName(cancelled.withColumns(back).select(*_FACT_COLUMNS))
    # Files that hold a range of keys each let the next runs skip most of them.
    out = _by_key_range(out.withColumn("load_label", F.lit(load_label)), orders)
    out.write.mode("append").partitionBy("load_label").parquet(wh.path("dw/order_facts"))

    for label in sorted(wh.loads("dw/order_facts") - wh.loads("dw/daily_sales")):
        new = wh.order_facts().where((F.col("load_label") == label) & F.col("loaded"))
        sums = new.groupBy("load_label", "order_date_sk", "product_sk").agg(
            F.sum("entries").alias("orders"), F.sum("order_amount").cast("decimal(20,2)").alias("amount")
        )
        sums.write.mode("append").partitionBy("load_label").parquet(wh.path("dw/daily_sales"))


def _changed_orders(wh: Warehouse, batch: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """The orders of ``batch`` that have no fact yet or only one of an earlier version, with the number
    of that revision, and the facts they replace. Both are written once."""
    numbers = small_side(batch.select("order_number"))
    earlier = wh.order_facts().where("entries = 1").join(numbers, "order_number", "left_semi")
    earlier = wh.stage(latest_row_per_key(earlier, "order_number", [F.desc("revision")]), f"work/earlier/{run}")
    old = earlier.select(*ORDER_COLUMNS, "revision")
    both = old.unionByName(batch.withColumn("revision", F.lit(None).cast("int")))
    # An equal row is no change: the fact that stands comes first.
    latest = _latest_orders(both, F.desc_nulls_last("revision")).where("revision is null").drop("revision")
    before = earlier.select("order_number", (F.col("revision") + 1).alias("revision"))
    changed = latest.join(before, "order_number", "left").withColumn("revision", F.coalesce("revision", F.lit(0)))
    changed = wh.stage(changed, f"work/changed/{run}")
    return changed, earlier.join(changed.where("revision > 0").select("order_number"), "order_number", "left_semi")


def initial_load(
    wh: Warehouse,
    customers: DataFrame,
    products: DataFrame,
    orders_source: DataFrame,
    load_time: dt.datetime,
    effective_date: dt.date = INITIAL_EFFECTIVE_DATE,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
) -> None:
    """Repeatable first load: stage full copies and all orders, build the calendar, version 1
    of every dimension member, the order dimension and the facts; initialise the window.

    ``calendar`` has the first and last order day that the facts take. Orders without a number
    are not staged, as nothing could refer to them."""
    spark = wh.spark
    wh.start_over()
    label = load_time.isoformat()

    def dimensions():
        staged_c, staged_p = _side_by_side(
            lambda: wh.stage_copy(wh.staged_customer, customers, label),
            lambda: wh.stage_copy(wh.staged_product, products, label),
        )
        return _side_by_side(
            lambda: publish_initial(wh.customer_dim, staged_c, CUSTOMER, effective_date,
                                    "initial", load_time.date()),
            lambda: publish_initial(wh.product_dim, staged_p, PRODUCT, effective_date,
                                    "initial", load_time.date()),
        )

    def orders():
        staged = entered_by(orders_source, "entry_date", load_time).select(
            *ORDER_COLUMNS, F.lit(FIRST_LOAD).alias("load_label")
        )
        staged.where("order_number is not null").write.partitionBy("load_label").parquet(wh.path("staging/orders"))
        delimited_table(date_dimension(spark, *calendar), wh.path("dw/date_dim"), DATE_DIM)
        # Latest row per order, written once, then numbered from the file: the order table is
        # the largest input and the numbering reads its input twice.
        latest = _latest_orders(wh.read("staging/orders").select(*ORDER_COLUMNS))
        latest = wh.stage(latest.withColumn("revision", F.lit(0)), "work/orders_latest")
        keyed, count = assign_dense_keys_counted(latest, ["order_number"], "order_sk")
        _order_dim_rows(keyed, effective_date).write.parquet(wh.path("dw/order_dim"))
        return keyed, count

    # Only the facts need both the dimensions and the numbered orders.
    (cdim, pdim), (keyed_orders, count) = _side_by_side(dimensions, orders)
    _write_facts(wh, keyed_orders, cdim, pdim, as_of=False, load_label=FIRST_LOAD, orders=count)
    wh.window.init(load_time.date())
    wh.make_current(label)


def daily_load(
    wh: Warehouse,
    customers: DataFrame,
    products: DataFrame,
    orders_source: DataFrame,
    run_time: dt.datetime,
) -> DataFrame:
    """One daily refresh with run date R = run_time's date; returns the published customer
    dimension. Steps: reject an earlier run date, replace the staged copies, append orders
    above the key mark, open the window, publish the next dimensions, load the window's
    orders and facts, close the window."""
    run_date = run_time.date()
    window = wh.window.current()
    if window is None:
        raise RuntimeError("run the initial load first")
    if run_date < window[1]:
        raise ValueError(f"run date {run_date} is earlier than the last run {window[1]}")

    label = run_time.isoformat()

    def dimensions():
        staged_c, staged_p = _side_by_side(
            lambda: wh.stage_copy(wh.staged_customer, customers, label),
            lambda: wh.stage_copy(wh.staged_product, products, label),
        )
        return _side_by_side(
            lambda: publish_run(wh.customer_dim, wh.customer_dim.read(), staged_c, CUSTOMER,
                                run_date, label).next_dimension,
            lambda: publish_run(wh.product_dim, wh.product_dim.read(), staged_p, PRODUCT,
                                run_date, label).next_dimension,
        )

    def orders():
        run = f"{run_time:%Y%m%dT%H%M%S}"
        append_entries(
            entered_by(orders_source, "entry_date", run_time),
            wh.path("staging/orders"), ORDER_COLUMNS, "order_number", "entry_date", ("load_label", run),
        )
        last_load, current_load = wh.window.open(run_date)
        # Orders entered in [last_load, current_load), and all others that were staged since the
        # last facts were written: undated and late ones.
        staged, entry = wh.read("staging/orders"), F.col("entry_date")
        new = F.col("load_label").isin(sorted(wh.loads("staging/orders") - wh.loads("dw/order_facts")))
        start, end = (wall_clock(dt.datetime.combine(day, dt.time())) for day in (last_load, current_load))
        late = staged.where(new & (entry.isNull() | (entry < start)))
        batch = staged.where((entry >= start) & (entry < end)).union(late).select(*ORDER_COLUMNS)
        changed, cancelled = _changed_orders(wh, wh.stage(_latest_orders(batch), f"work/batch/{run}"), run)
        # A run that stopped before its facts may have numbered some of the orders.
        known = wh.order_dim().join(small_side(changed.select("order_number")), "order_number", "left_semi")
        keyed = changed.join(known.select("order_number", "order_sk"), "order_number", "left")
        keyed = wh.stage(keyed, f"work/keyed/{run}")
        added = assign_dense_keys(
            keyed.where("order_sk is null").drop("order_sk"), ["order_number"], "order_sk",
            start=max_key(wh.order_dim(), "order_sk"),
        )
        _order_dim_rows(added, current_load - dt.timedelta(days=1)).write.mode(
            "append"
        ).parquet(wh.path("dw/order_dim"))
        return keyed.where("order_sk is not null").unionByName(added), cancelled, run

    # The dimensions and the order chain are independent; only the facts need both.
    (cdim, pdim), (pending, cancelled, run) = _side_by_side(dimensions, orders)
    _write_facts(wh, pending, cdim, pdim, as_of=True, load_label=run, cancelled=cancelled)
    wh.window.close()
    return cdim


# --- jobs over a folder of source tables ------------------------------------------------


def _sources(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "customer_extract"),
        read_table(spark, folder, "product_extract"),
        read_table(spark, folder, "sales_order"),
    )


def build_initial_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A new warehouse folder loaded from the first customer and product copies."""
    cext, pext, orders = _sources(spark, folder)
    first = copy_times(cext)[0]
    wh = Warehouse(spark, new_work_dir(spark, label))
    initial_load(wh, copy_at(cext, first), copy_at(pext, _copy_not_after(pext, first)),
                 orders, first)
    return wh


def _copy_not_after(extracts: DataFrame, at: dt.datetime) -> dt.datetime:
    times = [t for t in copy_times(extracts) if t <= at]
    if not times:
        raise ValueError(f"no copy at or before {at}")
    return times[-1]


def _first_daily_run(spark: SparkSession, folder: str, label: str):
    cext, pext, orders = _sources(spark, folder)
    wh = build_initial_warehouse(spark, folder, label)
    run = [t for t in copy_times(cext) if t.date() == FIRST_DAILY_RUN][0]
    dim = daily_load(wh, copy_at(cext, run), copy_at(pext, _copy_not_after(pext, run)),
                     orders, run)
    return wh, run, dim


def periodic_load(spark: SparkSession, folder: str) -> DataFrame:
    """The first daily run (copy of 2024-06-25) after the first load; the customer dimension."""
    return _first_daily_run(spark, folder, "periodic_load")[2]


def incremental_fact_window(spark: SparkSession, folder: str) -> DataFrame:
    """The facts the first daily run loads for its window [last_load, current_load): orders
    entered in the window that the first load did not cover, with the customer and product
    versions valid on the order day."""
    wh, run, _ = _first_daily_run(spark, folder, "incremental_fact_window")
    return (
        wh.order_facts()
        .where(F.col("loaded") & (F.col("load_label") == f"{run:%Y%m%dT%H%M%S}") & (F.col("revision") == 0))
        .select("order_sk", "order_number", "customer_sk", "product_sk", "order_date_sk",
                *FACT_MEASURES)
    )


def sales_report(wh: Warehouse) -> DataFrame:
    """Order count and amount by year, quarter and product category, from the sums that each load
    stored by day and product; no fact is read again."""
    days = wh.date_dim().select(F.col("date_sk").alias("order_date_sk"), "year", "quarter")
    daily = wh.read("dw/daily_sales").groupBy("order_date_sk", "product_sk").agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount")
    )
    return (
        daily.join(F.broadcast(days), "order_date_sk")
        .join(wh.product_dim.read().select("product_sk", "product_category"), "product_sk")
        .groupBy("year", "quarter", "product_category")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("amount"))
        .where("orders > 0")
    )


def sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the star, then orders and amount by year, quarter and category."""
    wh = build_initial_warehouse(spark, folder, "sales_by_quarter")
    return sales_report(wh)


def warehouse_daily_replay(spark: SparkSession, folder: str) -> DataFrame:
    """First load, then one daily load per later customer copy; the final star report."""
    cext, pext, orders = _sources(spark, folder)
    wh = build_initial_warehouse(spark, folder, "warehouse_daily_replay")
    product_times = copy_times(pext)
    for t in copy_times(cext)[1:]:
        products = copy_at(pext, max(p for p in product_times if p <= t))
        daily_load(wh, copy_at(cext, t), products, orders, t)
    return sales_report(wh)


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Orders the first load could not resolve, with the reason (unknown or missing member or
    product, order day outside the calendar); loaded plus rejected equals staged orders."""
    wh = build_initial_warehouse(spark, folder, "fact_rejects")
    return wh.order_facts().where(~F.col("loaded")).select(
        "order_number", "customer_number", "product_code", "order_date", "order_amount",
        REJECT,
    )


def order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension covering every entry day of the staged orders."""
    bounds = read_table(spark, folder, "sales_order").agg(
        F.min(F.to_date("entry_date")), F.max(F.to_date("entry_date"))
    ).first()
    if bounds[0] is None:
        return date_dimension(spark, CALENDAR_START, CALENDAR_START - dt.timedelta(days=1))
    return date_dimension(spark, bounds[0], bounds[1])
