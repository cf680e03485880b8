"""Staging and catalogue jobs over a folder of source tables.

- ``snapshot_extract``: stage the source copy valid at a time, replacing the earlier copy.
- ``bucketed_dimension_write``: the first customer dimension as an 8-bucket ORC table.
- ``create_warehouse_layers``: the staging and warehouse databases with their typed,
  commented tables, staging loaded from the first copies.
- ``generate_orders``: a synthetic order table as large as the staged orders, drawn from the
  members and products of the first copies.
- ``orders_entered_between``, ``order_resequence``, ``order_key_audit``,
  ``order_extract_marks``: the time-window extract, entry-order renumbering, key audit and
  per-run key marks of the staged orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargrain.functions.dates import wall_clock
from stargrain.operators.calendar import date_dimension
from stargrain.operators.keys import resequence
from stargrain.operators.orders import generate_orders as draw_orders
from stargrain.operators.quality import key_audit
from stargrain.operators.snapshots import copy_at, copy_times, latest_copy_time
from stargrain.plans.customer_dimension import customer_extracts, load_initial, product_extracts
from stargrain.plans.sales import CUSTOMER, STAGING_TABLES, WAREHOUSE_TABLES
from stargrain.session import new_work_dir
from stargrain.sources.extracts import incremental_by_time
from stargrain.sources.extracts import snapshot_extract as stage_copy
from stargrain.sources.files import read_table
from stargrain.sources.tables import append_rows, bucketed_table, create_layer, truncate_reload

# The time at which the staged copy is wanted.
SNAPSHOT_TIME = dt.datetime(2024, 6, 28, 12, 0, 0)

# Window and seed of the synthetic orders.
GENERATED_START = dt.datetime(2024, 1, 1)
GENERATED_END = dt.datetime(2024, 7, 1)
GENERATED_SEED = 42


def stage_as_of(extracts: DataFrame, at: dt.datetime, staging_path: str) -> DataFrame:
    """Replace the staged copy with the source copy valid at ``at`` (the latest copy taken
    at or before it); rows are kept exactly as extracted, repeats included."""
    t = latest_copy_time(extracts, at)
    if t is None:
        raise ValueError(f"no copy was taken at or before {at}")
    return stage_copy(copy_at(extracts, t), staging_path, label=t.isoformat())


def snapshot_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the customer and product copies valid at SNAPSHOT_TIME; the staged customers."""
    work = new_work_dir(spark, "snapshot_extract")
    staged = stage_as_of(customer_extracts(spark, folder), SNAPSHOT_TIME,
                         f"{work}/staging/customer")
    stage_as_of(product_extracts(spark, folder), SNAPSHOT_TIME, f"{work}/staging/product")
    return staged


def bucketed_dimension_write(spark: SparkSession, folder: str) -> DataFrame:
    """The first customer dimension stored as ORC in 8 buckets on customer_sk, registered in
    the catalogue as ``customer_dim_bucketed`` and read back."""
    work = new_work_dir(spark, "bucketed_dimension_write")
    dim = load_initial(customer_extracts(spark, folder), CUSTOMER, work)
    return bucketed_table(
        dim, "customer_dim_bucketed", "customer_sk", f"{work}/customer_dim_bucketed", buckets=8
    )


def create_warehouse_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Create the ``rds`` (staging) and ``dw`` (warehouse) layers with all their tables, load
    staging from the first copies and all orders, and describe the result: one row per table
    with its column count and row count."""
    work = new_work_dir(spark, "create_warehouse_layers")
    staging = create_layer(spark, "rds", f"{work}/rds", STAGING_TABLES)
    warehouse = create_layer(spark, "dw", f"{work}/dw", WAREHOUSE_TABLES)
    cext, pext = customer_extracts(spark, folder), product_extracts(spark, folder)
    first_c = cext.agg(F.min("extracted_at")).first()[0]
    first_p = pext.agg(F.min("extracted_at")).first()[0]
    append_rows(copy_at(cext, first_c), "rds.customer")
    append_rows(copy_at(pext, first_p), "rds.product")
    append_rows(read_table(spark, folder, "sales_order"), "rds.orders")
    rows = []
    for name in staging + warehouse:
        rows.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name.split(".")[0]).alias("database"),
                F.lit(name.split(".")[1]).alias("table"),
                F.lit(len(spark.table(name).columns)).alias("n_columns"),
                F.col("n_rows").cast("bigint"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def calendar_reload(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar as a comma-separated text table that is emptied and loaded again, first with the
    years around the orders, then with their entry days alone; the table as it stands then."""
    work = new_work_dir(spark, "calendar_reload")
    calendar = {"date_dim": WAREHOUSE_TABLES["date_dim"]}
    (table,) = create_layer(spark, "calendar", f"{work}/calendar", calendar)
    entered = F.to_date("entry_date")
    first, last = read_table(spark, folder, "sales_order").agg(F.min(entered), F.max(entered)).first()
    if first is not None:
        years = dt.date(first.year, 1, 1), dt.date(last.year, 12, 31)
        for start, end in (years, (first, last)):
            truncate_reload(spark, table, f"{work}/calendar", date_dimension(spark, start, end))
    return spark.table(table)


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic orders as there are staged orders, from the first copies' members
    and products, numbered in order-date order."""
    cext, pext = customer_extracts(spark, folder), product_extracts(spark, folder)
    first_c = cext.agg(F.min("extracted_at")).first()[0]
    first_p = pext.agg(F.min("extracted_at")).first()[0]
    n = read_table(spark, folder, "sales_order").count()
    return draw_orders(
        spark, n, GENERATED_START, GENERATED_END,
        copy_at(cext, first_c), copy_at(pext, first_p), GENERATED_SEED,
    )


# --- order table jobs -------------------------------------------------------------------

# The incremental extract by entry time: rows entered after the mark, before the run date.
TIME_MARK = dt.datetime(2024, 6, 24, 0, 0, 0)
TIME_RUN_DATE = dt.date(2024, 6, 26)

ORDER_COLUMNS = [
    "order_number", "customer_number", "product_code", "order_date", "entry_date",
    "order_amount",
]


def orders_entered_between(spark: SparkSession, folder: str) -> DataFrame:
    """Orders entered after TIME_MARK and before TIME_RUN_DATE (rows of the run day wait)."""
    return incremental_by_time(read_table(spark, folder, "sales_order"), ORDER_COLUMNS,
                               "entry_date", TIME_MARK, TIME_RUN_DATE)


def order_resequence(spark: SparkSession, folder: str) -> DataFrame:
    """Orders renumbered 1..n in entry order (ties by the source number), so that number
    order is entry order; the source number is kept as ``source_order_number``."""
    orders = read_table(spark, folder, "sales_order").withColumn(
        "source_order_number", F.col("order_number")
    )
    return resequence(
        orders,
        [F.col("entry_date").asc_nulls_first(), F.col("order_number"),
         F.col("order_date").asc_nulls_first(), F.col("order_amount").asc_nulls_first(),
         F.col("customer_number").asc_nulls_first(), F.col("product_code").asc_nulls_first()],
        "order_number",
    ).select("order_number", "source_order_number", *ORDER_COLUMNS[1:])


def order_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key violations of the staged orders: NULL or repeated order numbers, and references to
    customers or products that no copy of the source tables holds."""
    orders = read_table(spark, folder, "sales_order")
    return key_audit(
        orders,
        ["order_number"],
        {
            "customer_number": (customer_extracts(spark, folder), ["customer_number"]),
            "product_code": (product_extracts(spark, folder), ["product_code"]),
        },
    )


def order_extract_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily run (each customer copy after the first): the order key mark before and after
    the run, the rows entered in its window above the mark, and the late ones at or below it,
    which the extract takes by their entry time.

    Each order is placed in the window of the first copy taken at or after its entry time (a
    NULL entry time counts as present at the first load); the first window is the first
    load, which extracts everything above 0. Marks come from one row per window, so only the
    orders themselves are scanned, once for the marks and once for the counts.
    """
    times = copy_times(customer_extracts(spark, folder))
    orders = read_table(spark, folder, "sales_order")
    entry = F.col("entry_date")
    window = F.when(entry.isNull() | (entry <= wall_clock(times[0])), F.lit(0))
    for k, t in enumerate(times[1:], start=1):
        window = window.when(entry <= wall_clock(t), F.lit(k))
    placed = orders.withColumn("__window", window)
    top = {
        r[0]: r[1]
        for r in placed.where(F.col("__window").isNotNull())
        .groupBy("__window").agg(F.max(F.when(entry.isNotNull(), F.col("order_number")))).collect()
    }
    marks, mark = [], 0
    for k in range(len(times)):
        before = mark
        if top.get(k) is not None:
            mark = max(mark, top[k])
        if k > 0:
            marks.append((k, times[k], before, mark))
    runs = spark.createDataFrame(
        marks, "__window int, run_time timestamp_ntz, mark_before long, mark_after long"
    )
    above = F.col("order_number") > F.col("mark_before")
    counts = placed.join(F.broadcast(runs.select("__window", "mark_before")), "__window").groupBy(
        "__window"
    ).agg(
        F.sum(F.when(above, 1).otherwise(0)).cast("bigint").alias("appended"),
        F.sum(F.when(above, 0).otherwise(1)).cast("bigint").alias("late"),
    )
    return runs.join(counts, "__window", "left").select(
        "run_time",
        "mark_before",
        "mark_after",
        F.coalesce(F.col("appended"), F.lit(0)).alias("appended"),
        F.coalesce(F.col("late"), F.lit(0)).alias("late"),
    )
