"""Invariants of the sales warehouse after a first load and every daily load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import oracle

from stargrain.operators.audit import integrity_violations
from stargrain.operators.snapshots import copy_at, copy_times
from stargrain.plans import warehouse as wh_jobs
from stargrain.plans.sales import CUSTOMER, PRODUCT, STAGED_ORDER
from stargrain.session import new_work_dir
from stargrain.sources.extracts import append_entries
from stargrain.sources.files import read_table


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    """A warehouse built from the odd tables: first load, then three daily loads."""
    cext, pext, orders = wh_jobs._sources(spark, odd_dir)
    wh = wh_jobs.build_initial_warehouse(spark, odd_dir, "test-warehouse")
    for t in copy_times(cext)[1:4]:
        wh_jobs.daily_load(wh, copy_at(cext, t), copy_at(pext, t), orders, t)
    return wh


def test_every_staged_order_is_loaded_or_rejected_once(loaded):
    staged = loaded.read("staging/orders").select("order_number").distinct().count()
    facts = loaded.order_facts()
    in_window = facts.agg(F.sum("entries")).first()[0]
    assert facts.groupBy("order_number").agg(F.sum("entries").alias("n")).where("n = 1").count() == in_window
    assert facts.select("order_number").distinct().count() == in_window
    window_end = loaded.window.current()[1]
    late = (
        loaded.read("staging/orders")
        .where(F.col("entry_date") >= F.lit(window_end).cast("timestamp_ntz"))
        .select("order_number").distinct()
        .join(facts.select("order_number"), "order_number", "left_anti")
        .count()
    )
    assert in_window + late == staged


def test_every_source_order_of_the_loaded_windows_is_a_fact_or_a_reject(loaded, spark, odd_dir):
    window_end = F.lit(loaded.window.current()[1]).cast("timestamp_ntz")
    entered = F.col("entry_date").isNull() | (F.col("entry_date") < window_end)
    source = read_table(spark, odd_dir, "sales_order").where(entered & (F.col("order_number") > 0))
    loaded_numbers = loaded.order_facts().select("order_number")
    assert source.join(loaded_numbers, "order_number", "left_anti").count() == 0


def test_keys_are_unique(loaded):
    od = loaded.order_dim()
    assert od.count() == od.select("order_sk").distinct().count()
    assert od.count() == od.select("order_number").distinct().count()
    sks = [r[0] for r in od.select("order_sk").orderBy("order_sk").collect()]
    assert sks == list(range(1, len(sks) + 1))


def test_dimensions_are_healthy(loaded):
    assert integrity_violations(loaded.customer_dim.read(), CUSTOMER).count() == 0
    assert integrity_violations(loaded.product_dim.read(), PRODUCT).count() == 0


def test_daily_facts_use_the_version_valid_on_the_order_day(loaded):
    facts = loaded.order_facts().where(F.col("loaded"))
    cdim = loaded.customer_dim.read()
    first_effective = cdim.agg(F.min("effective_date")).first()[0]
    daily = facts.join(
        cdim.select("customer_sk", "customer_number", "effective_date", "expiry_date"),
        ["customer_sk", "customer_number"],
    ).where(F.to_date("order_date") >= F.lit(first_effective))
    later = daily.where(F.col("effective_date") > F.lit(first_effective))
    bad = later.where(
        ~((F.col("effective_date") <= F.to_date("order_date"))
          & (F.to_date("order_date") < F.col("expiry_date")))
    )
    assert bad.count() == 0


def test_rejects_carry_a_reason(loaded):
    rejects = loaded.order_facts().where(~F.col("loaded"))
    assert rejects.where(F.col("reject_reason").isNull()).count() == 0
    reasons = {r[0] for r in rejects.select("reject_reason").distinct().collect()}
    assert reasons <= {"missing_customer", "unknown_customer", "missing_product",
                       "unknown_product", "missing_date", "date_outside_calendar"}


def test_earlier_run_date_is_rejected(spark, loaded, odd_dir):
    cext, pext, orders = wh_jobs._sources(spark, odd_dir)
    first = copy_times(cext)[0]
    with pytest.raises(ValueError):
        wh_jobs.daily_load(loaded, copy_at(cext, first), copy_at(pext, first), orders, first)


def test_daily_facts_are_labelled_by_their_run(spark, loaded, odd_dir):
    cext = wh_jobs._sources(spark, odd_dir)[0]
    runs = {f"{t:%Y%m%dT%H%M%S}" for t in copy_times(cext)[1:4]}
    labels = {r[0] for r in loaded.order_facts().select("load_label").distinct().collect()}
    assert "initial" in labels and labels <= {"initial"} | runs


def test_incremental_fact_window_covers_the_window(spark, sf_small):
    facts = wh_jobs.incremental_fact_window(spark, sf_small)
    orders = wh_jobs._sources(spark, sf_small)[2]
    rows = facts.join(orders.select("order_number", "entry_date"), "order_number").collect()
    assert rows, "the first daily run loads some facts"
    first_copy = dt.datetime(2024, 6, 24, 1, 7)
    for r in rows:
        assert first_copy < r["entry_date"] < dt.datetime(2024, 6, 25)
    assert facts.count() == facts.select("order_sk").distinct().count()


def test_first_load_can_be_repeated_after_a_failure(spark, sf_small):
    cext, pext, orders = wh_jobs._sources(spark, sf_small)
    first = copy_times(cext)[0]
    wh = wh_jobs.build_initial_warehouse(spark, sf_small, "test-repeat")

    def facts():
        reopened = wh_jobs.Warehouse(spark, wh.root)
        return sorted(map(tuple, reopened.loaded_facts().collect()), key=str)

    before = facts()
    copies = copy_at(cext, first), copy_at(pext, first)
    with pytest.raises(Exception, match="made up"):
        broken = orders.withColumn("order_amount", F.raise_error(F.lit("made up")).cast("decimal(10,2)"))
        wh_jobs.initial_load(wh, *copies, broken, first)
    assert before and facts() == before
    wh_jobs.initial_load(wh, *copies, orders, first)
    assert facts() == before


# Made-up orders: number, member, product, amount, placed and entered on a day of June 2024.
def _orders(spark, *rows):
    def day(d):
        return d and dt.datetime(2024, 6, d, 10)

    values = [(n, c, p, day(placed), day(entered), Decimal(amount)) for n, c, p, amount, placed, entered in rows]
    return spark.createDataFrame(values, STAGED_ORDER)


def _copies(spark):
    """Members and products 1 to 3, the same every day."""
    members = spark.range(1, 4).selectExpr(
        "id AS customer_number", "'n' AS customer_name", "'a' AS customer_street_address",
        "1 AS customer_zip_code", "'c' AS customer_city", "'s' AS customer_state",
    )
    return members, spark.range(1, 4).selectExpr(
        "id AS product_code", "'p' AS product_name", "concat('c', id) AS product_category"
    )


def _totals(wh):
    facts = wh.loaded_facts().join(wh.order_dim(), "order_sk").join(wh.date_dim(), F.expr("order_date_sk = date_sk"))
    sums = facts.groupBy("order_number", "calendar_date").agg(F.sum("order_amount").alias("a"), F.sum("entries").alias("n"))
    return sorted(tuple(r) for r in sums.where("n != 0").collect())


def test_undated_and_corrected_orders_reach_the_facts(spark):
    first = [(1, 1, 1, 10, 20, 20), (2, 2, 2, 20, 21, 21), (3, 3, 9, 30, 21, 22), (4, 1, 1, 5, 22, None)]
    second = [
        (2, 2, 2, 25, 21, 24), (2, 2, 2, 25, 21, 24),  # another amount, and its exact copy
        (9, 1, 3, 90, 24, None),  # never got an entry time
        (5, 2, 1, 50, 24, 24), (3, 3, 3, 30, 21, 24),  # the unknown product was mended
    ]
    third = [(2, 2, 2, 27, 22, 25), (6, 1, 1, 60, 25, 25), (5, 2, 8, 50, 24, 25)]
    copies = _copies(spark)
    wh = wh_jobs.Warehouse(spark, new_work_dir(spark, "test-corrections"))
    load = lambda rows, day: wh_jobs.daily_load(wh, *copies, _orders(spark, *rows), dt.datetime(2024, 6, day, 1))
    wh_jobs.initial_load(wh, *copies, _orders(spark, *first), dt.datetime(2024, 6, 24, 1))
    load(first + second, 25)
    amounts = {n: a for n, _, a, _ in _totals(wh)}
    assert amounts == {1: 10, 2: 25, 3: 30, 4: 5, 9: 90, 5: 50}
    load(first + second + third, 26)
    load(first + second + third, 27)
    assert {n: a for n, _, a, _ in _totals(wh)} == {1: 10, 2: 27, 3: 30, 4: 5, 9: 90, 6: 60}
    assert {r.order_number for r in wh.order_facts().groupBy("order_number", "loaded").agg(
        F.sum("entries").alias("n")).where("n = 1 and not loaded").collect()} == {5}

    once = wh_jobs.Warehouse(spark, new_work_dir(spark, "test-once"))
    wh_jobs.initial_load(once, *copies, _orders(spark, *first, *second, *third), dt.datetime(2024, 6, 27, 1))
    assert _totals(once) == _totals(wh)
    report = lambda w: sorted(map(tuple, wh_jobs.sales_report(w).collect()))
    assert report(once) == report(wh)


def test_daily_loads_add_up_to_one_first_load(spark, sf_small):
    """The same copies every day, so that only the orders change."""
    cext, pext, orders = wh_jobs._sources(spark, sf_small)
    times = copy_times(cext)
    copies = copy_at(cext, times[0]), copy_at(pext, times[0])
    orders = orders.where("order_date > '2022-01-01' or order_date is null")
    wh, once = (wh_jobs.Warehouse(spark, new_work_dir(spark, f"test-{n}")) for n in ("daily", "once"))
    wh_jobs.initial_load(wh, *copies, orders, times[0])
    for t in times[1:]:
        wh_jobs.daily_load(wh, *copies, orders, t)
    end = F.lit(wh.window.current()[1]).cast("timestamp_ntz")
    wh_jobs.initial_load(once, *copies, orders.where(F.col("entry_date").isNull() | (F.col("entry_date") < end)), times[-1])
    assert _totals(wh) == _totals(once)
    # The report adds up stored sums; a recount of all facts gives the same.
    facts = wh.loaded_facts().join(wh.date_dim(), F.expr("order_date_sk = date_sk")).join(wh.product_dim.read(), "product_sk")
    recount = facts.groupBy("year", "quarter", "product_category").agg(
        F.sum("entries").alias("orders"), F.sum("order_amount").alias("amount"))
    report = wh_jobs.sales_report(wh)
    assert oracle.diff(report.collect(), recount.where("orders > 0").collect()) == ""


def test_daily_extract_compares_only_undated_orders(spark, tmp_path, monkeypatch):
    rows = _orders(spark, (1, 1, 1, 1, 20, 20), (5, 1, 1, 1, 20, None))
    rows.write.parquet(f"{tmp_path}/staged")
    plans = []
    join = type(rows).join
    monkeypatch.setattr(type(rows), "join", lambda self, *a: plans.append(a[0]) or join(self, *a))
    append_entries(_orders(spark, (1, 1, 1, 1, 20, 20), (5, 1, 1, 1, 20, None), (2, 1, 1, 1, 21, 21)),
                   f"{tmp_path}/staged", wh_jobs.ORDER_COLUMNS, "order_number", "entry_date")
    assert [r[0] for r in plans[0].collect()] == [5]
    assert spark.read.parquet(f"{tmp_path}/staged").count() == 3


def test_facts_with_known_keys_are_cut_into_ranges_without_a_sample(spark):
    facts = spark.range(1, 250_001).select(F.col("id").alias("order_sk")).repartition(5)
    cut = wh_jobs._by_key_range(facts, 250_000)
    plan = cut._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan.lower()
    parts = cut.groupBy(F.spark_partition_id()).agg(F.min("order_sk"), F.max("order_sk"), F.count("*")).collect()
    bounds = sorted((low, high) for _, low, high, _ in parts)
    assert sum(n for *_, n in parts) == 250_000 and len(bounds) == 3
    assert all(before[1] + 1 == after[0] for before, after in zip(bounds, bounds[1:]))


def test_facts_of_an_empty_first_load_keep_their_columns(spark):
    assert wh_jobs._by_key_range(spark.range(0).select(F.col("id").alias("order_sk")), 0).count() == 0
