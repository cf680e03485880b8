"""Dense keys equal a global row number, and the main plans have the intended shape: no
Python UDF, no cartesian product, no single-partition exchange over table data, filters and
column pruning reaching the parquet scan, and per-group limits before the shuffle."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from stargrain.operators.dimensions import plan_run
from stargrain.operators.keys import assign_dense_keys, max_key, resequence
from stargrain.plans import customer_dimension as cd
from stargrain.plans import recipes
from stargrain.plans.sales import CUSTOMER
from stargrain.operators.snapshots import copy_at


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    keys=st.lists(st.integers(-1000, 10**12), min_size=0, max_size=300, unique=True),
    start=st.integers(0, 5000),
    ranges=st.integers(1, 9),
)
def test_dense_keys_equal_row_number(spark, keys, start, ranges):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = assign_dense_keys(df, ["k"], "sk", start=start, num_ranges=ranges).collect()
    want = {k: start + i for i, k in enumerate(sorted(keys), start=1)}
    assert {r["k"]: r["sk"] for r in got} == want


def test_dense_keys_two_column_order(spark):
    rows = [(g, k) for g in (1, 0) for k in (5, 3, 9)]
    df = spark.createDataFrame(rows, "g int, k long")
    got = sorted((r["sk"], r["g"], r["k"]) for r in assign_dense_keys(df, ["g", "k"], "sk")
                 .collect())
    assert got == [(1, 0, 3), (2, 0, 5), (3, 0, 9), (4, 1, 3), (5, 1, 5), (6, 1, 9)]


def test_resequence_follows_time_then_old_id(spark):
    rows = [(10, dt.datetime(2024, 1, 2)), (11, dt.datetime(2024, 1, 1)),
            (12, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "id long, t timestamp_ntz")
    got = sorted((r["id"], r["t"]) for r in resequence(df, ["t", "id"], "id").collect())
    assert got == [(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 1)),
                   (3, dt.datetime(2024, 1, 2))]


def test_max_key_of_empty_table_is_zero(spark):
    assert max_key(spark.createDataFrame([], "sk long"), "sk") == 0


def test_dense_keys_have_no_single_partition_data_exchange(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 100003)
    keyed = assign_dense_keys(df, ["k"], "sk")
    plan = plan_text(keyed)
    # The only single-partition exchange carries the per-range counts, after aggregation.
    lines = plan.splitlines()
    for idx, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "HashAggregate" in "\n".join(lines[idx: idx + 3])
    assert keyed.rdd.getNumPartitions() > 1
    global_window = df.withColumn("rn", F.row_number().over(Window.orderBy("k")))
    assert "SinglePartition" in plan_text(global_window)


def test_dense_keys_on_one_large_input_partition(spark):
    """Range cut points come from a sample; counts and numbering must use the same cut."""
    df = spark.range(0, 60000, numPartitions=1).select(
        ((F.col("id") * 7919) % 1000003).alias("k")
    )
    keyed = assign_dense_keys(df, ["k"], "sk", num_ranges=8)
    stats = keyed.agg(F.count("*"), F.count_distinct("sk"), F.min("sk"), F.max("sk")).first()
    assert tuple(stats) == (60000, 60000, 1, 60000)
    wrong = keyed.withColumn("rn", F.row_number().over(Window.orderBy("k"))).where("rn != sk")
    assert wrong.count() == 0


def test_daily_run_plan_shape(spark, sf_small):
    ext = cd.customer_extracts(spark, sf_small)
    times = sorted(r[0] for r in ext.select("extracted_at").distinct().collect())
    dim = ext.where(F.col("extracted_at") == times[0]).select(
        F.col("customer_number").alias("customer_sk"), *CUSTOMER.columns[1:7],
        F.lit(1).alias("version"), F.lit(dt.date(2022, 1, 1)).alias("effective_date"),
        F.lit(dt.date(2200, 1, 1)).alias("expiry_date"),
    )
    rows = plan_run(dim, copy_at(ext, times[1]), CUSTOMER, times[1].date()).rows
    plan = plan_text(rows)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan
    # The copy filter reaches the parquet scan.
    assert "PushedFilters: [IsNotNull(extracted_at), EqualTo(extracted_at," in plan


def test_first_row_recipe_limits_groups_before_shuffle(spark, sf_small):
    plan = plan_text(recipes.dedup_first_row(spark, sf_small))
    assert "WindowGroupLimit" in plan
    assert plan.count("WindowGroupLimit") >= 2


def test_word_count_aggregates_before_shuffle(spark, sf_small):
    plan = plan_text(recipes.word_count_select(spark, sf_small))
    assert "partial_count" in plan
    assert "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_text(recipes.dedup_group_min(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<id:bigint,name:string,address:string>" in scan


def test_bucketed_daily_run_does_not_move_the_dimension(spark, sf_small):
    from stargrain.operators.dimensions import (
        CANDIDATE, KEPT, PART, dimension_table, publish_initial,
    )
    from stargrain.session import new_work_dir

    ext = cd.customer_extracts(spark, sf_small)
    times = sorted(r[0] for r in ext.select("extracted_at").distinct().collect())
    table = dimension_table(spark, new_work_dir(spark, "test-plan"), CUSTOMER)
    dim = publish_initial(table, copy_at(ext, times[0]), CUSTOMER, dt.date(2022, 1, 1), "i")
    rows = plan_run(dim, copy_at(ext, times[1]), CUSTOMER, times[1].date(),
                    partitions=table.buckets).rows
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for part in (CANDIDATE, KEPT):
            plan = plan_text(rows.where(F.col(PART) == part))
            lines = plan.splitlines()
            for idx, line in enumerate(lines):
                if "FileScan" in line and "versioned_" in line:
                    assert "Bucketed: true" in line
                    depth = len(line) - len(line.lstrip(" :+-"))
                    above = [ln for ln in lines[:idx]
                             if len(ln) - len(ln.lstrip(" :+-")) < depth]
                    assert not any("Exchange" in ln for ln in above[-3:])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
