"""Each query equals its reference SQL, run on DuckDB over the same tables.

Run on the smallest scale and on the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

import oracle
from stargrain.plans import customer_dimension as cd
from stargrain.plans import customer_dimension_sql as cd_sql
from stargrain.plans import recipes, recipes_sql, staging, warehouse, warehouse_sql

CASES = [
    (cd.initial_customer_dim, cd_sql.INITIAL_CUSTOMER_DIM_SQL),
    (cd.initial_product_dim, cd_sql.INITIAL_PRODUCT_DIM_SQL),
    (cd.scd2_expire, cd_sql.SCD2_EXPIRE_SQL),
    (cd.members_expired_in_place, cd_sql.MEMBERS_EXPIRED_IN_PLACE_SQL),
    (cd.customer_dim_by_ranges, cd_sql.PERIODIC_LOAD_DIMENSION_SQL),
    (cd.scd2_new_versions, cd_sql.SCD2_NEW_VERSIONS_SQL),
    (cd.insert_new_members, cd_sql.INSERT_NEW_MEMBERS_SQL),
    (cd.scd1_changes, cd_sql.SCD1_CHANGES_SQL),
    (cd.scd1_apply, cd_sql.SCD1_APPLY_SQL),
    (cd.snapshot_key_violations, cd_sql.SNAPSHOT_KEY_VIOLATIONS_SQL),
    (cd.dimension_change_summary, cd_sql.DIMENSION_CHANGE_SUMMARY_SQL),
    (warehouse.periodic_load, cd_sql.PERIODIC_LOAD_SQL),
    (warehouse.sales_by_quarter, warehouse_sql.SALES_BY_QUARTER_SQL),
    (staging.snapshot_extract, warehouse_sql.SNAPSHOT_EXTRACT_SQL),
    (staging.bucketed_dimension_write, cd_sql.INITIAL_CUSTOMER_DIM_SQL),
    (staging.orders_entered_between, warehouse_sql.ORDERS_ENTERED_BETWEEN_SQL),
    (staging.order_resequence, warehouse_sql.ORDER_RESEQUENCE_SQL),
    (staging.order_key_audit, warehouse_sql.ORDER_KEY_AUDIT_SQL),
    (staging.order_extract_marks, warehouse_sql.ORDER_EXTRACT_MARKS_SQL),
    (warehouse.fact_rejects, warehouse_sql.FACT_REJECTS_SQL),
    (staging.calendar_reload, warehouse_sql.ORDER_CALENDAR_SQL),
    (warehouse.order_calendar, warehouse_sql.ORDER_CALENDAR_SQL),
    (recipes.invalid_id_format, recipes_sql.INVALID_ID_FORMAT_SQL),
    (recipes.invalid_id_birth_date, recipes_sql.INVALID_ID_BIRTH_DATE_SQL),
    (recipes.invalid_id_checksum, recipes_sql.INVALID_ID_CHECKSUM_SQL),
    (recipes.id_card_audit, recipes_sql.ID_CARD_AUDIT_SQL),
    (recipes.id_shared_numbers, recipes_sql.ID_SHARED_NUMBERS_SQL),
    (recipes.dedup_group_min, recipes_sql.DEDUP_GROUP_MIN_SQL),
    (recipes.word_count_lateral, recipes_sql.WORD_COUNT_LATERAL_SQL),
    (recipes.word_count_select, recipes_sql.WORD_COUNT_SELECT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_equals_reference_sql(spark, sf_small, odd_dir, which, query, sql):
    folder = sf_small if which == "small" else odd_dir
    report = oracle.check(query(spark, folder), folder, sql)
    assert report == "", report


@pytest.mark.parametrize("which", ["small", "odd"])
def test_dedup_first_row_same_groups_as_group_min(spark, sf_small, odd_dir, which):
    """Any row may win a tie, so compare groups and ids with the grouped recipe."""
    folder = sf_small if which == "small" else odd_dir
    first = recipes.dedup_first_row(spark, folder)
    grouped = recipes.dedup_group_min(spark, folder)
    got = [(r["name"], r["address"], r["id"]) for r in first.collect()]
    want = [(r["name"], r["address"], r["min_id"]) for r in grouped.collect()]
    assert oracle.diff(got, want) == ""
    assert oracle.diff(got, oracle.duckdb_rows(folder, recipes_sql.DEDUP_GROUP_MIN_SQL)) == ""
