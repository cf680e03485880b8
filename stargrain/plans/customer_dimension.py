"""Customer and product dimension jobs over a folder of source tables.

Inputs are the extract tables ``customer_extract`` and ``product_extract``: repeated full
copies of the source tables, each stamped with ``extracted_at``. The first copy builds the
dimensions; each later copy is one daily run. Every job takes ``(spark, folder)`` and writes
its intermediate and published tables under a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargrain.functions.dates import previous_day
from stargrain.operators.audit import integrity_violations
from stargrain.operators.dimensions import (
    DimensionSpec,
    RunResult,
    current_rows,
    dimension_table,
    publish_initial,
    publish_run,
    type1_apply,
    type1_changes,
    valid_on,
)
from stargrain.operators.ranges import apply_changed_ranges
from stargrain.operators.snapshots import (
    ambiguous_keys,
    change_summary,
    copy_at,
    copy_times,
    key_violations,
)
from stargrain.plans.replay import replay_dimension
from stargrain.plans.sales import CUSTOMER, INITIAL_EFFECTIVE_DATE, PRODUCT
from stargrain.session import new_work_dir
from stargrain.sources.files import read_table
from stargrain.sources.tables import partitioned_table, update_in_place

# The daily run that follows the first load, and the day after it (type 1 example).
FIRST_RUN_DATE = dt.date(2024, 6, 25)
SECOND_RUN_DATE = dt.date(2024, 6, 26)
# Day of the point-in-time lookup.
AS_OF_DAY = dt.date(2024, 6, 27)


def customer_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_extract")


def product_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_extract")


def first_copy_time(extracts: DataFrame) -> dt.datetime:
    return extracts.agg(F.min("extracted_at")).first()[0]


def copy_on(extracts: DataFrame, day: dt.date) -> dt.datetime:
    """The earliest copy taken on ``day``."""
    times = [t for t in copy_times(extracts) if t.date() == day]
    if not times:
        raise ValueError(f"no copy was taken on {day}")
    return times[0]


# --- first load -------------------------------------------------------------------------


def load_initial(
    extracts: DataFrame, spec: DimensionSpec, work: str, effective_date=INITIAL_EFFECTIVE_DATE
) -> DataFrame:
    """Version 1 of every member of the first copy, published as the dimension's first
    version; members with differing rows in that copy are written to a quarantine table."""
    first_time = first_copy_time(extracts)
    first = copy_at(extracts, first_time)
    spark = extracts.sparkSession
    ambiguous_keys(first, spec.natural_key, spec.attributes).write.parquet(f"{work}/quarantine")
    table = dimension_table(spark, f"{work}/dimension", spec)
    return publish_initial(table, first, spec, effective_date, "initial", first_time.date())


def initial_customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Version 1 of every member in the first customer copy, dense keys by customer_number."""
    work = new_work_dir(spark, "initial_customer_dim")
    return load_initial(customer_extracts(spark, folder), CUSTOMER, work)


def initial_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Version 1 of every product in the first product copy, dense keys by product_code."""
    work = new_work_dir(spark, "initial_product_dim")
    return load_initial(product_extracts(spark, folder), PRODUCT, work)


# --- one daily run ----------------------------------------------------------------------


def first_run(spark: SparkSession, folder: str, label: str) -> tuple[RunResult, str]:
    """The first load followed by the published run of FIRST_RUN_DATE."""
    work = new_work_dir(spark, label)
    extracts = customer_extracts(spark, folder)
    dim = load_initial(extracts, CUSTOMER, work)
    snapshot = copy_at(extracts, copy_on(extracts, FIRST_RUN_DATE))
    table = dimension_table(spark, f"{work}/dimension", CUSTOMER)
    return publish_run(table, dim, snapshot, CUSTOMER, FIRST_RUN_DATE, "run"), work


def members_expired_in_place(spark: SparkSession, folder: str) -> DataFrame:
    """The first customer dimension, stored in partitions, after the first daily run's expiries are set
    on its rows; partitions without such a row aren't written again."""
    result, work = first_run(spark, folder, "members_expired_in_place")
    dim = dimension_table(spark, f"{work}/dimension", CUSTOMER)
    first = dim.read(dim.versions().where("seq = 1").first().asDict())
    table, key = "customer_dim_partitioned", CUSTOMER.natural_key
    partitioned_table(first.select(*CUSTOMER.columns), table, key, f"{work}/partitioned")
    expiry = {CUSTOMER.expiry: previous_day(FIRST_RUN_DATE)}
    update_in_place(spark, table, result.expired, [key, CUSTOMER.surrogate_key], expiry, f"{work}/partitioned")
    return spark.table(table).drop("part")


def customer_dim_by_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after the first daily run, which only joins the ranges of customer numbers
    whose checksums differ from the first copy's."""
    extracts = customer_extracts(spark, folder)
    dim = load_initial(extracts, CUSTOMER, new_work_dir(spark, "customer_dim_by_ranges"))
    before, after = copy_at(extracts, first_copy_time(extracts)), copy_at(extracts, copy_on(extracts, FIRST_RUN_DATE))
    return apply_changed_ranges(dim, before, after, CUSTOMER, FIRST_RUN_DATE).next_dimension


def scd2_expire(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows the first daily run closes: reason 'deleted' or 'moved', expiry P."""
    result, _ = first_run(spark, folder, "scd2_expire")
    return result.expired


def scd2_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Successor rows for members whose street address changed in the first daily run."""
    result, _ = first_run(spark, folder, "scd2_new_versions")
    return result.successors


def insert_new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Rows for new and returning members of the first daily run."""
    result, _ = first_run(spark, folder, "insert_new_members")
    return result.inserts


def dimension_after_first_run(spark: SparkSession, folder: str, label: str):
    """The customer dimension after the first daily run, published; with its work folder."""
    result, work = first_run(spark, folder, label)
    return result.next_dimension, work


def scd1_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of members renamed in the next copy, carrying the new name."""
    dim, _ = dimension_after_first_run(spark, folder, "scd1_changes")
    extracts = customer_extracts(spark, folder)
    snapshot = copy_at(extracts, copy_on(extracts, SECOND_RUN_DATE))
    return type1_changes(dim, snapshot, CUSTOMER)


def scd1_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension with the next copy's name changes written onto every row, in one write."""
    dim, work = dimension_after_first_run(spark, folder, "scd1_apply")
    extracts = customer_extracts(spark, folder)
    snapshot = copy_at(extracts, copy_on(extracts, SECOND_RUN_DATE))
    table = dimension_table(spark, f"{work}/dimension", CUSTOMER)
    return table.publish(type1_apply(dim, snapshot, CUSTOMER), label="type1")


# --- full replay ------------------------------------------------------------------------


def customer_dim_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after the first load and every later copy in time order."""
    work = new_work_dir(spark, "customer_dim_replay")
    return replay_dimension(
        customer_extracts(spark, folder), CUSTOMER, INITIAL_EFFECTIVE_DATE, f"{work}/dimension"
    )


def customer_dim_replay_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """As customer_dim_replay, with changes to or from NULL counted as changes."""
    work = new_work_dir(spark, "customer_dim_replay_null_safe")
    return replay_dimension(
        customer_extracts(spark, folder),
        CUSTOMER.null_safe_variant(),
        INITIAL_EFFECTIVE_DATE,
        f"{work}/dimension",
    )


def product_dim_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after every product copy, name and category as type 2."""
    work = new_work_dir(spark, "product_dim_replay")
    return replay_dimension(
        product_extracts(spark, folder), PRODUCT, INITIAL_EFFECTIVE_DATE, f"{work}/dimension"
    )


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of every member of the replayed customer dimension."""
    return current_rows(customer_dim_replay(spark, folder), CUSTOMER)


def customer_as_of(spark: SparkSession, folder: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """Each member's version valid on ``day`` (half-open validity)."""
    dim = customer_dim_replay(spark, folder)
    return valid_on(dim, CUSTOMER, day).select(
        "customer_number", "customer_sk", "version", "customer_street_address", "customer_name"
    )


def dimension_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Broken-history findings of the replayed customer dimension (none when healthy)."""
    return integrity_violations(customer_dim_replay(spark, folder), CUSTOMER)


# --- copies -----------------------------------------------------------------------------


def snapshot_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Customer numbers repeated within one copy, with the number of distinct row variants."""
    return key_violations(customer_extracts(spark, folder), "customer_number")


def dimension_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per copy after the first: members new, gone, moved and renamed since the previous copy."""
    return change_summary(
        customer_extracts(spark, folder),
        "customer_number",
        CUSTOMER.attributes,
        moved_col="customer_street_address",
        renamed_col="customer_name",
    )
