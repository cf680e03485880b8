"""Synthetic orders of any size drawn from real members and products.

Row ``i`` of ``spark.range(n)`` draws its customer, product, order time and amount from
hashes of (seed, i, stream), so the same seed and ``n`` give the same rows however the work
is split. Members and products are numbered densely (in key order) once; each draw is an
index into that numbering, resolved with an equi-join rather than a broadcast, because the
member list grows with the data. Order numbers are then assigned densely in order-date order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargrain.functions.draws import uniform_int
from stargrain.functions.dates import wall_clock
from stargrain.operators.keys import assign_dense_keys

_CUSTOMER_STREAM, _PRODUCT_STREAM, _TIME_STREAM, _AMOUNT_STREAM = 1, 2, 3, 4


def _numbered(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = assign_dense_keys(distinct, [key], "__idx", start=-1)
    return numbered, distinct.count()


def generate_orders(
    spark: SparkSession,
    n: int,
    start: dt.datetime,
    end: dt.datetime,
    customers: DataFrame,
    products: DataFrame,
    seed: int,
    customer_key: str = "customer_number",
    product_key: str = "product_code",
) -> DataFrame:
    """(order_number, customer_number, product_code, order_date, entry_date, order_amount).

    Customers and products are drawn uniformly from the distinct keys given, the order time
    uniformly in [start, end) to the second, the amount uniformly from 1000..9999 (whole),
    and entry_date equals order_date. order_number is 1..n in order-date order.
    """
    members, m = _numbered(customers, customer_key)
    items, k = _numbered(products, product_key)
    if n > 0 and (m == 0 or k == 0):
        raise ValueError("no customers or products to draw from")
    span = int((end - start).total_seconds())
    rid = F.col("id")
    draws = spark.range(n).select(
        rid.alias("__draw"),
        uniform_int(0, m, seed, rid, _CUSTOMER_STREAM).alias("__c"),
        uniform_int(0, k, seed, rid, _PRODUCT_STREAM).alias("__p"),
        uniform_int(0, span, seed, rid, _TIME_STREAM).cast("int").alias("__t"),
        uniform_int(1000, 9000, seed, rid, _AMOUNT_STREAM).alias("__amount"),
    )
    joined = draws.join(
        members.select(F.col("__idx").alias("__c"), F.col(customer_key)), "__c"
    ).join(items.select(F.col("__idx").alias("__p"), F.col(product_key)), "__p")
    orders = joined.select(
        "__draw",
        customer_key,
        product_key,
        F.timestamp_add("SECOND", F.col("__t"), wall_clock(start)).alias("order_date"),
        F.col("__amount").cast("decimal(10,2)").alias("order_amount"),
    )
    numbered = assign_dense_keys(orders, ["order_date", "__draw"], "order_number")
    return numbered.select(
        "order_number",
        customer_key,
        product_key,
        "order_date",
        F.col("order_date").alias("entry_date"),
        "order_amount",
    )
