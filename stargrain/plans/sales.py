"""The sales star: table layouts and dimension settings.

Nothing in ``stargrain.operators`` is tied to these names; this module is one configuration.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stargrain.operators.dimensions import DimensionSpec

# Effective date of every version 1 written by the first load.
INITIAL_EFFECTIVE_DATE = dt.date(2022, 1, 1)

CUSTOMER_ATTRIBUTES = (
    "customer_name",
    "customer_street_address",
    "customer_zip_code",
    "customer_city",
    "customer_state",
)

# Street address keeps history (type 2); the name is overwritten in place (type 1).
CUSTOMER = DimensionSpec(
    natural_key="customer_number",
    surrogate_key="customer_sk",
    attributes=CUSTOMER_ATTRIBUTES,
    type2=("customer_street_address",),
    type1=("customer_name",),
)

# Name and category both keep history.
PRODUCT = DimensionSpec(
    natural_key="product_code",
    surrogate_key="product_sk",
    attributes=("product_name", "product_category"),
    type2=("product_name", "product_category"),
)

# One row per order; orders are insert-only.
ORDER = DimensionSpec(
    natural_key="order_number",
    surrogate_key="order_sk",
    attributes=(),
    type2=(),
)


def _f(name, dtype, comment=None, nullable=True):
    return StructField(name, dtype, nullable, {"comment": comment} if comment else {})


# --- staging layer ----------------------------------------------------------------------

STAGED_CUSTOMER = StructType([
    _f("customer_number", LongType(), "natural key of the member"),
    _f("customer_name", StringType(), "company name"),
    _f("customer_street_address", StringType(), "street address"),
    _f("customer_zip_code", IntegerType(), "postal code"),
    _f("customer_city", StringType(), "city"),
    _f("customer_state", StringType(), "state code"),
])

STAGED_PRODUCT = StructType([
    _f("product_code", LongType(), "natural key of the product"),
    _f("product_name", StringType(), "product name"),
    _f("product_category", StringType(), "product category"),
])

STAGED_ORDER = StructType([
    _f("order_number", LongType(), "number the source gave the order; a later extract may repeat it"),
    _f("customer_number", LongType(), "member who placed the order"),
    _f("product_code", LongType(), "product ordered"),
    _f("order_date", TimestampNTZType(), "when the order was placed"),
    _f("entry_date", TimestampNTZType(), "when the order was entered in the source"),
    _f("order_amount", DecimalType(10, 2), "value of the whole order"),
])

LOAD_WINDOW = StructType([
    _f("last_load", DateType(), "start of the load window (previous load)"),
    _f("current_load", DateType(), "end of the load window (this load)"),
])

# --- warehouse layer --------------------------------------------------------------------

_HISTORY = [
    _f("version", IntegerType(), "version of the member, 1.."),
    _f("effective_date", DateType(), "first day the row is valid"),
    _f("expiry_date", DateType(), "first day the row is no longer valid; 2200-01-01 if current"),
]

DATE_DIM = StructType([
    _f("date_sk", IntegerType(), "number of the row in its dimension, from 1"),
    _f("calendar_date", DateType(), "calendar day"),
    _f("month", ByteType()),
    _f("month_name", StringType()),
    _f("quarter", ByteType()),
    _f("year", ShortType()),
])

CUSTOMER_DIM = StructType(
    [_f("customer_sk", LongType(), "number of the row in its dimension, from 1")]
    + list(STAGED_CUSTOMER.fields)
    + _HISTORY
)

PRODUCT_DIM = StructType(
    [_f("product_sk", LongType(), "number of the row in its dimension, from 1")] + list(STAGED_PRODUCT.fields) + _HISTORY
)

ORDER_DIM = StructType(
    [_f("order_sk", LongType(), "number of the row in its dimension, from 1"), _f("order_number", LongType())] + _HISTORY
)

ORDER_FACT = StructType([
    _f("order_sk", LongType()),
    _f("customer_sk", LongType()),
    _f("product_sk", LongType()),
    _f("order_date_sk", IntegerType()),
    _f("order_amount", DecimalType(10, 2)),
])

STAGING_TABLES = {
    "customer": (STAGED_CUSTOMER, {"comment": "latest full copy of the source customers"}),
    "product": (STAGED_PRODUCT, {"comment": "latest full copy of the source products"}),
    "orders": (STAGED_ORDER, {"comment": "orders appended above the key mark"}),
    "cdc_time": (LOAD_WINDOW, {"comment": "load window of the incremental fact load"}),
}

WAREHOUSE_TABLES = {
    "date_dim": (DATE_DIM, {"format": "csv", "delimiter": ",", "comment": "one row per day that orders may have"}),
    "customer_dim": (CUSTOMER_DIM, {"format": "orc", "bucket_by": "customer_sk", "buckets": 8}),
    "product_dim": (PRODUCT_DIM, {"format": "orc", "bucket_by": "product_sk", "buckets": 8}),
    "order_dim": (ORDER_DIM, {"format": "orc", "bucket_by": "order_sk", "buckets": 8}),
    "order_fact": (
        ORDER_FACT, {"format": "orc", "bucket_by": "order_sk", "buckets": 8}
    ),
}
