"""Loading a transaction fact: natural keys replaced by surrogate keys.

Each order looks up its customer and product (either the current row, or the version valid
on the order date) and its order day in the calendar. Orders that fail a lookup are not
dropped silently: they come back with a reason, so loaded plus rejected equals the input.

Current rows are found by equi-joins on natural keys, versions valid on a day by an as-of join.
The calendar is broadcast: its size is the number of days, fixed by the caller.
Dimensions grow with the data and are joined by partition (bucketed dimensions are not
moved). A member or product holding a large share of the orders would put all of them in one
task, so such hot keys are found first (a provably small list) and their orders are joined to
a broadcast of just their dimension rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargrain.operators.asof import as_of_join
from stargrain.operators.dimensions import DimensionSpec, current_rows

REJECT = "reject_reason"


def latest_row_per_key(df: DataFrame, key: str, order_by: list[Column]) -> DataFrame:
    """One row per key: the first in ``order_by`` order (e.g. the latest re-extraction).

    ``row_number() = 1`` lets Spark cut each key to one row per task before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def small_side(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, a written table of a few narrow columns, with a broadcast hint if it has ``rows`` rows at
    most. A larger one is joined by partition."""
    return F.broadcast(df) if df.count() <= rows else df


def hot_keys(facts: DataFrame, key: str, partitions: int, total: int | None = None) -> list:
    """Keys holding more than 1 / (4 * partitions) of the rows.

    Fewer than 4 * partitions keys can pass that bar (their counts would otherwise exceed the
    total), so the list has a proven size bound whatever the data and is returned to the
    driver as literals. Counted with map-side partial aggregation; ``total`` is the number of
    rows where the caller knows it.
    """
    bar = (facts.count() if total is None else total) / (4.0 * max(1, partitions))
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    return [r[0] for r in counts.where(F.col("__rows") > bar).select(key).collect()]


def _lookup(facts: DataFrame, dim: DataFrame, spec: DimensionSpec, fact_key: str, hot: list | None) -> DataFrame:
    """Left-join the surrogate key of the member's current row.

    With ``hot`` (a bounded list of very frequent keys, see ``hot_keys``) the facts of those
    keys and the ones without a key are joined to a broadcast of the hot keys' few dimension
    rows, where they stand. Only the other facts go through the partitioned join, so no task
    receives a hot key's facts, or all those without a key, as a whole.
    """
    rows = current_rows(dim, spec).select(F.col(spec.natural_key).alias("__lk"), F.col(spec.surrogate_key))
    cond = F.col(fact_key) == F.col("__lk")
    if hot is None:
        return facts.join(rows, cond, "left").drop("__lk")
    stays = F.col(fact_key).isNull()
    if hot:
        stays = stays | F.col(fact_key).isin(hot)
    hot_rows = rows.where(F.col("__lk").isin(hot) if hot else F.lit(False))
    out = facts.where(stays).join(F.broadcast(hot_rows), cond, "left").unionByName(
        facts.where(~stays).join(rows, cond, "left")
    )
    return out.drop("__lk")


def resolve_keys(
    orders: DataFrame,
    customer_dim: DataFrame,
    customer: DimensionSpec,
    product_dim: DataFrame,
    product: DimensionSpec,
    date_dim: DataFrame,
    as_of: bool,
    order_date: str = "order_date",
    split_hot_keys: bool = True,
    total: int | None = None,
) -> DataFrame:
    """Orders with customer_sk, product_sk and order_date_sk attached, plus ``reject_reason``
    (NULL when every lookup succeeded, else the first failing one). The order day comes first, as
    versions valid on a day can't be found without it.

    With ``as_of`` the versions valid on the order day are taken, else the current ones.
    ``orders`` should be a table or staged file: with ``split_hot_keys`` it is read once more
    to find very frequent members and products, whose orders take a broadcast path. ``total`` is the
    number of orders where the caller knows it."""
    out = orders.withColumn("__day", F.to_date(F.col(order_date)))
    sides = ((customer_dim, customer), (product_dim, product))
    if as_of:
        for dim, spec in sides:
            nk = spec.natural_key
            out = as_of_join(out, nk, F.col("__day"), dim, nk, spec.effective, spec.expiry, spec.surrogate_key)
    else:
        parts = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        if total is None and split_hot_keys:
            total = orders.count()
        for dim, spec in sides:
            nk = spec.natural_key
            out = _lookup(out, dim, spec, nk, hot_keys(orders, nk, parts, total) if split_hot_keys else None)
    calendar = F.broadcast(
        date_dim.select(F.col("calendar_date").alias("__day"), F.col("date_sk").alias("order_date_sk"))
    )
    out = out.join(calendar, "__day", "left")
    reason = (
        F.when(F.col("__day").isNull(), F.lit("missing_date"))
        .when(F.col("order_date_sk").isNull(), F.lit("date_outside_calendar"))
        .when(F.col(customer.natural_key).isNull(), F.lit("missing_customer"))
        .when(F.col(customer.surrogate_key).isNull(), F.lit("unknown_customer"))
        .when(F.col(product.natural_key).isNull(), F.lit("missing_product"))
        .when(F.col(product.surrogate_key).isNull(), F.lit("unknown_product"))
    )
    return out.withColumn(REJECT, reason).drop("__day")
