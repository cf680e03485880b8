"""Three de-duplication recipes with different NULL and tie behaviour.

============================  ===================  =======================  ==================
recipe                        NULL in a group key  tie on the lowest id     output
============================  ===================  =======================  ==================
``rows_with_group_min_id``    row dropped          all tied rows kept       whole rows
``group_min_id``              NULLs form a group   one row per group        keys and min id
``first_row_per_group``       NULLs form a group   one arbitrary row        the chosen row
============================  ===================  =======================  ==================

A single group may hold a large share of all rows, so none of them collects a group in one
task: the minimum is aggregated map-side before the shuffle, and the whole-row recipe joins
back on (group keys, id), which spreads a large group over many tasks by its ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_with_group_min_id(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Whole rows whose id equals the lowest id of their group (the correlated-subquery
    recipe). Rows with a NULL group key belong to no group and are dropped; rows tied on the
    lowest id are all kept, exact copies as often as they occur."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    mins = keyed.groupBy(*keys).agg(F.min(id_col).alias(id_col))
    return keyed.join(mins, [*keys, id_col], "left_semi")


def group_min_id(
    df: DataFrame, keys: Sequence[str], id_col: str, out: str = "min_id"
) -> DataFrame:
    """One row per group (NULL equal to NULL) with its lowest id; other columns dropped."""
    return df.groupBy(*keys).agg(F.min(id_col).alias(out))


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """The first row of each group by ``order_by`` (NULLs form groups), any one on a tie.

    Written as ``row_number() ... = 1``: Spark turns this into a per-group limit applied on
    both sides of the shuffle, so a large group is cut to one row per task before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by))
    ranked = df.withColumn("__rn", F.row_number().over(w))
    cols = list(columns) if columns else df.columns
    return ranked.where(F.col("__rn") == 1).select(*cols)
