"""Members that are registered more than once, and what their merging means for the orders.

Two customer numbers that hold the same valid ID number belong to one person. The smallest number
of such a group is kept. Orders follow it, as they would with cascading foreign keys in the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargrain.operators import links, quality
from stargrain.operators.snapshots import copy_at, copy_times
from stargrain.sources.files import read_table


def member_merge_map(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that share ID numbers, directly or over others, each with the number to keep and the
    size of its group."""
    register = read_table(spark, folder, "id_register")
    valid = quality.id_audit(register, "idcard", ["customer_number"]).where("failure is null")
    groups = links.linked_groups(valid, "customer_number", "idcard")
    return groups.withColumnRenamed("first_member", "kept_number")


def orders_of_kept_members(spark: SparkSession, folder: str) -> DataFrame:
    """The orders after members were merged and deleted: a merged member's orders refer to the number
    that is kept, and those of a member whose every number has left the source are gone. Orders
    without a member, or of one that no copy had, stay."""
    merged = member_merge_map(spark, folder).where("customer_number != kept_number")
    changes = merged.select(F.col("customer_number").alias("old_key"), F.col("kept_number").alias("new_key"))
    copies = read_table(spark, folder, "customer_extract")
    last = copy_at(copies, copy_times(copies)[-1])

    def kept(members: DataFrame) -> DataFrame:
        return quality.cascade_keys(members.select("customer_number").distinct(), "customer_number", rekeyed=changes)

    gone = kept(copies).join(kept(last).distinct(), "customer_number", "left_anti")
    return quality.cascade_keys(read_table(spark, folder, "sales_order"), "customer_number", gone, changes)
