"""As-of join: the version of a member that is valid on a row's day, by one merge in date order.

Joining each row with every version of its member and then comparing dates makes rows times
versions. Here rows and versions are sorted together by member and day, and the last version
before a row is carried forward to it. The sorted rows are cut into ranges, also within a member
that has very many, and each range starts from the last version of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargrain.session import new_work_dir


def as_of_join(
    rows: DataFrame, row_key: str, day: Column, versions: DataFrame, key: str, start: str, end: str, value: str
) -> DataFrame:
    """``rows`` with ``value`` of the version whose key equals ``row_key`` and for which
    ``start`` <= ``day`` < ``end``, or NULL if there is none.

    A member's versions must not overlap. Several may start on one day if all but one end on it. A
    row without a key or a day finds none. ``versions`` stored in buckets of ``key`` aren't shuffled
    but for the members that ``rows`` refer to. Rows and versions are written to the shared folder
    once, as cut points come from a sample.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(row_key).alias("key"), day.alias("at"), F.struct("*").alias("row"))
    wanted = rows.select(F.col("key").alias(key)).distinct()
    version = F.struct(F.col(end).alias("end"), F.col(value).alias("value"))
    known = versions.join(wanted, key, "left_semi").select(
        F.col(key).alias("key"), F.col(start).alias("at"), version.alias("version")
    )
    order = ["key", "at", F.col("row").isNotNull(), "version"]
    folder = new_work_dir(spark, "as-of")
    merged = known.unionByName(rows, allowMissingColumns=True).repartitionByRange(*order)
    merged.withColumn("range", F.spark_partition_id()).write.parquet(folder)
    merged = spark.read.parquet(folder)

    before = Window.partitionBy("range", "key").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("found", F.last("version", ignorenulls=True).over(before)).where("row is not null")
    # One row a range: the last version of all ranges before it.
    last = F.max(F.when(F.col("version").isNotNull(), F.struct("key", "at", "version"))).alias("last")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy("range").agg(last)
    carried = carried.select("range", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = found.join(F.broadcast(carried), "range")
    same = F.col("carried.key") == F.col("key")
    found = found.withColumn("found", F.coalesce("found", F.when(same, F.col("carried.version"))))
    return found.select("row.*", F.when(F.col("at") < F.col("found.end"), F.col("found.value")).alias(value))
