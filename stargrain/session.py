"""Spark session settings and the shared work folder.

Jobs that must cut lineage or publish intermediate state write under the folder that the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real cluster). Each job
run takes a fresh sub-folder, so concurrent runs never collide. A run removes nothing but its own
intermediate rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for the warehouse jobs at any scale.
RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Wall-clock timestamps are kept without zone; epoch conversions use UTC.
    "spark.sql.session.timeZone": "UTC",
    # Never let a planner estimate broadcast a table whose size grows with the data;
    # the jobs hint broadcasts only for frames with a proven bound.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "stargrain",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is left to ``spark-submit`` when None. ``shuffle_partitions`` should be sized so
    one shuffle partition holds roughly 100-200 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint
    folder); raises if the session has neither."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/stargrain/{label}-{uuid.uuid4().hex[:12]}"


def drop_work_dir(spark: SparkSession, folder: str) -> None:
    """Remove a folder of intermediate rows that this run wrote below its own ``new_work_dir``
    and has since replaced."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of the partition column ``column`` of the files in ``path``, by the folders' names;
    empty if there is no such folder. Values must not need escaping."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return set()
    names = (status.getPath().getName() for status in store.listStatus(folder))
    return {name.split("=", 1)[1] for name in names if name.startswith(f"{column}=")}


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
