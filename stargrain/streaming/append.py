"""Append only the newly arrived files of a landing folder to a target table.

A file-source stream remembers in its checkpoint which files it has processed. Run with an
``availableNow`` trigger, each run takes every file that arrived since the last run, appends
it to the target and stops; a rerun with no new files appends nothing. This is the streaming
form of an incremental extract whose mark is kept by Spark rather than in a job store, and it
survives executor loss because the checkpoint lives in the shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def checkpointed_append(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    target_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    once_per: Sequence[str] | None = None,
    remember: str = "30 days",
) -> int:
    """Process every file not yet seen, append it to ``target_dir`` and wait until done.

    With ``once_per``, a row that repeats these columns of an earlier row isn't appended again, also
    if it comes in a later file or after a restart (NULL equals NULL). The stream keeps the values in
    its state and forgets them ``remember`` after they arrived, so the state doesn't grow for ever; a
    repeat that comes later than that is appended. The first run of a checkpoint settles these two.

    Returns the number of rows appended by this run.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(landing_dir)
    if once_per is not None:
        # The time of arrival, so that no row is too late for the watermark.
        arrived = stream.withColumn("__arrived", F.current_timestamp()).withWatermark("__arrived", remember)
        stream = arrived.dropDuplicatesWithinWatermark(list(once_per)).drop("__arrived")
    query = (
        stream.observe("appended", F.count(F.lit(1)).alias("rows"))
        .writeStream.format(fmt)
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    # The query remembers its latest 100 batches, which take much longer than one wait.
    rows, done = {}, False
    while not done:
        done = query.awaitTermination(0.5)
        for progress in query.recentProgress:
            if "appended" in progress.observedMetrics:
                rows[progress.batchId] = progress.observedMetrics["appended"].rows
    if rows and len(rows) <= max(rows) - min(rows):
        raise RuntimeError("the stream finished, but not all of its batches were counted")
    return sum(rows.values())
