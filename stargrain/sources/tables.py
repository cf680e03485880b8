"""Tables: layers, delimited text, bucketed columnar tables, appends and safe replacement.

Spark's file tables have no row-level UPDATE/DELETE, and overwriting a path that the same
plan reads deletes the input before it is read. Tables rewritten from themselves therefore
go through ``VersionedTable``: each version is written to a new folder, and a small control
table records the versions that completed. Readers always take the latest complete version,
so a failed write is simply redone and a rerun converges.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


# --- layers and catalogue tables -------------------------------------------------------


def create_layer(
    spark: SparkSession,
    database: str,
    location: str,
    tables: dict[str, tuple[StructType, dict]],
    replace: bool = True,
) -> list[str]:
    """Create a database with typed, commented tables; with ``replace`` an earlier database of that
    name is dropped first with every table and view in it.

    ``tables`` maps a table name to (schema, options) where options may hold ``format``
    (default parquet), ``bucket_by`` (column), ``buckets`` (int), ``comment`` and
    ``delimiter`` (for text tables). Column comments come from the schema metadata. Tables
    are external, each in a new folder under ``location``: dropping one removes its catalogue entry and
    leaves earlier files in place. Dropping a database deletes its folder, so an earlier one is first
    moved to an empty folder; a catalogue that can't do this raises an error. Returns the
    qualified table names.
    """
    if replace and spark.catalog.databaseExists(database):
        for t in spark.catalog.listTables(database):
            if not t.isTemporary:
                kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
                spark.sql(f"DROP {kind} IF EXISTS {database}.{t.name}")
        spark.sql(f"ALTER DATABASE {database} SET LOCATION '{location}/dropped-{uuid.uuid4().hex[:12]}'")
        spark.sql(f"DROP DATABASE {database}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names, folder = [], f"{location}/{uuid.uuid4().hex[:12]}"
    for name, (schema, opts) in tables.items():
        qualified = f"{database}.{name}"
        spark.sql(_create_table_sql(qualified, schema, opts, f"{folder}/{name}"))
        names.append(qualified)
    return names


def _create_table_sql(name: str, schema: StructType, opts: dict, location: str) -> str:
    cols = []
    for f in schema.fields:
        comment = f.metadata.get("comment")
        col = f"`{f.name}` {f.dataType.simpleString()}"
        if comment:
            col += " COMMENT '" + comment.replace("'", "\\'") + "'"
        cols.append(col)
    fmt = opts.get("format", "parquet")
    sql = f"CREATE TABLE {name} ({', '.join(cols)}) USING {fmt}"
    if fmt == "csv":
        sql += f" OPTIONS (sep '{opts.get('delimiter', ',')}', header 'false')"
    if opts.get("bucket_by"):
        sql += f" CLUSTERED BY ({opts['bucket_by']}) INTO {int(opts.get('buckets', 8))} BUCKETS"
    if opts.get("comment"):
        sql += " COMMENT '" + opts["comment"].replace("'", "\\'") + "'"
    sql += f" LOCATION '{location}'"
    return sql


def bucketed_table(
    df: DataFrame,
    table: str,
    key: str,
    path: str,
    buckets: int = 8,
    fmt: str = "orc",
) -> DataFrame:
    """Write ``df`` as a catalogue table hashed into ``buckets`` buckets on ``key``, replacing
    an earlier table of that name, and return the table as read back.

    Rows are shuffled once on the key so each task writes one file per bucket. Later joins
    and aggregations on ``key`` read the buckets without a shuffle, and an equality filter on
    ``key`` reads one bucket. Each write goes to a new folder below ``path``; the catalogue
    entry is replaced and earlier files stay where they are.
    """
    (
        df.repartition(buckets, key)
        .write.format(fmt)
        .mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", f"{path.rstrip('/')}/{uuid.uuid4().hex[:12]}")
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def bucketed_parts(df: DataFrame, part: str, parts: int, key: str, buckets: int, path: str) -> DataFrame:
    """Write ``df`` once as a new catalogue table with a partition for each of the ``parts`` values of
    ``part``, each hashed into ``buckets`` buckets on ``key``, and return the table as read back.

    A task writes the rows of about one bucket of one partition, so it holds no more when there are
    more partitions. A partition is read without the others, and joined or grouped on ``key`` without
    a shuffle.
    """
    name = uuid.uuid4().hex[:16]
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    (
        df.repartition(buckets * parts, part, bucket)
        .write.format("parquet")
        .partitionBy(part)
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", f"{path.rstrip('/')}/{name}")
        .saveAsTable(f"parts_{name}")
    )
    return df.sparkSession.table(f"parts_{name}")


def delimited_table(df: DataFrame, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Write headerless delimited text into a new folder and scan it with the schema."""
    df.write.option("sep", sep).option("header", "false").csv(path)
    return read_delimited(df.sparkSession, path, schema, sep)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Scan headerless delimited text with a declared schema (no inference)."""
    return spark.read.schema(schema).option("sep", sep).option("header", "false").csv(path)


def append_rows(df: DataFrame, table: str) -> None:
    """Append a query result to a catalogue table, binding columns by name."""
    target_cols = df.sparkSession.table(table).columns
    df.select(*target_cols).write.mode("append").insertInto(table)



def truncate_reload(
    spark: SparkSession, table: str, path: str, df: DataFrame | None = None
) -> None:
    """Empty an external table keeping its schema, then optionally load ``df`` into it. The
    table moves to a new folder below ``path``; its earlier files stay where they are."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path.rstrip('/')}/{uuid.uuid4().hex[:12]}'")
    if df is not None:
        append_rows(df, table)


def create_table_as(df: DataFrame, table: str, path: str, schema_only: bool = False) -> DataFrame:
    """Materialise a query as a catalogue table stored in a new folder below ``path``; with
    ``schema_only`` only its schema is cloned (a filter that is always false)."""
    src = df.where(F.lit(False)) if schema_only else df
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    src.write.mode("overwrite").format("parquet").option("path", folder).saveAsTable(table)
    return df.sparkSession.table(table)



def update_where_in(
    df: DataFrame, keys: DataFrame, on: Sequence[str], assignments: dict[str, object]
) -> DataFrame:
    """Set columns on rows whose key is in ``keys`` (a semi-join condition), as a new frame.

    The key list is de-duplicated first so the left join cannot multiply rows.
    """
    hits = keys.select(*on).distinct().withColumn("__hit", F.lit(True))
    joined = df.join(hits, list(on), "left")
    hit = F.col("__hit").isNotNull()
    out = joined.select(
        *[
            F.when(hit, _as_col(assignments[c])).otherwise(F.col(c)).alias(c)
            if c in assignments
            else F.col(c)
            for c in df.columns
        ]
    )
    return out


def partitioned_table(df: DataFrame, table: str, key: str, path: str, parts: int = 64) -> DataFrame:
    """Save ``df`` as a new catalogue table in a new folder below ``path``, with the rows dealt into
    ``parts`` partitions (column ``part``) by a hash of ``key``, so that ``update_in_place`` can replace
    a few of them."""
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    rows = df.withColumn("part", F.pmod(F.hash(key), F.lit(parts)))
    rows.repartition("part").write.mode("overwrite").partitionBy("part").option("path", folder).saveAsTable(table)
    return df.sparkSession.table(table)


def update_in_place(
    spark: SparkSession, table: str, keys: DataFrame, on: Sequence[str], assignments: dict[str, object], path: str
) -> list[int]:
    """``update_where_in`` on a ``partitioned_table``; only partitions that hold a key are written.

    Each of them goes to a new folder below ``path`` and its catalogue entry then points there;
    earlier files and all other partitions stay as they are. An update that stops halfway can be
    repeated. Returns the numbers of the partitions that were written.
    """
    rows = spark.table(table)
    # One value for each partition at most.
    hit = sorted(r.part for r in rows.join(keys.select(*on), list(on), "left_semi").select("part").distinct().collect())
    if hit:
        folder = f"{path.rstrip('/')}/{uuid.uuid4().hex[:12]}"
        changed = update_where_in(rows.where(F.col("part").isin(hit)), keys, on, assignments)
        changed.repartition("part").write.partitionBy("part").parquet(folder)
        for part in hit:
            spark.sql(f"ALTER TABLE {table} PARTITION (part = {part}) SET LOCATION '{folder}/part={part}'")
    return hit


def _as_col(v):
    return v if hasattr(v, "alias") else F.lit(v)


# --- versioned tables --------------------------------------------------------------------


class VersionedTable:
    """A table that is replaced by new versions: one folder per version plus a control table.

    ``publish`` writes the next version into its own folder (overwriting only a leftover of a
    failed attempt at the same version) and then appends one row to the control table. A
    version without a control row was never published and is ignored.

    With ``bucket_by``, every version is written as a catalogue table hashed into ``buckets``
    buckets on that column. Jobs that join or group the table on it then read each bucket as
    one partition, without a shuffle. The catalogue entry is recreated from the folder when a
    new session reads the version.
    """

    _CONTROL = (
        "seq long, label string, run_date date, path string, max_key long, "
        "bucket_by string, buckets int"
    )
    _FIELDS = ["seq", "label", "run_date", "path", "max_key", "bucket_by", "buckets"]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        bucket_by: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.bucket_by = bucket_by
        self._buckets = buckets
        self.control = f"{self.root}/_published"
        self._last: dict | None = None

    @property
    def buckets(self) -> int:
        """Buckets of the next version: as given, else those of the latest version, so that a
        session with other settings doesn't shuffle the whole table."""
        last = None if self._buckets else self.latest()
        stored = last and last["buckets"]
        return self._buckets or stored or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def versions(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.control)
        except AnalysisException:
            return None

    def latest(self) -> dict | None:
        """The latest published version as a dict (see ``_FIELDS``), or None."""
        if self._last is not None:
            return self._last
        v = self.versions()
        if v is None:
            return None
        row = v.orderBy(F.col("seq").desc()).limit(1).collect()
        self._last = row[0].asDict() if row else None
        return self._last

    def next_location(self) -> tuple[int, str]:
        """Sequence number and a new folder for the next version (each attempt gets its own
        folder, so a failed attempt's files are never overwritten, only left unpublished)."""
        last = self.latest()
        seq = 1 if last is None else int(last["seq"]) + 1
        return seq, f"{self.root}/v{seq:06d}-{uuid.uuid4().hex[:8]}"

    def table_name(self, seq: int) -> str:
        digest = hashlib.sha1(self.root.encode()).hexdigest()[:16]
        return f"versioned_{digest}_v{seq:06d}"

    def read(self, version: dict | None = None) -> DataFrame | None:
        version = version or self.latest()
        if version is None:
            return None
        if not version.get("bucket_by"):
            return self.spark.read.format(self.fmt).load(version["path"])
        name = self.table_name(int(version["seq"]))
        if not self.spark.catalog.tableExists(name):
            schema = self.spark.read.format(self.fmt).load(version["path"]).schema
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE {name} ({cols}) USING {self.fmt} "
                f"CLUSTERED BY ({version['bucket_by']}) SORTED BY ({version['bucket_by']}) "
                f"INTO {int(version['buckets'])} BUCKETS LOCATION '{version['path']}'"
            )
        return self.spark.table(name)

    def write_version(self, df: DataFrame, seq: int, folder: str) -> None:
        """Write one version's rows into its folder (bucketed when the table is)."""
        writer = df.write.mode("overwrite").format(self.fmt)
        if self.bucket_by:
            writer.bucketBy(self.buckets, self.bucket_by).sortBy(self.bucket_by).option(
                "path", folder
            ).saveAsTable(self.table_name(seq))
        else:
            writer.save(folder)

    def record(
        self,
        seq: int,
        folder: str,
        label: str,
        run_date: dt.date | None = None,
        max_key: int | None = None,
    ) -> DataFrame:
        """Append the control row that publishes version ``seq``; return the version."""
        buckets = self.buckets if self.bucket_by else None
        row = (seq, label, run_date, folder, max_key, self.bucket_by, buckets)
        marker = self.spark.createDataFrame([row], self._CONTROL)
        marker.coalesce(1).write.mode("append").parquet(self.control)
        # This object is the only writer it assumes; remember the version just published.
        self._last = dict(zip(self._FIELDS, row))
        return self.read(self._last)

    def publish(
        self,
        df: DataFrame,
        label: str,
        run_date: dt.date | None = None,
        max_key: int | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next version, record it, and return it as read back."""
        seq, folder = self.next_location()
        self.write_version(df, seq, folder)
        return self.record(seq, folder, label, run_date, max_key=max_key)
