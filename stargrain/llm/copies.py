"""Exact de-duplication by sorting whole texts.

The white-space-normalised texts are range-partitioned by sampled splitters and sorted, so that
equal texts stand next to each other. Each task reads its sorted rows as a stream and compares
neighbouring texts in full. Splitters include the identifier: a text with very many copies
spreads over several ranges, and the runs that meet at range borders are joined afterwards from
one row per range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stargrain.llm.text import give_back, pieces, utf8
from stargrain.session import new_work_dir, shuffle_partitions

# Leading bytes that order the ranges; a hash of the whole text orders texts that agree
# so far, which keeps the splitters small.
PREFIX = 48


def normalise(text: bytes) -> bytes:
    """Each run of ASCII white space as one space."""
    body = b" ".join(text.split())
    if text[:1].isspace():
        body = b" " + body
    return body + b" " if text[-1:].isspace() and body != b" " else body


def _with_keys(text_col: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text by its normalised form, with the leading bytes and the hash."""
    for batch in pieces(batches, text_col):
        bodies = [normalise(t) for t in utf8(batch, text_col)]
        kept = {n: batch.column(n) for n in batch.schema.names if n != text_col}
        yield pa.RecordBatch.from_pydict(
            kept
            | {
                "head": pa.array([b[:PREFIX] for b in bodies], pa.binary()),
                "mark": pa.array([xxh3_64_intdigest(b) >> 1 for b in bodies], pa.int64()),
                "body": pa.array(bodies, pa.binary()),
            }
        )


def _sorted_texts(docs: DataFrame, id_col: str, text_col: str, *carried: Column) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), *carried)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema if f.name != "body"}
    schema = ", ".join(f"{n} {k}" for n, k in kinds.items())
    keyed = rows.mapInArrow(
        partial(_with_keys, "body"), f"{schema}, head binary, mark long, body binary"
    )
    last = F.col("id").asc_nulls_last()
    return (
        keyed.repartitionByRange(shuffle_partitions(docs.sparkSession), "head", "mark", last)
        .sortWithinPartitions("head", "mark", "body", last)
        .drop("head", "mark")
    )


def _run_starts(texts: pa.Array, before: bytes | None) -> list[int]:
    """Positions whose text differs from the one before it."""
    first = [] if len(texts) and before == texts[0].as_py() else [0][: len(texts)]
    if len(texts) < 2:
        return first
    differs = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1))
    return first + [i + 1 for i in pc.indices_nonzero(differs).to_pylist()]


def _grouped_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, range, run, keep, size, place, hash) of each run of equal texts. A run's ids
    are held until it ends; the text of one row is held between batches."""
    part, run, ids, text, digest = TaskContext.get().partitionId(), 0, [], None, ""
    out: list[tuple] = []

    def close() -> None:
        nonlocal run, ids
        if ids:
            out.append((ids, run, digest))
            run, ids = run + 1, []

    def flush() -> pa.RecordBatch:
        n = [len(i) for i, _, _ in out]
        repeat = lambda values: [v for v, k in zip(values, n) for _ in range(k)]
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array([x for i, _, _ in out for x in i], pa.int64()),
                pa.array([part] * sum(n), pa.int32()),
                pa.array(repeat([r for _, r, _ in out]), pa.int64()),
                pa.array(repeat([i[0] for i, _, _ in out]), pa.int64()),
                pa.array(repeat(n), pa.int64()),
                pa.array([j for k in n for j in range(k)], pa.int64()),
                pa.array(repeat([d for _, _, d in out]), pa.string()),
            ],
            names=["id", "part", "run", "keep", "size", "place", "hash"],
        )
        out.clear()
        return batch

    for batch in batches:
        texts, new_ids = batch.column("body"), batch.column("id").to_pylist()
        starts = _run_starts(texts, text)
        if not starts:
            ids += new_ids
            continue
        ids += new_ids[: starts[0]]
        for start, end in zip(starts, [*starts[1:], len(new_ids)]):
            close()
            text = texts[start].as_py()
            digest = hashlib.sha256(text).hexdigest()
            ids = new_ids[start:end]
        if out:
            yield flush()
    close()
    if out:
        yield flush()
    give_back()


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, keep_id (smallest id with an equal text),
    group_size, kept (true for one row of each group) and text_sha256 of the normalised text.

    NULL text equals the empty text. A NULL id sorts last, so it is kept only if the whole
    group has NULL ids. Rows that repeat both id and text count as copies: one stays.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "copies")
    schema = "id long, part int, run long, keep long, size long, place long, hash string"
    ids = docs.withColumn(id_col, F.col(id_col).cast("long"))
    _sorted_texts(ids, id_col, text_col).mapInArrow(_grouped_ids, schema).write.parquet(folder)
    runs = spark.read.parquet(folder)
    # Only the first and last run of a range can continue in a neighbour: two rows a range.
    ends = (
        runs.where("place = 0")
        .groupBy("part")
        .agg(*[f(F.struct("run", "keep", "size", "hash")) for f in (F.min, F.max)])
        .orderBy("part")
        .collect()
    )
    chains: list[list] = []
    for part, *both in ends:
        for run in both if both[0]["run"] != both[1]["run"] else both[:1]:
            if chains and chains[-1][0][1]["hash"] == run["hash"]:
                chains[-1].append((part, run))
            else:
                chains.append([(part, run)])
    mended = [
        (part, run["run"], chain[0][1]["keep"], sum(r["size"] for _, r in chain), i == 0)
        for chain in chains
        if len(chain) > 1
        for i, (part, run) in enumerate(chain)
    ]
    fixes = spark.createDataFrame(
        mended, "part int, run long, whole_keep long, whole_size long, first boolean"
    )
    return runs.join(F.broadcast(fixes), ["part", "run"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("first").isNull(), F.col("keep")).otherwise(F.col("whole_keep")).alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        ((F.col("place") == 0) & F.coalesce("first", F.lit(True))).alias("kept"),
        F.col("hash").alias("text_sha256"),
    )


def _first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each run of equal texts, with its range, run and hash."""
    part, run, text = TaskContext.get().partitionId(), 0, None
    for batch in batches:
        texts = batch.column("body")
        starts = _run_starts(texts, text)
        if not starts:
            continue
        text = texts[starts[-1]].as_py()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc").take(pa.array(starts)),
                pa.array([part] * len(starts), pa.int32()),
                pa.array(range(run, run + len(starts)), pa.int64()),
                pa.array([hashlib.sha256(texts[i].as_py()).hexdigest() for i in starts]),
            ],
            names=["doc", "part", "run", "hash"],
        )
        run += len(starts)
    give_back()


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies that ``find_copies`` marks as not kept; same columns."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "distinct")
    ordered = _sorted_texts(docs, id_col, text_col, F.struct("*").alias("doc"))
    kind = ordered.select("doc").schema["doc"].dataType.simpleString()
    firsts = ordered.mapInArrow(_first_rows, f"doc {kind}, part int, run long, hash string")
    firsts.write.parquet(folder)
    firsts = spark.read.parquet(folder)
    ends = (
        firsts.groupBy("part")
        .agg(F.min_by("hash", "run").alias("first"), F.max_by("hash", "run").alias("last"))
        .orderBy("part")
        .collect()
    )
    continued = [b["part"] for a, b in zip(ends, ends[1:]) if a["last"] == b["first"]]
    again = (F.col("run") == 0) & F.col("part").isin(continued)
    return firsts.where(~again).select("doc.*")
