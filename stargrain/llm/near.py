"""Near-duplicate documents by an exact set-similarity join on word shingles.

Two sets of sizes n and m that are similar enough share k elements among the first
n - ceil(t n) + k elements of one and as many of the other, whatever order all elements are put
in. This is used twice. In ascending hash order it tells which texts may have a near copy at all;
only the shingles of these are counted. In the second order the rarest shingles come first, so that
passages that many texts share rarely lead to candidates. The places of the shared shingles in this
order limit how much two sets can have in common; their sets are compared in full only where
that is enough.

Equal sets are one class and compared once. Within the classes that share a prefix element, each
is compared with the first and the last one, in several orders; that joins large groups of copies. Only
pairs that are still in different components are then compared one by one, so no link between
components is lost while no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stargrain.llm.text import mix, pieces, utf8, word_hashes
from stargrain.session import new_work_dir

# Tables of at most so many rows of a few integers are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 500_000
# So often, classes are compared with the ends of their groups before they are compared in pairs.
TURNS = 3


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of all runs of ``width`` words; a shorter text
    is one run."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    runs = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for i in range(width):
        runs = mix(runs ^ words[i : len(runs) + i])
    runs, sets = runs.view(np.int64), []
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        if end - start >= width:
            own = np.sort(runs[start : end - width + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif end > start:
            one = np.full(1, end - start, np.uint64)
            for i in range(start, end):
                one = mix(one ^ words[i])
            sets.append(one.view(np.int64))
        else:
            sets.append(np.empty(0, np.int64))
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    sizes = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(sizes, np.concatenate([np.empty(0, np.int64), *arrays]))


def _spare(sizes):
    """Elements that a prefix has beyond the shortest one: so many must be shared, not one."""
    return sizes // 10


def _classes(width: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, with the prefix of its set if it is the first of its class in the
    task; with 0 for ``percent`` that is the whole set."""
    done: set[int] = set()
    for part in pieces(batches):
        sets = shingle_sets(utf8(part, "text"), width)
        names = [xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
        items = []
        for name, own in zip(names, sets):
            n = len(own)
            items.append(own[: 0 if name in done else n + 1 + _spare(n) - -(-percent * n // 100)])
            done.add(name)
        yield pa.RecordBatch.from_pydict(
            {
                "id": part.column("id"),
                "row": part.column("row"),
                "class": pa.array(names, pa.int64()),
                "n": pa.array([*map(len, sets)], pa.int64()),
                "items": _lists(items),
            }
        )


@contextmanager
def _small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Arrow batches of fewer rows, as a row with a whole set takes some KB."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _bounded(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it is small, counted first."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough."""
    left, right = (
        sets.select(F.col("class").alias(c), F.col("items").alias(f"{c}_items")) for c in "ab"
    )
    right = right.join(_bounded(pairs.select("b").distinct()), "b", "left_semi")
    both = left.join(_bounded(pairs), "a").join(right, "b")
    shared = F.size(F.array_intersect("a_items", "b_items"))
    union = F.size("a_items") + F.size("b_items") - shared
    return both.where(100 * shared >= percent * union).select("a", "b")


def _rarest_first(sets: DataFrame, percent: int) -> DataFrame:
    """Prefix entries (shingle, class, n, alone, at) in the order that puts the rarest shingles first.
    ``at`` is the place in the set, from 1, and ``alone`` the number of shingles that no other set
    has. These are left out, and so are sets that have too many of them to be similar to another."""
    every = sets.select("class", F.size("items").alias("n"), F.explode("items").alias("shingle"))
    often = every.withColumn("often", F.count("*").over(Window.partitionBy("shingle"))).where("often > 1")
    own = Window.partitionBy("class")
    alone = F.col("n") - F.count("*").over(own)
    placed = often.withColumns(
        {"alone": alone, "at": alone + F.row_number().over(own.orderBy("often", "shingle"))}
    )
    rest = F.col("n") - F.ceil(F.col("n") * percent / 100)
    placed = placed.where((F.col("alone") <= rest) & (F.col("at") <= rest + 1))
    return placed.select("shingle", "class", "n", "alone", "at")


def _possible(percent: int) -> Column:
    """Whether the places of one shared element leave room for enough others before and after it."""
    after = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    until = F.least(F.col("a.at") - F.col("a.alone"), F.col("b.at") - F.col("b.alone"))
    return (100 + percent) * (until + after) >= percent * (F.col("a.n") + F.col("b.n"))


def _candidates(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes that can be similar, from a row (a, b) for each prefix entry that
    they share; both have the columns of ``_rarest_first``."""
    # Besides these entries, sets only share what follows the last one.
    after = F.least(F.col("a_n") - F.max("a_at"), F.col("b_n") - F.max("b_at"))
    flat = met.where(_possible(percent)).select(
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("class", "n", "at")]
    )
    most = flat.groupBy("a_class", "b_class", "a_n", "b_n").agg((F.count("*") + after).alias("most"))
    fits = (100 + percent) * F.col("most") >= percent * (F.col("a_n") + F.col("b_n"))
    return most.where(fits).select(F.col("a_class").alias("a"), F.col("b_class").alias("b"))


def components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, root) of every node of ``edges`` (a, b) but the roots; the root is the smallest
    node of its component. Each round points the larger neighbours of a node to the smallest
    one, then the smaller ones, until nothing changes; its edges are written below ``folder``.
    """
    spark, before, turn = edges.sparkSession, None, 0
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        edges.distinct().write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = state, turn + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.where("a != b").union(least.select("a", F.col("m").alias("b")))


def find_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_shingles, component_id, class, row and kept.

    Texts are linked when their sets of distinct runs of ``width`` words share ``percent`` per
    cent of their union; A-Z is lower-cased. component_id is the smallest id that links lead to.
    ``class`` names equal sets. ``row`` hashes id and text, and ``kept`` marks the row of the
    smallest id of each component (rows that repeat both id and text share it). A text without
    words is a component of its own; a shorter text is one run. A NULL id counts as largest.

    The texts are read twice, the second time only those that may have near copies. Classes are
    64-bit hashes; a billion distinct texts collide with a chance of 3 %.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near")

    def stored(df: DataFrame, name: str) -> DataFrame:
        with _small_batches(spark, 1000):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(id_col, text_col).alias("row"),
        F.col(text_col).alias("text"),
    )
    kinds = "id long, row long, class long, n long, items array<long>"
    documents = stored(rows.mapInArrow(partial(_classes, width, percent), kinds), "classes")
    same = Window.partitionBy("shingle")
    met = (
        documents.select("class", F.explode("items").alias("shingle"))
        .select("class", (F.min("class").over(same) < F.max("class").over(same)).alias("shared"))
        .where("shared")
        .groupBy("class")
        .agg(F.count("*").alias("m"))
    )
    # Each task that met a class has given its prefix once.
    known = documents.where("class is not null").groupBy("class", "n").agg(
        F.min("row").alias("row"), F.count_if(F.size("items") > 0).alias("times")
    )
    # A similar set has ``percent`` of the size at least, and so shares so many entries.
    needed = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 10)
    likely = stored(met.join(known, "class").where(F.col("m") >= F.col("times") * needed).select("row"), "likely")
    again = rows.join(_bounded(likely), "row", "left_semi").select("id", "row", "text")
    sets = again.mapInArrow(partial(_classes, width, 0), kinds).where("size(items) > 0")
    sets = stored(sets.select("class", "items").dropDuplicates(["class"]), "sets")

    placed = stored(_rarest_first(sets, percent), "entries").select(
        "shingle", F.col("class").alias("root"), F.struct("class", "n", "alone", "at").alias("own")
    )
    tried, links = sets.select(F.col("class").alias("a"), F.col("class").alias("b")).limit(0), None
    for turn in range(TURNS):
        # Each turn puts the classes in another order, and so gives most groups other ends.
        order, one = F.xxhash64("own.class", F.lit(turn)), F.struct("root", "own")
        ends = placed.groupBy("shingle").agg(F.min_by(one, order).alias("x"), F.max_by(one, order).alias("y"))
        met = placed.join(ends, "shingle").select("root", F.col("own").alias("a"), F.explode(F.array("x", "y")).alias("end"))
        met = met.where("root != end.root").select("a", F.col("end.own").alias("b")).where(_possible(percent))
        pairs = met.select(F.least("a.class", "b.class").alias("a"), F.greatest("a.class", "b.class").alias("b"))
        pairs = stored(pairs.distinct(), f"tried{turn}")
        new = stored(_similar(pairs, sets, percent), f"links{turn}")
        tried, links = tried.union(pairs), links.union(new) if links else new
        roots = components(links, f"{folder}/roots{turn}")
        # Groups within one component are done.
        placed = placed.join(_bounded(roots), F.col("own.class") == F.col("node"), "left").select(
            "shingle", F.coalesce(roots["root"], "own.class").alias("root"), "own"
        )
        split = placed.groupBy("shingle").agg(F.min("root").alias("r"), F.max("root").alias("s"))
        placed = stored(placed.join(split.where("r < s").select("shingle"), "shingle"), f"placed{turn}")
        if placed.isEmpty():
            break

    x, y = (placed.select("shingle", F.col("root").alias(f"{c}_root"), F.col("own").alias(c)) for c in "ab")
    apart = (F.col("a.class") < F.col("b.class")) & (F.col("a_root") != F.col("b_root"))
    met = x.join(y, (x["shingle"] == y["shingle"]) & apart & _possible(percent)).select("a", "b")
    rest = stored(_candidates(met, percent).join(tried, ["a", "b"], "left_anti"), "rest")
    more = stored(_similar(rest, sets, percent), "more")
    roots = components(links.union(more), f"{folder}/roots")

    # Copies are reduced to their class before components are formed.
    order = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    owners = documents.where("class is not null").groupBy("class").agg(F.min(order).alias("owner"))
    owners = owners.join(roots, F.col("class") == F.col("node"), "left").select(
        "class", "owner", F.coalesce("root", "class").alias("root")
    )
    heads = owners.groupBy("root").agg(F.min("owner").alias("head"))
    named = owners.join(heads, "root").select(F.col("class").alias("named"), "head")
    return documents.join(named, F.col("class") == F.col("named"), "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
        "class",
        "row",
        (F.col("class").isNull() | (F.col("row") == F.col("head.row"))).alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id."""
    judged = find_near_copies(docs, id_col, text_col, **options)
    folder = new_work_dir(docs.sparkSession, "near-dropped")
    judged.where("not kept").select(F.col("row").alias("dropped")).distinct().write.parquet(folder)
    dropped = _bounded(docs.sparkSession.read.parquet(folder))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_col, text_col).alias("row"))
    return rows.join(dropped, F.col("row") == F.col("dropped"), "left_anti").select("doc.*")
