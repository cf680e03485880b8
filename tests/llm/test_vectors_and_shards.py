"""Centroid clusters, shards and spelling variants against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargrain.llm import centroids, sharding, variants

VECTORS = "vec_id long, embedding array<float>, id string, x int, cluster string"


def made_up_vectors(width: int = 6, size: int = 300) -> list[tuple]:
    draw = random.Random(5)
    middles = [[draw.uniform(-1, 1) for _ in range(width)] for _ in range(9)]
    rows = [(i, [m + draw.gauss(0, 0.1) for m in draw.choice(middles)], "a", 1, "b") for i in range(size)]
    # Many equal vectors, ties, and rows that are left out.
    rows += [(size + i, [0.5] * width, None, None, None) for i in range(150)]
    rows += [(900, None, "", 0, ""), (901, [], "", 0, ""), (902, [0.1] * (width - 1), "", 0, "")]
    rows += [(903, [0.1] * (width - 1) + [bad], "", 0, "") for bad in (None, math.nan, math.inf)]
    return rows + [rows[0], (None, [-0.25] * width, "", 0, "")]


def cluster_by_hand(rows, width, k, rounds):
    kept = [
        (i, [math.floor(256 * float(np.float32(v))) for v in x])
        for i, x, *_ in rows
        if x is not None and len(x) == width and all(v is not None and math.isfinite(v) for v in x)
    ]
    name = lambda row: (hashlib.sha256(f"2:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1])
    middles = [x for _, x in sorted(kept, key=name)[:k]]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    nearest = lambda x: min((far(x, c), n) for n, c in enumerate(middles))
    for _ in range(rounds):
        groups = {}
        for _, x in kept:
            groups.setdefault(nearest(x)[1], []).append(x)
        middles = [
            [sum(column) // len(groups[n]) for column in zip(*groups[n])] if n in groups else c
            for n, c in enumerate(middles)
        ]
    return [(i, nearest(x)[1], nearest(x)[0]) for i, x in kept], middles


@pytest.mark.parametrize("k, rounds", [(12, 5), (12, 0), (3, 30), (600, 2)])
def test_clusters_match_brute_force(spark, k, rounds):
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, VECTORS).repartition(4)
    found = centroids.cluster_vectors(vectors, width=6, k=k, rounds=rounds)
    expected, middles = cluster_by_hand(rows, 6, k, rounds)
    assert Counter(map(tuple, found.assigned.collect())) == Counter(expected)
    assert found.centroids.tolist() == middles
    report = found.report().collect()
    assert len(report) == len(expected)
    inertia = Counter()
    for _, cluster, distance in expected:
        inertia[cluster] += distance
    for row in report:
        assert (row.cluster_inertia, row.inertia) == (inertia[row.cluster], inertia.total())
        text = ",".join(map(str, middles[row.cluster]))
        assert row.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_clusters_of_nothing_and_of_huge_numbers(spark):
    none = centroids.cluster_vectors(spark.createDataFrame([], VECTORS), width=6).report()
    assert none.count() == 0
    huge = spark.createDataFrame([(1, [1e30] * 6, "", 0, "")], VECTORS)
    with pytest.raises(Exception, match="a component is beyond"):
        centroids.cluster_vectors(huge, width=6)


@pytest.mark.parametrize("shards", [1, 2, 16, 17, 39, 40, 47])
def test_new_shard_takes_rows_only_into_itself(shards):
    ids = np.random.default_rng(1).integers(0, 2**63, 40_000).astype(np.uint64)
    before, after = sharding.place(ids, [1.0] * shards), sharding.place(ids, [1.0] * (shards + 1))
    moved = before != after
    assert (after[moved] == shards).all()
    for placed, n in ((before, shards), (after, shards + 1)):
        counts = np.bincount(placed, minlength=n)
        assert abs(counts * n / len(ids) - 1).max() < 6 * (n / len(ids)) ** 0.5


def test_weights_move_rows_only_to_or_from_their_shard():
    ids = np.random.default_rng(2).integers(0, 2**63, 60_000).astype(np.uint64)
    weights = [1.0, 0.5, 0.25, 0.0] * 6
    before = sharding.place(ids, weights)
    counts = np.bincount(before, minlength=24)
    expected = np.array(weights) / sum(weights) * len(ids)
    assert (abs(counts - expected) <= 6 * np.sqrt(expected)).all()
    weights[5] = 1.0
    more = sharding.place(ids, weights)
    assert (more[before != more] == 5).all() and (before != more).any()
    weights[5] = 0.1
    less = sharding.place(ids, weights)
    assert (more[less != more] == 5).all()


SHARDED = "doc_id long, text string, shard string, slot long, of int, start int"


def test_slots_are_gapless_and_follow_ids(spark, tmp_path):
    rows = [(i, f"text {i}", "x", 7, 1, 1) for i in range(3000)]
    rows += [(None, None, None, None, None, None)] * 2 + [(5, "", "", 0, 0, 0)] * 400
    docs = spark.createDataFrame(rows, SHARDED).repartition(6)
    found = sharding.assign_shards(docs).collect()
    assert Counter((r.doc_id, r.text, r.of) for r in found) == Counter((r[0], r[1], r[4]) for r in rows)
    by_shard = {}
    for r in found:
        assert r.grown_shard in (r.shard, 40)
        by_shard.setdefault(r.shard, []).append((r.slot, r.doc_id if r.doc_id is not None else -1))
    for places in by_shard.values():
        places.sort()
        assert [slot for slot, _ in places] == list(range(len(places)))
        assert [i for _, i in places] == sorted(i for _, i in places)
    assert len({r.shard for r in found if r.doc_id == 5}) == 1
    sharding.write_shards(docs, f"{tmp_path}/shards")
    read = spark.read.parquet(f"{tmp_path}/shards")
    shards = {r.doc_id: r.shard for r in found}
    back = read.collect()
    assert len(back) == len(rows) and all(shards[r.doc_id] == r.shard for r in back)


def test_shards_of_an_empty_table(spark):
    assert sharding.assign_shards(spark.createDataFrame([], SHARDED)).count() == 0


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_hand(words, letters, count):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= letters and n >= count and "\0" not in w}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {(w, forms[w], root(w), n, len(around[w]), counts.get(forms[w])) for w, n in counts.items()}


def test_variants_match_brute_force(spark):
    draw = random.Random(11)
    # Few letters and many repeats of them, so that edits meet in many ways.
    pool = {"".join(draw.choices("aabé", k=draw.randint(2, 7))) for _ in range(500)} | {"aaaaa", "aaaaaa", "a😀aaa"}
    words = [w for w in sorted(pool) for _ in range(int(2 ** draw.uniform(0, 8)))]
    words += [None, "", "aaa\0aa", "aaa\0aa", "aaa\0aa"]
    frame = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string").repartition(5)
    for letters, count in ((5, 3), (1, 1)):
        found = variants.group_variants(frame, least_letters=letters, least_count=count).collect()
        expected = variants_by_hand(words, letters, count)
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(root != form for _, form, root, *_ in expected if form)


def test_variants_of_texts(spark):
    texts = ["Straße, CAFÉ-naïve x1y", None, "", "word " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = variants.text_words(docs)
    counts = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    # Only A-Z is lower-cased.
    assert counts == {"straße": 1, "cafÉ": 1, "naïve": 1, "x": 1, "y": 1, "word": 30_000}
    assert variants.group_variants(words.where(F.lit(False))).count() == 0
