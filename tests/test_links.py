"""Chains of key changes and linked groups, against union-find and by hand."""

from __future__ import annotations

import random

import pytest

import oracle
from stargrain.operators.links import final_keys, linked_groups
from stargrain.operators.quality import cascade_keys
from stargrain.plans import members, members_sql


def union_find(pairs):
    parent, first = {}, {}

    def top(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for member, shared in pairs:
        if member is not None and shared is not None:
            low, high = sorted((top(member), top(first.setdefault(shared, member))))
            parent[high] = low
    groups = {}
    for x in parent:
        groups.setdefault(top(x), []).append(x)
    return sorted((x, min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g)


def test_groups_match_union_find(spark):
    draw = random.Random(4)
    # A chain of 600 members in mixed order, one value that 400 share, and random small groups.
    chain = draw.sample(range(10_000, 20_000), 600)
    rows = [(m, f"c{i + d}") for i, m in enumerate(chain) for d in (0, 1)]
    rows += [(m, "hot") for m in range(400)]
    rows += [(draw.randrange(1000, 3000), f"r{draw.randrange(1500)}") for _ in range(1500)]
    rows += rows[:50] + [(None, "hot"), (7, None), (None, None), (50_000, "alone")]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "m long, v string").repartition(7)
    found = sorted(map(tuple, linked_groups(frame, "m", "v").collect()))
    assert found == union_find(rows)
    assert (max(chain), min(chain), 600) in found


def test_no_groups(spark):
    frame = spark.createDataFrame([(1, "a"), (2, "b"), (1, "a")], "m long, v string")
    assert linked_groups(frame, "m", "v").count() == 0
    assert linked_groups(frame.where("m > 5"), "m", "v").count() == 0


def changes(spark, *pairs):
    return spark.createDataFrame(list(pairs), "old_key string, new_key string")


def test_chained_changes_end_at_the_last_key(spark):
    chain = [(f"k{i}", f"k{i + 1}") for i in range(100)]
    others = [("a", "b"), ("a", "b"), ("b", "c"), ("x", "c"), ("same", "same"), ("to null", None), (None, "z")]
    found = dict(map(tuple, final_keys(changes(spark, *chain, *others)).collect()))
    assert found == {f"k{i}": "k100" for i in range(100)} | {"a": "c", "b": "c", "x": "c"}


@pytest.mark.parametrize("length", [2, 3, 7])
def test_cycles_and_conflicts_raise(spark, length):
    ring = [(str(i), str((i + 1) % length)) for i in range(length)]
    with pytest.raises(ValueError, match="cycle"):
        final_keys(changes(spark, *ring, ("a", "b")))
    with pytest.raises(ValueError, match="key a changes to 2 different keys"):
        final_keys(changes(spark, ("a", "b"), ("a", "c")))


def test_child_rows_follow_chains_and_deletes(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None), (6, "a")], "id int, p string")
    deleted = spark.createDataFrame([("d",), ("e",), ("d",)], "p string")
    moved = changes(spark, ("a", "b"), ("b", "c"), ("c", "f"))
    found = {tuple(r) for r in cascade_keys(child, "p", deleted, moved).collect()}
    assert found == {(1, "f"), (2, "f"), (3, "f"), (5, None), (6, "f")}
    # References that moved to a key that is gone go too.
    gone = spark.createDataFrame([("f",)], "p string")
    assert {r.id for r in cascade_keys(child, "p", gone, moved).collect()} == {4, 5}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (members.member_merge_map, members_sql.MEMBER_MERGE_MAP_SQL),
        (members.orders_of_kept_members, members_sql.ORDERS_OF_KEPT_MEMBERS_SQL),
    ],
    ids=["merge map", "orders"],
)
def test_member_jobs_equal_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert oracle.check(query(spark, folder), folder, sql) == ""
