"""Following links between keys: chains of key changes, and groups that share something.

A chain such as A to B to C is followed by pointer doubling: each turn replaces a key's next key by
the one that this leads to, so the steps taken double and a chain of a million keys needs 20 turns.
Groups are found by contraction: each key links to its smallest neighbour, these links are
followed, and the edges between different ends are all that the next turn looks at.

Each turn writes its rows to the shared folder, so plans stay short and a lost executor costs one
turn. Every join has one row a key on one side, so adaptive execution can split a very frequent
key on the other.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargrain.session import new_work_dir


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _follow(links: DataFrame, folder: str) -> DataFrame:
    """``links`` (old, new; each old key once) with each new key replaced by the last of its chain."""
    links = _kept(links.withColumn("moved", F.lit(True)), f"{folder}/0")
    keys = links.count()
    for turn in count(1):
        further = links.select(F.col("old").alias("at"), F.col("new").alias("next"))
        links = links.join(further, F.col("new") == F.col("at"), "left")
        links = _kept(
            links.select("old", F.coalesce("next", "new").alias("new"), F.col("at").isNotNull().alias("moved")),
            f"{folder}/{turn}",
        )
        moved = links.where("moved").select("old").first()
        if moved is None:
            return links.drop("moved")
        if 2 ** (turn - 1) > keys:
            raise ValueError(f"the changes of key {moved[0]} lead round in a cycle")


def final_keys(changes: DataFrame, old: str = "old_key", new: str = "new_key") -> DataFrame:
    """``old`` and the last key that its changes lead to, for each key that changes.

    Repeated rows count once; a change to the same key or to NULL is none. A key with several new
    ones, and changes that lead round in a cycle, raise a ValueError.
    """
    links = changes.select(F.col(old).alias("old"), F.col(new).alias("new")).where("old != new").distinct()
    unclear = links.groupBy("old").count().where("count > 1").first()
    if unclear is not None:
        raise ValueError(f"key {unclear[0]} changes to {unclear[1]} different keys")
    found = _follow(links, new_work_dir(changes.sparkSession, "key-changes"))
    return found.select(F.col("old").alias(old), F.col("new").alias(new))


def linked_groups(rows: DataFrame, member: str, shared: str) -> DataFrame:
    """Groups of members that are linked by equal values of ``shared``, over any number of steps.

    Returns (``member``, first_member, n_members) for each member of a group of two or more;
    first_member is the smallest of the group. Rows with a NULL in either column link nothing. A
    value that k members share makes k - 1 edges, not a pair for every two of them.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "linked-groups")
    held = rows.select(F.col(member).alias("a"), F.col(shared).alias("by")).where("a is not null and by is not null")
    held = _kept(held.distinct(), f"{folder}/held")
    least = held.groupBy("by").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    edges = held.join(least, "by").where("a != b").select("a", "b").distinct()

    levels = []
    for turn in count():
        edges = _kept(edges, f"{folder}/edges-{turn}")
        if edges.isEmpty():
            break
        both = edges.union(edges.select("b", "a"))
        links = both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new")).where("new < old")
        ends = _follow(links, f"{folder}/ends-{turn}")
        levels.append(ends)
        for side in ("a", "b"):
            end = ends.select(F.col("old").alias(side), F.col("new").alias("end"))
            other = "b" if side == "a" else "a"
            edges = edges.join(end, side, "left").select(F.coalesce("end", side).alias(side), other)
        edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    if not levels:
        found = edges.select(F.col("a").alias("old"), F.col("b").alias("new"))
    else:
        found = levels.pop()
    while levels:
        # Ends of one turn that moved on in a later one.
        last = found.select(F.col("old").alias("new"), F.col("new").alias("last"))
        earlier = levels.pop().join(last, "new", "left").select("old", F.coalesce("last", "new").alias("new"))
        found = earlier.union(found)
    found = _kept(found, f"{folder}/found")
    sizes = found.groupBy("new").agg((F.count("*") + 1).alias("n_members"))
    members = found.join(sizes, "new").select("old", "new", "n_members")
    firsts = sizes.select(F.col("new").alias("old"), "new", "n_members")
    return members.union(firsts).toDF(member, "first_member", "n_members")
