"""The as-of join against a search by hand."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stargrain.operators.asof import as_of_join

DAY = dt.date(2020, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_as_of_join_finds_the_valid_version(spark):
    draw = random.Random(8)
    versions, number = [], 0
    # Member 0 has thousands of versions, some ended on the day they started; members can be away.
    for member, changes in [(0, 3000), *((m, draw.randint(1, 5)) for m in range(1, 60))]:
        at = draw.randrange(40)
        for _ in range(changes):
            length = draw.choice((0, 1, 1, 2, 30))
            versions.append((member, day(at), day(at + length), number))
            at += length + draw.choice((0, 0, 0, 3))
            number += 1
    orders = [(n, draw.choice((0, 0, draw.randrange(65))), day(draw.randrange(9000))) for n in range(6000)]
    orders += [(7000, None, DAY), (7001, 0, None), (7002, None, None), orders[0]]
    orders = spark.createDataFrame(orders, "n long, member long, at date").repartition(5)
    dim = spark.createDataFrame(versions, "member long, start date, end date, key long")
    found = as_of_join(orders, "member", F.col("at"), dim, "member", "start", "end", "key")
    assert found.columns == ["n", "member", "at", "key"]
    rows = found.collect()
    assert len(rows) == orders.count()
    by_member = {}
    for member, start, end, key in versions:
        by_member.setdefault(member, []).append((start, end, key))
    for row in rows:
        valid = [k for s, e, k in by_member.get(row.member, []) if row.at and s <= row.at < e]
        assert [row.key] == (valid or [None])
    assert sum(row.key is not None for row in rows) > 1000


def test_as_of_join_of_empty_tables(spark):
    orders = spark.createDataFrame([(1, 2, DAY)], "n long, member long, at date")
    dim = spark.createDataFrame([(2, DAY, day(1), 5)], "member long, start date, end date, key long")
    names = ("member", F.col("at"))
    none = as_of_join(orders, *names, dim.limit(0), "member", "start", "end", "key")
    assert [r.key for r in none.collect()] == [None]
    assert as_of_join(orders.limit(0), *names, dim, "member", "start", "end", "key").count() == 0
