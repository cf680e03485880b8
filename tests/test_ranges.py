"""Copies compared by key ranges, and reports on copies, by hand-worked cases."""

from __future__ import annotations

import datetime as dt

from stargrain.operators.dimensions import DimensionSpec, apply_snapshot, initial_dimension
from stargrain.operators.ranges import apply_changed_ranges, changed_ranges
from stargrain.operators.snapshots import change_summary, key_violations

SPEC = DimensionSpec(surrogate_key="sk", natural_key="k", attributes=("name", "street"), type2=("street",), type1=("name",))
COPY = "k long, name string, street string"
RUN = dt.date(2024, 6, 25)


def test_ranges_that_differ(spark):
    before = [(1, "a", "x"), (2, None, "x"), (11, "b", "y"), (21, "c", "z"), (31, "d", "z"), (41, "e", None), (-1, "f", "f")]
    after = [(2, None, "x"), (1, "a", "x"), (11, "b", "q"), (21, "c", "z"), (21, "c", "z"), (41, None, "e"), (-1, "f", "f")]
    after += [(51, "new", "n"), (2**62 + 1, "large", "n")]
    frames = [spark.createDataFrame(rows, COPY) for rows in (before, after)]
    found = {r[0] for r in changed_ranges(*frames, "k", ["name", "street"], 10).collect()}
    assert found == {10, 20, 30, 40, 50, (2**62 + 1) // 10 * 10}
    assert changed_ranges(frames[0], frames[0], "k", ["name", "street"], 10).isEmpty()


def test_run_skips_equal_ranges(spark):
    before = [(k, f"n{k}", f"s{k}") for k in range(60)]
    after = [(k, f"n{k}", "moved" if k == 3 else f"s{k}") for k in range(70) if k != 17]
    after[25] = (after[25][0], "renamed", after[25][2])
    first, second = (spark.createDataFrame(rows, COPY) for rows in (before, after))
    dim = initial_dimension(first, SPEC, dt.date(2024, 1, 1))
    whole = apply_snapshot(dim, second, SPEC, RUN).next_dimension
    ranged = apply_changed_ranges(dim, first, second, SPEC, RUN, width=10).next_dimension
    assert sorted(map(tuple, ranged.collect())) == sorted(map(tuple, whole.collect()))

    # A member of an equal range whose street was altered in the dimension alone: only a run that
    # joins this range would notice.
    altered = dim.replace("s45", "elsewhere", "street")
    assert apply_snapshot(altered, second, SPEC, RUN).expired.where("k = 45").count() == 1
    result = apply_changed_ranges(altered, first, second, SPEC, RUN, width=10)
    assert {r.k for r in result.expired.collect()} == {3, 17}
    assert result.next_dimension.where("k = 45").first().street == "elsewhere"


def test_reports_on_copies(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [
        (1, "a", "x", day[0]), (2, "b", "x", day[0]), (3, "c", None, day[0]), (4, "d", "x", day[0]), (4, "d", "x", day[0]),
        # 1 moves, 2 goes, 3 gets a street, 4 is ambiguous, 5 is new.
        (1, "a", "y", day[1]), (3, "c", "x", day[1]), (4, "d", "x", day[1]), (4, "d", "y", day[1]), (5, "e", "x", day[1]),
        # 1 is renamed, 2 returns, 4 can't be compared.
        (1, "A", "y", day[2]), (2, "b", "x", day[2]), (3, "c", "x", day[2]), (4, "z", "z", day[2]), (5, "e", "x", day[2]),
    ]
    copies = spark.createDataFrame(rows, COPY + ", extracted_at timestamp")
    summary = change_summary(copies, "k", ["name", "street"], "street", "name")
    assert sorted(map(tuple, summary.collect())) == [(day[1], 1, 1, 2, 0), (day[2], 1, 0, 0, 1)]
    repeated = key_violations(copies, "k").select("extracted_at", "k", "n_rows", "n_variants")
    assert sorted(map(tuple, repeated.collect())) == [(day[0], 4, 2, 1), (day[1], 4, 2, 2)]
