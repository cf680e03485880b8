"""Dimension maintenance: a hand-worked scenario, its variations, and replays of the test
tables checked against a row-by-row restatement of the rules."""

from __future__ import annotations

import datetime as dt
import uuid

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
import oracle
from stargrain.operators.audit import integrity_violations
from stargrain.operators.dimensions import (
    DimensionSpec,
    apply_snapshot,
    initial_dimension,
    type1_apply,
    valid_on,
)
from stargrain.plans import customer_dimension as cd
from stargrain.plans.replay import replay_dimension
from stargrain.plans.sales import CUSTOMER, PRODUCT
from stargrain.session import new_work_dir

D = dt.date
SPEC = DimensionSpec(
    natural_key="n",
    surrogate_key="sk",
    attributes=("name", "address", "city"),
    type2=("address",),
    type1=("name",),
)
SCHEMA = "n long, name string, address string, city string"
LOADED = D(2016, 3, 1)
RUN = D(2016, 7, 5)
MAX = D(2200, 1, 1)

# Members 1-7 as first loaded.
INITIAL = [
    (1, "alpha", "1 oak", "c1"),
    (2, "beta", "2 elm", "c2"),
    (3, "gamma", "3 ash", "c3"),
    (4, "delta", "4 fir", "c4"),
    (5, "epsilon", "5 yew", "c5"),
    (6, "zeta", None, "c6"),
    (7, "eta", "7 bay", "c7"),
]
# The copy of the run date: 2 moves, 3 is renamed, 4 moves and is renamed, 5 is gone,
# 6 gets an address (from NULL), 7 changes city only, 8 is new.
SNAPSHOT = [
    (1, "alpha", "1 oak", "c1"),
    (2, "beta", "20 elm", "c2"),
    (3, "gamma ltd", "3 ash", "c3"),
    (4, "delta ltd", "40 fir", "c4"),
    (6, "zeta", "6 gum", "c6"),
    (7, "eta", "7 bay", "c7b"),
    (8, "theta", "8 box", "c8"),
]


def rows(df):
    return sorted(
        (r["sk"], r["n"], r["name"], r["address"], r["version"], r["effective_date"],
         r["expiry_date"])
        for r in df.collect()
    )


@pytest.fixture()
def dim0(spark):
    return initial_dimension(spark.createDataFrame(INITIAL, SCHEMA), SPEC, LOADED)


def test_initial_dimension(dim0):
    assert [r[0] for r in rows(dim0)] == list(range(1, 8))
    assert {r[4] for r in rows(dim0)} == {1}


def test_one_run(spark, dim0):
    res = apply_snapshot(dim0, spark.createDataFrame(SNAPSHOT, SCHEMA), SPEC, RUN)
    p = D(2016, 7, 4)
    assert rows(res.next_dimension) == [
        (1, 1, "alpha", "1 oak", 1, LOADED, MAX),
        (2, 2, "beta", "2 elm", 1, LOADED, p),
        (3, 3, "gamma ltd", "3 ash", 1, LOADED, MAX),
        (4, 4, "delta ltd", "4 fir", 1, LOADED, p),
        (5, 5, "epsilon", "5 yew", 1, LOADED, p),
        (6, 6, "zeta", None, 1, LOADED, MAX),
        (7, 7, "eta", "7 bay", 1, LOADED, MAX),
        (8, 2, "beta", "20 elm", 2, p, MAX),
        (9, 4, "delta ltd", "40 fir", 2, p, MAX),
        (10, 8, "theta", "8 box", 1, p, MAX),
    ]
    assert sorted((r["sk"], r["reason"]) for r in res.expired.collect()) == [
        (2, "moved"), (4, "moved"), (5, "deleted"),
    ]
    assert sorted(r["sk"] for r in res.successors.collect()) == [8, 9]
    assert sorted(r["sk"] for r in res.inserts.collect()) == [10]


def test_rerun_changes_nothing(spark, dim0):
    snap = spark.createDataFrame(SNAPSHOT, SCHEMA)
    first = apply_snapshot(dim0, snap, SPEC, RUN).next_dimension
    once = spark.createDataFrame(first.collect(), first.schema)
    twice = apply_snapshot(once, snap, SPEC, RUN).next_dimension
    assert rows(twice) == rows(once)


def test_null_safe_detects_address_from_null(spark, dim0):
    res = apply_snapshot(dim0, spark.createDataFrame(SNAPSHOT, SCHEMA),
                         SPEC.null_safe_variant(), RUN)
    got = {(r[1], r[4]): r for r in rows(res.next_dimension)}
    assert got[(6, 1)][6] == D(2016, 7, 4)
    assert got[(6, 2)][0] == 10 and got[(6, 2)][3] == "6 gum"
    assert got[(8, 1)][0] == 11


def test_second_move_same_day(spark, dim0):
    first = apply_snapshot(dim0, spark.createDataFrame(SNAPSHOT, SCHEMA), SPEC, RUN)
    dim1 = spark.createDataFrame(first.next_dimension.collect(), dim0.schema)
    again = [r if r[0] != 2 else (2, "beta", "21 elm", "c2") for r in SNAPSHOT]
    second = apply_snapshot(dim1, spark.createDataFrame(again, SCHEMA), SPEC, RUN)
    got = rows(second.next_dimension)
    p = D(2016, 7, 4)
    assert (8, 2, "beta", "20 elm", 2, p, p) in got
    assert (11, 2, "beta", "21 elm", 3, p, MAX) in got
    assert len([r for r in got if r[1] == 2 and r[6] == MAX]) == 1


def test_member_returns(spark, dim0):
    first = apply_snapshot(dim0, spark.createDataFrame(SNAPSHOT, SCHEMA), SPEC, RUN)
    dim1 = spark.createDataFrame(first.next_dimension.collect(), dim0.schema)
    back = SNAPSHOT + [(5, "epsilon", "5 yew", "c5")]
    second = apply_snapshot(dim1, spark.createDataFrame(back, SCHEMA), SPEC, D(2016, 7, 10))
    got = [r for r in rows(second.next_dimension) if r[1] == 5]
    assert (11, 5, "epsilon", "5 yew", 2, D(2016, 7, 9), MAX) in got


def test_as_of_lookup_is_half_open(spark, dim0):
    first = apply_snapshot(dim0, spark.createDataFrame(SNAPSHOT, SCHEMA), SPEC, RUN)
    dim1 = first.next_dimension
    on_3rd = valid_on(dim1, SPEC, D(2016, 7, 3)).where("n = 2").collect()
    on_4th = valid_on(dim1, SPEC, D(2016, 7, 4)).where("n = 2").collect()
    assert [r["sk"] for r in on_3rd] == [2]
    assert [r["sk"] for r in on_4th] == [8]


def test_ambiguous_member_left_untouched(spark, dim0):
    snap = SNAPSHOT + [(2, "beta", "22 elm", "c2"), (1, "alpha", "1 oak", "c1")]
    res = apply_snapshot(dim0, spark.createDataFrame(snap, SCHEMA), SPEC, RUN)
    got = rows(res.next_dimension)
    assert (2, 2, "beta", "2 elm", 1, LOADED, MAX) in got
    assert not [r for r in got if r[1] == 2 and r[4] == 2]


def test_type1_apply_is_idempotent(spark, dim0):
    snap = spark.createDataFrame(SNAPSHOT, SCHEMA)
    once = type1_apply(dim0, snap, SPEC)
    twice = type1_apply(spark.createDataFrame(once.collect(), once.schema), snap, SPEC)
    assert rows(once) == rows(twice)
    assert ("gamma ltd" in {r[2] for r in rows(once)})


def _table_rows(folder, table):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM '{folder}/{table}.parquet'")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize(
    "job,spec,table",
    [
        (cd.customer_dim_replay, CUSTOMER, "customer_extract"),
        (cd.customer_dim_replay_null_safe, CUSTOMER.null_safe_variant(), "customer_extract"),
        (cd.product_dim_replay, PRODUCT, "product_extract"),
    ],
    ids=["customer", "customer_null_safe", "product"],
)
def test_replay_equals_row_by_row_rules(spark, sf_small, odd_dir, which, job, spec, table):
    folder = sf_small if which == "small" else odd_dir
    want = brute.replay(
        _table_rows(folder, table), spec.natural_key, spec.surrogate_key, spec.attributes,
        spec.type2, spec.type1, spec.null_safe, D(2022, 1, 1),
    )
    got = job(spark, folder).select(*spec.columns)
    report = oracle.diff([tuple(r) for r in got.collect()],
                         [tuple(r[c] for c in spec.columns) for r in want])
    assert report == "", report
    assert integrity_violations(got, spec).count() == 0


def test_interrupted_replay_converges(spark, odd_dir):
    extracts = cd.customer_extracts(spark, odd_dir)
    times = sorted({r[0] for r in extracts.select("extracted_at").distinct().collect()})
    root = new_work_dir(spark, "test-resume") + "/dimension"
    replay_dimension(extracts, CUSTOMER, D(2022, 1, 1), root, until=times[3])
    resumed = replay_dimension(extracts, CUSTOMER, D(2022, 1, 1), root)
    fresh = replay_dimension(extracts, CUSTOMER, D(2022, 1, 1),
                             new_work_dir(spark, "test-fresh") + "/dimension")
    assert oracle.diff([tuple(r) for r in resumed.collect()],
                       [tuple(r) for r in fresh.collect()]) == ""


def test_each_run_of_a_replay_reads_its_own_copy_without_a_shuffle(spark, monkeypatch):
    from stargrain.plans import replay

    start = dt.datetime(2024, 1, 1, 1, 0, 0, 250000)
    times = [start + dt.timedelta(days=i) for i in range(4)]
    # Repeated rows, NULL attributes and a member that comes and goes.
    rows = [(n, "a", None if n == 2 else f"street {i}", "c", t)
            for i, t in enumerate(times) for n in (1, 1, 2, 3 + i % 2)]
    extracts = spark.createDataFrame(rows, SCHEMA + ", extracted_at timestamp_ntz")
    copies, run = [], replay.publish_run

    def seen(table, dim, snapshot, *args, **kwargs):
        copies.append(snapshot)
        return run(table, dim, snapshot, *args, **kwargs)

    monkeypatch.setattr(replay, "publish_run", seen)
    got = replay_dimension(extracts, SPEC, D(2022, 1, 1), new_work_dir(spark, "test-copies"))
    assert got.where("n = 1").count() == 4 and got.where("n = 2").count() == 1
    files = [set(copy.inputFiles()) for copy in copies]
    assert len(files) == 3 and all(files) and len(set.union(*files)) == sum(map(len, files))
    for copy in copies:
        assert "Exchange" not in copy.groupBy("n").count()._jdf.queryExecution().executedPlan().toString()


# Random copy sequences: small member and value pools so that moves, renames, NULLs,
# deletions, returns and ambiguous repeats all happen often.
_member = st.tuples(
    st.integers(1, 6),
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["x", "y", " x", None]),
    st.sampled_from(["c", "d"]),
)
_copy = st.lists(_member, min_size=0, max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(copies=st.lists(_copy, min_size=2, max_size=4), null_safe=st.booleans())
def test_random_copy_sequences(spark, copies, null_safe):
    spec = SPEC.null_safe_variant(null_safe)
    start = dt.datetime(2024, 1, 1, 1, 0)
    flat = []
    for i, copy in enumerate(copies):
        t = start + dt.timedelta(days=i)
        flat += [{"n": n, "name": a, "address": b, "city": c, "extracted_at": t}
                 for n, a, b, c in copy]
    if not [r for r in flat if r["extracted_at"] == start]:
        flat.append({"n": 1, "name": "a", "address": "x", "city": "c", "extracted_at": start})
    want = brute.replay(flat, "n", "sk", spec.attributes, spec.type2, spec.type1, null_safe,
                        D(2022, 1, 1))
    df = spark.createDataFrame(
        [(r["n"], r["name"], r["address"], r["city"], r["extracted_at"]) for r in flat],
        SCHEMA + ", extracted_at timestamp_ntz",
    )
    root = f"{new_work_dir(spark, 'test-random')}/{uuid.uuid4().hex}"
    got = replay_dimension(df, spec, D(2022, 1, 1), root).select(*spec.columns)
    report = oracle.diff([tuple(r) for r in got.collect()],
                         [tuple(r[c] for c in spec.columns) for r in want])
    assert report == "", report


_PARTIAL_REPLAY = """
import datetime as dt, sys
from stargrain.session import build_session
from stargrain.plans import customer_dimension as cd
from stargrain.plans.replay import replay_dimension
from stargrain.plans.sales import CUSTOMER
spark = build_session(master="local[2]", shuffle_partitions=8,
                      extra_conf={"spark.ui.enabled": "false"})
spark.sparkContext.setLogLevel("ERROR")
replay_dimension(cd.customer_extracts(spark, sys.argv[1]), CUSTOMER, dt.date(2022, 1, 1),
                 sys.argv[2], until=dt.datetime(2024, 6, 26, 23, 0))
"""


def test_replay_resumes_in_a_new_session(spark, sf_small):
    import os
    import subprocess
    import sys

    root = f"{new_work_dir(spark, 'test-new-session')}/dimension"
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    done = subprocess.run([sys.executable, "-c", _PARTIAL_REPLAY, sf_small, root], env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    extracts = cd.customer_extracts(spark, sf_small)
    resumed = replay_dimension(extracts, CUSTOMER, D(2022, 1, 1), root)
    fresh = replay_dimension(extracts, CUSTOMER, D(2022, 1, 1),
                             new_work_dir(spark, "test-fresh-session") + "/dimension")
    assert oracle.diff([tuple(r) for r in resumed.collect()],
                       [tuple(r) for r in fresh.collect()]) == ""
