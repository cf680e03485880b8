"""Hand-worked cases for the calendar, extracts, load window, tables, streaming ingestion,
quality checks, de-duplication, word count and order generation."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from stargrain.operators import dedup, quality, words
from stargrain.operators.calendar import date_dimension
from stargrain.operators.orders import generate_orders
from stargrain.plans.sales import DATE_DIM
from stargrain.session import new_work_dir
from stargrain.sources import extracts as ex
from stargrain.sources.load_window import LoadWindow
from stargrain.sources.tables import (
    VersionedTable,
    append_rows,
    bucketed_table,
    create_layer,
    create_table_as,
    delimited_table,
    partitioned_table,
    truncate_reload,
    update_in_place,
    update_where_in,
)
from stargrain.streaming.append import checkpointed_append

D = dt.date
T = dt.datetime


@pytest.fixture()
def work(spark):
    return new_work_dir(spark, "tests")


# --- calendar ---------------------------------------------------------------------------


def test_calendar_range(spark):
    rows = date_dimension(spark, D(2018, 10, 25), D(2018, 12, 10)).orderBy("date_sk").collect()
    assert len(rows) == 47
    assert tuple(rows[0]) == (1, D(2018, 10, 25), 10, "October", 4, 2018)
    assert tuple(rows[-1]) == (47, D(2018, 12, 10), 12, "December", 4, 2018)


def test_calendar_edges(spark):
    assert date_dimension(spark, D(2020, 2, 29), D(2020, 2, 29)).count() == 1
    assert date_dimension(spark, D(2020, 3, 1), D(2020, 2, 1)).count() == 0


def test_calendar_text_round_trip(spark, work):
    cal = date_dimension(spark, D(2024, 1, 1), D(2024, 12, 31))
    back = delimited_table(cal, f"{work}/date_dim", DATE_DIM)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cal.collect()))


# --- extracts and load window -----------------------------------------------------------


def test_incremental_by_key_advances_mark(spark, work):
    src = spark.createDataFrame([(i, f"r{i}") for i in range(1, 6)], "k long, v string")
    path = f"{work}/staged"
    spark.createDataFrame([(1, "r1"), (2, "r2"), (3, "r3")], "k long, v string") \
        .write.parquet(path)
    assert ex.append_extract(src, path, ["k", "v"], "k", 0) == 3
    assert sorted(r["k"] for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4, 5]
    assert ex.append_extract(src, path, ["k", "v"], "k", 0) == 5
    assert spark.read.parquet(path).count() == 5


def test_incremental_by_time_holds_back_today(spark):
    rows = [(T(2016, 7, 3, 12),), (T(2016, 7, 4, 23, 59, 59),), (T(2016, 7, 5),), (None,)]
    src = spark.createDataFrame(rows, "entry timestamp_ntz")
    got = ex.incremental_by_time(src, ["entry"], "entry", T(2016, 7, 3, 12), D(2016, 7, 5))
    assert [r[0] for r in got.collect()] == [T(2016, 7, 4, 23, 59, 59)]


def test_load_window(spark, work):
    w = LoadWindow(spark, f"{work}/window")
    assert w.init(D(2016, 7, 4)) == (D(2016, 7, 3), D(2016, 7, 3))
    assert w.open(D(2016, 7, 5)) == (D(2016, 7, 3), D(2016, 7, 5))
    assert w.close() == (D(2016, 7, 5), D(2016, 7, 5))
    again = LoadWindow(spark, f"{work}/window")
    assert again.current() == (D(2016, 7, 5), D(2016, 7, 5))
    with pytest.raises(ValueError):
        again.open(D(2016, 7, 4))


# --- tables -----------------------------------------------------------------------------


def test_versioned_table_keeps_versions(spark, work):
    t = VersionedTable(spark, f"{work}/vt")
    t.publish(spark.createDataFrame([(1,)], "a int"), "one")
    t.publish(spark.createDataFrame([(2,), (3,)], "a int"), "two")
    fresh = VersionedTable(spark, f"{work}/vt")
    assert sorted(r["a"] for r in fresh.read().collect()) == [2, 3]
    assert fresh.latest()["label"] == "two"


def test_bucketed_orc_table(spark, work):
    df = spark.range(1, 101).select(F.col("id").alias("sk"), (F.col("id") % 7).alias("v"))
    back = bucketed_table(df, "test_bucketed", "sk", f"{work}/bucketed", buckets=8)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    detail = spark.sql("DESCRIBE TABLE EXTENDED test_bucketed").collect()
    info = {r[0]: r[1] for r in detail}
    assert info.get("Num Buckets") == "8"
    assert "orc" in info.get("Provider", "").lower()
    grouped = spark.table("test_bucketed").groupBy("sk").count()
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()


def test_create_table_as_schema_only(spark, work):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    empty = create_table_as(df, "test_clone", f"{work}/clone", schema_only=True)
    assert empty.count() == 0 and empty.columns == ["k", "v"]


def test_layer_starts_empty_and_tables_can_be_emptied(spark, work):
    schema = spark.createDataFrame([], "k long, v string").schema
    rows = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    for _ in range(2):
        assert create_layer(spark, "test_layer", work, {"t": (schema, {})}) == ["test_layer.t"]
        assert spark.table("test_layer.t").count() == 0
        append_rows(rows, "test_layer.t")
        spark.sql("CREATE VIEW test_layer.few AS SELECT k FROM test_layer.t WHERE k = 1")
        # Replacing the layer drops the database itself, with settings of its own.
        assert "made_up" not in str(spark.sql("DESCRIBE DATABASE EXTENDED test_layer").collect())
        spark.sql("ALTER DATABASE test_layer SET DBPROPERTIES ('made_up' = '1')")
    assert glob.glob(f"{work}/*/t/*.parquet")
    truncate_reload(spark, "test_layer.t", work)
    assert spark.table("test_layer.t").count() == 0
    truncate_reload(spark, "test_layer.t", work, rows.where("k = 2"))
    assert [tuple(r) for r in spark.table("test_layer.t").collect()] == [(2, "b")]
    assert spark.table("test_layer.t").schema == schema


def test_session_setting_does_not_change_stored_buckets(spark, work):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    VersionedTable(spark, f"{work}/b", bucket_by="a").publish(spark.range(9).toDF("a"), "one")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert VersionedTable(spark, f"{work}/b", bucket_by="a").buckets == int(before)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_update_where_in(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k int, v string")
    keys = spark.createDataFrame([(2,), (2,), (3,)], "k int")
    got = sorted(map(tuple, update_where_in(df, keys, ["k"], {"v": "set"}).collect()))
    assert got == [(1, "x"), (2, "set"), (3, "set")]


def test_update_in_place_writes_only_partitions_that_change(spark, work):
    rows = spark.range(500).selectExpr("id AS k", "'old' AS v")
    partitioned_table(rows, "test_parts", "k", work, parts=16)

    def files():
        return {(r.part, r.f) for r in spark.table("test_parts").select("part", F.input_file_name().alias("f")).collect()}

    before = files()
    keys = spark.createDataFrame([(7,), (7,), (8,), (900,), (None,)], "k long")
    parts = update_in_place(spark, "test_parts", keys, ["k"], {"v": "new"}, work)
    after = files()
    assert 1 <= len(parts) <= 2 and len({p for p, _ in before}) == 16
    assert {p for p, _ in after - before} == set(parts)
    assert {x for x in before if x[0] not in parts} == {x for x in after if x[0] not in parts}
    found = {r.k: r.v for r in spark.table("test_parts").collect()}
    assert found == {k: "new" if k in (7, 8) else "old" for k in range(500)}
    assert update_in_place(spark, "test_parts", keys.where("k = 900"), ["k"], {"v": "x"}, work) == []


def test_checkpointed_append_counts_all_batches(spark, work):
    schema = spark.createDataFrame([], "k long, v string").schema
    spark.range(130).selectExpr("id AS k", "'a' AS v").repartitionByRange(130, "k").write.parquet(f"{work}/many/0")
    paths = (f"{work}/many/*", schema, f"{work}/many_target", f"{work}/many_ckpt")
    assert checkpointed_append(spark, *paths, max_files_per_trigger=1) == 130
    assert spark.read.parquet(f"{work}/many_target").count() == 130


def test_checkpointed_append_leaves_out_repeats_of_earlier_files(spark, work):
    rows = [(1, "a"), (1, "a"), (2, None), (None, None)]
    paths = (f"{work}/again/*", spark.createDataFrame(rows, "k long, v string").schema, f"{work}/once", f"{work}/once_ckpt")

    def land(batch, *rows):
        spark.createDataFrame(list(rows), paths[1]).write.parquet(f"{work}/again/{batch}")
        return checkpointed_append(spark, *paths, once_per=["k", "v"])

    assert land(0, *rows) == 3
    # Each call starts the stream again from its checkpoint.
    assert land(1, (1, "a"), (2, None), (1, "b"), (None, None)) == 1
    assert land(2, (1, "b")) == 0
    assert sorted(map(str, spark.read.parquet(paths[2]).collect())) == sorted(
        map(str, spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, None)], paths[1]).collect()))


def test_checkpointed_append_reads_new_files_once(spark, work):
    landing, target, ckpt = f"{work}/landing", f"{work}/target", f"{work}/ckpt"
    schema = spark.createDataFrame([], "k long, v string").schema
    spark.createDataFrame([(1, "a"), (2, "b")], schema).write.parquet(f"{landing}/b1")
    assert checkpointed_append(spark, f"{landing}/*", schema, target, ckpt) == 2
    assert checkpointed_append(spark, f"{landing}/*", schema, target, ckpt) == 0
    spark.createDataFrame([(3, "c")], schema).write.parquet(f"{landing}/b2")
    assert checkpointed_append(spark, f"{landing}/*", schema, target, ckpt) == 1
    assert sorted(r["k"] for r in spark.read.parquet(target).collect()) == [1, 2, 3]


# --- quality ----------------------------------------------------------------------------

# Made-up ID numbers for the test; check characters follow the weighted MOD 11-2 rule.
ID_CASES = [
    (1, "110000200002290016", None),
    (2, "  11000019900101003x  ", None),
    (3, "11000019900101", "length"),
    (4, "990000199001010017", "province"),
    (5, "11000019000229001X", "birth_date"),
    (6, "110000199013010010", "birth_date"),
    (7, "110000200002290017", "check"),
    (8, "11000020000229A016", "check"),
    (9, None, "missing"),
    (10, "", "length"),
    (11, "\t110000200002290016", "length"),
]


def test_id_checks(spark):
    df = spark.createDataFrame([(i, 100 + i, v) for i, v, _ in ID_CASES],
                               "card_row_id long, customer_number long, idcard string")
    audit = {r["card_row_id"]: r["failure"] for r in
             quality.id_audit(df, "idcard", ["card_row_id"]).collect()}
    assert audit == {i: f for i, _, f in ID_CASES}
    fmt = {r["card_row_id"] for r in quality.invalid_id_format(df, "idcard", "card_row_id")
           .collect()}
    assert fmt == {3, 4, 10, 11}
    assert {r["card_row_id"] for r in quality.invalid_id_birth_date(df, "idcard",
                                                                    "card_row_id").collect()} \
        == {5, 6}
    assert {r["card_row_id"] for r in quality.invalid_id_checksum(df, "idcard",
                                                                 "card_row_id").collect()} \
        == {7, 8}
    normalised = {r["card_row_id"]: r["idcard"] for r in
                  quality.id_audit(df, "idcard", ["card_row_id"]).collect()}
    assert normalised[2] == "11000019900101003X"


def test_shared_ids(spark):
    rows = [(1, 10, "110000200002290016"), (2, 11, "110000200002290016 "),
            (3, None, "110000200002290016"), (4, 12, "110000200002290017"),
            (5, 12, "110000200002290017")]
    df = spark.createDataFrame(rows, "card_row_id long, customer_number long, idcard string")
    got = [tuple(r) for r in quality.shared_ids(df, "idcard", "customer_number").collect()]
    assert got == [("110000200002290016", 2, 3)]


def test_key_audit_and_cascade(spark):
    parent = spark.createDataFrame([(1,), (2,)], "p long")
    child = spark.createDataFrame([(10, 1), (11, 3), (11, 2), (None, 2), (12, None)],
                                  "id long, p long")
    found = sorted(tuple(r) for r in quality.key_audit(child, ["id"], {"p": (parent, ["p"])})
                   .collect())
    assert found == [("duplicate_key", '{"id":11}', 2), ("null_key", None, 1),
                     ("orphan:p", '{"p":3}', 1)]
    deleted = spark.createDataFrame([(2,)], "p long")
    rekeyed = spark.createDataFrame([(1, 100)], "old_key long, new_key long")
    got = sorted(map(tuple, quality.cascade_keys(child, "p", deleted, rekeyed).collect()),
                 key=str)
    assert got == sorted([(10, 100), (11, 3), (12, None)], key=str)


# --- de-duplication and word count ------------------------------------------------------

CONTACTS = [(1, "a", "x"), (2, "a", "x"), (3, "a", "y"), (4, "b", None), (5, "b", None),
            (6, "c", "z"), (6, "c", "z")]


def test_dedup_recipes(spark):
    df = spark.createDataFrame(CONTACTS, "id long, name string, address string")
    keys = ["name", "address"]
    assert sorted(r["id"] for r in dedup.rows_with_group_min_id(df, keys, "id").collect()) == \
        [1, 3, 6, 6]
    assert sorted(r["min_id"] for r in dedup.group_min_id(df, keys, "id").collect()) == \
        [1, 3, 4, 6]
    assert sorted(r["id"] for r in dedup.first_row_per_group(df, keys, "id").collect()) == \
        [1, 3, 4, 6]


def test_word_count_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a b a",), ("A  b",), ("",), (None,)], "line string")
    want = {"a": 2, "b": 2, "A": 1, "": 2}
    assert {r["word"]: r["cnt"] for r in words.word_counts(df, "line").collect()} == want
    assert {r["word"]: r["cnt"] for r in words.word_counts_lateral(df, "line").collect()} == want


# --- order generation -------------------------------------------------------------------


def test_generated_orders_are_repeatable_and_ordered(spark):
    customers = spark.createDataFrame([(n,) for n in (5, 7, 9, 11)], "customer_number long")
    products = spark.createDataFrame([(n,) for n in (1, 2)], "product_code long")
    start, end = T(2024, 1, 1), T(2024, 7, 1)
    a = generate_orders(spark, 500, start, end, customers, products, seed=7)
    b = generate_orders(spark, 500, start, end, customers.repartition(3),
                        products.repartition(2), seed=7)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    assert [r[0] for r in rows_a] == list(range(1, 501))
    dates = [r[3] for r in rows_a]
    assert dates == sorted(dates)
    assert all(start <= d < end and d.microsecond == 0 for d in dates)
    assert {r[1] for r in rows_a} == {5, 7, 9, 11}
    assert {r[2] for r in rows_a} == {1, 2}
    amounts = [r[5] for r in rows_a]
    assert all(1000 <= x <= 9999 and x == int(x) for x in amounts)
    assert all(r[3] == r[4] for r in rows_a)
    other = sorted(map(tuple, generate_orders(spark, 500, start, end, customers, products,
                                              seed=8).collect()))
    assert other != rows_a


# --- fact lookups with hot keys ---------------------------------------------------------


def test_hot_key_split_gives_the_same_lookups(spark):
    from stargrain.operators.dimensions import DimensionSpec
    from stargrain.operators.facts import hot_keys, resolve_keys

    cust = DimensionSpec("customer_number", "customer_sk", ("n",), ("n",))
    prod = DimensionSpec("product_code", "product_sk", ("p",), ("p",))
    # Made-up skewed orders: member 1 holds a third of them, one has no member.
    orders = spark.range(3000).select(
        F.col("id").alias("order_sk"),
        F.when(F.col("id") % 3 == 0, 1).when(F.col("id") == 7, None)
        .otherwise(F.col("id") % 50 + 2).cast("long").alias("customer_number"),
        (F.col("id") % 4 + 1).cast("long").alias("product_code"),
        F.expr("timestamp_ntz'2024-06-20 10:00:00' + make_interval(0,0,0,cast(id % 10 as int))")
        .alias("order_date"),
    )
    cdim = spark.createDataFrame(
        [(1, 1, "a", D(2022, 1, 1), D(2024, 6, 24)), (2, 1, "b", D(2024, 6, 24), D(2200, 1, 1))]
        + [(k + 1, k, "x", D(2022, 1, 1), D(2200, 1, 1)) for k in range(2, 52)],
        "customer_sk long, customer_number long, n string, effective_date date, "
        "expiry_date date",
    ).withColumn("version", F.lit(1))
    pdim = spark.createDataFrame(
        [(k, k, "p", D(2022, 1, 1), D(2200, 1, 1)) for k in range(1, 4)],
        "product_sk long, product_code long, p string, effective_date date, expiry_date date",
    ).withColumn("version", F.lit(1))
    cal = date_dimension(spark, D(2024, 1, 1), D(2024, 12, 31))
    assert 1 in hot_keys(orders, "customer_number", 8)
    cols = ["order_sk", "customer_sk", "product_sk", "order_date_sk", "reject_reason"]
    split = resolve_keys(orders, cdim, cust, pdim, prod, cal, as_of=False).select(*cols)
    plain = resolve_keys(orders, cdim, cust, pdim, prod, cal, as_of=False,
                         split_hot_keys=False).select(*cols)
    got = sorted(map(tuple, split.collect()), key=str)
    assert got == sorted(map(tuple, plain.collect()), key=str)
    assert len(got) == 3000
    assert {r[1] for r in got if r[0] % 3 == 0} == {2}
    dated = resolve_keys(orders, cdim, cust, pdim, prod, cal, as_of=True)
    assert dated.count() == 3000
    by_day = {r[0]: r[1] for r in dated.where("customer_sk in (1, 2)").select(*cols).collect()}
    assert by_day[0] == 1 and by_day[9] == 2


def test_fact_keys_bind_by_name(spark):
    """An order by member 7 for product 2 gets customer_sk 7 and product_sk 2, never swapped."""
    from stargrain.operators.dimensions import DimensionSpec
    from stargrain.operators.facts import resolve_keys

    cust = DimensionSpec("customer_number", "customer_sk", ("n",), ("n",))
    prod = DimensionSpec("product_code", "product_sk", ("p",), ("p",))
    cdim = spark.createDataFrame(
        [(k, k, "c", D(2016, 3, 1), D(2200, 1, 1), 1) for k in range(1, 8)],
        "customer_sk long, customer_number long, n string, effective_date date, "
        "expiry_date date, version int")
    pdim = spark.createDataFrame(
        [(k, k, "p", D(2016, 3, 1), D(2200, 1, 1), 1) for k in range(1, 4)],
        "product_sk long, product_code long, p string, effective_date date, "
        "expiry_date date, version int")
    orders = spark.createDataFrame([(1, 7, 2, T(2016, 5, 1, 10))],
                                   "order_sk long, customer_number long, product_code long, "
                                   "order_date timestamp_ntz")
    cal = date_dimension(spark, D(2016, 1, 1), D(2016, 12, 31))
    row = resolve_keys(orders, cdim, cust, pdim, prod, cal, as_of=False).first()
    assert (row["customer_sk"], row["product_sk"], row["reject_reason"]) == (7, 2, None)


def test_append_entries_ignores_undated_numbers_and_takes_late_rows(spark, tmp_path):
    # Made-up orders: number 900 has no entry time, number 4 is entered late.
    def orders(*rows):
        values = ", ".join(f"({n}, timestamp_ntz '{t}')" if t else f"({n}, null)" for n, t in rows)
        return spark.sql(f"select * from values {values} as t(n, entered)")

    path = str(tmp_path / "staged")
    first = [(5, "2024-01-01 08:00:00"), (900, None)]
    later = [(4, "2024-01-02 09:00:00"), (6, "2024-01-02 10:00:00")]
    orders(*first).write.parquet(path)
    for _ in range(2):
        ex.append_entries(orders(*first, *later), path, ["n", "entered"], "n", "entered")
        assert sorted(r.n for r in spark.read.parquet(path).collect()) == [4, 5, 6, 900]


def test_orders_without_a_usable_day_or_member(spark):
    """The order day is judged first, and orders without a member stay out of the partitioned join."""
    from stargrain.operators.facts import resolve_keys
    from stargrain.plans.sales import CUSTOMER, PRODUCT

    span = "date'2022-01-01' AS effective_date, date'2200-01-01' AS expiry_date"
    cdim = spark.sql(f"SELECT id AS customer_sk, id AS customer_number, {span} FROM range(1, 90)")
    pdim = spark.sql(f"SELECT id AS product_sk, id AS product_code, {span} FROM range(1, 90)")
    cases = [
        (1, 1, 1, None, "missing_date"),
        (2, 1, 1, T(1970, 1, 1), "date_outside_calendar"),
        (3, None, 1, T(2024, 5, 1), "missing_customer"),
        (4, 99, 1, T(2024, 5, 1), "unknown_customer"),
        (5, 1, None, T(2024, 5, 1), "missing_product"),
        (6, 2, 3, T(2024, 5, 1), None),
    ]
    orders = spark.createDataFrame(
        [c[:4] for c in cases],
        "order_sk long, customer_number long, product_code long, order_date timestamp_ntz",
    )
    cal = date_dimension(spark, D(2024, 1, 1), D(2024, 12, 31))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for as_of in (True, False):
            got = resolve_keys(orders, cdim, CUSTOMER, pdim, PRODUCT, cal, as_of=as_of)
            assert {r.order_sk: r.reject_reason for r in got.collect()} == {c[0]: c[4] for c in cases}
        plan = got._jdf.queryExecution().optimizedPlan().toString()
        assert "isnotnull(customer_number" in plan and "isnotnull(product_code" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_audit_finds_broken_history(spark):
    from stargrain.operators.audit import integrity_violations
    from stargrain.plans.sales import PRODUCT

    # Made-up history: member 1 is sound, the others are broken in one way or more.
    end = D(2200, 1, 1)
    rows = [
        (1, 1, 1, D(2022, 1, 1), D(2023, 1, 1)), (2, 1, 2, D(2023, 1, 1), end),
        (3, 2, 1, D(2022, 1, 1), end), (4, 2, 2, D(2023, 1, 1), end),
        (5, 3, 1, D(2023, 1, 1), D(2022, 1, 1)),
        (6, 4, 2, D(2022, 1, 1), end),
        (7, 5, 1, D(2022, 1, 1), end), (7, 6, 1, D(2022, 1, 1), end),
    ]
    dim = spark.createDataFrame(
        rows, "product_sk long, product_code long, version int, effective_date date, expiry_date date"
    )
    assert sorted(map(tuple, integrity_violations(dim, PRODUCT).collect())) == [
        (2, "many_current", 2), (2, "overlap", 2), (3, "reversed", 1), (4, "version_gap", 1),
        (5, "key_repeat", 1), (6, "key_repeat", 1),
    ]
