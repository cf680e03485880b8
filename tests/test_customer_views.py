"""The current customers and those valid on a day, against the rules applied row by row."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

import brute
import oracle
from stargrain.plans import customer_dimension as cd
from stargrain.plans.sales import CUSTOMER, INITIAL_EFFECTIVE_DATE


def test_current_customers_and_as_of_equal_row_by_row_rules(spark, odd_dir, monkeypatch):
    dim = cd.customer_dim_replay(spark, odd_dir)
    monkeypatch.setattr(cd, "customer_dim_replay", lambda *_: dim)
    rows = pq.read_table(f"{odd_dir}/customer_extract.parquet").to_pylist()
    want = [dict(zip(CUSTOMER.columns, (r[c] for c in CUSTOMER.columns))) for r in brute.replay(
        rows, CUSTOMER.natural_key, CUSTOMER.surrogate_key, CUSTOMER.attributes, CUSTOMER.type2, CUSTOMER.type1,
        CUSTOMER.null_safe, INITIAL_EFFECTIVE_DATE,
    )]
    current = cd.current_customers(spark, odd_dir)
    open_rows = [tuple(r.values()) for r in want if r["expiry_date"] == dt.date(2200, 1, 1)]
    assert open_rows and oracle.diff([tuple(r) for r in current.select(*CUSTOMER.columns).collect()], open_rows) == ""
    as_of = cd.customer_as_of(spark, odd_dir)
    valid = [tuple(r[c] for c in as_of.columns) for r in want
             if r["effective_date"] <= cd.AS_OF_DAY < r["expiry_date"]]
    assert valid and oracle.diff([tuple(r) for r in as_of.collect()], valid) == ""
