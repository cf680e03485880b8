"""Plain-Python restatement of the dimension rules, row by row, for small inputs.

Used only by tests to check the Spark jobs: it walks the copies in time order and applies
the four rules of a daily run literally, with no joins, windows or key ranges.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

MAX = dt.date(2200, 1, 1)


def differs(old, new, null_safe):
    if null_safe:
        return old != new
    return old is not None and new is not None and old != new


def clean_copy(rows, key, attrs):
    variants = defaultdict(set)
    for r in rows:
        variants[r[key]].add(tuple(r[a] for a in attrs))
    present = set(variants)
    clean = {k: dict(zip(attrs, next(iter(v)))) for k, v in variants.items() if len(v) == 1}
    return present, clean


def initial(rows, key, sk, attrs, effective):
    _, clean = clean_copy(rows, key, attrs)
    out = []
    for i, k in enumerate(sorted(clean), start=1):
        out.append({sk: i, key: k, **clean[k], "version": 1,
                    "effective_date": effective, "expiry_date": MAX})
    return out


def run(dim, rows, key, sk, attrs, type2, type1, null_safe, run_date):
    p = run_date - dt.timedelta(days=1)
    present, clean = clean_copy(rows, key, attrs)
    max_sk = max((r[sk] for r in dim), default=0)
    has_current = {r[key] for r in dim if r["expiry_date"] == MAX}
    max_version = defaultdict(int)
    for r in dim:
        max_version[r[key]] = max(max_version[r[key]], r["version"])
    moved = set()
    for r in dim:
        if r["expiry_date"] != MAX:
            continue
        k = r[key]
        if k not in present:
            r["expiry_date"] = p
        elif k in clean and any(differs(r[a], clean[k][a], null_safe) for a in type2):
            r["expiry_date"] = p
            moved.add(k)
    new_rows = []
    for k in sorted(moved):
        new_rows.append({key: k, **clean[k], "version": max_version[k] + 1})
    for k in sorted(k for k in clean if k not in has_current and k not in moved):
        new_rows.append({key: k, **clean[k], "version": max_version[k] + 1})
    for i, r in enumerate(new_rows, start=1):
        r[sk] = max_sk + i
        r["effective_date"] = p
        r["expiry_date"] = MAX
    dim = dim + new_rows
    for r in dim:
        k = r[key]
        if k in clean:
            for a in type1:
                if differs(r[a], clean[k][a], null_safe):
                    r[a] = clean[k][a]
    return dim


def replay(extract_rows, key, sk, attrs, type2, type1, null_safe, effective):
    """``extract_rows``: dicts with ``extracted_at``. Returns the final dimension rows."""
    copies = defaultdict(list)
    for r in extract_rows:
        copies[r["extracted_at"]].append(r)
    times = sorted(copies)
    dim = initial(copies[times[0]], key, sk, attrs, effective)
    for t in times[1:]:
        dim = run(dim, copies[t], key, sk, attrs, type2, type1, null_safe, t.date())
    return dim
