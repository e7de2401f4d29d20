"""Randomised checks of the skew-safe building blocks against brute-force Python.

The generated rows are made up: few customers (so some are hot), timestamps
clustered around midnight (so sequences cross day edges), equal timestamps,
repeated ids and NULLs.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions.ordering import first_row_per_key
from tillroll.operators.clickstream import sessionize_by_inactivity
from tillroll.operators.customers import days_between_orders

BASE = dt.datetime(2024, 5, 1, 23, 0)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

minutes = st.integers(min_value=0, max_value=3 * 24 * 60)
customer = st.sampled_from(["C-1", "C-1", "C-1", "C-2", "C-3", None])
event = st.tuples(st.integers(min_value=0, max_value=60), customer, st.one_of(st.none(), minutes))


def _ts(m):
    return None if m is None else BASE + dt.timedelta(minutes=m)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=60))
def test_days_between_orders(spark, rows):
    # One row per id: later duplicates of an id are the same order.
    orders = {}
    for i, c, m in rows:
        orders.setdefault(f"O-{i:03d}", (c, _ts(m)))
    df = spark.createDataFrame(
        [(o, c, t, None, None) for o, (c, t) in orders.items()],
        "order_id string, customer_id string, order_timestamp timestamp, order_date date, total_amount double",
    )
    got = {r.order_id: (r.order_seq, r.previous_order_id, r.days_since_previous) for r in days_between_orders(df).collect()}
    expected = {}
    by_customer = {}
    for o, (c, t) in orders.items():
        if c is not None and t is not None:
            by_customer.setdefault(c, []).append((t, o))
    for items in by_customer.values():
        prev = None
        for n, (t, o) in enumerate(sorted(items), start=1):
            expected[o] = (n, prev[1] if prev else None, (t - prev[0]).total_seconds() / 86400 if prev else None)
            prev = (t, o)
    assert got == expected


@SETTINGS
@given(st.lists(event, min_size=1, max_size=60), st.integers(min_value=5, max_value=120))
def test_sessionize(spark, rows, gap_minutes):
    events = {}
    for i, c, m in rows:
        events.setdefault(f"E-{i:03d}", (c, _ts(m)))
    df = spark.createDataFrame(
        [(e, c, "S", "view", None, t, None, None, "/", None) for e, (c, t) in events.items()],
        "event_id string, customer_id string, session_id string, event_type string, product_id string, "
        "event_timestamp timestamp, device_type string, location_city string, page_url string, referrer_source string",
    )
    got = {r.event_id: (r.session_seq, r.session_start) for r in sessionize_by_inactivity(df, gap_minutes * 60).collect()}
    expected = {}
    by_customer = {}
    for e, (c, t) in events.items():
        if c is not None and t is not None:
            by_customer.setdefault(c, []).append((t, e))
    for items in by_customer.values():
        seq, start, prev = 0, None, None
        for t, e in sorted(items):
            if prev is None or (t - prev).total_seconds() > gap_minutes * 60:
                seq, start = seq + 1, t
            expected[e] = (seq, start)
            prev = t
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.text("xy ", max_size=3)),
                          st.one_of(st.none(), st.integers(-2, 2))), min_size=1, max_size=40))
def test_first_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k string, s string, n int")
    got = {r.k: (r.s, r.n) for r in first_row_per_key(df, "k", ["s", "n"]).collect()}

    def order(v):
        return tuple((x is not None, x if x is not None else 0) for x in v)

    expected = {}
    for k, s, n in rows:
        if k not in expected or order((s, n)) < order(expected[k]):
            expected[k] = (s, n)
    assert got == expected
