"""Erasure of inactive customers and the history of their cities; all rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from tests.conftest import assert_same_rows, data_root, duck_for
from tillroll import runners
from tillroll.operators import journeys
from tillroll.plans import customer_history, erasure
from tillroll.sources.catalog import create_database, write_managed_table
from tillroll.sources.tables import RawTables

DAY = dt.date(2024, 3, 1)
ORDERS = "order_id string, customer_id string, order_date date, total_amount double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_customers_equal_sql(spark, scale):
    root = data_root(scale)
    got = runners.inactive_customer_erasure(spark, root).collect()
    assert_same_rows(got, duck_for(root).execute(erasure.INACTIVE_CUSTOMERS_SQL).fetchall())


@pytest.mark.parametrize("step", range(4))
def test_erasure_goes_on_after_a_stop(spark, tmp_path, monkeypatch, step):
    raw, db = RawTables(spark, data_root("odd")), f"erasure_{step}"
    create_database(spark, db, str(tmp_path / "wh"))
    for table in erasure.TABLES:
        write_managed_table(raw[table], table, db)
    report, writes = str(tmp_path / "report"), itertools.count()

    def stopping(*args):
        if next(writes) == step:
            raise InterruptedError
        write_managed_table(*args)

    monkeypatch.setattr(erasure, "write_managed_table", stopping)
    if step < 3:
        with pytest.raises(InterruptedError):
            erasure.erase_inactive_customers(spark, db, report)
    erased = {r.customer_id: r for r in erasure.erase_inactive_customers(spark, db, report).collect()}
    assert erased
    for table in erasure.TABLES:
        expected = []
        for r in (r.asDict() for r in raw[table].collect()):
            if r["customer_id"] in erased:
                if table == erasure.CUSTOMERS:
                    continue
                r.update({c: None for c in ("customer_id", "location_city") if c in r})
            expected.append(tuple(r.values()))
        assert Counter(map(tuple, spark.table(f"{db}.{table}").collect())) == Counter(expected)
    # Another erasure finds nobody.
    assert erasure.erase_inactive_customers(spark, db, str(tmp_path / "next")).count() == 0


def test_history_is_the_same_in_any_order_of_feeds(spark, tmp_path):
    choose = random.Random(4)
    feeds = [(f"C{c}", DAY + dt.timedelta(days=d), choose.choice(["Ulm", "ulm", "Bonn"]))
             for c in range(12) for d in range(10) if choose.random() < 0.6]
    orders = [(f"O{i}", choose.choice([f"C{i % 14}", None]), choose.choice([None, DAY + dt.timedelta(days=i % 13 - 1)]),
               choose.choice([None, float(i)])) for i in range(200)]
    expected = []
    for customer, own in itertools.groupby(feeds, lambda r: r[0]):
        starts = []
        for _, day, city in own:
            if not starts or starts[-1][1] != city:
                starts.append((day, city))
        for (start, city), (end, _) in zip(starts, [*starts[1:], (None, None)]):
            bought = [o for o in orders if o[1] == customer and o[2] and o[2] >= start and (end is None or o[2] < end)]
            values = [o[3] for o in bought if o[3] is not None]
            expected.append((customer, city, start, end, len(bought), sum(values) if values else None))

    create_database(spark, "cities", str(tmp_path / "wh"))
    days = sorted({day for _, day, _ in feeds})
    choose.shuffle(days)
    # One feed after another, some of them twice.
    for day in [*days, *days[:2]]:
        feed = spark.createDataFrame([r for r in feeds if r[1] == day], "customer_id string, day date, city string")
        customer_history.load_feeds(spark, feed, "history", "cities")
    got = customer_history.orders_by_version(spark.table("cities.history"), spark.createDataFrame(2 * orders, ORDERS))
    assert_same_rows(got.collect(), expected)


def test_navigation_ranks_solve_their_equations(spark):
    choose = random.Random(5)
    noon = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    events = [(f"{s}-{i}", f"S{s}", choose.choice([None, "a", "a", "a", "b", "c", "d"]), noon + dt.timedelta(hours=5 * (i // 2)))
              for s in range(40) for i in range(choose.randrange(1, 9))]
    # One product is only ever left to, one has no time, and one is seen alone.
    events += [("x1", "X", "a", noon), ("x2", "X", "end", noon), ("y", "Y", "timeless", None), ("z", "Z", "alone", noon)]
    moves = Counter()
    placed = sorted((r for r in events if r[2] and r[3]), key=lambda r: (r[1], r[3], r[0]))
    for a, b in itertools.pairwise(placed):
        if a[1] == b[1] and a[2] != b[2]:
            moves[a[2], b[2]] += 1
    products = {r[2] for r in events} - {None}
    out = {p: sum(n for (a, _), n in moves.items() if a == p) for p in products}
    rank = dict.fromkeys(products, 1 / len(products))
    for _ in range(300):
        idle = sum(rank[p] for p in products if not out[p])
        rank = {p: (0.15 + 0.85 * idle) / len(products) + 0.85 * sum(rank[a] * n / out[a] for (a, b), n in moves.items() if b == p)
                for p in products}
    frame = spark.createDataFrame(2 * events, "event_id string, session_id string, product_id string, event_timestamp timestamp")
    got = journeys.product_navigation_rank(frame).collect()
    assert {r.product_id: r.moves_out for r in got} == out
    assert {r.product_id: r.moves_in for r in got} == {p: sum(n for (_, b), n in moves.items() if b == p) for p in products}
    assert sum(r.navigation_rank for r in got) == pytest.approx(1)
    for r in got:
        assert r.navigation_rank == pytest.approx(rank[r.product_id], rel=1e-3)
    assert journeys.product_navigation_rank(frame.limit(0)).count() == 0
