"""Paths, campaigns, audiences and fuzzy matches against plain Python, and new SQL-checked queries.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from tests.conftest import assert_same_rows, data_root, duck_for
from tillroll import runners
from tillroll.models import customer_matches
from tillroll.operators import clickstream, customers, journeys, marketing

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
EVENT = "event_id string, customer_id string, session_id string, event_type string, event_timestamp timestamp, page_url string"


def _at(hours: float) -> dt.datetime:
    return NOON + dt.timedelta(hours=hours)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (runners.repurchase_survival, customers.REPURCHASE_SURVIVAL_SQL),
    (runners.peak_concurrent_sessions, clickstream.PEAK_CONCURRENT_SESSIONS_SQL),
    (runners.search_product_match, marketing.SEARCH_PRODUCT_MATCH_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_query_equals_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same_rows(query(spark, root).collect(), duck_for(root).execute(sql).fetchall())


def test_path_patterns_equal_brute_force(spark):
    choose = random.Random(1)
    events, paths = [], []
    for s in range(60):
        types = [choose.choice(["view", "Search", "cart", "purchase"]) for _ in range(choose.randrange(1, 8))]
        # Sessions run over midnight; every event comes twice.
        events += 2 * [(f"{s}-{i}", None, f"S{s}", t, _at(4 * i), "/") for i, t in enumerate(types)]
        steps = [t.lower() for t, _ in itertools.groupby(types)]
        paths.append((steps[: steps.index("purchase")] if "purchase" in steps else steps, "purchase" in steps))
    paths = [(p, bought) for p, bought in paths if p]
    expected = defaultdict(lambda: [0, 0])
    for path, bought in paths:
        for pattern in {c for n in range(1, len(path) + 1) for c in itertools.combinations(path, n)}:
            expected[" > ".join(pattern)][0] += 1
            expected[" > ".join(pattern)][1] += bought
    got = journeys.purchase_path_patterns(spark.createDataFrame(events, EVENT), 0.1).collect()
    assert {r.pattern: [r.sessions, r.purchasing_sessions] for r in got} == {p: n for p, n in expected.items() if n[0] >= 0.1 * len(paths)}
    assert journeys.purchase_path_patterns(spark.createDataFrame([], EVENT)).count() == 0


def test_removal_effects_equal_simulated_chains(spark):
    choose = random.Random(2)
    events, orders, paths = [], [], []
    for c in range(80):
        hour = 0
        for _ in range(choose.randrange(1, 4)):
            path = [choose.choice("abcd") for _ in range(choose.randrange(0, 4))]
            for name in path:
                events.append((f"{c}-{hour}", f"C{c}", "S", "view", _at(7 * hour), f"/?utm_campaign={name}&x=1"))
                hour += 1
            # The order comes at the very time of the last click, twice.
            orders += 2 * [(f"O{c}-{hour}", f"C{c}", _at(7 * (hour - 1)))] if path else []
            paths += [(path, True)] if path else []
        events.append((f"{c}-end", f"C{c}", "S", "view", _at(7 * hour), "/?utm_campaign=e"))
        paths.append((["e"], False))

    moves = defaultdict(lambda: defaultdict(int))
    for path, ordered in paths:
        for a, b in zip(["start", *path], [*path, "order" if ordered else "none"]):
            moves[a][b] += 1

    def chance(without: str | None) -> float:
        """The chance of an order from the start, by repeated averaging."""
        value = defaultdict(float, order=1.0)
        for _ in range(300):
            for state, targets in moves.items():
                value[state] = 0.0 if state == without else sum(value[t] * n for t, n in targets.items()) / sum(targets.values())
        return value["start"]

    effect = {c: 1 - chance(c) / chance(None) for c in "abcde"}
    total = sum(ordered for _, ordered in paths)
    clicks = spark.createDataFrame(events, EVENT)
    got = {r.campaign: r for r in journeys.campaign_removal_effect(
        clicks, spark.createDataFrame(orders, "order_id string, customer_id string, order_timestamp timestamp")).collect()}
    for c in "abcde":
        assert got[c].removal_effect == pytest.approx(effect[c], abs=1e-7)
        assert got[c].credited_orders == pytest.approx(total * effect[c] / sum(effect.values()))
        assert got[c].touches == sum(p.count(c) for p, _ in paths)
    none = journeys.campaign_removal_effect(clicks, spark.createDataFrame([], "order_id string, customer_id string, order_timestamp timestamp"))
    assert {r.removal_effect for r in none.collect()} == {0.0}


def test_audience_overlaps_are_close_to_exact(spark, tmp_path):
    audiences = {"a": range(0, 30_000), "b": range(20_000, 45_000), "c": range(50_000, 50_010)}
    events = [(f"{n}{i}", f"C{i}", "S", "view", _at(i % 90), f"/?utm_campaign={n}") for n, own in audiences.items() for i in own]
    journeys.store_daily_audiences(spark.createDataFrame(events, EVENT), str(tmp_path / "daily"))
    got = {(r.campaign_a, r.campaign_b): r for r in journeys.campaign_audience_overlap(spark, str(tmp_path / "daily")).collect()}
    assert set(got) == set(itertools.combinations("abc", 2))
    for (a, b), r in got.items():
        a, b = set(audiences[a]), set(audiences[b])
        assert r.audience_a == pytest.approx(len(a), rel=0.05) and r.audience_b == pytest.approx(len(b), rel=0.05)
        assert abs(r.overlap - len(a & b)) <= 0.05 * len(a | b)


@pytest.mark.parametrize("block", [2, 100])
def test_misspelled_customers_are_matched(spark, monkeypatch, block):
    monkeypatch.setattr(customer_matches, "BLOCK_SIZE", block)
    choose = random.Random(3)
    name = lambda n: "".join(choose.choice(["ka", "ro", "mi", "ten", "su", "lo"]) for _ in range(n)).title()
    people = [(f"C{i}", name(2), name(3), f"{name(2)}{i}@example.org", f"555-{choose.randrange(10**7):07}", name(1)) for i in range(400)]
    doubles = []
    for i, first, last, email, phone, city in people[:150]:
        mistake = choose.randrange(3)
        doubles.append((f"D{i}", first[:-1] if mistake == 0 else first, last[0] + last[2:] if mistake == 1 else last,
                        None, phone[:-1] if mistake == 2 else phone, f" {city.upper()}"))
    odd = [(None, "A", "B", None, None, None), ("E1", None, None, None, None, None), ("E2", None, None, None, None, None)]
    frame = spark.createDataFrame(people + doubles + odd, "customer_id string, first_name string, last_name string, email string, phone_number string, city string")
    got = {(r.customer_a, r.customer_b) for r in customer_matches.customer_fuzzy_matches(frame).collect()}
    right = {(f"C{i}", f"DC{i}") for i in range(150)}
    assert len(got & right) >= 0.9 * len(right) and len(got & right) >= 0.9 * len(got)
    assert customer_matches.customer_fuzzy_matches(frame.limit(0)).count() == 0
