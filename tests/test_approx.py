"""Approximate aggregates checked against exact answers within their stated error."""

from __future__ import annotations

from tests.conftest import data_root, duck_for
from tillroll import runners


def test_monthly_active_customers_within_5_percent(spark):
    root = data_root("sf0.1")
    got = {(r.order_year, r.order_month): r.approx_active_customers
           for r in runners.approx_monthly_active_customers(spark, root).collect()}
    exact = duck_for(root).execute(
        "SELECT CAST(year(order_date) AS INT), CAST(month(order_date) AS INT), count(DISTINCT customer_id) "
        "FROM retail_orders GROUP BY 1, 2").fetchall()
    assert set(got) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.05 * n


def test_daily_visitors_within_2_percent(spark):
    root = data_root("sf0.1")
    got = {r.event_date: r for r in runners.approx_daily_visitors(spark, root).collect()}
    exact = duck_for(root).execute(
        "SELECT CAST(timezone('UTC', event_timestamp) AS DATE) d, count(DISTINCT customer_id), "
        "count(DISTINCT session_id), count(*) FROM clickstream WHERE event_timestamp IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for d, c, s, n in exact:
        r = got[d]
        assert r.events == n
        assert abs(r.approx_customers - c) <= 0.02 * c
        assert abs(r.approx_sessions - s) <= 0.02 * s


def test_order_value_quantiles_within_rank_error(spark):
    root = data_root("sf0.1")
    con = duck_for(root)
    for r in runners.approx_order_value_quantiles(spark, root).collect():
        where = "order_channel IS NULL" if r.order_channel is None else f"order_channel = '{r.order_channel}'"
        amounts = sorted(
            a for (a,) in con.execute(
                f"SELECT any_value(total_amount) FROM retail_orders WHERE {where} AND total_amount IS NOT NULL "
                "GROUP BY order_id").fetchall()
        )
        assert r.orders == len(amounts)
        n = len(amounts)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = amounts[max(0, int((q - 0.01) * n) - 1)]
            hi = amounts[min(n - 1, int((q + 0.01) * n))]
            assert lo <= v <= hi


def test_top_viewed_products(spark):
    root = data_root("sf0.01")
    got = runners.approx_top_viewed_products(spark, root).collect()
    exact = duck_for(root).execute(
        "SELECT product_id, count(*) FROM clickstream WHERE lower(event_type) = 'view' "
        "AND product_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1").fetchall()
    total = sum(n for _, n in exact)
    true = dict(exact)
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r.est_views - true[r.product_id]) <= 0.001 * total
    twentieth = exact[min(19, len(exact) - 1)][1]
    listed = {r.product_id for r in got}
    assert all(p in listed for p, n in exact if n > twentieth + 0.001 * total)
