"""Star schema, summaries and KPIs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_root, duck_for
from tillroll import runners
from tillroll.operators import dimensions, facts, kpis, summaries

CASES = [
    ("dim_customers", dimensions.DIM_CUSTOMERS_SQL),
    ("dim_products", dimensions.DIM_PRODUCTS_SQL),
    ("dim_stores", dimensions.DIM_STORES_SQL),
    ("dim_date", dimensions.DIM_DATE_SQL),
    ("fact_orders", facts.FACT_ORDERS_SQL),
    ("fact_order_items", facts.FACT_ORDER_ITEMS_SQL),
    ("fact_clickstream", facts.FACT_CLICKSTREAM_SQL),
    ("clickstream_distinct_events", facts.CLICKSTREAM_DISTINCT_EVENTS_SQL),
    ("table_counts", summaries.TABLE_COUNTS_SQL),
    ("order_status_summary", summaries.ORDER_STATUS_SUMMARY_SQL),
    ("revenue_by_channel", summaries.REVENUE_BY_CHANNEL_SQL),
    ("top_n_products", summaries.TOP_N_PRODUCTS_SQL),
    ("customer_summary", summaries.CUSTOMER_SUMMARY_SQL),
    ("monthly_order_trend", summaries.MONTHLY_ORDER_TREND_SQL),
    ("payment_status_summary", summaries.PAYMENT_STATUS_SUMMARY_SQL),
    ("top_products_by_revenue", kpis.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("top_customers_by_spending", kpis.TOP_CUSTOMERS_BY_SPENDING_SQL),
    ("top_stores", kpis.TOP_STORES_SQL),
    ("revenue_per_store", kpis.REVENUE_PER_STORE_SQL),
    ("revenue_per_region", kpis.REVENUE_PER_REGION_SQL),
    ("repeat_customer_percent", kpis.REPEAT_CUSTOMER_PERCENT_SQL),
    ("clv", kpis.CLV_SQL),
    ("aov", kpis.AOV_SQL),
    ("monthly_active_customers", kpis.MONTHLY_ACTIVE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql):
    root = data_root(scale)
    got = getattr(runners, name)(spark, root).collect()
    assert_same_rows(got, duck_for(root).execute(sql).fetchall())


def test_store_rankings_agree(spark):
    root = data_root()
    a = runners.top_stores(spark, root).collect()
    b = runners.revenue_per_store(spark, root).collect()
    assert a == b
    region_total = sum(r.revenue for r in runners.revenue_per_region(spark, root).collect())
    assert region_total == pytest.approx(sum(r.revenue for r in a if r.revenue is not None))


def test_rankings_are_sorted(spark):
    rows = runners.top_customers_by_spending(spark, data_root()).collect()
    spent = [r.total_spent for r in rows if r.total_spent is not None]
    assert spent == sorted(spent, reverse=True)
    trend = runners.monthly_order_trend(spark, data_root()).collect()
    keys = [(r.year is not None, r.year or 0, r.month or 0) for r in trend]
    assert keys == sorted(keys)
