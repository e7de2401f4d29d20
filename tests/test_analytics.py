"""Customer, sales, payment, quality, inventory and clickstream analytics
against independent DuckDB statements, on sf0.01 and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_root, duck_for
from tillroll import runners
from tillroll.operators import baskets, clickstream, customers, inventory, marketing, payments, profiles, quality, sales

CASES = [
    ("customer_rfm", customers.CUSTOMER_RFM_SQL),
    ("cohort_retention", customers.COHORT_RETENTION_SQL),
    ("new_customers_per_month", customers.NEW_CUSTOMERS_PER_MONTH_SQL),
    ("days_between_orders", customers.DAYS_BETWEEN_ORDERS_SQL),
    ("channel_mix_by_customer_type", customers.CHANNEL_MIX_BY_CUSTOMER_TYPE_SQL),
    ("weekend_revenue_share", sales.WEEKEND_REVENUE_SHARE_SQL),
    ("product_margin_by_category", sales.PRODUCT_MARGIN_BY_CATEGORY_SQL),
    ("category_monthly_revenue", sales.CATEGORY_MONTHLY_REVENUE_SQL),
    ("cumulative_monthly_revenue", sales.CUMULATIVE_MONTHLY_REVENUE_SQL),
    ("revenue_rollup_region_channel", sales.REVENUE_ROLLUP_REGION_CHANNEL_SQL),
    ("top_products_per_category", sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("payment_failure_reasons", payments.PAYMENT_FAILURE_REASONS_SQL),
    ("payment_retry_attempts", payments.PAYMENT_RETRY_ATTEMPTS_SQL),
    ("payment_reconciliation", payments.PAYMENT_RECONCILIATION_SQL),
    ("column_null_profile", quality.COLUMN_NULL_PROFILE_SQL),
    ("duplicate_key_report", quality.DUPLICATE_KEY_REPORT_SQL),
    ("orphan_reference_report", quality.ORPHAN_REFERENCE_REPORT_SQL),
    ("quarantine_invalid_orders", quality.QUARANTINE_INVALID_ORDERS_SQL),
    ("flag_value_audit", quality.FLAG_VALUE_AUDIT_SQL),
    ("text_hygiene_report", quality.TEXT_HYGIENE_REPORT_SQL),
    ("order_total_reconciliation", quality.ORDER_TOTAL_RECONCILIATION_SQL),
    ("low_stock_alerts", inventory.LOW_STOCK_ALERTS_SQL),
    ("inventory_value_by_location", inventory.INVENTORY_VALUE_BY_LOCATION_SQL),
    ("session_summary", clickstream.SESSION_SUMMARY_SQL),
    ("conversion_funnel", clickstream.CONVERSION_FUNNEL_SQL),
    ("referrer_conversion", clickstream.REFERRER_CONVERSION_SQL),
    ("product_view_to_purchase", clickstream.PRODUCT_VIEW_TO_PURCHASE_SQL),
    ("daily_traffic_by_device", clickstream.DAILY_TRAFFIC_BY_DEVICE_SQL),
    ("sessionize_by_inactivity", clickstream.SESSIONIZE_BY_INACTIVITY_SQL),
    ("frequently_bought_together", baskets.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    ("inventory_latest_snapshot", inventory.INVENTORY_LATEST_SNAPSHOT_SQL),
    ("discount_depth_by_category", sales.DISCOUNT_DEPTH_BY_CATEGORY_SQL),
    ("return_rate_by_category", sales.RETURN_RATE_BY_CATEGORY_SQL),
    ("store_stock_cover", inventory.STORE_STOCK_COVER_SQL),
    ("basket_size_distribution", baskets.BASKET_SIZE_DISTRIBUTION_SQL),
    ("customer_churn_risk", customers.CUSTOMER_CHURN_RISK_SQL),
    ("search_term_report", marketing.SEARCH_TERM_REPORT_SQL),
    ("campaign_attribution", marketing.CAMPAIGN_ATTRIBUTION_SQL),
    ("customer_360", profiles.CUSTOMER_360_SQL),
    ("customer_identity_groups", profiles.CUSTOMER_IDENTITY_GROUPS_SQL),
    ("payment_arrival_delay", payments.PAYMENT_ARRIVAL_DELAY_SQL),
    ("stockout_history", inventory.STOCKOUT_HISTORY_SQL),
    ("inventory_turnover_by_store_category", inventory.INVENTORY_TURNOVER_BY_STORE_CATEGORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql):
    root = data_root(scale)
    got = getattr(runners, name)(spark, root).collect()
    assert_same_rows(got, duck_for(root).execute(sql).fetchall())


def test_sequences_survive_a_hot_customer(spark):
    """One customer with most of the orders, spread over many days, still gets one gapless sequence."""
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    rows = [
        (f"O-{i}", "C-HOT" if i % 10 else f"C-{i}", base + dt.timedelta(hours=7 * i)) for i in range(400)
    ]
    rows.append(("O-tie", "C-HOT", base + dt.timedelta(hours=7)))  # same time as O-1: ties by id
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_timestamp timestamp")
    orders = df.selectExpr("*", "CAST(NULL AS DATE) AS order_date", "CAST(NULL AS DOUBLE) AS total_amount")
    got = customers.days_between_orders(orders).where("customer_id = 'C-HOT'").orderBy("order_seq").collect()
    expected = sorted((r for r in rows if r[1] == "C-HOT"), key=lambda r: (r[2], r[0]))
    assert [r.order_id for r in got] == [r[0] for r in expected]
    assert [r.order_seq for r in got] == list(range(1, len(expected) + 1))
    assert [r.previous_order_id for r in got] == [None] + [r[0] for r in expected[:-1]]


def test_sessions_cross_midnight_for_a_hot_customer(spark):
    """Made-up events: one customer active across several days, sessions spanning midnight,
    equal timestamps, repeated event ids and events of other customers."""
    import datetime as dt

    base = dt.datetime(2024, 3, 1, 22, 0)
    steps = [0, 20, 40, 55, 70, 100, 130, 200, 229, 231, 290, 290, 1500, 1520, 2900, 2930, 2959, 3000]
    rows = [(f"E-{i:03d}", "C-HOT", f"S-{i % 3}", "view", base + dt.timedelta(minutes=m)) for i, m in enumerate(steps)]
    rows += [("E-000", "C-HOT", "S-0", "view", base)]  # a redelivered copy
    rows += [(f"F-{i}", f"C-{i}", "S-x", "view", base + dt.timedelta(minutes=45 * i)) for i in range(5)]
    rows += [("G-1", None, "S-y", "view", base), ("G-2", "C-1", "S-y", "view", None)]
    df = spark.createDataFrame(
        [(e, c, s, t, None, ts, None, None, "/", None) for e, c, s, t, ts in rows],
        "event_id string, customer_id string, session_id string, event_type string, product_id string, "
        "event_timestamp timestamp, device_type string, location_city string, page_url string, referrer_source string",
    )
    got = {r.event_id: (r.session_seq, r.session_start) for r in clickstream.sessionize_by_inactivity(df).collect()}
    expected = {}
    by_customer = {}
    for e, c, _, _, ts in dict.fromkeys(rows):
        if c is not None and ts is not None and e not in {x[0] for x in by_customer.get(c, [])}:
            by_customer.setdefault(c, []).append((e, ts))
    for c, events in by_customer.items():
        seq, start, prev = 0, None, None
        for e, ts in sorted(events, key=lambda x: (x[1], x[0])):
            if prev is None or (ts - prev).total_seconds() > 1800:
                seq, start = seq + 1, ts
            expected[e] = (seq, start)
            prev = ts
    assert got == expected


def test_empty_table_keeps_its_columns_in_the_null_profile(spark):
    from tillroll.operators.quality import column_null_profile

    some = spark.createDataFrame([("a", "\n"), ("b", " "), ("c", None)], "id string, note string")
    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in column_null_profile(
        {"some": some, "none": some.limit(0)}).collect()}
    assert rows[("some", "note")] == (3, 1, 2, 1)
    assert rows[("none", "id")] == rows[("none", "note")] == (0, 0, 0, 0)


def test_null_profile_reads_each_column_by_itself(spark):
    from tillroll.operators.quality import column_null_profile

    table = spark.createDataFrame([("a", 1.5), ("b", None)], "id string, amount double")
    plan = column_null_profile({"some": table})._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan  # one task would hold the distinct values of all columns at once
    assert "Aggregate [column_no" in plan


def test_padded_store_positions_have_a_stock_cover(spark):
    from tillroll.operators.inventory import store_stock_cover

    latest = spark.createDataFrame(
        [("I-1", "P-1", "\tStore", "S-1", 5), ("I-2", "P-1", "Store\u00a0", "S-2", 5), ("I-3", "P-1", "Warehouse", "W-1", 5)],
        "inventory_id string, product_id string, location_type string, location_id string, quantity_available int")
    items = spark.createDataFrame([], "order_item_id string, order_id string, product_id string, quantity int")
    orders = spark.createDataFrame([], "order_id string, store_id string, order_date date")
    assert {r.inventory_id for r in store_stock_cover(latest, items, orders).collect()} == {"I-1", "I-2"}
