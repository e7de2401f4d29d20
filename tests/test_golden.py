"""A hand-checkable fixture read through the typed CSV scan, with expected rows.

All rows below are made up for the test: padding, duplicates, a 'yes' flag,
impossible dates, orphans, a retried payment and an unparsable quantity.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators import dimensions, facts, kpis, summaries
from tillroll.sources.csv import read_csv_table
from tillroll.sources.schemas import raw_schema

FILES = {
    "customers": [
        'C1," Ann "," Lee"," Ann@Example.COM ",555-0101,Alpha,AA,2022-01-01," Online"," y "',
        "C2,Bo,Kim,bo@example.com,555-0102,Beta,BB,2022-02-01,Offline,yes",
        "C2,Bo,Kim,bo@example.com,555-0102,Beta,BB,2022-02-01,Offline,yes",
        "C3,Cy,Roy,cy@example.com,555-0103,Beta,BB,2022-02-30,Both,",
    ],
    "products": [
        'P1," Anvil ",Tools,Hand,Acme,50.0,30.0,2021-01-01,Y',
        "P2,Bolt,Parts,Small,Acme,10.0,4.0,2021-01-01,N",
        "P2,Bolt,Parts,Small,Acme,10.0,4.0,2021-01-01,N",
    ],
    "stores": [
        'S1," Main ",Alpha,AA," North ",2020-01-01,Mall',
        "S2,Side,Beta,BB,South,2020-01-01,Street",
    ],
    "retail_orders": [
        "O1,C1,Store,S1,POS,2024-01-06,2024-01-06 10:00:00,Delivered,100.0,Y1",
        "O2,C1,Online,,Web,2024-01-07,2024-01-07 11:00:00,Delivered,200.0,Y3",
        "O3,C2,Store,S9,POS,2024-02-29,2024-02-29 12:00:00,Cancelled,50.0,Y4",
        "O4,C9,Online,,App,not-a-date,2024-03-01 09:00:00,Returned,30.0,Y9",
    ],
    "payments": [
        "Y1,O1,Card,Success,,2024-01-06 10:01:00,100.0",
        "Y2,O2,Card,Failed,Declined,2024-01-07 11:01:00,0.0",
        "Y3,O2,Card,Success,,2024-01-08 08:00:00,200.0",
        "Y4,O3,Cash,Success,,2024-02-29 12:01:00,50.0",
    ],
    "order_items": [
        "I1,O1,P1,2,50.0,10.0,90.0",
        "I2,O1,P1,0,50.0,0.0,0.0",
        "I3,O2,P2,3,10.0,0.0,30.0",
        "I4,O9,P9,x,5.0,1.0,4.0",
    ],
    "clickstream": [
        'E1,C1,X1,view,P1,2024-01-05 23:59:59," MOBILE "," Alpha ",/p/1," search "',
        'E1,C1,X1,view,P1,2024-01-05 23:59:59," MOBILE "," Alpha ",/p/1," search "',
        "E2,C2,X2,click,P2,2024-01-09T01:00:00,Desktop,Beta,/p/2,direct",
    ],
    "inventory": ["V1,P1,Store,S1,5,10,2024-01-01 00:00:00"],
}


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    raw = {}
    for table, lines in FILES.items():
        path = folder / f"{table}.csv"
        header = ",".join(f.name for f in raw_schema(table).fields)
        path.write_text("\n".join([header, *lines]) + "\n")
        raw[table] = read_csv_table(spark, str(path), table)
    fo = facts.fact_orders(raw["retail_orders"], raw["payments"])
    return {
        "dim_customers": dimensions.dim_customers(raw["customers"]),
        "dim_products": dimensions.dim_products(raw["products"]),
        "dim_stores": dimensions.dim_stores(raw["stores"]),
        "dim_date": dimensions.dim_date(raw["retail_orders"], raw["clickstream"], raw["payments"]),
        "fact_orders": fo,
        "fact_order_items": facts.fact_order_items(raw["order_items"], raw["retail_orders"], raw["products"]),
        "fact_clickstream": facts.fact_clickstream(raw["clickstream"]),
    }


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_dimensions(star):
    assert rows(star["dim_customers"], "customer_id", "email", "customer_type", "is_active") == [
        ("C1", "ann@example.com", "Online", True), ("C2", "bo@example.com", "Offline", False),
        ("C3", "cy@example.com", "Both", False),
    ]
    d = dt.date
    assert rows(star["dim_date"], "date", "day_of_week", "is_weekend") == [
        (d(2024, 1, 5), 6, False), (d(2024, 1, 6), 7, True), (d(2024, 1, 7), 1, True),
        (d(2024, 1, 8), 2, False), (d(2024, 2, 29), 5, False),
    ]


def test_facts(star):
    assert rows(star["fact_orders"], "order_id", "payment_id", "payment_status") == [
        ("O1", "Y1", "Success"), ("O2", "Y3", "Failed"), ("O2", "Y3", "Success"), ("O3", "Y4", "Success"),
        ("O4", "Y9", None),
    ]
    assert rows(star["fact_order_items"], "order_item_id", "discount_rate") == [
        ("I1", 0.1), ("I2", None), ("I3", 0.0), ("I3", 0.0), ("I4", None),
    ]
    assert rows(star["fact_clickstream"], "event_id", "event_date", "device_type") == [
        ("E1", dt.date(2024, 1, 5), "mobile"), ("E1", dt.date(2024, 1, 5), "mobile"), ("E2", None, "desktop"),
    ]


def test_summaries(star):
    fo, foi = star["fact_orders"], star["fact_order_items"]
    assert rows(summaries.table_counts(star), "table_name", "row_count") == sorted([
        ("dim_customers", 3), ("dim_products", 2), ("dim_stores", 2), ("dim_date", 5), ("fact_orders", 5),
        ("fact_order_items", 5), ("fact_clickstream", 3),
    ])
    assert [tuple(r) for r in summaries.order_status_summary(fo).collect()] == [
        ("Delivered", 3, 500.0, 300.0), ("Cancelled", 1, 50.0, 50.0), ("Returned", 1, 30.0, None),
    ]
    assert [tuple(r) for r in summaries.revenue_by_channel(fo).collect()] == [
        ("Online", 3, 430.0, 200.0), ("Store", 2, 150.0, 150.0),
    ]
    assert [tuple(r) for r in summaries.top_n_products(foi).collect()] == [
        ("P1", 2, 90.0), ("P2", 2, 60.0), ("P9", 1, 4.0),
    ]
    assert rows(summaries.customer_summary(star["dim_customers"]), "customer_type", "is_active", "customer_count") == [
        ("Both", False, 1), ("Offline", False, 1), ("Online", True, 1),
    ]
    assert [tuple(r) for r in summaries.monthly_order_trend(fo).collect()] == [
        (None, None, 1, 30.0), (2024, 1, 3, 500.0), (2024, 2, 1, 50.0),
    ]
    assert [tuple(r) for r in summaries.payment_status_summary(fo).collect()] == [
        ("Success", 3, 350.0), (None, 1, None), ("Failed", 1, 0.0),
    ]


def test_kpis(star):
    fo, foi = star["fact_orders"], star["fact_order_items"]
    assert rows(kpis.top_products_by_revenue(foi, star["dim_products"]), "product_id", "product_name", "orders", "revenue") == [
        ("P1", "Anvil", 1, 90.0), ("P2", "Bolt", 1, 60.0), ("P9", None, 1, 4.0),
    ]
    spending = [("C1", 2, 500.0, 300.0), ("C2", 1, 50.0, 50.0), ("C9", 1, 30.0, None)]
    assert rows(kpis.top_customers_by_spending(fo, star["dim_customers"]), "customer_id", "orders", "total_spent", "amount_paid") == spending
    assert rows(kpis.clv(fo, star["dim_customers"]), "customer_id", "orders", "total_spent", "amount_paid") == spending
    stores = [("S1", "North", 1, 100.0), ("S9", None, 1, 50.0)]
    assert rows(kpis.top_stores(fo, star["dim_stores"]), "store_id", "region", "orders", "revenue") == stores
    assert rows(kpis.revenue_per_store(fo, star["dim_stores"]), "store_id", "region", "orders", "revenue") == stores
    (r,) = kpis.repeat_customer_percent(fo).collect()
    assert (r.total_customers, r.repeat_customers) == (3, 1) and r.repeat_customer_percent == pytest.approx(1 / 3)
    assert [tuple(x) for x in kpis.aov(fo).collect()] == [(4, 580.0, 145.0)]
    assert [tuple(x) for x in kpis.monthly_active_customers(fo).collect()] == [(None, None, 1), (2024, 1, 1), (2024, 2, 1)]
    assert [tuple(x) for x in kpis.revenue_per_region(fo, star["dim_stores"]).collect()] == [("North", 1, 100.0), (None, 1, 50.0)]
