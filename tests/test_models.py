"""Models checked without SQL: brute-force recomputation, convergence and held-out quality."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from tests.conftest import data_root, duck_for
from tillroll import runners
from tillroll.models import customer_matches, forecast
from tillroll.sources.tables import RawTables


def test_kmeans_is_converged_on_standardised_rfm(spark):
    root = data_root("sf0.01")
    got = runners.customer_segments_kmeans(spark, root).toPandas()
    rfm = duck_for(root).execute("""
        WITH o AS (SELECT * FROM retail_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 1)
        SELECT customer_id, DATE '2025-01-01' - max(order_date) AS r, count(*) AS f, sum(total_amount) AS m
        FROM o WHERE customer_id IS NOT NULL GROUP BY 1
        HAVING max(order_date) IS NOT NULL AND sum(total_amount) IS NOT NULL""").df()
    feats = pd.DataFrame({
        "customer_id": rfm.customer_id,
        "f_recency": rfm.r.astype(float),
        "f_frequency": np.log1p(rfm.f.astype(float)),
        "f_monetary": np.log1p(rfm.m.clip(lower=0).astype(float)),
    })
    for c in ("f_recency", "f_frequency", "f_monetary"):
        feats[c] = (feats[c] - feats[c].mean()) / feats[c].std(ddof=0)
    merged = got.merge(feats, on="customer_id", suffixes=("", "_ref"))
    assert len(merged) == len(got) == len(feats)
    for c in ("f_recency", "f_frequency", "f_monetary"):
        assert np.allclose(merged[c], merged[f"{c}_ref"], atol=1e-9)
    x = got[["f_recency", "f_frequency", "f_monetary"]].to_numpy()
    assert sorted(got.segment.unique()) == [0, 1, 2, 3]
    centers = np.stack([x[got.segment == s].mean(axis=0) for s in range(4)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), got.segment.to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_failure_model_quality_on_later_attempts(spark):
    root = data_root("sf0.1")
    scored = runners.payment_failure_model(spark, root).toPandas()
    truth = duck_for(root).execute("""
        WITH p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
             o AS (SELECT * FROM retail_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 1)
        SELECT p.payment_id, lower(trim(p.payment_status, ' ')) = 'failed' AS failed
        FROM p JOIN o ON p.order_id = o.order_id
        WHERE lower(trim(p.payment_status, ' ')) IN ('failed', 'success') AND o.order_date >= DATE '2024-07-01'
    """).df()
    assert scored.payment_id.is_unique
    merged = truth.merge(scored, on="payment_id")
    assert len(merged) == len(truth) == len(scored)
    p, y = merged.failure_probability, merged.failed.astype(int)
    assert p.between(0, 1).all()
    ranks = p.rank()
    pos, neg = y.sum(), len(y) - y.sum()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.65
    assert abs(p.mean() - y.mean()) <= 0.02


def test_recommendations_shape(spark):
    root = data_root("sf0.01")
    recs = runners.product_recommendations(spark, root).toPandas()
    per_customer = recs.groupby("customer_id")
    assert per_customer.size().max() <= 10
    assert all(sorted(g["rank"]) == list(range(1, len(g) + 1)) for _, g in per_customer)
    assert not recs.duplicated(["customer_id", "product_id"]).any()
    known = set(duck_for(root).execute(
        "SELECT DISTINCT customer_id FROM clickstream WHERE customer_id IS NOT NULL AND product_id IS NOT NULL "
        "UNION SELECT DISTINCT customer_id FROM retail_orders WHERE customer_id IS NOT NULL").df().customer_id)
    assert set(recs.customer_id) <= known
    ordered = recs.sort_values(["customer_id", "rank"])
    assert all((g.score.diff().dropna() <= 1e-6).all() for _, g in ordered.groupby("customer_id"))


def test_best_products_equal_brute_force_and_skip_short_factors(spark, monkeypatch):
    from tillroll.models import recommend

    # Invented factors; some products have the same ones, and most are too short to matter.
    random = np.random.default_rng(4)
    customers = random.normal(size=(300, 6)).astype("f4")
    products = (random.normal(size=(900, 6)) * np.where(np.arange(900) % 9, 0.01, 1)[:, None]).astype("f4")
    products[50:60] = products[0]
    monkeypatch.setattr(recommend, "PRODUCTS_PER_BLOCK", 200)
    frames = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, features array<float>").repartition(3)
              for x in (customers, products)]
    got = recommend.top_products(*frames, 10).toPandas().sort_values(["user", "rank"])
    expected = -np.sort(-(customers @ products.T), axis=1)[:, :10]
    assert np.allclose(got.score.to_numpy().reshape(300, 10), expected, atol=1e-5)
    assert np.allclose(got.score, (customers[got.user] * products[got.item]).sum(axis=1), atol=1e-5)
    assert not got.duplicated(["user", "item"]).any()
    few = recommend.top_products(frames[0], frames[1].where("id < 4"), 10).toPandas()
    assert len(few) == 1200 and few["rank"].max() == 4

    class Counted(np.ndarray):
        scored = 0

        def __matmul__(self, other):
            Counted.scored += len(self) * other.shape[1]
            return np.asarray(self) @ np.asarray(other)

    longest_first = products[np.argsort(-np.linalg.norm(products, axis=1))]
    recommend.best_products(customers.view(Counted), longest_first, 10)
    assert 0 < Counted.scored < 0.5 * len(customers) * len(products)


def test_forecast_matches_brute_force_fit(spark):
    root = data_root("sf0.01")
    raw = RawTables(spark, root)
    got = forecast.monthly_demand_forecast(raw.order_items, raw.orders).toPandas().set_index("product_id")
    units = forecast.monthly_units(raw.order_items, raw.orders).toPandas()
    months = [m.date() for m in pd.date_range(units.month.min(), units.month.max(), freq="MS")]
    assert set(got.index) == set(units.product_id)
    for product, g in units.groupby("product_id"):
        series = g.set_index("month").units.reindex(months, fill_value=0.0).to_numpy()
        slope, intercept = np.polyfit(np.arange(len(months)), series, 1)
        assert np.isclose(got.loc[product, "forecast_units"], max(0.0, intercept + slope * len(months)), atol=1e-6)
        assert np.isclose(got.loc[product, "trend_per_month"], slope, atol=1e-6)


def test_recommendations_find_later_purchases(spark):
    """Trained on activity before a cut-off, recommendations hit the products
    customers buy afterwards far more often than random picks would."""
    import datetime as dt

    from pyspark.sql import functions as F

    from tillroll.models import recommend
    from tillroll.operators.facts import fact_order_items

    root = data_root("sf0.1")
    raw = RawTables(spark, root)
    cutoff = dt.datetime(2024, 7, 1)
    clicks = raw.clickstream.where(F.col("event_timestamp") < F.lit(cutoff))
    lines = fact_order_items(raw.order_items, raw.orders, raw.products)
    recs = recommend.product_recommendations(clicks, lines.where(F.col("order_date") < F.lit(cutoff.date())))
    later = (
        lines.where(F.col("order_date") >= F.lit(cutoff.date()))
        .select("customer_id", "product_id").distinct()
    )
    scored = later.join(recs.select("customer_id").distinct(), "customer_id")
    hits = scored.join(recs, ["customer_id", "product_id"]).count()
    products = raw.products.select("product_id").distinct().count()
    hit_rate = hits / scored.count()
    assert hit_rate > 5 * (10 / products)


def test_repeat_purchases_rank_no_worse_than_order_counts(spark):
    root = data_root("sf0.1")
    scored = runners.repeat_purchase_model(spark, root).toPandas().set_index("customer_id")["order_probability"]
    orders = duck_for(root).execute(
        "SELECT customer_id, count(DISTINCT order_id) FILTER (WHERE order_date < DATE '2024-10-01') AS n, "
        "max(order_date) >= DATE '2024-10-01' AS again FROM retail_orders "
        "WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1 HAVING n > 0"
    ).df().set_index("customer_id")
    assert scored.index.is_unique and set(scored.index) == set(orders.index)
    again = orders["again"].astype(bool)

    def area(score):
        ranks = score.rank()
        positives = again.sum()
        return (ranks[again].sum() - positives * (positives + 1) / 2) / (positives * (len(again) - positives))

    scored = scored.reindex(orders.index)
    assert area(scored) >= area(orders["n"]), (area(scored), area(orders["n"]))
    assert abs(scored.mean() - again.mean()) <= 0.05, (scored.mean(), again.mean())


def test_candidate_pairs_are_compared_once_and_travel_without_details(spark):
    # Made-up customers: the first two share all keys, and the second has two registrations.
    columns = "customer_id string, first_name string, last_name string, phone_number string, email string, city string"
    people = customer_matches.registrations(spark.createDataFrame([
        ("C-1", "Ann", "Miller", "555-0100-11", "a@example.com", "Rome"), ("C-2", "Ann", "Miller", "555-0100-11", "a@example.com", "Rome"),
        ("C-2", "Ann", "Miller", "555-0100-11", "a@example.com", None), ("C-3", "Bob", "Stone", "777-0200-22", None, "Oslo")], columns))
    compared = customer_matches._compare_once(customer_matches.candidate_pairs(people))
    assert sorted(tuple(r) for r in compared.collect()) == [("C-1", "C-2", 2, 2, 2, 2, -1), ("C-1", "C-2", 2, 2, 2, 2, 2)]
    plan = compared._jdf.queryExecution().optimizedPlan().toString()
    grouped = re.search(r"Aggregate \[(.*?)\]", plan)[1]
    assert set(re.findall(r"(\w+)#", grouped)) == {"customer_a", "customer_b", "hash_a", "hash_b", *customer_matches.DETAILS}
