"""Properties that hold for any input: totals agree across summaries, results
do not depend on partitioning, and batch plans stay inside the JVM."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_root
from tillroll import runners
from tillroll.operators import kpis, summaries
from tillroll.sources.tables import RawTables
from tillroll.star import StarSchema


def test_order_amounts_add_up_to_aov_total(spark):
    root = data_root("odd")
    (aov,) = runners.aov(spark, root).collect()
    for df, col in (
        (runners.order_status_summary(spark, root), "total_order_amount"),
        (runners.revenue_by_channel(spark, root), "total_amount"),
        (runners.monthly_order_trend(spark, root), "revenue"),
    ):
        assert sum(r[col] or 0.0 for r in df.collect()) == pytest.approx(aov.total_revenue)


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("odd")
    raw = RawTables(spark, root)
    scattered = RawTables(spark, loader=lambda name: raw[name].repartition(7))
    for build in (
        lambda s: kpis.top_customers_by_spending(s.fact_orders, s.dim_customers),
        lambda s: kpis.top_products_by_revenue(s.fact_order_items, s.dim_products),
        lambda s: summaries.customer_summary(s.dim_customers),
    ):
        assert_same_rows(build(StarSchema(scattered)).collect(), build(StarSchema(raw)).collect())


BATCH_QUERIES = [
    "fact_orders", "fact_order_items", "top_customers_by_spending", "revenue_per_region", "customer_rfm",
    "days_between_orders", "sessionize_by_inactivity", "session_summary", "frequently_bought_together",
    "column_null_profile", "approx_daily_visitors", "payment_retry_attempts", "quarantine_invalid_orders",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_udf(spark, name):
    plan = getattr(runners, name)(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
