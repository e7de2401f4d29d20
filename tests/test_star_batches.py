"""Facts kept current batch by batch equal facts built at once, whatever the batches, repeats and stops.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import assert_same_rows
from tillroll import runners
from tillroll.operators import facts
from tillroll.plans import star_batches
from tillroll.sources.schemas import raw_schema


def _rows(seed: int) -> dict[str, list[tuple]]:
    """Orders over four months, with payments and lines that partly belong to no order, and repeated rows."""
    choose = random.Random(seed)
    days = [dt.date(2024, 1 + i % 4, 1 + i) for i in range(12)] + [None]
    orders = [(f"O-{i}", f"C-{i % 3}", "Web", None, "App", choose.choice(days), None, "Placed", float(i), None) for i in range(14)]
    payments = [(f"P-{i}", f"O-{choose.randrange(17)}", "Card", "success", None, None, 1.0) for i in range(16)]
    items = [(f"I-{i}", f"O-{choose.randrange(17)}", f"A-{i % 3}", i, 2.0, 1.0, float(i)) for i in range(25)]
    clicks = [(f"E-{i}", None, "S", "view", None, dt.datetime(2024, 1, 1 + i), " TV", None, "/", None) for i in range(5)]
    tables = {"retail_orders": orders, "payments": payments, "order_items": items, "clickstream": clicks}
    return {name: choose.sample(rows + rows[:2], len(rows) + 2) for name, rows in tables.items()}


class _Stopped(Exception):
    """Stands for a process that is killed."""


@pytest.mark.parametrize("batches, stop", [(1, None), (3, "static"), (4, "dynamic")])
def test_batches_equal_one_full_build(spark, tmp_path, monkeypatch, batches, stop):
    rows = _rows(batches)
    frame = lambda name, own: spark.createDataFrame(own, raw_schema(name)).coalesce(2)
    products = frame("products", [(f"A-{i}", f"name {i}", "x", "y", "z", 1.0, 1.0, None, "Y") for i in range(2)])
    whole = {name: frame(name, own) for name, own in rows.items()}
    for number in range(batches):
        part = {name: frame(name, own[number::batches]) for name, own in rows.items()}
        if number == 1:
            write = star_batches._write_months

            def stopped(months, path, replace):
                write(months, path, replace)
                if replace == stop:
                    raise _Stopped

            with monkeypatch.context() as patch:
                patch.setattr(star_batches, "_write_months", stopped)
                with pytest.raises(_Stopped):
                    star_batches.load_batch(spark, str(tmp_path), number, part, products)
        star_batches.load_batch(spark, str(tmp_path), number, part, products)
    star_batches.load_batch(spark, str(tmp_path), 0, whole, products)  # a number that is loaded already
    stored = star_batches.read_facts(spark, str(tmp_path))
    expected = {
        "fact_orders": facts.fact_orders(whole["retail_orders"], whole["payments"]),
        "fact_order_items": facts.fact_order_items(whole["order_items"], whole["retail_orders"], products),
        "fact_clickstream": facts.fact_clickstream(whole["clickstream"]),
    }
    for name, table in expected.items():
        assert stored[name].dtypes == table.dtypes
        assert_same_rows(stored[name].collect(), table.collect())


def test_a_batch_leaves_other_months_in_place(spark, tmp_path):
    rows = _rows(0)
    empty = {name: spark.createDataFrame([], raw_schema(name)) for name in rows}
    whole = {name: spark.createDataFrame(own, raw_schema(name)) for name, own in rows.items()}
    products = spark.createDataFrame([], raw_schema("products"))
    star_batches.load_batch(spark, str(tmp_path), 0, whole, products)
    files = lambda: {p for p in (tmp_path / "fact_orders").rglob("*.parquet")}
    before = files()
    star_batches.load_batch(spark, str(tmp_path), 1, empty, products)
    assert files() == before
    dated = next(r for r in rows["retail_orders"] if r[5] is not None)
    late = spark.createDataFrame([("P-late", dated[0], "Card", "success", None, None, 9.0)], raw_schema("payments"))
    star_batches.load_batch(spark, str(tmp_path), 2, empty | {"payments": late}, products)
    gone = {p.parent for p in before - files()}
    assert {p.name for p in gone} == {f"order_month={dated[5].month}"}
    assert star_batches.read_facts(spark, str(tmp_path))["fact_orders"].where("amount_paid = 9").count() >= 1


def test_a_table_is_cut_into_batches_without_moving_its_rows(spark, tmp_path):
    rows = _rows(1)["payments"]
    spark.createDataFrame(rows, raw_schema("payments")).repartition(3).write.parquet(f"{tmp_path}/payments.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        parts = runners._in_file_order(spark, str(tmp_path), "payments", 2)
        plan = parts[0]._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert_same_rows([r for part in parts for r in part.collect()], rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
