"""Streaming views: split input (in its arrival order) into several files, process them in several
micro-batches with a restart in the middle, and compare with the batch answer."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck_for
from tillroll import runners
from tillroll.sources.tables import read_raw
from tillroll.streaming import alerts, views
from tillroll.streaming.source import stream_raw

PARTS = 4


def _split_in_arrival_order(spark, table, folder):
    """Write a table as PARTS files under folder/part-<i>, keeping file order as arrival order."""
    df = read_raw(spark, data_root("sf0.01"), table).withColumn("_row", F.monotonically_increasing_id())
    n = df.count()
    for i in range(PARTS):
        lo, hi = i * n // PARTS, (i + 1) * n // PARTS
        ranked = df.withColumn("_rank", F.row_number().over(Window.orderBy("_row")))
        ranked.where((F.col("_rank") > lo) & (F.col("_rank") <= hi)).drop("_row", "_rank").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i}")
        )


def _arrive(tmp_path, source, i):
    """Move the single Parquet file of part i into the streamed folder."""
    folder = tmp_path / "parts" / f"part-{i}"
    (data_file,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    os.rename(str(folder / data_file), os.path.join(source, f"part-{i}.parquet"))


CASES = [
    ("clickstream", views.ingest_clickstream, views.ingested_events, views.STREAMING_CLICKSTREAM_INGEST_SQL),
    ("clickstream", views.update_event_counts, views.event_counts, views.STREAMING_EVENT_COUNTS_WINDOWED_SQL),
    ("clickstream", views.update_session_windows, views.session_windows, views.STREAMING_SESSION_WINDOWS_SQL),
    ("retail_orders", views.update_daily_order_revenue, views.daily_order_revenue, views.STREAMING_DAILY_ORDER_REVENUE_SQL),
    ("retail_orders", views.update_monthly_active_customers, views.monthly_active_customers,
     views.STREAMING_MONTHLY_ACTIVE_CUSTOMERS_SQL),
    ("payments", views.update_payment_status, views.payment_status, views.STREAMING_PAYMENT_STATUS_SQL),
]


@pytest.mark.parametrize("table,update,result,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_with_restart_equals_batch(spark, tmp_path, table, update, result, sql):
    source = str(tmp_path / "source")
    _split_in_arrival_order(spark, table, str(tmp_path / "parts"))
    os.makedirs(source)
    paths = views.StreamPaths(checkpoint=str(tmp_path / "checkpoint"), output=str(tmp_path / "output"))
    # First run sees half of the files, one file per micro-batch; then the job stops.
    for i in range(PARTS // 2):
        _arrive(tmp_path, source, i)
    update(stream_raw(spark, source, table, max_files_per_trigger=1), paths)
    # The rest arrives; the job restarts from its checkpoint.
    for i in range(PARTS // 2, PARTS):
        _arrive(tmp_path, source, i)
    update(stream_raw(spark, source, table, max_files_per_trigger=1), paths)
    # A further restart with nothing new changes nothing.
    update(stream_raw(spark, source, table, max_files_per_trigger=1), paths)
    got = result(spark, paths).collect()
    assert_same_rows(got, duck_for(data_root("sf0.01")).execute(sql).fetchall())


def test_runner_matches_batch(spark):
    root = data_root("sf0.01")
    got = runners.streaming_payment_status(spark, root).collect()
    assert_same_rows(got, duck_for(root).execute(views.STREAMING_PAYMENT_STATUS_SQL).fetchall())


def test_alerts_of_two_streams_with_restarts_equal_batch(spark, tmp_path):
    folders = {t: tmp_path / t for t in ("retail_orders", "payments")}
    for table, folder in folders.items():
        _split_in_arrival_order(spark, table, str(folder / "parts"))
        os.makedirs(folder / "source")
    paths = views.StreamPaths(checkpoint=str(tmp_path / "checkpoint"), output=str(tmp_path / "output"))
    # The last payments come first, and the first orders last.
    for i in range(PARTS):
        _arrive(folders["payments"], str(folders["payments"] / "source"), PARTS - 1 - i)
        if i % 2:
            for j in (i - 1, i):
                _arrive(folders["retail_orders"], str(folders["retail_orders"] / "source"), PARTS - 1 - j)
        streams = [stream_raw(spark, str(folder / "source"), table, max_files_per_trigger=1) for table, folder in folders.items()]
        alerts.update_first_payments(*streams, paths)
    for _ in range(2):
        got = alerts.write_unpaid_alerts(spark, paths, str(tmp_path / "alerts"), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
        assert_same_rows(got.collect(), duck_for(data_root("sf0.01")).execute(alerts.UNPAID_ORDER_ALERTS_SQL).fetchall())


def test_a_late_message_of_a_timely_payment_ends_an_alert(spark, tmp_path):
    # Made-up orders and payments.
    noon = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    days = lambda n: noon + dt.timedelta(days=n)
    order = "order_id string, customer_id string, order_channel string, store_id string, order_source string, order_date date, " \
            "order_timestamp timestamp, order_status string, total_amount double, payment_id string"
    payment = "payment_id string, order_id string, payment_method string, payment_status string, failure_reason string, " \
              "payment_timestamp timestamp, amount_paid double"
    orders = [(f"O-{i}", "C-1", "Web", None, "App", None, t, "Placed", 1.0, None) for i, t in enumerate([noon, noon, noon, noon, None])]
    first = [("P-1", "O-1", "Card", " SUCCESS\t", None, days(5), 1.0), ("P-2", "O-2", "Card", "success", None, days(5.001), 1.0),
             ("P-3", "O-3", "Card", "failed", None, days(1), 0.0)]
    late = [("P-0", "O-0", "Card", "success", None, days(-1), 1.0), ("P-3b", "O-3", "Card", "success", None, None, 1.0)]
    paths = views.StreamPaths(checkpoint=str(tmp_path / "checkpoint"), output=str(tmp_path / "output"))
    expected = [{"O-0", "O-2", "O-3"}, {"O-2"}]
    for messages, left in zip((first, late), expected):
        spark.createDataFrame(orders, order).write.mode("append").parquet(str(tmp_path / "orders"))
        spark.createDataFrame(messages, payment).write.mode("append").parquet(str(tmp_path / "payments"))
        alerts.update_first_payments(stream_raw(spark, str(tmp_path / "orders"), "retail_orders"),
                                     stream_raw(spark, str(tmp_path / "payments"), "payments"), paths)
        found = alerts.write_unpaid_alerts(spark, paths, str(tmp_path / "alerts"), days(30)).collect()
        assert {r.order_id for r in found} == left and len(found) == len(left)
    assert alerts.write_unpaid_alerts(spark, paths, str(tmp_path / "alerts"), days(4)).isEmpty()


def test_sessions_take_no_python_per_customer_and_merge_over_late_events(spark, tmp_path):
    # Made-up clicks; the ones of the second file come late and bridge a gap, over midnight too.
    at = lambda minute: dt.datetime(2024, 3, 1, 23, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    files = [[("E-1", "C-1", 0), ("E-2", "C-1", 60), ("E-3", "C-1", 91), ("E-4", "C-2", 5), ("E-5", None, 5)],
             [("E-6", "C-1", 30), ("E-1", "C-1", 0), ("E-7", "C-2", 35.5)]]
    source, paths = str(tmp_path / "clicks"), views.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "output"))
    for clicks in files:
        rows = [(e, c, "S", "Purchase" if e == "E-6" else "view", at(m)) for e, c, m in clicks]
        spark.createDataFrame(rows, "event_id string, customer_id string, session_id string, event_type string, "
                                    "event_timestamp timestamp").coalesce(1).write.mode("append").parquet(source)
        events = stream_raw(spark, source, "clickstream")
        plan = views.session_pieces(events)._jdf.queryExecution().analyzed().toString()
        assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan
        views.update_session_windows(events, paths)
    expected = [("C-1", at(0), at(60), 3, 1), ("C-1", at(91), at(91), 1, 0), ("C-2", at(5), at(5), 1, 0), ("C-2", at(35.5), at(35.5), 1, 0)]
    assert_same_rows(views.session_windows(spark, paths).collect(), expected)
