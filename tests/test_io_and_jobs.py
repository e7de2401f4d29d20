"""Sources, sinks, layer jobs and incremental loads, on small tables built here
(with odd rows) and on the sf0.001 tables."""

from __future__ import annotations

import datetime as dt
import os
import threading
import time
from contextlib import nullcontext
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck_for
from tillroll import runners
from tillroll.operators.facts import fact_orders
from tillroll.operators.inventory import SNAPSHOT_COLUMNS, latest_snapshots
from tillroll.plans import incremental, jobs
from tillroll.session import run_together
from tillroll.sources.catalog import MissingTablesError, create_database, read_tables, write_managed_table
from tillroll.sources.csv import read_csv_table, write_csv
from tillroll.sources.parquet import read_parquet, write_parquet
from tillroll.sources.schemas import RAW_TABLE_NAMES, RAW_TABLES, raw_schema
from tillroll.sources.tables import read_raw


def _db(spark, tmp_path, name):
    return create_database(spark, f"{name}_{abs(hash(str(tmp_path))) % 10**8}", str(tmp_path / f"{name}_wh"))


def test_typed_csv_scan_keeps_rows_and_nulls_bad_fields(spark, tmp_path):
    # Made-up order lines with deliberately broken fields.
    lines = [
        "id,cust,channel,store,source,day,ts,status,amount,pay",
        'O-1,"",Online,,Web,2024-1-2,2024-01-02 10:00:00,Placed,NaN,P-1',
        "O-2,NULL,Store,S-1,POS,2024-02-30,2024-01-02T10:00:00,Delivered,12.5 EUR,P-2",
        "",
        "O-3,C-3,Online,,App,2024-02-03,2024-01-02 10:00:00.5,Shipped,1.5,P-3,extra",
        "O-4",
        " O-5 ,C-5,Online,,App,2024-02-03,2024-01-02,Placed,7,P-5",
    ]
    path = tmp_path / "orders.csv"
    path.write_text("\n".join(lines) + "\n")
    rows = read_csv_table(spark, str(path), "retail_orders").collect()
    assert [r.order_id for r in rows] == ["O-1", "O-2", "O-3", "O-4", " O-5 "]
    o1, o2, o3, o4, o5 = rows
    assert o1.customer_id is None and o1.order_date is None and o1.total_amount != o1.total_amount
    assert o1.order_timestamp == dt.datetime(2024, 1, 2, 10, 0)
    assert o2.customer_id == "NULL" and o2.order_date is None and o2.order_timestamp is None
    assert o2.total_amount is None
    assert o3.order_timestamp is None and o3.total_amount == 1.5 and o3.payment_id == "P-3"
    assert o4.customer_id is None and o4.payment_id is None
    assert o5.order_timestamp is None and o5.total_amount == 7.0


def test_missing_csv_names_its_path(spark, tmp_path):
    missing = str(tmp_path / "nowhere" / "orders.csv")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_csv_table(spark, missing, "retail_orders")


def test_csv_round_trip_is_exact(spark, tmp_path):
    for t in ("customers", "retail_orders", "clickstream"):
        original = read_raw(spark, data_root("odd"), t)
        write_csv(original, str(tmp_path / f"{t}.csv"))
        back = read_csv_table(spark, str(tmp_path / f"{t}.csv"), t)
        # An empty string is written quoted and read back as NULL, like any empty CSV field.
        expected = original.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if dict(original.dtypes)[c] == "string" else F.col(c) for c in original.columns])
        assert_same_rows(back.collect(), expected.collect())


def test_missing_tables_named_together(spark, tmp_path):
    db = _db(spark, tmp_path, "miss")
    write_managed_table(spark.range(1).withColumnRenamed("id", "x"), "present", db)
    with pytest.raises(MissingTablesError) as err:
        read_tables(spark, ["present", "gone_a", "gone_b"], db)
    assert err.value.missing == ["gone_a", "gone_b"]
    assert "present" not in str(err.value)


def test_managed_table_replaced_entirely(spark, tmp_path):
    db = _db(spark, tmp_path, "sink")
    write_managed_table(spark.range(10).withColumn("other", F.lit("x")), "t", db)
    fact = fact_orders(read_raw(spark, data_root("sf0.001"), "retail_orders"), read_raw(spark, data_root("sf0.001"), "payments"))
    write_managed_table(fact, "t", db)
    back = spark.table(f"{db}.t")
    assert back.schema == fact.schema
    assert_same_rows(back.collect(), fact.collect())


def test_parquet_sink_replaces_and_round_trips(spark, tmp_path):
    path = str(tmp_path / "dim")
    write_parquet(spark.range(5), path)
    dim = runners.dim_customers(spark, data_root("odd"))
    write_parquet(dim, path)
    back = read_parquet(spark, path)
    assert back.schema == dim.schema
    assert_same_rows(back.collect(), dim.collect())
    with pytest.raises(FileNotFoundError):
        read_parquet(spark, str(tmp_path / "absent"))


def test_parquet_scan_keeps_every_row(spark):
    got = runners.parquet_scan(spark, data_root("odd"))
    assert got.count() == read_raw(spark, data_root("odd"), "clickstream").count()


def test_month_reload_replaces_one_partition(spark, tmp_path):
    root = data_root("sf0.01")
    fact = runners.fact_orders(spark, root)
    path = str(tmp_path / "fact")
    incremental.load_order_months(fact, path)
    incremental.load_order_months(fact, path)  # a rerun leaves no duplicates
    assert_same_rows(incremental.read_order_months(spark, path, fact.schema).collect(), fact.collect())
    changed = fact.withColumn("total_amount", F.lit(1.0))
    incremental.reload_month(changed, path, 2023, 5)
    back = incremental.read_order_months(spark, path, fact.schema)
    in_month = (F.col("order_year") == 2023) & (F.col("order_month") == 5)
    assert back.where(in_month).where("total_amount <> 1.0").count() == 0
    assert back.where(in_month).count() == fact.where(in_month).count()
    assert_same_rows(back.where(~in_month | F.col("order_year").isNull()).collect(),
                     fact.where(~in_month | F.col("order_year").isNull()).collect())
    incremental.reload_month(fact, path, None, None)
    back = incremental.read_order_months(spark, path, fact.schema)
    assert back.where(F.col("order_year").isNull()).count() == fact.where(F.col("order_year").isNull()).count()


def test_month_reload_clears_months_without_orders(spark, tmp_path):
    fact = runners.fact_orders(spark, data_root("sf0.01"))
    path = str(tmp_path / "fact")
    incremental.load_order_months(fact, path)
    emptied = F.col("order_year").isNull() | ((F.col("order_year") == 2023) & (F.col("order_month") == 5))
    left = fact.where(~F.coalesce(emptied, F.lit(False)))
    incremental.reload_month(left, path, 2023, 5)
    incremental.reload_month(left, path, None, None)
    assert_same_rows(incremental.read_order_months(spark, path, fact.schema).collect(), left.collect())


def test_table_write_survives_files_of_a_stopped_run(spark, tmp_path):
    db = _db(spark, tmp_path, "stopped")
    stores = read_raw(spark, data_root("sf0.001"), "stores")
    location = spark.sql(f"DESCRIBE DATABASE {db}").where("info_name = 'Location'").first()["info_value"]
    stores.limit(1).write.parquet(f"{location}/stores")  # files that no table knows
    for _ in range(2):
        write_managed_table(stores, "stores", db)
        assert_same_rows(spark.table(f"{db}.stores").collect(), stores.collect())


class _Stopped(Exception):
    """Stands for a process that is killed."""


@pytest.mark.parametrize("step", range(6))
def test_writes_stopped_twice_lose_no_stock(spark, tmp_path, monkeypatch, step):
    db = _db(spark, tmp_path, f"stopped_{step}")
    inv = read_raw(spark, data_root("odd"), "inventory")
    expected = latest_snapshots(inv).collect()
    incremental.upsert_inventory(spark, "current", inv, db)
    calls = []

    def stop_at(function):
        """Every call that changes a table is a step."""
        def run(self, *args, **options):
            if function.__name__ != "sql" or args[0].startswith(("ALTER", "DROP")):
                calls.append(function.__name__)
            if len(calls) > step:
                raise _Stopped
            return function(self, *args, **options)
        return run

    # Two runs in a row are stopped, both before the same step; with the last number both run through.
    for _ in range(2):
        calls.clear()
        with monkeypatch.context() as patch:
            for kind, name in ((DataFrameWriter, "saveAsTable"), (DataFrameWriter, "insertInto"), (SparkSession, "sql")):
                patch.setattr(kind, name, stop_at(getattr(kind, name)))
            with pytest.raises(_Stopped) if step < 5 else nullcontext():
                incremental.upsert_inventory(spark, "current", inv.limit(3), db)
    incremental.upsert_inventory(spark, "current", inv.limit(0), db)
    assert_same_rows(spark.table(f"{db}.current").select(*SNAPSHOT_COLUMNS).collect(), expected)
    assert [t.name for t in spark.catalog.listTables(db)] == ["current"]
    assert [p.name for p in (tmp_path / f"stopped_{step}_wh").iterdir()] == ["current"]


def test_inventory_upsert_is_order_and_batch_independent(spark, tmp_path):
    db = _db(spark, tmp_path, "stock")
    inv = read_raw(spark, data_root("odd"), "inventory")
    expected = latest_snapshots(inv).collect()
    halves = inv.randomSplit([0.5, 0.5], seed=3)
    incremental.upsert_inventory(spark, "current", halves[1], db)
    incremental.upsert_inventory(spark, "current", halves[0], db)
    incremental.upsert_inventory(spark, "current", inv, db)  # reapplying changes nothing
    assert_same_rows(spark.table(f"{db}.current").select(*SNAPSHOT_COLUMNS).collect(), expected)


def test_layer_jobs_end_to_end_and_rerun(spark, tmp_path):
    root = data_root("sf0.001")
    csv_root = str(tmp_path / "raw_data")
    for t in RAW_TABLES:
        write_csv(read_raw(spark, root, t), jobs.raw_csv_path(csv_root, t))
    raw_db, star_db = _db(spark, tmp_path, "raw"), _db(spark, tmp_path, "star")
    args = dict(csv_root=csv_root, raw_database=raw_db, star_database=star_db,
                parquet_root=str(tmp_path / "out"), output_root=str(tmp_path / "kpi"),
                report_path=str(tmp_path / "report" / "analysis_summary.md"))
    first = {(r.layer, r.name): r.row_count for r in jobs.warehouse_refresh(spark, **args).collect()}
    second = {(r.layer, r.name): r.row_count for r in jobs.warehouse_refresh(spark, **args).collect()}
    assert first == second and len(first) == 25
    for t in RAW_TABLES:
        assert first[("raw", RAW_TABLE_NAMES[t])] == read_raw(spark, root, t).count()
    counts = {r.table_name: r.row_count for r in runners.table_counts(spark, root).collect()}
    assert {n: first[("star", n)] for n in counts} == counts
    assert os.path.isfile(args["report_path"])
    report = [r.value for r in spark.read.text(args["report_path"]).collect()]
    assert not any("| nu" in x for x in report)
    assert report[0].startswith("# ") and sum(1 for x in report if x.startswith("## ")) == 7
    kpi = read_parquet(spark, str(tmp_path / "kpi" / "revenue_per_region" / "data.parquet"))
    assert_same_rows(kpi.collect(), runners.revenue_per_region(spark, root).collect())


def test_star_build_requires_every_raw_table(spark, tmp_path):
    db = _db(spark, tmp_path, "partial")
    write_managed_table(read_raw(spark, data_root("sf0.001"), "stores"), "raw_stores", db)
    with pytest.raises(MissingTablesError) as err:
        jobs.build_star_schema(spark, db, db, str(tmp_path / "out"))
    assert "raw_stores" not in err.value.missing and len(err.value.missing) == 7
    assert not os.path.exists(tmp_path / "out")


def test_quarantine_tables_partition_the_input(spark, tmp_path):
    db = _db(spark, tmp_path, "quarantine")
    raw = {t: read_raw(spark, data_root("odd"), t) for t in ("retail_orders", "customers", "stores")}
    result = jobs.quarantine_orders(spark, raw["retail_orders"], raw["customers"], raw["stores"], db)
    clean = spark.table(f"{db}.orders_clean")
    held = spark.table(f"{db}.orders_quarantine")
    assert clean.columns == raw["retail_orders"].columns
    assert_same_rows(
        clean.unionByName(held.select(*raw["retail_orders"].columns)).collect(), raw["retail_orders"].collect()
    )
    assert held.where("size(reasons) = 0").count() == 0
    assert result.count() == raw["retail_orders"].count()


@pytest.mark.parametrize("name,sql", [
    ("catalog_table_scan", jobs.CATALOG_TABLE_SCAN_SQL),
    ("build_star_schema", jobs.BUILD_STAR_SCHEMA_SQL),
    ("publish_kpis", jobs.PUBLISH_KPIS_SQL),
])
def test_job_counts_match_sql(spark, name, sql):
    root = data_root("sf0.01")
    assert_same_rows(getattr(runners, name)(spark, root).collect(), duck_for(root).execute(sql).fetchall())


def test_report_has_the_expected_number_of_lines(spark):
    root = data_root("sf0.01")
    lines = runners.summary_report(spark, root).count()
    (expected,) = duck_for(root).execute(jobs.REPORT_LINES_SQL).fetchone()
    assert lines == expected


def test_ingest_fails_naming_a_missing_file_before_writing(spark, tmp_path):
    root = data_root("sf0.001")
    csv_root = str(tmp_path / "raw_data")
    for t in RAW_TABLES:
        if t != "payments":
            write_csv(read_raw(spark, root, t), jobs.raw_csv_path(csv_root, t))
    db = _db(spark, tmp_path, "ingest_missing")
    with pytest.raises(FileNotFoundError, match="payments.csv"):
        jobs.ingest_raw_layer(spark, csv_root, db, str(tmp_path / "ingested"))
    assert not os.path.exists(tmp_path / "ingested")
    assert not spark.catalog.tableExists(f"{db}.raw_stores")


def test_raw_tables_are_written_side_by_side(spark, tmp_path, monkeypatch):
    for t in RAW_TABLES:
        write_csv(spark.createDataFrame([], raw_schema(t)), jobs.raw_csv_path(str(tmp_path), t))
    # Each export waits until another one has begun.
    both = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(jobs, "write_parquet", lambda *args: both.wait() is None or write_parquet(*args))
    counts = jobs.ingest_raw_layer(spark, str(tmp_path), _db(spark, tmp_path, "together"), str(tmp_path / "ingested")).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [(RAW_TABLE_NAMES[t], 0) for t in RAW_TABLES]
    assert sorted(os.listdir(tmp_path / "ingested")) == sorted(RAW_TABLE_NAMES[t] for t in RAW_TABLES)


def test_no_job_starts_after_an_error(spark):
    started = []

    def job(name):
        started.append(name)
        if name == 0:
            raise ValueError("stopped")
        time.sleep(0.5)

    with pytest.raises(ValueError, match="stopped"):
        run_together(spark, {name: partial(job, name) for name in range(40)})
    assert len(started) < 40


def test_publish_replaces_earlier_kpi_folders(spark, tmp_path):
    root = data_root("sf0.001")
    csv_root = str(tmp_path / "raw_data")
    for t in RAW_TABLES:
        write_csv(read_raw(spark, root, t), jobs.raw_csv_path(csv_root, t))
    raw_db, star_db = _db(spark, tmp_path, "kraw"), _db(spark, tmp_path, "kstar")
    jobs.ingest_raw_layer(spark, csv_root, raw_db, str(tmp_path / "ingested")).collect()
    jobs.build_star_schema(spark, raw_db, star_db, str(tmp_path / "cleaned")).collect()
    output = str(tmp_path / "kpi")
    stale = str(tmp_path / "kpi" / "aov" / "data.parquet")
    write_parquet(spark.range(50).withColumnRenamed("id", "stale"), stale)
    counts = {r.kpi_name: r.row_count for r in jobs.publish_kpis(spark, star_db, output).collect()}
    assert len(counts) == 9 and counts["aov"] == 1
    assert read_parquet(spark, stale).columns == ["distinct_orders", "total_revenue", "average_order_value"]
    again = {r.kpi_name: r.row_count for r in jobs.publish_kpis(spark, star_db, output).collect()}
    assert again == counts
