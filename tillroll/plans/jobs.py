"""The warehouse's layer jobs.

ingest_raw_layer    raw CSV files -> raw catalog tables + Parquet copies
build_star_schema   raw tables -> four dimensions and three facts (table + Parquet)
publish_kpis        star tables -> nine KPI Parquet folders
summary_report      star tables -> Markdown report of seven tables
warehouse_refresh   all four, in order, each checking its inputs first

Every output is replaced, never appended, so a rerun or a run restarted
after a stop ends with the same outputs.  Each dataset is computed once:
the Parquet copy is exported from the written table, not recomputed.
Jobs return a small DataFrame of what they wrote and row counts read back
from the written data.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import kpis, summaries
from tillroll.plans.report import render_report, write_report
from tillroll.session import run_together
from tillroll.sources.catalog import qualified, read_tables, require_tables, row_counts, write_managed_table
from tillroll.sources.csv import read_csv_table
from tillroll.sources.parquet import kpi_path, read_parquet, write_parquet
from tillroll.sources.schemas import RAW_TABLE_NAMES, RAW_TABLES
from tillroll.sources.tables import RawTables
from tillroll.star import StarSchema

STAR_TABLES = summaries.STAR_TABLE_ORDER
KPI_NAMES = (
    "top_products_by_revenue", "top_customers_by_spending", "top_stores", "repeat_customer_percent",
    "clv", "aov", "monthly_active_customers", "revenue_per_store", "revenue_per_region",
)
REPORT_NAME = "analysis_summary"


def raw_csv_path(csv_root: str, table: str) -> str:
    """Where raw table `table` is expected as CSV: <csv_root>/<table>.csv."""
    return f"{csv_root.rstrip('/')}/{table}.csv"


def _store(df: DataFrame, name: str, database: str | None, parquet_root: str) -> DataFrame:
    """Write `df` once as a managed table, export that table to Parquet, and return the table."""
    spark = df.sparkSession
    write_managed_table(df, name, database)
    table = spark.table(qualified(database, name))
    write_parquet(table, f"{parquet_root.rstrip('/')}/{name}")
    return table


def _store_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: str | None, parquet_root: str
) -> dict[str, DataFrame]:
    """Store several tables, none of which reads another, side by side."""
    return run_together(spark, {name: partial(_store, df, name, database, parquet_root) for name, df in tables.items()})


def ingest_raw_layer(
    spark: SparkSession, csv_root: str, database: str | None, parquet_root: str
) -> DataFrame:
    """Load the eight raw CSV files into raw tables and Parquet copies.

    Every file is checked before anything is written: a missing file raises
    FileNotFoundError naming its path.  Returns (table_name, row_count).
    """
    scans = {t: read_csv_table(spark, raw_csv_path(csv_root, t), t) for t in RAW_TABLES}
    return row_counts(_store_all(spark, {RAW_TABLE_NAMES[t]: df for t, df in scans.items()}, database, parquet_root))


def build_star_schema(
    spark: SparkSession, raw_database: str | None, database: str | None, parquet_root: str
) -> DataFrame:
    """Build the seven star tables from the raw catalog tables and write each as table and Parquet.

    All eight raw tables must exist (raw inventory is required though no
    star table reads it); one error names every missing table.
    Returns (table_name, row_count).
    """
    require_tables(spark, [RAW_TABLE_NAMES[t] for t in RAW_TABLES], raw_database)
    star = StarSchema(RawTables.from_catalog(spark, raw_database))
    return row_counts(_store_all(spark, star.tables(), database, parquet_root))


def kpi_results(
    star: Mapping[str, DataFrame], spending: DataFrame | None = None, per_store: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The nine KPI DataFrames over the star tables.

    `spending` and `per_store` may pass in the shared per-customer and
    per-store aggregates, so that the KPIs built on them reuse one result.
    """
    fo, foi = star["fact_orders"], star["fact_order_items"]
    dc, dp, ds = star["dim_customers"], star["dim_products"], star["dim_stores"]
    return {
        "top_products_by_revenue": kpis.top_products_by_revenue(foi, dp),
        "top_customers_by_spending": kpis.top_customers_by_spending(fo, dc, spending),
        "top_stores": kpis.top_stores(fo, ds, per_store),
        "repeat_customer_percent": kpis.repeat_customer_percent(fo),
        "clv": kpis.clv(fo, dc, spending),
        "aov": kpis.aov(fo),
        "monthly_active_customers": kpis.monthly_active_customers(fo),
        "revenue_per_store": kpis.revenue_per_store(fo, ds, per_store),
        "revenue_per_region": kpis.revenue_per_region(fo, ds, per_store),
    }


def publish_kpis(spark: SparkSession, database: str | None, output_root: str) -> DataFrame:
    """Write the nine KPIs to <output_root>/<kpi>/data.parquet from the star tables.

    All seven star tables must exist; one error names every missing one.
    Returns (kpi_name, row_count) read back from the written folders.
    """
    star = read_tables(spark, STAR_TABLES, database)
    # Two KPIs share the per-customer aggregate and three the per-store one:
    # each is computed once and kept while the KPIs are written.
    spending = kpis.customer_spending(star["fact_orders"]).persist()
    per_store = kpis.store_revenue(star["fact_orders"]).persist()
    try:
        results = kpi_results(star, spending, per_store)
        run_together(spark, {
            name: partial(write_parquet, df, kpi_path(output_root, name)) for name, df in results.items()
        })
    finally:
        spending.unpersist()
        per_store.unpersist()
    return row_counts({name: read_parquet(spark, kpi_path(output_root, name)) for name in results}, label="kpi_name")


def _asc(c: str):
    return F.col(c).asc_nulls_first()


def report_lines(star: Mapping[str, DataFrame]) -> DataFrame:
    """The report's lines: table counts and six business summaries."""
    fo, foi, dc = star["fact_orders"], star["fact_order_items"], star["dim_customers"]
    sections = [
        ("Rows per star table", summaries.table_counts(dict(star)),
         [F.array_position(F.array(*[F.lit(t) for t in STAR_TABLES]), F.col("table_name"))]),
        ("Orders by status", summaries.order_status_summary(fo),
         [F.col("order_count").desc(), _asc("order_status")]),
        ("Sales per channel", summaries.revenue_by_channel(fo),
         [F.col("total_amount").desc_nulls_last(), _asc("order_channel")]),
        ("Best-selling products", summaries.top_n_products(foi, 10),
         [F.col("revenue").desc_nulls_last(), _asc("product_id")]),
        ("Customers by type and activity", summaries.customer_summary(dc),
         [F.col("customer_count").desc(), _asc("customer_type"), _asc("is_active")]),
        ("Orders month by month", summaries.monthly_order_trend(fo), [_asc("year"), _asc("month")]),
        ("Orders by payment state", summaries.payment_status_summary(fo),
         [F.col("orders").desc(), _asc("payment_status")]),
    ]
    return render_report(sections)


def summary_report(spark: SparkSession, database: str | None, report_path: str | None = None) -> DataFrame:
    """Render the report from the star tables; write it as text when `report_path` is given.

    Returns (line_no, line).
    """
    star = read_tables(spark, STAR_TABLES, database)
    lines = report_lines(star)
    if report_path is None:
        return lines
    write_report(lines, report_path)
    return spark.read.text(report_path).select(F.col("value").alias("line"))


def warehouse_refresh(
    spark: SparkSession,
    csv_root: str,
    raw_database: str,
    star_database: str,
    parquet_root: str,
    output_root: str,
    report_path: str,
) -> DataFrame:
    """Run ingest, star schema, KPIs and report in order; returns (layer, name, row_count).

    Every stage overwrites its outputs and validates its inputs before it
    writes, so running again after a stop at any point converges to the
    outputs of one clean run.
    """
    raw = ingest_raw_layer(spark, csv_root, raw_database, f"{parquet_root}/ingested")
    star = build_star_schema(spark, raw_database, star_database, f"{parquet_root}/cleaned")
    kpi = publish_kpis(spark, star_database, output_root)
    summary_report(spark, star_database, report_path)
    report = spark.read.text(report_path).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(REPORT_NAME).alias("name"), "row_count"
    )
    return (
        raw.select(F.lit("raw").alias("layer"), F.col("table_name").alias("name"), "row_count")
        .unionByName(star.select(F.lit("star").alias("layer"), F.col("table_name").alias("name"), "row_count"))
        .unionByName(kpi.select(F.lit("kpi").alias("layer"), F.col("kpi_name").alias("name"), "row_count"))
        .unionByName(report.select(F.lit("report").alias("layer"), "name", "row_count"))
    )


def quarantine_orders(
    spark: SparkSession,
    orders: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    database: str | None,
    clean_table: str = "orders_clean",
    quarantine_table: str = "orders_quarantine",
) -> DataFrame:
    """Write order rows that pass every rule to `clean_table` and the rest, with
    their reasons, to `quarantine_table`; both are replaced on every run.

    The rule check runs once and is checkpointed, so both writes read the
    same marked rows.  Returns (order_id, reasons, is_valid) for every input
    row, read back from the two tables: clean rows have no reasons.
    """
    from tillroll.operators.quality import quarantine_invalid_orders
    from tillroll.session import shared_dir

    shared_dir(spark)
    marked = quarantine_invalid_orders(orders, customers, stores).checkpoint(eager=True)
    write_managed_table(marked.where("is_valid").select(*orders.columns), clean_table, database)
    write_managed_table(marked.where("NOT is_valid").drop("is_valid"), quarantine_table, database)
    clean = spark.table(qualified(database, clean_table)).select(
        "order_id", F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("is_valid")
    )
    held = spark.table(qualified(database, quarantine_table)).select(
        "order_id", "reasons", F.lit(False).alias("is_valid")
    )
    return clean.unionByName(held)


# DuckDB statements over the raw tables giving each job's row counts.
def _raw_counts_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{RAW_TABLE_NAMES[t]}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES
    )


def _kpi_counts_sql() -> str:
    from tillroll.operators import kpis as k

    statements = {
        "top_products_by_revenue": k.TOP_PRODUCTS_BY_REVENUE_SQL,
        "top_customers_by_spending": k.TOP_CUSTOMERS_BY_SPENDING_SQL,
        "top_stores": k.TOP_STORES_SQL,
        "repeat_customer_percent": k.REPEAT_CUSTOMER_PERCENT_SQL,
        "clv": k.CLV_SQL,
        "aov": k.AOV_SQL,
        "monthly_active_customers": k.MONTHLY_ACTIVE_CUSTOMERS_SQL,
        "revenue_per_store": k.REVENUE_PER_STORE_SQL,
        "revenue_per_region": k.REVENUE_PER_REGION_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS kpi_name, count(*) AS row_count FROM ({sql}) q{i}"
        for i, (name, sql) in enumerate(statements.items())
    )


CATALOG_TABLE_SCAN_SQL = _raw_counts_sql()
BUILD_STAR_SCHEMA_SQL = summaries.TABLE_COUNTS_SQL
PUBLISH_KPIS_SQL = _kpi_counts_sql()


def _report_lines_sql() -> str:
    """Lines of the report: a title, then per section a blank line, a title, a header, a separator and its rows."""
    from tillroll.operators import summaries as s

    sections = [
        s.TABLE_COUNTS_SQL, s.ORDER_STATUS_SUMMARY_SQL, s.REVENUE_BY_CHANNEL_SQL, s.TOP_N_PRODUCTS_SQL,
        s.CUSTOMER_SUMMARY_SQL, s.MONTHLY_ORDER_TREND_SQL, s.PAYMENT_STATUS_SUMMARY_SQL,
    ]
    rows = " + ".join(f"(SELECT count(*) FROM ({sql}) r{i})" for i, sql in enumerate(sections))
    return f"SELECT 1 + {4 * len(sections)} + {rows} AS row_count"


REPORT_LINES_SQL = _report_lines_sql()
