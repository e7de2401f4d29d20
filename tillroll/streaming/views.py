"""Streaming views kept up to date from the order, payment and clickstream streams.

Every view is started with the available-now trigger: it processes what has
arrived, in as many micro-batches as the source yields, and stops; starting
it again with the same checkpoint resumes exactly after the last committed
batch.  Keyed results are written through a changelog (see changelog.py),
so replayed batches never double count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import lower_trim
from tillroll.operators.facts import fact_clickstream
from tillroll.streaming.changelog import changelog_writer, read_latest
from tillroll.streaming.source import LATE_EVENT_DELAY, run_available

WINDOW = "10 minutes"
SESSION_GAP_SECONDS = 30 * 60


@dataclass
class StreamPaths:
    """Where a streaming view keeps its progress and its result."""

    checkpoint: str
    output: str


def start_changelog(df: DataFrame, paths: StreamPaths, mode: str = "update"):
    """Start writing a keyed result's updates to its changelog, for all input that has arrived."""
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(changelog_writer(paths.output))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Clickstream ingest -----------------------------------------------------------------

def ingest_clickstream(events: DataFrame, paths: StreamPaths) -> None:
    """Append cleaned events (as fact_clickstream) to a Parquet event table, exactly once.

    The file sink records committed batches next to the data, so a restart
    from the checkpoint neither loses nor rewrites events.
    """
    query = (
        fact_clickstream(events)
        .writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def ingested_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.output)


# Windowed event counts ---------------------------------------------------------------

def _deduplicated_events(events: DataFrame) -> DataFrame:
    """Events with a time, each event_id once, with state kept for late arrivals."""
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .withWatermark("event_timestamp", LATE_EVENT_DELAY)
        .dropDuplicatesWithinWatermark(["event_id"])
    )


def update_event_counts(events: DataFrame, paths: StreamPaths) -> None:
    """Maintain events per (10-minute window, event type, session).

    Counting per session keeps the distinct-session figure exact: the final
    view counts the session rows of each window.
    """
    per_session = (
        _deduplicated_events(events)
        .groupBy(F.window("event_timestamp", WINDOW), "event_type", "session_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "event_type",
            "session_id",
            "events",
        )
    )
    run_available(start_changelog(per_session, paths))


def event_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    sessions = read_latest(spark, paths.output, ["window_start", "event_type", "session_id"])
    return sessions.groupBy("window_start", "window_end", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("distinct_sessions"),
    ).select("window_start", "window_end", "event_type", "events", "distinct_sessions")


# Session windows --------------------------------------------------------------------

def session_pieces(events: DataFrame) -> DataFrame:
    """First and last event, events and purchases of each customer in every half hour.

    Events in one half hour are less than the gap apart, so a piece is never
    split between sessions, whatever arrives later.
    """
    return (
        _deduplicated_events(events.where(F.col("customer_id").isNotNull()))
        .groupBy("customer_id", F.window("event_timestamp", f"{SESSION_GAP_SECONDS} seconds"))
        .agg(
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.lower("event_type") == "purchase").alias("purchases"),
        )
        .select("customer_id", F.col("window.start").alias("half_hour"), "first_event", "last_event", "events", "purchases")
    )


def update_session_windows(events: DataFrame, paths: StreamPaths) -> None:
    """Maintain what each customer's activity sessions (30-minute inactivity gap) are made of.

    A customer with very many events is spread over tasks by half hours;
    session_windows joins them, also where a late event bridges a gap.
    """
    run_available(start_changelog(session_pieces(events), paths))


def session_windows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    pieces = read_latest(spark, paths.output, ["customer_id", "half_hour"])
    in_order = Window.partitionBy("customer_id").orderBy("half_hour")
    gap = F.unix_micros("first_event") - F.unix_micros(F.lag("last_event").over(in_order))
    sessions = (
        pieces.withColumn("starts", F.coalesce(gap > SESSION_GAP_SECONDS * 1_000_000, F.lit(True)).cast("int"))
        .withColumn("session", F.sum("starts").over(in_order))
        .groupBy("customer_id", "session")
        .agg(
            F.min("first_event").alias("session_start"), F.max("last_event").alias("session_end"),
            F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
        )
    )
    return sessions.drop("session")


# Orders ---------------------------------------------------------------------------

def update_daily_order_revenue(orders: DataFrame, paths: StreamPaths) -> None:
    """Maintain distinct orders and revenue per (order_date, order_channel).

    Each order_id counts once across all batches: its first arrival is kept
    in the deduplication state, partitioned by order_id over the cluster.
    """
    daily = (
        orders.dropDuplicates(["order_id"])
        .groupBy("order_date", "order_channel")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    run_available(start_changelog(daily, paths))


def daily_order_revenue(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.output, ["order_date", "order_channel"])


def update_monthly_active_customers(orders: DataFrame, paths: StreamPaths) -> None:
    """Maintain exact distinct ordering customers per month."""
    months = orders.select(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"), "customer_id"
    )
    active = (
        months.dropDuplicates(["order_year", "order_month", "customer_id"])
        .groupBy("order_year", "order_month")
        .agg(F.count("customer_id").alias("active_customers"))
    )
    run_available(start_changelog(active, paths))


def monthly_active_customers(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.output, ["order_year", "order_month"])


# Payments -------------------------------------------------------------------------

def update_payment_status(payments: DataFrame, paths: StreamPaths) -> None:
    """Maintain each order's latest payment attempt, attempt count and success flag.

    The latest attempt is the greatest (has a time, payment_timestamp,
    payment_id), so a late message with an earlier time never replaces a
    later one, and a replayed copy is dropped by payment_id first.
    """
    latest = F.max(
        F.struct(
            F.col("payment_timestamp").isNotNull().alias("has_time"),
            F.col("payment_timestamp").alias("ts"),
            F.col("payment_id").alias("id"),
            F.col("payment_status").alias("status"),
        )
    )
    per_order = (
        payments.dropDuplicates(["payment_id"])
        .groupBy("order_id")
        .agg(
            latest.alias("_latest"),
            F.count(F.lit(1)).alias("attempts"),
            F.max(lower_trim("payment_status") == "success").alias("ever_succeeded"),
        )
        .select(
            "order_id",
            F.col("_latest.id").alias("latest_payment_id"),
            F.col("_latest.status").alias("latest_status"),
            "attempts",
            F.coalesce("ever_succeeded", F.lit(False)).alias("ever_succeeded"),
        )
    )
    run_available(start_changelog(per_order, paths))


def payment_status(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.output, ["order_id"])


# DuckDB statements over the raw tables giving each view's final result.
def _clickstream_ingest_sql() -> str:
    from tillroll.operators.facts import FACT_CLICKSTREAM_SQL

    return FACT_CLICKSTREAM_SQL


STREAMING_CLICKSTREAM_INGEST_SQL = _clickstream_ingest_sql()

STREAMING_EVENT_COUNTS_WINDOWED_SQL = """
WITH e AS (SELECT * FROM clickstream WHERE event_timestamp IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp) = 1)
SELECT timezone('UTC', time_bucket(INTERVAL 10 MINUTE, event_timestamp)) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 10 MINUTE, event_timestamp)) + INTERVAL 10 MINUTE AS window_end,
       event_type, count(*) AS events, count(DISTINCT session_id) AS distinct_sessions
FROM e GROUP BY 1, 2, 3
"""

STREAMING_SESSION_WINDOWS_SQL = """
WITH e AS (SELECT * FROM clickstream WHERE event_timestamp IS NOT NULL AND customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp) = 1),
g AS (SELECT *, CASE WHEN epoch(event_timestamp) - epoch(lag(event_timestamp) OVER w) <= 1800 THEN 0 ELSE 1 END AS s
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, event_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY event_timestamp, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM g)
SELECT customer_id, timezone('UTC', min(event_timestamp)) AS session_start,
       timezone('UTC', max(event_timestamp)) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE lower(event_type) = 'purchase') AS purchases
FROM n GROUP BY customer_id, k
"""

STREAMING_DAILY_ORDER_REVENUE_SQL = """
WITH o AS (SELECT * FROM retail_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp) = 1)
SELECT order_date, order_channel, count(*) AS orders, sum(total_amount) AS revenue
FROM o GROUP BY order_date, order_channel
"""

STREAMING_MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(DISTINCT customer_id) AS active_customers
FROM retail_orders GROUP BY 1, 2
"""

STREAMING_PAYMENT_STATUS_SQL = """
WITH p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_timestamp) = 1)
SELECT order_id,
       arg_max(payment_id, (payment_timestamp IS NOT NULL, payment_timestamp, payment_id)) AS latest_payment_id,
       arg_max(payment_status, (payment_timestamp IS NOT NULL, payment_timestamp, payment_id)) AS latest_status,
       count(*) AS attempts, coalesce(bool_or(lower(trim(payment_status, ' ')) = 'success'), false) AS ever_succeeded
FROM p GROUP BY order_id
"""
