"""Clickstream analytics: sessions, funnels, traffic and rebuilt sessions.

Rows repeating an event_id are copies of one delivery and count once;
event types are compared lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.text import lower_trim

SESSION_GAP_SECONDS = 30 * 60


def events_once(clickstream: DataFrame, *columns: str) -> DataFrame:
    """One row per event_id, restricted to `columns` (event_id always included)."""
    cols = list(dict.fromkeys(["event_id", *columns]))
    return clickstream.select(*cols).distinct()


def _is_type(name: str):
    return F.lower(F.col("event_type")) == name


def session_summary(clickstream: DataFrame) -> DataFrame:
    """One row per session: length, time span, products seen and conversion.

    Events are summed per (session, product) first; the session step then
    counts distinct products from those rows without a second distinct pass.
    """
    once = events_once(clickstream, "session_id", "customer_id", "event_type", "product_id", "event_timestamp")
    per_product = once.groupBy("session_id", "product_id").agg(
        F.count(F.lit(1)).alias("_events"),
        F.min("customer_id").alias("_customer"),
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        F.count_if(_is_type("view")).alias("_views"),
        F.count_if(_is_type("add_to_cart")).alias("_carts"),
        F.count_if(_is_type("purchase")).alias("_purchases"),
    )
    sessions = per_product.groupBy("session_id").agg(
        F.min("_customer").alias("customer_id"),
        F.sum("_events").cast("bigint").alias("events"),
        F.min("_first").alias("first_event"),
        F.max("_last").alias("last_event"),
        F.count("product_id").alias("distinct_products"),
        F.sum("_views").cast("bigint").alias("views"),
        F.sum("_carts").cast("bigint").alias("cart_adds"),
        F.sum("_purchases").cast("bigint").alias("purchases"),
    )
    return sessions.select(
        "session_id", "customer_id", "events", "first_event", "last_event",
        (F.unix_seconds("last_event") - F.unix_seconds("first_event")).alias("duration_seconds"),
        "distinct_products", "views", "cart_adds", "purchases",
        (F.col("purchases") > 0).alias("converted"),
    )


def conversion_funnel(clickstream: DataFrame) -> DataFrame:
    """Daily sessions reaching view, cart, checkout and purchase (in any order)."""
    once = events_once(clickstream, "session_id", "event_type", "event_timestamp")
    sessions = once.groupBy("session_id").agg(
        F.min("event_timestamp").alias("_start"),
        F.max(_is_type("view")).alias("_v"),
        F.max(_is_type("add_to_cart")).alias("_c"),
        F.max(_is_type("checkout")).alias("_k"),
        F.max(_is_type("purchase")).alias("_p"),
    )
    daily = (
        sessions.where(F.col("_start").isNotNull())
        .groupBy(utc_date("_start").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("_v").alias("viewed"),
            F.count_if("_c").alias("carted"),
            F.count_if("_k").alias("checked_out"),
            F.count_if("_p").alias("purchased"),
        )
    )
    return daily.withColumn(
        "view_to_purchase_rate", F.try_divide(F.col("purchased").cast("double"), F.col("viewed"))
    )


def referrer_conversion(clickstream: DataFrame) -> DataFrame:
    """Sessions, purchasing sessions, conversion rate and known customers per traffic source."""
    once = events_once(clickstream, "session_id", "customer_id", "event_type", "referrer_source")
    # One row per session and customer; a session's source and purchase come from all of its rows.
    pairs = once.groupBy("session_id", "customer_id").agg(
        F.min(lower_trim("referrer_source")).alias("_r"), F.max(_is_type("purchase")).alias("_p")
    )
    session = Window.partitionBy("session_id")
    first = F.row_number().over(session.orderBy("customer_id")) == 1
    visits = pairs.select(
        "customer_id",
        F.min("_r").over(session).alias("referrer"),
        first.cast("int").alias("s"),
        (first & F.max("_p").over(session)).cast("int").alias("p"),
    )
    per_customer = visits.groupBy("referrer", "customer_id").agg(F.sum("s").alias("s"), F.sum("p").alias("p"))
    return per_customer.groupBy("referrer").agg(
        F.sum("s").alias("sessions"),
        F.sum("p").alias("purchasing_sessions"),
        (F.sum("p") / F.sum("s")).alias("conversion_rate"),
        F.count("customer_id").alias("known_customers"),
    ).where("sessions > 0")


def product_view_to_purchase(clickstream: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Views and viewers against distinct orders and units sold, per product."""
    views = (
        events_once(clickstream, "product_id", "customer_id", "event_type")
        .where(F.col("product_id").isNotNull() & _is_type("view"))
        .groupBy("product_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("product_id")
        .agg(F.sum("_n").cast("bigint").alias("views"), F.count("customer_id").alias("viewers"))
    )
    sales = (
        fact_order_items.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "order_id")
        .agg(F.sum("quantity").alias("_units"))
        .groupBy("product_id")
        .agg(F.count("order_id").alias("orders"), F.sum("_units").cast("bigint").alias("units"))
    )
    joined = views.join(sales, "product_id", "full")
    v = F.coalesce("views", F.lit(0)).cast("bigint")
    o = F.coalesce("orders", F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        v.alias("views"),
        F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
        o.alias("orders"),
        "units",
        F.when(v > 0, F.lit(1000.0) * o / v).alias("orders_per_1000_views"),
    )


def daily_traffic_by_device(fact_clickstream: DataFrame) -> DataFrame:
    """Events, sessions and known visitors per (event_date, device_type, event_type).

    Events are first counted per (day, device, type, session, customer),
    about one row per session, and the distinct counts run on those rows.
    """
    keys = ["event_date", "device_type", "event_type"]
    per_session = (
        fact_clickstream.where(F.col("event_date").isNotNull())
        .groupBy(*keys, "session_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_session.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("customer_id").alias("customers"),
    )


def sessionize_by_inactivity(clickstream: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Rebuild each customer's sessions with an inactivity gap.

    A session starts at a customer's first event and at every event more than
    `gap_seconds` after the previous one (events ordered by time, then id).

    One customer may hold a large share of the events, so the events are
    split by (customer, UTC day).  A window per (customer, day) finds the
    session starts inside the day and a per-day summary (first and last
    time, starts inside the day, latest start) is taken from the same rows.
    A small window over one row per (customer, day) then decides whether each
    day's first event starts a session and carries the session count and
    the latest start across day edges.  The events are exchanged once by
    (customer, day); only day summaries move after that.
    """
    once = events_once(clickstream, "customer_id", "event_timestamp", "session_id").where(
        F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    rows = once.select(
        "event_id", "customer_id", "event_timestamp", "session_id",
        utc_date("event_timestamp").alias("_day"),
        F.unix_seconds("event_timestamp").alias("_t"),
    ).where(F.col("_day").isNotNull())  # Stated here, so that both uses of the rows share one scan.
    in_day = Window.partitionBy("customer_id", "_day").orderBy("event_timestamp", "event_id")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap_start = (F.col("_t") - F.lag("_t").over(in_day)) > F.lit(gap_seconds)
    local = rows.withColumn("_gap_start", gap_start).select(
        "*",
        F.coalesce(F.sum(F.col("_gap_start").cast("int")).over(so_far), F.lit(0)).alias("_starts_so_far"),
        F.max(F.when(F.col("_gap_start"), F.col("event_timestamp"))).over(so_far).alias("_latest_start"),
    )
    per_day = local.groupBy("customer_id", "_day").agg(
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        F.count_if("_gap_start").alias("_inner_starts"),
        F.max(F.when(F.col("_gap_start"), F.col("event_timestamp"))).alias("_inner_latest"),
    )
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(by_day)
    days = per_day.withColumn(
        "_first_starts",
        prev_last.isNull() | ((F.unix_seconds("_first") - F.unix_seconds(prev_last)) > F.lit(gap_seconds)),
    ).select(
        "customer_id", "_day", "_first", "_first_starts",
        (F.col("_inner_starts") + F.col("_first_starts").cast("int")).alias("_day_starts"),
        F.greatest(F.col("_inner_latest"), F.when(F.col("_first_starts"), F.col("_first"))).alias("_day_latest"),
    )
    edges = days.select(
        "customer_id", "_day", "_first", "_first_starts",
        F.coalesce(F.sum("_day_starts").over(earlier), F.lit(0)).alias("_starts_before"),
        F.max("_day_latest").over(earlier).alias("_latest_before"),
    )
    joined = local.join(edges, ["customer_id", "_day"])
    return joined.select(
        "event_id",
        "customer_id",
        (F.col("_starts_before") + F.col("_first_starts").cast("int") + F.col("_starts_so_far")).cast("int").alias(
            "session_seq"
        ),
        F.greatest(
            F.col("_latest_before"), F.when(F.col("_first_starts"), F.col("_first")), F.col("_latest_start")
        ).alias("session_start"),
        F.col("session_id").alias("source_session_id"),
    )


_EVENTS_ONCE = (
    "events_once AS (SELECT * FROM clickstream "
    "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp) = 1)"
)

# DuckDB statements over the raw tables for the clickstream analytics.
SESSION_SUMMARY_SQL = f"""
WITH {_EVENTS_ONCE}
SELECT session_id, min(customer_id) AS customer_id, count(*) AS events,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       CAST(epoch(max(event_timestamp)) - epoch(min(event_timestamp)) AS BIGINT) AS duration_seconds,
       count(DISTINCT product_id) AS distinct_products,
       count(*) FILTER (WHERE lower(event_type) = 'view') AS views,
       count(*) FILTER (WHERE lower(event_type) = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE lower(event_type) = 'purchase') AS purchases,
       count(*) FILTER (WHERE lower(event_type) = 'purchase') > 0 AS converted
FROM events_once GROUP BY session_id
"""

CONVERSION_FUNNEL_SQL = f"""
WITH {_EVENTS_ONCE},
s AS (SELECT session_id, min(event_timestamp) AS start,
             bool_or(lower(event_type) = 'view') AS v, bool_or(lower(event_type) = 'add_to_cart') AS c,
             bool_or(lower(event_type) = 'checkout') AS k, bool_or(lower(event_type) = 'purchase') AS p
      FROM events_once GROUP BY session_id)
SELECT CAST(timezone('UTC', start) AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE v) AS viewed, count(*) FILTER (WHERE c) AS carted,
       count(*) FILTER (WHERE k) AS checked_out, count(*) FILTER (WHERE p) AS purchased,
       count(*) FILTER (WHERE p) / NULLIF(count(*) FILTER (WHERE v), 0) AS view_to_purchase_rate
FROM s WHERE start IS NOT NULL GROUP BY 1
"""

REFERRER_CONVERSION_SQL = f"""
WITH {_EVENTS_ONCE},
s AS (SELECT session_id, min(lower(trim(referrer_source, ' '))) AS referrer,
             bool_or(lower(event_type) = 'purchase') AS p FROM events_once GROUP BY session_id)
SELECT s.referrer, count(DISTINCT s.session_id) AS sessions,
       count(DISTINCT s.session_id) FILTER (WHERE s.p) AS purchasing_sessions,
       count(DISTINCT s.session_id) FILTER (WHERE s.p) / count(DISTINCT s.session_id) AS conversion_rate,
       count(DISTINCT e.customer_id) AS known_customers
FROM s JOIN events_once e ON e.session_id = s.session_id
GROUP BY s.referrer
"""


def _product_view_sql() -> str:
    from tillroll.operators.facts import FACT_ORDER_ITEMS_SQL

    return f"""
WITH {_EVENTS_ONCE}, fact_order_items AS ({FACT_ORDER_ITEMS_SQL}),
v AS (SELECT product_id, count(*) AS views, count(DISTINCT customer_id) AS viewers FROM events_once
      WHERE product_id IS NOT NULL AND lower(event_type) = 'view' GROUP BY product_id),
s AS (SELECT product_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units
      FROM fact_order_items WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT coalesce(v.product_id, s.product_id) AS product_id, coalesce(v.views, 0) AS views,
       coalesce(v.viewers, 0) AS viewers, coalesce(s.orders, 0) AS orders, s.units,
       1000.0 * coalesce(s.orders, 0) / NULLIF(coalesce(v.views, 0), 0) AS orders_per_1000_views
FROM v FULL JOIN s ON v.product_id = s.product_id
"""


def peak_concurrent_sessions(clickstream: DataFrame) -> DataFrame:
    """Per UTC date: sessions open on it, the most open at one instant, and the earliest such instant.

    Openings and closings are first summed per instant, then run up hour by
    hour, with each hour starting from what the hours before it left open.  No
    task sees more than the instants of one hour.
    """
    micros, day_length = F.unix_micros("event_timestamp"), 86_400_000_000
    sessions = clickstream.where("event_timestamp IS NOT NULL").groupBy("session_id").agg(
        F.min(micros).alias("start"), F.max(micros).alias("end"))
    day = lambda t: F.floor(F.col(t) / day_length)
    daily = sessions.withColumn("day", F.explode(F.sequence(day("start"), day("end"))))
    opening = F.struct(F.greatest("start", F.col("day") * day_length).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closing = F.when(day("end") == F.col("day"), F.struct(F.col("end").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    changes = daily.select("day", F.explode(F.array_compact(F.array(opening, closing))).alias("change"))
    instants = changes.groupBy("day", F.col("change.at").alias("at")).agg(
        F.sum("change.opened").alias("opened"), F.sum("change.closed").alias("closed"),
    ).withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    earlier_hours = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("day", "hour").agg(F.sum(F.col("opened") - F.col("closed")).alias("left")) \
        .select("day", "hour", F.coalesce(F.sum("left").over(earlier_hours), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("day", "hour").orderBy("at")
    # A session that closes at an instant is still open then.
    still_open = F.col("before") + F.sum(F.col("opened") - F.col("closed")).over(so_far) + F.col("closed")
    peak = F.max(F.struct(F.col("open"), (-F.col("at")).alias("at")))
    return instants.join(hours, ["day", "hour"]).withColumn("open", still_open).groupBy("day").agg(
        F.sum("opened").alias("sessions"), peak.alias("peak"),
    ).select(F.date_from_unix_date(F.col("day").cast("int")).alias("session_date"), "sessions",
             F.col("peak.open").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.at")).alias("peak_at"))


PRODUCT_VIEW_TO_PURCHASE_SQL = _product_view_sql()


def _daily_traffic_sql() -> str:
    from tillroll.operators.facts import FACT_CLICKSTREAM_SQL

    return f"""
SELECT event_date, device_type, event_type, count(*) AS events,
       count(DISTINCT session_id) AS sessions, count(DISTINCT customer_id) AS customers
FROM ({FACT_CLICKSTREAM_SQL}) f WHERE event_date IS NOT NULL
GROUP BY event_date, device_type, event_type
"""


DAILY_TRAFFIC_BY_DEVICE_SQL = _daily_traffic_sql()

SESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH {_EVENTS_ONCE},
e AS (SELECT event_id, customer_id, event_timestamp, session_id,
             CASE WHEN lag(event_timestamp) OVER w IS NULL
                    OR epoch(event_timestamp) - epoch(lag(event_timestamp) OVER w) > 1800 THEN 1 ELSE 0 END AS is_start
      FROM events_once WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, event_id)),
n AS (SELECT *, sum(is_start) OVER (PARTITION BY customer_id ORDER BY event_timestamp, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM e)
SELECT event_id, customer_id, CAST(seq AS INTEGER) AS session_seq,
       min(event_timestamp) OVER (PARTITION BY customer_id, seq) AS session_start,
       session_id AS source_session_id
FROM n
"""

PEAK_CONCURRENT_SESSIONS_SQL = """
WITH s AS (SELECT session_id, timezone('UTC', min(event_timestamp)) AS a, timezone('UTC', max(event_timestamp)) AS b
           FROM clickstream WHERE event_timestamp IS NOT NULL GROUP BY session_id),
d AS (SELECT CAST(unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS DATE) AS day, a, b FROM s),
c AS (SELECT day, greatest(a, CAST(day AS TIMESTAMP)) AS a, b FROM d),
o AS (SELECT x.day, x.a AS instant, (SELECT count(*) FROM c y WHERE y.day = x.day AND y.a <= x.a AND y.b >= x.a) AS n
      FROM (SELECT DISTINCT day, a FROM c) x)
SELECT o.day AS session_date, (SELECT count(*) FROM c WHERE c.day = o.day) AS sessions, max(n) AS peak_sessions,
       arg_max(instant, (n, -epoch_us(instant))) AS peak_at
FROM o GROUP BY o.day
"""
