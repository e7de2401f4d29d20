"""Site searches and campaign clicks, read from the parameters of page addresses.

Rows repeating an event_id or order_id are copies and count once.  Parameters
are taken out of the address before copies are removed, so that long
addresses are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import trim_white
from tillroll.operators.customers import orders_once

ATTRIBUTION_DAYS = 30
_DAY_MICROS = 86_400_000_000


def url_parameter(url: str, name: str) -> Column:
    """The first value of a parameter in an address as written; '' if it is absent or empty."""
    return F.regexp_extract(url, rf"[?&]{name}=([^&#\p{{IsWhite_Space}}]*)", 1)


def decoded(value: Column) -> Column:
    """A parameter's text: '+' is a space and percent-encoding is UTF-8, left as written if it is invalid."""
    spaced = F.translate(value, "+", " ")
    text = F.try_url_decode(spaced)
    # The decoder puts U+FFFD where the bytes are not UTF-8.
    broken = text.contains("�") & ~F.upper(value).contains("%EF%BF%BD") & ~value.contains("�")
    return F.when(text.isNull() | broken, spaced).otherwise(text)


def search_term_report(clickstream: DataFrame) -> DataFrame:
    """Per search term: searches, sessions, and sessions that then filled a cart or ended.

    Events are reduced to one row per (session, term) before a window over
    those few rows brings in the session's last event and last cart.
    """
    kind = F.lower("event_type")
    term = F.lower(trim_white(decoded(url_parameter("page_url", "q"))))
    events = clickstream.select(
        "event_id", "session_id", "event_timestamp",
        (kind == "add_to_cart").alias("cart"),
        F.when((kind == "search") & (term != ""), term).alias("term"),
    ).distinct()
    per_term = events.groupBy("session_id", "term").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_timestamp").alias("first"),
        F.max("event_timestamp").alias("last"),
        F.max(F.when(F.col("cart"), F.col("event_timestamp"))).alias("cart"),
    )
    session = Window.partitionBy("session_id")
    searches = per_term.select(
        "*", F.max("cart").over(session).alias("last_cart"), F.max("last").over(session).alias("session_end")
    ).where("term IS NOT NULL")
    known = F.col("session_id").isNotNull()
    return searches.groupBy("term").agg(
        F.sum("n").alias("searches"),
        F.count("session_id").alias("sessions"),
        F.count_if(known & (F.col("last_cart") > F.col("first"))).alias("carted_sessions"),
        F.count_if(known & (F.col("session_end") == F.col("last"))).alias("ended_sessions"),
    ).withColumn("cart_rate", F.try_divide(F.col("carted_sessions").cast("double"), F.col("sessions")))


def campaign_attribution(clickstream: DataFrame, orders: DataFrame, days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Touches, customers, credited orders and revenue per campaign; orders without a touch have a NULL campaign.

    An order is credited to its customer's latest campaign click in the
    `days` before it.  Time is cut into periods of that length, so the click
    lies in the order's period or the one before: clicks are put into both,
    and one window per (customer, period) finds the latest.  A customer with
    very many rows is thus spread over as many tasks as there are periods.
    """
    length = days * _DAY_MICROS
    campaign = url_parameter("page_url", "utm_campaign")
    touches = (
        clickstream.where(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull() & (campaign != ""))
        .select("event_id", "customer_id", F.unix_micros("event_timestamp").alias("at"), campaign.alias("campaign"))
        .distinct()
        .withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("period", F.floor(F.col("at") / F.lit(length)) + F.col("later"))
    )
    at = F.unix_micros("order_timestamp")
    # Orders that no click can match are spread over periods before any click.
    period = F.when(
        F.col("customer_id").isNotNull() & at.isNotNull(), F.floor(at / F.lit(length))
    ).otherwise(F.lit(-1_000_000) - F.pmod(F.crc32(F.col("order_id").cast("binary")), F.lit(100_000)))
    purchases = orders_once(orders, "customer_id", "order_timestamp", "total_amount").select(
        "customer_id", at.alias("at"), period.alias("period"), "total_amount", F.lit(True).alias("is_order")
    )
    rows = touches.unionByName(purchases, allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id", "period").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    is_order = F.col("is_order").isNotNull()
    latest = F.max(F.when(~is_order, F.struct("at", "event_id", "campaign"))).over(so_far)
    credited = rows.withColumn("latest", latest).where(is_order | (F.col("later") == 0)).select(
        "customer_id", "total_amount", is_order.alias("is_order"),
        F.when(~is_order, F.col("campaign"))
        .when(F.col("at") - F.col("latest.at") <= F.lit(length), F.col("latest.campaign")).alias("campaign"),
    )
    per_customer = credited.groupBy("campaign", "customer_id").agg(
        F.count_if(~F.col("is_order")).alias("touches"),
        F.count_if("is_order").alias("orders"),
        F.sum("total_amount").alias("revenue"),
    )
    return per_customer.groupBy("campaign").agg(
        F.sum("touches").alias("touches"),
        F.count_if(F.col("touches") > 0).alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def _words(text: str) -> Column:
    """Runs of letters, marks and digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def search_product_match(clickstream: DataFrame, products: DataFrame, best: int = 10) -> DataFrame:
    """The products whose names match each search term best by BM25, and one row with NULLs for terms that match none.

    Terms meet products through an index of the words in product names.
    """
    names = products.where("product_name IS NOT NULL").groupBy("product_id").agg(F.min("product_name").alias("name"))
    lengths = names.select("product_id", _words("name").alias("words")).select("*", F.size("words").alias("length")).where("length > 0")
    index = lengths.select("product_id", "length", F.explode("words").alias("word")).groupBy("product_id", "length", "word") \
        .agg(F.count(F.lit(1)).alias("f"))
    named = index.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    n_products, mean_length = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    terms = search_term_report(clickstream).select("term")
    asked = terms.select("term", F.explode(F.array_distinct(_words("term"))).alias("word"))
    rarity = F.log1p((F.lit(n_products) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    score = rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(mean_length))
    matches = asked.join(named, "word").join(index, "word").groupBy("term", "product_id").agg(F.round(F.sum(score), 6).alias("score"))
    ranked = matches.withColumn("match_rank", F.row_number().over(
        Window.partitionBy("term").orderBy(F.desc("score"), "product_id"))).where(F.col("match_rank") <= best)
    return terms.join(ranked, "term", "left").select("term", "match_rank", "product_id", "score")


# DuckDB statements over the raw tables for the two reports.
SEARCH_TERM_REPORT_SQL = r"""
WITH e AS (SELECT *, regexp_extract(page_url, '[?&]q=([^&#\s\x{00A0}]*)', 1) AS q FROM clickstream
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp) = 1),
s AS (SELECT session_id, event_timestamp AS t,
             lower(trim(url_decode(replace(q, '+', ' ')), ' ' || chr(9) || chr(160))) AS term
      FROM e WHERE lower(event_type) = 'search' AND q <> ''),
per AS (SELECT term, session_id, count(*) AS n, min(t) AS first_t, max(t) AS last_t FROM s WHERE term <> '' GROUP BY ALL),
f AS (SELECT p.*, EXISTS (SELECT 1 FROM e WHERE e.session_id = p.session_id AND lower(e.event_type) = 'add_to_cart'
                          AND e.event_timestamp > p.first_t) AS carted,
             last_t IS NOT NULL AND session_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM e WHERE e.session_id = p.session_id AND e.event_timestamp > p.last_t) AS ended
      FROM per p)
SELECT term, CAST(sum(n) AS BIGINT) AS searches, count(session_id) AS sessions, count(*) FILTER (WHERE carted) AS carted_sessions,
       count(*) FILTER (WHERE ended) AS ended_sessions,
       count(*) FILTER (WHERE carted) / nullif(count(session_id), 0) AS cart_rate
FROM f GROUP BY term
"""

CAMPAIGN_ATTRIBUTION_SQL = r"""
WITH t AS (SELECT event_id, customer_id, event_timestamp AS ts,
                  regexp_extract(page_url, '[?&]utm_campaign=([^&#\s\x{00A0}]*)', 1) AS campaign
           FROM clickstream WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp) = 1),
touch AS (SELECT * FROM t WHERE campaign <> ''),
o AS (SELECT * FROM retail_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp) = 1),
c AS (SELECT o.order_id, any_value(o.total_amount) AS amount, arg_max(campaign, struct_pack(ts := ts, id := event_id)) AS campaign
      FROM o LEFT JOIN touch ON touch.customer_id = o.customer_id AND ts <= o.order_timestamp
                            AND ts >= o.order_timestamp - INTERVAL 720 HOUR
      GROUP BY o.order_id),
a AS (SELECT campaign, count(*) AS touches, count(DISTINCT customer_id) AS customers FROM touch GROUP BY campaign),
b AS (SELECT campaign, count(*) AS orders, sum(amount) AS revenue FROM c GROUP BY campaign)
SELECT coalesce(a.campaign, b.campaign) AS campaign, coalesce(touches, 0) AS touches, coalesce(customers, 0) AS customers,
       coalesce(orders, 0) AS orders, revenue
FROM a FULL JOIN b ON a.campaign = b.campaign
"""

SEARCH_PRODUCT_MATCH_SQL = f"""
WITH p AS (SELECT product_id, regexp_extract_all(lower(min(product_name)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+') AS words
           FROM products WHERE product_name IS NOT NULL GROUP BY product_id),
k AS (SELECT product_id, words, len(words) AS l, avg(len(words)) OVER () AS a, count(*) OVER () AS n_all FROM p WHERE len(words) > 0),
i AS (SELECT product_id, l, a, n_all, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
      FROM (SELECT *, unnest(words) AS word FROM k) GROUP BY product_id, l, a, n_all, word),
t AS (SELECT term FROM ({SEARCH_TERM_REPORT_SQL})),
w AS (SELECT DISTINCT term, unnest(regexp_extract_all(lower(term), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS word FROM t),
m AS (SELECT term, product_id, round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)), 6) AS score
      FROM w JOIN i USING (word) GROUP BY term, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY score DESC, product_id) AS match_rank FROM m)
SELECT t.term, CAST(r.match_rank AS INTEGER) AS match_rank, r.product_id, r.score
FROM t LEFT JOIN r ON r.term = t.term AND r.match_rank <= 10
"""
