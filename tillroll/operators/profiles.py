"""Customer profiles: one row of figures per customer, and ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.graph import connected_components
from tillroll.functions.text import trim_white
from tillroll.operators.clickstream import events_once
from tillroll.operators.customers import orders_once
from tillroll.operators.payments import payments_once

# Shorter numbers are extensions or fragments, which many people share.
PHONE_DIGITS = 7


def _code(column: str):
    return F.lower(trim_white(column))


def customer_360(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    clickstream: DataFrame,
) -> DataFrame:
    """One row per customer_id of `customers` with figures from orders, payments, order lines and clicks.

    Each source is reduced to one row per customer before the profile is
    joined together.  Counts are 0, other columns NULL, where there is nothing.
    """
    once = orders_once(orders, "customer_id", "order_date", "order_status", "total_amount")
    failed = (
        payments_once(payments, "order_id", "payment_status").where(_code("payment_status") == "failed")
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("failed"))
    )
    buying = once.join(failed, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("order_value"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(_code("order_status") == "returned").alias("returned_orders"),
        F.sum("failed").alias("failed_payments"),
    )
    category = (
        products.select("product_id", _code("category").alias("category")).where("category <> ''")
        .groupBy("product_id").agg(F.min("category").alias("category"))
    )
    lines = order_items.select("order_item_id", "order_id", "product_id", "quantity").distinct()
    favourite = (
        lines.join(once.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "product_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
        .join(category, "product_id")
        .groupBy("customer_id", "category").agg(F.sum("units").alias("units"))
        .groupBy("customer_id").agg(F.min(F.struct((-F.col("units")).alias("u"), "category")).alias("top"))
        .select("customer_id", F.col("top.category").alias("top_category"))
    )
    visits = (
        events_once(clickstream, "customer_id", "session_id", "event_timestamp")
        .groupBy("customer_id", "session_id").agg(F.max("event_timestamp").alias("last"))
        .groupBy("customer_id").agg(F.count("session_id").alias("sessions"), F.max("last").alias("last_seen"))
    )
    profile = customers.select("customer_id").where("customer_id IS NOT NULL").distinct()
    for part in (buying, favourite, visits):
        profile = profile.join(part, "customer_id", "left")
    return profile.select(
        "customer_id", "orders", "order_value", "last_order_date", "returned_orders", "failed_payments",
        "top_category", "sessions", "last_seen",
    ).fillna(0, ["orders", "returned_orders", "failed_payments", "sessions"])


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Person of every customer_id: ids that share an email or phone number, also through chains, are one person.

    An id is linked to the smallest id with the same contact, not to every
    other one, so a contact shared by n ids makes n links.
    """
    email = F.lower(trim_white("email"))
    phone = F.regexp_replace("phone_number", "[^0-9]", "")
    contacts = customers.where("customer_id IS NOT NULL").select(
        "customer_id",
        F.explode(F.array(
            F.when(email != "", F.concat(F.lit("email "), email)),
            F.when(F.length(phone) >= PHONE_DIGITS, F.concat(F.lit("phone "), phone)),
        )).alias("contact"),
    ).where("contact IS NOT NULL").distinct()
    smallest = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"))
    people = connected_components(contacts.join(smallest, "contact").select(F.col("customer_id").alias("a"), "b"))
    ids = customers.select("customer_id").where("customer_id IS NOT NULL").distinct()
    persons = ids.join(people, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids"))
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "ids")


# DuckDB statements over the raw tables for the profiles.
CUSTOMER_360_SQL = r"""
WITH o AS (SELECT * FROM retail_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp) = 1),
p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_timestamp) = 1),
i AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_id) = 1),
w AS (SELECT ' ' || chr(9) || chr(160) AS white),
cat AS (SELECT product_id, min(lower(trim(category, white))) AS category FROM products, w
        WHERE trim(category, white) <> '' GROUP BY product_id),
u AS (SELECT customer_id, cat.category, sum(coalesce(quantity, 0)) AS units
      FROM i JOIN o USING (order_id) JOIN cat USING (product_id) GROUP BY ALL),
top AS (SELECT customer_id, category FROM u QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, category) = 1),
b AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS order_value, max(order_date) AS last_order_date,
             count(*) FILTER (WHERE lower(trim(order_status, white)) = 'returned') AS returned_orders
      FROM o, w GROUP BY customer_id),
f AS (SELECT o.customer_id, count(*) AS failed_payments FROM p JOIN o USING (order_id), w
      WHERE lower(trim(payment_status, white)) = 'failed' GROUP BY o.customer_id),
v AS (SELECT customer_id, count(DISTINCT session_id) AS sessions, max(event_timestamp) AS last_seen
      FROM clickstream GROUP BY customer_id)
SELECT c.customer_id, coalesce(orders, 0), order_value, last_order_date, coalesce(returned_orders, 0),
       coalesce(failed_payments, 0), top.category, coalesce(sessions, 0), last_seen
FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL) c
LEFT JOIN b USING (customer_id) LEFT JOIN f USING (customer_id) LEFT JOIN top USING (customer_id) LEFT JOIN v USING (customer_id)
"""

CUSTOMER_IDENTITY_GROUPS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT DISTINCT customer_id, 'e' || lower(trim(email, ' ' || chr(9) || chr(160))) AS contact FROM customers
  WHERE trim(email, ' ' || chr(9) || chr(160)) <> ''
  UNION SELECT customer_id, 'p' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM customers
  WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7),
link AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM k a JOIN k b USING (contact)),
reach(a, b) AS (SELECT DISTINCT customer_id, customer_id FROM customers WHERE customer_id IS NOT NULL
                UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS ids FROM reach GROUP BY a
"""
