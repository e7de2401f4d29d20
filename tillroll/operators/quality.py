"""Raw data quality reports: profiles, duplicate keys, orphans, quarantine and text hygiene.

The column profile turns all tables into (column, value) rows and aggregates
per distinct value, so one shuffle with map-side combining serves every column.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StringType, TimestampType

from tillroll.functions.text import NO_BREAK_SPACE, TAB, active_flag, blank_text, lower_trim
from tillroll.sources.schemas import RAW_TABLES

# Child column -> parent key checked by the orphan report, as (name, child, column, parent, key).
REFERENCES = [
    ("retail_orders.customer_id", "retail_orders", "customer_id", "customers", "customer_id"),
    ("retail_orders.store_id", "retail_orders", "store_id", "stores", "store_id"),
    ("retail_orders.payment_id", "retail_orders", "payment_id", "payments", "payment_id"),
    ("order_items.order_id", "order_items", "order_id", "retail_orders", "order_id"),
    ("payments.order_id", "payments", "order_id", "retail_orders", "order_id"),
    ("order_items.product_id", "order_items", "product_id", "products", "product_id"),
    ("clickstream.product_id", "clickstream", "product_id", "products", "product_id"),
    ("inventory.product_id", "inventory", "product_id", "products", "product_id"),
    ("clickstream.customer_id", "clickstream", "customer_id", "customers", "customer_id"),
]

# Tables whose text columns the hygiene report checks.
HYGIENE_TABLES = ("customers", "products", "stores", "retail_orders", "payments", "clickstream")


def _as_text(df: DataFrame, name: str):
    """A column as text for distinct counting, one text per distinct value.

    Timestamps and dates become their epoch micros and epoch days (cheaper
    than formatting them), and -0.0 is folded into 0.0 so equal numbers stay
    equal.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("string")
    if isinstance(dtype, (DoubleType, FloatType)):
        c = c + F.lit(0.0)
    return c.cast("string")


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of every column of every table.

    Tasks hold one entry for each distinct value.  To keep them small, each column is read by tasks of its own, and
    entries carry its number and not its names.
    """
    fields = [(t, f) for t in tables for f in tables[t].schema.fields]
    cells = reduce(DataFrame.union, (
        tables[t].select(F.lit(i).alias("column_no"), _as_text(tables[t], f.name).alias("value"))
        for i, (t, f) in enumerate(fields)))
    counts = cells.groupBy("column_no", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("column_no").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(blank_text("value"), F.col("n"))).alias("blank_count"),
    )
    # An empty table has no cells, but a row for each column too.
    names = cells.sparkSession.createDataFrame(
        [(i, t, f.name, isinstance(f.dataType, StringType)) for i, (t, f) in enumerate(fields)],
        "column_no int, table_name string, column_name string, is_string boolean")
    number = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts.columns[1:]}
    return names.join(F.broadcast(counts), "column_no", "left").select(
        "table_name", "column_name", number["row_count"].alias("row_count"), number["null_count"].alias("null_count"),
        number["distinct_count"].alias("distinct_count"), F.when(F.col("is_string"), number["blank_count"]).alias("blank_count"))


def duplicate_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keys (each table's first column) found on more than one row, with copies and versions.

    versions = distinct whole rows among the copies; 1 means exact re-sends.
    Each table is read once, and rows travel as their key and a 64-bit hash
    of all their values, so wide rows are not shuffled.  Two versions of one
    key would have to share a hash to be taken for the same.
    """
    reports = []
    for t, df in tables.items():
        key = df.columns[0]
        # The hash skips NULLs; the flags tell which columns they are in.
        row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
        reports.append(
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"), row.alias("row"))
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("key_value")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where("copies > 1")
            .select(F.lit(t).alias("table_name"), "key_value", "copies", "versions")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def orphan_reference_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """References from a child column to a parent key that match no parent row.

    Child values are counted per distinct value first, so the anti-join
    compares distinct values rather than rows.
    """
    parts = []
    for name, child, col, parent, key in REFERENCES:
        values = (
            tables[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(
                F.count(F.lit(1)).alias("n")
            )
        )
        keys = (
            tables[parent].select(F.col(key).alias("v")).where(F.col("v").isNotNull()).distinct()
            .withColumn("_known", F.lit(True))
        )
        orphan = F.col("_known").isNull()
        parts.append(
            values.join(keys, "v", "left").agg(
                F.lit(name).alias("relationship"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("referencing_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count_if(orphan).alias("orphan_values"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUARANTINE_RULES = ("null_customer", "unknown_customer", "unknown_store", "null_order_date", "bad_amount")


def quarantine_invalid_orders(orders: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Every order row with the list of rules it breaks and whether it is valid.

    Rules, in order: null_customer, unknown_customer, unknown_store,
    null_order_date, bad_amount (NULL or negative total).  The known-id sets
    are distinct keys, joined as lookups; all other columns of the order row
    are kept so the clean and quarantine tables can be written from it.
    """
    known_customers = customers.select(F.col("customer_id").alias("_c")).where(F.col("_c").isNotNull()).distinct()
    known_stores = stores.select(F.col("store_id").alias("_s")).where(F.col("_s").isNotNull()).distinct()
    marked = (
        orders.join(known_customers.withColumn("_c_known", F.lit(True)), orders["customer_id"] == F.col("_c"), "left")
        .join(known_stores.withColumn("_s_known", F.lit(True)), F.col("store_id") == F.col("_s"), "left")
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("customer_id").isNull(), F.lit("null_customer")),
            F.when(F.col("customer_id").isNotNull() & F.col("_c_known").isNull(), F.lit("unknown_customer")),
            F.when(F.col("store_id").isNotNull() & F.col("_s_known").isNull(), F.lit("unknown_store")),
            F.when(F.col("order_date").isNull(), F.lit("null_order_date")),
            F.when(F.col("total_amount").isNull() | (F.col("total_amount") < 0), F.lit("bad_amount")),
        )
    )
    return marked.select(*orders.columns, reasons.alias("reasons")).withColumn(
        "is_valid", F.size("reasons") == 0
    )


def flag_value_audit(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every raw is_active text of customers and products with its count and cleaned flag."""
    values = customers.select(F.lit("customers").alias("table_name"), F.col("is_active").alias("raw_value")).unionByName(
        products.select(F.lit("products").alias("table_name"), F.col("is_active").alias("raw_value"))
    )
    return (
        values.groupBy("table_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("is_active", active_flag("raw_value"))
    )


def text_hygiene_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Padded, odd-space and case-variant values in every text column but the first."""
    parts = []
    for t, df in tables.items():
        text_cols = [f.name for f in df.schema.fields[1:] if isinstance(f.dataType, StringType)]
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols]
        parts.append(
            df.select(F.lit(t).alias("table_name"), F.explode(F.array(*cells)).alias("c")).select(
                "table_name", "c.column_name", "c.value"
            )
        )
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    per_value = (
        cells.where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    edge = f"[ {TAB}{NO_BREAK_SPACE}]"
    form = F.lower(F.regexp_replace("value", f"^{edge}+|{edge}+$", ""))
    per_form = per_value.groupBy("table_name", "column_name", form.alias("form")).agg(
        F.sum("n").alias("values"),
        F.sum(F.when(F.col("value").startswith(" ") | F.col("value").endswith(" "), F.col("n"))).alias("padded"),
        F.sum(F.when(F.col("value").rlike(f"[{TAB}{NO_BREAK_SPACE}]"), F.col("n"))).alias("odd_space"),
        F.count(F.lit(1)).alias("variants"),
    )
    result = per_form.groupBy("table_name", "column_name").agg(
        F.sum("values").cast("bigint").alias("values"),
        F.coalesce(F.sum("padded"), F.lit(0)).cast("bigint").alias("padded"),
        F.coalesce(F.sum("odd_space"), F.lit(0)).cast("bigint").alias("odd_space"),
        F.coalesce(F.sum(F.when(F.col("variants") > 1, F.col("variants"))), F.lit(0)).cast("bigint").alias("case_variants"),
    )
    # Columns whose values are all NULL still get a row of zeros.
    all_cols = [
        (t, f.name)
        for t, df in tables.items()
        for f in df.schema.fields[1:]
        if isinstance(f.dataType, StringType)
    ]
    spark = cells.sparkSession
    listed = spark.createDataFrame(all_cols, "table_name string, column_name string")
    return listed.join(result, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("values", "padded", "odd_space", "case_variants")],
    )


def order_total_reconciliation(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each order's total against the sum of its line totals."""
    from tillroll.operators.customers import orders_once

    once = orders_once(orders, "total_amount").where(F.col("order_id").isNotNull())
    lines = order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("lines_total")
    )
    return once.join(lines, "order_id", "left").select(
        "order_id",
        F.col("total_amount").alias("order_total"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "lines_total",
        F.round(F.col("total_amount") - F.col("lines_total"), 2).alias("difference"),
    )


def raw_tables_map(raw) -> dict[str, DataFrame]:
    """The eight raw tables of a RawTables accessor, by name."""
    return {t: raw[t] for t in RAW_TABLES}


# DuckDB statements over the raw tables for the quality reports.
def _profile_sql() -> str:
    from tillroll.sources.schemas import raw_schema

    parts = []
    for t in RAW_TABLES:
        for f in raw_schema(t).fields:
            is_str = isinstance(f.dataType, StringType)
            blank = (
                f"count(*) FILTER (WHERE regexp_full_match({f.name}, '[ \t{NO_BREAK_SPACE}]*'))"
                if is_str
                else "CAST(NULL AS BIGINT)"
            )
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_count, "
                f"{blank} AS blank_count FROM {t}"
            )
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()


def _duplicates_sql() -> str:
    from tillroll.sources.schemas import raw_schema

    parts = []
    for t in RAW_TABLES:
        cols = [f.name for f in raw_schema(t).fields]
        key = cols[0]
        parts.append(
            f"SELECT '{t}' AS table_name, CAST({key} AS VARCHAR) AS key_value, sum(n) AS copies, "
            f"count(*) AS versions FROM (SELECT {', '.join(cols)}, count(*) AS n FROM {t} "
            f"WHERE {key} IS NOT NULL GROUP BY ALL) r GROUP BY {key} HAVING sum(n) > 1"
        )
    return "\nUNION ALL ".join(parts)


DUPLICATE_KEY_REPORT_SQL = _duplicates_sql()

ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS relationship, count({col}) AS referencing_rows, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_rows, "
    f"count(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_values "
    f"FROM {child}"
    for name, child, col, parent, key in REFERENCES
)

QUARANTINE_INVALID_ORDERS_SQL = """
SELECT order_id,
       list_filter([
         CASE WHEN customer_id IS NULL THEN 'null_customer' END,
         CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END,
         CASE WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) THEN 'unknown_store' END,
         CASE WHEN order_date IS NULL THEN 'null_order_date' END,
         CASE WHEN total_amount IS NULL OR total_amount < 0 THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reasons
FROM retail_orders
"""
QUARANTINE_INVALID_ORDERS_SQL = (
    f"SELECT order_id, reasons, len(reasons) = 0 AS is_valid FROM ({QUARANTINE_INVALID_ORDERS_SQL}) q"
)

FLAG_VALUE_AUDIT_SQL = """
SELECT table_name, raw_value, count(*) AS rows,
       coalesce(lower(trim(raw_value, ' ')) = 'y', false) AS is_active
FROM (SELECT 'customers' AS table_name, is_active AS raw_value FROM customers
      UNION ALL SELECT 'products', is_active FROM products) v
GROUP BY table_name, raw_value
"""


def _hygiene_sql() -> str:
    from tillroll.sources.schemas import raw_schema

    parts = []
    edge = f"[ \t{NO_BREAK_SPACE}]"
    for t in HYGIENE_TABLES:
        for f in raw_schema(t).fields[1:]:
            if not isinstance(f.dataType, StringType):
                continue
            c = f.name
            parts.append(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name,
  (SELECT count({c}) FROM {t}) AS "values",
  (SELECT count(*) FROM {t} WHERE starts_with({c}, ' ') OR ends_with({c}, ' ')) AS padded,
  (SELECT count(*) FROM {t} WHERE contains({c}, chr(9)) OR contains({c}, chr(160))) AS odd_space,
  (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM (SELECT DISTINCT {c} AS v FROM {t} WHERE {c} IS NOT NULL) d
     GROUP BY lower(regexp_replace(v, '^{edge}+|{edge}+$', '', 'g')) HAVING count(*) > 1) g) AS case_variants""")
    return "\nUNION ALL ".join(parts)


TEXT_HYGIENE_REPORT_SQL = _hygiene_sql()

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH orders_once AS (SELECT * FROM retail_orders WHERE order_id IS NOT NULL
                     QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp) = 1),
lines AS (SELECT order_id, count(*) AS line_count, sum(line_total) AS lines_total
          FROM order_items GROUP BY order_id)
SELECT o.order_id, o.total_amount AS order_total, coalesce(l.line_count, 0) AS line_count,
       l.lines_total, round(o.total_amount - l.lines_total, 2) AS difference
FROM orders_once o LEFT JOIN lines l ON o.order_id = l.order_id
"""
