"""Product recommendations by implicit-feedback collaborative filtering (ALS).

Signals per (customer, product): views count 1, cart adds 3, purchase
events 5, and each order line bought 5.  MLlib's ALS needs integer ids, so
customers and products get dense indexes: each partition of the distinct
ids is numbered in place, and partition offsets (one number per partition)
turn those into global positions.

A score is the inner product of a customer's and a product's factors.  The
products with the longest factors come first, so a customer is done once the
next ones are too short to reach any of the best scores found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.clickstream import events_once
from tillroll.session import shared_dir

RECOMMENDATIONS = 10
# Interaction weights by signal.
WEIGHTS = {"view": 1.0, "add_to_cart": 3.0, "purchase": 5.0}
ORDER_LINE_WEIGHT = 5.0
# Every block of customers is scored against every block of products, so products get few, large blocks.
PRODUCTS_PER_BLOCK = 100_000
CUSTOMERS_PER_BLOCK = 8_192
# One task learns the factors of so many products from all that was done with them.
PRODUCTS_PER_TRAINING_BLOCK = 5_000
# Products scored at once: few at first, as most of the first ones are among the best so far.
FIRST_STEP, LONGEST_STEP = 32, 2_048
CUSTOMERS_PER_STEP = 1_024


def dense_index(ids: DataFrame, column: str, index_name: str) -> DataFrame:
    """Number the distinct non-NULL values of `column` 0..n-1 without moving them to one task.

    Each partition of the distinct values is numbered in place
    (monotonically_increasing_id holds the partition in its upper bits and
    the row's position within the partition in its lower 33 bits), and the
    partition sizes, one number per partition, give each partition's offset.
    The numbered values are checkpointed first, so the same value keeps the
    same index in every later use even if a task is rerun.
    """
    shared_dir(ids.sparkSession)
    numbered = (
        ids.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .sortWithinPartitions(column)
        .select(column, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return numbered.join(F.broadcast(offsets), "_part").select(
        column, (F.col("_offset") + position).cast("int").alias(index_name)
    )


def interactions(clickstream: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Implicit preference strength per (customer_id, product_id)."""
    kind = F.lower("event_type")
    weight = F.lit(0.0)
    for name, w in WEIGHTS.items():
        weight = F.when(kind == name, F.lit(w)).otherwise(weight)
    clicks = (
        events_once(clickstream, "customer_id", "product_id", "event_type")
        .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("customer_id", "product_id", weight.alias("w"))
        .where(F.col("w") > 0)
    )
    bought = fact_order_items.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "customer_id", "product_id", F.lit(ORDER_LINE_WEIGHT).alias("w")
    )
    return clicks.unionByName(bought).groupBy("customer_id", "product_id").agg(F.sum("w").alias("strength"))


def factor_blocks(factors: DataFrame, size: int, name: str) -> DataFrame:
    """Pack (id, features) rows into rows of `size` and more, longest factors first: `name`_ids and `name`_factors."""
    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids = table["id"].to_numpy().astype("<i4")
        vectors = pc.list_flatten(table["features"]).to_numpy().astype("<f4").reshape(len(ids), -1)
        order = np.lexsort((ids, -np.linalg.norm(vectors, axis=1)))
        return pa.RecordBatch.from_pydict(
            {f"{name}_ids": [ids[order].tobytes()], f"{name}_factors": [vectors[order].tobytes()]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= size:
                yield block(held)
                held, n = [], 0
        if n:
            yield block(held)

    return factors.select("id", "features").mapInArrow(pack, f"{name}_ids binary, {name}_factors binary")


def best_products(customers: np.ndarray, products: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `n` highest inner products of every customer's factors with those of `products`, longest first.

    Returns the customer's row, the product's row and the score of each.
    """
    # Rounding must not end the search early.
    reach = np.linalg.norm(customers, axis=1) * 1.0001
    lengths = np.linalg.norm(products, axis=1)
    scores = np.full((len(customers), n), -np.inf, np.float32)
    places = np.full((len(customers), n), -1)
    going, at, step = np.arange(len(customers)), 0, FIRST_STEP
    while at < len(products) and len(going):
        part = products[at: at + step].T
        for own in np.split(going, range(CUSTOMERS_PER_STEP, len(going), CUSTOMERS_PER_STEP)):
            found = customers[own] @ part
            better = np.flatnonzero(found > scores[own, -1:])
            row, column = np.divmod(better, part.shape[1])
            changed, which = np.unique(row, return_inverse=True)
            owner = np.concatenate([np.repeat(np.arange(len(changed)), n), which])
            score = np.concatenate([scores[own[changed]].reshape(-1), found.reshape(-1)[better]])
            place = np.concatenate([places[own[changed]].reshape(-1), column + at])
            order = np.lexsort((place, -score, owner))
            first = np.searchsorted(owner[order], np.arange(len(changed)))
            kept = order[first[:, None] + np.arange(n)]
            scores[own[changed]], places[own[changed]] = score[kept], place[kept]
        at, step = at + step, min(2 * step, LONGEST_STEP)
        if at < len(products):
            going = going[reach[going] * lengths[at] > scores[going, -1]]
    row, column = np.nonzero(places >= 0)
    return row, places[row, column], scores[row, column]


def top_products(customer_factors: DataFrame, product_factors: DataFrame, n: int) -> DataFrame:
    """The `n` products with the highest scores for every customer: (user, rank, item, score)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                users, items = (np.frombuffer(batch.column(f"{x}_ids")[i].as_py(), "<i4") for x in ("user", "item"))
                own, others = (np.frombuffer(batch.column(f"{x}_factors")[i].as_py(), "<f4").reshape(len(ids), -1)
                               for x, ids in (("user", users), ("item", items)))
                row, place, found = best_products(own, others, n)
                yield pa.RecordBatch.from_pydict({"user": users[row], "item": items[place], "score": found.astype(np.float64)})

    parts = 1 + product_factors.count() // PRODUCTS_PER_BLOCK
    # Each side is read once for every partition of the other.
    customers = factor_blocks(customer_factors, CUSTOMERS_PER_BLOCK, "user").checkpoint()
    products = factor_blocks(product_factors.coalesce(parts), PRODUCTS_PER_BLOCK, "item").checkpoint()
    best_first = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (
        customers.crossJoin(products.hint("shuffle_replicate_nl"))
        .mapInArrow(score, "user int, item int, score double")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= n)
    )


def product_recommendations(
    clickstream: DataFrame, fact_order_items: DataFrame, n: int = RECOMMENDATIONS, seed: int = 7
) -> DataFrame:
    """Top-n products per known customer: (customer_id, rank, product_id, score)."""
    spark = clickstream.sparkSession
    shared_dir(spark)  # ALS checkpoints its factor lineage there
    prefs = interactions(clickstream, fact_order_items).persist()
    users = dense_index(prefs, "customer_id", "user")
    items = dense_index(prefs, "product_id", "item")
    ratings = (
        prefs.join(users, "customer_id")
        .join(items, "product_id")
        .select("user", "item", F.log1p("strength").cast("float").alias("rating"))
    )
    customer_blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    product_blocks = min(customer_blocks, 1 + items.count() // PRODUCTS_PER_TRAINING_BLOCK)
    als = ALS(
        userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True, rank=16, maxIter=10,
        regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop", checkpointInterval=5,
        numUserBlocks=customer_blocks, numItemBlocks=product_blocks,
    )
    try:
        model = als.fit(ratings)
    finally:
        prefs.unpersist()
    return (
        top_products(model.userFactors, model.itemFactors, n)
        .join(users, "user")
        .join(items, "item")
        .select("customer_id", "rank", "product_id", "score")
    )
