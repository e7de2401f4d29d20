"""Ways through the site: frequent step sequences, moves between products, campaigns on the way to an order, and their shared audiences."""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.graph import checkpointed
from tillroll.functions.sequences import with_previous
from tillroll.operators.clickstream import events_once
from tillroll.operators.marketing import url_parameter

MIN_SUPPORT = 0.02
# Binary logarithm of the entries of a customer sketch; at 14, errors are mostly below 1% of both audiences together.
SKETCH_SIZE = 14
# Share of a product's rank that follows the visitors' moves; the rest goes to all products alike.
DAMPING = 0.85
# Greatest relative error of a product's rank.
RANK_TOLERANCE = 1e-4
# Stands between the steps of a path that is written as one text.
_STEP = "\x1f"


def session_paths(clickstream: DataFrame) -> DataFrame:
    """path (event types in order, equal neighbours once, up to the first purchase), sessions and purchasing_sessions.

    Only changes of type are gathered per session, so that a session with very many events stays small.
    """
    events = events_once(clickstream, "session_id", "event_timestamp", "event_type").where("event_timestamp IS NOT NULL") \
        .withColumns({"step": F.lower("event_type"), "day": utc_date("event_timestamp")})
    changes = with_previous(events, "session_id", "day", ["event_timestamp", "event_id"], ["step"]) \
        .where("prev_step IS NULL OR prev_step <> step")
    steps = F.transform(F.array_sort(F.collect_list(F.struct("seq", "step"))), lambda s: s["step"])
    bought = F.array_position("steps", "purchase").cast("int")
    return changes.groupBy("session_id").agg(steps.alias("steps")).select(
        F.when(bought > 0, F.slice("steps", F.lit(1), bought - 1)).otherwise(F.col("steps")).alias("path"), (bought > 0).alias("bought"),
    ).where(F.size("path") > 0).groupBy("path").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("bought").alias("purchasing_sessions"))


def purchase_path_patterns(clickstream: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Step sequences that at least this share of all paths contain, with or without other steps between.

    MLlib's PrefixSpan finds the patterns.  Equal paths are then looked at once
    to count the sessions with a purchase among those that contain a pattern.
    """
    paths = checkpointed(session_paths(clickstream))
    total = paths.agg(F.sum("sessions")).first()[0] or 0
    each = paths.select(F.explode(F.array_repeat(F.transform("path", lambda s: F.array(s)), F.col("sessions").cast("int"))).alias("sequence"))
    # Slightly below the limit, so that rounding drops no pattern; the exact limit follows.
    mining = PrefixSpan(minSupport=min_support * (1 - 1e-9), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = mining.findFrequentSequentialPatterns(each) if total else each.select("sequence", F.lit(0).alias("freq")).limit(0)
    patterns = [[step for (step,) in r.sequence] for r in found.where(F.col("freq") >= min_support * total - 1e-6).collect()]
    if not patterns:
        return paths.select(F.lit("").alias("pattern"), "sessions", "purchasing_sessions", F.lit(0.0).alias("purchase_rate")).limit(0)
    # As many as there are rows in the result.
    known = paths.sparkSession.createDataFrame(
        [(" > ".join(p), _STEP + f"(?:.*{_STEP})?".join(re.escape(step) + _STEP for step in p)) for p in patterns], "pattern string, test string")
    written = F.concat(F.lit(_STEP), F.array_join("path", _STEP), F.lit(_STEP))
    return paths.withColumn("written", written).join(F.broadcast(known), F.expr("written RLIKE test")).groupBy("pattern").agg(
        F.sum("sessions").alias("sessions"), F.sum("purchasing_sessions").alias("purchasing_sessions"),
    ).withColumn("purchase_rate", F.col("purchasing_sessions") / F.col("sessions"))


def product_moves(clickstream: DataFrame) -> DataFrame:
    """source, target and moves: how often an event of one product is followed, in its session, by one of another."""
    events = events_once(clickstream, "session_id", "event_timestamp", "product_id") \
        .where("product_id IS NOT NULL AND event_timestamp IS NOT NULL").withColumn("day", utc_date("event_timestamp"))
    return with_previous(events, "session_id", "day", ["event_timestamp", "event_id"], ["product_id"]) \
        .where("prev_product_id <> product_id") \
        .groupBy(F.col("prev_product_id").alias("source"), F.col("product_id").alias("target")).agg(F.count(F.lit(1)).alias("moves"))


def product_navigation_rank(clickstream: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """Every product with the moves to and from it and its PageRank over them; ranks add up to 1.

    Events are read once and summed up to moves between products; each step of
    the iteration joins and sums up those.  What the moves don't pass on,
    because of damping or as a product has none, goes to all products alike.
    A step brings ranks closer to the solution by at least the damping, so the
    last change bounds the error that remains.
    """
    moves = checkpointed(product_moves(clickstream))
    outward = moves.groupBy(F.col("source").alias("product_id")).agg(F.sum("moves").alias("moves_out"))
    inward = moves.groupBy(F.col("target").alias("product_id")).agg(F.sum("moves").alias("moves_in"))
    products = checkpointed(
        clickstream.where("product_id IS NOT NULL").select("product_id").distinct()
        .join(inward, "product_id", "left").join(outward, "product_id", "left").fillna(0, ["moves_in", "moves_out"]))
    n = products.count()
    shares = checkpointed(moves.join(outward, F.col("source") == F.col("product_id"))
                          .select("source", "target", (damping * F.col("moves") / F.col("moves_out")).alias("share")))
    ranks = products.withColumn("navigation_rank", F.lit(1.0 / max(n, 1)))
    change = 1.0 if n else 0.0
    while change * damping / (1 - damping) > tolerance * (1 - damping) / max(n, 1):
        passed = shares.join(ranks.select(F.col("product_id").alias("source"), "navigation_rank"), "source") \
            .groupBy(F.col("target").alias("product_id")).agg(F.sum(F.col("share") * F.col("navigation_rank")).alias("received"))
        step = checkpointed(ranks.join(passed, "product_id", "left").fillna(0.0, ["received"]))
        rest = (1 - step.agg(F.sum("received")).first()[0]) / n
        new = F.col("received") + rest
        change = step.agg(F.sum(F.abs(new - F.col("navigation_rank")))).first()[0]
        ranks = step.select("product_id", "moves_in", "moves_out", new.alias("navigation_rank"))
    return ranks


def campaign_touches(clickstream: DataFrame) -> DataFrame:
    """event_id, customer_id, event_timestamp and campaign of every campaign click of a known customer, each event once."""
    campaign = url_parameter("page_url", "utm_campaign")
    return clickstream.where(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull() & (campaign != "")) \
        .select("event_id", "customer_id", "event_timestamp", campaign.alias("campaign")).distinct()


def campaign_moves(clickstream: DataFrame, orders: DataFrame) -> DataFrame:
    """source, target and moves between campaigns on the customers' paths; a NULL source is a path's start, a NULL target an order."""
    touches = campaign_touches(clickstream).withColumn("is_order", F.lit(False))
    purchases = orders.where("customer_id IS NOT NULL AND order_timestamp IS NOT NULL").select(
        "customer_id", F.col("order_timestamp").alias("event_timestamp"), F.lit(True).alias("is_order")).distinct()
    events = touches.unionByName(purchases, allowMissingColumns=True).withColumn("day", utc_date("event_timestamp"))
    placed = with_previous(events, "customer_id", "day", ["event_timestamp", "is_order", "event_id"], ["campaign"])
    return placed.where("NOT is_order OR prev_campaign IS NOT NULL") \
        .groupBy(F.col("prev_campaign").alias("source"), F.col("campaign").alias("target")).agg(F.count(F.lit(1)).alias("moves"))


def campaign_removal_effect(clickstream: DataFrame, orders: DataFrame) -> DataFrame:
    """Per campaign its touches, the share of orders that would be lost without it, and its credited orders.

    Paths form a Markov chain over campaigns that ends with an order or with
    none.  The chain is solved on the driver: it has one state per campaign,
    however many customers there are.
    """
    moves = campaign_moves(clickstream, orders).collect()
    names = sorted({r.target for r in moves} - {None})
    place = {name: i for i, name in enumerate(names)}
    start, order, between = np.zeros(len(names)), np.zeros(len(names)), np.zeros((len(names), len(names)))
    for r in moves:
        if r.source is None:
            start[place[r.target]] = r.moves
        elif r.target is None:
            order[place[r.source]] = r.moves
        else:
            between[place[r.source], place[r.target]] = r.moves
    touches = start + between.sum(axis=0)
    effect = removal_effects(start, between, order, touches) if names else start
    shares = effect / effect.sum() if effect.sum() else effect
    rows = [(n, int(t), round(float(e), 8), float(order.sum() * s)) for n, t, e, s in zip(names, touches, effect, shares)]
    return clickstream.sparkSession.createDataFrame(rows, "campaign string, touches long, removal_effect double, credited_orders double")


def removal_effects(start: np.ndarray, between: np.ndarray, order: np.ndarray, touches: np.ndarray) -> np.ndarray:
    """1 - q / p: the chances of an order from the start without (q) and with (p) each state, from numbers of moves."""
    visits = _inverse(np.eye(len(start)) - between / touches[:, None])
    from_start = (start[:, None] / start.sum() * visits).sum(axis=0)
    reach = (visits * (order / touches)).sum(axis=1)
    p = (start / start.sum() * reach).sum()
    # The share lost is the chance to ever come to a state times that of an order from there.
    return from_start / np.diag(visits) * reach / p if p > 0 else np.zeros(len(start))


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """The inverse of I - T, T being the moves of a chain that always ends; such a matrix needs no pivoting.

    numpy's own inverse runs threads that can lock up in a process that has started Spark.
    """
    n = len(matrix)
    both = np.hstack([matrix, np.eye(n)])
    for i in range(n):
        both[i] /= both[i, i]
        factor = both[:, i].copy()
        factor[i] = 0.0
        both -= factor[:, None] * both[i]
    return both[:, n:]


def store_daily_audiences(clickstream: DataFrame, path: str) -> None:
    """Write one sketch of the customers reached per campaign and UTC date, of limited size."""
    campaign_touches(clickstream).groupBy("campaign", utc_date("event_timestamp").alias("day")) \
        .agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")).write.mode("overwrite").parquet(path)


def campaign_audience_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Estimated audiences of every two campaigns and the customers they share, from stored daily sketches alone."""
    audience = spark.read.parquet(path).groupBy("campaign").agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    a, b = (audience.select(F.col("campaign").alias(f"campaign_{s}"), F.col("customers").alias(s)) for s in "ab")
    # One row per campaign on each side; the result has their pairs.
    return a.join(b, F.col("campaign_a") < F.col("campaign_b")).select(
        "campaign_a", "campaign_b", size("a").alias("audience_a"), size("b").alias("audience_b"),
        size(F.theta_intersection("a", "b")).alias("overlap"))
