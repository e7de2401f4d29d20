"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a share of the mix by its weight, up to a number of repeats.
A document of a source is taken a whole number of times: as often as fits
the source's rate, and once more with the probability that is left.  The extra
documents are drawn balanced, so that each source's number of words and of
documents come out as planned:

1. Flight.  Among three documents there is a direction in which their
   probabilities can move without changing the expected words and documents.
   They move, one way or the other by chance, until one of them reaches 0 or 1
   and makes room for the next document.
2. Groups of documents fly apart from each other.  Each leaves at most two
   documents undecided, and some short ones that it holds back; those fly on
   together until a source has one group.
3. Landing.  The last two of a source go where its words come nearest to plan,
   and exchanges of documents make up for the rest.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import keep

REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
# Documents that fly in one task, and documents of one lane there.
GROUP_DOCUMENTS = 2_000
LANE = 64
# Short documents that a group leaves undecided, for the last flight to even words out with.
HELD_BACK = 16
# Probabilities nearer to 0 or 1 than this are decided.
DECIDED = 1e-9

FLOWN = "source string, rates struct<size:long,target:double,copies:long>, doc_id long, mark long, size long, chance double"


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, number of words (0 for a null text) and `mark`, which spreads documents over groups."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64("doc_id", text).alias("mark"))


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """source and weight: 1, 2, ... `cycle`, repeating over the sources by code point, null last."""
    sources = sizes.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    ordered = keep(sources.withColumn("part", F.spark_partition_id()), "sources")
    before = ordered.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))) - 1
    return ordered.join(before, "part").select("source", ((F.col("before") + place) % cycle + 1).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """source, source_size, n_docs and target, the words that the mix should take from the source.

    Targets share the sum of all sizes by weight.  None is above `repeats`
    times its source; what it would have had beyond that goes to the others,
    by weight again, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    named = weights.select(F.col("source").alias("name"), "weight")
    totals = keep(totals.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name"), "sources")
    full, size, weight = F.col("source_size") * float(repeats), F.col("source_size"), F.col("weight")
    level = None  # words per unit of weight among the sources that are not full
    while True:
        is_full = F.lit(False) if level is None else weight * level > full
        words, held, open_weight = totals.agg(F.sum(size), F.sum(F.when(is_full, full)), F.sum(F.when(~is_full, weight))).first()
        new = (words - (held or 0.0)) / open_weight if open_weight else level
        if new is None or new == level:
            break
        level = new
    target = F.least(full, weight * F.lit(float(level or 0.0)))
    return totals.select("source", "source_size", "n_docs", target.alias("target"))


def mix_sources(sizes: DataFrame, weights: DataFrame, repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """doc_id, size, source, source_size, target and `taken`, the words that the mix takes of each document.

    `sizes` is from `document_sizes`, `weights` has source and weight.  Equal
    input and seed give an equal mix, however the rows are partitioned.  A null
    source is a source like others.  Repeated rows are documents of their own.
    Documents without words are taken 0 words.
    """
    sizes = keep(sizes, "sizes")
    targets = source_targets(sizes, weights, repeats)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = targets.select(
        F.col("source").alias("name"), "n_docs", (rate - F.floor(rate)).alias("chance"),
        F.struct(F.col("source_size").alias("size"), "target", F.floor(rate).alias("copies")).alias("rates"))
    waiting = sizes.join(rates, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    most = targets.agg(F.max("n_docs")).first()[0] or 0

    decided, level = [], 0
    while True:
        # A source's documents are dealt into as many groups as it needs by their marks.
        group = F.pmod(F.xxhash64("mark", F.lit(level)), F.ceil(F.col("n_docs") / GROUP_DOCUMENTS))
        flown = keep(waiting.groupBy("source", group.alias("group")).applyInArrow(_flight_of_group(seed, level), FLOWN), "flown")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(flown.where(~is_open))
        if most <= GROUP_DOCUMENTS:
            break
        rest = flown.where(is_open)
        counts = rest.groupBy("source").agg(F.count("*").alias("n_docs"))
        most = counts.agg(F.max("n_docs")).first()[0] or 0
        waiting = rest.join(counts.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        level += 1

    taken = F.col("size") * (F.col("rates.copies") + F.col("chance").cast("long"))
    mixed = decided[0]
    for more in decided[1:]:
        mixed = mixed.unionByName(more)
    return mixed.select("doc_id", "size", "source", F.col("rates.size").alias("source_size"), F.col("rates.target").alias("target"),
                        taken.alias("taken"))


def _flight_of_group(seed: int, level: int):
    """Decide a group's documents but for a few, and those too if it is its source's only group."""
    def run(table: pa.Table) -> pa.Table:
        last = table["n_docs"][0].as_py() <= GROUP_DOCUMENTS
        # Long documents first, and in an order that does not depend on how rows were dealt.
        table = table.sort_by([("size", "descending"), ("mark", "ascending"), ("doc_id", "ascending")])
        size, mark, chance = (table[c].to_numpy() for c in ("size", "mark", "chance"))
        random = np.random.default_rng([seed, level, int(np.bitwise_xor.reduce(mark)) & (2**63 - 1)])
        held = 0 if last else min(HELD_BACK, np.count_nonzero(size))
        flying = np.delete(np.arange(len(size)), np.arange(np.count_nonzero(size) - held, np.count_nonzero(size)))
        flown = chance.copy()
        flown[flying] = fly(size[flying].astype(float), chance[flying], random)
        if last:
            flown = land(size, flown)
        names = ["source", "rates", "doc_id", "mark", "size"]
        return table.select(names).append_column("chance", pa.array(flown))

    return run


def fly(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1 but for two or fewer; the sums of `p` and of `size * p` stay as they are."""
    chances = _settle(chances.copy())
    while True:
        rest = np.flatnonzero((chances > 0) & (chances < 1))
        if len(rest) <= 2:
            return chances
        lanes = -(-len(rest) // LANE)
        places = np.full(-(-len(rest) // lanes) * lanes, len(chances))
        places[: len(rest)] = rest
        chances = _fly_lanes(np.append(sizes, 0.0), np.append(chances, 0.0), places.reshape(-1, lanes).T, random)[:-1]


def _fly_lanes(sizes: np.ndarray, chances: np.ndarray, places: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """One flight per row of `places`, all at once: three documents at a time, in the row's order."""
    lanes, length = places.shape
    if length < 3:
        places = np.pad(places, ((0, 0), (0, 3 - length)), constant_values=len(chances) - 1)
        length = 3
    active, row = places[:, :3].copy(), np.arange(lanes)
    for column in range(3, length + 4):
        p = chances[active]
        flying = np.all((p > 0) & (p < 1), axis=1)
        x = sizes[active]
        # Along this direction neither the documents nor their words change in sum.
        step = np.stack([x[:, 1] - x[:, 2], x[:, 2] - x[:, 0], x[:, 0] - x[:, 1]], axis=1)
        step[~step.any(axis=1)] = (1.0, -1.0, 0.0)
        step /= np.abs(step).max(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            up, down = (np.where(s > 0, (1 - p) / s, np.where(s < 0, -p / s, np.inf)).min(axis=1) for s in (step, -step))
        forward = random.random(lanes) * (up + down) < down
        p = np.where(flying[:, None], p + np.where(forward, up, -down)[:, None] * step, p)
        chances[active] = _settle(p)
        if column < length:
            done = (chances[active] <= 0) | (chances[active] >= 1)
            slot = np.argmax(done, axis=1)
            active[row, slot] = places[:, column]
        elif not flying.any():
            break
    return chances


def _settle(chances: np.ndarray) -> np.ndarray:
    chances[chances < DECIDED] = 0.0
    chances[chances > 1 - DECIDED] = 1.0
    return chances


def land(sizes: np.ndarray, flown: np.ndarray) -> np.ndarray:
    """Decide the last documents so that the words taken come nearest to those planned.

    These tend to be long ones, as short ones reach 0 or 1 earlier.  What is then
    still too much or too little is made up by exchanging documents, one for one.
    """
    words, rest = flown @ sizes, np.flatnonzero((flown > 0) & (flown < 1))
    if not len(rest):
        return flown
    flown = flown.copy()
    flown[rest] = 0.0
    choices = itertools.product((0.0, 1.0), repeat=len(rest))
    flown[rest] = min(choices, key=lambda c: abs(flown @ sizes + np.dot(c, sizes[rest]) - words))
    while True:
        surplus = flown @ sizes - words
        taken, left = np.flatnonzero(flown == 1), np.flatnonzero(flown == 0)
        if not len(taken) or not len(left):
            return flown
        left = left[np.argsort(sizes[left], kind="stable")]
        place = np.searchsorted(sizes[left], sizes[taken] - surplus)
        options = np.stack([np.maximum(place - 1, 0), np.minimum(place, len(left) - 1)])
        error = np.abs(surplus + sizes[left[options]] - sizes[taken])
        side, best = np.unravel_index(np.argmin(error), error.shape)
        if error[side, best] >= abs(surplus):
            return flown
        flown[taken[best]], flown[left[options[side, best]]] = 0.0, 1.0
