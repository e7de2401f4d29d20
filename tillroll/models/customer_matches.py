"""Customers registered more than once with misspelled details, by probabilistic record linkage.

1. Blocking.  Only registrations that share a key are compared.  Each key
   survives other mistakes than the next one does.
2. Comparison.  A pair is described by how well each detail agrees: not known,
   different, similar or equal.  Pairs are counted by that pattern.
3. Learning.  Pairs drawn by chance show how often different people agree.
   From the patterns of the candidates, expectation maximisation finds how often
   registrations of one person agree, and so the chance that pairs with a
   pattern are one person.  No pair needs a label.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import trim_white

DETAILS = ("first_name", "last_name", "phone", "email", "city")
# Letters or digits by which similar details may differ.
MISTAKES = 1
# Registrations that one key may bring together; larger blocks are split by more details.
BLOCK_SIZE = 100
MATCH = 0.8
UNKNOWN, DIFFERENT, SIMILAR, EQUAL = -1, 0, 1, 2


def registrations(customers: DataFrame) -> DataFrame:
    """customer_id and the details to compare, each without padding, case or punctuation; '' becomes NULL."""
    plain = lambda c: F.nullif(F.lower(trim_white(c)), F.lit(""))
    return customers.where("customer_id IS NOT NULL").select(
        "customer_id", plain("first_name").alias("first_name"), plain("last_name").alias("last_name"),
        F.nullif(F.regexp_replace("phone_number", r"\D", ""), F.lit("")).alias("phone"),
        plain("email").alias("email"), plain("city").alias("city"),
    ).distinct()


def _blocking_keys() -> list[Column]:
    """Keys that tolerate a mistake in the last name or late in the phone number, early in it, in the first name, or all of it."""
    phone, sound = F.col("phone"), F.soundex("last_name")
    return [
        F.concat(F.lit("a"), "first_name", F.substring(phone, 1, 8)),
        F.concat(F.lit("b"), "first_name", F.right(phone, F.lit(6))),
        F.concat(F.lit("c"), sound, F.substring(phone, 1, 8)),
        F.concat(F.lit("d"), "first_name", sound, "city"),
        F.concat(F.lit("e"), "email"),
    ]


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Pairs of registrations under different ids that share a key, as structs a and b, once for each key they share."""
    person = F.struct("customer_id", *DETAILS)
    keyed = people.select(person.alias("person"), F.explode(F.array_compact(F.array(*_blocking_keys()))).alias("key"))
    large = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK_SIZE).select("key", F.lit(True).alias("large"))
    finer = F.concat_ws("|", "key", "person.last_name", "person.phone", "person.city")
    blocks = keyed.join(large, "key", "left").select("person", F.when(F.col("large"), finer).otherwise(F.col("key")).alias("key"))
    return blocks.select("key", F.col("person").alias("a")).join(blocks.select("key", F.col("person").alias("b")), "key") \
        .where("a.customer_id < b.customer_id").select("a", "b")


def _agreement(detail: str) -> Column:
    a, b = F.col(f"a.{detail}"), F.col(f"b.{detail}")
    return F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, EQUAL) \
        .when(F.levenshtein(a, b, MISTAKES) >= 0, SIMILAR).otherwise(DIFFERENT).alias(detail)


def _compare(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a.customer_id").alias("customer_a"), F.col("b.customer_id").alias("customer_b"), *map(_agreement, DETAILS))


def _compare_once(pairs: DataFrame) -> DataFrame:
    """Each different pair's agreement.  Pairs are told apart by hashes, so that no names and addresses travel with them."""
    marked = pairs.select("*", *[_details_hash(side).alias(f"hash_{side}") for side in ("a", "b")])
    compared = marked.select(
        F.col("a.customer_id").alias("customer_a"), F.col("b.customer_id").alias("customer_b"), "hash_a", "hash_b",
        *[_agreement(d).cast("byte").alias(d) for d in DETAILS])
    return compared.distinct().select("customer_a", "customer_b", *[F.col(d).cast("int").alias(d) for d in DETAILS])


def _details_hash(side: str) -> Column:
    """The hash skips NULLs; the flags tell which details they are in."""
    details = [F.col(f"{side}.{d}") for d in DETAILS]
    return F.xxhash64(*details, *[d.isNull() for d in details])


def _patterns(compared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The patterns of agreement and their numbers: at most four levels per detail, however many pairs there are."""
    found = compared.groupBy(*DETAILS).count().collect()
    return np.array([r[: len(DETAILS)] for r in found], int).reshape(-1, len(DETAILS)), np.array([r["count"] for r in found], float)


def _chance_pairs(people: DataFrame, n: int) -> DataFrame:
    """Some ten pairs per registration that have only the hash of their ids in common."""
    person = F.struct("customer_id", *DETAILS)
    dealt = people.select(person.alias("person"), F.pmod(F.xxhash64("customer_id", F.lit("deal")), F.lit(max(1, n // 20))).alias("hand"))
    return dealt.select("hand", F.col("person").alias("a")).join(dealt.select("hand", F.col("person").alias("b")), "hand") \
        .where("a.customer_id < b.customer_id").select("a", "b")


def _level_shares(patterns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per detail, the share of each level among the pairs where it is known."""
    levels = np.array([[weights[column == level].sum() for level in (DIFFERENT, SIMILAR, EQUAL)] for column in patterns.T])
    return (levels + 0.5) / (levels.sum(axis=1, keepdims=True) + 1.5)


def learn_chances(
    patterns: np.ndarray, counts: np.ndarray, others: np.ndarray, all_pairs: float, rounds: int = 500
) -> np.ndarray:
    """The chance that candidate pairs with each pattern of agreement are one person.

    `patterns` has a row per pattern and a column per detail; `others` are the
    level shares among pairs of different people.  Those of one person are
    learned, starting from mostly equal details.  Details count as independent
    given the answer, and unknown ones say nothing.
    """
    same = np.tile([0.05, 0.15, 0.8], (len(others), 1))
    share = 1 / np.sqrt(2 * all_pairs + 1)  # of all pairs, as if everyone had one double
    chance = np.zeros(len(patterns))
    for _ in range(rounds):
        weight = np.log(same / others)
        log_odds = np.log(share / (1 - share)) + sum(
            np.where(column == UNKNOWN, 0.0, own[np.maximum(column, 0)]) for column, own in zip(patterns.T, weight))
        new = 1 / (1 + np.exp(-log_odds))
        if np.abs(new - chance).max() < 1e-9:
            break
        chance = new
        same = _level_shares(patterns, chance * counts)
        share = min((chance @ counts + 0.5) / (all_pairs + 1), 0.5)
    return chance


def customer_fuzzy_matches(customers: DataFrame, threshold: float = MATCH) -> DataFrame:
    """customer_a, customer_b and match_probability of the pairs of ids that are one person with at least this chance.

    An id with several registrations counts by the best of them.
    """
    people = registrations(customers).persist()
    compared = _compare_once(candidate_pairs(people)).persist()
    try:
        n = people.count()
        patterns, counts = _patterns(compared)
        if not len(patterns):
            return customers.select(
                F.col("customer_id").alias("customer_a"), F.col("customer_id").alias("customer_b"),
                F.lit(0.0).alias("match_probability")).limit(0)
        others = _level_shares(*_patterns(_compare(_chance_pairs(people, n))))
        chances = learn_chances(patterns, counts, others, n * (n - 1) / 2)
    finally:
        compared.unpersist()
        people.unpersist()
    learned = compared.sparkSession.createDataFrame(
        [(*map(int, p), float(c)) for p, c in zip(patterns, chances) if c >= threshold],
        ", ".join(f"{d} int" for d in DETAILS) + ", match_probability double")
    return compared.join(F.broadcast(learned), list(DETAILS)).groupBy("customer_a", "customer_b") \
        .agg(F.max("match_probability").alias("match_probability"))
