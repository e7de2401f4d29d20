"""Quality rules judged per document and per host.

Every document is tested against a few rules on its words, lines and symbols.
Rule failures are counted per host, and each host's failure rate is shrunk
towards the rate that is usual for hosts, by a beta prior fitted to all hosts.
A host with few documents is thus judged mostly by what is usual.  Host
verdicts are joined back: a document is kept if it passes the rules itself
and its host is not rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import keep
from tillroll.llm.text import filter_documents, slices, split_words, sum_by_row, text_bytes

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
# A host is rejected when its shrunk failure rate is above this.
HOST_LIMIT = 0.5

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
_NAMES = MEASURES.replace(" long", "").split(", ")


def measure_documents(docs: DataFrame) -> DataFrame:
    """Word, line and symbol counts of every whole text: doc_id, source and `MEASURES`.

    Null and empty texts count 0 throughout.  A repeated word is one inside a
    five-word window that occurs twice or more in the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [batch.column("doc_id"), batch.column("source"), *map(pa.array, _measures(batch.column("text")))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", *_NAMES])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string")) \
        .mapInArrow(run, f"doc_id long, source string, {MEASURES}")


def _measures(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts_char = (data & 0xC0) != 0x80
    word_chars = sum_by_row(starts_char & ~blank, sizes)
    symbols = sum_by_row(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), sizes)

    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_rows = pc.list_parent_indices(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    filled = pc.match_substring_regex(encoded.dictionary, r"[^\t-\r ]").to_numpy(zero_copy_only=False)[codes]
    keys = line_rows[filled] * max(len(encoded.dictionary), 1) + codes[filled]
    n_lines = np.bincount(line_rows[filled], minlength=len(texts))
    distinct = np.bincount(np.unique(keys) // max(len(encoded.dictionary), 1), minlength=len(texts))

    words = split_words(texts)
    return [words.counts, word_chars, symbols, n_lines - distinct,
            sum_by_row(repeated_words(words.codes, words.rows), words.counts), n_lines]


def repeated_words(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of words that occurs more than once in its row."""
    marks = np.zeros(len(codes) + 1, np.int64)
    n = len(codes) - WINDOW + 1
    if n <= 0:
        return marks[:-1] > 0
    inside = np.flatnonzero(rows[:n] == rows[WINDOW - 1:])
    key = (rows[inside].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    for k in range(WINDOW):
        key = (key ^ codes[inside + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        place = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
        at = inside[twice[place] == key]
        marks[at] += 1
        np.subtract.at(marks, at + WINDOW, 1)
    return np.cumsum(marks[:-1]) > 0


def broken_rules(m: Mapping) -> tuple:
    """Whether the base rules and any rules are broken, from measures by name (Spark columns or numpy arrays)."""
    n = m["n_words"]
    base = (n < 10) | (100 * m["n_repeat_words"] > 20 * n)
    return base, (
        base
        | (10 * m["n_symbols"] > n)                                # symbols instead of words
        | (10 * m["n_dup_lines"] > 3 * m["n_lines"])               # the same lines again
        | (m["word_chars"] < 2 * n) | (m["word_chars"] > 20 * n))  # no words of a language


def _with_rules(measured: DataFrame) -> DataFrame:
    base, broken = broken_rules({c: F.col(c) for c in _NAMES})
    return measured.withColumn("base_failed", base).withColumn("rules_failed", broken)


def host_rates(judged: DataFrame) -> DataFrame:
    """source and host_rate, the shrunk share of its documents that break rules; documents without a source are left out."""
    hosts = keep(judged.where("source IS NOT NULL").groupBy("source").agg(
        F.count("*").alias("n"), F.sum(F.col("rules_failed").cast("long")).alias("failed")), "hosts")
    alpha, beta = fit_prior(hosts)
    return hosts.select("source", ((F.col("failed") + alpha) / (F.col("n") + alpha + beta)).alias("host_rate"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """The measures of every document with `base_failed`, `rules_failed`, `host_rate` and `kept`.

    A null source is a host of its own that is never rejected.
    """
    judged = keep(_with_rules(measure_documents(docs)), "quality")
    return judged.join(host_rates(judged).withColumnRenamed("source", "host"), F.col("source") == F.col("host"), "left") \
        .drop("host").withColumn("kept", ~F.col("rules_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= HOST_LIMIT))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that `judge_documents` keeps."""
    rejected = host_rates(_with_rules(measure_documents(docs))).where(F.col("host_rate") > HOST_LIMIT).select("source")

    def good(batch: pa.RecordBatch) -> np.ndarray:
        return ~broken_rules(dict(zip(_NAMES, _measures(batch.column("text")))))[1]

    return filter_documents(docs, good).join(rejected, "source", "left_anti").select(docs.columns)


def fit_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of host failure rates, by the method of moments over hosts with `n` and `failed`.

    The spread that mere chance gives hosts of these sizes is taken off first.
    Without hosts, or with no spread left, the prior weighs as 1000 documents.
    """
    rate = F.col("failed") / F.col("n")
    mean, spread, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    mean = min(max(mean if mean is not None else 0.1, 1e-3), 1 - 1e-3)
    own = (spread or 0.0) - mean * (1 - mean) * (chance or 0.0)
    weight = min(max(mean * (1 - mean) / own - 1, 1.0), 1000.0) if own > 0 else 1000.0
    return mean * weight, (1 - mean) * weight
