"""Joining texts whose sets of five-word shingles overlap by a Jaccard similarity of 0.8 or more.

1. Every text gets minimum hashes of its shingles, cut into bands.  The number
   of bands and rows per band follows from the recall wanted at the threshold.
2. Texts with the same words in the same order are copies; one of them stands
   for all, with their number.
3. Texts that share a band hash are candidates.  Connected candidates are
   gathered, large groups in tiles of bounded size, so that each pair of texts
   meets in one task and pairs never become rows.
4. In a tile, the full shingle sets decide.  It yields each text's number of
   links and just enough edges to connect what is linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import components
from tillroll.llm.storage import keep
from tillroll.llm.text import hash_strings, mix, slices, split_words

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.995
# Hashes per band.  With six, two texts of similarity 0.3 share one in 70 bands.
BAND_ROWS = 6
# Texts of one tile on each side, and texts whose small groups share a task.
TILE = 512
TASK_TEXTS = 2_000


def band_count(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Bands needed for a pair of this similarity to share one with this probability."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, the number per text, and two fingerprints of its word sequence.

    A text of one to four words has one shingle, all of it.
    """
    words = split_words(texts)
    n = words.counts
    hashes = hash_strings(words.distinct)[words.codes]
    starts = np.cumsum(n) - n
    place = (np.arange(len(hashes)) - np.repeat(starts, n)).astype(np.uint64)
    prints = np.zeros((2, len(n)), np.uint64)
    for i, seed in enumerate((1, 2)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + mix(place * np.uint64(2) + np.uint64(seed))))])
        prints[i] = sums[starts + n] - sums[starts]
    counts = np.where(n > 0, np.maximum(n - SHINGLE + 1, 1), 0)
    first = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
    size = np.repeat(np.minimum(n, SHINGLE), counts)
    out = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE):
        out = np.where(size > k, mix(out + hashes[np.minimum(first + k, len(hashes) - 1)]), out)
    return out, counts, prints


def sign(docs: DataFrame, bands: int) -> DataFrame:
    """doc_id, the two fingerprints and the band hashes of every text; null where a text has no word."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**63, bands * BAND_ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts, prints = shingles(batch.column("text"))
            filled = counts > 0
            starts = (np.cumsum(counts) - counts)[filled]
            keys = np.zeros((int(filled.sum()), bands), np.uint64)
            for h, factor in enumerate(factors if len(starts) else ()):
                least = np.minimum.reduceat((hashes * factor >> np.uint64(32)).astype(np.uint32), starts)
                keys[:, h // BAND_ROWS] = mix(keys[:, h // BAND_ROWS] + least + np.uint64(1))
            offsets = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
            whole = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))
            empty = ~filled
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *(pa.array(p.view(np.int64), mask=empty) for p in prints), whole],
                ["doc_id", "print1", "print2", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, print1 long, print2 long, bands array<long>")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    The class is the smallest doc_id that a document is linked to, directly or
    through others; n_links is the number of other documents it is linked to
    directly, copies included.  A text without words is linked to none.  Rows
    with a null doc_id have a null class and no links.
    """
    signed = keep(sign(docs, band_count()), "near-duplicates")
    prints = ["print1", "print2"]
    copies = keep(signed.where("print1 IS NOT NULL AND doc_id IS NOT NULL").groupBy(prints).agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "near-duplicates")

    # Each text hangs on the smallest one of every band hash that it shares.
    banded = copies.select("text_id", F.posexplode("bands").alias("band", "hash"))
    shared = banded.groupBy("band", "hash").agg(F.min("text_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = components(banded.join(shared, ["band", "hash"]).select(F.col("text_id").alias("a"), "b"))

    links = keep(_verify(docs, copies, keep(groups, "near-duplicates")), "near-duplicates")
    linked = components(links.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    found = copies.drop("bands") \
        .join(links.groupBy("text_id").agg(F.sum("links").alias("links")), "text_id", "left") \
        .join(linked, F.col("text_id") == F.col("node"), "left") \
        .select(*prints, F.coalesce("component", "text_id").alias("class_id"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    own = signed.drop("bands").join(found, prints, "left")
    named = F.col("doc_id").isNotNull()
    return own.select("doc_id", F.when(named, F.coalesce("class_id", "doc_id")).alias("class_id"),
                      F.when(named, F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_links"))


def _verify(docs: DataFrame, copies: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare the full shingle sets within every candidate group: text_id, root and links."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    tasks = max(1, -(-groups.count() // TASK_TEXTS))
    long = lambda x: F.lit(x).cast("long")
    sides = F.ceil(F.col("size") / TILE)
    placed = groups.join(sizes, "component") \
        .withColumn("side", F.pmod(F.xxhash64("node"), sides)) \
        .withColumn("other", F.explode(F.sequence(long(0), sides - 1))) \
        .select("node", "component", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"),
                F.when(sides == 1, F.pmod(F.xxhash64("component"), long(tasks)))
                .otherwise(F.xxhash64("component", F.least("side", "other"), F.greatest("side", "other"))).alias("task"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")) \
        .join(copies.select(F.col("text_id").alias("node"), "copies").join(groups.select("node"), "node"), "node") \
        .dropDuplicates(["node"])

    def compare(table: pa.Table) -> pa.Table:
        hashes, counts, _ = shingles(table["text"].combine_chunks())
        starts = np.cumsum(counts) - counts
        keys = np.stack([table[c].to_numpy() for c in ("component", "i", "j")])
        order = np.lexsort(keys)
        edges = np.flatnonzero(np.any(np.diff(keys[:, order], axis=1) != 0, axis=0)) + 1
        node, side, n = (table[c].to_numpy() for c in ("node", "side", "copies"))
        root, links = node.copy(), np.zeros(len(node), np.int64)
        for own in np.split(order, edges):
            sets = [np.unique(hashes[starts[k]: starts[k] + counts[k]]) for k in own]
            linked = _similar(sets)
            if keys[1, own[0]] != keys[2, own[0]]:
                linked &= side[own][:, None] != side[own]
            links[own] = linked @ n[own]
            root[own] = _roots(linked, node[own])
        return pa.table({"text_id": node, "root": root, "links": links})

    return placed.join(texts, "node").groupBy("task").applyInArrow(compare, "text_id long, root long, links long")


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which sets are similar, from the sizes of all their intersections."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[value] > 1
    _, value = np.unique(value[common], return_inverse=True)
    row = row[common]
    order = np.argsort(value, kind="stable")
    row, value = row[order], value[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, 4096):
        a, b = np.searchsorted(value, (low, low + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], value[a:b] - low] = 1
        both += held @ held.T
    linked = both >= SIMILARITY * (sizes[:, None] + sizes - both) - 1e-6 * sizes
    np.fill_diagonal(linked, False)
    return linked


def _roots(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each member the smallest name among those it is connected to."""
    root = names.copy()
    while True:
        least = np.where(linked, root, np.iinfo(np.int64).max).min(axis=1)
        new = np.minimum(root, least)
        if (new == root).all():
            return root
        root = new
