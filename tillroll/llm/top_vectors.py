"""Exact top-k search by inner product, in three phases with one threshold.

The dimensions are halved and each half scores every vector by itself.
1. Per block of vectors, each half lists its best vectors for a query.  The
   k-th best total among them is a score that at least k vectors reach.  The
   highest such score over all blocks is the query's cutoff.
2. A vector whose total reaches the cutoff reaches half of it in at least one
   half.  Only vectors that do so in either half are collected.
3. The other half's score is added for those, which gives exact totals, and
   totals under the cutoff are left.  The rest are ranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries that meet in one task, and queries scored at a time.
VECTOR_BLOCK = 4096
QUERY_BLOCK = 2048
QUERY_ROWS = 256


def whole_numbers(vectors: DataFrame, scale: float = 64.0) -> DataFrame:
    """vec_id and components floor(scale * x) as `vector`.

    Rows with a null id, a null vector, or null or non-finite components are
    left out.  Totals are exact while they stay below 2**53.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & sound).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector"))


def top_k(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best vectors, equal scores by smaller vec_id.

    `vectors` has vec_id and `vector`; `is_query` is the condition that picks
    the queries.  A query is no candidate of its own.  Vectors of unequal
    length are compared as if the shorter went on with zeros.
    """
    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    n_vectors, n_queries = vectors.count(), queries.count()
    blocks, query_blocks = max(1, -(-n_vectors // VECTOR_BLOCK)), max(1, -(-n_queries // QUERY_BLOCK))

    def deal(frame: DataFrame, key: str, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        """Rows fall into blocks by hash; each block goes to every block of the other side."""
        return frame.withColumn(names[0], F.pmod(F.xxhash64(key), F.lit(own))) \
            .withColumn(names[1], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def meet(asked: DataFrame, run, schema: str) -> DataFrame:
        left = deal(asked, "query_id", query_blocks, blocks, ("qb", "vb")).groupBy("qb", "vb")
        right = deal(vectors, "vec_id", blocks, query_blocks, ("vb", "qb")).groupBy("qb", "vb")
        return left.cogroup(right).applyInArrow(run, schema)

    def cutoffs(asked: pa.Table, block: pa.Table) -> pa.Table:
        out_ids, out = [], []
        for ids, _, halves, _ in _scores(asked, block):
            total = halves[0] + halves[1]
            if total.shape[1] < k:
                continue
            best = np.concatenate([np.argpartition(-h, k - 1, axis=1)[:, :k] for h in halves], axis=1)
            best.sort(axis=1)
            found = np.take_along_axis(total, best, axis=1)
            found[:, 1:][best[:, 1:] == best[:, :-1]] = -np.inf  # listed by both halves
            kth = -np.partition(-found, k - 1, axis=1)[:, k - 1]
            sure = np.isfinite(kth)
            out_ids.append(ids[sure])
            out.append(kth[sure])
        return pa.table({"query_id": _joined(out_ids, np.int64), "cutoff": _joined(out, np.float64)})

    def collect(asked: pa.Table, block: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        for ids, vec_ids, halves, cutoff in _scores(asked, block):
            row, column = np.nonzero((halves[0] >= cutoff[:, None] / 2) | (halves[1] >= cutoff[:, None] / 2))
            total = halves[0][row, column] + halves[1][row, column]
            good = (total >= cutoff[row]) & np.isfinite(total)
            for part, values in zip(out, (ids[row[good]], vec_ids[column[good]], total[good].astype(np.int64))):
                part.append(values)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (_joined(part, np.int64) for part in out))))

    lowest = F.lit(float("-inf"))
    found = meet(queries.withColumn("cutoff", lowest), cutoffs, "query_id long, cutoff double") \
        .groupBy("query_id").agg(F.max("cutoff").alias("cutoff"))
    asked = queries.join(found, "query_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest))
    entries = meet(asked, collect, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _joined(parts: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _scores(asked: pa.Table, block: pa.Table):
    """Per group of queries: their ids, the vectors' ids, both halves' scores, and the cutoffs."""
    if not asked.num_rows or not block.num_rows:
        return
    queries, vectors = _matrix(asked["query"]), _matrix(block["vector"])
    width = min(queries.shape[1], vectors.shape[1])
    ids, vec_ids = asked["query_id"].to_numpy(), block["vec_id"].to_numpy()
    cutoff = asked["cutoff"].to_numpy()
    for i in range(0, len(ids), QUERY_ROWS):
        part = slice(i, i + QUERY_ROWS)
        halves = [queries[part, a:b] @ vectors[:, a:b].T for a, b in ((0, width // 2), (width // 2, width))]
        own = ids[part, None] == vec_ids
        for h in halves:
            h[own] = -np.inf
        yield ids[part], vec_ids, halves, cutoff[part]
