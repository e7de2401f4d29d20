"""Exact k-means over whole-number vectors, with a vantage-point tree of the centroids.

Each round builds the tree on the driver, broadcasts it, and finds every
vector's nearest centroid by best-first branch and bound.  Distances are
compared as whole numbers, so results don't depend on rounding or on how the
vectors are partitioned.  Tasks send only sums per cluster and component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import keep

# Centroids of one leaf, and vectors searched for at a time.
LEAF = 4
SEARCHED = 4096
# Components up to this size keep the squared distance of 64 of them within 63 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, length: int = 64, scale: float = 1024.0) -> DataFrame:
    """vec_id and `vector`, components floor(scale * x), of the vectors with exactly `length` sound components.

    Vectors that are null, of another length, or hold null or non-finite
    components are left out.  A component too large for exact distances is an error.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.when(F.abs(v * scale) < LARGEST, F.floor(v * scale).cast("int"))
                        .otherwise(F.raise_error(F.lit("a vector's component is too large for exact distances"))))
    return vectors.where((F.size(x) == length) & sound).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors with the smallest SHA-256 of "<seed>:<vec_id>", in that order (fewer if there are fewer)."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(key.alias("key"), "vector").where("key IS NOT NULL").orderBy("key", "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


class CentroidTree:
    """A vantage-point tree: each inner node has one centroid and parts the others by their distance from it."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.members: list[np.ndarray] = []        # centroids compared at a node: its vantage point, or a leaf's
        self.children: list[list[tuple[int, float, float]]] = []  # node, least and greatest distance from the vantage point
        self._build(np.arange(len(centroids)))

    def _build(self, own: np.ndarray) -> int:
        node = len(self.members)
        self.members.append(own if len(own) <= LEAF else own[:1])
        self.children.append([])
        if len(own) > LEAF:
            rest = own[1:]
            distance = np.sqrt(_squared(self.centroids[rest], self.centroids[own[0]]))
            order = np.argsort(distance, kind="stable")
            for part in np.array_split(order, 2):
                self.children[node].append((self._build(rest[part]), distance[part].min(), distance[part].max()))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to each vector's nearest centroid; of equally near ones, the first.

        Every vector visits its own most promising node first and stops when
        none can hold a centroid as near as the best.  A node that could hold
        one exactly as near is visited too, for the sake of ties.
        """
        n = len(vectors)
        best, distance = np.full(n, len(self.centroids)), np.full(n, np.iinfo(np.int64).max)
        bound = np.full((n, len(self.members)), np.inf)  # least possible distance per waiting node
        bound[:, 0] = 0.0
        searching = np.arange(n)
        while len(searching):
            node = np.argmin(bound[searching], axis=1)
            least = bound[searching, node]
            going = np.isfinite(least) & (least <= np.sqrt(distance[searching]))
            searching, node, least = searching[going], node[going], least[going]
            bound[searching, node] = np.inf
            for visited in np.unique(node):
                at = node == visited
                own, floor = searching[at], least[at]
                for centroid in self.members[visited]:
                    found = _squared(vectors[own], self.centroids[centroid])
                    better = (found < distance[own]) | ((found == distance[own]) & (centroid < best[own]))
                    best[own[better]], distance[own[better]] = centroid, found[better]
                away = np.sqrt(found)
                for child, low, high in self.children[visited]:
                    # The margin is above the roots' rounding errors, so that no tie is cut off.
                    apart = np.maximum(low - away, away - high) - 1e-9 * (away + high)
                    bound[own, child] = np.maximum(floor, apart)
        return best, distance


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def _with_tree(vectors: DataFrame, centroids: np.ndarray, answer, schema: str, purpose: str) -> DataFrame:
    """Broadcast a tree of the centroids and write what `answer` makes of each task's assigned vectors."""
    tree = vectors.sparkSession.sparkContext.broadcast(CentroidTree(centroids))
    width = centroids.shape[1]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for i in range(0, batch.num_rows, SEARCHED):
                part = batch.slice(i, SEARCHED)
                own = _matrix(part.column("vector"), width)
                yield part.column("vec_id"), own, *tree.value.nearest(own)

    done = keep(vectors.mapInArrow(lambda batches: answer(assigned(batches)), schema), purpose)
    tree.destroy()
    return done


def _move(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's next place: the floor of the mean of its vectors, or where it is if it has none."""
    k, width = centroids.shape

    def add_up(assigned) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for _, own, cluster, _ in assigned:
            np.add.at(sums, cluster, own)
            counts += np.bincount(cluster, minlength=k)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(np.repeat(filled, width), pa.int32()), "component": pa.array(np.tile(np.arange(width), len(filled)), pa.int32()),
            "total": pa.array(sums[filled].reshape(-1)), "n": pa.array(np.repeat(counts[filled], width))})

    sums = _with_tree(vectors, centroids, add_up, "cluster int, component int, total long, n long", "cluster-sums")
    wide = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    moved = centroids.copy()
    for r in sums.groupBy("cluster", "component").agg(wide("total").alias("total"), wide("n").alias("n")).collect():
        moved[r.cluster, r.component] = int(r.total) // int(r.n)
    return moved


def _assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def name(assigned) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned:
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return _with_tree(vectors, centroids, name, "vec_id long, cluster int, distance long", "clusters")


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Two tables: vec_id, cluster and distance (squared) per vector; cluster, n_vectors, inertia and centroid per cluster.

    `vectors` has vec_id and `vector`, whole numbers of equal length, as from
    `whole_vectors`.  Centroids start at vectors picked by a hash of their id,
    and move `rounds` times to the floor of the mean of their vectors.  Equally
    near centroids: the smaller number.  An empty cluster keeps its centroid.
    Vectors with a null vec_id are assigned but never picked as a start;
    repeated rows count each time.  Without vectors both tables are empty.
    """
    vectors = keep(vectors, "vectors")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return _no_clusters(vectors.sparkSession)
    for _ in range(rounds):
        moved = _move(vectors, centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    assigned = _assign(vectors, centroids)
    places = vectors.sparkSession.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    totals = assigned.groupBy("cluster").agg(F.count("*").alias("n_vectors"), F.sum("distance").alias("inertia"))
    clusters = places.join(totals, "cluster", "left").fillna(0, ["n_vectors", "inertia"])
    return assigned, clusters.select("cluster", "n_vectors", "inertia", "centroid")


def _no_clusters(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return (spark.createDataFrame([], "vec_id long, cluster int, distance long"),
            spark.createDataFrame([], "cluster int, n_vectors long, inertia long, centroid array<long>"))


def cluster_digests(assigned: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per vector its cluster and distance, both inertias, and the SHA-256 of its centroid's components as text."""
    digest = F.sha2(F.array_join(F.transform("centroid", lambda v: v.cast("string")), ","), 256)
    # One row per cluster: as few as the number of clusters asked for.
    known = clusters.crossJoin(F.broadcast(clusters.agg(F.sum("inertia").alias("total")))).select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.col("total").alias("inertia"), digest.alias("centroid_sha256"))
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
