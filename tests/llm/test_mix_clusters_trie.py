"""Source mixing, vector clusters and the conversation trie against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import conversation_trie, source_mix, vector_clusters
from tillroll.llm.conversation_trie import prefix_trie

DOCUMENT = "doc_id long, text string, source string, size string, target string, mark string"
TURN = "conv_id long, turn long, role string, text string, depth string, x string"


def _documents(spark, rows):
    # The last three columns bear names that the operator uses itself.
    return spark.createDataFrame([(i, t, s, "own", "own", "own") for i, t, s in rows], DOCUMENT)


def _mix(docs, **options):
    sizes = source_mix.document_sizes(docs)
    return source_mix.mix_sources(sizes, source_mix.cyclic_weights(sizes), **options)


@pytest.mark.parametrize("group", [50, 20_000])
def test_a_mix_meets_its_targets(spark, monkeypatch, group):
    monkeypatch.setattr(source_mix, "GROUP_DOCUMENTS", group)
    random = np.random.default_rng(0)
    # Source "a" has half of all documents, one of them very long; "tiny" cannot fill its share.
    names = ["a"] * 500 + ["b"] * 200 + ["c"] * 150 + ["tiny"] * 5 + [None] * 145
    rows = [(i, "word " * int(random.integers(1, 60)), s) for i, s in enumerate(names)]
    rows += [(2_000, "word " * 4_000, "a"), (2_001, None, "a"), (2_002, " \t ", "b"), (7, rows[7][1], "a"), (None, "no id", "b")]
    docs = _documents(spark, rows)
    got = _mix(docs).toPandas()

    sizes = [len((t or "").split()) for _, t, _ in rows]
    assert sorted(zip(got.doc_id.fillna(-1), got["size"])) == sorted((-1 if i is None else i, n) for (i, _, _), n in zip(rows, sizes))
    assert all(t % n == 0 and t <= 3 * n if n else t == 0 for t, n in zip(got.taken, got["size"]))
    own = Counter()
    for (_, _, s), n in zip(rows, sizes):
        own[s] += n
    weights, full, share = dict(zip(["a", "b", "c", "tiny", None], [1, 2, 3, 1, 2])), set(), {}
    while True:
        left = sum(sizes) - sum(3 * own[s] for s in full)
        share = {s: 3 * own[s] if s in full else left * w / sum(w for o, w in weights.items() if o not in full) for s, w in weights.items()}
        above = {s for s in share if share[s] > 3 * own[s]}
        if not above:
            break
        full |= above
    assert "tiny" in full
    for source, rows_of in got.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert rows_of.target.iloc[0] == pytest.approx(share[source]) and rows_of.source_size.iloc[0] == own[source]
        # In small groups the error may be that of one document.
        error = 0.01 * share[source] if len(rows_of) <= group else float(rows_of["size"].max())
        assert rows_of.taken.sum() == pytest.approx(share[source], abs=error)
    again = _mix(docs.repartition(7)).toPandas()
    assert sorted(zip(again["size"], again.taken)) == sorted(zip(got["size"], got.taken))


def test_flights_keep_sums_and_chances():
    random = np.random.default_rng(1)
    sizes, chances = random.integers(1, 1_000, 300).astype(float), np.full(300, 0.3)
    taken = np.zeros(300)
    for _ in range(400):
        flown = source_mix.fly(sizes, chances, random)
        assert np.count_nonzero((flown > 0) & (flown < 1)) <= 2
        assert flown.sum() == pytest.approx(90) and flown @ sizes == pytest.approx(chances @ sizes)
        taken += flown
    assert abs(taken / 400 - 0.3).max() < 0.12


@pytest.mark.parametrize("k", [1, 5, 30])
def test_clusters_equal_brute_force(spark, k):
    random = np.random.default_rng(k)
    # Few different values, so that vectors are often equally far from two centroids.
    vectors = [(i, [float(x) for x in random.integers(-2, 3, 3)]) for i in range(120)]
    odd = [(3, vectors[3][1]), (200, None), (201, [1.0, None, 0.0]), (202, [float("nan")] * 3), (203, [1.0]), (204, [])]
    frame = spark.createDataFrame([(i, v, "own", "own") for i, v in vectors + odd], "vec_id long, embedding array<float>, vector string, cluster string")
    assigned, clusters = vector_clusters.cluster_vectors(vector_clusters.whole_vectors(frame, 3, 4.0), k, rounds=4, seed=9)

    ids = np.array([i for i, _ in vectors] + [3])
    whole = np.array([np.floor(4 * np.array(v)) for _, v in vectors] + [np.floor(4 * np.array(vectors[3][1]))]).astype(int)
    order = sorted(range(len(ids)), key=lambda n: hashlib.sha256(f"9:{ids[n]}".encode()).hexdigest())
    centroids = whole[order[:k]]
    for _ in range(4):
        nearest = ((whole[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([whole[nearest == c].sum(axis=0) // max((nearest == c).sum(), 1) if (nearest == c).any() else centroids[c] for c in range(k)])
    apart = ((whole[:, None] - centroids) ** 2).sum(axis=2)
    expected = Counter(zip(ids.tolist(), apart.argmin(axis=1).tolist(), apart.min(axis=1).tolist()))
    assert Counter(map(tuple, assigned.collect())) == expected
    assert {r.cluster: r.centroid for r in clusters.collect()} == dict(enumerate(centroids.tolist()))
    digests = vector_clusters.cluster_digests(assigned, clusters).toPandas()
    assert set(digests.inertia) == {apart.min(axis=1).sum()}
    assert len(digests) == len(ids) and digests.groupby("cluster").distance.sum().to_dict() == digests.groupby("cluster").cluster_inertia.first().to_dict()


def test_too_large_components_are_an_error(spark):
    frame = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        vector_clusters.whole_vectors(frame, 2).collect()


def _trie(conversations: dict) -> Counter:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    ends = {n: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)) for n, m in members.items()}
    return Counter(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items())


@pytest.mark.parametrize("stretch, listed", [(2, 3), (4096, 1 << 16)])
def test_trie_equals_brute_force(spark, monkeypatch, stretch, listed):
    monkeypatch.setattr(conversation_trie, "STRETCH", stretch)
    monkeypatch.setattr(conversation_trie, "LISTED", listed)
    random = np.random.default_rng(stretch)
    # Invented chats of few different turns, many of them equal or beginnings of others, and one long one.
    chats = {c: [(str(r), "é" * int(n)) for r, n in random.integers(0, 2, (int(random.integers(0, 6)), 2))] for c in range(-5, 150)}
    chats[500] = [("user", f"turn {i}") for i in range(60)]
    rows = [(c, None if i == 0 else 10 * i, r or None, t or None, "own", "own") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "no id", None, None)], TURN).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*chats, None, 3]], "conv_id long")
    assert Counter(map(tuple, prefix_trie(frame, ids).collect())) == _trie(chats)
    assert Counter(map(tuple, prefix_trie(frame).collect())) == _trie({c: turns for c, turns in chats.items() if turns})


def test_empty_inputs(spark):
    documents, turns = _documents(spark, []), spark.createDataFrame([], TURN)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assigned, clusters = vector_clusters.cluster_vectors(vector_clusters.whole_vectors(vectors), 8, 10)
    for result in (_mix(documents), assigned, clusters, vector_clusters.cluster_digests(assigned, clusters), prefix_trie(turns)):
        assert result.count() == 0
    only = prefix_trie(turns, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in only] == [(2, 0, 2, 1)]
    assert _mix(_documents(spark, [(1, None, "a"), (2, "", None)])).select(F.sum("taken")).first()[0] == 0
