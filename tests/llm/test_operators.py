"""The training-data operators against plain Python versions, on small made-up documents."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import (
    byte_bpe, context_mixing, language, near_duplicates, packing, quality, repeated_passages, simple8b,
    token_counts, token_files, top_vectors,
)
from tillroll.llm.graph import components
from tillroll.llm.word_tokens import read_definition

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, words string"


def _prose(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(["ka", "ro", "mi", "ten", "su"], 3)) for _ in range(n))


PASSAGE = _prose(99, 40)
# Invented texts: nulls, blanks, copies, near copies, a shared passage, odd characters and a long run.
TEXTS = [
    _prose(1, 120), None, "", " \t\n", _prose(1, 120), _prose(1, 120) + " tail", f"{_prose(2, 60)} {PASSAGE}",
    f"{PASSAGE}\n{_prose(3, 60)}", "a" * 300, "The The The The The The The The The The The The", "12 34 !!", "é ñ ß  x\r\n y",
    "line one here\nline one here\nother", "# | # | # | # | # | # | # | # | # | #",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 1, "own", "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id at all", None, None, None, None, None)], SCHEMA).repartition(3)


def _by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def test_simple8b_round_trip():
    random = np.random.default_rng(0)
    for values in (np.zeros(0), random.integers(0, 50_000, 5_000), random.integers(0, 2**63, 3_000), np.full(1_500, 2**64 - 1, np.uint64)):
        values = values.astype(np.uint64)
        words, starts = simple8b.encode(values)
        assert (simple8b.decode(words, starts, len(values)) == values).all()
        if len(values):
            assert (simple8b.decode_block(words, starts, len(values), 1) == values[1024:2048]).all()


def test_token_files_hold_every_document_in_order(spark, docs, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), read_definition(), 2)
    tokenizer = Tokenizer.from_str(read_definition())
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy(F.asc_nulls_first("doc_id")).collect()
    digests = _by_id(token_files.token_digests(spark, str(tmp_path / "ids")))
    start = 0
    for row, text in zip(got, ["no id at all", *TEXTS], strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.ids) == (start, ids)
        assert digests[row.doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_byte_bpe_equals_the_reference_encoder(docs):
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, byte_bpe.read_ranks().splitlines())}
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = _by_id(byte_bpe.encode_documents(docs, byte_bpe.read_ranks()))
    digests = _by_id(byte_bpe.round_trip_digests(docs, byte_bpe.read_ranks()))
    for i, text in enumerate(TEXTS):
        assert ids[i].ids == encoding.encode_ordinary(text or "")
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("k", [1, 3, 50])
def test_top_vectors_equal_brute_force(spark, k):
    random = np.random.default_rng(k)
    vectors = [(i, [float(x) for x in random.integers(-3, 4, 6) / 8]) for i in range(60)]
    odd = [(60, None), (61, [1.0, None]), (62, [float("nan")] * 6), (None, [1.0] * 6), (63, [])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = top_vectors.top_k(top_vectors.whole_numbers(frame), F.col("vec_id") % 5 == 0, k).collect()
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors} | {63: np.zeros(6)}
    expected = set()
    for q in (i for i in whole if i % 5 == 0):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)}
    assert set(map(tuple, got)) == expected


def test_segmentation_is_the_best_of_all():
    tokens = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"ca"]
    model = token_counts.UnigramModel(tokens, np.array([-3.0, -3, -3, -4, -2, -6, -1]))
    scores = dict(zip(tokens, (-3.0, -3, -3, -4, -2, -6, -1)))

    def best(word: bytes) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        options = ((best(word[n:]), scores[word[:n]]) for n in (1, 2, 3) if word[:n] in scores and n <= len(word))
        return max((s + own, n - 1) for (s, n), own in options)

    words = [bytes(w.tolist()) for w in np.random.default_rng(0).choice(list(b"abc"), (50, 9))] + [b"a", b"ab"]
    sizes = np.array([len(w) for w in words])
    count, score = model.segment(np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes, sizes)
    assert [(s, -n) for s, n in zip(score, count)] == [best(w) for w in words]


@pytest.mark.parametrize("stretch", [7, 100, 1 << 18])
def test_tokens_may_lie_anywhere_in_a_long_word(monkeypatch, stretch):
    monkeypatch.setattr(token_counts, "STRETCH_BYTES", stretch)
    scores = {b"a": -3.0, b"b": -3.0, b"c": -3.0, b"ab": -4.0, b"bc": -2.0, b"abc": -6.0, b"ca": -1.0, b"bcabca": -2.5}
    model = token_counts.UnigramModel(list(scores), np.array(list(scores.values())))
    random = np.random.default_rng(0)
    words = [bytes(random.choice(list(b"abc"), n).tolist()) for n in (5, 128, 129, 300, 700, 131)] + [b"bca" * 100]
    expected = []
    for word in words:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = ((best[end - n], scores.get(word[end - n: end])) for n in range(1, min(end, 6) + 1))
            best.append(max((total + own, n - 1) for (total, n), own in options if own is not None))
        expected.append(best[-1])
    sizes = np.array([len(w) for w in words])
    count, score = model.segment(np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes, sizes)
    assert [(s, -n) for s, n in zip(score, count)] == expected


def test_long_words_are_counted_whole(spark):
    # "ab" is cheaper as one token, and an odd beginning lets it lie across every even place.
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate([b"ab", b"x", b"a", b"b"]))
    docs = spark.createDataFrame([(1, "x" + "ab" * 200)], "doc_id long, text string")
    assert token_counts.count_tokens(docs, ranks).first().n_tokens == 201


def test_quality_measures_and_verdicts(docs):
    got = _by_id(quality.judge_documents(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k: k + 5]) for k in range(len(words) - 4))
        repeated = {k + m for k in range(len(words) - 4) if windows[tuple(words[k: k + 5])] > 1 for m in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert got[12].n_dup_lines == 1
    assert not got[9].kept and not got[13].kept and not got[1].kept


def test_hosts_of_junk_are_rejected(spark):
    rows = [(i, _prose(i, 30), "good") for i in range(60)] + [(100 + i, "$ " * 30 if i % 10 else _prose(i, 30), "bad") for i in range(60)]
    rows += [(200 + i, _prose(i, 30), f"small{i}") for i in range(5)]
    got = _by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(got[i].kept for i in [*range(60), *range(200, 205)])
    assert not any(got[100 + i].kept for i in range(60))


def test_spelling_weights_equal_plain_steps():
    # Invented words.
    encoded = [w.encode() for w in sorted({*_prose(4, 60).split()})]
    sizes = np.array([*map(len, encoded)])
    data, starts, tables = np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(sizes) - sizes, context_mixing.empty_tables()
    context_mixing.count_bits(data, starts, sizes, np.ones(len(sizes)), tables)
    got = context_mixing.Mixer(tables)
    got.learn(data, starts, sizes, lanes=1)
    chance = lambda x: 1 / (1 + math.exp(-x))
    weights, levels = np.full((8, 10, 5), 0.15), np.tile(np.linspace(-8, 8, 33), (8, 5, 1))
    for i in range(len(sizes)):
        for _, place, slots, bit in context_mixing.Lanes(data, starts[i: i + 1], sizes[i: i + 1]).walk():
            true = int(bit[0])
            seen = [[float(table[2 * int(slot[0]) + b]) - (b == true) for b in (0, 1)] for table, slot in zip(tables, slots)]
            grade = sum(sum(seen[-1]) > x for x in (0.5, 2.5, 20.5, 200.5))
            x = np.array([math.log((ones + 0.02) / (zeros + 0.02)) for zeros, ones in seen])
            x = np.concatenate([x, x * [sum(pair) / (sum(pair) + 4) for pair in seen]])
            mixed = float(x @ weights[place, :, grade])
            weights[place, :, grade] += 0.0025 * (true - chance(mixed)) * x
            spot, share = divmod((min(max(mixed, -7.99), 7.99) + 8) * 2, 1)
            own, shares = levels[place, grade, int(spot): int(spot) + 2], np.array([1 - share, share])
            own += 0.005 * (true - chance(own @ shares)) * shares
    assert np.allclose(got.learned(), np.concatenate([weights.reshape(-1), levels.reshape(-1)]), atol=1e-4)


def test_packing_places_every_token_once(spark):
    sizes = [int(x) for x in np.random.default_rng(3).integers(0, 30_000, 300)]
    counts = spark.createDataFrame([*enumerate(sizes), (None, 5)], "doc_id long, n_tokens long")
    rows = packing.pack_sequences(counts).toPandas()
    assert rows.groupby("doc_id").n_tokens.sum().to_dict() == dict(enumerate(sizes))
    for _, own in rows.sort_values(["offset", "n_tokens"]).groupby("sequence"):
        length = own.sequence_length.iloc[0]
        assert (own.offset + own.n_tokens).max() <= length and own.n_tokens.sum() == (own.offset + own.n_tokens).max()
        assert all(own.n_tokens.sum() > shorter for shorter in packing.LENGTHS if shorter < length)


def test_network_gradients_match_differences():
    network = language.ByteNetwork(["a", "b", "c"], hidden=3, kind=np.float64)
    words, targets = np.frombuffer(b"abcabdxyz", np.uint8).reshape(3, 3), np.array([0, 2, 1])
    _, gradients = network.gradients(words, targets)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), weight.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weight[at] += step
            losses.append(network.gradients(words, targets)[0])
        weight[at] += 1e-5
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(gradients[name][at], rel=1e-4)


def test_copies_do_not_crowd_out_training_texts(spark, monkeypatch):
    trained = []
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 20)
    monkeypatch.setattr(language.ByteNetwork, "train", lambda self, words, targets: trained.append((set(words), set(targets))))
    # Invented texts of one word each; every text of language "a" has 300 copies.
    rows = [(f"a{i}", "a") for i in range(15)] * 300 + [(f"b{i}", "b") for i in range(15)]
    language.train_network(spark.createDataFrame(rows, "text string, lang string"))
    assert trained == [({f"{x}{i}".encode() for x in "ab" for i in range(15)}, {0, 1})]


def test_near_duplicates_equal_brute_force(docs):
    got = _by_id(near_duplicates.near_duplicates(docs))
    assert {i: got[i].class_id for i in range(len(TEXTS))} == {i: 0 if i in (4, 5) else i for i in range(len(TEXTS))}
    assert [got[i].n_links for i in (0, 4, 5, 6, 1)] == [2, 2, 2, 0, 0] and got[None].class_id is None


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 4)
    words = _prose(5, 200).split()
    rows = [(i, " ".join(words[:i] + ["changed"] + words[i + 1:])) for i in range(10, 30)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(10, 19)}


def test_components_join_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(90, 80), (80, 90), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


def test_repeated_passages_equal_brute_force(docs):
    got = _by_id(repeated_passages.removal_digests(docs))
    first: dict[bytes, int] = {}
    data = [(t or "").encode() for t in TEXTS]
    for i, text in enumerate(data):
        for k in range(len(text) - 49):
            first.setdefault(text[k: k + 50], i)
    for i, text in enumerate(data):
        gone = {k + m for k in range(len(text) - 49) if first[text[k: k + 50]] < i for m in range(50)}
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        assert (got[i].n_removed, got[i].kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())
    assert got[7].n_removed >= len(PASSAGE)


@pytest.mark.parametrize("most", [150, 600, 10**6])
def test_strings_meet_across_suffix_arrays(most):
    random = np.random.default_rng(most)
    texts = [bytes(random.choice(list(b"ab\0"), random.integers(50, 140), p=[0.9, 0.08, 0.02]).tolist()) for _ in range(40)]
    docs = random.integers(0, 30, 40)
    least: dict[bytes, int] = {}
    for text, doc in zip(texts, docs):
        for k in range(len(text) - 49):
            least[text[k: k + 50]] = min(least.get(text[k: k + 50], 99), doc)
    got = repeated_passages.earliest_documents(
        np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]), docs, most)
    assert got.tolist() == [least[t[k: k + 50]] for t in texts for k in range(len(t) - 49)]


def test_pipeline_keeps_columns_and_clean_documents(spark):
    rows = [(i, _prose(i, 80), "xx", f"s{i % 4}", 0, None, None) for i in range(40)]
    rows += [(100, rows[0][1], "xx", "s0", 0, None, None), (101, "12 34", "xx", "s1", 0, None, None), (102, "$ " * 50, "xx", "s1", 0, None, None)]
    docs = left = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.keep(stage(spark, left, ""), "test")
        assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(range(40))
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, left, "").collect()} == set(range(40))


def test_pipeline_tells_rows_with_equal_or_no_doc_id_apart(spark):
    clean = [_prose(i, 80) for i in range(40)]
    rows = [(i, t) for i, t in enumerate(clean)]
    # Repeated rows, an id that a clean and a junk text share, and rows without an id.
    rows += [(0, clean[0]), (0, clean[0]), (1, "$ " * 50), (None, _prose(50, 80)), (None, "12 34"), (None, clean[3])]
    # Two texts under one id, each with a passage of an earlier one.
    rows += [(60, f"{_prose(60, 60)} {clean[5][:200]}"), (60, f"{_prose(61, 60)} {clean[6][:200]}")]
    left = spark.createDataFrame([(i, t, "xx", f"s{k % 4}", 0, None, None) for k, (i, t) in enumerate(rows)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.keep(stage(spark, left, ""), "test")
    got = [(r.doc_id, r.text) for r in left.collect()]
    cut = sorted(t for i, t in got if i == 60)
    assert sorted(x for x in got if x[0] not in (60, None)) == list(enumerate(clean))
    assert [t for i, t in got if i is None] == [_prose(50, 80)]
    assert [t.strip() for t in cut] == sorted([_prose(60, 60), _prose(61, 60)])


def test_pipeline_stages_take_any_columns_and_empty_tables(spark):
    # Columns that bear names which a stage might use itself, and a null text.
    schema = "row string, doc_id long, text string, lang string, source string, n_chars int, row_ string, class_id int"
    rows = [("r", i, _prose(i, 80), "xx", None, 7, "s", i) for i in range(12)] + [("r", 20, None, None, None, None, None, None)]
    rows.append(("r", 13, f"{_prose(13, 60)} {rows[0][2][:200]}", "xx", None, 7, "s", 13))
    for some, kept in ((rows, {*range(12), 13}), ([], set())):
        docs = left = spark.createDataFrame(some, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = corpus_pipeline.keep(stage(spark, left, ""), "test")
            assert left.dtypes == docs.dtypes
        got = _by_id(left)
        assert set(got) == kept
        assert all(r.n_chars == (len(r.text) if i == 13 else 7) and r.class_id == i and r.row == "r" for i, r in got.items())
