"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text word by word, forwards and backwards, and labels
every byte.  A document's probabilities are the mean over all its bytes.  Each
word is read from a fresh state, so equal words of a batch are read once.

The network is trained on the driver in numpy, by backpropagation through
time, on a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import slices, split_words, take_ranges, text_bytes, to_strings

HIDDEN = 16
# Longer words are read in parts of this many bytes.
WORD_BYTES = 24
# Documents per language, and words of those, that training uses.
SAMPLE_DOCUMENTS = 200
SAMPLE_WORDS = 30_000
STEPS = 500
BATCH = 512
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteNetwork:
    """Two gated recurrent layers, one per direction, and a softmax over both states at every byte."""

    def __init__(self, languages: list[str], seed: int = 0, hidden: int = HIDDEN, kind=np.float32):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.2).astype(kind)
        self.languages, self.hidden = languages, hidden
        self.weights = {f"{name}{d}": value for d in "fb" for name, value in (
            ("input", draw(256, 3 * hidden)), ("state", draw(hidden, 3 * hidden)))}
        self.weights["out"] = draw(2 * hidden, len(languages))
        self.weights["bias"] = np.zeros(len(languages), kind)

    def _step(self, d: str, byte: np.ndarray, h: np.ndarray):
        n = self.hidden
        x, s = self.weights["input" + d][byte], h @ self.weights["state" + d]
        gates = _sigmoid(x[:, : 2 * n] + s[:, : 2 * n])
        z, r = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n:] + r * s[:, 2 * n:])
        return new + z * (h - new), (byte, h, z, r, new, s[:, 2 * n:])

    def _states(self, words: np.ndarray, d: str, steps: list | None = None) -> np.ndarray:
        """States at every byte of words of one length, of shape (length, words, hidden)."""
        length = words.shape[1]
        out = np.zeros((length, len(words), self.hidden), self.weights["out"].dtype)
        h = np.zeros_like(out[0])
        for t in range(length) if d == "f" else range(length - 1, -1, -1):
            out[t], kept = self._step(d, words[:, t], h)
            h = out[t]
            if steps is not None:
                steps.append((t, kept))
        return out

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.weights["out"] + self.weights["bias"]
        e = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def label(self, words: np.ndarray) -> np.ndarray:
        """Language probabilities summed over the bytes of each word; words have one length."""
        both = np.concatenate([self._states(words, "f"), self._states(words, "b")], axis=-1)
        return self._probabilities(both).sum(axis=0)

    def gradients(self, words: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over all bytes, and its gradients by backpropagation through time."""
        steps: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self._states(words, d, steps[d]) for d in "fb"], axis=-1)
        p = self._probabilities(both)
        each = np.arange(len(words))
        loss = -float(np.log(p[:, each, targets] + 1e-30).mean())
        error = p.copy()
        error[:, each, targets] -= 1
        error /= error.shape[0] * error.shape[1]
        out = {"out": np.einsum("tnh,tnk->hk", both, error), "bias": error.sum(axis=(0, 1))}
        to_states = error @ self.weights["out"].T
        n = self.hidden
        for i, d in enumerate("fb"):
            w = self.weights["state" + d]
            g_input, g_state = np.zeros_like(self.weights["input" + d]), np.zeros_like(w)
            back = np.zeros((len(words), n), w.dtype)
            for t, (byte, h, z, r, new, s) in reversed(steps[d]):
                g = back + to_states[t][:, i * n: (i + 1) * n]
                g_new = g * (1 - z) * (1 - new * new)
                g_gates = np.concatenate([g * (h - new) * z * (1 - z), g_new * s * r * (1 - r)], axis=1)
                from_state = np.concatenate([g_gates, g_new * r], axis=1)
                np.add.at(g_input, byte, np.concatenate([g_gates, g_new], axis=1))
                g_state += h.T @ from_state
                back = g * z + from_state @ w.T
            out["input" + d], out["state" + d] = g_input, g_state
        return loss, out

    def train(self, words: list[bytes], targets: np.ndarray, steps: int = STEPS, rate: float = 0.02) -> None:
        """Adam over batches of words of one length; lengths come up as often as their bytes."""
        random = np.random.default_rng(1)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        by_length = {int(n): np.flatnonzero(sizes == n) for n in np.unique(sizes)}
        share = np.array([len(v) * k for k, v in by_length.items()], float)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            length = random.choice(list(by_length), p=share / share.sum())
            own = random.choice(by_length[length], min(BATCH, len(by_length[length])), replace=False)
            batch = np.frombuffer(b"".join(words[i] for i in own), np.uint8).reshape(len(own), length)
            _, gradients = self.gradients(batch, targets[own])
            for k, g in gradients.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step))
                                    / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(m.dtype)


def _parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of words cut into parts: all bytes, part starts and sizes, and the word of each part."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    n = np.maximum(-(-sizes // WORD_BYTES), 1)
    word = np.repeat(np.arange(len(sizes)), n)
    k = np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n)
    return data, offsets[:-1][word] + k * WORD_BYTES, np.minimum(sizes[word] - k * WORD_BYTES, WORD_BYTES), word


def train_network(labelled: DataFrame) -> ByteNetwork | None:
    """Fit a network to documents with `text` and `lang`; None if no labelled document has a word.

    The sample holds up to SAMPLE_DOCUMENTS different texts of every language,
    picked by their hash, and up to SAMPLE_WORDS of their words.  Copies of a
    text count once.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("hash"))
    sizes = {r["lang"]: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return None
    # A share of each language that yields somewhat more than is needed.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 1.5 * SAMPLE_DOCUMENTS / n))])
    draw = F.pmod("hash", F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(draw <= share[F.col("lang")]).groupBy("lang", "hash").agg(F.min("text").alias("text")) \
        .select("lang", "text", draw.alias("draw")).toPandas()
    sample = sample.sort_values(["lang", "draw", "text"]).groupby("lang").head(SAMPLE_DOCUMENTS)
    languages = sorted(sizes)
    words = split_words(pc.ascii_lower(pa.array(sample["text"], pa.string())))
    if not len(words.codes):
        return None
    target = np.array([languages.index(x) for x in sample["lang"]])[words.rows]
    random = np.random.default_rng(0)
    # As many words of every language.
    each = SAMPLE_WORDS // len(languages)
    chosen = np.concatenate([random.choice(own, each) for i in range(len(languages))
                             if len(own := np.flatnonzero(target == i))])
    distinct = [w.encode() for w in to_strings(words.distinct)]
    network = ByteNetwork(languages)
    network.train([distinct[i][:WORD_BYTES] for i in words.codes[chosen]], target[chosen])
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    The score is the language's mean probability over the text's bytes.  A
    text without a letter, or null, is `und` with score 0; so is every text if
    there is no network.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            languages, scores = predict(network, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double")


def predict(network: ByteNetwork | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language and score of each text, as `identify` gives them."""
    words = split_words(pc.ascii_lower(texts))
    n = len(texts)
    best, score = np.zeros(n, np.int64), np.zeros(n)
    lettered = np.zeros(n, bool)
    if network is not None and len(words.codes):
        found, sizes = _read_words(network, words.distinct)
        sums = np.stack([np.bincount(words.rows, found[words.codes, k], n) for k in range(found.shape[1])], axis=1)
        mean = sums / np.maximum(np.bincount(words.rows, sizes[words.codes], n), 1)[:, None]
        best, score = mean.argmax(axis=1), np.clip(mean.max(axis=1), 0, 1)
        letters = pc.match_substring_regex(words.distinct, r"\p{L}").to_numpy(zero_copy_only=False)
        lettered = np.bincount(words.rows, letters[words.codes], n) > 0
    names = np.array([*(network.languages if network else []), UNDETERMINED], object)
    return names[np.where(lettered, best, len(names) - 1)], np.where(lettered, score, 0.0)


def _read_words(network: ByteNetwork, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities summed over each word's bytes, and the words' sizes."""
    data, starts, sizes, word = _parts(distinct)
    found = np.zeros((len(distinct), len(network.languages)))
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        for i in range(0, len(own), 8192):
            some = own[i: i + 8192]
            read = take_ranges(data, starts[some], sizes[some]).reshape(len(some), size)
            np.add.at(found, word[some], network.label(read))
    return found, np.bincount(word, sizes, len(distinct))
