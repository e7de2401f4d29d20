"""Token ids of whole texts with a word-level BPE tokenizer file.

The tokenizer lower-cases, drops white space and never joins characters across
it, so a text's ids are the ids of its lower-case words in order.  Words are encoded by the
`tokenizers` library once per worker and then looked up.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.text import Words, split_words, take_ranges, to_strings

# Words that a worker remembers before it starts afresh, to bound its memory.
REMEMBERED_WORDS = 1_000_000
# Text encoded at a time: in longer stretches more words are the same.
ENCODED_BYTES = 12 << 20


class WordTokenizer:
    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        self.remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        # The names of special tokens inside a text are ordinary characters.
        self.tokenizer.encode_special_tokens = True
        # Words of the letters a to z need neither normalising nor splitting.
        self.plain = Tokenizer.from_str(definition)
        self.plain.encode_special_tokens = True
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str], tokenizer) -> None:
        """Encode new words as one text and cut its ids at the words' places."""
        encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
        new = np.array(encoding.ids, np.uint32)
        at = np.fromiter((a for a, _ in encoding.offsets), np.int64, len(new))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        first, used = len(self.known), int(self.ends[-1])
        self.known.update(zip(words, range(first, first + len(words))))
        if used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(new)), np.uint32)])
        self.ids[used: used + len(new)] = new
        self.ends = np.concatenate([self.ends, used + np.searchsorted(at, ends)])

    def _places(self, distinct: pa.Array) -> np.ndarray:
        words = to_strings(distinct)
        if len(self.known) > self.remembered:
            self._forget()
        plain = pc.match_substring_regex(distinct, "^[a-z]+$").to_pylist()
        for tokenizer, own in ((self.plain, True), (self.tokenizer, False)):
            unknown = [w for w, p in zip(words, plain) if p is own and w not in self.known]
            for i in range(0, len(unknown), 5_000):
                self._learn(unknown[i: i + 5_000], tokenizer)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids per text."""
        words = split_words(pc.ascii_lower(texts))
        places = self._places(words.distinct)[words.codes]
        lengths = self.ends[places + 1] - self.ends[places]
        return take_ranges(self.ids, self.ends[places], lengths), self._per_text(words, lengths)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids per text."""
        words = split_words(pc.ascii_lower(texts))
        places = self._places(words.distinct)[words.codes]
        return self._per_text(words, self.ends[places + 1] - self.ends[places])

    @staticmethod
    def _per_text(words: Words, lengths: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows, weights=lengths, minlength=len(words.counts)).astype(np.int64)


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str, remembered: int = REMEMBERED_WORDS) -> WordTokenizer:
    """The tokenizer for a definition in JSON, kept between a worker's tasks."""
    return WordTokenizer(definition, remembered)


def read_definition(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's text, read on the driver and sent along with the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
