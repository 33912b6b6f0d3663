"""Fast batch tokenizing with a public word-level BPE vocabulary.

The vocabulary lower-cases text, drops white space and never merges across it,
so the ids of a text are the ids of its white-space separated words, one after
the other. Every distinct word of a batch is therefore tokenized once and its
ids are copied to all places where it stands.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BATCH_BYTES = 8 << 20
MAX_CACHED_WORDS = 600_000
# Words of Latin letters with only ASCII marks behind them need no Unicode
# normalization: letters and marks can go straight to the merge model.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
# Byte-level vocabularies write each byte as a printable character: printable
# Latin-1 bytes stand for themselves, all others for the code points from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARACTERS = "".join(chr(256 + _OTHERS.index(b) if b in _OTHERS else b) for b in range(256))


class WordTokenizer:
    """Token ids of whole texts, equal to encoding each text in one piece without special tokens."""

    def __init__(self, vocabulary_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(vocabulary_file)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._forget()

    def _forget(self) -> None:
        self._spans: dict[str, int] = {}
        self._pool, self._used = np.empty(1 << 16, np.int32), 0

    def _word_ids(self, word: str) -> list[int]:
        tokenize = self._tokenizer.model.tokenize
        if word.isascii() and word.isalpha():
            return [token.id for token in tokenize(word.lower())]
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        letters = codecs.charmap_decode(plain[1].lower().encode(), "strict", BYTE_CHARACTERS)[0]
        return [token.id for part in (letters, plain[2]) if part for token in tokenize(part)]

    def _learn(self, words: list[str]) -> None:
        """Tokenize words that were not met before."""
        spans, used, ids = self._spans, self._used, []
        for word in words:
            if word not in spans:
                own = self._word_ids(word)
                spans[word] = used + len(ids) << 32 | len(own)
                ids += own
        self._used = used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.concatenate([self._pool, np.empty(max(self._used, len(self._pool)), np.int32)])
        self._pool[used:self._used] = ids

    def encode(self, texts: pa.StringArray, run_bytes: int = BATCH_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, row bounds, ids) for runs of rows with about ``run_bytes`` of text; null texts count as empty.

        The ids of the run's row i are ``ids[bounds[i]:bounds[i + 1]]``.
        """
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + run_bytes, "right")))
            yield first, *self._encode_run(pc.fill_null(texts.slice(first, last - first), ""))
            first = last

    def _encode_run(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if len(self._spans) > MAX_CACHED_WORDS:
            self._forget()
        words = pc.ascii_split_whitespace(texts)
        word_bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)])
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        spans = np.fromiter(map(self._spans.__getitem__, distinct), np.int64, len(distinct))
        spans = spans[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = spans & 0xFFFFFFFF
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat((spans >> 32) - ends[:-1], lengths)
        places += np.arange(len(places))
        return ends[word_bounds], self._pool[places]


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary_file: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once per process and kept between tasks."""
    return WordTokenizer(vocabulary_file)
