"""Token ids of many texts with a public tokenizer file.

The tokenizer splits at white space, so a text's ids are the ids of its words in
order. Frequent words are encoded once per worker and then looked up by a 64-bit
hash, which makes long corpora several times cheaper than encoding every text.
New words of Latin letters are encoded many at a time as one text, and told apart by
the ids that end a word.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mailrisk.llm.tables import text_bytes
from mailrisk.llm.words import SPACED, word_hashes, word_spans

END_ID = 1
KNOWN_WORDS = 1_000_000  # that one worker keeps
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_workers: dict[int, "WordEncoder"] = {}


def tokenizer_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's JSON for the executors; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def worker_encoder(source: Broadcast) -> WordEncoder:
    """This worker's encoder for a tokenizer file; it stays between tasks."""
    key = hash(source.value)
    if key not in _workers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _workers[key] = WordEncoder(Tokenizer.from_str(source.value))
    return _workers[key]


class WordEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for piece, i in tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        # Hashes in sorted order with the words' numbers; by number, where a word's ids start and how many there are.
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return self.hashes[place] != hashes if len(self.hashes) else np.ones(len(hashes), bool)

    def _encode_all(self, texts: list[str], lot: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        # In small lots: the library's result for a text is far larger than its ids.
        found = [e.ids for at in range(0, len(texts), lot)
                 for e in self.tokenizer.encode_batch_fast(texts[at:at + lot], add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int32, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        letters = np.fromiter((_LETTERS.fullmatch(w) is not None for w in words), bool, len(words))
        simple = [words[k] for k in np.flatnonzero(letters)]
        joined, _ = self._encode_all([" ".join(simple[at:at + 512]) for at in range(0, len(simple), 512)], 8)
        single, single_counts = self._encode_all([words[k] for k in np.flatnonzero(~letters)], 4096)
        counts = np.concatenate([np.diff(np.flatnonzero(self.ends_word[joined]), prepend=-1), single_counts]).astype(np.int32)
        hashes = np.concatenate([hashes[letters], hashes[~letters]])
        order = np.argsort(hashes)
        place = np.searchsorted(self.hashes, hashes[order])
        self.numbers = np.insert(self.numbers, place, (len(self.starts) + order).astype(np.int32))
        self.hashes = np.insert(self.hashes, place, hashes[order])
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts, dtype=np.int64) - counts)
        self.counts = np.append(self.counts, counts)
        self.ids = np.concatenate([self.ids, joined, single])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the end id, and the number of ids of each text."""
        data, offsets = text_bytes(texts)
        start, end, row = word_spans(data, offsets, SPACED)
        # A final comma or full stop after an ASCII or Latin-1 letter is a token of its own.
        last, before, lead = data[end - 1], data[np.maximum(end - 2, 0)], data[np.maximum(end - 3, 0)]
        latin = (lead == 0xC3) & (before != 0x97) & (before != 0xB7) & (end - start > 2)
        letter = ((before | 32) >= 97) & ((before | 32) <= 122) | latin
        ends = np.flatnonzero((end - start > 1) & ((last == 44) | (last == 46)) & letter)
        marks = end[ends]
        end[ends] -= 1
        start, end, row = np.insert(start, ends + 1, marks - 1), np.insert(end, ends + 1, marks), np.insert(row, ends + 1, row[ends])
        # Case is ignored only where lowering cannot change how characters combine or hide a special token.
        plain = np.concatenate([[0], np.cumsum((data >= 128) | (data == 60))])
        exact = np.flatnonzero(plain[end] > plain[start])
        hashes = word_hashes(data, start, end, lower=True)
        hashes[exact] = ~word_hashes(data, start[exact], end[exact], lower=False)

        code, distinct = pd.factorize(hashes)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        missing = np.flatnonzero(self._missing(distinct))
        if len(missing):
            first = np.empty(len(distinct), np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            raw = data.tobytes()
            self._learn(distinct[missing], [raw[start[k]:end[k]].decode() for k in first[missing]])
        number = self.numbers[np.searchsorted(self.hashes, distinct)][code]
        count = self.counts[number]
        ends = np.cumsum(count)
        flat = self.ids[np.arange(count.sum()) + np.repeat(self.starts[number] - ends + count, count)]
        length = np.bincount(row, weights=count, minlength=len(texts)).astype(np.int64)
        return np.insert(flat, np.cumsum(length), END_ID), length + 1
