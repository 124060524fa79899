"""Byte-level BPE: encode texts to token ids and decode them again.

Distinct words are encoded together: their symbols lie in one flat array, and
each round merges, in every word, the pair of lowest rank, which a binary search
over the sorted pair keys finds.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerflow.llm.batches import with_columns

#: How byte-level BPE cuts a text into words before merging.
WORDS = regex.compile(r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+""")
#: Words whose ids a worker remembers; it starts afresh beyond that.
REMEMBERED = 200_000
NONE = np.iinfo(np.int32).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Token bytes by id, special tokens, and merges sorted by pair key (left id * size + right id)."""

    tokens: list[bytes]
    special: dict[str, int]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    pair_yields: np.ndarray
    known: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, text: str) -> Vocabulary:
        """From the content of a `tokenizer.json` file with a byte-level BPE model."""
        spec = json.loads(text)
        vocab, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        as_byte = byte_characters()
        size = max([*vocab.values(), *special.values()]) + 1
        tokens = [b""] * size
        for token, i in vocab.items():
            tokens[i] = bytes(as_byte[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        byte_ids = np.zeros(256, np.int64)
        for char, b in as_byte.items():
            byte_ids[b] = vocab[char]
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        first_use = np.full(size, NONE)
        np.minimum.at(first_use, keys // size, np.arange(len(keys)))
        np.minimum.at(first_use, keys % size, np.arange(len(keys)))
        yields = first_use[merged] < np.arange(len(keys))
        end = [NONE, NONE]  # for the indices -2 and -1: no such merge, end of the word
        return cls(tokens, special, byte_ids, keys[order], np.append(order, end).astype(np.int32), np.append(merged[order], end), np.append(yields[order], [False, False]))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair among the sorted pair keys; -2 where no merge takes it."""
        keys = left * len(self.tokens) + right
        at = np.searchsorted(self.pair_keys, keys).astype(np.int32)
        at[self.pair_keys[np.minimum(at, len(self.pair_keys) - 1)] != keys] = -2
        return at

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each (non-empty) word, as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        pair = np.append(self.look_up(symbols[:-1], symbols[1:]), -1)
        pair[np.cumsum(sizes) - 1] = -1
        finished = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            rank = self.pair_ranks[pair]
            lowest = np.minimum.reduceat(rank, starts)
            lowest = np.repeat(lowest, np.diff(starts, append=len(symbols)))
            live = lowest < NONE
            if not live.all():
                finished.append((word[~live], symbols[~live]))
                word, symbols, pair, rank, lowest = word[live], symbols[live], pair[live], rank[live], lowest[live]
            if not len(symbols):
                break
            chosen = np.flatnonzero(rank == lowest)
            # In a run like "aaaa" the pairs overlap: every second one is merged, from the left.
            first = np.diff(chosen, prepend=-2) != 1
            chosen = chosen[(chosen - chosen[first][np.cumsum(first) - 1]) % 2 == 0]
            # A merge whose token can take part in an earlier one is done once, then ranks are compared again.
            again = np.diff(word[chosen], prepend=-1) == 0
            chosen = chosen[~(again & self.pair_yields[pair[chosen]])]
            symbols[chosen] = self.pair_ids[pair[chosen]]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            pair[chosen] = pair[chosen + 1]
            symbols, word, pair = symbols[keep], word[keep], pair[keep]
            # Only pairs beside a merged symbol have changed.
            merged = chosen - np.arange(len(chosen))
            right = merged[pair[merged] != -1] if len(merged) else merged
            left = merged[merged > 0] - 1
            left = left[word[left] == word[left + 1]]
            beside = np.concatenate((left, right))
            pair[beside] = self.look_up(symbols[beside], symbols[beside + 1])
        word, symbols = (np.concatenate(x) for x in zip(*finished, strict=True))
        ids = symbols[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as by `merge`. Special tokens in a text become their own ids."""
        marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        cut = []
        for text in texts:
            if any(mark in text for mark in self.special):
                parts = marks.split(text)
                cut.append([w for part in parts for w in ([part] if part in self.special else WORDS.findall(part))])
            else:
                cut.append(WORDS.findall(text))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*cut) - self.known.keys()
        for mark in self.special.keys() & new:
            self.known[mark] = np.array([self.special[mark]], "<u4").tobytes()
            new.remove(mark)
        self.known.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids. Bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def load_vocabulary(docs: DataFrame, path: str):
    """The vocabulary file, shared with the workers. Its size doesn't depend on the corpus.

    A plain path is read where the driver program runs, one with a scheme through Spark.
    """
    spark = docs.sparkSession
    text = spark.read.text(path, wholetext=True).head()[0] if "://" in path else Path(path).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(Vocabulary.load(text))


def encode(docs: DataFrame, vocabulary, column: str = "text", output: str = "ids", drop: bool = False) -> DataFrame:
    """`docs` with the token ids of `column` in the binary column `output`.

    Ids are little-endian unsigned 32-bit integers, the usual layout of token
    files. A null or empty text has no ids (an empty value). All rows and other
    columns are kept, but for `column` with `drop`; a column named like `output`
    is replaced. `vocabulary` comes from `load_vocabulary`.
    """
    return with_columns(docs, column, {output: "binary"}, lambda texts: [vocabulary.value.encode([t or "" for t in texts.to_pylist()])], drop)


def decode(docs: DataFrame, vocabulary, column: str = "ids", output: str = "text", drop: bool = False) -> DataFrame:
    """`docs` (with `drop`, without `column`) with the text of its packed ids in the string column `output`; null ids give an empty text."""

    def texts(ids: pa.Array) -> list[list[str]]:
        return [[vocabulary.value.decode(value or b"") for value in ids.to_pylist()]]

    return with_columns(docs, column, {output: "string"}, texts, drop)
