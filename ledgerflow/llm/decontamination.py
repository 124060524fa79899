"""Find passages of benchmark items in documents.

Documents and items are cut into windows about as large as the items. Windows
with nearly equal SimHash fingerprints are candidates; four tables, one for each
16 bits of a fingerprint, find all within Hamming distance 3. A candidate counts
if the five-word shingles of the item and of the passage then agree by weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.batches import slices
from ledgerflow.llm.storage import stored

SIMILARITY = 0.8
SHINGLE = 5
#: Fingerprints are made of whole blocks of so many words.
BLOCK = 4
RADIUS = 3
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000


def window_blocks(size: int) -> int:
    """Blocks of the largest window that lies, block-aligned, in an unchanged part of every passage similar enough to an item of `size` words."""
    lost = int((size - SHINGLE + 1) * (1 - SIMILARITY) / (1 + SIMILARITY))
    unchanged = (size - lost) // (lost // SHINGLE + 1)
    return (unchanged - BLOCK + 1) // BLOCK


def bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


def fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of windows, from how many of their `size` words have each bit set."""
    return np.packbits(sums > size // 2, axis=1).view(np.uint64).ravel()


class Index:
    """Fingerprints of all windows of the items, by window size and by each 16 bits."""

    def __init__(self, ids: list, texts: list[str | None], repeated: dict[int, int]):
        """`repeated`: shingles that several items of the whole benchmark have, with the number of these items."""
        hashes, bounds = words.words(pa.array(texts, pa.string()))
        self.ids, self.items = ids, [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.shingles = [words.shingles(item, SHINGLE) for item in self.items]
        self.weights = [np.array([1 / repeated.get(s, 1) for s in item.view(np.int64).tolist()]) for item in self.shingles]
        windows: dict[int, list] = {}
        for i, item in enumerate(self.items):
            blocks = window_blocks(len(item))
            if blocks > 0:
                size = blocks * BLOCK
                total = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits(item), axis=0, dtype=np.int32)))
                prints = fingerprints(total[size:] - total[:-size], size)
                windows.setdefault(blocks, []).append((prints, np.full(len(prints), i), np.arange(len(prints))))
        self.by_size = {}
        for blocks, found in windows.items():
            prints, item, offset = (np.concatenate(c) for c in zip(*found, strict=True))
            tables = []
            for quarter in prints.view(np.uint16).reshape(-1, 4).T:
                order = np.argsort(quarter, kind="stable")
                tables.append((np.searchsorted(quarter[order], np.arange(65537)), order))
            self.by_size[blocks] = (prints, item, offset, tables)

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """(item, position of its first word) wherever a window of `hashes` looks like one of the item."""
        count = len(hashes) // BLOCK
        blocks = bits(hashes[: count * BLOCK]).reshape(count, BLOCK, 64).sum(axis=1, dtype=np.uint8)
        total = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(blocks, axis=0, dtype=np.int32)))
        found: set[tuple[int, int]] = set()
        for size, (prints, item, offset, tables) in self.by_size.items():
            if count < size:
                continue
            seen = fingerprints(total[size:] - total[:-size], size * BLOCK)
            for quarter, (starts, order) in zip(seen.view(np.uint16).reshape(-1, 4).T, tables, strict=True):
                n = (starts[1:] - starts[:-1])[quarter]
                at = np.flatnonzero(n)
                n = n[at]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at, entry = np.repeat(at, n), order[np.repeat(starts[quarter[at]], n) + step]
                near = np.bitwise_count(seen[at] ^ prints[entry]) <= RADIUS
                at, entry = at[near], entry[near]
                found.update(zip(item[entry].tolist(), (at * BLOCK - offset[entry]).tolist(), strict=True))
        return found

    def similarity(self, item: int, passage: np.ndarray) -> float:
        """Share of the common shingles in all, by number or by weight, whichever is larger.

        By weight, a shingle of several items counts less, and one that only the
        passage has counts as much as the item's shingles do on average.
        """
        own, weights, other = self.shingles[item], self.weights[item], words.shingles(passage, SHINGLE)
        common = np.isin(own, other, assume_unique=True)
        number, foreign = int(common.sum()), len(other) - int(common.sum())
        return max(number / (len(own) + foreign), float(weights[common].sum() / (weights.sum() + foreign * weights.mean())))


def repeated_shingles(items: DataFrame) -> DataFrame:
    """shingle, n and passes: shingles of more than one of the `items` (text, pass), how many have them, and in which passes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = words.shingles(words.words(pa.array([text.as_py()], pa.string()))[0], SHINGLE).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number)), pa.array(found)], names=["pass", "shingle"])

    shingles = items.select("pass", "text").mapInArrow(run, "pass long, shingle long")
    return shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.collect_set("pass").alias("passes")).where("n > 1")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage.

    Columns: `key`, `item`, similarity (0.8 to 1) and first_word, where the most
    similar passage begins (counted from 0). Null texts hold nothing. Items of
    fewer than eight words are no evidence of a leak and match nothing; neither
    do null ones. Repeated rows give repeated results. Items are shared with
    the workers, ITEMS_PER_PASS at a time.
    """
    known = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).alias("id"), F.col(item_text).alias("text")).distinct()
    passes = known.count() // ITEMS_PER_PASS + 1
    known = known.withColumn("pass", F.pmod(F.xxhash64("id", "text"), F.lit(passes)))
    repeated = stored(repeated_shingles(known))
    kinds = f"`{key}` {docs.schema[key].dataType.simpleString()}, `{item}` {benchmark.schema[item].dataType.simpleString()}"

    def one_pass(number: int) -> DataFrame:
        rows = known.where(F.col("pass") == number).collect()
        several = repeated.where(F.array_contains("passes", F.lit(number).cast("long"))).select("shingle", "n").toArrow()
        counts = dict(zip(*(c.to_pylist() for c in several.columns), strict=True))
        index = docs.sparkSession.sparkContext.broadcast(Index([r["id"] for r in rows], [r["text"] for r in rows], counts))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, length in slices(batch.column(1), 1 << 20):
                    part = batch.slice(start, length)
                    hashes, bounds = words.words(part.column(1))
                    best: dict[tuple[int, int], tuple[float, int]] = {}
                    for i, first in index.value.candidates(hashes):
                        size = len(index.value.items[i])
                        doc = int(np.searchsorted(bounds, min(max(first + size // 2, 0), len(hashes) - 1), side="right")) - 1
                        begin, end = max(first, bounds[doc]), min(first + size, bounds[doc + 1])
                        score = index.value.similarity(i, hashes[begin:end])
                        if score >= SIMILARITY:
                            best[doc, i] = max(best.get((doc, i), (0.0, 0)), (score, -int(begin - bounds[doc])))
                    if best:
                        docs_, items = zip(*best, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [
                                part.column(0).take(pa.array(docs_)),
                                pa.array([index.value.ids[i] for i in items]),
                                pa.array([s for s, _ in best.values()]),
                                pa.array([-p for _, p in best.values()], pa.int64()),
                            ],
                            names=[key, item, "similarity", "first_word"],
                        )

        return docs.select(key, text).mapInArrow(run, f"{kinds}, similarity double, first_word long")

    return reduce(DataFrame.union, map(one_pass, range(passes)))
