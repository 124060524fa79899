"""Score texts with a bigram model whose counts lie in a log-frequency Bloom filter.

Counts of words and word pairs are quantised on a logarithmic scale. A count of
level q is stored as q entries (n-gram, 1) to (n-gram, q) of a Bloom filter and
read by probing until an entry is missing. The filter grows with the n-grams; it
is sent to the workers in pieces of bounded size, of which each holds one at a
time. Exact word counts stay in a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.batches import slices
from ledgerflow.llm.bloom import Filter
from ledgerflow.llm.storage import discard, stored

#: Level q stands for counts from LEVEL_BASE ** (q - 1).
LEVEL_BASE = 1.5
#: Largest piece of the filter, in bits, unless a single part of the n-grams needs more.
MOST_BITS = 1 << 28
BITS_PER_ENTRY, PROBES = 10, 5
#: Share of a word's probability that depends on the word before; the rest is its own frequency.
PAIR_SHARE = 0.1
#: Most words whose exact counts go to every worker; those of rarer words are joined.
FREQUENT = 1_000_000
#: Bytes of text whose words are hashed at a time.
HASHED_BYTES = 1 << 20
#: Bytes of text whose n-grams are summed before they are shuffled.
SUMMED_BYTES = 16 << 20
#: Bytes of text, about, for each part of the n-grams; a part is one row, and a task holds one at a time.
BYTES_PER_PART = 4 << 20
#: Parts that a task gets one after another, about.
PARTS_PER_TASK = 8
#: Bytes of text that are looked up in one piece of the filter after another.
PROBED_BYTES = 8 << 20
#: N-grams that are hashed, or looked up in a piece, at a time.
PROBED_GRAMS = 1 << 17
END = np.uint64(0x656E64)
WORD, PAIR = 1, 2


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words and its end token, and where each text begins."""
    hashes, sizes = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in slices(texts, HASHED_BYTES):
        found, bounds = words.words(texts.slice(*part))
        hashes.append(np.insert(found, bounds[1:], END))
        sizes.append(np.diff(bounds) + 1)
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


def pairs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before; a text's first token follows an end token."""
    found = np.roll(hashes, 1)
    found[bounds[:-1]] = END
    for start in range(0, len(found), PROBED_GRAMS):
        some = slice(start, start + PROBED_GRAMS)
        found[some] = words.mix(found[some] * np.uint64(words.STEP) + hashes[some])
    return found


def levels(counts: np.ndarray) -> np.ndarray:
    return (np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.uint8) + np.uint8(1)


def level_counts() -> np.ndarray:
    """A typical count of each level, from 0: the geometric middle of its whole numbers."""
    edges = np.ceil(LEVEL_BASE ** np.arange(100) - 1e-9)
    return np.concatenate(([0.0], np.sqrt(edges * np.maximum(edges, np.ceil(edges * LEVEL_BASE) - 1))))


def counted(docs: DataFrame, text: str, parts: int) -> DataFrame:
    """part, kind (WORD or PAIR) and packed hashes and levels of all n-grams; each n-gram is in one row.

    counts: packed exact counts, of words only. total: their sum. sizes: number of n-grams by level.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(0), SUMMED_BYTES):
                hashes, bounds = tokens(batch.column(0).slice(start, length))
                for kind in (PAIR, WORD):
                    grams, counts = words.added_up(pairs(hashes, bounds) if kind == PAIR else hashes)
                    part = (grams % np.uint64(parts)).astype(np.min_scalar_type(parts))
                    order = np.argsort(part, kind="stable")
                    cuts = np.append(0, np.cumsum(np.bincount(part, minlength=parts)))
                    g, c = grams[order], counts[order].astype(np.uint32)
                    del grams, counts, part, order
                    columns = [pa.array(range(parts), pa.int32()), pa.array([kind] * parts, pa.int32())]
                    columns += [pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]) for x in (g, c)]
                    batch_of_parts = pa.RecordBatch.from_arrays(columns, names=["part", "kind", "grams", "counts"])
                    yield from (batch_of_parts.slice(*some) for some in slices(columns[2]))

    def add(table: pa.Table) -> pa.Table:
        kind = table.column("kind")[0].as_py()
        grams = np.frombuffer(b"".join(table.column("grams").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32)
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.empty(0, np.int64)
        grams, counts = grams[first], np.add.reduceat(counts, first) if len(first) else counts
        level = levels(counts)
        row = {
            "part": table.column("part")[0].as_py(),
            "kind": kind,
            "grams": grams.tobytes(),
            "levels": level.tobytes(),
            "counts": counts.tobytes() if kind == WORD else b"",
            "total": int(counts.sum()),
            "sizes": np.bincount(level, minlength=101).tolist(),
        }
        return pa.Table.from_pylist([row], schema=added)

    schema = "part int, kind int, grams binary, counts binary"
    summed = "part int, kind int, grams binary, levels binary, counts binary, total long, sizes array<long>"
    added = pa.schema([("part", pa.int32()), ("kind", pa.int32()), *((x, pa.binary()) for x in ("grams", "levels", "counts")), ("total", pa.int64()), ("sizes", pa.list_(pa.int64()))])
    tasks = max(parts // PARTS_PER_TASK, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return docs.select(text).mapInArrow(run, schema).repartition(tasks, "part").groupBy("part", "kind").applyInArrow(add, summed)


@dataclass
class Piece:
    """The filter's segments for some parts of the n-grams. segment: that of each part, or -1 if it is in another piece."""

    segment: np.ndarray
    filter: Filter


def stored_levels(pieces: list[Broadcast], parts: int, grams: np.ndarray) -> np.ndarray:
    """The level of each n-gram in the filter that `pieces` make up; 0 if it isn't stored."""
    order = np.argsort(grams)
    grams = grams[order]
    new = np.append(True, grams[1:] != grams[:-1])[: len(grams)]
    grams = grams[new]
    level = np.zeros(len(grams), np.uint8)
    for shared in pieces:
        # Read from its file each time: a worker would keep every `value` in memory.
        piece = shared.load_from_path(shared._path) if getattr(shared, "_path", None) else shared.value
        for start in range(0, len(grams), PROBED_GRAMS):
            some = grams[start : start + PROBED_GRAMS]
            segment = piece.segment[(some % np.uint64(parts)).astype(np.int64)]
            here = np.flatnonzero(segment >= 0)
            level[start + here] = piece.filter.level(segment[here].astype(np.uint64), some[here])
        del piece  # before the next one is read
    found = np.empty(len(order), np.uint8)
    found[order] = level[np.cumsum(new, dtype=np.int32) - 1]
    return found


@dataclass
class Model:
    """tokens and vocabulary: all and distinct training tokens. words and counts: the frequent ones; rare: a table of the rest.

    filters: for WORD and PAIR, the pieces of the filter over `parts` parts.
    """

    tokens: int
    vocabulary: int
    parts: int
    filters: dict[int, list[Broadcast]]
    words: np.ndarray
    counts: np.ndarray
    rare: DataFrame | None


def fit(docs: DataFrame, text: str = "text") -> Model:
    """Count words and word pairs of all texts (null: empty) and build the filter."""
    size = docs.agg(F.sum(F.octet_length(text))).head()[0] or 0
    parts = max(size // BYTES_PER_PART + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    grams = stored(counted(docs, text, parts))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, counts in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(packed, np.int64)), pa.array(np.frombuffer(counts, np.int64))], names=["word", "n"])

    total = grams.where(F.col("kind") == WORD).agg(F.sum("total")).head()[0] or 0
    number = np.zeros((3, 101), np.int64)
    for r in grams.select("kind", F.posexplode("sizes").alias("level", "n")).groupBy("kind", "level").agg(F.sum("n").alias("n")).collect():
        number[r["kind"], r["level"]] = r["n"]
    # Least level of a frequent word, so that these fit their bound.
    frequent = int(np.argmax(np.cumsum(number[WORD][::-1])[::-1] <= FREQUENT))
    sizes_in_bits = (number * np.arange(101)).sum(axis=1) * BITS_PER_ENTRY // parts // 8 * 8 + 64
    with_bits = pa.schema([("part", pa.int32()), ("kind", pa.int32()), *((x, pa.binary()) for x in ("bits", "words", "counts"))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, kind, packed, level, counts in zip(*batch.columns, strict=True):
                bits = np.zeros(sizes_in_bits[kind.as_py()], np.uint8)
                blank = Filter(np.broadcast_to(np.uint8(0), len(bits) // 8), 1, PROBES)
                hashes, level = np.frombuffer(packed.as_py(), np.uint64), np.frombuffer(level.as_py(), np.uint8)
                for q in range(1, int(level.max(initial=0)) + 1):
                    for place in blank.places(hashes[level >= q], q):
                        bits[place] = 1
                row = {"part": part.as_py(), "kind": kind.as_py(), "bits": np.packbits(bits, bitorder="little").tobytes()}
                row |= {"words": packed.as_py() if row["kind"] == WORD else b"", "counts": counts.as_py()}
                yield pa.RecordBatch.from_pylist([row], schema=with_bits)

    def share(rows: list) -> Broadcast:
        segment = np.full(parts, -1)
        segment[[r["part"] for r in rows]] = np.arange(len(rows))
        bits = np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8)
        return docs.sparkSession.sparkContext.broadcast(Piece(segment, Filter(bits, len(rows), PROBES)))

    built = stored(grams.select("part", "kind", "grams", "levels", "counts").mapInArrow(build, "part int, kind int, bits binary, words binary, counts binary"))
    discard(grams)
    filters: dict[int, list[Broadcast]] = {WORD: [], PAIR: []}
    for kind, pieces in filters.items():
        together = max(1, MOST_BITS // int(sizes_in_bits[kind]))
        rows = built.where(F.col("kind") == kind).select("part", "bits").toLocalIterator()
        while some := list(islice(rows, together)):
            pieces.append(share(some))
    table = built.where(F.col("kind") == WORD).select("words", "counts").mapInArrow(exact, "word long, n long")
    lowest = int(np.ceil(LEVEL_BASE ** (frequent - 1) - 1e-9)) if frequent else 0
    # As Arrow columns: a million rows as Python objects would fill the driver program's memory.
    known = table.where(F.col("n") >= lowest).toArrow().sort_by("word")
    return Model(total, int(number[WORD].sum()), parts, filters, known.column("word").to_numpy(), known.column("n").to_numpy(), table.where(F.col("n") < lowest))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_tokens, n_known, base_score and score of every text (null: empty); keys must be unique.

    Tokens are the words and one end. base_score sums log10 of the smoothed word
    frequencies by exact counts; score is the bigram model's log10 probability.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.words, model.counts, model.tokens + 0.1 * (model.vocabulary + 1)))
    typical, filters, parts = level_counts(), model.filters, model.parts

    def scores(keys: pa.Array, hashes: np.ndarray, singles: np.ndarray, doubles: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        """Rows for some texts. singles and doubles: the levels of their tokens and of the pairs that end there."""
        frequent, exact, norm = shared.value
        signed, first = hashes.view(np.int64), bounds[:-1]
        at = np.minimum(np.searchsorted(frequent, signed), max(0, len(frequent) - 1))
        known = frequent[at] == signed if len(frequent) else np.zeros(len(signed), bool)
        count = np.where(known, exact[at], 0) if len(frequent) else np.zeros(len(signed))
        single = typical[singles]
        before = np.roll(single, 1)  # every text ends with an end token
        both = np.minimum(typical[doubles], before)
        chance = PAIR_SHARE * both / np.maximum(before, 1) + (1 - PAIR_SHARE) * (single + 0.1) / norm
        unknown = np.flatnonzero(~known)
        cuts = np.searchsorted(unknown, bounds)
        return pa.RecordBatch.from_arrays(
            [
                keys,
                pa.array(np.diff(bounds)),
                pa.array(np.add.reduceat(known.astype(np.int64), first)),
                pa.array(np.add.reduceat(np.log10((count + 0.1) / norm), first)),
                pa.array(np.add.reduceat(np.log10(np.minimum(chance, 1)), first)),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(signed[unknown])),
            ],
            names=[key, "n_tokens", "n_known", "base_score", "score", "others"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(1), PROBED_BYTES):
                part = batch.slice(start, length)
                hashes, bounds = tokens(part.column(1))
                singles = stored_levels(filters[WORD], parts, hashes)
                doubles = stored_levels(filters[PAIR], parts, pairs(hashes, bounds))
                for row, rows in slices(part.column(1), HASHED_BYTES):
                    some = slice(bounds[row], bounds[row + rows])
                    yield scores(part.column(0).slice(row, rows), hashes[some], singles[some], doubles[some], bounds[row : row + rows + 1] - bounds[row])

    kind = docs.schema[key].dataType.simpleString()
    scored = stored(docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double, others array<long>"))
    # Words without a frequent count were taken as unknown; those in the table of rare words are put right.
    rare = scored.select(key, F.explode("others").alias("word")).join(model.rare, "word")
    more = rare.groupBy(key).agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 0.1) + 1).alias("gain"))
    return scored.join(more, key, "left").select(
        key,
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        "score",
    )
