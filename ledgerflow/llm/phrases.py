"""Phrases whose words stand together more often than chance, per language.

Phrases of one to three words are counted by dynamic itemset counting. The
corpus is cut into shards that are read in a cycle. A longer phrase is counted
as soon as its two shorter parts have each reached the least count, while these
are still being counted themselves, and until every shard was read once since
then. So phrases of several lengths are counted in the same reading, and each
count is complete. Which parts reached the least count in which step goes to the
workers as Bloom filters; a false entry only costs a count too many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.batches import slices
from ledgerflow.llm.bloom import Filter
from ledgerflow.llm.storage import discard, stored

#: Phrases that occur less often are left out.
LEAST = 10
LONGEST = 3
#: Parts of the corpus that are read one after another, in a cycle.
SHARDS = 2
#: A phrase is left out if a longer one around it has this share (in percent) of its occurrences.
COVERED = 50
TOP = 2000
BITS_PER_PHRASE, PROBES, SEGMENTS = 12, 4, 64
#: Bytes of text that are counted at a time, and phrases of a length that a task gathers before it adds them up and hands them on, about.
COUNTED_BYTES, GATHERED = 2 << 20, 4_000_000
#: Bytes of text, about, for each part of the phrases, and parts that a task adds up one after another.
BYTES_PER_PART, PARTS_PER_TASK = 4 << 20, 8
PACKED = "part int, length int, step int, keys binary, counts binary"
#: Step of a phrase that hasn't reached the least count.
NEVER = 1 << 20

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))


def language_key(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


class Phrases:
    """All phrases of some texts: `keys[n]` has, for each word, a hash of the n words from there on and of the language.

    It is 0 where the phrase would leave its piece of the text. `keys[0]` tells
    the language alone.
    """

    def __init__(self, languages: pa.Array, texts: pa.Array):
        hashes, self.start, self.bounds, self.data = words.located_words(texts, GAPS)
        first = np.searchsorted(self.start, self.bounds)
        self.text = np.repeat(np.arange(len(texts)), np.diff(first))
        # Whether a piece begins with this word: at the first of a text, and after a break.
        begins = np.zeros(len(self.start) + 1, bool)
        begins[first] = True
        begins[np.searchsorted(self.start, np.flatnonzero(BREAKS[self.data]))] = True
        piece = np.cumsum(begins[:-1], dtype=np.int32)
        named = languages.dictionary_encode()
        of_text = np.array([*map(language_key, named.dictionary.to_pylist()), 0], np.uint64)[named.indices.to_numpy()]
        language = of_text[self.text]
        total = hashes + language
        self.keys = [language, words.mix(total)]
        for n in range(2, LONGEST + 1):
            total = total[:-1] * np.uint64(words.STEP) + hashes[n - 1 :]
            self.keys.append(np.where(piece[n - 1 :] == piece[: len(total)], words.mix(total), np.uint64(0)))

    def spelled(self, at: np.ndarray, n: int) -> pa.Array:
        """The n words from each of the words `at` on as they stand in the text, with A-Z in lower case."""
        gaps = np.append(np.flatnonzero(GAPS[self.data]), len(self.data))
        last = at + n - 1
        size = np.minimum(gaps[np.searchsorted(gaps, self.start[last])], self.bounds[self.text[last] + 1]) - self.start[at]
        ends = np.append(0, np.cumsum(size))
        data = self.data[np.arange(ends[-1]) + np.repeat(self.start[at] - ends[:-1], size)]
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def shared_filter(phrases: DataFrame) -> Broadcast:
    """A Bloom filter of the phrases (length, key), built by segments in the workers. It has BITS_PER_PHRASE bits for each."""
    bits = (phrases.count() * BITS_PER_PHRASE * 5 // 4 // SEGMENTS + 1024) // 8 * 8

    def build(table: pa.Table) -> pa.Table:
        keys, marked = table.column("key").to_numpy().view(np.uint64), np.zeros(bits, np.uint8)
        for place in Filter(np.broadcast_to(np.uint8(0), bits // 8), 1, PROBES).places(keys, table.column("length").to_numpy()):
            marked[place] = 1
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(marked, bitorder="little").tobytes()])})

    rows = phrases.select(F.pmod("key", F.lit(SEGMENTS)).alias("part"), "length", "key").repartition(SEGMENTS, "part")
    built = {r["part"]: r["bits"] for r in rows.groupBy("part").applyInArrow(build, "part long, bits binary").collect()}
    whole = b"".join(built.get(i, bytes(bits // 8)) for i in range(SEGMENTS))
    return phrases.sparkSession.sparkContext.broadcast(Filter(np.frombuffer(whole, np.uint8), SEGMENTS, PROBES))


def held(reached: Filter, keys: np.ndarray, length: int) -> np.ndarray:
    return reached.holds((keys.view(np.int64) % SEGMENTS).astype(np.uint64), keys, length)


def since(filters: list[Broadcast], keys: np.ndarray, length: int) -> np.ndarray:
    """The step in which each phrase reached the least count.

    Phrases of n words aren't counted before step n - 1, and their counts are
    complete after n * SHARDS steps. A false entry in a filter from before would put
    a longer phrase's first step before its counting starts.
    """
    step, open_ = np.full(len(keys), NEVER), np.flatnonzero(keys)
    for i in range(length - 1, min(len(filters), length * SHARDS)):
        found = held(filters[i].value, keys[open_], length)
        step[open_[found]] = i
        open_ = open_[~found]
    return step


def counted(shard: DataFrame, step: int, filters: list[Broadcast], parts: int) -> DataFrame:
    """part, length, step and packed keys and counts of all phrases that are counted in this step, over one shard (language, text).

    A part is a range of keys. Each task hands on a few rows for a part instead
    of one for a phrase; a phrase may be in several of them.
    """
    edges = np.array([(i << 64) // parts for i in range(parts)], np.uint64)

    def active(found: Phrases) -> Iterator[tuple[int, np.ndarray]]:
        if step < SHARDS:
            yield from enumerate(found.keys[:2])
        for length in range(max(2, step // SHARDS + 1), min(LONGEST, step + 1) + 1):
            sides = since(filters, found.keys[length - 1], length - 1)
            size = len(found.keys[length])
            both = np.maximum(sides[:size], sides[1 : size + 1])
            yield length, found.keys[length][(found.keys[length] != 0) & (both < step) & (both >= step - SHARDS)]

    def rows(length: int, gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, counts = words.added_up(np.concatenate(gathered))
        cuts = np.append(np.searchsorted(keys, edges), len(keys))
        filled = np.flatnonzero(np.diff(cuts))
        packed = [pa.array([x[cuts[i] : cuts[i + 1]].tobytes() for i in filled.tolist()], pa.binary()) for x in (keys, counts)]
        same = [pa.array(np.full(len(filled), x, np.int32)) for x in (length, step)]
        batch = pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), *same, *packed], names=["part", "length", "step", "keys", "counts"])
        yield from (batch.slice(*some) for some in slices(packed[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[int, list[np.ndarray]] = {n: [] for n in range(LONGEST + 1)}
        for batch in batches:
            for some in slices(batch.column(1), COUNTED_BYTES):
                for length, keys in active(Phrases(*(c.slice(*some) for c in batch.columns))):
                    gathered[length].append(keys)
                    if sum(map(len, gathered[length])) > GATHERED:
                        yield from rows(length, gathered[length])
                        gathered[length] = []
        for length, found in gathered.items():
            if found:
                yield from rows(length, found)

    return shard.mapInArrow(run, PACKED)


def summed(found: DataFrame, step: int, parts: int) -> DataFrame:
    """The rows of `counted` of this step added up to one for each part and length.

    often and times: packed keys and counts of the phrases that occur LEAST times
    or more in all steps of `found` together.
    """
    least = LEAST

    def add(table: pa.Table) -> pa.Table:
        packed, numbers = (table.column(x).to_pylist() for x in ("keys", "counts"))
        keys, counts = np.frombuffer(b"".join(packed), np.uint64), np.frombuffer(b"".join(numbers), np.int64)
        now = np.repeat(table.column("step").to_numpy() == step, [len(x) // 8 for x in packed])
        whole, total = words.added_up(keys, counts)
        often = total >= least
        fresh = (whole, total) if now.all() else words.added_up(keys[now], counts[now])
        values = [x.tobytes() for x in (*fresh, whole[often], total[often])]
        same = [table.column(x)[:1].combine_chunks() for x in ("part", "length")]
        return pa.table([*same, pa.array([step], pa.int32()), *(pa.array([x], pa.binary()) for x in values)], names=["part", "length", "step", "keys", "counts", "often", "times"])

    tasks = max(parts // PARTS_PER_TASK, int(found.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return found.repartition(tasks, "part").groupBy("part", "length").applyInArrow(add, f"{PACKED}, often binary, times binary")


def unpacked(sums: DataFrame) -> DataFrame:
    """length, key and n of the phrases in `often`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, often, times in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys = np.frombuffer(often, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), length, np.int32)), pa.array(keys), pa.array(np.frombuffer(times, np.int64))], names=["length", "key", "n"])

    return sums.select("length", "often", "times").mapInArrow(run, "length int, key long, n long")


def frequent(shards: list[DataFrame]) -> DataFrame:
    """length, key and n of every phrase that occurs LEAST times or more; of a language too, as a phrase of no words."""
    size = reduce(DataFrame.union, shards).agg(F.sum(F.octet_length("text"))).head()[0] or 0
    parts = max(size // BYTES_PER_PART + 1, int(shards[0].sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found, filters, reached = [], [], []
    for step in range(LONGEST * SHARDS):
        # A phrase is counted in SHARDS steps in a row, so its last sum is the largest. Lengths whose counts are complete are left out.
        before = [sums.where(F.greatest("length", F.lit(1)) > step // SHARDS).select("part", "length", "step", "keys", "counts") for sums in found]
        found.append(stored(summed(reduce(DataFrame.union, before, counted(shards[step % SHARDS], step, filters, parts)), step, parts)))
        reached.append(stored(unpacked(found[-1])))
        if step < (LONGEST - 1) * SHARDS:
            filters.append(shared_filter(reached[-1].where(F.col("length").between(1, LONGEST - 1))))
        if len(found) >= SHARDS:
            discard(found.pop(0))
    return reduce(DataFrame.union, reached).groupBy("length", "key").agg(F.max("n").alias("n"))


def texts_of(phrases: DataFrame, corpus: DataFrame) -> DataFrame:
    """key, language and text of all phrases of two words or more, from the corpus."""
    shared = shared_filter(phrases.where("length > 1"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {n: np.empty(0, np.uint64) for n in range(2, LONGEST + 1)}
        for batch in batches:
            for part in slices(batch.column(1), COUNTED_BYTES):
                languages, texts = (c.slice(*part) for c in batch.columns)
                found = Phrases(languages, texts)
                for n, before in known.items():
                    at = np.flatnonzero(found.keys[n])
                    at = at[held(shared.value, found.keys[n][at], n)]
                    keys, first = np.unique(found.keys[n][at], return_index=True)
                    fresh = ~np.isin(keys, before, assume_unique=True)
                    keys, at = keys[fresh], at[first[fresh]]
                    known[n] = np.append(before, keys)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), languages.take(pa.array(found.text[at])), found.spelled(at, n)], names=["key", "lang", "phrase"]
                    )

    # A task hands on each phrase once, so nothing is gained by grouping before the rows are dealt by key.
    rows = corpus.mapInArrow(run, "key long, lang string, phrase string").repartition("key").groupBy("key").agg(F.any_value("lang").alias("lang"), F.any_value("phrase").alias("phrase"))
    return rows.withColumn("phrase", F.regexp_replace("phrase", "[ \t]+", " "))


def with_parts(phrases: DataFrame) -> DataFrame:
    """key, lang, phrase, all with length, language, cuts (the keys of both sides, by words of the first) and inner.

    inner has the keys of all shorter phrases of two words or more within it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Phrases(batch.column(1), batch.column(2))
            at = np.searchsorted(found.text, np.arange(len(batch) + 1))
            keys = [k.view(np.int64).tolist() for k in found.keys]
            made: list[list] = [[], [], [], []]
            for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                size = end - start
                made[0].append(size)
                made[1].append(keys[0][start])
                made[2].append([{"words": k, "left": keys[k][start], "right": keys[size - k][start + k]} for k in range(1, size)])
                made[3].append([keys[n][i] for n in range(2, size) for i in range(start, end - n + 1)])
            cut = pa.struct([("words", pa.int32()), ("left", pa.int64()), ("right", pa.int64())])
            kinds = pa.int32(), pa.int64(), pa.list_(cut), pa.list_(pa.int64())
            columns = [pa.array(values, kind) for values, kind in zip(made, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "length", "language", "cuts", "inner"])

    schema = "key long, lang string, phrase string, length int, language long, cuts array<struct<words: int, left: long, right: long>>, inner array<long>"
    return phrases.select("key", "lang", "phrase").mapInArrow(run, schema)


def collocations(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """lang, phrase, a, l, r, n and score of every phrase of two words or more that occurs LEAST times in its language.

    Words are separated by spaces and tabs; a phrase doesn't reach across
    punctuation or line ends. a counts the phrase, n all words of the language.
    Of the ways to cut the phrase in two, whose sides occur l and r times, the one
    with the lowest score a * a / (l * r), in millionths, counts. Phrases that mostly
    occur inside a longer one are left out. A null text is empty, a null language
    `und`; repeated rows count each time.
    """
    corpus = docs.where(F.octet_length(text) > 0).select(F.coalesce(language, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    shard = F.pmod(F.xxhash64("text"), F.lit(SHARDS))
    shards = [stored(corpus.where(shard == i)) for i in range(SHARDS)]
    counts = stored(frequent(shards))
    phrases = stored(with_parts(texts_of(counts, reduce(DataFrame.union, shards))).join(counts.where("length > 1").select("key", F.col("n").alias("a")), "key"))
    by_key = counts.select("key", "n")

    cuts = phrases.select("key", "a", F.inline("cuts")).join(by_key.toDF("left", "l"), "left").join(by_key.toDF("right", "r"), "right")
    whole = "decimal(19,0)"
    score = F.call_function("div", F.col("a").cast(whole) * F.col("a").cast(whole) * F.lit(1_000_000).cast("decimal(7,0)"), F.col("l").cast(whole) * F.col("r").cast(whole))
    lowest = cuts.groupBy("key").agg(F.min(F.struct(score.alias("score"), "words", "l", "r")).alias("cut"))
    around = phrases.select(F.explode("inner").alias("key"), F.col("a").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    rows = phrases.join(lowest, "key").join(around, "key", "left").join(by_key.toDF("language", "words"), "language")
    rows = rows.where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True)))
    return rows.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), F.col("cut.score").cast("long").alias("score"))


def best(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The first `top` collocations of each language, numbered by score, then by occurrences, then by text.

    Each language is ranked in many parts first, of which only the first `top`
    go on, so a language with most of the phrases doesn't end up in one task.
    """
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SEGMENTS))
    ranked = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
