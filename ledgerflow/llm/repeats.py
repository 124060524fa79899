"""Remove passages that occur earlier in the corpus, by sorted suffix prefixes of a difference cover.

Every two positions of the corpus have, within COVER_PERIOD bytes, a common shift
that takes both into the cover. So of a repeated passage of PASSAGE bytes two
sampled suffixes agree in their first bytes. Sampled suffixes are named by those
bytes, sorted, and compared with their neighbours; then the suffixes around
repeated names are sorted by all PASSAGE bytes, and the first of equal ones stays.

Copied text would make most of that work, and is found at less cost before: texts
are cut at places that their bytes choose, so copies are cut alike. Of equal pieces
only the first has its suffixes named and sorted; those of the others are later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.batches import slices, with_columns
from ledgerflow.llm.bloom import Filter
from ledgerflow.llm.storage import discard, stored

PASSAGE = 100
#: A perfect difference set: every difference modulo the period occurs exactly once.
COVER_PERIOD, COVER = 57, [0, 1, 3, 13, 32, 36, 43, 52]
NAMED = PASSAGE - COVER_PERIOD + 1
#: The filter of repeated names. Beyond its largest size more suffixes are sorted in full than need be, none less.
BITS_PER_NAME, PROBES, MOST_BITS = 20, 8, 1 << 29
NAMES_PER_TASK = 4_000_000
SLICE = 4 << 20
#: A piece is so many bytes long on average, a power of two.
PIECE = 256


def content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins (one more entry at the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(max(len(data) - 7, 0), np.uint64, np.ascontiguousarray(data) if len(data) > 7 else bytes(8), strides=(1,))


def least_parts(data: np.ndarray) -> np.ndarray:
    """For the passage from each place on, the least hash of 32 bytes in it: the same for equal passages, and for most neighbours."""
    window = eights(data)
    if len(data) < PASSAGE:
        return np.empty(0, np.uint64)
    hashes = window[:-24].copy()
    for k in (8, 16, 24):
        hashes = hashes * np.uint64(words.STEP) + window[k : len(window) - 24 + k]
    hashes = ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(words.BASE)) >> np.uint64(32)
    wanted, size = PASSAGE - 31, 1
    while size < wanted:
        step = min(size, wanted - size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        size += step
    return hashes


def pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, text and hash of every piece.

    A hash covers all passages that start in the piece, so it reaches PASSAGE - 1
    bytes into what follows in the text.
    """
    cut = np.zeros(len(data) + 1, bool)
    window = eights(data)
    cut[: len(window)] = (window * np.uint64(words.BASE)) >> np.uint64(40) < (1 << 24) // PIECE
    cut[bounds[:-1]] = True
    start = np.flatnonzero(cut[:-1])
    doc = np.searchsorted(bounds, start, side="right") - 1
    end = np.minimum(np.append(start[1:], len(data)) + PASSAGE - 1, bounds[doc + 1])
    return start, doc, words.hash_spans(data, start, end, words.EXACT)


def occurrence(hashes: np.ndarray, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One number for a piece at its place in its text."""
    return words.mix(hashes ^ words.mix(keys.astype(np.uint64) * np.uint64(words.STEP) + places.astype(np.uint64)))


def is_later(data: np.ndarray, bounds: np.ndarray, keys: np.ndarray, firsts: Filter) -> np.ndarray:
    """For each byte, whether it belongs to a piece that is known to be equal to an earlier one."""
    start, doc, hashes = pieces(data, bounds)
    first = firsts.holds(hashes % np.uint64(firsts.segments), occurrence(hashes, keys[doc], start - bounds[doc]))
    return np.repeat(~first, np.diff(start, append=len(data)))


def reaching(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each byte, whether one of `marks` follows in the same text within a period, or is that byte."""
    edge = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(edge, np.maximum(marks - COVER_PERIOD + 1, bounds[np.searchsorted(bounds, marks, side="right") - 1]), 1)
    np.add.at(edge, marks + 1, -1)
    return np.cumsum(edge[:-1]) > 0


def sampled(data: np.ndarray, bounds: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and names of the suffixes in the cover, by their place within each text.

    Only suffixes that can tell something of a passage that isn't known to be later.
    """
    periods = -(np.diff(bounds) // -COVER_PERIOD)
    doc = np.repeat(np.arange(len(periods)), periods)
    first = bounds[doc] + COVER_PERIOD * (np.arange(len(doc)) - (np.cumsum(periods) - periods)[doc])
    at, doc = (first[:, None] + np.array(COVER)).ravel(), np.repeat(doc, len(COVER))
    whole = at + NAMED <= bounds[doc + 1]
    at, doc = at[whole], doc[whole]
    fresh = np.append(0, np.cumsum(~later))
    at = at[fresh[at + 1] > fresh[np.maximum(at - COVER_PERIOD + 1, bounds[doc])]]
    return at, words.hash_spans(data, at, at + NAMED, words.EXACT)


def pack(values: np.ndarray) -> bytes:
    """Ascending numbers as differences, byte by byte, which compresses well."""
    return np.diff(values, prepend=0).astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def stretches(places: np.ndarray) -> bytes:
    """Ascending places, packed as the first and the last place of every stretch without a gap."""
    gap = np.flatnonzero(np.diff(places) != 1)
    return pack(np.concatenate((places[:1], places[gap + 1], places[gap], places[-1:])))


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of rows that are equal in all columns."""
    change = np.zeros(len(columns[0]), bool)
    change[:1] = True
    for column in columns:
        change[1:] |= column[1:] != column[:-1]
    start = np.flatnonzero(change)
    return start, np.append(start[1:], len(change))[: len(start)]


def filter_of(named: DataFrame, parts: int) -> Filter:
    """A filter of the names in `named`: part, n and names (packed 64-bit numbers), one row for a part."""
    named = stored(named)
    most = named.agg(F.max("n")).head()[0] or 0
    size = (min(most * BITS_PER_NAME, MOST_BITS // parts) // 8 + 8) * 8
    blank = Filter(np.broadcast_to(np.uint8(0), parts * size // 8), parts, PROBES)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, names in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                bits = np.zeros(size, np.uint8)
                for place in blank.places(np.frombuffer(names, np.uint64), 1):
                    bits[place] = 1
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], names=["part", "bits"])

    whole = np.zeros(parts * size // 8, np.uint8)
    for row in named.mapInArrow(build, "part int, bits binary").toLocalIterator():
        whole[row["part"] * size // 8 : (row["part"] + 1) * size // 8] = np.frombuffer(row["bits"], np.uint8)
    discard(named)
    return Filter(whole, parts, PROBES)


def first_pieces(docs: DataFrame, key: str, text: str, parts: int) -> Filter:
    """The first occurrence of every piece. What the filter doesn't hold is a copy for certain."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, length in slices(batch.column(1), SLICE):
                part = batch.slice(first_row, length)
                data, bounds = content(part.column(1))
                start, doc, hashes = pieces(data, bounds)
                keys, place = part.column(0).to_numpy(zero_copy_only=False)[doc], start - bounds[doc]
                order = np.lexsort((place, keys, hashes))
                first = order[runs(hashes[order])[0]]
                columns = [(hashes[first] % np.uint64(parts)).astype(np.int32), hashes[first].view(np.int64), keys[first], place[first]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "hash", "key", "place"])

    def firsts(table: pa.Table) -> pa.Table:
        hashes, keys, place = (table.column(c).to_numpy() for c in ("hash", "key", "place"))
        order = np.lexsort((place, keys, hashes))
        first = order[runs(hashes[order])[0]]
        names = occurrence(hashes[first].view(np.uint64), keys[first], place[first])
        return pa.table({"part": table.column("part")[:1], "n": [len(names)], "names": [names.tobytes()]})

    rows = docs.select(F.col(key).cast("long").alias("key"), text).mapInArrow(divide, "part int, hash long, key long, place long")
    return filter_of(rows.repartition(parts, "part").groupBy("part").applyInArrow(firsts, "part int, n long, names binary"), parts)


def repeated_names(docs: DataFrame, key: str, text: str, parts: int, firsts: Broadcast) -> Filter:
    """The names that several sampled suffixes have."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(1), SLICE):
                part = batch.slice(start, length)
                data, bounds = content(part.column(1))
                later = is_later(data, bounds, part.column(0).to_numpy(zero_copy_only=False), firsts.value)
                names, counts = np.unique(sampled(data, bounds, later)[1], return_counts=True)
                to, several = (names % np.uint64(parts)).astype(np.int32), counts > 1
                order = np.lexsort((several, to))
                to, several, names = to[order], several[order], (names[order] >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5]
                cuts, ends = runs(to, several)
                packed = pa.array([names[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(to[cuts]), pa.array(several[cuts]), packed], names=["part", "several", "names"])

    def neighbours(table: pa.Table) -> pa.Table:
        found = []
        for several in (False, True):
            packed = b"".join(n for n, s in zip(table.column("names").to_pylist(), table.column("several").to_pylist(), strict=True) if s == several)
            names = np.zeros((len(packed) // 5, 8), np.uint8)
            names[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
            found += [names.view(np.uint64).ravel()] * (1 + several)
        names = np.sort(np.concatenate(found))
        names = np.unique(names[1:][names[1:] == names[:-1]])
        return pa.table({"part": pa.array([table.column("part")[0].as_py()], pa.int32()), "n": [len(names)], "names": [names.tobytes()]})

    named = docs.select(F.col(key).cast("long").alias("key"), text).mapInArrow(name, "part int, several boolean, names binary").repartition(parts, "part")
    return filter_of(named.groupBy("part").applyInArrow(neighbours, "part int, n long, names binary"), parts)


def later_passages(docs: DataFrame, key: str, text: str) -> DataFrame:
    """key and places (as `stretches`) of all passages that also start earlier; several rows for a text."""
    total = docs.agg(F.sum(F.octet_length(text))).head()[0] or 0
    parts = max(total * len(COVER) // COVER_PERIOD // NAMES_PER_TASK + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    context = docs.sparkSession.sparkContext
    firsts = context.broadcast(first_pieces(docs, key, text, parts))
    shared = context.broadcast(repeated_names(docs, key, text, parts, firsts))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, length in slices(batch.column(1), SLICE):
                part = batch.slice(first_row, length).sort_by(batch.schema.names[0])
                data, bounds = content(part.column(1))
                ids = part.column(0).to_numpy(zero_copy_only=False)
                later = is_later(data, bounds, ids, firsts.value)
                at, names = sampled(data, bounds, later)
                at = at[shared.value.holds(names % np.uint64(parts), names >> np.uint64(24))]
                start = np.flatnonzero(reaching(at, bounds) | later)
                start = start[start + PASSAGE <= bounds[np.searchsorted(bounds, start, side="right")]]
                doc = np.searchsorted(bounds, start, side="right") - 1
                keys, place, known = ids[doc], start - bounds[doc], later[start]
                fresh = np.flatnonzero(~known)
                hashes = words.hash_spans(data, start[fresh], start[fresh] + PASSAGE, words.EXACT)
                # Of equal passages of this batch, only the first is compared with the rest of the corpus.
                order = np.argsort(hashes, kind="stable")
                again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
                known[fresh[again]] = True
                hashes, fresh = np.delete(hashes, again), np.delete(fresh, again)
                to = (words.mix(least_parts(data)[start[fresh]]) % np.uint64(parts)).astype(np.min_scalar_type(parts))
                order = np.argsort(to, kind="stable")
                to, fresh, hashes = to[order], fresh[order], hashes[order]
                rows = [(int(to[a]), keys[fresh[a]], pack(place[fresh[a:b]]), hashes[a:b].tobytes()) for a, b in zip(*runs(to, doc[fresh]), strict=True)]
                known = np.flatnonzero(known)
                rows += [(a % parts, keys[known[a]], stretches(place[known[a:b]]), None) for a, b in zip(*runs(doc[known]), strict=True)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) if i < 2 else pa.array(c, pa.binary()) for i, c in enumerate(zip(*rows, strict=True))], names=["part", "key", "places", "hashes"])

    def compare(table: pa.Table) -> pa.Table:
        """The rows without hashes as they are, and of the others the passages that aren't the first of their hash."""
        done, table = table.filter(pc.field("hashes").is_null()), table.filter(pc.field("hashes").is_valid())
        places = [unpack(p) for p in table.column("places").to_pylist()]
        owner = np.repeat(table.column("key").to_numpy(), [len(p) for p in places])
        place = np.concatenate([np.empty(0, np.int64), *places])
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
        order = np.lexsort((place, owner, hashes))
        later = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
        later = later[np.lexsort((place[later], owner[later]))]
        owner, place = owner[later], place[later]
        cuts, ends = runs(owner)
        found = pa.table({"key": owner[cuts], "places": pa.array([stretches(place[a:b]) for a, b in zip(cuts, ends, strict=True)], pa.binary())})
        return pa.concat_tables([done.select(["key", "places"]), found])

    found = docs.select(F.col(key).cast("long").alias("key"), text).mapInArrow(candidates, "part long, key long, places binary, hashes binary")
    return found.repartition(parts, "part").groupBy("part").applyInArrow(compare, "key long, places binary")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_bytes, kept (the bytes that stay), n_removed and n_spans (removed runs) of every text (null: empty).

    A byte goes if a passage of PASSAGE bytes over it also starts earlier: in a
    text with a smaller key, or before in the same one. Passages don't cross
    texts. Keys must be unique integers.
    """
    later = later_passages(docs, key, text).groupBy("key").agg(F.collect_list("places").alias("places"))
    rows = docs.select(key, F.coalesce(text, F.lit("")).cast("binary").alias("content")).join(later, F.col(key) == F.col("key"), "left")
    rows = rows.select(key, F.octet_length("content").cast("long").alias("n_bytes"), F.struct("content", "places").alias("both"))

    def cut(both: pa.Array) -> list[list]:
        kept, removed, spans = [], [], []
        for content_, places in zip(*(both.field(i).to_pylist() for i in (0, 1)), strict=True):
            if places:
                edge = np.zeros(len(content_) + 1, np.int32)
                first, last = np.concatenate([unpack(p).reshape(2, -1) for p in places], axis=1)
                np.add.at(edge, first, 1)
                np.add.at(edge, last + PASSAGE, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept.append(np.frombuffer(content_, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            else:
                kept.append(content_)
                removed.append(0)
                spans.append(0)
        return [kept, removed, spans]

    return with_columns(rows, "both", {"kept": "binary", "n_removed": "long", "n_spans": "long"}, cut).drop("both")
