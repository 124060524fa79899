"""Link documents whose word-shingle sets have a Jaccard similarity of 0.8 or more, exactly.

Two sets that similar differ in at most a ninth of their summed sizes. So when
the shingles are hashed into more segments than that, the sets agree in at least
one. Each set is indexed by its subset in every segment; where subsets would be
short, fewer segments are indexed with all their one-deletion neighbours instead.

Sets that share an index entry are compared in two steps: first each with the
closest of its entries' first sets; then, within entries whose sets are not all
connected yet, those still apart, unless parity sketches already rule a link out.
Similar sets mostly share more than one entry, so the second step can leave out
some of each set's most frequent entries: those of passages that many texts have.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.batches import slices
from ledgerflow.llm.components import connect
from ledgerflow.llm.storage import discard, narrowed, stored

#: Similarity: 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Average shingles of a subset; below, one-deletion neighbours are the cheaper index.
SHORT = 3
#: Bits of the parity sketch. Two sketches never differ in more bits than their sets in shingles.
SKETCH_BITS = 2048
#: Bytes of text whose index entries are dealt at a time.
DEALT_BYTES = 4 << 20
#: Index entries that one task sorts at a time, about.
ENTRIES_PER_TASK = 1_000_000
#: Sets of index entries that one task compares at a time, about.
ROWS_PER_TASK = 200_000


def pack(entries: np.ndarray) -> bytes:
    """The upper 40 bits of each index entry. Entries that fall together only cost a comparison."""
    return (entries >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return out.view(np.int64).ravel()


@cache
def bands() -> list[tuple[int, int, int]]:
    """(smallest size, most differing shingles, segments) of each size band; a partner is at most one band larger."""
    out, low = [], 4
    while low < 1 << 31:
        after = low * 100 // PERCENT + 1
        apart = 2 * (after - 1) * (100 - PERCENT) // (100 + PERCENT)
        out.append((low, apart, -((apart + 1) // -2) if low < SHORT * (apart + 1) else apart + 1 + apart // 20))
        low = after
    return out


def bands_of(size: int) -> list[tuple[int, int, int]]:
    """(band, most differing shingles, segments) for pairs whose larger set is in this set's own size band, or in the next."""
    own = bisect_right(bands(), (size, math.inf)) - 1
    return [(k, *bands()[k][1:]) for k in (own, own + 1) if k >= 0 and (k == own or size * 100 // PERCENT >= bands()[k][0])]


def most_entries(size: int) -> int:
    """As many index entries as a set of this size has, or a few more."""
    return sum(segments + size * (segments <= apart) for _, apart, segments in bands_of(size))


def own_subsets(shingles: np.ndarray) -> int:
    """Number of a set's subsets in its own size band, 0 if one-deletion neighbours are indexed there."""
    if len(shingles) < bands()[0][0]:
        return 0
    _, apart, segments = bands_of(len(shingles))[0]
    return int(np.count_nonzero(np.bincount((shingles % np.uint64(segments)).astype(np.int64)))) if segments > apart else 0


def spare_entries(shingles: np.ndarray) -> int:
    """How many of its most frequent entries a set can lose and still share another with every set similar enough.

    Each shingle in which two sets differ changes one subset at most; all other
    subsets are entries of both. Of these, the least frequent one always stays.
    """
    size, least = len(shingles), math.inf
    for k, apart, segments in bands_of(size):
        if segments <= apart:
            return 0
        largest = min(size * 100 // PERCENT, bands()[k + 1][0] - 1)
        subsets = int(np.count_nonzero(np.bincount((shingles % np.uint64(segments)).astype(np.int64))))
        least = min(least, subsets - (size + largest) * (100 - PERCENT) // (100 + PERCENT))
    return max(0, least - 1) if least < math.inf else 0


def index_entries(shingles: np.ndarray) -> np.ndarray:
    """Hashes of the segment subsets of a set, in each of its size bands."""
    found = [np.empty(0, np.uint64)]
    for k, apart, segments in bands_of(len(shingles)):
        segment = (shingles % np.uint64(segments)).astype(np.int64)
        value = words.mix(shingles)
        subset = np.zeros(segments, np.uint64)
        np.add.at(subset, segment, value)
        which = np.arange(segments)
        if segments <= apart:  # one-deletion neighbours
            subset, which = np.append(subset, subset[segment] - value), np.append(which, segment)
        elif np.count_nonzero(subset) > apart:  # enough segments without the empty ones
            which = np.flatnonzero(subset)
            subset = subset[which]
        found.append(words.mix(subset + words.mix((which + (k << 32) + 1).astype(np.uint64))))
    return np.concatenate(found)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether the number of shingles hashed to it is odd."""
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8))


def fine_sketch(shingles: np.ndarray) -> np.ndarray:
    """For a set that fills the parity sketch: another one with two bits or more for each shingle. Empty for smaller sets."""
    if 2 * len(shingles) <= SKETCH_BITS:
        return np.empty(0, np.uint8)
    bits = 1 << (2 * len(shingles) - 1).bit_length()
    return np.packbits((np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1).astype(np.uint8))


def differing_bits(x: bytes, y: bytes) -> int:
    """Bits in which two fine sketches differ, the longer one folded to the length of the other; 0 if one is empty."""
    a, b = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(a) and len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum()) if len(a) else 0


def may_link(size_a, size_b, differing) -> np.ndarray:
    """Whether sets of these sizes, which differ in so many shingles or more, can reach the similarity."""
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (size_a + size_b)


def sets_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingles of each text."""
    for start in range(0, len(texts), 500):
        hashes, bounds = words.words(texts.slice(start, 500))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield words.shingles(hashes[a:b])


def id_of(shingles: np.ndarray) -> int | None:
    """Equal for equal sets; None without shingles."""
    return int(np.bitwise_xor.reduce(words.mix(shingles + np.uint64(len(shingles)))).view(np.int64)) if len(shingles) else None


def shingle_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """key, n_shingles, set_id, subsets, n_entries (about), spare (entries), sketch and fine (sketch) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(s), id_of(s), own_subsets(s), most_entries(len(s)), spare_entries(s), sketch(s).tobytes(), fine_sketch(s).tobytes())
                for s in sets_of(batch.column(1))
            ]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.binary()] * 2, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, "n_shingles", "set_id", "subsets", "n_entries", "spare", "sketch", "fine"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_shingles long, set_id long, subsets long, n_entries long, spare long, sketch binary, fine binary")


def shared_entries(docs: DataFrame, text: str, total: int) -> DataFrame:
    """entry, set_id, first (smallest set_id of the entry) and n (its sets), for entries that several sets have.

    `total` is the number of entries, about. They go straight from the texts into
    the shuffle: stored with the sets, they would take as much room again.
    """
    parts = max(total // ENTRIES_PER_TASK + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch.column(0).slice(*part) for batch in batches for part in slices(batch.column(0), DEALT_BYTES)):
            found = {}
            for shingles in sets_of(texts):
                set_id = id_of(shingles)
                if set_id is not None and set_id not in found:
                    found[set_id] = index_entries(shingles) >> np.uint64(24)
            ids = np.array(list(found), np.int64)
            owner = np.repeat(np.arange(len(ids)), [len(e) for e in found.values()])
            entries = np.concatenate([np.empty(0, np.uint64), *found.values()]).view(np.int64)
            part = entries % parts
            order = np.argsort(part, kind="stable")
            part, owner, packed = part[order], owner[order], (entries[order] << 24).view(np.uint64)
            used = np.flatnonzero(np.diff(part, prepend=-1))
            rows = []
            for a, b in zip(used, np.append(used[1:], len(part)), strict=True):
                first = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
                rows.append((ids[owner[a:b][first]].tobytes(), np.diff(first, append=b - a).astype(np.uint32).tobytes(), pack(packed[a:b])))
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(part[used]), *(pa.array(c, pa.binary()) for c in columns)], names=["part", "ids", "counts", "entries"])

    def group(table: pa.Table) -> pa.Table:
        ids, counts, entry = (b"".join(table.column(c).to_pylist()) for c in ("ids", "counts", "entries"))
        set_id, entry = np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.uint32)), unpack(entry)
        order = np.lexsort((set_id, entry))
        entry, set_id = entry[order], set_id[order]
        fresh = np.append(True, (entry[1:] != entry[:-1]) | (set_id[1:] != set_id[:-1]))
        entry, set_id = entry[fresh], set_id[fresh]
        starts = np.flatnonzero(np.append(True, entry[1:] != entry[:-1]))
        n = np.diff(starts, append=len(entry))
        first, n = np.repeat(set_id[starts], n), np.repeat(n, n)
        kept = n > 1
        return pa.table({"entry": entry[kept], "set_id": set_id[kept], "first": first[kept], "n": n[kept]})

    dealt = docs.select(text).mapInArrow(deal, "part long, ids binary, counts binary, entries binary")
    return dealt.repartition(parts, "part").groupBy("part").applyInArrow(group, "entry long, set_id long, first long, n long")


def not_ruled_out(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) that sizes and parity sketches leave open, with the number of bits that differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64).reshape(len(batch), -1) for i in (4, 5))
                differing = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
                keep = may_link(batch.column(2).to_numpy(), batch.column(3).to_numpy(), differing)
                columns = [*batch.columns[:2], pa.array(differing)]
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in columns], names=["a", "b", "differing"])

    sides = [sketches.select(F.col("set_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(run, "a long, b long, differing long")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets, made again of the texts, reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part, keep = batch.slice(start, 200), []
                (left, at), (right, to) = words.words(part.column(2)), words.words(part.column(3))
                for i in range(len(part)):
                    x, y = words.shingles(left[at[i] : at[i + 1]]), words.shingles(right[to[i] : to[i + 1]])
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= PERCENT * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in part.columns[:2]], names=["a", "b"])

    sides = [texts.select(F.col("set_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def still_apart(shared: DataFrame, labels: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) that share index entries, are not connected yet and can still be similar enough.

    In entries of more than two sets, sketches rule pairs out at once. Every
    shingle in which two sets differ changes one subset at most, so a pair must
    also share all subsets of the larger set but for as many as it may differ in,
    and of these at most the spare ones of either set are left out.
    """
    connected = [labels.select(F.col("set_id").alias(s), F.col("label").alias(f"label_{s}")) for s in "ab"]
    small = shared.where("n = 2 and first < set_id").groupBy(F.col("first").alias("a"), F.col("set_id").alias("b")).agg(F.count("*").alias("n"))
    small = small.join(connected[0], "a", "left").join(connected[1], "b", "left").where("coalesce(label_a, a) <> coalesce(label_b, b)").select("a", "b", "n")
    pairs = small.union(apart_in_large(shared, labels, sketches)).groupBy("a", "b").agg(F.sum("n").alias("n"))
    sizes = [sketches.select(F.col("set_id").alias(s), F.struct("n_shingles", "subsets", "spare").alias(f"size_{s}")) for s in "ab"]
    may_differ = F.floor((F.col("size_a.n_shingles") + F.col("size_b.n_shingles")) * (100 - PERCENT) / (100 + PERCENT))
    least = F.greatest("size_a", "size_b")["subsets"] - may_differ - F.greatest("size_a.spare", "size_b.spare")
    return pairs.join(sizes[0], "a").join(sizes[1], "b").where(F.col("n") >= least).select("a", "b")


def apart_in_large(shared: DataFrame, labels: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of entries of more than two sets, and n, how many such entries they share (in several rows).

    Entries with the same first set mostly have the same other sets, too. They go
    to the same task, which gets each set once and compares each pair once. The
    most frequent entries of a set are left out, as many as it can spare.
    """
    large = shared.where("n > 2")
    parts = max(large.count() // ROWS_PER_TASK + 1, int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def compare(table: pa.Table) -> pa.Table:
        ids, label, size = (table.column(c).to_numpy() for c in ("set_id", "label", "n_shingles"))
        bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        fine = table.column("fine").to_pylist()
        bounds = np.append(0, np.cumsum(pc.list_value_length(table.column("entries")).to_numpy()))
        entry = pc.list_flatten(table.column("entries")).to_numpy()
        order = np.argsort(entry, kind="stable")
        entry, owner = entry[order], np.repeat(np.arange(len(ids)), np.diff(bounds))[order]
        ends, place = np.searchsorted(entry, entry, side="right"), np.argsort(order)
        found = [np.empty((0, 3), np.int64)]
        for i in range(len(ids)):
            later = np.concatenate([owner[p + 1 : ends[p]] for p in place[bounds[i] : bounds[i + 1]]])
            other, n = words.added_up(later[label[later] != label[i]])
            keep = np.flatnonzero(may_link(size[i], size[other], np.abs(size[i] - size[other])))
            keep = keep[may_link(size[i], size[other[keep]], np.bitwise_count(bits[i] ^ bits[other[keep]]).sum(axis=1, dtype=np.int64))]
            if fine[i]:
                differing = np.array([differing_bits(fine[i], fine[j]) for j in other[keep]], np.int64)
                keep = keep[may_link(size[i], size[other[keep]], differing)]
            if len(keep):
                other, n = ids[other[keep]], n[keep]
                found.append(np.stack((np.minimum(ids[i], other), np.maximum(ids[i], other), n), 1))
        return pa.table(dict(zip("abn", np.concatenate(found).T, strict=True)))

    labelled = large.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    mixed = labelled.groupBy("entry").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("entry")
    frequent_first = Window.partitionBy("set_id").orderBy(F.desc("n"), F.desc("entry"))
    rows = labelled.join(mixed, "entry").withColumn("place", F.row_number().over(frequent_first))
    rows = rows.join(sketches.select("set_id", "spare"), "set_id").where("place > spare")
    rows = rows.groupBy("set_id", "label", F.pmod(F.xxhash64("first"), F.lit(parts)).alias("part")).agg(F.collect_list("entry").alias("entries"))
    rows = rows.join(sketches.select("set_id", "n_shingles", "sketch", "fine"), "set_id")
    return rows.repartition(parts, "part").groupBy("part").applyInArrow(compare, "a long, b long, n long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_shingles and component_id (smallest key that links lead to) of every document.

    A document's set holds its distinct five-word shingles; one with fewer words
    has its whole sequence as only shingle, one without words (or null) has none
    and is linked with nothing. Keys must be unique and not null.
    """
    sets = stored(shingle_sets(docs, key, text))
    shared = stored(shared_entries(docs, text, sets.agg(F.sum("n_entries")).head()[0] or 0))
    firsts = [F.first(c).alias(c) for c in ("n_shingles", "subsets", "spare", "sketch", "fine")]
    ids = stored(sets.where("set_id is not null").groupBy("set_id").agg(F.min(key).alias("first_key"), *firsts))
    sketches = ids.select("set_id", "n_shingles", "subsets", "spare", "sketch", "fine")

    def links(pairs: DataFrame) -> DataFrame:
        used = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        firsts = stored(ids.select("set_id", F.col("first_key").alias(key)).join(used, "set_id"))
        texts = narrowed(docs.select(key, F.col(text).alias("text")), firsts, key)
        return stored(verified(pairs, texts.join(firsts, key).select("set_id", "text")))

    stars = shared.where("first < set_id").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct()
    closest = not_ruled_out(stars, sketches).groupBy("b").agg(F.min_by("a", F.struct("differing", "a")).alias("a")).select("a", "b")
    closest = stored(closest)
    near = links(closest)
    labels = connect(near)
    others = still_apart(shared, labels, sketches).join(closest, ["a", "b"], "left_anti")
    others = stored(others)
    discard(shared)
    more = links(others)
    labels = connect(near.union(more))
    named = ids.select("set_id", "first_key").join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    component = named.groupBy("label").agg(F.min("first_key").alias("component_id"))
    component = named.join(component, "label").select("set_id", "component_id")
    return sets.select(key, "n_shingles", "set_id").join(component, "set_id", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id")
    )
