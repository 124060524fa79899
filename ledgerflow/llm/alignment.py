"""Align the tokens of two tokenizers over the same texts.

Both token lists of a text cover the same bytes. Where a token of each ends at
the same byte, the lists are cut into groups. The common ends are found by
galloping: the shorter list of ends drives an exponential and then a binary
search into the longer one. The ranks found that way also tell which tokens
overlap. How often two tokens overlap is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.batches import slices, with_columns
from ledgerflow.llm.bpe import WORDS, byte_characters
from ledgerflow.llm.storage import stored

#: Of so many ends in a row, the first is searched for on its own; the others gallop from where it was found.
STRIDE = 8
#: Most token pairs whose counts go to every worker (17 bytes each); those of rarer pairs are joined.
FREQUENT = 1 << 20
#: Bytes of text that are tokenized and aligned at a time.
ALIGNED_BYTES = 1 << 18
#: Different pairs that a task gathers before it hands their counts on, about.
GATHERED = 1_000_000


@dataclass
class Tokenizers:
    """Two tokenizers, as the contents of their files: A has byte-level tokens, B is a SentencePiece model.

    A's `tokenizer.json` must number its tokens in the order of their merges, as
    is usual. The libraries' own objects are made in each worker when first used.
    """

    json_text: str
    model: bytes

    @cached_property
    def a_tokens(self) -> list[bytes]:
        vocabulary, as_byte = json.loads(self.json_text)["model"]["vocab"], byte_characters()
        special = {t["content"] for t in json.loads(self.json_text)["added_tokens"]}
        out = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            out[i] = b"" if token in special else bytes(as_byte[c] for c in token)
        return out

    @cached_property
    def b_tokens(self) -> list[bytes]:
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        return [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    @cached_property
    def a(self):
        from tiktoken import Encoding

        ranks = {token: i for i, token in enumerate(self.a_tokens) if token}
        return Encoding("a", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each token."""
        return tuple(np.array(list(map(len, tokens)), np.int64) for tokens in (self.a_tokens, self.b_tokens))

    @cached_property
    def labels(self) -> list[bytes]:
        """Every number as text, three times: before another of its tokenizer, before B's tokens, and before the next group."""
        return [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(self.most)]

    @property
    def most(self) -> int:
        return max(len(self.a_tokens), len(self.b_tokens))

    @property
    def packed(self) -> str:
        """The smallest type that holds every id."""
        return "<u2" if self.most <= 1 << 16 else "<u4"

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both token lists of each text, after a space; empty lists if there is no text or a list doesn't give its bytes."""
        a, b = [], []
        for text, pieces in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1), strict=True):
            whole = b" " + (text or "").encode()
            ids = self.a.encode_ordinary(" " + text) if text else []
            same = all(b"".join(map(tokens.__getitem__, used)) == whole for tokens, used in ((self.a_tokens, ids), (self.b_tokens, pieces)))
            a.append(np.array(ids if same else [], np.int64))
            b.append(np.array(pieces if same else [], np.int64))
        return a, b


def gallop(few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """For each of `few`, the rank of the first of `many` that isn't smaller. Both ascend; the last of `many` is the largest."""
    if len(few) > STRIDE:
        low = np.repeat(gallop(few[::STRIDE], many), STRIDE)[: len(few)]
    else:
        low = np.zeros(len(few), np.int64)
    high, jump = low.copy(), 1
    open_ = np.flatnonzero(many[high] < few) if len(few) else low
    while len(open_):  # steps of 1, 2, 4, ... until the end is passed
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + jump, len(many) - 1)
        open_, jump = open_[many[high[open_]] < few[open_]], jump * 2
    open_ = np.flatnonzero(low < high)
    while len(open_):  # halve what lies between the last two steps
        middle = (low[open_] + high[open_]) // 2
        below = many[middle] < few[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return high


@dataclass
class Alignment:
    """a_last and b_last: rank of each group's last tokens; a_linked and b_linked: ranks of all tokens that overlap, pair by pair."""

    a_last: np.ndarray
    b_last: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray

    @classmethod
    def of(cls, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
        """From the bytes of each token. Many texts may follow one another: they end together."""
        ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        swap = len(a_sizes) > len(b_sizes)
        few, many = ends[::-1] if swap else ends
        at = gallop(few, many)
        common = many[at] == few if len(few) else np.empty(0, bool)
        # A token reaches from where the one before it ended to its own end.
        first = np.append(0, at + common)[:-1]
        count = at - first + 1
        one = np.repeat(np.arange(len(few)), count)
        other = np.arange(len(one)) + np.repeat(first - np.cumsum(count) + count, count)
        pairs = [(np.flatnonzero(common), at[common]), (one, other)]
        (a_last, b_last), (a_linked, b_linked) = (p[::-1] for p in pairs) if swap else pairs
        return cls(a_last, b_last, a_linked, b_linked)


def bounds_of(lists: list[np.ndarray]) -> np.ndarray:
    return np.append(0, np.cumsum([len(x) for x in lists])).astype(np.int64)


def described(tokenizers: Tokenizers, a: list[np.ndarray], b: list[np.ndarray]) -> list[list]:
    """n_a, n_b, n_groups, n_links and groups_sha256 of each text."""
    ids = np.concatenate([np.empty(0, np.int64), *a]), np.concatenate([np.empty(0, np.int64), *b])
    cuts = bounds_of(a), bounds_of(b)
    found = Alignment.of(*(size[i] for size, i in zip(tokenizers.sizes, ids, strict=True)))
    # A group's text lists A's tokens, then B's; so each token goes behind the other tokenizer's earlier ones.
    labels = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for own, other, i, mark in ((found.a_last, found.b_last, ids[0], 1), (found.b_last, found.a_last, ids[1], 2)):
        group = np.searchsorted(own, np.arange(len(i)))
        before = np.append(0, other + 1)[group + (mark == 2)]
        last = np.zeros(len(i), np.int64)
        last[own] = mark
        labels[np.arange(len(i)) + before] = i + last * tokenizers.most
    digests, together = [], cuts[0] + cuts[1]
    for start, end in zip(together[:-1], together[1:], strict=True):
        text = b"".join(map(tokenizers.labels.__getitem__, labels[start:end].tolist()))
        digests.append(hashlib.sha256(text[:-1]).hexdigest() if text else "")
    groups, links = np.searchsorted(found.a_last, cuts[0]), np.searchsorted(found.a_linked, cuts[0])
    return [*(np.diff(c).tolist() for c in (*cuts, groups, links)), digests]


def load(spark: SparkSession, json_path: str, model_path: str) -> Broadcast:
    """Both tokenizer files, read where the driver program runs and shared with the workers."""
    return spark.sparkContext.broadcast(Tokenizers(Path(json_path).read_text(encoding="utf-8"), Path(model_path).read_bytes()))


def tokenized(docs: DataFrame, tokenizers: Broadcast, text: str = "text") -> DataFrame:
    """`docs` without the text, with n_a, n_b, n_groups, n_links (long), groups_sha256, and both token lists packed in a_ids and b_ids.

    groups_sha256 is the digest of the groups in order, as `a1,a2|b1;a3|b2,b3`.
    A text that is null or empty, or that one tokenizer changes, has no tokens:
    zeros and empty values. Columns of these names are replaced.
    """

    def run(texts: pa.Array) -> list[list]:
        out: list[list] = [[] for _ in range(7)]
        for part in slices(texts, ALIGNED_BYTES):
            a, b = tokenizers.value.encode(texts.slice(*part).to_pylist())
            packed = [[i.astype(tokenizers.value.packed).tobytes() for i in lists] for lists in (a, b)]
            for column, values in zip(out, [*described(tokenizers.value, a, b), *packed], strict=True):
                column.extend(values)
        return out

    outputs = dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "long") | {"groups_sha256": "string", "a_ids": "binary", "b_ids": "binary"}
    return with_columns(docs, text, outputs, run, drop=True)


def links(tokenizers: Tokenizers, packed: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """The token pair (a * size of B's vocabulary + b) of every link of some texts, and where each text's begin."""
    a, b = ([np.frombuffer(i, tokenizers.packed).astype(np.int64) for i in packed.field(f).to_pylist()] for f in (0, 1))
    ids = np.concatenate([np.empty(0, np.int64), *a]), np.concatenate([np.empty(0, np.int64), *b])
    found = Alignment.of(*(size[i] for size, i in zip(tokenizers.sizes, ids, strict=True)))
    pairs = ids[0][found.a_linked] * len(tokenizers.b_tokens) + ids[1][found.b_linked]
    return pairs, np.searchsorted(found.a_linked, bounds_of(a))


def pair_counts(texts: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """pair, n (its links in all texts) and best (whether no pair of the same B token has more)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for part in slices(batch.column(0), 4 * ALIGNED_BYTES):
                pairs, counts = words.added_up(links(tokenizers.value, batch.column(0).slice(*part))[0])
                kept = words.added_up(np.append(kept[0], pairs), np.append(kept[1], counts))
                if len(kept[0]) > GATHERED:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept], names=["pair", "n"])
                    kept = np.empty(0, np.int64), np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept], names=["pair", "n"])

    counts = texts.select(F.struct("a_ids", "b_ids")).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("b", F.pmod("pair", F.lit(len(tokenizers.value.b_tokens)))))
    return counts.join(counts.groupBy("b").agg(F.max("n").alias("most")), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs with the highest counts, FREQUENT at most, in order; their counts, and whether each is the best."""
    level = F.floor(F.log2("n") * 8)
    sizes = sorted(((r["level"], r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    total, least = 0, None
    for step, size in sizes:
        if (total := total + size) > FREQUENT:
            break
        least = step
    rows = counts.where(level >= least if least is not None else F.lit(False)).toArrow().sort_by("pair")
    return tuple(rows.column(c).to_numpy() for c in ("pair", "n", "best"))


def align(docs: DataFrame, tokenizers: Broadcast, text: str = "text") -> DataFrame:
    """`docs` without its text, with what `tokenized` tells, n_best and count_sum of each text.

    A link is a pair of overlapping tokens, and its count is how many links of
    the whole corpus have the same two tokens. n_best is the number of links
    whose count no other pair of the same B token exceeds; count_sum adds up the
    counts of all links. Repeated rows are counted each time.
    """
    others = [c for c in docs.columns if c != text]
    texts = stored(tokenized(docs.withColumn("__row", F.monotonically_increasing_id()), tokenizers, text))
    counts = stored(pair_counts(texts, tokenizers))
    shared = docs.sparkSession.sparkContext.broadcast(frequent(counts))

    def look_up(packed: pa.StructArray) -> list:
        known, n, best = shared.value
        parts = []
        for part in slices(packed, 4 * ALIGNED_BYTES):
            pairs, bounds = links(tokenizers.value, packed.slice(*part))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [np.append(0, np.cumsum(np.where(found, v[at], 0) if len(known) else np.zeros(len(pairs), np.int64))) for v in (best, n)]
            rare = np.flatnonzero(~found)
            left = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), pa.array(pairs[rare]))
            parts.append([pa.array(np.diff(s[bounds]).astype(np.int64)) for s in sums] + [left])
        return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]

    packed = texts.withColumn("__ids", F.struct("a_ids", "b_ids")).drop("a_ids", "b_ids")
    looked_up = with_columns(packed, "__ids", {"n_best": "long", "count_sum": "long", "__rare": "array<long>"}, look_up, drop=True)
    looked_up = stored(looked_up)
    rare = looked_up.select("__row", F.explode("__rare").alias("pair")).join(counts, "pair")
    more = rare.groupBy("__row").agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more"))
    zero = F.lit(0)
    return looked_up.join(more, "__row", "left").select(
        *[c for c in others if c not in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")],
        *("n_a", "n_b", "n_groups", "n_links", "groups_sha256"),
        (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", zero)).alias("count_sum"),
    )
