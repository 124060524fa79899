"""Hashes of words and word shingles, for many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Two
words count as equal when their 64-bit hashes are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that a very long text needs little memory.
CHUNK = 1 << 20
BASE, STEP = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1)
EXACT = np.arange(1, 257, dtype=np.uint64)
_powers: list[np.ndarray] = []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; different values stay different."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    return values * np.uint64(0xD6E8FEB86659FD93) ^ (values >> np.uint64(29))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is many times faster here than the hash table behind np.unique."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def added_up(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs or the sum of its `counts`."""
    if counts is None:
        values = np.sort(values)
    else:
        order = np.argsort(values, kind="stable")
        values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    if counts is None:
        return values[first], np.diff(first, append=len(values))
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def powers() -> list[np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64, for i up to CHUNK."""
    if not _powers:
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            values = np.full(CHUNK + 1, base, np.uint64)
            values[0] = 1
            _powers.append(np.multiply.accumulate(values))
    return _powers


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = LOWER) -> np.ndarray:
    """Hash of each span of bytes. Starts and ends ascend; `values` gives each byte's value."""
    out = np.empty(len(start), np.uint64)
    up, down = powers()
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + CHUNK, side="right")))
        first, last = start[i], end[j - 1]
        if last - first > CHUNK:  # one span longer than a chunk: its chunks' hashes, hashed in turn
            cuts = np.append(np.arange(first, last, CHUNK), last)
            parts = hash_spans(data, cuts[:-1], cuts[1:], values)
            out[i] = np.bitwise_xor.reduce(mix(parts + np.arange(1, len(parts) + 1, dtype=np.uint64)))
        else:
            total = np.append(np.uint64(0), np.cumsum(values[data[first:last]] * up[: last - first]))
            out[i:j] = (total[end[i:j] - first] - total[start[i:j] - first]) * down[start[i:j] - first]
        i = j
    return mix(out + (end - start).astype(np.uint64))


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and where each text's words begin (one more entry at the end). Null: no words."""
    hashes, start, bounds = located_words(texts)[:3]
    return hashes, np.searchsorted(start, bounds)


def located_words(texts: pa.Array, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, where each text begins (one more entry at the end), and all bytes.

    `space` tells for each byte whether it separates words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, np.uint8)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.concatenate(([False], ~space[data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return hash_spans(data, start, end), start, bounds, data


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of `size` words in a row; of the whole sequence where it is shorter, of nothing where empty."""
    count = min(size, len(hashes))
    if not count:
        return hashes
    total = np.full(len(hashes) - count + 1, count, np.uint64)
    for i in range(count):
        total = total * np.uint64(STEP) + hashes[i : len(hashes) - count + 1 + i]
    values = np.sort(mix(total))
    return values[np.append(True, values[1:] != values[:-1])]
