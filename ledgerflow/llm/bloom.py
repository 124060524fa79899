"""A Bloom filter over n-gram hashes that also tells levels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerflow.llm import words


@dataclass
class Filter:
    """A Bloom filter in equal segments; an n-gram's entries all lie in the segment of its hash."""

    bits: np.ndarray
    segments: int
    probes: int

    def places(self, grams: np.ndarray, level: int | np.ndarray) -> Iterator[np.ndarray]:
        """Places of the entries (n-gram, level) within their segment, one for each probe."""
        mixed = words.mix(grams + np.asarray(level).astype(np.uint64) * np.uint64(words.BASE))
        size = np.uint64(len(self.bits) * 8 // self.segments)
        for i in range(self.probes):
            yield ((mixed & np.uint64(0xFFFFFFFF)) + np.uint64(i) * (mixed >> np.uint64(32))) % size

    def level(self, segment: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """The stored level of each n-gram, by probing its segment level after level; 0 if it isn't stored."""
        found, alive, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 1
        while len(alive):
            held = self.holds(segment[alive], grams[alive], level)
            alive = alive[held]
            found[alive] = level
            level += 1
        return found

    def holds(self, segment: np.ndarray, grams: np.ndarray, level: int = 1) -> np.ndarray:
        """Whether the filter has the entry (n-gram, level) in the n-gram's segment."""
        size = np.uint64(len(self.bits) * 8 // self.segments)
        held = np.ones(len(grams), bool)
        for place in self.places(grams, level):
            place = place + segment * size
            held &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return held
