"""Toxicity of texts by a factorization machine over hashed terms.

Every term has a weight and a short vector of factors. A text's score adds the
weights of its terms and, for each pair of them, the product of their vectors:
so an insult may count for more beside the mention of a group, which weights
alone can't tell. The machine is trained on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.batches import slices, with_columns

#: Terms are hashed to so many bins.
BINS = 1 << 18
FACTORS = 8
#: Most labelled texts, and most bytes of text, that the machine learns from.
SAMPLE, SAMPLE_BYTES = 20_000, 24 << 20
#: A term is learned from if it goes with the label at this level of the chi-squared test (one in a thousand by chance).
LEAST_CHI_SQUARED = 10.8
EPOCHS, BATCH, RATE = 12, 64, 0.2
#: Pull of weights and factors towards 0.
DECAY, FACTOR_DECAY = 2e-5, 2e-4

#: Beginnings of words, in bytes, that are terms as well, so that an insult counts in all its forms.
STEMS = (4, 5, 6, 7, 8)
#: Words are runs of letters and digits; bytes beyond ASCII belong to letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bins of the distinct terms (words and stems) of every text, and where each text's begin (one more entry at the end)."""
    hashes, start, bounds, data = words.located_words(texts, BETWEEN)
    text = np.searchsorted(bounds, start, side="right") - 1
    ends = np.append(np.flatnonzero(BETWEEN[data]), len(data))
    size = np.minimum(ends[np.searchsorted(ends, start)], bounds[text + 1]) - start
    found = []
    for length in (0, *STEMS):
        long = np.flatnonzero(size > length)
        stems = words.hash_spans(data, start[long], start[long] + length, words.LOWER) if length else hashes
        found.append(words.distinct(text[long] * BINS + (words.mix(stems + np.uint64(length)) % np.uint64(BINS)).astype(np.int64)))
    seen = words.distinct(np.concatenate(found))
    return seen % BINS, np.searchsorted(seen // BINS, np.arange(len(texts) + 1))


def telling(bins: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each bin, whether texts that have it are toxic more or less often than others, beyond chance."""
    n, labels = len(toxic), np.repeat(toxic, np.diff(bounds))
    having, both = np.bincount(bins, minlength=BINS).astype(float), np.bincount(bins, labels, BINS)
    every = having * (n - having) * toxic.sum() * (n - toxic.sum())
    return n * (both * n - having * toxic.sum()) ** 2 > LEAST_CHI_SQUARED * np.maximum(every, 1)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values` (along the first axis) between each two bounds."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class Machine:
    """bias, a weight for each bin and a vector of factors for each bin. Terms not learned from have zeros."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, bins: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sum of its terms' factors."""
        vectors = self.factors[bins]
        together = sums(vectors, bounds)
        pairs = (together**2 - sums(vectors**2, bounds)).sum(axis=1) / 2
        return self.bias + sums(self.weights[bins], bounds) + pairs, together

    def scores(self, texts: pa.Array) -> np.ndarray:
        bins, bounds = terms(texts)
        known = np.append(0, np.cumsum(self.weights[bins] != 0))
        return chance(self.margin(bins[self.weights[bins] != 0], known[bounds])[0])


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 0) -> Machine:
    """Fit by gradient steps on small batches, each step scaled by the bin's past gradients."""
    parts = [terms(texts.slice(*part)) for part in slices(texts)] or [terms(texts)]
    bins = np.concatenate([part for part, _ in parts])
    bounds = np.append(0, np.cumsum(np.concatenate([np.diff(ends) for _, ends in parts])))
    common = telling(bins, bounds, toxic)
    bounds = np.append(0, np.cumsum(common[bins]))[bounds]
    bins = bins[common[bins]]
    random = np.random.default_rng(seed)
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 1e-3, 1 - 1e-3)
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(BINS), np.where(common[:, None], random.normal(0, 0.01, (BINS, FACTORS)), 0.0))
    past, past_factors, past_bias = np.full(BINS, 1e-2), np.full((BINS, FACTORS), 1e-2), 1e-2
    for _ in range(EPOCHS):
        order = random.permutation(len(toxic))
        for chosen in np.array_split(order, max(1, len(order) // BATCH)):
            size = bounds[chosen + 1] - bounds[chosen]
            ends = np.append(0, np.cumsum(size))
            at = np.arange(ends[-1]) + np.repeat(bounds[chosen] - ends[:-1], size)
            here = bins[at]
            margin, together = machine.margin(here, ends)
            error = chance(margin) - toxic[chosen]
            used, back = np.unique(here, return_inverse=True)
            pull = np.repeat(error, size)
            vectors = machine.factors[here]
            slope = np.bincount(back, pull, len(used)) + DECAY * len(chosen) * machine.weights[used]
            towards = pull[:, None] * (np.repeat(together, size, axis=0) - vectors)
            slopes = np.stack([np.bincount(back, towards[:, k], len(used)) for k in range(FACTORS)], axis=1) + FACTOR_DECAY * len(chosen) * machine.factors[used]
            past[used] += slope**2
            past_factors[used] += slopes**2
            past_bias += error.sum() ** 2
            machine.weights[used] -= RATE * slope / np.sqrt(past[used])
            machine.factors[used] -= RATE * slopes / np.sqrt(past_factors[used])
            machine.bias -= RATE * error.sum() / np.sqrt(past_bias)
    return machine


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Machine:
    """Train on the labelled texts, or on a sample of them within SAMPLE and SAMPLE_BYTES.

    Texts that are null, or whose label is null, are left out. The sample is
    drawn evenly from all of them, by a hash of the key.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("label")).dropDuplicates([key])
    texts = docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text"))
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    share = min(1.0, SAMPLE / max(known.count(), 1))
    # At most about SAMPLE keys, so they may go to every worker.
    rows = texts.join(F.broadcast(known.where(place < share)), key)
    size = rows.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    sample = rows.where(place < share * min(1.0, SAMPLE_BYTES / max(size, 1))).toArrow().sort_by(key)
    return train(sample.column("text").combine_chunks(), sample.column("label").to_numpy())


def score(docs: DataFrame, machine: Machine, text: str = "text", output: str = "score", drop: bool = False) -> DataFrame:
    """`docs` with the chance that each whole text is toxic, from 0 to 1, in the column `output`.

    A null text counts as empty; a text without known terms gets the chance
    that any text has. All rows and other columns are kept, with `drop` without the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    return with_columns(docs, text, {output: "double"}, lambda texts: [pa.array(shared.value.scores(texts))], drop)
