"""Language identification that allows for texts in several languages.

Each language is a distribution over byte trigrams. A text is a mixture of
languages: expectation-maximisation estimates the proportions, and a language is
kept only if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import with_columns

#: Trigrams are counted by a hash of so many values.
BUCKETS = 1 << 16
#: Labelled texts of each language that the model is fitted on, about; more don't change its predictions.
TEXTS_PER_LANGUAGE = 4000
#: Log-likelihood that a further language must gain: by trigram, and by log of their number.
PENALTY = (0.02, 2.0)
ROUNDS = 8
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")
#: Lower-case ASCII letters and all other bytes from 128 stay; the rest counts as space.
FOLD = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """Hash of every byte trigram of the lower-cased text, runs of non-letters as one space."""
    raw = np.frombuffer(f" {text.lower()} ".encode().translate(FOLD), np.uint8)
    raw = raw[np.append(True, (raw[1:] != 32) | (raw[:-1] != 32))].astype(np.uint32)
    code = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
    return (code >> 16).astype(np.uint16)


@dataclass
class LanguageModel:
    """Probability of each trigram hash (rows) in each language (columns)."""

    languages: list[str]
    likelihood: np.ndarray

    def mixture(self, weight: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions of the columns of `given` and the log-likelihood, for trigrams that occur `weight` times."""
        share = np.full(given.shape[1], 1 / given.shape[1], np.float32)
        for _ in range(ROUNDS if len(share) > 1 else 0):
            share = share * ((weight / (given @ share)) @ given) / weight.sum()
        return share, float(weight @ np.log(given @ share))

    def predict(self, text: str | None) -> tuple[str, float, list[str]]:
        """Main language, its share of the text, and all languages of the text, main one first."""
        if not self.languages or not text or not LETTER.search(text):
            return UNKNOWN, 0.0, []
        codes = np.sort(trigrams(text))
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        weight = np.diff(first, append=len(codes)).astype(np.float32)
        given = self.likelihood[codes[first]]
        single = weight @ np.log(given)
        share, _ = self.mixture(weight, given)
        order = np.argsort(-share, kind="stable")
        kept, best, shares = [int(np.argmax(single))], float(single.max()), np.ones(1)
        for language in order[order != kept[0]]:
            tried, value = self.mixture(weight, given[:, [*kept, language]])
            if value - best <= PENALTY[0] * len(codes) + PENALTY[1] * np.log(len(codes)):
                break
            kept, best, shares = [*kept, int(language)], value, tried
        ranked = np.argsort(-shares, kind="stable")
        return self.languages[kept[ranked[0]]], float(min(1, shares[ranked[0]])), [self.languages[kept[i]] for i in ranked]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from labelled texts: about TEXTS_PER_LANGUAGE random ones of each language. Null texts and labels are left out."""
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones((BUCKETS, 0), np.float32))
    sample = known.sampleBy("lang", {k: min(1.0, TEXTS_PER_LANGUAGE / n) for k, n in sizes.items()}, seed=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = counts.setdefault(label, np.zeros(BUCKETS, np.int64))
                np.add.at(total, trigrams(value), 1)
        for label, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])], names=["lang", "code", "n"])

    counts = np.full((BUCKETS, len(languages)), 0.5)
    summed = sample.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    column = summed["lang"].map({k: i for i, k in enumerate(languages)})
    counts[summed["code"].to_numpy(np.int64), column.to_numpy(np.int64)] += summed["n"].to_numpy()
    return LanguageModel(languages, (counts / counts.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """`docs` with the columns lang_pred, score (share of that language in the text, 0 to 1) and languages.

    `und` with score 0 and no languages: the text is null or has no letter, or
    the model knows no language. Columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[list]:
        return list(zip(*(shared.value.predict(t.as_py()) for t in texts), strict=True))

    return with_columns(docs, column, {"lang_pred": "string", "score": "double", "languages": "array<string>"}, predict)


def id_remainder(key: str, parts: int) -> Column:
    """crc32 of a key's text, modulo `parts`: the same split of the rows everywhere."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts
