"""Find licence notices in texts and name their family.

A logistic regression over single words and word pairs classifies every
paragraph, and every line by itself, in pieces of bounded length, as a licence
family, as an unknown licence or as no licence. Paragraphs end at lines without words, so that notices
may be wrapped and commented; single lines tell neighbouring notices apart. The
model is trained on notices set among words of the corpus. A predicted family
counts once the piece also holds most of one of its notices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm import words
from ledgerflow.llm.batches import slices

#: Usual notices of each licence family, as their publishers word them.
NOTICES = {
    "agpl": [
        "licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "boost": ["Distributed under the Boost Software License, Version 1.0", "SPDX-License-Identifier: BSL-1.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD License",
        "Licensed under the BSD License",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "creative_commons": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "epl": [
        "made available under the terms of the Eclipse Public License",
        "Licensed under the Eclipse Public License",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "gpl": [
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
    ],
    "lgpl": [
        "licensed under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1",
        "SPDX-License-Identifier: LGPL-3.0",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "public_domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain under CC0 1.0 Universal",
        "SPDX-License-Identifier: Unlicense",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    # A notice that names none of the licences above.
    "unknown": ["Licensed under the", "SPDX-License-Identifier"],
}
FAMILIES = ["", *NOTICES]  # the first is no licence
#: Everything but ASCII letters, digits and bytes of other alphabets separates words.
SPACE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BUCKETS = 1 << 16
#: A piece is two cells of so many words; pieces overlap by one cell, so that the longest notice lies in one.
CELL = 24
#: Texts of the corpus, about, from which the model learns what is no licence, and the characters read at a random place of each.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 2000, 4000
#: Made-up pieces to train on, half of them with a notice.
TRAINING_PIECES = 12000
#: Least calibrated probability of a family, and least share of a notice's word pairs.
LEAST_PROBABILITY, LEAST_SHARE = 0.5, 0.8


def word_pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word with the one after it; the last word stands alone."""
    return words.mix(hashes * np.uint64(words.STEP) + np.append(hashes[1:], np.uint64(0)))


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


@dataclass
class LicenceModel:
    """Weight of each feature bucket (rows) for each of FAMILIES (columns), and the calibrating temperature."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Of pieces, from the summed weights of their features and their number."""
        z = (sums / np.sqrt(np.maximum(sizes, 1))[:, None] + self.bias) / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, text: str = "text", seed: int = 7) -> LicenceModel:
    """Train on notices among random words of a bounded sample of the corpus, and on such words alone."""
    known = docs.select(text).where(docs[text].isNotNull())
    start = f"cast(1 + rand({seed}) * greatest(char_length(`{text}`) - {SAMPLE_CHARACTERS}, 0) as int)"
    passage = f"substring(`{text}`, {start}, {SAMPLE_CHARACTERS}) as text"
    sample = known.sample(min(1.0, SAMPLE_TEXTS / max(1, known.count())), seed).selectExpr(passage).collect()
    pool = words.located_words(pa.array([*(r["text"] for r in sample), "no licence here at all"], pa.string()), SPACE)[0]
    notices = [(i, words.located_words(pa.array([n]), SPACE)[0]) for i, f in enumerate(FAMILIES[1:], 1) for n in NOTICES[f]]
    random = np.random.default_rng(seed)
    rows, labels = [], []
    for n in range(TRAINING_PIECES):
        start, size = random.integers(0, max(1, len(pool) - 2 * CELL)), random.integers(0, 2 * CELL)
        around = pool[start : start + size]
        label, notice = notices[n // 2 % len(notices)] if n % 2 else (0, np.empty(0, np.uint64))
        if not label and n % 4 == 0:  # a few words of a notice are no licence yet
            notice = random.permutation(notices[random.integers(len(notices))][1])[:3]
        at = random.integers(0, len(around) + 1)
        piece = np.concatenate((around[:at], notice, around[at:]))
        if len(piece):
            rows.append(np.concatenate((bucket(piece), bucket(word_pairs(piece)))))
            labels.append(label)
    sizes = np.array([len(r) for r in rows])
    flat, owner, starts = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes), np.cumsum(sizes) - sizes
    used, column = np.unique(flat, return_inverse=True)
    target = np.eye(len(FAMILIES))[labels]
    train = np.arange(len(rows)) % 5 != 0
    scale = 1 / np.sqrt(sizes)
    weights, bias, square = np.zeros((len(used), len(FAMILIES))), np.zeros(len(FAMILIES)), np.full((len(used), 1), 1e-8)
    order = np.argsort(column, kind="stable")
    firsts = np.searchsorted(column[order], np.arange(len(used)))
    for _ in range(60):
        made = LicenceModel(weights, bias).probabilities(np.add.reduceat(weights[column], starts), sizes)
        error = (made - target) * train[:, None]
        gradient = np.add.reduceat((error * scale[:, None])[owner[order]], firsts) + 0.01 * weights
        square += (gradient**2).mean(axis=1, keepdims=True)
        weights = weights - gradient / np.sqrt(square)
        bias = bias - error.mean(axis=0)
    # The temperature that makes the held-out rows most likely calibrates the probabilities.
    sums, held = np.add.reduceat(weights[column], starts), ~train
    loss = {t: -np.log(LicenceModel(weights, bias, t).probabilities(sums, sizes)[held, np.array(labels)[held]] + 1e-12).sum() for t in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)}
    table = np.zeros((BUCKETS, len(FAMILIES)), np.float32)
    table[used] = weights
    return LicenceModel(table, bias.astype(np.float32), min(loss, key=loss.get))


def find(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text and licence family found in it.

    Columns: `key`, family, probability (of the surest piece), notice_share (how
    much of the notice is there), paragraph (its number from 0) and mentions
    (paragraphs with that family). Null texts and texts without notices give no
    row; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    notices = [[np.unique(word_pairs(words.located_words(pa.array([n]), SPACE)[0])[:-1]) for n in NOTICES.get(f, [])] for f in FAMILIES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(1), 1 << 20):
                part = batch.slice(start, length)
                hashes, first, bounds, data = words.located_words(part.column(1), SPACE)
                if not len(hashes):
                    continue
                owner = np.searchsorted(bounds, first, side="right") - 1
                fresh, line_ends = np.diff(owner, prepend=-1) > 0, np.diff(np.cumsum(data == 10)[first], prepend=0)
                line, block = np.cumsum(fresh | (line_ends > 0)), np.cumsum(fresh | (line_ends > 1))
                pairs = word_pairs(hashes)
                weights = shared.value.weights
                weighed = weights[bucket(hashes)] + weights[bucket(pairs)]
                found: dict[tuple[int, int], tuple] = {}
                for passage in (line, block):
                    passage_start = np.flatnonzero(np.diff(passage, prepend=0))
                    place = np.arange(len(hashes)) - np.repeat(passage_start, np.diff(passage_start, append=len(hashes)))
                    cells = np.flatnonzero(place % CELL == 0)
                    sums = np.add.reduceat(weighed, cells)
                    sizes = 2 * np.diff(cells, append=len(hashes))
                    joined = np.append(passage[cells[1:]] == passage[cells[:-1]], False)  # the next cell belongs to the same passage
                    sums[:-1] += sums[1:] * joined[:-1, None]
                    sizes = sizes + np.append(sizes[1:], 0) * joined
                    chance = shared.value.probabilities(sums, sizes)
                    for i in np.flatnonzero(chance[:, 0] < 1 - LEAST_PROBABILITY):
                        family = int(chance[i, 1:].argmax()) + 1
                        piece = pairs[cells[i] : cells[i] + sizes[i] // 2]
                        share = max(float(np.isin(n, piece).mean()) for n in notices[family])
                        if share >= LEAST_SHARE:
                            doc = int(owner[cells[i]])
                            paragraph = int(block[cells[i]] - block[np.searchsorted(owner, doc)])
                            best, at = found.get((doc, family), ((0.0, 0.0, 0), set()))
                            found[doc, family] = max(best, (float(chance[i, family]), share, -paragraph)), at | {paragraph}
                if found:
                    docs_, families = zip(*found, strict=True)
                    chances, shares, paragraphs = zip(*(best for best, _ in found.values()), strict=True)
                    columns = [[FAMILIES[f] for f in families], chances, shares, [-p for p in paragraphs], [len(at) for _, at in found.values()]]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(docs_)), *map(pa.array, columns)],
                        names=[key, "family", "probability", "notice_share", "paragraph", "mentions"],
                    )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, family string, probability double, notice_share double, paragraph long, mentions long")
