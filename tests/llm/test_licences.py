"""Licence notices as projects word them, found among ordinary words."""

import pytest

from ledgerflow.llm import licences

NOTICES = {
    "SPDX-License-Identifier: MIT": "mit",
    "The MIT License (MIT)": "mit",
    "Licensed under the MIT license.": "mit",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
    "Licensed under the ISC license": "isc",
    "You can redistribute it under the terms of the GNU Affero General Public License as published by the Free Software Foundation": "agpl",
    "This program is made available under the terms of the Eclipse Public License 2.0": "epl",
    "Distributed under the Boost Software License, Version 1.0.": "boost",
    "Licensed under the Apache License, Version 2.0 (the License)": "apache",
    "licensed under the GNU Lesser General Public License": "lgpl",
    "Licensed under the Zebra Crossing Licence": "unknown",
}
PLAIN = ["The driver was licensed in May and went home under the bridge.", "A permission slip is needed for the trip; the terms of the school apply.", "", None]


@pytest.fixture(scope="module")
def found(spark):
    around = "the river ran past the old mill and people walked home in the evening light"
    texts = [*NOTICES, *(f"{around}\n{notice}\n{around}" for notice in NOTICES), *PLAIN, around]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ordinary = spark.createDataFrame([(text,) for text in (*PLAIN, around) for _ in range(5)], "text string")
    rows = licences.find(docs, licences.fit(ordinary)).collect()
    return [{r.family for r in rows if r.doc_id == i} for i in range(len(texts))]


def test_usual_notices_are_found(found):
    expected = [{family} for family in NOTICES.values()]
    missed = [(notice, got) for notice, got, right in zip([*NOTICES] * 2, found, expected * 2) if got != right]
    assert not missed


def test_ordinary_texts_have_none(found):
    assert not any(found[2 * len(NOTICES) :])
