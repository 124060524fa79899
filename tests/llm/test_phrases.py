"""Collocations against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import phrases


def by_hand(rows, least, covered=50):
    """Every phrase of every text is counted."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(found)
            for size in (1, 2, 3):
                for i in range(len(found) - size + 1):
                    f[lang, tuple(found[i : i + size])] += 1
    out = {}
    for (lang, p), a in f.items():
        if len(p) > 1 and a >= least:
            if len(p) == 2 and any(b >= least and 100 * b >= covered * a and q in ((*p, q[-1]), (q[0], *p)) for (g, q), b in f.items() if g == lang and len(q) == 3):
                continue
            score, k = min((1_000_000 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            out[lang, " ".join(p)] = (a, f[lang, p[:k]], f[lang, p[k:]], n[lang], score)
    return out


def corpus(size=400):
    """Invented texts with odd spacing, many repeated words and some rare ones."""
    make = random.Random(3)
    vocabulary = ["New", "York", "city", "the", "a", "of", "dog", "ÉTÉ", "été", "x\x00y", "rare", "hall", "漢字"]
    rows = []
    for _ in range(size):
        parts = [make.choice([*vocabulary, "new york city", "of  the", "per\tse"]) + make.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for _ in range(make.randrange(30))]
        rows.append(("".join(parts), make.choice(["en", "fr", None, ""])))
    return [*rows, *rows[:20], (None, "en"), ("", None), ("word", "one"), ("...", "en")]


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_collocations_equal_brute_force(spark, monkeypatch, shards):
    monkeypatch.setattr(phrases, "SHARDS", shards)
    monkeypatch.setattr(phrases, "LEAST", 4)
    rows = corpus()
    docs = spark.createDataFrame([(t, lang, "kept apart") for t, lang in rows], "text string, lang string, phrase string").repartition(4)
    found = phrases.collocations(docs)
    got = {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"], r["score"]) for r in found.collect()}
    assert got == by_hand(rows, 4) and len(got) > 100


def test_false_filter_entries_lose_no_occurrence(spark, monkeypatch):
    monkeypatch.setattr(phrases, "LEAST", 4)
    monkeypatch.setattr(phrases, "BITS_PER_PHRASE", 0)  # filters so full that false entries are common
    repeated = [" ".join([f"w{i}"] * 6) for i in range(8000)]
    docs = spark.createDataFrame([(". ".join(repeated[i : i + 40]), "en") for i in range(0, 8000, 40)], "text string, lang string")
    found = phrases.collocations(docs).collect()
    assert {(r["phrase"], r["a"], r["l"], r["r"]) for r in found} == {(p[: len(p) // 2], 4, 6, 5) for p in repeated}


def test_counts_are_handed_on_in_few_rows(spark):
    docs = spark.createDataFrame([("en", " ".join(f"w{i}" for i in range(5000)))], "lang string, text string").coalesce(1)
    found = phrases.counted(docs, 0, [], 8).collect()
    assert len(found) <= 2 * 8  # words and languages, by part
    assert sum(len(r["keys"]) // 8 for r in found if r["length"] == 1) == 5000


def test_ranking(spark):
    rows = [("en", p, a, 1, 1, 9, s) for p, a, s in [("b b", 10, 5), ("a b", 10, 5), ("c b", 11, 5), ("d b", 10, 6), ("e b", 99, 1)]]
    found = phrases.best(spark.createDataFrame(rows, "lang string, phrase string, a long, l long, r long, n long, score long"), 4)
    assert [r["phrase"] for r in found.orderBy("rank").collect()] == ["d b", "c b", "a b", "b b"]


def test_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
