"""Toxicity scores: held-out accuracy, interactions of terms, and odd input. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import jobs, toxicity


def test_held_out_documents(spark, data_root):
    found = jobs.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null")
    rows = found.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    right = sum(r["predicted"] == r["toxic"] for r in rows)
    caught = sum(r["predicted"] for r in rows if r["toxic"])
    assert right > 0.95 * len(rows) and caught > 0.8 * sum(r["toxic"] for r in rows)


def test_pairs_of_terms_count(spark):
    """An insult is toxic only beside a mention of a group, and a threat only without one."""
    make = random.Random(5)
    filler = [f"word{i}" for i in range(40)]
    texts, toxic = [], []
    for _ in range(3000):
        insult, group = make.random() < 0.5, make.random() < 0.5
        texts.append(" ".join(make.sample(filler, 8) + ["awful"] * insult + ["martians"] * group))
        toxic.append(float(insult and group))
    machine = toxicity.train(pa.array(texts[:2500]), np.array(toxic[:2500]))
    scores = machine.scores(pa.array(texts[2500:]))
    assert ((scores >= 0.5) == (np.array(toxic[2500:]) == 1)).mean() > 0.98
    bins, _ = toxicity.terms(pa.array(["awful martians"]))
    assert np.abs(machine.factors[bins]).max() > 0.05


def test_odd_rows(spark):
    rows = [(i, t, "x", -1.0) for i, t in enumerate(["you fool " * 3, "good day", None, "", "fool " * 50_000, "good day"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, score double")
    labels = spark.createDataFrame([(i, int("fool" in (t or ""))) for i, t, _, _ in rows] + [(1, None), (999, 1)], "doc_id long, toxic int")
    machine = toxicity.fit(docs, labels)
    found = {r["doc_id"]: r for r in toxicity.score(docs, machine).collect()}
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and r["label"] == "x" for r in found.values())
    assert found[0]["score"] > 0.5 > found[1]["score"] and found[2]["score"] == found[3]["score"] and found[4]["score"] > 0.5


@pytest.mark.parametrize("toxic", [[], [0.0, 0.0], [1.0, 1.0]])
def test_labels_without_contrast(toxic):
    machine = toxicity.train(pa.array(["some text"] * len(toxic), pa.string()), np.array(toxic))
    assert 0 <= machine.scores(pa.array(["some text", None]))[0] <= 1
