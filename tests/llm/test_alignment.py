"""Token alignment against a brute-force version."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import alignment


@pytest.fixture(scope="module")
def tokenizers(spark):
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.load(spark, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def spans(tokens):
    start = 0
    for token, size in tokens:
        yield token, start, start + size
        start += size


def by_hand(tokenizers, texts):
    """All pairs of tokens are compared."""
    rows, every = [], []
    for text in texts:
        a, b = tokenizers.encode([text])
        a = list(spans((int(i), len(tokenizers.a_tokens[i])) for i in a[0]))
        b = list(spans((int(i), len(tokenizers.b_tokens[i])) for i in b[0]))
        groups, ends = [], sorted({e for _, _, e in a} & {e for _, _, e in b})
        for low, high in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)))
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(groups), len(links), digest))
        every.append(links)
    counts = Counter(link for links in every for link in links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*r, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for r, links in zip(rows, every)]


TEXTS = [
    "The quick brown fox, aged 12, jumps over the lazy dog.",
    "Überraschung! naïve café — 漢字かな 🙂🙂 กำ",
    "<|endoftext|> is text here, and <s> as well as <0x41>",
    " leading, double  spaces and trailing ",
    "\ttabs\nand lines\r\n\n",
    "a▁b",
    "ﬁ ligature and ½",
    "",
    None,
    "x",
    "The quick brown fox, aged 12, jumps over the lazy dog.",
    "supercalifragilistic" * 30,
]


@pytest.mark.parametrize("most", [alignment.FREQUENT, 5, 0])
def test_alignment_equals_brute_force(spark, tokenizers, monkeypatch, most):
    monkeypatch.setattr(alignment, "FREQUENT", most)
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string, n_a int").repartition(3)
    got = alignment.align(docs, tokenizers)
    assert {r["pair"] for r in got.collect()} == {"kept"}
    names = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    rows = {r["doc_id"]: tuple(r[n] for n in names) for r in got.collect()}
    assert [rows[i] for i in range(len(TEXTS))] == by_hand(tokenizers.value, TEXTS)
    assert rows[0][0] > 0 and rows[7] == (0, 0, 0, 0, "", 0, 0)


def test_repeated_rows_and_an_empty_table(spark, tokenizers):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two")], "doc_id long, text string")
    rows = alignment.align(docs, tokenizers).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0]["count_sum"] == 2 * rows[0]["n_links"]
    assert alignment.align(docs.limit(0), tokenizers).count() == 0


def test_gallop_equals_binary_search():
    random = np.random.default_rng(1)
    for size in (1, 7, 8, 9, 500):
        many = np.unique(random.integers(0, 3000, 800))
        few = np.sort(random.choice(many, size))
        few[:-1] -= random.integers(0, 2, size - 1)
        few = np.sort(few)
        assert (alignment.gallop(few, many) == np.searchsorted(many, few)).all()


def test_tokens_are_those_of_the_tokenizers_library(tokenizers):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizers.value.json_text)
    library.encode_special_tokens = True
    for text in filter(None, TEXTS):
        ids = tokenizers.value.a.encode_ordinary(" " + text)
        assert ids == library.encode(" " + text, add_special_tokens=False).ids
