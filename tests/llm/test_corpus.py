"""Corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import textwrap
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, credentials, decontamination, html_text, language_model, languages, licences, ngram_join, order_minhash, repeats, storage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, entries string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in "bdfgklmnprst" for b in ("a", "ei", "o", "um", "ist")], k=size))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose with copies, near copies, odd texts, and a column named like an internal one."""
    base = prose(1, 120)
    texts = [base, base, base.replace(base.split()[60], "changed", 1), prose(2, 200), prose(2, 200) + " more", None, "", "   ", "one", "one two three", "1234 %%"]
    texts += [prose(3, 4000), "same line\n" * 300, "日本語 テキスト 😀", prose(4, 60) + " " + base]
    rows = [(i, t, "xx", f"s{i % 3}", len(t or ""), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_tokens_equal_the_tokenizers_library(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    vocabulary = bpe.load_vocabulary(docs, path)
    encoded = bpe.encode(docs, vocabulary)
    ids = {r["doc_id"]: list(memoryview(bytes(r["ids"])).cast("I")) for r in encoded.collect()}
    assert ids == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts_of(docs).items()}
    assert texts_of(bpe.decode(encoded, vocabulary)) == texts_of(docs)
    assert bpe.encode(empty, vocabulary).count() == 0


def test_tokens_of_odd_texts():
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, vocabulary = Tokenizer.from_file(str(path)), bpe.Vocabulary.load(path.read_text(encoding="utf-8"))
    texts = ["a" * 1001, " \n\n x  ", "<|endoftext|> hi<|endoftext|>", "it's 'LL ½", "  é", ""]
    packed = vocabulary.encode(texts)
    assert [list(memoryview(p).cast("I")) for p in packed] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_languages_are_told_apart(spark, empty):
    alphabets = {"aa": "abcde", "bb": "vwxyz"}
    rows = [(i, " ".join("".join(random.Random(i * 99 + w).choices(alphabets[k], k=5)) for w in range(40)), k) for i in range(40) for k in alphabets]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(labelled.where("doc_id < 20"))
    found = languages.identify(labelled.where("doc_id >= 20"), model)
    assert found.where("lang = lang_pred and score = 1").count() == 40
    mixed = spark.createDataFrame([(rows[0][1] + " " + rows[1][1],), (None,), ("12 !",)], "text string")
    (both, *none) = languages.identify(mixed, model).collect()
    assert sorted(both["languages"]) == ["aa", "bb"]
    assert {(r["lang_pred"], r["score"]) for r in none} == {("und", 0.0)}
    assert languages.identify(labelled, languages.fit(empty)).where("lang_pred = 'und'").count() == 80


def shingle_set(text: str) -> set:
    words = WORD.findall(text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    extra = spark.createDataFrame([(100 + i, " ".join(prose(7, 90).split()[i : i + 70]), None, None, None, None) for i in range(20)], SCHEMA)
    docs = docs.union(extra)
    sets = {i: shingle_set(t) for i, t in texts_of(docs).items()}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = ngram_join.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == label
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}
    assert ngram_join.near_duplicates(empty).count() == 0


def test_similar_sets_share_an_entry_that_neither_can_spare():
    for seed in range(60):
        rng = np.random.default_rng(seed)
        size = int(rng.integers(4, 2000))
        values = rng.integers(0, 1 << 63, 2 * size + 2, np.uint64)
        lost = size // 9  # with as many new ones, the similarity is 0.8 at least
        first, second = np.sort(values[:size]), np.sort(values[lost : size + lost * (seed % 2)])
        entries = [set(ngram_join.index_entries(x).tolist()) for x in (first, second)]
        # What the sets share counts as their most frequent entries, which are spared first.
        ranked = [sorted(e, key=lambda x: (x in entries[0] & entries[1], x), reverse=True) for e in entries]
        kept = [set(e[ngram_join.spare_entries(x) :]) for e, x in zip(ranked, (first, second), strict=True)]
        assert kept[0] & kept[1]
    assert ngram_join.spare_entries(first) > 0


def test_rows_of_counts_stay_small(spark):
    docs = spark.range(12).select("id", F.repeat(F.lit("some words "), 400_000).alias("text"))
    parts = language_model.fit(docs).parts
    assert parts >= 12 * 4_400_000 // (4 << 20)


def test_counted_pairs_take_nine_bytes(docs):
    tokens = [[*WORD.findall(t.lower()), None] for t in texts_of(docs).values()]
    distinct = len({pair for t in tokens for pair in zip([None, *t], t, strict=False)})
    rows = language_model.counted(docs, "text", 5).where(F.col("kind") == language_model.PAIR).toArrow()
    packed = [c for c in rows.columns if pa.types.is_binary(c.type)]
    assert sum(len(x) for c in packed for x in c.to_pylist()) == 9 * distinct


def test_looking_up_levels_takes_little_memory():
    grams = np.random.default_rng(1).integers(0, 1 << 63, 1 << 20, np.uint64)
    tracemalloc.start()
    assert not language_model.stored_levels([], 7, grams).any()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * grams.nbytes


def test_leaks_are_found_wherever_they_stand(spark, docs):
    items = [(i, prose(50 + i, 14 + 7 * i)) for i in range(8)] + [(90, None), (91, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1000 + 10 * i + k, f"{prose(k, k)} {t} {prose(9, 30)}") for i, t in items[:8] for k in range(5)]
    leaking = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_leaks(leaking.union(docs.select("doc_id", "text")), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(1000 + 10 * i + k, i, k) for i in range(8) for k in range(5)}


def test_repeated_items_do_not_hide_a_leak(spark, monkeypatch):
    item = prose(70, 64).split()
    changed = " ".join([*item[:32], "changed", *item[33:]])
    docs = spark.createDataFrame([(1, f"{prose(71, 20)} {changed} {prose(72, 20)}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i in range(6)], "item_id long, text string")
    found = {r["item_id"]: r["similarity"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {i: pytest.approx(55 / 65) for i in range(6)}
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 2)
    assert {r["item_id"]: r["similarity"] for r in decontamination.find_leaks(docs, benchmark).collect()} == found


def test_credentials(spark, empty):
    # The credentials are made up for this test.
    shared, own = "AKIA" + "A" * 16, "AKIA" + "B" * 16
    texts = ["é token = 'short' secret:abcdefgh12", f"{shared} {own}", shared, shared, None, "", "f" * 32, "ghp_" + "x9" * 18]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = credentials.find(docs)
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["owners"]) for s in r["spans"]] for r in found.collect()}
    assert spans[0] == [("assign", 18, 35, 1)]
    assert spans[1] == [("access", 0, 20, 3), ("access", 21, 41, 1)]
    assert spans[4] == spans[5] == []
    assert spans[6] == [("hex", 0, 32, 1)] and spans[7] == [("prefixed", 0, 40, 1)]
    masked = texts_of(credentials.mask(docs, found))
    assert masked[1] == "[SECRET] [SECRET]" and masked[0] == "é token = 'short' [SECRET]" and len(masked) == len(texts)
    assert credentials.find(empty).count() == 0


def test_credentials_that_begin_inside_others(spark):
    # The credentials are made up for this test.
    key = "-----BEGIN RSA PRIVATE KEY-----\n" + "MIIx" * 20
    texts = [f'secret: "{key}" end', "password: postgres://user:pw@host end", "token: ghp_" + "x9" * 18]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = credentials.find(docs)
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found.collect()}
    assert kinds == {0: ["assign", "private_key"], 1: ["assign", "login_url"], 2: ["assign"]}
    assert texts_of(credentials.mask(docs, found)) == {0: '[SECRET]" end', 1: "[SECRET] end", 2: "[SECRET]"}


def test_repeated_passages_equal_brute_force(docs, empty):
    seen, expected = set(), {}
    for i, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        expected[i] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_fingerprints(docs, empty):
    rows = order_minhash.with_fingerprint(docs)
    prints = {r["doc_id"]: r["fingerprint"] for r in rows.collect()}
    assert prints[0] == prints[1] != prints[2] and prints[5] == prints[6]
    assert {len(p) for p in prints.values()} == {4 * order_minhash.BINS}
    near = rows.crossJoin(rows.where("doc_id = 0").select(F.col("fingerprint").alias("first")))
    near = {r["doc_id"]: r["near"] for r in near.select("doc_id", order_minhash.likeness(F.col("fingerprint"), F.col("first")).alias("near")).collect()}
    assert near[1] == 1 and near[2] > 0.7 and near[3] < 0.1
    assert order_minhash.with_fingerprint(empty).count() == 0


def test_fingerprints_of_texts_without_spaces(spark):
    """One changed character in the middle leaves a fingerprint alike in every script."""
    for first, last in ((0x4E00, 0x9000), (0x0E01, 0x0E2E), (0x61, 0x7A)):
        text = "".join(chr(random.Random(first + i).randint(first, last)) for i in range(600))
        rows = spark.createDataFrame([(text, text[:300] + "!" + text[301:], text[::-1])], "a string, b string, c string")
        for column in "abc":
            rows = order_minhash.with_fingerprint(rows, column, f"{column}_print")
        near, far = rows.select(*(order_minhash.likeness(F.col("a_print"), F.col(f"{c}_print")) for c in "bc")).head()
        assert near > 0.8 and far < 0.2


def test_next_row_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "ROWS_PER_BLOCK", 5)
    keys = sorted(random.Random(3).sample(range(-1000, 100_000), 200))
    rows = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string").repartition(4)
    found = {r["k"]: r["after"] for r in order_minhash.with_next(rows, "k", "v", "after").collect()}
    assert found == {a: str(b) for a, b in zip(keys, keys[1:] + keys[:1], strict=True)}


def test_scores(docs, empty):
    model = language_model.fit(docs)
    scores = {r["doc_id"]: r for r in language_model.score(docs, model).collect()}
    assert model.tokens == sum(len(WORD.findall(t)) + 1 for t in texts_of(docs).values())
    assert all(r["n_known"] == r["n_tokens"] and r["score"] < 0 for r in scores.values())
    assert scores[5]["n_tokens"] == 1
    assert {r["n_known"] for r in language_model.score(docs, language_model.fit(empty)).collect()} == {0}


def test_scores_know_rare_pairs_at_any_size(spark, docs, monkeypatch):
    texts = spark.createDataFrame([(0, "red house"), (1, "green tree"), (2, "red tree")], "doc_id long, text string")

    def scores() -> dict[int, float]:
        model = language_model.fit(texts.where("doc_id < 2").union(docs.select("doc_id", "text")))
        return {r["doc_id"]: r["score"] for r in language_model.score(texts, model).collect()}

    whole = scores()
    assert whole[0] > whole[2] + 0.5  # the pair "red house" was seen once, "red tree" never
    monkeypatch.setattr(language_model, "MOST_BITS", 1 << 10)
    assert scores() == pytest.approx(whole)


def test_parts_of_a_model_grow_with_the_texts(docs, monkeypatch):
    few = language_model.fit(docs)
    monkeypatch.setattr(language_model, "BYTES_PER_PART", 1 << 10)
    many = language_model.fit(docs)
    assert many.parts > 2 * few.parts and many.vocabulary == few.vocabulary
    assert {r["score"] < 0 for r in language_model.score(docs, many).collect()} == {True}


def test_licences(spark, docs):
    texts = [f"{prose(i, 40)}\n{notice}. {prose(i, 70)}" for i, notice in enumerate(n for f in licences.NOTICES.values() for n in f)]
    families = [f for f, notices in licences.NOTICES.items() for _ in notices]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = licences.fit(docs)
    found = licences.find(rows, model).collect()
    right = sum(families[r["doc_id"]] == r["family"] for r in found)
    assert right >= 0.9 * len(texts) and len(found) <= 1.1 * len(texts)
    assert licences.find(docs, model).count() == 0


@pytest.mark.parametrize("mark", ["", " * ", "# "])
def test_wrapped_licences(spark, docs, mark):
    notices = [(f, n) for f, of_family in licences.NOTICES.items() for n in of_family if len(n) > 60]
    texts = [f"{prose(i, 40)}\n\n{textwrap.fill(n, 50, initial_indent=mark, subsequent_indent=mark)}\n{mark}\n{prose(i, 70)}" for i, (_, n) in enumerate(notices)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.find(rows, licences.fit(docs)).collect()
    assert {(r["doc_id"], r["family"], r["paragraph"], r["mentions"]) for r in found} == {(i, f, 1, 1) for i, (f, _) in enumerate(notices)}


def test_main_text(spark):
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
    <div id=body><h1>Title {0}</h1><p>First &amp; second<br>line {0}<p>Open <i>it</i>alic {0}<form><input></form></div>
    <div>Contact us</div><section class="comments"><p>nice!</p></section><script>var a = "<p>x</p>"</script></body></html>"""
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)] + [(7, None, None), (8, "x", ""), (9, "http://b.example", "<nav>m</nav><article> a <b>b</b>\n<p>c</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(pages, html_text.templates(pages)).collect()}
    assert found[3] == "Title 3\nFirst & second line 3\nOpen italic 3"
    assert (found[7], found[8], found[9]) == ("", "", "a b\nc")


def test_template_text_inside_marked_articles(spark):
    page = "<body><p>Elsewhere {0}</p><article><h1>Title {0}</h1><p>Read our other stories</p><p>Text {0}</p></article></body>"
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page.format(i)) for i in range(6)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(pages, html_text.templates(pages)).collect()}
    assert found == {i: f"Title {i}\nText {i}" for i in range(6)}


def test_templates_of_several_layouts(spark):
    story = "<body><div><h1>Title {0}</h1><p>Call <b>us</b> today</p><p>Text {0}</p></div></body>"
    table = "<body><table><tr><td>Prices <i>without</i> tax</td><td>Item {0}</td></tr></table></body>"
    rows = [(i, f"http://a.example/{i}", (story if i % 2 else table).format(i)) for i in range(12)] + [(99, "http://a.example/plain", "Plain text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(pages, html_text.templates(pages)).collect()}
    assert found == {i: f"Title {i}\nText {i}" if i % 2 else f"Item {i}" for i in range(12)} | {99: "Plain text"}


def test_rows_without_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, None)], "doc_id long, text string")
    keys = spark.createDataFrame([(2,), (2,), (9,), (None,)], "doc_id long")
    assert sorted(r["text"] or "" for r in storage.without(rows, keys, "doc_id").collect()) == ["", "a", "d"]
    assert storage.without(rows, keys.limit(0), "doc_id").count() == 5


def test_names_that_only_mention_a_sidebar_or_comments(spark):
    kept = ['<article class="post comments-open"><p>Story {}</p></article>', '<div class="content has-sidebar"><p>Story {}</p></div>']
    dropped = '<div class="comment-list">First!</div><div class="site-footer">Imprint</div><div id="left-sidebar">More</div><div class="cookie-banner">OK?</div>'
    rows = [(i, f"http://a{i}.example/", f"<body>{page.format(i)}{dropped}</body>", "kept") for i, page in enumerate(kept)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, constant string")
    found = html_text.extract(pages, html_text.templates(pages)).collect()
    assert {r["page_id"]: (r["text"], r["constant"]) for r in found} == {i: (f"Story {i}", "kept") for i in range(2)}


def test_a_few_near_copies_are_no_template(spark):
    rows = [(i, f"http://a.example/{i}", f"<body><article><p>The same story.</p><p>It goes on.</p><p>Edition {i}</p></article></body>") for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(pages, html_text.templates(pages)).collect()}
    assert found == {i: f"The same story.\nIt goes on.\nEdition {i}" for i in range(4)}
