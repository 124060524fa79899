"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    alignment,
    bpe,
    credentials,
    decontamination,
    html_text,
    language_model,
    languages,
    licences,
    ngram_join,
    order_minhash,
    phrases,
    repeats,
    toxicity,
)


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_path(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file: `path`, else the file `name` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document as BPE token ids and decoded again: the number of ids, and digests of ids and decoded text."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    vocabulary = bpe.load_vocabulary(docs, tokenizer_path(tokenizer))
    encoded = bpe.encode(docs, vocabulary, drop=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    decoded = bpe.decode(encoded, vocabulary, drop=True)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that a third of the documents (held_out) had no part in."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = languages.id_remainder("doc_id", 3) == 1
    model = languages.fit(docs.where(~held_out))
    return languages.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def document_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: how many of each base kind, and where all of them are."""
    found = credentials.find(read(spark, source_dir, "documents").select("doc_id", "text", "source"))
    spans = F.col("spans")

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda x: x["kind"].isin(*credentials.BASE))
    examples = F.size(F.filter(spans, lambda x: x["owners"] > credentials.MOST_OWNERS)).cast("long")
    return found.select(
        "doc_id", *map(number, credentials.BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"), examples.alias("n_examples")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest document that it is linked with."""
    return ngram_join.near_duplicates(read(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and how similar the passage is."""
    return decontamination.find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document, by a model that a tenth of the documents (held_out) had no part in."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = languages.id_remainder("doc_id", 10) == 0
    model = language_model.fit(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document, and how alike they are."""
    docs = read(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = order_minhash.with_fingerprint(docs).withColumn("own", F.struct("text", "fingerprint"))
    rows = order_minhash.with_next(rows.select("doc_id", "own"), "doc_id", "own", "next")
    text, size = F.col("own.text"), F.length("own.text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), size - half), F.substring(F.col("next.text"), F.lit(1), half))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "own.fingerprint", F.col("next.fingerprint").alias("next_fingerprint"), edited.alias("edited"))
    rows = order_minhash.with_fingerprint(rows, "edited", "edited_fingerprint")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        order_minhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        order_minhash.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, source_dir, "pages").select("page_id", "url", "html")
    texts = html_text.extract(pages, html_text.templates(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a licence notice, with the licence's family."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return licences.find(docs, licences.fit(docs))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that occur earlier: how much was removed, and a digest of what stays."""
    kept = repeats.remove_repeats(read(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words of each language that stand together most often for how common they are."""
    return phrases.best(phrases.collocations(read(spark, source_dir, "documents")))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that each document is toxic, by a model that a fifth of the documents (held_out) had no part in."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = languages.id_remainder("doc_id", 5) == 0
    machine = toxicity.fit(docs, read(spark, source_dir, "labels").where(~held_out))
    scored = toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), machine, drop=True)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_alignment(spark: SparkSession, source_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its overlapping tokens are in the corpus."""
    tokenizers = alignment.load(spark, tokenizer_path(first), tokenizer_path(second, "piece_bpe_32k.model"))
    return alignment.align(read(spark, source_dir, "documents").select("doc_id", "text"), tokenizers)
