"""From raw documents to training tokens: five stages, each working on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, credentials, decontamination, jobs, languages, ngram_join
from ledgerflow.llm.storage import stored, without

#: A text in which no language reaches this share is a jumble.
LEAST_SHARE = 0.3


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: no letters, or a jumble in which none prevails."""
    model = languages.fit(docs)
    found = languages.identify(docs, model)
    return found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_SHARE)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return without(docs, ngram_join.near_duplicates(docs).where("component_id <> doc_id"), "doc_id")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = decontamination.find_leaks(docs, jobs.read(spark, sf_dir, "benchmark"))
    return without(docs, leaks, "doc_id")


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    masked = credentials.mask(docs, credentials.find(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, and their number."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.load_vocabulary(docs, jobs.tokenizer_path()), drop=True)
    return encoded.select("doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_leaks),
    ("credentials", mask_credentials),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written and read again."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
