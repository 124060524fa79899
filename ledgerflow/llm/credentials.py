"""Find credentials in texts, and tell live-looking ones from examples that everybody copies.

A key that a single owner has is likely live; one that many owners have is a
documentation example. Candidates are therefore counted over the whole corpus:
by how many repositories and by how many owners each value occurs in. DataFrame
expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind: pattern, group that holds the value, least length of the value. Always reported.
BASE = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
#: Further kinds, reported where base spans don't cover them whole and the value belongs to few owners.
OWNED = {
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 0, 60),
    "web_token": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    "login_url": (r"[a-z][a-z0-9+]*://[^\s/:@]+:[^\s/:@]+@[^\s/]+", 0, 12),
    "prefixed": (r"\b(?:gh[pousr]_|xox[abprs]-|AIza|sk_live_|glpat-|npm_)[A-Za-z0-9_-]+", 0, 20),
}
#: What a text must contain before a pattern is worth its full search, where that is cheaper to find.
HINTS = {"hex": r"[0-9a-f]{32}", "access": "AKIA", "private_key": "PRIVATE KEY-----", "web_token": "eyJ", "login_url": "://"}
#: A value that more owners than this have is an example.
MOST_OWNERS = 2
SPAN = "struct<start: int, kind: int, end: int, value: bigint>"


def spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of the matches whose value is long enough: start, end (exclusive, in code points), kind and value hash.

    A match starts behind all earlier matches and the pieces of text between them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("match"), values.alias("value"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), F.xxhash64(x["value"]).alias("value"))
        found = F.when(F.length(x["value"]) >= least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])
    hint = HINTS.get(kind, pattern)
    present = text.rlike(hint) if hint == pattern or "[" in hint else text.contains(hint)
    return F.when(present, found).otherwise(none)


def covered(span: Column, by: str) -> Column:
    """Whether the spans in the sorted array `by`, taken together, hold all of `span`."""
    reached = F.aggregate(by, span["start"], lambda at, b: F.when(b["start"] <= at, F.greatest(at, b["end"])).otherwise(at))
    return reached >= span["end"]


def candidates(docs: DataFrame, key: str, text: str, repository: str, owner: str) -> DataFrame:
    """One row for each document and candidate span, or with a null span for a document without any."""
    given = F.coalesce(F.col(text), F.lit(""))
    kinds = [*BASE.items(), *OWNED.items()]
    base, owned = (F.concat(*(spans(given, i, k, *v) for i, (k, v) in enumerate(kinds) if (k in BASE) is wanted)) for wanted in (True, False))
    ids = [F.col(key).alias("key"), F.col(repository).alias("repository"), F.col(owner).alias("owner")]
    rows = docs.select(*ids, F.array_sort(base).alias("base"), owned.alias("owned"))
    free = F.filter("owned", lambda x: ~covered(x, "base"))
    return rows.select("key", "repository", "owner", F.explode_outer(F.concat("base", free)).alias("span"))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row for each `key`: its credential spans, with how many repositories and owners have the same value.

    Columns: key, spans (array of start, end, kind, repositories, owners; by
    start, then by kind in the order of BASE and OWNED). Offsets are code
    points, the end exclusive. Null or empty texts have no spans; a null owner
    counts as no owner. Rows that repeat a key count as one document. Where no
    column tells the repository, each document is its own.
    """
    found = candidates(docs, key, text, repository, owner)
    pairs = found.where("span is not null").select(F.col("span.value").alias("value"), "repository", "owner").distinct()
    by_owner = pairs.groupBy("value", "owner").agg(F.count("repository").alias("n"))
    spread = by_owner.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("owner").alias("owners"))
    judged = found.withColumn("value", F.col("span.value")).join(spread, "value", "left")
    names = F.array(*map(F.lit, [*BASE, *OWNED]))
    kept = (F.col("span.kind") < len(BASE)) | (F.col("owners") <= MOST_OWNERS)
    one = F.struct("span.start", "span.kind", "span.end", "repositories", "owners")
    grouped = judged.groupBy("key").agg(F.array_sort(F.collect_set(F.when(kept, one))).alias("spans"))
    shown = F.transform("spans", lambda x: F.struct(x["start"], x["end"], names[x["kind"]].alias("kind"), x["repositories"], x["owners"]))
    return grouped.select(F.col("key").alias(key), shown.alias("spans"))


def mask(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text", by: str = "[SECRET]") -> DataFrame:
    """`docs` with every span of `found` in `text` replaced. Overlapping spans are replaced together; all rows stay."""
    spanned = found.where(F.size("spans") > 0).select(F.col(key).alias("__key"), F.col("spans").alias("__spans"))
    joined = docs.join(spanned, docs[key].eqNullSafe(spanned["__key"]), "left")

    def step(done: Column, x: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, x["start"] - done["at"])
        fresh = F.when(x["start"] >= done["at"], F.concat(done["text"], gap, F.lit(by))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), fresh.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate("__spans", start, step, lambda d: F.concat(d["text"], F.substring(F.col(text), d["at"] + 1, F.length(text))))
    value = F.when(F.col("__spans").isNull(), F.col(text)).otherwise(masked)
    return joined.select(*(value.alias(c) if c == text else docs[c] for c in docs.columns))
