"""Fingerprints that stay alike under small edits and tell reordered texts apart (Order MinHash).

A text's k-mers are runs of three words, numbered by occurrence so that repeats
count. Long words, and scripts that put no spaces between words, count as one
word for each character. Their hashes fall into BINS ranges; the smallest of each range is a
sample of the text. Each component of the fingerprint hashes the samples of two
neighbouring ranges in the order in which they stand in the text. DataFrame
expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KMER = 3
#: Characters of scripts written without spaces between words; each is a word.
UNSPACED = r"[\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"
#: Words of more characters than this are cut into their characters.
LONGEST_WORD = 24
#: Components of a fingerprint, a power of two; a component has four hexadecimal digits.
BINS = 64
BIN_SHIFT = 63 - (BINS.bit_length() - 1)
#: Rows that one window sorts, about.
ROWS_PER_BLOCK = 2000


def packed(value: Column, position: Column) -> Column:
    """33 bits of a hash above 30 bits of a position, so that sorting orders by hash, then by position."""
    return F.shiftleft(F.shiftrightunsigned(value, 31), 30).bitwiseOR(position.cast("long"))


def indexes(array: str) -> Column:
    """0 to the last index of a column that holds a non-empty array."""
    return F.sequence(F.lit(0), F.size(array) - 1)


def words_of(text: Column) -> Column:
    """Array of the words of `text`, cut where a word would be too coarse to tell an edit from another text."""
    plain = F.split(text, r"\s+")
    spaced = F.split(F.regexp_replace(text, f"({UNSPACED})", " $1 "), r"\s+")
    cut = F.flatten(F.transform(spaced, lambda w: F.when(F.length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w))))
    unspaced = (F.octet_length(text) > F.length(text)) & text.rlike(UNSPACED)
    return F.when(unspaced | F.exists(plain, lambda w: F.length(w) > LONGEST_WORD), cut).otherwise(plain)


def with_fingerprint(docs: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """`docs` with the fingerprint of `text` (null: empty): 4 * BINS hexadecimal digits. A column named `output` is replaced.

    Equal texts have equal fingerprints. A text of fewer than three words is one k-mer.
    """
    kept = [docs[c] for c in docs.columns if c != output]
    names = [c for c in docs.columns if c != output]
    words = words_of(F.coalesce(docs[text], F.lit("")))
    rows = docs.select(*kept, F.transform(words, lambda w: F.xxhash64(w)).alias("__w"))

    def kmer(i: Column) -> Column:
        return packed(F.xxhash64(*(F.get("__w", i + j) for j in range(KMER))), i)

    rows = rows.select(*names, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(F.size("__w") - KMER, F.lit(0))), kmer)).alias("__k"))

    # Equal k-mers are neighbours now: number them, hash each with its number, and sort again.
    def hash_at(array: str, i: Column, shift: int) -> Column:
        return F.shiftright(F.get(array, i), shift)

    def first_of(array: str, shift: int) -> Column:
        return F.filter(indexes(array), lambda i: (i == 0) | (hash_at(array, i, shift) != hash_at(array, i - 1, shift)))

    def numbered(start: Column, run: Column) -> Column:
        end = F.coalesce(F.get("__s", run + 1), F.size("__k")) - 1
        position = F.lit((1 << 30) - 1)
        return F.transform(F.sequence(start, end), lambda i: packed(F.xxhash64(hash_at("__k", i, 30), i - start), F.get("__k", i).bitwiseAND(position)))

    rows = rows.select(*names, "__k", first_of("__k", 30).alias("__s"))
    rows = rows.select(*names, F.sort_array(F.flatten(F.transform("__s", numbered))).alias("__e"))
    rows = rows.select(*names, F.transform(first_of("__e", BIN_SHIFT), lambda i: F.get("__e", i)).alias("__m"))

    def component(sample: Column, i: Column) -> Column:
        """The sample and the next one in text order, for its own range and the empty ones before it."""
        after = F.get("__m", (i + 1) % F.size("__m"))
        position = F.lit((1 << 30) - 1)
        a, b = F.shiftright(sample, 30), F.shiftright(after, 30)
        ordered = F.when(sample.bitwiseAND(position) <= after.bitwiseAND(position), F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
        own, before = F.shiftright(sample, BIN_SHIFT), F.coalesce(hash_at("__m", F.when(i > 0, i - 1), BIN_SHIFT), F.lit(-1))
        return F.repeat(F.substring(F.hex(ordered.bitwiseOR(F.lit(-(1 << 63)))), 13, 4), (own - before).cast("int"))

    whole = F.array_join(F.transform("__m", component), "")
    wrapped = F.rpad(whole, 4 * BINS, F.substring(whole, 1, 4))
    return rows.select(*names, F.lower(wrapped).alias(output))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal components of two fingerprints."""
    same = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(a, i * 4 + 1, F.lit(4)) == F.substring(b, i * 4 + 1, F.lit(4)))
    return F.size(same) / F.lit(float(BINS))


def with_next(rows: DataFrame, key: str, value: str, output: str) -> DataFrame:
    """`rows` with the `value` of the row with the next larger `key` (an integer); the last row gets the first one's.

    Rows are ordered within blocks of neighbouring keys; the first rows of the
    blocks, ordered in the same way, tell what follows a block. Values must not
    be null.
    """
    low, high, count = rows.agg(F.min(key), F.max(key), F.count("*")).head()
    if count <= ROWS_PER_BLOCK:
        whole = Window.orderBy(key)
        first = F.first(value).over(whole.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return rows.withColumn(output, F.coalesce(F.lead(value).over(whole), first))
    width = max(1, (high - low + 1) * ROWS_PER_BLOCK // count)
    blocked = rows.withColumn("__block", F.floor((F.col(key) - low) / width))
    firsts = blocked.groupBy(F.col("__block").alias("block")).agg(F.min_by(value, key).alias("first"))
    after = with_next(firsts, "block", "first", "next").select(F.col("block").alias("__own"), F.col("next").alias("__after"))
    inside = blocked.withColumn(output, F.lead(value).over(Window.partitionBy("__block").orderBy(key)))
    joined = inside.join(after, (F.col("__block") == F.col("__own")) & F.col(output).isNull(), "left")
    return joined.select(*rows.columns, F.coalesce(output, "__after").alias(output))
