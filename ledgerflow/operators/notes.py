"""Note write-back: staff comments on returned trackers go into note logs.

Returned tracker rows name their customer by text. A row is matched to one
customer by its exact name, else by a unique case-insensitive substring of
a customer name; ambiguous and unmatched rows are reported, never applied.
Each matched customer's comments are appended to its follow-up note log in
row order, and its next action date is set from the latest row that has one.
The follow-up table is then written as a new version; nothing is inserted.

Scale notes: the exact match is an equi-join on the name. Substring
matching is done without comparing every row with every customer: customer
names are cut into short grams, each unmatched text is looked up by its
rarest gram (an equi-join), and only those candidates are checked with a
real substring test. The result is exact; no candidate list is capped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.notes import appended_lines
from ledgerflow.sources.store import materialize

EXACT = "exact"
SUBSTRING = "substring"
AMBIGUOUS = "ambiguous"
UNMATCHED = "unmatched"

# Longest gram used to index customer names for substring lookup.
GRAM = 3


def commented_rows(feedback: DataFrame) -> DataFrame:
    """Rows with a worker or manager comment (blank text counts); repeats kept."""
    return feedback.where(F.col("worker_comment").isNotNull() | F.col("manager_comment").isNotNull())


def append_notes(feedback: DataFrame, day: dt.date) -> DataFrame:
    """The text each commented row adds to a log on ``day``."""
    return commented_rows(feedback).select(
        "row_id",
        appended_lines(
            F.lit(day),
            F.col("worker"),
            F.col("worker_comment"),
            F.col("manager"),
            F.col("manager_comment"),
        ).alias("appended"),
    )


def _grams(text: Column, length: Column) -> Column:
    """All substrings of ``text`` of the given length (an array, by position)."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text) - length + F.lit(1), F.lit(1))),
        lambda pos: F.substring(text, pos, length),
    )


def _substring_matches(texts: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each distinct lower-cased text: how many customers contain it, and which.

    Each text is cut into grams of length min(GRAM, len(text)). Customer
    names are cut into grams of every length up to GRAM, keeping only grams
    some text has (a semi join against the texts' grams, so the index never
    holds more than the lookup needs). Each text is then joined to the names
    holding its rarest gram, and those candidates are confirmed with a real
    substring test.
    """
    glen = F.least(F.length("_text"), F.lit(GRAM))
    text_grams = texts.select("_text", F.explode(F.array_distinct(_grams(F.col("_text"), glen))).alias("gram"))
    wanted = text_grams.select("gram").distinct()

    names = accounts.where(F.col("customer_name").isNotNull()).select(
        "customer_id", F.lower("customer_name").alias("_name")
    )
    index = (
        names.select(
            "customer_id",
            "_name",
            F.explode(
                F.array_distinct(
                    F.flatten(F.array(*[_grams(F.col("_name"), F.lit(n)) for n in range(1, GRAM + 1)]))
                )
            ).alias("gram"),
        )
        .where(F.length("gram") > 0)
        .join(wanted, "gram", "left_semi")
    )
    gram_counts = index.groupBy("gram").agg(F.count(F.lit(1)).alias("_holders"))

    # A gram no name holds means no customer can contain the text.
    rated = text_grams.join(gram_counts, "gram", "left").withColumn("_holders", F.coalesce("_holders", F.lit(0)))
    rarest = rated.groupBy("_text").agg(F.min_by("gram", F.struct("_holders", "gram")).alias("gram"))

    candidates = rarest.join(index, "gram").where(F.col("_name").contains(F.col("_text")))
    found = candidates.groupBy("_text").agg(
        F.count_distinct("customer_id").alias("_found"),
        F.min("customer_id").alias("_candidate"),
    )
    return texts.join(found, "_text", "left")


def customer_name_match(feedback: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match each commented row to one customer by name; report the rest.

    Exact name first (case, spaces and invisible marks count). Without an
    exact match, a unique customer whose name contains the text ignoring
    case. NULL and empty names are unmatched.
    """
    rows = commented_rows(feedback).select("row_id", "customer_name")
    exact = (
        accounts.where(F.length("customer_name") > 0)
        .groupBy("customer_name")
        .agg(F.count(F.lit(1)).alias("_exact"), F.min("customer_id").alias("_exact_id"))
    )
    # Bounded by the commented rows; stored once because three steps read it.
    named = materialize(rows.join(exact, "customer_name", "left"))
    texts = (
        named.where(F.col("_exact").isNull() & (F.length("customer_name") > 0))
        .select(F.lower("customer_name").alias("_text"))
        .distinct()
    )
    by_text = _substring_matches(texts, accounts)
    out = named.join(by_text, F.lower(named["customer_name"]) == by_text["_text"], "left")
    status = (
        F.when(F.col("_exact") == 1, F.lit(EXACT))
        .when(F.col("_exact") > 1, F.lit(AMBIGUOUS))
        .when(F.col("_found") == 1, F.lit(SUBSTRING))
        .when(F.col("_found") > 1, F.lit(AMBIGUOUS))
        .otherwise(F.lit(UNMATCHED))
    )
    customer = (
        F.when(F.col("_exact") == 1, F.col("_exact_id"))
        .when(F.col("_exact").isNull() & (F.col("_found") == 1), F.col("_candidate"))
    )
    return out.select("row_id", customer.alias("customer_id"), status.alias("match_status"))


def note_changes(matched: DataFrame, feedback: DataFrame, day: dt.date) -> DataFrame:
    """Per matched customer: the text to append and the new action time.

    Rows apply in row_id order (repeated rows each apply). The action time is
    midnight of the action date of the highest row_id that has one.
    """
    rows = commented_rows(feedback).join(
        matched.where(F.col("customer_id").isNotNull()).select("row_id", "customer_id").distinct(), "row_id"
    )
    lines = rows.select(
        "customer_id",
        "row_id",
        "action_date",
        appended_lines(F.lit(day), F.col("worker"), F.col("worker_comment"), F.col("manager"), F.col("manager_comment")).alias(
            "appended"
        ),
    )
    return lines.groupBy("customer_id").agg(
        F.expr("listagg(appended, '') WITHIN GROUP (ORDER BY row_id)").alias("appended"),
        F.max_by("action_date", F.when(F.col("action_date").isNotNull(), F.col("row_id"))).alias("action_date"),
    )


def follow_up_upsert(follow_ups: DataFrame, changes: DataFrame) -> DataFrame:
    """Set notes and follow_up_at on every row of a changed customer.

    ``changes`` has one row per customer: customer_id, notes, follow_up_at
    (NULLs included). Rows of other customers are unchanged; a change for a
    customer without a follow-up row inserts nothing.
    """
    marked = changes.select(
        "customer_id",
        F.lit(True).alias("_changed"),
        F.col("notes").alias("_notes"),
        F.col("follow_up_at").alias("_at"),
    )
    joined = follow_ups.join(marked, "customer_id", "left")
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    return joined.select(
        "customer_id",
        F.when(changed, F.col("_at")).otherwise(F.col("follow_up_at")).alias("follow_up_at"),
        "expected_collection",
        "expected_team",
        F.when(changed, F.col("_notes")).otherwise(F.col("notes")).alias("notes"),
    )


def note_write_back(follow_ups: DataFrame, feedback: DataFrame, matched: DataFrame, day: dt.date) -> DataFrame:
    """The new version of the follow-up table after applying the comments.

    Every follow-up row of a matched customer gets the same treatment: the
    appended lines go at the end of its log (a NULL log counts as ''), and if
    a comment row gave an action date, that date's midnight becomes its
    follow_up_at. Other rows are unchanged and no row is inserted.
    """
    return apply_note_changes(follow_ups, note_changes(matched, feedback, day))


def comment_changes(comments: DataFrame, day: dt.date, worker: str, manager: str) -> DataFrame:
    """Per customer: the text to append for its comments, and the new action time.

    ``comments`` names customers by ``customer_id``, so namesakes never mix.
    A customer with several rows gets the lines in the order of their texts and
    the latest of their dates.
    """
    lines = appended_lines(F.lit(day), F.lit(worker), F.col("worker_comment"), F.lit(manager), F.col("manager_comment"))
    return comments.select("customer_id", "action_date", lines.alias("appended")).groupBy("customer_id").agg(
        F.expr("listagg(appended, '') WITHIN GROUP (ORDER BY appended)").alias("appended"), F.max("action_date").alias("action_date")
    )


def apply_note_changes(follow_ups: DataFrame, changes: DataFrame) -> DataFrame:
    """``follow_ups`` with each changed customer's text appended to every log of it, and its action time set if there is one."""
    joined = follow_ups.join(changes, "customer_id", "left")
    applied = F.col("appended").isNotNull()
    return joined.select(
        "customer_id",
        F.when(applied, F.coalesce(F.col("action_date").cast("timestamp_ntz"), F.col("follow_up_at")))
        .otherwise(F.col("follow_up_at"))
        .alias("follow_up_at"),
        "expected_collection",
        "expected_team",
        F.when(applied, F.concat(F.coalesce(F.col("notes"), F.lit("")), F.col("appended")))
        .otherwise(F.col("notes"))
        .alias("notes"),
    )


def unapplied_feedback(feedback: DataFrame, accounts: DataFrame) -> DataFrame:
    """Commented rows a write-back cannot apply: ambiguous or unmatched names.

    Staff need these back with the file they came from, to correct the
    customer name and resend.
    """
    matched = customer_name_match(feedback, accounts).where(F.col("match_status").isin(AMBIGUOUS, UNMATCHED))
    rows = commented_rows(feedback).select("row_id", "customer_name", "source_file").dropDuplicates(["row_id"])
    return matched.join(rows, "row_id").select("row_id", "customer_name", "source_file", "match_status")
