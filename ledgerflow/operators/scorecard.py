"""The team scorecard: how each team stands against its monthly target.

Per reporting team: the month's team collections split by the three reported
agreement kinds, the follow-up amounts still expected (net of VAT), the
projection (collected plus the team share expected), the target and the
attainment ratios. Two summary rows follow: the teams in implementation, and
the department row, whose kind columns count collection fees instead.

Everything here works on per-team rows (a fixed, small number) derived from
the tracker's per-customer rows by one grouped pass over its stored snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.formatting import percent_text, whole_amount_text
from ledgerflow.functions.money import ratio, round_units
from ledgerflow.functions.periods import as_date, in_month
from ledgerflow.operators.accounts import reporting_teams
from ledgerflow.operators.tracker import POSITIVE
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schemas import MONEY, RATE

TEAM, IMPLEMENTATION, COLLECTIONS = "team", "implementation", "collections"

KIND_COLUMNS = ("collected_success", "collected_consulting", "collected_project")

#: Collection fees by the same kinds, which the department row shows.
DEPARTMENT_COLUMNS = ("fees_success", "fees_consulting", "fees_project")

SCORECARD_COLUMNS = (
    "row_kind",
    "team_id",
    "team",
    *KIND_COLUMNS,
    "collected",
    "expected_collection",
    "expected_team",
    "projected",
    "target",
    "attainment",
    "projected_attainment",
)

PAST_SCORECARD_COLUMNS = ("row_kind", "team_id", "team", *KIND_COLUMNS, "collected", "target", "attainment")


def fees_by_kind(tracker: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per team of the positive section: team and collection fees of the reported kinds, in one pass.

    Kinds must match exactly; other kinds and a NULL kind are left out.
    """
    zero = F.lit(0).cast("long")
    sums = [
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(amount))), zero).cast("long").alias(name)
        for amount, names in (("paid_team", KIND_COLUMNS), ("paid_collection", DEPARTMENT_COLUMNS))
        for kind, name in zip(policy.reported_kinds, names)
    ]
    rows = tracker.where((F.col("row_kind") == "detail") & (F.col("section") == POSITIVE))
    return rows.where(F.col("kind").isin(*policy.reported_kinds)).groupBy("team_id").agg(*sums)


def collections_by_kind(tracker: DataFrame, teams: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per reporting team: positive-section team collections by reported kind; zeros for a team without rows."""
    rows = reporting_teams(teams, policy).select("team_id").join(fees_by_kind(tracker, policy), "team_id", "left")
    return rows.select("team_id", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in KIND_COLUMNS])


def due_follow_ups(follow_ups: DataFrame, accounts: DataFrame, teams: DataFrame, agreements: DataFrame, as_of: dt.date) -> DataFrame:
    """This month's follow-ups of customers with a known team and an agreement.

    Any customer status counts; several agreements count once (semi join).
    """
    customers = accounts.select("customer_id", "team_id").join(teams.select("team_id"), "team_id", "left_semi")
    return (
        follow_ups.where(in_month(F.col("follow_up_at"), as_of))
        .join(customers, "customer_id")
        .join(agreements.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", "team_id", "follow_up_at", "expected_collection", "expected_team")
    )


def expected_collections(due: DataFrame, vat: Column) -> DataFrame:
    """Per team with due follow-ups: expected amounts net of VAT, whole units."""
    return due.groupBy("team_id").agg(
        round_units(F.sum("expected_collection") / (F.lit(1) + vat)).alias("expected_collection"),
        round_units(F.sum("expected_team") / (F.lit(1) + vat)).alias("expected_team"),
    )


def monthly_team_targets(monthly_targets: DataFrame, teams: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One target per team and month (its first day): that month's column named by the team's target slot."""
    slots = [str(n) for n in policy.target_slots]
    long_form = monthly_targets.unpivot(["year", "month"], [F.col(f"target_{n}").alias(n) for n in slots], "slot", "target")
    # Rows of one (year, month) are copies of each other, so any one will do.
    one_per_slot = long_form.groupBy(
        F.make_date("year", "month", F.lit(1)).alias("month"), F.col("slot").cast("int").alias("target_slot")
    ).agg(F.max("target").cast(MONEY).alias("target"))
    return teams.select("team_id", "target_slot").join(one_per_slot, "target_slot").select("team_id", "month", "target")


def team_targets(monthly_targets: DataFrame, teams: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One target per team for the month of ``as_of``; NULL where the month or the team has none."""
    day = as_date(as_of)
    month = monthly_targets.where((F.col("year") == day.year) & (F.col("month") == day.month))
    targets = monthly_team_targets(month, teams, policy).select("team_id", "target")
    return teams.select("team_id", "target_slot").join(targets, "team_id", "left")


def team_scorecard(
    tracker: DataFrame,
    teams: DataFrame,
    targets: DataFrame,
    expected: DataFrame | None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """A row for each reporting team, one for the teams in implementation and one for the department.

    Pass ``expected=None`` for the past-month layout without expected and
    projected columns. The tracker is read once. Every team's figures then take
    part in its own row and in the summary rows that it belongs to; the
    department row counts collection fees by kind instead of team fees.
    """
    with_projection = expected is not None
    zero = F.lit(0).cast("long")
    figures = (
        reporting_teams(teams, policy)
        .select("team_id", "team", "in_implementation")
        .join(fees_by_kind(tracker, policy), "team_id", "left")
        .join(targets.select("team_id", F.coalesce("target", F.lit(0).cast(MONEY)).alias("target")), "team_id", "left")
    )
    measures = ["target"]
    if with_projection:
        collected = sum((F.coalesce(F.col(c), zero) for c in KIND_COLUMNS), zero)
        figures = figures.join(expected, "team_id", "left").withColumn("projected", collected + F.coalesce(F.col("expected_team"), zero))
        measures = ["expected_collection", "expected_team", "projected", "target"]

    kind, own, no_team = F.col("row_kind"), F.struct("team_id", "team"), F.struct(F.lit(None).cast("int").alias("team_id"), F.lit(None).cast("string").alias("team"))
    places = [F.struct(F.lit(k).alias("row_kind"), place.alias("of")) for k, place in ((TEAM, own), (IMPLEMENTATION, no_team), (COLLECTIONS, no_team))]
    placed = figures.select("*", F.inline(F.array(*places))).where((kind != IMPLEMENTATION) | F.col("in_implementation") | F.col("in_implementation").isNull())

    def total(column: str, department: str | None = None) -> Column:
        value = F.when(kind == COLLECTIONS, F.col(department)).otherwise(F.col(column)) if department else F.col(column)
        return F.sum(F.when((kind != IMPLEMENTATION) | F.col("in_implementation"), value)).cast(MONEY if column == "target" else "long").alias(column)

    sums = placed.groupBy("row_kind", "of").agg(*map(total, KIND_COLUMNS, DEPARTMENT_COLUMNS), *map(total, measures))
    # Only a team's own expected amounts stay NULL when it has no follow-ups.
    open_amounts = ("expected_collection", "expected_team")
    filled = [
        F.when(kind == TEAM, F.col(c)).otherwise(F.coalesce(c, zero)).alias(c) if c in open_amounts else F.coalesce(F.col(c), F.lit(0)).cast(sums.schema[c].dataType).alias(c)
        for c in (*KIND_COLUMNS, *measures)
    ]
    rows = sums.select("row_kind", "of.team_id", "of.team", *filled).withColumn("collected", sum((F.col(c) for c in KIND_COLUMNS), zero))
    rows = rows.withColumn("attainment", ratio(F.col("collected"), F.col("target")))
    if with_projection:
        rows = rows.withColumn("projected_attainment", ratio(F.col("projected"), F.col("target")))
    return rows.select(*(SCORECARD_COLUMNS if with_projection else PAST_SCORECARD_COLUMNS))


def format_measures(scorecard: DataFrame) -> DataFrame:
    """Scorecard values as display text: '1,234,567' and '79%'; NULL stays NULL."""
    amounts = ("collected", "expected_collection", "expected_team", "projected", "target")
    return scorecard.select(
        "row_kind",
        "team_id",
        *[whole_amount_text(F.col(c)).alias(c) for c in amounts],
        *[percent_text(F.col(c)).alias(c) for c in ("attainment", "projected_attainment")],
    )


def projected_collections(scorecard_team_rows: DataFrame) -> DataFrame:
    return scorecard_team_rows.select("team_id", "collected", "projected")


def target_attainment(scorecard_team_rows: DataFrame) -> DataFrame:
    return scorecard_team_rows.select("team_id", F.col("attainment").cast(RATE), F.col("projected_attainment").cast(RATE))


def digest_rows(scorecard_df: DataFrame, workers: DataFrame, written: DataFrame) -> DataFrame:
    """Per digest recipient and named team: that team's formatted scorecard row and the name of its extract.

    Recipients are workers with an e-mail address and a digest team list
    (names joined by '+', matched exactly, in list order). ``written`` has the
    team and name of every extract that was written; a team without tracker
    customers has none, and so no name. A named team without a scorecard row
    gives no row.
    """
    recipients = workers.where(F.col("email").isNotNull() & F.col("digest_teams").isNotNull()).select(
        "worker_id", "email", F.posexplode(F.split(F.col("digest_teams"), "[+]")).alias("_pos", "team")
    )
    teams = scorecard_df.where(F.col("row_kind") == TEAM)
    rows = format_measures(teams).join(teams.select("team_id", "team"), "team_id")
    names = written.select(F.col("extract_team").alias("team"), "extract_name").distinct()
    return recipients.join(rows, "team").join(names, "team", "left").select(
        "worker_id",
        "email",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "team_id",
        "team",
        "collected",
        "expected_collection",
        "expected_team",
        "projected",
        "target",
        "attainment",
        "projected_attainment",
        "extract_name",
    )


def extract_figures(extracts: DataFrame) -> DataFrame:
    """Per extract: customers by section, what they paid and what remains, from its detail rows."""
    zero = F.lit(0).cast("long")
    return extracts.where(F.col("row_kind") == "detail").groupBy("extract_name").agg(
        F.count_if(F.col("section") == POSITIVE).alias("positive_customers"),
        F.count_if(F.col("section") != POSITIVE).alias("negative_customers"),
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("paid_team", "remaining")],
    )
