"""The collection tracker: per customer, the month's forecast, payments and rest.

The tracker shows active customers and inactive ones that paid in the month.
Each row carries the forecast of the month's stored plan (joined by
customer_id), the team and collection fees received in the whole month, and
what is left to collect. Customers that are net refunds form the negative
section; all others (no receipts included) the positive one. Each section
gets its own team totals and grand total.

Scale notes: receipts are the largest, skewed table (one customer can hold a
large share of rows). They are filtered on a pushed-down month range and
reduced to one row per customer with map-side partial sums before the
shuffle, so a hot customer costs one partial row per input partition. The
stored plan is read from its pruned partition folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import local_currency_fee, round_units
from ledgerflow.functions.notes import recent_notes, split_note_log
from ledgerflow.functions.periods import day_of
from ledgerflow.operators.accounts import (
    active_customers,
    chosen_follow_up,
    code_labels,
    latest_agreement,
    legal_cases_by_customer,
    team_names,
)
from ledgerflow.operators.plan import stored_forecast
from ledgerflow.operators.receipts import month_receipts, receipt_totals
from ledgerflow.plans.layout import summary_rows, with_summary_rows
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.sources.tables import Tables

POSITIVE = "positive"
NEGATIVE = "negative"

TRACKER_COLUMNS = (
    "section",
    "row_kind",
    "team_id",
    "team",
    "customer_id",
    "customer_name",
    "kind",
    "is_legal",
    "fee",
    "forecast",
    "paid_team",
    "remaining",
    "paid_collection",
    "recent_notes",
    "remarks",
    "action_date",
    "payment_method",
    "worker_comment",
    "manager_comment",
)

TRACKER_MEASURES = ("fee", "forecast", "paid_team", "remaining", "paid_collection")


def tracker_population(
    accounts: DataFrame,
    agreements: DataFrame,
    month_totals: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Active customers, plus inactive ones with any receipt in the month.

    ``month_totals`` has one row per customer that has receipts in the month.
    An active-status customer whose latest agreement is finished is out even
    after paying; a NULL status never qualifies as inactive.
    """
    active = active_customers(accounts, agreements, policy).select("customer_id", F.lit(True).alias("is_active"))
    inactive_payers = (
        accounts.where(F.col("status") != policy.active_status)
        .select("customer_id")
        .join(month_totals.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", F.lit(False).alias("is_active"))
    )
    return active.unionByName(inactive_payers)


def is_tracked(policy: Policy = DEFAULT_POLICY) -> Column:
    """The same test on one row per customer that has its latest agreement and its receipts of the month."""
    is_active = (F.col("status") == policy.active_status) & (F.col("finished") == F.lit(False))
    paid_inactive = (F.col("status") != policy.active_status) & F.col("receipts").isNotNull()
    return is_active | paid_inactive


def section_of(paid_team: Column) -> Column:
    """'negative' for a net refund, else 'positive' (NULL paid included)."""
    return F.when(paid_team < 0, F.lit(NEGATIVE)).otherwise(F.lit(POSITIVE))


def remaining_forecast(forecast: Column, paid_team: Column) -> Column:
    """What is left to collect, never below zero; blanks count as 0."""
    zero = F.lit(0).cast("long")
    return F.greatest(F.coalesce(forecast, zero) - F.coalesce(paid_team, zero), zero)


def plan_lookup(population: DataFrame, plan_details: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each tracker customer with the stored plan's rounded forecast and remarks.

    Joined by customer_id; customers without a plan row get NULL for both. A
    forecast left blank in the stored plan is recomputed from its row.
    """
    plan = plan_details.select("customer_id", stored_forecast(policy).alias("forecast"), "remarks")
    return population.select("customer_id").join(plan, "customer_id", "left")


def tracker_details(
    tables: Tables,
    plan_details: DataFrame,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Detail rows of the tracker for the month of ``as_of``.

    ``plan_details`` are the detail rows of the month's stored active plan.
    Accounts meet their latest agreement and their month receipt totals
    once; the population test (active with an open latest agreement, or
    inactive with a receipt in the month) is a filter on that one row.
    """
    totals = receipt_totals(month_receipts(tables.receipts, as_of))
    latest = latest_agreement(tables.agreements).select(
        "customer_id", "kind_id", "method_id", "monthly_fee", "currency", "finished"
    )
    chosen = chosen_follow_up(tables.follow_ups).select("customer_id", "follow_up_at", "notes")
    plan = plan_details.select("customer_id", stored_forecast(policy).alias("forecast"), "remarks")
    rows = (
        tables.accounts.select("customer_id", "customer_name", F.col("team_id").alias("_own_team"), "status")
        .join(latest, "customer_id", "left")
        .join(totals, "customer_id", "left")
        .where(is_tracked(policy))
        .withColumn("team_id", F.coalesce("_own_team", "receipt_team_id"))
        .join(team_names(tables.teams), "team_id", "left")
        .join(code_labels(tables.codes, "agreement_kind", "kind_id", "kind"), "kind_id", "left")
        .join(code_labels(tables.codes, "payment_method", "method_id", "payment_method"), "method_id", "left")
        .join(legal_cases_by_customer(tables.legal_cases), "customer_id", "left")
        .join(chosen, "customer_id", "left")
        .join(plan, "customer_id", "left")
    )
    return rows.select(
        section_of(F.col("paid_team")).alias("section"),
        F.lit("detail").alias("row_kind"),
        "team_id",
        "team",
        "customer_id",
        "customer_name",
        "kind",
        F.coalesce(F.col("_legal"), F.lit(False)).alias("is_legal"),
        round_units(local_currency_fee(F.col("monthly_fee"), F.col("currency"), policy)).alias("fee"),
        "forecast",
        "paid_team",
        remaining_forecast(F.col("forecast"), F.col("paid_team")).alias("remaining"),
        "paid_collection",
        recent_notes(split_note_log(F.coalesce(F.col("notes"), F.lit("")), policy), policy).alias("recent_notes"),
        "remarks",
        day_of(F.col("follow_up_at")).alias("action_date"),
        "payment_method",
        F.lit(None).cast("string").alias("worker_comment"),
        F.lit(None).cast("string").alias("manager_comment"),
    )


def tracker_with_totals(details: DataFrame) -> DataFrame:
    """Tracker detail rows with team totals and a grand total per section."""
    return with_summary_rows(details, TRACKER_MEASURES, TRACKER_COLUMNS, section="section")


def tracker_totals(details: DataFrame) -> DataFrame:
    """Team totals and a grand total per section over tracker detail rows."""
    return summary_rows(details, TRACKER_MEASURES, section="section")


def section_totals(tracker: DataFrame) -> DataFrame:
    """Per section with detail rows: customer count and sums of the measures."""
    return (
        tracker.where(F.col("row_kind") == "detail")
        .groupBy("section")
        .agg(F.count(F.lit(1)).alias("customers"), *[F.sum(m).cast("long").alias(m) for m in TRACKER_MEASURES])
    )
