"""Reconcile the month's receipts with the scorecard: what it leaves out, and why."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.accounts import code_labels, latest_agreement, reporting_teams
from ledgerflow.operators.receipts import month_receipts, receipt_totals
from ledgerflow.operators.tracker import NEGATIVE, is_tracked, section_of
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schemas import MONEY
from ledgerflow.sources.tables import Tables

SCORED = "scored"


def customer_outcomes(tables: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every customer with receipts in the month: whether the scorecard counts it, else the first reason why not.

    Amounts are the exact sums of its receipts and the whole units that reports
    show. ``repeats`` counts receipt rows beyond the first of their receipt_id;
    they are found per receipt first, so that a very large customer is spread
    over many tasks.
    """
    receipts = month_receipts(tables.receipts, as_of)
    latest = latest_agreement(tables.agreements).select("customer_id", "kind_id", "finished")
    accounts = tables.accounts.select("customer_id", "customer_name", "status", F.col("team_id").alias("own_team"), F.lit(True).alias("known"))
    rows = (
        receipt_totals(receipts)
        .join(accounts, "customer_id", "left")
        .join(latest, "customer_id", "left")
        .withColumn("team_id", F.coalesce("own_team", "receipt_team_id"))
        .join(code_labels(tables.codes, "agreement_kind", "kind_id", "kind"), "kind_id", "left")
        .join(reporting_teams(tables.teams, policy).select("team_id", F.lit(True).alias("reporting")), "team_id", "left")
    )
    outcome = (
        F.when(F.col("known").isNull(), "unknown_customer")
        .when(~F.coalesce(is_tracked(policy), F.lit(False)), "not_tracked")
        .when(section_of(F.col("paid_team")) == NEGATIVE, "net_refund")
        .when(F.col("reporting").isNull(), "other_team")
        .when(~F.coalesce(F.col("kind").isin(*policy.reported_kinds), F.lit(False)), "other_kind")
        .otherwise(SCORED)
    )
    sums = [F.sum(c).alias(c) for c in ("team_fee", "collection_fee")]
    exact = receipts.groupBy("customer_id", "receipt_id").agg(F.count("*").alias("n"), *sums)
    exact = exact.groupBy("customer_id").agg(F.sum(F.col("n") - 1).alias("repeats"), *sums)
    return rows.select("customer_id", "customer_name", "team_id", "kind", outcome.alias("outcome"), "receipts", "paid_team", "paid_collection").join(exact, "customer_id")


def by_outcome(customers: DataFrame) -> DataFrame:
    """Customers, receipts and amounts of each outcome that occurs."""

    def total(column: str, name: str, kind: object) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(name)

    return customers.groupBy("outcome").agg(
        F.count("*").alias("customers"),
        total("receipts", "receipts", "long"),
        total("repeats", "repeats", "long"),
        total("team_fee", "team_fee", MONEY),
        total("collection_fee", "collection_fee", MONEY),
        total("paid_team", "reported_team", "long"),
        total("paid_collection", "reported_collection", "long"),
    )
