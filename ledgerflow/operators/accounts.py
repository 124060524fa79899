"""Customer-level operators: latest agreement, labels, flags and populations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.periods import month_start, previous_month_start
from ledgerflow.policy import DEFAULT_POLICY, Policy


def latest_agreement(agreements: DataFrame) -> DataFrame:
    """Each customer's agreement with the latest start time, all its columns.

    NULL start times rank below every time; ties go to the greatest
    agreement_id. There is no cut-off date. The top-1 filter lets Spark cut
    each group down before the shuffle.
    """
    order = Window.partitionBy("customer_id").orderBy(
        F.col("started_at").desc_nulls_last(), F.col("agreement_id").desc()
    )
    return agreements.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def chosen_follow_up(follow_ups: DataFrame) -> DataFrame:
    """One follow-up row per customer: the latest follow_up_at.

    NULL times rank lowest; ties go to the greatest notes text (binary
    order, NULL lowest).
    """
    order = Window.partitionBy("customer_id").orderBy(
        F.col("follow_up_at").desc_nulls_last(), F.col("notes").desc_nulls_last()
    )
    return follow_ups.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def code_labels(codes: DataFrame, domain: str, key: str, label: str) -> DataFrame:
    """The labels of one code domain as a two-column lookup."""
    return codes.where(F.col("domain") == domain).select(F.col("code").alias(key), F.col("label").alias(label))


def team_names(teams: DataFrame) -> DataFrame:
    return teams.select("team_id", "team")


def customer_accounts(accounts: DataFrame, teams: DataFrame, agreements: DataFrame, codes: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """One wide row per customer: team, latest agreement and its labels, notes.

    Every lookup is a left join, so a customer without a team, agreement or
    follow-up keeps its row with NULLs there.
    """
    latest = latest_agreement(agreements)
    notes = chosen_follow_up(follow_ups).select("customer_id", "follow_up_at", "notes")
    return (
        accounts.join(team_names(teams), "team_id", "left")
        .join(latest, "customer_id", "left")
        .join(code_labels(codes, "agreement_kind", "kind_id", "kind"), "kind_id", "left")
        .join(code_labels(codes, "payment_method", "method_id", "payment_method"), "method_id", "left")
        .join(notes, "customer_id", "left")
    )


def legal_cases_by_customer(legal_cases: DataFrame) -> DataFrame:
    """Per customer with cases: whether any case is unfinished (NULL state ignored)."""
    return legal_cases.groupBy("customer_id").agg(F.bool_or(F.col("finished") == F.lit(False)).alias("_legal"))


def with_legal_flag(customers: DataFrame, legal_cases: DataFrame) -> DataFrame:
    """Add ``is_legal``: true if the customer has an unfinished proceeding, never NULL."""
    return (
        customers.join(legal_cases_by_customer(legal_cases), "customer_id", "left")
        .withColumn("is_legal", F.coalesce(F.col("_legal"), F.lit(False)))
        .drop("_legal")
    )


def legal_flag(accounts: DataFrame, legal_cases: DataFrame) -> DataFrame:
    return with_legal_flag(accounts.select("customer_id"), legal_cases)


def active_customers(accounts: DataFrame, agreements: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Active-status customers whose latest agreement is not finished.

    The latest agreement is picked first and only then tested, so there is
    no fallback to an older open agreement.
    """
    latest = latest_agreement(agreements).where(F.col("finished") == F.lit(False)).select("customer_id", "agreement_id")
    return accounts.where(F.col("status") == policy.active_status).select("customer_id").join(latest, "customer_id")


def churned_last_month(accounts: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Inactive customers closed in the calendar month before ``as_of``."""
    return accounts.where(
        (F.col("status") != policy.active_status)
        & (F.col("closed_on") >= F.lit(previous_month_start(as_of)))
        & (F.col("closed_on") < F.lit(month_start(as_of)))
    ).select("customer_id", "closed_on")


def reporting_teams(teams: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All teams but the general pseudo-team."""
    return teams.where(F.col("team") != F.lit(policy.general_team))


def worker_directory(workers: DataFrame) -> DataFrame:
    """Active workers with an e-mail address, with 'first last' as full name."""
    return workers.where((F.col("active") == F.lit(True)) & F.col("email").isNotNull()).select(
        "worker_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
    )
