"""Billing-line operators: open charges, arrears, remarks and bonus windows.

The reports need several totals per agreement. They are computed in one
grouped pass over the billing lines (partial aggregation before the shuffle),
not in one pass per total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.periods import bonus_window_end, credit_deadline, local_time
from ledgerflow.operators.accounts import active_customers
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schemas import MONEY

AGREEMENT_TERMS = ("agreement_id", "customer_id", "started_at", "eom_terms", "credit_days", "bonus_from", "bonus_to", "term_months")


def agreement_instalments(agreements: DataFrame, instalments: DataFrame, how: str = "inner") -> DataFrame:
    """Billing lines with their agreement's customer, credit and bonus terms."""
    return instalments.join(agreements.select(*AGREEMENT_TERMS), "agreement_id", how)


def _balance() -> Column:
    return F.col("amount") - F.col("paid")


def is_open_one_off() -> Column:
    """A one-off charge (seq_no 0) with a positive balance; NULL amounts drop out."""
    return (F.col("seq_no") == 0) & (_balance() > 0)


def is_bonus_remark(policy: Policy = DEFAULT_POLICY) -> Column:
    return F.lower(F.col("remark")).contains(policy.bonus_keyword.lower())


def is_overdue(as_of: dt.date | Column) -> Column:
    """An unpaid monthly fee line whose credit deadline has passed at ``as_of``, a day or a date column.

    Needs the agreement's credit terms on the line. NULL paid drops the line;
    a NULL deadline is never overdue.
    """
    deadline = credit_deadline(F.col("billed_at"), F.col("eom_terms"), F.col("credit_days"))
    as_of_midnight = as_of.cast("timestamp_ntz") if isinstance(as_of, Column) else local_time(as_of)
    return (
        (F.col("seq_no") > 0)
        & F.col("paid").isNotNull()
        & (_balance() > 0)
        & F.col("paid_at").isNull()
        & (as_of_midnight > deadline)
    )


def _zero_sum(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)


def one_off_measures(policy: Policy = DEFAULT_POLICY) -> list[Column]:
    open_line = is_open_one_off()
    bonus = is_bonus_remark(policy)
    return [
        _zero_sum(F.when(open_line & bonus, _balance())).alias("bonus_due"),
        _zero_sum(F.when(open_line & F.col("remark").isNotNull() & ~bonus, _balance())).alias("special_due"),
    ]


def overdue_measures(as_of: dt.date | Column) -> list[Column]:
    overdue = is_overdue(as_of)
    return [
        F.count_if(F.coalesce(overdue, F.lit(False))).cast("long").alias("overdue_count"),
        _zero_sum(F.when(overdue, F.col("amount"))).alias("overdue_amount"),
    ]


def remarks_measure() -> Column:
    """Remarks of open one-off lines joined by ', ' in instalment_id order.

    Expects rows already limited to open one-off lines; NULL remarks are
    skipped and a group without any remark gives NULL.
    """
    return F.expr("listagg(remark, ', ') WITHIN GROUP (ORDER BY instalment_id)").alias("remarks")


def window_columns() -> list[Column]:
    """Bonus window of an agreement: from the day of bonus_from to its end."""
    start = F.to_date("bonus_from")
    end = bonus_window_end(F.col("bonus_to"), F.col("started_at"), F.col("term_months"))
    return [
        start.alias("window_start"),
        end.alias("window_end"),
        (start.isNotNull() & end.isNotNull()).alias("has_window"),
    ]


def window_measures() -> list[Column]:
    """Fees paid (billed in the window) and savings (invoice month in the window)."""
    billed_in = F.to_date("billed_at").between(F.col("window_start"), F.col("window_end"))
    invoiced_in = F.trunc("invoiced_at", "month").between(F.col("window_start"), F.col("window_end"))
    return [
        _zero_sum(F.when((F.col("seq_no") != 0) & billed_in, F.col("paid"))).alias("fees_paid"),
        _zero_sum(F.when(invoiced_in, F.col("savings"))).alias("savings"),
    ]


def agreement_line_totals(agreements: DataFrame, instalments: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All per-agreement line totals the plan needs.

    The sums and counts are one hash aggregation over the lines joined with
    their agreement's terms (partial sums before the shuffle). The remarks,
    which need an ordered list, are gathered separately over the few open
    one-off lines that carry one, so the main aggregation stays hash-based.
    Agreements without lines get no row here.
    """
    terms = agreements.select("agreement_id", "eom_terms", "credit_days", *window_columns())
    lines = instalments.join(terms, "agreement_id")
    sums = lines.groupBy("agreement_id").agg(
        *one_off_measures(policy),
        *overdue_measures(as_of),
        *window_measures(),
    )
    remarked = instalments.join(agreements.select("agreement_id"), "agreement_id", "left_semi")
    return sums.join(open_charge_remarks(remarked), "agreement_id", "left")


def open_one_off_charges(instalments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per agreement with lines: open balance of one-off charges, bonus and special."""
    return instalments.groupBy("agreement_id").agg(*one_off_measures(policy))


def overdue_debt(agreements: DataFrame, instalments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per agreement with lines: count and face amount of overdue fee lines."""
    terms = agreements.select("agreement_id", "eom_terms", "credit_days")
    return instalments.join(terms, "agreement_id").groupBy("agreement_id").agg(*overdue_measures(as_of))


def debt_aging(accounts: DataFrame, agreements: DataFrame, instalments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with overdue fee lines: their face amounts by days since the credit deadline.

    All agreements count, finished and older ones too. ``outside_plan`` is the
    part on agreements that the monthly plan does not look at. Lines are summed
    per customer before the account's team is looked up.
    """
    planned = active_customers(accounts, agreements).select("agreement_id", F.lit(True).alias("planned"))
    terms = agreements.select("agreement_id", "customer_id", "eom_terms", "credit_days").join(planned, "agreement_id", "left")
    lines = instalments.join(terms, "agreement_id").where(is_overdue(as_of))
    deadline = credit_deadline(F.col("billed_at"), F.col("eom_terms"), F.col("credit_days"))
    lines = lines.select("customer_id", "amount", "planned", F.date_diff(F.lit(as_of), F.to_date(deadline)).alias("age"))
    age = F.col("age")
    debts = lines.groupBy("customer_id").agg(
        F.count("*").alias("overdue_count"),
        _zero_sum(F.when(age <= 30, F.col("amount"))).alias("due_30"),
        _zero_sum(F.when(age.between(31, 60), F.col("amount"))).alias("due_60"),
        _zero_sum(F.when(age.between(61, 90), F.col("amount"))).alias("due_90"),
        _zero_sum(F.when(age > 90, F.col("amount"))).alias("due_older"),
        _zero_sum(F.col("amount")).alias("overdue_amount"),
        _zero_sum(F.when(F.col("planned").isNull(), F.col("amount"))).alias("outside_plan"),
    )
    teams = accounts.select("customer_id", "team_id")
    return debts.join(teams, "customer_id", "left").select("customer_id", "team_id", *debts.columns[1:])


def open_charge_remarks(instalments: DataFrame) -> DataFrame:
    """Per agreement with at least one remarked open one-off line: joined remarks."""
    return (
        instalments.where(is_open_one_off() & F.col("remark").isNotNull())
        .groupBy("agreement_id")
        .agg(remarks_measure())
    )


def billed_agreements(agreements: DataFrame, instalments: DataFrame) -> DataFrame:
    """Agreements that have billing lines, once each, with their stored currency."""
    # Distinct keys first: partial aggregation collapses agreements with many lines.
    billed = instalments.select("agreement_id").distinct()
    return agreements.join(billed, "agreement_id", "left_semi").select("agreement_id", "currency")


def agreement_window_totals(agreements: DataFrame, instalments: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every billing line with its agreement's gross one-off and overdue totals.

    The totals are one grouped pass per agreement (partial sums before the
    shuffle) put back on the lines by a join, rather than a window over the
    whole agreement, which would hold each agreement's lines in one task.
    """
    terms = agreements.select("agreement_id", "eom_terms", "credit_days")
    lines = instalments.join(terms, "agreement_id")
    totals = lines.groupBy("agreement_id").agg(*one_off_measures(policy), *overdue_measures(as_of))
    return instalments.select("instalment_id", "agreement_id").join(totals, "agreement_id").select(
        "instalment_id", "agreement_id", "bonus_due", "special_due", "overdue_count", "overdue_amount"
    )


def null_defaults(agreements: DataFrame, instalments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Agreements with their open charges and remarks, missing values as 0 and ''."""
    totals = instalments.groupBy("agreement_id").agg(*one_off_measures(policy))
    return (
        agreements.select("agreement_id", "monthly_fee")
        .join(totals, "agreement_id", "left")
        .join(open_charge_remarks(instalments), "agreement_id", "left")
    ).select(
        "agreement_id",
        F.coalesce("monthly_fee", F.lit(0).cast(MONEY)).cast(MONEY).alias("monthly_fee"),
        F.coalesce("bonus_due", F.lit(0).cast(MONEY)).cast(MONEY).alias("bonus_due"),
        F.coalesce("special_due", F.lit(0).cast(MONEY)).cast(MONEY).alias("special_due"),
        F.coalesce("remarks", F.lit("")).alias("remarks"),
    )
