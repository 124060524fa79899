"""When open monthly fees can be expected to come in, from how late each customer usually pays.

Delays are counted by day before any median is taken, so a median looks at a
few hundred different delays with their numbers, however many lines there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.periods import credit_deadline
from ledgerflow.operators.accounts import active_customers, legal_cases_by_customer
from ledgerflow.schemas import MONEY
from ledgerflow.sources.store import materialize
from ledgerflow.sources.tables import Tables


def _median() -> Column:
    """Exact median of ``delay``, each counted ``lines`` times; halves are rounded away from zero."""
    return F.round(F.percentile("delay", 0.5, F.col("lines"))).cast("int")


def payment_delays(fee_lines: DataFrame) -> DataFrame:
    """Per customer and delay in days after the credit deadline: how many fee lines were paid with it."""
    delay = F.date_diff(F.to_date("paid_at"), F.to_date("deadline")).alias("delay")
    return fee_lines.select("customer_id", delay).where("delay is not null").groupBy("customer_id", "delay").agg(F.count("*").alias("lines"))


def cash_forecast(tables: Tables, as_of: dt.date) -> DataFrame:
    """Per team and week: open monthly fees of active customers without legal proceedings.

    A line is expected when the customer's usual delay after its deadline has
    passed; customers that never paid one are given the usual delay of all.
    Lines expected before ``as_of``, or without a deadline, have no week.
    """
    deadline = credit_deadline(F.col("billed_at"), F.col("eom_terms"), F.col("credit_days"))
    terms = tables.agreements.select("agreement_id", "customer_id", "eom_terms", "credit_days")
    lines = tables.instalments.where("seq_no > 0").join(terms, "agreement_id").withColumn("deadline", deadline)
    delays = materialize(payment_delays(lines))
    own = delays.groupBy("customer_id").agg(_median().alias("own_delay"))
    usual = delays.groupBy("delay").agg(F.sum("lines").alias("lines")).agg(_median()).scalar()

    legal = legal_cases_by_customer(tables.legal_cases).where("_legal").select("customer_id")
    billed = active_customers(tables.accounts, tables.agreements).join(legal, "customer_id", "left_anti").select("agreement_id")
    expected = F.date_add(F.to_date("deadline"), F.coalesce("own_delay", usual))
    week = F.when(expected >= F.lit(as_of), F.to_date(F.date_trunc("week", expected)))
    balance = F.col("amount") - F.col("paid")
    return (
        lines.where(F.col("paid_at").isNull() & (balance > 0))
        .join(billed, "agreement_id", "left_semi")
        .join(own, "customer_id", "left")
        .join(tables.accounts.select("customer_id", "team_id"), "customer_id", "left")
        .groupBy("team_id", week.alias("week_start"))
        .agg(F.count("*").alias("lines"), F.sum(balance).cast(MONEY).alias("amount"))
    )
