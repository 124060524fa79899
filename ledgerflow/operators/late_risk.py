"""How likely a monthly fee line is to be paid late, judged on the day it is billed.

Two habits are learned from earlier lines: how often lines with as many days
to pay were late, and how much more or less often than that each customer was.
Both are counts, so learning is one pass with partial sums, and every line's
risk can be explained to the staff who call the customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.periods import credit_deadline, local_time
from ledgerflow.sources.store import materialize

#: Days to pay are told apart in steps of this many days, up to the last step.
STEP_DAYS = 10
LAST_STEP = 12
#: Lines at the average that every band and every customer is taken to start with.
BAND_PRIOR = 10
CUSTOMER_PRIOR = 20


def fee_lines(agreements: DataFrame, instalments: DataFrame) -> DataFrame:
    """Monthly fee lines that have a credit deadline, with their days to pay as a band."""
    terms = agreements.select("agreement_id", "customer_id", "eom_terms", "credit_days")
    deadline = credit_deadline(F.col("billed_at"), F.col("eom_terms"), F.col("credit_days"))
    step = F.floor(F.date_diff(F.to_date("deadline"), F.to_date("billed_at")) / STEP_DAYS)
    return (
        instalments.where("seq_no > 0")
        .join(terms, "agreement_id")
        .withColumn("deadline", deadline)
        .where("deadline is not null")
        .withColumn("band", F.greatest(F.lit(0), F.least(F.lit(LAST_STEP), step)).cast("int"))
    )


def paid_late() -> Column:
    return F.to_date("paid_at") > F.to_date("deadline")


def known_outcomes(lines: DataFrame, at: dt.date) -> DataFrame:
    """What was known at ``at`` of the lines billed before: late or not. Payments made since play no part."""
    now = local_time(at)
    unpaid = (F.col("amount") > 0) & (F.col("paid_at").isNotNull() | (F.coalesce("paid", F.lit(0)) < F.col("amount")))
    late = F.when(F.col("paid_at") < now, paid_late()).when(unpaid & (F.col("deadline") < now), True)
    return lines.where(F.col("billed_at") < now).select("customer_id", "band", late.cast("int").alias("late")).where("late is not null")


def late_payment_risk(agreements: DataFrame, instalments: DataFrame, learned_until: dt.date, as_of: dt.date) -> DataFrame:
    """Fee lines billed from ``learned_until`` to before ``as_of``: their risk, and what became of them.

    Learned counts are per customer and band, a small table beside the lines.
    Without any earlier line every risk is one half.
    """
    lines = fee_lines(agreements, instalments)
    counts = materialize(
        known_outcomes(lines, learned_until).groupBy("customer_id", "band").agg(F.count("*").alias("lines"), F.sum("late").alias("late"))
    )
    average = F.coalesce(counts.agg(F.sum("late") / F.sum("lines")).scalar(), F.lit(0.5))
    bands = counts.groupBy("band").agg(((F.sum("late") + average * BAND_PRIOR) / (F.sum("lines") + BAND_PRIOR)).alias("usual"))
    excess = F.sum(F.col("late") - F.col("lines") * F.col("usual")) / (F.sum("lines") + CUSTOMER_PRIOR)
    customers = counts.join(bands, "band").groupBy("customer_id").agg(excess.alias("excess"))
    risk = F.coalesce("usual", average) + F.coalesce("excess", F.lit(0.0))
    now = local_time(as_of)
    outcome = (
        F.when(F.col("paid_at") < now, F.when(paid_late(), "late").otherwise("in_time"))
        .when(F.col("deadline") < now, "late")
        .otherwise("open")
    )
    return (
        lines.where((F.col("billed_at") >= local_time(learned_until)) & (F.col("billed_at") < now))
        .where("paid_at is not null or amount > paid")
        .join(bands, "band", "left")
        .join(customers, "customer_id", "left")
        .select("instalment_id", "customer_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), risk)).alias("late_risk"), outcome.alias("outcome"))
    )
