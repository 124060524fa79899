"""How close the monthly plans came to what customers then paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import local_currency_fee, round_units, truncate_units
from ledgerflow.functions.periods import local_time, month_start, next_month_start
from ledgerflow.operators.accounts import active_customers, with_legal_flag
from ledgerflow.operators.billing import one_off_measures, overdue_measures, window_columns, window_measures
from ledgerflow.operators.bonus import accrual_columns
from ledgerflow.operators.plan import forecast_base, forecast_extra, forecast_total, net_whole
from ledgerflow.operators.rates import current_vat
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.sources.tables import Tables, task_count

#: Day of the month on which plans are made.
PLAN_DAY = 15


def _with_plan_days(rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every row once for each month, with the day of that month's plan."""
    months = F.sequence(F.lit(month_start(first)), F.lit(month_start(last)), F.expr("interval 1 month"))
    return rows.select("*", F.explode(months).alias("month")).withColumn("plan_day", F.date_add("month", PLAN_DAY - 1))


def lines_as_they_stood(lines: DataFrame) -> DataFrame:
    """Billing lines on their ``plan_day``: later lines are missing, later payments not made yet."""
    day = F.col("plan_day").cast("timestamp_ntz")
    paid_since = F.coalesce(F.col("paid_at") >= day, F.lit(False))
    return lines.where(F.col("billed_at").isNull() | (F.col("billed_at") < day)).withColumns(
        {
            "paid": F.when(paid_since, F.lit(0)).otherwise(F.col("paid")).cast(lines.schema["paid"].dataType),
            "paid_at": F.when(~paid_since, F.col("paid_at")),
        }
    )


def past_forecasts(tables: Tables, first: dt.date, last: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per customer and month, what the plan of that month forecast, in whole units.

    All months are worked out in one pass: a line is looked at once for each
    month, in the task that holds its agreement, and summed there at once. So
    lines are shuffled once, not once a month, and into more tasks the more there are.
    """
    vat = current_vat(tables.vat_rates)
    active = active_customers(tables.accounts, tables.agreements, policy)
    terms = tables.agreements.join(active.select("agreement_id"), "agreement_id").select(
        "agreement_id", "customer_id", "started_at", "eom_terms", "credit_days", "monthly_fee", "currency", "hurdle_pct", "bonus_rate", *window_columns()
    )
    parts = task_count(tables.instalments)
    billing = terms.select("agreement_id", "eom_terms", "credit_days", "window_start", "window_end").repartition(parts, "agreement_id")
    lines = tables.instalments.repartition(parts, "agreement_id").join(billing, "agreement_id")
    totals = lines_as_they_stood(_with_plan_days(lines, first, last)).groupBy("agreement_id", "month").agg(
        *one_off_measures(policy), *overdue_measures(F.col("plan_day")), *window_measures()
    )
    started = F.col("started_at").isNull() | (F.col("started_at") < F.col("plan_day").cast("timestamp_ntz"))
    rows = with_legal_flag(terms, tables.legal_cases)
    rows = _with_plan_days(rows, first, last).where(started).join(totals, ["agreement_id", "month"], "left")
    fee = truncate_units(local_currency_fee(F.col("monthly_fee"), F.col("currency"), policy))
    base = forecast_base(F.col("is_legal"), F.col("overdue_count"), fee, policy)
    rows = rows.select("customer_id", "month", "is_legal", base.alias("base"), *[net_whole(c, vat).alias(c) for c in ("bonus_due", "special_due", "overdue_amount")], *accrual_columns(vat))
    extra = forecast_extra(F.col("is_legal"), *map(F.col, ("bonus_due", "special_due", "overdue_amount", "bonus_accrual")))
    return rows.select("customer_id", "month", round_units(forecast_total(F.col("base"), extra)).alias("forecast"))


def forecast_accuracy(tables: Tables, first: dt.date, last: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per team and month from ``first`` to ``last``: forecast and paid fees, and by how much customers fell short or paid more."""
    in_range = (F.col("paid_at") >= local_time(month_start(first))) & (F.col("paid_at") < local_time(next_month_start(last)))
    paid = tables.receipts.where(in_range).groupBy("customer_id", F.trunc("paid_at", "month").alias("month")).agg(round_units(F.sum("team_fee")).alias("paid"))
    rows = (
        past_forecasts(tables, first, last, policy)
        .join(paid, ["customer_id", "month"], "left")
        .join(tables.accounts.select("customer_id", "team_id"), "customer_id")
        .withColumn("paid", F.coalesce("paid", F.lit(0)))
    )
    missing = F.col("forecast") - F.col("paid")
    return rows.groupBy("team_id", "month").agg(
        F.count("*").alias("customers"),
        F.sum("forecast").alias("forecast"),
        F.sum("paid").alias("paid_team"),
        F.sum(F.greatest(missing, F.lit(0))).alias("shortfall"),
        F.sum(F.greatest(-missing, F.lit(0))).alias("excess"),
    )
