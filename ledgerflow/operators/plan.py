"""The monthly collection plan: what each customer should pay this month.

A plan row combines the customer's team and labels, the recurring fee of its
latest agreement, open one-off charges and arrears on that agreement's
billing lines, the success bonus accrued on it, and the last entries of the
customer's note log. The forecast is the fee (unless the customer is in
legal proceedings or badly in arrears) plus the one-off amounts.

Scale notes: billing lines are the large input. Only the lines of the
population's latest agreements are joined (one shuffle on agreement_id) and
every per-agreement total is computed in the same grouped pass, with partial
aggregation before the shuffle. Teams and code labels are fixed-size
dimensions. The per-customer result then meets accounts, legal flags and
follow-ups on customer_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import local_currency_fee, net_of_vat, round_units, truncate_units
from ledgerflow.functions.notes import recent_notes, split_note_log
from ledgerflow.functions.periods import month_start, previous_month_start
from ledgerflow.operators.accounts import (
    chosen_follow_up,
    code_labels,
    latest_agreement,
    legal_cases_by_customer,
    team_names,
)
from ledgerflow.operators.billing import agreement_line_totals, window_columns
from ledgerflow.operators.bonus import accrual_columns
from ledgerflow.operators.rates import current_vat
from ledgerflow.plans.layout import summary_rows, with_summary_rows
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schemas import MONEY
from ledgerflow.sources.store import materialize
from ledgerflow.sources.tables import Tables

# Output columns of a plan, in storage order.
PLAN_COLUMNS = (
    "row_kind",
    "team_id",
    "team",
    "customer_id",
    "customer_name",
    "payment_method",
    "kind",
    "is_legal",
    "fee",
    "bonus_due",
    "special_due",
    "overdue_count",
    "overdue_amount",
    "remarks",
    "bonus_checkpoint",
    "bonus_accrual",
    "forecast_base",
    "forecast_extra",
    "forecast_total",
    "recent_notes",
)

# Plan measures held as money; the others are whole units.
MONEY_MEASURES = ("bonus_accrual", "forecast_extra", "forecast_total")

# Columns summed on team and grand total rows.
PLAN_MEASURES = (
    "fee",
    "bonus_due",
    "special_due",
    "overdue_amount",
    "bonus_accrual",
    "forecast_base",
    "forecast_extra",
    "forecast_total",
)


def forecast_base(is_legal: Column, overdue_count: Column, fee: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The recurring part: 0 if legal or more than the overdue limit, else the fee."""
    stop = F.coalesce(is_legal, F.lit(False)) | (F.coalesce(overdue_count, F.lit(0)) > policy.overdue_limit)
    return F.when(stop, F.lit(0).cast("long")).otherwise(F.coalesce(fee, F.lit(0)).cast("long"))


def forecast_extra(is_legal: Column, *amounts: Column) -> Column:
    """The one-off part: 0 if legal, else the sum of the amounts (NULL as 0)."""
    total = F.lit(0).cast(MONEY)
    for amount in amounts:
        total = total + F.coalesce(amount.cast(MONEY), F.lit(0).cast(MONEY))
    return F.when(F.coalesce(is_legal, F.lit(False)), F.lit(0).cast(MONEY)).otherwise(total).cast(MONEY)


def forecast_total(base: Column, extra: Column) -> Column:
    return (base.cast(MONEY) + extra).cast(MONEY)


def stored_forecast(policy: Policy = DEFAULT_POLICY) -> Column:
    """The forecast of a stored plan row, in whole units.

    Staff may edit the stored plan. Where they left the forecast blank, it is
    worked out again from the amounts of the same row.
    """
    base = forecast_base(F.col("is_legal"), F.col("overdue_count"), F.col("fee"), policy)
    extra = forecast_extra(F.col("is_legal"), *map(F.col, ("bonus_due", "special_due", "overdue_amount", "bonus_accrual")))
    return round_units(F.coalesce(F.col("forecast_total"), forecast_total(base, extra)))


def active_population(policy: Policy = DEFAULT_POLICY) -> Column:
    """Active status and an open latest agreement (NULLs do not qualify)."""
    return (F.col("status") == policy.active_status) & (F.col("finished") == F.lit(False))


def churned_population(as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> Column:
    """Not active, closed in the calendar month before ``as_of``."""
    return (
        (F.col("status") != policy.active_status)
        & (F.col("closed_on") >= F.lit(previous_month_start(as_of)))
        & (F.col("closed_on") < F.lit(month_start(as_of)))
    )


def plan_details(
    tables: Tables,
    population: Column,
    as_of: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Detail rows of a plan for the accounts that satisfy ``population``.

    ``population`` may test account columns and the latest agreement's
    columns. Every value comes from the customer's latest agreement, open or
    not; a customer without one keeps its row with zero amounts.

    Customers and their latest agreements are picked first; only the billing
    lines of those agreements are then joined and summed.
    """
    vat = current_vat(tables.vat_rates)
    agreements = tables.agreements.select(
        "agreement_id",
        "customer_id",
        "started_at",
        "kind_id",
        "method_id",
        "monthly_fee",
        "currency",
        "finished",
        "hurdle_pct",
        "bonus_rate",
        *window_columns(),
    )
    latest = latest_agreement(agreements)
    # Stored, because the lines' totals and the report both start from it.
    customers = materialize(
        tables.accounts.select("customer_id", "customer_name", "team_id", "status", "closed_on")
        .join(latest, "customer_id", "left")
        .where(population)
    )
    chosen = tables.agreements.join(customers.select("agreement_id"), "agreement_id", "left_semi")
    totals = agreement_line_totals(chosen, tables.instalments, as_of, policy)
    customers = customers.join(totals, "agreement_id", "left")
    agreement_values = [
        truncate_units(local_currency_fee(F.col("monthly_fee"), F.col("currency"), policy)).alias("fee"),
        net_whole("bonus_due", vat).alias("bonus_due"),
        net_whole("special_due", vat).alias("special_due"),
        F.coalesce("overdue_count", F.lit(0)).cast("long").alias("overdue_count"),
        net_whole("overdue_amount", vat).alias("overdue_amount"),
        *accrual_columns(vat),
    ]
    notes = chosen_follow_up(tables.follow_ups).select("customer_id", "notes")
    rows = (
        customers.select(
            *[c for c in customers.columns if c not in ("bonus_due", "special_due", "overdue_count", "overdue_amount")],
            *agreement_values,
        )
        .join(team_names(tables.teams), "team_id", "left")
        .join(code_labels(tables.codes, "agreement_kind", "kind_id", "kind"), "kind_id", "left")
        .join(code_labels(tables.codes, "payment_method", "method_id", "payment_method"), "method_id", "left")
        .join(legal_cases_by_customer(tables.legal_cases), "customer_id", "left")
        .join(notes, "customer_id", "left")
    )
    is_legal = F.coalesce(F.col("_legal"), F.lit(False))
    fee = F.coalesce(F.col("fee"), F.lit(0).cast("long"))
    base = forecast_base(is_legal, F.col("overdue_count"), fee, policy)
    extra = forecast_extra(is_legal, F.col("bonus_due"), F.col("special_due"), F.col("overdue_amount"), F.col("bonus_accrual"))
    zero = F.lit(0).cast("long")
    return rows.select(
        F.lit("detail").alias("row_kind"),
        "team_id",
        "team",
        "customer_id",
        "customer_name",
        "payment_method",
        "kind",
        is_legal.alias("is_legal"),
        fee.alias("fee"),
        F.coalesce("bonus_due", zero).alias("bonus_due"),
        F.coalesce("special_due", zero).alias("special_due"),
        F.coalesce("overdue_count", zero).alias("overdue_count"),
        F.coalesce("overdue_amount", zero).alias("overdue_amount"),
        F.coalesce("remarks", F.lit("")).alias("remarks"),
        "bonus_checkpoint",
        "bonus_accrual",
        base.alias("forecast_base"),
        extra.alias("forecast_extra"),
        forecast_total(base, extra).alias("forecast_total"),
        recent_notes(split_note_log(F.coalesce(F.col("notes"), F.lit("")), policy), policy).alias("recent_notes"),
    )


def net_whole(column: str, vat: Column) -> Column:
    """A gross per-agreement sum net of VAT, cut to whole units; 0 when absent."""
    return F.coalesce(truncate_units(net_of_vat(F.col(column), vat)), F.lit(0).cast("long"))


def monthly_plan_details(tables: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Detail rows of the active plan: active customers with an open latest agreement."""
    return plan_details(tables, active_population(policy), as_of, policy)


def churned_plan_details(tables: Tables, as_of: dt.date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Detail rows of the churned plan: customers closed in the previous month."""
    return plan_details(tables, churned_population(as_of, policy), as_of, policy)


def plan_with_totals(details: DataFrame) -> DataFrame:
    """Detail rows followed by one total per team and a grand total."""
    return with_summary_rows(details, PLAN_MEASURES, PLAN_COLUMNS, money_measures=MONEY_MEASURES)


def plan_totals(details: DataFrame) -> DataFrame:
    """One total per team and a grand total over plan detail rows."""
    return summary_rows(details, PLAN_MEASURES, money_measures=MONEY_MEASURES)


def team_subtotals(details: DataFrame) -> DataFrame:
    """One sum row per team_id over plan detail rows (NULL team is its own row).

    NULL terms are skipped; overdue_count is not summed.
    """
    return details.groupBy("team_id", "team").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.sum(c).alias(c) for c in PLAN_MEASURES],
    ).select(
        "team_id",
        "team",
        "customers",
        *[F.col(c).cast(MONEY if c in MONEY_MEASURES else "long").alias(c) for c in PLAN_MEASURES],
    )


def plan_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers whose detail row differs in any column between two versions of a plan.

    A customer in only one of them has NULLs for the other; NULL equals NULL.
    """
    columns = [c for c in PLAN_COLUMNS if c != "customer_id"]
    sides = [rows.where(F.col("row_kind") == "detail").select("customer_id", F.struct(*columns).alias(side)) for rows, side in ((old, "old"), (new, "new"))]
    rows = sides[0].join(sides[1], "customer_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    zero = F.lit(0).cast(MONEY)
    change = F.coalesce(F.col("new.forecast_total"), zero) - F.coalesce(F.col("old.forecast_total"), zero)
    return rows.select(
        "customer_id",
        F.when(F.col("new").isNotNull(), F.col("new.team_id")).otherwise(F.col("old.team_id")).alias("team_id"),
        *[
            F.col(f"{side}.{column}").alias(f"{side}_{name}")
            for column, name in (("overdue_count", "overdue_count"), ("overdue_amount", "overdue_amount"), ("forecast_total", "forecast"))
            for side in ("old", "new")
        ],
        change.cast(MONEY).alias("change"),
    )
