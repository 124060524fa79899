"""Cash receipt operators. Receipts are the largest table and can be skewed
by one very large customer, so everything here filters on a pushed-down
month range and aggregates with map-side partial sums before any shuffle."""

from __future__ import annotations

import datetime as dt

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import round_units
from ledgerflow.functions.periods import in_month


def month_receipts(receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """Receipts paid anywhere in the month of ``as_of``, repeats kept."""
    return receipts.where(in_month(F.col("paid_at"), as_of))


_EPOCH = dt.date(1970, 1, 1)
_ID_SPAN = Decimal(10**19)


def recency_key(ts: Column, row_id: Column) -> Column:
    """One number ordered like (ts, row_id), for non-negative ids.

    Microseconds since 1970 scaled past the id's 19 digits; being a plain
    decimal, it keeps the aggregation hash-based (a struct key would force a
    sort-based aggregation over the whole receipts table).
    """
    # From the date and clock fields, so that the session time zone plays no part.
    seconds = F.datediff(F.to_date(ts), F.lit(_EPOCH)) * F.lit(86400).cast("long") + F.hour(ts) * 3600 + F.minute(ts) * 60
    micros = ((seconds + F.date_part(F.lit("SECOND"), ts)) * 1_000_000).cast("decimal(38,0)")
    return (micros * F.lit(_ID_SPAN).cast("decimal(20,0)") + row_id.cast("decimal(20,0)")).cast("decimal(38,0)")


def receipt_totals(receipts: DataFrame, *keys: str) -> DataFrame:
    """Per customer (or ``keys``): rounded paid totals, receipt count and the fallback team.

    The fallback team is the team of the receipt with the greatest
    (paid_at, receipt_id) among those with a team. All aggregates are
    hash-based with map-side partial results, so a customer with a large
    share of receipts adds one partial row per input partition.
    """
    has_team = F.col("team_id").isNotNull()
    return receipts.groupBy(*keys or ("customer_id",)).agg(
        round_units(F.sum("team_fee")).alias("paid_team"),
        round_units(F.sum("collection_fee")).alias("paid_collection"),
        F.count(F.lit(1)).alias("receipts"),
        F.max_by(F.col("team_id"), F.when(has_team, recency_key(F.col("paid_at"), F.col("receipt_id")))).alias(
            "receipt_team_id"
        ),
    )


def monthly_receipts(receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: team and collection fees paid in the month, whole units."""
    return receipt_totals(month_receipts(receipts, as_of)).select("customer_id", "paid_team", "paid_collection")


def month_payers(accounts: DataFrame, receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """Known customers with a receipt in the month, with their fallback team."""
    totals = receipt_totals(month_receipts(receipts, as_of)).select("customer_id", "receipt_team_id")
    return accounts.select("customer_id", F.col("team_id").alias("_own_team")).join(totals, "customer_id").select(
        "customer_id",
        "receipt_team_id",
        F.coalesce("_own_team", "receipt_team_id").alias("team_id"),
    )


def positive_payers(receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers with at least one positive team receipt in the month."""
    return month_receipts(receipts, as_of).where(F.col("team_fee") > 0).select("customer_id").distinct()


def late_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts booked in a later calendar month than the one they were paid in."""
    paid_month = F.trunc("paid_at", "month")
    return receipts.where(F.col("paid_at").isNotNull() & (F.trunc("entered_at", "month") > paid_month)).select(
        "receipt_id",
        "customer_id",
        paid_month.alias("paid_month"),
        "entered_at",
        F.datediff(F.to_date("entered_at"), F.to_date("paid_at")).alias("days_late"),
        "team_fee",
    )


def late_receipt_totals(receipts: DataFrame) -> DataFrame:
    """Per paid month and customer: what receipts booked after the month added.

    A tracker stored at the end of a month misses these amounts; this is the
    correction to apply to it. Hash-aggregated with partial sums, so a
    customer with many late receipts adds one partial row per partition.
    """
    paid_month = F.trunc("paid_at", "month")
    late = receipts.where(F.col("paid_at").isNotNull() & (F.trunc("entered_at", "month") > paid_month))
    return late.groupBy(paid_month.alias("paid_month"), "customer_id").agg(
        F.count(F.lit(1)).alias("late_receipts"),
        round_units(F.sum("team_fee")).alias("late_paid_team"),
        round_units(F.sum("collection_fee")).alias("late_paid_collection"),
        F.max(F.datediff(F.to_date("entered_at"), F.to_date("paid_at"))).alias("max_days_late"),
    )
