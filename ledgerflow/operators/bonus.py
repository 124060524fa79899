"""Success bonus: savings above a hurdle inside the agreement's bonus window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import divide_rounded, parse_percent
from ledgerflow.operators.billing import window_columns, window_measures
from ledgerflow.schemas import MONEY


def bonus_window(agreements: DataFrame) -> DataFrame:
    """Per agreement: end of the bonus window and whether a window exists."""
    return agreements.select("agreement_id", *window_columns()).select("agreement_id", "window_end", "has_window")


def bonus_window_totals(agreements: DataFrame, instalments: DataFrame) -> DataFrame:
    """Per agreement with a window: fees paid and savings that fall in it (0 if none)."""
    windows = agreements.select("agreement_id", *window_columns()).where("has_window")
    lines = instalments.join(windows.select("agreement_id", "window_start", "window_end"), "agreement_id")
    sums = lines.groupBy("agreement_id").agg(*window_measures())
    return windows.join(sums, "agreement_id", "left").select(
        "agreement_id",
        "window_start",
        "window_end",
        F.coalesce("fees_paid", F.lit(0).cast(MONEY)).cast(MONEY).alias("fees_paid"),
        F.coalesce("savings", F.lit(0).cast(MONEY)).cast(MONEY).alias("savings"),
    )


def accrual_columns(vat: Column) -> list[Column]:
    """``bonus_checkpoint`` and ``bonus_accrual`` from window totals and terms.

    Expects has_window, window_end, fees_paid, savings, hurdle_pct and
    bonus_rate. surplus = savings - fees_paid * hurdle / 100 (NULL hurdle is
    0). Positive surplus accrues surplus * rate / 100 / (1 + vat); a negative
    one accrues 0; zero surplus, no window or no rate give NULL for both.
    The product is formed first and divided once, then rounded to 4 places.
    """
    rate = parse_percent(F.col("bonus_rate"))
    surplus_x100 = F.coalesce(F.col("savings"), F.lit(0)) * F.lit(100) - F.coalesce(F.col("fees_paid"), F.lit(0)) * F.coalesce(
        F.col("hurdle_pct"), F.lit(0)
    )
    no_bonus = (
        ~F.coalesce(F.col("has_window"), F.lit(False))
        | rate.isNull()
        | (rate == 0)
        | (surplus_x100 == 0)
    )
    # surplus * rate / 100 / (1 + vat) = (surplus * 100) * rate / (10000 * (1 + vat)):
    # the numerator has 12 decimals at most, the divisor 4. The cast leaves the
    # product room for all of them.
    numerator = surplus_x100.cast("decimal(28,8)") * rate
    accrual = divide_rounded(numerator, 12, F.lit(10000) * (F.lit(1) + vat), 4, 4)
    return [
        F.when(~no_bonus, F.col("window_end")).alias("bonus_checkpoint"),
        F.when(no_bonus, F.lit(None))
        .when(surplus_x100 < 0, F.lit(0))
        .otherwise(accrual)
        .cast(MONEY)
        .alias("bonus_accrual"),
    ]


def bonus_accrual(agreements: DataFrame, instalments: DataFrame, vat: Column) -> DataFrame:
    """Per agreement: bonus accrued net of VAT and its checkpoint date."""
    totals = bonus_window_totals(agreements, instalments).select("agreement_id", "fees_paid", "savings")
    terms = agreements.select("agreement_id", "hurdle_pct", "bonus_rate", *window_columns())
    return terms.join(totals, "agreement_id", "left").select("agreement_id", *accrual_columns(vat))
