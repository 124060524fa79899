"""Rate lookups that reports apply to every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import RATE


def current_vat_rate(vat_rates: DataFrame) -> DataFrame:
    """The rate row with the greatest rate_id (valid_from is not consulted)."""
    return vat_rates.agg(
        F.max("rate_id").alias("rate_id"),
        F.max_by("rate", "rate_id").cast(RATE).alias("rate"),
    )


def current_vat(vat_rates: DataFrame) -> Column:
    """The current rate as a scalar subquery: computed once, no join needed."""
    return vat_rates.agg(F.max_by("rate", "rate_id").cast(RATE)).scalar()
