"""Money and rate expressions. All stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schemas import MONEY, RATE


def local_currency_fee(fee: Column, currency: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Monthly fee in local currency: dollar fees at the fixed rate; NULL is 0.

    Only the exact dollar code converts; other spellings stay as they are.
    No VAT is removed from fees.
    """
    base = F.coalesce(fee, F.lit(0).cast(MONEY))
    converted = F.when(currency == F.lit(policy.dollar_code), base * F.lit(policy.dollar_rate)).otherwise(base)
    return converted.cast(MONEY)


def net_of_vat(amount: Column, vat: Column) -> Column:
    """``amount / (1 + vat)`` rounded half away from zero to 4 decimals."""
    return F.round(amount / (F.lit(1) + vat), 4).cast(MONEY)


def truncate_units(amount: Column) -> Column:
    """Whole units, cut toward zero (2.7 -> 2, -2.7 -> -2)."""
    return amount.cast("long")


def round_units(amount: Column) -> Column:
    """Whole units, rounded half away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(amount, 0).cast("long")


def parse_percent(text: Column) -> Column:
    """Percent text as a number: '10%', '10' and ' 8 %' give 10, 10 and 8.

    One trailing '%' (and the white space before it) is dropped after
    trimming; anything that is then not a plain decimal number is NULL.
    """
    body = F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s*%$", "")
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
    return F.when(body.rlike(number), body.try_cast(RATE))


def _integral(value: Column, scale: int) -> Column:
    """``value * 10**scale`` as an exact whole number (decimal(38,0))."""
    return (value.cast(f"decimal(38,{scale})") * F.lit(10**scale).cast(f"decimal({scale + 1},0)")).cast("decimal(38,0)")


def _power(exponent: int) -> Column:
    return F.lit(10**exponent).cast(f"decimal({exponent + 1},0)")


def divide_rounded(num: Column, num_scale: int, den: Column, den_scale: int, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    ``num`` and ``den`` carry at most ``num_scale`` and ``den_scale``
    decimals. Both become whole numbers and the rounding is done by integral
    division, so no quotient is cut to a fixed number of decimals before it
    is rounded. NULL when ``den`` is 0 or either side is NULL.
    """
    n = (_integral(num, num_scale) * _power(den_scale + scale)).cast("decimal(38,0)")
    d = (_integral(den, den_scale) * _power(num_scale)).cast("decimal(38,0)")
    twice_d = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    rounded = F.call_function("div", (F.abs(n) * F.lit(2) + F.abs(d)).cast("decimal(38,0)"), twice_d)
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    return F.when(d != 0, (signed.cast("decimal(38,0)") / _power(scale)).cast(f"decimal(38,{scale})"))


def ratio(amount: Column, target: Column) -> Column:
    """``amount / target`` to 4 decimals (half away from zero); 0 unless target > 0."""
    exact = divide_rounded(amount, 0, target, 4, 4)
    return F.when(target > 0, exact).otherwise(F.lit(0)).cast(RATE)
