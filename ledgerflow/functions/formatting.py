"""Display text for report values and captions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.periods import as_date

# Caption prefix of a team subtotal row ("summary for team ") and the caption
# of the grand total row ("summary for all teams:"), as printed on reports.
TEAM_TOTAL_CAPTION = "סיכום לצוות "
GRAND_TOTAL_CAPTION = "סיכום לכל הצוותים:"


def whole_amount_text(amount: Column) -> Column:
    """Round half away from zero and group digits by three: '1,234,567'."""
    return F.format_number(F.round(amount, 0).cast("long"), 0)


def percent_text(fraction: Column) -> Column:
    """A ratio as a whole percent: 0.7939 gives '79%'."""
    return F.concat(F.round(F.lit(100) * fraction, 0).cast("long").cast("string"), F.lit("%"))


def month_label(as_of: dt.date | str) -> str:
    """Unpadded month and four-digit year: '8-2016'."""
    day = as_date(as_of)
    return f"{day.month}-{day.year}"


def day_label(as_of: dt.date | str) -> str:
    """Unpadded day, month and year: '15-8-2016'."""
    day = as_date(as_of)
    return f"{day.day}-{day.month}-{day.year}"


def summary_caption(row_kind: Column, team: Column) -> Column:
    return (
        F.when(row_kind == "team_total", F.concat(F.lit(TEAM_TOTAL_CAPTION), F.coalesce(team, F.lit(""))))
        .when(row_kind == "grand_total", F.lit(GRAND_TOTAL_CAPTION))
    )
