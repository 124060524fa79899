"""Per-team extracts of the month's tracker, and the sheets that staff send back.

Each team receives its own rows: positive and negative detail rows with the
team's subtotals, never the grand totals. An extract is one folder, named by
``extract_name``; a rerun replaces the month's extracts. For staff they are
also written as CSV sheets, with two blank comment columns to fill in. A
returned sheet tells by ``customer_id`` whom a comment is about.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.periods import period_label
from ledgerflow.plans.layout import DETAIL, GRAND_TOTAL

EXPORT_COLUMNS = (
    "extract_team",
    "section",
    "row_kind",
    "team_id",
    "customer_id",
    "customer_name",
    "kind",
    "fee",
    "forecast",
    "paid_team",
    "remaining",
    "paid_collection",
    "recent_notes",
    "remarks",
    "action_date",
    "payment_method",
)

#: What a returned sheet holds, in order; staff fill in the last two and may change the date.
SHEET_SCHEMA = (
    "extract_team string, section string, row_kind string, team_id int, customer_id long, customer_name string, kind string, "
    "is_legal boolean, fee long, forecast long, paid_team long, remaining long, paid_collection long, recent_notes string, "
    "remarks string, payment_method string, action_date date, worker_comment string, manager_comment string"
)
SHEET_COLUMNS = tuple(field.split()[0] for field in SHEET_SCHEMA.split(", "))
#: Quotes are doubled and line ends kept, so that any text comes back as it was.
_CSV = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def extract_name(team: Column, as_of: dt.date | str) -> Column:
    """The name of a team's extract of the month; customers without a team have one of their own."""
    return F.concat_ws("_", F.lit("tracker"), F.lit(period_label(as_of)), team)


def per_team_rows(tracker: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Tracker rows without grand totals, tagged with the team and the extract they go to.

    Small parts of a team are merged and large ones split, so there are few
    files and no team is funnelled through a single task.
    """
    rows = tracker.where(F.col("row_kind") != GRAND_TOTAL).withColumn("extract_team", F.col("team"))
    return rows.withColumn("extract_name", extract_name(F.col("team"), as_of)).hint("rebalance", "extract_name", "section")


def write_sheets(extracts: DataFrame, folder: str) -> None:
    """Write the extracts as CSV sheets for staff, a folder for each extract, with blank comment columns."""
    blank = {c: F.lit(None).cast("string").alias(c) for c in ("worker_comment", "manager_comment")}
    rows = extracts.select("extract_name", *[blank.get(c, F.col(c)) for c in SHEET_COLUMNS])
    rows.write.partitionBy("extract_name").options(**_CSV).csv(folder)


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the sheets in ``folder`` and its sub-folders; an empty cell reads as NULL."""
    reader = spark.read.schema(SHEET_SCHEMA).options(**_CSV, multiLine=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
    return reader.csv(folder)


def sheet_comments(sheets: DataFrame) -> DataFrame:
    """The customers' rows that came back with a comment."""
    commented = F.col("worker_comment").isNotNull() | F.col("manager_comment").isNotNull()
    return sheets.where((F.col("row_kind") == DETAIL) & commented).select("customer_id", "worker_comment", "manager_comment", "action_date")
