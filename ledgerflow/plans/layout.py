"""Report layout: summary rows, reading order, column projections and labels.

Reports hold detail rows and their totals in one table, told apart by
``row_kind`` ('detail', 'team_total', 'grand_total'), never by a caption
prefix that a customer name could also carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F

from ledgerflow.functions.formatting import day_label, month_label, summary_caption
from ledgerflow.schemas import MONEY
from ledgerflow.sources.store import materialize

TEAM_TOTAL = "team_total"
GRAND_TOTAL = "grand_total"
DETAIL = "detail"


def summary_rows(
    details: DataFrame,
    measures: Sequence[str],
    section: str | None = None,
    money_measures: Sequence[str] = (),
) -> DataFrame:
    """Team totals and the grand total (per section) of ``measures``.

    One grouped pass with two grouping sets: (section, team_id, team) and
    (section). ``grouping_id`` tells a NULL team's total from the grand
    total. Sums skip NULL terms and are NULL only if every term is.
    """
    lead = [section] if section else []
    team_set = [*lead, "team_id", "team"]
    grouped = details.groupingSets([team_set, lead], *team_set).agg(
        F.grouping_id().alias("_gid"),
        *[F.sum(m).alias(m) for m in measures],
    )
    return grouped.select(
        *lead,
        F.when(F.col("_gid") == 0, F.lit(TEAM_TOTAL)).otherwise(F.lit(GRAND_TOTAL)).alias("row_kind"),
        F.when(F.col("_gid") == 0, F.col("team_id")).alias("team_id"),
        F.when(F.col("_gid") == 0, F.col("team")).alias("team"),
        *[F.col(m).cast(MONEY if m in money_measures else "long").alias(m) for m in measures],
    )


def with_summary_rows(
    details: DataFrame,
    measures: Sequence[str],
    columns: Sequence[str],
    section: str | None = None,
    money_measures: Sequence[str] = (),
) -> DataFrame:
    """Detail rows followed by their team and grand totals, in ``columns`` order.

    Columns that are not measures are NULL on summary rows. The details are
    read twice (once for themselves, once for the totals), so callers pass
    a materialized frame.
    """
    totals = summary_rows(details, measures, section, money_measures)
    return append_summary_rows(details.select(*columns), totals).select(*columns)


def append_summary_rows(details: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Union detail and summary rows by column name; missing columns are NULL."""
    out = details
    for summary in summaries:
        out = out.unionByName(summary, allowMissingColumns=True)
    return out


def detail_rows(report: DataFrame) -> DataFrame:
    """Only the detail rows of a stored report, whatever the customer names say."""
    return report.where(F.col("row_kind") == DETAIL)


def plan_reading_order() -> list[Column]:
    """Teams by name (NULL first), details before their team total, grand total last."""
    return [
        (F.col("row_kind") == GRAND_TOTAL).asc(),
        F.col("team").asc_nulls_first(),
        F.col("team_id").asc_nulls_first(),
        (F.col("row_kind") == TEAM_TOTAL).asc(),
        F.col("customer_name").asc_nulls_first(),
        F.col("customer_id").asc_nulls_first(),
    ]


def with_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number the rows 1, 2, ... in ``order`` without gathering them in one task.

    The frame is range-partitioned and sorted; each partition tags its rows
    with the partition number and a local sequence, and a per-partition row
    count (one small row per partition) gives each partition its offset.
    The tagged frame is stored once, so the counts and the numbering read
    the same tags.
    """
    sorted_df = materialize(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(_partition_order()) - F.col("_n")).alias("_offset"),
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .select("*", (F.col("_mono") - F.col("_first") + F.col("_offset") + F.lit(1)).alias(position))
        .drop("_part", "_mono", "_first", "_offset")
    )


def _partition_order() -> WindowSpec:
    # One row per Spark partition: bounded by the partition count, not the data.
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def report_order(plan: DataFrame) -> DataFrame:
    """Plan rows with their reading position."""
    return with_positions(plan, plan_reading_order()).select("position", "row_kind", "team_id", "customer_id")


# Tracker columns in the order staff read them, then the keys.
TRACKER_LAYOUT = (
    "team",
    "customer_name",
    "kind",
    "is_legal",
    "fee",
    "forecast",
    "paid_team",
    "remaining",
    "paid_collection",
    "recent_notes",
    "remarks",
    "action_date",
    "payment_method",
    "worker_comment",
    "manager_comment",
    "section",
    "row_kind",
    "team_id",
    "customer_id",
)


def report_projection(tracker: DataFrame) -> DataFrame:
    """The tracker laid out for staff, with two blank comment columns."""
    blank = {c: F.lit(None).cast("string").alias(c) for c in ("worker_comment", "manager_comment")}
    return tracker.select(*[blank.get(c, F.col(c)) for c in TRACKER_LAYOUT])


def report_labels(plan: DataFrame, as_of) -> DataFrame:
    """Captions of the plan's summary rows and the period labels of the report."""
    return plan.where(F.col("row_kind") != DETAIL).select(
        "row_kind",
        "team_id",
        summary_caption(F.col("row_kind"), F.col("team")).alias("caption"),
        F.lit(month_label(as_of)).alias("month_label"),
        F.lit(day_label(as_of)).alias("day_label"),
    )
