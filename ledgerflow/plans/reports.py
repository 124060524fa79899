"""Report runs: each builds one report for a month and stores it.

These are the department's jobs. Every run reads the source tables with
their declared schemas, builds its report as one lazy plan, materializes
intermediate results that feed more than one consumer (so they are not
recomputed and lineage stays short), and stores the report in the report
store under its period. A rerun for the same month replaces what it stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.periods import as_date, period_label
from ledgerflow.operators.plan import (
    PLAN_COLUMNS,
    churned_plan_details,
    monthly_plan_details,
    plan_changes,
    plan_totals,
)
from ledgerflow.operators.notes import apply_note_changes, comment_changes, customer_name_match, note_write_back
from ledgerflow.operators.rates import current_vat
from ledgerflow.operators.reconciliation import SCORED, by_outcome, customer_outcomes
from ledgerflow.operators.scorecard import (
    digest_rows,
    due_follow_ups,
    expected_collections,
    extract_figures,
    team_scorecard,
    team_targets,
)
from ledgerflow.operators.tracker import TRACKER_COLUMNS, tracker_details, tracker_totals
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.sources.exports import per_team_rows, read_sheets, sheet_comments, write_sheets
from ledgerflow.sources.feedback import feedback_ingest, returned_rows
from ledgerflow.sources.snapshots import has_report, read_report, store_with_totals, write_report
from ledgerflow.sources.store import materialize, store_for
from ledgerflow.sources.tables import Tables

PLAN = "plan"
TRACKER = "tracker"
SCORECARD = "scorecard"
PAST_SCORECARD = "past_scorecard"
EXTRACTS = "extracts"
DIGEST = "digest"
LEFT_OUT = "left_out_receipts"
ACTIVE = "active"
CHURNED = "churned"


class ReportRun:
    """The source tables, report store and policy of one run."""

    def __init__(self, spark: SparkSession, source_dir: str, policy: Policy = DEFAULT_POLICY, store: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.tables = Tables(spark, source_dir)
        self.policy = policy
        self.store = store or store_for(spark, source_dir)

    def stored(self, report: str, as_of: dt.date | str, section: str | None = None) -> DataFrame:
        """A stored report of the month of ``as_of`` (one section if given)."""
        return read_report(self.spark, self.store, report, period_label(as_of), section).drop("period")

    # Plans ---------------------------------------------------------------

    def store_plan(self, as_of: dt.date | str, section: str = ACTIVE) -> DataFrame:
        """Build the month's plan section, store it and return what was stored."""
        as_of = as_date(as_of)
        build = monthly_plan_details if section == ACTIVE else churned_plan_details
        details = build(self.tables, as_of, self.policy).select(*PLAN_COLUMNS)
        store_with_totals(self.spark, details, plan_totals, self.store, PLAN, period_label(as_of), section)
        return self.stored(PLAN, as_of, section).select(*PLAN_COLUMNS)

    def rerun_plan(self, as_of: dt.date | str) -> DataFrame:
        """Store the month's active plan again; returns what changed, and for whom."""
        before = self.stored_plan_details(as_of)
        return plan_changes(before, self.store_plan(as_of))

    def ensure_plan(self, as_of: dt.date | str, section: str = ACTIVE) -> None:
        """Store the month's plan section only if it has none yet; a stored one, edits included, stays."""
        if not has_report(self.spark, self.store, PLAN, period_label(as_of), section):
            self.store_plan(as_of, section)

    def stored_plan_details(self, as_of: dt.date | str) -> DataFrame:
        """Detail rows of the month's stored active plan, pruned to that folder."""
        return self.stored(PLAN, as_of, ACTIVE).where(F.col("row_kind") == "detail").drop("section")

    # Tracker ---------------------------------------------------------------

    def store_tracker(self, as_of: dt.date | str) -> DataFrame:
        """Build the month's tracker against its stored plan and store it.

        The plan must have been stored for the month (see ``store_plan``).
        """
        as_of = as_date(as_of)
        details = tracker_details(self.tables, self.stored_plan_details(as_of), as_of, self.policy)
        store_with_totals(
            self.spark, details, tracker_totals, self.store, TRACKER, period_label(as_of), by_section=True
        )
        return self.stored(TRACKER, as_of).select(*TRACKER_COLUMNS)

    def stored_tracker(self, as_of: dt.date | str) -> DataFrame:
        return self.stored(TRACKER, as_of).select(*TRACKER_COLUMNS)

    def store_extracts(self, as_of: dt.date | str) -> DataFrame:
        """Write the month's per-team extracts from the stored tracker; read them back."""
        rows = per_team_rows(self.stored_tracker(as_of), as_of)
        write_report(rows, self.store, EXTRACTS, period_label(as_of), partitions=("extract_name", "section"))
        return self.stored(EXTRACTS, as_of)

    def send_sheets(self, as_of: dt.date | str, folder: str) -> None:
        """Write the month's stored extracts to ``folder`` as sheets for staff to comment on."""
        write_sheets(self.stored(EXTRACTS, as_of), folder)

    # Scorecard -------------------------------------------------------------

    def scorecard(self, as_of: dt.date | str, with_projection: bool = True) -> DataFrame:
        """The month's scorecard from its stored tracker (not stored)."""
        as_of = as_date(as_of)
        t = self.tables
        targets = team_targets(t.monthly_targets, t.teams, as_of, self.policy)
        expected = None
        if with_projection:
            due = due_follow_ups(t.follow_ups, t.accounts, t.teams, t.agreements, as_of)
            expected = expected_collections(due, current_vat(t.vat_rates))
        return team_scorecard(self.stored_tracker(as_of), t.teams, targets, expected, self.policy)

    def store_scorecard(self, as_of: dt.date | str, with_projection: bool = True) -> DataFrame:
        as_of = as_date(as_of)
        card = self.scorecard(as_of, with_projection)
        columns = card.columns
        write_report(card, self.store, SCORECARD if with_projection else PAST_SCORECARD, period_label(as_of))
        return self.stored(SCORECARD if with_projection else PAST_SCORECARD, as_of).select(*columns)

    def store_digest(self, as_of: dt.date | str) -> DataFrame:
        """What each digest recipient gets: scorecard rows and the extracts that were written, as a stored table."""
        digest = digest_rows(self.stored(SCORECARD, as_of), self.tables.workers, self.stored(EXTRACTS, as_of))
        write_report(digest, self.store, DIGEST, period_label(as_of))
        return self.stored(DIGEST, as_of)

    def daily_run(self, day: dt.date | str) -> DataFrame:
        """The day's run: tracker, extracts, scorecard and digest, all from the month's stored plan.

        Returns the digest with what each named extract holds; a team without
        an extract has no name and zeros.
        """
        self.department_run(day)
        figures = extract_figures(self.stored(EXTRACTS, day))
        counts = [c for c in figures.columns if c != "extract_name"]
        rows = self.store_digest(day).join(figures, "extract_name", "left")
        return rows.select(
            *("worker_id", "position", "team_id", "email", "team", "collected", "projected_attainment", "extract_name"),
            *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        )

    def department_run(self, day: dt.date | str) -> DataFrame:
        """The department's request for a month: tracker, extracts, scorecard.

        Only the month of ``day`` matters; receipts count for the whole
        month. The month's plan must already be in the store (the monthly
        plan run puts it there). Returns the stored scorecard.
        """
        as_of = as_date(day)
        self.store_tracker(as_of)
        self.store_extracts(as_of)
        return self.store_scorecard(as_of)

    def reconcile(self, as_of: dt.date | str) -> DataFrame:
        """The month's receipts by what the scorecard makes of them; customers that it leaves out are stored with the reason."""
        customers = materialize(customer_outcomes(self.tables, as_date(as_of), self.policy))
        write_report(customers.where(F.col("outcome") != SCORED), self.store, LEFT_OUT, period_label(as_of))
        return by_outcome(customers)

    # Note write-back --------------------------------------------------------

    def write_back_notes(self, returned_folder: str, day: dt.date | str, version: str) -> DataFrame:
        """Apply the comments of returned tracker files to the follow-up notes.

        Writes the new follow-up table version under ``follow_ups/<version>``
        (never over the table read), and the match status of every commented
        row under ``feedback_matches/<version>``: rows that are 'ambiguous'
        or 'unmatched' there were not applied. Rows with a value that doesn't fit
        its column are left out and listed under ``feedback_rejected/<version>``.
        Returns the new follow-up version as stored.
        """
        day = as_date(day)
        feedback = feedback_ingest(self.spark, returned_folder)
        rejected = returned_rows(self.spark, returned_folder).where(F.col("bad_value").isNotNull())
        rejected.write.mode("overwrite").parquet(f"{self.store}/feedback_rejected/{version}")
        matches_path = f"{self.store}/feedback_matches/{version}"
        customer_name_match(feedback, self.tables.accounts).write.mode("overwrite").parquet(matches_path)
        matched = self.spark.read.parquet(matches_path)
        new_version = note_write_back(self.tables.follow_ups, feedback, matched, day)
        path = f"{self.store}/follow_ups/{version}"
        new_version.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def write_back_sheets(self, folder: str, day: dt.date | str, version: str, worker: str, manager: str) -> DataFrame:
        """Apply the comments of returned sheets to the follow-up notes of the customers that they name by id.

        ``worker`` and ``manager`` are the authors shown in the logs. Writes a
        new version of the follow-up table and returns it as stored.
        """
        comments = sheet_comments(read_sheets(self.spark, folder))
        changes = comment_changes(comments, as_date(day), worker, manager)
        path = f"{self.store}/follow_ups/{version}"
        apply_note_changes(self.tables.follow_ups, changes).write.parquet(path)
        return self.spark.read.schema(self.tables.follow_ups.schema).parquet(path)
