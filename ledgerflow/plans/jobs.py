"""The department's jobs, one function per report or building block.

Each job takes a Spark session and the folder holding the source tables
(``<folder>/<table>.parquet``), reads the tables with their declared schemas
and returns the job's result as a DataFrame. Jobs that store a report put it
in the report store under ``spark.checkpoint.dir`` and return what was
stored. Jobs run for ``REPORT_DATE`` unless another date is given.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import money, notes, periods
from ledgerflow.functions.periods import as_date, period_label
from ledgerflow.operators import accounts as acc
from ledgerflow.operators import arrears, billing, bonus, contacts, plan, receipts, scorecard, standing, tracker
from ledgerflow.operators import accuracy, late_risk
from ledgerflow.operators import cash_forecast as expected_cash
from ledgerflow.operators import notes as notebook
from ledgerflow.operators.rates import current_vat, current_vat_rate
from ledgerflow.plans import layout
from ledgerflow.plans.reports import ACTIVE, CHURNED, PLAN, ReportRun
from ledgerflow.sources.exports import EXPORT_COLUMNS
from ledgerflow.sources.snapshots import read_report
from ledgerflow.sources.tables import Tables, source_load

# The report date the bundled jobs run for: the middle of August 2016.
REPORT_DATE = dt.date(2016, 8, 15)
# The past month the past-month jobs look back at.
PAST_MONTH_DATE = dt.date(2016, 6, 15)
# The day a department request is made and the day comments are written back.
REQUEST_DAY = dt.date(2016, 8, 27)
WRITE_BACK_DAY = dt.date(2016, 8, 20)
# The last day the books cover.
LAST_DAY = dt.date(2016, 12, 31)
# The months whose plans are compared with what came in.
JUDGED_MONTHS = (dt.date(2013, 1, 1), dt.date(2016, 7, 1))
# Late payments are learned from what was known on this day.
LEARNED_UNTIL = dt.date(2016, 1, 1)


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


# Sources and sinks -----------------------------------------------------------


def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every source table; bad rows go to the store's quarantine folder."""
    run = ReportRun(spark, source_dir)
    return source_load(spark, source_dir, f"{run.store}/quarantine")


def snapshot_write(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Store the month's active and churned plans twice; read the period back."""
    run = ReportRun(spark, source_dir)
    for _ in range(2):
        run.store_plan(as_of, ACTIVE)
        run.store_plan(as_of, CHURNED)
    return read_report(spark, run.store, PLAN, period_label(as_of)).select(
        "period", "section", "row_kind", "team_id", "customer_id", "fee", "forecast_total"
    )


def snapshot_scan(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """This month's stored active plan, detail rows only. Plans that this month or the one before lack are stored first."""
    run = ReportRun(spark, source_dir)
    for day in (as_of, _month_before(as_of)):
        run.ensure_plan(day, ACTIVE)
        run.ensure_plan(day, CHURNED)
    return run.stored_plan_details(as_of).select("customer_id", "team_id", "forecast_total", "remarks")


def _month_before(as_of: dt.date) -> dt.date:
    """The same day of the month before, or that month's last day."""
    start = periods.previous_month_start(as_of)
    return start.replace(day=min(as_date(as_of).day, calendar.monthrange(start.year, start.month)[1]))


def per_team_export(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The month's per-team tracker extracts, written under the store and read back."""
    run = _tracker_run(spark, source_dir, as_of)
    return run.store_extracts(as_of).select(*EXPORT_COLUMNS)


# Accounts ----------------------------------------------------------------------


def latest_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's latest agreement by start time (ties to the greatest id)."""
    return acc.latest_agreement(_tables(spark, source_dir).agreements).select(
        "customer_id", "agreement_id", "started_at", "finished"
    )


def customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per customer: team, latest agreement terms and labels, notes."""
    t = _tables(spark, source_dir)
    return acc.customer_accounts(t.accounts, t.teams, t.agreements, t.codes, t.follow_ups).select(
        "customer_id",
        "customer_name",
        "team_id",
        "team",
        "status",
        "closed_on",
        "agreement_id",
        "kind",
        "payment_method",
        "monthly_fee",
        "currency",
        "finished",
        "notes",
    )


def legal_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each customer has an unfinished legal proceeding."""
    t = _tables(spark, source_dir)
    return acc.legal_flag(t.accounts, t.legal_cases)


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active-status customers whose latest agreement is open."""
    t = _tables(spark, source_dir)
    return acc.active_customers(t.accounts, t.agreements)


def churned_last_month(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Inactive customers closed in the calendar month before ``as_of``."""
    return acc.churned_last_month(_tables(spark, source_dir).accounts, as_of)


def reporting_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """All teams except the general pseudo-team."""
    return acc.reporting_teams(_tables(spark, source_dir).teams)


def worker_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active workers with an e-mail address and their full names."""
    return acc.worker_directory(_tables(spark, source_dir).workers)


def current_vat_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The VAT rate in force: the rate row with the greatest id."""
    return current_vat_rate(_tables(spark, source_dir).vat_rates)


# Billing lines -------------------------------------------------------------------


def agreement_instalments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing lines with their agreement's customer, credit and bonus terms."""
    t = _tables(spark, source_dir)
    return billing.agreement_instalments(t.agreements, t.instalments).select(
        "instalment_id",
        "agreement_id",
        "customer_id",
        "seq_no",
        "amount",
        "paid",
        "billed_at",
        "paid_at",
        "eom_terms",
        "credit_days",
        "bonus_from",
        "bonus_to",
        "term_months",
    )


def open_one_off_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per agreement, open one-off balances split into bonus and special charges."""
    return billing.open_one_off_charges(_tables(spark, source_dir).instalments)


def overdue_debt(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per agreement, overdue monthly fee lines at ``as_of``: count and face amount."""
    t = _tables(spark, source_dir)
    return billing.overdue_debt(t.agreements, t.instalments, as_of)


def debt_aging(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per customer, overdue fees at ``as_of`` by age, and how much of them the monthly plan does not see."""
    t = _tables(spark, source_dir)
    return billing.debt_aging(t.accounts, t.agreements, t.instalments, as_of)


def arrears_movement(spark: SparkSession, source_dir: str, until: dt.date = LAST_DAY) -> DataFrame:
    """Per team and month, overdue fees at its start, added, cleared and left at its end."""
    t = _tables(spark, source_dir)
    return arrears.arrears_movement(t.accounts, t.agreements, t.instalments, until)


def unbilled_fees(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Runs of months for which a running agreement's fee was never billed."""
    t = _tables(spark, source_dir)
    return arrears.unbilled_fees(t.accounts, t.agreements, t.instalments, as_of)


def late_payment_risk(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """This year's monthly fee lines with their risk of being paid late, and what became of them."""
    t = _tables(spark, source_dir)
    return late_risk.late_payment_risk(t.agreements, t.instalments, LEARNED_UNTIL, as_of)


def open_charge_remarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per agreement, the remarks of its open one-off charges, in line order."""
    return billing.open_charge_remarks(_tables(spark, source_dir).instalments)


def billed_agreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agreements that have billing lines, with their currency."""
    t = _tables(spark, source_dir)
    return billing.billed_agreements(t.agreements, t.instalments)


def agreement_window_totals(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Every billing line with its agreement's open-charge and overdue totals."""
    t = _tables(spark, source_dir)
    return billing.agreement_window_totals(t.agreements, t.instalments, as_of)


def null_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agreements with open charges and remarks, missing amounts as 0 and text as ''."""
    t = _tables(spark, source_dir)
    return billing.null_defaults(t.agreements, t.instalments)


def credit_deadline(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each billing line becomes overdue under its agreement's credit terms."""
    t = _tables(spark, source_dir)
    lines = billing.agreement_instalments(t.agreements, t.instalments)
    return lines.select(
        "instalment_id",
        periods.credit_deadline(F.col("billed_at"), F.col("eom_terms"), F.col("credit_days")).alias("credit_deadline"),
    )


def bonus_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """End of each agreement's bonus window and whether it has one."""
    return bonus.bonus_window(_tables(spark, source_dir).agreements)


def bonus_window_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per agreement with a bonus window, the fees paid and savings inside it."""
    t = _tables(spark, source_dir)
    return bonus.bonus_window_totals(t.agreements, t.instalments)


def bonus_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per agreement, the success bonus accrued net of VAT and its checkpoint date."""
    t = _tables(spark, source_dir)
    return bonus.bonus_accrual(t.agreements, t.instalments, current_vat(t.vat_rates))


def parse_percent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bonus rate text of each agreement read as a percent number."""
    return _tables(spark, source_dir).agreements.select(
        "agreement_id", "bonus_rate", money.parse_percent(F.col("bonus_rate")).alias("rate")
    )


def local_currency_fee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each agreement's monthly fee in local currency."""
    return _tables(spark, source_dir).agreements.select(
        "agreement_id", money.local_currency_fee(F.col("monthly_fee"), F.col("currency")).alias("fee")
    )


def net_of_vat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each billed amount net of the current VAT rate."""
    t = _tables(spark, source_dir)
    return t.instalments.select("instalment_id", money.net_of_vat(F.col("amount"), current_vat(t.vat_rates)).alias("net"))


# Receipts ------------------------------------------------------------------------


def month_receipts(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Receipts paid anywhere in the month of ``as_of``."""
    return receipts.month_receipts(_tables(spark, source_dir).receipts, as_of)


def monthly_receipts(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per customer, the month's team and collection fees in whole units."""
    return receipts.monthly_receipts(_tables(spark, source_dir).receipts, as_of)


def positive_payers(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customers with a positive team receipt in the month."""
    return receipts.positive_payers(_tables(spark, source_dir).receipts, as_of)


def month_payers(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Known customers paying in the month, with the team a missing one falls back to."""
    t = _tables(spark, source_dir)
    return receipts.month_payers(t.accounts, t.receipts, as_of)


def late_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts booked in a later month than the one they were paid in."""
    return receipts.late_receipts(_tables(spark, source_dir).receipts)


def whole_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team fees cut and rounded to whole units."""
    return _tables(spark, source_dir).receipts.select(
        "receipt_id",
        "team_fee",
        money.truncate_units(F.col("team_fee")).alias("truncated"),
        money.round_units(F.col("team_fee")).alias("rounded"),
    )


# Notes -----------------------------------------------------------------------------


def split_note_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chosen note log cut into dated entries."""
    chosen = acc.chosen_follow_up(_tables(spark, source_dir).follow_ups)
    return chosen.select("customer_id", notes.split_note_log(F.col("notes")).alias("entries"))


def recent_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last three dated entries of each customer's note log."""
    chosen = acc.chosen_follow_up(_tables(spark, source_dir).follow_ups)
    return chosen.select("customer_id", notes.recent_notes(notes.split_note_log(F.col("notes"))).alias("recent_notes"))


def action_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's next action date: the chosen follow-up's day."""
    chosen = acc.chosen_follow_up(_tables(spark, source_dir).follow_ups)
    return chosen.select("customer_id", periods.day_of(F.col("follow_up_at")).alias("action_date"))


def follow_up_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team and month, dated contacts, how many a payment followed, and fees received after one and otherwise."""
    t = _tables(spark, source_dir)
    return contacts.follow_up_results(t.follow_ups, t.accounts, t.receipts)


def commented_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned tracker rows that carry a worker or manager comment."""
    return notebook.commented_rows(_tables(spark, source_dir).feedback)


def append_notes(spark: SparkSession, source_dir: str, day: dt.date = WRITE_BACK_DAY) -> DataFrame:
    """The note lines each commented row adds to a log on ``day``."""
    return notebook.append_notes(_tables(spark, source_dir).feedback, day)


def customer_name_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each commented row matched to one customer by name, with its match status."""
    t = _tables(spark, source_dir)
    return notebook.customer_name_match(t.feedback, t.accounts)


# Plans -------------------------------------------------------------------------------


def _plan_details(spark: SparkSession, source_dir: str, as_of: dt.date) -> DataFrame:
    """The active plan's detail rows, computed (not stored) for building blocks."""
    return plan.monthly_plan_details(_tables(spark, source_dir), as_of)


def _stored_plan(spark: SparkSession, source_dir: str, as_of: dt.date) -> DataFrame:
    """The month's stored active plan, edits included; stored now if the month has none."""
    run = ReportRun(spark, source_dir)
    run.ensure_plan(as_of)
    return run.stored(PLAN, as_of, ACTIVE)


def monthly_plan(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The month's plan, stored as the active section of its period."""
    return ReportRun(spark, source_dir).store_plan(as_of, ACTIVE)


def churned_plan(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Plan rows for last month's closed customers, stored as the churned section."""
    return ReportRun(spark, source_dir).store_plan(as_of, CHURNED)


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team and month, what past plans forecast and what was then paid."""
    return accuracy.forecast_accuracy(_tables(spark, source_dir), *JUDGED_MONTHS)


def team_subtotals(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per team sums over the stored plan's detail rows."""
    return plan.team_subtotals(_plan_details(spark, source_dir, as_of))


def detail_rows(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The detail rows of the stored plan, whatever the customer names look like."""
    return layout.detail_rows(_stored_plan(spark, source_dir, as_of)).select("customer_id", "team_id", "forecast_total")


def report_order(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The stored plan's rows numbered in reading order."""
    return layout.report_order(_stored_plan(spark, source_dir, as_of))


def report_labels(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Captions of the plan's summary rows and the report's period labels."""
    return layout.report_labels(_stored_plan(spark, source_dir, as_of), as_of)


def forecast_base(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The recurring forecast part of each plan customer."""
    return _plan_details(spark, source_dir, as_of).select("customer_id", "is_legal", "overdue_count", "fee", "forecast_base")


def forecast_extra(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The one-off forecast part of each plan customer."""
    return _plan_details(spark, source_dir, as_of).select("customer_id", "forecast_extra")


def forecast_total(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The total forecast of each plan customer."""
    return _plan_details(spark, source_dir, as_of).select("customer_id", "forecast_total")


# Tracker -----------------------------------------------------------------------------


def _tracker_run(spark: SparkSession, source_dir: str, as_of: dt.date) -> ReportRun:
    """A run with the month's tracker made anew, so that no receipt booked since is missing, from the stored plan."""
    run = ReportRun(spark, source_dir)
    run.ensure_plan(as_of)
    run.store_tracker(as_of)
    return run


def collection_tracker(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The month's tracker against its stored plan, stored by section."""
    run = ReportRun(spark, source_dir)
    run.ensure_plan(as_of)
    return run.store_tracker(as_of)


def past_month_tracker(spark: SparkSession, source_dir: str, as_of: dt.date = PAST_MONTH_DATE) -> DataFrame:
    """The tracker of a past month, against that month's stored plan."""
    return collection_tracker(spark, source_dir, as_of)


def tracker_population(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customers the tracker shows, and which rule admits each."""
    t = _tables(spark, source_dir)
    totals = receipts.receipt_totals(receipts.month_receipts(t.receipts, as_of))
    return tracker.tracker_population(t.accounts, t.agreements, totals)


def sign_split(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Tracker customers assigned to the positive or negative section."""
    t = _tables(spark, source_dir)
    totals = receipts.receipt_totals(receipts.month_receipts(t.receipts, as_of))
    population = tracker.tracker_population(t.accounts, t.agreements, totals)
    return population.join(totals.select("customer_id", "paid_team"), "customer_id", "left").select(
        "customer_id", "paid_team", tracker.section_of(F.col("paid_team")).alias("section")
    )


def plan_lookup(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each tracker customer with the stored plan's rounded forecast and remarks."""
    details = _plan_details(spark, source_dir, as_of)
    t = _tables(spark, source_dir)
    totals = receipts.receipt_totals(receipts.month_receipts(t.receipts, as_of))
    population = tracker.tracker_population(t.accounts, t.agreements, totals)
    return tracker.plan_lookup(population, details)


def remaining_forecast(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """What is left to collect from each tracker customer."""
    return layout.detail_rows(collection_tracker(spark, source_dir, as_of)).select(
        "customer_id", "forecast", "paid_team", "remaining"
    )


def grand_total(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per tracker section, the totals over its customers."""
    return tracker.section_totals(collection_tracker(spark, source_dir, as_of))


def report_projection(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The tracker in reading layout, with blank comment columns for staff."""
    return layout.report_projection(collection_tracker(spark, source_dir, as_of))


# Scorecard -----------------------------------------------------------------------------


def team_scorecard(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The month's scorecard from the month's stored tracker, stored."""
    return _tracker_run(spark, source_dir, as_of).store_scorecard(as_of)


def past_month_scorecard(spark: SparkSession, source_dir: str, as_of: dt.date = PAST_MONTH_DATE) -> DataFrame:
    """A past month's scorecard without expected and projected columns."""
    return _tracker_run(spark, source_dir, as_of).store_scorecard(as_of, with_projection=False)


def department_report(
    spark: SparkSession, source_dir: str, day: dt.date = REQUEST_DAY
) -> DataFrame:
    """A department request on ``day``: the month's tracker, team extracts and scorecard.

    The request works from the month's stored plan. If there is none yet, it
    is made as the monthly run does in the middle of the month.
    """
    run = ReportRun(spark, source_dir)
    run.ensure_plan(as_date(day).replace(day=REPORT_DATE.day))
    return run.department_run(day)


def _scorecard_rows(spark: SparkSession, source_dir: str, as_of: dt.date) -> DataFrame:
    return team_scorecard(spark, source_dir, as_of)


def collections_by_kind(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per reporting team, positive-section team collections by agreement kind."""
    run = _tracker_run(spark, source_dir, as_of)
    return scorecard.collections_by_kind(run.stored_tracker(as_of), run.tables.teams)


def due_follow_ups(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """This month's follow-ups of customers with a known team and an agreement."""
    t = _tables(spark, source_dir)
    return scorecard.due_follow_ups(t.follow_ups, t.accounts, t.teams, t.agreements, as_of)


def expected_collections(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per team, the follow-up amounts expected this month, net of VAT."""
    t = _tables(spark, source_dir)
    due = scorecard.due_follow_ups(t.follow_ups, t.accounts, t.teams, t.agreements, as_of)
    return scorecard.expected_collections(due, current_vat(t.vat_rates))


def team_targets(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Each team's target for the month, by its target slot."""
    t = _tables(spark, source_dir)
    return scorecard.team_targets(t.monthly_targets, t.teams, as_of)


def projected_collections(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per reporting team, collected so far and the projection."""
    rows = _scorecard_rows(spark, source_dir, as_of).where(F.col("row_kind") == "team")
    return scorecard.projected_collections(rows)


def target_attainment(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per reporting team, collected and projected as fractions of the target."""
    rows = _scorecard_rows(spark, source_dir, as_of).where(F.col("row_kind") == "team")
    return scorecard.target_attainment(rows)


def implementation_subtotal(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The scorecard's sum row over the teams in implementation."""
    return _scorecard_rows(spark, source_dir, as_of).where(F.col("row_kind") == "implementation").drop(
        "row_kind", "team_id", "team"
    )


def collections_total(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The scorecard's department row."""
    return _scorecard_rows(spark, source_dir, as_of).where(F.col("row_kind") == "collections").drop(
        "row_kind", "team_id", "team"
    )


def append_summary_rows(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Scorecard team rows and summary rows in one table, aligned by name."""
    run = _tracker_run(spark, source_dir, as_of)
    card = run.scorecard(as_of)
    team_rows = card.where(F.col("row_kind") == "team")
    summaries = card.where(F.col("row_kind") != "team").select("row_kind", "collected", "projected", "target")
    return layout.append_summary_rows(team_rows.select("row_kind", "team_id", "collected", "projected", "target"), summaries)


def format_measures(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Scorecard values as display text."""
    return scorecard.format_measures(_scorecard_rows(spark, source_dir, as_of))


def recipient_digest(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per digest recipient, their teams' formatted scorecard rows and extracts; stored as a table."""
    run = _tracker_run(spark, source_dir, as_of)
    run.store_extracts(as_of)
    run.store_scorecard(as_of)
    return run.store_digest(as_of).drop("worker_id", "team_id")


def daily_run(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DATE) -> DataFrame:
    """The day's whole run from one date; per recipient and team, the scorecard in short and what the team's extract holds."""
    run = ReportRun(spark, source_dir)
    run.ensure_plan(day)
    return run.daily_run(day)


def team_year_standing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collections and targets of every team and month, with the year's totals so far."""
    return standing.team_year_standing(_tables(spark, source_dir))


def cash_forecast(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per team and week, the open monthly fees that can be expected then."""
    return expected_cash.cash_forecast(_tables(spark, source_dir), as_of)


def scorecard_reconciliation(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The month's receipts by whether the scorecard counts them, and why not."""
    return ReportRun(spark, source_dir).reconcile(as_of)


def late_receipt_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per paid month and customer, the late-booked amounts a month-end tracker missed."""
    return receipts.late_receipt_totals(_tables(spark, source_dir).receipts)


def unapplied_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commented feedback rows whose customer name is ambiguous or unmatched, with their file."""
    t = _tables(spark, source_dir)
    return notebook.unapplied_feedback(t.feedback, t.accounts)
