"""Plans that staff edit, extracts that they comment on, and runs that break off or are repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.plan import stored_forecast
from ledgerflow.plans import jobs
from ledgerflow.plans.reports import ACTIVE, DIGEST, EXTRACTS, LEFT_OUT, PLAN, SCORECARD, TRACKER, ReportRun
from ledgerflow.sources.exports import read_sheets
from ledgerflow.sources.feedback import feedback_ingest, returned_rows
from ledgerflow.sources.snapshots import read_report, store_with_totals

DAY = dt.date(2016, 8, 15)


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    report_run = ReportRun(spark, small_dir, store=str(tmp_path_factory.mktemp("store")))
    report_run.store_plan(DAY)
    return report_run


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_run_that_breaks_off_leaves_the_old_report(spark, tmp_path):
    old = spark.createDataFrame([("detail", 1)], "row_kind string, fee long")
    new = spark.createDataFrame([("detail", 2)], "row_kind string, fee long")

    def no_totals(details):
        raise RuntimeError("out of luck")

    store_with_totals(spark, old, lambda d: d.where("false"), str(tmp_path), "plan", "2016-08", "active")
    with pytest.raises(RuntimeError):
        store_with_totals(spark, new, no_totals, str(tmp_path), "plan", "2016-08", "active")
    assert [r.fee for r in read_report(spark, str(tmp_path), "plan", "2016-08", "active").collect()] == [1]
    with pytest.raises(FileNotFoundError):
        read_report(spark, str(tmp_path), "plan", "2016-09")


def test_a_blank_forecast_is_recomputed(spark):
    terms = "is_legal boolean, overdue_count long, fee long, bonus_due long, special_due long, overdue_amount long, bonus_accrual decimal(18,4), forecast_total decimal(18,4)"
    edits = [
        (False, 0, 100, 10, None, 5, None, None),
        (False, 4, 100, 10, 1, 5, None, None),
        (True, 0, 100, 10, 1, 5, None, None),
        (None, None, None, None, None, None, None, None),
    ]
    got = spark.createDataFrame(edits, terms).select(stored_forecast()).collect()
    assert [r[0] for r in got] == [115, 16, 0, 0]


def test_the_days_run_names_extracts_that_exist(spark, run):
    plan = rows(run.stored(PLAN, DAY, ACTIVE))
    first = run.daily_run(DAY).collect()
    stored = {report: rows(run.stored(report, DAY)) for report in (TRACKER, EXTRACTS, SCORECARD, DIGEST)}
    for r in first:
        extract = run.stored(EXTRACTS, DAY).where((F.col("extract_name") == r.extract_name) & (F.col("row_kind") == "detail"))
        assert extract.count() == r.positive_customers + r.negative_customers
        assert (r.extract_name is None) == (r.positive_customers + r.negative_customers == 0)
    assert first and sorted(map(str, run.daily_run(DAY).collect())) == sorted(map(str, first))
    assert stored == {report: rows(run.stored(report, DAY)) for report in stored}
    assert plan == rows(run.stored(PLAN, DAY, ACTIVE))


def test_sheets_come_back_as_they_were_sent(spark, run, tmp_path):
    run.store_tracker(DAY)
    run.store_extracts(DAY)
    run.send_sheets(DAY, f"{tmp_path}/sent")
    sent = read_sheets(spark, f"{tmp_path}/sent")
    extracts = run.stored(EXTRACTS, DAY)
    blank_as_null = [F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in sent.dtypes]
    assert sent.count() == extracts.count() and rows(sent) == rows(extracts.select(*blank_as_null))


def test_comments_reach_only_the_customer_that_they_name(spark, tmp_path):
    """The customers and comments are made up for the test."""
    follow_ups = "customer_id long, follow_up_at timestamp_ntz, expected_collection decimal(18,4), expected_team decimal(18,4), notes string"
    at = dt.datetime(2016, 7, 1, 9, 30)
    data = [(1, at, None, None, "a"), (1, None, None, None, None), (2, at, None, None, "namesake")]
    spark.createDataFrame(data, follow_ups).write.parquet(f"{tmp_path}/follow_ups.parquet")
    comment = 'said "later",\r\n  then hung up '
    sheet = read_sheets(spark, str(tmp_path)).schema
    blank = dict.fromkeys(sheet.names)
    returned = [
        blank | {"row_kind": "detail", "customer_id": 1, "customer_name": "Doe", "worker_comment": comment},
        blank | {"row_kind": "detail", "customer_id": 2, "customer_name": "Doe"},
        blank | {"row_kind": "team_total", "worker_comment": "not about a customer"},
    ]
    writer = spark.createDataFrame([tuple(r.values()) for r in returned], sheet).write.option("header", True).option("escape", '"')
    writer.option("ignoreTrailingWhiteSpace", False).option("ignoreLeadingWhiteSpace", False).csv(f"{tmp_path}/returned")
    run = ReportRun(spark, str(tmp_path), store=f"{tmp_path}/store")
    got = run.write_back_sheets(f"{tmp_path}/returned", dt.date(2016, 8, 20), "one", "Ann", "Bo")
    line = f"\n20/08/2016 - Ann : {comment}"
    assert sorted((r.customer_id, r.follow_up_at, r.notes) for r in got.where("follow_up_at is not null").collect()) == [(1, at, "a" + line), (2, at, "namesake")]
    assert [r.notes for r in got.where("follow_up_at is null").collect()] == [line]


def test_standing_agrees_with_the_scorecards(spark, small_dir, run):
    standing = jobs.team_year_standing(spark, small_dir)
    for day, card in ((DAY, jobs.team_scorecard), (jobs.PAST_MONTH_DATE, jobs.past_month_scorecard)):
        month = standing.where(F.col("month") == F.lit(day.replace(day=1))).select("team_id", "collected")
        assert rows(month) == rows(card(spark, small_dir).where("row_kind = 'team'").select("team_id", "collected"))


def test_reconciliation_adds_up(spark, small_dir, run):
    found = {r.outcome: r for r in run.reconcile(DAY).collect()}
    card = jobs.team_scorecard(spark, small_dir)
    assert sum(r.receipts for r in found.values()) == jobs.month_receipts(spark, small_dir).count()
    assert found["scored"].reported_team == card.where("row_kind = 'team'").agg(F.sum("collected")).head()[0]
    assert found["scored"].reported_collection == card.where("row_kind = 'collections'").head()["collected"]
    left_out = run.stored(LEFT_OUT, DAY).groupBy("outcome").count().collect()
    assert {r["outcome"]: r["count"] for r in left_out} == {k: r.customers for k, r in found.items() if k != "scored"}


def test_a_bad_row_stops_no_file(spark, tmp_path):
    """The returned rows are made up for the test."""
    header = "row_id,customer_name,worker,worker_comment,manager,manager_comment,action_date\n"
    (tmp_path / "one.csv").write_text(header + '1,Doe,Ann,"called, twice",,,2016-02-30\n2,Doe,Ann,paid,,,2016-09-01\n')
    (tmp_path / "two.csv").write_text(header + "x3,Roe,Ann,paid,,,\n4,Roe,,,Bo,ask again,\n")
    rows = returned_rows(spark, str(tmp_path)).collect()
    assert {(r.source_file, r.bad_value) for r in rows if r.bad_value} == {("one.csv", "2016-02-30"), ("two.csv", "x3")}
    good = {r.row_id: r.action_date for r in feedback_ingest(spark, str(tmp_path)).collect()}
    assert good == {2: dt.date(2016, 9, 1), 4: None}
