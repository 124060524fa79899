"""Stored reports are read, not overwritten, and values follow their rules at the edges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.money import parse_percent
from ledgerflow.operators.bonus import accrual_columns
from ledgerflow.operators.receipts import receipt_totals
from ledgerflow.plans import jobs
from ledgerflow.plans.reports import ACTIVE, PLAN, ReportRun
from ledgerflow.sources.snapshots import read_report, write_report


@pytest.fixture()
def own_store(spark, tmp_path):
    spark.conf.set("spark.ledgerflow.store", str(tmp_path))
    yield
    spark.conf.unset("spark.ledgerflow.store")


def test_tracker_uses_the_edited_plan_and_leaves_it(spark, small_dir, own_store):
    run = ReportRun(spark, small_dir)
    june = dt.date(2016, 6, 15)
    run.store_plan(june)
    edited = run.stored(PLAN, june, ACTIVE).withColumn("forecast_total", F.lit(777).cast("long"))
    edited = spark.createDataFrame(edited.collect(), edited.schema)
    write_report(edited.drop("section"), run.store, PLAN, "2016-06", ACTIVE)
    tracker = jobs.past_month_tracker(spark, small_dir, june).where("row_kind = 'detail' and forecast is not null")
    assert {r["forecast"] for r in tracker.select("forecast").collect()} == {777}
    assert {r["forecast_total"] for r in run.stored_plan_details(june).collect()} == {777}


def test_department_runs_for_any_month(spark, small_dir, own_store):
    august = jobs.department_report(spark, small_dir, dt.date(2016, 8, 27)).collect()
    jobs.department_report(spark, small_dir, dt.date(2016, 9, 20))
    run = ReportRun(spark, small_dir)
    assert run.stored_tracker(dt.date(2016, 9, 1)).count() > 0
    assert sorted(map(str, jobs.department_report(spark, small_dir, dt.date(2016, 8, 2)).collect())) == sorted(map(str, august))
    extracts = spark.read.parquet(f"{run.store}/extracts/period=2016-08")
    assert {"is_legal", "worker_comment", "manager_comment"} <= set(extracts.columns)


def test_month_before_a_month_end():
    assert jobs._month_before(dt.date(2016, 7, 31)) == dt.date(2016, 6, 30)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_rerun_removes_sections_it_no_longer_has(spark, tmp_path, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    rows = spark.createDataFrame([(1, "positive"), (2, "negative")], "n int, section string")
    try:
        write_report(rows, str(tmp_path), "t", "2016-08", by_section=True)
        write_report(rows.where("n = 1"), str(tmp_path), "t", "2016-08", by_section=True)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert read_report(spark, str(tmp_path), "t").count() == 1


def test_bonus_is_rounded_once(spark):
    row = (True, dt.date(2016, 1, 1), Decimal("0.0036"), Decimal("0.0059"), Decimal("1.3889"), "1")
    terms = "has_window boolean, window_end date, fees_paid decimal(18,4), savings decimal(18,4), hurdle_pct decimal(9,4), bonus_rate string"
    found = spark.createDataFrame([row], terms).select(*accrual_columns(F.lit(Decimal("0.17")))).head()
    assert found["bonus_accrual"] == Decimal("0.0000")


def test_percent_text_may_hold_any_white_space(spark):
    texts = spark.createDataFrame([("\t10%",), ("8 %\n",), ("%10",)], "t string")
    assert [r[0] for r in texts.select(parse_percent(F.col("t"))).collect()] == [10, 8, None]


def test_latest_receipt_in_a_zone_with_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jerusalem")
    try:
        rows = [(1, 1, 5, "2016-03-25 02:45:00"), (2, 1, 6, "2016-03-25 03:15:00")]
        receipts = spark.createDataFrame(rows, "receipt_id long, customer_id long, team_id int, at string").selectExpr(
            "*", "cast(at as timestamp_ntz) as paid_at", "cast(1 as decimal(18,4)) as team_fee", "cast(1 as decimal(18,4)) as collection_fee"
        )
        assert receipt_totals(receipts).head()["receipt_team_id"] == 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
