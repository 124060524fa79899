"""Past months: overdue balances, unbilled fees, late payments and the plans' accuracy."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.money import round_units
from ledgerflow.functions.periods import local_time
from ledgerflow.operators import accuracy, billing, contacts
from ledgerflow.operators.accounts import active_customers
from ledgerflow.operators.plan import monthly_plan_details
from ledgerflow.plans import jobs
from ledgerflow.schemas import SOURCE_SCHEMAS
from ledgerflow.sources import tables
from ledgerflow.sources.tables import Tables


def test_dates_that_count_as_contacts(spark):
    # A note log made up for the test, with dates that don't exist.
    log = "01/02/16 called 30/02/2016 31-12-2015 mail 05/06/216 x 01/02/2016 again"
    rows = spark.createDataFrame([(1, log), (1, None), (2, "")], "customer_id long, notes string")
    assert {r.day for r in contacts.contact_days(rows).collect()} == {dt.date(2016, 2, 1), dt.date(2015, 12, 31)}


def test_late_risk_ranks_lines_and_ignores_later_payments(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.late_payment_risk(spark, folder).toPandas()
    assert rows.late_risk.between(0, 1).all() and rows.instalment_id.is_unique
    known = rows[rows.outcome != "open"]
    late = known.outcome == "late"
    ranks = known.late_risk.rank()
    pairs = late.sum() * (~late).sum()
    assert (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / pairs > 0.75
    assert ((known.late_risk - late) ** 2).mean() < late.mean() * (1 - late.mean())

    t = Tables(spark, folder)
    since = F.coalesce(F.col("paid_at") >= local_time(jobs.LEARNED_UNTIL), F.lit(False))
    undone = t.instalments.withColumns({"paid": F.when(since, 0).otherwise(F.col("paid")).cast("decimal(18,4)"), "paid_at": F.when(~since, F.col("paid_at"))})
    before = jobs.late_risk.late_payment_risk(t.agreements, undone, jobs.LEARNED_UNTIL, jobs.REPORT_DATE).toPandas()
    both = rows.merge(before, on="instalment_id")
    assert len(both) and (abs(both.late_risk_x - both.late_risk_y) < 1e-9).all()


@pytest.mark.parametrize("month", [dt.date(2013, 1, 1), dt.date(2015, 3, 1), dt.date(2016, 7, 1)])
def test_past_forecasts_are_those_of_the_plan(spark, odd_dir, month):
    """The plan itself, run over the billing lines as they stood on the 15th, gives the same forecasts."""
    t = Tables(spark, odd_dir)
    day = month.replace(day=15)
    since = F.coalesce(F.col("paid_at") >= local_time(day), F.lit(False))
    stood = t.instalments.where(F.col("billed_at").isNull() | (F.col("billed_at") < local_time(day))).withColumns(
        {"paid": F.when(since, 0).otherwise(F.col("paid")), "paid_at": F.when(~since, F.col("paid_at"))}
    )
    then = Tables.from_frames(spark, **{name: getattr(t, name) for name in SOURCE_SCHEMAS} | {"instalments": stood})
    later = t.agreements.join(active_customers(t.accounts, t.agreements), ["agreement_id", "customer_id"]).where(F.col("started_at") >= local_time(day))
    plan = monthly_plan_details(then, day).join(later, "customer_id", "left_anti").select("customer_id", round_units(F.col("forecast_total")))
    found = accuracy.past_forecasts(t, dt.date(2013, 1, 1), dt.date(2016, 7, 1)).where(F.col("month") == month).select("customer_id", "forecast")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plan.collect()))


def test_accuracy_adds_up(spark, odd_dir):
    rows = jobs.forecast_accuracy(spark, odd_dir).collect()
    assert rows and all(r.forecast - r.paid_team == r.shortfall - r.excess for r in rows)
    paid = jobs.monthly_receipts(spark, odd_dir, dt.date(2016, 7, 1)).join(jobs.active_customers(spark, odd_dir), "customer_id")
    started = Tables(spark, odd_dir).agreements.where(F.coalesce(F.col("started_at") < local_time(dt.date(2016, 7, 15)), F.lit(True)))
    expected = paid.join(started, "agreement_id", "left_semi").agg(F.sum("paid_team")).first()[0]
    assert sum(r.paid_team for r in rows if r.month == dt.date(2016, 7, 1)) == expected


@pytest.mark.parametrize("job", ["forecast_accuracy", "follow_up_results"])
def test_more_rows_go_to_more_tasks(spark, monkeypatch, capsys, job):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    t = {name: spark.createDataFrame([(None,) * len(schema)] * 400, schema) for name, schema in SOURCE_SCHEMAS.items()}
    if job == "forecast_accuracy":
        rows = accuracy.forecast_accuracy(Tables.from_frames(spark, **t), dt.date(2016, 1, 1), dt.date(2016, 2, 1))
    else:
        rows = contacts.follow_up_results(t["follow_ups"], t["accounts"], t["receipts"])
    rows.explain()
    parts = re.findall(r"hashpartitioning\(\w+#\d+L?, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert parts and all(int(n) > 40 for n in parts)
