"""Report values on a hand-made data set, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerflow.plans import jobs
from worked_example import write_example


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return write_example(spark, str(tmp_path_factory.mktemp("example")))


def by_name(rows):
    return {r.customer_name: r for r in rows if r.row_kind == "detail"}


def test_monthly_plan(spark, example):
    rows = jobs.monthly_plan(spark, example).collect()
    plan = by_name(rows)
    assert set(plan) == {"Acme", "Acme North", "Birch", "Cedar"}
    acme = plan["Acme"]
    assert (acme.fee, acme.bonus_due, acme.special_due, acme.overdue_count, acme.overdue_amount) == (1000, 200, 100, 1, 1000)
    assert acme.remarks == "bonus Q1, R&D fee"
    assert acme.bonus_checkpoint == dt.date(2017, 1, 1) and acme.bonus_accrual == D(1000)
    assert (acme.forecast_base, acme.forecast_extra, acme.forecast_total) == (1000, D(2300), D(3300))
    assert acme.recent_notes == "01/06/16 b 01/07/16 c 01/08/16 d"
    north = plan["Acme North"]
    assert north.is_legal and north.forecast_total == 0 and north.overdue_count == 1
    birch = plan["Birch"]
    assert (birch.overdue_count, birch.overdue_amount, birch.forecast_base) == (4, 2400, 0)
    assert birch.bonus_accrual == 0 and birch.bonus_checkpoint == dt.date(2016, 12, 31)
    assert birch.forecast_total == D(2400) and birch.recent_notes == ""
    cedar = plan["Cedar"]
    assert cedar.fee == 1000 and cedar.kind == "consulting" and cedar.bonus_accrual is None
    totals = {(r.row_kind, r.team): r.forecast_total for r in rows if r.row_kind != "detail"}
    assert totals == {("team_total", "Amber"): D(3300), ("team_total", "Beryl"): D(3400), ("grand_total", None): D(6700)}


def test_churned_plan(spark, example):
    plan = by_name(jobs.churned_plan(spark, example).collect())
    dune = plan["Dune"]
    assert set(plan) == {"Dune"}
    assert (dune.fee, dune.overdue_count, dune.overdue_amount, dune.forecast_base, dune.forecast_total) == (300, 1, 300, 300, D(600))


def test_collection_tracker(spark, example):
    rows = jobs.collection_tracker(spark, example).collect()
    got = {
        r.customer_name: (r.section, r.team, r.fee, r.forecast, r.paid_team, r.remaining, r.paid_collection)
        for r in rows
        if r.row_kind == "detail"
    }
    assert got == {
        "Acme": ("positive", "Amber", 1001, 3300, 1501, 1799, 150),
        "Acme North": ("positive", "Amber", 800, 0, 200, 0, 20),
        "Cedar": ("positive", "Beryl", 1000, 1000, None, 1000, None),
        "Dune": ("positive", "Beryl", 300, None, 250, 0, 25),
        "Birch": ("negative", "Beryl", 600, 2400, -300, 2700, -30),
    }
    grand = {r.section: r.remaining for r in rows if r.row_kind == "grand_total"}
    assert grand == {"positive": 1799 + 1000, "negative": 2700}


def test_team_scorecard(spark, example):
    rows = {(r.row_kind, r.team): r for r in jobs.team_scorecard(spark, example).collect()}
    expected = {
        ("team", "Amber"): (1501, 200, 0, 1701, 100, 1000, 2701, D(3402), D("0.5"), D("0.7939")),
        ("team", "Beryl"): (250, 0, 0, 250, 200, 500, 750, D(1000), D("0.25"), D("0.75")),
        ("team", "Coral"): (0, 0, 0, 0, None, None, 0, D(0), D(0), D(0)),
        ("implementation", None): (1501, 200, 0, 1701, 100, 1000, 2701, D(3402), D("0.5"), D("0.7939")),
        ("collections", None): (175, 20, 0, 195, 300, 1500, 3451, D(4402), D("0.0443"), D("0.7840")),
    }
    assert set(rows) == set(expected)
    for key, values in expected.items():
        r = rows[key]
        got = (
            r.collected_success,
            r.collected_consulting,
            r.collected_project,
            r.collected,
            r.expected_collection,
            r.expected_team,
            r.projected,
            r.target,
            r.attainment,
            r.projected_attainment,
        )
        assert got == values, key


def test_recipient_digest(spark, example):
    rows = jobs.recipient_digest(spark, example).collect()
    got = {(r.email, r.position, r.team, r.collected, r.target, r.projected_attainment) for r in rows}
    assert got == {
        ("wen@example.test", 1, "Amber", "1,701", "3,402", "79%"),
        ("wen@example.test", 2, "Beryl", "250", "1,000", "75%"),
        ("ola@example.test", 1, "Coral", "0", "0", "0%"),
    }
    assert len({r.extract_name for r in rows}) == 3


def test_customer_name_match(spark, example):
    got = {r.row_id: (r.customer_id, r.match_status) for r in jobs.customer_name_match(spark, example).collect()}
    assert got == {
        1: (1, "exact"),
        2: (2, "substring"),
        3: (None, "ambiguous"),
        4: (None, "unmatched"),
        6: (None, "unmatched"),
    }


def test_past_month_scorecard_layout(spark, example):
    card = jobs.past_month_scorecard(spark, example)
    assert card.columns == [
        "row_kind",
        "team_id",
        "team",
        "collected_success",
        "collected_consulting",
        "collected_project",
        "collected",
        "target",
        "attainment",
    ]
    assert card.count() == 5


def write_returned_file(path, rows):
    import csv

    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle)
        writer.writerow(["row_id", "customer_name", "worker", "worker_comment", "manager", "manager_comment", "action_date"])
        writer.writerows(rows)


def test_note_write_back_from_returned_files(spark, example, tmp_path):
    from ledgerflow.plans.reports import ReportRun

    folder = tmp_path / "returned"
    folder.mkdir()
    # Made-up staff comments on returned trackers; a line break inside a comment.
    write_returned_file(folder / "amber.csv", [[1, "Acme", "W", "called\ntwice", "M", "ok", "2016-08-25"], [3, "Acm", "W", "hi", "M", "", ""]])
    write_returned_file(folder / "beryl.csv", [[5, "Birch", "W", "", "M", "", "2016-08-27"], [7, "birch", "W", "late", "M", "", ""]])
    write_returned_file(folder / "notes.txt", [[9, "Acme", "W", "ignored", "M", "", ""]])
    run = ReportRun(spark, example)
    got = {r.customer_id: r for r in run.write_back_notes(str(folder), dt.date(2016, 8, 20), "v1").collect()}
    assert got[1].notes == (
        "01/05/16 a 01/06/16 b 01/07/16 c 01/08/16 d"
        "\n20/08/2016 - W : called\ntwice\n20/08/2016 - M : ok"
    )
    assert got[1].follow_up_at == dt.datetime(2016, 8, 25)
    assert got[3].notes == "no date\n20/08/2016 - W : late"
    assert got[3].follow_up_at == dt.datetime(2016, 8, 25)
    assert got[4].notes is None and set(got) == {1, 3, 4}
    statuses = {r.row_id: r.match_status for r in spark.read.parquet(f"{run.store}/feedback_matches/v1").collect()}
    assert statuses == {1: "exact", 3: "ambiguous", 7: "substring"}
