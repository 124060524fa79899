"""The report store: periods and sections are replaced alone, totals appended."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.plans.layout import summary_rows
from ledgerflow.sources.snapshots import read_report, store_with_totals, write_report

SCHEMA = "row_kind string, team_id int, team string, customer_id bigint, fee bigint"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def totals(details):
    return summary_rows(details, ["fee"])


def test_rerun_replaces_only_its_section(spark, tmp_path):
    store = str(tmp_path)
    write_report(rows(spark, [("detail", 1, "A", 1, 10)]), store, "plan", "2016-07", "active")
    write_report(rows(spark, [("detail", 1, "A", 2, 20)]), store, "plan", "2016-08", "active")
    write_report(rows(spark, [("detail", 2, "B", 3, 30)]), store, "plan", "2016-08", "churned")
    write_report(rows(spark, [("detail", 1, "A", 4, 40)]), store, "plan", "2016-08", "active")
    got = {(r.period, r.section, r.customer_id) for r in read_report(spark, store, "plan").collect()}
    assert got == {("2016-07", "active", 1), ("2016-08", "active", 4), ("2016-08", "churned", 3)}


def test_empty_rerun_empties_the_section(spark, tmp_path):
    store = str(tmp_path)
    store_with_totals(spark, rows(spark, [("detail", 1, "A", 1, 10)]), totals, store, "plan", "2016-08", "churned")
    assert read_report(spark, store, "plan", "2016-08", "churned").count() == 3
    store_with_totals(spark, rows(spark, []), totals, store, "plan", "2016-08", "churned")
    assert read_report(spark, store, "plan", "2016-08", "churned").count() == 0


def test_totals_are_appended_per_section(spark, tmp_path):
    store = str(tmp_path)
    details = spark.createDataFrame(
        [("positive", "detail", 1, "A", 1, 10), ("positive", "detail", None, None, 2, 5), ("negative", "detail", 1, "A", 3, -7)],
        "section string, row_kind string, team_id int, team string, customer_id bigint, fee bigint",
    )
    store_with_totals(
        spark, details, lambda d: summary_rows(d, ["fee"], section="section"), store, "tracker", "2016-08", by_section=True
    )
    stored = read_report(spark, store, "tracker", "2016-08")
    got = {(r.section, r.row_kind, r.team_id, r.fee) for r in stored.where(F.col("row_kind") != "detail").collect()}
    assert got == {
        ("positive", "team_total", 1, 10),
        ("positive", "team_total", None, 5),
        ("positive", "grand_total", None, 15),
        ("negative", "team_total", 1, -7),
        ("negative", "grand_total", None, -7),
    }
    assert stored.schema["period"].dataType.simpleString() == "string"
