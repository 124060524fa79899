"""Column functions on small edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import money, notes, periods


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "log, expected",
    [
        ("01/08/16 a 02-08-16 b 03/08/2016 c 04/08/16 d", "02-08-16 b 03/08/2016 c 04/08/16 d"),
        ("pre 01/08/16 a 02/08/16 b", "01/08/16 a 02/08/16 b"),
        ("2016-08-01 x", "16-08-01 x"),
        ("no date", ""),
        ("", ""),
        (None, ""),
        ("01/08/16 line one\n02/08/16 line two", "01/08/16 line one\n02/08/16 line two"),
    ],
)
def test_recent_notes(spark, log, expected):
    assert one(spark, lambda c: notes.recent_notes(notes.split_note_log(c)), log, "x string") == expected


def test_split_note_log_keeps_each_date_with_its_text(spark):
    got = one(spark, notes.split_note_log, "intro 01/03/00 first 01-04-00 second", "x string")
    assert got == ["01/03/00 first ", "01-04-00 second"]


def test_whole_units(spark):
    df = spark.createDataFrame([(D("2.5"),), (D("-2.5"),), (D("2.7"),), (D("-2.7"),), (None,)], "x decimal(18,4)")
    got = [(r.t, r.r) for r in df.select(money.truncate_units(F.col("x")).alias("t"), money.round_units(F.col("x")).alias("r")).collect()]
    assert got == [(2, 3), (-2, -3), (2, 3), (-2, -3), (None, None)]


def test_credit_deadline(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2016, 2, 10), True, 30),
            (dt.datetime(2016, 8, 3, 10), False, 10),
            (dt.datetime(2016, 8, 3, 10), None, 10),
            (dt.datetime(2016, 8, 3), False, None),
        ],
        "b timestamp_ntz, e boolean, d int",
    )
    got = [r.c for r in df.select(periods.credit_deadline(F.col("b"), F.col("e"), F.col("d")).alias("c")).collect()]
    assert got == [dt.datetime(2016, 3, 31), dt.datetime(2016, 8, 14, 10), dt.datetime(2016, 8, 14, 10), None]


def test_bonus_window_end_clamps_to_month_end(spark):
    df = spark.createDataFrame([(None, dt.datetime(2016, 1, 31), 1)], "t timestamp_ntz, s timestamp_ntz, m int")
    assert df.select(periods.bonus_window_end(F.col("t"), F.col("s"), F.col("m")).alias("w")).first().w == dt.date(2016, 2, 29)


@pytest.mark.parametrize(
    "text, rate",
    [("10%", D(10)), ("10", D(10)), (" 8 %", D(8)), ("12.5", D("12.5")), ("", None), ("%10", None), ("ten", None), (None, None)],
)
def test_parse_percent(spark, text, rate):
    assert one(spark, money.parse_percent, text, "x string") == rate


def test_append_notes_line(spark):
    df = spark.createDataFrame([("old", "W", "x", "M", "y")], "log string, w string, wc string, m string, mc string")
    lines = notes.appended_lines(F.lit(dt.date(2016, 8, 5)), F.col("w"), F.col("wc"), F.col("m"), F.col("mc"))
    assert df.select(F.concat("log", lines).alias("n")).first().n == "old\n05/08/2016 - W : x\n05/08/2016 - M : y"


def test_divide_rounded_is_exact_at_half(spark):
    df = spark.createDataFrame([(D("2.5"), D(10000)), (D("-2.5"), D(10000)), (D(1), D(3)), (D(1), D(0))], "n decimal(18,4), d decimal(18,4)")
    got = [r.q for r in df.select(money.divide_rounded(F.col("n"), 4, F.col("d"), 4, 4).alias("q")).collect()]
    assert got == [D("0.0003"), D("-0.0003"), D("0.3333"), None]


def test_local_currency_fee_only_converts_exact_code(spark):
    df = spark.createDataFrame([(D(10), "USD"), (D(10), "usd"), (None, "USD"), (D(10), None)], "f decimal(18,4), c string")
    got = [r.v for r in df.select(money.local_currency_fee(F.col("f"), F.col("c")).alias("v")).collect()]
    assert got == [D(40), D(10), D(0), D(10)]


def test_display_formats(spark):
    from ledgerflow.functions import formatting

    df = spark.createDataFrame(
        [(1234567, D("0.7939")), (-1234, D("0.0050")), (0, D("1.2345")), (None, None)], "a bigint, r decimal(9,4)"
    )
    got = [
        (row.a, row.p)
        for row in df.select(
            formatting.whole_amount_text(F.col("a")).alias("a"), formatting.percent_text(F.col("r")).alias("p")
        ).collect()
    ]
    assert got == [("1,234,567", "79%"), ("-1,234", "1%"), ("0", "123%"), (None, None)]
    assert formatting.month_label(dt.date(2016, 8, 15)) == "8-2016"
    assert formatting.day_label(dt.date(2016, 8, 5)) == "5-8-2016"


def test_summary_captions(spark):
    from ledgerflow.functions import formatting

    df = spark.createDataFrame([("team_total", "Amber"), ("team_total", None), ("grand_total", None)], "k string, t string")
    got = [r.c for r in df.select(formatting.summary_caption(F.col("k"), F.col("t")).alias("c")).collect()]
    assert got == [formatting.TEAM_TOTAL_CAPTION + "Amber", formatting.TEAM_TOTAL_CAPTION, formatting.GRAND_TOTAL_CAPTION]
