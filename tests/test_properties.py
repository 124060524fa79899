"""Properties checked on many generated inputs at once (one Spark job each)."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from ledgerflow.functions import money, notes
from ledgerflow.policy import DEFAULT_POLICY


def exact_round(n: Decimal, d: Decimal, places: int) -> Decimal:
    q = Fraction(n) / Fraction(d)
    sign = -1 if q < 0 else 1
    scaled = abs(q) * 10**places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return (Decimal(sign * whole) / Decimal(10**places)).quantize(Decimal(1).scaleb(-places))


def test_divide_rounded_matches_exact_fractions(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        n = Decimal(rng.randint(-10**12, 10**12)).scaleb(-4)
        d = Decimal(rng.choice([rng.randint(1, 10**6), rng.randint(1, 99), 11700, 10000])).scaleb(-4)
        rows.append((n, d))
    # Exact halves, where rounding direction matters most.
    rows += [(Decimal("0.0001"), Decimal("2")), (Decimal("-0.0001"), Decimal("2")), (Decimal("2.5"), Decimal("10000"))]
    df = spark.createDataFrame(rows, "n decimal(18,4), d decimal(18,4)")
    got = df.select("n", "d", money.divide_rounded(F.col("n"), 4, F.col("d"), 4, 4).alias("q")).collect()
    for r in got:
        assert r.q == exact_round(r.n, r.d, 4), (r.n, r.d, r.q)


def test_round_units_is_half_away_from_zero(spark):
    values = [Decimal(v).scaleb(-4) for v in range(-30000, 30001, 2500)]
    got = spark.createDataFrame([(v,) for v in values], "x decimal(18,4)").select("x", money.round_units(F.col("x")).alias("r")).collect()
    for r in got:
        assert r.r == int(r.x.quantize(Decimal(1), rounding=ROUND_HALF_UP)), r.x


def python_entries(log: str) -> list[str]:
    marks = [m.start() for m in re.finditer(DEFAULT_POLICY.note_date_pattern, log)]
    return [log[a:b] for a, b in zip(marks, marks[1:] + [len(log)])]


def test_split_note_log_matches_a_left_to_right_scan(spark):
    rng = random.Random(11)
    # Made-up note fragments: dates in the accepted shapes, near misses and text.
    pieces = ["01/02/16", "31-12-2016", "1/2/16", "2016-08-01", "12/12/123", "  ", "\n", "called ", "paid 500", "x", "/", "-", "99"]
    logs = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(800)]
    df = spark.createDataFrame([(log,) for log in logs], "log string")
    got = df.select("log", notes.split_note_log(F.col("log")).alias("e"), notes.recent_notes(notes.split_note_log(F.col("log"))).alias("r")).collect()
    for row in got:
        expected = python_entries(row.log)
        assert row.e == expected, row.log
        assert row.r == "".join(expected[-3:]), row.log
