"""Ages of overdue fees, on rows made up for the test."""

import datetime as dt
from decimal import Decimal

from ledgerflow.operators import billing


def test_ages_and_the_part_outside_the_plan(spark):
    accounts = spark.createDataFrame([(1, 7, 2), (2, None, 3)], "customer_id long, team_id int, status int")
    start = dt.datetime(2015, 1, 1)
    agreements = spark.createDataFrame(
        [(10, 1, start, True, False, 0), (11, 1, start + dt.timedelta(1), False, False, 0), (20, 2, start, False, False, 0), (30, 3, None, False, None, 0)],
        "agreement_id long, customer_id long, started_at timestamp_ntz, finished boolean, eom_terms boolean, credit_days int",
    )
    as_of = dt.datetime(2016, 8, 15)
    # Billed `age + 1` days before the day of the report, so due `age` days before it; age 0 is not overdue yet.
    lines = [(11, 0, 1), (11, 1, 2), (11, 30, 4), (11, 31, 8), (10, 60, 16), (10, 61, 32), (11, 90, 64), (11, 91, 128), (20, 5, 256), (30, 400, 512)]
    instalments = spark.createDataFrame(
        [(i, a, 1, Decimal(amount), Decimal(0), as_of - dt.timedelta(age + 1), None) for i, (a, age, amount) in enumerate(lines)],
        "instalment_id long, agreement_id long, seq_no int, amount decimal(18,4), paid decimal(18,4), billed_at timestamp_ntz, paid_at timestamp_ntz",
    )
    found = billing.debt_aging(accounts, agreements, instalments, as_of.date()).orderBy("customer_id").collect()
    assert [tuple(row) for row in found] == [
        (1, 7, 7, 6, 24, 96, 128, 254, 48),
        (2, None, 1, 256, 0, 0, 0, 256, 256),
        (3, None, 1, 0, 0, 0, 512, 512, 512),
    ]
