"""A small hand-made data set whose report values are worked out by hand.

Every name, amount and note here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from ledgerflow.schemas import SOURCE_SCHEMAS


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def day(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


ROWS = {
    "teams": [
        (0, "general", None, False),
        (1, "Amber", 1, True),
        (2, "Beryl", 2, False),
        (3, "Coral", 3, True),
    ],
    "codes": [
        ("agreement_kind", 1, "success"),
        ("agreement_kind", 2, "consulting"),
        ("agreement_kind", 3, "project"),
        ("payment_method", 1, "transfer"),
        ("payment_method", 2, "cheque"),
    ],
    "vat_rates": [(1, D("0.18"), day("2012-01-01")), (2, D("0.17"), day("2015-01-01"))],
    "monthly_targets": [
        (2016, 7, D(1), D(1), D(1), D(0), D(0), D(0), D(0), D(0), D(0)),
        (2016, 8, D(3402), D(1000), D(0), D(0), D(0), D(0), D(0), D(0), D(0)),
    ],
    "workers": [
        (1, "Wen", "Ash", "wen@example.test", True, "Amber+Beryl"),
        (2, "Mor", "Bay", None, True, "Amber"),
        (3, "Ola", None, "ola@example.test", None, "Coral+Nowhere"),
    ],
    "accounts": [
        (1, "Acme", 1, 2, None),
        (2, "Acme North", 1, 2, None),
        (3, "Birch", 2, 2, None),
        (4, "Cedar", 2, 2, None),
        (5, "Dune", None, 3, day("2016-07-20")),
        (6, "Elm", 2, 2, None),
        (7, "Fir", 1, 2, None),
    ],
    "agreements": [
        (10, 1, ts("2015-01-01"), 1, 1, D(500), "ILS", True, False, 0, None, None, 12, None, None),
        (11, 1, ts("2016-01-01"), 1, 1, D("1000.50"), "ILS", False, True, 30, ts("2016-01-01"), None, 12, D(200), "10%"),
        (20, 2, ts("2016-02-01"), 2, 1, D(800), "ILS", False, False, 0, None, None, 12, None, None),
        (30, 3, ts("2016-01-01"), 3, 2, D(600), "ILS", False, False, 10, ts("2016-01-01"), ts("2016-12-31"), 12, D(100), "5"),
        (40, 4, ts("2016-03-01"), 2, 2, D(250), "USD", False, False, 30, None, None, 12, None, None),
        (50, 5, ts("2015-06-01"), 1, 1, D(300), "ILS", True, False, 0, None, None, 12, None, None),
        (60, 6, ts("2015-06-01"), 1, 1, D(400), "ILS", True, False, 0, None, None, 12, None, None),
    ],
    "instalments": [
        (1, 11, 1, D(1170), D(1170), ts("2016-01-10"), ts("2016-02-01"), ts("2016-01-20"), D(14040), None),
        (2, 11, 2, D(1170), D(0), ts("2016-06-10"), None, None, None, None),
        (3, 11, 3, D(1170), D(0), ts("2016-07-10"), None, None, None, None),
        (4, 11, 0, D(585), D(351), ts("2016-05-01"), None, None, None, "bonus Q1"),
        (5, 11, 0, D(117), D(0), ts("2016-05-02"), None, None, None, "R&D fee"),
        (6, 11, 0, D(999), D(0), ts("2016-05-03"), None, None, None, None),
        (7, 20, 1, D(936), D(0), ts("2016-07-01"), None, None, None, None),
        (8, 30, 1, D(702), D(117), ts("2016-03-01"), None, None, None, None),
        (9, 30, 2, D(702), D(0), ts("2016-04-01"), None, None, None, None),
        (10, 30, 3, D(702), D(0), ts("2016-05-01"), None, None, None, None),
        (11, 30, 4, D(702), D(0), ts("2016-08-03"), None, None, None, None),
        (12, 30, 5, D(702), D(0), ts("2016-08-04"), None, None, None, None),
        (13, 30, 6, D(702), None, ts("2016-02-01"), None, None, None, None),
        (14, 50, 1, D(351), D(0), ts("2016-06-01"), None, None, None, None),
        (15, 10, 1, D(585), D(0), ts("2015-02-01"), None, None, None, None),
    ],
    "legal_cases": [(2, True, day("2015-01-01")), (2, False, day("2016-01-01")), (3, True, day("2014-01-01"))],
    "receipts": [
        (1, 1, 1, ts("2016-08-02"), ts("2016-08-02"), D("1000.25"), D(100)),
        (2, 1, 1, ts("2016-08-30"), ts("2016-08-30"), D("500.25"), D(50)),
        (3, 1, 1, ts("2016-07-31"), ts("2016-08-01"), D(9999), D(999)),
        (4, 2, 1, ts("2016-08-05"), ts("2016-08-05"), D(200), D(20)),
        (5, 3, 2, ts("2016-08-06"), ts("2016-08-06"), D(-300), D(-30)),
        (6, 5, 1, ts("2016-08-03"), ts("2016-08-03"), D(100), D(10)),
        (7, 5, 2, ts("2016-08-09"), ts("2016-10-01"), D(150), D(15)),
        (8, 6, 2, ts("2016-08-10"), ts("2016-08-10"), D(400), D(40)),
    ],
    "follow_ups": [
        (1, ts("2016-08-20"), D(117), D(1170), "01/05/16 a 01/06/16 b 01/07/16 c 01/08/16 d"),
        (3, ts("2016-08-25"), D(234), D(585), "no date"),
        (4, ts("2016-09-01"), D(999), D(999), None),
    ],
    "feedback": [
        (1, "Acme", "W", "x", "M", "y", day("2016-08-25"), "a.csv"),
        (2, "North", "W", "called", "M", None, None, "a.csv"),
        (3, "Acm", "W", "hello", "M", None, day("2016-08-26"), "a.csv"),
        (4, "Oak", "W", "nobody", "M", None, None, "b.csv"),
        (5, "Birch", "W", None, "M", None, day("2016-08-27"), "b.csv"),
        (6, None, "W", "no name", "M", None, None, "b.csv"),
    ],
}


def write_example(spark: SparkSession, folder: str) -> str:
    """Write the example tables as Parquet files under ``folder``."""
    for table, rows in ROWS.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return folder
