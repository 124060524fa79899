"""The streaming paid totals: late bookings count, restarts neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from ledgerflow.schemas import SOURCE_SCHEMAS
from ledgerflow.streaming.receipts import current_paid_totals, start_paid_totals

AS_OF = dt.date(2016, 8, 15)


def receipt(rid, customer, paid, entered, fee):
    return (rid, customer, 1, dt.datetime.fromisoformat(paid), dt.datetime.fromisoformat(entered), D(fee), D(fee) / 10)


# Three booking batches, in booking order; all values are made up for the test.
BATCHES = [
    [receipt(1, 7, "2016-08-02", "2016-08-02", "100.5"), receipt(2, 8, "2016-07-30", "2016-08-01", "999")],
    [receipt(3, 7, "2016-08-20", "2016-08-21", "-20.25"), receipt(3, 7, "2016-08-20", "2016-08-21", "-20.25")],
    [receipt(4, 8, "2016-08-31", "2016-11-30", "50"), receipt(5, 9, "2016-09-01", "2016-12-01", "70")],
]


def arrive(spark, folder, batch):
    spark.createDataFrame(batch, SOURCE_SCHEMAS["receipts"]).coalesce(1).write.mode("append").parquet(folder)


def totals(spark, table):
    return {r.customer_id: (r.paid_team, r.paid_collection, r.receipts) for r in current_paid_totals(spark, table).collect()}


EXPECTED = {7: (60, 6, 3), 8: (50, 5, 1)}


def test_stream_counts_every_row_once_across_restarts(spark, tmp_path):
    incoming, table, checkpoint = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ck")
    arrive(spark, incoming, BATCHES[0])
    start_paid_totals(spark, incoming, table, checkpoint, AS_OF).awaitTermination()
    assert totals(spark, table) == {7: (101, 10, 1)}
    for batch in BATCHES[1:]:
        arrive(spark, incoming, batch)
    start_paid_totals(spark, incoming, table, checkpoint, AS_OF).awaitTermination()
    assert totals(spark, table) == EXPECTED


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    incoming, table, checkpoint = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ck")
    for batch in BATCHES:
        arrive(spark, incoming, batch)
    start_paid_totals(spark, incoming, table, checkpoint, AS_OF).awaitTermination()
    assert totals(spark, table) == EXPECTED
    # Lose the record that the last batch finished, as a crash right after
    # its write would: the restart replays that batch.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    start_paid_totals(spark, incoming, table, checkpoint, AS_OF).awaitTermination()
    assert totals(spark, table) == EXPECTED
