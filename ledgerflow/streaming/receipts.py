"""Paid totals kept current while receipts arrive as a stream.

Receipts are booked continuously, and some are booked weeks after the day
they were paid. This stream keeps, for one report month, each customer's
paid totals up to date as receipt files land: every arriving row paid in the
month counts, however late it is booked.

State is one running sum per customer (bounded by the number of customers,
not by the number of receipts). Each micro-batch writes only the customers
it changed, under its own batch id, into an append-only change table; a
replayed batch after a restart rewrites its own folder, so nothing is lost
or counted twice. The current totals are the latest change per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.money import round_units
from ledgerflow.functions.periods import in_month
from ledgerflow.schemas import SOURCE_SCHEMAS


def paid_totals_stream(
    spark: SparkSession,
    receipts_folder: str,
    as_of: dt.date,
    files_per_batch: int = 1000,
) -> DataFrame:
    """A streaming per-customer running total of the month's receipts."""
    arriving = (
        spark.readStream.schema(SOURCE_SCHEMAS["receipts"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(receipts_folder)
    )
    return (
        arriving.where(in_month(F.col("paid_at"), as_of))
        .groupBy("customer_id")
        .agg(
            F.sum("team_fee").alias("team_fee_sum"),
            F.sum("collection_fee").alias("collection_fee_sum"),
            F.count(F.lit(1)).alias("receipts"),
        )
    )


#: The change table, also readable while no batch has written to it.
CHANGES = "customer_id long, team_fee_sum decimal(28,4), collection_fee_sum decimal(28,4), receipts long, batch_id long"


def _changes_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    return write


def start_paid_totals(
    spark: SparkSession,
    receipts_folder: str,
    table_path: str,
    checkpoint_path: str,
    as_of: dt.date,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint_path``) the paid-totals stream."""
    writer = (
        paid_totals_stream(spark, receipts_folder, as_of, files_per_batch)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_changes_writer(table_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_paid_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest totals per customer from the change table, in whole units."""
    changes = spark.read.schema(CHANGES).parquet(table_path)
    latest = changes.groupBy("customer_id").agg(
        F.max_by(F.struct("team_fee_sum", "collection_fee_sum", "receipts"), "batch_id").alias("t")
    )
    return latest.select(
        "customer_id",
        round_units(F.col("t.team_fee_sum")).alias("paid_team"),
        round_units(F.col("t.collection_fee_sum")).alias("paid_collection"),
        F.col("t.receipts").alias("receipts"),
    )
