"""Whether contacts with customers, as dated in their note logs, are followed by payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schemas import MONEY
from ledgerflow.sources.tables import task_count

#: A payment counts as an answer to a contact for this many days.
ANSWER_DAYS = 30


def mark_date(mark: Column) -> Column:
    """The date a mark stands for: day, month, year. NULL for three-digit years and impossible dates."""
    day, month, year = (F.element_at(F.split(mark, "[/-]"), i) for i in (1, 2, 3))
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).when(F.length(year) == 4, year)
    return F.concat_ws("-", F.coalesce(full_year, F.lit("none")), month, day).try_cast("date")


def contact_days(follow_ups: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every customer's contacts, one row per day, from all of the customer's note logs."""
    marks = F.explode(F.regexp_extract_all("notes", F.lit(f"({policy.note_date_pattern})"), 1))
    return follow_ups.select("customer_id", marks.alias("mark")).select("customer_id", mark_date(F.col("mark")).alias("day")).where("day is not null").distinct()


def follow_up_results(follow_ups: DataFrame, accounts: DataFrame, receipts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per team and month: contacts, how many a payment followed, and fees received after one and otherwise.

    A receipt follows the customer's latest contact up to its own day, for
    ``ANSWER_DAYS`` days. Receipts are first summed per customer and day, so
    the search for that contact sees no more rows than there are days, however
    many receipts a customer has. Customers are dealt to more tasks the more rows
    there are.
    """
    paid = receipts.where("paid_at is not null").select("customer_id", F.to_date("paid_at").alias("day"), "team_fee", F.lit(None).cast("date").alias("contact"))
    contacts = contact_days(follow_ups, policy).select("customer_id", "day", F.lit(None).cast(MONEY).alias("team_fee"), F.col("day").alias("contact"))
    days = paid.union(contacts).groupBy("customer_id", "day").agg(
        F.sum("team_fee").alias("fees"), F.coalesce(F.bool_or(F.col("team_fee") > 0), F.lit(False)).alias("pays"), F.max("contact").alias("contact")
    )
    days = days.repartition(task_count(receipts, follow_ups), "customer_id")
    past = Window.partitionBy("customer_id").orderBy("day")
    latest = F.last("contact", ignorenulls=True).over(past)
    days = days.withColumn("follows", F.when(F.date_diff("day", latest) <= ANSWER_DAYS, latest))
    answered = F.bool_or("pays").over(Window.partitionBy("customer_id", "follows"))
    by_customer = (
        days.withColumn("answered", F.col("contact").isNotNull() & answered)
        .groupBy("customer_id", F.trunc("day", "month").alias("month"))
        .agg(
            F.count("contact").alias("contacts"),
            F.count_if("answered").alias("answered"),
            F.sum(F.when(F.col("follows").isNotNull(), F.col("fees"))).alias("paid_after"),
            F.sum(F.when(F.col("follows").isNull(), F.col("fees"))).alias("paid_otherwise"),
        )
    )
    return by_customer.join(accounts.select("customer_id", "team_id"), "customer_id", "left").groupBy("team_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("contacts", "answered")],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("paid_after", "paid_otherwise")],
    )
