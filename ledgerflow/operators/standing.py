"""Where each team stands in the year: collections and targets of every month, and their running totals.

One pass over the whole receipt history reduces it to a row per customer and
month, which is judged as the month's tracker would: who counts, in which
section and under which team. What is left is a row per team and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import divide_rounded
from ledgerflow.operators.accounts import code_labels, latest_agreement, reporting_teams
from ledgerflow.operators.receipts import receipt_totals
from ledgerflow.operators.scorecard import monthly_team_targets
from ledgerflow.operators.tracker import POSITIVE, is_tracked, section_of
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schemas import MONEY
from ledgerflow.sources.store import materialize
from ledgerflow.sources.tables import Tables


def monthly_collections(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Team fees that the scorecard counts, per team and month; customers and agreements as they are now.

    Every month with a receipt has a row, if only one without a team: fees that
    don't count are under team NULL, as 0.
    """
    receipts = tables.receipts.where(F.col("paid_at").isNotNull()).withColumn("month", F.to_date(F.trunc("paid_at", "month")))
    latest = latest_agreement(tables.agreements).select("customer_id", "kind_id", "finished")
    kinds = code_labels(tables.codes, "agreement_kind", "kind_id", "kind")
    customers = tables.accounts.select("customer_id", "status", F.col("team_id").alias("own_team")).join(latest, "customer_id", "left").join(kinds, "kind_id", "left")
    rows = receipt_totals(receipts, "customer_id", "month").join(customers, "customer_id", "left")
    counts = is_tracked(policy) & (section_of(F.col("paid_team")) == POSITIVE) & F.col("kind").isin(*policy.reported_kinds)
    team = F.when(counts, F.coalesce("own_team", "receipt_team_id")).alias("team_id")
    return rows.groupBy("month", team).agg(F.sum(F.when(counts, F.col("paid_team"))).alias("collected"))


def team_year_standing(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per reporting team and month with a target row or a receipt: both figures, and their sums since January.

    ``attainment_year`` is 0 unless there is a target.
    """
    collected = materialize(monthly_collections(tables, policy))
    targets = monthly_team_targets(tables.monthly_targets, tables.teams, policy)
    months = tables.monthly_targets.select(F.make_date("year", "month", F.lit(1)).alias("month")).union(collected.select("month")).distinct()
    # The teams are a fixed, short list, which every month gets a copy of.
    teams = reporting_teams(tables.teams, policy).agg(F.collect_list("team_id")).scalar()
    rows = (
        months.select("month", F.explode(teams).alias("team_id"))
        .join(collected, ["month", "team_id"], "left")
        .join(targets, ["month", "team_id"], "left")
        .select("team_id", "month", F.coalesce("collected", F.lit(0).cast("long")).alias("collected"), F.coalesce("target", F.lit(0).cast(MONEY)).alias("target"))
    )
    so_far = Window.partitionBy("team_id", F.year("month")).orderBy("month")
    rows = rows.select("*", F.sum("collected").over(so_far).alias("collected_year"), F.sum("target").over(so_far).cast(MONEY).alias("target_year"))
    share = F.when(F.col("target_year") > 0, divide_rounded(F.col("collected_year"), 0, F.col("target_year"), 4, 4)).otherwise(F.lit(0))
    return rows.withColumn("attainment_year", share.cast(MONEY))
