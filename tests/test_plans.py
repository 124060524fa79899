"""Physical plans: filters reach the scan, no Python in the hot path, no
cartesian products; and results that must not depend on partitioning."""

from __future__ import annotations

from ledgerflow.plans import jobs


def formatted(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_receipts_scan(spark, small_dir):
    plan = formatted(jobs.monthly_receipts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(paid_at), GreaterThanOrEqual(paid_at" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = formatted(jobs.monthly_receipts(spark, small_dir))
    assert "entered_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_or_cartesian_nodes(spark, small_dir):
    for query in (jobs.monthly_plan, jobs.collection_tracker, jobs.team_scorecard, jobs.customer_name_match):
        plan = formatted(query(spark, small_dir))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (query.__name__, node)


def test_tracker_totals_add_up(spark, small_dir):
    rows = jobs.collection_tracker(spark, small_dir).collect()
    for section in ("positive", "negative"):
        details = [r for r in rows if r.section == section and r.row_kind == "detail"]
        teams = [r for r in rows if r.section == section and r.row_kind == "team_total"]
        grand = [r for r in rows if r.section == section and r.row_kind == "grand_total"]
        if not details:
            assert not teams and not grand
            continue
        assert len(grand) == 1
        for measure in ("fee", "remaining"):
            assert sum(getattr(r, measure) or 0 for r in details) == getattr(grand[0], measure)
            assert sum(getattr(r, measure) or 0 for r in teams) == getattr(grand[0], measure)
        assert all(r.remaining >= 0 for r in details)
    ids = [r.customer_id for r in rows if r.row_kind == "detail"]
    assert len(ids) == len(set(ids))


def test_plan_does_not_depend_on_partition_count(spark, small_dir):
    first = sorted(map(tuple, jobs.monthly_plan(spark, small_dir).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(map(tuple, jobs.monthly_plan(spark, small_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_report_order_numbers_rows_consecutively(spark, small_dir):
    rows = jobs.report_order(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1].row_kind == "grand_total"


def test_month_boundaries_do_not_depend_on_the_session_time_zone(spark, small_dir):
    before = sorted(map(tuple, jobs.monthly_receipts(spark, small_dir).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        after = sorted(map(tuple, jobs.monthly_receipts(spark, small_dir).collect()))
        overdue = jobs.overdue_debt(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert sorted(map(tuple, overdue)) == sorted(map(tuple, jobs.overdue_debt(spark, small_dir).collect()))


def test_aggregations_stay_hash_based(spark, small_dir):
    for query in (jobs.monthly_receipts, jobs.overdue_debt, jobs.month_payers, jobs.expected_collections):
        plan = formatted(query(spark, small_dir))
        assert "SortAggregate" not in plan, query.__name__
