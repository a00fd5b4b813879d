"""Plan shapes: no row-at-a-time Python, no cartesian products, filters and
column pruning reach the Parquet scans."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from dimsmith.plans import jobs, report_jobs, runlog_jobs
from dimsmith.plans.fact import balance_fact
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed(df) -> str:
    """The final adaptive plan, after running the query (test data is small)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        report_jobs.customer_balance_daily,
        report_jobs.balance_by_product,
        report_jobs.bridge_overlaps,
        report_jobs.unit_reassignments,
        report_jobs.top_customers_by_balance,
        runlog_jobs.upsert_run_log,
        runlog_jobs.batch_completion_time,
        jobs.fact_reconciliation,
        jobs.balance_point_in_time,
    ],
)
def test_no_python_or_cartesian(spark, fn):
    plan = executed(fn(spark, data_dir("sf0.001")))
    assert not any(f in plan for f in FORBIDDEN), plan


def test_daily_fact_pushes_date_and_type_filters(spark):
    wh = jobs.warehouse(spark, data_dir("sf0.001"))
    d = wh.tables.snap_dates()[-1]
    plan = executed(balance_fact(wh.fact_inputs(), d))
    assert not any(f in plan for f in FORBIDDEN)
    assert f"EqualTo(snap_dt,{d.isoformat()})" in plan
    assert "EqualTo(arx_ip_rltnp_tp_id," in plan and "EqualTo(arx_pd_rltnp_tp_id," in plan
    assert f"LessThanOrEqual(eff_dt,{d.isoformat()})" in plan
    assert "ReadSchema: struct<ar_id:string,ccy_id:string,cls_bal_fcy" in plan
    assert "ip_nm" not in plan and "pd_nm" not in plan


@pytest.fixture
def large_sides(spark):
    """Plans as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, old)


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_fact_shuffles_each_side_once(spark, large_sides):
    """An extract serves its lookup by code as it was dealt for the removal of
    copies, and the key rows are dealt once for the join with the lines."""
    wh = jobs.warehouse(spark, data_dir("sf0.001"))
    plan = planned(balance_fact(wh.fact_inputs(), wh.tables.snap_dates()[-1]))
    assert plan.count("Exchange hashpartitioning") <= 20, plan


def test_links_to_products_and_units_are_not_shuffled_by_target(spark, large_sides):
    """Of the links, only those to customers are; one unit can hold a tenth of them."""
    wh = jobs.warehouse(spark, data_dir("sf0.001"))
    plan = planned(balance_fact(wh.fact_inputs(), wh.tables.snap_dates()[-1]))
    assert len(re.findall(r"Exchange hashpartitioning\(__target#", plan)) == 1, plan


def test_overlaps_read_each_table_once(spark, large_sides):
    plan = planned(report_jobs.bridge_overlaps(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 3, plan


def test_skew_profile_counts_lines_once(spark, large_sides):
    plan = executed(jobs.fact_skew_profile(spark, data_dir("sf0.001"))).partition("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 1, plan


def test_top_k_limits_before_shuffle(spark):
    plan = executed(report_jobs.top_customers_by_balance(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("streamed", [False, True])
def test_lines_of_a_hot_arrangement_are_split(spark, scratch, streamed):
    """The clearing arrangement holds about a tenth of the lines, which come in
    16 files as from many map tasks. With the skew thresholds scaled down to the
    test's size (and broadcasts off, as for large sides), adaptive execution
    splits its partition in the join of the lines with their keys."""
    wh = jobs.warehouse(spark, data_dir("sf0.01"))
    d = wh.tables.snap_dates()[-1]
    wh.tables.table("ar_tvr_smy").repartition(16).write.parquet(f"{scratch}/lines")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.files.openCostInBytes": "128m",  # a task for each file
        # Splitting works on map outputs; keep them apart as many map tasks would.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        lines = spark.read.parquet(f"{scratch}/lines")
        plan = executed(balance_fact(replace(wh.fact_inputs(d), lines=lines), None if streamed else d))
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    joins = re.findall(r"SortMergeJoin\(skew=true\) \[ar_id#\d+[^\]]*\], \[ar_id#\d+[^\]]*\], Inner", plan)
    assert joins, [line for line in plan.splitlines() if "SortMergeJoin" in line]
