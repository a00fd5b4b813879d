"""Reports, checks and run-log queries against DuckDB statements."""

from __future__ import annotations

import pytest

from dimsmith.plans import report_jobs, runlog_jobs
from dimsmith.plans.reference_sql import load
from tests.oracle import assert_same

REPORTS = [
    "orphan_balances",
    "unknown_currency_lines",
    "currency_exposure",
    "balance_by_product",
    "customer_balance_daily",
    "top_customers_by_balance",
    "balance_day_over_day",
    "dormant_arrangements",
    "arrangement_roles",
    "cst_primary_unit",
    "joint_accounts",
    "product_mix_by_unit",
    "customers_without_party",
    "code_fanout",
    "parse_customer_dates",
    "relationship_type_catalog",
    "bridge_overlaps",
    "snapshot_diff",
    "lifecycle_transitions",
    "unit_reassignments",
    "connected_exposure",
    "unit_balance_rollforward",
]
RUNLOG = [
    "classify_states",
    "log_launches",
    "upsert_run_log",
    "batch_done",
    "run_state_transitions",
    "job_run_durations",
    "job_failure_summary",
    "batch_completion_time",
    "stuck_runs",
    "late_observations",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report(spark, small_dir, name):
    assert_same(getattr(report_jobs, name)(spark, small_dir), small_dir, load(name))


@pytest.mark.parametrize("name", RUNLOG)
def test_run_log(spark, small_dir, name):
    assert_same(getattr(runlog_jobs, name)(spark, small_dir), small_dir, load(name))
