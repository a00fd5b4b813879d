"""Warehouse audits and fact reports against DuckDB statements that build the
dimensions and the fact from the raw tables themselves."""

from __future__ import annotations

import os

import pytest

from dimsmith.plans import jobs
from dimsmith.plans.reference_sql import statement
from tests.conftest import data_dir
from tests.oracle import assert_same

QUERIES = [
    "fact_reconciliation",
    "unresolved_fact_keys",
    "balance_by_unit_currency",
    "balance_by_customer_type",
    "replay_dimension_history",
    "surrogate_key_check",
    "vanished_keys",
    "balance_point_in_time",
    "customer_history_timeline",
    "resolve_account_keys",
    "current_versions",
    "dim_as_of",
    "attribute_change_log",
    "load_ccy_dim_dated",
    "load_ou_dim_dated",
    "version_compaction",
    "row_fingerprints",
    "dim_change_set",
    "expire_versions",
    "rerun_dim_load",
    "hash_change_set",
    "fact_skew_profile",
    "customer_profile",
    "monthly_balance_fact",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_statement(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, statement(name))


def test_integrity_check_is_clean(spark, small_dir):
    assert jobs.dim_integrity_check(spark, small_dir).count() == 0


def test_customer_checks_load_customers_only(spark, scratch):
    """They need neither the other dimensions nor the fact, nor their tables."""
    for name in ("cst", "ip", "ipx_ip_rltnp", "ou"):
        os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert jobs.dim_integrity_check(spark, scratch).count() == 0
    assert jobs.customer_history_timeline(spark, scratch).count() > 0
