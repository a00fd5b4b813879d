"""The balance fact over every date, the last date's reload, the link layout
and an interrupted rerun, against DuckDB statements of the same rows."""

from __future__ import annotations

from collections import Counter

from dimsmith.plans import jobs
from dimsmith.plans.reference_sql import statement
from tests.oracle import assert_same, rows_of, sql_rows


def test_backfill_fact_matches(spark, small_dir):
    assert_same(jobs.backfill_warehouse(spark, small_dir), small_dir, statement("backfill_warehouse"))


def test_last_date_fact_matches(spark, small_dir):
    assert_same(jobs.load_balance_fact(spark, small_dir), small_dir, statement("load_balance_fact"))


def test_rerun_replaces_each_date_once(spark, small_dir):
    fact = jobs.rerun_balance_fact(spark, small_dir)
    days = sorted(r[0] for r in fact.select("rpt_dt_dim_id").distinct().collect())
    assert len(days) == 2
    want = sql_rows(small_dir, statement("backfill_warehouse"))
    want = Counter({k: v for k, v in want.items() if k[-1] in days})
    assert rows_of(fact) == want
