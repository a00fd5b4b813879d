"""Approximate queries against exact answers, sample laws, landing and source
quality against DuckDB statements."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimsmith.plans import jobs, report_jobs
from dimsmith.plans.quality import heavy_hitters
from dimsmith.plans.reference_sql import load
from dimsmith.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same, sql_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_heavy_arrangements_bounds(spark, scale):
    src = data_dir(scale)
    got = {r.ar_id: r.approx_share for r in report_jobs.approx_heavy_arrangements(spark, src).collect()}
    lines = Tables(spark, src).table("ar_tvr_smy")
    n = lines.count()
    exact = {r.ar_id: r["count"] / n for r in lines.groupBy("ar_id").count().collect()}
    assert all(ar in got for ar, s in exact.items() if s >= 0.01)
    assert all(exact[ar] >= 0.005 for ar in got)
    assert all(abs(got[ar] - exact[ar]) <= 0.002 for ar in got)


def test_heavy_hitters_with_small_partitions_and_many_keys(spark):
    # Made-up keys: one key holds a third of the rows, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"k{i % 3000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r.k: r.approx_share for r in heavy_hitters(df, "k", k=1000).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 1 / 3) <= 0.002


def test_holders_by_unit_within_five_percent(spark, small_dir):
    got = {(r.snap_dt, r.ou_id): r.approx_holders for r in report_jobs.approx_holders_by_unit(spark, small_dir).collect()}
    exact = sql_rows(
        small_dir,
        """
        with a as (select distinct ar_id, snap_dt from ar),
        u as (select a.snap_dt, a.ar_id, l.ip_id as ou_id from a join arx_ip_rltnp l on l.ar_id = a.ar_id
              and l.arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_OU') and l.eff_dt <= a.snap_dt and a.snap_dt < l.end_dt),
        h as (select a.snap_dt, a.ar_id, l.ip_id from a join arx_ip_rltnp l on l.ar_id = a.ar_id
              and l.arx_ip_rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST') and l.eff_dt <= a.snap_dt and a.snap_dt < l.end_dt
              and l.ip_id is not null)
        select u.snap_dt, u.ou_id, count(distinct h.ip_id) as n from u join h on h.ar_id = u.ar_id and h.snap_dt = u.snap_dt
        group by 1, 2
        """,
    )
    want = {(d, o): n for (d, o, n) in exact}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_balance_quantiles_rank_error(spark, small_dir):
    lines = Tables(spark, small_dir).table("ar_tvr_smy")
    got = {r.snap_dt: r for r in report_jobs.approx_balance_quantiles(spark, small_dir).collect()}
    values = {}
    for r in lines.where(F.col("cls_bal_lcy").isNotNull()).select("snap_dt", F.col("cls_bal_lcy").cast("double").alias("v")).collect():
        values.setdefault(r.snap_dt, []).append(r.v)
    assert set(got) == set(values)
    for d, vs in values.items():
        assert got[d].lines == len(vs)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[d][col]
            le = sum(x <= v for x in vs) / len(vs)
            lt = sum(x < v for x in vs) / len(vs)
            assert lt - 0.01 <= q <= le + 0.01


def test_audit_sample_laws(spark, small_dir):
    fact = jobs.backfill_warehouse(spark, small_dir)
    sample = jobs.audit_sample_fact(spark, small_dir)
    again = jobs.audit_sample_fact(spark, small_dir)
    have = Counter(tuple(r) for r in fact.collect())
    drawn = Counter(tuple(r) for r in sample.collect())
    assert all(drawn[k] <= have[k] for k in drawn)
    sizes = Counter((r.rpt_dt_dim_id, r.ou_dim_id) for r in fact.collect())
    got = Counter((r.rpt_dt_dim_id, r.ou_dim_id) for r in sample.collect())
    assert all(got[g] == min(5, n) for g, n in sizes.items())
    assert drawn == Counter(tuple(r) for r in again.collect())


def test_land_snapshots(spark, small_dir):
    assert_same(report_jobs.land_snapshots(spark, small_dir), small_dir, load("land_snapshots"))


def test_source_quality(spark, small_dir):
    assert_same(report_jobs.source_quality_report(spark, small_dir), small_dir, load("source_quality_report"))
