"""Upkeep of a warehouse: restating dates, reloading corrected balances, erasing
values, expiring old copies, and keys checked before they are published."""

from __future__ import annotations

import glob
import random

import pytest
from pyspark.sql import functions as F

from dimsmith.operators import scd2
from dimsmith.operators.components import connected_groups
from dimsmith.plans import dimensions as dims
from dimsmith.plans import jobs
from dimsmith.plans.monthly import MonthlyBalances
from dimsmith.plans.reference_sql import statement
from dimsmith.plans.warehouse import Warehouse
from dimsmith.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same, rows_of

CUSTOMERS = {"cst_dim": dims.FAMILY_A["cst_dim"]}


@pytest.fixture(scope="module")
def tables(spark) -> Tables:
    return Tables(spark, data_dir("sf0.001"))


def loaded(spark, tables, root, jobs_=CUSTOMERS, days=None) -> Warehouse:
    wh = Warehouse(spark, tables, root, jobs_)
    for d in days or tables.snap_dates():
        for name in jobs_:
            wh.load_dimension(name, d)
    return wh


def test_a_restated_dimension_equals_a_clean_one(spark, tables, scratch):
    days = tables.snap_dates()
    tables.table("cst").where(F.col("snap_dt") != F.lit(days[2])).write.parquet(f"{scratch}/cst")
    wh = loaded(spark, Tables(spark, data_dir("sf0.001"), overrides={"cst": f"{scratch}/cst"}), f"{scratch}/late")
    before, first = wh.published(), rows_of(wh.dimension("cst_dim"))
    clean = rows_of(jobs.warehouse(spark, data_dir("sf0.001")).dimension("cst_dim"))
    assert first != clean
    wh.tables = tables
    wh.restate(days[2], layouts=())
    assert rows_of(wh.dimension("cst_dim")) == clean
    assert rows_of(Warehouse(spark, tables, f"{scratch}/late", CUSTOMERS).dimension("cst_dim", before)) == first


def test_erased_names_are_gone_for_good(spark, tables, scratch):
    wh = loaded(spark, tables, scratch)
    was = {(r.cst_id, r.eff_dt): r for r in wh.dimension("cst_dim").collect()}
    asked = {r.cst_id for r in was.values() if r.cst_nm and r.cst_lc_st_tp in ("CLOSED", "DORMANT")}
    wh.erase("cst_dim", spark.createDataFrame([(i,) for i in [*asked, *asked, "unknown"]], "cst_id string"), ("cst_nm",))
    want = {k: tuple(None if c == "cst_nm" and r.cst_id in asked else r[c] for c in r.asDict()) for k, r in was.items()}
    again = Warehouse(spark, tables, scratch, CUSTOMERS)
    assert asked and {(r.cst_id, r.eff_dt): tuple(r) for r in again.dimension("cst_dim").collect()} == want
    again.load_dimension("cst_dim", tables.snap_dates()[-1])  # names come again with the extract
    assert {(r.cst_id, r.eff_dt): tuple(r) for r in again.dimension("cst_dim").collect()} == want
    for path in glob.glob(f"{scratch}/**/*.parquet", recursive=True):
        stored = spark.read.parquet(path)
        if "cst_nm" in stored.columns:
            assert stored.where(F.col("cst_id").isin(asked) & F.col("cst_nm").isNotNull()).count() == 0, path


def test_loads_go_on_after_expiry(spark, tables, scratch):
    days = tables.snap_dates()
    wh = loaded(spark, tables, scratch, days=days[:3])
    kept = rows_of(wh.dimension("cst_dim"))
    files = wh.expire()
    assert files["cst_dim"][1] < files["cst_dim"][0] and rows_of(wh.dimension("cst_dim")) == kept
    assert wh.expire()["cst_dim"] == (files["cst_dim"][1],) * 2
    for d in days[3:]:
        wh.load_dimension("cst_dim", d)
    assert rows_of(wh.dimension("cst_dim")) == rows_of(jobs.warehouse(spark, data_dir("sf0.001")).dimension("cst_dim"))


def test_a_dimension_loads_from_its_own_extract_alone(spark, tables, scratch):
    tables.table("ou").write.parquet(f"{scratch}/ou.parquet")
    days, whole = tables.snap_dates(), jobs.warehouse(spark, data_dir("sf0.001"))
    assert rows_of(jobs.load_ou_dim(spark, scratch)) == rows_of(whole.dimension("ou_dim"))
    assert rows_of(jobs.load_ou_dim(spark, scratch, days[1])) == rows_of(whole.dimension_after("ou_dim", days[1]))


def test_keys_that_collide_are_not_published(spark, tables, scratch, monkeypatch):
    days, ccy = tables.snap_dates(), {"ccy_dim": dims.FAMILY_A["ccy_dim"]}
    wh = loaded(spark, tables, scratch, ccy, days[:1])
    kept = rows_of(wh.dimension("ccy_dim"))
    taken = wh.dimension("ccy_dim").first().ccy_dim_id
    monkeypatch.setattr(scd2, "surrogate_key", lambda key, eff: F.lit(taken))
    with pytest.raises(ValueError, match=str(taken)):
        for d in days[1:]:
            wh.load_dimension("ccy_dim", d)
    assert rows_of(wh.dimension("ccy_dim")) == kept


def test_counts_of_the_loads_equal_what_is_stored(spark, small_dir):
    costs = {(r.dim_nm, r.load_dt): r for r in jobs.dim_load_cost(spark, small_dir).collect()}
    wh, days = jobs.warehouse(spark, small_dir), Tables(spark, small_dir).snap_dates()
    assert len(costs) == len(days) * len(wh.jobs)
    for name in wh.jobs:
        dim = wh.dimension(name).select("eff_dt", "end_dt").collect()
        for d in days:
            row = costs[name, d]
            assert row.rows_staged == sum(r.eff_dt == d for r in dim)
            assert row.versions_closed == sum(r.end_dt == d for r in dim)
            assert row.open_versions == sum(r.eff_dt <= d < r.end_dt for r in dim)
            assert row.rows_staged <= row.open_rewritten <= row.open_versions


def test_a_failed_reload_keeps_its_date_and_the_others_go_on(spark, tables):
    wh, days = jobs.warehouse(spark, data_dir("sf0.001")), tables.snap_dates()[-2:]
    lines = tables.table("ar_tvr_smy").withColumn("cls_bal_lcy", F.when(F.col("snap_dt") == F.lit(days[0]), F.lit("1e20")).otherwise("1").cast("decimal(38,2)"))
    before = {r.rpt_dt_dim_id: r.lcy for r in wh.fact().groupBy("rpt_dt_dim_id").agg(F.sum("cls_bal_lcy").alias("lcy")).collect()}
    got = {r.reload: r for r in jobs.reload_corrected(wh, days, lines, days).collect()}
    assert got["failed"].bal_lcy == before[got["failed"].rpt_dt_dim_id]
    assert got["replaced"].bal_lcy == got["replaced"].fct_rows > 0


def test_facts_are_only_loaded_for_jobs_that_read_them(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "_BUILT", {})
    monkeypatch.setattr(jobs, "_root", lambda *_: scratch)
    source = data_dir("sf0.001")
    assert jobs.rerun_balance_fact(spark, source).count() > 0
    wh = jobs.warehouse(spark, source, facts=False)
    assert wh.fact().count() == 0 < wh.dimension("cst_dim").count()
    versions = wh.published()["cst_dim"]
    assert jobs.warehouse(spark, source) is wh is jobs.warehouse(spark, source, facts=False)
    assert wh.published()["cst_dim"] == versions
    assert_same(wh.fact(), source, statement("backfill_warehouse"))


def test_months_are_the_same_in_any_order(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    days, want = t.snap_dates(), rows_of(jobs.monthly_balance_fact(spark, small_dir))
    monthly = MonthlyBalances(spark, scratch)
    for d in [days[3], days[0], days[-1], days[0], *days[1:3]]:
        monthly.load([d], t.table("ar_tvr_smy"), t.table("ar"))
    assert rows_of(monthly.fact()) == want


def test_groups_of_long_chains_rings_and_stars(spark, scratch):
    rng = random.Random(2)
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(70)] + [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)]
    links += [("s0", f"s{i}") for i in range(1, 40)] + [("x", "x"), ("y", None), (None, "z")] + links[:5]
    links += [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(45)]
    group = {n: n for link in links for n in link if None not in link and link[0] != link[1]}
    for _ in group:  # the plain way: take over the smallest name until nothing changes
        for a, b in links:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    count = iter(range(1000))

    def store(df):
        path = f"{scratch}/{next(count)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    rng.shuffle(links)
    got = connected_groups(spark.createDataFrame(links, "a string, b string"), store)
    assert sorted((r.node, r.group) for r in got.collect()) == sorted(group.items())
