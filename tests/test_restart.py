"""Restart behaviour: the run log sink equals the batch log for any split and
order of the feed, and a failed daily run resumes with only unfinished jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimsmith.operators import runlog
from dimsmith.plans import dimensions as dims
from dimsmith.plans.warehouse import Warehouse
from dimsmith.sources.tables import Tables
from dimsmith.streaming.runlog import RunLogSink
from tests.conftest import data_dir
from tests.oracle import rows_of


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=4), seed=st.integers(min_value=0, max_value=10_000))
def test_run_log_any_split_and_order(spark, tmp_path_factory, parts, seed):
    obs = Tables(spark, data_dir("odd")).table("job_obs")
    pieces = obs.withColumn("__p", (F.rand(seed) * parts).cast("int"))
    sink = RunLogSink(spark, str(tmp_path_factory.mktemp("log")))
    order = list(range(parts))
    if seed % 2:
        order.reverse()
    for batch_id, p in enumerate(order):
        sink(pieces.where(F.col("__p") == p).drop("__p"), batch_id)
    sink(pieces.where(F.col("__p") == order[0]).drop("__p"), 0)
    assert rows_of(sink.table.current()) == rows_of(runlog.upsert_log(None, obs))


def test_failed_job_is_logged_and_rerun_resumes(spark, scratch):
    tables = Tables(spark, data_dir("sf0.001"))
    d = tables.snap_dates()[0]
    calls = {"n": 0}

    def flaky(t, day):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("source not ready")
        return dims.conform_pd(t, day)

    jobs = {"ou_dim": dims.FAMILY_A["ou_dim"], "pd_dim": dims.DimensionJob(dims.PD_DIM, flaky)}
    wh = Warehouse(spark, tables, scratch, jobs)
    with pytest.raises(RuntimeError):
        wh.run_day(d, layouts=())
    log = {r.job_nm: r.state for r in runlog.upsert_log(None, wh.job_observations()).collect()}
    assert log == {"ld_ou_dim": "SUCCEEDED", "ld_pd_dim": "FAILED"}
    ou_loads = len(wh.loaded_dates("ou_dim"))
    wh.run_day(d, layouts=())
    assert len(wh.loaded_dates("ou_dim")) == ou_loads
    assert wh.loaded_dates("pd_dim") == [d.isoformat()]
    log = {r.job_nm: r.state for r in runlog.upsert_log(None, wh.job_observations()).collect()}
    assert log == {"ld_ou_dim": "SUCCEEDED", "ld_pd_dim": "SUCCEEDED"}


def test_back_dated_load_is_refused(spark, scratch):
    tables = Tables(spark, data_dir("sf0.001"))
    days = tables.snap_dates()
    wh = Warehouse(spark, tables, scratch, {"ccy_dim": dims.FAMILY_A["ccy_dim"]})
    wh.load_dimension("ccy_dim", days[1])
    with pytest.raises(ValueError):
        wh.load_dimension("ccy_dim", days[0])
    assert wh.loaded_dates("ccy_dim") == [days[1].isoformat()]
    assert isinstance(days[0], dt.date)


def test_warehouse_over_curated_tables(spark, scratch):
    """Landed extracts (partitioned by date) feed the same warehouse."""
    from dimsmith.plans import jobs
    from dimsmith.sources.landing import land_snapshots
    from dimsmith.sources.schemas import EXTRACTS

    raw = Tables(spark, data_dir("sf0.001"))
    curated_root = f"{scratch}/curated"
    land_snapshots(raw, curated_root)

    curated = Tables(spark, data_dir("sf0.001"), overrides={n: f"{curated_root}/{n}" for n in EXTRACTS})
    wh = Warehouse(spark, curated, f"{scratch}/wh").backfill()
    ref = jobs.warehouse(spark, data_dir("sf0.001"))
    for name in ("cst_dim", "ac_ar_dim"):
        assert rows_of(wh.dimension(name)) == rows_of(ref.dimension(name))
    assert rows_of(wh.fact()) == rows_of(ref.fact())


def test_daily_batch_run_logs_every_job(spark):
    from dimsmith.plans import jobs

    log = jobs.daily_batch_run(spark, data_dir("sf0.001")).collect()
    names = {f"ld_{n}" for n in dims.FAMILY_A} | {"ld_balance_fact"}
    assert {r.job_nm for r in log} == names
    assert all(r.state == "SUCCEEDED" and r.status_code == 1 and r.end_time >= r.start_time for r in log)
    assert len({r.etl_dt for r in log}) == 1


def test_rerun_of_loaded_date_writes_no_version(spark, scratch):
    tables = Tables(spark, data_dir("sf0.001"))
    days = tables.snap_dates()
    wh = Warehouse(spark, tables, scratch, {"cst_dim": dims.FAMILY_A["cst_dim"]})
    for d in days[:2]:
        wh.load_dimension("cst_dim", d)
    before = wh.loaded_dates("cst_dim")
    snapshot = rows_of(wh.dimension("cst_dim"))
    wh.load_dimension("cst_dim", days[1])
    assert wh.loaded_dates("cst_dim") == before
    assert rows_of(wh.dimension("cst_dim")) == snapshot


def test_command_line_run_day_and_resume(spark, scratch):
    from dimsmith.cli import main

    src = data_dir("sf0.001")
    day = Tables(spark, src).snap_dates()[0]
    main(["run-day", "--source", src, "--root", f"{scratch}/wh", "--date", day.isoformat()])
    wh = Warehouse(spark, Tables(spark, src), f"{scratch}/wh")
    assert wh.fact().where(F.col("rpt_dt_dim_id") == day.year * 10000 + day.month * 100 + day.day).count() > 0
    runs = wh.job_observations().count()
    main(["run-day", "--source", src, "--root", f"{scratch}/wh", "--date", day.isoformat()])
    assert Warehouse(spark, Tables(spark, src), f"{scratch}/wh").job_observations().count() == runs
    last = Tables(spark, src).snap_dates()[-1]
    main(["restate", "--source", src, "--root", f"{scratch}/wh", "--date", last.isoformat()])
    assert Warehouse(spark, Tables(spark, src), f"{scratch}/wh").fact().select("rpt_dt_dim_id").distinct().count() == 2


def test_surrogate_collision_blocks(spark, scratch):
    from dimsmith.sources.sinks import VersionedTable

    tables = Tables(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, tables, scratch, {"ccy_dim": dims.FAMILY_A["ccy_dim"]})
    wh.verify_surrogate_keys()
    table = VersionedTable(spark, f"{scratch}/dims", "ccy_dim", dims.CCY_DIM.ddl())
    clash = spark.createDataFrame(
        [(1, "a", "A", None, dt.date(2022, 1, 1), dt.date(9999, 12, 31)), (1, "b", "B", None, dt.date(2022, 1, 1), dt.date(9999, 12, 31))],
        dims.CCY_DIM.ddl(),
    )
    table.commit(clash, "2022-01-01")
    with pytest.raises(ValueError, match="surrogate"):
        Warehouse(spark, tables, scratch, {"ccy_dim": dims.FAMILY_A["ccy_dim"]}).verify_surrogate_keys()
