"""Streaming jobs equal their batch counterparts however the input is split
into micro-batches, across a stop and restart, and when a batch is replayed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.operators import runlog
from dimsmith.plans import jobs
from dimsmith.sources.landing import land_snapshots
from dimsmith.sources.schemas import schema_of
from dimsmith.sources.tables import Tables
from dimsmith.streaming import fact as fact_stream
from dimsmith.streaming import landing
from dimsmith.streaming import runlog as runlog_stream
from tests.conftest import data_dir
from tests.oracle import rows_of

ODD = data_dir("odd")


def _feed(df: DataFrame, folder: str, parts: int, order: str) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order`` (one folder per file, so
    they can be moved into the watched folder one at a time)."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    out = []
    for i in range(1, parts + 1):
        p = f"{folder}/part{i}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(p)
        out.append(p)
    return out


def _arrive(staged: list[str], watched: str) -> None:
    os.makedirs(watched, exist_ok=True)
    for p in staged:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.replace(os.path.join(p, f), os.path.join(watched, f"{os.path.basename(p)}-{f}"))


def _stream(spark, watched: str, name: str):
    return spark.readStream.schema(schema_of(name)).option("maxFilesPerTrigger", 1).parquet(watched)


def test_run_log_stream_with_restart_and_replay(spark, scratch):
    obs = Tables(spark, ODD).table("job_obs")
    staged = _feed(obs, f"{scratch}/staged", 5, "ingested_at")
    watched, root, cp = f"{scratch}/feed", f"{scratch}/log", f"{scratch}/cp"
    _arrive(staged[:2], watched)
    runlog_stream.stream_run_log(_stream(spark, watched, "job_obs"), root, cp).awaitTermination()
    _arrive(staged[2:], watched)
    runlog_stream.stream_run_log(_stream(spark, watched, "job_obs"), root, cp).awaitTermination()
    sink = runlog_stream.RunLogSink(spark, root)
    assert len(sink.table.labels()) == 5
    want = rows_of(runlog.upsert_log(None, obs))
    assert rows_of(sink.table.current()) == want
    # Replaying committed batches changes nothing.
    replay = runlog_stream.RunLogSink(spark, root, cp)
    replay(obs, 3)
    assert len(replay.table.labels()) == 5 and rows_of(replay.table.current()) == want


def test_a_second_checkpoint_adds_its_rows(spark, scratch):
    obs = Tables(spark, ODD).table("job_obs")
    staged = _feed(obs, f"{scratch}/staged", 2, "ingested_at")
    for k, part in enumerate(staged):
        _arrive([part], f"{scratch}/feed{k}")
        stream = lambda: _stream(spark, f"{scratch}/feed{k}", "job_obs")
        runlog_stream.stream_run_log(stream(), f"{scratch}/log", f"{scratch}/log-cp{k}").awaitTermination()
        runlog_stream.stream_state_counts(stream(), f"{scratch}/counts", f"{scratch}/counts-cp{k}").awaitTermination()
    assert rows_of(runlog_stream.RunLogSink(spark, f"{scratch}/log").table.current()) == rows_of(runlog.upsert_log(None, obs))
    assert rows_of(runlog_stream.StateCountsSink(spark, f"{scratch}/counts").table.current()) == rows_of(_state_counts(obs))


def test_late_observation_never_replaces_newer(spark, scratch):
    obs = Tables(spark, ODD).table("job_obs")
    sink = runlog_stream.RunLogSink(spark, f"{scratch}/log")
    newest_first = obs.orderBy(F.desc("observed_at"))
    sink(newest_first, 0)
    sink(obs, 1)
    assert rows_of(sink.table.current()) == rows_of(runlog.upsert_log(None, obs))


def test_batch_status_stream(spark, scratch):
    obs = Tables(spark, ODD).table("job_obs")
    staged = _feed(obs, f"{scratch}/staged", 4, "ingested_at")
    watched, root, cp = f"{scratch}/feed", f"{scratch}/status", f"{scratch}/cp"
    _arrive(staged[:1], watched)
    runlog_stream.stream_batch_status(_stream(spark, watched, "job_obs"), root, cp).awaitTermination()
    _arrive(staged[1:], watched)
    runlog_stream.stream_batch_status(_stream(spark, watched, "job_obs"), root, cp).awaitTermination()
    got = runlog_stream.BatchStatusSink(spark, root).status.current()
    assert rows_of(got) == rows_of(runlog.batch_done(obs).select("etl_dt", "jobs", "finished_jobs", "done"))


def _state_counts(obs: DataFrame) -> DataFrame:
    return obs.dropDuplicates(["obs_id"]).groupBy("job_nm", "state").agg(
        F.count(F.lit(1)).alias("observations"), F.max("observed_at").alias("last_observed_at")
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_state_counts_stream_counts_redeliveries_once(spark, scratch, newest_first):
    obs = Tables(spark, ODD).table("job_obs")
    assert obs.count() > obs.select("obs_id").distinct().count()
    staged = _feed(obs, f"{scratch}/staged", 4, "ingested_at")
    staged = staged[::-1] if newest_first else staged
    watched, root, cp = f"{scratch}/feed", f"{scratch}/counts", f"{scratch}/cp"
    _arrive(staged[:2], watched)
    runlog_stream.stream_state_counts(_stream(spark, watched, "job_obs"), root, cp).awaitTermination()
    _arrive(staged[2:], watched)
    runlog_stream.stream_state_counts(_stream(spark, watched, "job_obs"), root, cp).awaitTermination()
    sink = runlog_stream.StateCountsSink(spark, root, cp)
    sink(obs, 0)
    assert rows_of(sink.table.current()) == rows_of(_state_counts(obs))


def test_fact_stream_equals_backfill(spark, scratch):
    src = data_dir("sf0.001")
    wh = jobs.warehouse(spark, src)
    lines = Tables(spark, src).table("ar_tvr_smy")
    staged = _feed(lines, f"{scratch}/staged", 4, "smy_id")
    watched, out, cp = f"{scratch}/lines", f"{scratch}/fact", f"{scratch}/cp"
    _arrive(staged[:2], watched)
    fact_stream.stream_balance_fact(_stream(spark, watched, "ar_tvr_smy"), wh, out, cp).awaitTermination()
    _arrive(staged[2:], watched)
    fact_stream.stream_balance_fact(_stream(spark, watched, "ar_tvr_smy"), wh, out, cp).awaitTermination()
    assert rows_of(fact_stream.read_fact(spark, out)) == rows_of(wh.fact())
    # A replayed batch rewrites its own rows only (batch 0 read the first file).
    first = sorted(f for f in os.listdir(watched) if f.startswith("part1-"))[0]
    fact_stream.FactSink(wh, out, cp)(spark.read.parquet(f"{watched}/{first}"), 0)
    assert rows_of(fact_stream.read_fact(spark, out)) == rows_of(wh.fact())


def test_landing_stream_equals_batch_landing(spark, scratch):
    t = Tables(spark, ODD)
    batch = land_snapshots(t, f"{scratch}/batch", ["cst", "ar"])
    for name in ["cst", "ar"]:
        raw = t.table(name)
        staged = _feed(raw.unionAll(raw.limit(50)), f"{scratch}/staged/{name}", 3, "snap_dt")
        watched = f"{scratch}/feed/{name}"
        root = f"{scratch}/stream"
        _arrive(staged[:1], watched)
        landing.stream_extract_landing(_stream(spark, watched, name), name, root, f"{scratch}/cp/{name}")[0].awaitTermination()
        _arrive(staged[1:], watched)
        q, sink = landing.stream_extract_landing(_stream(spark, watched, name), name, root, f"{scratch}/cp/{name}")
        q.awaitTermination()
        curated = spark.read.schema(schema_of(name)).parquet(sink.curated)
        assert rows_of(curated) == rows_of(raw.distinct())
        kept = {(r.snap_dt, r.kept_rows, r.keys) for r in sink.summary().collect()}
        want = {(r.snap_dt, r.kept_rows, r.keys) for r in batch.where(F.col("tbl_nm") == name).collect()}
        assert kept == want
        assert all(r.kept_rows == r.keys for r in sink.summary().collect())
