"""Runnable streaming jobs over a source folder: each watches the raw table's
files, processes everything available, and returns the table it maintains.
Checkpoints and outputs live under the shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from dimsmith.plans.jobs import warehouse
from dimsmith.session import work_dir
from dimsmith.sources.schemas import EXTRACTS
from dimsmith.sources.tables import Tables
from dimsmith.streaming import fact as fact_stream
from dimsmith.streaming import landing
from dimsmith.streaming import runlog as runlog_stream


def _fresh(spark: SparkSession, source_dir: str, purpose: str) -> str:
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{purpose}-{tag}/{uuid.uuid4().hex[:8]}"


def stream_run_log(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run log maintained from the observation feed."""
    root = _fresh(spark, source_dir, "stream-runlog")
    obs = Tables(spark, source_dir).stream("job_obs", max_files_per_trigger)
    runlog_stream.stream_run_log(obs, root, f"{root}/_checkpoint").awaitTermination()
    return runlog_stream.RunLogSink(spark, root).table.current()


def stream_batch_status(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-date batch status maintained from the observation feed."""
    root = _fresh(spark, source_dir, "stream-status")
    obs = Tables(spark, source_dir).stream("job_obs", max_files_per_trigger)
    runlog_stream.stream_batch_status(obs, root, f"{root}/_checkpoint").awaitTermination()
    return runlog_stream.BatchStatusSink(spark, root).status.current()


def stream_state_counts(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Observations per job and state, repeated deliveries removed."""
    root = _fresh(spark, source_dir, "stream-counts")
    obs = Tables(spark, source_dir).stream("job_obs", max_files_per_trigger)
    runlog_stream.stream_state_counts(obs, root, f"{root}/_checkpoint").awaitTermination()
    return runlog_stream.StateCountsSink(spark, root).table.current()


def stream_balance_fact(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Balance fact appended as summary lines arrive, keyed as of each line's date."""
    wh = warehouse(spark, source_dir, facts=False)
    root = _fresh(spark, source_dir, "stream-fact")
    lines = Tables(spark, source_dir).stream("ar_tvr_smy", max_files_per_trigger)
    out = f"{root}/ar_analyis_fct"
    fact_stream.stream_balance_fact(lines, wh, out, f"{root}/_checkpoint").awaitTermination()
    return fact_stream.read_fact(spark, out)


def stream_snapshot_landing(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract files landed into curated tables; returns the landing summary."""
    root = _fresh(spark, source_dir, "stream-landing")
    t = Tables(spark, source_dir)
    started = [
        landing.stream_extract_landing(t.stream(name, max_files_per_trigger), name, root, f"{root}/_checkpoint/{name}")
        for name in EXTRACTS
    ]
    out = None
    for q, sink in started:
        q.awaitTermination()
        part = sink.summary()
        out = part if out is None else out.unionByName(part)
    return out
