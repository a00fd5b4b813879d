"""Runnable run-log jobs over a folder holding the job observation feed
(``job_obs``). Jobs that write keep their tables under the shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from dimsmith.operators import runlog
from dimsmith.session import work_dir
from dimsmith.sources.sinks import VersionedTable, read_if_exists
from dimsmith.sources.tables import Tables

LAUNCH_DDL = (
    "job_nm string, etl_dt date, run_id string, status_code int, log_dt date, "
    "start_time timestamp_ntz, end_time timestamp_ntz, state string"
)


def _obs(spark: SparkSession, source_dir: str) -> DataFrame:
    return Tables(spark, source_dir).table("job_obs")


def _fresh(spark: SparkSession, source_dir: str, purpose: str) -> str:
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{purpose}-{tag}/{uuid.uuid4().hex[:8]}"


class RunLog:
    """The run log table: one row per job and business date, each upsert
    committed as a new version of the whole (small) table."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, "etl_log", runlog.LOG_DDL)
        self.launch_path = f"{root.rstrip('/')}/etl_launch_log"
        self.spark = spark

    def current(self) -> DataFrame:
        return self.table.current()

    def upsert(self, observations: DataFrame, label: str) -> DataFrame:
        """Apply observations; rows of a (job, date) are replaced as a unit."""
        cs = self.table.commits()
        prior = self.table.current() if cs else None
        self.table.commit(runlog.upsert_log(prior, observations), label)
        return self.table.current()

    def launches(self) -> DataFrame:
        log = read_if_exists(self.spark, self.launch_path, LAUNCH_DDL)
        return log if log is not None else self.spark.createDataFrame([], LAUNCH_DDL)

    def append_launches(self, observations: DataFrame) -> DataFrame:
        """Append a launch row for each run not logged yet; existing rows are
        never rewritten, so appending the same launches twice adds nothing."""
        new = runlog.log_launches(observations).join(self.launches().select("run_id"), "run_id", "left_anti")
        new.write.mode("append").parquet(self.launch_path)
        return self.launches()


def classify_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status code, logged and finished flags of every observation."""
    return runlog.classify_states(_obs(spark, source_dir))


def log_launches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append one launch row per run to an empty run log and read it back."""
    log = RunLog(spark, _fresh(spark, source_dir, "runlog"))
    return log.append_launches(_obs(spark, source_dir))


def upsert_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every observation to an empty run log and read it back."""
    log = RunLog(spark, _fresh(spark, source_dir, "runlog"))
    return log.upsert(_obs(spark, source_dir), "all")


def batch_done(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business date: jobs, finished jobs, whether the batch is done."""
    return runlog.batch_done(_obs(spark, source_dir))


def run_state_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each observed change of state of every run."""
    return runlog.run_state_transitions(_obs(spark, source_dir))


def job_run_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: finish time, final state and duration."""
    return runlog.job_run_durations(_obs(spark, source_dir))


def job_failure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job: runs, failures, successes, retried dates, unfinished runs."""
    return runlog.job_failure_summary(_obs(spark, source_dir))


def batch_completion_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business date, the first time the whole batch was done."""
    return runlog.batch_completion_time(_obs(spark, source_dir))


def stuck_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs last seen RUNNING more than two hours before the newest observation."""
    return runlog.stuck_runs(_obs(spark, source_dir), 2)


def late_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations that arrived after a newer one of the same run."""
    return runlog.late_observations(_obs(spark, source_dir))


__all__ = ["RunLog"]
