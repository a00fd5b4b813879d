"""Job run log: job-status observations classified, logged and summarised.

An observation is one poll of a job run's state. The run log keeps one row per
job and business date: its latest loggable observation. All "latest" choices
order by ``(observed_at, obs_id)``, never by arrival, so late and replayed
observations cannot change a result. They are aggregations with map-side
partial aggregation (``max_by``/``min_by``), not windows, so a job that owns a
large share of the observations does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.functions.expr import log_time

# Status codes of the run log, by job state.
RUNNING_STATES = ("RUNNING",)  # logged, code 0, not finished
FAILED_STATES = ("FAILED", "ERROR", "TIMEOUT")  # logged, code -1, finished
SUCCESS_STATES = ("STOPPING", "STOPPED", "SUCCEEDED")  # logged, code 1, finished (a stop counts as success)

LOG_COLUMNS = ["job_nm", "etl_dt", "run_id", "status_code", "log_dt", "start_time", "end_time", "state"]
LOG_DDL = (
    "job_nm string, etl_dt date, run_id string, status_code int, log_dt date, "
    "start_time timestamp_ntz, end_time timestamp_ntz, state string, obs_id bigint"
)


def status_code(state: str | Column = "state") -> Column:
    s = F.col(state) if isinstance(state, str) else state
    return (
        F.when(s.isin(*RUNNING_STATES), F.lit(0))
        .when(s.isin(*FAILED_STATES), F.lit(-1))
        .when(s.isin(*SUCCESS_STATES), F.lit(1))
        .cast("int")
    )


def is_logged(state: str | Column = "state") -> Column:
    return status_code(state).isNotNull()


def is_finished(state: str | Column = "state") -> Column:
    s = F.col(state) if isinstance(state, str) else state
    return F.coalesce(s.isin(*FAILED_STATES, *SUCCESS_STATES), F.lit(False))


def classify_state(state: str | Column = "state") -> Column:
    """``struct(status_code, logged, finished)`` of a job state."""
    return F.struct(
        status_code(state).alias("status_code"),
        F.coalesce(is_logged(state), F.lit(False)).alias("logged"),
        is_finished(state).alias("finished"),
    )


def unique_observations(obs: DataFrame) -> DataFrame:
    """One row per observation id (a redelivered observation repeats its row)."""
    return obs.dropDuplicates(["obs_id"])


def classify_states(obs: DataFrame) -> DataFrame:
    """Status code, logged flag and finished flag of every observation.
    Unknown states, STARTING and NULL are neither logged nor finished."""
    return unique_observations(obs).select(
        "obs_id",
        "state",
        status_code().alias("status_code"),
        F.coalesce(is_logged(), F.lit(False)).alias("logged"),
        is_finished().alias("finished"),
    )


def _order(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def log_launches(obs: DataFrame) -> DataFrame:
    """One launch row per run: status 0 whatever the state, end time equal to
    start time, both to the second, and the state of the run's earliest
    observation. Repeats of an observation change nothing."""
    first = obs.groupBy("run_id").agg(
        F.min_by(F.struct("job_nm", "etl_dt", "start_time", "state"), _order("observed_at", "obs_id")).alias("f")
    )
    return first.select(
        F.col("f.job_nm").alias("job_nm"),
        F.col("f.etl_dt").alias("etl_dt"),
        "run_id",
        F.lit(0).cast("int").alias("status_code"),
        F.col("f.etl_dt").alias("log_dt"),
        log_time("f.start_time").alias("start_time"),
        log_time("f.start_time").alias("end_time"),
        F.col("f.state").alias("state"),
    )


def log_candidates(obs: DataFrame) -> DataFrame:
    """Loggable observations as run-log rows (``end_time`` is the poll time)."""
    return obs.where(is_logged()).select(
        "job_nm",
        "etl_dt",
        "run_id",
        status_code().alias("status_code"),
        F.col("etl_dt").alias("log_dt"),
        "start_time",
        F.col("observed_at").alias("end_time"),
        "state",
        "obs_id",
    )


def latest_log_rows(rows: DataFrame) -> DataFrame:
    """Keep, per (job_nm, etl_dt), the row with the greatest (end_time, obs_id)."""
    payload = F.struct(*[c for c in rows.columns if c not in ("job_nm", "etl_dt")])
    best = rows.groupBy("job_nm", "etl_dt").agg(F.max_by(payload, _order("end_time", "obs_id")).alias("b"))
    return best.select("job_nm", "etl_dt", "b.*").select(*[c for c in rows.columns])


def upsert_log(log: DataFrame | None, obs: DataFrame) -> DataFrame:
    """Next run log: for each job and date, the latest loggable observation,
    kept only if it is newer than the row already logged. Replays and late
    observations older than the stored row change nothing."""
    cand = log_candidates(obs)
    if log is not None:
        cand = log.select(*cand.columns).unionByName(cand)
    return latest_log_rows(cand)


def latest_per_job(obs: DataFrame, by: tuple[str, ...] = ("etl_dt",)) -> DataFrame:
    """Latest observation of any state per job and date, with its finished flag."""
    best = obs.groupBy(*by, "job_nm").agg(
        F.max_by(F.struct("state", "observed_at", "obs_id"), _order("observed_at", "obs_id")).alias("b")
    )
    return best.select(*by, "job_nm", "b.state", "b.observed_at", "b.obs_id", is_finished("b.state").alias("finished"))


def batch_done(obs: DataFrame, by: tuple[str, ...] = ("etl_dt",)) -> DataFrame:
    """Per date: jobs, finished jobs, and whether all of them have finished
    (failures included). A job back at STARTING after a failure is unfinished."""
    latest = latest_per_job(obs, by)
    return latest.groupBy(*by).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("finished")).alias("finished_jobs")
    ).withColumn("done", F.col("jobs") == F.col("finished_jobs"))


def run_state_transitions(obs: DataFrame, bucket: str = "minute") -> DataFrame:
    """Each change of state of a run, in observation order, numbered from 1.

    A run's observations are cut into time buckets: the previous state is
    found inside the bucket, or for a bucket's first observation from the
    last state of the run's previous bucket (one row per bucket), and the
    sequence number adds the changes of earlier buckets. No window ever holds
    more than one bucket of one run."""
    from pyspark.sql import Window

    o = unique_observations(obs).withColumn("__b", F.date_trunc(bucket, "observed_at"))
    order = ["observed_at", "obs_id"]
    w = Window.partitionBy("run_id", "__b").orderBy(*order)
    rows = o.withColumn("__prev", F.lag("state").over(w)).withColumn("__n", F.row_number().over(w))
    buckets = o.groupBy("run_id", "__b").agg(F.max_by("state", _order(*order)).alias("__last"))
    wb = Window.partitionBy("run_id").orderBy("__b")
    buckets = buckets.select(
        "run_id", "__b", F.lag("__last").over(wb).alias("__carry"), F.lag("__b").over(wb).isNotNull().alias("__has_prev")
    )
    rows = rows.join(buckets, ["run_id", "__b"])
    first_in_bucket = F.col("__n") == 1
    prev = F.when(first_in_bucket, F.col("__carry")).otherwise(F.col("__prev"))
    starts_run = first_in_bucket & ~F.col("__has_prev")
    changed = rows.where(starts_run | ~F.col("state").eqNullSafe(prev)).select("run_id", "__b", "obs_id", "state", "observed_at")
    per_bucket = changed.groupBy("run_id", "__b").agg(F.count(F.lit(1)).alias("__c"))
    offsets = per_bucket.select(
        "run_id", "__b", F.coalesce(F.sum("__c").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off")
    )
    numbered = changed.join(offsets, ["run_id", "__b"]).withColumn("__k", F.row_number().over(w))
    return numbered.select(
        "run_id", (F.col("__off") + F.col("__k")).cast("int").alias("seq"), "obs_id", "state", "observed_at"
    )


def job_run_durations(obs: DataFrame) -> DataFrame:
    """Per run: first finished observation, its state, and seconds from start."""
    fin = F.when(is_finished(), F.struct("observed_at", "obs_id", "state"))
    agg = obs.groupBy("run_id").agg(
        F.min_by(F.struct("job_nm", "etl_dt", "start_time"), _order("observed_at", "obs_id")).alias("r"),
        F.min(fin).alias("f"),
    )
    return agg.select(
        "run_id",
        "r.job_nm",
        "r.etl_dt",
        "r.start_time",
        F.col("f.observed_at").alias("end_time"),
        F.col("f.state").alias("end_state"),
        F.timestamp_diff("SECOND", F.col("r.start_time"), F.col("f.observed_at")).cast("long").alias("duration_s"),
    )


def job_failure_summary(obs: DataFrame) -> DataFrame:
    """Per job: runs, failed, succeeded and unfinished runs, retried dates."""
    runs = obs.groupBy("job_nm", "etl_dt", "run_id").agg(
        F.max(F.col("state").isin(*FAILED_STATES)).alias("failed"),
        F.max(F.col("state") == "SUCCEEDED").alias("succeeded"),
        F.max(is_finished()).alias("finished"),
    )
    per_date = runs.groupBy("job_nm", "etl_dt").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.coalesce(F.col("failed"), F.lit(False))).alias("failed_runs"),
        F.count_if(F.coalesce(F.col("succeeded"), F.lit(False))).alias("succeeded_runs"),
        F.count_if(~F.col("finished")).alias("unfinished_runs"),
    )
    return per_date.groupBy("job_nm").agg(
        F.sum("runs").alias("runs"),
        F.sum("failed_runs").alias("failed_runs"),
        F.sum("succeeded_runs").alias("succeeded_runs"),
        F.count_if(F.col("runs") > 1).alias("retried_dates"),
        F.sum("unfinished_runs").alias("unfinished_runs"),
    )


def batch_completion_time(obs: DataFrame) -> DataFrame:
    """Per date, the first observation time at which every job of the date is
    finished (NULL if never). Observations are first reduced to one state per
    job and second (the last one at that time), then each job contributes +1
    when it becomes finished and -1 when it stops being so; a running total
    over the date's distinct times finds the first moment all are finished."""
    from pyspark.sql import Window

    per_tick = obs.groupBy("etl_dt", "job_nm", "observed_at").agg(
        F.max_by(is_finished(), F.col("obs_id")).alias("fin")
    )
    wj = Window.partitionBy("etl_dt", "job_nm").orderBy("observed_at")
    delta = per_tick.withColumn(
        "d", F.col("fin").cast("int") - F.coalesce(F.lag("fin").over(wj).cast("int"), F.lit(0))
    )
    ticks = delta.groupBy("etl_dt", "observed_at").agg(F.sum("d").alias("d"))
    wd = Window.partitionBy("etl_dt").orderBy("observed_at").rowsBetween(Window.unboundedPreceding, 0)
    running = ticks.withColumn("finished_jobs", F.sum("d").over(wd))
    jobs = obs.groupBy("etl_dt").agg(F.count_distinct("job_nm").alias("jobs"))
    done = running.join(jobs, "etl_dt").where(F.col("finished_jobs") == F.col("jobs"))
    first_done = done.groupBy("etl_dt").agg(F.min("observed_at").alias("done_at"))
    return jobs.join(first_done, "etl_dt", "left").select("etl_dt", "jobs", "done_at")


def stuck_runs(obs: DataFrame, silence_hours: int = 2) -> DataFrame:
    """Runs whose latest observation is RUNNING and older than the feed's
    newest observation by more than ``silence_hours``."""
    newest = obs.select(F.max("observed_at")).scalar()
    latest = obs.groupBy("run_id").agg(
        F.max_by(F.struct("job_nm", "etl_dt", "observed_at", "state"), _order("observed_at", "obs_id")).alias("l")
    )
    cutoff = newest - F.make_dt_interval(F.lit(0), F.lit(silence_hours))
    return latest.where((F.col("l.state") == "RUNNING") & (F.col("l.observed_at") < cutoff)).select(
        "run_id",
        F.col("l.job_nm").alias("job_nm"),
        F.col("l.etl_dt").alias("etl_dt"),
        F.col("l.observed_at").alias("last_seen"),
        F.timestamp_diff("SECOND", F.col("l.observed_at"), newest).cast("long").alias("silent_s"),
    )


def late_observations(obs: DataFrame, bucket: str = "minute") -> DataFrame:
    """Observations that arrived after a newer observation of the same run had
    already arrived. For each arrival, the newest observation time among the
    run's strictly earlier arrivals is a running maximum: inside the arrival's
    time bucket by a window, and over earlier buckets from one row per
    bucket, so no window holds more than one bucket of one run."""
    from pyspark.sql import Window

    per_arrival = obs.groupBy("run_id", "ingested_at").agg(F.max("observed_at").alias("__mo")).withColumn(
        "__b", F.date_trunc(bucket, "ingested_at")
    )
    w = Window.partitionBy("run_id", "__b").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    inside = per_arrival.withColumn("__in", F.max("__mo").over(w))
    wb = Window.partitionBy("run_id").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_arrival.groupBy("run_id", "__b").agg(F.max("__mo").alias("__bm")).select(
        "run_id", "__b", F.max("__bm").over(wb).alias("__before")
    )
    seen = inside.join(before, ["run_id", "__b"]).select(
        "run_id", "ingested_at", F.greatest("__in", "__before").alias("__seen")
    )
    late = obs.join(seen, ["run_id", "ingested_at"]).where(F.col("__seen") > F.col("observed_at"))
    return unique_observations(late).select(
        "obs_id",
        "run_id",
        "observed_at",
        "ingested_at",
        F.timestamp_diff("SECOND", F.col("observed_at"), F.col("ingested_at")).cast("long").alias("lag_s"),
    )
