"""Run log and batch status kept current from the job observation feed.

Each micro-batch is applied to the stored table with the same rule as the
batch job (latest by ``(observed_at, obs_id)``, never by arrival), so the
result does not depend on how the feed is split, and a late or repeated
observation cannot move a row backwards. The stored table itself is the state:
no state store or watermark is needed. Each micro-batch commits a new version
of the table labelled with its stream and batch id; a replayed batch that is
already committed is skipped, so a restart after a crash applies every batch once.
Versions that later batches replaced are deleted now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimsmith.operators import runlog
from dimsmith.sources.sinks import VersionedTable, read_if_exists
from dimsmith.streaming.batches import BatchLabels

LATEST_DDL = "etl_dt date, job_nm string, state string, observed_at timestamp_ntz, obs_id bigint, finished boolean"
STATUS_DDL = "etl_dt date, jobs bigint, finished_jobs bigint, done boolean"


#: A table's replaced versions are deleted when its log has this many rows.
LOG_ROWS = 50


def _commit(table: VersionedTable, rows: DataFrame, label: str) -> None:
    """Publish the table's next version; the latest few stay for their readers."""
    table.commit(rows, label)
    if len(table.entries()) >= LOG_ROWS:
        table.expire(keep=5)


def _start(stream: DataFrame, apply, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


class RunLogSink:
    """Applies micro-batches of observations to a versioned run log."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str | None = None):
        self.table = VersionedTable(spark, root, "etl_log", runlog.LOG_DDL)
        self.label = BatchLabels(spark, checkpoint)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        label = self.label(batch_id)
        if label in self.table.labels():
            return
        prior = self.table.current() if self.table.commits() else None
        _commit(self.table, runlog.upsert_log(prior, batch), label)


def stream_run_log(observations: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the run log under ``root`` current from a stream."""
    return _start(observations, RunLogSink(observations.sparkSession, root, checkpoint), checkpoint, available_now)


class BatchStatusSink:
    """Keeps each job's latest observation per date and the per-date status."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str | None = None):
        self.label = BatchLabels(spark, checkpoint)
        self.latest = VersionedTable(spark, root, "job_latest", LATEST_DDL)
        self.status = VersionedTable(spark, root, "batch_status", STATUS_DDL)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        label = self.label(batch_id)
        if label not in self.latest.labels():
            new = runlog.latest_per_job(batch).select(*[c.split()[0] for c in LATEST_DDL.split(", ")])
            both = self.latest.current().unionByName(new)
            best = both.groupBy("etl_dt", "job_nm").agg(
                F.max_by(F.struct("state", "observed_at", "obs_id", "finished"), F.struct("observed_at", "obs_id")).alias("b")
            ).select("etl_dt", "job_nm", "b.*")
            _commit(self.latest, best, label)
        if label not in self.status.labels():
            latest = self.latest.current()
            status = latest.groupBy("etl_dt").agg(
                F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("finished")).alias("finished_jobs")
            ).withColumn("done", F.col("jobs") == F.col("finished_jobs"))
            _commit(self.status, status, label)


def stream_batch_status(observations: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the per-date batch status under ``root`` current."""
    return _start(observations, BatchStatusSink(observations.sparkSession, root, checkpoint), checkpoint, available_now)


STATE_COUNTS_DDL = "job_nm string, state string, observations bigint, last_observed_at timestamp_ntz"
SEEN_DDL = "obs_id bigint, job_nm string, state string, observed_at timestamp_ntz, arrived date, batch string"


class StateCountsSink:
    """Keeps observations per job and state, each ``obs_id`` counted once.

    The ids seen so far are a table partitioned by arrival date. A repeated
    delivery repeats the whole row, arrival time included, so a micro-batch is
    compared only with the dates that it holds, however late it comes."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str | None = None):
        self.spark = spark
        self.seen = f"{root.rstrip('/')}/state_seen"
        self.table = VersionedTable(spark, root, "state_counts", STATE_COUNTS_DDL)
        self.label = BatchLabels(spark, checkpoint)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        label = self.label(batch_id)
        if label in self.table.labels():
            return
        new = batch.dropDuplicates(["obs_id"]).select("obs_id", "job_nm", "state", "observed_at", F.to_date("ingested_at").alias("arrived"))
        seen = read_if_exists(self.spark, self.seen, SEEN_DDL)
        if seen is not None:
            dates = [r[0] for r in new.select("arrived").distinct().collect()]
            before = seen.where(F.col("arrived").isin(dates) & (F.col("batch") != label))
            new = new.join(before.select("obs_id"), "obs_id", "left_anti")
        # A batch replayed after a stop rewrites its own partitions.
        new.withColumn("batch", F.lit(label)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "arrived", "batch"
        ).parquet(self.seen)
        written = self.spark.read.schema(SEEN_DDL).parquet(self.seen).where(F.col("batch") == label)
        counts = written.groupBy("job_nm", "state").agg(
            F.count(F.lit(1)).alias("observations"), F.max("observed_at").alias("last_observed_at")
        )
        both = self.table.current().unionByName(counts).groupBy("job_nm", "state").agg(
            F.sum("observations").alias("observations"), F.max("last_observed_at").alias("last_observed_at")
        )
        _commit(self.table, both, label)


def stream_state_counts(observations: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the observations per job and state under ``root`` current."""
    return _start(observations, StateCountsSink(observations.sparkSession, root, checkpoint), checkpoint, available_now)
