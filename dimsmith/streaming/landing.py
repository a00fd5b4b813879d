"""Extract files landed continuously into curated date-partitioned tables.

Each micro-batch keeps the rows of files that have the declared schema and that
have a key and a date (the rest go to a rejects table), removes rows already present in the
curated partitions it touches (only those partitions are read), appends the
new distinct rows, and records how many rows it read per extract date. The
record is written last and carries the stream and batch id, so a batch replayed after a
crash finds its rows already landed and records its counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimsmith.sources.landing import key_of, landing_summary, read_curated
from dimsmith.sources.schemas import schema_of
from dimsmith.sources.sinks import read_if_exists
from dimsmith.sources.tables import drifted_files
from dimsmith.streaming.batches import BatchLabels

#: Column with the file that a row comes from.
FILE = "__file"
LOG_DDL = "tbl_nm string, snap_dt date, raw_rows bigint, batch string"


class LandingSink:
    def __init__(self, spark: SparkSession, name: str, root: str, checkpoint: str | None = None):
        self.label = BatchLabels(spark, checkpoint)
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.curated = f"{self.root}/curated/{name}"
        self.rejects = f"{self.root}/rejects/{name}"
        self.log = f"{self.root}/landing_log/{name}"

    def _read(self, path: str, ddl) -> DataFrame | None:
        return read_if_exists(self.spark, path, ddl)

    def recorded(self) -> DataFrame:
        log = self._read(self.log, LOG_DDL)
        return log if log is not None else self.spark.createDataFrame([], LOG_DDL)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        label = self.label(batch_id)
        if self.recorded().where(F.col("batch") == label).limit(1).count():
            return
        ok = F.col(key_of(self.name)).isNotNull() & F.col("snap_dt").isNotNull()
        if FILE in batch.columns:
            files = [r[0] for r in batch.select(FILE).distinct().collect()]
            ok = ok & ~F.col(FILE).isin(list(drifted_files(self.spark, self.name, files)))
        batch.where(~ok).drop(FILE).write.mode("append").parquet(self.rejects)
        good = batch.where(ok).drop(FILE)
        counts = good.groupBy("snap_dt").agg(F.count(F.lit(1)).alias("raw_rows"))
        dates = [r[0] for r in counts.select("snap_dt").collect()]
        new = good.distinct()
        landed = self._read(self.curated, schema_of(self.name))
        if landed is not None and dates:
            # Null-safe on every column: a row with NULLs is still the same row.
            old = landed.where(F.col("snap_dt").isin(dates))
            same = None
            for c in new.columns:
                term = new[c].eqNullSafe(old[c])
                same = term if same is None else same & term
            new = new.join(old, same, "left_anti")
        new.write.mode("append").partitionBy("snap_dt").parquet(self.curated)
        counts.select(F.lit(self.name).alias("tbl_nm"), "snap_dt", "raw_rows", F.lit(label).alias("batch")).coalesce(
            1
        ).write.mode("append").parquet(self.log)

    def summary(self) -> DataFrame:
        raw = self.recorded().groupBy("snap_dt").agg(F.sum("raw_rows").alias("raw_rows"))
        curated = self._read(self.curated, schema_of(self.name))
        if curated is None:
            curated = self.spark.createDataFrame([], schema_of(self.name))
        return landing_summary(self.name, raw, curated)


def stream_extract_landing(
    extract: DataFrame, name: str, root: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, LandingSink]:
    """Start landing a stream of one extract's files under ``root``."""
    sink = LandingSink(extract.sparkSession, name, root, checkpoint)
    w = extract.select("*", F.col("_metadata.file_path").alias(FILE)).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(), sink
