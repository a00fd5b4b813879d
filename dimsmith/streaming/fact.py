"""Balance fact loaded continuously as summary lines arrive.

Each micro-batch resolves the key rows of the arrangement-days its lines fall
on (only those dates: the date filter reaches the extract scans) from the
warehouse's current dimensions, whose versions keep every line's own date
answerable, and appends the fact rows partitioned by report date, stream
and batch. A replayed batch overwrites exactly its own partitions (dynamic partition
overwrite), so every batch's rows appear once; readers drop the batch column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimsmith.plans.fact import FACT_COLUMNS, arrangement_keys, fact_from_keys
from dimsmith.plans.warehouse import Warehouse
from dimsmith.streaming.batches import BatchLabels

BATCH = "batch"


class FactSink:
    def __init__(self, wh: Warehouse, out: str, checkpoint: str | None = None, layout: str = "columns"):
        self.label = BatchLabels(wh.spark, checkpoint)
        self.wh = wh
        self.out = out
        self.layout = layout

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in lines.select("snap_dt").distinct().collect() if r[0] is not None]
        if not days:
            return
        # Versions valid on any of these dates are the open ones plus those
        # closed after the earliest date: older history is not read.
        src = self.wh.fact_inputs(min(days))
        keys = arrangement_keys(src, None, self.layout).where(F.col("snap_dt").isin(days))
        rows = fact_from_keys(lines.where(F.col("snap_dt").isin(days)), keys, src.ccy_dim)
        (
            rows.withColumn(BATCH, F.lit(self.label(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("rpt_dt_dim_id", BATCH)
            .parquet(self.out)
        )


def read_fact(spark: SparkSession, out: str) -> DataFrame:
    """The streamed fact table without its batch column."""
    return spark.read.parquet(out).select(*FACT_COLUMNS)


def stream_balance_fact(
    lines: DataFrame, wh: Warehouse, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending fact rows of arriving lines to ``out``."""
    w = lines.writeStream.foreachBatch(FactSink(wh, out, checkpoint)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
