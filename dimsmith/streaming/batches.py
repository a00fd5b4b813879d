"""Names for micro-batches that stay unique across streams."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class BatchLabels:
    """Labels for the micro-batches of the stream behind a checkpoint.

    Batch numbers start at 0 in every checkpoint. The label therefore also
    holds the id that Spark keeps in the checkpoint: a replayed batch has its
    old label, and the batches of a new checkpoint never have a used one."""

    def __init__(self, spark: SparkSession, checkpoint: str | None = None):
        self.spark = spark
        self.checkpoint = checkpoint
        self._stream: str | None = None if checkpoint else "batch"

    def __call__(self, batch_id: int) -> str:
        if self._stream is None:
            written = self.spark.read.text(f"{self.checkpoint.rstrip('/')}/metadata").first()[0]
            self._stream = json.loads(written)["id"]
        return f"{self._stream}-{batch_id:012d}"
