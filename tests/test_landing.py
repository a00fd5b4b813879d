"""Landing rejects drifted files and rows without their key or date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimsmith.sources.landing import land_snapshots
from dimsmith.sources.schemas import schema_of
from dimsmith.sources.tables import SchemaMismatch, Tables
from dimsmith.streaming import landing


def test_drifted_file_is_rejected_before_landing(spark, scratch):
    # Made-up extract whose date column arrives as text.
    rows = [("C1", "USD", "Dollar", "S1", "2022-10-01")]
    spark.createDataFrame(rows, "ccy_id string, ccy_code string, ccy_nm string, src_stm_id string, snap_dt string").write.parquet(
        f"{scratch}/raw/ccy.parquet"
    )
    with pytest.raises(SchemaMismatch, match="snap_dt"):
        land_snapshots(Tables(spark, f"{scratch}/raw"), f"{scratch}/curated", ["ccy"])


def test_stream_rejects_rows_without_key_or_date(spark, scratch):
    d = dt.date(2022, 10, 1)
    # Made-up extract rows: one good, one without key, one without date, one repeated.
    rows = [("C1", "USD", "Dollar", "S1", d), (None, "EUR", "Euro", "S1", d), ("C2", "GBP", "Pound", None, None),
            ("C1", "USD", "Dollar", "S1", d)]
    spark.createDataFrame(rows, schema_of("ccy")).coalesce(1).write.parquet(f"{scratch}/feed")
    stream = spark.readStream.schema(schema_of("ccy")).parquet(f"{scratch}/feed")
    q, sink = landing.stream_extract_landing(stream, "ccy", f"{scratch}/out", f"{scratch}/cp")
    q.awaitTermination()
    kept = spark.read.schema(schema_of("ccy")).parquet(sink.curated).collect()
    assert [(r.ccy_id, r.snap_dt) for r in kept] == [("C1", d)]
    rejected = spark.read.parquet(sink.rejects)
    assert rejected.count() == 2 and rejected.where(F.col("ccy_id").isNull()).count() == 1
    summary = sink.summary().collect()
    assert [(r.raw_rows, r.kept_rows, r.dup_rows, r.keys) for r in summary] == [(2, 1, 1, 1)]


def with_a_file_without_codes(spark, folder):
    """Made-up extract files, the second of which lacks a column."""
    d = dt.date(2022, 10, 1)
    spark.createDataFrame([("C1", "USD", "Dollar", "S1", d)], schema_of("ccy")).coalesce(1).write.parquet(folder)
    spark.createDataFrame([("C2", "EUR", "Euro", "S1", d)], schema_of("ccy")).drop("ccy_code").coalesce(1).write.mode("append").parquet(folder)


def test_every_file_is_checked(spark, scratch):
    with_a_file_without_codes(spark, f"{scratch}/raw/ccy.parquet")
    with pytest.raises(SchemaMismatch, match="ccy_code"):
        land_snapshots(Tables(spark, f"{scratch}/raw"), f"{scratch}/curated", ["ccy"])


def test_stream_rejects_files_without_the_declared_columns(spark, scratch):
    with_a_file_without_codes(spark, f"{scratch}/feed")
    stream = spark.readStream.schema(schema_of("ccy")).parquet(f"{scratch}/feed")
    query, sink = landing.stream_extract_landing(stream, "ccy", f"{scratch}/out", f"{scratch}/cp")
    query.awaitTermination()
    assert [r.ccy_id for r in spark.read.schema(schema_of("ccy")).parquet(sink.curated).collect()] == ["C1"]
    assert [r.ccy_id for r in spark.read.parquet(sink.rejects).collect()] == ["C2"]
