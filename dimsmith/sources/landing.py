"""Landing raw daily extracts into curated tables partitioned by ``snap_dt``.

Each extract is read with its declared schema after its stored schema has been
checked (a file whose columns or types drifted is rejected before any row is
read). Distinct rows are written with dynamic partition overwrite, so only the
extract dates being landed are rewritten and a rerun replaces them exactly.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.sources.schemas import EXTRACTS, schema_of
from dimsmith.sources.tables import Tables

SUMMARY_DDL = "tbl_nm string, snap_dt date, raw_rows bigint, kept_rows bigint, dup_rows bigint, keys bigint"


def key_of(name: str) -> str:
    """Business key of an extract: its first declared column."""
    return schema_of(name).fields[0].name


def land_extract(raw: DataFrame, path: str) -> None:
    """Write the distinct rows of ``raw`` to ``path``, replacing only the
    ``snap_dt`` partitions present in ``raw``."""
    (
        raw.distinct()
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snap_dt")
        .parquet(path)
    )


def read_curated(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(schema_of(name)).parquet(path)


def landing_summary(name: str, raw_counts: DataFrame, curated: DataFrame) -> DataFrame:
    """Per extract date: rows read, distinct rows kept, repeats and keys."""
    kept = curated.groupBy("snap_dt").agg(
        F.count(F.lit(1)).alias("kept_rows"), F.count_distinct(key_of(name)).alias("keys")
    )
    j = raw_counts.join(kept, "snap_dt", "left").na.fill(0, ["kept_rows", "keys"])
    return j.select(
        F.lit(name).alias("tbl_nm"),
        "snap_dt",
        "raw_rows",
        "kept_rows",
        (F.col("raw_rows") - F.col("kept_rows")).alias("dup_rows"),
        "keys",
    )


def land_snapshots(tables: Tables, curated_root: str, names: list[str] | None = None) -> DataFrame:
    """Land every extract (the tables concurrently, as independent jobs) and
    summarise what was read and kept. Every file is checked against its
    declared schema before anything is written."""
    names = names or list(EXTRACTS)
    raws = {name: tables.checked(name) for name in names}

    def land(name: str) -> DataFrame:
        raw = raws[name]
        path = f"{curated_root.rstrip('/')}/{name}"
        land_extract(raw, path)
        dates = raw.groupBy("snap_dt").agg(F.count(F.lit(1)).alias("raw_rows"))
        landed = read_curated(tables.spark, name, path).join(dates.select("snap_dt"), "snap_dt", "left_semi")
        return landing_summary(name, dates, landed)

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        parts = list(pool.map(land, names))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
