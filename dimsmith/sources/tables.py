"""Access to the raw tables of a source folder.

Every table is read with its declared schema. Filters on ``snap_dt`` and
column selections are pushed into the Parquet scan by Catalyst, so reading one
day's extract touches only that day's row groups (or partition, when the
extracts are stored partitioned by ``snap_dt``).
"""

from __future__ import annotations

import datetime as _dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.sources.schemas import ALL, mismatches, schema_of


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def drifted_files(spark: SparkSession, name: str, files: list[str], fmt: str = "parquet", **options: str) -> dict[str, list[str]]:
    """Files whose stored schema isn't the declared one of a table, with the
    differences."""

    def problems(file: str) -> list[str]:
        return mismatches(spark.read.format(fmt).options(**options).load(file).schema, schema_of(name))

    with ThreadPoolExecutor(max_workers=16) as pool:
        return {file: found for file, found in zip(files, pool.map(problems, files)) if found}


class Tables:
    """Raw tables stored as ``<root>/<name>.parquet`` (file or folder), or by
    any other ``layout`` with ``{root}`` and ``{name}`` placeholders;
    ``overrides`` gives individual tables another path (for example extracts
    landed into date-partitioned curated tables)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: str = "{root}/{name}.parquet",
        fmt: str = "parquet",
        overrides: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.fmt = fmt
        self.overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        if name in self.overrides:
            return self.overrides[name]
        return self.layout.format(root=self.root, name=name)

    def stream_path(self, name: str) -> str:
        """Path a file stream can watch: the table's folder, or for a table
        stored as one file a glob that matches exactly that file (file streams
        watch folders or globs, not single files)."""
        p = self.path(name)
        if os.path.isfile(p):
            return f"{p[:-1]}[{p[-1]}]"
        return p

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a stream of arriving files, with its declared schema."""
        reader = self.spark.readStream.format(self.fmt).schema(schema_of(name))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(self.stream_path(name))

    def table(self, name: str) -> DataFrame:
        """The whole table, with its declared schema when it has one."""
        reader = self.spark.read.format(self.fmt)
        if name in ALL:
            reader = reader.schema(schema_of(name))
        return reader.load(self.path(name))

    def checked(self, name: str) -> DataFrame:
        """The table after checking the schema of each of its files against the
        declared one (footer reads, no data scan); raises :class:`SchemaMismatch`."""
        files = self.spark.read.format(self.fmt).load(self.path(name)).inputFiles()
        folder = {} if len(files) == 1 and files[0].endswith(os.path.basename(self.path(name))) else {"basePath": self.path(name)}
        problems = drifted_files(self.spark, name, files, self.fmt, **folder)
        if problems:
            raise SchemaMismatch("; ".join(f"{name}: {file}: {', '.join(found)}" for file, found in sorted(problems.items())[:20]))
        return self.table(name)

    def snapshot(self, name: str, d: _dt.date) -> DataFrame:
        """Rows of one extract date, as stored (copies included)."""
        return self.table(name).where(F.col("snap_dt") == F.lit(d))

    def extract(self, name: str, d: _dt.date) -> DataFrame:
        """One extract date with exact copies once."""
        return self.snapshot(name, d).distinct()

    def snap_dates(self, name: str = "ou") -> list[_dt.date]:
        """The extract dates present in a table, ascending (one row per day
        reaches the driver)."""
        rows = self.table(name).select("snap_dt").distinct().orderBy("snap_dt").collect()
        return [r[0] for r in rows if r[0] is not None]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    predicate: str | None = None,
    partitioning: dict[str, object] | None = None,
) -> DataFrame:
    """Scan a database table over JDBC. ``predicate`` is sent to the database
    as a subquery filter; ``partitioning`` (``partitionColumn``, ``lowerBound``,
    ``upperBound``, ``numPartitions``) splits the scan into parallel reads."""
    source = f"(select * from {table} where {predicate}) t" if predicate else table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    for k, v in (partitioning or {}).items():
        reader = reader.option(k, str(v))
    return reader.load()
