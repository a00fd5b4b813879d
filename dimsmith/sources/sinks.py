"""Writers: staging tables, versioned tables and tables replaced date by date.

Files have no transactions, so a table that must change as a unit is never
rewritten in place. Each load writes to a new location, which becomes current
only when a row naming it is appended to the table's commit log, after the data
write has fully succeeded. A job that stops before that point leaves the
previous contents current, and a restart simply loads again. What was current
before stays readable, also by DataFrames made earlier, until the table is
told to expire it.

Expiring deletes only what this process itself has written: copies of earlier
runs lose their commit records and are left to the storage's own clean-up.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str, ddl: str, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, on any file system, with schema ``ddl``,
    or None if the path does not exist."""
    try:
        return spark.read.schema(ddl).options(**options).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


#: Locations that this process has written and not deleted.
_WRITTEN: set[str] = set()


def note_written(path: str) -> None:
    """Remember a location that this process is about to write, so that
    :func:`delete_written` may delete it."""
    _WRITTEN.add(path)


def _file_system(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def delete_written(spark: SparkSession, root: str, needed: set[str]) -> None:
    """Delete what this process wrote under ``root``, except locations that are
    ``needed`` or hold one that is."""
    for path in sorted(p for p in _WRITTEN if p.startswith(f"{root}/")):
        if not any(n == path or n.startswith(f"{path}/") or path.startswith(f"{n}/") for n in needed):
            at, fs = _file_system(spark, path)
            fs.delete(at, True)
            _WRITTEN.discard(path)


def data_files(spark: SparkSession, root: str) -> int:
    """Number of data files anywhere under ``root``."""
    at, fs = _file_system(spark, root)
    if not fs.exists(at):
        return 0
    files, found = fs.listFiles(at, True), 0
    while files.hasNext():
        found += files.next().getPath().getName().startswith("part-")
    return found


class StagingTable:
    """A table that every load replaces. Its folder is new for each process, so
    a load never deletes what another run wrote."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"

    def load(self, df: DataFrame) -> DataFrame:
        """Replace the contents by ``df`` and return them read back from storage
        (which also cuts the lineage of the plan that produced them)."""
        _WRITTEN.add(self.path)
        df.write.mode("overwrite").parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)


@dataclass(frozen=True)
class Commit:
    """A row of a commit log. ``kind`` says what it does to the rows before it:
    nothing (``commit``), voids those with this label or a later one (``undo``),
    or voids all of them (``base``). ``note`` is whatever the load had to say."""

    label: str
    location: str | None
    seq: int
    segment: str | None = None
    kind: str = "commit"
    note: str | None = None


COMMIT_SCHEMA = (
    "tbl_nm string, label string, location string, segment string, seq bigint, committed_at timestamp_ntz, kind string, note string"
)


class VersionedTable:
    """A table published through an append-only commit log.

    Each commit names a snapshot location (the rows that may still change)
    and optionally a segment location (rows that are final: written once,
    never rewritten). A version of the table is its snapshot plus the segments
    of every commit up to it, so rows that became final are not copied again
    by later loads.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, ddl: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.ddl = ddl
        self.path = f"{self.root}/{name}"
        self._log = f"{self.path}/_commits"
        self._entries: list[Commit] | None = None

    # ---- commit log ------------------------------------------------------
    def entries(self) -> list[Commit]:
        """All rows of the log, oldest first (a few rows of metadata)."""
        if self._entries is None:
            log = read_if_exists(self.spark, self._log, COMMIT_SCHEMA, recursiveFileLookup="true")
            rows = log.collect() if log is not None else []
            found = (Commit(r.label, r.location, r.seq, r.segment, r.kind or "commit", r.note) for r in rows)
            self._entries = sorted(found, key=lambda c: c.seq)
        return list(self._entries)

    def commits(self, at: int | None = None) -> list[Commit]:
        """The commits that count, oldest first; with ``at``, those that counted
        when :meth:`state` returned that number."""
        live: list[Commit] = []
        for entry in self.entries():
            if at is not None and entry.seq > at:
                break
            if entry.kind == "undo":
                live = [c for c in live if c.label < entry.label]
            else:
                live = [entry] if entry.kind == "base" else [*live, entry]
        return live

    def state(self) -> int:
        """A number for the table as it is now, to read it so later."""
        entries = self.entries()
        return entries[-1].seq if entries else 0

    def _append(
        self, rows: list[tuple[str, str | None, str | None]], kinds: list[str] | None = None, notes: list[str | None] | None = None
    ) -> list[Commit]:
        """Append ``(label, location, segment)`` rows in one file, so that all
        of them count or none."""
        seq = max(time.time_ns(), self.state() + 1)
        kinds, notes = kinds or ["commit"] * len(rows), notes or [None] * len(rows)
        entries = enumerate(zip(rows, kinds, notes))
        new = [Commit(label, loc, seq + i, seg, kind, note) for i, ((label, loc, seg), kind, note) in entries]
        now = _dt.datetime.now().replace(microsecond=0)
        data = [(self.name, c.label, c.location, c.segment, c.seq, now, c.kind, c.note) for c in new]
        _WRITTEN.add(f"{self._log}/{seq}")
        self.spark.createDataFrame(data, COMMIT_SCHEMA).coalesce(1).write.parquet(f"{self._log}/{seq}")
        self._entries = [*self.entries(), *new]
        return new

    def undo(self, label: str) -> None:
        """Void every commit with ``label`` or a later one, as if those loads had
        never been. Their rows stay readable through :meth:`state`."""
        if any(c.label >= label for c in self.commits()):
            self._append([(label, None, None)], ["undo"])

    # ---- writing ---------------------------------------------------------
    def write(self, df: DataFrame, label: str, final_col: str | None = None) -> tuple[str, str | None, str | None]:
        """Write ``df`` to a new location without publishing it; the result goes
        to :meth:`publish`.

        With ``final_col``, ``df`` carries a boolean flag: rows flagged true
        become a final segment, the others the next snapshot. Both come from
        one write job (partitioned by the flag), so the plan runs once."""
        location = f"{self.path}/{label}-{uuid.uuid4().hex[:12]}"
        _WRITTEN.add(location)
        if final_col is None:
            df.write.mode("errorifexists").parquet(location)
            return label, location, None
        df.write.mode("errorifexists").partitionBy(final_col).parquet(location)
        # A listing with the known schema (no footers are read) tells which of
        # the two parts received rows.
        files = self.spark.read.schema(f"{self.ddl}, {final_col} boolean").parquet(location).inputFiles()
        parts = [f"{location}/{final_col}={flag}" for flag in ("false", "true")]
        _WRITTEN.update(parts)
        return label, *(p if any(f"/{final_col}={p.rpartition('=')[2]}/" in f for f in files) else None for p in parts)

    def publish(self, written: tuple[str, str | None, str | None], rewritten: bool = False, note: str | None = None) -> Commit:
        """Make written data the next version; ``rewritten`` data is a version
        without any earlier segment."""
        return self._append([written], ["base" if rewritten else "commit"], [note])[-1]

    def commit(self, df: DataFrame, label: str, final_col: str | None = None) -> Commit:
        """Write ``df`` and publish it with one commit-log row, written last."""
        return self.publish(self.write(df, label, final_col))

    def adopt(self, upto: Commit | None, source: "VersionedTable") -> Commit | None:
        """Publish another table's history up to version ``upto`` as this
        table's history. Locations are immutable, so they are shared, not
        copied: ``source`` must not expire while this table is read."""
        if upto is None:
            return None
        return self._append([(c.label, c.location, c.segment) for c in source.commits(upto.seq)])[-1]

    # ---- reading ---------------------------------------------------------
    def _read_paths(self, paths: list[str | None]) -> DataFrame:
        paths = [p for p in paths if p]
        if not paths:
            return self.spark.createDataFrame([], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*paths)

    def read(self, commit: Commit | None, final_after: str | None = None) -> DataFrame:
        """The version published by ``commit``; with ``final_after``, only the
        final segments committed under a later label are included."""
        if commit is None:
            return self.spark.createDataFrame([], self.ddl)
        segs = [c.segment for c in self.commits(commit.seq) if c.segment and (final_after is None or c.label > final_after)]
        return self._read_paths([commit.location, *segs])

    def current(self, at: int | None = None) -> DataFrame:
        """The latest committed version (empty before the first commit), or the
        one of an earlier :meth:`state`."""
        cs = self.commits(at)
        return self.read(cs[-1] if cs else None)

    def snapshot(self) -> DataFrame:
        """Only the latest snapshot (the rows that may still change)."""
        cs = self.commits()
        return self._read_paths([cs[-1].location] if cs else [])

    def current_after(self, label: str) -> DataFrame:
        """The latest version without final rows committed up to ``label``:
        for a dimension, the rows that can still be valid after that date."""
        cs = self.commits()
        return self.read(cs[-1] if cs else None, final_after=label)

    def latest_commit(self, label: str) -> Commit | None:
        """The latest commit whose label is ``label`` or earlier (labels order
        like the ISO dates they usually are); None before the first."""
        cs = [c for c in self.commits() if c.label <= label]
        return max(cs, key=lambda c: (c.label, c.seq)) if cs else None

    def as_of_label(self, label: str) -> DataFrame:
        """The version current after the loads labelled up to ``label``."""
        return self.read(self.latest_commit(label))

    def labels(self) -> list[str]:
        return [c.label for c in self.commits()]

    # ---- expiry ----------------------------------------------------------
    def _needed(self, keep: int) -> list[Commit]:
        """What the latest versions are made of: their snapshots, all segments, and
        the last label of every stream, by which a replayed batch is known."""
        live = self.commits()
        latest = live[-keep:]
        last = {c.label.rpartition("-")[0]: c for c in live}
        return [
            Commit(c.label, c.location if c in latest else None, c.seq, c.segment, note=c.note)
            for c in live
            if c.segment or c in latest or last[c.label.rpartition("-")[0]] is c
        ]

    def expire(self, keep: int = 1) -> None:
        """Delete copies that later loads replaced or that were never published,
        with their commit records. The latest ``keep`` versions stay as they are;
        earlier ones can no longer be read."""
        needed = self._needed(keep)
        if needed and len(needed) < len(self.entries()):
            rows = [(c.label, c.location, c.segment) for c in needed]
            self._entries = self._append(rows, ["base"] + ["commit"] * (len(rows) - 1), [c.note for c in needed])
        logs = {f"{self._log}/{c.seq}" for c in self.entries()}
        delete_written(self.spark, self.path, logs | {p for c in needed for p in (c.location, c.segment) if p})


class PartitionedTable(VersionedTable):
    """A table whose rows are loaded and replaced one value of a column at a
    time, such as a report date. Each value has its own published load."""

    def __init__(self, spark: SparkSession, root: str, name: str, ddl: str, column: str):
        super().__init__(spark, root, name, ddl)
        self.column = column

    def commits(self, at: int | None = None) -> list[Commit]:
        """The latest commit of every value."""
        latest = {c.label: c for c in super().commits(at)}
        return sorted(latest.values(), key=lambda c: c.seq)

    def _needed(self, keep: int) -> list[Commit]:
        return self.commits()

    def replace(self, df: DataFrame, value: object) -> Commit:
        """Replace the rows of one value as a unit: old rows go even if ``df`` is
        empty, other values are untouched, and a row of another value fails the
        load. A load that fails, or stops, leaves the old rows."""
        wrong = F.col(self.column).isNull() | (F.col(self.column) != F.lit(value))
        error = F.raise_error(F.lit(f"row outside partition {self.column}={value}"))
        checked = df.where(F.when(wrong, error).otherwise(F.lit(True))).drop(self.column)
        load = f"{self.path}/load={uuid.uuid4().hex[:12]}"
        _WRITTEN.add(load)
        checked.write.parquet(f"{load}/{self.column}={value}")
        return self.publish((str(value), f"{load}/{self.column}={value}", None))

    def current(self, at: int | None = None) -> DataFrame:
        """The rows of every value. A filter on the column reads only its files."""
        paths = [c.location for c in self.commits(at)]
        if not paths:
            return self.spark.createDataFrame([], self.ddl)
        found = self.spark.read.schema(self.ddl).option("basePath", self.path).parquet(*paths)
        return found.drop("load")
