"""The warehouse: dimensions, the balance fact and the job log, kept in files.

A daily run loads every dimension for the run date (each load writes its change
set to a staging table and checks its keys, then commits the dimension's next
version to a new location), then replaces the fact rows of that date. Each job's
start and end are appended to the warehouse's job observations, from which the
run log is derived. A run that stopped part-way is resumed by running the same
date again: jobs already finished for that date are skipped, unfinished ones
rerun, and a rerun of a finished load changes nothing. An earlier date is loaded
by restating it: later loads are undone, then all dates from it on run again.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions.expr import MAX_DATE
from dimsmith.operators.scd2 import FINAL, DimensionSpec, check_run_date, new_versions, scd2_apply_open, scd2_changes
from dimsmith.plans.dimensions import FAMILY_A, DimensionJob
from dimsmith.plans.fact import FACT_DDL, FactInputs, balance_fact
from dimsmith.sources.schemas import OTHER
from dimsmith.sources.sinks import PartitionedTable, StagingTable, VersionedTable, data_files, delete_written, read_if_exists
from dimsmith.sources.tables import Tables

FACT_TABLES = {"columns": "ar_analyis_fct", "rows": "ar_analyis_fct_rows"}
FACT_JOB = "ld_balance_fact"
#: Change sets of up to so many rows are sent to all tasks.
FEW_CHANGES = 500_000


def without_values(rows: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """``rows`` with NULL in the columns that ``erased`` (key, columns) lists for
    their key."""
    gone = erased.groupBy(key).agg(F.collect_set("columns").alias("__gone"))
    found = rows.join(gone, key, "left")
    kept = lambda c: F.when(F.array_contains("__gone", c), None).otherwise(F.col(c)).alias(c)
    return found.select(*(F.col(c) if c == key else kept(c) for c in rows.columns))


def _yyyymmdd(d: _dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


class Warehouse:
    """Dimension and fact tables under ``root``, loaded from ``tables``."""

    def __init__(self, spark: SparkSession, tables: Tables, root: str, jobs: dict[str, DimensionJob] | None = None):
        self.spark = spark
        self.tables = tables
        self.root = root.rstrip("/")
        self.jobs = dict(FAMILY_A if jobs is None else jobs)
        self._dims = {n: VersionedTable(spark, f"{self.root}/dims", n, j.spec.ddl()) for n, j in self.jobs.items()}
        self._staging = {n: StagingTable(spark, f"{self.root}/staging", f"twt_{n}") for n in self.jobs}
        self._facts = {
            layout: PartitionedTable(spark, f"{self.root}/facts", name, FACT_DDL, "rpt_dt_dim_id")
            for layout, name in FACT_TABLES.items()
        }
        self._obs_path = f"{self.root}/job_obs"
        self._lock = threading.Lock()
        self._last_obs_id = 0

    # ---- reading -------------------------------------------------------
    def spec(self, name: str) -> DimensionSpec:
        return self.jobs[name].spec

    def dimension(self, name: str, at: dict[str, int] | None = None) -> DataFrame:
        """Current contents of a dimension (all versions), or those it had when
        :meth:`published` returned ``at``."""
        return self._dims[name].current(at and at[name])

    def published(self) -> dict[str, int]:
        """The state of every table, to read the warehouse as it is now later on
        (until old copies expire)."""
        return {n: t.state() for n, t in [*self._dims.items(), *self._facts.items()]}

    def dimension_after(self, name: str, d: _dt.date) -> DataFrame:
        """The dimension as it was after the load of ``d``."""
        return self._dims[name].as_of_label(check_run_date(d).isoformat())

    def loaded_dates(self, name: str) -> list[str]:
        return self._dims[name].labels()

    def fact(self, layout: str = "columns", at: dict[str, int] | None = None) -> DataFrame:
        """The fact table (every loaded report date), now or as :meth:`published`."""
        return self._facts[layout].current(at and at[layout])

    def new_fact_table(self, name: str) -> PartitionedTable:
        """Another fact table beside the warehouse's own."""
        return PartitionedTable(self.spark, f"{self.root}/facts", f"{name}-{uuid.uuid4().hex[:8]}", FACT_DDL, "rpt_dt_dim_id")

    def job_observations(self) -> DataFrame:
        """Start and end observations of every job this warehouse ran."""
        obs = read_if_exists(self.spark, self._obs_path, OTHER["job_obs"])
        return obs if obs is not None else self.spark.createDataFrame([], OTHER["job_obs"])

    # ---- loading -------------------------------------------------------
    def change_set(self, name: str, d: _dt.date, compare: str = "value") -> DataFrame:
        """Change set a load of ``d`` would stage, against the current version."""
        job = self.jobs[name]
        return scd2_changes(self.source(name, d), self.dimension(name), job.spec, d, compare)

    def load_dimension(self, name: str, d: _dt.date) -> None:
        """Type-2 load of one dimension for ``d``: stage the change set, then
        commit the closed and inserted versions as the next version. Only the
        open versions are read and rewritten; versions this load closes are
        appended as a final segment, and earlier history is never copied."""
        d = check_run_date(d)
        job = self.jobs[name]
        table = self._dims[name]
        later = [lbl for lbl in table.labels() if lbl > d.isoformat()]
        if later:
            raise ValueError(f"{name}: already loaded for {later[-1]}, cannot load {d} before it")
        open_part = table.snapshot()
        changes = scd2_changes(self.source(name, d), open_part, job.spec, d)
        rows_staged, rows_written = Observation(), Observation()
        staged = self._staging[name].load(changes.observe(rows_staged, F.count("*").alias("staged")))
        if not rows_staged.get["staged"]:
            return  # nothing changed (e.g. a rerun of a loaded date): no new version
        if rows_staged.get["staged"] <= FEW_CHANGES:
            staged = F.broadcast(staged)  # the dimension then stays where it is
        versions = scd2_apply_open(open_part, staged, job.spec, d).observe(
            rows_written, F.count_if(FINAL).alias("closed"), F.count_if(~F.col(FINAL)).alias("open")
        )
        with ThreadPoolExecutor(max_workers=1) as audit:
            clashes = audit.submit(self.key_clashes, name, staged)
            written = table.write(versions, d.isoformat(), final_col=FINAL)
            if clashes.result():
                raise ValueError(f"{name}: surrogate keys held by several versions: {clashes.result()}")
        table.publish(written, note=json.dumps(rows_staged.get | rows_written.get))

    def source(self, name: str, d: _dt.date) -> DataFrame:
        """The rows a load of ``d`` compares with the dimension, without erased values."""
        job = self.jobs[name]
        rows = job.conform(self.tables, d)
        erased = read_if_exists(self.spark, self._erased_path(name), f"{job.spec.key} string, columns string")
        return rows if erased is None else without_values(rows, erased, job.spec.key)

    def load_costs(self) -> list[tuple[str, _dt.date, int, int, int, int]]:
        """For each dimension and extract date since its first load: rows staged,
        versions closed, open versions afterwards, and open versions written.
        The counts were taken by the loads themselves."""
        out = []
        for name, table in self._dims.items():
            notes = {c.label: json.loads(c.note) for c in table.commits() if c.note}
            kept = 0
            for day in self.tables.snap_dates():
                note = notes.get(day.isoformat(), {"staged": 0, "closed": 0, "open": 0})
                kept = note["open"] or kept
                out.append((name, day, note["staged"], note["closed"], kept, note["open"]))
        return out

    def key_clashes(self, name: str, staged: DataFrame) -> list[int]:
        """Some surrogate keys of staged versions that another staged or
        published version has, too (a hash collision). Only the key columns of
        the published versions are read."""
        spec = self.spec(name)
        if not spec.surrogate:
            return []
        new = new_versions(staged, spec).groupBy(spec.surrogate).agg(F.min(spec.key).alias("low"), F.max(spec.key).alias("high"), F.max(spec.eff).alias("new_eff"))
        clashes = new.where("low != high").select(spec.surrogate)
        if self._dims[name].commits():
            old = self.dimension(name).select(spec.surrogate, spec.key, spec.eff)
            other = (F.col(spec.key) != F.col("low")) | (F.col(spec.eff) != F.col("new_eff"))
            clashes = clashes.union(old.join(new, spec.surrogate).where(other).select(spec.surrogate)).distinct()
        return [r[0] for r in clashes.limit(10).collect()]

    def dimension_for(self, name: str, d: _dt.date) -> DataFrame:
        """Versions of a dimension that can be valid on or after ``d``: the
        open versions and those closed after ``d`` (for a load of the latest
        date, just the open versions)."""
        return self._dims[name].current_after(check_run_date(d).isoformat())

    def fact_inputs(self, d: _dt.date | None = None) -> FactInputs:
        """Inputs of the fact; for one report date ``d`` the dimensions are
        limited to the versions that can be valid on it."""
        t = self.tables
        dim = self.dimension if d is None else (lambda n: self.dimension_for(n, d))
        return FactInputs(
            lines=t.table("ar_tvr_smy"),
            ar=t.table("ar"),
            pd=t.table("pd"),
            cst=t.table("cst"),
            ou=t.table("ou"),
            arx_pd=t.table("arx_pd_rltnp"),
            arx_ip=t.table("arx_ip_rltnp"),
            ac_ar_dim=dim("ac_ar_dim"),
            pd_dim=dim("pd_dim"),
            cst_dim=dim("cst_dim"),
            ou_dim=dim("ou_dim"),
            ccy_dim=dim("ccy_dim"),
        )

    def load_fact(self, d: _dt.date, layout: str = "columns", table: PartitionedTable | None = None, lines: DataFrame | None = None) -> None:
        """Replace the fact rows of report date ``d`` as a unit (other dates
        untouched), in the warehouse's fact table or in ``table``, from the
        warehouse's balance lines or from a corrected delivery of them."""
        d = check_run_date(d)
        src = self.fact_inputs(d)
        rows = balance_fact(src if lines is None else replace(src, lines=lines), d, layout)
        (table or self._facts[layout]).replace(rows, _yyyymmdd(d))

    def reload_facts(self, dates: list[_dt.date], lines: DataFrame, layout: str = "columns", table: PartitionedTable | None = None) -> dict[_dt.date, BaseException | None]:
        """Reload several dates from corrected balance lines. A date whose load
        fails keeps its old rows and the others go on; returns each date with
        its error, if any."""
        outcome: dict[_dt.date, BaseException | None] = {}
        for d in sorted(check_run_date(x) for x in dates):
            try:
                self.load_fact(d, layout, table, lines)
                outcome[d] = None
            except (PySparkException, Py4JJavaError) as exc:
                outcome[d] = exc
        return outcome

    def fact_rows_of(self, d: _dt.date, layout: str = "columns") -> DataFrame:
        d = check_run_date(d)
        return self.fact(layout).where(F.col("rpt_dt_dim_id") == _yyyymmdd(d))

    # ---- job log -------------------------------------------------------
    def _observe(self, rows: list[tuple[str, _dt.date, str, _dt.datetime, str]]) -> None:
        """Append job observations ``(job_nm, etl_dt, run_id, start, state)``
        in one write."""
        if not rows:
            return
        now = _dt.datetime.now().replace(microsecond=0)
        with self._lock:
            # Ids grow with time, so a job's end outranks its start even when
            # both are observed within the same second.
            base = max(time.time_ns(), self._last_obs_id + 1)
            self._last_obs_id = base + len(rows)
            data = [(base + i, j, d, r, st, now, state, now) for i, (j, d, r, st, state) in enumerate(rows)]
            # Partitioned by business date: resuming a date reads only its rows.
            self.spark.createDataFrame(data, OTHER["job_obs"]).coalesce(1).write.mode("append").partitionBy(
                "etl_dt"
            ).parquet(self._obs_path)

    def _finished_jobs(self, d: _dt.date) -> set[str]:
        obs = self.job_observations().where(F.col("etl_dt") == F.lit(d))
        latest = obs.groupBy("job_nm").agg(F.max_by("state", F.struct("observed_at", "obs_id")).alias("state"))
        return {r.job_nm for r in latest.where(F.col("state") == "SUCCEEDED").collect()}

    def _run_jobs(self, d: _dt.date, work: dict[str, object], parallel: bool) -> None:
        """Run independent jobs, logging their starts in one write and their
        ends (SUCCEEDED or FAILED) in another; re-raise the first failure."""
        start = _dt.datetime.now().replace(microsecond=0)
        runs = {job: f"jr_{uuid.uuid4().hex}" for job in work}
        self._observe([(job, d, runs[job], start, "RUNNING") for job in work])
        errors: dict[str, BaseException] = {}

        def one(job: str) -> None:
            try:
                work[job]()
            except BaseException as exc:  # recorded, then re-raised below
                errors[job] = exc

        if parallel and len(work) > 1:
            with ThreadPoolExecutor(max_workers=len(work)) as pool:
                list(pool.map(one, list(work)))
        else:
            for job in work:
                one(job)
        self._observe([(job, d, runs[job], start, "FAILED" if job in errors else "SUCCEEDED") for job in work])
        if errors:
            raise next(iter(errors.values()))

    def run_day(
        self,
        d: _dt.date,
        layouts: tuple[str, ...] = ("columns",),
        parallel: bool = True,
        rerun: bool = False,
        fact_runner: ThreadPoolExecutor | None = None,
    ):
        """Load every dimension for ``d`` (independent loads run concurrently),
        then the fact. Jobs that already finished for ``d`` are skipped unless
        ``rerun`` is set; a rerun of a finished load changes nothing. With a
        ``fact_runner`` the fact load is submitted to it and its future
        returned, so the next date's dimensions can load meanwhile (the fact
        looks versions up as of ``d``, which later loads do not change)."""
        d = check_run_date(d)
        done = set() if rerun else self._finished_jobs(d)
        dims = {f"ld_{n}": (lambda n=n: self.load_dimension(n, d)) for n in self.jobs if f"ld_{n}" not in done}
        self._run_jobs(d, dims, parallel)
        facts = {}
        for layout in layouts:
            job_nm = FACT_JOB if layout == "columns" else f"{FACT_JOB}_{layout}"
            if job_nm not in done:
                facts[job_nm] = lambda layout=layout: self.load_fact(d, layout)
        if fact_runner is not None:
            return fact_runner.submit(self._run_jobs, d, facts, parallel)
        self._run_jobs(d, facts, parallel)
        return None

    def restate(self, d: _dt.date, layouts: tuple[str, ...] = ("columns",)) -> None:
        """Run the batch again for ``d`` and every later extract date, as if their
        first runs had never been: dimensions go back to how they stood before
        ``d``, then each date loads, in order. Facts of earlier dates are left
        alone; what was published before stays readable (:meth:`published`)."""
        d = check_run_date(d)
        days = [x for x in self.tables.snap_dates() if x >= d]
        for table in self._dims.values():
            table.undo(d.isoformat())
        for table in self._facts.values():
            for gone in [c.label for c in table.commits() if c.label >= str(_yyyymmdd(d)) and c.label not in {str(_yyyymmdd(x)) for x in days}]:
                table.replace(self.spark.createDataFrame([], FACT_DDL), int(gone))
        for day in days:
            self.run_day(day, layouts, rerun=True)

    def _erased_path(self, name: str) -> str:
        return f"{self.root}/erased/{name}"

    def erase(self, name: str, keys: DataFrame, columns: tuple[str, ...]) -> None:
        """Erase the values of ``columns`` from every version of the given keys of
        a dimension. Versions, surrogate keys and dates stay as they are. The
        keys are remembered, so that later loads bring nothing back, and copies
        that still hold the values are deleted."""
        spec, table = self.spec(name), self._dims[name]
        asked = keys.select(F.col(spec.key), F.explode(F.array(*map(F.lit, columns))).alias("columns"))
        asked.distinct().write.mode("append").parquet(self._erased_path(name))
        erased = self.spark.read.schema(f"{spec.key} string, columns string").parquet(self._erased_path(name))
        versions = without_values(self.dimension(name), erased, spec.key).withColumn(FINAL, F.col(spec.end) < F.lit(MAX_DATE))
        if table.labels():
            table.publish(table.write(versions, table.labels()[-1], final_col=FINAL), rewritten=True)
        table.expire()
        delete_written(self.spark, f"{self.root}/staging", set())

    def expire(self) -> dict[str, tuple[int, int]]:
        """Delete copies that reading the current tables doesn't need: replaced
        versions, staging tables and what loads that never finished have left.
        Returns the data files of each table before and after."""
        tables = {**self._dims, **{FACT_TABLES[layout]: t for layout, t in self._facts.items()}}
        before = {n: data_files(self.spark, t.path) for n, t in tables.items()}
        for table in tables.values():
            table.expire()
        delete_written(self.spark, f"{self.root}/staging", set())
        return {n: (before[n], data_files(self.spark, t.path)) for n, t in tables.items()}

    def fork(self, name: str, d: _dt.date, root: str) -> "Warehouse":
        """A new warehouse under ``root`` whose ``name`` dimension starts from
        the version committed by the load of ``d`` here (shared, not copied:
        committed locations are never modified)."""
        other = Warehouse(self.spark, self.tables, root, {name: self.jobs[name]})
        mine = self._dims[name]
        other._dims[name].adopt(mine.latest_commit(check_run_date(d).isoformat()), mine)
        return other

    def verify_surrogate_keys(self) -> None:
        """Fail if any surrogate key is held by two versions of a dimension
        (a hash collision), so a build with one is never published."""
        from dimsmith.plans.audits import surrogate_key_check

        dims = {n: (self.dimension(n), j.spec.surrogate) for n, j in self.jobs.items() if j.spec.surrogate}
        if not dims:
            return
        clashes = surrogate_key_check(dims).limit(10).collect()
        if clashes:
            raise ValueError(f"surrogate keys held by several versions: {[tuple(r) for r in clashes]}")

    def backfill(self, dates: list[_dt.date] | None = None, layouts: tuple[str, ...] = ("columns",)) -> "Warehouse":
        """Load every extract date in ascending order, dimensions before facts."""
        days = sorted(self.tables.snap_dates() if dates is None else [check_run_date(x) for x in dates])
        with ThreadPoolExecutor(max_workers=1) as facts:
            pending = [self.run_day(d, layouts, fact_runner=facts) for d in days]
            for f in pending:
                if f is not None:
                    f.result()
        return self


__all__ = ["Warehouse", "FACT_TABLES"]
