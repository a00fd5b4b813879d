"""Runnable warehouse jobs: each takes a session and a source folder of raw
tables and returns its result as a DataFrame.

The warehouse a source folder feeds is built once per application under the
shared work folder (every extract date, dimensions then fact) and reused by
the jobs and reports that read it.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.operators.runlog import upsert_log
from dimsmith.operators.scd2 import scd2_changes, scd2_expire, scd2_history
from dimsmith.plans import audits, exposure
from dimsmith.plans import dimensions as dims
from dimsmith.plans.monthly import MonthlyBalances
from dimsmith.plans.warehouse import FACT_TABLES, Warehouse
from dimsmith.session import work_dir
from dimsmith.sources.sinks import StagingTable
from dimsmith.sources.tables import Tables

_BUILT: dict[tuple[str, str, str], Warehouse] = {}
_BUILD_LOCK = threading.Lock()


def _root(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """Folder for this application's tables built from ``source_dir``. It is
    keyed by the application too: a later application builds afresh rather
    than resuming files another (possibly older) build left behind. A
    ``Warehouse`` constructed with an explicit root is what resumes."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    app = spark.sparkContext.applicationId.replace("/", "_")
    return f"{work_dir(spark)}/{purpose}-{tag}-{app}"


def warehouse(spark: SparkSession, source_dir: str, facts: bool = True) -> Warehouse:
    """The warehouse fed by ``source_dir``, loaded through its last extract date.
    Jobs that only need its dimensions ask for it without ``facts``; these are
    added when another job asks for them."""
    source = spark.sparkContext.applicationId, os.path.abspath(source_dir)
    with _BUILD_LOCK:
        whole, dimensions = (_BUILT.get((*source, part)) for part in ("wh", "dims"))
        wh = whole if facts else whole or dimensions
        if wh is None:
            wh = dimensions or Warehouse(spark, Tables(spark, source_dir), _root(spark, source_dir, "warehouse"))
            wh.backfill(layouts=("columns",) if facts else ())
            _BUILT[*source, "wh" if facts else "dims"] = wh
    return wh


def last_date(spark: SparkSession, source_dir: str) -> _dt.date:
    return Tables(spark, source_dir).snap_dates()[-1]


def _dates(spark: SparkSession, source_dir: str) -> list[_dt.date]:
    return Tables(spark, source_dir).snap_dates()


# ---- dimension loads ---------------------------------------------------------
def loaded_dimension(spark: SparkSession, source_dir: str, name: str, d: _dt.date | None = None) -> DataFrame:
    """A dimension after the load of ``d`` (default: its last extract date). It
    is read from this folder's warehouse if that is built; else it alone is
    loaded, from its own extracts."""
    app, source = spark.sparkContext.applicationId, os.path.abspath(source_dir)
    with _BUILD_LOCK:
        wh = next((_BUILT[app, source, part] for part in ("wh", "dims", name) if (app, source, part) in _BUILT), None)
        if wh is None:
            job, tables = dims.FAMILY_A[name], Tables(spark, source_dir)
            wh = Warehouse(spark, tables, f"{_root(spark, source_dir, 'alone')}/{uuid.uuid4().hex[:8]}", {name: job})
            for day in tables.snap_dates(job.extract):
                wh.load_dimension(name, day)
            _BUILT[app, source, name] = wh
    return wh.dimension(name) if d is None else wh.dimension_after(name, d)


def load_ou_dim(spark: SparkSession, source_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Organisation unit dimension after the load of ``d``, the last extract date by default."""
    return loaded_dimension(spark, source_dir, "ou_dim", d)


def load_ccy_dim(spark: SparkSession, source_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Currency dimension after the load of ``d``, the last extract date by default."""
    return loaded_dimension(spark, source_dir, "ccy_dim", d)


def load_pd_dim(spark: SparkSession, source_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Product dimension after the load of ``d``, the last extract date by default."""
    return loaded_dimension(spark, source_dir, "pd_dim", d)


def load_rsc_dim(spark: SparkSession, source_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Resource dimension after the load of ``d``, the last extract date by default."""
    return loaded_dimension(spark, source_dir, "rsc_dim", d)


def load_cst_dim(spark: SparkSession, source_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Customer dimension after the load of ``d``, the last extract date by default."""
    return loaded_dimension(spark, source_dir, "cst_dim", d)


def load_ac_ar_dim(spark: SparkSession, source_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Account dimension after the load of ``d``, the last extract date by default."""
    return loaded_dimension(spark, source_dir, "ac_ar_dim", d)


def rebuild_cst_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension rebuilt from every extract date in one pass
    (the initial-load path); equal to loading the dates one by one."""
    t = Tables(spark, source_dir)
    rows = dims.customer_sources(t.table("cst"), t.table("ip"), t.table("ipx_ip_rltnp"), t.table("ou"))
    return scd2_history(rows, dims.CST_DIM)


def current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open product versions as the next day's load reads them."""
    d = last_date(spark, source_dir)
    dim = load_pd_dim(spark, source_dir)
    return dim.where((F.col("end_dt") == F.lit(dims.MAX_DATE)) & (F.col("eff_dt") <= F.lit(d)))


def dim_as_of(spark: SparkSession, source_dir: str, at: _dt.date | None = None) -> DataFrame:
    """Customer versions valid on ``at`` (default: the third extract date)."""
    days = _dates(spark, source_dir)
    day = at or days[min(2, len(days) - 1)]
    dim = load_cst_dim(spark, source_dir)
    return dim.where((F.col("eff_dt") <= F.lit(day)) & (F.lit(day) < F.col("end_dt")))


def dim_change_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging table of the last date's product load: its change set against
    the dimension as committed by the previous date's load."""
    wh = warehouse(spark, source_dir, facts=False)
    days = _dates(spark, source_dir)
    d, prev = days[-1], days[-2]
    job = wh.jobs["pd_dim"]
    changes = scd2_changes(job.conform(wh.tables, d), wh.dimension_after("pd_dim", prev), job.spec, d)
    staging = StagingTable(spark, f"{wh.root}/staging", "twt_pd_dim")
    return staging.load(changes.select("pd_id", "pd_code", "src_stm_id", "eff_dt", "end_dt", "rec_ind"))


def hash_change_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer change set of the last date found by fingerprint comparison."""
    wh = warehouse(spark, source_dir, facts=False)
    days = _dates(spark, source_dir)
    d, prev = days[-1], days[-2]
    job = wh.jobs["cst_dim"]
    return scd2_changes(
        job.conform(wh.tables, d), wh.dimension_after("cst_dim", prev), job.spec, d, compare="hash", with_hash=True
    )


def expire_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing half only of the last date's unit load, applied to the
    dimension as committed by the previous date's load."""
    wh = warehouse(spark, source_dir, facts=False)
    days = _dates(spark, source_dir)
    d, prev = days[-1], days[-2]
    job = wh.jobs["ou_dim"]
    before = wh.dimension_after("ou_dim", prev)
    changes = scd2_changes(job.conform(wh.tables, d), before, job.spec, d)
    return scd2_expire(before, changes, job.spec, d)


# ---- fact loads ----------------------------------------------------------------
def load_balance_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the balance fact of the last extract date (one row per
    customer-unit pairing) and return that date's rows."""
    wh = warehouse(spark, source_dir)
    d = last_date(spark, source_dir)
    wh.load_fact(d, "columns")
    return wh.fact_rows_of(d, "columns")


def load_balance_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the last date's fact in the one-row-per-link layout."""
    wh = warehouse(spark, source_dir)
    d = last_date(spark, source_dir)
    wh.load_fact(d, "rows")
    return wh.fact_rows_of(d, "rows")


def backfill_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table after loading every extract date in order."""
    return warehouse(spark, source_dir).fact()


def rerun_balance_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Into an empty fact table, load the day before the last extract date,
    then the last date, then the first of them again (a restart whose outcome
    was unknown). Each date is replaced as a unit, so nothing is duplicated."""
    wh = warehouse(spark, source_dir, facts=False)
    days = _dates(spark, source_dir)
    table = wh.new_fact_table("rerun")
    for d in (days[-2], days[-1], days[-2]):
        wh.load_fact(d, "columns", table)
    return table.current()


def reload_corrected(wh: Warehouse, dates: list[_dt.date], corrected: DataFrame, again: list[_dt.date]) -> DataFrame:
    """Load ``dates`` into a fact table of their own, then reload those of
    ``again`` from corrected balance lines. Per date: whether its rows were
    ``replaced``, or stay because its reload ``failed`` or there was ``none``,
    and what the table holds afterwards."""
    table = wh.new_fact_table("corrected")
    for d in dates:
        wh.load_fact(d, table=table)
    errors = wh.reload_facts(again, corrected, table=table)
    reload = {d: "none" if d not in errors else "failed" if errors[d] else "replaced" for d in dates}
    outcome = wh.spark.createDataFrame([(d.year * 10000 + d.month * 100 + d.day, r) for d, r in reload.items()], "rpt_dt_dim_id int, reload string")
    held = table.current().groupBy("rpt_dt_dim_id").agg(
        F.count("*").alias("fct_rows"), F.sum(F.col("cls_bal_lcy").cast("decimal(28,0)")).cast("decimal(38,0)").alias("bal_lcy")
    )
    return outcome.join(held, "rpt_dt_dim_id", "left").na.fill(0, ["fct_rows"])


def rerun_dim_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension through the day before the last extract
    date, then load that day again: the rerun detects no change."""
    days = _dates(spark, source_dir)
    root = f"{_root(spark, source_dir, 'rerun-dim')}/{uuid.uuid4().hex[:8]}"
    # The warehouse's own history holds the dimension as committed by each
    # date's load; the rerun starts from the one of the day before the last.
    wh = warehouse(spark, source_dir, facts=False).fork("cst_dim", days[-2], root)
    wh.load_dimension("cst_dim", days[-2])
    return wh.dimension("cst_dim")


def daily_batch_run(spark: SparkSession, source_dir: str, d: _dt.date | None = None) -> DataFrame:
    """Run the batch of one business date (default: the last extract date):
    every dimension load, then the fact load, each logged; returns the run
    log rows of that date."""
    wh = warehouse(spark, source_dir)
    day = d or last_date(spark, source_dir)
    wh.run_day(day, rerun=True)
    obs = wh.job_observations().where(F.col("etl_dt") == F.lit(day))
    return upsert_log(None, obs).drop("obs_id")


def warehouse_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run log of the warehouse's own jobs over every loaded date: per job and
    business date, its latest logged state, status code and times."""
    return upsert_log(None, warehouse(spark, source_dir).job_observations()).drop("obs_id")


def replay_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version counts of every dimension rebuilt over all extract dates."""
    wh = warehouse(spark, source_dir, facts=False)
    last = last_date(spark, source_dir)
    out = None
    for name in dims.FAMILY_A:
        dim = wh.dimension(name)
        part = dim.agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("end_dt") == F.lit(dims.MAX_DATE)).alias("open_versions"),
            F.count_distinct(wh.spec(name).key).alias("keys"),
            F.count_if(F.col("end_dt") == F.lit(last)).alias("closed_on_last"),
        ).select(F.lit(name).alias("dim_nm"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def surrogate_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys held by more than one version in any dimension."""
    wh = warehouse(spark, source_dir, facts=False)
    return audits.surrogate_key_check({n: (wh.dimension(n), wh.spec(n).surrogate) for n in dims.FAMILY_A})


def vanished_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open account versions whose arrangement is missing from the last extract."""
    t = Tables(spark, source_dir)
    return audits.vanished_keys(load_ac_ar_dim(spark, source_dir), t.table("ar"), "ar_id", "ac_ar_dim_id", last_date(spark, source_dir))


def customer_history_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: versions, first and last version start, changes, open."""
    return audits.history_timeline(load_cst_dim(spark, source_dir), "cst_id")


def dim_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose versions overlap, leave gaps, are empty or not once open."""
    return audits.dim_integrity_check(load_cst_dim(spark, source_dir), "cst_id")


def attribute_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column-level changes between consecutive customer versions."""
    return audits.attribute_change_log(load_cst_dim(spark, source_dir), "cst_id", list(dims.CST_DIM.tracked))


def resolve_account_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account key of each arrangement of the last extract date."""
    d = last_date(spark, source_dir)
    ar_day = Tables(spark, source_dir).snapshot("ar", d)
    return audits.resolve_account_keys(ar_day, load_ac_ar_dim(spark, source_dir), d)


def balance_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every balance line with the account version valid on its own date."""
    lines = Tables(spark, source_dir).table("ar_tvr_smy")
    return audits.balance_point_in_time(lines, load_ac_ar_dim(spark, source_dir))


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals of summary lines against the loaded fact, per date."""
    t = Tables(spark, source_dir)
    return audits.fact_reconciliation(t.table("ar_tvr_smy"), t.table("ar"), warehouse(spark, source_dir).fact())


def unresolved_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows missing each dimension key, per report date."""
    return audits.unresolved_fact_keys(warehouse(spark, source_dir).fact())


def balance_by_unit_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact totals per report date, unit key and currency key."""
    return audits.balance_by_unit_currency(warehouse(spark, source_dir).fact())


def balance_by_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact totals per report date and customer type."""
    wh = warehouse(spark, source_dir)
    return audits.balance_by_customer_type(wh.fact(), wh.dimension("cst_dim"))


def audit_sample_fact(spark: SparkSession, source_dir: str, seed: int = 17) -> DataFrame:
    """A repeatable random sample of up to five fact rows per date and unit key."""
    return audits.audit_sample(warehouse(spark, source_dir).fact(), 5, seed)


def row_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of each conformed customer row, for every extract date."""
    t = Tables(spark, source_dir)
    rows = dims.customer_sources(t.table("cst"), t.table("ip"), t.table("ipx_ip_rltnp"), t.table("ou")).distinct()
    return audits.row_fingerprints(rows, "cst_id", list(dims.CST_DIM.tracked))


def fact_skew_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of lines and fact rows of the largest arrangement and customer."""
    t = Tables(spark, source_dir)
    return audits.fact_skew_profile(t.table("ar_tvr_smy"), t.table("arx_ip_rltnp"), warehouse(spark, source_dir).fact())


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row for each customer of the last extract date."""
    t = Tables(spark, source_dir)
    raw = [t.table(n) for n in ("ar", "arx_ip_rltnp", "arx_pd_rltnp", "ar_tvr_smy")]
    d = last_date(spark, source_dir)
    return exposure.customer_profile(t.table("cst"), warehouse(spark, source_dir).dimension("cst_dim"), *raw, d)


def monthly_balance_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly balances per account and currency over every extract date."""
    t = Tables(spark, source_dir)
    monthly = MonthlyBalances(spark, f"{_root(spark, source_dir, 'monthly')}/{uuid.uuid4().hex[:8]}")
    monthly.load(_dates(spark, source_dir), t.table("ar_tvr_smy"), t.table("ar"))
    return monthly.fact()


# ---- upkeep ------------------------------------------------------------------------
def own_warehouse(spark: SparkSession, tables: Tables, purpose: str) -> Warehouse:
    """A warehouse of its own, for jobs that change or expire what is stored."""
    return Warehouse(spark, tables, f"{_root(spark, tables.root, purpose)}/{uuid.uuid4().hex[:8]}").backfill()


def dim_load_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows staged, versions closed, and open versions kept and written by the
    load of each dimension and date, as counted by the loads themselves."""
    ddl = "dim_nm string, load_dt date, rows_staged bigint, versions_closed bigint, open_versions bigint, open_rewritten bigint"
    return spark.createDataFrame(warehouse(spark, source_dir, facts=False).load_costs(), ddl)


def expire_old_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a warehouse, delete every stored copy that its current tables don't
    need, and count what is left in each."""
    wh = own_warehouse(spark, Tables(spark, source_dir), "expiry")
    files = wh.expire()
    out = None
    for stored, (before, after) in files.items():
        if stored == FACT_TABLES["rows"]:
            continue
        fact = stored == FACT_TABLES["columns"]
        rows = (wh.fact() if fact else wh.dimension(stored)).agg(F.count("*").alias("rows_kept"))
        name = "balance_fact" if fact else stored
        part = rows.select(F.lit(name).alias("tbl_nm"), "rows_kept", *(F.lit(n).cast("long").alias(c) for n, c in ((before, "files_before"), (after, "files_after"))))
        out = part if out is None else out.unionByName(part)
    return out


# ---- dated family ------------------------------------------------------------------
def dated_dimension(
    spark: SparkSession, source_dir: str, name: str, location_links: DataFrame | None = None
) -> DataFrame:
    """A dated-family dimension loaded over every extract date from empty.
    The customer variant needs the party-to-location bridge."""
    if name == "cst_dim_dated":
        if location_links is None:
            raise ValueError("the dated customer load needs the party-to-location bridge")
        job = dims.DimensionJob(dims.CST_DIM_DATED, lambda t, d: dims.conform_cst_dated(t, d, location_links), "cst")
    else:
        job = dims.DATED[name]
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), name)
    with _BUILD_LOCK:
        wh = _BUILT.get(key) if location_links is None else None
        if wh is None:
            root = f"{_root(spark, source_dir, 'dated')}/{name}-{uuid.uuid4().hex[:8]}"
            wh = Warehouse(spark, Tables(spark, source_dir), root, {name: job})
            for d in wh.tables.snap_dates(job.extract):
                wh.load_dimension(name, d)
            if location_links is None:
                _BUILT[key] = wh
    return wh.dimension(name)


def load_ccy_dim_dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated currency dimension over every extract date."""
    return dated_dimension(spark, source_dir, "ccy_dim_dated")


def load_ou_dim_dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated unit dimension (code from org_code) over every extract date."""
    return dated_dimension(spark, source_dir, "ou_dim_dated")


def version_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated unit versions merged where only the validity dates differ."""
    return audits.version_compaction(load_ou_dim_dated(spark, source_dir), "ou_id", ["ou_code", "src_stm_id"])
