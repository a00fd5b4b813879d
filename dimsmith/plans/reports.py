"""Reports over the raw tables: balances, relationships, extract changes.

Each report is a function of DataFrames; ``dimsmith.plans.report_jobs`` binds
them to a source folder. Balance lines are aggregated per arrangement-day
before they meet the relationship tables wherever the result allows it, so an
arrangement holding a large share of the lines is reduced map-side instead of
loading one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions import codes
from dimsmith.operators.joins import broadcast_if_small, follow_roles
from dimsmith.operators.temporal import as_of

DEC = "decimal(38,2)"


def _valid_for(day: Column) -> Column:
    return (F.col("eff_dt") <= day) & (day < F.col("end_dt"))


def _typed_links(bridge: DataFrame, type_col: str, classification: str, subject: str, target: str) -> DataFrame:
    return bridge.where(F.col(type_col) == F.lit(codes.type_id(classification))).select(
        F.col(subject).alias("__s"), F.col(target).alias("__t"), "eff_dt", "end_dt"
    )


def links_on_days(days: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Link targets valid on each (key, snap_dt) of ``days``: ``key, snap_dt, __t``."""
    j = days.join(links, (days[key] == links["__s"]) & _valid_for(days["snap_dt"]), "inner")
    return j.select(key, "snap_dt", "__t")


# ---- balance lines -----------------------------------------------------------
def orphan_lines(lines: DataFrame, ar: DataFrame) -> DataFrame:
    """Balance lines whose arrangement has no row in the same day's extract."""
    return lines.join(ar.select("ar_id", "snap_dt"), ["ar_id", "snap_dt"], "left_anti").select(
        "smy_id", "ar_id", "ccy_id", "cls_bal_lcy", "snap_dt"
    )


def unknown_currency_lines(lines: DataFrame, ccy: DataFrame) -> DataFrame:
    """Lines without a currency, or whose currency is not in that day's extract."""
    cols = ["smy_id", "snap_dt", "ar_id", "ccy_id", "cls_bal_lcy"]
    known = broadcast_if_small(ccy.select("ccy_id", "snap_dt").distinct())
    unknown = lines.where(F.col("ccy_id").isNotNull()).join(known, ["ccy_id", "snap_dt"], "left_anti")
    return (
        lines.where(F.col("ccy_id").isNull()).select(*cols, F.lit("NULL").alias("reason"))
        .unionByName(unknown.select(*cols, F.lit("UNKNOWN").alias("reason")))
    )


def currency_exposure(lines: DataFrame) -> DataFrame:
    """Per date and currency (NULL its own group): lines, exact sums, negatives."""
    return lines.groupBy("snap_dt", "ccy_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("cls_bal_fcy").cast(DEC).alias("bal_fcy"),
        F.sum("cls_bal_lcy").cast(DEC).alias("bal_lcy"),
        F.count_if(F.col("cls_bal_lcy") < 0).alias("neg_lines"),
    )


def _per_arrangement_day(lines: DataFrame, ar: DataFrame) -> DataFrame:
    """Line count and exact local balance per arrangement-day, for days whose
    arrangement extract holds the arrangement. Lines are aggregated first (map
    side), so an arrangement with a large share of lines is one row per task
    before anything is shuffled or joined."""
    per = lines.groupBy("ar_id", "snap_dt").agg(F.count(F.lit(1)).alias("__n"), F.sum("cls_bal_lcy").alias("__bal"))
    return per.join(ar.select("ar_id", "snap_dt").distinct(), ["ar_id", "snap_dt"], "left_semi")


def balance_by_product(lines: DataFrame, ar: DataFrame, arx_pd: DataFrame, pd: DataFrame) -> DataFrame:
    """Per date and master product code: lines and local balance. A line counts
    once under each distinct code its arrangement reaches that day, or under
    NULL if none."""
    per_ad = _per_arrangement_day(lines, ar)
    days = per_ad.select("ar_id", "snap_dt")
    links = _typed_links(arx_pd, "arx_pd_rltnp_tp_id", codes.MASTER_PRODUCT, "ar_id", "pd_id")
    reached = links_on_days(days, links, "ar_id")
    prod = pd.select(F.col("pd_id").alias("__t"), "snap_dt", F.col("unq_id_in_src_stm").alias("pd_code"))
    code_rows = reached.join(prod, ["__t", "snap_dt"], "inner").select("ar_id", "snap_dt", "pd_code").distinct()
    j = per_ad.join(code_rows, ["ar_id", "snap_dt"], "left")
    return j.groupBy("snap_dt", "pd_code").agg(
        F.sum("__n").alias("lines"), F.sum("__bal").cast(DEC).alias("bal_lcy")
    )


def holder_links(days: DataFrame, arx_ip: DataFrame) -> DataFrame:
    """Distinct non-NULL holders of each arrangement-day: ``ar_id, snap_dt, ip_id``."""
    links = _typed_links(arx_ip, "arx_ip_rltnp_tp_id", codes.AR_X_CST, "ar_id", "ip_id").where(
        F.col("__t").isNotNull()
    )
    return links_on_days(days, links, "ar_id").select("ar_id", "snap_dt", F.col("__t").alias("ip_id")).distinct()


def with_holders(days: DataFrame, arx_ip: DataFrame) -> DataFrame:
    """Rows of arrangement-days, each once for every distinct holder; ``ip_id`` is
    NULL where there is none."""
    links = _typed_links(arx_ip, "arx_ip_rltnp_tp_id", codes.AR_X_CST, "ar_id", "ip_id").where(F.col("__t").isNotNull())
    found = days.join(links, (days["ar_id"] == links["__s"]) & _valid_for(days["snap_dt"]), "left")
    return found.select(*days.columns, F.col("__t").alias("ip_id")).distinct()


def customer_balance_daily(lines: DataFrame, ar: DataFrame, arx_ip: DataFrame) -> DataFrame:
    """Per holder and date: arrangements held, their lines and total local
    balance (each holder credited the full balance of a shared arrangement)."""
    per_ad = _per_arrangement_day(lines, ar)
    holders = holder_links(per_ad.select("ar_id", "snap_dt"), arx_ip)
    j = per_ad.join(holders, ["ar_id", "snap_dt"], "inner")
    return j.groupBy("ip_id", "snap_dt").agg(
        F.count(F.lit(1)).alias("arrangements"),
        F.sum("__n").alias("lines"),
        F.sum("__bal").cast(DEC).alias("bal_lcy"),
    )


def top_customers_by_balance(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` holders with the largest balance per date (ties by holder id).
    Spark limits each date's candidates per task before the shuffle, so a date
    never brings all its holders into one task."""
    w = Window.partitionBy("snap_dt").orderBy(F.desc("bal_lcy"), F.asc("ip_id"))
    ranked = daily.where(F.col("bal_lcy").isNotNull()).withColumn("rnk", F.row_number().over(w))
    return ranked.where(F.col("rnk") <= k).select("snap_dt", F.col("rnk").cast("int"), "ip_id", "bal_lcy")


def balance_day_over_day(lines: DataFrame) -> DataFrame:
    """Each arrangement's total local balance per date against the calendar
    day before (NULL when it had no lines that day)."""
    bal = lines.groupBy("ar_id", "snap_dt").agg(F.sum("cls_bal_lcy").cast(DEC).alias("bal"))
    prev = bal.select("ar_id", F.date_add("snap_dt", 1).alias("snap_dt"), F.col("bal").alias("prev_bal"))
    first = lines.select(F.min("snap_dt")).scalar()
    out = bal.where(F.col("snap_dt") > first).join(prev, ["ar_id", "snap_dt"], "left")
    return out.select("ar_id", "snap_dt", "bal", "prev_bal", (F.col("bal") - F.col("prev_bal")).cast(DEC).alias("delta"))


def dormant_arrangements(ar: DataFrame, lines: DataFrame) -> DataFrame:
    """Arrangements present on every extract date whose every balance line
    (any date) is exactly zero, with their status on the last date."""
    n_dates = ar.select(F.count_distinct("snap_dt")).scalar()
    last = ar.select(F.max("snap_dt")).scalar()
    present = ar.groupBy("ar_id").agg(
        F.count_distinct("snap_dt").alias("__days"),
        F.max(F.when(F.col("snap_dt") == last, F.col("ar_st"))).alias("ar_st"),
    ).where(F.col("__days") == n_dates)
    per_ar = lines.groupBy("ar_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("cls_bal_lcy").isNull() | (F.col("cls_bal_lcy") != 0)).alias("__live"),
    ).where(F.col("__live") == 0)
    return present.join(per_ar, "ar_id").select("ar_id", "lines", "ar_st")


# ---- relationships ---------------------------------------------------------------
def arrangement_roles(ar_day: DataFrame, arx_ip: DataFrame, d: _dt.date) -> DataFrame:
    """Customer and unit links of each arrangement of ``d`` valid on ``d``,
    one row per link; arrangements without one keep a row of NULLs."""
    arr = ar_day.select("ar_id").distinct()
    out = follow_roles(arr, arx_ip, "ar_id", "arx_ip_rltnp_tp_id", [codes.AR_X_CST, codes.AR_X_OU], d, "ip_id")
    return out.select("ar_id", "role", "ip_id")


def cst_primary_unit(cst_day: DataFrame, ipx: DataFrame, ou_day: DataFrame, d: _dt.date) -> DataFrame:
    """Each customer's primary-unit links valid on ``d`` with the unit's code;
    unlinked customers keep one row of NULLs."""
    cust = cst_day.select("cst_id").distinct()
    links = as_of(_typed_links(ipx, "ipx_ip_rltnp_tp_id", codes.IP_X_OU, "sbj_ip_id", "obj_ip_id"), d)
    unit = ou_day.select(F.col("ou_id").alias("__t"), "ou_code").distinct()
    linked = links.select("__s", "__t").join(unit, "__t", "left")
    out = cust.join(linked, cust["cst_id"] == linked["__s"], "left")
    return out.select("cst_id", F.col("__t").alias("ou_id"), "ou_code")


def joint_accounts(ar_day: DataFrame, arx_ip: DataFrame, d: _dt.date) -> DataFrame:
    """Arrangements of ``d`` with two or more distinct holders valid on ``d``."""
    links = as_of(_typed_links(arx_ip, "arx_ip_rltnp_tp_id", codes.AR_X_CST, "ar_id", "ip_id"), d).where(
        F.col("__t").isNotNull()
    )
    links = links.join(ar_day.select(F.col("ar_id").alias("__s")).distinct(), "__s", "left_semi")
    per = links.groupBy("__s").agg(F.count_distinct("__t").alias("holders"), F.count(F.lit(1)).alias("link_rows"))
    return per.where(F.col("holders") >= 2).select(F.col("__s").alias("ar_id"), "holders", "link_rows")


def product_mix_by_unit(ar_day: DataFrame, arx_ip: DataFrame, arx_pd: DataFrame, d: _dt.date) -> DataFrame:
    """Arrangements of ``d`` per (servicing unit, master product) combination;
    a side without a link is NULL."""
    arr = ar_day.select("ar_id").distinct()
    units = as_of(_typed_links(arx_ip, "arx_ip_rltnp_tp_id", codes.AR_X_OU, "ar_id", "ip_id"), d)
    prods = as_of(_typed_links(arx_pd, "arx_pd_rltnp_tp_id", codes.MASTER_PRODUCT, "ar_id", "pd_id"), d)
    u = units.select(F.col("__s").alias("ar_id"), F.col("__t").alias("ou_id")).distinct()
    p = prods.select(F.col("__s").alias("ar_id"), F.col("__t").alias("pd_id")).distinct()
    combos = arr.join(u, "ar_id", "left").join(p, "ar_id", "left")
    return combos.groupBy("ou_id", "pd_id").agg(F.count(F.lit(1)).alias("arrangements"))


def unit_reassignments(ipx: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Customers whose set of primary units differs from the day before, for
    each day after ``first`` up to ``last``. Each link is expanded only into
    the days of the span it covers, so the work is bounded by the span."""
    links = _typed_links(ipx, "ipx_ip_rltnp_tp_id", codes.IP_X_OU, "sbj_ip_id", "obj_ip_id").distinct()
    lo, hi = F.lit(first), F.lit(last)
    start = F.greatest(F.col("eff_dt"), lo)
    stop = F.least(F.date_sub(F.col("end_dt"), 1), hi)
    # NULL ends are never valid (least() would skip them, so filter first).
    days = links.where(F.col("end_dt").isNotNull() & (start <= stop)).select(
        "__s", "__t", F.explode(F.sequence(start, stop)).alias("day")
    )
    units = F.array_sort(F.collect_set("__t"))
    sets = days.groupBy("__s", "day").agg(F.when(F.size(units) > 0, F.array_join(units, ",")).alias("units"))
    today = sets.select("__s", F.col("day").alias("chg_dt"), F.col("units").alias("new_units"))
    before = sets.select("__s", F.date_add("day", 1).alias("chg_dt"), F.col("units").alias("old_units"))
    j = today.join(before, ["__s", "chg_dt"], "full")
    return j.where(
        (F.col("chg_dt") > lo) & (F.col("chg_dt") <= hi) & ~F.col("old_units").eqNullSafe(F.col("new_units"))
    ).select(F.col("__s").alias("sbj_ip_id"), "chg_dt", "old_units", "new_units")


def approx_holders_by_unit(ar: DataFrame, arx_ip: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct holders per servicing unit and date (HyperLogLog++,
    merged map-side, so a unit with many holders costs one small sketch)."""
    days = ar.select("ar_id", "snap_dt").distinct()
    unit_links = _typed_links(arx_ip, "arx_ip_rltnp_tp_id", codes.AR_X_OU, "ar_id", "ip_id")
    units = links_on_days(days, unit_links, "ar_id").select("ar_id", "snap_dt", F.col("__t").alias("ou_id"))
    holders = holder_links(days, arx_ip)
    j = units.join(holders, ["ar_id", "snap_dt"], "inner")
    return j.groupBy("snap_dt", "ou_id").agg(
        F.approx_count_distinct("ip_id", rsd).cast("double").alias("approx_holders")
    )


def approx_balance_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date: non-NULL line count and approximate 50th/90th/99th percentiles
    of local balances (rank error about 1/accuracy)."""
    v = F.col("cls_bal_lcy").cast("double")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    agg = lines.where(v.isNotNull()).groupBy("snap_dt").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return agg.select("snap_dt", "lines", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
