"""Reports that follow accounts and customers across relationships: connected
parties, customer profiles, and how unit balances move from day to day."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.functions import codes
from dimsmith.operators.components import connected_groups
from dimsmith.operators.temporal import as_of, of_type

MONEY = "decimal(38,2)"


def linked(bridge: DataFrame, type_col: str, classification: str, d: _dt.date, *columns: str) -> DataFrame:
    """Distinct links of one type that are valid on a date."""
    return as_of(of_type(bridge, type_col, [codes.type_id(classification)]), d).select(*columns).distinct()


def account_balances(lines: DataFrame, ar: DataFrame, d: _dt.date) -> DataFrame:
    """Accounts of a date's extract with the exact sums of the positive and of
    the negative local balances of their lines, 0 if there are none."""
    day = F.col("snap_dt") == F.lit(d)
    value = F.col("cls_bal_lcy")
    sums = lines.where(day).groupBy("ar_id").agg(
        F.sum(F.when(value > 0, value)).alias("deposits"), F.sum(F.when(value < 0, value)).alias("loans")
    )
    return ar.where(day).select("ar_id").distinct().join(sums, "ar_id", "left").na.fill(0, ["deposits", "loans"])


def connected_exposure(
    ipx: DataFrame, arx_ip: DataFrame, ar: DataFrame, lines: DataFrame, d: _dt.date, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Groups of two or more parties that guarantee for each other, directly or
    through others, with their accounts, balances and loans. An account counts
    once for a group, however many of its parties hold it."""
    guarantees = linked(ipx, "ipx_ip_rltnp_tp_id", codes.IP_X_GUARANTOR, d, "sbj_ip_id", "obj_ip_id")
    members = store(connected_groups(guarantees.toDF("a", "b"), store))
    holders = linked(arx_ip, "arx_ip_rltnp_tp_id", codes.AR_X_CST, d, "ar_id", "ip_id")
    accounts = holders.join(members.withColumnRenamed("node", "ip_id"), "ip_id").select("group", "ar_id").distinct()
    held = accounts.join(account_balances(lines, ar, d), "ar_id").groupBy("group").agg(
        F.count("*").alias("arrangements"),
        F.sum(F.col("deposits") + F.col("loans")).alias("bal_lcy"),
        F.sum("loans").alias("loans_lcy"),
    )
    sizes = members.groupBy("group").agg(F.count("*").alias("parties"))
    found = sizes.join(held, "group", "left").na.fill(0, ["arrangements", "bal_lcy", "loans_lcy"])
    money = [F.col(c).cast(MONEY).alias(c) for c in ("bal_lcy", "loans_lcy")]
    return found.select(F.col("group").alias("group_id"), "parties", "arrangements", *money)


def customer_profile(
    customers: DataFrame, versions: DataFrame, ar: DataFrame, arx_ip: DataFrame, arx_pd: DataFrame, lines: DataFrame, d: _dt.date
) -> DataFrame:
    """One row for each customer of a date: what its dimension version says, its
    accounts and their products, deposits and loans. Each holder of a joint
    account gets its full balance."""
    holders = linked(arx_ip, "arx_ip_rltnp_tp_id", codes.AR_X_CST, d, "ar_id", "ip_id").where("ip_id is not null")
    shared = holders.groupBy("ar_id").agg((F.count("*") > 1).alias("joint"))
    accounts = account_balances(lines, ar, d).join(shared, "ar_id")
    held = holders.join(accounts, "ar_id").groupBy("ip_id").agg(
        F.count("*").alias("accounts"),
        F.count_if("joint").alias("joint_accounts"),
        F.sum("deposits").alias("deposits_lcy"),
        F.sum("loans").alias("loans_lcy"),
    )
    products = linked(arx_pd, "arx_pd_rltnp_tp_id", codes.MASTER_PRODUCT, d, "ar_id", "pd_id").where("pd_id is not null")
    products = products.join(ar.where(F.col("snap_dt") == F.lit(d)), "ar_id", "left_semi")
    bought = holders.join(products, "ar_id").select("ip_id", "pd_id").distinct().groupBy("ip_id").agg(F.count("*").alias("products"))
    who = as_of(versions, d).select("cst_id", "cst_nm", "cst_tp", "cst_lc_st_tp", "prim_ou_code")
    found = customers.where(F.col("snap_dt") == F.lit(d)).select("cst_id").distinct().join(who, "cst_id", "left")
    for part in (held, bought):
        found = found.join(part.withColumnRenamed("ip_id", "cst_id"), "cst_id", "left")
    found = found.na.fill(0, ["accounts", "joint_accounts", "products", "deposits_lcy", "loans_lcy"])
    money = [F.col(c).cast(MONEY).alias(c) for c in ("deposits_lcy", "loans_lcy")]
    return found.select(*who.columns, "accounts", "joint_accounts", "products", *money)


def unit_rollforward(lines: DataFrame, ar: DataFrame, arx_ip: DataFrame, dates: list[_dt.date]) -> DataFrame:
    """How each unit's balance gets from one date to the next: accounts that are
    new or gone, accounts that came from or went to another unit, and movement
    on the rest. An account's unit is the smallest that a link names."""
    balances = lines.groupBy("ar_id", "snap_dt").agg(F.coalesce(F.sum("cls_bal_lcy"), F.lit(0)).alias("bal"))
    balances = balances.join(ar.select("ar_id", "snap_dt").distinct(), ["ar_id", "snap_dt"], "left_semi")
    links = of_type(arx_ip, "arx_ip_rltnp_tp_id", [codes.type_id(codes.AR_X_OU)]).select("ar_id", "ip_id", "eff_dt", "end_dt")
    days = balances.select("ar_id", "snap_dt").join(links, "ar_id").where("eff_dt <= snap_dt and snap_dt < end_dt")
    units = days.groupBy("ar_id", "snap_dt").agg(F.min("ip_id").alias("unit"))
    held = balances.join(units, ["ar_id", "snap_dt"], "left")
    following = F.create_map(*(F.lit(x) for pair in zip(dates, dates[1:]) for x in pair))
    before = held.select("ar_id", following[F.col("snap_dt")].alias("snap_dt"), F.col("bal").alias("was"), F.col("unit").alias("from"), F.lit(True).alias("old"))
    now = held.where(F.col("snap_dt") > F.lit(dates[0])).select("ar_id", "snap_dt", "bal", "unit", F.lit(True).alias("new"))
    pairs = now.join(before.where("snap_dt is not null"), ["ar_id", "snap_dt"], "full")
    there, here = F.col("old").isNotNull(), F.col("new").isNotNull()
    stays = there & here & F.col("unit").eqNullSafe(F.col("from"))
    part = lambda condition, value: F.when(condition, value).otherwise(0)
    # One row for the unit an account is in, one for the unit that it was in.
    arriving = pairs.where(here).select(
        "snap_dt", F.col("unit").alias("ou_id"), part(stays, F.col("was")).alias("opening"), part(~there, F.col("bal")).alias("added"),
        F.lit(0).alias("gone"), part(there & ~stays, F.col("was")).alias("moved_in"), F.lit(0).alias("moved_out"),
        part(there, F.col("bal") - F.col("was")).alias("movement"), F.col("bal").alias("closing"),
    )
    leaving = pairs.where(there & ~stays).select(
        "snap_dt", F.col("from").alias("ou_id"), F.col("was").alias("opening"), F.lit(0).alias("added"), part(~here, -F.col("was")).alias("gone"),
        F.lit(0).alias("moved_in"), part(here, -F.col("was")).alias("moved_out"), F.lit(0).alias("movement"), F.lit(0).alias("closing"),
    )
    sums = [F.sum(c).cast(MONEY).alias(c) for c in arriving.columns[2:]]
    return arriving.union(leaving).groupBy("snap_dt", "ou_id").agg(*sums)
