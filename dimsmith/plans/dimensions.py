"""The warehouse's dimensions: one declaration and one source conformer each.

A conformer turns the raw extracts of a run date into the dimension's value
columns; the shared type-2 operators do the rest.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.functions import codes
from dimsmith.functions.expr import MAX_DATE, parse_date
from dimsmith.operators.scd2 import DimensionSpec
from dimsmith.operators.temporal import as_of
from dimsmith.sources.tables import Tables

OU_DIM = DimensionSpec("ou_dim", "ou_id", ("ou_code", "src_stm_id"), surrogate="ou_dim_id")
CCY_DIM = DimensionSpec("ccy_dim", "ccy_id", ("ccy_code", "src_stm_id"), surrogate="ccy_dim_id")
PD_DIM = DimensionSpec("pd_dim", "pd_id", ("pd_code", "src_stm_id"), surrogate="pd_dim_id")
RSC_DIM = DimensionSpec("rsc_dim", "rsc_id", ("rsc_code",), surrogate="rsc_dim_id")
CST_DIM = DimensionSpec(
    "cst_dim",
    "cst_id",
    ("cst_code", "cst_nm", "cst_tp", "cst_lc_st_tp", "prim_ou_code"),
    carried=("eff_cst_date", "end_cst_date"),
    surrogate="cst_dim_id",
    types={"eff_cst_date": "date", "end_cst_date": "date"},
)
AC_AR_DIM = DimensionSpec("ac_ar_dim", "ar_id", ("ac_nbr", "ar_tp", "ar_st"), surrogate="ac_ar_dim_id")

# Dated family: validity dates are part of the comparison.
CCY_DIM_DATED = DimensionSpec("ccy_dim_dated", "ccy_id", ("ccy_code", "src_stm_id"), dated=True)
OU_DIM_DATED = DimensionSpec("ou_dim_dated", "ou_id", ("ou_code", "src_stm_id"), dated=True)
CST_DIM_DATED = DimensionSpec(
    "cst_dim_dated",
    "cst_id",
    ("cst_code", "cst_nm", "cst_tp", "cst_lc_st_tp", "prim_ou_code", "eff_cst_dt", "end_cst_dt"),
    dated=True,
    types={"eff_cst_dt": "date", "end_cst_dt": "date"},
)


def _snap(t: Tables, name: str, d: _dt.date) -> DataFrame:
    return t.snapshot(name, d)


def conform_ou(t: Tables, d: _dt.date) -> DataFrame:
    return _snap(t, "ou", d).select("ou_id", "ou_code", "src_stm_id")


def conform_ccy(t: Tables, d: _dt.date) -> DataFrame:
    return _snap(t, "ccy", d).select("ccy_id", "ccy_code", "src_stm_id")


def conform_pd(t: Tables, d: _dt.date) -> DataFrame:
    return _snap(t, "pd", d).select("pd_id", F.col("unq_id_in_src_stm").alias("pd_code"), "src_stm_id")


def conform_rsc(t: Tables, d: _dt.date) -> DataFrame:
    return _snap(t, "ri", d).select(F.col("ri_id").alias("rsc_id"), F.col("unq_id_in_src_stm").alias("rsc_code"))


def conform_ac_ar(t: Tables, d: _dt.date) -> DataFrame:
    rows = _snap(t, "ar", d).select("ar_id", F.col("unq_id_in_src_stm").alias("ac_nbr"), "ar_tp", "ar_st")
    # Dealt by key as they are; a partial check for differing copies would send each row twice.
    return rows.repartition("ar_id")


def primary_unit_links(bridge: DataFrame, subject: str, target: str, type_col: str, classification: str) -> DataFrame:
    """Party-to-unit links of one classification: (party, unit id, period)."""
    links = bridge.where(F.col(type_col) == F.lit(codes.type_id(classification)))
    return links.select(F.col(subject).alias("__party"), F.col(target).alias("__unit"), "eff_dt", "end_dt")


def customer_rows(
    cst: DataFrame,
    ip: DataFrame,
    links: DataFrame,
    ou: DataFrame,
    unit_value: str,
    type_col: str,
    day: _dt.date | None = None,
) -> DataFrame:
    """Customer source rows for every ``snap_dt`` in ``cst``: party name of the
    same day, and the smallest ``unit_value`` (``ou_code`` or ``ou_id``) of the
    day's units reached by links valid that day. A customer without a party
    row gets a NULL name and unit, as the unit is reached through the party.
    All joins are keyed by (customer, day), so one plan serves a single run
    date or every date at once. For a single one, rows are dealt by customer
    once, for the joins and for the check of copies that follows."""
    on = ["cst_id", "snap_dt"] if day is None else ["cst_id"]
    if day is not None:
        # One run date: links are valid on it; the final left join restricts them.
        reached = as_of(links, day).select(F.col("__party").alias("cst_id"), F.lit(day).alias("snap_dt"), "__unit")
    else:
        days = cst.select("cst_id", "snap_dt").distinct()
        reached = days.join(
            links,
            (days["cst_id"] == links["__party"]) & (links["eff_dt"] <= days["snap_dt"]) & (days["snap_dt"] < links["end_dt"]),
            "inner",
        ).select("cst_id", "snap_dt", "__unit")
    unit = ou.select(F.col("ou_id").alias("__unit"), F.col(unit_value).alias("__value"), "snap_dt")
    units = reached.join(unit, ["__unit", "snap_dt"], "inner").groupBy(*on).agg(F.min("__value").alias("__prim"))
    party = ip.withColumnRenamed("ip_id", "cst_id").select(*on, F.col("ip_nm").alias("cst_nm")).repartition(*on).dropDuplicates()
    party = party.withColumn("__has_ip", F.lit(True))
    out = cst.join(party, on, "left").join(units, on, "left")
    return out.select(
        "cst_id",
        F.col("unq_id_in_src_stm").alias("cst_code"),
        "cst_nm",
        F.col(type_col).alias("cst_tp"),
        F.col("cst_lcs_tp_id").alias("cst_lc_st_tp"),
        F.when(F.col("__has_ip"), F.col("__prim")).alias("prim_ou_code"),
        "eff_cst_dt",
        "end_cst_dt",
        "snap_dt",
    )


def customer_sources(
    cst: DataFrame, ip: DataFrame, ipx: DataFrame, ou: DataFrame, day: _dt.date | None = None
) -> DataFrame:
    """Conformed customer rows (dimension columns plus ``snap_dt``): party
    name, smallest primary unit code, and lifecycle dates parsed as
    yyyy-MM-dd (NULL when the text is not such a date)."""
    links = primary_unit_links(ipx, "sbj_ip_id", "obj_ip_id", "ipx_ip_rltnp_tp_id", codes.IP_X_OU)
    rows = customer_rows(cst, ip, links, ou, "ou_code", "cst_tp_id", day)
    return rows.select(
        *[c for c in rows.columns if c not in ("eff_cst_dt", "end_cst_dt", "snap_dt")],
        parse_date("eff_cst_dt").alias("eff_cst_date"),
        parse_date("end_cst_dt").alias("end_cst_date"),
        "snap_dt",
    )


def conform_cst(t: Tables, d: _dt.date) -> DataFrame:
    """Customer source of a run date (see :func:`customer_sources`)."""
    rows = customer_sources(_snap(t, "cst", d), _snap(t, "ip", d), t.table("ipx_ip_rltnp"), _snap(t, "ou", d), d)
    return rows.drop("snap_dt")


def conform_ccy_dated(t: Tables, d: _dt.date) -> DataFrame:
    return conform_ccy(t, d)


def conform_ou_dated(t: Tables, d: _dt.date) -> DataFrame:
    """The dated unit load takes its unit code from ``org_code``."""
    return _snap(t, "ou", d).select("ou_id", F.col("org_code").alias("ou_code"), "src_stm_id")


def conform_cst_dated(t: Tables, d: _dt.date, location_links: DataFrame) -> DataFrame:
    """Dated customer source: the unit comes from a party-to-location
    classification bridge ``(ip_id, cl_id, ipx_cl_rltnp_tp_id, eff_dt, end_dt)``
    and is stored as the smallest reached unit *id*; the type comes from the
    ``cst_tp`` column; the lifecycle dates are the load's own period."""
    links = primary_unit_links(as_of(location_links, d), "ip_id", "cl_id", "ipx_cl_rltnp_tp_id", codes.IP_X_LO)
    rows = customer_rows(_snap(t, "cst", d), _snap(t, "ip", d), links, _snap(t, "ou", d), "ou_id", "cst_tp", d)
    return rows.select(
        *[c for c in rows.columns if c not in ("eff_cst_dt", "end_cst_dt", "snap_dt")],
        F.lit(d).alias("eff_cst_dt"),
        F.lit(MAX_DATE).alias("end_cst_dt"),
    )


@dataclass(frozen=True)
class DimensionJob:
    """A dimension, how a date's source rows are made, and the extract whose
    dates it is loaded for."""

    spec: DimensionSpec
    conform: Callable[[Tables, _dt.date], DataFrame]
    extract: str = "ou"


# The dimensions the balance fact reads, in load order.
FAMILY_A = {
    "ou_dim": DimensionJob(OU_DIM, conform_ou),
    "ccy_dim": DimensionJob(CCY_DIM, conform_ccy, "ccy"),
    "pd_dim": DimensionJob(PD_DIM, conform_pd, "pd"),
    "rsc_dim": DimensionJob(RSC_DIM, conform_rsc, "ri"),
    "cst_dim": DimensionJob(CST_DIM, conform_cst, "cst"),
    "ac_ar_dim": DimensionJob(AC_AR_DIM, conform_ac_ar, "ar"),
}

DATED = {
    "ccy_dim_dated": DimensionJob(CCY_DIM_DATED, conform_ccy_dated, "ccy"),
    "ou_dim_dated": DimensionJob(OU_DIM_DATED, conform_ou_dated),
}
