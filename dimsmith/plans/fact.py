"""Daily balance fact: each balance line with its five dimension keys.

Every key is resolved as of the line's business date: relationship rows and
dimension versions count when ``eff_dt <= snap_dt < end_dt``. Every path is a
left match (a miss gives a NULL key) and several matches give one row each.

Plan shape: the per-arrangement key rows are built first, each path joined on
its own key, and all of them end keyed by ``(ar_id, snap_dt)``; the balance
lines are joined to them last, on the same key, so the large line table is
shuffled once. The key rows are dealt anew for that join, once: only then can adaptive
execution split the lines of an arrangement that holds a large share of them
(the skew-join rule) and copy its few key rows. The currency lookup,
where a few codes carry every line, is broadcast after a bounded row count
and never shuffle-joined on the currency id unless it is too large.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.functions import codes
from dimsmith.functions.expr import date_key, whole_units
from dimsmith.operators.joins import broadcast_if_small
from dimsmith.operators.temporal import as_of

FACT_COLUMNS = [
    "acg_ar_dim_id",
    "cst_dim_id",
    "ccy_dim_id",
    "pd_dim_id",
    "ou_dim_id",
    "cls_bal_fcy",
    "cls_bal_lcy",
    "rpt_dt_dim_id",
]
FACT_DDL = (
    "acg_ar_dim_id bigint, cst_dim_id bigint, ccy_dim_id bigint, pd_dim_id bigint, ou_dim_id bigint, "
    "cls_bal_fcy bigint, cls_bal_lcy bigint, rpt_dt_dim_id int"
)
LAYOUTS = ("columns", "rows")


@dataclass(frozen=True)
class FactInputs:
    """Inputs of the fact: raw tables (extracts carry ``snap_dt``) and the
    dimension histories (all versions)."""

    lines: DataFrame
    ar: DataFrame
    pd: DataFrame
    cst: DataFrame
    ou: DataFrame
    arx_pd: DataFrame
    arx_ip: DataFrame
    ac_ar_dim: DataFrame
    pd_dim: DataFrame
    cst_dim: DataFrame
    ou_dim: DataFrame
    ccy_dim: DataFrame


def _valid(day: Column, prefix: str = "") -> Column:
    return (F.col(f"{prefix}eff_dt") <= day) & (day < F.col(f"{prefix}end_dt"))


def _links(bridge: DataFrame, type_col: str, classification: str | list[str], target: str, day) -> DataFrame:
    ids = [codes.type_id(c) for c in ([classification] if isinstance(classification, str) else classification)]
    rows = bridge.where(F.col(type_col).isin(ids))
    if day is not None:
        rows = as_of(rows, day)
    return rows.select(F.col("ar_id").alias("__l_ar"), F.col(target).alias("__target"), "eff_dt", "end_dt")


def _link_days(arr: DataFrame, links: DataFrame, day) -> DataFrame:
    """Link rows of each arrangement-day that are valid on that day. For one
    run date the links are already filtered to it, and the later left join
    to the arrangement-days restricts them, so no join is needed here."""
    if day is not None:
        return links.select(F.col("__l_ar").alias("ar_id"), F.lit(day).alias("snap_dt"), "__target")
    j = arr.join(links, (arr["ar_id"] == links["__l_ar"]) & _valid(arr["snap_dt"]), "inner")
    return j.select("ar_id", "snap_dt", "__target")


def _day_slice(df: DataFrame, day) -> DataFrame:
    return df if day is None else df.where(F.col("snap_dt") == F.lit(day))


def _codes(rows: DataFrame, ident: str, code: str, day) -> DataFrame:
    """The ids of an extract with their codes, each once. They are dealt by code,
    so that one shuffle serves both this and the lookup by code that follows."""
    return _day_slice(rows, day).select(ident, code, "snap_dt").repartition(code).distinct()


def _with_path(keys: DataFrame, path: DataFrame) -> DataFrame:
    """Left-join key rows to those of another path of the same arrangement-day.
    Comparing the lengths, too, changes no match. It has the rows dealt by more
    than the id, so that the join with the lines deals them once more, like the
    lines, and can be split."""
    found = path.select(F.col("ar_id").alias("__p_ar"), F.col("snap_dt").alias("__p_dt"), *(c for c in path.columns if c not in ("ar_id", "snap_dt")))
    same = (F.length("ar_id") == F.length("__p_ar")) & (F.col("ar_id") == F.col("__p_ar")) & (F.col("snap_dt") == F.col("__p_dt"))
    return keys.join(found, same, "left").drop("__p_ar", "__p_dt")


def _dim_keys(dim: DataFrame, code_col: str, id_col: str, day) -> DataFrame:
    keys = F.col(code_col).alias("__code"), F.col(id_col).alias("__dim_id")
    return dim.select(*keys, "eff_dt", "end_dt") if day is None else as_of(dim, day).select(*keys)


def _code_to_key(rows: DataFrame, code: str, dim_keys: DataFrame, out: str) -> DataFrame:
    """Left-join rows carrying a business code (and ``snap_dt``) to the
    dimension versions with that code valid on the row's date (those of a single
    date have no period left)."""
    same = rows[code] == dim_keys["__code"]
    j = rows.join(dim_keys, same & _valid(rows["snap_dt"]) if "eff_dt" in dim_keys.columns else same, "left")
    return j.drop("__code", "eff_dt", "end_dt").withColumnRenamed("__dim_id", out)


def _entity_path(
    link_days: DataFrame, entity: DataFrame, entity_id: str, entity_code: str, dim_keys: DataFrame, out: str, few: bool = False
) -> DataFrame:
    """link target -> entity row of the same day (left) -> dimension by code (left).
    The entities, of which there are fewer than links, get their keys first. If
    ``few``, they are broadcast after a bounded row count, so that the links need
    not be dealt by target, where one unit can hold a tenth of them."""
    ent = entity.select(F.col(entity_id).alias("__eid"), F.col(entity_code).alias("__ecode"), "snap_dt")
    ent = _code_to_key(ent, "__ecode", dim_keys, out).drop("__ecode")
    ent = broadcast_if_small(ent) if few else ent
    j = link_days.join(
        ent, (link_days["__target"] == ent["__eid"]) & (link_days["snap_dt"] == ent["snap_dt"]), "left"
    )
    return j.drop(ent["snap_dt"]).drop("__eid")


def arrangement_keys(src: FactInputs, day: _dt.date | None = None, layout: str = "columns") -> DataFrame:
    """One row per combination of keys of each arrangement-day in the
    arrangement extract: ``ar_id, snap_dt, acg_ar_dim_id, pd_dim_id,
    cst_dim_id, ou_dim_id``."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}")
    arr = _codes(src.ar, "ar_id", "unq_id_in_src_stm", day)
    keys = ["ar_id", "snap_dt"]
    pd = _codes(src.pd, "pd_id", "unq_id_in_src_stm", day)
    cst = _codes(src.cst, "cst_id", "unq_id_in_src_stm", day)
    ou = _codes(src.ou, "ou_id", "ou_code", day)

    acg = _code_to_key(arr, "unq_id_in_src_stm", _dim_keys(src.ac_ar_dim, "ac_nbr", "ac_ar_dim_id", day), "acg_ar_dim_id")
    acg = acg.drop("unq_id_in_src_stm")
    ad = arr.select(*keys)

    pd_links = _link_days(ad, _links(src.arx_pd, "arx_pd_rltnp_tp_id", codes.MASTER_PRODUCT, "pd_id", day), day)
    pd_keys = _entity_path(pd_links, pd, "pd_id", "unq_id_in_src_stm", _dim_keys(src.pd_dim, "pd_code", "pd_dim_id", day), "pd_dim_id", few=True)
    out = _with_path(acg, pd_keys.drop("__target"))

    cst_dim = _dim_keys(src.cst_dim, "cst_code", "cst_dim_id", day)
    ou_dim = _dim_keys(src.ou_dim, "ou_code", "ou_dim_id", day)
    if layout == "columns":
        c_links = _link_days(ad, _links(src.arx_ip, "arx_ip_rltnp_tp_id", codes.AR_X_CST, "ip_id", day), day)
        c_keys = _entity_path(c_links, cst, "cst_id", "unq_id_in_src_stm", cst_dim, "cst_dim_id").drop("__target")
        o_links = _link_days(ad, _links(src.arx_ip, "arx_ip_rltnp_tp_id", codes.AR_X_OU, "ip_id", day), day)
        o_keys = _entity_path(o_links, ou, "ou_id", "ou_code", ou_dim, "ou_dim_id", few=True).drop("__target")
        out = _with_path(_with_path(out, c_keys), o_keys)
    else:
        # Each customer or unit link is matched to both the customer and the
        # unit tables, so a customer link has no unit key and the reverse.
        r_links = _link_days(ad, _links(src.arx_ip, "arx_ip_rltnp_tp_id", [codes.AR_X_CST, codes.AR_X_OU], "ip_id", day), day)
        with_cst = _entity_path(r_links, cst, "cst_id", "unq_id_in_src_stm", cst_dim, "cst_dim_id")
        roles = _entity_path(with_cst, ou, "ou_id", "ou_code", ou_dim, "ou_dim_id", few=True).drop("__target")
        out = _with_path(out, roles)
    return out.select(*keys, "acg_ar_dim_id", "pd_dim_id", "cst_dim_id", "ou_dim_id")


def fact_from_keys(lines: DataFrame, keys: DataFrame, ccy_dim: DataFrame, day: _dt.date | None = None) -> DataFrame:
    """Fact rows of balance lines given the per-arrangement-day key rows
    (:func:`arrangement_keys`) and the currency dimension. ``lines`` may be a
    stream: the other inputs are static tables."""
    lines = lines.select("ar_id", "ccy_id", "cls_bal_fcy", "cls_bal_lcy", "snap_dt")
    # Few currencies hold all lines: the currency versions are broadcast when
    # their count is checked small, never shuffle-joined on the currency id.
    ccy = broadcast_if_small(_dim_keys(ccy_dim, "ccy_id", "ccy_dim_id", day))
    lines = _code_to_key(lines, "ccy_id", ccy, "ccy_dim_id")
    if day is None:
        keyed = lines.join(keys, ["ar_id", "snap_dt"], "inner")
    else:
        keyed = lines.where(F.col("snap_dt") == F.lit(day)).join(
            keys.where(F.col("snap_dt") == F.lit(day)).drop("snap_dt"), ["ar_id"], "inner"
        )
    return keyed.select(
        "acg_ar_dim_id",
        "cst_dim_id",
        "ccy_dim_id",
        "pd_dim_id",
        "ou_dim_id",
        whole_units("cls_bal_fcy").alias("cls_bal_fcy"),
        whole_units("cls_bal_lcy").alias("cls_bal_lcy"),
        date_key("snap_dt").alias("rpt_dt_dim_id"),
    )


def balance_fact(src: FactInputs, day: _dt.date | None = None, layout: str = "columns") -> DataFrame:
    """Fact rows for the balance lines of ``day`` (or of every line's own date
    when ``day`` is None). Lines whose arrangement is missing from that day's
    arrangement extract are dropped. Balances are truncated toward zero."""
    lines = _day_slice(src.lines, day)
    return fact_from_keys(lines, arrangement_keys(src, day, layout), src.ccy_dim, day)
