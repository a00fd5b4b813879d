"""Declared schemas of the warehouse's raw inputs.

Reading with a declared schema (instead of inferring it) keeps the plan stable
and lets a file whose columns or types drifted be rejected before it is loaded.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Daily full extracts: one copy of the source per snap_dt.
EXTRACTS = {
    "ccy": "ccy_id string, ccy_code string, ccy_nm string, src_stm_id string, snap_dt date",
    "ou": "ou_id string, ou_code string, org_code string, ou_nm string, src_stm_id string, snap_dt date",
    "pd": "pd_id string, unq_id_in_src_stm string, src_stm_id string, pd_nm string, snap_dt date",
    "ri": "ri_id string, unq_id_in_src_stm string, ri_tp string, snap_dt date",
    "cst": (
        "cst_id string, unq_id_in_src_stm string, cst_tp_id string, cst_tp string, "
        "cst_lcs_tp_id string, eff_cst_dt string, end_cst_dt string, snap_dt date"
    ),
    "ip": "ip_id string, ip_nm string, snap_dt date",
    "ar": "ar_id string, unq_id_in_src_stm string, ar_tp string, ar_st string, snap_dt date",
}

# Historized relationship tables, valid on [eff_dt, end_dt).
BRIDGES = {
    "ipx_ip_rltnp": "sbj_ip_id string, obj_ip_id string, ipx_ip_rltnp_tp_id string, eff_dt date, end_dt date",
    "arx_pd_rltnp": "ar_id string, pd_id string, arx_pd_rltnp_tp_id string, eff_dt date, end_dt date",
    "arx_ip_rltnp": "ar_id string, ip_id string, arx_ip_rltnp_tp_id string, eff_dt date, end_dt date",
    "ip_x_cl_rltnp": "ip_id string, cl_id string, ipx_cl_rltnp_tp_id string, eff_dt date, end_dt date",
}

# Subject and type columns of each relationship table.
BRIDGE_SUBJECT = {
    "ipx_ip_rltnp": ("sbj_ip_id", "obj_ip_id", "ipx_ip_rltnp_tp_id"),
    "arx_pd_rltnp": ("ar_id", "pd_id", "arx_pd_rltnp_tp_id"),
    "arx_ip_rltnp": ("ar_id", "ip_id", "arx_ip_rltnp_tp_id"),
    "ip_x_cl_rltnp": ("ip_id", "cl_id", "ipx_cl_rltnp_tp_id"),
}

OTHER = {
    "ar_tvr_smy": (
        "smy_id bigint, ar_id string, ccy_id string, cls_bal_fcy decimal(18,2), "
        "cls_bal_lcy decimal(18,2), snap_dt date"
    ),
    "job_obs": (
        "obs_id bigint, job_nm string, etl_dt date, run_id string, start_time timestamp_ntz, "
        "observed_at timestamp_ntz, state string, ingested_at timestamp_ntz"
    ),
}

ALL = {**EXTRACTS, **BRIDGES, **OTHER}


def schema_of(name: str) -> StructType:
    """Declared schema of a raw table."""
    return StructType.fromDDL(ALL[name])


def mismatches(actual: StructType, declared: StructType) -> list[str]:
    """Differences between a file's schema and the declared one, by column
    name (case-insensitive) and type. Nullability is not compared."""
    have = {f.name.lower(): f.dataType for f in actual.fields}
    want = {f.name.lower(): f.dataType for f in declared.fields}
    out = [f"missing column {c}" for c in want if c not in have]
    out += [f"unexpected column {c}" for c in have if c not in want]
    out += [f"column {c} is {have[c].simpleString()}, expected {t.simpleString()}" for c, t in want.items() if c in have and have[c] != t]
    return out
