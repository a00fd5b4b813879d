"""Hand-worked fact cases on one date: every balance is 100.90."""

from __future__ import annotations

import datetime as dt
import decimal

from dimsmith.functions import codes
from dimsmith.functions.expr import MAX_DATE
from dimsmith.plans.fact import FactInputs, balance_fact
from dimsmith.sources.schemas import ALL

D = dt.date(2022, 10, 1)
OLD = dt.date(2020, 1, 1)
BAL = decimal.Decimal("100.90")
CST, OU = codes.type_id(codes.AR_X_CST), codes.type_id(codes.AR_X_OU)


def inputs(spark):
    lines = [(i, a, "C1", BAL, BAL, D) for i, a in enumerate(["both", "cust", "ended", "two", "missing"])]
    ar = [(a, f"N-{a}", "T", "OPEN", D) for a in ["both", "cust", "ended", "two"]]
    links = [
        ("both", "c1", CST, OLD, MAX_DATE),
        ("both", "u1", OU, OLD, MAX_DATE),
        ("cust", "c1", CST, OLD, MAX_DATE),
        ("ended", "c1", CST, OLD, D),
        ("two", "c1", CST, OLD, MAX_DATE),
        ("two", "c2", CST, OLD, MAX_DATE),
    ]
    cst = [(c, f"CODE-{c}", "CT01", "T", "ACTIVE", None, None, D) for c in ["c1", "c2"]]
    ou = [("u1", "OU-1", "OU-1", "unit", "S", D)]

    def dim(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    return FactInputs(
        lines=spark.createDataFrame(lines, ALL["ar_tvr_smy"]),
        ar=spark.createDataFrame(ar, ALL["ar"]),
        pd=spark.createDataFrame([], ALL["pd"]),
        cst=spark.createDataFrame(cst, ALL["cst"]),
        ou=spark.createDataFrame(ou, ALL["ou"]),
        arx_pd=spark.createDataFrame([], ALL["arx_pd_rltnp"]),
        arx_ip=spark.createDataFrame(links, ALL["arx_ip_rltnp"]),
        ac_ar_dim=dim([], "ac_ar_dim_id bigint, ar_id string, ac_nbr string, eff_dt date, end_dt date"),
        pd_dim=dim([], "pd_dim_id bigint, pd_code string, eff_dt date, end_dt date"),
        cst_dim=dim([(11, "CODE-c1", OLD, MAX_DATE), (12, "CODE-c2", OLD, MAX_DATE)], "cst_dim_id bigint, cst_code string, eff_dt date, end_dt date"),
        ou_dim=dim([(21, "OU-1", OLD, MAX_DATE)], "ou_dim_id bigint, ou_code string, eff_dt date, end_dt date"),
        ccy_dim=dim([(31, "C1", OLD, MAX_DATE)], "ccy_dim_id bigint, ccy_id string, eff_dt date, end_dt date"),
    )


def rows(df):
    return sorted(((r.cst_dim_id or 0), (r.ou_dim_id or 0), r.cls_bal_lcy, r.ccy_dim_id, r.rpt_dt_dim_id) for r in df.collect())


def test_columns_layout(spark):
    got = rows(balance_fact(inputs(spark), D, "columns"))
    assert got == sorted(
        [(11, 21, 100, 31, 20221001), (11, 0, 100, 31, 20221001), (0, 0, 100, 31, 20221001),
         (11, 0, 100, 31, 20221001), (12, 0, 100, 31, 20221001)]
    )


def test_rows_layout(spark):
    got = rows(balance_fact(inputs(spark), D, "rows"))
    assert got == sorted(
        [(11, 0, 100, 31, 20221001), (0, 21, 100, 31, 20221001), (11, 0, 100, 31, 20221001),
         (0, 0, 100, 31, 20221001), (11, 0, 100, 31, 20221001), (12, 0, 100, 31, 20221001)]
    )


def test_all_dates_mode_equals_single_day(spark):
    src = inputs(spark)
    assert rows(balance_fact(src, None, "columns")) == rows(balance_fact(src, D, "columns"))
