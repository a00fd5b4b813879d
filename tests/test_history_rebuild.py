"""Rebuilding a dimension from all snapshots in one pass equals loading the
dates one by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimsmith.operators.scd2 import scd2_history
from dimsmith.plans import dimensions as dims
from dimsmith.plans import jobs
from tests.oracle import rows_of

SOURCES = {
    "ou_dim": lambda t: t.table("ou").select("ou_id", "ou_code", "src_stm_id", "snap_dt"),
    "ccy_dim": lambda t: t.table("ccy").select("ccy_id", "ccy_code", "src_stm_id", "snap_dt"),
    "pd_dim": lambda t: t.table("pd").select("pd_id", F.col("unq_id_in_src_stm").alias("pd_code"), "src_stm_id", "snap_dt"),
    "rsc_dim": lambda t: t.table("ri").select(F.col("ri_id").alias("rsc_id"), F.col("unq_id_in_src_stm").alias("rsc_code"), "snap_dt"),
    "ac_ar_dim": lambda t: t.table("ar").select("ar_id", F.col("unq_id_in_src_stm").alias("ac_nbr"), "ar_tp", "ar_st", "snap_dt"),
    "cst_dim": lambda t: dims.customer_sources(t.table("cst"), t.table("ip"), t.table("ipx_ip_rltnp"), t.table("ou")),
}


@pytest.mark.parametrize("name", list(SOURCES))
def test_one_pass_equals_daily_loads(spark, small_dir, name):
    wh = jobs.warehouse(spark, small_dir)
    rebuilt = scd2_history(SOURCES[name](wh.tables), wh.spec(name))
    assert rows_of(rebuilt) == rows_of(wh.dimension(name))


def test_dated_family(spark, small_dir):
    rebuilt = scd2_history(SOURCES["ccy_dim"](jobs.warehouse(spark, small_dir).tables), dims.CCY_DIM_DATED)
    assert rows_of(rebuilt) == rows_of(jobs.load_ccy_dim_dated(spark, small_dir))
