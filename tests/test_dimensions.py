"""Dimension loads over every extract date match a window-function statement
of the same history, and obey the type-2 laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimsmith.plans import jobs
from dimsmith.plans.reference_sql import load
from tests.oracle import assert_same

DIMS = ["ou_dim", "ccy_dim", "pd_dim", "rsc_dim", "ac_ar_dim", "cst_dim"]


@pytest.mark.parametrize("name", DIMS)
def test_history_matches_statement(spark, small_dir, name):
    dim = jobs.warehouse(spark, small_dir).dimension(name)
    assert_same(dim, small_dir, load(f"{name}_history"))


@pytest.mark.parametrize("name", DIMS)
def test_one_open_version_and_no_overlap(spark, small_dir, name):
    wh = jobs.warehouse(spark, small_dir)
    key = wh.spec(name).key
    dim = wh.dimension(name)
    open_per_key = dim.where(F.col("end_dt") == F.lit("9999-12-31").cast("date")).groupBy(key).count()
    assert open_per_key.where("count > 1").count() == 0
    a, b = dim.alias("a"), dim.alias("b")
    overlaps = a.join(
        b,
        (F.col(f"a.{key}") == F.col(f"b.{key}"))
        & (F.col("a.eff_dt") < F.col("b.eff_dt"))
        & (F.col("b.eff_dt") < F.col("a.end_dt")),
    )
    assert overlaps.count() == 0
    assert dim.where("eff_dt >= end_dt").count() == 0
