"""Small operators: conform, lookups, bridges, current-version matching,
update semi-join, parameterised SQL and checked broadcast."""

from __future__ import annotations

import datetime as dt


from dimsmith.functions import codes
from dimsmith.functions.expr import MAX_DATE
from dimsmith.operators.joins import (
    broadcast_if_small,
    conform,
    follow_bridge,
    follow_roles,
    lookup,
    lookup_as_of,
    require_match,
)
from dimsmith.operators.scd2 import match_current, record_indicator, versions_with_update
from dimsmith.operators.temporal import as_of, open_versions, stamp_validity, touching
from dimsmith.sources.sql import run_sql

D = dt.date(2022, 10, 1)
OLD = dt.date(2020, 1, 1)


def test_conform_and_require_match(spark):
    src = spark.createDataFrame([("a", "x", 1)], "id string, code string, n int")
    assert conform(src, {"id": "k", "code": "c"}).columns == ["k", "c"]
    right = spark.createDataFrame([("a",), ("a",)], "id string")
    assert require_match(src, right, "id").count() == 2
    assert require_match(src, spark.createDataFrame([("b",)], "id string"), "id").count() == 0


def test_lookup_keeps_misses_and_multiplies_matches(spark):
    left = spark.createDataFrame([("a",), ("b",)], "k string")
    right = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    got = sorted((r.k, r.v) for r in lookup(left, right, "k", ["v"]).collect())
    assert got == [("a", 1), ("a", 2), ("b", None)]


def test_lookup_as_of_uses_versions_valid_on_the_date(spark):
    left = spark.createDataFrame([("c1",)], "code string")
    dim = spark.createDataFrame(
        [("c1", 1, OLD, D), ("c1", 2, D, MAX_DATE)], "code string, dim_id bigint, eff_dt date, end_dt date"
    )
    assert [r.dim_id for r in lookup_as_of(left, dim, "code", D, ["dim_id"]).collect()] == [2]
    assert [r.dim_id for r in lookup_as_of(left, dim, "code", OLD, ["dim_id"]).collect()] == [1]


def test_follow_bridge_and_roles(spark):
    cst, ou = codes.type_id(codes.AR_X_CST), codes.type_id(codes.AR_X_OU)
    bridge = spark.createDataFrame(
        [("a1", "c1", cst, OLD, MAX_DATE), ("a1", "u1", ou, OLD, MAX_DATE), ("a1", "c0", cst, OLD, D), ("a1", "x", "other", OLD, MAX_DATE)],
        "ar_id string, ip_id string, tp string, eff_dt date, end_dt date",
    )
    arr = spark.createDataFrame([("a1",), ("a2",)], "ar_id string")
    one = sorted((r.ar_id, r.ip_id or "") for r in follow_bridge(arr, bridge, "ar_id", "tp", codes.AR_X_CST, D, "ip_id").collect())
    assert one == [("a1", "c1"), ("a2", "")]
    roles = sorted((r.ar_id, r.role or "", r.ip_id or "") for r in follow_roles(arr, bridge, "ar_id", "tp", [codes.AR_X_CST, codes.AR_X_OU], D, "ip_id").collect())
    assert roles == [("a1", "AR_X_CST", "c1"), ("a1", "AR_X_OU", "u1"), ("a2", "", "")]


def test_temporal_filters(spark):
    dim = spark.createDataFrame(
        [("k", OLD, D), ("k", D, MAX_DATE), ("j", OLD, None)], "k string, eff_dt date, end_dt date"
    )
    assert sorted(r.eff_dt for r in as_of(dim, D).collect()) == [D]
    assert [r.eff_dt for r in open_versions(dim, D).collect()] == [D]
    assert dim.where(touching(D)).count() == 2
    stamped = stamp_validity(spark.createDataFrame([("k",)], "k string"), D).collect()[0]
    assert (stamped.eff_dt, stamped.end_dt) == (D, MAX_DATE)


def test_match_current_and_updates(spark):
    dim = spark.createDataFrame(
        [("a", "x", OLD, MAX_DATE), ("a", "w", dt.date(2019, 1, 1), OLD), ("b", "y", OLD, MAX_DATE)],
        "k string, v string, eff_dt date, end_dt date",
    )
    src = spark.createDataFrame([("a", "z"), ("c", "q")], "k string, v string")
    m = match_current(src, dim, "k", D)
    got = sorted((r.k, r.cur_v) for r in m.withColumn("ind", record_indicator("cur_k")).collect())
    assert got == [("a", "x"), ("c", None)]
    inds = sorted(r.ind for r in m.withColumn("ind", record_indicator("cur_k")).collect())
    assert inds == ["I", "U"]
    changes = spark.createDataFrame([("a", "U"), ("a", "U"), ("c", "I")], "k string, rec_ind string")
    assert sorted((r.k, r.v) for r in versions_with_update(dim, changes, "k").collect()) == [("a", "w"), ("a", "x")]


def test_run_sql_binds_parameters(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    out = run_sql(spark, "select k from t where n > :min_n", {"t": df}, {"min_n": 1})
    assert [r.k for r in out.collect()] == ["b"]


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    big = spark.range(100)
    joined = spark.range(5).join(broadcast_if_small(small, 50), "id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    assert broadcast_if_small(big, 50) is big
    assert joined.count() == 5
