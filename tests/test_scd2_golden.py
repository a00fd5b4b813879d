"""Hand-worked type-2 cases: one tracked column, a load on DAY2 over versions
opened on DAY1 unless stated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from dimsmith.functions.expr import MAX_DATE
from dimsmith.operators.scd2 import DimensionSpec, scd2_changes, scd2_expire, scd2_merge

DAY1, DAY2 = dt.date(2022, 9, 30), dt.date(2022, 10, 1)
SPEC = DimensionSpec("t_dim", "k", ("v",), surrogate="t_dim_id")
SRC = "k string, v string"


def dim(spark, rows):
    """rows: (key, value, eff, end) with the surrogate computed like the loader."""
    from pyspark.sql import functions as F

    from dimsmith.functions.expr import surrogate_key

    df = spark.createDataFrame(rows, "k string, v string, eff_dt date, end_dt date")
    return df.withColumn("t_dim_id", surrogate_key(F.col("k"), F.col("eff_dt"))).select(*SPEC.columns)


def _order(row):
    return (row[0], row[2], row[3])


def versions(df):
    return sorted(((r.k, r.v, r.eff_dt, r.end_dt) for r in df.collect()), key=_order)


CASES = {
    "same": ([("same", "x", DAY1, MAX_DATE)], [("same", "x")], None, [("same", "x", DAY1, MAX_DATE)]),
    "new": ([], [("new", "x")], "I", [("new", "x", DAY2, MAX_DATE)]),
    "changed": ([("c", "x", DAY1, MAX_DATE)], [("c", "y")], "U", [("c", "x", DAY1, DAY2), ("c", "y", DAY2, MAX_DATE)]),
    "nulled": ([("n", "x", DAY1, MAX_DATE)], [("n", None)], "U", [("n", None, DAY2, MAX_DATE), ("n", "x", DAY1, DAY2)]),
    "both null": ([("b", None, DAY1, MAX_DATE)], [("b", None)], None, [("b", None, DAY1, MAX_DATE)]),
    "vanished": ([("gone", "x", DAY1, MAX_DATE)], [], None, [("gone", "x", DAY1, MAX_DATE)]),
    "sentinel": ([("s", None, DAY1, MAX_DATE)], [("s", "$")], "U", [("s", "$", DAY2, MAX_DATE), ("s", None, DAY1, DAY2)]),
}


@pytest.mark.parametrize("case", list(CASES))
def test_case(spark, case):
    existing, source, ind, after = CASES[case]
    d, s = dim(spark, existing), spark.createDataFrame(source, SRC)
    changes = scd2_changes(s, d, SPEC, DAY2).collect()
    assert [r.rec_ind for r in changes] == ([ind] if ind else [])
    assert versions(scd2_merge(s, d, SPEC, DAY2)) == sorted(after, key=_order)


def test_sentinel_is_no_change_by_fingerprint(spark):
    d, s = dim(spark, [("s", None, DAY1, MAX_DATE)]), spark.createDataFrame([("s", "$")], SRC)
    assert scd2_changes(s, d, SPEC, DAY2, compare="hash").count() == 0


def test_same_day_change_replaces_version_and_keeps_key(spark):
    d = dim(spark, [("k", "x", DAY1, DAY2), ("k", "y", DAY2, MAX_DATE)])
    out = scd2_merge(spark.createDataFrame([("k", "z")], SRC), d, SPEC, DAY2)
    assert versions(out) == [("k", "x", DAY1, DAY2), ("k", "z", DAY2, MAX_DATE)]
    keys = {r.eff_dt: r.t_dim_id for r in out.collect()}
    assert keys[DAY2] == {r.eff_dt: r.t_dim_id for r in d.collect()}[DAY2]


def test_expire_alone_leaves_empty_same_day_version(spark):
    d = dim(spark, [("k", "y", DAY2, MAX_DATE)])
    changes = scd2_changes(spark.createDataFrame([("k", "z")], SRC), d, SPEC, DAY2)
    assert versions(scd2_expire(d, changes, SPEC, DAY2)) == [("k", "y", DAY2, DAY2)]


def test_rerun_changes_nothing(spark):
    d = dim(spark, [("a", "x", DAY1, MAX_DATE)])
    s = spark.createDataFrame([("a", "y"), ("b", None)], SRC)
    once = scd2_merge(s, d, SPEC, DAY2)
    twice = scd2_merge(s, once, SPEC, DAY2)
    assert versions(once) == versions(twice)


def test_back_dated_load_fails(spark):
    d = dim(spark, [("k", "x", dt.date(2022, 10, 2), MAX_DATE)])
    with pytest.raises((Py4JJavaError, PySparkException)):
        scd2_merge(spark.createDataFrame([("k", "y")], SRC), d, SPEC, DAY2).collect()


def test_conflicting_source_rows_fail(spark):
    d = dim(spark, [])
    with pytest.raises((Py4JJavaError, PySparkException)):
        scd2_merge(spark.createDataFrame([("k", "x"), ("k", "y")], SRC), d, SPEC, DAY2).collect()


def test_exact_copies_are_one_row(spark):
    out = scd2_merge(spark.createDataFrame([("k", "x"), ("k", "x")], SRC), dim(spark, []), SPEC, DAY2)
    assert versions(out) == [("k", "x", DAY2, MAX_DATE)]


def test_dated_family_reversions_every_present_key(spark):
    spec = DimensionSpec("t_dated", "k", ("v",), dated=True)
    d = spark.createDataFrame([("k", "x", DAY1, MAX_DATE)], "k string, v string, eff_dt date, end_dt date")
    out = scd2_merge(spark.createDataFrame([("k", "x")], SRC), d, spec, DAY2)
    assert sorted((r.v, r.eff_dt, r.end_dt) for r in out.collect()) == [("x", DAY1, DAY2), ("x", DAY2, MAX_DATE)]
