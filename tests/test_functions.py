"""Column functions: fingerprints, classification ids, dates, keys, amounts."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dimsmith.functions import codes
from dimsmith.functions.expr import (
    class_code,
    date_key,
    fingerprint,
    join_text,
    log_time,
    null_token,
    parse_date,
    surrogate_key,
    whole_units,
)
from dimsmith.operators.runlog import classify_state


def one(spark, col, data=None, ddl="x string"):
    df = spark.createDataFrame(data or [(None,)], ddl)
    return df.select(col.alias("r")).collect()[0].r


def test_fingerprint_of_a_null_b(spark):
    df = spark.createDataFrame([("a", None, "b")], "a string, b string, c string")
    got = df.select(fingerprint(["a", "b", "c"]).alias("h")).collect()[0].h
    assert got == "ee37f0fbcfb18a17e827faff9306773d3ca27bbb3dcce31c5042317a589c3582"
    assert got == hashlib.sha256(b"a*$*b").hexdigest()


def test_fingerprint_confuses_moved_separator(spark):
    df = spark.createDataFrame([("a*b", "c", "a", "b*c")], "p string, q string, r string, s string")
    h = df.select(fingerprint(["p", "q"]).alias("x"), fingerprint(["r", "s"]).alias("y")).collect()[0]
    assert h.x == h.y


def test_null_token_casts_before_replacing(spark):
    assert one(spark, null_token(F.col("d")), [(None,)], "d date") == "$"
    assert one(spark, null_token(F.col("d")), [(dt.date(2022, 1, 2),)], "d date") == "2022-01-02"


def test_join_text_modes(spark):
    df = spark.createDataFrame([("a", None)], "a string, b string")
    r = df.select(join_text(["a", "b"], "|").alias("s"), join_text(["a", "b"], "|", False).alias("c")).collect()[0]
    assert r.s == "a" and r.c is None


def test_class_code(spark):
    assert one(spark, class_code("AR_X_IP_TP", "AR_X_CST")) == codes.type_id(codes.AR_X_CST)
    assert codes.type_id("CL|X|Y") == hashlib.sha256(b"CL|X|Y").hexdigest()


@pytest.mark.parametrize(
    "text,want",
    [
        ("2022-10-01", dt.date(2022, 10, 1)),
        ("9999-12-31", dt.date(9999, 12, 31)),
        ("20221001", None),
        ("", None),
        ("2019-02-30", None),
        ("2022-9-01", None),
        (" 2022-10-01", None),
        (None, None),
    ],
)
def test_parse_date(spark, text, want):
    assert one(spark, parse_date(F.col("x")), [(text,)]) == want


def test_strict_parse_raises(spark):
    with pytest.raises((Py4JJavaError, PySparkException)):
        one(spark, parse_date(F.col("x"), strict=True), [("20221001",)])


def test_date_key_and_log_time(spark):
    assert one(spark, date_key(F.col("d")), [(dt.date(2022, 10, 1),)], "d date") == 20221001
    ts = one(spark, log_time(F.col("t")), [(dt.datetime(2022, 1, 1, 1, 2, 3, 456789),)], "t timestamp_ntz")
    assert ts == dt.datetime(2022, 1, 1, 1, 2, 3)


def test_whole_units_truncates_toward_zero(spark):
    rows = [(decimal.Decimal("12.90"),), (decimal.Decimal("-12.90"),), (None,)]
    df = spark.createDataFrame(rows, "x decimal(18,2)")
    assert [r.r for r in df.select(whole_units("x").alias("r")).collect()] == [12, -12, None]


def test_whole_units_fails_on_overflow(spark):
    df = spark.createDataFrame([(decimal.Decimal("99999999999999999999.00"),)], "x decimal(38,2)")
    with pytest.raises((Py4JJavaError, PySparkException)):
        df.select(whole_units("x")).collect()


def test_surrogate_key_matches_its_definition(spark):
    got = one(spark, surrogate_key(F.lit("a"), F.lit(dt.date(2022, 10, 1))))
    assert got == int(hashlib.sha256(b"a*2022-10-01").hexdigest()[:15], 16)


@pytest.mark.parametrize(
    "state,want",
    [
        ("STARTING", (None, False, False)),
        ("RUNNING", (0, True, False)),
        ("FAILED", (-1, True, True)),
        ("TIMEOUT", (-1, True, True)),
        ("STOPPED", (1, True, True)),
        ("SUCCEEDED", (1, True, True)),
        ("running", (None, False, False)),
        ("WAITING", (None, False, False)),
        (None, (None, False, False)),
    ],
)
def test_classify_state(spark, state, want):
    r = one(spark, classify_state(F.col("x")), [(state,)])
    assert (r.status_code, r.logged, r.finished) == want
