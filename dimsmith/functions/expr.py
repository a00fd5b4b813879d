"""Scalar column functions: sentinels, fingerprints, classification codes, dates.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and is constant-folded when its inputs are literals.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-ended validity: a version that is still current ends on this date.
MAX_DATE = _dt.date(9999, 12, 31)

# Fingerprint format: NULL becomes this token and fields are joined by this separator.
NULL_TOKEN = "$"
FIELD_SEP = "*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: str | Column, token: str = NULL_TOKEN) -> Column:
    """Replace NULL with a sentinel. The value is cast to text first, so a NULL
    date or number never meets the sentinel in a typed comparison."""
    return F.coalesce(_col(c).cast("string"), F.lit(token))


def join_text(cols: Iterable[str | Column], sep: str, skip_nulls: bool = True) -> Column:
    """Join texts with a separator. ``skip_nulls`` drops NULL parts
    (``concat_ws``); otherwise any NULL part makes the result NULL."""
    parts = [_col(c).cast("string") for c in cols]
    if skip_nulls:
        return F.concat_ws(sep, *parts)
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(sep))
        out.append(p)
    return F.concat(*out)


def sha256_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a text."""
    return F.sha2(_col(c).cast("string"), 256)


def fingerprint(cols: Iterable[str | Column]) -> Column:
    """Row fingerprint used for hash-based change detection: each field with
    NULL replaced by ``$``, joined by ``*``, then SHA-256 hex. NULL and ``'$'``
    hash alike, as do texts that move across a ``*`` boundary."""
    return sha256_hex(F.concat_ws(FIELD_SEP, *[null_token(c) for c in cols]))


def class_code_hex(scheme: str, value: str, prefix: str = "CL") -> str:
    """Classification id as a Python string: SHA-256 hex of ``prefix|scheme|value``."""
    return hashlib.sha256(f"{prefix}|{scheme}|{value}".encode("utf-8")).hexdigest()


def class_code(scheme: str, value: str, prefix: str = "CL") -> Column:
    """Classification id as a column literal (folded to a constant by Catalyst,
    so it can be pushed into the scan of a relationship table)."""
    return F.lit(class_code_hex(scheme, value, prefix))


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd", strict: bool = False) -> Column:
    """Parse a date text written exactly in ``fmt``.

    Non-strict parsing returns NULL for anything that is not a valid calendar
    date in that exact layout (other widths, padding, impossible days). Strict
    parsing raises on such text instead."""
    text = _col(c)
    shape = {"yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyyMMdd": r"^[0-9]{8}$"}.get(fmt)
    parsed = F.try_to_date(text, fmt)
    if shape is not None:
        parsed = F.when(text.rlike(shape), parsed)
    if strict:
        return F.when(
            text.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"not a {fmt} date: "), text)),
        ).otherwise(parsed)
    return parsed


def date_key(c: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def whole_units(c: str | Column) -> Column:
    """Cast an amount to bigint, truncating toward zero; raise on overflow
    instead of wrapping, whatever the session's ANSI setting."""
    v = _col(c)
    as_long = v.try_cast("long")
    return F.when(
        v.isNotNull() & as_long.isNull(),
        F.raise_error(F.concat(F.lit("amount does not fit in bigint: "), v.cast("string"))),
    ).otherwise(as_long)


def log_time(c: str | Column) -> Column:
    """A log timestamp kept to the second, without time zone."""
    return F.date_trunc("second", _col(c)).cast("timestamp_ntz")


def surrogate_key(key: str | Column, eff_dt: str | Column) -> Column:
    """Stable 60-bit surrogate key of a version: the first 15 hex digits of the
    SHA-256 of ``key*yyyy-MM-dd`` as a bigint. It needs no global ordering, so it
    is computed in parallel and is identical on every rerun."""
    text = F.concat(_col(key).cast("string"), F.lit(FIELD_SEP), F.date_format(_col(eff_dt), "yyyy-MM-dd"))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")
