"""Validity-period predicates.

A versioned row is valid on ``[eff_dt, end_dt)``. Open rows end on 9999-12-31.
A NULL ``end_dt`` is never valid (comparisons with NULL are not true).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.functions.expr import MAX_DATE

DateLike = _dt.date | str | Column


def _d(d: DateLike) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        return F.lit(_dt.date.fromisoformat(d))
    return F.lit(d)


def valid_on(d: DateLike, eff: str = "eff_dt", end: str = "end_dt") -> Column:
    """``eff <= d < end``. ``d`` may be a literal date or a column (per-row date)."""
    day = _d(d)
    return (F.col(eff) <= day) & (day < F.col(end))


def stamp_validity(df: DataFrame, d: DateLike, eff: str = "eff_dt", end: str = "end_dt") -> DataFrame:
    """Stamp a new version's period ``[d, 9999-12-31)``."""
    return df.withColumns({eff: _d(d).cast("date"), end: F.lit(MAX_DATE)})


def open_versions(dim: DataFrame, d: DateLike, eff: str = "eff_dt", end: str = "end_dt") -> DataFrame:
    """Versions still open on ``d``: started by ``d`` and ending on 9999-12-31."""
    return dim.where((F.col(eff) <= _d(d)) & (F.col(end) >= F.lit(MAX_DATE)))


def as_of(df: DataFrame, d: DateLike, eff: str = "eff_dt", end: str = "end_dt") -> DataFrame:
    """Rows valid on ``d``."""
    return df.where(valid_on(d, eff, end))


def touching(d: DateLike, eff: str = "eff_dt", end: str = "end_dt") -> Column:
    """``eff <= d <= end``, both ends inclusive."""
    return _d(d).between(F.col(eff), F.col(end))


def of_type(bridge: DataFrame, type_col: str, codes: Iterable[str]) -> DataFrame:
    """Rows of a relationship table whose type id is one of ``codes`` (ids, not strings)."""
    return bridge.where(F.col(type_col).isin(list(codes)))
