"""Join idioms of the warehouse jobs.

All are equi-joins. Date terms are applied to the right side *before* a left
join, so an unmatched left row survives with NULLs instead of being dropped.
No join is forced to broadcast: adaptive execution converts a join to a
broadcast at runtime only when the measured size of a side is under its
threshold, and otherwise shuffles both sides on the key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.functions.codes import role_name, type_id
from dimsmith.operators.temporal import DateLike, as_of, of_type


def _pairs(on: str | Sequence[str] | dict[str, str]) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    if isinstance(on, dict):
        return list(on.items())
    return [(c, c) for c in on]


def _cond(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    cond = None
    for lc, rc in pairs:
        term = left[lc] == right[rc]
        cond = term if cond is None else cond & term
    return cond


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows
    (checked by a count that stops after ``max_rows + 1``); beyond that it is
    left to a shuffle join. Use for lookups on low-cardinality codes, where a
    shuffle join would put each code's rows in one task."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def conform(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename source columns to target columns (``{source: target}``)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def require_match(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Inner join: rows of ``left`` without a match in ``right`` are dropped."""
    pairs = _pairs(on)
    if all(lc == rc for lc, rc in pairs):
        return left.join(right, [lc for lc, _ in pairs], "inner")
    r = right
    return left.join(r, _cond(left, r, pairs), "inner").drop(*[r[rc] for lc, rc in pairs if lc != rc])


def lookup(left: DataFrame, right: DataFrame, on, columns: Iterable[str] | dict[str, str]) -> DataFrame:
    """Left lookup of ``columns`` of ``right``; a miss gives NULLs and several
    matches give one row each. ``columns`` may map right names to output names."""
    pairs = _pairs(on)
    mapping = dict(columns) if isinstance(columns, dict) else {c: c for c in columns}
    keys = [f"__k{i}" for i in range(len(pairs))]
    r = right.select(
        *[F.col(rc).alias(k) for (_, rc), k in zip(pairs, keys)],
        *[F.col(src).alias(dst) for src, dst in mapping.items()],
    )
    cond = None
    for (lc, _), k in zip(pairs, keys):
        term = left[lc] == r[k]
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left").drop(*keys)


def lookup_as_of(left: DataFrame, dim: DataFrame, on, d: DateLike, columns) -> DataFrame:
    """Left lookup against the versions of ``dim`` valid on ``d``."""
    return lookup(left, as_of(dim, d), on, columns)


def follow_bridge(
    left: DataFrame,
    bridge: DataFrame,
    on: str | dict[str, str],
    type_col: str,
    classification: str,
    d: DateLike,
    to: str | dict[str, str],
) -> DataFrame:
    """Follow one relationship type valid on ``d`` from ``left``; unlinked rows stay."""
    links = as_of(of_type(bridge, type_col, [type_id(classification)]), d)
    return lookup(left, links, on, to if isinstance(to, dict) else [to])


def follow_roles(
    left: DataFrame,
    bridge: DataFrame,
    on: str | dict[str, str],
    type_col: str,
    roles: Sequence[str],
    d: DateLike,
    to: str,
    role_col: str = "role",
) -> DataFrame:
    """Follow several relationship types at once, one output row per link, with
    the link's role name; rows without any link keep NULL role and target."""
    ids = {type_id(r): role_name(r) for r in roles}
    role = F.create_map(*[x for k, v in ids.items() for x in (F.lit(k), F.lit(v))])[F.col(type_col)]
    links = as_of(of_type(bridge, type_col, ids), d).withColumn(role_col, role)
    return lookup(left, links, on, [role_col, to])
