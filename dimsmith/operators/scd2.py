"""Type-2 slowly changing dimension maintenance.

A dimension holds versions of each business key, each valid on
``[eff_dt, end_dt)``. A daily load compares the day's source rows with the
current versions, writes the change set (``rec_ind`` I for a new key, U for a
changed key), closes the changed versions on the run date and appends the new
ones. Keys absent from the source stay open.

Two comparison families exist:

* value (default): tracked columns compared null-safely and exactly;
* dated: the validity dates are compared too, so every present key whose
  current version started before the run date is re-versioned.

A ``compare="hash"`` mode reproduces fingerprint comparison, where NULL and
``'$'`` are equal and text moved across a ``*`` boundary is not a change.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions.expr import MAX_DATE, fingerprint, surrogate_key
from dimsmith.operators.temporal import DateLike, _d, as_of, open_versions, stamp_validity, touching

REC_IND = "rec_ind"
ROW_HASH = "row_hash"


@dataclass(frozen=True)
class DimensionSpec:
    """Shape of one dimension.

    ``key`` is the business key, ``tracked`` the compared columns, ``carried``
    columns stored on insert but never compared, ``surrogate`` the name of the
    generated version key (None for a dimension without one). ``types`` gives
    a Spark SQL type for columns that are not strings. ``dated`` selects the
    family whose comparison includes the validity dates.
    """

    name: str
    key: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    surrogate: str | None = None
    dated: bool = False
    types: dict[str, str] = field(default_factory=dict)
    eff: str = "eff_dt"
    end: str = "end_dt"

    @property
    def value_columns(self) -> list[str]:
        return [self.key, *self.tracked, *self.carried]

    @property
    def compared(self) -> list[str]:
        return [*self.tracked, *((self.eff, self.end) if self.dated else ())]

    @property
    def columns(self) -> list[str]:
        return [*([self.surrogate] if self.surrogate else []), *self.value_columns, self.eff, self.end]

    def ddl(self) -> str:
        """Schema of the dimension table as a DDL string."""
        parts = []
        for c in self.columns:
            if c == self.surrogate:
                t = "bigint"
            elif c in (self.eff, self.end):
                t = "date"
            else:
                t = self.types.get(c, "string")
            parts.append(f"{c} {t}")
        return ", ".join(parts)

    def empty(self, spark: SparkSession) -> DataFrame:
        """An empty dimension, the starting point of a first load."""
        return spark.createDataFrame([], self.ddl())


def unique_by_key(df: DataFrame, key: str) -> DataFrame:
    """Collapse exact copies to one row per key, and fail the job if a key is
    NULL or holds two different rows. One aggregation on the key does both,
    with copies removed map-side before the shuffle; its output is already
    partitioned and sorted on the key for the join that follows."""
    vals = [c for c in df.columns if c != key]
    if not vals:
        return df.select(key).distinct()
    row = F.struct(*vals)
    agg = df.groupBy(key).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    check = (
        F.when(F.col(key).isNull(), F.raise_error(F.lit(f"NULL business key {key} in source")))
        .when(
            ~F.col("__lo").eqNullSafe(F.col("__hi")),
            F.raise_error(F.concat(F.lit(f"several different source rows for {key} "), F.col(key))),
        )
        .otherwise(F.lit(True))
    )
    return agg.where(check).select(key, *[F.col(f"__lo.{c}").alias(c) for c in vals])


def current_versions(dim: DataFrame, spec: DimensionSpec, d: DateLike) -> DataFrame:
    """The versions a load on ``d`` compares against: open versions for the
    value family, versions valid on ``d`` for the dated family."""
    if spec.dated:
        return as_of(dim, d, spec.eff, spec.end)
    return open_versions(dim, d, spec.eff, spec.end)


def _differs(new: list[Column], old: list[Column]) -> Column:
    same = F.lit(True)
    for a, b in zip(new, old):
        same = same & a.eqNullSafe(b)
    return ~same


def differs(new_cols: list[str | Column], old_cols: list[str | Column], compare: str = "value") -> Column:
    """True where old and new values differ: null-safely and exactly by value,
    or by row fingerprint (``compare="hash"``, where NULL equals ``'$'``)."""
    new = [F.col(c) if isinstance(c, str) else c for c in new_cols]
    old = [F.col(c) if isinstance(c, str) else c for c in old_cols]
    if compare == "hash":
        return fingerprint(new) != fingerprint(old)
    return _differs(new, old)


def record_indicator(matched_key: str | Column) -> Column:
    """``I`` when the source row matched no current version, else ``U``."""
    k = F.col(matched_key) if isinstance(matched_key, str) else matched_key
    return F.when(k.isNull(), F.lit("I")).otherwise(F.lit("U"))


def match_current(source: DataFrame, dim: DataFrame, key: str, d: DateLike, prefix: str = "cur_") -> DataFrame:
    """Each source row with its dimension version open on ``d`` (columns of
    the version prefixed), or NULLs when the key has none."""
    cur = open_versions(dim, d).select(*[F.col(c).alias(prefix + c) for c in dim.columns])
    return source.join(cur, source[key] == cur[prefix + key], "left")


def versions_with_update(dim: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Dimension rows whose key has a U change (a semi join, no duplicates)."""
    updated = changes.where(F.col(REC_IND) == "U").select(key)
    return dim.join(updated, key, "left_semi")


def scd2_changes(
    source: DataFrame,
    dim: DataFrame,
    spec: DimensionSpec,
    d: DateLike,
    compare: str = "value",
    with_hash: bool = False,
) -> DataFrame:
    """Change set of a load on ``d``: one row per source key that is new (I) or
    whose current version differs (U), carrying the new values stamped
    ``[d, 9999-12-31)``. Unchanged keys and keys absent from the source give
    no row. ``source`` must hold the dimension's value columns."""
    if compare not in ("value", "hash"):
        raise ValueError(f"unknown compare mode {compare!r}")
    src = stamp_validity(unique_by_key(source.select(*spec.value_columns), spec.key), d, spec.eff, spec.end)
    old_cols = [spec.key, *spec.compared]
    cur = current_versions(dim, spec, d).select(*[F.col(c).alias(f"__o_{c}") for c in old_cols])
    j = src.join(cur, src[spec.key] == cur[f"__o_{spec.key}"], "left")
    missing = F.col(f"__o_{spec.key}").isNull()
    fp_cols = [spec.key, *spec.compared]
    new_fp = fingerprint([F.col(c) for c in fp_cols])
    if compare == "value":
        changed = _differs([F.col(c) for c in spec.compared], [F.col(f"__o_{c}") for c in spec.compared])
    else:
        changed = new_fp != fingerprint([F.col(f"__o_{c}") for c in fp_cols])
    out = j.where(missing | changed).withColumn(REC_IND, F.when(missing, "I").otherwise("U"))
    cols = [*spec.value_columns, spec.eff, spec.end, REC_IND]
    if with_hash:
        out = out.withColumn(ROW_HASH, new_fp)
        cols.append(ROW_HASH)
    return out.select(*cols)


def scd2_changes_dated(source: DataFrame, dim: DataFrame, spec: DimensionSpec, d: DateLike) -> DataFrame:
    """Change set of the dated family: validity dates are compared too, so
    every present key whose version valid on ``d`` started earlier changes."""
    from dataclasses import replace

    return scd2_changes(source, dim, replace(spec, dated=True), d)


def _guard_history(rows: DataFrame, spec: DimensionSpec, d: DateLike) -> DataFrame:
    """Fail a back-dated load: no version may start after ``d`` and no closed
    version may end after it, or the new versions would overlap later ones."""
    day = _d(d)
    eff, end = F.col(spec.eff), F.col(spec.end)
    bad = (eff > day) | ((end > day) & (end < F.lit(MAX_DATE)))
    return rows.where(
        F.when(bad, F.raise_error(F.lit(f"{spec.name}: load date is before existing history"))).otherwise(F.lit(True))
    )


def _expire(dim: DataFrame, changes: DataFrame, spec: DimensionSpec, d: DateLike, drop_empty: bool) -> DataFrame:
    day = _d(d)
    end = F.col(spec.end)
    # Versions that ended before d cannot touch it: they pass through unshuffled.
    past = dim.where(end < day)
    live = _guard_history(dim.where(end >= day), spec, d)
    updated = changes.where(F.col(REC_IND) == "U").select(spec.key).dropDuplicates().withColumn("__u", F.lit(True))
    j = live.join(updated, spec.key, "left")
    hit = F.coalesce(F.col("__u"), F.lit(False)) & touching(d, spec.eff, spec.end)
    j = j.withColumn(spec.end, F.when(hit, day.cast("date")).otherwise(end))
    if drop_empty:
        # A second change on the same day replaces that day's version instead
        # of leaving an empty [d, d) one; the replacement gets the same key.
        j = j.where(~(hit & (F.col(spec.eff) == day)))
    return past.unionByName(j.select(*spec.columns))


def scd2_expire(dim: DataFrame, changes: DataFrame, spec: DimensionSpec, d: DateLike) -> DataFrame:
    """Closing half of a load: versions touching ``d`` (both ends inclusive)
    whose key has a U change end on ``d``. No row is added or removed, so a
    version that started on ``d`` becomes an empty ``[d, d)`` version."""
    return _expire(dim, changes, spec, d, drop_empty=False)


def new_versions(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows of a change set as dimension versions, with their surrogate key."""
    out = changes
    if spec.surrogate:
        out = out.withColumn(spec.surrogate, surrogate_key(F.col(spec.key), F.col(spec.eff)))
    return out.select(*spec.columns)


def scd2_insert(dim: DataFrame, changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Inserting half of a load: every I and U row becomes an open version."""
    return dim.select(*spec.columns).unionByName(new_versions(changes, spec))


def scd2_apply(dim: DataFrame, changes: DataFrame, spec: DimensionSpec, d: DateLike) -> DataFrame:
    """Apply a change set to a dimension: close, then insert, as one result
    (the next contents of the dimension, to be committed as a unit)."""
    return _expire(dim, changes, spec, d, drop_empty=True).unionByName(new_versions(changes, spec))


FINAL = "__final"


def scd2_apply_open(open_part: DataFrame, changes: DataFrame, spec: DimensionSpec, d: DateLike) -> DataFrame:
    """Apply a change set to the versions that can still change (the open
    part of a dimension), flagging each output row with ``__final``: true for
    versions closed by this load (they never change again), false for the
    next open part (unchanged open versions plus the new versions). Versions
    closed earlier are not needed, so a load's work does not grow with the
    dimension's history."""
    day = _d(d)
    live = _guard_history(open_part, spec, d)
    updated = changes.where(F.col(REC_IND) == "U").select(spec.key).dropDuplicates().withColumn("__u", F.lit(True))
    j = live.join(updated, spec.key, "left")
    hit = F.coalesce(F.col("__u"), F.lit(False)) & touching(d, spec.eff, spec.end)
    # A version opened on d itself is replaced, not closed into [d, d).
    j = j.where(~(hit & (F.col(spec.eff) == day)))
    j = j.withColumn(spec.end, F.when(hit, day.cast("date")).otherwise(F.col(spec.end))).withColumn(FINAL, hit)
    inserted = new_versions(changes, spec).withColumn(FINAL, F.lit(False))
    return j.select(*spec.columns, FINAL).unionByName(inserted)


def scd2_merge(
    source: DataFrame, dim: DataFrame, spec: DimensionSpec, d: DateLike, compare: str = "value"
) -> DataFrame:
    """Whole type-2 load of ``d`` in one plan: change set, close, insert."""
    return scd2_apply(dim, scd2_changes(source, dim, spec, d, compare), spec, d)


def check_run_date(d: DateLike) -> _dt.date:
    """Normalise a run date argument."""
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def scd2_history(snapshots: DataFrame, spec: DimensionSpec, date_col: str = "snap_dt") -> DataFrame:
    """A dimension's whole history rebuilt from dated snapshots in one pass,
    equal to loading every date in ascending order from empty.

    A key opens a version on its first date and whenever a compared value
    differs from its previous present date (dated family: on every date it is
    present); a version ends where the key's next version starts. One shuffle
    on the key; the per-key window is bounded by the number of dates. Meant
    for initial loads of long histories, where one load per date would repeat
    the plan thousands of times."""
    from pyspark.sql import Window

    cols = [c for c in spec.value_columns if c != spec.key]
    row = F.struct(*cols)
    per_day = snapshots.groupBy(spec.key, date_col).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    check = (
        F.when(F.col(spec.key).isNull(), F.raise_error(F.lit(f"NULL business key {spec.key} in source")))
        .when(~F.col("__lo").eqNullSafe(F.col("__hi")), F.raise_error(F.lit(f"several different source rows for one {spec.key} and date")))
        .otherwise(F.lit(True))
    )
    days = per_day.where(check).select(spec.key, date_col, *[F.col(f"__lo.{c}").alias(c) for c in cols])
    w = Window.partitionBy(spec.key).orderBy(date_col)
    if spec.dated:
        starts = F.lit(True)
    else:
        tracked = F.struct(*[F.col(c) for c in spec.tracked])
        starts = F.lag(date_col).over(w).isNull() | ~tracked.eqNullSafe(F.lag(tracked).over(w))
    opened = days.withColumn("__start", starts).where(F.col("__start")).withColumn(spec.eff, F.col(date_col))
    versions = opened.withColumn(spec.end, F.coalesce(F.lead(spec.eff).over(Window.partitionBy(spec.key).orderBy(spec.eff)), F.lit(MAX_DATE)))
    return new_versions(versions, spec)
