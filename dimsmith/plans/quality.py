"""Checks on the raw extracts and relationship tables before they are loaded."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions import codes
from dimsmith.functions.expr import parse_date
from dimsmith.sources.schemas import BRIDGE_SUBJECT


def _prev_dates(df: DataFrame) -> DataFrame:
    """(snap_dt, prev_dt) for each extract date after the first. The distinct
    dates (one row per day) are paired on the driver, so no window has to
    gather them into a single partition."""
    days = sorted(r[0] for r in df.select("snap_dt").distinct().collect() if r[0] is not None)
    pairs = list(zip(days[1:], days[:-1]))
    return df.sparkSession.createDataFrame(pairs, "snap_dt date, prev_dt date")


def _pair_with_previous(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows of each date after the first, and rows of the previous date keyed by the later date."""
    pairs = _prev_dates(df)
    cur = df.join(pairs.select("snap_dt"), "snap_dt", "inner")
    prev = df.join(pairs.select(F.col("prev_dt").alias("snap_dt"), F.col("snap_dt").alias("__next")), "snap_dt")
    prev = prev.drop("snap_dt").withColumnRenamed("__next", "snap_dt")
    return cur, prev, pairs


def snapshot_diff(cst: DataFrame, key: str = "cst_id") -> DataFrame:
    """New, vanished and changed keys between each extract and the previous one;
    any column other than ``snap_dt`` counts, compared null-safely and exactly."""
    rows = cst.distinct()
    cur, prev, _ = _pair_with_previous(rows, key)
    vals = [c for c in rows.columns if c not in (key, "snap_dt")]
    p = prev.select(key, "snap_dt", F.struct(*vals).alias("__old"), F.lit(True).alias("__in_prev"))
    c = cur.select(key, "snap_dt", F.struct(*vals).alias("__new"), F.lit(True).alias("__in_cur"))
    j = c.join(p, [key, "snap_dt"], "full")
    kind = (
        F.when(F.col("__in_prev").isNull(), "NEW")
        .when(F.col("__in_cur").isNull(), "GONE")
        .when(~F.col("__new").eqNullSafe(F.col("__old")), "CHANGED")
    )
    return j.select("snap_dt", key, kind.alias("chg_tp")).where(F.col("chg_tp").isNotNull())


def lifecycle_transitions(cst: DataFrame) -> DataFrame:
    """Customers present on consecutive extract dates whose lifecycle state
    changed, counted per (date, from, to)."""
    rows = cst.select("cst_id", "cst_lcs_tp_id", "snap_dt").distinct()
    cur, prev, _ = _pair_with_previous(rows, "cst_id")
    j = cur.join(prev.withColumnRenamed("cst_lcs_tp_id", "from_state"), ["cst_id", "snap_dt"], "inner")
    moved = j.where(~F.col("cst_lcs_tp_id").eqNullSafe(F.col("from_state")))
    return moved.groupBy("snap_dt", "from_state", F.col("cst_lcs_tp_id").alias("to_state")).agg(
        F.count_distinct("cst_id").alias("customers")
    )


def customers_without_party(cst: DataFrame, ip: DataFrame) -> DataFrame:
    """Customers with no party row on the same extract date."""
    parties = ip.select(F.col("ip_id").alias("cst_id"), "snap_dt").distinct()
    c = cst.select("cst_id", "snap_dt", F.col("unq_id_in_src_stm").alias("cst_code")).distinct()
    return c.join(parties, ["cst_id", "snap_dt"], "left_anti")


def code_fanout(tables: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Codes held by two or more entity ids on one extract date.
    ``tables`` maps a table name to (rows, code column, id column)."""
    out = None
    for name, (df, code, ident) in tables.items():
        g = df.where(F.col(code).isNotNull()).groupBy("snap_dt", F.col(code).alias("code")).agg(
            F.count_distinct(ident).alias("ids")
        )
        part = g.where(F.col("ids") >= 2).select(F.lit(name).alias("tbl_nm"), "snap_dt", "code", "ids")
        out = part if out is None else out.unionByName(part)
    return out


def parse_customer_dates(cst: DataFrame) -> DataFrame:
    """Lifecycle date texts that are present but not exact yyyy-MM-dd dates."""
    long = cst.select(
        "cst_id",
        "snap_dt",
        F.explode(
            F.array(
                F.struct(F.lit("eff_cst_dt").alias("col_nm"), F.col("eff_cst_dt").alias("raw_txt")),
                F.struct(F.lit("end_cst_dt").alias("col_nm"), F.col("end_cst_dt").alias("raw_txt")),
            )
        ).alias("t"),
    ).select("cst_id", "snap_dt", "t.col_nm", "t.raw_txt")
    bad = long.where(F.col("raw_txt").isNotNull() & parse_date("raw_txt").isNull())
    return bad.distinct()


def relationship_type_catalog(bridges: dict[str, DataFrame]) -> DataFrame:
    """Rows per relationship type id of each table, decoded to its
    classification string when it is one the jobs know."""
    known = F.create_map(*[x for c in codes.KNOWN for x in (F.lit(codes.type_id(c)), F.lit(c))])
    out = None
    for name, df in bridges.items():
        type_col = BRIDGE_SUBJECT[name][2]
        g = df.groupBy(F.col(type_col).alias("type_id")).agg(F.count(F.lit(1)).alias("link_rows"))
        part = g.select(F.lit(name).alias("tbl_nm"), "type_id", known[F.col("type_id")].alias("cl_txt"), "link_rows")
        out = part if out is None else out.unionByName(part)
    return out


def overlap_pairs(links: DataFrame, group: list[str], eff: str = "eff_dt", end: str = "end_dt") -> DataFrame:
    """Per group: rows, and unordered pairs of rows whose periods share a day.

    No pairs are formed. For a row j (ordered by start), the rows starting no
    later that are still open at its start number A(s_j) - E(s_j), where A
    counts starts <= s_j and E counts ends <= s_j; j itself and pairs with equal
    starts (counted from both sides) are corrected for. A and E are running
    sums over the distinct dates of a group, so the window work per group is
    bounded by the number of distinct dates, not by its rows. Empty periods
    never overlap; a NULL end is open-ended.
    """
    live = (F.col(end).isNull() | (F.col(eff) < F.col(end))).cast("long")
    event = lambda at, starts, ends, rows: F.struct(F.col(at).alias("__at"), starts.alias("__s"), ends.alias("__e"), rows.alias("__n"))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    events = F.array(event(eff, F.coalesce(live, none), none, one), event(end, none, F.when(F.col(end).isNull(), none).otherwise(F.coalesce(live, none)), none))
    ev = links.dropna(subset=group).select(*group, F.explode(events).alias("__ev")).select(*group, "__ev.*")
    ev = ev.groupBy(*group, "__at").agg(*(F.sum(c).alias(c) for c in ("__s", "__e", "__n")))
    w = Window.partitionBy(*group).orderBy("__at").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("__A", F.sum("__s").over(w)).withColumn("__E", F.sum("__e").over(w))
    pairs = F.col("__s") * (F.col("__A") - F.col("__E") - 1) - F.col("__s") * (F.col("__s") - 1) / 2
    per = ev.groupBy(*group).agg(F.sum("__n").alias("link_rows"), F.sum(pairs).cast("long").alias("overlap_pairs"), F.sum("__s").alias("__live"))
    return per.where("__live > 0").drop("__live")


def bridge_overlaps(bridges: dict[str, DataFrame]) -> DataFrame:
    """Subject-type pairs of each relationship table with overlapping rows."""
    out = None
    for name, df in bridges.items():
        subject, _, type_col = BRIDGE_SUBJECT[name]
        g = overlap_pairs(df.select(F.col(subject).alias("subject_id"), F.col(type_col).alias("type_id"), "eff_dt", "end_dt"), ["subject_id", "type_id"])
        part = g.where(F.col("overlap_pairs") > 0).select(
            F.lit(name).alias("tbl_nm"), "subject_id", "type_id", "link_rows", "overlap_pairs"
        )
        out = part if out is None else out.unionByName(part)
    return out


def source_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts per column and extract date over distinct rows."""
    out = None
    for name, df in tables.items():
        cols = [c for c in df.columns if c != "snap_dt"]
        g = df.distinct().groupBy("snap_dt").agg(
            F.count(F.lit(1)).alias("rows_total"),
            *[F.count_if(F.col(c).isNull()).alias(f"__n_{i}") for i, c in enumerate(cols)],
        )
        long = g.select(
            "snap_dt",
            "rows_total",
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("col_nm"), F.col(f"__n_{i}").alias("null_rows")) for i, c in enumerate(cols)])
            ).alias("t"),
        )
        part = long.select(F.lit(name).alias("tbl_nm"), "snap_dt", "t.col_nm", "rows_total", "t.null_rows")
        out = part if out is None else out.unionByName(part)
    return out


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01, max_share_below: float = 0.005, k: int = 1000) -> DataFrame:
    """Keys holding a large share of the rows, without counting every key.

    Each partition keeps a Misra-Gries summary of ``k`` counters; summing the
    summaries estimates each count from below with an error of at most
    rows / (k + 1). Keys whose estimated share reaches the midpoint of
    ``max_share_below`` and ``min_share`` are reported, which reports every key
    at ``min_share`` or above and none under ``max_share_below`` as long as
    the error bound is under half their distance.
    """
    if 1.0 / (k + 1) >= (min_share - max_share_below) / 2:
        raise ValueError("k too small for the requested share separation")

    # Defined here so it travels to the executors by value (it needs pandas
    # there, not this package).
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """At most ``k`` counters per partition; each count is under-estimated
        by at most (rows of the partition) / (k + 1)."""
        counts = pd.Series(dtype="int64")
        for b in batches:
            counts = counts.add(b[key].value_counts(dropna=True), fill_value=0)
            if len(counts) > 2 * k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        if len(counts) > k:
            cut = counts.nlargest(k + 1).iloc[-1]
            counts = counts[counts > cut] - cut
        yield pd.DataFrame({key: counts.index.astype(object), "est": counts.values.astype("int64")})

    schema = f"{key} string, est long"
    summaries = df.select(F.col(key).cast("string").alias(key)).mapInPandas(summarise, schema)
    n = df.select(F.count(F.lit(1))).scalar()
    totals = summaries.groupBy(key).agg(F.sum("est").alias("est"))
    cut = (min_share + max_share_below) / 2
    est = totals.select(key, (F.col("est") / n).alias("approx_share"))
    return est.where(F.col("approx_share") >= cut)
