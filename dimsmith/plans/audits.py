"""Audits of built dimensions and of the loaded fact."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions.expr import MAX_DATE, date_key, fingerprint, whole_units
from dimsmith.plans.reports import with_holders
from dimsmith.plans.quality import overlap_pairs



# ---- dimensions ---------------------------------------------------------------
def dim_integrity_check(dim: DataFrame, key: str) -> DataFrame:
    """Keys with overlapping versions, other than one open version, empty
    versions, or gaps between consecutive versions. A correct dimension gives
    no rows."""
    per = dim.groupBy(key).agg(
        F.count_if(F.col("end_dt") == F.lit(MAX_DATE)).alias("open_versions"),
        F.count_if(F.col("eff_dt") >= F.col("end_dt")).alias("empty_versions"),
    )
    ov = overlap_pairs(dim.select(key, "eff_dt", "end_dt"), [key]).select(key, "overlap_pairs")
    w = Window.partitionBy(key).orderBy("eff_dt", "end_dt")
    gaps = (
        dim.withColumn("__next", F.lead("eff_dt").over(w))
        .groupBy(key)
        .agg(F.count_if(F.col("end_dt") < F.col("__next")).alias("gaps"))
    )
    j = per.join(ov, key, "left").join(gaps, key, "left").na.fill(0, ["overlap_pairs", "gaps"])
    bad = (F.col("overlap_pairs") > 0) | (F.col("open_versions") != 1) | (F.col("empty_versions") > 0) | (F.col("gaps") > 0)
    return j.where(bad).select(key, F.col("overlap_pairs").alias("overlaps"), "open_versions", "empty_versions", "gaps")


def attribute_change_log(dim: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """One row per tracked column that differs between consecutive versions of
    a key (the earlier one ending where the later one starts)."""
    w = Window.partitionBy(key).orderBy("eff_dt")
    prev = dim.select(
        key,
        "eff_dt",
        F.lag("end_dt").over(w).alias("__prev_end"),
        *[F.col(c).cast("string").alias(f"__new_{c}") for c in tracked],
        *[F.lag(F.col(c).cast("string")).over(w).alias(f"__old_{c}") for c in tracked],
    ).where(F.col("__prev_end") == F.col("eff_dt"))
    changes = F.array(
        *[
            F.when(
                ~F.col(f"__new_{c}").eqNullSafe(F.col(f"__old_{c}")),
                F.struct(F.lit(c).alias("col_nm"), F.col(f"__old_{c}").alias("old_val"), F.col(f"__new_{c}").alias("new_val")),
            )
            for c in tracked
        ]
    )
    long = prev.select(key, F.col("eff_dt").alias("chg_dt"), F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
    return long.select(key, "chg_dt", "c.col_nm", "c.old_val", "c.new_val")


def history_timeline(dim: DataFrame, key: str) -> DataFrame:
    """Per key: versions, first and last version start, changes, whether open."""
    return dim.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("eff_dt").alias("first_eff_dt"),
        F.max("eff_dt").alias("last_eff_dt"),
        (F.count(F.lit(1)) - 1).alias("changes"),
        F.max(F.col("end_dt") == F.lit(MAX_DATE)).alias("is_open"),
    )


def version_compaction(dim: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Merge consecutive versions of a key that start where the previous one
    ends and carry equal values, into one version per unchanged stretch."""
    w = Window.partitionBy(key).orderBy("eff_dt")
    sig = F.struct(*[F.col(c) for c in values])
    starts = (F.lag("end_dt").over(w) != F.col("eff_dt")) | F.lag("end_dt").over(w).isNull() | ~sig.eqNullSafe(F.lag(sig).over(w))
    marked = dim.withColumn("__start", starts.cast("int"))
    grouped = marked.withColumn("__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(key, "__run").agg(
        *[F.first(c).alias(c) for c in values],
        F.min("eff_dt").alias("eff_dt"),
        F.max_by("end_dt", "eff_dt").alias("end_dt"),
    ).select(key, *values, "eff_dt", "end_dt")


def vanished_keys(dim: DataFrame, source: DataFrame, key: str, id_col: str, last: _dt.date) -> DataFrame:
    """Open versions whose key is missing from the extract of ``last``, with the
    last date the key was seen."""
    seen = source.groupBy(key).agg(
        F.max("snap_dt").alias("last_seen"), F.max(F.col("snap_dt") == F.lit(last)).alias("__now")
    )
    open_v = dim.where(F.col("end_dt") == F.lit(MAX_DATE)).select(key, id_col, "eff_dt")
    j = open_v.join(seen, key, "left")
    return j.where(~F.coalesce(F.col("__now"), F.lit(False))).select(key, id_col, "eff_dt", "last_seen")


def surrogate_key_check(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Surrogate key values held by more than one version of a dimension."""
    out = None
    for name, (dim, id_col) in dims.items():
        g = dim.groupBy(F.col(id_col).alias("dim_id")).agg(F.count(F.lit(1)).alias("versions"))
        part = g.where(F.col("versions") > 1).select(F.lit(name).alias("dim_nm"), "dim_id", "versions")
        out = part if out is None else out.unionByName(part)
    return out


def row_fingerprints(sources: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Fingerprint of each conformed source row per extract date."""
    return sources.select(key, "snap_dt", fingerprint([key, *columns]).alias("row_hash"))


# ---- fact ------------------------------------------------------------------------
def fact_reconciliation(lines: DataFrame, ar: DataFrame, fact: DataFrame) -> DataFrame:
    """Control totals per report date: summary lines, lines with an
    arrangement, their local balance, and the fact's rows and balance."""
    # Lines are reduced per arrangement-day before the join (map-side), so a
    # hot arrangement never meets the join as many rows.
    per = lines.groupBy("ar_id", "snap_dt").agg(
        F.count(F.lit(1)).alias("__n"), F.sum(whole_units("cls_bal_lcy")).alias("__lcy")
    )
    known = ar.select("ar_id", "snap_dt").distinct().withColumn("__known", F.lit(True))
    tagged = per.join(known, ["ar_id", "snap_dt"], "left")
    matched = F.col("__known").isNotNull()
    smy = tagged.groupBy(date_key("snap_dt").alias("rpt_dt_dim_id")).agg(
        F.sum("__n").alias("smy_lines"),
        F.coalesce(F.sum(F.when(matched, F.col("__n"))), F.lit(0)).cast("long").alias("matched_lines"),
        F.sum(F.when(matched, F.col("__lcy"))).alias("smy_lcy"),
    )
    fct = fact.groupBy("rpt_dt_dim_id").agg(F.count(F.lit(1)).alias("fct_rows"), F.sum("cls_bal_lcy").alias("fct_lcy"))
    j = smy.join(fct, "rpt_dt_dim_id", "left").na.fill(0, ["fct_rows"])
    return j.select(
        "rpt_dt_dim_id",
        "smy_lines",
        "matched_lines",
        "smy_lcy",
        "fct_rows",
        "fct_lcy",
        (F.col("fct_rows") - F.col("matched_lines")).alias("extra_rows"),
    )


def unresolved_fact_keys(fact: DataFrame) -> DataFrame:
    """Per report date: rows, and rows missing each dimension key."""
    keys = {"no_acg": "acg_ar_dim_id", "no_cst": "cst_dim_id", "no_ccy": "ccy_dim_id", "no_pd": "pd_dim_id", "no_ou": "ou_dim_id"}
    return fact.groupBy("rpt_dt_dim_id").agg(
        F.count(F.lit(1)).alias("fct_rows"), *[F.count_if(F.col(c).isNull()).alias(n) for n, c in keys.items()]
    )


def balance_by_unit_currency(fact: DataFrame) -> DataFrame:
    """Fact totals per report date, unit key and currency key."""
    return fact.groupBy("rpt_dt_dim_id", "ou_dim_id", "ccy_dim_id").agg(
        F.count(F.lit(1)).alias("fct_rows"),
        F.sum("cls_bal_lcy").alias("bal_lcy"),
        F.sum("cls_bal_fcy").alias("bal_fcy"),
    )


def balance_by_customer_type(fact: DataFrame, cst_dim: DataFrame) -> DataFrame:
    """Fact totals per report date and the type of the customer version each
    row points to. Rows are first reduced per (date, customer key), so the
    join sees one row per key instead of every fact row."""
    per_key = fact.groupBy("rpt_dt_dim_id", "cst_dim_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("cls_bal_lcy").alias("__bal")
    )
    types = cst_dim.select("cst_dim_id", "cst_tp")
    j = per_key.join(types, "cst_dim_id", "left")
    return j.groupBy("rpt_dt_dim_id", "cst_tp").agg(F.sum("__n").alias("fct_rows"), F.sum("__bal").alias("bal_lcy"))


def audit_sample(fact: DataFrame, per_group: int = 5, seed: int = 17) -> DataFrame:
    """Up to ``per_group`` stored rows per (report date, unit key), drawn
    uniformly without replacement; the seed makes the draw repeatable. Each
    task keeps only its own best candidates per group before the shuffle."""
    w = Window.partitionBy("rpt_dt_dim_id", "ou_dim_id").orderBy("__r")
    ranked = fact.withColumn("__r", F.rand(seed)).withColumn("__n", F.row_number().over(w))
    return ranked.where(F.col("__n") <= per_group).drop("__r", "__n")


def balance_point_in_time(lines: DataFrame, ac_ar_dim: DataFrame) -> DataFrame:
    """Each balance line with the account version valid on its own date."""
    v = ac_ar_dim.select(F.col("ar_id").alias("__a"), "ac_ar_dim_id", "ar_st", "eff_dt", "end_dt")
    j = lines.join(
        v, (lines["ar_id"] == v["__a"]) & (v["eff_dt"] <= lines["snap_dt"]) & (lines["snap_dt"] < v["end_dt"]), "left"
    )
    return j.select("smy_id", "snap_dt", "ar_id", "ac_ar_dim_id", "ar_st")


def resolve_account_keys(ar_day: DataFrame, ac_ar_dim: DataFrame, d: _dt.date) -> DataFrame:
    """Account key of each arrangement of ``d`` by account number, from the
    versions valid on ``d``; several versions with the number give one row each."""
    arr = ar_day.select("ar_id", "unq_id_in_src_stm").distinct()
    v = ac_ar_dim.where((F.col("eff_dt") <= F.lit(d)) & (F.lit(d) < F.col("end_dt"))).select("ac_nbr", "ac_ar_dim_id")
    j = arr.join(v, arr["unq_id_in_src_stm"] == v["ac_nbr"], "left")
    return j.select("ar_id", "ac_ar_dim_id")


def fact_skew_profile(lines: DataFrame, arx_ip: DataFrame, fact: DataFrame) -> DataFrame:
    """Per report date, the share of balance lines and of fact rows that the
    largest arrangement and the largest customer hold. Lines are counted per
    arrangement and date once: no join leaves out arrangements without a holder or
    lines without a date, as Spark would then count the others again for it."""
    per = lines.groupBy("ar_id", "snap_dt").agg(F.count("*").alias("n"))
    out = per.groupBy("snap_dt").agg(F.sum("n").alias("lines"), F.max("n").alias("ar_lines"))
    held = with_holders(per, arx_ip).groupBy("ip_id", "snap_dt").agg(F.sum("n").alias("n"))
    held = held.groupBy("snap_dt").agg(F.max(F.when(F.col("ip_id").isNotNull(), F.col("n"))).alias("cst_lines"))
    held = held.withColumnRenamed("snap_dt", "held_dt")
    out = out.join(held, F.col("snap_dt").eqNullSafe(F.col("held_dt")), "left").withColumn("rpt_dt_dim_id", date_key("snap_dt"))
    for key, most in (("acg_ar_dim_id", "ar_rows"), ("cst_dim_id", "cst_rows")):
        rows = fact.groupBy("rpt_dt_dim_id", key).agg(F.count("*").alias("n")).groupBy("rpt_dt_dim_id")
        total = [F.sum("n").alias("fct_rows")] if most == "ar_rows" else []
        out = out.join(rows.agg(*total, F.max(F.when(F.col(key).isNotNull(), F.col("n"))).alias(most)), "rpt_dt_dim_id", "left")
    share = lambda most, of: (F.coalesce(most, F.lit(0)) / F.nullif(F.col(of), F.lit(0))).cast("double")
    return out.na.fill(0, ["fct_rows"]).select(
        "rpt_dt_dim_id",
        "lines",
        "fct_rows",
        share("ar_lines", "lines").alias("ar_line_share"),
        share("cst_lines", "lines").alias("cst_line_share"),
        share("ar_rows", "fct_rows").alias("ar_row_share"),
        share("cst_rows", "fct_rows").alias("cst_row_share"),
    )


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two states of a dimension has, compared exactly and
    null-safely on all columns: ``change`` is ``removed`` or ``added``."""
    after = after.select(before.columns)
    removed = before.exceptAll(after).withColumn("change", F.lit("removed"))
    return removed.unionByName(after.exceptAll(before).withColumn("change", F.lit("added")))


def published_and_restated(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Totals per report date and customer type (:func:`balance_by_customer_type`)
    as first published, beside those after a restatement."""
    side = lambda totals, name: totals.select(
        F.col("rpt_dt_dim_id").alias(f"{name}_dt"), F.col("cst_tp").alias(f"{name}_tp"), F.col("fct_rows").alias(f"{name}_rows"), F.col("bal_lcy").alias(f"{name}_lcy")
    )
    same = (F.col("published_dt") == F.col("restated_dt")) & F.col("published_tp").eqNullSafe(F.col("restated_tp"))
    both = side(published, "published").join(side(restated, "restated"), same, "full")
    return both.select(
        F.coalesce("published_dt", "restated_dt").alias("rpt_dt_dim_id"),
        F.coalesce("published_tp", "restated_tp").alias("cst_tp"),
        *(F.coalesce(f"{name}_rows", F.lit(0)).alias(f"{name}_rows") for name in ("published", "restated")),
        "published_lcy",
        "restated_lcy",
    )
