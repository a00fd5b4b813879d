"""Runnable reports over a source folder of raw tables: each takes a session
and the folder and returns a DataFrame. Reports about one day default to the
last extract date (or the days before it, where stated)."""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from dimsmith.plans import exposure, quality, reports
from dimsmith.session import work_dir
from dimsmith.sources import landing
from dimsmith.sources.schemas import EXTRACTS
from dimsmith.sources.tables import Tables


def _t(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


def _day(t: Tables, back: int = 0) -> _dt.date:
    days = t.snap_dates()
    return days[max(0, len(days) - 1 - back)]


# The relationship tables the warehouse jobs follow.
RELATIONSHIPS = ("ipx_ip_rltnp", "arx_pd_rltnp", "arx_ip_rltnp")


def _bridges(t: Tables) -> dict[str, DataFrame]:
    return {n: t.table(n) for n in RELATIONSHIPS}


def orphan_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance lines the fact drops: no arrangement row on their date."""
    t = _t(spark, source_dir)
    return reports.orphan_lines(t.table("ar_tvr_smy"), t.table("ar"))


def unknown_currency_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance lines with a missing or unknown currency."""
    t = _t(spark, source_dir)
    return reports.unknown_currency_lines(t.table("ar_tvr_smy"), t.table("ccy"))


def currency_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily exposure per currency from the balance summary."""
    return reports.currency_exposure(_t(spark, source_dir).table("ar_tvr_smy"))


def balance_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily local balance per master product code."""
    t = _t(spark, source_dir)
    return reports.balance_by_product(t.table("ar_tvr_smy"), t.table("ar"), t.table("arx_pd_rltnp"), t.table("pd"))


def customer_balance_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per holder and date: arrangements, lines and total local balance."""
    t = _t(spark, source_dir)
    return reports.customer_balance_daily(t.table("ar_tvr_smy"), t.table("ar"), t.table("arx_ip_rltnp"))


def top_customers_by_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten holders with the largest total local balance on each date."""
    return reports.top_customers_by_balance(customer_balance_daily(spark, source_dir), 10)


def balance_day_over_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each arrangement's balance against the calendar day before."""
    return reports.balance_day_over_day(_t(spark, source_dir).table("ar_tvr_smy"))


def dormant_arrangements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrangements present on every extract date with only zero balances."""
    t = _t(spark, source_dir)
    return reports.dormant_arrangements(t.table("ar"), t.table("ar_tvr_smy"))


def arrangement_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and unit links of each arrangement on the last extract date."""
    t = _t(spark, source_dir)
    d = _day(t)
    return reports.arrangement_roles(t.snapshot("ar", d), t.table("arx_ip_rltnp"), d)


def cst_primary_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's primary unit on the extract date before the last."""
    t = _t(spark, source_dir)
    d = _day(t, 1)
    return reports.cst_primary_unit(t.snapshot("cst", d), t.table("ipx_ip_rltnp"), t.snapshot("ou", d), d)


def joint_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrangements with several holders on the last extract date."""
    t = _t(spark, source_dir)
    d = _day(t)
    return reports.joint_accounts(t.snapshot("ar", d), t.table("arx_ip_rltnp"), d)


def product_mix_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrangements per servicing unit and master product on the last date."""
    t = _t(spark, source_dir)
    d = _day(t)
    return reports.product_mix_by_unit(t.snapshot("ar", d), t.table("arx_ip_rltnp"), t.table("arx_pd_rltnp"), d)


def unit_reassignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose primary units change inside the extract span."""
    t = _t(spark, source_dir)
    days = t.snap_dates("cst")
    return reports.unit_reassignments(t.table("ipx_ip_rltnp"), days[0], days[-1])


def approx_holders_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct holders per unit and date."""
    t = _t(spark, source_dir)
    return reports.approx_holders_by_unit(t.table("ar"), t.table("arx_ip_rltnp"))


def approx_balance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate balance percentiles per date."""
    return reports.approx_balance_quantiles(_t(spark, source_dir).table("ar_tvr_smy"))


def approx_heavy_arrangements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrangements holding an outsized share of balance lines."""
    return quality.heavy_hitters(_t(spark, source_dir).table("ar_tvr_smy"), "ar_id")


def snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, vanished and changed customers between consecutive extracts."""
    return quality.snapshot_diff(_t(spark, source_dir).table("cst"))


def lifecycle_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer lifecycle state transitions between consecutive extracts."""
    return quality.lifecycle_transitions(_t(spark, source_dir).table("cst"))


def customers_without_party(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with no party row on an extract date."""
    t = _t(spark, source_dir)
    return quality.customers_without_party(t.table("cst"), t.table("ip"))


def code_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business codes shared by several entities on one extract date."""
    t = _t(spark, source_dir)
    return quality.code_fanout(
        {
            "ou": (t.table("ou"), "ou_code", "ou_id"),
            "pd": (t.table("pd"), "unq_id_in_src_stm", "pd_id"),
            "cst": (t.table("cst"), "unq_id_in_src_stm", "cst_id"),
        }
    )


def parse_customer_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer lifecycle date texts that are not yyyy-MM-dd dates."""
    return quality.parse_customer_dates(_t(spark, source_dir).table("cst"))


def relationship_type_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relationship type ids per table, decoded and counted."""
    return quality.relationship_type_catalog(_bridges(_t(spark, source_dir)))


def bridge_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relationship rows of one subject and type with overlapping periods."""
    return quality.bridge_overlaps(_bridges(_t(spark, source_dir)))


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts per column and extract date of the seven extracts."""
    t = _t(spark, source_dir)
    return quality.source_quality({n: t.table(n) for n in EXTRACTS})


def land_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the seven extracts into curated date-partitioned tables under the
    shared work folder; returns rows read, kept, repeated and keys per date."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return landing.land_snapshots(_t(spark, source_dir), f"{work_dir(spark)}/curated-{tag}/{uuid.uuid4().hex[:8]}")


def connected_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balances and loans of parties that guarantee for each other, on the last
    extract date."""
    t = _t(spark, source_dir)
    folder = f"{work_dir(spark)}/exposure-{uuid.uuid4().hex}"

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    raw = [t.table(n) for n in ("ipx_ip_rltnp", "arx_ip_rltnp", "ar", "ar_tvr_smy")]
    return exposure.connected_exposure(*raw, _day(t), store)


def unit_balance_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each unit's balance change from day to day, by cause."""
    t = _t(spark, source_dir)
    return exposure.unit_rollforward(t.table("ar_tvr_smy"), t.table("ar"), t.table("arx_ip_rltnp"), t.snap_dates())
