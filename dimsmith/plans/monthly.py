"""Monthly balances per account and currency, kept current day by day.

Each load stores the day's balances, which take the place of those an earlier
load of that day stored. The month is then worked out from the stored days, not
from balance lines, so dates can be loaded in any order and as often as needed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.operators.scd2 import check_run_date
from dimsmith.sources.sinks import PartitionedTable

DAY_DDL = "ar_id string, ccy_id string, bal decimal(38,2), snap_dt date"
MONTH_DDL = (
    "ar_id string, ccy_id string, days bigint, avg_fcy double, min_fcy decimal(38,2), max_fcy decimal(38,2), "
    "last_fcy decimal(38,2), month_id int"
)


class MonthlyBalances:
    """The stored day balances and the monthly fact under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.days = PartitionedTable(spark, root, "day_balances", DAY_DDL, "snap_dt")
        self.months = PartitionedTable(spark, root, "monthly_balance_fact", MONTH_DDL, "month_id")

    def load(self, dates: list[_dt.date], lines: DataFrame, ar: DataFrame) -> None:
        """Load or reload dates, then rewrite the months that they fall in."""
        dates = [check_run_date(d) for d in dates]
        for d in dates:
            day = F.col("snap_dt") == F.lit(d)
            # Lines are summed up before the join, so an account with very many is one row a task.
            sums = lines.where(day).groupBy("ar_id", "ccy_id").agg(F.sum("cls_bal_fcy").cast("decimal(38,2)").alias("bal"))
            known = sums.where("bal is not null").join(ar.where(day).select("ar_id").distinct(), "ar_id", "left_semi")
            self.days.replace(known.withColumn("snap_dt", F.lit(d)), d)
        for year, month in sorted({(d.year, d.month) for d in dates}):
            first, after = _dt.date(year, month, 1), _dt.date(year + month // 12, month % 12 + 1, 1)
            days = self.days.current().where((F.col("snap_dt") >= F.lit(first)) & (F.col("snap_dt") < F.lit(after)))
            fact = days.groupBy("ar_id", "ccy_id").agg(
                F.count("*").alias("days"),
                (F.sum("bal").cast("double") / F.count("*")).alias("avg_fcy"),
                F.min("bal").alias("min_fcy"),
                F.max("bal").alias("max_fcy"),
                F.max_by("bal", "snap_dt").alias("last_fcy"),
            )
            self.months.replace(fact.withColumn("month_id", F.lit(100 * year + month)), 100 * year + month)

    def fact(self) -> DataFrame:
        return self.months.current().select("month_id", "ar_id", "ccy_id", "days", "avg_fcy", "min_fcy", "max_fcy", "last_fcy")
