"""Parameterised Spark SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame], params: dict[str, object] | None = None) -> DataFrame:
    """Register ``views`` under their names and run ``text`` with named
    parameters bound (``:name`` markers), never spliced into the text."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or {})
