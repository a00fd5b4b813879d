"""dimsmith: type-2 dimensions, point-in-time facts and job run logs on Spark.

The library is a set of DataFrame -> DataFrame operators (``operators``,
``functions``), table readers and writers (``sources``), end-to-end warehouse
jobs (``plans``) and Structured Streaming jobs (``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
