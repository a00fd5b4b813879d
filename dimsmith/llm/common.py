"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.session import work_dir
from dimsmith.sources.sinks import delete_written, note_written

#: ASCII white space; everything between two runs of it is a word.
SPACE = r"[\x20\x09-\x0D]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A Parquet table of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for a NULL text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def runs(word: Column, n: int) -> Column:
    """A 64-bit hash for each run of ``n`` words of an array, or one for all of
    them if there are fewer."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(word) - n, F.lit(0)))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(word, i + k) for k in range(n))))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the folder all executors share."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


#: Makes Spark delete the shuffle files of a query when it ends, instead of when
#: the driver's garbage happens to be collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back: the work before is
    done once, and a lost executor doesn't repeat it."""
    return _write(df, new_folder(df.sparkSession, name))


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like :func:`stored`, for rows that are only needed inside the block: they
    are deleted when it ends."""
    folder = new_folder(spark, name)

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}-{uuid.uuid4().hex}"
        note_written(path)
        return _write(df, path)

    try:
        yield keep
    finally:
        delete_written(spark, folder, set())
