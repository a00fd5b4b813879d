"""Tables replaced value by value, versioned commits, undoing and expiry."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from dimsmith.sources.sinks import PartitionedTable, StagingTable, VersionedTable, data_files

DDL = "v int, p int"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_one_value_rerun_empty_and_neighbours(spark, scratch):
    t = PartitionedTable(spark, scratch, "fact", DDL, "p")
    assert rows(t.current()) == []
    t.replace(spark.createDataFrame([(1, 1), (2, 1)], DDL), 1)
    t.replace(spark.createDataFrame([(3, 2)], DDL), 2)
    taken_before = t.current()
    t.replace(spark.createDataFrame([(4, 1)], DDL), 1)
    assert rows(t.current()) == [(3, 2), (4, 1)]
    assert rows(taken_before) == [(1, 1), (2, 1), (3, 2)]
    t.replace(spark.createDataFrame([], DDL), 1)
    assert rows(PartitionedTable(spark, scratch, "fact", DDL, "p").current()) == [(3, 2)]


def test_a_load_that_fails_or_stops_keeps_the_old_rows(spark, scratch, monkeypatch):
    t = PartitionedTable(spark, scratch, "fact", DDL, "p")
    t.replace(spark.createDataFrame([(3, 2)], DDL), 2)
    t.replace(spark.createDataFrame([(4, 1)], DDL), 1)
    with pytest.raises((Py4JJavaError, PySparkException)):
        t.replace(spark.createDataFrame([(1, 1), (9, 2)], DDL), 1)  # a row of another value
    monkeypatch.setattr(t, "publish", lambda written: 1 / 0)  # stopped after the write
    with pytest.raises(ZeroDivisionError):
        t.replace(spark.createDataFrame([(7, 1)], DDL), 1)
    assert rows(PartitionedTable(spark, scratch, "fact", DDL, "p").current()) == [(3, 2), (4, 1)]


def test_undone_commits_count_no_more_but_stay_readable(spark, scratch):
    t = VersionedTable(spark, scratch, "dim", "v int")
    flagged = lambda open_, closed: spark.createDataFrame([(v, False) for v in open_] + [(v, True) for v in closed], "v int, final boolean")
    for day, open_, closed in (("2022-10-01", [1, 2], []), ("2022-10-02", [2, 3], [1]), ("2022-10-03", [3], [2])):
        t.commit(flagged(open_, closed), day, "final")
    state = t.state()
    t.undo("2022-10-02")
    assert rows(t.current()) == [(1,), (2,)]
    t.commit(flagged([2, 5], [1]), "2022-10-02", "final")
    again = VersionedTable(spark, scratch, "dim", "v int")
    assert rows(again.current()) == [(1,), (2,), (5,)] and again.labels() == ["2022-10-01", "2022-10-02"]
    assert rows(again.current(state)) == [(1,), (2,), (3,)]


def test_expiry_keeps_the_current_version_and_nothing_else(spark, scratch):
    t = VersionedTable(spark, scratch, "dim", "v int")
    flagged = lambda open_, closed: spark.createDataFrame([(v, False) for v in open_] + [(v, True) for v in closed], "v int, final boolean").coalesce(1)
    for day, open_, closed in (("2022-10-01", [1, 2], []), ("2022-10-02", [2, 3], [1]), ("2022-10-03", [3], [2])):
        t.commit(flagged(open_, closed), day, "final")
    t.write(flagged([8], []), "2022-10-04", "final")  # never published
    before = data_files(spark, t.path)
    t.expire()
    again = VersionedTable(spark, scratch, "dim", "v int")
    assert rows(again.current()) == [(1,), (2,), (3,)] and again.labels()[-1] == "2022-10-03"
    left = data_files(spark, t.path)
    assert left == 4 < before  # one snapshot, two segments, one commit record
    t.expire()
    assert data_files(spark, t.path) == left
    t.commit(flagged([4], [3]), "2022-10-04", "final")
    assert rows(t.current()) == [(1,), (2,), (3,), (4,)]


def test_versioned_table_publishes_only_complete_writes(spark, scratch):
    vt = VersionedTable(spark, scratch, "dim", DDL)
    assert vt.current().count() == 0
    vt.commit(spark.createDataFrame([(1, 1)], DDL), "2022-09-30")
    bad = spark.createDataFrame([(1, 1)], DDL).selectExpr("assert_true(v = 2) as v", "p").selectExpr("cast(v as int) v", "p")
    with pytest.raises((Py4JJavaError, PySparkException)):
        vt.commit(bad, "2022-10-01")
    assert sorted(tuple(r) for r in vt.current().collect()) == [(1, 1)]
    reopened = VersionedTable(spark, scratch, "dim", DDL)
    assert reopened.labels() == ["2022-09-30"]
    vt.commit(spark.createDataFrame([(2, 2)], DDL), "2022-10-01")
    assert sorted(tuple(r) for r in VersionedTable(spark, scratch, "dim", DDL).as_of_label("2022-09-30").collect()) == [(1, 1)]


def test_each_load_replaces_the_staging_table(spark, scratch):
    stage = StagingTable(spark, scratch, "stage")
    stage.load(spark.createDataFrame([(1, 1)], DDL))
    assert rows(stage.load(spark.createDataFrame([(2, 2)], DDL))) == [(2, 2)]


def test_a_stream_keeps_few_copies_and_knows_replayed_batches(spark, scratch, monkeypatch):
    from dimsmith.plans.runlog_jobs import _obs
    from dimsmith.streaming import runlog as stream
    from tests.conftest import data_dir

    monkeypatch.setattr(stream, "LOG_ROWS", 8)
    sink, batch = stream.RunLogSink(spark, scratch), _obs(spark, data_dir("sf0.001"))
    for i in range(12):
        sink(batch.where(f"obs_id % 12 = {i}"), i)
    assert len(sink.table.entries()) < 12
    want = rows(sink.table.current())
    sink(batch.where("obs_id % 12 = 11"), 11)
    again = stream.RunLogSink(spark, scratch)
    again(batch.where("obs_id % 12 = 11"), 11)
    assert rows(again.table.current()) == want == rows(stream.runlog.upsert_log(None, batch))
