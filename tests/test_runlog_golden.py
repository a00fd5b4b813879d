"""Run log cases for one job and date, from an empty log."""

from __future__ import annotations

import datetime as dt

import pytest

from dimsmith.operators import runlog
from dimsmith.sources.schemas import OTHER

D = dt.date(2022, 10, 1)
T0 = dt.datetime(2022, 10, 1, 1, 0, 0)


def obs(spark, states):
    rows = [
        (i + 1, "ld_x", D, f"r{i // 2}" if s == "STARTING" and i else "r0", T0, T0 + dt.timedelta(minutes=i), s, T0 + dt.timedelta(minutes=i))
        for i, s in enumerate(states)
    ]
    return spark.createDataFrame(rows, OTHER["job_obs"])


@pytest.mark.parametrize(
    "states,code,finished",
    [
        (["STARTING"], None, False),
        (["RUNNING", "FAILED"], -1, True),
        (["RUNNING", "STOPPING"], 1, True),
        (["FAILED", "STARTING"], -1, False),
        (["RUNNING", "BOGUS"], 0, False),
    ],
)
def test_log_and_done(spark, states, code, finished):
    o = obs(spark, states)
    log = runlog.upsert_log(None, o).collect()
    assert [r.status_code for r in log] == ([code] if code is not None else [])
    done = runlog.batch_done(o).collect()[0]
    assert done.done is finished and done.jobs == 1


def test_late_older_observation_does_not_replace(spark):
    o = obs(spark, ["RUNNING", "SUCCEEDED"])
    first = runlog.upsert_log(None, o.where("state = 'SUCCEEDED'"))
    again = runlog.upsert_log(first, o.where("state = 'RUNNING'"))
    assert [r.state for r in again.collect()] == ["SUCCEEDED"]


def test_redelivered_observation_counts_once(spark):
    o = obs(spark, ["RUNNING", "FAILED"])
    twice = o.unionAll(o)
    assert runlog.classify_states(twice).count() == 2
    assert runlog.log_launches(twice).count() == 1


@pytest.mark.parametrize("bucket", ["second", "hour", "day"])
def test_bucketed_windows_do_not_change_results(spark, small_dir, bucket):
    from dimsmith.plans.reference_sql import load
    from dimsmith.sources.tables import Tables
    from tests.oracle import assert_same

    o = Tables(spark, small_dir).table("job_obs")
    assert_same(runlog.run_state_transitions(o, bucket), small_dir, load("run_state_transitions"))
    assert_same(runlog.late_observations(o, bucket), small_dir, load("late_observations"))


def test_launch_times_are_kept_to_the_second(spark):
    rows = "(1L, 'j', date'2022-10-01', 'r', timestamp_ntz'2022-10-01 01:02:03.987', timestamp_ntz'2022-10-01 01:02:04', 'STARTING')"
    obs = spark.sql(f"select * from values {rows}, {rows} as t(obs_id, job_nm, etl_dt, run_id, start_time, observed_at, state)")
    (launch,) = runlog.log_launches(obs).collect()
    assert launch.start_time == launch.end_time == dt.datetime(2022, 10, 1, 1, 2, 3)
