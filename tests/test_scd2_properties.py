"""Type-2 laws on random snapshot histories: loading the dates in order gives
the history where a key opens a version on its first date and whenever a value
differs from its previous present date; versions never overlap; one version
per key is open; a rerun changes nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimsmith.functions.expr import MAX_DATE
from dimsmith.operators.scd2 import DimensionSpec, scd2_merge

SPEC = DimensionSpec("p_dim", "k", ("v",), surrogate="p_dim_id")
DAYS = [dt.date(2022, 9, 27) + dt.timedelta(days=i) for i in range(4)]

snapshots = st.lists(
    st.dictionaries(st.sampled_from(["a", "b", "c"]), st.sampled_from([None, "x", "X", "x ", "$"]), max_size=3),
    min_size=4,
    max_size=4,
)


def expected(history):
    out, last = [], {}
    for day, snap in zip(DAYS, history):
        for k, v in snap.items():
            if k not in last or last[k] != v:
                out.append([k, v, day, MAX_DATE])
            last[k] = v
    out.sort(key=lambda r: (r[0], r[2]))
    for i in range(len(out) - 1):
        if out[i][0] == out[i + 1][0]:
            out[i][3] = out[i + 1][2]
    return [tuple(r) for r in out]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=snapshots)
def test_sequential_loads(spark, history):
    dim = SPEC.empty(spark)
    for day, snap in zip(DAYS, history):
        src = spark.createDataFrame(list(snap.items()), "k string, v string")
        dim = spark.createDataFrame(scd2_merge(src, dim, SPEC, day).collect(), SPEC.ddl())
    got = sorted(((r.k, r.v, r.eff_dt, r.end_dt) for r in dim.collect()), key=lambda r: (r[0], r[2]))
    assert got == expected(history)
    last_src = spark.createDataFrame(list(history[-1].items()), "k string, v string")
    again = scd2_merge(last_src, dim, SPEC, DAYS[-1]).collect()
    assert sorted(((r.k, r.v, r.eff_dt, r.end_dt) for r in again), key=lambda r: (r[0], r[2])) == got
