"""The as-of sweep against a brute-force definition on random logs with ties and NULLs."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from armlog.operators.asof import asof_join, plan_hot_key_split

BASE = datetime(2024, 1, 1)

event = st.tuples(
    st.sampled_from([1, 2, None]),  # learner
    st.one_of(st.none(), st.integers(0, 6)),  # time in minutes: few values, many ties
)


def brute(probes, cands, forward):
    out = {}
    for pid, pl, pt in probes:
        best = None
        if pl is not None and pt is not None:
            for cid, cl, ct in cands:
                if cl != pl or ct is None:
                    continue
                if (forward and ct > pt) or (not forward and ct < pt):
                    key = (ct, cid) if forward else (-ct, -cid)
                    if best is None or key < best[0]:
                        best = (key, cid)
        out[pid] = None if best is None else best[1]
    return out


def frames(spark, probes, cands):
    schema_p = "pid long, learner long, t timestamp_ntz"
    schema_c = "cid long, learner long, t timestamp_ntz, v double"
    p = spark.createDataFrame(
        [(i, l, None if t is None else BASE + timedelta(minutes=t)) for i, l, t in probes], schema_p
    )
    c = spark.createDataFrame(
        [(i, l, None if t is None else BASE + timedelta(minutes=t), None) for i, l, t in cands], schema_c
    )
    return p, c


def run(spark, probes, cands, forward, split_rows=None):
    p, c = frames(spark, probes, cands)
    split = None
    if split_rows is not None:
        split = plan_hot_key_split([(p, "t"), (c, "t")], ["learner"], max_rows_per_key=split_rows)
    out = asof_join(
        p.withColumnRenamed("t", "pt"),
        c,
        by=["learner"],
        probe_time="pt",
        candidate_time="t",
        candidate_tie="cid",
        candidate_fields=["cid", "v"],
        direction="forward" if forward else "backward",
        prefer_highest_tie=not forward,
        split=split,
    )
    rows = out.select("pid", "match.cid").collect()
    assert len(rows) == len(probes)
    return {r["pid"]: r["cid"] for r in rows}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=8), st.lists(event, min_size=0, max_size=10), st.booleans())
def test_sweep_equals_brute_force(spark, probes, cands, forward):
    probes = [(i + 1, l, t) for i, (l, t) in enumerate(probes)]
    cands = [(100 + i, l, t) for i, (l, t) in enumerate(cands)]
    want = brute(probes, cands, forward)
    assert run(spark, probes, cands, forward) == want
    # Splitting every key into time buckets changes nothing.
    assert run(spark, probes, cands, forward, split_rows=2) == want


def test_keys_and_time_travel_once(spark):
    p, c = frames(spark, [(1, 1, 0)], [(1, 1, 1)])
    found = asof_join(
        p, c, by=["learner"], probe_time="t", candidate_time="t", candidate_tie="cid", candidate_fields=["cid", "v"]
    )
    assert found.select(p.columns).schema == p.schema
    # Before the rows are shuffled, the probe's other columns are packed without its key and time.
    assert "struct(pid, pid#" in (plan := found._jdf.queryExecution().optimizedPlan().toString())
    assert not any("__probe" in line and "learner, learner#" in line for line in plan.splitlines())
