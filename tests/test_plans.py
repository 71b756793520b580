"""Physical plans of the core jobs: pushed filters, no row-at-a-time Python, no nested loops."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from armlog import jobs
from armlog.operators.attribution import keep_last
from armlog.plans import changes, refresh, release
from armlog.sinks.versions import VersionedTables
from data import data_root
from golden import log_rows, make_log

CORE = ["dataset_all_experiments", "last_touch_attribution", "context_snapshot", "context_history", "reward_latency"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_plans(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_role_filters_reach_the_scan(spark):
    df = jobs.assignment_events(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "EqualTo(variable_id," in text
    scans = re.findall(r"observations\.parquet\][^\n]*ReadSchema: (struct<[^>]*>)", text)
    assert scans and all("value:double" not in s for s in scans)


@pytest.fixture()
def no_small_tables(spark):
    """Plan joins as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, usual)


def shuffled_by(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", re.sub(r"#\d+L?", "", plan_text(df)))


def test_credited_rows_stay_dealt_by_their_id(spark, no_small_tables):
    rows = spark.createDataFrame([(1, 7, 0.5), (2, 7, 0.5), (3, None, None)], "id long, match long, value double")
    credited = keep_last(rows, match_id="match", row_id="id", blank=["value"])
    found = credited.join(rows.groupBy("id").agg(F.count("*").alias("n")), "id")
    assert sorted(shuffled_by(found)) == ["__winner", "id", "id", "match"]
    assert sorted((r["id"], r["value"], r["credited"]) for r in found.collect()) == [(1, None, False), (2, 0.5, True), (3, None, False)]


def test_compared_exports_are_not_shuffled_by_all_keys(spark, no_small_tables):
    before = spark.createDataFrame([("a", 1, 5), ("b", 1, 6), ("b", 2, 7)], "experiment string, assignment_id long, x long")
    after = spark.createDataFrame([("a", 1, 5), ("b", 1, 8), ("c", 2, 7)], before.schema)
    found = changes.export_changes(before, after, columns=["x"])
    assert shuffled_by(found) == ["old_assignment_id", "new_assignment_id"]
    assert sorted(map(tuple, found.collect())) == [("b", 1, "changed", ["x"]), ("b", 2, "removed", []), ("c", 2, "added", [])]


def test_many_missing_rows_are_found_without_sorting_the_log(spark, tmp_path, monkeypatch, no_small_tables):
    usual, written = refresh.broadcast_bounded, []
    monkeypatch.setattr(refresh, "broadcast_bounded", lambda df, **kw: written.append(plan_text(df)) or usual(df, 0, **kw))
    write = VersionedTables.write
    monkeypatch.setattr(VersionedTables, "write", lambda self, df, *a: written.append(plan_text(df)) or write(self, df, *a))
    rows = log_rows()
    refresh.refresh_log_snapshot(make_log(spark, rows[:5]), str(tmp_path))
    written.clear()
    refresh.refresh_log_snapshot(make_log(spark, rows), str(tmp_path))
    missing, new = written[:2]
    assert "Aggregate" not in missing
    assert "ShuffledHashJoin" in new and "SortMergeJoin" not in new


def test_pseudonyms_are_given_without_a_join(spark):
    rows = spark.createDataFrame([(5, "a"), (5, "b"), (None, "c")], "learner_id long, x string")
    found = release._with_pseudonyms(rows, b"made up for this test")
    assert "Join" not in plan_text(found) and "Exchange" not in plan_text(found)
    first, second, none = (r["learner"] for r in found.orderBy("x").collect())
    assert first == second and len(first) == 64 and none is None
