"""Small variants of the hand-built log, one per edge rule.

Every row here is made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from armlog.plans import datasets, roles
from golden import EXPERIMENTS, POLICIES, VARIABLES, log_rows, make_log, t

HEADER = "id,experiment_id,learner_id,variable_id,policy_id,version_id,value,text,timestamp\n"


def rows_of(text):
    return log_rows(HEADER + text)


def dataset_of(log):
    return {r["assignment_id"]: r for r in datasets.all_experiments(log).dataset().collect()}


def test_tied_reward_times_take_lowest_id(spark):
    log = make_log(
        spark,
        rows_of(
            "1,1,1,3,1,1,,A,2024-01-01 01:00:00\n"
            "5,1,1,10,1,1,2.0,,2024-01-01 02:00:00\n"
            "4,1,1,10,1,1,1.0,,2024-01-01 02:00:00\n"
        ),
        requested=["exp_a"],
    )
    assert dataset_of(log)[1]["reward_value_id"] == 4


def test_tied_context_times_take_highest_id(spark):
    log = make_log(
        spark,
        rows_of(
            "1,1,1,3,1,1,,A,2024-01-01 01:00:00\n"
            "2,1,1,10,1,1,2.0,,2024-01-01 02:00:00\n"
            "7,1,1,20,,,7.0,,2024-01-01 00:30:00\n"
            "8,1,1,20,,,8.0,,2024-01-01 00:30:00\n"
        ),
        requested=["exp_a"],
    )
    assert [c["value_id"] for c in dataset_of(log)[1]["contexts"]] == [8]


def test_tied_candidate_counts_take_lowest_variable(spark):
    log = make_log(
        spark,
        rows_of("1,1,1,3,1,1,,A,2024-01-01 01:00:00\n2,1,1,11,1,1,1.0,,2024-01-01 02:00:00\n3,1,1,10,1,1,1.0,,2024-01-01 02:00:00\n"),
        requested=["exp_a"],
    )
    plan = roles.experiment_plan(log).collect()[0]
    assert plan["reward_variable_id"] == 10


def test_assignment_variable_resolved_by_name(spark):
    variables = [(33, "version"), (10, "rating"), (20, "mood")]
    log = make_log(
        spark,
        rows_of("1,1,1,33,1,1,,A,2024-01-01 01:00:00\n2,1,1,10,1,1,4.0,,2024-01-01 02:00:00\n"),
        variables=variables,
        requested=["exp_a"],
    )
    ds = dataset_of(log)
    assert ds[1]["reward_value_id"] == 2 and ds[1]["reward"] == 4.0


def test_duplicate_experiment_names_take_lowest_id(spark):
    experiments = [(1, "exp_a"), (2, "dup"), (5, "dup")]
    log = make_log(
        spark,
        rows_of("1,5,1,3,1,1,,A,2024-01-01 01:00:00\n2,2,1,3,1,1,,B,2024-01-01 01:00:00\n3,2,1,10,1,1,1.0,,2024-01-01 02:00:00\n"),
        experiments=experiments,
        requested=["dup"],
    )
    ds = dataset_of(log)
    assert set(ds) == {2}


def test_explicit_reward_recovers_experiment_without_candidates(spark):
    log = make_log(spark, requested=["exp_c"])
    assert roles.experiment_plan(log).collect()[0]["status"] == "no_reward_variable"
    rows = datasets.one_experiment(log, "exp_c", "rating").collect()
    assert [r["assignment_id"] for r in rows] == [25]


def test_collision_labels(spark):
    variables = list(VARIABLES) + [(30, "nan"), (31, "a.b"), (32, "x"), (33, "id_x"), (34, "Mood")]
    extra = "".join(
        f"{100 + i},1,1,{vid},,,{i}.5,,2024-01-01 00:0{i}:00\n" for i, vid in enumerate([30, 31, 32, 33, 34])
    )
    log = make_log(spark, log_rows() + rows_of(extra), variables=variables, requested=["exp_a"])
    labels = {r["variable_id"]: r["label"] for r in datasets.context_labels(datasets.all_experiments(log).long()).collect()}
    assert labels[30] == "nan" and labels[31] == "a.b"
    assert labels[32] == "x_32" and labels[33] == "id_x_33"
    assert labels[34] == "Mood_34" and labels[20] == "mood_20"


def test_request_list_blanks_repeats_and_slashes(spark):
    experiments = list(EXPERIMENTS) + [(9, "course/301 nudge")]
    log = make_log(spark, experiments=experiments, requested=["exp_a", "", "   ", "exp_a", "course/301 nudge", "exp_a\r"])
    plan = {r["experiment"]: r["status"] for r in roles.experiment_plan(log).collect()}
    assert plan == {"exp_a": "ok", "course/301 nudge": "no_reward_variable", "exp_a\r": "unknown_experiment"}
    listed = {r["name"]: (r["first_line"], r["occurrences"]) for r in roles.read_experiment_list(log).collect()}
    assert listed["exp_a"] == (1, 2) and listed["exp_a\r"] == (6, 1)


def test_nan_values_become_null(spark):
    log = make_log(
        spark,
        rows_of("1,1,1,3,1,1,,A,2024-01-01 01:00:00\n2,1,1,10,1,1,nan,,2024-01-01 02:00:00\n3,1,1,20,,,nan,,2024-01-01 00:00:00\n"),
        requested=["exp_a"],
    )
    r = dataset_of(log)[1]
    assert r["reward"] is None and r["reward_time"] == t("02:00")
    assert r["contexts"][0]["value"] is None


def test_empty_log(spark):
    log = make_log(spark, rows=[], requested=["exp_a"])
    assert datasets.all_experiments(log).dataset().count() == 0
    assert roles.experiment_plan(log).collect()[0]["status"] == "no_reward_variable"


def test_policy_names_and_unknown_policy(spark):
    log = make_log(spark)
    ds = dataset_of(log)
    assert ds[10]["policy"] is None and ds[8]["policy"] == "thompson"
    assert POLICIES


@pytest.mark.parametrize("anchor", ["anchor_time", "arm_time"])
def test_snapshots_only_for_learners_with_time(spark, anchor):
    log = make_log(spark)
    parts = datasets.all_experiments(log)
    snaps = datasets.context_snapshots(parts.matched, parts.first, anchor_time=anchor)
    ids = {r["assignment_id"] for r in snaps.select("assignment_id").collect()}
    assert 20 not in ids and 22 not in ids
    assert snaps.where(F.col("context_time").isNull()).count() == 0
