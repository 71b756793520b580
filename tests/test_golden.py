"""The hand-built log against its hand-derived dataset, history and latency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from armlog.plans import datasets, reports, roles
from golden import make_log, t


@pytest.fixture(scope="module")
def log(spark):
    return make_log(spark)


def test_plan(log):
    got = {r["experiment"]: (r["experiment_id"], r["reward_name"], r["status"]) for r in roles.experiment_plan(log).collect()}
    assert got == {
        "exp_a": (1, "rating", "ok"),
        "exp_b": (2, "clicked", "ok"),
        "exp_c": (3, None, "no_reward_variable"),
        "exp_missing": (None, None, "unknown_experiment"),
    }


EXPECTED = {
    # assignment_id: (experiment, learner, policy, arm, arm_time, reward_value_id, reward_name, reward, reward_time)
    2: ("exp_a", 1, "uniform", "A", t("01:00"), 5, None, None, None),
    3: ("exp_a", 1, "uniform", "B", t("02:00"), 5, "rating", 5.0, t("04:00")),
    8: ("exp_a", 1, "thompson", "A", t("05:00"), None, None, None, None),
    9: ("exp_a", 2, "uniform", "A", t("02:00"), 11, None, None, None),
    10: ("exp_a", 2, None, "B", t("01:00"), 11, "rating", None, t("05:00")),
    17: ("exp_a", 3, "thompson", "A", t("01:00"), 18, "rating", 3.0, t("01:30")),
    20: ("exp_a", None, "uniform", "A", t("01:00"), None, None, None, None),
    22: ("exp_a", 1, "uniform", "A", None, None, None, None, None),
    23: ("exp_b", 1, "uniform", "X", t("01:00"), 24, "clicked", 1.0, t("07:00")),
}

EXPECTED_CONTEXTS = {
    2: [("mood", 20, 4, 2.0, t("03:00"), False)],
    3: [("mood", 20, 4, 2.0, t("03:00"), False)],
    8: [("energy", 21, 7, 9.0, t("04:00"), False), ("mood", 20, 4, 2.0, t("03:00"), False)],
    17: [("energy", 21, 16, None, t("00:20"), False), ("mood", 20, 14, 0.0, t("00:00"), True)],
}


@pytest.mark.parametrize("max_rows_per_key", [4_000_000, 2])
def test_dataset(log, max_rows_per_key):
    parts = datasets.all_experiments(log, max_rows_per_key=max_rows_per_key)
    rows = parts.dataset().collect()
    assert len(rows) == len(EXPECTED)
    for r in rows:
        exp = EXPECTED[r["assignment_id"]]
        got = (
            r["experiment"],
            r["learner_id"],
            r["policy"],
            r["arm"],
            r["arm_time"],
            r["reward_value_id"],
            r["reward_name"],
            r["reward"],
            r["reward_time"],
        )
        assert got == exp, r["assignment_id"]
        ctx = [tuple(c) for c in r["contexts"]]
        assert ctx == EXPECTED_CONTEXTS.get(r["assignment_id"], []), r["assignment_id"]


def test_history(log):
    parts = datasets.all_experiments(log)
    ids = sorted(r["id"] for r in datasets.context_history(log, parts.long()).collect())
    assert ids == [1, 4, 7, 14, 15, 16, 26]


def test_latency(log):
    parts = datasets.all_experiments(log)
    rep = {r["experiment"]: r for r in reports.latency_report(log, parts.dataset()).collect()}
    assert set(rep) == {"exp_a", "exp_b", "exp_c", "exp_missing"}
    a = rep["exp_a"]
    assert a["max_diff_hrs"] == pytest.approx(4.0)
    assert a["mean_diff_hrs"] == pytest.approx(2.1666666667)
    assert a["q25_diff_hrs"] == pytest.approx(1.25)
    assert a["q75_diff_hrs"] == pytest.approx(3.0)
    assert rep["exp_b"]["q25_diff_hrs"] == pytest.approx(6.0)
    assert rep["exp_c"]["max_diff_hrs"] is None and rep["exp_missing"]["mean_diff_hrs"] is None


def test_labels_only_named_contexts(log):
    parts = datasets.all_experiments(log)
    labels = {(r["experiment"], r["label"]) for r in datasets.context_labels(parts.long()).collect()}
    assert labels == {("exp_a", "energy"), ("exp_a", "mood")}


def test_row_roles(log):
    got = {r["id"]: r["role"] for r in roles.row_roles(log).collect()}
    assert got[2] == "assignment" and got[5] == "reward" and got[1] == "context"
    assert got[12] == "reserved" and got[13] == "ignored" and got[26] == "reward"
    assert got[11] == "reward"
