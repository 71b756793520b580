"""Adjusted effects, replayed policies and disclosed records against plain computations."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from armlog import jobs
from armlog.plans import datasets, disclosure, timing
from armlog.plans.effects import adjusted_arm_effects
from compare import duck, spark_rows
from data import data_root
from golden import log_rows, make_log

CREDITED = "assignment_id long, experiment_id long, learner_id long, version_id long, reward double, credited boolean"
BEFORE = "assignment_id long, variable_id long, context_value double"


@pytest.fixture(scope="module")
def data_dir():
    return f"{data_root()}/sf0.01"


def dense_effects(rows, contexts):
    """(experiment, arm) -> (control, rewards, effect, error) from one dense fit per experiment."""
    found = {}
    for experiment in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == experiment]
        arms = sorted({r[3] for r in own})
        variables = sorted({v for r in own for v in contexts.get(r[0], {})})
        x = []
        for r in own:
            values = [contexts.get(r[0], {}).get(v) for v in variables]
            x.append([float(r[3] == a) for a in arms] + [v or 0.0 for v in values] + [float(v is None) for v in values])
        x, y = np.array(x), np.array([r[4] for r in own])
        size = np.linalg.norm(x, axis=0)
        x = x / np.where(size > 0, size, 1)
        inverse = np.linalg.pinv(x, rcond=1e-7)
        rest = y - x @ (inverse @ y)
        counts = [sum(r[3] == a for r in own) for a in arms]
        for k in range(1, len(arms)):
            wanted = np.zeros(x.shape[1])
            wanted[[0, k]] = -1 / size[0], 1 / size[k]
            determined = np.allclose(inverse @ x @ wanted, wanted, atol=1e-6 * abs(wanted).max())
            effect = error = None
            if determined and min(counts[0], counts[k]) >= 30:
                shares = defaultdict(float)
                for r, s in zip(own, (wanted @ inverse) * rest, strict=True):
                    shares[r[2]] += s
                effect, error = wanted @ inverse @ y, math.sqrt(sum(s * s for s in shares.values()))
            found[experiment, arms[k]] = (arms[0], counts[k], effect, error)
    return found


def agree(found, expected):
    found = {(r[0], r[1]): tuple(r)[2:] for r in found}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key][:2] == row[:2]
        for a, b in zip(found[key][2:], row[2:], strict=True):
            assert a == (b if b is None else pytest.approx(b, rel=1e-5, abs=1e-7)), key


def test_effects_equal_a_dense_fit(spark):
    random = np.random.default_rng(3)
    rows, before = [], []
    for i in range(600):
        experiment, learner = i % 3, int(random.integers(40))
        arm = int(random.integers(3)) if experiment else i // 3 % 2
        mood = float(random.normal(1000, 3))
        # In experiment 0 a context tells the arm, so its effect can't be determined.
        before.append((i, 1, float(arm) if experiment == 0 else mood))
        if i % 5:
            before.append((i, 2, None if i % 7 == 0 else float(i % 11)))
        rows.append((i, experiment, learner, 10 + arm, 0.3 * arm + 0.1 * mood + learner % 3 + float(random.normal()), True))
    rows += [(700 + i, 1, i, 99, 1.0, True) for i in range(5)]
    contexts = defaultdict(dict)
    for assignment, variable, value in before:
        contexts[assignment][variable] = value
    odd = [(900, 1, 1, None, 1.0, True), (901, 1, 1, 10, None, True), (902, 1, 1, 10, float("nan"), True), (903, 1, 1, 10, 5.0, False)]
    expected = dense_effects(rows, contexts)
    assert expected[0, 11][2] is None and expected[1, 11][2] is not None and expected[1, 99][2] is None
    snapshots = spark.createDataFrame(before, BEFORE)
    agree(adjusted_arm_effects(spark.createDataFrame(rows + odd, CREDITED), snapshots).collect(), expected)
    higher = [(*r[:4], r[4] + 50, True) for r in rows]
    agree(adjusted_arm_effects(spark.createDataFrame(higher, CREDITED), snapshots).collect(), expected)
    assert adjusted_arm_effects(spark.createDataFrame([], CREDITED), snapshots).count() == 0


def test_effects_of_the_log_equal_a_dense_fit(spark, data_dir):
    con = duck(data_dir)
    rows = con.sql(datasets.WITH_DATASET_SQL + """SELECT assignment_id, experiment_id, learner_id, version_id, reward
        FROM credited WHERE credited AND reward IS NOT NULL AND version_id IS NOT NULL AND experiment_id IS NOT NULL""").fetchall()
    contexts = defaultdict(dict)
    for assignment, variable, value in con.sql(
        f"SELECT assignment_id, variable_id, context_value FROM ({datasets.PRETREATMENT_CONTEXT_SNAPSHOT_SQL})"
    ).fetchall():
        contexts[assignment][variable] = value
    agree(jobs.adjusted_arm_effects(spark, data_dir).collect(), dense_effects(rows, contexts))


def test_replayed_policy_equals_a_plain_loop(spark, data_dir):
    rows = duck(data_dir).sql(datasets.WITH_DATASET_SQL + """
        SELECT experiment_id, version_id, CAST(arm_time AS DATE), CASE WHEN credited THEN reward END, CAST(reward_time AS DATE)
        FROM credited WHERE policy_id IN (SELECT id FROM policies WHERE name = 'even_random')
          AND experiment_id IS NOT NULL AND version_id IS NOT NULL AND arm_time IS NOT NULL""").fetchall()
    expected = set()
    for experiment in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == experiment]
        arms, rewards = sorted({r[1] for r in own}), {r[3] for r in own} - {None}
        if len(arms) < 2 or not rewards or rewards - {0.0, 1.0}:
            continue
        taken = []
        for day in sorted({r[2] for r in own}):
            def promise(arm):
                known = [r[3] for r in taken if r[1] == arm and r[3] is not None and r[4] < day]
                tried = sum(r[1] == arm for r in taken)
                return (sum(known) + 1) / (len(known) + 2) + math.sqrt(2 * math.log(1 + len(taken)) / (1 + tried))

            best = max(arms, key=promise)
            new = [r for r in own if r[2] == day and r[1] == best]
            came = [r[3] for r in new if r[3] is not None]
            expected.add((experiment, day, best, len(new), len(came), int(sum(came))))
            taken += new
    assert expected
    assert {tuple(r) for r in jobs.simulate_adaptive_policy(spark, data_dir).collect()} == expected


def test_droughts_with_split_experiments(spark, data_dir):
    log = jobs.load(spark, data_dir)
    assert spark_rows(timing.reward_droughts(log, max_rows_per_key=200)) == spark_rows(timing.reward_droughts(log))


def test_disclosed_records_are_complete_and_apart(spark, tmp_path):
    rows = log_rows()
    # Made-up values that a text format could lose.
    rows.append((900, *rows[0][1:6], float("nan"), ' "made up",\n\\ ', datetime(2024, 1, 1, 0, 0, 0, 123456)))
    rows += rows[:3]
    log = make_log(spark, rows)
    learners = log.observations.select("learner_id").where("learner_id is not null").distinct().orderBy("learner_id").limit(2)
    wanted = {r[0] for r in learners.collect()}
    found = disclosure.disclose_learner_records(log, learners, str(tmp_path / "out"))
    own = log.observations.where(F.col("learner_id").isin(wanted)).distinct()
    columns = ["id", "learner_id", "version_id", "value", "text", "timestamp"]
    assert spark_rows(found.select(columns)) == spark_rows(own.select(columns))
    assert {p.name for p in (tmp_path / "out").glob("learner_id=*")} == {f"learner_id={x}" for x in wanted}

    dataset = datasets.all_experiments(log).dataset().where(F.col("learner_id").isin(wanted)).collect()
    held = {i: r["experiment"] for r in dataset for i in (r["assignment_id"], r["reward_value_id"], *(c["value_id"] for c in r["contexts"]))}
    history = {r["id"] for r in datasets.context_history(log, datasets.all_experiments(log).long()).collect()}
    assert held and history
    for r in found.collect():
        assert (r["dataset"], r["in_history"]) == (held.get(r["id"]), r["id"] in history)
