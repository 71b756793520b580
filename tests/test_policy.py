"""The learned assignment policy against every single arm."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np

from armlog import jobs
from armlog.plans import policy
from data import data_root


def _made_up(spark, n: int):
    """Arm 1 pays for values up to 5 and arm 2 above, but arm 1 was assigned three times as often."""
    rng = random.Random(8)
    rows, contexts, odds = [], [], []
    for i in range(n):
        value, arm = rng.choice([None, *range(10)]), rng.choices((1, 2), (3, 1))[0]
        good = value is not None and (value <= 5) == (arm == 1)
        rows.append((i, 1, i % 1500, arm, rng.random() < 0.9, float(rng.random() < (0.8 if good else 0.3))))
        if value is not None:
            contexts.append((i, 5, float(value), False))
        contexts.append((i, 6, float(rng.random() < 0.5), rng.random() < 0.1))
        odds.append((i, {1: 0.75, 2: 0.25}[arm] if rng.random() < 0.98 else rng.choice([0.0, float("nan"), 75.0, None])))
    rows += [(n, 2, 3, 9, False, None), (n + 1, 2, None, None, False, None), (n + 2, 3, 3, None, True, 1.0)]
    return (
        spark.createDataFrame(rows, "assignment_id long, experiment_id long, learner_id long, version_id long, credited boolean, reward double"),
        spark.createDataFrame(contexts, "assignment_id long, variable_id long, context_value double, context_imputed boolean"),
        spark.createDataFrame(odds, "assignment_id long, propensity double"),
    )


def test_rule_finds_the_arm_that_suits_a_context(spark, tmp_path):
    rows, contexts, odds = _made_up(spark, 4000)
    learned = policy.learn_assignment_policy(rows, contexts, odds, str(tmp_path))
    rule = {r.experiment_id: r for r in learned.rule.collect()}
    assert set(rule) == {1, 2} and rule[1].variable_id == 5 and rule[2].default_version_id == 9
    chosen = {r.assignment_id: r for r in learned.choices.collect()}
    assert set(chosen) == set(range(4002))
    known = {r.assignment_id: r.context_value for r in contexts.where("variable_id = 5").collect()}
    assert all(chosen[i].chosen_version_id == 1 for i, v in known.items() if v <= 3)
    assert all(chosen[i].chosen_version_id == 2 for i, v in known.items() if v >= 8)
    report = {r.version_id: r for r in learned.report.where("experiment_id = 1").collect()}
    assert report[None].held_out_value > max(report[1].held_out_value, report[2].held_out_value) + 0.1
    # The stored rule picks arms for learners it has never seen.
    new = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "assignment_id long, experiment_id long")
    seen = spark.createDataFrame([(1, 5, 9.0, False), (2, 5, 1.0, False)], contexts.schema)
    picked = {r.assignment_id: r.chosen_version_id for r in policy.choose_arms(learned.rule, new, seen).collect()}
    assert picked[1] == 2 and picked[2] == 1 and picked[3] in (1, 2)


def test_rule_is_no_worse_than_any_arm_on_training_rows(spark):
    path = os.path.join(data_root(), "sf0.1")  # smaller tables have no arm with enough rows
    chosen = jobs.learn_assignment_policy(spark, path).toPandas()
    credited = jobs.datasets.all_inferred(jobs.load(spark, path)).credited
    rows = credited.select("assignment_id", "learner_id", "version_id", "credited", "reward").toPandas()
    odds = jobs.load_propensities(spark, path).toPandas().drop_duplicates("assignment_id")
    rows = chosen.merge(rows, on="assignment_id").merge(odds, on="assignment_id", how="left")
    assert len(rows) == len(chosen) and rows["chosen_version_id"].notna().all()
    assert 0.15 <= rows.groupby("learner_id")["held_out"].first().mean() <= 0.35
    assert (rows.groupby("learner_id")["held_out"].nunique() == 1).all()
    p = rows["propensity"]
    training = rows[~rows["held_out"] & rows["credited"] & rows["reward"].notna() & (p > 0) & (p <= 1)]
    value = lambda x: np.average(x["reward"], weights=1 / x["propensity"])
    arms = defaultdict(set, rows.dropna(subset=["version_id"]).groupby("experiment_id")["version_id"].agg(set))
    compared = 0
    for experiment, found in training.groupby("experiment_id"):
        assert set(found["chosen_version_id"]) <= arms[experiment]
        singles = [value(x) for _, x in found.groupby("version_id") if len(x) >= 100]
        if singles:
            compared += 1
            assert value(found[found["version_id"] == found["chosen_version_id"]]) >= max(singles) * (1 - 1e-6)
    assert compared
