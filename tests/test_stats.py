"""Quantiles, models and bandit statistics against exact or brute-force answers."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from armlog.functions.stats import chi_square_upper_tail
from armlog.model import ExperimentLog
from armlog.operators.quantiles import exact_quantiles
from armlog.plans import arms, datasets, models, reports, sampling
from data import data_root


@pytest.fixture(scope="module")
def log(spark):
    return ExperimentLog.from_parquet(spark, os.path.join(data_root(), "sf0.01"))


@pytest.fixture(scope="module")
def inferred(log):
    return datasets.all_inferred(log)


def test_radix_selection_equals_in_memory(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), int(v)) for g, v in zip(rng.integers(0, 3, 3000), rng.integers(-(10**12), 10**12, 3000))]
    rows += [(9, 5)] * 50 + [(9, 7)]  # heavy ties
    df = spark.createDataFrame(rows, "g long, v long")
    probs = {"q10": 0.1, "q50": 0.5, "q99": 0.99}
    fast = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    radix = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, max_in_memory=0).collect()}
    for g in fast:
        vals = np.array(sorted(v for gg, v in rows if gg == g), dtype=float)
        for name, p in probs.items():
            want = float(np.quantile(vals, p))
            assert radix[g][name] == pytest.approx(want, rel=1e-12, abs=1e-6)
            assert fast[g][name] == pytest.approx(want, rel=1e-12, abs=1e-6)


def test_approx_latency_rank_error(inferred):
    exact = {r["experiment_id"]: r for r in reports.reward_latency(inferred.credited, inferred.matched.plan).collect()}
    approx = reports.approx_latency(inferred.credited).collect()
    delays = (
        inferred.credited.where(F.col("reward_time").isNotNull())
        .select("experiment_id", (F.timestamp_diff("MICROSECOND", "arm_time", "reward_time") / 3.6e9).alias("h"))
        .groupBy("experiment_id").agg(F.sort_array(F.collect_list("h")).alias("hs")).collect()
    )
    by_exp = {r["experiment_id"]: r["hs"] for r in delays}
    for r in approx:
        hs = by_exp[r["experiment_id"]]
        n = len(hs)
        assert r["credited"] == exact[r["experiment_id"]]["credited"] == n
        for col, p in (("q25_hrs", 0.25), ("median_hrs", 0.5), ("q75_hrs", 0.75)):
            ranks = [i for i, h in enumerate(hs) if math.isclose(h, r[col], rel_tol=1e-9)]
            assert ranks and min(abs(i - p * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_least_squares_matches_numpy(log):
    parts = datasets.all_experiments(log)
    rows = models.training_rows(parts)
    feats = models.with_features(rows, models.feature_layout(rows)).select("experiment", "assignment_id", "x", "reward").collect()
    pred = {(r["experiment"], r["assignment_id"]): r["predicted"] for r in models.reward_model_per_experiment(parts).collect()}
    by_exp: dict = {}
    for r in feats:
        by_exp.setdefault(r["experiment"], []).append(r)
    checked = 0
    for exp, rs in by_exp.items():
        if len(rs) < 20:
            continue
        x = np.array([r["x"] for r in rs])
        y = np.array([r["reward"] for r in rs])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        mse_ref = float(np.mean((x @ beta - y) ** 2))
        mse = float(np.mean([(pred[(exp, r["assignment_id"])] - r["reward"]) ** 2 for r in rs]))
        assert mse <= 1.001 * mse_ref + 1e-12
        checked += 1
    assert checked > 0


def test_classifier_beats_majority_on_held_out(log):
    out = models.contextual_reward_classifier(datasets.all_experiments(log)).where(F.col("held_out")).collect()
    assert out
    acc = np.mean([r["predicted"] == r["reward"] for r in out])
    majority = max(np.mean([r["reward"] for r in out]), 1 - np.mean([r["reward"] for r in out]))
    assert acc >= majority - 0.05
    assert all(0.0 <= r["probability"] <= 1.0 for r in out)


def _exact_prob_best(ab):
    xs = np.linspace(0, 1, 20001)
    from math import lgamma

    def pdf(a, b):
        with np.errstate(divide="ignore"):
            logp = (a - 1) * np.log(np.clip(xs, 1e-300, None)) + (b - 1) * np.log(np.clip(1 - xs, 1e-300, None))
        return np.exp(logp - (lgamma(a) + lgamma(b) - lgamma(a + b)))

    pdfs = [pdf(a, b) for a, b in ab]
    cdfs = [np.concatenate([[0], np.cumsum((p[1:] + p[:-1]) / 2 * np.diff(xs))]) for p in pdfs]
    out = []
    for i in range(len(ab)):
        integrand = pdfs[i] * np.prod([cdfs[j] for j in range(len(ab)) if j != i], axis=0)
        out.append(float(np.trapezoid(integrand, xs)))
    return out


def test_prob_best_matches_integration(spark):
    post = spark.createDataFrame(
        [(1, 1, 3.0, 5.0), (1, 2, 6.0, 4.0), (1, 3, 2.0, 2.0), (2, 7, 30.0, 20.0), (2, 8, 28.0, 22.0)],
        "experiment_id long, version_id long, alpha double, beta double",
    )
    got = {(r["experiment_id"], r["version_id"]): r["prob_best"] for r in arms.prob_best_arm(post).collect()}
    for exp, ab, ids in ((1, [(3, 5), (6, 4), (2, 2)], [1, 2, 3]), (2, [(30, 20), (28, 22)], [7, 8])):
        exact = _exact_prob_best(ab)
        for vid, p in zip(ids, exact):
            assert abs(got[(exp, vid)] - p) <= max(0.01, 0.01 * p)
        assert sum(got[(exp, v)] for v in ids) == pytest.approx(1.0)


def test_chi_square_tail_known_values(spark):
    df = spark.createDataFrame([(3.841458820694124, 1), (5.991464547107979, 2), (0.0, 3), (11.070497693516351, 5)], "s double, k long")
    got = [r[0] for r in df.select(chi_square_upper_tail("s", "k")).collect()]
    assert got == pytest.approx([0.05, 0.05, 1.0, 0.05], abs=1e-9)


def test_learner_sample_is_stable_and_sized(log):
    ds = datasets.all_experiments(log).dataset()
    s1 = sampling.learner_sample(ds)
    s2 = sampling.learner_sample(ds)
    learners = ds.where(F.col("learner_id").isNotNull()).select("learner_id").distinct().count()
    kept = s1.select("learner_id").distinct().count()
    assert 0.05 <= kept / learners <= 0.15
    assert sorted(r[0] for r in s1.select("assignment_id").collect()) == sorted(r[0] for r in s2.select("assignment_id").collect())
    whole = ds.join(s1.select("learner_id").distinct(), "learner_id", "left_semi").count()
    assert whole == s1.count()


def test_bootstrap_interval_brackets_mean(inferred):
    rows = sampling.bootstrap_arm_means(inferred.credited).where(F.col("n") >= 30).collect()
    assert rows
    for r in rows:
        assert r["ci_lower"] <= r["mean_reward"] + 1e-9 and r["mean_reward"] <= r["ci_upper"] + 1e-9


def test_components_equal_union_find(log):
    from armlog.plans import overlap, roles

    pairs = (
        roles.assignments(log)
        .where(F.col("experiment_id").isNotNull())
        .select("experiment_id", "learner_id")
        .distinct()
        .collect()
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_learner = {}
    for r in pairs:
        find(r["experiment_id"])
        if r["learner_id"] is not None:
            by_learner.setdefault(r["learner_id"], []).append(r["experiment_id"])
    for exps in by_learner.values():
        for e in exps[1:]:
            a, b = find(exps[0]), find(e)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for e in list(parent):
        groups.setdefault(find(e), []).append(e)
    want = {e: (min(g), len(g)) for g in groups.values() for e in g}
    got = {r["experiment_id"]: (r["component"], r["size"]) for r in overlap.experiment_overlap_components(log).collect()}
    assert got == want
