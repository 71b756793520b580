"""Results that later rows revise or that odd values disturb: small made-up inputs."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from armlog.operators.attribution import keep_last
from armlog.plans import datasets, models
from armlog.streaming.engine import BucketedTable


def test_a_bucket_without_results_loses_its_old_ones(spark, tmp_out):
    def plan_of(counts):  # the kind of row seen most often
        return counts.groupBy().agg(F.max_by("kind", "n").alias("top"))

    def compute(rows, plan):
        return rows.join(F.broadcast(plan), rows["kind"] == plan["top"]).select("id", "key")

    table = BucketedTable(
        f"{tmp_out}/table",
        bucket_of=lambda df: F.col("key").cast("int"),
        compute=compute,
        counts_of=lambda rows: rows.groupBy("kind").agg(F.count("*").alias("n")),
        plan_of=plan_of,
        count_keys=("kind",),
    )
    schema = "id long, key long, kind string"
    table.merge(spark.createDataFrame([(1, 1, "a"), (2, 2, "a"), (3, 3, "b")], schema), 0)
    assert {r.id for r in table.read(spark).collect()} == {1, 2}
    later = spark.createDataFrame([(4, 3, "b"), (5, 3, "b")], schema)
    for _ in range(2):  # a repeated batch changes nothing
        table.merge(later, 1)
        assert {r.id for r in table.read(spark).collect()} == {3, 4, 5}


def test_labels_made_longer_stay_apart(spark):
    names = [(20, "mood"), (21, "Mood"), (22, "mood_20"), (23, "energy")]
    used = spark.createDataFrame([("exp", v, n) for v, n in names], "experiment string, variable_id long, name string")
    found = {r.variable_id: r.label for r in datasets._label_used(used).collect()}
    assert found == {20: "mood_20", 21: "Mood_21", 22: "mood_20_22", 23: "energy"}


def _parts(spark, rewards, values):
    rows = [("exp", i, float(y), [(7, float(v))] if i % 9 else []) for i, (y, v) in enumerate(zip(rewards, values, strict=True))]
    schema = "experiment string, assignment_id long, reward double, contexts array<struct<variable_id:long,value:double>>"
    dataset = spark.createDataFrame(rows, schema)
    base = dataset.select("assignment_id", (F.col("assignment_id") % 2).alias("version_id"))
    return SimpleNamespace(dataset=lambda: dataset, base=base)


def test_least_squares_with_large_context_values(spark):
    rng = np.random.default_rng(5)
    small = rng.normal(size=200)
    noise = rng.normal(scale=0.05, size=200)
    found = models.reward_model_per_experiment(_parts(spark, small + noise, 5e8 + small)).collect()
    known = np.arange(200) % 9 > 0
    errors = np.array([r.predicted - r.reward for r in sorted(found, key=lambda r: r.assignment_id)])
    assert np.mean(errors[known] ** 2) < 0.003


def test_classifier_tells_whether_it_converged(spark):
    rng = np.random.default_rng(6)
    values = rng.normal(size=200)
    parts = _parts(spark, values + rng.normal(size=200) > 0, 1000 + values)
    assert {r.converged for r in models.contextual_reward_classifier(parts).collect()} == {True}
    assert {r.converged for r in models.contextual_reward_classifier(parts, most_steps=2).collect()} == {False}


def test_rows_without_a_match_are_kept(spark):
    rows = spark.createDataFrame([(1, 9, 0.5), (2, 9, 0.5), (3, None, None), (9, None, None)], "id long, reward_id long, reward double")
    found = keep_last(rows, match_id="reward_id", row_id="id", blank=["reward"]).collect()
    assert {(r.id, r.reward_id, r.reward, r.credited) for r in found} == {
        (1, 9, None, False), (2, 9, 0.5, True), (3, None, None, False), (9, None, None, False),
    }
