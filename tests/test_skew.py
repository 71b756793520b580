"""Splitting hot keys and cutting ordered keys into buckets must not change results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from armlog.model import ExperimentLog
from armlog.operators.asof import plan_hot_key_split
from armlog.plans import datasets, overlap
from armlog.session import reliable_checkpoint
from compare import close, spark_rows
from data import data_root


@pytest.fixture(scope="module")
def log(spark):
    return ExperimentLog.from_parquet(spark, os.path.join(data_root(), "sf0.01"))


def same(a, b):
    ra, rb = spark_rows(a), spark_rows(b.select(*a.columns))
    return len(ra) == len(rb) and all(close(x, y) for x, y in zip(ra, rb))


def test_split_plan_finds_the_load_test_learner(log):
    m = datasets.prepare(log, datasets.ok_plan(log), max_rows_per_key=60)
    assert m.split is not None
    hot = {r["learner_id"] for r in m.split.table.collect()}
    assert 42 in hot


def test_dataset_with_split_hot_keys_equals_unsplit(log):
    plain = datasets.all_experiments(log).dataset()
    split = datasets.all_experiments(log, max_rows_per_key=60).dataset()
    assert same(split, plain)


def test_unmatched_rewards_with_split_equal_unsplit(log):
    plain = datasets.unmatched_rewards(datasets.all_inferred(log))
    split = datasets.unmatched_rewards(datasets.all_inferred(log, max_rows_per_key=60))
    assert same(split, plain)


def test_split_plan_is_bounded(spark, log):
    m = datasets.prepare(log, datasets.ok_plan(log), max_rows_per_key=60)
    rows = m.assignments.count() + m.rewards.count() + m.contexts.count()
    plan = plan_hot_key_split(
        [(m.assignments, "arm_time"), (m.rewards, "reward_time"), (m.contexts, "context_time")],
        ["experiment_id", "learner_id"],
        max_rows_per_key=60,
    )
    # Every hot key holds at least about half the threshold in the sample.
    assert plan.table.count() <= 2 * rows / 60 + 1
    sizes = [r[0] for r in plan.table.select(F.size("__bounds")).collect()]
    assert max(sizes) == plan.max_bounds and all(s >= 0 for s in sizes)


def test_buckets_follow_bursts(spark):
    from datetime import datetime, timedelta

    from armlog.operators.asof import _bucketed

    # Made-up rows: one key whose rows come in a short burst inside a long span.
    base = datetime(2024, 1, 1)
    times = [base] + [base + timedelta(days=200, seconds=i) for i in range(2000)] + [base + timedelta(days=300)]
    df = spark.createDataFrame([(1, t) for t in times], "k long, t timestamp_ntz")
    plan = plan_hot_key_split([(df, "t")], ["k"], max_rows_per_key=100, sample_rows=100)
    counts = [r["n"] for r in _bucketed(df, "t", plan).groupBy("__bucket").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(counts) >= 10 and max(counts) <= 150


def test_interference_of_split_learners_equals_unsplit(spark):
    log = ExperimentLog.from_parquet(spark, os.path.join(data_root(), "sf0.001"))
    credited = reliable_checkpoint(datasets.all_inferred(log).credited)
    whole = spark_rows(overlap.experiment_interference(log, credited))
    split = spark_rows(overlap.experiment_interference(log, credited, max_rows_per_key=50))
    assert whole and len(whole) == len(split) and all(close(a, b) for a, b in zip(whole, split))
