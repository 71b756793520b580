"""Adaptive policies against uniform randomisation: what they earned, and what one would have earned."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.functions.expressions import day_of
from armlog.model import ExperimentLog
from armlog.plans.datasets import WITH_DATASET_SQL
from armlog.plans.propensities import rewarded
from armlog.session import broadcast_bounded


def _uniform_ids(log: ExperimentLog) -> DataFrame:
    """The ids of the policy that assigns all arms alike; it may have several."""
    named = log.policies.where(F.col("name") == log.conventions.uniform_policy)
    return broadcast_bounded(named.select(F.col("id").alias("policy_id"), F.lit(True).alias("uniform")).distinct())


def adaptive_vs_uniform(log: ExperimentLog, credited: DataFrame) -> DataFrame:
    """Mean rewards of every other policy and of uniform randomisation over the same days.

    Rewards drift over a course, so only days on which both have rewarded assignments in the
    experiment count, and the uniform mean weighs each day by the policy's assignments.
    """
    rows = credited.where(rewarded()).where("experiment_id is not null and policy_id is not null and arm_time is not null")
    daily = rows.groupBy("experiment_id", "policy_id", day_of("arm_time").alias("day"))
    daily = daily.agg(F.count("*").alias("n"), F.sum("reward").alias("total")).join(_uniform_ids(log), "policy_id", "left")
    even = daily.where("uniform").groupBy("experiment_id", "day")
    even = even.agg(F.sum("n").alias("even_n"), F.sum("total").alias("even_total"))
    shared = daily.where("uniform is null").join(even, ["experiment_id", "day"])
    return shared.groupBy("experiment_id", "policy_id").agg(
        F.count("*").alias("days"),
        F.sum("n").alias("outcomes"),
        F.sum("even_n").alias("uniform_outcomes"),
        (F.sum("total") / F.sum("n")).alias("mean_reward"),
        (F.sum(F.col("n") * F.col("even_total") / F.col("even_n")) / F.sum("n")).alias("uniform_mean"),
    )


def _replay(cells: pd.DataFrame) -> pd.DataFrame:
    """Play one experiment day by day; ``cells`` counts events by arm, day and day of the reward."""
    arms = np.unique(cells["version_id"])
    picks = []
    if len(arms) > 1 and cells["rewards"].sum() and not cells["others"].sum():
        columns = ("version_id", "day", "reward_day", "events", "rewards", "successes")
        arm, day, came, events, rewards, successes = (cells[c].to_numpy() for c in columns)
        accepted = np.zeros(len(cells), bool)
        for today in np.unique(day):
            known = accepted & (came < today)  # a missing reward day is never smaller
            of = lambda what, rows: np.array([what[rows & (arm == a)].sum() for a in arms])
            tried = of(events, accepted)
            width = np.sqrt(2 * np.log(1 + tried.sum()) / (1 + tried))
            best = arms[np.argmax((of(successes, known) + 1) / (of(rewards, known) + 2) + width)]
            new = (day == today) & (arm == best)
            accepted |= new
            picks.append((today, best, events[new].sum(), rewards[new].sum(), successes[new].sum()))
    out = pd.DataFrame(picks, columns=["day", "version_id", "accepted", "rewards", "successes"])
    return out.assign(experiment_id=cells["experiment_id"].iloc[0])


def simulate_adaptive_policy(log: ExperimentLog, credited: DataFrame) -> DataFrame:
    """What an upper-confidence policy would have picked and earned on each day of past even splits.

    Each day the policy picks one arm from the rewards that had come in before that day; that
    day's assignments to this arm are accepted as its own, the others ignored.  As arms were
    assigned evenly, the accepted ones are what it would have seen live.  Only experiments
    with two arms or more and 0/1 rewards take part.
    """
    rows = credited.join(_uniform_ids(log), "policy_id")
    rows = rows.where("experiment_id is not null and version_id is not null and arm_time is not null")
    value = F.when(rewarded(), F.col("reward"))
    came = F.when(value.isNotNull(), F.unix_date(day_of("reward_time"))).cast("double")
    # An experiment's group has a row per arm, day and delay in days, however many assignments it holds.
    cells = rows.groupBy(
        "experiment_id", "version_id", F.unix_date(day_of("arm_time")).alias("day"), came.alias("reward_day")
    ).agg(
        F.count("*").alias("events"),
        F.count(value).alias("rewards"),
        F.count(F.when(value == 1, 1)).alias("successes"),
        F.count(F.when(~value.isin(0.0, 1.0), 1)).alias("others"),
    )
    schema = "experiment_id long, day int, version_id long, accepted long, rewards long, successes long"
    played = cells.groupBy("experiment_id").applyInPandas(_replay, schema)
    return played.withColumn("day", F.date_from_unix_date("day"))


# ----------------------------------------------------------- equivalent SQL

ADAPTIVE_VS_UNIFORM_SQL = WITH_DATASET_SQL + """,
outcomes AS (
  SELECT experiment_id, policy_id, CAST(arm_time AS DATE) AS day, reward,
         policy_id IN (SELECT id FROM policies WHERE name = 'even_random') AS uniform
  FROM credited WHERE credited AND reward IS NOT NULL AND experiment_id IS NOT NULL AND policy_id IS NOT NULL
    AND arm_time IS NOT NULL),
even AS (SELECT experiment_id, day, count(*) AS n, avg(reward) AS mean FROM outcomes WHERE uniform GROUP BY ALL),
days AS (SELECT experiment_id, policy_id, day, count(*) AS n, sum(reward) AS total FROM outcomes WHERE NOT uniform GROUP BY ALL)
SELECT d.experiment_id, d.policy_id, count(*) AS days, CAST(sum(d.n) AS BIGINT) AS outcomes,
       CAST(sum(e.n) AS BIGINT) AS uniform_outcomes, sum(d.total) / sum(d.n) AS mean_reward,
       sum(d.n * e.mean) / sum(d.n) AS uniform_mean
FROM days d JOIN even e USING (experiment_id, day) GROUP BY d.experiment_id, d.policy_id"""
