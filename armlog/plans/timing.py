"""When rewards come in: how long they take to arrive, and the times when none did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlog.model import ExperimentLog
from armlog.operators.asof import DEFAULT_MAX_ROWS_PER_KEY, asof_join, plan_hot_key_split
from armlog.plans import roles
from armlog.plans.datasets import WITH_DATASET_SQL
from armlog.session import broadcast_bounded

DAY = 24 * 3600 * 1_000_000  # microseconds


def reward_droughts(log: ExperimentLog, max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY) -> DataFrame:
    """Per experiment, the period between two reward times in which most arms were assigned.

    A long period with many assignments points to rewards that were not logged.  A period
    includes its start and not its end; NULL marks the open ends before the first and from the
    last reward on.  Ties go to the earliest period.  Experiments without a reward variable or
    without a timed assignment have no row.  What a reward is worth doesn't matter.
    """
    plan = broadcast_bounded(roles.reward_plan(log).where("experiment_id is not null"))
    placed = roles.assignments(log).join(plan.select("experiment_id"), "experiment_id", "left_semi")
    placed = placed.where("arm_time is not null").dropDuplicates(["assignment_id"])
    placed = placed.groupBy("experiment_id", "arm_time").agg(F.count("*").alias("n"))
    came = roles.rewards(log, plan).where("reward_time is not null").dropDuplicates(["reward_value_id"])
    came = came.groupBy("experiment_id", "reward_time").agg(F.count("*").alias("rewards"))

    # The first reward time after an assignment is the end of its period.
    key = ["experiment_id"]
    split = plan_hot_key_split([(placed, "arm_time"), (came, "reward_time")], key, max_rows_per_key)
    ended = asof_join(
        placed,
        came,
        by=key,
        probe_time="arm_time",
        candidate_time="reward_time",
        candidate_tie="rewards",
        candidate_fields=["reward_time"],
        split=split,
    )
    periods = ended.groupBy("experiment_id", F.col("match.reward_time").alias("to_time")).agg(F.sum("n").alias("assignments"))
    # Among equals the greatest of (count, is closed, -end) is the earliest.
    before = -F.coalesce(F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', to_time)"), F.lit(0))
    rank = F.struct("assignments", F.col("to_time").isNotNull(), before)
    worst = periods.groupBy("experiment_id").agg(
        F.max_by(F.struct("to_time", "assignments"), rank).alias("worst"), F.sum("assignments").alias("all_assignments")
    )
    worst = worst.select("experiment_id", "worst.*", "all_assignments")

    # Only the period's start lies in it: its rewards are those of that instant.
    starts = came.join(broadcast_bounded(worst.select("experiment_id", "to_time")), "experiment_id")
    starts = starts.where("to_time is null or reward_time < to_time").groupBy("experiment_id")
    starts = starts.agg(F.max("reward_time").alias("from_time"), F.max_by("rewards", "reward_time").alias("rewards"))
    return worst.join(starts, "experiment_id", "left").select(
        "experiment_id", "from_time", "to_time", "assignments", "all_assignments", F.coalesce("rewards", F.lit(0)).alias("rewards")
    )


def reward_arrival_curve(log: ExperimentLog, first: DataFrame) -> DataFrame:
    """Per experiment and day after assignment, the share of rewards that have come by then.

    ``first`` has the first reward of every assignment.  A recent assignment counts only on
    days that ended within the log, so rewards still to come don't lower the share (it is one
    minus a product-limit estimate).  Days on which no reward arrives have no row.
    """
    end = log.observations.agg(F.max("timestamp")).first()[0]
    days = lambda until: F.expr(f"timestampdiff(MICROSECOND, arm_time, {until}) div {DAY}")
    rows = first.where("experiment_id is not null and learner_id is not null and arm_time is not null")
    rows = rows.withColumn("end", F.lit(end).cast("timestamp_ntz"))
    rows = rows.select("experiment_id", (days("end") - 1).alias("last"), days("reward_time").alias("day")).where("last >= 0")
    arrived = F.coalesce(F.col("day") <= F.col("last"), F.lit(False))
    # An assignment waits on all days up to that of its reward or the last one observed.
    left = rows.groupBy("experiment_id", F.least("day", "last").alias("day")).agg(
        F.count("*").alias("leaving"), F.count(F.when(arrived, 1)).alias("arrived")
    )
    # From here on an experiment has at most a row per day of the log.
    later = Window.partitionBy("experiment_id").orderBy(F.desc("day"))
    until = Window.partitionBy("experiment_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = left.withColumn("waiting", F.sum("leaving").over(later)).where("arrived > 0")
    still = F.product(1 - F.col("arrived") / F.col("waiting")).over(until)
    return curve.select("experiment_id", "day", "waiting", "arrived", (1 - still).alias("share_arrived"))


# ----------------------------------------------------------- equivalent SQL

REWARD_DROUGHTS_SQL = "WITH " + roles.ROLE_CTES_SQL + """,
times AS (SELECT experiment_id, reward_time, count(*) AS rewards FROM rewards WHERE reward_time IS NOT NULL
          GROUP BY experiment_id, reward_time),
periods AS (
  SELECT experiment_id, reward_time AS from_time, rewards,
         lead(reward_time) OVER (PARTITION BY experiment_id ORDER BY reward_time) AS to_time FROM times
  UNION ALL
  SELECT i.experiment_id, NULL, 0, min(t.reward_time) FROM inferred i LEFT JOIN times t USING (experiment_id)
  GROUP BY i.experiment_id),
counted AS (
  SELECT p.experiment_id, from_time, to_time, count(*) AS assignments, any_value(rewards) AS rewards
  FROM periods p JOIN assignments a ON a.experiment_id = p.experiment_id
    AND (from_time IS NULL OR arm_time >= from_time) AND (to_time IS NULL OR arm_time < to_time)
  WHERE arm_time IS NOT NULL GROUP BY p.experiment_id, from_time, to_time)
SELECT experiment_id, from_time, to_time, assignments,
       CAST(sum(assignments) OVER (PARTITION BY experiment_id) AS BIGINT) AS all_assignments, rewards
FROM counted
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY assignments DESC, from_time NULLS FIRST) = 1"""

REWARD_ARRIVAL_CURVE_SQL = WITH_DATASET_SQL + """,
days AS (
  SELECT experiment_id, day, reward_time, arm_time + to_hours(CAST(24 * day AS INTEGER)) AS starts,
         arm_time + to_hours(CAST(24 * day + 24 AS INTEGER)) AS ends
  FROM first_rewards, range(0, 400) t(day)
  WHERE experiment_id IS NOT NULL AND learner_id IS NOT NULL AND arm_time IS NOT NULL),
counted AS (
  SELECT experiment_id, day, count(*) AS waiting, count(*) FILTER (WHERE reward_time < ends) AS arrived
  FROM days WHERE ends <= (SELECT max(timestamp) FROM obs) AND (reward_time IS NULL OR reward_time >= starts)
  GROUP BY experiment_id, day HAVING arrived > 0)
SELECT experiment_id, day, waiting, arrived,
       1 - product(1 - arrived / waiting) OVER (PARTITION BY experiment_id ORDER BY day) AS share_arrived
FROM counted"""
