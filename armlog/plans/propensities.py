"""Reports and estimates from the logged odds of assignments.

A policy that logged the probability ``p`` of the arm it chose lets a row stand for ``1/p``
assignments of a policy that chooses evenly.  ``propensities`` has one row per
``assignment_id``; NULL, NaN and values outside (0, 1] can't be used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armlog.functions.expressions import usable_value
from armlog.model import ExperimentLog
from armlog.plans import roles
from armlog.plans.datasets import WITH_DATASET_SQL

USABLE = "p > 0 and p <= 1"  # NaN is greater than any number
ARM = ["experiment_id", "version_id"]


def with_propensity(rows: DataFrame, propensities: DataFrame) -> DataFrame:
    """Add the propensity ``p`` of each assignment, NULL where none was logged."""
    known = propensities.select("assignment_id", F.col("propensity").alias("p")).dropDuplicates(["assignment_id"])
    return rows.join(known, "assignment_id", "left")


def propensity_audit(log: ExperimentLog, propensities: DataFrame) -> DataFrame:
    """Per experiment, policy and arm: how many assignments have usable odds, and whether these add up.

    ``ratio`` compares the sum of ``1/p`` of an arm with the usable assignments of its policy
    over all arms.  It lies near 1 if the odds are true and the arm was always on offer.
    """
    rows = with_propensity(roles.assignments(log).dropDuplicates(["assignment_id"]), propensities)
    count = lambda condition: F.count(F.when(F.expr(condition), 1))
    arms = rows.groupBy("experiment_id", "policy_id", "version_id").agg(
        F.count("*").alias("assignments"),
        count("p is null").alias("missing"),
        count(f"not ({USABLE})").alias("invalid"),
        F.coalesce(F.sum(F.when(F.expr(USABLE), 1 / F.col("p"))), F.lit(0.0)).alias("weight"),
        count(USABLE).alias("usable"),
    )
    policy = Window.partitionBy("experiment_id", "policy_id")
    arms = arms.withColumn("expected", F.sum("usable").over(policy)).drop("usable")
    return arms.withColumn("ratio", F.when(F.col("expected") > 0, F.col("weight") / F.col("expected")))


def rewarded() -> Column:
    """Whether an assignment was credited with a reward that has a value."""
    return F.col("credited") & usable_value("reward")


def weighted_arm_values(credited: DataFrame, propensities: DataFrame) -> DataFrame:
    """Per experiment and arm, the mean reward had all assignments gone to this arm.

    Rewards weigh ``1/p``; ``effective_n`` is the number of equally weighted rewards that
    would be as precise.  Assignments without a reward count as absent, not as zero.
    """
    rows = with_propensity(credited, propensities).where(USABLE).where("version_id is not null")
    w, r = F.when(rewarded(), 1 / F.col("p")), F.col("reward")
    return rows.groupBy(*ARM).agg(
        F.count("*").alias("usable"),
        F.count(w).alias("rewarded"),
        (F.sum(w * r) / F.sum(w)).alias("value"),
        (F.sum(w) * F.sum(w) / F.sum(w * w)).alias("effective_n"),
    )


# ----------------------------------------------------------- equivalent SQL

_ODDS_SQL = """odds AS (
  SELECT a.*, t.propensity AS p, coalesce(t.propensity > 0 AND t.propensity <= 1, false) AS usable
  FROM {rows} a LEFT JOIN (SELECT DISTINCT ON (assignment_id) * FROM assignment_propensities) t USING (assignment_id))
"""

PROPENSITY_AUDIT_SQL = WITH_DATASET_SQL + "," + _ODDS_SQL.format(rows="assignments") + """
SELECT experiment_id, policy_id, version_id, count(*) AS assignments, count(*) FILTER (WHERE p IS NULL) AS missing,
  count(*) FILTER (WHERE p IS NOT NULL AND NOT usable) AS invalid,
  coalesce(sum(1 / p) FILTER (WHERE usable), 0) AS weight,
  CAST(sum(count(*) FILTER (WHERE usable)) OVER policy AS BIGINT) AS expected,
  coalesce(sum(1 / p) FILTER (WHERE usable), 0) / nullif(sum(count(*) FILTER (WHERE usable)) OVER policy, 0) AS ratio
FROM odds GROUP BY experiment_id, policy_id, version_id WINDOW policy AS (PARTITION BY experiment_id, policy_id)"""

REPLAY_POLICY_VALUE_IPW_SQL = WITH_DATASET_SQL + "," + _ODDS_SQL.format(rows="credited") + """,
weighed AS (SELECT *, CASE WHEN credited AND NOT isnan(reward) THEN 1 / p END AS w FROM odds
            WHERE usable AND version_id IS NOT NULL)
SELECT experiment_id, version_id, count(*) AS usable, count(w) AS rewarded, sum(w * reward) / sum(w) AS value,
  sum(w) * sum(w) / sum(w * w) AS effective_n
FROM weighed GROUP BY experiment_id, version_id"""
