"""Context-variable analysis: coverage, current state and validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.functions.expressions import day_of
from armlog.model import ExperimentLog
from armlog.operators.sequence import neighbour
from armlog.plans import roles
from armlog.plans.datasets import WITH_DATASET_SQL

CTX_KEY = ["experiment_id", "learner_id", "variable_id"]


def timed_contexts(log: ExperimentLog, plan: DataFrame | None = None) -> DataFrame:
    """Context rows (as in the datasets) with a learner and a time."""
    plan = plan if plan is not None else roles.reward_plan(log)
    return roles.contexts(log, plan).where(
        F.col("learner_id").isNotNull() & F.col("context_time").isNotNull()
    )


def current_context_state(log: ExperimentLog, plan: DataFrame | None = None) -> DataFrame:
    """Latest value of every context variable per learner and experiment.

    A grouped max over (time, id) with map-side partial aggregation: a learner
    with very many values is no hot task.
    """
    latest = F.max(F.struct("context_time", "context_value_id", "value", "imputed"))
    return (
        timed_contexts(log, plan)
        .groupBy(*CTX_KEY)
        .agg(latest.alias("__l"))
        .select(
            *CTX_KEY,
            F.col("__l.context_value_id").alias("context_value_id"),
            F.col("__l.value").alias("value"),
            F.col("__l.context_time").alias("context_time"),
            F.col("__l.imputed").alias("imputed"),
        )
    )


def context_validity_intervals(log: ExperimentLog) -> DataFrame:
    """Each context row with the time it took effect and the time the next row replaced it.

    The next row is found per (learner, variable, day) with a carry from later
    days, so a learner with very many values is not one task.
    """
    c = timed_contexts(log).dropDuplicates(["context_value_id"])
    nxt = neighbour(
        c,
        by=CTX_KEY,
        order=["context_time", "context_value_id"],
        bucket=F.datediff(day_of("context_time"), F.lit("1970-01-01")),
        fields=["context_time"],
        direction="next",
        out="next",
    )
    return nxt.select(
        "context_value_id",
        *CTX_KEY,
        "value",
        F.col("context_time").alias("valid_from"),
        F.col("next.context_time").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def context_coverage(long: DataFrame) -> DataFrame:
    """Per experiment and context variable: share of assignments with a value, and imputed count."""
    assignments = long.groupBy("experiment").agg(F.countDistinct("assignment_id").alias("assignments"))
    per = (
        long.where(F.col("variable_id").isNotNull())
        .groupBy("experiment", "variable_id")
        .agg(
            F.first("context_name", ignorenulls=True).alias("context_name"),
            F.count(F.when(F.col("context_value").isNotNull(), F.lit(1))).alias("with_value"),
            F.count(F.when(F.col("context_imputed"), F.lit(1))).alias("imputed"),
        )
    )
    return per.join(assignments, "experiment").select(
        "experiment",
        "variable_id",
        "context_name",
        "assignments",
        "with_value",
        "imputed",
        (F.col("with_value") / F.col("assignments")).alias("share_with_value"),
    )


# ----------------------------------------------------------- equivalent SQL

CURRENT_CONTEXT_STATE_SQL = WITH_DATASET_SQL + """SELECT experiment_id, learner_id, variable_id, context_value_id,
  value, context_time, imputed
FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id, learner_id, variable_id
                                   ORDER BY context_time DESC, context_value_id DESC) AS rk
      FROM contexts WHERE learner_id IS NOT NULL AND context_time IS NOT NULL)
WHERE rk = 1"""

CONTEXT_VALIDITY_INTERVALS_SQL = WITH_DATASET_SQL + """SELECT context_value_id, experiment_id, learner_id, variable_id,
  value, context_time AS valid_from, lead(context_time) OVER w AS valid_to, lead(context_value_id) OVER w IS NULL AS is_current
FROM contexts WHERE learner_id IS NOT NULL AND context_time IS NOT NULL
WINDOW w AS (PARTITION BY experiment_id, learner_id, variable_id ORDER BY context_time, context_value_id)"""

CONTEXT_COVERAGE_SQL = WITH_DATASET_SQL + """, a AS (
  SELECT experiment, count(DISTINCT assignment_id) AS assignments FROM long GROUP BY experiment)
SELECT l.experiment, l.variable_id, max(l.context_name) AS context_name, a.assignments,
  count(*) FILTER (WHERE l.context_value IS NOT NULL) AS with_value,
  count(*) FILTER (WHERE l.context_imputed) AS imputed,
  count(*) FILTER (WHERE l.context_value IS NOT NULL) / a.assignments AS share_with_value
FROM long l JOIN a ON a.experiment = l.experiment WHERE l.variable_id IS NOT NULL
GROUP BY l.experiment, l.variable_id, a.assignments"""
