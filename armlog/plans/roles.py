"""Experiment plan and row roles.

A log row has no type column.  Its role in an experiment's dataset follows
from predicates:

* assignment - its variable is the assignment variable (named ``version``);
* reward     - its variable is the experiment's reward variable, inferred as
  the most frequent variable logged with both a policy and an arm;
* context    - logged without an arm, not the reward, not reserved;
* reserved   - policy internals and other reserved names;
* ignored    - anything else (for example other per-arm outcomes).

Small per-experiment tables (the reward plan) are broadcast after a size
check; variable ids with a fixed meaning are resolved once and inlined as
literals so that the role filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlog.functions.expressions import imputed_flag, nan_to_null
from armlog.model import ExperimentLog
from armlog.session import broadcast_bounded

# ---------------------------------------------------------------- request list

BLANK_LINE = r"^\s*$"


def request_names(log: ExperimentLog) -> DataFrame:
    """Distinct requested names, exactly as typed; blank lines are skipped."""
    return (
        log.request_lines.where(~F.col("line").rlike(BLANK_LINE))
        .select(F.col("line").alias("experiment"))
        .distinct()
    )


def read_experiment_list(log: ExperimentLog) -> DataFrame:
    """Distinct non-blank lines with the 1-based position of their first occurrence.

    The request list is a user's typed list, so numbering its lines in one
    ordered pass is cheap; file order is kept by ``monotonically_increasing_id``.
    """
    numbered = log.request_lines.withColumn("__pos", F.monotonically_increasing_id()).withColumn(
        "line_no", F.row_number().over(Window.orderBy("__pos"))
    )
    return (
        numbered.where(~F.col("line").rlike(BLANK_LINE))
        .groupBy(F.col("line").alias("name"))
        .agg(F.min("line_no").cast("long").alias("first_line"), F.count(F.lit(1)).alias("occurrences"))
    )


# ------------------------------------------------------------ reward inference


def reward_candidates(log: ExperimentLog) -> DataFrame:
    """Rows logged with both a policy and an arm that are not assignments."""
    obs = log.observations
    cond = F.col("policy_id").isNotNull() & F.col("version_id").isNotNull() & F.col("variable_id").isNotNull()
    vid = log.assignment_variable_id
    if vid is not None:
        cond = cond & (F.col("variable_id") != F.lit(vid))
    return obs.where(cond)


def reward_candidate_counts(log: ExperimentLog) -> DataFrame:
    """Per (experiment_id, variable_id): distinct ids of reward candidate rows."""
    return (
        reward_candidates(log)
        .groupBy("experiment_id", "variable_id")
        .agg(F.countDistinct("id").alias("n"))
    )


def infer_reward_variable(log: ExperimentLog, counts: DataFrame | None = None) -> DataFrame:
    """Per experiment, the candidate variable with the most rows (ties: lowest id)."""
    counts = counts if counts is not None else reward_candidate_counts(log)
    best = counts.groupBy("experiment_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("variable_id"), F.col("n"))).alias("b")
    )
    names = log.variables.select(F.col("id").alias("variable_id"), F.col("name").alias("reward_name"))
    return (
        best.select("experiment_id", F.col("b.variable_id").alias("variable_id"), F.col("b.n").alias("n"))
        .join(F.broadcast(names), "variable_id", "left")
        .select("experiment_id", "variable_id", "n", "reward_name")
    )


def reward_plan(log: ExperimentLog) -> DataFrame:
    """(experiment_id, reward_variable_id, reward_name) for every experiment with a reward.

    One row per experiment, counted before it is broadcast.  Computed once per
    ``ExperimentLog`` (the jobs of one log share it).
    """
    cached = log.derived.get("reward_plan")
    if cached is None:
        plan = infer_reward_variable(log).select(
            "experiment_id", F.col("variable_id").alias("reward_variable_id"), "reward_name"
        )
        cached = log.derived["reward_plan"] = broadcast_bounded(plan)
    return cached


# --------------------------------------------------------------------- the plan


def experiment_plan(log: ExperimentLog, rewards: DataFrame | None = None) -> DataFrame:
    """Resolve each requested name to ids and a status.

    status: ``unknown_experiment``, ``no_assignment_variable``,
    ``no_reward_variable`` or ``ok``; unresolved columns are NULL.
    """
    rewards = rewards if rewards is not None else reward_plan(log)
    exp_ids = log.experiments.groupBy("name").agg(F.min("id").alias("experiment_id"))
    vid = log.assignment_variable_id
    plan = (
        request_names(log)
        .join(F.broadcast(exp_ids), F.col("experiment") == F.col("name"), "left")
        .drop("name")
        .withColumn("assignment_variable_id", F.lit(vid).cast("long"))
        .join(rewards, "experiment_id", "left")
    )
    status = (
        F.when(F.col("experiment_id").isNull(), "unknown_experiment")
        .when(F.col("assignment_variable_id").isNull(), "no_assignment_variable")
        .when(F.col("reward_variable_id").isNull(), "no_reward_variable")
        .otherwise("ok")
    )
    plan = plan.withColumn("status", status)
    resolved = F.col("status") == "ok"
    return plan.select(
        "experiment",
        "experiment_id",
        F.when(F.col("experiment_id").isNotNull(), F.col("assignment_variable_id")).alias("assignment_variable_id"),
        F.when(resolved, F.col("reward_variable_id")).alias("reward_variable_id"),
        F.when(resolved, F.col("reward_name")).alias("reward_name"),
        "status",
    )


# ------------------------------------------------------------------- the roles


def reserved_variable_ids(log: ExperimentLog) -> DataFrame:
    """Variables whose name is exactly one of the reserved names."""
    return log.variables.where(F.col("name").isin(list(log.conventions.reserved_names))).select(
        F.col("id").alias("variable_id"), "name"
    )


def assignments(log: ExperimentLog, observations: DataFrame | None = None) -> DataFrame:
    """Arm assignments of every experiment (copies not yet removed)."""
    obs = observations if observations is not None else log.observations
    return obs.where(log.is_assignment()).select(
        F.col("id").alias("assignment_id"),
        "experiment_id",
        "learner_id",
        "policy_id",
        "version_id",
        F.col("text").alias("arm"),
        F.col("timestamp").alias("arm_time"),
    )


def with_policy_names(df: DataFrame, log: ExperimentLog) -> DataFrame:
    names = log.policies.select(F.col("id").alias("policy_id"), F.col("name").alias("policy"))
    return df.join(F.broadcast(names), "policy_id", "left")


def assignment_events(log: ExperimentLog) -> DataFrame:
    """Distinct assignments with policy names, in time order (NULL times last)."""
    a = with_policy_names(assignments(log).dropDuplicates(["assignment_id"]), log)
    return a.select(
        "assignment_id", "experiment_id", "learner_id", "policy_id", "policy", "version_id", "arm", "arm_time"
    ).orderBy(F.col("arm_time").asc_nulls_last(), "assignment_id")


def rewards(log: ExperimentLog, plan: DataFrame, observations: DataFrame | None = None) -> DataFrame:
    """Rows of each experiment's reward variable, with or without policy and arm.

    ``plan`` holds (experiment_id, reward_variable_id); it is joined by broadcast.
    """
    obs = observations if observations is not None else log.observations
    keys = plan.select("experiment_id", F.col("reward_variable_id").alias("variable_id"))
    return obs.join(keys, ["experiment_id", "variable_id"], "inner").select(
        F.col("id").alias("reward_value_id"),
        "experiment_id",
        "learner_id",
        F.col("variable_id").alias("reward_variable_id"),
        "policy_id",
        "version_id",
        nan_to_null("value").alias("reward"),
        F.col("timestamp").alias("reward_time"),
    )


def reward_events(log: ExperimentLog) -> DataFrame:
    r = rewards(log, reward_plan(log)).dropDuplicates(["reward_value_id"])
    return r.select("reward_value_id", "experiment_id", "learner_id", "reward_variable_id", "reward", "reward_time")


def contexts(log: ExperimentLog, plan: DataFrame, observations: DataFrame | None = None) -> DataFrame:
    """Context rows: no arm, not the experiment's reward, not reserved.

    Only experiments in ``plan`` (those with a reward variable) have contexts.
    """
    obs = observations if observations is not None else log.observations
    base = obs.where(F.col("version_id").isNull() & F.col("variable_id").isNotNull() & ~log.is_reserved())
    keys = plan.select("experiment_id", "reward_variable_id")
    names = log.variables.select(F.col("id").alias("variable_id"), "name")
    return (
        base.join(keys, "experiment_id", "inner")
        .where(F.col("variable_id") != F.col("reward_variable_id"))
        .join(F.broadcast(names), "variable_id", "left")
        .select(
            F.col("id").alias("context_value_id"),
            "experiment_id",
            "learner_id",
            "variable_id",
            "name",
            nan_to_null("value").alias("value"),
            F.col("timestamp").alias("context_time"),
            imputed_flag("text", log.conventions.imputed_marker).alias("imputed"),
        )
    )


def context_events(log: ExperimentLog) -> DataFrame:
    return contexts(log, reward_plan(log)).dropDuplicates(["context_value_id"])


def row_roles(log: ExperimentLog, extra: list[str] | None = None, plan: DataFrame | None = None) -> DataFrame:
    """Role of every distinct log row in its experiment's dataset (plus ``extra`` log columns).

    ``plan`` (experiment_id, reward_variable_id) defaults to the plan inferred from ``log``.
    """
    extra = list(extra or [])
    plan = (plan if plan is not None else reward_plan(log)).select("experiment_id", "reward_variable_id")
    obs = log.observations.select("id", "experiment_id", "variable_id", "version_id", *extra).dropDuplicates(["id"])
    reserved = log.is_reserved()
    role = (
        F.when(log.is_assignment(), "assignment")
        .when(F.col("variable_id") == F.col("reward_variable_id"), "reward")
        .when(F.col("reward_variable_id").isNotNull() & F.col("version_id").isNull() & ~reserved, "context")
        .when(reserved, "reserved")
        .otherwise("ignored")
    )
    return obs.join(plan, "experiment_id", "left").select("id", "experiment_id", "variable_id", role.alias("role"), *extra)


def deduplicate_observations(log: ExperimentLog) -> tuple[DataFrame, DataFrame]:
    """(one row per id, a one-row report of how many copies were removed)."""
    unique = log.observations.dropDuplicates(["id"])
    report = log.observations.agg(
        F.count(F.lit(1)).alias("rows_in"), F.countDistinct("id").alias("rows_out")
    ).withColumn("copies_removed", F.col("rows_in") - F.col("rows_out"))
    return unique, report


# ----------------------------------------------------------- equivalent SQL
# Independent DuckDB formulations of the jobs above, over views named like the
# tables.  ROLE_CTES defines the log roles once; the queries build on it.

ROLE_CTES_SQL = r"""
obs AS (SELECT DISTINCT ON (id) * FROM observations),
assign_var AS (SELECT min(id) AS vid FROM variables WHERE name = 'version'),
reserved AS (
  SELECT id FROM variables WHERE name IN ('UR_or_TSCONTEXTUAL', 'coef_draw', 'precesion_draw', 'version', '')),
candidates AS (
  SELECT experiment_id, variable_id, count(DISTINCT id) AS n FROM observations
  WHERE policy_id IS NOT NULL AND version_id IS NOT NULL AND variable_id IS NOT NULL
    AND variable_id IS DISTINCT FROM (SELECT vid FROM assign_var)
  GROUP BY experiment_id, variable_id),
inferred AS (
  SELECT experiment_id, variable_id, n FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY n DESC, variable_id) AS rk FROM candidates)
  WHERE rk = 1),
assignments AS (
  SELECT id AS assignment_id, experiment_id, learner_id, policy_id, version_id, text AS arm, timestamp AS arm_time
  FROM obs WHERE variable_id = (SELECT vid FROM assign_var)),
rewards AS (
  SELECT o.id AS reward_value_id, o.experiment_id, o.learner_id, o.variable_id AS reward_variable_id,
         o.policy_id, o.version_id, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS reward,
         o.timestamp AS reward_time
  FROM obs o JOIN inferred i ON o.experiment_id = i.experiment_id AND o.variable_id = i.variable_id),
contexts AS (
  SELECT o.id AS context_value_id, o.experiment_id, o.learner_id, o.variable_id, v.name,
         CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value, o.timestamp AS context_time,
         coalesce(o.text = 'Init Context', false) AS imputed
  FROM obs o JOIN inferred i ON o.experiment_id = i.experiment_id
  LEFT JOIN variables v ON v.id = o.variable_id
  WHERE o.version_id IS NULL AND o.variable_id <> i.variable_id AND o.variable_id NOT IN (SELECT id FROM reserved)),
names AS (SELECT DISTINCT line AS experiment FROM request_lines WHERE NOT regexp_matches(line, '^\s*$')),
exp_ids AS (SELECT name, min(id) AS experiment_id FROM experiments GROUP BY name),
plan AS (
  SELECT n.experiment, e.experiment_id,
         CASE WHEN e.experiment_id IS NOT NULL THEN (SELECT vid FROM assign_var) END AS assignment_variable_id,
         i.variable_id AS inferred_id, v.name AS inferred_name
  FROM names n LEFT JOIN exp_ids e ON e.name = n.experiment
  LEFT JOIN inferred i ON i.experiment_id = e.experiment_id
  LEFT JOIN variables v ON v.id = i.variable_id),
plan_status AS (
  SELECT experiment, experiment_id, assignment_variable_id,
         CASE WHEN experiment_id IS NULL THEN 'unknown_experiment'
              WHEN assignment_variable_id IS NULL THEN 'no_assignment_variable'
              WHEN inferred_id IS NULL THEN 'no_reward_variable' ELSE 'ok' END AS status,
         inferred_id, inferred_name
  FROM plan)
"""

REWARD_CANDIDATE_COUNTS_SQL = "WITH " + ROLE_CTES_SQL + "SELECT experiment_id, variable_id, n FROM candidates"

INFER_REWARD_VARIABLE_SQL = (
    "WITH " + ROLE_CTES_SQL + "SELECT i.experiment_id, i.variable_id, i.n, v.name AS reward_name "
    "FROM inferred i LEFT JOIN variables v ON v.id = i.variable_id"
)

EXPERIMENT_PLAN_SQL = (
    "WITH " + ROLE_CTES_SQL + "SELECT experiment, experiment_id, assignment_variable_id, "
    "CASE WHEN status = 'ok' THEN inferred_id END AS reward_variable_id, "
    "CASE WHEN status = 'ok' THEN inferred_name END AS reward_name, status FROM plan_status"
)

RESERVED_VARIABLE_IDS_SQL = (
    "SELECT id AS variable_id, name FROM variables "
    "WHERE name IN ('UR_or_TSCONTEXTUAL', 'coef_draw', 'precesion_draw', 'version', '')"
)

ASSIGNMENT_EVENTS_SQL = (
    "WITH " + ROLE_CTES_SQL + "SELECT a.assignment_id, a.experiment_id, a.learner_id, a.policy_id, p.name AS policy, "
    "a.version_id, a.arm, a.arm_time FROM assignments a LEFT JOIN policies p ON p.id = a.policy_id "
    "ORDER BY a.arm_time NULLS LAST, a.assignment_id"
)

REWARD_EVENTS_SQL = (
    "WITH " + ROLE_CTES_SQL + "SELECT reward_value_id, experiment_id, learner_id, reward_variable_id, reward, "
    "reward_time FROM rewards"
)

CONTEXT_EVENTS_SQL = (
    "WITH " + ROLE_CTES_SQL + "SELECT context_value_id, experiment_id, learner_id, variable_id, name, value, "
    "context_time, imputed FROM contexts"
)

ROW_ROLES_SQL = (
    "WITH " + ROLE_CTES_SQL + """SELECT o.id, o.experiment_id, o.variable_id,
  CASE WHEN o.variable_id = (SELECT vid FROM assign_var) THEN 'assignment'
       WHEN o.variable_id = i.variable_id THEN 'reward'
       WHEN i.variable_id IS NOT NULL AND o.version_id IS NULL AND o.variable_id NOT IN (SELECT id FROM reserved)
         THEN 'context'
       WHEN o.variable_id IN (SELECT id FROM reserved) THEN 'reserved'
       ELSE 'ignored' END AS role
FROM obs o LEFT JOIN inferred i ON i.experiment_id = o.experiment_id"""
)

DEDUPLICATE_OBSERVATIONS_SQL = (
    "SELECT DISTINCT ON (id) id, experiment_id, learner_id, variable_id, policy_id, version_id, value, text, "
    "timestamp FROM observations"
)
