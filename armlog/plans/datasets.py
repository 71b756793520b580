"""Assignment-level datasets.

For every arm assignment of the requested experiments:

1. match the first reward of the same learner strictly after the assignment
   (forward as-of sweep; ties to the lowest reward id);
2. fix the anchor time: the reward time when a reward matched, else the
   assignment time;
3. credit a reward shared by several assignments only to the highest
   assignment id (last touch), blanking it on the others;
4. read each context variable as of the anchor: the latest value strictly
   before it (backward as-of sweep per variable; ties to the highest id).

Contexts are read as of the reward time when there is one, so they can
postdate the assignment: they are not pre-treatment covariates.  For those,
use ``pretreatment_context_snapshot``, which anchors at the assignment time.

Every experiment is processed in the same job; assignments of one experiment
never meet rewards or contexts of another because the experiment id is part
of every sweep key.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlog.model import CONTEXT_STRUCT, ExperimentLog
from armlog.operators.asof import DEFAULT_MAX_ROWS_PER_KEY, SplitPlan, asof_join, plan_hot_key_split, with_each
from armlog.operators.attribution import keep_last
from armlog.plans import roles
from armlog.session import broadcast_bounded, reliable_checkpoint

KEY = ["experiment_id", "learner_id"]


@dataclass
class MatchedLog:
    """Role frames of the planned experiments and the hot-key split shared by both sweeps."""

    log: ExperimentLog
    plan: DataFrame  # experiment_id, reward_variable_id, reward_name (+ experiment when requested)
    assignments: DataFrame
    rewards: DataFrame
    contexts: DataFrame
    split: SplitPlan | None


def prepare(
    log: ExperimentLog,
    plan: DataFrame,
    *,
    max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY,
    restrict: bool = True,
) -> MatchedLog:
    """Split the log into the roles of the experiments in ``plan``.

    ``plan`` needs experiment_id and reward_variable_id, one row per experiment.
    With ``restrict`` the log is first cut to the planned experiments;
    without it every assignment is kept (rewards and contexts still need a plan row).
    """
    plan = broadcast_bounded(plan)
    obs = log.observations
    if restrict:
        obs = obs.join(plan.select("experiment_id"), "experiment_id", "left_semi")
    a = roles.assignments(log, obs)
    r = roles.rewards(log, plan, obs)
    c = roles.contexts(log, plan, obs)
    split = plan_hot_key_split(
        [(a, "arm_time"), (r, "reward_time"), (c, "context_time")], KEY, max_rows_per_key=max_rows_per_key
    )
    return MatchedLog(log, plan, a, r, c, split)


def first_rewards(m: MatchedLog) -> DataFrame:
    """One row per assignment with its first strictly later reward and anchor time."""
    probes = m.assignments
    cands = m.rewards.select(*KEY, "reward_value_id", "reward", "reward_time")
    out = asof_join(
        probes,
        cands,
        by=KEY,
        probe_time="arm_time",
        candidate_time="reward_time",
        candidate_tie="reward_value_id",
        candidate_fields=["reward_value_id", "reward", "reward_time"],
        direction="forward",
        split=m.split,
    )
    return out.select(
        *probes.columns,
        F.col("match.reward_value_id").alias("reward_value_id"),
        F.col("match.reward").alias("reward"),
        F.col("match.reward_time").alias("reward_time"),
        F.coalesce(F.col("match.reward_time"), F.col("arm_time")).alias("anchor_time"),
    )


def attributed(m: MatchedLog, first: DataFrame | None = None, *, winners: bool = False) -> DataFrame:
    """First rewards with last-touch credit: ``credited`` and blanked losers."""
    first = first if first is not None else first_rewards(m)
    return keep_last(
        first,
        match_id="reward_value_id",
        row_id="assignment_id",
        blank=["reward", "reward_time"],
        winner="winner_id" if winners else None,
        sharers="sharers" if winners else None,
    )


def context_snapshots(m: MatchedLog, anchors: DataFrame, anchor_time: str = "anchor_time") -> DataFrame:
    """Per (assignment, context variable): the latest context row strictly before the anchor.

    ``anchors`` holds assignment_id, experiment_id, learner_id and the anchor
    column.  Each anchor is first paired with the variables its learner has
    logged in that experiment, so the sweep's work is proportional to its output.
    """
    a = anchors.select("assignment_id", *KEY, F.col(anchor_time).alias("__anchor")).where(
        F.col("learner_id").isNotNull() & F.col("__anchor").isNotNull()
    )
    variables = m.contexts.where(F.col("learner_id").isNotNull() & F.col("context_time").isNotNull()).select(
        *KEY, "variable_id"
    ).distinct()
    expanded = with_each(a, variables, KEY, m.split)
    out = asof_join(
        expanded,
        m.contexts,
        by=[*KEY, "variable_id"],
        probe_time="__anchor",
        candidate_time="context_time",
        candidate_tie="context_value_id",
        candidate_fields=["context_value_id", "name", "value", "imputed"],
        direction="backward",
        prefer_highest_tie=True,
        split=m.split,
    )
    return out.where(F.col("match").isNotNull()).select(
        "assignment_id",
        "variable_id",
        F.col("match.name").alias("context_name"),
        F.col("match.context_value_id").alias("context_value_id"),
        F.col("match.value").alias("context_value"),
        F.col("match.context_time").alias("context_time"),
        F.col("match.imputed").alias("context_imputed"),
    )


def base_rows(m: MatchedLog, credited: DataFrame) -> DataFrame:
    """Dataset base columns: names decoded, reward columns kept only on credited rows."""
    plan = m.plan.select(*[c for c in ("experiment", "experiment_id", "reward_name") if c in m.plan.columns])
    rows = roles.with_policy_names(credited, m.log).join(plan, "experiment_id", "inner")
    if "experiment" not in rows.columns:
        rows = rows.withColumn("experiment", F.lit(None).cast("string"))
    return rows.select(
        "experiment",
        "experiment_id",
        "assignment_id",
        "learner_id",
        "policy",
        "arm",
        "arm_time",
        "reward_value_id",
        F.when(F.col("credited"), F.col("reward_name")).alias("reward_name"),
        "reward",
        "reward_time",
        "policy_id",
        "version_id",
        "credited",
        "anchor_time",
    )


def nested_contexts(snapshots: DataFrame) -> DataFrame:
    """Per assignment, its named context snapshots as a sorted array of structs."""
    item = F.struct(
        F.col("context_name").alias("name"),
        F.col("variable_id"),
        F.col("context_value_id").alias("value_id"),
        F.col("context_value").alias("value"),
        F.col("context_time").alias("time"),
        F.col("context_imputed").alias("imputed"),
    )
    return (
        snapshots.where(F.col("context_name").isNotNull())
        .groupBy("assignment_id")
        .agg(F.sort_array(F.collect_list(item)).alias("contexts"))
    )


DATASET_COLUMNS = [
    "experiment",
    "experiment_id",
    "assignment_id",
    "learner_id",
    "policy",
    "arm",
    "arm_time",
    "reward_value_id",
    "reward_name",
    "reward",
    "reward_time",
    "contexts",
]


@dataclass
class DatasetParts:
    """The intermediate tables of one dataset build, for jobs that need more than the result."""

    matched: MatchedLog
    first: DataFrame
    credited: DataFrame
    base: DataFrame
    snapshots: DataFrame

    def dataset(self) -> DataFrame:
        ctx = nested_contexts(self.snapshots)
        empty = F.array().cast(T.ArrayType(CONTEXT_STRUCT))
        return (
            self.base.join(ctx, "assignment_id", "left")
            .withColumn("contexts", F.coalesce(F.col("contexts"), empty))
            .select(*DATASET_COLUMNS)
        )

    def long(self) -> DataFrame:
        """One row per (assignment, matched context), plus one NULL-context row per bare assignment."""
        base = self.base.select(*DATASET_COLUMNS[:-1])
        return base.join(self.snapshots, "assignment_id", "left").select(
            *DATASET_COLUMNS[:-1],
            "variable_id",
            "context_name",
            "context_value_id",
            "context_value",
            "context_time",
            "context_imputed",
        )


def build(
    log: ExperimentLog, plan: DataFrame, *, max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY, restrict: bool = True
) -> DatasetParts:
    """Build all intermediate tables for the experiments of ``plan``."""
    m = prepare(log, plan, max_rows_per_key=max_rows_per_key, restrict=restrict)
    # One row per assignment, read by attribution, the context sweep and the
    # base rows: materialised once so the forward sweep's shuffle runs once.
    first = reliable_checkpoint(first_rewards(m))
    credited = attributed(m, first)
    base = base_rows(m, credited)
    snapshots = context_snapshots(m, first)
    return DatasetParts(m, first, credited, base, snapshots)


def ok_plan(log: ExperimentLog) -> DataFrame:
    """The requested experiments whose plan status is ``ok``."""
    plan = roles.experiment_plan(log)
    return plan.where(F.col("status") == "ok").select("experiment", "experiment_id", "reward_variable_id", "reward_name")


def all_experiments(log: ExperimentLog, **kw) -> DatasetParts:
    """Dataset parts for every requested experiment with status ``ok``."""
    return build(log, ok_plan(log), **kw)


def all_inferred(log: ExperimentLog, **kw) -> DatasetParts:
    """Dataset parts for every experiment of the log that has a reward variable."""
    plan = roles.infer_reward_variable(log).select(
        "experiment_id", F.col("variable_id").alias("reward_variable_id"), "reward_name"
    )
    return build(log, plan, **kw)


def one_experiment_plan(log: ExperimentLog, experiment: str, reward: str) -> DataFrame:
    """Plan of one experiment with an explicit reward name (lowest id of each name)."""
    spark = log.spark
    exp = log.experiments.where(F.col("name") == F.lit(experiment)).agg(F.min("id").alias("experiment_id"))
    var = log.variables.where(F.col("name") == F.lit(reward)).agg(F.min("id").alias("reward_variable_id"))
    row_e = exp.collect()[0]["experiment_id"]
    row_r = var.collect()[0]["reward_variable_id"]
    schema = "experiment string, experiment_id bigint, reward_variable_id bigint, reward_name string"
    if row_e is None or row_r is None:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame([(experiment, row_e, row_r, reward)], schema)


def one_experiment(log: ExperimentLog, experiment: str, reward: str, **kw) -> DataFrame:
    """The dataset of one experiment and a given reward variable name."""
    return build(log, one_experiment_plan(log, experiment, reward), **kw).dataset()


# ------------------------------------------------------------ context labels


def context_labels(long: DataFrame) -> DataFrame:
    """Wide column label of each named context variable of each experiment.

    The label is the name.  Two variables of one experiment whose generated
    column names would be equal ignoring case (equal names, 'Mood' and 'mood',
    or 'x' and 'id_x', since context_value_id_x is both
    context_value_id + x and context_value + id_x) both get '_<variable_id>'
    appended; so does a variable whose name equals such a longer label.
    """
    used = long.where(F.col("context_name").isNotNull()).select("experiment", "variable_id", F.col("context_name").alias("name")).distinct()
    return _label_used(used)


def dataset_labels(dataset: DataFrame) -> DataFrame:
    """Context labels from a nested dataset (its contexts hold named snapshots only)."""
    used = dataset.select("experiment", F.explode("contexts").alias("c")).select(
        "experiment", F.col("c.variable_id").alias("variable_id"), F.col("c.name").alias("name")
    ).distinct()
    return _label_used(used)


_CELL_COLUMNS = ("context_value_id", "context_value", "context_time", "context_imputed")


def _tell_apart(used: pd.DataFrame) -> pd.DataFrame:
    """Labels of one experiment's variables; each round lengthens those that still clash."""
    longer: set[int] = set()
    while True:
        labels = [f"{n}_{v}" if v in longer else n for v, n in zip(used["variable_id"], used["name"], strict=True)]
        owners: dict[str, set[int]] = {}
        for variable, label in zip(used["variable_id"], labels, strict=True):
            for column in _CELL_COLUMNS:
                owners.setdefault(f"{column}_{label}".lower(), set()).add(variable)
        clashing = {v for found in owners.values() if len(found) > 1 for v in found} - longer
        if not clashing:
            return used.assign(label=labels)
        longer |= clashing


def _label_used(used: DataFrame) -> DataFrame:
    # One experiment's variables are few: a group is a part of the variables table.
    schema = "experiment string, variable_id long, name string, label string"
    labelled = used.select("experiment", "variable_id", "name").groupBy("experiment").applyInPandas(_tell_apart, schema)
    w = Window.partitionBy("experiment").orderBy("label", "variable_id")
    return labelled.select(
        "experiment", "variable_id", "name", "label", F.row_number().over(w).cast("long").alias("position")
    )


def used_context_names(long: DataFrame) -> DataFrame:
    """Distinct matched context names per experiment and overall, with assignment counts."""
    named = long.where(F.col("context_name").isNotNull()).select("experiment", "context_name", "assignment_id")
    per = named.groupBy("experiment", "context_name").agg(F.countDistinct("assignment_id").alias("assignments"))
    overall = named.groupBy("context_name").agg(F.countDistinct("assignment_id").alias("assignments"))
    overall = overall.select(F.lit(None).cast("string").alias("experiment"), "context_name", "assignments")
    return per.unionByName(overall)


# ---------------------------------------------------------------- the history


def context_history(log: ExperimentLog, long: DataFrame) -> DataFrame:
    """Every logged value of the variables named like a used context, in any experiment.

    The used variables are few (bounded by the variables table), so they are
    broadcast and the log is not shuffled except to remove copies.
    """
    names = long.where(F.col("context_name").isNotNull()).select(F.col("context_name").alias("name")).distinct()
    used = log.variables.join(names, "name", "left_semi").select(F.col("id").alias("variable_id"), "name")
    used = broadcast_bounded(used)
    return (
        log.observations.join(used, "variable_id", "inner")
        .dropDuplicates(["id"])
        .select("id", "name", F.when(~F.isnan("value"), F.col("value")).alias("value"), "learner_id", "timestamp")
    )


def all_logged(log: ExperimentLog, **kw) -> DatasetParts:
    """Dataset parts for every assignment of the log, with or without a reward variable."""
    ids = log.observations.where(F.col("experiment_id").isNotNull()).select("experiment_id").distinct()
    plan = ids.join(
        roles.infer_reward_variable(log).select(
            "experiment_id", F.col("variable_id").alias("reward_variable_id"), "reward_name"
        ),
        "experiment_id",
        "left",
    )
    return build(log, plan, restrict=False, **kw)


# --------------------------------------------------------- matching reports


def unmatched_rewards(parts: DatasetParts) -> DataFrame:
    """Reward rows that no assignment matched, with the reason.

    Whether the learner had an earlier assignment is itself an as-of question
    (the latest assignment strictly before the reward), answered by the sweep.
    """
    m = parts.matched
    rewards = m.rewards.dropDuplicates(["reward_value_id"])
    matched = parts.first.where(F.col("reward_value_id").isNotNull()).select("reward_value_id").distinct()
    lonely = rewards.join(matched, "reward_value_id", "left_anti")
    probes = lonely.select("reward_value_id", *KEY, "reward_time")
    cands = m.assignments.select(*KEY, "assignment_id", "arm_time")
    earlier = asof_join(
        probes,
        cands,
        by=KEY,
        probe_time="reward_time",
        candidate_time="arm_time",
        candidate_tie="assignment_id",
        candidate_fields=["assignment_id"],
        direction="backward",
        split=m.split,
    )
    reason = (
        F.when(F.col("learner_id").isNull(), "no_learner")
        .when(F.col("reward_time").isNull(), "no_time")
        .when(F.col("match").isNull(), "no_earlier_assignment")
        .otherwise("superseded")
    )
    return earlier.select("reward_value_id", "experiment_id", "learner_id", "reward_time", reason.alias("reason"))


def reward_assignment_mismatch(parts: DatasetParts) -> DataFrame:
    """Matched rewards whose logged policy or arm differs from the assignment's."""
    r = parts.matched.rewards.dropDuplicates(["reward_value_id"]).select(
        "reward_value_id", F.col("policy_id").alias("reward_policy_id"), F.col("version_id").alias("reward_version_id")
    )
    f = parts.first.where(F.col("reward_value_id").isNotNull()).select(
        "assignment_id",
        "reward_value_id",
        F.col("version_id").alias("assignment_version_id"),
        F.col("policy_id").alias("assignment_policy_id"),
    )
    j = f.join(r, "reward_value_id")
    differs = (F.col("reward_policy_id").isNotNull() & ~F.col("reward_policy_id").eqNullSafe(F.col("assignment_policy_id"))) | (
        F.col("reward_version_id").isNotNull() & ~F.col("reward_version_id").eqNullSafe(F.col("assignment_version_id"))
    )
    return j.where(differs).select(
        "assignment_id", "reward_value_id", "assignment_version_id", "reward_version_id", "assignment_policy_id",
        "reward_policy_id",
    )


def experiment_summary(log: ExperimentLog) -> DataFrame:
    """One row per experiment of the log: sizes, matches, credit and the inferred reward."""
    parts = all_inferred(log)
    ids = log.observations.where(F.col("experiment_id").isNotNull()).select("experiment_id").distinct()
    names = log.experiments.select(F.col("id").alias("experiment_id"), "name")
    rewards = roles.infer_reward_variable(log).select("experiment_id", F.col("variable_id").alias("reward_variable_id"))
    a = roles.assignments(log).dropDuplicates(["assignment_id"]).groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.countDistinct("learner_id").alias("learners"),
        F.countDistinct("version_id").alias("arms"),
    )
    credit = parts.credited.groupBy("experiment_id").agg(
        F.count("reward_value_id").alias("matched"), F.count(F.when(F.col("credited"), F.lit(1))).alias("credited")
    )
    ctx = parts.matched.contexts.dropDuplicates(["context_value_id"]).groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("context_rows")
    )
    out = ids.join(F.broadcast(names), "experiment_id", "left").join(rewards, "experiment_id", "left")
    for t in (a, credit, ctx):
        out = out.join(t, "experiment_id", "left")
    counts = ["assignments", "learners", "arms", "matched", "credited", "context_rows"]
    return out.select(
        "experiment_id", "name", "reward_variable_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


# -------------------------------------------------------------------- pivot


def wide_dataset(parts: DatasetParts, experiment: str | None = None) -> DataFrame:
    """One experiment's dataset in wide form with Spark's pivot: four columns per context label.

    The labels are known before the pivot (they are small metadata), so they
    are passed as explicit pivot values and Spark runs no discovery job.
    Without ``experiment`` the requested experiment with the smallest id is used.
    """
    long = parts.long()
    if experiment is None:
        first = parts.matched.plan.orderBy("experiment_id").select("experiment").limit(1).collect()
        if not first:
            return long.select(*DATASET_COLUMNS[:-1]).limit(0)
        experiment = first[0]["experiment"]
    one = long.where(F.col("experiment") == F.lit(experiment))
    labels = context_labels(one)
    # The pivot's columns get neutral names, as a context may be called like a base column.
    mapping = [
        (r["variable_id"], r["label"], f"__context_{r['position']}") for r in labels.orderBy("position").collect()
    ]
    base_cols = ["assignment_id", "learner_id", "policy", "arm", "arm_time", "reward_value_id", "reward_name", "reward", "reward_time"]
    base = one.select("experiment", *base_cols).dropDuplicates(["assignment_id"])
    if not mapping:
        return base
    label_of = F.create_map(*[x for vid, _, key in mapping for x in (F.lit(vid), F.lit(key))])
    cells = one.where(F.col("context_name").isNotNull()).withColumn("__label", label_of[F.col("variable_id")])
    cell = F.struct("context_value_id", "context_value", "context_time", "context_imputed")
    pivoted = cells.groupBy("assignment_id").pivot("__label", [key for _, _, key in mapping]).agg(F.first(cell))
    out = base.join(pivoted, "assignment_id", "left")
    cols = [F.col(c) for c in ["experiment", *base_cols]]
    for _, lab, key in mapping:
        for f in ("context_value_id", "context_value", "context_time", "context_imputed"):
            cols.append(F.col(key).getField(f).alias(f"{f}_{lab}"))
    return out.select(*cols)


# ----------------------------------------------------------- equivalent SQL
# Brute-force formulations: every strictly later reward (earlier context) of
# the learner, ranked, as the definition states; the sweep above must agree.

MATCH_CTES_SQL = r"""
later AS (
  SELECT a.assignment_id, r.reward_value_id, r.reward, r.reward_time,
         row_number() OVER (PARTITION BY a.assignment_id ORDER BY r.reward_time, r.reward_value_id) AS rk
  FROM assignments a JOIN rewards r ON a.experiment_id = r.experiment_id AND a.learner_id = r.learner_id
       AND r.reward_time > a.arm_time),
first_all AS (
  SELECT a.*, l.reward_value_id, l.reward, l.reward_time, coalesce(l.reward_time, a.arm_time) AS anchor_time
  FROM assignments a LEFT JOIN later l ON l.assignment_id = a.assignment_id AND l.rk = 1),
first_rewards AS (SELECT * FROM first_all WHERE experiment_id IN (SELECT experiment_id FROM inferred)),
credited AS (
  SELECT assignment_id, experiment_id, learner_id, policy_id, version_id, arm, arm_time, reward_value_id,
         CASE WHEN won THEN reward END AS reward, CASE WHEN won THEN reward_time END AS reward_time,
         anchor_time, won AS credited, winner_id, sharers
  FROM (SELECT *, coalesce(reward_value_id IS NOT NULL
                           AND assignment_id = max(assignment_id) OVER (PARTITION BY reward_value_id), false) AS won,
               max(assignment_id) OVER (PARTITION BY reward_value_id) AS winner_id,
               count(*) OVER (PARTITION BY reward_value_id) AS sharers
        FROM first_rewards)),
snapshots AS (
  SELECT assignment_id, variable_id, context_name, context_value_id, context_value, context_time, context_imputed
  FROM (SELECT f.assignment_id, c.variable_id, c.name AS context_name, c.context_value_id, c.value AS context_value,
               c.context_time, c.imputed AS context_imputed,
               row_number() OVER (PARTITION BY f.assignment_id, c.variable_id
                                  ORDER BY c.context_time DESC, c.context_value_id DESC) AS rk
        FROM first_rewards f JOIN contexts c ON f.experiment_id = c.experiment_id AND f.learner_id = c.learner_id
             AND c.context_time < f.anchor_time)
  WHERE rk = 1),
ok AS (SELECT experiment, experiment_id, inferred_name AS reward_name FROM plan_status WHERE status = 'ok'),
base AS (
  SELECT ok.experiment, c.experiment_id, c.assignment_id, c.learner_id, p.name AS policy, c.arm, c.arm_time,
         c.reward_value_id, CASE WHEN c.credited THEN ok.reward_name END AS reward_name, c.reward, c.reward_time
  FROM credited c JOIN ok ON ok.experiment_id = c.experiment_id LEFT JOIN policies p ON p.id = c.policy_id),
long AS (
  SELECT b.*, s.variable_id, s.context_name, s.context_value_id, s.context_value, s.context_time, s.context_imputed
  FROM base b LEFT JOIN snapshots s ON s.assignment_id = b.assignment_id),
nested AS (
  SELECT assignment_id,
         list(struct_pack(name := context_name, variable_id := variable_id, value_id := context_value_id,
                          value := context_value, time := context_time, imputed := context_imputed)
              ORDER BY context_name, variable_id) AS contexts
  FROM snapshots WHERE context_name IS NOT NULL GROUP BY assignment_id),
dataset AS (
  SELECT b.*, coalesce(n.contexts, []) AS contexts FROM base b LEFT JOIN nested n ON n.assignment_id = b.assignment_id)
"""

WITH_DATASET_SQL = "WITH " + roles.ROLE_CTES_SQL + "," + MATCH_CTES_SQL
_WITH = WITH_DATASET_SQL

EARLIEST_REWARD_RANKED_SQL = (
    _WITH + "SELECT assignment_id, experiment_id, learner_id, arm_time, reward_value_id, reward, reward_time, "
    "CAST(1 AS BIGINT) AS rank FROM first_all"
)

FIRST_REWARD_PER_ASSIGNMENT_SQL = (
    _WITH + "SELECT assignment_id, experiment_id, learner_id, arm_time, reward_value_id, reward, reward_time, "
    "anchor_time FROM first_rewards"
)

LAST_TOUCH_ATTRIBUTION_SQL = (
    _WITH + "SELECT assignment_id, experiment_id, learner_id, arm_time, reward_value_id, reward, reward_time, "
    "anchor_time, credited FROM credited"
)

SHARED_REWARD_LOSERS_SQL = (
    _WITH + "SELECT assignment_id, experiment_id, learner_id, reward_value_id, winner_id, sharers FROM credited "
    "WHERE reward_value_id IS NOT NULL AND NOT credited"
)

UNMATCHED_REWARDS_SQL = _WITH + """SELECT r.reward_value_id, r.experiment_id, r.learner_id, r.reward_time,
  CASE WHEN r.learner_id IS NULL THEN 'no_learner'
       WHEN r.reward_time IS NULL THEN 'no_time'
       WHEN NOT EXISTS (SELECT 1 FROM assignments a WHERE a.experiment_id = r.experiment_id
                        AND a.learner_id = r.learner_id AND a.arm_time < r.reward_time) THEN 'no_earlier_assignment'
       ELSE 'superseded' END AS reason
FROM rewards r WHERE r.reward_value_id NOT IN (SELECT reward_value_id FROM first_rewards
                                               WHERE reward_value_id IS NOT NULL)"""

REWARD_ASSIGNMENT_MISMATCH_SQL = _WITH + """SELECT f.assignment_id, f.reward_value_id,
  f.version_id AS assignment_version_id, r.version_id AS reward_version_id,
  f.policy_id AS assignment_policy_id, r.policy_id AS reward_policy_id
FROM first_rewards f JOIN rewards r ON r.reward_value_id = f.reward_value_id
WHERE (r.policy_id IS NOT NULL AND r.policy_id IS DISTINCT FROM f.policy_id)
   OR (r.version_id IS NOT NULL AND r.version_id IS DISTINCT FROM f.version_id)"""

CONTEXT_SNAPSHOT_SQL = (
    _WITH + "SELECT assignment_id, variable_id, context_name, context_value_id, context_value, context_time, "
    "context_imputed FROM snapshots"
)

PRETREATMENT_CONTEXT_SNAPSHOT_SQL = _WITH + """SELECT assignment_id, variable_id, context_name, context_value_id,
  context_value, context_time, context_imputed
FROM (SELECT f.assignment_id, c.variable_id, c.name AS context_name, c.context_value_id, c.value AS context_value,
             c.context_time, c.imputed AS context_imputed,
             row_number() OVER (PARTITION BY f.assignment_id, c.variable_id
                                ORDER BY c.context_time DESC, c.context_value_id DESC) AS rk
      FROM first_rewards f JOIN contexts c ON f.experiment_id = c.experiment_id AND f.learner_id = c.learner_id
           AND c.context_time < f.arm_time)
WHERE rk = 1"""

DATASET_ALL_EXPERIMENTS_SQL = _WITH + "SELECT * FROM dataset"

DATASET_LONG_SQL = _WITH + "SELECT * FROM long"

USED_CONTEXT_NAMES_SQL = _WITH + """SELECT experiment, context_name, count(DISTINCT assignment_id) AS assignments
FROM long WHERE context_name IS NOT NULL GROUP BY experiment, context_name
UNION ALL
SELECT NULL AS experiment, context_name, count(DISTINCT assignment_id) AS assignments
FROM long WHERE context_name IS NOT NULL GROUP BY context_name"""

CONTEXT_HISTORY_SQL = _WITH + """SELECT o.id, v.name, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value,
  o.learner_id, o.timestamp
FROM obs o JOIN variables v ON v.id = o.variable_id
WHERE v.name IN (SELECT context_name FROM long WHERE context_name IS NOT NULL)"""

EXPERIMENT_SUMMARY_SQL = _WITH + """SELECT e.experiment_id, x.name, i.variable_id AS reward_variable_id,
  coalesce(a.assignments, 0) AS assignments, coalesce(a.learners, 0) AS learners, coalesce(a.arms, 0) AS arms,
  coalesce(c.matched, 0) AS matched, coalesce(c.credited, 0) AS credited, coalesce(k.context_rows, 0) AS context_rows
FROM (SELECT DISTINCT experiment_id FROM obs WHERE experiment_id IS NOT NULL) e
LEFT JOIN experiments x ON x.id = e.experiment_id
LEFT JOIN inferred i ON i.experiment_id = e.experiment_id
LEFT JOIN (SELECT experiment_id, count(*) AS assignments, count(DISTINCT learner_id) AS learners,
                  count(DISTINCT version_id) AS arms FROM assignments GROUP BY experiment_id) a
       ON a.experiment_id = e.experiment_id
LEFT JOIN (SELECT experiment_id, count(reward_value_id) AS matched, count(*) FILTER (WHERE credited) AS credited
           FROM credited GROUP BY experiment_id) c ON c.experiment_id = e.experiment_id
LEFT JOIN (SELECT experiment_id, count(*) AS context_rows FROM contexts GROUP BY experiment_id) k
       ON k.experiment_id = e.experiment_id"""

CONTEXT_COLUMN_LABELS_SQL = _WITH + """, used AS (
  SELECT DISTINCT experiment, variable_id, context_name AS name FROM long WHERE context_name IS NOT NULL),
generated AS (
  SELECT experiment, variable_id, lower(p || '_' || name) AS col
  FROM used, (VALUES ('context_value_id'), ('context_value'), ('context_time'), ('context_imputed')) t(p)),
clash AS (
  SELECT DISTINCT g.experiment, g.variable_id FROM generated g
  JOIN (SELECT experiment, col FROM generated GROUP BY experiment, col HAVING count(DISTINCT variable_id) > 1) d
    ON d.experiment = g.experiment AND d.col = g.col),
labelled AS (
  SELECT u.experiment, u.variable_id, u.name,
         CASE WHEN c.variable_id IS NOT NULL THEN u.name || '_' || CAST(u.variable_id AS VARCHAR) ELSE u.name END AS label
  FROM used u LEFT JOIN clash c ON c.experiment = u.experiment AND c.variable_id = u.variable_id)
SELECT experiment, variable_id, name, label,
       row_number() OVER (PARTITION BY experiment ORDER BY label, variable_id) AS position
FROM labelled"""

DATASET_ONE_EXPERIMENT_SQL = "WITH " + roles.ROLE_CTES_SQL + r""",
one AS (SELECT experiment, experiment_id, inferred_name AS reward_name FROM plan_status WHERE status = 'ok'
        ORDER BY experiment_id LIMIT 1),
rv AS (SELECT min(id) AS vid FROM variables WHERE name = (SELECT reward_name FROM one)),
ra AS (SELECT * FROM assignments WHERE experiment_id = (SELECT experiment_id FROM one)),
rr AS (SELECT id AS reward_value_id, learner_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS reward,
              timestamp AS reward_time
       FROM obs WHERE experiment_id = (SELECT experiment_id FROM one) AND variable_id = (SELECT vid FROM rv)),
rc AS (SELECT o.id AS context_value_id, o.learner_id, o.variable_id, v.name,
              CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value, o.timestamp AS context_time,
              coalesce(o.text = 'Init Context', false) AS imputed
       FROM obs o LEFT JOIN variables v ON v.id = o.variable_id
       WHERE o.experiment_id = (SELECT experiment_id FROM one) AND o.version_id IS NULL
         AND o.variable_id <> (SELECT vid FROM rv) AND o.variable_id NOT IN (SELECT id FROM reserved)),
l1 AS (SELECT a.assignment_id, r.reward_value_id, r.reward, r.reward_time,
              row_number() OVER (PARTITION BY a.assignment_id ORDER BY r.reward_time, r.reward_value_id) AS rk
       FROM ra a JOIN rr r ON a.learner_id = r.learner_id AND r.reward_time > a.arm_time),
f1 AS (SELECT a.*, l.reward_value_id, l.reward, l.reward_time, coalesce(l.reward_time, a.arm_time) AS anchor_time
       FROM ra a LEFT JOIN l1 l ON l.assignment_id = a.assignment_id AND l.rk = 1),
c1 AS (SELECT *, coalesce(reward_value_id IS NOT NULL
                          AND assignment_id = max(assignment_id) OVER (PARTITION BY reward_value_id), false) AS won
       FROM f1),
s1 AS (SELECT * FROM (
         SELECT c.assignment_id, x.variable_id, x.name, x.context_value_id, x.value, x.context_time, x.imputed,
                row_number() OVER (PARTITION BY c.assignment_id, x.variable_id
                                   ORDER BY x.context_time DESC, x.context_value_id DESC) AS rk
         FROM c1 c JOIN rc x ON x.learner_id = c.learner_id AND x.context_time < c.anchor_time)
       WHERE rk = 1 AND name IS NOT NULL),
n1 AS (SELECT assignment_id,
              list(struct_pack(name := name, variable_id := variable_id, value_id := context_value_id, value := value,
                               time := context_time, imputed := imputed) ORDER BY name, variable_id) AS contexts
       FROM s1 GROUP BY assignment_id)
SELECT (SELECT experiment FROM one) AS experiment, c.experiment_id, c.assignment_id, c.learner_id, p.name AS policy,
       c.arm, c.arm_time, c.reward_value_id, CASE WHEN c.won THEN (SELECT reward_name FROM one) END AS reward_name,
       CASE WHEN c.won THEN c.reward END AS reward, CASE WHEN c.won THEN c.reward_time END AS reward_time,
       coalesce(n.contexts, []) AS contexts
FROM c1 c LEFT JOIN policies p ON p.id = c.policy_id LEFT JOIN n1 n ON n.assignment_id = c.assignment_id"""
