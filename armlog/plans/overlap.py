"""Interference between experiments through shared learners.

Learners are not paired per experiment pair directly.  Each learner's set of
experiments is collected (bounded by the number of experiments) and
identical sets are counted first, so experiment pairs are enumerated once per
distinct set instead of once per learner.  Components are found by min-label
propagation over the learner-experiment bipartite graph, with lineage cut by
a reliable checkpoint after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.model import ExperimentLog
from armlog.operators.asof import DEFAULT_MAX_ROWS_PER_KEY, asof_join, plan_hot_key_split, with_each
from armlog.plans import roles
from armlog.plans.datasets import WITH_DATASET_SQL
from armlog.plans.propensities import rewarded
from armlog.session import reliable_checkpoint


def learner_experiments(log: ExperimentLog) -> DataFrame:
    """Distinct (learner_id, experiment_id) of assignments with a learner."""
    return (
        roles.assignments(log)
        .where(F.col("learner_id").isNotNull() & F.col("experiment_id").isNotNull())
        .select("learner_id", "experiment_id")
        .distinct()
    )


def experiment_overlap(log: ExperimentLog) -> DataFrame:
    """Per pair of experiments a < b sharing assigned learners: shared and per-experiment counts."""
    le = learner_experiments(log)
    sizes = le.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("learners"))
    sets = (
        le.groupBy("learner_id")
        .agg(F.sort_array(F.collect_set("experiment_id")).alias("s"))
        .where(F.size("s") >= 2)
        .groupBy("s")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    pairs = (
        sets.select(F.posexplode("s").alias("i", "a"), "s", "w")
        .select("a", "w", F.explode(F.expr("slice(s, i + 2, size(s))")).alias("b"))
        .groupBy(F.col("a").alias("experiment_a"), F.col("b").alias("experiment_b"))
        .agg(F.sum("w").alias("shared_learners"))
    )
    sa = sizes.select(F.col("experiment_id").alias("experiment_a"), F.col("learners").alias("learners_a"))
    sb = sizes.select(F.col("experiment_id").alias("experiment_b"), F.col("learners").alias("learners_b"))
    return pairs.join(sa, "experiment_a").join(sb, "experiment_b").select(
        "experiment_a", "experiment_b", "shared_learners", "learners_a", "learners_b"
    )


def experiment_overlap_components(log: ExperimentLog) -> DataFrame:
    """Connected components of experiments linked by shared learners.

    component is the smallest experiment id of the component; size its node count.
    Labels spread until none changes, in at most as many rounds as the longest chain.
    """
    edges = reliable_checkpoint(learner_experiments(log))
    nodes = roles.assignments(log).where(F.col("experiment_id").isNotNull()).select("experiment_id").distinct()
    labels = reliable_checkpoint(nodes.withColumn("component", F.col("experiment_id")))
    while True:
        learner_label = edges.join(labels, "experiment_id").groupBy("learner_id").agg(F.min("component").alias("lc"))
        proposed = edges.join(learner_label, "learner_id").groupBy("experiment_id").agg(F.min("lc").alias("pc"))
        updated = labels.join(proposed, "experiment_id", "left").select(
            "experiment_id", F.least("component", F.coalesce("pc", "component")).alias("component")
        )
        updated = reliable_checkpoint(updated)
        changed = updated.join(labels.withColumnRenamed("component", "old"), "experiment_id").where(
            F.col("component") != F.col("old")
        )
        labels = updated
        if changed.limit(1).count() == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("experiment_id", "component", "size")


def experiment_interference(
    log: ExperimentLog, credited: DataFrame, *, max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY
) -> DataFrame:
    """Mean rewards per arm and the arm that the learner had seen before in another experiment.

    For each rewarded assignment and each other experiment, the latest arm assigned there
    strictly before (ties: the highest assignment id) counts.  One sweep over a learner's
    assignments finds them, so assignments are never paired.  ``arm_mean_reward`` is the
    mean over all rewarded assignments of the arm.
    """
    complete = " and ".join(f"{c} is not null" for c in ("experiment_id", "learner_id", "version_id", "arm_time"))
    seen = roles.assignments(log).where(complete).dropDuplicates(["assignment_id"])
    other = {"experiment_id": "other_experiment_id", "version_id": "other_version_id", "arm_time": "other_time"}
    seen = seen.select("assignment_id", "learner_id", *other).withColumnsRenamed(other)
    outcomes = credited.where(rewarded()).where(complete)
    outcomes = reliable_checkpoint(
        outcomes.select("learner_id", "experiment_id", "version_id", "arm_time", "reward", "assignment_id")
    )
    split = plan_hot_key_split(
        [(seen, "other_time"), (outcomes, "arm_time")], ["learner_id"], max_rows_per_key=max_rows_per_key
    )
    others = seen.select("learner_id", "other_experiment_id").distinct()
    probes = with_each(outcomes, others, ["learner_id"], split).where("experiment_id <> other_experiment_id")
    found = asof_join(
        probes,
        seen,
        by=["learner_id", "other_experiment_id"],
        probe_time="arm_time",
        candidate_time="other_time",
        candidate_tie="assignment_id",
        candidate_fields=["other_version_id"],
        direction="backward",
        prefer_highest_tie=True,
        split=split,
    ).where("match is not null")
    arm = ["experiment_id", "version_id"]
    pairs = found.groupBy(*arm, "other_experiment_id", F.col("match.other_version_id").alias("other_version_id"))
    pairs = pairs.agg(F.count("*").alias("outcomes"), F.avg("reward").alias("mean_reward"))
    return pairs.join(outcomes.groupBy(*arm).agg(F.avg("reward").alias("arm_mean_reward")), arm)


EXPERIMENT_INTERFERENCE_SQL = WITH_DATASET_SQL + """, placed AS (
  SELECT * FROM assignments WHERE experiment_id IS NOT NULL AND learner_id IS NOT NULL AND version_id IS NOT NULL
                              AND arm_time IS NOT NULL),
outcomes AS (
  SELECT p.*, c.reward FROM placed p JOIN credited c USING (assignment_id)
  WHERE c.credited AND c.reward IS NOT NULL AND NOT isnan(c.reward)),
earlier AS (
  SELECT o.experiment_id, o.version_id, o.reward, p.experiment_id AS other_experiment_id, p.version_id AS other_version_id,
         row_number() OVER (PARTITION BY o.assignment_id, p.experiment_id
                            ORDER BY p.arm_time DESC, p.assignment_id DESC) AS rk
  FROM outcomes o JOIN placed p ON p.learner_id = o.learner_id AND p.experiment_id <> o.experiment_id
       AND p.arm_time < o.arm_time)
SELECT e.experiment_id, e.version_id, other_experiment_id, other_version_id, count(*) AS outcomes,
       avg(e.reward) AS mean_reward, any_value(m.mean) AS arm_mean_reward
FROM earlier e JOIN (SELECT experiment_id, version_id, avg(reward) AS mean FROM outcomes GROUP BY ALL) m
     ON m.experiment_id = e.experiment_id AND m.version_id = e.version_id
WHERE rk = 1 GROUP BY e.experiment_id, e.version_id, other_experiment_id, other_version_id"""
