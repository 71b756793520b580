"""Arm-level analysis: allocation, rewards, latency per arm and bandit statistics.

Most jobs start from the last-touch table (one row per assignment with its
credited reward) or from the distinct assignments, aggregate per arm with
map-side partial aggregation, and only then work on the small per-arm tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlog.functions.expressions import day_of, elapsed_hours, usable_value
from armlog.functions.stats import chi_square_upper_tail
from armlog.model import ExperimentLog
from armlog.operators.sequence import neighbour
from armlog.plans import roles
from armlog.plans.datasets import WITH_DATASET_SQL

ARM = ["experiment_id", "version_id"]


def distinct_assignments(log: ExperimentLog) -> DataFrame:
    return roles.assignments(log).dropDuplicates(["assignment_id"])


def _credited_value(credited: DataFrame) -> F.Column:
    return F.when(F.col("credited") & usable_value("reward"), F.col("reward"))


def arm_reward_summary(credited: DataFrame) -> DataFrame:
    """Per (experiment, policy, arm): assignments, credited rewards, their mean and spread."""
    v = _credited_value(credited)
    return credited.groupBy("experiment_id", "policy_id", "version_id").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.count(F.when(F.col("credited"), F.lit(1))).alias("credited"),
        F.count(v).alias("with_value"),
        F.avg(v).alias("mean_reward"),
        F.stddev_samp(v).alias("sd_reward"),
    ).withColumn("reward_rate", F.col("credited") / F.col("assignments"))


def policy_share(log: ExperimentLog) -> DataFrame:
    """Share of each experiment's assignments made by each policy."""
    a = distinct_assignments(log)
    per = roles.with_policy_names(a.groupBy("experiment_id", "policy_id").agg(F.count(F.lit(1)).alias("assignments")), log)
    w = Window.partitionBy("experiment_id")
    return per.select(
        "experiment_id", "policy_id", "policy", "assignments",
        (F.col("assignments") / F.sum("assignments").over(w)).alias("share"),
    )


def daily_arm_allocation(log: ExperimentLog) -> DataFrame:
    """Daily assignment counts per arm and their share of the experiment's day."""
    a = distinct_assignments(log).where(F.col("arm_time").isNotNull())
    per = a.groupBy("experiment_id", day_of("arm_time").alias("day"), "version_id").agg(
        F.count(F.lit(1)).alias("assignments")
    )
    w = Window.partitionBy("experiment_id", "day")
    return per.withColumn("share", F.col("assignments") / F.sum("assignments").over(w))


def cumulative_arm_rewards(credited: DataFrame) -> DataFrame:
    """Running totals per arm over the days on which it had assignments."""
    v = _credited_value(credited)
    daily = (
        credited.where(F.col("arm_time").isNotNull())
        .groupBy("experiment_id", "version_id", day_of("arm_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("credited"), F.lit(1))).alias("c"),
            F.sum(v).alias("s"),
            F.count(v).alias("k"),
        )
    )
    w = Window.partitionBy(*ARM).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "experiment_id",
        "version_id",
        "day",
        F.sum("n").over(w).alias("cum_assignments"),
        F.sum("c").over(w).alias("cum_credited"),
        F.sum("s").over(w).alias("cum_reward_sum"),
        F.sum("k").over(w).alias("__k"),
    ).withColumn(
        "cum_mean_reward", F.when(F.col("__k") > 0, F.col("cum_reward_sum") / F.col("__k"))
    ).drop("__k")


def learner_arm_crossover(log: ExperimentLog) -> DataFrame:
    """Learners exposed to more than one arm of an experiment."""
    a = distinct_assignments(log).where(F.col("learner_id").isNotNull() & F.col("version_id").isNotNull())
    timed = F.col("arm_time").isNotNull()
    first = F.min(F.when(timed, F.struct("arm_time", "assignment_id", "version_id")))
    last = F.max(F.when(timed, F.struct(F.col("arm_time"), (-F.col("assignment_id")).alias("neg_id"), F.col("version_id"))))
    return (
        a.groupBy("experiment_id", "learner_id")
        .agg(
            F.countDistinct("version_id").alias("arms"),
            F.count(F.lit(1)).alias("assignments"),
            first.alias("__f"),
            last.alias("__l"),
        )
        .where(F.col("arms") >= 2)
        .select("experiment_id", "learner_id", "arms", "assignments",
                F.col("__f.version_id").alias("first_arm"), F.col("__l.version_id").alias("last_arm"))
    )


def assignment_gaps(log: ExperimentLog) -> DataFrame:
    """Time since the learner's previous assignment in the experiment, and whether the arm changed.

    The previous assignment is found per (learner, day) with a carry from
    earlier days, so a learner with very many assignments is not one task.
    """
    a = distinct_assignments(log).where(F.col("learner_id").isNotNull() & F.col("arm_time").isNotNull())
    prev = neighbour(
        a,
        by=["experiment_id", "learner_id"],
        order=["arm_time", "assignment_id"],
        bucket=F.datediff(day_of("arm_time"), F.lit("1970-01-01")),
        fields=["assignment_id", "arm_time", "version_id"],
        direction="previous",
        out="prev",
    )
    changed = F.when(
        F.col("version_id").isNotNull() & F.col("prev.version_id").isNotNull(),
        F.col("version_id") != F.col("prev.version_id"),
    )
    return prev.where(F.col("prev").isNotNull()).select(
        "assignment_id",
        "experiment_id",
        "learner_id",
        F.col("prev.assignment_id").alias("previous_id"),
        elapsed_hours(F.col("prev.arm_time"), F.col("arm_time")).alias("gap_hours"),
        changed.alias("arm_changed"),
    )


def arm_label_variants(log: ExperimentLog) -> DataFrame:
    """Arms whose assignments carry more than one label text (NULL counts as a text)."""
    a = distinct_assignments(log)
    per = a.groupBy("experiment_id", "version_id", "arm").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("experiment_id", "version_id")
    return per.withColumn("__k", F.count(F.lit(1)).over(w)).where(F.col("__k") >= 2).drop("__k")


def arm_catalog(log: ExperimentLog) -> DataFrame:
    """Per (experiment, arm id): its most frequent label, label count, assignments and first use."""
    a = distinct_assignments(log)
    per_label = a.where(F.col("arm").isNotNull()).groupBy(*ARM, "arm").agg(F.count(F.lit(1)).alias("n"))
    label = per_label.groupBy(*ARM).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("arm"))).alias("__b"), F.count(F.lit(1)).alias("labels")
    )
    totals = a.groupBy(*ARM).agg(F.count(F.lit(1)).alias("assignments"), F.min("arm_time").alias("first_assignment"))
    cond = [totals[c].eqNullSafe(label[c]) for c in ARM]
    return totals.join(label, cond, "left").select(
        totals["experiment_id"],
        totals["version_id"],
        F.col("__b.arm").alias("label"),
        F.coalesce(F.col("labels"), F.lit(0)).cast("long").alias("labels"),
        "assignments",
        "first_assignment",
    )


def experiment_activity_window(log: ExperimentLog) -> DataFrame:
    """First and last assignment per (experiment, arm) and the arm's last reward."""
    a = distinct_assignments(log)
    act = a.groupBy(*ARM).agg(F.min("arm_time").alias("first_assignment"), F.max("arm_time").alias("last_assignment"))
    r = roles.rewards(log, roles.reward_plan(log)).groupBy(*ARM).agg(F.max("reward_time").alias("last_reward"))
    cond = [act[c].eqNullSafe(r[c]) for c in ARM]
    return act.join(r, cond, "left").select(act["experiment_id"], act["version_id"], "first_assignment", "last_assignment", "last_reward")


def sample_ratio_check(log: ExperimentLog, policy: str | None = None) -> DataFrame:
    """Chi-square test of an even split of a uniform policy's assignments across arms."""
    name = policy or log.conventions.uniform_policy
    pol = log.policies.where(F.col("name") == F.lit(name)).select(F.col("id").alias("policy_id"))
    a = distinct_assignments(log).where(F.col("version_id").isNotNull()).join(F.broadcast(pol), "policy_id", "left_semi")
    per = a.groupBy(*ARM).agg(F.count(F.lit(1)).alias("c"))
    exp = per.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("arms"), F.sum("c").alias("assignments"), F.collect_list("c").alias("__cs")
    ).where(F.col("arms") >= 2)
    expected = F.col("assignments") / F.col("arms")
    chi = F.aggregate("__cs", F.lit(0.0), lambda acc, c: acc + (c - expected) * (c - expected) / expected)
    return exp.select("experiment_id", "arms", "assignments", chi.alias("chi_square")).withColumn(
        "p_value", chi_square_upper_tail("chi_square", F.col("arms") - 1)
    )


def arm_mean_difference(credited: DataFrame) -> DataFrame:
    """Each arm's mean credited reward against the best other arm, with Welch's t."""
    v = _credited_value(credited)
    per = (
        credited.where(F.col("version_id").isNotNull())
        .groupBy(*ARM)
        .agg(F.count(v).alias("n"), F.avg(v).alias("mean_reward"), F.var_samp(v).alias("var"))
        .where(F.col("n") >= 2)
    )
    w = Window.partitionBy("experiment_id").orderBy(F.col("mean_reward").desc(), F.col("version_id").asc())
    ranked = per.withColumn("__r", F.row_number().over(w)).withColumn("__k", F.count(F.lit(1)).over(Window.partitionBy("experiment_id")))
    top = ranked.where(F.col("__r") <= 2).select(
        "experiment_id", "__r", F.struct("version_id", "n", "mean_reward", "var").alias("__s")
    ).groupBy("experiment_id").pivot("__r", [1, 2]).agg(F.first("__s"))
    top = top.select("experiment_id", F.col("1").alias("__t1"), F.col("2").alias("__t2"))
    joined = ranked.where(F.col("__k") >= 2).join(top, "experiment_id")
    ref = F.when(F.col("version_id") == F.col("__t1.version_id"), F.col("__t2")).otherwise(F.col("__t1"))
    j = joined.withColumn("__ref", ref)
    denom = F.sqrt(F.col("var") / F.col("n") + F.col("__ref.var") / F.col("__ref.n"))
    diff = F.col("mean_reward") - F.col("__ref.mean_reward")
    return j.select(
        "experiment_id",
        "version_id",
        "n",
        "mean_reward",
        F.col("__ref.version_id").alias("reference_arm"),
        diff.alias("diff"),
        F.when(denom != 0, diff / denom).alias("welch_t"),
    )


def beta_posterior_arms(log: ExperimentLog, credited: DataFrame) -> DataFrame:
    """Beta(1 + successes, 1 + failures) per arm in experiments whose rewards are all 0 or 1."""
    v = _credited_value(credited)
    qualifying = (
        credited.groupBy("experiment_id")
        .agg(F.count(v).alias("__n"), F.count(F.when(v.isNotNull() & ~v.isin(0.0, 1.0), F.lit(1))).alias("__bad"))
        .where((F.col("__n") > 0) & (F.col("__bad") == 0))
        .select("experiment_id")
    )
    per = (
        credited.where(F.col("version_id").isNotNull())
        .join(qualifying, "experiment_id", "left_semi")
        .groupBy(*ARM)
        .agg(
            F.count(F.when(v == 1.0, F.lit(1))).alias("successes"),
            F.count(F.when(v == 0.0, F.lit(1))).alias("failures"),
        )
    )
    return per.select(
        *ARM,
        "successes",
        "failures",
        (F.col("successes") + 1).cast("double").alias("alpha"),
        (F.col("failures") + 1).cast("double").alias("beta"),
    ).withColumn("posterior_mean", F.col("alpha") / (F.col("alpha") + F.col("beta")))


PROB_BEST_DRAWS = 400_000
PROB_BEST_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("version_id", T.LongType()),
        T.StructField("prob_best", T.DoubleType()),
    ]
)


def _prob_best(pdf: pd.DataFrame) -> pd.DataFrame:
    """Monte Carlo P(arm has the highest rate) under independent Beta posteriors."""
    pdf = pdf.sort_values("version_id").reset_index(drop=True)
    exp_id = int(pdf["experiment_id"].iloc[0])
    rng = np.random.default_rng(1_000_003 * exp_id + 7)
    k = len(pdf)
    wins = np.zeros(k)
    remaining = PROB_BEST_DRAWS
    while remaining > 0:
        n = min(remaining, 50_000)
        draws = rng.beta(pdf["alpha"].to_numpy()[None, :], pdf["beta"].to_numpy()[None, :], size=(n, k))
        wins += np.bincount(np.argmax(draws, axis=1), minlength=k)
        remaining -= n
    return pd.DataFrame({"experiment_id": exp_id, "version_id": pdf["version_id"].astype("int64"), "prob_best": wins / PROB_BEST_DRAWS})


def prob_best_arm(posteriors: DataFrame) -> DataFrame:
    """Probability that each arm is best, per experiment with at least two arms.

    Each experiment's posteriors are a handful of rows, so one pandas group per
    experiment is small whatever the size of the log.
    """
    k = posteriors.withColumn("__k", F.count(F.lit(1)).over(Window.partitionBy("experiment_id")))
    return (
        k.where(F.col("__k") >= 2)
        .select("experiment_id", "version_id", "alpha", "beta")
        .groupBy("experiment_id")
        .applyInPandas(_prob_best, PROB_BEST_SCHEMA)
    )


def replay_policy_value(log: ExperimentLog, credited: DataFrame, policy: str | None = None) -> DataFrame:
    """Replay estimate of always playing each arm, from a uniform policy's assignments."""
    name = policy or log.conventions.uniform_policy
    pol = log.policies.where(F.col("name") == F.lit(name)).select(F.col("id").alias("policy_id"))
    u = credited.join(F.broadcast(pol), "policy_id", "left_semi")
    v = _credited_value(u)
    per = u.groupBy(*ARM).agg(F.count(F.lit(1)).alias("matched_events"), F.avg(v).alias("value"))
    w = Window.partitionBy("experiment_id")
    return per.withColumn("share", F.col("matched_events") / F.sum("matched_events").over(w))


def arm_reward_by_context_value(credited: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Mean credited reward per arm within each value of each context variable."""
    c = credited.where(F.col("credited")).select("assignment_id", "experiment_id", "version_id", "reward")
    joined = c.join(snapshots.select("assignment_id", "variable_id", "context_value"), "assignment_id")
    v = F.when(usable_value("reward"), F.col("reward"))
    return joined.groupBy("experiment_id", "version_id", "variable_id", "context_value").agg(
        F.count(F.lit(1)).alias("credited"), F.avg(v).alias("mean_reward")
    )


# ----------------------------------------------------------- equivalent SQL

_CV = "(SELECT *, CASE WHEN credited AND NOT isnan(reward) THEN reward END AS v FROM credited)"

ARM_REWARD_SUMMARY_SQL = WITH_DATASET_SQL + f"""SELECT experiment_id, policy_id, version_id, count(*) AS assignments,
  count(*) FILTER (WHERE credited) AS credited, count(v) AS with_value, avg(v) AS mean_reward,
  stddev_samp(v) AS sd_reward, count(*) FILTER (WHERE credited) / count(*) AS reward_rate
FROM {_CV} GROUP BY experiment_id, policy_id, version_id"""

POLICY_SHARE_SQL = WITH_DATASET_SQL + """SELECT a.experiment_id, a.policy_id, p.name AS policy, count(*) AS assignments,
  count(*) / sum(count(*)) OVER (PARTITION BY a.experiment_id) AS share
FROM assignments a LEFT JOIN policies p ON p.id = a.policy_id
GROUP BY a.experiment_id, a.policy_id, p.name"""

DAILY_ARM_ALLOCATION_SQL = WITH_DATASET_SQL + """SELECT experiment_id, CAST(arm_time AS DATE) AS day, version_id,
  count(*) AS assignments,
  count(*) / sum(count(*)) OVER (PARTITION BY experiment_id, CAST(arm_time AS DATE)) AS share
FROM assignments WHERE arm_time IS NOT NULL
GROUP BY experiment_id, CAST(arm_time AS DATE), version_id"""

CUMULATIVE_ARM_REWARDS_SQL = WITH_DATASET_SQL + f""", d AS (
  SELECT experiment_id, version_id, CAST(arm_time AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE credited) AS c, sum(v) AS s, count(v) AS k
  FROM {_CV} WHERE arm_time IS NOT NULL GROUP BY experiment_id, version_id, CAST(arm_time AS DATE))
SELECT experiment_id, version_id, day, sum(n) OVER w AS cum_assignments, sum(c) OVER w AS cum_credited,
  sum(s) OVER w AS cum_reward_sum, CASE WHEN sum(k) OVER w > 0 THEN sum(s) OVER w / sum(k) OVER w END AS cum_mean_reward
FROM d WINDOW w AS (PARTITION BY experiment_id, version_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LEARNER_ARM_CROSSOVER_SQL = WITH_DATASET_SQL + """, a AS (
  SELECT * FROM assignments WHERE learner_id IS NOT NULL AND version_id IS NOT NULL),
f AS (SELECT experiment_id, learner_id, version_id AS first_arm FROM (
        SELECT *, row_number() OVER (PARTITION BY experiment_id, learner_id ORDER BY arm_time, assignment_id) AS rk
        FROM a WHERE arm_time IS NOT NULL) WHERE rk = 1),
l AS (SELECT experiment_id, learner_id, version_id AS last_arm FROM (
        SELECT *, row_number() OVER (PARTITION BY experiment_id, learner_id ORDER BY arm_time DESC, assignment_id) AS rk
        FROM a WHERE arm_time IS NOT NULL) WHERE rk = 1),
g AS (SELECT experiment_id, learner_id, count(DISTINCT version_id) AS arms, count(*) AS assignments
      FROM a GROUP BY experiment_id, learner_id HAVING count(DISTINCT version_id) >= 2)
SELECT g.experiment_id, g.learner_id, g.arms, g.assignments, f.first_arm, l.last_arm
FROM g LEFT JOIN f ON f.experiment_id IS NOT DISTINCT FROM g.experiment_id AND f.learner_id = g.learner_id
LEFT JOIN l ON l.experiment_id IS NOT DISTINCT FROM g.experiment_id AND l.learner_id = g.learner_id"""

ASSIGNMENT_GAPS_SQL = WITH_DATASET_SQL + """SELECT assignment_id, experiment_id, learner_id, prev_id AS previous_id,
  date_diff('microsecond', prev_time, arm_time) / 3.6e9 AS gap_hours,
  CASE WHEN version_id IS NOT NULL AND prev_v IS NOT NULL THEN version_id <> prev_v END AS arm_changed
FROM (SELECT *, lag(assignment_id) OVER w AS prev_id, lag(arm_time) OVER w AS prev_time, lag(version_id) OVER w AS prev_v
      FROM assignments WHERE learner_id IS NOT NULL AND arm_time IS NOT NULL
      WINDOW w AS (PARTITION BY experiment_id, learner_id ORDER BY arm_time, assignment_id))
WHERE prev_id IS NOT NULL"""

ARM_LABEL_VARIANTS_SQL = WITH_DATASET_SQL + """SELECT experiment_id, version_id, arm, count(*) AS rows
FROM assignments GROUP BY experiment_id, version_id, arm
QUALIFY count(*) OVER (PARTITION BY experiment_id, version_id) >= 2"""

ARM_CATALOG_SQL = WITH_DATASET_SQL + """, t AS (
  SELECT experiment_id, version_id, count(*) AS assignments, min(arm_time) AS first_assignment
  FROM assignments GROUP BY experiment_id, version_id),
l AS (SELECT experiment_id, version_id, arm, count(*) AS n FROM assignments WHERE arm IS NOT NULL
      GROUP BY experiment_id, version_id, arm),
b AS (SELECT experiment_id, version_id, arm AS label, count(*) OVER (PARTITION BY experiment_id, version_id) AS labels,
             row_number() OVER (PARTITION BY experiment_id, version_id ORDER BY n DESC, arm) AS rk FROM l)
SELECT t.experiment_id, t.version_id, b.label, coalesce(b.labels, 0) AS labels, t.assignments, t.first_assignment
FROM t LEFT JOIN (SELECT * FROM b WHERE rk = 1) b
  ON b.experiment_id IS NOT DISTINCT FROM t.experiment_id AND b.version_id IS NOT DISTINCT FROM t.version_id"""

EXPERIMENT_ACTIVITY_WINDOW_SQL = WITH_DATASET_SQL + """SELECT t.experiment_id, t.version_id, t.first_assignment,
  t.last_assignment, r.last_reward
FROM (SELECT experiment_id, version_id, min(arm_time) AS first_assignment, max(arm_time) AS last_assignment
      FROM assignments GROUP BY experiment_id, version_id) t
LEFT JOIN (SELECT experiment_id, version_id, max(reward_time) AS last_reward FROM rewards
           GROUP BY experiment_id, version_id) r
  ON r.experiment_id IS NOT DISTINCT FROM t.experiment_id AND r.version_id IS NOT DISTINCT FROM t.version_id"""

ARM_MEAN_DIFFERENCE_SQL = WITH_DATASET_SQL + f""", per AS (
  SELECT experiment_id, version_id, count(v) AS n, avg(v) AS m, var_samp(v) AS var
  FROM {_CV} WHERE version_id IS NOT NULL GROUP BY experiment_id, version_id HAVING count(v) >= 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY m DESC, version_id) AS rk,
                  count(*) OVER (PARTITION BY experiment_id) AS k FROM per)
SELECT p.experiment_id, p.version_id, p.n, p.m AS mean_reward, r.version_id AS reference_arm, p.m - r.m AS diff,
  CASE WHEN sqrt(p.var / p.n + r.var / r.n) <> 0 THEN (p.m - r.m) / sqrt(p.var / p.n + r.var / r.n) END AS welch_t
FROM ranked p JOIN ranked r ON r.experiment_id = p.experiment_id AND r.rk = CASE WHEN p.rk = 1 THEN 2 ELSE 1 END
WHERE p.k >= 2"""

BETA_POSTERIOR_ARMS_SQL = WITH_DATASET_SQL + f""", q AS (
  SELECT experiment_id FROM {_CV} GROUP BY experiment_id
  HAVING count(v) > 0 AND count(*) FILTER (WHERE v IS NOT NULL AND v NOT IN (0, 1)) = 0)
SELECT experiment_id, version_id, count(*) FILTER (WHERE v = 1) AS successes, count(*) FILTER (WHERE v = 0) AS failures,
  1.0 + count(*) FILTER (WHERE v = 1) AS alpha, 1.0 + count(*) FILTER (WHERE v = 0) AS beta,
  (1.0 + count(*) FILTER (WHERE v = 1)) / (2.0 + count(*) FILTER (WHERE v = 1) + count(*) FILTER (WHERE v = 0))
    AS posterior_mean
FROM {_CV} WHERE version_id IS NOT NULL AND experiment_id IN (SELECT experiment_id FROM q)
GROUP BY experiment_id, version_id"""

REPLAY_POLICY_VALUE_SQL = WITH_DATASET_SQL + f"""SELECT experiment_id, version_id, count(*) AS matched_events,
  avg(v) AS value, count(*) / sum(count(*)) OVER (PARTITION BY experiment_id) AS share
FROM {_CV} WHERE policy_id IN (SELECT id FROM policies WHERE name = 'even_random')
GROUP BY experiment_id, version_id"""

ARM_REWARD_BY_CONTEXT_VALUE_SQL = WITH_DATASET_SQL + """SELECT c.experiment_id, c.version_id, s.variable_id,
  s.context_value, count(*) AS credited, avg(CASE WHEN NOT isnan(c.reward) THEN c.reward END) AS mean_reward
FROM credited c JOIN snapshots s ON s.assignment_id = c.assignment_id WHERE c.credited
GROUP BY c.experiment_id, c.version_id, s.variable_id, s.context_value"""

EXPERIMENT_OVERLAP_SQL = WITH_DATASET_SQL + """, le AS (
  SELECT DISTINCT learner_id, experiment_id FROM assignments WHERE learner_id IS NOT NULL AND experiment_id IS NOT NULL),
sizes AS (SELECT experiment_id, count(*) AS learners FROM le GROUP BY experiment_id)
SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, count(*) AS shared_learners,
  any_value(sa.learners) AS learners_a, any_value(sb.learners) AS learners_b
FROM le a JOIN le b ON a.learner_id = b.learner_id AND a.experiment_id < b.experiment_id
JOIN sizes sa ON sa.experiment_id = a.experiment_id JOIN sizes sb ON sb.experiment_id = b.experiment_id
GROUP BY a.experiment_id, b.experiment_id"""
