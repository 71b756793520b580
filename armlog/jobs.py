"""Ready-to-run jobs: each takes a SparkSession and the folder of the five
Parquet tables (``observations``, ``experiments``, ``variables``,
``policies``, ``request_lines``) and returns a DataFrame.  Jobs that weigh
rewards also read ``assignment_propensities``.

Jobs that write files take an output folder; without one they write under
a new folder in the shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlog.model import ExperimentLog
from armlog.plans import (
    arms,
    codebook,
    contexts,
    datasets,
    effects,
    export,
    models,
    overlap,
    policy,
    propensities,
    quality,
    release,
    reports,
    retention,
    roles,
    sampling,
    timing,
    trials,
)
from armlog.session import reliable_checkpoint, scratch_dir

LOG = logging.getLogger("armlog")


def load(spark: SparkSession, data_dir: str) -> ExperimentLog:
    return ExperimentLog.from_parquet(spark, data_dir)


def load_propensities(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/assignment_propensities.parquet")


# ------------------------------------------------------------- plan and roles


def experiment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested names resolved to ids, assignment and reward variables, with a status."""
    return roles.experiment_plan(load(spark, data_dir))


def read_experiment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested names with their first line and number of occurrences."""
    return roles.read_experiment_list(load(spark, data_dir))


def reward_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence for reward inference: rows with policy and arm per experiment and variable."""
    return roles.reward_candidate_counts(load(spark, data_dir))


def infer_reward_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's most frequent candidate variable."""
    return roles.infer_reward_variable(load(spark, data_dir))


def reserved_variable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables that are neither rewards nor contexts by name."""
    return roles.reserved_variable_ids(load(spark, data_dir))


def assignment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm assignments of every experiment in time order."""
    return roles.assignment_events(load(spark, data_dir))


def reward_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each experiment's inferred reward variable."""
    return roles.reward_events(load(spark, data_dir))


def context_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context rows of each experiment with a reward variable."""
    return roles.context_events(load(spark, data_dir))


def row_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The role of every distinct log row."""
    return roles.row_roles(load(spark, data_dir))


def deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log id; the number of removed copies is logged (logger ``armlog``)."""
    unique, report = roles.deduplicate_observations(load(spark, data_dir))
    r = report.collect()[0]
    LOG.info("deduplicate_observations: %d rows in, %d out, %d copies removed", r["rows_in"], r["rows_out"], r["copies_removed"])
    return unique


# --------------------------------------------------------------- matching


def earliest_reward_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assignment with its first strictly later reward (rank 1), NULL when none."""
    parts = datasets.all_logged(load(spark, data_dir))
    return parts.first.select(
        "assignment_id", "experiment_id", "learner_id", "arm_time", "reward_value_id", "reward", "reward_time",
        F.lit(1).cast("long").alias("rank"),
    )


def first_reward_per_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """First strictly later reward of each assignment and the anchor time for its contexts."""
    parts = datasets.all_inferred(load(spark, data_dir))
    return parts.first.select(
        "assignment_id", "experiment_id", "learner_id", "arm_time", "reward_value_id", "reward", "reward_time",
        "anchor_time",
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared rewards credited to the highest assignment id only."""
    parts = datasets.all_inferred(load(spark, data_dir))
    return parts.credited.select(
        "assignment_id", "experiment_id", "learner_id", "arm_time", "reward_value_id", "reward", "reward_time",
        "anchor_time", "credited",
    )


def shared_reward_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments that matched a reward but lost the credit."""
    parts = datasets.all_inferred(load(spark, data_dir))
    w = datasets.attributed(parts.matched, parts.first, winners=True)
    return w.where(F.col("reward_value_id").isNotNull() & ~F.col("credited")).select(
        "assignment_id", "experiment_id", "learner_id", "reward_value_id", "winner_id", "sharers"
    )


def unmatched_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward rows no assignment matched, with the reason."""
    parts = datasets.all_inferred(load(spark, data_dir))
    return datasets.unmatched_rewards(parts)


def reward_assignment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched rewards whose logged policy or arm differs from the assignment's."""
    parts = datasets.all_inferred(load(spark, data_dir))
    return datasets.reward_assignment_mismatch(parts)


def context_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest context value per assignment and variable strictly before the anchor time."""
    parts = datasets.all_inferred(load(spark, data_dir))
    return parts.snapshots.select(
        "assignment_id", "variable_id", "context_name", "context_value_id", "context_value", "context_time",
        "context_imputed",
    )


def pretreatment_context_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest context value per assignment and variable strictly before the assignment time."""
    parts = datasets.all_inferred(load(spark, data_dir))
    return datasets.context_snapshots(parts.matched, parts.first, anchor_time="arm_time")


# ---------------------------------------------------------------- datasets


def dataset_one_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset of one experiment and reward name.

    As a ready-made job it takes the requested experiment with status ok and
    the smallest experiment id, with the name of its inferred reward variable.
    """
    log = load(spark, data_dir)
    row = (
        roles.experiment_plan(log)
        .where(F.col("status") == "ok")
        .orderBy("experiment_id")
        .select("experiment", "reward_name")
        .limit(1)
        .collect()
    )
    if not row:
        return datasets.one_experiment(log, "", "")
    return datasets.one_experiment(log, row[0]["experiment"], row[0]["reward_name"])


def dataset_all_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assignment-level dataset of every requested experiment."""
    return datasets.all_experiments(load(spark, data_dir)).dataset()


def dataset_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested datasets in long form, one row per assignment and matched context."""
    return datasets.all_experiments(load(spark, data_dir)).long()


def used_context_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched context names per requested experiment and overall."""
    return datasets.used_context_names(datasets.all_experiments(load(spark, data_dir)).long())


def context_column_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide column labels of the context variables of each requested experiment."""
    return datasets.context_labels(datasets.all_experiments(load(spark, data_dir)).long())


def context_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide form of the first requested dataset (by experiment id): four columns per context label."""
    log = load(spark, data_dir)
    parts = datasets.all_experiments(log)
    return datasets.wide_dataset(parts, experiment=None)


def context_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged value of the context variables used by the requested datasets."""
    log = load(spark, data_dir)
    return datasets.context_history(log, datasets.all_experiments(log).long())


def reward_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from assignment to credited reward in the requested datasets."""
    return reports.reward_delays(datasets.all_experiments(load(spark, data_dir)).dataset())


def reward_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward delay statistics per experiment with a reward variable."""
    log = load(spark, data_dir)
    parts = datasets.all_inferred(log)
    return reports.reward_latency(parts.credited, parts.matched.plan)


def reward_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward delay statistics per requested name."""
    log = load(spark, data_dir)
    return reports.latency_report(log, datasets.all_experiments(log).dataset())


def reward_latency_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward delay statistics per experiment and arm."""
    return reports.latency_by_arm(datasets.all_inferred(load(spark, data_dir)).credited)


def approx_reward_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay quartiles per experiment."""
    return reports.approx_latency(datasets.all_inferred(load(spark, data_dir)).credited)


def reward_arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rewards that have come in by each day after their assignment."""
    log = load(spark, data_dir)
    return timing.reward_arrival_curve(log, datasets.all_inferred(log).first)


def reward_droughts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the period without a reward in which most arms were assigned."""
    return timing.reward_droughts(load(spark, data_dir))


# ------------------------------------------------------------------ exports


def export_experiment_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one wide CSV per requested experiment; return the dataset rows."""
    return export.export_experiment_datasets(load(spark, data_dir), out_dir or scratch_dir(spark, "datasets"))


def export_context_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the context history CSV; return its rows."""
    return export.export_context_history(load(spark, data_dir), out_dir or scratch_dir(spark, "history"))


def partitioned_dataset_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all requested datasets as one Parquet table partitioned by experiment; read it back."""
    out = out_dir or scratch_dir(spark, "partitioned")
    export.partitioned_dataset_export(load(spark, data_dir), out)
    return spark.read.parquet(out).select(*datasets.DATASET_COLUMNS)


def resume_dataset_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the restartable export to completion; per requested name, its status and rows written."""
    return export.resume_dataset_export(load(spark, data_dir), out_dir or scratch_dir(spark, "resume"))


def dataset_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the wide CSVs and read them back into the nested dataset schema."""
    from armlog.sources.datasets import read_wide_csv

    log = load(spark, data_dir)
    out = out_dir or scratch_dir(spark, "roundtrip")
    export.export_experiment_datasets(log, out)
    ids = roles.experiment_plan(log).where(F.col("status") == "ok").select("experiment", "experiment_id")
    return read_wide_csv(spark, out, ids)


def history_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the context history as CSV and read it back with its explicit schema."""
    from armlog.sources.datasets import read_history_csv

    out = out_dir or scratch_dir(spark, "history-roundtrip")
    export.export_context_history(load(spark, data_dir), out)
    return read_history_csv(spark, out)


def stage_log_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the log and dimensions as typed Parquet; return the staged log."""
    return export.stage_log_snapshot(load(spark, data_dir), out_dir or scratch_dir(spark, "staged"))


def latency_report_from_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the wide CSVs, then report the reward latency from those files alone."""
    log = load(spark, data_dir)
    out = out_dir or scratch_dir(spark, "latency")
    export.export_experiment_datasets(log, out)
    return reports.latency_report_from_exports(log, out)


def dataset_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every column of every exported dataset holds: counts, distinct values and ranges."""
    log = load(spark, data_dir)
    plan = reliable_checkpoint(datasets.ok_plan(log))
    dataset = reliable_checkpoint(datasets.build(log, plan).dataset())
    return codebook.dataset_codebook(dataset, datasets.dataset_labels(dataset), plan)


def release_deidentified_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, key: bytes | None = None
) -> DataFrame:
    """The requested datasets with pseudonyms for learners, written for sharing.

    The secret key comes from the file that ``PSEUDONYM_KEY_FILE`` names unless it is given.
    The table of pseudonyms goes to a folder of its own beside ``out_dir``.
    """
    out = (out_dir or scratch_dir(spark, "release")).rstrip("/")
    dataset = datasets.all_experiments(load(spark, data_dir)).dataset()
    return release.release_datasets(dataset, key or release.read_key(), out, f"{out}-pseudonyms")


def learner_sample_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested datasets' rows of a reproducible 10% sample of learners."""
    return sampling.learner_sample(datasets.all_experiments(load(spark, data_dir)).dataset())


# ----------------------------------------------------------------- contexts


def context_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of assignments with a value of each context variable, per requested experiment."""
    return contexts.context_coverage(datasets.all_experiments(load(spark, data_dir)).long())


def current_context_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value of every context variable per learner and experiment."""
    return contexts.current_context_state(load(spark, data_dir))


def context_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each context value with the time it took effect and the time it was replaced."""
    return contexts.context_validity_intervals(load(spark, data_dir))


# ------------------------------------------------------------------ quality


def quarantine_invalid_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct log row with the reasons it cannot take part in matching.

    Writes the clean rows, the quarantined rows with their reasons and the
    counts per reason and experiment under ``out_dir``.
    """
    log = load(spark, data_dir)
    out = out_dir or scratch_dir(spark, "quarantine")
    quality.write_quarantine(log, f"{out}/clean", f"{out}/quarantine", f"{out}/counts")
    clean = spark.read.parquet(f"{out}/clean").select(
        "id", "experiment_id", F.array().cast("array<string>").alias("reasons"), F.lit(False).alias("quarantined")
    )
    held = spark.read.parquet(f"{out}/quarantine").select("id", "experiment_id", "reasons", "quarantined")
    return clean.unionByName(held)


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids used in the log but missing from their dimension table."""
    return quality.orphan_reference_report(load(spark, data_dir))


def duplicate_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several ids in the dimension tables."""
    return quality.duplicate_name_report(load(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving rows per experiment and day."""
    return quality.late_row_report(load(spark, data_dir))


def heavy_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners holding at least 1% of the log."""
    return quality.heavy_learners(load(spark, data_dir))


def daily_log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows and learners per experiment and role."""
    return quality.daily_log_volume(load(spark, data_dir))


def approx_distinct_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct learners per experiment and day."""
    return quality.approx_distinct_learners(load(spark, data_dir))


def near_duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values logged twice under different ids."""
    return quality.near_duplicate_observations(load(spark, data_dir))


def reward_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reward values per experiment."""
    return quality.reward_value_histogram(load(spark, data_dir))


def posterior_draw_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the policy's logged posterior draws."""
    return quality.posterior_draw_summary(load(spark, data_dir))


# --------------------------------------------------------------------- arms


def arm_reward_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments and credited rewards per experiment, policy and arm."""
    return arms.arm_reward_summary(datasets.all_inferred(load(spark, data_dir)).credited)


def policy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each experiment's assignments made by each policy."""
    return arms.policy_share(load(spark, data_dir))


def daily_arm_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily assignments and shares per arm."""
    return arms.daily_arm_allocation(load(spark, data_dir))


def cumulative_arm_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per arm over days."""
    return arms.cumulative_arm_rewards(datasets.all_inferred(load(spark, data_dir)).credited)


def learner_arm_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners exposed to more than one arm of an experiment."""
    return arms.learner_arm_crossover(load(spark, data_dir))


def assignment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between consecutive assignments of a learner and whether the arm changed."""
    return arms.assignment_gaps(load(spark, data_dir))


def arm_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arms whose assignments carry more than one label."""
    return arms.arm_label_variants(load(spark, data_dir))


def arm_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, assignment count and first use of every arm."""
    return arms.arm_catalog(load(spark, data_dir))


def experiment_activity_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last assignment and last reward per experiment and arm."""
    return arms.experiment_activity_window(load(spark, data_dir))


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per experiment of the log."""
    return datasets.experiment_summary(load(spark, data_dir))


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of an even split for uniformly randomised experiments."""
    return arms.sample_ratio_check(load(spark, data_dir))


def arm_mean_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm's mean credited reward against the best other arm."""
    return arms.arm_mean_difference(datasets.all_inferred(load(spark, data_dir)).credited)


def beta_posterior_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta posteriors of arm success rates in experiments with 0/1 rewards."""
    log = load(spark, data_dir)
    return arms.beta_posterior_arms(log, datasets.all_inferred(log).credited)


def prob_best_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each arm is best under the Beta posteriors."""
    log = load(spark, data_dir)
    return arms.prob_best_arm(arms.beta_posterior_arms(log, datasets.all_inferred(log).credited))


def replay_policy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay value of each arm from uniformly randomised assignments."""
    log = load(spark, data_dir)
    return arms.replay_policy_value(log, datasets.all_inferred(log).credited)


def replay_policy_value_ipw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of each arm from assignments by any policy, weighted by their logged odds."""
    credited = datasets.all_inferred(load(spark, data_dir)).credited
    return propensities.weighted_arm_values(credited, load_propensities(spark, data_dir))


def adaptive_vs_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewards of every other policy against uniform randomisation on the same days."""
    log = load(spark, data_dir)
    return trials.adaptive_vs_uniform(log, datasets.all_inferred(log).credited)


def simulate_adaptive_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """An upper-confidence policy replayed day by day over uniformly randomised assignments."""
    log = load(spark, data_dir)
    return trials.simulate_adaptive_policy(log, datasets.all_inferred(log).credited)


def adjusted_arm_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of each arm on the reward, adjusted for contexts known before the assignment."""
    parts = datasets.all_inferred(load(spark, data_dir))
    return effects.adjusted_arm_effects(parts.credited, datasets.context_snapshots(parts.matched, parts.first, anchor_time="arm_time"))


def propensity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged odds of assignments against the arms that policies chose."""
    return propensities.propensity_audit(load(spark, data_dir), load_propensities(spark, data_dir))


def learn_assignment_policy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn which arm suits which learner; store the rule and return what it picks for each assignment."""
    parts = datasets.all_inferred(load(spark, data_dir))
    before = datasets.context_snapshots(parts.matched, parts.first, anchor_time="arm_time")
    out = out_dir or scratch_dir(spark, "policy")
    odds = load_propensities(spark, data_dir)
    return policy.learn_assignment_policy(parts.credited, reliable_checkpoint(before), odds, out).choices


def retention_by_first_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners who come back in the weeks after their first assignment, per first arm."""
    return retention.retention_by_first_arm(load(spark, data_dir))


def arm_reward_by_context_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean credited reward per arm within each value of each context variable."""
    parts = datasets.all_inferred(load(spark, data_dir))
    return arms.arm_reward_by_context_value(parts.credited, parts.snapshots)


def bootstrap_arm_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals of arm means, resampling learners."""
    return sampling.bootstrap_arm_means(datasets.all_inferred(load(spark, data_dir)).credited)


# ------------------------------------------------------------------ overlap


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners shared by pairs of experiments."""
    return overlap.experiment_overlap(load(spark, data_dir))


def experiment_interference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rewards by the arm a learner had seen before in another experiment."""
    log = load(spark, data_dir)
    return overlap.experiment_interference(log, datasets.all_inferred(log).credited)


def experiment_overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of experiments connected through shared learners."""
    return overlap.experiment_overlap_components(load(spark, data_dir))


# ------------------------------------------------------------------- models


def reward_model_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of the credited reward on arms and contexts, per experiment."""
    return models.reward_model_per_experiment(datasets.all_experiments(load(spark, data_dir)))


def contextual_reward_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic classifier of 0/1 rewards from arm and contexts, with held-out predictions."""
    return models.contextual_reward_classifier(datasets.all_experiments(load(spark, data_dir)))
