"""Reward latency: how long credited rewards took to arrive after their assignment.

A credited row is an assignment that kept its reward time after last-touch
attribution, so each reward counts once, even when its value is NULL.
Quantiles are exact with linear interpolation at position p*(n-1) (the
common default of pandas, NumPy and Spark's ``percentile``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.functions.expressions import MICROS_PER_HOUR, elapsed_hours
from armlog.model import ExperimentLog
from armlog.operators.quantiles import exact_quantiles
from armlog.plans import roles
from armlog.plans.datasets import WITH_DATASET_SQL as _WITH
from armlog.sources.datasets import parse_time, read_export_columns

QUARTILES = {"q25_diff_hrs": 0.25, "q75_diff_hrs": 0.75}


def reward_delays(dataset: DataFrame) -> DataFrame:
    """One row per credited row: hours from assignment to reward."""
    return dataset.where(F.col("reward_time").isNotNull()).select(
        "experiment",
        "assignment_id",
        "reward_value_id",
        elapsed_hours("arm_time", "reward_time").alias("hours"),
    )


def _latency(delays: DataFrame, group: list[str]) -> DataFrame:
    micros = delays.where(F.col("reward_time").isNotNull()).select(
        *group,
        F.timestamp_diff("MICROSECOND", F.col("arm_time"), F.col("reward_time")).alias("__us"),
    )
    basic = micros.groupBy(*group).agg(
        F.count(F.lit(1)).alias("credited"),
        (F.max("__us") / F.lit(MICROS_PER_HOUR)).alias("max_diff_hrs"),
        (F.avg("__us") / F.lit(MICROS_PER_HOUR)).alias("mean_diff_hrs"),
    )
    quant = exact_quantiles(micros, group, "__us", QUARTILES, scale=MICROS_PER_HOUR)
    return basic.join(quant, group, "left")


def latency_report(log: ExperimentLog, dataset: DataFrame) -> DataFrame:
    """Per distinct requested name: max, mean and quartiles of reward delay in hours.

    Names without credited rows (unknown, no reward, no rows) get NULL statistics.
    """
    stats = _latency(dataset, ["experiment"])
    return (
        roles.request_names(log)
        .join(stats, "experiment", "left")
        .select("experiment", "max_diff_hrs", "mean_diff_hrs", "q25_diff_hrs", "q75_diff_hrs")
    )


def latency_report_from_exports(log: ExperimentLog, exports: str) -> DataFrame:
    """The latency report from the request list and the exported CSV files under ``exports`` alone."""
    rows = read_export_columns(log.spark, exports, ["arm_time", "reward_time"])
    return latency_report(log, rows.select("experiment", *[parse_time(F.col(c)).alias(c) for c in ("arm_time", "reward_time")]))


def reward_latency(credited: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment_id with a reward variable: credited count and delay statistics.

    ``credited`` is the last-touch table; ``experiments`` lists experiment_id.
    """
    stats = _latency(credited, ["experiment_id"])
    return experiments.select("experiment_id").join(stats, "experiment_id", "left").select(
        "experiment_id",
        F.coalesce(F.col("credited"), F.lit(0)).cast("long").alias("credited"),
        "max_diff_hrs",
        "mean_diff_hrs",
        "q25_diff_hrs",
        "q75_diff_hrs",
    )


def latency_by_arm(credited: DataFrame) -> DataFrame:
    """Per (experiment_id, version_id) with a credited row: count, max, mean, median hours."""
    micros = credited.where(F.col("reward_time").isNotNull()).select(
        "experiment_id",
        "version_id",
        F.timestamp_diff("MICROSECOND", F.col("arm_time"), F.col("reward_time")).alias("__us"),
    )
    g = ["experiment_id", "version_id"]
    basic = micros.groupBy(*g).agg(
        F.count(F.lit(1)).alias("credited"),
        (F.max("__us") / F.lit(MICROS_PER_HOUR)).alias("max_hrs"),
        (F.avg("__us") / F.lit(MICROS_PER_HOUR)).alias("mean_hrs"),
    )
    med = exact_quantiles(micros, g, "__us", {"median_hrs": 0.5}, scale=MICROS_PER_HOUR)
    return basic.join(med, [basic[c].eqNullSafe(med[c]) for c in g], "left").select(
        *[basic[c] for c in g], "credited", "max_hrs", "mean_hrs", "median_hrs"
    )


def approx_latency(credited: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delay quartiles per experiment (rank error about 1/accuracy of n)."""
    micros = credited.where(F.col("reward_time").isNotNull()).select(
        "experiment_id", F.timestamp_diff("MICROSECOND", F.col("arm_time"), F.col("reward_time")).alias("__us")
    )
    q = F.percentile_approx("__us", [0.25, 0.5, 0.75], accuracy)
    return micros.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("credited"),
        (F.max("__us") / F.lit(MICROS_PER_HOUR)).alias("max_hrs"),
        q.alias("__q"),
    ).select(
        "experiment_id",
        "credited",
        "max_hrs",
        (F.col("__q")[0] / F.lit(MICROS_PER_HOUR)).alias("q25_hrs"),
        (F.col("__q")[1] / F.lit(MICROS_PER_HOUR)).alias("median_hrs"),
        (F.col("__q")[2] / F.lit(MICROS_PER_HOUR)).alias("q75_hrs"),
    )


# ----------------------------------------------------------- equivalent SQL


_HOURS = "date_diff('microsecond', arm_time, reward_time) / 3.6e9"

REWARD_DELAYS_SQL = (
    _WITH + f"SELECT experiment, assignment_id, reward_value_id, {_HOURS} AS hours FROM dataset "
    "WHERE reward_time IS NOT NULL"
)

REWARD_LATENCY_SQL = _WITH + f"""SELECT i.experiment_id, count(d.h) AS credited, max(d.h) AS max_diff_hrs,
  avg(d.h) AS mean_diff_hrs, quantile_cont(d.h, 0.25) AS q25_diff_hrs, quantile_cont(d.h, 0.75) AS q75_diff_hrs
FROM inferred i LEFT JOIN (SELECT experiment_id, {_HOURS} AS h FROM credited WHERE reward_time IS NOT NULL) d
  ON d.experiment_id = i.experiment_id
GROUP BY i.experiment_id"""

REWARD_LATENCY_REPORT_SQL = _WITH + f"""SELECT n.experiment, max(d.h) AS max_diff_hrs, avg(d.h) AS mean_diff_hrs,
  quantile_cont(d.h, 0.25) AS q25_diff_hrs, quantile_cont(d.h, 0.75) AS q75_diff_hrs
FROM names n LEFT JOIN (SELECT experiment, {_HOURS} AS h FROM dataset WHERE reward_time IS NOT NULL) d
  ON d.experiment = n.experiment
GROUP BY n.experiment"""

REWARD_LATENCY_BY_ARM_SQL = _WITH + f"""SELECT experiment_id, version_id, count(*) AS credited, max(h) AS max_hrs,
  avg(h) AS mean_hrs, quantile_cont(h, 0.5) AS median_hrs
FROM (SELECT experiment_id, version_id, {_HOURS} AS h FROM credited WHERE reward_time IS NOT NULL)
GROUP BY experiment_id, version_id"""
