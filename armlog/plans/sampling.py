"""Learner-level sampling: reproducible learner samples and the learner bootstrap.

Both draw per learner from a hash of the learner id, so a rerun on the same
input makes the same draws and no random state has to be shared between
tasks.  The bootstrap is a Poisson bootstrap: every replicate weighs each
learner by an independent Poisson(1) count, which resamples learners without
gathering any group in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armlog.functions.expressions import usable_value

SAMPLE_SALT = "armlog-learner-sample"
BOOTSTRAP_SALT = "armlog-bootstrap"


def _unit_hash(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the columns."""
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def learner_sample(dataset: DataFrame, fraction: float = 0.10) -> DataFrame:
    """Every dataset row of a hash-chosen ``fraction`` of learners; NULL learners are dropped."""
    keep = _unit_hash(F.lit(SAMPLE_SALT), F.col("learner_id")) < F.lit(fraction)
    return dataset.where(F.col("learner_id").isNotNull() & keep)


def _poisson_one(u: Column, max_k: int = 12) -> Column:
    """Inverse CDF of Poisson(1) at a uniform ``u``."""
    expr = F.lit(max_k)
    cdf = []
    total = 0.0
    for k in range(max_k):
        total += math.exp(-1.0) / math.factorial(k)
        cdf.append(total)
    for k in reversed(range(max_k)):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


def bootstrap_arm_means(credited: DataFrame, replicates: int = 200, level: float = 0.95) -> DataFrame:
    """Per (experiment_id, version_id): mean credited reward and a percentile bootstrap interval.

    Learners are pre-aggregated per arm (sum and count of usable credited
    rewards) before the replicates are drawn, so a learner with very many
    rows is one row per arm.
    """
    values = credited.where(F.col("credited") & usable_value("reward") & F.col("version_id").isNotNull())
    per_learner = values.groupBy("experiment_id", "version_id", "learner_id").agg(
        F.sum("reward").alias("s"), F.count(F.lit(1)).alias("n")
    )
    draws = per_learner.withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    # NULL learners are one unit each side of the hash: they are resampled as a group.
    w = _poisson_one(_unit_hash(F.lit(BOOTSTRAP_SALT), F.col("learner_id"), F.col("b")))
    reps = (
        draws.withColumn("w", w)
        .groupBy("experiment_id", "version_id", "b")
        # A replicate that draws none of the arm's learners has no mean.
        .agg(F.try_divide(F.sum(F.col("w") * F.col("s")), F.sum(F.col("w") * F.col("n"))).alias("m"))
    )
    alpha = (1.0 - level) / 2.0
    ci = reps.groupBy("experiment_id", "version_id").agg(
        F.percentile("m", alpha).alias("ci_lower"),
        F.percentile("m", 1.0 - alpha).alias("ci_upper"),
        F.count("m").alias("replicates"),
    )
    point = per_learner.groupBy("experiment_id", "version_id").agg(
        (F.sum("s") / F.sum("n")).alias("mean_reward"),
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("learners"),
    )
    return point.join(ci, ["experiment_id", "version_id"], "left").select(
        "experiment_id", "version_id", "n", "learners", "mean_reward", "ci_lower", "ci_upper", "replicates"
    )
