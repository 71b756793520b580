"""Arm effects adjusted for what was known of learners before their assignment."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armlog.plans import models
from armlog.plans.propensities import rewarded
from armlog.session import broadcast_bounded, reliable_checkpoint

_FIT = "experiment string, beta array<double>, weights array<array<double>>"


def _contrasts(stats: pd.DataFrame) -> pd.DataFrame:
    """Coefficients, and per arm after the first the weights that turn scores into its effect's error.

    An arm whose difference from the first the data don't determine has no weights.
    """
    k = len(stats["xty"].iloc[0])
    xtx = sum(np.asarray(a).reshape(k, k) for a in stats["xtx"])
    size = np.sqrt(np.diag(xtx))
    scale = np.where(size > 0, 1 / np.where(size > 0, size, 1), 0)
    values, vectors = np.linalg.eigh(xtx * scale[:, None] * scale)
    kept = values > values.max() * 1e-10
    vectors, values = vectors[:, kept], values[kept]
    beta = scale * (vectors @ (vectors.T @ (scale * sum(np.asarray(b) for b in stats["xty"])) / values))
    weights = []
    for arm in range(1, stats["n_arms"].iloc[0]):
        wanted = np.zeros(k)
        wanted[[0, arm]] = -scale[0], scale[arm]
        part = vectors.T @ wanted
        determined = np.linalg.norm(vectors @ part - wanted) <= 1e-6 * np.linalg.norm(wanted)
        weights.append(scale * (vectors @ (part / values)) if determined else None)
    return pd.DataFrame({"experiment": [stats["experiment"].iloc[0]], "beta": [beta], "weights": [weights]})


def _dot(x: Column, y: Column) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)


def adjusted_arm_effects(credited: DataFrame, before: DataFrame, least: int = 30) -> DataFrame:
    """How much each arm changes the reward against the experiment's arm with the lowest id.

    A least-squares fit of the reward on the arm and on all contexts in ``before``, the
    snapshots as of the assignment: each variable's value, 0 where it is missing, and whether
    it is.  Errors allow for learners with several assignments.  Effect and error are NULL
    where an arm has fewer than ``least`` rewards or the fit doesn't determine the effect.
    """
    context = F.struct("variable_id", F.col("context_value").alias("value"))
    known = before.where("variable_id is not null").groupBy("assignment_id").agg(F.collect_list(context).alias("contexts"))
    rows = credited.where(rewarded()).where("experiment_id is not null and version_id is not null")
    rows = rows.select("assignment_id", F.col("experiment_id").cast("string").alias("experiment"), "learner_id", "version_id", "reward")
    none = F.array().cast("array<struct<variable_id:bigint,value:double>>")
    rows = reliable_checkpoint(rows.join(known, "assignment_id", "left").withColumn("contexts", F.coalesce("contexts", none)))

    layout = reliable_checkpoint(models.feature_layout(rows))
    features = reliable_checkpoint(models.with_features(rows, layout).select("experiment", "learner_id", "reward", "x"))
    stats = models.cross_products(features).join(layout.select("experiment", F.size("arms").alias("n_arms")), "experiment")
    fit = reliable_checkpoint(stats.groupBy("experiment").applyInPandas(_contrasts, _FIT))

    # An effect's error is the sum over learners of the squared sum of their rows' shares in it.
    rest = F.col("reward") - _dot(F.col("x"), F.col("beta"))
    shares = features.join(broadcast_bounded(fit), "experiment").select(
        "experiment", "learner_id", "x", rest.alias("rest"), F.posexplode("weights").alias("arm", "weight")
    )
    shares = shares.groupBy("experiment", "arm", "learner_id").agg(F.sum(_dot(F.col("x"), F.col("weight")) * F.col("rest")).alias("share"))
    errors = shares.groupBy("experiment", "arm").agg(F.sqrt(F.sum(F.col("share") * F.col("share"))).alias("std_error"))

    counts = rows.groupBy("experiment", "version_id").agg(F.count("*").alias("outcomes"))
    arms = layout.join(fit, "experiment").select("experiment", F.col("arms")[0].alias("control_version_id"), "beta", F.posexplode("arms").alias("at", "version_id"))
    arms = arms.where("at > 0").withColumn("arm", F.col("at") - 1).join(errors, ["experiment", "arm"], "left").join(counts, ["experiment", "version_id"])
    control = counts.select("experiment", F.col("version_id").alias("control_version_id"), F.col("outcomes").alias("control_outcomes"))
    arms = arms.join(control, ["experiment", "control_version_id"])
    enough = (F.least("outcomes", "control_outcomes") >= least) & F.col("std_error").isNotNull()
    return arms.select(
        F.col("experiment").cast("long").alias("experiment_id"),
        "version_id",
        "control_version_id",
        "outcomes",
        F.when(enough, F.col("beta")[F.col("at")] - F.col("beta")[0]).alias("effect"),
        F.when(enough, F.col("std_error")).alias("std_error"),
    )
