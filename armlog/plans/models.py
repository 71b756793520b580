"""Per-experiment reward models from sufficient statistics.

Each experiment has its own features: one indicator per arm (version id),
then for each context variable its standardised value (0 when missing) and a
missing indicator.  The feature layout is small metadata (arms and variables per
experiment) and is broadcast.  Rows are turned into feature arrays with
built-in array functions; each task folds its rows into per-experiment
cross-product matrices with NumPy (``mapInPandas``), the partial matrices are
summed per experiment (one small group per experiment, as many rows as there
were tasks) and solved there.  No experiment's rows are ever gathered in one
place.

* Least squares: X'X and X'y, solved with a pseudo-inverse.
* Logistic regression: Newton-Raphson (IRLS) with a small ridge penalty, one
  pass over the rows per iteration, coefficients broadcast between passes, until
  they stand still.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlog.functions.expressions import usable_value
from armlog.session import broadcast_bounded, reliable_checkpoint

HELD_OUT_SALT = "armlog-held-out"


def training_rows(parts) -> DataFrame:
    """Requested dataset rows with a credited usable reward, with arm and contexts."""
    ds = parts.dataset().select("experiment", "assignment_id", "reward", "contexts")
    arm = parts.base.select("assignment_id", "version_id")
    return ds.join(arm, "assignment_id").where(usable_value("reward") & F.col("reward").isNotNull())


def feature_layout(rows: DataFrame) -> DataFrame:
    """Per experiment: sorted arms (NULL version is an arm of its own) and context variables.

    A variable comes with its mean and spread.  The arms sum to one, so standardised
    values span the same models as plain ones, and large values don't swamp the others.
    """
    arms = rows.groupBy("experiment").agg(
        F.sort_array(F.collect_set(F.coalesce(F.col("version_id"), F.lit(-1)))).alias("arms")
    )
    variables = (
        rows.select("experiment", F.explode("contexts").alias("c"))
        .groupBy("experiment", "c.variable_id")
        .agg(F.avg("c.value").alias("mean"), F.stddev_pop("c.value").alias("spread"))
        .withColumn("spread", F.when(F.col("spread") > 0, F.col("spread")).otherwise(1.0))
        .groupBy("experiment")
        .agg(F.sort_array(F.collect_list(F.struct("variable_id", "mean", "spread"))).alias("vars"))
    )
    return arms.join(variables, "experiment", "left").withColumn(
        "vars", F.coalesce(F.col("vars"), F.array().cast("array<struct<variable_id:bigint,mean:double,spread:double>>"))
    )


def with_features(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Add the feature array ``x`` of every row, in its experiment's layout."""
    j = rows.join(broadcast_bounded(layout), "experiment")
    arm = F.coalesce(F.col("version_id"), F.lit(-1))
    ind = F.transform("arms", lambda a: F.when(a == arm, F.lit(1.0)).otherwise(F.lit(0.0)))

    def value_of(v):
        return F.get(F.filter("contexts", lambda c: c["variable_id"] == v["variable_id"]), 0)["value"]

    vals = F.transform("vars", lambda v: F.coalesce((value_of(v) - v["mean"]) / v["spread"], F.lit(0.0)))
    miss = F.transform("vars", lambda v: F.when(value_of(v).isNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
    return j.withColumn("x", F.concat(ind, vals, miss))


_STATS_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("xtx", T.ArrayType(T.DoubleType())),
        T.StructField("xty", T.ArrayType(T.DoubleType())),
    ]
)


def _fold_partitions(batches, weights_fn):
    acc: dict = {}
    for pdf in batches:
        for exp, g in pdf.groupby("experiment", sort=False):
            x = np.vstack(g["x"].to_numpy())
            y = g["reward"].to_numpy(dtype="float64")
            w, z = weights_fn(exp, x, y, g)
            xtx = (x * w[:, None]).T @ x
            xty = x.T @ (w * z)
            if exp in acc:
                n0, a0, b0 = acc[exp]
                acc[exp] = (n0 + len(g), a0 + xtx, b0 + xty)
            else:
                acc[exp] = (len(g), xtx, xty)
    if acc:
        yield pd.DataFrame(
            {
                "experiment": list(acc),
                "n": [v[0] for v in acc.values()],
                "xtx": [v[1].ravel() for v in acc.values()],
                "xty": [v[2] for v in acc.values()],
            }
        )


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    k = len(pdf["xty"].iloc[0])
    xtx = np.sum(np.stack([np.asarray(a).reshape(k, k) for a in pdf["xtx"]]), axis=0)
    xty = np.sum(np.stack([np.asarray(b) for b in pdf["xty"]]), axis=0)
    vals, vecs = np.linalg.eigh(xtx)
    cutoff = max(vals.max(), 0.0) * 1e-12
    inv = np.where(vals > cutoff, 1.0 / np.where(vals > cutoff, vals, 1.0), 0.0)
    beta = vecs @ (inv * (vecs.T @ xty))
    return pd.DataFrame({"experiment": [pdf["experiment"].iloc[0]], "beta": [beta]})


_BETA_SCHEMA = T.StructType([T.StructField("experiment", T.StringType()), T.StructField("beta", T.ArrayType(T.DoubleType()))])


def cross_products(feats: DataFrame) -> DataFrame:
    """X'X and X'y of each experiment's rows, in a few parts to be summed."""
    plain = lambda exp, x, y, g: (np.ones(len(y)), y)
    return feats.select("experiment", "x", "reward").mapInPandas(lambda it: _fold_partitions(it, plain), _STATS_SCHEMA)


def _dot(x: str, beta: str) -> F.Column:
    return F.aggregate(F.zip_with(x, beta, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def reward_model_per_experiment(parts, min_rows: int = 1) -> DataFrame:
    """Ordinary least squares of the credited reward per experiment; one prediction per training row."""
    rows = training_rows(parts)
    feats = reliable_checkpoint(with_features(rows, feature_layout(rows)))
    beta = broadcast_bounded(cross_products(feats).groupBy("experiment").applyInPandas(_solve, _BETA_SCHEMA))
    return feats.join(beta, "experiment").select(
        "experiment", "assignment_id", "reward", _dot("x", "beta").alias("predicted")
    )


def _logistic(train: DataFrame, ridges: DataFrame, most_steps: int, tolerance: float) -> DataFrame:
    """(experiment, beta, converged): weighted least squares repeated until no coefficient moves.

    ``ridges`` has each experiment's penalty.  The first feature, the intercept, only has a
    slight one, so that it stays finite where all rewards are equal.
    """

    def weights(exp, x, y, g):
        b = g["beta"].iloc[0]
        eta = x @ np.asarray(b) if b is not None else np.zeros(len(y))
        p = 1.0 / (1.0 + np.exp(-np.clip(eta, -30, 30)))
        w = np.clip(p * (1 - p), 1e-6, None)
        return w, eta + (y - p) / w

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        k = len(pdf["xty"].iloc[0])
        penalty = np.diag([0.1] + [pdf["ridge"].iloc[0]] * (k - 1))
        xtx = np.sum(np.stack([np.asarray(a).reshape(k, k) for a in pdf["xtx"]]), axis=0) + penalty
        xty = np.sum(np.stack([np.asarray(b) for b in pdf["xty"]]), axis=0)
        return pd.DataFrame({"experiment": [pdf["experiment"].iloc[0]], "beta": [np.linalg.solve(xtx, xty)]})

    beta = None
    for _ in range(most_steps):
        if beta is None:
            current = train.withColumn("beta", F.lit(None).cast("array<double>"))
        else:
            current = train.join(beta, "experiment", "left")
        stats = current.select("experiment", "x", "reward", "beta").mapInPandas(
            lambda it: _fold_partitions(it, weights), _STATS_SCHEMA
        )
        solved = stats.join(ridges, "experiment").groupBy("experiment").applyInPandas(solve, _BETA_SCHEMA)
        moved = F.lit(None).cast("double")
        if beta is not None:
            solved = solved.join(beta.select("experiment", F.col("beta").alias("last")), "experiment")
            moved = F.array_max(F.zip_with("beta", "last", lambda a, b: F.abs(a - b)))
        still = F.coalesce(moved <= tolerance, F.lit(False))
        beta = broadcast_bounded(solved.select("experiment", "beta", still.alias("converged")))
        if beta.where(~F.col("converged")).isEmpty():
            break
    return beta


def _probability() -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_dot("x", "beta")))


def contextual_reward_classifier(
    parts,
    most_steps: int = 40,
    tolerance: float = 1e-3,
    ridges: tuple[float, ...] = (1.0, 10.0, 100.0),
    held_out: float = 0.2,
) -> DataFrame:
    """Per-experiment logistic regression of a 0/1 reward on arm and contexts.

    Only experiments whose usable credited rewards are all 0 or 1 are used.
    Rows are split by a hash of the assignment id; the model is fitted on the
    training part and every row gets its probability, 0/1 prediction and split.
    Each experiment takes the penalty of ``ridges`` that does best on a quarter of its
    training rows when fitted on the others.  Steps end when no coefficient moves by more
    than ``tolerance``; ``converged`` is false for an experiment that still moved after
    ``most_steps``.
    """
    rows = training_rows(parts)
    binary = rows.groupBy("experiment").agg(F.count(F.when(~F.col("reward").isin(0.0, 1.0), F.lit(1))).alias("bad"))
    rows = rows.join(binary.where(F.col("bad") == 0).select("experiment"), "experiment", "left_semi")
    feats = with_features(rows, feature_layout(rows)).withColumn("x", F.concat(F.array(F.lit(1.0)), "x"))
    # Every step reads the features again; without the checkpoint it would also match contexts again.
    feats = reliable_checkpoint(feats)
    share = lambda salt: F.pmod(F.xxhash64(F.lit(salt), F.col("assignment_id")), F.lit(1000)) / F.lit(1000.0)
    feats = feats.withColumn("held_out", share(HELD_OUT_SALT) < F.lit(held_out))
    train = feats.where(~F.col("held_out")).select("experiment", "x", "reward", (share("validation") < 0.25).alias("tests"))

    # All penalties are tried at once, as models of their own.
    tried = F.explode(F.array(*[F.struct(F.lit(float(r)).alias("ridge"), F.lit(str(i)).alias("k")) for i, r in enumerate(ridges)]))
    trial = train.select("*", tried.alias("t")).select("tests", "x", "reward", "t.ridge", "experiment", F.concat("t.k", F.lit(":"), "experiment").alias("model"))
    models = trial.select("model", "experiment", "ridge").distinct()
    fitted = _logistic(
        trial.where(~F.col("tests")).drop("experiment").withColumnRenamed("model", "experiment"),
        broadcast_bounded(models.select(F.col("model").alias("experiment"), "ridge")),
        5,  # near enough to compare penalties
        tolerance,
    )
    p = F.greatest(F.least(_probability(), F.lit(1 - 1e-9)), F.lit(1e-9))
    loss = F.avg(-F.log(F.when(F.col("reward") == 1, p).otherwise(1 - p)))
    tested = trial.where("tests").join(fitted.withColumnRenamed("experiment", "model"), "model")
    scores = tested.groupBy("experiment", "ridge").agg(loss.alias("loss")).groupBy("experiment").agg(F.min_by("ridge", "loss").alias("ridge"))
    # An experiment too small to be tested takes the strongest penalty.
    best = models.select("experiment").distinct().join(scores, "experiment", "left").fillna(float(max(ridges)), ["ridge"])

    scored = feats.join(_logistic(train, broadcast_bounded(best), most_steps, tolerance), "experiment")
    return scored.select(
        "experiment",
        "assignment_id",
        "reward",
        _probability().alias("probability"),
        (_probability() >= F.lit(0.5)).cast("double").alias("predicted"),
        "held_out",
        "converged",
    )
