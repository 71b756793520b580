"""Learn from logged choices which arm suits which learner.

The rule of an experiment looks at one context variable, cuts its values into segments and
names an arm for each.  Segments are compared by rewards weighted with ``1/p`` (see
``propensities``), so the arms that past policies preferred have no advantage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armlog.plans.propensities import USABLE, rewarded, with_propensity
from armlog.session import broadcast_bounded, reliable_checkpoint

# Segments of a variable: no value known, a value filled in by default, else a range of values.
UNKNOWN, IMPUTED = -2, -1
_RULE = (
    "experiment_id long, variable_id long, bounds array<double>, arms map<int,long>, default_version_id long, value double"
)


@dataclass
class Policy:
    """``rule`` has a row per experiment; ``choices`` and ``report`` show it on the log."""

    rule: DataFrame
    choices: DataFrame
    report: DataFrame


def _segment(bounds: Column, value: Column, imputed: Column) -> Column:
    """The segment of a context value; a NULL value is unknown."""
    above = F.size(F.filter(bounds, lambda x: x < value))
    return F.when(value.isNull(), UNKNOWN).when(imputed, IMPUTED).otherwise(above)


def best_arms(cells: pd.DataFrame, fallback: int, least_rows: int) -> tuple[dict[int, int], float]:
    """The arm of each segment that makes the weighted mean reward of all chosen rows greatest.

    ``cells`` has ``segment, version_id, n, s, w``: rows, weighted rewards and weights.  An
    arm is chosen where it has ``least_rows`` rows; ``fallback`` may be chosen anywhere.  A
    mean is s/w over the chosen cells; choosing the greatest ``s - mean * w`` everywhere
    never lowers it, and leaves it as it is only at its maximum.
    """
    one = cells[cells["version_id"] == fallback]
    mean = one["s"].sum() / one["w"].sum() if len(one) else -np.inf
    chosen = dict.fromkeys(cells["segment"], fallback)
    allowed = cells[(cells["n"] >= least_rows) | (cells["version_id"] == fallback)]
    while len(one):
        gain = allowed["s"] - mean * allowed["w"]
        best = allowed.loc[gain.groupby(allowed["segment"]).idxmax()]
        # Without rows of its own in a segment, the fallback adds nothing there.
        best = best[(gain[best.index] >= 0) | best["segment"].isin(one["segment"])]
        new = best["s"].sum() / best["w"].sum()
        if not new > mean + 1e-12 * abs(mean):
            break
        mean = new
        chosen = dict.fromkeys(cells["segment"], fallback) | dict(zip(best["segment"], best["version_id"], strict=True))
    return {int(k): int(v) for k, v in chosen.items()}, float(mean)


def _learn_one(found: pd.DataFrame, enough: int, least_rows: int) -> pd.DataFrame:
    """The rule of one experiment from the cells of its variables; a NULL variable holds all rows."""
    total = found[found["variable_id"].isna()]
    known = total[total["n"] > 0]
    frequent = known[known["n"] >= enough]
    if len(frequent):
        fallback = frequent.loc[(frequent["s"] / frequent["w"]).idxmax(), "version_id"]
    else:
        fallback = total.sort_values(["n", "assigned", "version_id"], ascending=[False, False, True])["version_id"].iloc[0]
    _, mean = best_arms(known.assign(segment=UNKNOWN), fallback, enough)
    best = (mean, None, [], {})
    for variable, cells in found[found["variable_id"].notna()].groupby("variable_id"):
        # Rows without a value of the variable are what the others leave.
        numbers = ["n", "s", "w"]
        rest = known.set_index("version_id")[numbers].sub(cells.groupby("version_id")[numbers].sum(), fill_value=0)
        rest = rest[rest["n"] > 0].reset_index().assign(segment=UNKNOWN)
        cells = pd.concat([cells[["segment", "version_id", *numbers]], rest]).groupby(["segment", "version_id"], as_index=False).sum()
        arms, mean = best_arms(cells, fallback, least_rows)
        if mean > best[0]:
            best = (mean, variable, found.loc[found["variable_id"] == variable, "bounds"].iloc[0], arms)
    mean, variable, bounds, arms = best
    row = (found["experiment_id"].iloc[0], variable, list(bounds), list(arms.items()), fallback, mean if np.isfinite(mean) else None)
    out = pd.DataFrame([row], columns=["experiment_id", "variable_id", "bounds", "arms", "default_version_id", "value"])
    return out.assign(variable_id=out["variable_id"].astype("Int64"), arms=[dict(row[3])])


def choose_arms(rule: DataFrame, assignments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(assignment_id, chosen_version_id): what the stored rule picks, for new learners too.

    ``assignments`` has ``assignment_id`` and ``experiment_id``; ``snapshots`` what was known
    of contexts before: ``assignment_id, variable_id, context_value, context_imputed``.
    """
    rows = assignments.select("assignment_id", "experiment_id").join(broadcast_bounded(rule), "experiment_id")
    seen = snapshots.select("assignment_id", "variable_id", "context_value", "context_imputed")
    rows = rows.join(seen, ["assignment_id", "variable_id"], "left")
    arm = F.col("arms")[_segment(F.col("bounds"), F.col("context_value"), F.coalesce("context_imputed", F.lit(False)))]
    return rows.select("assignment_id", F.coalesce(arm, "default_version_id").alias("chosen_version_id"))


def learn_assignment_policy(
    credited: DataFrame,
    snapshots: DataFrame,
    propensities: DataFrame,
    out_dir: str,
    *,
    ranges: int = 4,
    enough: int = 100,
    least_rows: int = 20,
) -> Policy:
    """Learn a rule per experiment, store it under ``out_dir`` and value it on held-out learners.

    A quarter of the learners is held out.  On the others' rows the rule is at least as good
    as every single arm with ``enough`` rows.  ``snapshots`` must only hold contexts known
    before the assignment.  The report has the mean weighted reward of the rule (a NULL
    ``version_id``) and of every arm, on training and on held-out rows.
    """
    held_out = F.coalesce(F.pmod(F.xxhash64("learner_id"), F.lit(4)) == 0, F.lit(False))
    rows = with_propensity(credited, propensities)
    weight = F.when(F.expr(USABLE) & rewarded(), 1 / F.col("p"))
    rows = rows.select("assignment_id", "experiment_id", "version_id", "reward", held_out.alias("held_out"), weight.alias("w"))
    rows = reliable_checkpoint(rows)
    training = rows.where("not held_out and w is not null and version_id is not null")

    totals = (F.count("w").alias("n"), F.sum(F.col("reward") * F.col("w")).alias("s"), F.sum("w").alias("w"))
    seen = training.join(snapshots.where("context_value is not null"), "assignment_id")
    cuts = [k / ranges for k in range(1, ranges)]
    quantiles = F.percentile_approx(F.when(~F.col("context_imputed"), F.col("context_value")), cuts)
    bounds = seen.groupBy("experiment_id", "variable_id").agg(F.coalesce(F.array_distinct(quantiles), F.array().cast("array<double>")).alias("bounds"))
    segment = _segment(F.col("bounds"), F.col("context_value"), F.col("context_imputed")).alias("segment")
    variable = ["experiment_id", "variable_id"]
    cells = seen.join(broadcast_bounded(bounds), variable).groupBy(*variable, "version_id", segment, "bounds").agg(*totals)
    cells = cells.select(*variable, "version_id", "segment", "bounds", "n", "s", "w", F.lit(0).cast("long").alias("assigned"))

    learns = ~F.col("held_out") & F.col("w").isNotNull()
    arms = rows.where("version_id is not null").withColumn("w", F.when(learns, F.col("w"))).groupBy("experiment_id", "version_id")
    arms = arms.agg(*totals, F.count("*").alias("assigned")).select(
        "experiment_id",
        F.lit(None).cast("long").alias("variable_id"),
        "version_id",
        F.lit(None).cast("int").alias("segment"),
        F.lit(None).cast("array<double>").alias("bounds"),
        "n",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("s", "w")],
        "assigned",
    )
    # One experiment's group is small: a row per variable, segment and arm.
    learned = cells.union(arms).groupBy("experiment_id").applyInPandas(lambda x: _learn_one(x, enough, least_rows), _RULE)
    learned.write.mode("overwrite").parquet(f"{out_dir}/rule")
    rule = rows.sparkSession.read.schema(_RULE).parquet(f"{out_dir}/rule")

    chosen = rows.join(choose_arms(rule, rows, snapshots), "assignment_id")
    value = lambda held: (
        F.sum(F.when(F.col("held_out") == held, F.col("reward") * F.col("w"))) / F.sum(F.when(F.col("held_out") == held, F.col("w")))
    )
    both = (value(False).alias("training_value"), value(True).alias("held_out_value"), F.count("w").alias("rows"))
    followed = chosen.where("version_id = chosen_version_id").groupBy("experiment_id").agg(*both)
    followed = followed.select("experiment_id", F.lit(None).cast("long").alias("version_id"), *followed.columns[1:])
    singles = rows.where("version_id is not null").groupBy("experiment_id", "version_id").agg(*both)
    followed.union(singles).write.mode("overwrite").parquet(f"{out_dir}/report")
    report = rows.sparkSession.read.parquet(f"{out_dir}/report")
    return Policy(rule, chosen.select("assignment_id", "experiment_id", "held_out", "chosen_version_id"), report)
