"""How many learners come back in the weeks after their first assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.functions.expressions import day_of
from armlog.model import ExperimentLog
from armlog.plans import roles
from armlog.plans.roles import ROLE_CTES_SQL

WEEK = 7 * 24 * 3600 * 1_000_000  # microseconds


def retention_by_first_arm(log: ExperimentLog) -> DataFrame:
    """Per experiment, first arm and week after entry: learners observed in it, and those who return.

    A learner enters an experiment with the earliest assignment there, and returns in a week
    if anything of theirs is logged in it, in any experiment.  Only learners whose week ends
    within the log count as observed; weeks in which none of them returns have no row.

    A day holds one border between two weeks of a learner at most, so the first and last
    time of each learner's days say all about the weeks; the log is reduced to these first.
    """
    known = log.observations.where("timestamp is not null")
    days = known.where("learner_id is not null").groupBy("learner_id", day_of("timestamp").alias("day"))
    days = days.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    end = known.agg(F.max("timestamp")).first()[0]

    first = F.min(F.struct("arm_time", "assignment_id", "version_id")).alias("first")
    placed = roles.assignments(log).where("experiment_id is not null and learner_id is not null and arm_time is not null")
    entries = placed.groupBy("experiment_id", "learner_id").agg(first)
    week = lambda time: F.expr(f"timestampdiff(MICROSECOND, entry, {time}) div {WEEK}")
    entries = entries.select("experiment_id", "learner_id", F.col("first.version_id").alias("first_arm"), F.col("first.arm_time").alias("entry"))
    entries = entries.withColumn("end", F.lit(end).cast("timestamp_ntz")).withColumn("weeks", week("end")).drop("end")

    arm = ["experiment_id", "first_arm"]
    lengths = entries.where("weeks > 1").groupBy(*arm, "weeks").agg(F.count("*").alias("n"))
    lengths = lengths.select(*arm, "n", F.explode(F.expr("sequence(1L, weeks - 1)")).alias("week"))
    observed = lengths.groupBy(*arm, "week").agg(F.sum("n").alias("observed"))

    seen = days.join(entries, "learner_id").where("last >= entry")
    seen = seen.select(*arm, "learner_id", "weeks", F.explode(F.array(week("greatest(first, entry)"), week("last"))).alias("week"))
    back = seen.where("week >= 1 and week < weeks").distinct().groupBy(*arm, "week").agg(F.count("*").alias("returned"))
    same = [observed[c].eqNullSafe(back[c]) for c in (*arm, "week")]
    found = back.join(observed, same).select(*[back[c] for c in (*arm, "week")], "observed", "returned")
    return found.withColumn("share", F.col("returned") / F.col("observed"))


RETENTION_BY_FIRST_ARM_SQL = "WITH " + ROLE_CTES_SQL + """,
entries AS (
  SELECT experiment_id, learner_id, arg_min(struct_pack(v := version_id), (arm_time, assignment_id)).v AS first_arm,
         min(arm_time) AS entry
  FROM assignments WHERE experiment_id IS NOT NULL AND learner_id IS NOT NULL AND arm_time IS NOT NULL
  GROUP BY experiment_id, learner_id),
weeks AS (
  SELECT *, entry + to_days(CAST(7 * week AS INTEGER)) AS starts, entry + to_days(CAST(7 * week + 7 AS INTEGER)) AS ends
  FROM entries, range(1, 60) t(week)),
observed AS (SELECT * FROM weeks WHERE ends <= (SELECT max(timestamp) FROM obs)),
back AS (
  SELECT DISTINCT w.experiment_id, w.learner_id, w.week FROM observed w
  JOIN obs o ON o.learner_id = w.learner_id AND o.timestamp >= w.starts AND o.timestamp < w.ends)
SELECT o.experiment_id, o.first_arm, o.week, count(*) AS observed, count(b.week) AS returned,
       count(b.week) / count(*) AS share
FROM observed o LEFT JOIN back b USING (experiment_id, learner_id, week)
GROUP BY o.experiment_id, o.first_arm, o.week HAVING count(b.week) > 0"""
