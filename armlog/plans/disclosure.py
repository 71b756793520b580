"""Give learners everything that is stored about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.model import ExperimentLog
from armlog.plans import datasets
from armlog.session import broadcast_bounded, reliable_checkpoint

RECORD = (
    "id long, learner_id long, experiment string, variable string, policy string, version_id long, value double, "
    "text string, timestamp timestamp_ntz, dataset string, in_history boolean"
)
# Microseconds are kept, and a missing value is told apart from an empty text.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def disclose_learner_records(log: ExperimentLog, learners: DataFrame, out_dir: str) -> DataFrame:
    """Write all log rows of ``learners`` (``learner_id``) as JSON lines, a folder for each learner.

    Ids are replaced by names.  ``dataset`` names the exported dataset that holds a row and
    ``in_history`` says whether the exported context history does.  Returns the records as
    read back from the files.  Rows without a learner belong to nobody and aren't disclosed.
    """
    wanted = broadcast_bounded(learners.select(F.col("learner_id").cast("long")).where("learner_id is not null").distinct())
    rows = log.observations.join(wanted, "learner_id", "left_semi").dropDuplicates(["id"])
    for column, table in (("experiment", log.experiments), ("variable", log.variables), ("policy", log.policies)):
        names = broadcast_bounded(table.select(F.col("id").alias(f"{column}_id"), F.col("name").alias(column)))
        rows = rows.join(names, f"{column}_id", "left")

    exported = reliable_checkpoint(datasets.all_experiments(log).dataset())
    used = exported.select(F.explode("contexts.name").alias("context_name"))
    history = datasets.context_history(log, used).join(wanted, "learner_id", "left_semi").select("id", F.lit(True).alias("in_history"))
    # A dataset row only holds log rows of its own learner.
    held = F.explode(F.concat(F.array("assignment_id", "reward_value_id"), F.col("contexts.value_id"))).alias("id")
    held = exported.join(wanted, "learner_id", "left_semi").select(held, F.col("experiment").alias("dataset"))
    held = held.where("id is not null").groupBy("id").agg(F.min("dataset").alias("dataset"))

    found = rows.join(held, "id", "left").join(history, "id", "left").withColumn("in_history", F.coalesce("in_history", F.lit(False)))
    columns = [c.split()[0] for c in RECORD.split(", ")]
    # Ranges of ids split a learner with very many rows over several files.
    found = found.select(columns).repartitionByRange("learner_id", "id")
    found.write.mode("overwrite").partitionBy("learner_id").options(**JSON_OPTIONS).json(out_dir)
    return log.spark.read.schema(RECORD).options(**JSON_OPTIONS).json(out_dir).select(columns)
