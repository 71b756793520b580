"""Maintained tables over a log that arrives in batches or as a stream.

Every table here equals its batch job computed over all rows received so
far.  Rows may arrive in any order and any batching, with copies and late
rows; see ``engine`` for how revisions are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlog.functions.expressions import day_of
from armlog.model import OBSERVATIONS_SCHEMA, ExperimentLog, distinct_rows
from armlog.plans import contexts, datasets, quality, roles
from armlog.streaming.engine import BucketedTable, hash_bucket, path_exists, run_stream

DEFAULT_BUCKETS = 64


def _candidate_counts(log: ExperimentLog):
    def counts_of(new_rows: DataFrame) -> DataFrame:
        return roles.reward_candidate_counts(log.with_observations(new_rows))

    return counts_of


def _plan_of(log: ExperimentLog):
    def plan_of(counts: DataFrame) -> DataFrame:
        return roles.infer_reward_variable(log, counts=counts).select(
            "experiment_id", F.col("variable_id").alias("reward_variable_id"), "reward_name"
        )

    return plan_of


def _table(log: ExperimentLog, state_dir: str, bucket, compute) -> BucketedTable:
    return BucketedTable(state_dir, bucket, compute, _candidate_counts(log), _plan_of(log))


def dataset_table(log: ExperimentLog, state_dir: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """The requested experiments' datasets, kept current by experiment and learner."""

    def compute(rows: DataFrame, rewards: DataFrame) -> DataFrame:
        plan = roles.experiment_plan(log, rewards=rewards)
        ok = plan.where(F.col("status") == "ok").select("experiment", "experiment_id", "reward_variable_id", "reward_name")
        return datasets.build(log.with_observations(rows), ok).dataset()

    return _table(log, state_dir, hash_bucket("experiment_id", "learner_id", buckets=buckets), compute)


def first_reward_table(log: ExperimentLog, state_dir: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """Every assignment's first later reward with last-touch credit."""

    def compute(rows: DataFrame, rewards: DataFrame) -> DataFrame:
        parts = datasets.build(log.with_observations(rows), rewards)
        return parts.credited.select(
            "assignment_id", "experiment_id", "learner_id", "arm_time", "reward_value_id", "reward", "reward_time",
            "anchor_time", "credited",
        )

    return _table(log, state_dir, hash_bucket("experiment_id", "learner_id", buckets=buckets), compute)


def context_state_table(log: ExperimentLog, state_dir: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """The latest value of every context variable per learner and experiment.

    A late row with an older time does not replace a newer value: the state
    is recomputed from all rows of the learner, newest time (then id) winning.
    """

    def compute(rows: DataFrame, rewards: DataFrame) -> DataFrame:
        return contexts.current_context_state(log.with_observations(rows), rewards)

    return _table(log, state_dir, hash_bucket("experiment_id", "learner_id", buckets=buckets), compute)


def daily_volume_table(log: ExperimentLog, state_dir: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """Daily rows and learners per experiment and role; copies counted once."""

    def bucket(df: DataFrame):
        day = F.col("day") if "day" in df.columns else day_of("timestamp")
        return F.pmod(F.xxhash64(F.col("experiment_id"), day), F.lit(buckets)).cast("int")

    def compute(rows: DataFrame, rewards: DataFrame) -> DataFrame:
        return quality.daily_log_volume(log.with_observations(rows), rewards)

    return _table(log, state_dir, bucket, compute)


# ---------------------------------------------------------------- quarantine


ID_BLOCK = 1 << 26


def quarantine_batch(log: ExperimentLog, state_dir: str, batch: DataFrame, batch_id: int, id_block: int = ID_BLOCK) -> None:
    """Validate one batch and append its new ids to the clean or the quarantine table.

    Ids seen in earlier batches are dropped (they were written then), so each
    id is written once across batches and restarts; a replayed batch id is skipped.
    """
    spark = batch.sparkSession
    marker = f"{state_dir}/batches/batch_id={int(batch_id)}"
    if path_exists(spark, marker):
        return
    # Ids rise with insertion order, so a batch touches few blocks of ids and
    # only those blocks of the seen ids are read.
    block = F.floor(F.col("id") / F.lit(id_block)).cast("long")
    rows = distinct_rows(batch).withColumn("block", block)
    seen_path = f"{state_dir}/ids"
    if path_exists(spark, seen_path):
        touched = [r["block"] for r in rows.select("block").distinct().collect()]
        seen = (
            spark.read.parquet(seen_path)
            .where(F.col("block").isin(touched) & (F.col("batch") != F.lit(int(batch_id))))
            .select("block", "id")
        )
        rows = rows.join(seen, ["block", "id"], "left_anti")
    rows = rows.drop("block")
    checked = quality.validate(log.with_observations(rows))
    checked.select("id", block.alias("block")).write.mode("overwrite").partitionBy("block").parquet(
        f"{seen_path}/batch={int(batch_id)}"
    )
    checked.where(~F.col("quarantined")).drop("reasons", "quarantined").write.mode("overwrite").parquet(
        f"{state_dir}/clean/batch={int(batch_id)}"
    )
    checked.where(F.col("quarantined")).write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={int(batch_id)}")
    spark.createDataFrame([(int(batch_id),)], "batch_id bigint").write.mode("overwrite").parquet(marker)


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """(id, experiment_id, reasons, quarantined) over everything written so far."""
    parts = []
    if path_exists(spark, f"{state_dir}/clean"):
        clean = spark.read.parquet(f"{state_dir}/clean").select(
            "id", "experiment_id", F.array().cast("array<string>").alias("reasons"), F.lit(False).alias("quarantined")
        )
        parts.append(clean)
    if path_exists(spark, f"{state_dir}/quarantine"):
        parts.append(spark.read.parquet(f"{state_dir}/quarantine").select("id", "experiment_id", "reasons", "quarantined"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------- streams


def log_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The log as a stream of Parquet files dropped into ``source_dir``."""
    return (
        spark.readStream.schema(OBSERVATIONS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def stream_into(table: BucketedTable, stream: DataFrame, checkpoint: str) -> None:
    """Process everything available in the stream into ``table`` and stop."""
    run_stream(stream, table, checkpoint, available_now=True)


def stream_quarantine(log: ExperimentLog, state_dir: str, stream: DataFrame, checkpoint: str) -> None:
    """Validate a log stream into the clean and quarantine tables."""
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: quarantine_batch(log, state_dir, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
