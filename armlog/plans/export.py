"""Export jobs: wide CSV datasets, the context history, a partitioned table,
restartable export and log staging.

Side outputs written beside the per-experiment folders (folders starting
with ``_`` are skipped by Spark readers of the data):

* ``_plan``     - the experiment plan with a status per requested name;
* ``_labels``   - the context column labels of every experiment;
* ``_manifest`` - one row per experiment whose files were committed, used to
  resume an interrupted export.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.model import NAMED_SCHEMA, OBSERVATIONS_SCHEMA, ExperimentLog
from armlog.plans import datasets, roles
from armlog.session import exists, reliable_checkpoint
from armlog.sinks.datasets import (
    LABELS_FOLDER,
    MANIFEST_FOLDER,
    PLAN_FOLDER,
    write_history_csv,
    write_partitioned_parquet,
    write_wide_csv,
)


def _dataset_and_labels(log: ExperimentLog, plan: DataFrame, experiments: list[str]) -> tuple[DataFrame, DataFrame]:
    """The datasets of some planned experiments and their labels, each stored in the shared checkpoint folder."""
    plan = plan.where(F.col("experiment").isin(experiments))
    plan = plan.select("experiment", "experiment_id", "reward_variable_id", "reward_name")
    dataset = reliable_checkpoint(datasets.build(log, plan).dataset())
    return dataset, reliable_checkpoint(datasets.dataset_labels(dataset))


def _exported(plan: DataFrame) -> list[str]:
    return [r["experiment"] for r in plan.where(F.col("status") == "ok").select("experiment").collect()]


def export_experiment_datasets(log: ExperimentLog, out_dir: str) -> DataFrame:
    """Write one wide CSV folder per requested experiment with status ok; return the dataset rows.

    Earlier exports of the same experiments are replaced; other folders stay.
    """
    plan = reliable_checkpoint(roles.experiment_plan(log))
    ok = _exported(plan)
    dataset, labels = _dataset_and_labels(log, plan, ok)
    plan.write.mode("overwrite").parquet(f"{out_dir}/{PLAN_FOLDER}")
    labels.write.mode("overwrite").parquet(f"{out_dir}/{LABELS_FOLDER}")
    write_wide_csv(dataset, labels, out_dir, experiments=ok)
    return dataset


def export_context_history(log: ExperimentLog, out_dir: str) -> DataFrame:
    """Write the history of the used context variables as one CSV folder; return its rows."""
    parts = datasets.all_experiments(log)
    history = datasets.context_history(log, parts.long())
    write_history_csv(history, out_dir)
    return history


def partitioned_dataset_export(log: ExperimentLog, out_dir: str) -> DataFrame:
    """Write every requested dataset into one Parquet table partitioned by experiment."""
    dataset = datasets.all_experiments(log).dataset()
    write_partitioned_parquet(dataset, out_dir)
    return dataset


class _Stopped(Exception):
    """A run ended on purpose after some write jobs."""


def _export_missing(
    log: ExperimentLog, plan: DataFrame, todo: list[str], done: set[str], out_dir: str, stop_after: int | None
) -> None:
    """Build and write the experiments ``todo``, noting each in the manifest once its files are there."""
    spark = log.spark
    dataset, labels = _dataset_and_labels(log, plan, todo)
    all_labels = labels
    if done:
        earlier = spark.read.schema(labels.schema).parquet(f"{out_dir}/{LABELS_FOLDER}")
        all_labels = reliable_checkpoint(labels.unionByName(earlier.where(F.col("experiment").isin(list(done)))))
    all_labels.write.mode("overwrite").parquet(f"{out_dir}/{LABELS_FOLDER}")
    rows = {r["experiment"]: r["count"] for r in dataset.groupBy("experiment").count().collect()}
    jobs = []

    def committed(experiments: list[str]) -> None:
        entry = spark.createDataFrame([(e, rows.get(e, 0)) for e in experiments], "experiment string, rows long")
        entry.write.parquet(f"{out_dir}/{MANIFEST_FOLDER}/entry={uuid.uuid4().hex}")
        jobs.append(experiments)
        if stop_after is not None and len(jobs) >= stop_after:
            raise _Stopped

    try:
        write_wide_csv(
            dataset,
            labels,
            out_dir,
            experiments=todo,
            on_committed=committed,
            parallelism=1 if stop_after is not None else 8,
        )
    except _Stopped:
        pass


def resume_dataset_export(log: ExperimentLog, out_dir: str, *, stop_after: int | None = None) -> DataFrame:
    """Export the requested datasets, building only those that no earlier run committed.

    Each write job commits its experiments atomically (dynamic partition
    overwrite); only then are they appended to the manifest, so a crash
    between the two just rewrites those experiments on the next run.
    ``stop_after`` ends the run after that many write jobs (to simulate an
    interruption).  Returns (experiment, status, rows) per requested name.
    """
    spark = log.spark
    plan = reliable_checkpoint(roles.experiment_plan(log))
    manifest, labels_path = f"{out_dir}/{MANIFEST_FOLDER}", f"{out_dir}/{LABELS_FOLDER}"
    done = set()
    # Files can't be read without their labels: if a stop destroyed these, all is built again.
    if exists(spark, manifest) and exists(spark, f"{labels_path}/_SUCCESS"):
        done = {r["experiment"] for r in spark.read.parquet(manifest).select("experiment").distinct().collect()}
    todo = [e for e in _exported(plan) if e not in done]
    plan.write.mode("overwrite").parquet(f"{out_dir}/{PLAN_FOLDER}")
    if todo:
        _export_missing(log, plan, todo, done, out_dir, stop_after)
    written = spark.read.parquet(manifest).drop("entry") if exists(spark, manifest) else plan.select("experiment", F.lit(0).alias("rows"))
    written = written.groupBy("experiment").agg(F.max("rows").alias("rows"))
    return plan.select("experiment", "status").join(written, "experiment", "left").select(
        "experiment",
        "status",
        F.when(F.col("status") == "ok", F.coalesce(F.col("rows"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows"),
    )


# ------------------------------------------------------------------- staging


def stage_log_snapshot(log: ExperimentLog, out_dir: str) -> DataFrame:
    """Copy the log and its dimensions into Parquet once, typed, copies removed.

    The log is range-partitioned by (experiment_id, id), de-duplicated within
    that partitioning (copies share every column) and written partitioned by
    experiment_id, so a large experiment is spread over several tasks and
    files.  Returns the staged log as read back.
    """
    spark = log.spark
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    obs = log.observations.select([F.col(f.name).cast(f.dataType) for f in OBSERVATIONS_SCHEMA.fields])
    staged = obs.repartitionByRange(parts, "experiment_id", "id").dropDuplicates(["experiment_id", "id"])
    staged.write.mode("overwrite").partitionBy("experiment_id").parquet(f"{out_dir}/observations")
    for name, table in (("experiments", log.experiments), ("variables", log.variables), ("policies", log.policies)):
        table.select([F.col(f.name).cast(f.dataType) for f in NAMED_SCHEMA.fields]).write.mode("overwrite").parquet(
            f"{out_dir}/{name}"
        )
    back = spark.read.schema(OBSERVATIONS_SCHEMA).parquet(f"{out_dir}/observations")
    return back.select([f.name for f in OBSERVATIONS_SCHEMA.fields])
