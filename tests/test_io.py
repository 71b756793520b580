"""Exports and read-back: CSV round trips, the restartable export, the partitioned table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from armlog.model import ExperimentLog
from armlog.plans import datasets, export, roles
from armlog.sources.datasets import read_history_csv, read_wide_csv
from compare import close, spark_rows
from data import data_root
from golden import VARIABLES, log_rows, make_log


def _same(a, b):
    ra, rb = spark_rows(a), spark_rows(b.select(*a.columns))
    assert len(ra) == len(rb) and all(close(x, y) for x, y in zip(ra, rb))


def _tricky_log(spark):
    # Made-up labels and names with commas, quotes, line breaks and blanks.
    rows = log_rows()
    rows = [r if r[0] != 2 else r[:7] + ('He said "A, then B"\nnext line ',) + r[8:] for r in rows]
    variables = [v if v[0] != 21 else (21, "energy, level ") for v in VARIABLES]
    return make_log(spark, rows, variables=variables, requested=["exp_a", "exp_b"])


def test_dataset_csv_roundtrip_keeps_values(spark):
    log = _tricky_log(spark)
    out = tempfile.mkdtemp(prefix="armlog-io-")
    written = export.export_experiment_datasets(log, out)
    ids = roles.experiment_plan(log).where(F.col("status") == "ok").select("experiment", "experiment_id")
    back = read_wide_csv(spark, out, ids)
    _same(back, written)
    header = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(out, "experiment=exp_b")) for f in fs if f.endswith(".csv"))).readline()
    assert header.strip().split(",") == [
        "assignment_id", "learner_id", "policy", "arm", "arm_time", "reward_value_id", "reward_name", "reward", "reward_time"
    ]


def test_ids_written_with_fraction_are_read(spark):
    log = make_log(spark)
    out = tempfile.mkdtemp(prefix="armlog-io-")
    export.export_experiment_datasets(log, out)
    folder = os.path.join(out, "experiment=exp_b")
    part = next(
        os.path.join(folder, f)
        for f in os.listdir(folder)
        if f.endswith(".csv") and len(open(os.path.join(folder, f)).read().splitlines()) > 1
    )
    # The exported file is altered on purpose: ids spelled with a fraction, as other writers do.
    text = open(part).read().splitlines()
    text[1] = text[1].replace("23,1,", "23.0,1.0,", 1)
    open(part, "w").write("\n".join(text) + "\n")
    # The edited file's checksum file (written by this test's export) no longer matches.
    crc = os.path.join(folder, "." + os.path.basename(part) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)
    back = read_wide_csv(spark, out)
    row = back.where(F.col("experiment") == "exp_b").collect()[0]
    assert row["assignment_id"] == 23 and row["learner_id"] == 1


def test_history_roundtrip(spark):
    log = _tricky_log(spark)
    out = tempfile.mkdtemp(prefix="armlog-io-")
    history = export.export_context_history(log, out)
    _same(read_history_csv(spark, out), history)
    assert "energy, level " in {r["name"] for r in read_history_csv(spark, out).collect()}


def test_resume_after_interruption_equals_one_run(spark):
    log = ExperimentLog.from_parquet(spark, os.path.join(data_root(), "sf0.001"))
    once = tempfile.mkdtemp(prefix="armlog-once-")
    full = spark_rows(export.resume_dataset_export(log, once))
    resumed = tempfile.mkdtemp(prefix="armlog-resume-")
    export.resume_dataset_export(log, resumed, stop_after=2)
    partial = {r["experiment"]: r["rows"] for r in export.resume_dataset_export(log, resumed, stop_after=3).collect()}
    assert sum(1 for v in partial.values() if v) >= 3
    final = spark_rows(export.resume_dataset_export(log, resumed))
    assert final == full
    assert spark_rows(read_wide_csv(spark, resumed)) == spark_rows(read_wide_csv(spark, once))


def test_resumed_export_builds_only_what_is_missing(spark, monkeypatch):
    log, out = make_log(spark), tempfile.mkdtemp(prefix="armlog-missing-")
    built, build = [], datasets.build

    def recorded(log, plan, **options):
        built.append({r["experiment"] for r in plan.collect()})
        return build(log, plan, **options)

    monkeypatch.setattr(datasets, "build", recorded)
    export.resume_dataset_export(log, out, stop_after=1)
    labels = spark_rows(spark.read.parquet(f"{out}/_labels"))
    first = {r["experiment"] for r in spark.read.parquet(f"{out}/_manifest").collect()}
    final = spark_rows(export.resume_dataset_export(log, out))
    assert spark_rows(export.resume_dataset_export(log, out)) == final
    assert first and built == [built[0], built[0] - first]
    assert spark_rows(spark.read.parquet(f"{out}/_labels")) == labels


def test_partitioned_export_replaces_only_rewritten(spark):
    log = make_log(spark)
    out = tempfile.mkdtemp(prefix="armlog-part-")
    export.partitioned_dataset_export(log, out)
    only_b = make_log(spark, requested=["exp_b"])
    export.partitioned_dataset_export(only_b, out)
    back = spark.read.parquet(out)
    assert {r["experiment"] for r in back.select("experiment").distinct().collect()} == {"exp_a", "exp_b"}
    _same(back.select(*datasets.DATASET_COLUMNS), datasets.all_experiments(log).dataset())


def test_stage_log_snapshot_removes_only_copies(spark):
    log = ExperimentLog.from_parquet(spark, os.path.join(data_root(), "odd"))
    out = tempfile.mkdtemp(prefix="armlog-stage-")
    staged = export.stage_log_snapshot(log, out)
    assert staged.count() == log.observations.select("id").distinct().count()
    nan_in = log.observations.dropDuplicates(["id"]).where(F.isnan("value")).count()
    assert staged.where(F.isnan("value")).count() == nan_in


def test_file_without_a_base_column_is_rejected(spark):
    import pytest

    log = make_log(spark)
    out = tempfile.mkdtemp(prefix="armlog-io-")
    export.export_experiment_datasets(log, out)
    folder = os.path.join(out, "experiment=exp_b")
    # The exported files are corrupted on purpose: the first column is cut off.
    for f in os.listdir(folder):
        path = os.path.join(folder, f)
        if f.endswith(".csv"):
            lines = open(path).read().splitlines()
            lines = [",".join(x.split(",")[1:]) for x in lines]
            open(path, "w").write("\n".join(lines) + "\n")
        elif f.endswith(".crc"):
            os.remove(path)
    with pytest.raises(Exception):
        read_wide_csv(spark, out).collect()


def test_roundtrip_on_real_tables_equals_dataset(spark):
    from armlog import jobs

    data = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="armlog-rt-")
    back = jobs.dataset_csv_roundtrip(spark, data, out)
    _same(back, jobs.dataset_all_experiments(spark, data))


def test_requested_experiment_without_rows_gets_header_only_folder(spark):
    from golden import EXPERIMENTS

    # Made-up experiment with a reward candidate but no assignment.
    rows = log_rows() + [(90, 5, 1, 10, 1, 1, 1.0, None, None)]
    log = make_log(spark, rows, experiments=list(EXPERIMENTS) + [(5, "exp_e")], requested=["exp_a", "exp_e"])
    out = tempfile.mkdtemp(prefix="armlog-io-")
    export.export_experiment_datasets(log, out)
    folder = os.path.join(out, "experiment=exp_e")
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert files and all(len(open(os.path.join(folder, f)).read().splitlines()) == 1 for f in files)
    assert read_wide_csv(spark, out).where(F.col("experiment") == "exp_e").count() == 0
