"""Stored copies: refreshing, erasing, comparing, describing and releasing them."""

from __future__ import annotations

import csv
import glob
import hashlib
import hmac

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from armlog.model import DATASET_SCHEMA, HISTORY_SCHEMA, OBSERVATIONS_SCHEMA
from armlog.plans import changes, codebook, datasets, erasure, export, refresh, release, reports
from armlog.sinks.datasets import CSV_OPTIONS
from armlog.sinks.versions import VersionedTables
from compare import spark_rows
from golden import VARIABLES, log_rows, make_log


def _ids(df) -> list[int]:
    return sorted(r["id"] for r in df.select("id").collect())


def test_refresh_adds_late_rows_under_low_ids_once(spark, tmp_path):
    rows = log_rows()
    early = make_log(spark, [r for r in rows if r[0] <= 20 and r[0] not in (1, 7)] + rows[3:5])
    refresh.refresh_log_snapshot(early, str(tmp_path))
    whole = make_log(spark, rows + rows[:3], variables=[*VARIABLES, (30, "new")])
    counts = {r[0]: tuple(r)[1:] for r in refresh.refresh_log_snapshot(whole, str(tmp_path)).collect()}
    assert counts == {1: (18, 4, 22), 2: (0, 2, 2), 3: (0, 1, 1), 4: (0, 1, 1)}
    staged = refresh.staged_log(whole, str(tmp_path))
    assert spark_rows(staged.observations) == spark_rows(whole.observations.distinct())
    assert staged.variables.count() == len(VARIABLES) + 1
    again = refresh.refresh_log_snapshot(whole, str(tmp_path)).agg(F.sum("rows_added")).first()[0]
    assert again == 0


def test_stopped_refresh_leaves_the_earlier_copy(spark, tmp_path, monkeypatch):
    rows = log_rows()
    refresh.refresh_log_snapshot(make_log(spark, rows[:10]), str(tmp_path))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTables, "publish", stop)
        refresh.refresh_log_snapshot(make_log(spark, rows, variables=VARIABLES[:1]), str(tmp_path))
    staged = refresh.staged_log(make_log(spark, rows), str(tmp_path))
    assert _ids(staged.observations) == [r[0] for r in rows[:10]]
    assert staged.variables.count() == len(VARIABLES)
    refresh.refresh_log_snapshot(make_log(spark, rows), str(tmp_path))
    assert _ids(refresh.staged_log(make_log(spark, rows), str(tmp_path)).observations) == [r[0] for r in rows]


def _stores(spark, root: str) -> list[erasure.Store]:
    """Copies of the golden log, its datasets and history; the log in two folders."""
    rows = log_rows()
    refresh.refresh_log_snapshot(make_log(spark, rows[:15]), f"{root}/log")
    log = make_log(spark, rows)
    refresh.refresh_log_snapshot(log, f"{root}/log")
    parts = datasets.all_experiments(log)
    export.write_partitioned_parquet(parts.dataset(), f"{root}/datasets")
    export.write_history_csv(datasets.context_history(log, parts.long()), f"{root}/history")
    staged = VersionedTables(spark, f"{root}/log").folders("observations")
    return [
        *[erasure.Store("log", path, OBSERVATIONS_SCHEMA, "experiment_id") for path in staged],
        erasure.Store("datasets", f"{root}/datasets", DATASET_SCHEMA, "experiment"),
        erasure.Store("history", f"{root}/history", HISTORY_SCHEMA, None, "csv", CSV_OPTIONS),
    ]


def _contents(spark, stores: list[erasure.Store]) -> dict[str, list]:
    out: dict[str, list] = {}
    for s in stores:
        read = spark.read.format(s.format).options(**s.options).schema(s.schema).load(s.path)
        out.setdefault(s.name, []).extend(spark_rows(read.select(s.schema.names)))
    return {name: sorted(rows, key=repr) for name, rows in out.items()}


@pytest.mark.parametrize("stops", [0, 1, 3])
def test_erasure_completes_after_a_stop_and_keeps_all_other_rows(spark, tmp_path, monkeypatch, stops):
    stores = _stores(spark, str(tmp_path))
    place = {s.name: s.schema.names.index("learner_id") for s in stores}
    before = _contents(spark, stores)
    gone = spark.createDataFrame([(1,), (1,), (77,), (None,)], "learner_id long")
    journal = f"{tmp_path}/journal"
    write, calls = erasure.Store.write, []

    def stop_later(self, df, path, partitioned=False):
        calls.append(path)
        if len(calls) == stops:  # the old files are gone and only some new ones written
            write(self, df.limit(1), path, partitioned)
            raise InterruptedError
        write(self, df, path, partitioned)

    if stops:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(erasure.Store, "write", stop_later)
            erasure.erase_learners(stores, gone, journal)
    removed = {(r.learner_id, r.store): r.rows for r in erasure.erase_learners(stores, gone, journal).collect()}

    want = {name: [r for r in rows if r[place[name]] != 1] for name, rows in before.items()}
    assert _contents(spark, stores) == want
    assert removed == {(1, name): len(before[name]) - len(want[name]) for name in before}
    # No file of the journal holds rows of learners either.
    for path in glob.glob(f"{journal}/store-*/kept"):
        assert spark.read.parquet(path).isEmpty()
    again = erasure.erase_learners(stores, gone, f"{tmp_path}/journal-2")
    assert again.isEmpty() and _contents(spark, stores) == want


def test_the_journal_takes_little_room(spark, tmp_path):
    erasure._once(spark.range(10).coalesce(1), str(tmp_path / "kept"))
    (file,) = glob.glob(f"{tmp_path}/kept/*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


def test_changes_name_the_columns_that_differ(spark):
    kind = "experiment string, assignment_id long, reward double, contexts array<struct<name:string,value:double>>"
    nan = float("nan")
    old = [("a", 1, None, [("x", 1.0)]), ("a", 2, nan, []), ("a", 3, 1.0, None), ("b", 1, 2.0, [("x", None)]), ("b", 2, 0.0, [])]
    new = [("a", 1, 1.0, [("x", 2.0)]), ("a", 2, nan, []), ("a", 4, 1.0, None), ("b", 1, 2.0, [("x", None)]), ("b", 2, 0.0, None)]
    found = changes.export_changes(
        spark.createDataFrame(old, kind), spark.createDataFrame(new, kind), columns=["assignment_id", "reward", "contexts"]
    )
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, "changed", ["reward", "contexts"]),
        ("a", 3, "removed", []),
        ("a", 4, "added", []),
        ("b", 2, "changed", ["contexts"]),
    ]


def test_codebook_describes_the_written_files(spark, tmp_path):
    # "Mood" and "mood" only differ in case, so their columns carry ids; exp_d has no reward, exp_c no rows.
    log = make_log(spark, variables=[(21, "Mood") if v[0] == 21 else v for v in VARIABLES])
    parts = datasets.all_experiments(log)
    dataset = parts.dataset()
    export.export_experiment_datasets(log, str(tmp_path))
    found = codebook.dataset_codebook(dataset, datasets.dataset_labels(dataset), datasets.ok_plan(log)).collect()
    experiments = {r.experiment for r in found}
    assert experiments == {r.experiment for r in datasets.ok_plan(log).collect()}
    for experiment in experiments:
        rows = sorted((r for r in found if r.experiment == experiment), key=lambda r: r.position)
        lines = []
        for path in glob.glob(f"{tmp_path}/experiment={experiment}/*.csv"):
            header, *more = csv.reader(open(path, encoding="utf-8"))
            lines += more
        assert [r.column_name for r in rows] == header
        assert [r.position for r in rows] == list(range(1, len(header) + 1))
        for r in rows:
            values = [x[r.position - 1] for x in lines if x[r.position - 1]]
            assert (r.rows, r.filled, r.distinct_values) == (len(lines), len(values), len(set(values)))
            of_context = r.column_name.startswith("context_value_") and not r.column_name.startswith("context_value_id_")
            numbers = [float(x) for x in values] if r.column_name == "reward" or of_context else []
            expected = (min(numbers), max(numbers), sum(numbers) / len(numbers)) if numbers else (None, None, None)
            assert (r.min_value, r.max_value, r.mean_value) == pytest.approx(expected)


def test_exports_without_times_are_an_error(spark, tmp_path):
    log = make_log(spark)
    export.export_experiment_datasets(log, str(tmp_path))
    report = reports.latency_report_from_exports(log, str(tmp_path))
    assert spark_rows(report) == spark_rows(reports.latency_report(log, datasets.all_experiments(log).dataset()))
    spark.createDataFrame([(1, "x")], "assignment_id long, arm_time string").write.options(**CSV_OPTIONS).csv(f"{tmp_path}/experiment=odd")
    with pytest.raises(ValueError, match="'odd' has no column reward_time"):
        reports.latency_report_from_exports(log, str(tmp_path))


def test_released_datasets_hide_learners(spark, tmp_path):
    key = b"made up for this test only"
    dataset = datasets.all_experiments(make_log(spark)).dataset()
    out, names = f"{tmp_path}/release", f"{tmp_path}/names"
    released = release.release_datasets(dataset, key, out, names)
    secret = lambda i: None if i is None else hmac.new(key, str(i).encode(), hashlib.sha256).hexdigest()
    at = DATASET_SCHEMA.names.index("learner_id")
    expected = [(*r[:at], secret(r[at]), *r[at + 1 :]) for r in spark_rows(dataset)]
    assert sorted(spark_rows(released), key=repr) == sorted(expected, key=repr)
    assert "learner_id" not in spark.read.parquet(out).columns
    assert {(r.learner, r.learner_id) for r in spark.read.parquet(names).collect()} == {
        (secret(r[at]), r[at]) for r in spark_rows(dataset) if r[at] is not None
    }
    with pytest.raises(ValueError, match="outside"):
        release.release_datasets(dataset, key, out, f"{out}/names")
    with pytest.raises(ValueError, match="16 bytes"):
        release.pseudonyms(dataset, b"short")
