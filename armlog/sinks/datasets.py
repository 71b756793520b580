"""Writers for datasets and the context history.

Wide CSV export: each experiment gets its own folder ``experiment=<name>``
(Spark escapes the name) whose header has the nine base columns and then four
columns per context label of that experiment only.  Experiments sharing the
same label layout are written by one job, which reads only their rows; these are
range-partitioned by (experiment, assignment_id) and sorted, so the part files of a folder are in
assignment order and no experiment has to fit in one task.  Folders are
replaced through Spark's dynamic partition overwrite: an experiment's files
appear only when its write job commits.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlog.model import BASE_COLUMNS, CONTEXT_FIELDS
from armlog.session import broadcast_bounded, scratch_dir

# CSV options that keep microseconds and quote fields the way common CSV readers expect.
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    # Blanks around names and labels are data: keep them on write and on read.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LABELS_FOLDER = "_labels"
PLAN_FOLDER = "_plan"
MANIFEST_FOLDER = "_manifest"


def label_layouts(labels: DataFrame) -> dict[tuple, list[str]]:
    """Group experiments by their ordered context labels.

    ``labels`` is small metadata (experiments x context variables); it is
    collected to plan one write per layout.
    Layout entries are (label, name, variable_id, by_id) where ``by_id`` says
    the label was suffixed with the id and must be looked up by id.
    """
    per: dict[str, list] = defaultdict(list)
    for r in labels.select("experiment", "variable_id", "name", "label", "position").collect():
        per[r["experiment"]].append((r["position"], r["label"], r["name"], r["variable_id"], r["label"] != r["name"]))
    layouts: dict[tuple, list[str]] = defaultdict(list)
    for exp, items in per.items():
        layout = tuple((lab, name, vid, by_id) for _, lab, name, vid, by_id in sorted(items))
        layouts[layout].append(exp)
    return layouts


def _context_for(label: str, name: str, vid: int, by_id: bool) -> Column:
    if by_id:
        pick = F.filter("contexts", lambda c: c["variable_id"] == F.lit(vid))
    else:
        pick = F.filter("contexts", lambda c: c["name"] == F.lit(name))
    return F.get(pick, 0)


def wide_columns(layout: tuple) -> list[Column]:
    """The export columns of one layout: base columns, then four per label."""
    cols = [F.col(c) for c in BASE_COLUMNS]
    for label, name, vid, by_id in layout:
        c = _context_for(label, name, vid, by_id)
        cols += [
            c["value_id"].alias(f"{CONTEXT_FIELDS[0]}_{label}"),
            c["value"].alias(f"{CONTEXT_FIELDS[1]}_{label}"),
            c["time"].alias(f"{CONTEXT_FIELDS[2]}_{label}"),
            c["imputed"].alias(f"{CONTEXT_FIELDS[3]}_{label}"),
        ]
    return cols


def _by_layout(dataset: DataFrame, layout_of: dict[str, int]) -> DataFrame:
    """The dataset stored once, in one folder per layout, so that each write reads its own rows only."""
    spark = dataset.sparkSession
    path = scratch_dir(spark, "layouts")
    layouts = spark.createDataFrame(list(layout_of.items()), "experiment string, layout int")
    dataset.join(broadcast_bounded(layouts), "experiment").write.partitionBy("layout").parquet(path, compression="zstd")
    return spark.read.schema(T.StructType([*dataset.schema.fields, T.StructField("layout", T.IntegerType())])).parquet(path)


def write_wide_csv(
    dataset: DataFrame,
    labels: DataFrame,
    out_dir: str,
    *,
    experiments: list[str] | None = None,
    on_committed=None,
    parallelism: int = 8,
) -> list[str]:
    """Write one wide CSV folder per experiment of ``dataset``; return the experiments written.

    ``experiments`` lists every experiment to write (those without context
    labels get the nine base columns only).  ``on_committed(experiments)`` runs
    after each write job commits.  Up to ``parallelism`` layout jobs run at once; each replaces
    only its own experiments' folders.
    """
    layouts = label_layouts(labels)
    with_labels = {e for exps in layouts.values() for e in exps}
    if experiments is None:
        experiments = [r["experiment"] for r in dataset.select("experiment").distinct().collect()]
    wanted = set(experiments)
    bare = [e for e in experiments if e not in with_labels]
    if bare:
        layouts[()] = layouts.get((), []) + bare
    work = []
    for layout, exps in sorted(layouts.items(), key=lambda kv: sorted(kv[1])):
        todo = sorted(e for e in exps if e in wanted)
        if todo:
            work.append((len(work), layout, todo))
    stored = _by_layout(dataset, {e: number for number, _, todo in work for e in todo})

    def write(item):
        number, layout, todo = item
        out = (
            stored.where(F.col("layout") == number)
            .repartitionByRange("experiment", "assignment_id")
            .sortWithinPartitions("experiment", "assignment_id")
            .select(F.col("experiment"), *wide_columns(layout))
        )
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**CSV_OPTIONS)
            .partitionBy("experiment")
            .csv(out_dir)
        )
        if on_committed is not None:
            on_committed(todo)
        return todo

    written: list[str] = []
    if parallelism <= 1:
        for item in work:
            written += write(item)
    else:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for todo in pool.map(write, work):
                written += todo
    # Experiments without any row still get their folder, holding the header only.
    present = {r["experiment"] for r in stored.select("experiment").distinct().collect()}
    empty = sorted(e for e in wanted if e not in present)
    if empty:
        spark = dataset.sparkSession
        header_only = spark.createDataFrame([], dataset.select(*wide_columns(())).schema)
        escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        for e in empty:
            header_only.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir}/experiment={escape(e)}")
            if on_committed is not None:
                on_committed([e])
            written.append(e)
    return written


def write_partitioned_parquet(dataset: DataFrame, out_dir: str) -> None:
    """All datasets as one Parquet table partitioned by experiment, contexts nested.

    Only the partitions of the experiments in ``dataset`` are replaced.
    """
    partitions = int(dataset.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        dataset.repartitionByRange(partitions, "experiment", "assignment_id")
        .sortWithinPartitions("experiment", "assignment_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("experiment")
        .parquet(out_dir)
    )


def write_history_csv(history: DataFrame, out_dir: str) -> None:
    """The context history as one CSV folder with header, replacing the previous one."""
    history.write.mode("overwrite").options(**CSV_OPTIONS).csv(out_dir)
