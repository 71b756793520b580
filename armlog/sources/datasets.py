"""Read exported wide CSV datasets back into one typed, nested table.

Every experiment folder has its own header.  Folders are grouped by their
label layout (recorded beside the export) and each group is read with its own
schema; Spark validates every file's header against it, so a file whose
header lacks a base column is rejected.  Ids are read as text and cast through
DECIMAL so that both ``5`` and ``5.0`` become BIGINT; times are parsed as
zone-less timestamps with microseconds.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlog.functions.expressions import quoted
from armlog.model import BASE_COLUMNS, CONTEXT_FIELDS, CONTEXT_STRUCT, DATASET_SCHEMA
from armlog.sinks.datasets import CSV_OPTIONS, LABELS_FOLDER, label_layouts

ID_COLUMNS = {"assignment_id", "learner_id", "reward_value_id"}
TIME_COLUMNS = {"arm_time", "reward_time"}
DOUBLE_COLUMNS = {"reward"}


def parse_id(c: Column) -> Column:
    """Text id to BIGINT, accepting '5' and '5.0'."""
    return c.cast(T.DecimalType(38, 6)).cast(T.LongType())


def parse_time(c: Column) -> Column:
    return F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))


def experiment_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Experiment name -> folder path, from the partition folders under ``root``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("experiment="):
            out[unquote(name[len("experiment="):])] = status.getPath().toString()
    return out


def _layout_schema(layout: tuple) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in BASE_COLUMNS]
    for label, *_ in layout:
        fields += [T.StructField(f"{p}_{label}", T.StringType()) for p in CONTEXT_FIELDS]
    return T.StructType(fields)


def _typed_base() -> list[Column]:
    cols = []
    for c in BASE_COLUMNS:
        if c in ID_COLUMNS:
            cols.append(parse_id(F.col(c)).alias(c))
        elif c in TIME_COLUMNS:
            cols.append(parse_time(F.col(c)).alias(c))
        elif c in DOUBLE_COLUMNS:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return cols


def _folded_contexts(layout: tuple) -> Column:
    items = []
    for label, name, vid, _ in layout:
        vid_col = F.col(quoted(f"{CONTEXT_FIELDS[0]}_{label}"))
        item = F.struct(
            F.lit(name).alias("name"),
            F.lit(vid).cast("long").alias("variable_id"),
            parse_id(vid_col).alias("value_id"),
            F.col(quoted(f"{CONTEXT_FIELDS[1]}_{label}")).cast("double").alias("value"),
            parse_time(F.col(quoted(f"{CONTEXT_FIELDS[2]}_{label}"))).alias("time"),
            F.col(quoted(f"{CONTEXT_FIELDS[3]}_{label}")).cast("boolean").alias("imputed"),
        )
        items.append(F.when(vid_col.isNotNull(), item))
    if not items:
        return F.array().cast(T.ArrayType(CONTEXT_STRUCT))
    return F.sort_array(F.array_compact(F.array(*items))).cast(T.ArrayType(CONTEXT_STRUCT))


def read_wide_csv(spark: SparkSession, root: str, experiment_ids: DataFrame | None = None) -> DataFrame:
    """All experiment folders under ``root`` as rows of the nested dataset schema.

    ``experiment_ids`` (experiment, experiment_id) fills the id column, which
    the files do not hold; without it the id is NULL.
    """
    labels = spark.read.parquet(f"{root}/{LABELS_FOLDER}")
    layouts = label_layouts(labels)
    folders = experiment_folders(spark, root)
    by_layout: dict[tuple, list[str]] = {}
    labelled = set()
    for layout, exps in layouts.items():
        for e in exps:
            labelled.add(e)
            if e in folders:
                by_layout.setdefault(layout, []).append(e)
    bare = [e for e in folders if e not in labelled]
    if bare:
        by_layout.setdefault((), []).extend(bare)

    parts = []
    for layout, exps in by_layout.items():
        schema = _layout_schema(layout).add("experiment", T.StringType())
        df = (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .option("enforceSchema", "false")
            .option("mode", "FAILFAST")
            .option("basePath", root)
            .csv([folders[e] for e in sorted(exps)])
        )
        parts.append(df.select("experiment", *_typed_base(), _folded_contexts(layout).alias("contexts")))
    if not parts:
        return spark.createDataFrame([], DATASET_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if experiment_ids is not None:
        out = out.join(F.broadcast(experiment_ids.select("experiment", "experiment_id")), "experiment", "left")
    else:
        out = out.withColumn("experiment_id", F.lit(None).cast("long"))
    return out.select(*[f.name for f in DATASET_SCHEMA.fields])


def read_export_columns(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """``experiment`` and some columns, as text, of every experiment folder under ``root``.

    Each folder is read by its own header, so neither the export's labels nor the log are
    needed.  A folder without one of the columns is an error, unless it has no rows.
    """
    text = spark.read.options(**CSV_OPTIONS)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for experiment, folder in sorted(experiment_folders(spark, root).items()):
        found = text.csv(folder)
        missing = sorted(set(columns) - set(found.columns))
        if not missing:
            by_header.setdefault(tuple(found.columns), []).append(folder)
        elif not found.isEmpty():
            raise ValueError(f"the dataset of {experiment!r} has no column {', '.join(missing)}")
    out = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in ("experiment", *columns)]))
    for header, folders in by_header.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*header, "experiment")])
        reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false")
        rows = reader.option("mode", "FAILFAST").option("basePath", root).csv(folders)
        out = out.union(rows.select("experiment", *columns))
    return out


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a history CSV folder back with its explicit schema."""
    from armlog.model import HISTORY_SCHEMA

    return spark.read.schema(HISTORY_SCHEMA).options(**CSV_OPTIONS).csv(path)
