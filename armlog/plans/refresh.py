"""Keep a staged copy of the log up to date with the live database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.model import NAMED_SCHEMA, OBSERVATIONS_SCHEMA, ExperimentLog
from armlog.session import broadcast_bounded
from armlog.sinks.versions import VersionedTables


def refresh_log_snapshot(log: ExperimentLog, root: str) -> DataFrame:
    """Add the rows that the copy under ``root`` lacks, and take over the dimension tables.

    ``log`` must come from one consistent read of the database.  Rows are told apart by
    their ids, not by a high-water mark: a transaction may commit rows under lower ids than
    those already copied.  Only ids are shuffled to find the missing ones; while those are
    few, their rows are picked out of the log without another shuffle.  The new version
    appears in one step at the end.

    Returns the distinct ids per experiment in the copy before, added, and afterwards.
    """
    store = VersionedTables(log.spark, root)
    old = store.current()
    before = store.read("observations", OBSERVATIONS_SCHEMA)
    rows = log.observations.select([F.col(c.name).cast(c.dataType) for c in OBSERVATIONS_SCHEMA])
    if old:
        # Ids are almost all different: making them distinct first would fill each task's memory for nothing.
        missing = rows.select("id").join(before.select("id"), "id", "left_anti")
        # Many missing ids are hashed, as a merge join would sort whole rows of the log.
        rows = rows.join(broadcast_bounded(missing, larger="shuffle_hash"), "id", "left_semi")
    parts = int(log.spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "experiment_id", "id").dropDuplicates(["experiment_id", "id"])
    new = {"observations": [*old.get("observations", []), store.write(rows, "observations", "experiment_id")]}
    for name in ("experiments", "variables", "policies"):
        table = getattr(log, name).select([F.col(c.name).cast(c.dataType) for c in NAMED_SCHEMA])
        new[name] = [store.write(table, name)]
    store.publish(new)

    added = log.spark.read.schema(OBSERVATIONS_SCHEMA).parquet(f"{store.root}/{new['observations'][-1]}")
    columns = ("rows_before", "rows_added", "rows_after")
    counts = None
    for name, part in zip(columns, (before, added, store.read("observations", OBSERVATIONS_SCHEMA)), strict=True):
        n = part.groupBy("experiment_id").agg(F.count("*").alias("n"))
        n = n.select("experiment_id", *[(F.col("n") if c == name else F.lit(0)).alias(c) for c in columns])
        counts = n if counts is None else counts.union(n)
    return counts.groupBy("experiment_id").agg(*[F.sum(c).alias(c) for c in columns])


def staged_log(log: ExperimentLog, root: str) -> ExperimentLog:
    """The newest copy under ``root``, with the request list and conventions of ``log``."""
    store = VersionedTables(log.spark, root)
    names = [store.read(x, NAMED_SCHEMA) for x in ("experiments", "variables", "policies")]
    return ExperimentLog(store.read("observations", OBSERVATIONS_SCHEMA), *names, log.request_lines, log.conventions)
