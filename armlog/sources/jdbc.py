"""Read the log and its dimensions from a relational database over JDBC.

The log is read in parallel ranges of ``id`` up to a high-water mark taken
once at the start.  Transactions may still commit rows below that mark later, and
dimension tables may change between two queries; where the database can share a
snapshot between connections, name it, and all queries read the same state.  Source
table and column names are mapped to the neutral names used by the rest of the library.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from armlog.model import NAMED_SCHEMA, OBSERVATIONS_SCHEMA, ExperimentLog


@dataclass(frozen=True)
class SourceTables:
    """Source table names and the source name of every log column that differs.

    For example ``SourceTables(observations="app_value", columns={"experiment_id": "study_id"})``
    for a source whose log table and experiment column are named differently.
    """

    observations: str = "observations"
    experiments: str = "experiments"
    variables: str = "variables"
    policies: str = "policies"
    columns: dict = field(default_factory=dict)


def reader_options(url: str, properties: dict | None = None, snapshot: str | None = None) -> dict:
    """Options of every query: times without a zone, rows in blocks, and the shared snapshot.

    A snapshot is only visible inside a transaction, which blocks of rows (``fetchsize``)
    open before the statement below runs.
    """
    options = {"url": url, "fetchsize": "10000", "preferTimestampNTZ": "true", **(properties or {})}
    if snapshot is not None:
        if not re.fullmatch(r"[0-9A-Fa-f-]+", snapshot):
            raise ValueError(f"not the name of an exported snapshot: {snapshot!r}")
        if int(options["fetchsize"]) <= 0:
            raise ValueError("a snapshot needs a fetchsize above 0")
        begin = "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ"
        options["sessionInitStatement"] = f"{begin}; SET TRANSACTION SNAPSHOT '{snapshot}'"
    return options


def bounds_query(tables: SourceTables, experiment_ids: list[int] | None = None) -> str:
    """The lowest and highest id of the wanted log rows."""
    key = tables.columns.get("id", "id")
    return f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {tables.observations}{_where(tables, experiment_ids)}"


def log_query(tables: SourceTables, highest: int | None, experiment_ids: list[int] | None = None) -> str:
    """The wanted log rows up to an id, under the library's column names; none without an id."""
    source = {c.name: tables.columns.get(c.name, c.name) for c in OBSERVATIONS_SCHEMA.fields}
    columns = ", ".join(f"{theirs} AS {ours}" for ours, theirs in source.items())
    upto = f"{source['id']} <= {int(highest)}" if highest is not None else "1 = 0"
    where = _where(tables, experiment_ids).replace(" WHERE ", " AND ")
    return f"SELECT {columns} FROM {tables.observations} WHERE {upto}{where}"


def _where(tables: SourceTables, experiment_ids: list[int] | None) -> str:
    if experiment_ids is None:
        return ""
    wanted = ", ".join(str(int(i)) for i in experiment_ids)
    return f" WHERE {tables.columns.get('experiment_id', 'experiment_id')} IN ({wanted})" if wanted else " WHERE 1 = 0"


def range_options(lowest: int | None, highest: int | None, num_partitions: int) -> dict:
    """Options that read a query in parallel ranges of ``id``; none for a single row or no row."""
    if lowest is None or highest is None or highest <= lowest:
        return {}
    bounds = {"lowerBound": str(int(lowest)), "upperBound": str(int(highest) + 1)}
    return {"partitionColumn": "id", **bounds, "numPartitions": str(num_partitions)}


def read_log_jdbc(
    spark: SparkSession,
    url: str,
    *,
    properties: dict | None = None,
    tables: SourceTables | None = None,
    num_partitions: int = 64,
    experiment_ids: list[int] | None = None,
    snapshot: str | None = None,
) -> ExperimentLog:
    """The log and dimensions from a database, with declared types.

    ``experiment_ids`` restricts the log to those experiments in the source query; an
    empty list reads no rows.  ``snapshot`` is the result of ``SELECT pg_export_snapshot()``
    in a PostgreSQL transaction that stays open until all tables are read: the log and its
    dimensions then come from one consistent read.
    """
    options, t = reader_options(url, properties, snapshot), tables or SourceTables()

    def read(schema: StructType, **more: str) -> DataFrame:
        found = spark.read.format("jdbc").options(**options, **more).load()
        return found.select([F.col(c.name).cast(c.dataType).alias(c.name) for c in schema.fields])

    lowest, highest = spark.read.format("jdbc").options(**options, query=bounds_query(t, experiment_ids)).load().first()
    rows = f"({log_query(t, highest, experiment_ids)}) AS log_snapshot"
    observations = read(OBSERVATIONS_SCHEMA, dbtable=rows, **range_options(lowest, highest, num_partitions))
    names = [read(NAMED_SCHEMA, query=f"SELECT id, name FROM {x}") for x in (t.experiments, t.variables, t.policies)]
    return ExperimentLog(observations, *names)
