"""Tables of which readers always see one complete version.

Every write goes into a new folder.  A version is a list of folders per table, added to a
small table in one file, which the file system shows whole or not at all.  Until then
readers keep the version before, so a writer that stops part-way changes nothing.
Folders of earlier versions stay for running readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlog.session import exists

_FOLDERS = "version long, table_name string, folder string"


class VersionedTables:
    """The tables under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.versions = f"{self.root}/versions"

    def _all(self) -> DataFrame:
        if not exists(self.spark, self.versions):
            return self.spark.createDataFrame([], _FOLDERS)
        return self.spark.read.schema(_FOLDERS).parquet(self.versions)

    def current(self) -> dict[str, list[str]]:
        """The folders of each table in the newest version."""
        rows = self._all()
        newest = rows.agg(F.max("version")).first()[0]
        found: dict[str, list[str]] = {}
        for row in rows.where(F.col("version") == newest).orderBy("folder").collect() if newest else []:
            found.setdefault(row["table_name"], []).append(row["folder"])
        return found

    def folders(self, table: str) -> list[str]:
        """The folders that any version of a table uses."""
        rows = self._all().where(F.col("table_name") == table).select("folder").distinct()
        return sorted(f"{self.root}/{r['folder']}" for r in rows.collect())

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The newest version of a table; no rows if there is none."""
        paths = [f"{self.root}/{x}" for x in self.current().get(table, [])]
        if not paths:
            return self.spark.createDataFrame([], schema)
        parts = [self.spark.read.schema(schema).parquet(p).select(schema.names) for p in paths]
        while len(parts) > 1:  # joined in pairs, so that the plan stays flat
            parts = [a[0].union(a[1]) if len(a) > 1 else a[0] for a in (parts[i : i + 2] for i in range(0, len(parts), 2))]
        return parts[0]

    def write(self, df: DataFrame, table: str, partition: str | None = None) -> str:
        """Write rows into a new folder that no version shows yet; returns its name."""
        folder = f"{table}/{uuid.uuid4().hex}"
        writer = df.write.partitionBy(partition) if partition else df.write
        writer.parquet(f"{self.root}/{folder}")
        return folder

    def publish(self, folders: dict[str, list[str]]) -> None:
        """Make these folders the newest version of all tables."""
        last = self._all().agg(F.max("version")).first()[0] or 0
        rows = [(last + 1, table, folder) for table, found in folders.items() for folder in found]
        self.spark.createDataFrame(rows, _FOLDERS).coalesce(1).write.mode("append").parquet(self.versions)
