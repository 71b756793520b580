"""Remove learners from stored tables, for example after they withdrew their consent.

The journal folder of an erasure makes it restartable.  For each store it first receives
the number of rows to remove and the rows to keep of every partition concerned; only when
both are complete are these partitions replaced.  Whatever step a run stops at, the next
run with the same journal goes on there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlog.session import broadcast_bounded, exists

_REMOVED = "learner_id long, store string, rows long"


@dataclass(frozen=True)
class Store:
    """A folder of files with a ``learner_id`` column, partitioned by one column or none."""

    name: str
    path: str
    schema: T.StructType
    partition: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partitioned: bool = False) -> None:
        writer = df.write.mode("overwrite").format(self.format).options(**self.options)
        if partitioned:
            writer = writer.partitionBy(self.partition).option("partitionOverwriteMode", "dynamic")
        writer.save(path)


def _once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path`` by this or an earlier run."""
    if not exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_any(column: str, values: list) -> Column:
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def _replace(store: Store, kept: DataFrame, partitions: list) -> None:
    """Put the kept rows in the place of everything in these partitions."""
    if store.partition is None:
        store.write(kept, store.path)
        return
    store.write(kept, store.path, partitioned=True)
    # A partition that keeps no row isn't replaced by the write above.
    left = {r[0] for r in kept.select(store.partition).distinct().collect()}
    catalog = kept.sparkSession.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog
    for value in set(partitions) - left:
        text = None if value is None else str(value)
        folder = catalog.ExternalCatalogUtils.getPartitionPathString(store.partition, text)
        store.write(kept.drop(store.partition).limit(0), f"{store.path}/{folder}")


def _erase_from(store: Store, learners: DataFrame, journal: str) -> DataFrame:
    spark = learners.sparkSession
    rows = spark.read.format(store.format).options(**store.options).schema(store.schema).load(store.path)
    partition = F.col(store.partition) if store.partition else F.lit(None).cast("string")
    found = rows.join(learners, "learner_id", "left_semi").groupBy("learner_id", partition.alias("part"))
    removed = _once(found.agg(F.count("*").alias("rows")), f"{journal}/removed")
    if not exists(spark, f"{journal}/done/_SUCCESS") and not removed.isEmpty():
        # One value per partition folder of the store.
        partitions = [r["part"] for r in removed.select("part").distinct().collect()]
        touched = rows.where(_is_any(store.partition, partitions)) if store.partition else rows
        kept = _once(touched.join(learners, "learner_id", "left_anti").select(store.schema.names), f"{journal}/kept")
        _replace(store, kept, partitions)
        removed.limit(0).write.mode("overwrite").parquet(f"{journal}/done")
        kept.limit(0).write.mode("overwrite").parquet(f"{journal}/kept")
    return removed.groupBy("learner_id").agg(F.sum("rows").alias("rows")).withColumn("store", F.lit(store.name))


def erase_learners(stores: list[Store], learners: DataFrame, journal: str) -> DataFrame:
    """Remove all rows of ``learners`` (``learner_id``) from the stores; all other rows stay as they are.

    Rows without a learner stay.  Files are replaced, so none is left that holds erased
    rows; where a table has several versions, list the folders of all as stores of one name.
    ``journal`` is a folder of this erasure alone: a run with the same folder completes what
    an earlier one began, with the learners that one was given, and returns the same counts.
    Nothing else may write to the stores meanwhile, and readers may miss rows.

    Returns ``learner_id``, ``store`` and the ``rows`` removed there, for stores that held any.
    """
    wanted = _once(learners.select(F.col("learner_id").cast("long")).where("learner_id is not null").distinct(), f"{journal}/learners")
    wanted = broadcast_bounded(wanted)
    out = learners.sparkSession.createDataFrame([], _REMOVED)
    for i, store in enumerate(stores):
        out = out.unionByName(_erase_from(store, wanted, f"{journal}/store-{i}"))
    return out.groupBy("learner_id", "store").agg(F.sum("rows").alias("rows"))
