"""Incremental maintenance of keyed result tables from a growing log.

Each result row depends only on the log rows of one key (an experiment and
learner, say) plus small global tables (the reward plan).  The engine keeps:

* ``log/``      - every received row, partitioned by ``batch`` and ``bucket``
                  (a hash of the key), written once per batch;
* ``result/``   - the maintained table, partitioned by ``bucket``;
* ``batches/``  - one marker per merged batch id;
* ``deltas/``   - per batch, the counts of the ids it added, from which the
                  global table (the reward plan) before and after a batch is derived.

Merging a batch stores its rows, recomputes the result of the buckets its
keys fall into from all stored rows of those buckets, and replaces just those
bucket partitions (dynamic partition overwrite).  Every replaced partition also
gets a row that only marks it as written, so a bucket left without results loses
its old ones.  Late rows therefore revise
earlier results in place, copies are removed by the recomputation, and a
replayed batch id is skipped.  A batch that changes the global table (an
experiment's inferred reward variable) recomputes every bucket.

Every step is idempotent, so a stream restarted from its checkpoint after a
failure can replay its last batch safely.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


@dataclass
class BucketedTable:
    """A result table maintained by recomputing the buckets touched by each batch.

    ``bucket_of(df)`` maps log rows (and result rows) to a bucket column
    expression.  ``compute(rows, plan)`` builds result rows from the stored
    log rows of some buckets and the current global table.  The global table
    comes from counts kept incrementally: ``counts_of(new_rows)`` counts the
    rows of a batch whose ids were not stored before (rows sharing an id are
    copies, so they share a bucket), the counts are added to the stored ones,
    and ``plan_of(counts)`` turns them into the global table.  When the global
    table changes, every bucket is recomputed.
    """

    state_dir: str
    bucket_of: Callable[[DataFrame], Column]
    compute: Callable[[DataFrame, DataFrame], DataFrame]
    counts_of: Callable[[DataFrame], DataFrame]
    plan_of: Callable[[DataFrame], DataFrame]
    count_keys: tuple[str, ...] = ("experiment_id", "variable_id")

    def _marker(self, batch_id: int) -> str:
        return f"{self.state_dir}/batches/batch_id={int(batch_id)}"

    def merged(self, spark: SparkSession, batch_id: int) -> bool:
        return path_exists(spark, self._marker(batch_id))

    def _plans(
        self, spark: SparkSession, tagged: DataFrame, touched: list[int], batch_id: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """The global table with this batch, and as of the merged batches (none before the first).

        The delta of a batch is written under its own id, so a batch replayed
        after a failure replaces its delta instead of adding it twice.
        """
        earlier = spark.read.parquet(f"{self.state_dir}/log").where(
            F.col("bucket").isin(touched) & (F.col("batch") != F.lit(int(batch_id)))
        )
        new_rows = tagged.join(earlier.select("bucket", "id"), ["bucket", "id"], "left_anti").drop("bucket")
        deltas = f"{self.state_dir}/deltas"
        self.counts_of(new_rows).write.mode("overwrite").parquet(f"{deltas}/batch={int(batch_id)}")
        counts = spark.read.parquet(deltas)

        def plan(found: DataFrame) -> DataFrame:
            return self.plan_of(found.groupBy(*self.count_keys).agg(F.sum("n").alias("n")))

        if not path_exists(spark, f"{self.state_dir}/batches"):
            return plan(counts), None
        merged = spark.read.parquet(f"{self.state_dir}/batches").select(F.col("batch_id").alias("batch"))
        return plan(counts), plan(counts.join(merged, "batch", "left_semi"))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of log rows; a batch id merged before is skipped."""
        spark = batch.sparkSession
        if self.merged(spark, batch_id):
            return
        tagged = batch.withColumn("bucket", self.bucket_of(batch))
        tagged.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.state_dir}/log/batch={int(batch_id)}")
        tagged = spark.read.parquet(f"{self.state_dir}/log/batch={int(batch_id)}")
        # Bucket numbers are small integers (at most the bucket count), so they are listed on the driver.
        touched = sorted(r["bucket"] for r in tagged.select("bucket").distinct().collect())
        plan, old = self._plans(spark, tagged, touched, batch_id)
        stored = spark.read.parquet(f"{self.state_dir}/log").drop("batch")
        if old is not None and (plan.exceptAll(old).limit(1).count() or old.exceptAll(plan).limit(1).count()):
            touched = sorted(r["bucket"] for r in stored.select("bucket").distinct().collect())
        result = self.compute(stored.where(F.col("bucket").isin(touched)).drop("bucket"), plan)
        result = result.withColumns({"bucket": self.bucket_of(result), "__written": F.lit(False)})
        written = spark.createDataFrame([(b, True) for b in touched], "bucket int, __written boolean")
        (
            result.unionByName(written, allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(f"{self.state_dir}/result")
        )
        spark.createDataFrame([(int(batch_id),)], "batch_id bigint").write.mode("overwrite").parquet(self._marker(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.state_dir}/result").where("not __written").drop("bucket", "__written")


def hash_bucket(*cols: str, buckets: int = 64) -> Callable[[DataFrame], Column]:
    """Bucket function: pmod(xxhash64(cols), buckets)."""

    def bucket(df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")

    return bucket


def run_stream(stream: DataFrame, table: BucketedTable, checkpoint: str, *, available_now: bool = True):
    """Drive ``table`` from a streaming DataFrame of log rows with ``foreachBatch``.

    The stream's checkpoint records committed batches; after a stop the
    stream resumes from the last committed batch, and a batch replayed after a
    failure is skipped by the table's markers.
    """
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: table.merge(df, batch_id)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
