"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.session import scratch_dir

_LINK = "a long, b long"


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, purpose: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it from there.

    ``batch_bytes`` bounds the Arrow batches that the write sends to Python workers.  Spark's
    own bound is 64 MB, which every task needs several times over beside its heap.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    usual = spark.conf.get(_BATCH_BYTES)
    try:
        if batch_bytes is not None:
            spark.conf.set(_BATCH_BYTES, str(batch_bytes))
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_BYTES, usual)
    return spark.read.schema(df.schema).parquet(path)


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct nodes of some links and the smallest node connected to each."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:  # every node takes its neighbours' smallest root, then its root's root
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        new = new[new[new]]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _contract(links: DataFrame) -> DataFrame:
    """Replace each partition's links by one from every node to its smallest connected node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = b = np.zeros(0, np.int64)
        for batch in batches:
            a, b = np.append(a, batch["a"].to_numpy()), np.append(b, batch["b"].to_numpy())
            if len(a) > 1_000_000:
                a, b = roots(a, b)
        a, b = roots(a, b)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return links.mapInArrow(run, _LINK)


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from every node that has a link.

    ``links`` has two long columns, ``a`` and ``b``.  Each round joins every node's
    neighbours to the smallest of them, first over all links, then over those to smaller
    nodes; it ends when nothing changes, after a number of rounds that grows with the
    logarithm of the longest path.  No node's links are gathered in one place.
    """
    current = stored(_contract(links.where("a <> b")), "links")
    before = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        current = stored(small.where("a <> b").distinct(), "links")
        now = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    top = current.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(top)
