"""Neighbour rows and running maxima within ordered keys, without hot tasks.

``lag`` / ``lead`` over ``Window.partitionBy(key)`` put a whole key in one
task.  Here every key is cut into buckets (a day of the order time, a block
of ids); the window runs per (key, bucket), and the first (last) row of a
bucket takes its neighbour from the nearest non-empty bucket, found from one
summary row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour(
    df: DataFrame,
    *,
    by: list[str],
    order: list[str],
    bucket: Column,
    fields: list[str],
    direction: str = "previous",
    out: str = "neighbour",
) -> DataFrame:
    """Add ``out``: struct of ``fields`` of the previous (next) row of the same ``by`` key.

    Rows are ordered by ``order`` (ascending, no NULLs); ``bucket`` must be
    non-decreasing in that order.  The struct is NULL for the first (last) row.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prev = direction == "previous"
    item_cols = list(dict.fromkeys(order + fields))
    item = F.struct(*[F.col(c) for c in item_cols])
    b = df.withColumn("__b", bucket)
    w = Window.partitionBy(*by, "__b").orderBy(*order)
    inside = b.withColumn("__n", F.lag(item, 1).over(w) if prev else F.lead(item, 1).over(w))
    # Nearest row of the neighbouring non-empty bucket: its last (first) row.
    summary = b.groupBy(*by, "__b").agg((F.max(item) if prev else F.min(item)).alias("__s"))
    sw = Window.partitionBy(*by).orderBy("__b")
    carry = summary.select(
        *by, "__b", (F.lag("__s", 1).over(sw) if prev else F.lead("__s", 1).over(sw)).alias("__carry")
    )
    first = inside.where(F.col("__n").isNull())
    edge = _null_safe_left_join(first, carry, [*by, "__b"])
    edge = edge.withColumn("__n", F.col("__carry")).drop("__carry")
    merged = inside.where(F.col("__n").isNotNull()).unionByName(edge)
    picked = F.when(F.col("__n").isNotNull(), F.struct(*[F.col(f"__n.{c}").alias(c) for c in fields]))
    return merged.withColumn(out, picked).drop("__b", "__n")


def running_max_before(
    df: DataFrame,
    *,
    by: list[str],
    order: str,
    bucket: Column,
    value: str,
    out: str = "max_before",
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows of the same key strictly earlier in ``order``.

    ``order`` must be unique within a key and ``bucket`` non-decreasing in it.
    """
    b = df.withColumn("__b", bucket)
    w = Window.partitionBy(*by, "__b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = b.withColumn("__in", F.max(value).over(w))
    summary = b.groupBy(*by, "__b").agg(F.max(value).alias("__bm"))
    sw = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*by, "__b", F.max("__bm").over(sw).alias("__carry"))
    return (
        _null_safe_left_join(inside, carry, [*by, "__b"])
        .withColumn(out, F.greatest("__in", "__carry"))
        .drop("__b", "__in", "__carry")
    )


def _null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL key values match each other."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])
