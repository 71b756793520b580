"""Exact grouped quantiles that stay exact for groups of any size.

Spark's ``percentile`` is exact (linear interpolation at position p*(n-1)) but
keeps each group's distinct values in one task's memory.  Groups up to
``max_in_memory`` values use it.  Larger groups go through a distributed
selection on integer values: every pass counts the group's values in 4096
equal-width bins of the current range and narrows each target rank to one bin,
so a 64-bit range needs at most six passes, each a scan with map-side partial
aggregation.  Only one small row per (group, target rank) is kept between
passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlog.session import reliable_checkpoint

DEFAULT_MAX_IN_MEMORY = 2_000_000
BINS = 4096


def exact_quantiles(
    df: DataFrame,
    groups: list[str],
    value: str,
    probs: dict[str, float],
    *,
    max_in_memory: int = DEFAULT_MAX_IN_MEMORY,
    scale: float = 1.0,
) -> DataFrame:
    """Per group, the quantile of ``value`` (a BIGINT column) at each probability.

    Returns ``groups`` plus one DOUBLE column per entry of ``probs``
    (output name -> probability), each divided by ``scale``.  NULL values are
    ignored.  Groups without values get no row.
    """
    values = df.select(*groups, F.col(value).cast("long").alias("__v")).where(F.col("__v").isNotNull())
    sizes = reliable_checkpoint(values.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n")))
    largest = sizes.agg(F.max("__n")).collect()[0][0] or 0
    names = list(probs)
    if largest <= max_in_memory:
        agg = [(F.percentile(F.col("__v"), probs[n]) / F.lit(scale)).alias(n) for n in names]
        return values.groupBy(*groups).agg(*agg)

    # Joins on the group's columns as one struct keep the groups with NULL keys.
    names_in_group, groups = groups, ["__group"]
    values = values.select(F.struct(*names_in_group).alias("__group"), "__v")
    sizes = sizes.select(F.struct(*names_in_group).alias("__group"), "__n")
    small = sizes.where(F.col("__n") <= max_in_memory).select(*groups)
    big = sizes.where(F.col("__n") > max_in_memory)
    in_memory = values.join(small, groups, "left_semi").groupBy(*groups).agg(
        *[(F.percentile(F.col("__v"), probs[n]) / F.lit(scale)).alias(n) for n in names]
    )
    selected = _select_large(values.join(big.select(*groups), groups, "left_semi"), big, groups, probs, scale)
    found = in_memory.unionByName(selected)
    return found.select(*(F.col("__group")[c].alias(c) for c in names_in_group), *names)


def _select_large(values: DataFrame, sizes: DataFrame, groups: list[str], probs: dict[str, float], scale: float) -> DataFrame:
    ranges = values.groupBy(*groups).agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    # Target ranks (0-based): floor and ceil of p*(n-1) for every probability.
    pos = [F.struct(F.lit(n).alias("q"), (F.lit(p) * (F.col("__n") - 1)).alias("pos")) for n, p in probs.items()]
    targets = sizes.select(*groups, F.explode(F.array(*pos)).alias("t")).select(
        *groups, "t.q", "t.pos", F.floor("t.pos").cast("long").alias("k_lo"), F.ceil("t.pos").cast("long").alias("k_hi")
    )
    ranks = targets.select(*groups, F.explode(F.array("k_lo", "k_hi")).alias("__k")).distinct()
    state = reliable_checkpoint(
        ranks.join(ranges, groups).select(*groups, "__k", "__lo", "__hi", F.lit(0).cast("long").alias("__below"))
    )
    for _ in range(8):
        active = state.where(F.col("__lo") < F.col("__hi"))
        if active.limit(1).count() == 0:
            break
        done = state.where(F.col("__lo") >= F.col("__hi"))
        width = F.ceil((F.col("__hi") - F.col("__lo") + 1) / F.lit(BINS)).cast("long")
        act = active.withColumn("__w", width)
        counts = (
            values.join(F.broadcast(act), groups)
            .where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
            .withColumn("__bin", F.floor((F.col("__v") - F.col("__lo")) / F.col("__w")).cast("long"))
            .groupBy(*groups, "__k", "__lo", "__hi", "__below", "__w", "__bin")
            .agg(F.count(F.lit(1)).alias("__c"))
        )
        w = Window.partitionBy(*groups, "__k").orderBy("__bin")
        located = (
            counts.withColumn("__cum", F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("__prev", F.col("__cum") - F.col("__c"))
            .where((F.col("__below") + F.col("__prev") <= F.col("__k")) & (F.col("__below") + F.col("__cum") > F.col("__k")))
            .select(
                *groups,
                "__k",
                (F.col("__lo") + F.col("__bin") * F.col("__w")).alias("__nlo"),
                F.least(F.col("__hi"), F.col("__lo") + (F.col("__bin") + 1) * F.col("__w") - 1).alias("__nhi"),
                (F.col("__below") + F.col("__prev")).alias("__nbelow"),
            )
        )
        # Tighten the new range to the values actually present in it.
        tight = (
            values.join(F.broadcast(located), groups)
            .where((F.col("__v") >= F.col("__nlo")) & (F.col("__v") <= F.col("__nhi")))
            .groupBy(*groups, "__k", "__nbelow")
            .agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
            .select(*groups, "__k", "__lo", "__hi", F.col("__nbelow").alias("__below"))
        )
        state = reliable_checkpoint(done.unionByName(tight))
    picked = state.select(*groups, "__k", F.col("__lo").alias("__val"))
    lo = picked.select(*groups, F.col("__k").alias("k_lo"), F.col("__val").alias("v_lo"))
    hi = picked.select(*groups, F.col("__k").alias("k_hi"), F.col("__val").alias("v_hi"))
    joined = targets.join(lo, [*groups, "k_lo"]).join(hi, [*groups, "k_hi"])
    value = (F.col("v_lo") + (F.col("pos") - F.col("k_lo")) * (F.col("v_hi") - F.col("v_lo"))) / F.lit(scale)
    return joined.groupBy(*groups).pivot("q", list(probs)).agg(F.first(value))
