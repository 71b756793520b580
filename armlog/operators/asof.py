"""As-of join as a sort-based sweep.

For every probe row (an arm assignment, say) find the nearest candidate row
(a reward, a context value) of the same key strictly after (``forward``) or
strictly before (``backward``) the probe's time.  Spark has no as-of join, and
a range join followed by a rank emits every (probe, candidate) pair of a key.
The sweep instead unions probes and candidates, sorts each key once by time and
carries the nearest candidate forward with ``last(..., ignorenulls=True)`` over
a running frame: O(n log n) per key and no pairs.

Skew.  A window puts one key in one task.  A key holding a large share of the
log (a load-test account) is therefore split into time buckets: the sweep runs
per (key, bucket), and a probe that finds nothing in its own bucket takes the
nearest candidate of the nearest non-empty bucket, computed from one summary
row per (key, bucket).  Hot keys are found from a sample of the input, so the
split plan is bounded by the sample size and is broadcast safely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlog.functions.expressions import epoch_micros
from armlog.session import broadcast_bounded, reliable_checkpoint

# Default number of rows above which one key is split into time buckets.
DEFAULT_MAX_ROWS_PER_KEY = 4_000_000

_T, _SIDE, _TIE, _B, _P, _C = "__t", "__side", "__tie", "__bucket", "__probe", "__cand"


@dataclass(frozen=True)
class SplitPlan:
    """Hot keys and the ascending time boundaries (microseconds) that cut each into buckets."""

    keys: tuple[str, ...]
    table: DataFrame  # keys..., __bounds array<bigint>
    max_bounds: int


def plan_hot_key_split(
    frames: list[tuple[DataFrame, str]],
    keys: list[str],
    max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY,
    sample_rows: int = 64,
    seed: int = 17,
) -> SplitPlan | None:
    """Find keys with more than about ``max_rows_per_key`` rows and choose their bucket boundaries.

    ``frames`` are (DataFrame, time column) pairs whose rows count towards a key.
    Keys are counted on a Bernoulli sample in which a key at the threshold is
    expected to show ``sample_rows`` rows; keys showing at least half that are
    hot, so the plan has at most 2 x (sampled rows) / ``sample_rows`` keys
    whatever the input size.  Every ``sample_rows``-th sampled time of a hot
    key is a bucket boundary, so buckets hold about ``max_rows_per_key`` rows
    each even when the key's rows come in bursts.  Rows with equal times always
    share a bucket.  Returns ``None`` when no key is hot.
    """
    fraction = min(1.0, sample_rows / float(max_rows_per_key))
    parts = [
        f.select(*keys, epoch_micros(t).alias(_T)).where(F.col(_T).isNotNull())
        for f, t in frames
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    if fraction < 1.0:
        rows = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    per_bucket = max(2, int(round(max_rows_per_key * fraction)))
    hot = reliable_checkpoint(
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= F.lit(max(2, per_bucket // 2)))
    )
    if hot.limit(1).count() == 0:
        return None
    sampled = rows.join(F.broadcast(hot.select(*keys)), keys, "left_semi")
    w = Window.partitionBy(*keys).orderBy(_T)
    bounds = (
        sampled.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") % F.lit(per_bucket) == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(_T)).alias("__bounds"))
    )
    table = reliable_checkpoint(
        hot.select(*keys)
        .join(bounds, keys, "left")
        .select(*keys, F.coalesce("__bounds", F.array().cast("array<bigint>")).alias("__bounds"))
    )
    longest = table.agg(F.max(F.size("__bounds"))).collect()[0][0] or 0
    return SplitPlan(tuple(keys), table, int(longest))


def _bucketed(df: DataFrame, time_col: str, split: SplitPlan | None) -> DataFrame:
    """Add the time bucket: the number of the key's boundaries at or before the time.

    NULL for keys that are not split.  The boundary count is found by a
    branch-free binary search, one projection per halving step.
    """
    if split is None:
        return df.withColumn(_B, F.lit(None).cast("long"))
    out = df.join(F.broadcast(split.table), list(split.keys), "left").withColumn("__us", epoch_micros(time_col))
    out = out.withColumn("__bi", F.lit(0))
    step = 1
    while step * 2 <= split.max_bounds:
        step *= 2
    while step >= 1:
        cand = F.col("__bi") + F.lit(step)
        ok = (cand <= F.size("__bounds")) & (F.element_at("__bounds", cand) <= F.col("__us"))
        out = out.withColumn("__bi", F.when(F.coalesce(ok, F.lit(False)), cand).otherwise(F.col("__bi")))
        step //= 2
    bucket = F.when(F.col("__bounds").isNotNull(), F.col("__bi"))
    return out.withColumn(_B, bucket.cast("long")).drop("__bounds", "__us", "__bi")


def with_each(rows: DataFrame, items: DataFrame, keys: list[str], split: SplitPlan | None) -> DataFrame:
    """Every row with each of the few distinct ``items`` of its key.

    A split (hot) key has very many rows, which a join would gather in one task; its items
    are sent to the rows instead, as long as they are few.  Keys without items give no row.
    """
    if split is None:
        return rows.join(items, keys)
    hot = F.broadcast(split.table.select(*keys))
    hot_items = broadcast_bounded(items.join(hot, keys, "left_semi"))
    usual = rows.join(hot, keys, "left_anti").join(items.join(hot, keys, "left_anti"), keys)
    return usual.unionByName(rows.join(hot, keys, "left_semi").join(hot_items, keys))


def asof_join(
    probes: DataFrame,
    candidates: DataFrame,
    *,
    by: list[str],
    probe_time: str,
    candidate_time: str,
    candidate_tie: str,
    candidate_fields: list[str],
    direction: str = "forward",
    prefer_highest_tie: bool = False,
    match: str = "match",
    split: SplitPlan | None = None,
) -> DataFrame:
    """Attach to every probe row its strict as-of match as a struct column.

    ``forward``: the candidate of the same ``by`` key with the smallest time
    strictly greater than the probe's time.  ``backward``: the largest time
    strictly smaller.  Candidates at equal times are decided by
    ``candidate_tie`` (lowest wins unless ``prefer_highest_tie``).  The match
    is a row, not a value: a candidate whose fields are NULL still wins.

    Every probe row comes out once with ``match`` = struct(candidate_fields,
    candidate_time, candidate_tie), or NULL when nothing matches, when a key
    column is NULL or when the probe time is NULL.  Probe rows that are exact
    copies of each other come out once.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    forward = direction == "forward"
    probe_cols = probes.columns
    cand_struct_cols = list(dict.fromkeys(candidate_fields + [candidate_time, candidate_tie]))

    key_ok = F.lit(True)
    for k in by:
        key_ok = key_ok & F.col(k).isNotNull()

    # Probes that cannot match go around the sweep (NULL keys would all land in one task).
    stray = probes.where(~key_ok | F.col(probe_time).isNull()).dropDuplicates()
    stray = stray.withColumn(match, F.lit(None).cast(_match_type(candidates, cand_struct_cols)))

    p = _bucketed(probes.where(key_ok & F.col(probe_time).isNotNull()), probe_time, split)
    c = _bucketed(candidates.where(key_ok & F.col(candidate_time).isNotNull()), candidate_time, split)

    # Keys and time travel once, as columns of the sweep, and are put back afterwards.
    beside = {**{k: F.col(k) for k in by}, probe_time: F.col(_T)}
    carried = [x for x in probe_cols if x not in beside]
    p_rows = p.select(
        *by,
        F.col(_B),
        F.col(probe_time).alias(_T),
        F.lit(0).alias(_SIDE),
        F.lit(None).cast("long").alias(_TIE),
        F.struct(*[F.col(x) for x in carried]).alias(_P),
        F.lit(None).cast(_match_type(candidates, cand_struct_cols)).alias(_C),
    )
    c_rows = c.select(
        *by,
        F.col(_B),
        F.col(candidate_time).alias(_T),
        F.lit(1).alias(_SIDE),
        F.col(candidate_tie).cast("long").alias(_TIE),
        F.lit(None).cast(p_rows.schema[_P].dataType).alias(_P),
        F.struct(*[F.col(x) for x in cand_struct_cols]).alias(_C),
    )
    rows = p_rows.unionByName(c_rows)

    # Order so that the preferred candidate is the last one seen before each probe;
    # at equal times probes sort before candidates, which makes the match strict.
    tie = F.col(_TIE).asc() if prefer_highest_tie else F.col(_TIE).desc()
    time_order = F.col(_T).desc() if forward else F.col(_T).asc()
    w = (
        Window.partitionBy(*by, _B)
        .orderBy(time_order, F.col(_SIDE).asc(), tie)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    swept = (
        rows.withColumn("__m", F.last(_C, ignorenulls=True).over(w))
        .where(F.col(_SIDE) == 0)
        .select(*by, _B, _T, _P, "__m")
        # Copies of one probe are identical rows in the same partition.
        .dropDuplicates([*by, _B, _T, _P])
    )

    if split is not None:
        swept = _carry_between_buckets(swept, c_rows, by, forward, prefer_highest_tie)
        swept = swept.withColumn("__m", F.coalesce("__m", "__carry")).drop("__carry")

    back = [beside.get(x, F.col(f"{_P}.{x}")).cast(probes.schema[x].dataType).alias(x) for x in probe_cols]
    out = swept.select(*back, F.col("__m").alias(match))
    return out.unionByName(stray)


def _carry_between_buckets(
    swept: DataFrame, c_rows: DataFrame, by: list[str], forward: bool, prefer_highest_tie: bool
) -> DataFrame:
    """For probes of split keys, the nearest candidate in a later (earlier) bucket."""
    hot_c = c_rows.where(F.col(_B).isNotNull())
    # The bucket's own nearest candidate as seen from outside: its first (forward)
    # or last (backward) candidate, ties decided as in the sweep.
    tie_key = F.col(_TIE) if forward != prefer_highest_tie else -F.col(_TIE)
    order = F.struct(F.col(_T).alias("t"), tie_key.alias("k"), F.col(_C).alias("c"))
    agg = F.min(order) if forward else F.max(order)
    summary = hot_c.groupBy(*by, _B).agg(agg.alias("__s")).select(
        *by, _B, F.lit(1).alias(_SIDE), F.col("__s.c").alias(_C)
    )
    probe_buckets = (
        swept.where(F.col(_B).isNotNull())
        .select(*by, _B)
        .distinct()
        .withColumn(_SIDE, F.lit(0))
        .withColumn(_C, F.lit(None).cast(summary.schema[_C].dataType))
    )
    bucket_order = F.col(_B).desc() if forward else F.col(_B).asc()
    w = (
        Window.partitionBy(*by)
        .orderBy(bucket_order, F.col(_SIDE).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry = (
        probe_buckets.unionByName(summary)
        .withColumn("__carry", F.last(_C, ignorenulls=True).over(w))
        .where(F.col(_SIDE) == 0)
        .select(*by, _B, "__carry")
    )
    # The sweep left its rows dealt by key and bucket, so only the summaries move; Spark
    # broadcasts them by itself if they turn out small.
    return swept.join(carry, [*by, _B], "left")


def _match_type(candidates: DataFrame, cols: list[str]):
    return candidates.select(F.struct(*[F.col(x) for x in cols]).alias("m")).schema["m"].dataType
