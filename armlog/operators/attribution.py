"""Last-touch attribution.

When several probe rows matched the same candidate, only the one with the
highest id keeps the candidate's value columns; the others keep the match id
but have the value columns blanked.  No row is dropped and a losing row does
not move on to another candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.functions.expressions import equal_within


def keep_last(
    df: DataFrame,
    *,
    match_id: str,
    row_id: str,
    blank: list[str],
    flag: str = "credited",
    winner: str | None = None,
    sharers: str | None = None,
) -> DataFrame:
    """Blank ``blank`` columns on every row that is not the highest ``row_id`` of its ``match_id``.

    Winners are found with a grouped aggregate (map-side partial aggregation,
    so a match shared by very many rows is no hot task).  They are joined back on
    ``row_id``, by which later steps join too, so the rows are shuffled once for all of
    these.  Only if ``winner`` or ``sharers`` name columns to add, which losing rows need
    as well, are they joined on ``match_id``; adaptive execution splits a skewed join partition, and
    rows without a match are dealt by their own id, as they may be most of the table.
    """
    matched = df.where(F.col(match_id).isNotNull())
    winners = matched.groupBy(match_id).agg(
        F.max(row_id).alias("__winner"), F.count(F.lit(1)).alias("__sharers")
    )
    if winner or sharers:
        joined = (
            df.withColumn("__dealt", F.coalesce(match_id, row_id))
            .join(winners.withColumn("__dealt", F.col(match_id)), [match_id, "__dealt"], "left")
        )
        won = F.col(match_id).isNotNull() & (F.col(row_id) == F.col("__winner"))
    else:
        winners = winners.select("__winner", F.col(match_id).alias("__match"))
        same = (F.col(row_id) == F.col("__winner")) & equal_within("__match", match_id)
        joined = df.join(winners, same, "left")
        won = F.col("__winner").isNotNull()
    out = joined.withColumn(flag, F.coalesce(won, F.lit(False)))
    for c in blank:
        out = out.withColumn(c, F.when(F.col(flag), F.col(c)))
    keep = [*df.columns, flag]
    extra = []
    if winner:
        extra.append(F.col("__winner").alias(winner))
    if sharers:
        extra.append(F.col("__sharers").alias(sharers))
    return out.select(*keep, *extra)
