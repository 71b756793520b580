"""Compare two exports of the datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.functions.expressions import equal_within
from armlog.plans.datasets import DATASET_COLUMNS

KEY = ("experiment", "assignment_id")


def export_changes(
    previous: DataFrame, current: DataFrame, key: tuple[str, ...] = KEY, columns: list[str] | None = None
) -> DataFrame:
    """The rows that differ: ``key``, ``change`` and ``changed_columns``.

    ``change`` is ``added``, ``removed`` or ``changed``; only changed rows name columns, in
    the order of ``columns``.  Values are compared with their types, nested ones whole; NULL
    equals NULL and NaN equals NaN.  Keys are unique and not null in both exports.

    Rows are joined on the last key column, by which datasets are dealt when they are built,
    so whole rows aren't shuffled again.
    """
    columns = [c for c in columns or DATASET_COLUMNS if c not in key]
    sides = {"old": previous, "new": current}
    old, new = (
        df.select(*[F.col(k).alias(f"{name}_{k}") for k in key], F.struct(*columns).alias(name)) for name, df in sides.items()
    )
    same = F.col(f"old_{key[-1]}") == F.col(f"new_{key[-1]}")
    for k in key[:-1]:
        same = same & equal_within(f"old_{k}", f"new_{k}")
    keys = [F.coalesce(f"old_{k}", f"new_{k}").alias(k) for k in key]
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    named = F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    found = old.join(new, same, "full").select(*keys, change.alias("change"), named.alias("changed_columns"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
