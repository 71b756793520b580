"""A codebook of the exported datasets: what each column of each file holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armlog.model import BASE_COLUMNS, CONTEXT_FIELDS
from armlog.session import broadcast_bounded

_CELL = "struct<position:bigint,text:string,number:double>"


def _cell(position: Column, value: Column, number: Column | None = None) -> Column:
    """A value of one column; ``number`` is set where minimum, maximum and mean make sense."""
    number = F.lit(None) if number is None else number
    return F.struct(position.alias("position"), value.cast("string").alias("text"), number.alias("number")).cast(_CELL)


def dataset_codebook(dataset: DataFrame, labels: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per experiment of ``plan`` and column of its exported file, in header order.

    ``labels`` names and orders the context columns.  ``rows`` counts the file's rows,
    ``filled`` those with a value and ``distinct_values`` its different values; rewards and
    context values also have their range and mean.

    All columns of all experiments are profiled in one pass: each value becomes a row, and
    equal values of a column are counted together before they are shuffled.
    """
    # Adding 0.0 makes one value of 0.0 and -0.0.
    numeric = lambda c: F.col(c) + F.lit(0.0)
    base = [
        _cell(F.lit(i), numeric(c), numeric(c)) if c == "reward" else _cell(F.lit(i), F.col(c))
        for i, c in enumerate(BASE_COLUMNS, 1)
    ]
    cells = dataset.select("experiment", F.inline(F.array(*base)))

    names = broadcast_bounded(labels.select("experiment", "variable_id", "label", F.col("position").alias("place")))
    contexts = dataset.select("experiment", F.inline("contexts")).join(names, ["experiment", "variable_id"])
    first = len(BASE_COLUMNS) + 1 + (F.col("place") - 1) * len(CONTEXT_FIELDS)
    of_context = [
        _cell(first, F.col("value_id")),
        _cell(first + 1, numeric("value"), numeric("value")),
        _cell(first + 2, F.col("time")),
        _cell(first + 3, F.col("imputed")),
    ]
    cells = cells.union(contexts.select("experiment", F.inline(F.array(*of_context))))
    column = ["experiment", "position"]
    values = cells.where("text is not null").groupBy(*column, "text", "number").agg(F.count("*").alias("n"))
    profile = values.groupBy(*column).agg(
        F.sum("n").alias("filled"),
        F.count("*").alias("distinct_values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (F.sum(F.col("number") * F.col("n")) / F.sum("n")).alias("mean_value"),
    )

    plain = F.posexplode(F.array(*[F.lit(c) for c in BASE_COLUMNS])).alias("position", "column_name")
    header = plan.select("experiment", plain).withColumn("position", F.col("position").cast("long") + 1)
    four = F.posexplode(F.array(*[F.concat(F.lit(f"{c}_"), "label") for c in CONTEXT_FIELDS])).alias("k", "column_name")
    more = names.select("experiment", first.alias("first"), four)
    header = header.union(more.select("experiment", F.col("first") + F.col("k"), "column_name"))
    rows = dataset.groupBy("experiment").agg(F.count("*").alias("rows"))
    found = header.join(rows, "experiment", "left").join(profile, column, "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "filled", "distinct_values")]
    return found.select(*column, "column_name", *counts, "min_value", "max_value", "mean_value")
