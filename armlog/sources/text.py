"""The user's list of experiments to export, one name per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlog.model import REQUEST_LINES_SCHEMA


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file as (line), exactly as typed apart from the line break.

    Spark's text reader splits on \\n, \\r and \\r\\n; to keep a trailing
    carriage return as part of the name, lines are split on \\n only.
    """
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line")).select(
        [F.col(f.name) for f in REQUEST_LINES_SCHEMA.fields]
    )
