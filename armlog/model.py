"""Data model of the experiment event log.

The log is one entity-attribute-value table: every row is one logged value and
its role (arm assignment, reward, context value, policy internals) follows from
its variable and from which of ``policy_id`` / ``version_id`` are set.  Three
small dimension tables name experiments, variables and policies, and a text
list names the experiments a user asked to export.

``ExperimentLog`` bundles those DataFrames, cast to their declared types, and
``Conventions`` holds the names with a fixed meaning in the log.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("learner_id", T.LongType()),
        T.StructField("variable_id", T.LongType()),
        T.StructField("policy_id", T.LongType()),
        T.StructField("version_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

NAMED_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

REQUEST_LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

CONTEXT_STRUCT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("variable_id", T.LongType()),
        T.StructField("value_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("imputed", T.BooleanType()),
    ]
)

DATASET_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("assignment_id", T.LongType()),
        T.StructField("learner_id", T.LongType()),
        T.StructField("policy", T.StringType()),
        T.StructField("arm", T.StringType()),
        T.StructField("arm_time", T.TimestampNTZType()),
        T.StructField("reward_value_id", T.LongType()),
        T.StructField("reward_name", T.StringType()),
        T.StructField("reward", T.DoubleType()),
        T.StructField("reward_time", T.TimestampNTZType()),
        T.StructField("contexts", T.ArrayType(CONTEXT_STRUCT)),
    ]
)

# The nine leading columns of an exported wide dataset, in file order.
BASE_COLUMNS = (
    "assignment_id",
    "learner_id",
    "policy",
    "arm",
    "arm_time",
    "reward_value_id",
    "reward_name",
    "reward",
    "reward_time",
)

# The four per-context column prefixes of an exported wide dataset, in file order.
CONTEXT_FIELDS = ("context_value_id", "context_value", "context_time", "context_imputed")

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("learner_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Conventions:
    """Names with a fixed meaning in the log.

    ``assignment_variable`` marks arm assignments.  ``reserved_names`` are
    variables that are neither rewards nor contexts: the policy's internal
    draws, its mode flag, the assignment variable and the empty name (the
    spelling ``precesion_draw`` is the one the logging system uses).
    ``imputed_marker`` is the exact text of a default (imputed) context value.
    """

    assignment_variable: str = "version"
    reserved_names: tuple[str, ...] = ("UR_or_TSCONTEXTUAL", "coef_draw", "precesion_draw", "version", "")
    imputed_marker: str = "Init Context"
    posterior_draw_names: tuple[str, ...] = ("coef_draw", "precesion_draw")
    uniform_policy: str = "even_random"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and cast it to ``schema`` (columns by name, in order)."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class ExperimentLog:
    """The log, its dimension tables and (optionally) the request list."""

    observations: DataFrame
    experiments: DataFrame
    variables: DataFrame
    policies: DataFrame
    request_lines: DataFrame | None = None
    conventions: Conventions = field(default_factory=Conventions)
    # Small tables derived once from this log (the reward plan), shared by its jobs.
    derived: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str, conventions: Conventions | None = None) -> "ExperimentLog":
        """Load the five tables from ``<data_dir>/<table>.parquet``."""
        base = data_dir.rstrip("/")
        return cls(
            observations=read_table(spark, f"{base}/observations.parquet", OBSERVATIONS_SCHEMA),
            experiments=read_table(spark, f"{base}/experiments.parquet", NAMED_SCHEMA),
            variables=read_table(spark, f"{base}/variables.parquet", NAMED_SCHEMA),
            policies=read_table(spark, f"{base}/policies.parquet", NAMED_SCHEMA),
            request_lines=read_table(spark, f"{base}/request_lines.parquet", REQUEST_LINES_SCHEMA),
            conventions=conventions or Conventions(),
        )

    @property
    def spark(self) -> SparkSession:
        return self.observations.sparkSession

    def with_observations(self, observations: DataFrame) -> "ExperimentLog":
        """The same dimensions over another log (a batch, a sample, a staged copy)."""
        return ExperimentLog(
            observations, self.experiments, self.variables, self.policies, self.request_lines, self.conventions
        )

    # Variable ids with a fixed meaning.  The variables table is a small
    # dimension, so its ids are resolved once and inlined as literals, which
    # lets the filters reach the Parquet scan of the log.

    @cached_property
    def assignment_variable_id(self) -> int | None:
        """Lowest variables.id named exactly like the assignment variable."""
        row = (
            self.variables.where(F.col("name") == self.conventions.assignment_variable)
            .agg(F.min("id").alias("id"))
            .collect()[0]
        )
        return row["id"]

    @cached_property
    def reserved_variable_ids(self) -> list[int]:
        """Ids of every variable whose name is reserved (exact comparison)."""
        rows = (
            self.variables.where(F.col("name").isin(list(self.conventions.reserved_names)))
            .select("id")
            .distinct()
            .collect()
        )
        return sorted(r["id"] for r in rows)

    def is_assignment(self) -> Column:
        vid = self.assignment_variable_id
        if vid is None:
            return F.lit(False)
        return F.col("variable_id") == F.lit(vid)

    def is_reserved(self, column: str = "variable_id") -> Column:
        ids = self.reserved_variable_ids
        if not ids:
            return F.lit(False)
        return F.col(column).isin(ids)


def distinct_rows(observations: DataFrame) -> DataFrame:
    """One row per log id: re-delivered copies share the id and all columns."""
    return observations.dropDuplicates(["id"])
