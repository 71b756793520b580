"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a job broadcasts without checking further.  Every table
# broadcast through ``broadcast_bounded`` is counted first; beyond the limit the
# join stays a shuffle join.
DEFAULT_BROADCAST_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (a machine-local folder would not survive
    the loss of the machine).  In local mode without the setting, a fresh
    folder under the system temp folder is taken and registered, so tests and
    single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="armlog-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/armlog-{purpose}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, larger: str | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The table is checkpointed first, so counting it does not make the caller
    compute it twice.  Beyond the bound Spark plans a shuffle join, of the kind that the
    join hint ``larger`` names if there is one.
    """
    stable = reliable_checkpoint(df)
    if stable.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(stable)
    return stable.hint(larger) if larger else stable
