"""Datasets for sharing: learners appear under pseudonyms."""

from __future__ import annotations

import hashlib
import hmac
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlog.plans.datasets import DATASET_COLUMNS
from armlog.session import reliable_checkpoint
from armlog.sinks.datasets import write_partitioned_parquet

KEY_FILE = "PSEUDONYM_KEY_FILE"


def read_key() -> bytes:
    """The secret key, from the file that the environment variable ``PSEUDONYM_KEY_FILE`` names."""
    with open(os.environ[KEY_FILE], "rb") as file:
        return file.read().strip()


def _with_pseudonyms(df: DataFrame, key: bytes) -> DataFrame:
    """Put a column ``learner`` before those of ``df``: a keyed hash (HMAC-SHA-256) of ``learner_id``.

    The key only travels inside the task's function: as a column expression it would show in
    plans and event logs.
    """
    if len(key) < 16:
        raise ValueError("the key must have 16 bytes at least")
    names = ["learner", *df.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["learner_id"].dictionary_encode()
            named = [hmac.new(key, str(i).encode(), hashlib.sha256).hexdigest() for i in ids.dictionary.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(named, pa.string()).take(ids.indices), *batch.columns], names=names)

    return df.mapInArrow(run, T.StructType([T.StructField("learner", T.StringType()), *df.schema.fields]))


def pseudonyms(learners: DataFrame, key: bytes) -> DataFrame:
    """(``learner``, ``learner_id``): the pseudonym of every distinct learner id.

    Without the key nobody can compute a pseudonym or test a guessed id; with the same key
    a learner keeps theirs.
    """
    known = learners.select(F.col("learner_id").cast("long")).where("learner_id is not null").distinct()
    return _with_pseudonyms(known, key)


def release_datasets(dataset: DataFrame, key: bytes, out_dir: str, names_dir: str) -> DataFrame:
    """Write the datasets with ``learner`` in place of ``learner_id``; return them as read back.

    The table from pseudonym to learner goes to ``names_dir``, which must not be shared.
    Rows without a learner have no pseudonym.  Each row's pseudonym is computed where the row
    is: a join would gather all rows of a learner in one task.
    """
    inside = lambda path: f"{path.rstrip('/')}/"
    if inside(names_dir).startswith(inside(out_dir)):
        raise ValueError("the table of pseudonyms must lie outside the released folder")
    dataset = reliable_checkpoint(dataset)
    pseudonyms(dataset, key).write.mode("overwrite").parquet(names_dir)
    columns = ["learner" if c == "learner_id" else c for c in DATASET_COLUMNS]
    released = _with_pseudonyms(dataset, key).select(columns)
    write_partitioned_parquet(released, out_dir)
    return dataset.sparkSession.read.schema(released.schema).parquet(out_dir).select(columns)
