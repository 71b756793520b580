"""Running a NumPy function over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


ROWS = 2000


def derive(
    df: DataFrame,
    keep: list[str],
    reads: list[str],
    adds: str,
    start: Callable[[], Callable[[pa.RecordBatch], list[Any]]],
    rows: int = ROWS,
) -> DataFrame:
    """The ``keep`` columns of ``df`` and new columns computed batch by batch.

    ``adds`` names and types the new columns; a kept column with the same name is
    replaced.  ``start`` runs once in each task and returns the function that
    maps a batch with the ``reads`` columns, of at most ``rows`` rows, to one array per new column.
    """
    added = T.StructType.fromDDL(adds)
    keep = [c for c in dict.fromkeys(keep) if c not in added.names]
    schema = T.StructType([df.schema[c] for c in keep] + added.fields)

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for whole in found:
            for at in range(0, whole.num_rows, rows):  # results are as long as texts: a few at a time
                batch = whole.slice(at, rows)
                new = [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x) for x in compute(batch)]
                yield pa.RecordBatch.from_arrays([batch[c] for c in keep] + new, names=schema.names)

    columns = dict.fromkeys([*keep, *reads])
    return df.select([df[c] for c in columns]).mapInArrow(run, schema)


def shared(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast a value whose size its caller has bounded; call the result inside tasks."""
    sent = spark.sparkContext.broadcast(value)
    return lambda: sent.value


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each run ``values[starts[i]:starts[i + 1]]`` along the first axis; empty runs give 0."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        out[full] = np.add.reduceat(values, starts[full], axis=0)
    return out


def whole_groups(found: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by ``keys``, cut only between groups, with the places where groups start and the end.

    The memory of one group is needed at a time, whatever the batches' size.
    """

    def starts(batch: pa.RecordBatch) -> np.ndarray:
        new = np.ones(batch.num_rows, bool)
        same = [batch[c].to_numpy(zero_copy_only=False) for c in keys]
        new[1:] = np.any([x[1:] != x[:-1] for x in same], axis=0)
        return np.flatnonzero(new)

    held: list[pa.RecordBatch] = []
    for batch in found:
        if not batch.num_rows:
            continue
        together = pa.concat_batches([*held, batch])
        at = starts(together)
        if at[-1]:
            yield together.slice(0, at[-1]), at
        held = [together.slice(at[-1])]
    if held:
        yield held[0], np.array([0, held[0].num_rows])
