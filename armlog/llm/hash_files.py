"""Sorted hash arrays in shared files, which workers map into memory.

A table too large to broadcast is written as records sorted by a 64-bit hash, each file
owning a range of hashes.  A lookup by binary search then reads only the pages it needs.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from armlog.session import scratch_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A URL for this run's files under the shared checkpoint folder."""
    path = scratch_dir(spark, purpose)
    return path if "://" in path else "file://" + path.removeprefix("file:")


def file_of(hashes: np.ndarray, files: int) -> np.ndarray:
    """Files own equal ranges of the upper 32 bits, so sorted hashes have sorted file numbers."""
    return ((hashes >> np.uint64(32)) * np.uint64(files) >> np.uint64(32)).astype(np.int64)


def store(folder: str, name: str, values: np.ndarray) -> None:
    """Write one file whole: a repeated task replaces it by the same bytes."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(values.tobytes())
    system.move(part, f"{path}/{name}")


def _mapped(folder: str, name: str, dtype: np.dtype) -> np.ndarray:
    """A file of sorted records, mapped into memory; fetched first if its store isn't mounted."""
    system, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if system.get_file_info(path).size in (None, 0):
        return np.zeros(0, dtype)
    if system.type_name == "local":
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, "r")


class HashFiles:
    """The files ``{kind}-{number}`` of one table; ``dtype``'s first field is the hash."""

    def __init__(self, folder: str, kind: str, files: int, dtype: np.dtype) -> None:
        self.folder, self.kind, self.files, self.dtype = folder, kind, files, dtype
        self.maps: dict[int, np.ndarray] = {}

    def find(self, hashes: np.ndarray, of: np.ndarray | None = None) -> np.ndarray:
        """The record of each of the sorted hashes; zeros where there is none.

        ``of`` gives the hashes' file numbers if something else deals them; they are sorted by it first.
        """
        out = np.zeros(len(hashes), self.dtype)
        cuts = np.searchsorted(file_of(hashes, self.files) if of is None else of, np.arange(self.files + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            if k not in self.maps:
                self.maps[k] = _mapped(self.folder, f"{self.kind}-{k}", self.dtype)
            stored, wanted = self.maps[k], hashes[cuts[k] : cuts[k + 1]]
            if len(stored):
                keys = stored[self.dtype.names[0]]
                at = np.minimum(np.searchsorted(keys, wanted), len(stored) - 1)
                same = keys[at] == wanted
                out[cuts[k] : cuts[k + 1]][same] = stored[at[same]]
        return out
