"""Word hashing for whole Arrow batches of texts.

One pass over the batch's bytes cuts every text into words and hashes each word
to 64 bits, without a Python loop over texts or words.  Letters A-Z are
lower-cased; all other bytes (so all non-ASCII letters) stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_RANDOM = np.random.default_rng(20240229)
# A word's hash is the polynomial sum(value[byte] * STEP**position) modulo 2**64, mixed.
_STEP = 0x9E3779B97F4A7C15
_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _word_bytes(separators: set[int]) -> np.ndarray:
    return np.array([b not in separators for b in range(256)])


# Words are runs of bytes other than ASCII white space.
SPACED = _word_bytes({0x20, *range(0x09, 0x0E)})
# Words are runs of punctuation marks.
MARKS = _word_bytes({*range(0x21), *range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x7F, 0x100)})
# Words are runs of ASCII letters and digits and of any non-ASCII character.
ALPHANUMERIC = _word_bytes({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts: text i owns ``hashes[starts[i]:starts[i + 1]]``."""

    first: int  # index of the first text in its batch
    hashes: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text within this slice."""
        return np.repeat(np.arange(len(self)), self.counts())


_tables: dict[int, np.ndarray] = {}


def _powers(n: int, step: int = _STEP) -> np.ndarray:
    """The first ``n`` powers of ``step``, modulo 2**64."""
    if len(_tables.get(step, ())) < n:
        steps = np.full(n, step, np.uint64)
        steps[0] = 1
        _tables[step] = np.multiply.accumulate(steps)
    return _tables[step][:n]


def words(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray, slice_bytes: int = 1 << 20) -> Iterator[Words]:
    """Cut a string column into hashed words, a megabyte of text at a time.

    A null or empty text has no words.  Every slice holds at least one text, so
    a text longer than ``slice_bytes`` is a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + slice_bytes, "right")) - 1)
        yield _slice(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], word_bytes)
        i = j


def _slice(first: int, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = word_bytes[data]
    # A word starts where a text starts or where the byte before is a separator.
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begin[heads] = inside[heads]
    at = np.flatnonzero(begin)
    if not len(at):
        return Words(first, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    # Separators count as 0, and the common factor STEP**at is divided out afterwards.
    spelled = np.where(word_bytes, _VALUES[_LOWER], np.uint64(0))[data]
    spelled *= _powers(len(data))
    hashes = np.add.reduceat(spelled, at) * _powers(len(data), pow(_STEP, -1, 1 << 64))[at]
    return Words(first, mix(hashes), np.searchsorted(at, offsets))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(owner, hash) of every run of ``width`` words; a shorter text with words is one run."""
    n = found.counts()
    size = np.minimum(n, width)
    runs = np.where(n > 0, n - size + 1, 0)
    owner = np.repeat(np.arange(len(found)), runs)
    at = found.starts[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    total = size[owner].astype(np.uint64)
    for k in range(width):
        part = found.hashes[np.minimum(at + k, max(len(found.hashes) - 1, 0))] * _powers(width + 1)[k + 1]
        total = total + np.where(k < size[owner], part, np.uint64(0))
    return owner, mix(total)
