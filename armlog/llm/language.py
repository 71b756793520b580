"""Language identification of mixed-language documents.

Every language is a distribution over hashed byte trigrams, counted by Spark over
all labelled texts.  A document is a mixture: each of its words comes from one
language, and expectation maximisation estimates the share of every language from
the words' trigram likelihoods.  The reported set of languages is the one with the
best likelihood after a penalty for its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.llm.batches import derive, shared, sums

BUCKETS = 1 << 16
UNKNOWN = "und"
# Lower-cased letters keep their byte; everything else separates words.
_LETTERS = np.frombuffer(
    bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower()), np.uint8
)


@dataclass
class LanguageModel:
    """Natural-log trigram probabilities, one row of ``BUCKETS`` values per language."""

    languages: list[str]
    log_likelihood: np.ndarray


def _slices(texts: pa.Array, slice_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, letters with separators as blanks, offsets) for a megabyte at a time."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + slice_bytes, "right")) - 1)
        yield i, _LETTERS[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i]
        i = j


def _trigrams(letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bucket for each byte: the trigram of that byte and its two neighbours in the same text."""
    before, after = (np.full(len(letters), 0x20, np.uint32) for _ in range(2))
    before[1:], after[:-1] = letters[:-1], letters[1:]
    full = np.flatnonzero(np.diff(offsets))
    before[offsets[full]] = after[offsets[full + 1] - 1] = 0x20
    code = before << 16 | letters.astype(np.uint32) << 8 | after
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count trigrams of all rows of ``docs`` that have a text and a language.

    The counts that reach the driver are bounded by languages times ``BUCKETS``.
    Without labelled rows the model knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch["lang"].to_pylist()
            for first, letters, offsets in _slices(batch["text"]):
                code = _trigrams(letters, offsets)
                code[letters == 0x20] = 0
                known = sorted(set(names[first : first + len(offsets) - 1]))
                owner = np.array([known.index(x) for x in names[first : first + len(offsets) - 1]])
                owner = np.repeat(owner, np.diff(offsets))[letters != 0x20]
                found = np.bincount(owner * BUCKETS + code[letters != 0x20], minlength=len(known) * BUCKETS)
                for k, name in enumerate(known):
                    total[name] = total.get(name, 0) + found[k * BUCKETS : (k + 1) * BUCKETS]
        for name, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(counts[at], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    rows = (
        labelled.mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((len(languages), BUCKETS))
    if languages:
        place = {x: i for i, x in enumerate(languages)}
        counts[[place[x] for x in rows["lang"].to_pylist()], rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    share = (counts + smoothing) / (counts.sum(1, keepdims=True) + smoothing * BUCKETS)
    return LanguageModel(languages, np.log(share).astype(np.float32))


def _mixture(likelihood: np.ndarray, starts: np.ndarray, rounds: int) -> np.ndarray:
    """Each document's language shares, by expectation maximisation over its words."""
    n = np.diff(starts)
    k = likelihood.shape[1]
    shares = np.full((len(n), k), 1 / k, np.float32)
    for _ in range(rounds):
        weights = likelihood * np.repeat(shares, n, axis=0)
        weights /= weights.sum(1, keepdims=True)
        shares = (sums(weights, starts) + 0.01 / k) / (n + 0.01)[:, None].astype(np.float32)
    return shares


def _chosen(likelihood: np.ndarray, starts: np.ndarray, shares: np.ndarray, penalty: float) -> np.ndarray:
    """How many of a document's largest languages the penalised likelihood keeps.

    Languages are added one by one, to each document until its penalised likelihood falls.
    """
    n = np.diff(starts)
    order = np.argsort(-shares, axis=1, kind="stable")
    best, size = np.full(len(n), -np.inf), np.ones(len(n), int)
    rising = np.arange(len(n))
    for k in range(1, shares.shape[1] + 1):
        top = order[rising, :k]
        kept = np.zeros((len(rising), shares.shape[1]), shares.dtype)
        np.put_along_axis(kept, top, np.take_along_axis(shares[rising], top, 1), 1)
        kept /= kept.sum(1, keepdims=True)
        fit = np.log((likelihood * np.repeat(kept, n[rising], axis=0)).sum(1, dtype=np.float64) + 1e-30)
        value = sums(fit, np.append(0, np.cumsum(n[rising]))) - penalty * k * np.log(n[rising] + 1.0)
        better = value > best[rising]
        likelihood = likelihood[np.repeat(better, n[rising])]
        rising = rising[better]
        best[rising], size[rising] = value[better], k
        if not len(rising):
            break
    return size


def identify(
    docs: DataFrame,
    model: LanguageModel,
    keep: list[str],
    text: str = "text",
    rounds: int = 8,
    penalty: float = 2.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the words) and ``languages`` to the kept columns.

    ``languages`` lists the chosen set, largest share first.  A text that is null or has no letter gives ``und``, 0 and an empty
    list, as does any text under a model without languages.
    """
    sent = shared(docs.sparkSession, model)

    def start() -> Callable[[pa.RecordBatch], list]:
        known = sent()
        names = np.array([*known.languages, UNKNOWN])
        # Neighbouring trigrams overlap, so each counts a third.
        table = np.ascontiguousarray(known.log_likelihood.T) / 3 if known.languages else None

        def compute(batch: pa.RecordBatch) -> list:
            texts = batch[text]
            top, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            sets: list[list[str]] = [[] for _ in range(len(texts))]
            for first, letters, offsets in _slices(texts) if table is not None else ():
                inside = letters != 0x20
                begin = inside.copy()
                begin[1:] &= ~inside[:-1]
                heads = offsets[:-1][np.diff(offsets) > 0]
                begin[heads] = inside[heads]
                at = np.flatnonzero(begin)
                if not len(at):
                    continue
                fit = np.add.reduceat(table[_trigrams(letters, offsets)] * inside[:, None], at, axis=0)
                likelihood = np.exp(fit - fit.max(1, keepdims=True))
                starts = np.searchsorted(at, offsets)
                shares = _mixture(likelihood, starts, rounds)
                sizes = _chosen(likelihood, starts, shares, penalty)
                order = np.argsort(-shares, axis=1, kind="stable")
                for i in np.flatnonzero(np.diff(starts)):
                    letters_here = inside[offsets[i] : offsets[i + 1]] & (letters[offsets[i] : offsets[i + 1]] < 0x80)
                    if letters_here.any() or any(c.isalpha() for c in texts[first + int(i)].as_py()):
                        top[first + i] = order[i, 0]
                        score[first + i] = min(1.0, float(shares[i, order[i, 0]]))
                        sets[first + i] = names[order[i, : sizes[i]]].tolist()
            return [pa.array(names[top], pa.string()), score, pa.array(sets, pa.list_(pa.string()))]

        return compute

    return derive(docs, keep, [text], "lang_pred string, score double, languages array<string>", start)
