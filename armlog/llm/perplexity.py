"""Interpolated modified Kneser-Ney scores of texts under an n-gram model of a corpus.

Words are first numbered, frequent ones low, as small numbers need less room than words
or hashes.  Then Spark counts the longest grams: runs of ``order`` neighbouring words.
Each shuffle partition owns a range of hashes and stores its grams as sorted arrays in
files in the shared checkpoint folder, then passes on their last words, from which the
next shorter grams are counted: a shorter gram's number is that of the different words
before it.  Workers map these files into memory and look grams up by binary search, so
the model isn't held in any process and may be larger than a worker's memory.  Shuffle
files are dropped after each step, as beside the model they would need most of the disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlog.llm.batches import derive, sums
from armlog.llm.components import stored
from armlog.llm.hash_files import HashFiles, file_of, new_folder, store
from armlog.llm.words import SPACED, mix, words

# Numbers that stand for the ends of a text; 0 stands for all words that the corpus lacks.
START, END = np.uint64(1), np.uint64(2)
_NUMBER = np.dtype([("hash", "u8"), ("number", "u8")])
# Numbers of different words have 32 bits, numbers of occurrences 64.
_WORD = np.dtype([("word", "u8"), ("n", "i8"), ("leads", "i8"), *((c, "u4") for c in ("follows", "once1", "once2", "once3"))])
# Most grams occur once or twice: of these only the hash is stored.  Hashes must stay aligned to
# eight bytes, as NumPy copies a whole unaligned array for every search.
_HASH = np.dtype([("gram", "u8")])
_GRAM = np.dtype([("gram", "u8"), ("n", "i8")])
# How often a gram of two or more words is continued, and by how many words once, twice and more often.
_CONTEXT = np.dtype([("context", "u8"), *((c, "u2") for c in ("leads", "once1", "once2", "once3"))])
# The same for the few contexts that are continued too often for 16 bits.
_FREQUENT = np.dtype([("context", "u8"), *((c, "i8") for c in ("leads", "once1", "once2", "once3"))])


@dataclass
class GramModel:
    """Where the model's files lie, and the corpus-wide constants of its formulas."""

    folder: str
    files: int
    tokens: int  # training tokens, ends of texts included
    vocabulary: int  # distinct ones
    pairs: int  # distinct pairs
    discounts: list[tuple[float, ...]]  # of single words, pairs and so on
    unseen: float  # probability of one unseen word after an unseen word


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + b)


def _hashed(grams: np.ndarray) -> np.ndarray:
    """One hash for each column of words."""
    out = grams[0]
    for word in grams[1:]:
        out = _pair(out, word)
    return out


def _owner(grams: np.ndarray, files: int) -> np.ndarray:
    """Pairs are dealt by both words, as many pairs share a frequent one; longer grams by all words but the last."""
    return file_of(_hashed(grams if len(grams) == 2 else grams[:-1]), files)


def _tokens(texts: pa.Array, order: int, numbers: HashFiles) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, grams, starts): every text's words and then its end, each below the words before it."""
    for w in words(texts, SPACED):
        starts = w.starts + np.arange(len(w) + 1)
        token = np.full(len(w.hashes) + len(w), END)
        inside = np.ones(len(token), bool)
        inside[starts[1:] - 1] = False
        distinct, where = np.unique(w.hashes, return_inverse=True)
        token[inside] = numbers.find(distinct)["number"][where]
        grams = [token]
        for _ in range(order - 1):
            grams.insert(0, _shifted(grams[0], starts, START))
        yield w.first, np.stack(grams), starts


def _shifted(values: np.ndarray, starts: np.ndarray, first: int | np.uint64) -> np.ndarray:
    """The value before each one in its text."""
    out = np.append(values[:1], values[:-1])
    out[starts[:-1]] = first
    return out


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed with bytes of equal weight side by side; their number comes first."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, dtype: str) -> np.ndarray:
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(dtype).ravel()


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and where each distinct one starts in it."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def _summed(grams: np.ndarray, *numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct grams by their hash, with the sums of their numbers."""
    order, first = _runs(_hashed(grams))
    return grams[:, order[first]], *(np.add.reduceat(x[order], first) for x in numbers)


def _dealt(grams: np.ndarray, n: np.ndarray, times: np.ndarray, files: int, sizes: list[int]) -> pa.Table:
    """Grams and their numbers, one packed row per file; ``sizes`` stand on the first row only."""
    owner = _owner(grams, files)
    # Two words in one number sort fast; sorted grams compress well.
    order = np.argsort((grams[0] << np.uint64(32)) + grams[1])
    order = order[np.argsort(owner[order].astype(np.min_scalar_type(files)), kind="stable")]
    cuts = np.searchsorted(owner[order], np.arange(files + 1))
    rows = []
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        here = order[cuts[k] : cuts[k + 1]]
        numbers = (_packed(x[here]) for x in (n, times))
        rows.append([k, _packed(grams[:, here].ravel()), *numbers, [] if rows else sizes])
    return pa.table([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _PACKED, strict=True)], names=_COLUMNS)


def _received(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """What ``_dealt`` sent to one file, summed."""
    grams = np.concatenate([_unpacked(x, "u8").reshape(length, -1) for x in table["words"].to_pylist()], axis=1)
    numbers = (np.concatenate([_unpacked(x, "i8") for x in table[c].to_pylist()]) for c in ("n", "times"))
    sizes = [x for x in table["sizes"].to_pylist() if x]
    return *_summed(grams, *numbers), np.sum(sizes, axis=0).tolist() if sizes else []


def _store_grams(folder: str, file: int, grams: np.ndarray, n: np.ndarray) -> None:
    stored = np.zeros(len(n), _GRAM)
    stored["gram"], stored["n"] = _hashed(grams), n
    store(folder, f"singles{len(grams)}-{file}", stored["gram"][n == 1])
    store(folder, f"doubles{len(grams)}-{file}", stored["gram"][n == 2])
    store(folder, f"grams{len(grams)}-{file}", stored[n > 2])


def _store_contexts(folder: str, file: int, grams: np.ndarray, n: np.ndarray) -> None:
    """What follows the grams' first words.

    Where a single word follows once, nothing is stored: such a context is known from being a gram itself.
    """
    context = _hashed(grams[:-1])
    order, first = _runs(context)
    stored = np.zeros(len(first), _FREQUENT)
    stored["context"] = context[order[first]]
    for name, x in (("leads", n), ("once1", n == 1), ("once2", n == 2), ("once3", n > 2)):
        stored[name] = np.add.reduceat(x[order].astype(np.int64), first)
    stored = stored[(stored["leads"] > 1) | (grams[-2][order[first]] == START)]
    frequent = stored["leads"] >= 2**16
    store(folder, f"contexts{len(grams)}-{file}", stored[~frequent].astype(_CONTEXT))
    store(folder, f"frequent{len(grams)}-{file}", stored[frequent])


def _dealt_words(word: np.ndarray, statistics: list[np.ndarray], files: int, sizes: list[int]) -> pa.Table:
    """Words and their statistics, one packed row per file; ``sizes`` stand on the first row only."""
    owner = file_of(mix(word), files)
    order = np.argsort(owner.astype(np.min_scalar_type(files)), kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(files + 1))
    values = np.stack([word.astype(np.int64), *statistics])[:, order]
    found = np.flatnonzero(np.diff(cuts)).tolist()
    packed = [_packed(values[:, cuts[k] : cuts[k + 1]].ravel()) for k in found]
    sent = [sizes if k == found[0] else [] for k in found]
    columns = [pa.array(found, pa.int32()), pa.array(packed, pa.binary()), pa.array(sent, pa.list_(pa.int64()))]
    return pa.table(columns, names=["file", "words", "sizes"])


def _store_words(folder: str, file: int, table: pa.Table) -> list[int]:
    """Sum and store what ``_dealt_words`` sent to one file; the file's share of the corpus-wide numbers."""
    parts = [_unpacked(x, "i8").reshape(len(_STATISTICS), -1) for x in table["words"].to_pylist()]
    values = np.concatenate(parts, axis=1)
    order, first = _runs(values[0])
    stored = np.zeros(len(first), _WORD)
    stored["word"] = mix(values[0][order[first]].astype(np.uint64))
    for name, x in zip(_STATISTICS[1:], values[1:], strict=True):
        stored[name] = np.add.reduceat(x[order], first)
    store(folder, f"words-{file}", stored[np.argsort(stored["word"])])
    follows = stored["follows"].astype(np.int64)
    totals = [stored["n"].sum(), follows.sum(), (follows > 0).sum(), (follows > 2).sum()]
    return [int(x) for x in (*totals, *((follows == k).sum() for k in (1, 2, 3, 4)))]


@contextmanager
def _dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each query that ends inside, instead of at some later time."""
    usual = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, usual)


def _discounts(n: tuple[int, ...]) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts for counts 1, 2 and more, from the number of keys seen 1 to 4 times."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    found = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k * 0.5 for k in (1, 2, 3)]
    return tuple(min(max(x, 0.05), k - 0.05) for k, x in enumerate(found, 1))


def _store_numbers(docs: DataFrame, folder: str, files: int, summed_tokens: int) -> None:
    """Number the distinct words of the column ``text`` and store the numbers by the words' hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            columns = [file_of(found, files).astype(np.int32), found.view(np.int64), n]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["file", "word", "n"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            for w in words(batch["text"], SPACED):
                waiting.append(w.hashes)
                if sum(map(len, waiting)) >= summed_tokens:
                    yield summed()
        if waiting:
            yield summed()

    def write(key: tuple, found: pa.Table) -> pa.Table:
        file = key[0].as_py()
        word, where = np.unique(found["word"].to_numpy().view(np.uint64), return_inverse=True)
        n = np.bincount(where, found["n"].to_numpy())
        stored = np.zeros(len(word), _NUMBER)
        stored["hash"] = word
        # Files hold words of all frequencies alike, so taking turns sorts the whole vocabulary about by frequency.
        stored["number"][np.argsort(-n, kind="stable")] = np.arange(len(word)) * files + file + 3
        store(folder, f"numbers-{file}", stored)
        return pa.table({"rows": pa.array([len(word)], pa.int64())})

    found = docs.mapInArrow(count, "file int, word long, n long")
    found.groupBy("file").applyInArrow(write, "rows long").agg(F.sum("rows")).collect()


def train(docs: DataFrame, text: str = "text", order: int = 3, summed_tokens: int = 2_500_000) -> GramModel:
    """Count the grams of up to ``order`` words, two at least, of all rows of ``docs``; a null text counts as an empty one.

    Each task sums the grams of ``summed_tokens`` tokens at a time before they are shuffled.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    files = max(4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    folder = new_folder(spark, "gram-model")
    names = [*_TOTALS, *(f"size{k}_{j}" for k in range(order, 1, -1) for j in (1, 2, 3, 4))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> Iterator[pa.RecordBatch]:
            grams = np.concatenate(waiting, axis=1)
            waiting.clear()
            grams, n = _summed(grams, np.ones(grams.shape[1], np.int64))
            yield from _dealt(grams, n, n, files, []).to_batches()

        waiting: list[np.ndarray] = []
        numbers = HashFiles(folder, "numbers", files, _NUMBER)
        for batch in batches:
            for _, grams, _ in _tokens(batch["text"], order, numbers):
                waiting.append(grams)
                if sum(x.shape[1] for x in waiting) >= summed_tokens:
                    yield from summed()
        if waiting:
            yield from summed()

    def shorten(length: int) -> Callable[[tuple, pa.Table], pa.Table]:
        def run(key: tuple, table: pa.Table) -> pa.Table:
            grams, n, times, sizes = _received(table, length)
            _store_grams(folder, key[0].as_py(), grams, n)
            _store_contexts(folder, key[0].as_py(), grams, n)
            sizes = [*(sizes or [0] * 4 * (order - length)), *(int((n == k).sum()) for k in (1, 2, 3, 4))]
            shorter = _summed(grams[1:], np.ones(len(n), np.int64), times)
            return _dealt(*shorter, files, sizes)

        return run

    def combine(key: tuple, table: pa.Table) -> pa.Table:
        pairs, n, times, sizes = _received(table, 2)
        _store_grams(folder, key[0].as_py(), pairs, n)
        word, where = np.unique(pairs, return_inverse=True)
        left, right = where.reshape(2, -1)
        count_as = lambda at, weight: np.bincount(at, weight, len(word)).astype(np.int64)
        columns = [count_as(right, times), count_as(left, n), count_as(right, None)]
        columns += [count_as(left, n == k) for k in (1, 2)] + [count_as(left, n > 2)]
        sizes = [*(sizes or [0] * 4 * (order - 2)), *(int((n == k).sum()) for k in (1, 2, 3, 4))]
        return _dealt_words(word, columns, files, sizes)

    def write(key: tuple, table: pa.Table) -> pa.Table:
        totals = _store_words(folder, key[0].as_py(), table)
        sizes = np.sum([[0] * 4 * (order - 1), *(x for x in table["sizes"].to_pylist() if x)], axis=0)
        return pa.table({c: pa.array([x], pa.int64()) for c, x in zip(names, [*totals, *sizes], strict=True)})

    # A word's statistics: n and follows as the second of a pair, the others as the first;
    # sizes count the file's grams of each length by their numbers 1 to 4, on one row only.
    docs = docs.select(F.col(text).alias("text"))
    with _dropped_shuffles(spark):
        _store_numbers(docs, folder, files, summed_tokens)
        rows = docs.mapInArrow(count, _SENT)
        for length in range(order, 2, -1):
            rows = stored(rows.groupBy("file").applyInArrow(shorten(length), _SENT), "shorter-grams")
        rows = rows.groupBy("file").applyInArrow(combine, "file int, words binary, sizes array<long>")
        rows = rows.groupBy("file").applyInArrow(write, ", ".join(f"{c} long" for c in names))
        total = {k: v or 0 for k, v in rows.agg(*(F.sum(c).alias(c) for c in names)).first().asDict().items()}
    by_length = ["words", *(f"size{k}_" for k in range(2, order + 1))]
    discounts = [_discounts(tuple(total[f"{x}{j}"] for j in (1, 2, 3, 4))) for x in by_length]
    of_words = discounts[0]
    freed = of_words[0] * total["words1"] + of_words[1] * total["words2"] + of_words[2] * total["more"]
    unseen = (freed / total["pairs"] if total["pairs"] else 1.0) / (total["words"] + 1)
    return GramModel(folder, files, total["tokens"], total["words"], total["pairs"], discounts, unseen)


_SENT = "file int, words binary, n binary, times binary, sizes array<long>"
_COLUMNS = ["file", "words", "n", "times", "sizes"]
_PACKED = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
_STATISTICS = ["word", "n", "leads", "follows", "once1", "once2", "once3"]
_TOTALS = ["tokens", "pairs", "words", "more", "words1", "words2", "words3", "words4"]
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _discounted(n: np.ndarray, by: tuple[float, ...]) -> np.ndarray:
    return np.maximum(n - np.array([0.0, *by])[np.minimum(n, 3).astype(np.int64)], 0)


def score(docs: DataFrame, model: GramModel, keep: list[str], text: str = "text") -> DataFrame:
    """Add token counts and log10 probabilities of the whole texts to the kept columns.

    ``base_score`` is the add-one unigram score, ``score`` the gram model's.  A null or
    empty text is scored as a lone end of text.  Under a model of an empty corpus every
    token is unseen.
    """

    def start() -> Callable[[pa.RecordBatch], list]:
        order = len(model.discounts)
        files = lambda kind, dtype: HashFiles(model.folder, kind, model.files, dtype)
        known_words = files("words", _WORD).find
        numbered = files("numbers", _NUMBER)
        kinds = (("singles", _HASH, 1), ("doubles", _HASH, 2), ("grams", _GRAM, None))
        known = {k: [(files(f"{kind}{k}", dtype), n) for kind, dtype, n in kinds] for k in range(2, order + 1)}
        contexts = {k: (files(f"contexts{k}", _CONTEXT), files(f"frequent{k}", _FREQUENT)) for k in range(3, order + 1)}

        def numbers(grams: np.ndarray) -> np.ndarray:
            distinct, at, again = np.unique(_hashed(grams), return_index=True, return_inverse=True)
            of = _owner(grams[:, at], model.files)
            missing = np.argsort(of.astype(np.min_scalar_type(model.files)), kind="stable")
            n = np.zeros(len(distinct), np.int64)
            for table, times in known[len(grams)]:
                found = table.find(distinct[missing], of[missing])
                here = found["gram"] > 0
                n[missing[here]] = times or found["n"][here]
                missing = missing[~here]
            return n[again]

        def continued(grams: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """How often the grams' first words are continued, and the weight of shorter grams after them."""
            distinct, again = np.unique(_hashed(grams[:-1]), return_inverse=True)
            usual, frequent = contexts[len(grams)]
            found = usual.find(distinct).astype(_FREQUENT)
            missing = found["leads"] == 0
            found[missing] = frequent.find(distinct[missing])
            found = found[again]
            freed = sum(found[f"once{j}"] * d for j, d in enumerate(model.discounts[len(grams) - 1], 1))
            once = (found["leads"] == 0) & (shorter > 0)
            leads = np.where(once, 1, found["leads"])
            return leads, np.where(once, model.discounts[len(grams) - 1][0], freed / np.maximum(leads, 1))

        def compute(batch: pa.RecordBatch) -> list:
            counts = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            scores = [np.zeros(batch.num_rows) for _ in range(2)]
            for first, grams, starts in _tokens(batch[text], order, numbered):
                distinct, where = np.unique(mix(grams[-2:]), return_inverse=True)
                before, word = known_words(distinct)[where.reshape(2, -1)]
                p = _discounted(word["follows"], model.discounts[0]) / max(1, model.pairs) + model.unseen
                leads, n = before["leads"], None
                backoff = sum(before[f"once{j}"] * d for j, d in enumerate(model.discounts[1], 1)) / np.maximum(leads, 1)
                for k in range(2, order + 1):
                    if k > 2:
                        leads, backoff = continued(grams[-k:], _shifted(n, starts, 0))
                    n = numbers(grams[-k:])
                    p = np.where(leads > 0, backoff, 1.0) * p
                    p += np.where(leads > 0, _discounted(n, model.discounts[k - 1]) / np.maximum(leads, 1), 0)
                base = (word["n"] + 1) / (model.tokens + model.vocabulary + 1)
                at = slice(first, first + len(starts) - 1)
                counts[0][at] = np.diff(starts)
                counts[1][at] = sums((word["n"] > 0).astype(np.int64), starts)
                scores[0][at] = sums(np.log10(base), starts)
                scores[1][at] = sums(np.log10(p), starts)
            return [*counts, *scores]

        return compute

    return derive(docs, keep, [text], "n_tokens long, n_known long, base_score double, score double", start)
