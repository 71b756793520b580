"""Phrases whose words stand together more often than their parts do, per language.

A phrase of two or more words is cut in two after each word; with ``a`` occurrences of the
phrase and ``l`` and ``r`` of the parts, its score is the least ``2 * a / (l + r)``, in
millionths.  As a longer phrase can't occur more often than its first or last words, the
counts of those bound its score.  The search grows phrases word by word from the ends
whose bounds are best, and lowers the bar until enough phrases stand above it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armlog.llm.batches import derive, shared
from armlog.llm.components import stored
from armlog.llm.words import mix, words

PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
WORD_ENDS = "[\t-\r .,;:!?]+"
NO_LANGUAGE = "und"
_SPACED = np.array([b not in (0x20, 0x09) for b in range(256)])
_FIRST, _LAST = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_WHOLE = 1_000_000

# What may become of a phrase: it may begin or end a longer one above the bar.  Every frequent one is known.
_BEGINS, _ENDS, _KNOWN = 1, 2, 4
_BLOCK = 1 << 18


@dataclass(frozen=True)
class Search:
    least: int  # occurrences of a phrase
    most_words: int
    top: int
    cells: int  # size of the table that says which phrases to grow


def _language(lang: str) -> Column:
    return F.coalesce(F.col(lang), F.lit(NO_LANGUAGE))


def _longer(ids: np.ndarray) -> np.ndarray:
    """The ids of phrases one word longer, from the ids of all phrases of one length in text order."""
    return mix(ids[:-1] * _FIRST + ids[1:] * _LAST)


def _word_counts(docs: DataFrame, lang: str, text: str) -> DataFrame:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = docs.select(_language(lang).alias("lang"), F.explode(F.split(lower, WORD_ENDS)).alias("phrase"))
    return found.where("phrase <> ''").groupBy("lang", "phrase").agg(F.count("*").alias("a"))


def _with_ids(counts: DataFrame) -> DataFrame:
    """Words as phrases of one word, without parts."""

    def start() -> Callable[[pa.RecordBatch], list]:
        def compute(batch: pa.RecordBatch) -> list:
            hashes = np.concatenate([x.hashes for x in words(batch["phrase"], _SPACED)] or [np.zeros(0, np.uint64)])
            return [mix(hashes ^ batch["seed"].to_numpy().view(np.uint64)).view(np.int64)]

        return compute

    found = derive(counts.withColumn("seed", F.xxhash64("lang")), ["lang", "phrase", "a"], ["phrase", "seed"], "id long", start)
    nothing = F.array().cast("array<long>")
    return found.select("id", "lang", "phrase", F.col("phrase").alias("last"), "a", nothing.alias("heads"), nothing.alias("tails"))


def _growth(phrases: DataFrame, search: Search) -> np.ndarray:
    """Which phrases are known and which to grow, as flags in a table of fixed size.

    Cells are shared, so some more are grown.
    """

    def block(rows: pa.Table) -> pa.Table:
        part = np.zeros(_BLOCK, np.uint8)
        part[rows["cell"].to_numpy() % _BLOCK] = rows["flags"].to_numpy()
        return pa.table({"block": rows["block"][:1], "part": pa.array([part.tobytes()], pa.binary())})

    bound = lambda ends: F.when(F.size(ends) == 0, _WHOLE).otherwise(_score(F.col("a"), F.col(ends)[0] + F.col("a")))
    flag = lambda ends, value: F.when(bound(ends) >= F.col("bar"), value).otherwise(0)
    flags = flag("heads", _BEGINS).bitwiseOR(flag("tails", _ENDS)).bitwiseOR(F.lit(_KNOWN))
    cells = phrases.select(F.pmod("id", F.lit(search.cells)).alias("cell"), flags.alias("flags"))
    cells = cells.groupBy("cell").agg(F.bit_or("flags").alias("flags"))
    blocks = cells.withColumn("block", F.expr(f"cell div {_BLOCK}")).groupBy("block")
    table = np.zeros(search.cells, np.uint8)
    for row in blocks.applyInArrow(block, "block long, part binary").toLocalIterator():
        table[row["block"] * _BLOCK :][:_BLOCK] = np.frombuffer(row["part"], np.uint8)
    return table


def _count(docs: DataFrame, lang: str, text: str, table: np.ndarray, size: int, search: Search) -> DataFrame:
    """(head, tail, id, a) of phrases of ``size`` words that begin or end with one to grow.

    All frequent phrases of one and two words are known, so up to three words both ends must
    be.  The end that isn't grown may be far below the bar, as "of the" in "end of the day".
    """
    flags_of = shared(docs.sparkSession, table)

    def grown(flags: np.ndarray, texts: pa.Array, seeds: np.ndarray) -> Iterator[np.ndarray]:
        pieces = pc.split_pattern_regex(texts.fill_null(""), PIECE_ENDS)
        owners = np.repeat(seeds, np.diff(pieces.offsets.to_numpy()))
        for found in words(pieces.flatten(), _SPACED):
            ids = mix(found.hashes ^ owners[found.first + found.owners()])
            piece = found.owners()
            for _ in range(size - 2):
                ids = _longer(ids)
            if len(ids) < 2:
                continue
            head, tail = ids[:-1], ids[1:]
            mask = np.uint64(search.cells - 1)
            begins, ends = flags[head & mask], flags[tail & mask]
            wanted = (begins & _BEGINS | ends & _ENDS) > 0
            if size <= 3:
                wanted &= (begins & ends & _KNOWN) > 0
            wanted &= piece[: len(head)] == piece[size - 1 :]
            yield np.stack([head[wanted], tail[wanted], _longer(ids)[wanted]])

    def total(held: list[np.ndarray]) -> pa.RecordBatch:
        head, tail, ids = np.concatenate(held, axis=1).view(np.int64)
        _, at, n = np.unique(ids, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (head[at], tail[at], ids[at], n)], names=["head", "tail", "id", "a"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, held = flags_of(), []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for found in grown(flags, some["text"], some["seed"].to_numpy().view(np.uint64)):
                    held.append(found)
                    if sum(x.shape[1] for x in held) > 2_000_000:
                        yield total(held)
                        held = []
        if held:
            yield total(held)

    rows = docs.select(F.col(text).alias("text"), F.xxhash64(_language(lang)).alias("seed"))
    found = rows.mapInArrow(run, "head long, tail long, id long, a long")
    return found.groupBy("head", "tail", "id").agg(F.sum("a").alias("a")).where(F.col("a") >= search.least)


def _score(a: Column, both: Column) -> Column:
    """``2 * a / both`` in millionths, rounded down; exact beyond 64 bits."""
    wide = (a.cast("decimal(20,0)") * F.lit(2 * _WHOLE).cast("decimal(7,0)")).cast("decimal(30,0)")
    return F.call_function("div", wide, both.cast("decimal(30,0)"))


def _with_parts(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Complete phrases by the counts of their first (``heads``) and last words (``tails``), shortest first.

    A phrase with an end that wasn't counted is below the bar; it has no language or text.
    """
    ends = [
        shorter.select(
            F.col("id").alias(end),
            F.array_append(f"{end}s", F.col("a")).alias(f"{end}s"),
            *(["lang", "phrase"] if end == "head" else ["last"]),
        )
        for end in ("head", "tail")
    ]
    found = counts.join(ends[0], "head", "left").join(ends[1], "tail", "left")
    phrase = F.concat("phrase", F.lit(" "), "last")
    return found.select("id", "lang", phrase.alias("phrase"), "last", "a", "heads", "tails", "head", "tail")


def _with_scores(phrases: DataFrame) -> DataFrame:
    """Add the lowest-scoring cut: its parts ``l`` and ``r`` and the score; ties go to the first cut."""
    cuts = F.transform(
        "heads",
        lambda l, k: F.struct(
            _score(F.col("a"), l + F.element_at("tails", -k - 1)).alias("score"),
            k.alias("k"),
            l.alias("l"),
            F.element_at("tails", -k - 1).alias("r"),
        ),
    )
    return phrases.withColumn("cut", F.array_min(cuts)).select("*", "cut.l", "cut.r", "cut.score").drop("cut")


def _bars(pairs: DataFrame, wanted: int) -> DataFrame:
    """(lang, bar): the score that about ``wanted`` pairs reach, 0 if there are fewer.

    Scores are counted in steps of a ten-thousandth, so a language has few rows here.
    """
    steps = pairs.groupBy("lang", F.expr("score div 100 * 100").alias("bar")).agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("bar")))
    reached = steps.withColumn("above", above).groupBy("lang")
    return reached.agg(F.coalesce(F.max(F.when(F.col("above") >= wanted, F.col("bar"))), F.lit(0)).alias("bar"))


def strongest(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    least: int = 30,
    most_words: int = 4,
    top: int = 2000,
    cells: int = 1 << 24,
) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of each language's ``top`` phrases.

    Words are runs of characters other than blanks and tabs, in pieces that end at
    ``. , ; : ! ?`` and line ends; A to Z are lower-cased.  Phrases have two to ``most_words``
    words and ``least`` occurrences or more.  One that stands inside a longer phrase at least
    four times in five is left out.  ``l`` and ``r`` belong to the cut with the lowest score,
    ``n`` is the number of words of the language.  Ties go to more occurrences, then to the
    phrase's code points.  A null language is ``und``; null and empty texts have no words.

    ``cells``, a power of two, bounds the table sent to all workers; a larger one saves
    counting when a corpus has many more frequent phrases, and never changes the result.
    """
    search = Search(least, most_words, top, cells)
    counted = stored(_word_counts(docs, lang, text), "words")
    total = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    single = stored(_with_ids(counted.where(F.col("a") >= least)), "frequent-words")
    table = _growth(single.withColumn("bar", F.lit(0)), search)
    pairs = stored(_with_scores(_with_parts(_count(docs, lang, text, table, 2, search), single)), "pairs")

    wanted = 2 * top
    while True:
        bars = stored(_bars(pairs, wanted), "bars")
        level, levels = pairs, [pairs]
        for size in range(3, most_words + 1):
            table = _growth(level.join(bars, "lang"), search)
            level = stored(_with_scores(_with_parts(_count(docs, lang, text, table, size, search), level)), "phrases")
            levels.append(level)
        found = _surviving(levels, bars)
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "strongest")
        full = best.groupBy("lang").count().where(F.col("count") >= top)
        if bars.where("bar > 0").join(full, "lang", "left_anti").isEmpty():
            break
        wanted *= 4
    columns = [F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")]
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *columns)


def _surviving(levels: list[DataFrame], bars: DataFrame) -> DataFrame:
    """Phrases at or above their language's bar that seldom stand inside a longer one.

    The longer phrase with most occurrences has one word more, as it occurs at least as
    often as any that contains it.
    """
    columns = ["id", "lang", "phrase", "a", "l", "r", "score"]
    out = None
    for level, longer in zip(levels, [*levels[1:], None], strict=True):
        found = level.select(columns).join(bars, "lang").where("score >= bar")
        if longer is not None:
            inside = longer.select(F.explode(F.array("head", "tail")).alias("id"), F.col("a").alias("most"))
            found = found.join(inside.groupBy("id").agg(F.max("most").alias("most")), "id", "left")
            often = F.col("most").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * 80
            found = found.where(~F.coalesce(often, F.lit(False)))
        found = found.select(columns)
        out = found if out is None else out.union(found)
    return out
