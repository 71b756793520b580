"""Spelling variants: frequent words that differ by one character, found by sorted rotations.

A word with an end mark is rotated so that each of its characters comes last once.  Words
that differ only there, by another character or by none, then share all that precedes it
and stand together in sorted order.  Such a group holds a word for each letter at most.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armlog.llm.batches import derive
from armlog.llm.components import stored

# Runs of ASCII letters and of the characters U+00C0 to U+00FF.
NO_LETTERS = r"[^A-Za-zÀ-ÿ]+"
END = "$"
# Rotations take a word's length squared, so longer words are rotated as digests.
SPELLED_OUT = 64
_PRIME = 2**127 - 1


def occurrences(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``word``, one row per run of letters; only A to Z are lower-cased.

    A null text has no words.
    """
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(*keep, F.explode(F.split(lower, NO_LETTERS)).alias("word")).where("word <> ''")


def _spelled(words: DataFrame) -> DataFrame:
    """(word, n, shared, skips, first): each rotation whole, and each without its last character.

    ``first`` is false where the skipped character repeats the one before it: leaving out
    either gives the same word.
    """
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    head, tail = F.expr("substring(word, 1, at)"), F.expr("substring(word, at + 1)")
    rest, skipped = F.expr("substring(word, at + 2)"), F.expr("substring(word, at + 1, 1)")
    whole = F.struct(F.concat(tail, F.lit(END), head).alias("shared"), F.lit(False).alias("skips"), F.lit(True).alias("first"))
    cut = F.struct(
        F.concat(rest, F.lit(END), head).alias("shared"),
        F.lit(True).alias("skips"),
        ((F.col("at") == 0) | (F.expr("substring(word, at, 1)") != skipped)).alias("first"),
    )
    both = F.when(F.col("at") < F.length("word"), F.array(whole, cut)).otherwise(F.array(whole))
    return turned.select("word", "n", F.inline(both))


def _digested(words: DataFrame) -> DataFrame:
    """The rows of ``_spelled`` for long words, with a digest of 127 bits in place of each rotation.

    Words of the greatest length that is spelled out only add whole rotations, as longer
    words by one character meet them here.
    """

    def rows(word: str) -> list[dict]:
        ahead, step, power = [0], 1_000_003, 1
        for c in word:  # ahead[i]: digest of the first i characters
            ahead.append((ahead[-1] + power * (ord(c) + 1)) % _PRIME)
            power = power * step % _PRIME
        back = pow(step, -1, _PRIME)
        out = [{"shared": f"{i}{END}{ahead[-1]:x}", "skips": False, "first": True} for i in range(len(word) + 1)]
        for i in range(len(word) if len(word) > SPELLED_OUT else 0):
            rest = (ahead[i] + (ahead[-1] - ahead[i + 1]) * back) % _PRIME
            first = i == 0 or word[i - 1] != word[i]
            out.append({"shared": f"{i}{END}{rest:x}", "skips": True, "first": first})
        return out

    def start() -> Callable[[pa.RecordBatch], list]:
        kind = pa.list_(pa.struct([("shared", pa.string()), ("skips", pa.bool_()), ("first", pa.bool_())]))
        return lambda batch: [pa.array([rows(w) for w in batch["word"].to_pylist()], kind)]

    found = derive(words, ["word", "n"], ["word"], "turns array<struct<shared:string,skips:boolean,first:boolean>>", start)
    return found.select("word", "n", F.inline("turns"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of every chain of forms, each round doubling the steps taken.

    Counts at least double along a chain, so it has fewer than 64 words and ends.
    """
    steps = forms
    while True:
        further = steps.toDF("form", "next")
        steps = stored(steps.join(further, "form", "left").select("word", F.coalesce("next", "form").alias("form"), "next"), "forms")
        if steps.where("next is not null").isEmpty():
            return steps.select("word", F.col("form").alias("root"))
        steps = steps.select("word", "form")


def variants(found: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``, one row per frequent word.

    ``found`` has one ``word`` per occurrence; null words and other columns don't count.
    Words have ``least_length`` characters and ``least_count`` occurrences (``n``) or more.
    ``n_near`` counts the words that one inserted, deleted or replaced character makes of
    this one.  The most frequent of them (on ties the first in code-point order) is its
    ``form`` if it occurs ``times`` (2 or more) as often, else null; ``root`` is where following
    forms ends, the word itself without one.  An empty table has no words.
    """
    long_enough = found.where(F.length("word") >= least_length)
    words = long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    words = stored(words, "words")
    turns = _spelled(words.where(F.length("word") <= SPELLED_OUT))
    turns = turns.union(_digested(words.where(F.length("word") >= SPELLED_OUT)))

    group = Window.partitionBy("shared")
    ordered = group.orderBy(F.desc("n"), "word")
    everyone = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct((-F.col("n")).alias("less"), "word")
    count = lambda condition: F.sum(F.expr(condition).cast("long")).over(group)
    turns = turns.select(
        "*",
        F.row_number().over(ordered).alias("place"),
        F.first(member).over(everyone).alias("best"),
        F.nth_value(member, 2).over(everyone).alias("second"),
        count("skips").alias("cut"),
        count("not skips").alias("whole"),
        count("skips and first").alias("longer"),
    )
    # One deletion from a run of equal characters counts once, at the run's first.
    near = F.expr("if(skips, cut - 1 + if(first, whole, 0), longer)")
    other = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("best"))
    per_word = turns.groupBy("word", "n").agg(F.sum(near).alias("n_near"), F.min(other).alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    per_word = per_word.select(
        "word",
        "n",
        "n_near",
        F.when(enough, F.col("best.word")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n"),
    )
    per_word = stored(per_word, "variants")
    roots = _roots(per_word.where("form is not null").select("word", "form"))
    return per_word.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
