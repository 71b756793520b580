"""Finding credentials in documents with a trigram index, in DataFrame operations only.

Every rule's pattern is turned into the trigrams that any match must contain: for each
mandatory part, alternatives of which one must be there with all its trigrams.  The
index lists, for every such trigram, the documents that hold it; intersecting the lists
leaves each rule's candidates, and only those are searched with its pattern.  A rule
without mandatory trigrams is searched in all documents.
"""

from __future__ import annotations

import re._constants as op
import re._parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern for Java's and Python's expressions alike.

    A match counts if its group ``group`` has at least ``least`` characters.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # A run of 24 or more digits is a whole run, so shorter runs needn't be matched and dropped.
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
)

# One part of a rule: alternatives, each a set of trigrams that occur together.
Part = frozenset[frozenset[str]]


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3].lower() for i in range(len(text) - 2))


def _spelled(item: tuple) -> set[str] | None:
    """The few strings that one element of a pattern can match, or None if they are many."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return _all_spelled(value[3])
    if kind is op.BRANCH:
        found = [_all_spelled(x) for x in value[1]]
        return None if None in found else set().union(*found)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1) and all(k is op.LITERAL for k, _ in value[2]):
        return {"", *(_all_spelled(value[2]) or ())}
    if kind is op.MAX_REPEAT and value[0] == value[1] <= 8:
        return _all_spelled(list(value[2]) * value[0])
    return None


def _all_spelled(items: list[tuple]) -> set[str] | None:
    out = {""}
    for item in items:
        found = _spelled(item)
        if found is None or len(out) * len(found) > 64:
            return None
        out = {a + b for a in out for b in found}
    return out


def mandatory_trigrams(pattern: str) -> list[Part]:
    """Parts that all must occur in a (lower-cased) text for ``pattern`` to match; none if nothing is sure."""
    parts, run = [], {""}
    for item in [*re._parser.parse(pattern), (None, None)]:
        found = _spelled(item)
        if found is not None and len(run) * len(found) <= 64:
            run = {a + b for a in run for b in found}
            continue
        alternatives = frozenset(map(_trigrams, run))
        if all(alternatives):
            parts.append(frozenset(x for x in alternatives if not any(y < x for y in alternatives)))
        run = found if found is not None and len(found) <= 64 else {""}
    return parts


def _candidates(rows: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(row_key, rules): which rules' mandatory trigrams each document has, from its (row_key, text)."""
    wanted = [
        (rule.kind, part, choice, len(parts), len(trigrams), trigram)
        for rule in rules
        if (parts := mandatory_trigrams(rule.pattern))
        for part, alternatives in enumerate(parts)
        for choice, trigrams in enumerate(sorted(map(sorted, alternatives)))
        for trigram in trigrams
    ]
    columns = "rule string, part int, choice int, parts int, trigrams int, trigram string"
    queries = F.broadcast(rows.sparkSession.createDataFrame(wanted, columns))
    known = F.array(*(F.lit(x) for x in sorted({x[-1] for x in wanted})))
    present = rows.select("row_key", F.lower("text").alias("lower"))
    index = present.select("row_key", F.explode(F.filter(known, lambda x: F.contains("lower", x))).alias("trigram"))
    together = index.join(queries, "trigram").groupBy("row_key", "rule", "part", "choice", "parts", "trigrams")
    choices = together.agg(F.count_distinct("trigram").alias("found")).where("found = trigrams")
    complete = choices.groupBy("row_key", "rule", "parts").agg(F.count_distinct("part").alias("found"))
    return complete.where("found = parts").groupBy("row_key").agg(F.collect_set("rule").alias("rules"))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Sorted spans of a rule's matches: the pieces between them give their places."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    counted = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), found.alias("found"), counted.alias("counted"))
    span = "struct<start:int,rank:int,end:int,kind:string>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        new = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.coalesce(F.length(x["counted"]) >= rule.least, F.lit(False))
        spans = F.when(kept, F.concat(done["spans"], F.array(new.cast(span)))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(parts, begin, step, lambda done: done["spans"])


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, an array of (start, rank, end, kind), to all columns of ``docs``.

    Places count code points from 0, ends are exclusive; matches of one rule never overlap,
    those of different rules may.  They are ordered by start, then by the rules' order.  A
    null or empty text has none.
    """
    rows = docs.withColumn("row_key", F.xxhash64(key, text))
    found = rows.join(_candidates(rows.select("row_key", F.col(text).alias("text")), rules), "row_key", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = []
    for rank, rule in enumerate(rules):
        if mandatory_trigrams(rule.pattern):
            possible = F.array_contains("rules", rule.kind)
        else:
            possible = F.col(text).rlike(rule.pattern)
        spans.append(F.when(possible, _matches(F.col(text), rule, rank)).otherwise(none))
    return found.withColumn("secrets", F.sort_array(reduce(F.concat, spans))).drop("row_key", "rules")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(found: DataFrame, text: str = "text", instead: str = "[REDACTED]") -> DataFrame:
    """Replace the spans that ``find`` added, overlapping ones together, and drop its column."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(x: Column, span: Column) -> Column:
        between = F.substring(text, x["at"] + 1, span["start"] - x["at"])
        done = F.when(span["start"] >= x["at"], F.concat(x["done"], between, F.lit(instead))).otherwise(x["done"])
        return F.struct(F.greatest(x["at"], span["end"]).alias("at"), done.alias("done"))

    rest = lambda x: F.concat(x["done"], F.substring(text, x["at"] + 1, F.length(text)))
    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", begin, step, rest)).otherwise(F.col(text))
    return found.withColumn(text, clean).drop("secrets")
