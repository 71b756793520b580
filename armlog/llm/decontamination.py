"""Finding and removing benchmark passages in documents.

The benchmark items' words form one generalised suffix automaton.  Each document is
streamed through it word by word, tracking the longest match that ends at every
word; a match of a full window marks its words as contaminated.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.llm.batches import derive, shared
from armlog.llm.words import ALPHANUMERIC, mix, words
from armlog.session import reliable_checkpoint

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
SPANS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class SuffixAutomaton:
    """All word sequences of a set of items; states are numbered, 0 is the root.

    ``items_at[s]`` lists the items that contain the window ending in state ``s``, as
    (window length, item ids).  An item shorter than the window is one window itself.
    """

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.items_at: dict[int, dict[int, set[str | None]]] = {}
        pairs = []
        for key, item in items:
            size, state = min(window, len(item)), 0
            pairs += [mix_pair(a, b) for a, b in zip(item, item[1:], strict=False)]
            for i, word in enumerate(item):
                state = self.next[state][word]
                if i + 1 >= size:
                    self.items_at.setdefault(self._suffix(state, size), {}).setdefault(size, set()).add(key)
        self.pairs = np.unique(np.array(pairs, np.uint64))
        self.shortest = min((min(window, len(x)) for _, x in items), default=window)
        # Whether a state or one of its suffixes ends a window of an item.
        self.ends = [False] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends[s] = s in self.items_at or self.ends[self.link[s]]

    def _suffix(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of ``state``'s sequences."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.link[state] = len(self.next) - 1
        return self.link[state]

    def _redirect(self, p: int, word: int, old: int, new: int) -> None:
        while p >= 0 and self.next[p].get(word) == old:
            self.next[p][word] = new
            p = self.link[p]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            split = self._copy(known, self.length[last] + 1)
            self._redirect(last, word, known, split)
            return split
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        state, p = len(self.next) - 1, last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = state
            p = self.link[p]
        if p >= 0:
            target = self.next[p][word]
            if self.length[target] != self.length[p] + 1:
                old, target = target, self._copy(target, self.length[p] + 1)
                self._redirect(p, word, old, target)
            self.link[state] = target
        return state

    def stream(self, text: list[int], at: int, spans: list[list[int]], items: set[str | None]) -> None:
        """Run ``text`` (whose first word has number ``at``); add merged spans and items."""
        state, length = 0, 0
        for i, word in enumerate(text, at + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if not self.ends[state]:
                continue
            matched, s = 0, state
            while s > 0:
                for size, keys in self.items_at.get(s, {}).items():
                    if length >= size:
                        matched = max(matched, size)
                        items |= keys
                s = self.link[s]
            if matched:
                start = i - matched
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, i])


def mix_pair(a: int, b: int) -> int:
    return int(_pairs(np.array([a, b], np.uint64))[0])


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def find(
    docs: DataFrame,
    items: DataFrame,
    keep: list[str],
    text: str = "text",
    key: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    most_chars: int = 4_000_000,
) -> DataFrame:
    """Add the number of words, contaminated word spans and their items to the kept columns.

    ``spans`` are disjoint and sorted, counted in words, ends exclusive; ``items`` are
    the distinct ids, as strings, of items that have a window in the text.  An item
    without words matches nothing; one with a null id marks spans but isn't listed.
    A null or empty text has 0 words.  Items go to the workers in automata of about
    ``most_chars`` characters, one pass over the documents for each.
    """
    items = items.select(F.col(key).cast("string").alias("key"), F.col(item_text).alias("text")).dropna(subset=["text"])
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-total // most_chars))
    found = docs
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("key", "text"), F.lit(parts)) == part).distinct().toArrow()
        hashed = [
            (k, w.hashes[w.starts[i] : w.starts[i + 1]].tolist())
            for w in words(mine["text"], ALPHANUMERIC)
            for i, k in enumerate(mine["key"].slice(w.first, len(w)).to_pylist())
        ]
        found = _match(found, SuffixAutomaton([x for x in hashed if x[1]], window), keep, text, part > 0, part < parts - 1)
        if part < parts - 1:
            found = reliable_checkpoint(found)
    return found


def _match(docs: DataFrame, automaton: SuffixAutomaton, keep: list[str], text: str, again: bool, more: bool) -> DataFrame:
    """One pass over the documents; ``again``: add to an earlier pass's columns; ``more``: keep the text for a later one."""
    sent = shared(docs.sparkSession, automaton)

    def start() -> Callable[[pa.RecordBatch], list]:
        known = sent()

        def compute(batch: pa.RecordBatch) -> list:
            n = np.zeros(batch.num_rows, np.int64)
            spans = [[[x["start"], x["end"]] for x in row] for row in batch["spans"].to_pylist()] if again else [[] for _ in n]
            items = [set(row) for row in batch["items"].to_pylist()] if again else [set() for _ in n]
            for w in words(batch[text], ALPHANUMERIC):
                n[w.first : w.first + len(w)] = w.counts()
                for i, at, run in _runs(w, known):
                    fresh: list[list[int]] = []
                    known.stream(run, at, fresh, items[w.first + i])
                    spans[w.first + i] += fresh
            return [
                n,
                pa.array([[{"start": a, "end": b} for a, b in _merged(x)] for x in spans], _SPAN_TYPE),
                pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string())),
            ]

        return compute

    reads = [text, "spans", "items"] if again else [text]
    return derive(docs, [*keep, text] if more else keep, reads, SPANS, start)


_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _runs(found, automaton: SuffixAutomaton):
    """(text, first word, hashes) of the stretches whose neighbouring words all follow each other in some item.

    No match crosses two words that no item has in a row, so the automaton needs
    to see only these stretches, each from its root.
    """
    if len(found.hashes) == 0 or len(automaton.next) == 1:
        return
    joined = np.zeros(len(found.hashes) + 1, bool)
    if len(automaton.pairs):
        pairs = _pairs(found.hashes)
        at = np.minimum(np.searchsorted(automaton.pairs, pairs), len(automaton.pairs) - 1)
        joined[1:-1] = automaton.pairs[at] == pairs
    joined[found.starts] = False
    begin = np.flatnonzero(~joined[:-1])
    size = np.diff(np.append(begin, len(found.hashes)))
    long = size >= automaton.shortest
    owner = np.searchsorted(found.starts, begin[long], "right") - 1
    for i, b, n in zip(owner.tolist(), begin[long].tolist(), size[long].tolist(), strict=True):
        yield i, b - int(found.starts[i]), found.hashes[b : b + n].tolist()


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def remove(found: DataFrame, text: str = "text", longest: int = 0, coverage: float = 0.5) -> DataFrame:
    """Cut spans of more than ``longest`` words out of the texts; drop rows hit beyond ``coverage``.

    Shorter spans count as hits only where a single one exceeds ``coverage``.
    ``found`` is the result of ``find`` with the text kept; its three columns go.
    White space and punctuation between two removed words go with them.
    """
    size = lambda x: x["end"] - x["start"]
    counted = F.filter("spans", lambda x: (size(x) > longest) | (size(x) > coverage * F.col("n_words")))
    hit = F.aggregate(counted, F.lit(0).cast("long"), lambda n, x: n + size(x))
    left = found.where((F.col("n_words") == 0) | (hit <= coverage * F.col("n_words")))
    names = [c for c in left.columns if c not in ("n_words", "spans", "items")]

    def start() -> Callable[[pa.RecordBatch], list]:
        def compute(batch: pa.RecordBatch) -> list:
            texts = batch[text].to_pylist()
            for i, spans in enumerate(batch["spans"].to_pylist()):
                cut = [(x["start"], x["end"]) for x in spans if x["end"] - x["start"] > longest]
                if cut:
                    data = texts[i].encode()
                    at = [m.span() for m in _WORD.finditer(data)]
                    for a, b in reversed(cut):
                        data = data[: at[a][0]] + data[at[b - 1][1] :]
                    texts[i] = data.decode()
            return [pa.array(texts, pa.string())]

        return compute

    return derive(left, names, [text, "spans"], f"`{text}` string", start).select(names)
