"""Fuzzy search for short license notices.

A notice with up to k edits still holds one of its k + 1 pieces unchanged.  An automaton
finds all pieces of all notices in one pass over a text; around each, bounded-error
matching decides whether the notice stands there, and with how many edits.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from armlog.llm.batches import derive

# Label and words of each notice, in lower case without punctuation.  The first three are
# also reported apart, where they stand word for word.
BASE = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
NOTICES = (
    *BASE,
    ("agpl", "gnu affero general public license"),
    ("all-rights-reserved", "all rights reserved"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("cc-by-sa", "cc by sa"),
    ("gpl", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl-2", "mozilla public license version 2"),
    ("public-domain", "released into the public domain"),
)

# Words are runs of ASCII letters and digits and of any other character from U+0080 on.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_FOUND = pa.list_(
    pa.struct(
        [(c, pa.string()) for c in ("label", "notice")]
        + [(c, pa.int64()) for c in ("word", "start", "end", "edits")]
    )
)


@dataclass(frozen=True)
class Notice:
    label: str
    words: str
    edits: int
    pattern: regex.Pattern

    @classmethod
    def of(cls, label: str, words: str, letters_per_edit: int, most_edits: int) -> Notice:
        """Words with digits, such as a version at the end, must be equal."""
        letters, digits = re.fullmatch(r"(.*?)((?: \S*\d\S*)?)", words).groups()
        edits = min(len(letters) // letters_per_edit, most_edits)
        pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(letters)}){{e<={edits}}}{regex.escape(digits)}(?= )")
        return cls(label, words, edits, pattern)

    def pieces(self) -> Iterator[tuple[int, str]]:
        """(place, text) of ``edits + 1`` parts of about equal length."""
        cuts = [len(self.words) * k // (self.edits + 1) for k in range(self.edits + 2)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield a, self.words[a:b]


class Finder:
    """Finds the notices in one text after the other."""

    def __init__(self, notices: tuple[tuple[str, str], ...], letters_per_edit: int, most_edits: int) -> None:
        pieces: dict[str, list[tuple[int, Notice]]] = {}
        for label, said in notices:
            notice = Notice.of(label, said, letters_per_edit, most_edits)
            for place, piece in notice.pieces():
                pieces.setdefault(piece, []).append((place, notice))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.seeds.add_word(piece, (len(piece), uses))
        if pieces:
            self.seeds.make_automaton()

    def _places(self, text: str) -> dict[Notice, set[tuple[int, int, int]]]:
        """For each notice its (edits, start, end) in a text of words set in single spaces."""
        found: dict[Notice, set[tuple[int, int, int]]] = {}
        for last, (length, uses) in self.seeds.iter(text) if len(self.seeds) else ():
            for place, notice in uses:
                at = last + 1 - length - place
                end = at + len(notice.words)
                if at > 0 and text[at - 1 : end + 1] == f" {notice.words} ":
                    found.setdefault(notice, set()).add((0, at, end))
                elif notice.edits:
                    at = max(at - notice.edits - 1, 0)
                    near = notice.pattern.search(text, at, end + notice.edits + 1)
                    if near:
                        found.setdefault(notice, set()).add((sum(near.fuzzy_counts), near.start(), near.end()))
        return found

    def find(self, text: str) -> tuple[int, list[dict]]:
        """The number of words, and the notices by place.

        Of overlapping finds of one notice, the one with the fewest edits counts.
        """
        words = text.encode().translate(_PLAIN).split()
        plain = f" {b' '.join(words).decode()} "
        kept: list[tuple[int, int, int, Notice]] = []
        for notice, places in self._places(plain).items():
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(places):
                k = bisect(taken, (start, end))
                if (k == 0 or taken[k - 1][1] <= start) and (k == len(taken) or end <= taken[k][0]):
                    taken.insert(k, (start, end))
                    kept.append((start, end, edits, notice))
        if not kept:
            return len(words), []
        kept.sort(key=lambda x: (x[:3], x[3].label, x[3].words))
        out, word, place = [], 0, 1
        for start, end, edits, notice in kept:
            word += plain.count(" ", place, start)
            place = start
            out.append({"label": notice.label, "notice": notice.words, "word": word, "edits": edits})
            out[-1]["last"] = word + plain.count(" ", start, end)
        spans = [x.span() for x in islice(_WORD.finditer(text), max(x["last"] for x in out) + 1)]
        for x in out:
            x["start"], x["end"] = spans[x["word"]][0], spans[x.pop("last")][1]
        return len(words), out


def find(
    docs: DataFrame,
    keep: list[str],
    text: str = "text",
    notices: tuple[tuple[str, str], ...] = NOTICES,
    letters_per_edit: int = 10,
    most_edits: int = 3,
) -> DataFrame:
    """The ``keep`` columns, ``n_words`` and ``licenses``, the notices of every text by place.

    A find has the notice's ``label`` and words, the number of its first word (from 0), its
    ``start`` and ``end`` in the text (code points, end exclusive) and its edits: characters
    inserted, deleted or replaced, up to one per ``letters_per_edit`` and never more than
    ``most_edits``.  Case, punctuation and white space don't matter.  A null or empty text
    has no words and no notices.
    """

    def start() -> Callable[[pa.RecordBatch], list]:
        finder = Finder(notices, letters_per_edit, most_edits)

        def compute(batch: pa.RecordBatch) -> list:
            found = [finder.find(x or "") for x in batch[text].to_pylist()]
            return [pa.array([n for n, _ in found], pa.int64()), pa.array([x for _, x in found], _FOUND)]

        return compute

    kind = "array<struct<label:string,notice:string,word:long,start:long,end:long,edits:long>>"
    return derive(docs, keep, [text], f"n_words long, licenses {kind}", start)
