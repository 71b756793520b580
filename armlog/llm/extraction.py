"""Main text of web pages by composite text density.

Every element gets its characters per tag, adjusted for the share of link text.  The
densest element's path up to the body gives the lowest density that content can have;
among elements at or above it, the one whose children's densities sum highest is the
article.  If it lies in an article element that is dense enough too, the nearest one is
taken whole, unless this adds mostly links.  Menus, forms, adverts, notices and comments
are cut before counting, unless they are a frame around the article: there the densities
decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from armlog.llm.batches import derive

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^<>"']|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(/?)([a-z][^\s/>]*+)([^<>]*+)>"
    r"|<[!?/][^>]*+>",
    re.I | re.S,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr img".split()
)
# Elements that never hold article text.
_CUT = frozenset(
    "head nav footer aside button select option input dialog menu object audio video canvas".split()
)
# Words in a class, id or role that mark an element as something beside the article.
_CUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices alert newsletter subscribe subscription sidebar complementary menu navbar nav navigation "
    "breadcrumb breadcrumbs related share sharing social widget footer contentinfo popup modal "
    "search pagination".split()
)
_COMMENT_NAMES = frozenset("comment comments disqus".split())
_WHOLE = frozenset(["html", "body", "main", "article"])
# A new block of these kinds ends an open paragraph, list item or table cell.
_ENDS = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "td th tr", "td": "td th", "th": "td th", "option": "option"}
_ENDS_P = frozenset(
    "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)


# Characters of a short sentence, blanks not counted.
_SENTENCE = 20


class _Element:
    __slots__ = (
        "aside", "chars", "cut", "density", "first", "holds", "last", "link", "link_chars", "link_tags", "name", "parent",
        "prose", "sum", "tags", "wraps",
    )

    def __init__(self, name: str, parent: _Element | None, first: int, cut: bool, names: set[str]) -> None:
        self.name, self.parent, self.first, self.last, self.cut = name, parent, first, first, cut
        comment = name not in ("html", "body", "main") and not _COMMENT_NAMES.isdisjoint(names)
        # Whether it looks like something beside the article, and whether it is or holds one.
        self.aside = comment or name == "form" or (name not in _WHOLE and not _CUT_NAMES.isdisjoint(names))
        self.wraps = name in ("main", "article") and not comment
        self.link = name == "a" or (parent is not None and parent.link)
        self.prose = self.holds = False
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


def _is_cut(name: str, parent: _Element, opened: Counter[str]) -> bool:
    return parent.cut or name in _CUT or (name == "header" and not (opened["article"] or opened["main"]))


def _names(attributes: str) -> set[str]:
    return {word for m in _NAMED.finditer(attributes) for word in _WORD.findall(m[1].lower())} if attributes else set()


def _cut_asides(pieces: list[str], elements: list[_Element]) -> None:
    """Cut forms and elements named as asides, but none around the article.

    An element around an ``article`` or ``main`` is no aside.  On a page without these, one
    is kept if all prose of the part it stands in lies in such elements: then it is a
    frame of the page, and what it holds is looked at in the same way.  How much text an
    aside has doesn't matter, so a long discussion isn't taken for the article.
    """
    for x in reversed(elements):
        # ``holds``: a sentence outside links; ``prose``: one that isn't in a further aside.
        if x.chars - x.link_chars >= _SENTENCE:
            x.prose = x.holds = True
        if x.parent and not x.cut:
            x.parent.wraps |= x.wraps
            x.parent.prose |= x.prose and not x.aside
            x.parent.holds |= x.holds
    marked = elements[0].wraps
    frames = {elements[0]: elements[0].prose}  # the parts looked at, and whether they have prose of their own
    part = {elements[0]: elements[0]}
    for x in elements[1:]:
        around = part[x.parent]
        part[x] = around
        if x.parent.cut:
            x.cut = True
        elif x.aside and not x.cut and not x.wraps:
            if marked or frames[around] or not x.holds:
                x.cut = True
                pieces[x.first : x.last] = [""] * (x.last - x.first)
            else:
                part[x], frames[x] = x, x.prose


def _parse(html: str) -> tuple[list[str], list[_Element]]:
    """Pieces of kept text, with blanks between blocks, and all elements, parents before children."""
    root = _Element("", None, 0, False, set())
    pieces, elements, stack = [], [root], [root]
    opened: Counter[str] = Counter()  # elements on the stack by name

    def add_text(raw: str) -> None:
        if raw and not stack[-1].cut:
            text = unescape(raw)
            pieces.append(text)
            here = stack[-1]
            n = len(text) - text.count(" ")
            here.chars += n
            if here.link:
                here.link_chars += n

    def close(down_to: int) -> None:
        for x in stack[down_to:]:
            x.last = len(pieces)
            opened[x.name] -= 1
        del stack[down_to:]

    end = 0
    for m in _MARKUP.finditer(html):
        add_text(html[end : m.start()])
        end = m.end()
        name = (m[3] or m[6] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            pieces.append(" ")
        if m[2] or m[5]:
            if opened[name] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name))
            continue
        ends = _ENDS.get(name, "p" if name in _ENDS_P else "").split()
        for k in range(len(stack) - 1, 0, -1) if any(opened[x] > 0 for x in ends) else ():
            if stack[k].name in ends:
                close(k)
                break
            if stack[k].name not in _INLINE and stack[k].name != "p":
                break
        if name in _VOID:
            stack[-1].tags += 1
            continue
        element = _Element(name, stack[-1], len(pieces), _is_cut(name, stack[-1], opened), _names(m[4] or m[7] or ""))
        elements.append(element)
        stack.append(element)
        opened[name] += 1
    add_text(html[end:])
    close(0)
    _cut_asides(pieces, elements)
    return pieces, elements


def main_text(html: str | None) -> str:
    """The article's text: blocks in page order, one blank between them and for any white space in them."""
    if not html:
        return ""
    pieces, elements = _parse(html)
    kept = [x for x in elements if not x.cut]
    for x in kept:
        x.sum = float(x.chars - x.link_chars)  # text outside any child is a child of its own
    for x in reversed(kept[1:]):
        x.tags += 1
        x.link_tags += x.name == "a"
        for c in ("chars", "tags", "link_chars", "link_tags"):
            setattr(x.parent, c, getattr(x.parent, c) + getattr(x, c))
    body = elements[0]
    if not body.chars:
        return ""
    for x in kept:
        plain = x.chars - x.link_chars
        base = log(e + x.chars * x.link_chars / (plain + 1) + x.chars * body.link_chars / body.chars)
        spread = 1 + x.chars / (x.link_chars + 1) * (x.tags + 1) / (x.link_tags + 1)
        x.density = x.chars / max(1, x.tags) * log(spread) / base
        if x.parent:
            x.parent.sum += x.density
    x = max(kept, key=lambda x: x.density)
    least = x.density
    while x.parent:
        x = x.parent
        least = min(least, x.density)
    found = max((x for x in kept if x.density >= least), key=lambda x: x.sum)
    # An article's title and paragraphs may lie in separate parts of it.
    x = found
    while x.parent and x.name != "article":
        x = x.parent
    if x.parent and x.density >= least and 2 * (x.link_chars - found.link_chars) <= x.chars - found.chars:
        found = x
    return " ".join("".join(pieces[found.first : found.last]).split())


def extract(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """Add ``text`` and its length in code points to the kept columns.

    A page that is null, empty or has no text beside menus and the like gives an empty
    string.  Unclosed and stray tags are read as browsers read them, roughly.
    """

    def start() -> Callable[[pa.RecordBatch], list]:
        def compute(batch: pa.RecordBatch) -> list:
            texts = [main_text(x.as_py()) for x in batch[html]]
            return [pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]

        return compute

    return derive(pages, keep, [html], "text string, n_chars long", start)
