"""Spelling variants, license notices and collocations against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from armlog.llm import collocations, jobs, licenses, spelling

ODD = [None, "", " \n ", "a", "é É ▁ x", "x" * 5000, ". , ;"]


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    # Made-up words from few letters, so that many are near each other; some around the
    # length from which rotations are digests, some with runs of one letter.
    words = {"".join(rng.choices("abé", k=rng.choice((5, 6, 7)))) for _ in range(300)}
    long = "ab" * 31
    words |= {long + x for x in ("", "a", "ab", "aab", "abb", "aba", "abbb", "b", "ba")} | {"z" * n for n in range(61, 69)}
    counts = {w: rng.choice((3, 3, 4, 6, 9, 20, 45)) for w in words}
    rows = [(w, -1) for w, n in counts.items() for _ in range(n)] + [(None, 0), ("seldom", 0), ("four", 0), ("four", 0), ("four", 0)]
    found = spelling.variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == _expected_variants(counts)
    assert len(found) == len(counts)


def test_letters_are_cut_into_words(docs):
    found = spelling.occurrences(docs(enumerate([*ODD, "Éa Ab-cÿ1d"])), ["doc_id"]).where("doc_id = 7").collect()
    assert [r.word for r in found] == ["Éa", "ab", "cÿ", "d"]
    assert spelling.variants(spelling.occurrences(docs([]), ["doc_id"])).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_notices_with_few_edits_are_found_where_they_stand(docs):
    # Made-up notices with typing errors.
    texts = {
        "Released under the MIT License.": ["mit"],
        "é Released under\nthe - MTI License!": ["mit"],
        "Apache Licence, Version 2.0, cc-by-nc": ["apache-2", "cc-by-nc"],
        "apache license version 3": [],
        "cc by nd": [],
        "GNU Lesser General Public License; GNU General Pubic License": ["lgpl", "gpl"],
        "underthe mit license": ["mit"],
        "under the mit license under the mit license": ["mit", "mit"],
        "thunder the mit licenses": [],
    }
    rows = [*ODD, *texts]
    found = {r.doc_id: r for r in licenses.find(docs(enumerate(rows)), ["doc_id", "text"]).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        row = found[i]
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        assert [x.label for x in row.licenses] == texts.get(text, [])
        for x in row.licenses:
            said = " ".join(re.findall(r"[^\W_]+", text[x.start : x.end].lower()))
            assert _edits(said, x.notice) == x.edits


def test_every_notice_is_found_after_random_edits():
    rng = random.Random(5)
    finder = licenses.Finder(licenses.NOTICES, letters_per_edit=10, most_edits=3)
    for label, words in licenses.NOTICES:
        edits = licenses.Notice.of(label, words, 10, 3).edits
        end = len(re.sub(r" \S*\d\S*$", "", words))
        for _ in range(100 if edits else 0):
            said = words
            for _ in range(edits):
                at = rng.randrange(1, end - 4)
                inner = said[at - 1].isalpha() and said[at + 1].isalpha()  # else a word may vanish with its blank
                said = said[:at] + rng.choice(["q", said[at] + "q", "" if inner else "q"]) + said[at + 1 :]
            _, found = finder.find(f"some words {said} and more")
            assert words in [x["notice"] for x in found], said


def test_plain_notices_are_counted_word_for_word(spark, docs, tmp_path):
    texts = [*ODD, "A mit under the MIT license cc by nc: cc by nc", "apache license version 2", "undr the mit license"]
    docs(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.license_notices(spark, str(tmp_path)).collect()}
    last = [(found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels, found[i].labels) for i in (7, 8, 9)]
    assert last == [(3, 2, 9, "cc-by-nc,mit", "cc-by-nc,mit"), (1, 0, 0, "apache-2", "apache-2"), (0, None, None, "", "mit")]
    assert all((found[i].n_base, found[i].first_word, found[i].labels, found[i].score) == (0, None, "", 0) for i in range(7))
    assert found[7].score == 1 and 0.9 < found[9].score < 1


def _expected_phrases(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            count.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in sorted(counts.items()):
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in phrases.items()):
                continue
            cuts = [(2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        total = sum(a for p, a in count.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


@pytest.mark.parametrize(("top", "cells"), [(2000, 1 << 24), (5, 1 << 24), (12, 1 << 18)])
def test_phrases_equal_brute_force(docs, top, cells):
    rng = random.Random(top)
    said = ["the", "The", "old", "man", "and", "sea", "é", "in", "of"]
    rare = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(rng.choice(["the old man and", "new york", "in spite of", rng.choice(said), rng.choice(rare), "by, and", "a\tb\nc"]) for _ in range(60))
        for _ in range(60)
    ]
    rows = [("en", x) for x in texts[:40]] + [(None, x) for x in texts[40:]] + [("xx", x) for x in ODD]
    table = docs([(i, x) for i, (_, x) in enumerate(rows)], "en")
    names = table.sparkSession.createDataFrame([(i, x) for i, (x, _) in enumerate(rows)], "doc_id long, lang string")
    found = collocations.strongest(table.drop("lang").join(names, "doc_id"), least=10, top=top, cells=cells)
    assert [tuple(r) for r in found.orderBy("lang", "rank").collect()] == _expected_phrases(rows, 10, top)


def test_strong_phrases_may_hold_weak_pairs(docs):
    # Made-up pieces: "of the" is a weak pair of frequent words, but stands inside the strongest phrase.
    pieces = ["end of the day"] * 40 + ["of"] * 400 + ["the"] * 400 + [f"p{i} q{i}" for i in range(20) for _ in range(30)]
    texts = [". ".join(pieces[i::7]) for i in range(7)]
    found = collocations.strongest(docs(enumerate(texts)), top=2)
    expected = _expected_phrases([("en", x) for x in texts], 30, 2)
    assert expected[0][2] == "end of the day"
    assert [tuple(r) for r in found.orderBy("lang", "rank").collect()] == expected


def test_no_texts_have_no_phrases(docs):
    assert collocations.strongest(docs([])).count() == 0
