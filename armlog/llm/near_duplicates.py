"""Exact Jaccard join of documents on word shingles, with signature trees.

Equal shingle sets are one text.  Min-hash bands bring texts that may be similar into
the same cell, where a tree holds them: every node has the OR and the AND of its texts'
token bitmaps and their range of sizes.  Two nodes are walked together as long as their
texts could still overlap enough.  Surviving pairs are compared on their whole shingle
sets.  Within a cell the first round proposes only enough pairs to connect it; a second
round visits the cells that hold several components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.llm.batches import derive, sums, whole_groups
from armlog.llm.components import components, stored
from armlog.llm.words import SPACED, mix, shingles, words
from armlog.session import broadcast_bounded

# Texts at Jaccard similarity 0.75 miss each other in all bands with a chance of 1.2e-8.
BANDS, ROWS = 48, 4
BITS = 2048
BATCH_BYTES = 4 << 20
_RANDOM = np.random.default_rng(7)
_XORS = _RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, sorted distinct shingles of each text, starts)."""
    for w in words(texts, SPACED):
        owner, hashes = shingles(w, width)
        starts = np.searchsorted(owner, np.arange(len(w) + 1))
        for a, b in zip(starts, starts[1:], strict=False):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield w.first, hashes[new], np.append(0, np.cumsum(new))[starts]


def _fingerprints(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    def start() -> Callable[[pa.RecordBatch], list]:
        def compute(batch: pa.RecordBatch) -> list:
            n = np.zeros(batch.num_rows, np.int64)
            names = np.zeros((2, batch.num_rows), np.uint64)
            bands = np.zeros((batch.num_rows, BANDS), np.uint64)
            bits = np.zeros((batch.num_rows, BITS // 8), np.uint8)
            for first, found, starts in _sets(batch[text], width):
                at = slice(first, first + len(starts) - 1)
                n[at] = np.diff(starts)
                for k in (0, 1):
                    names[k, at] = sums(mix(found + np.uint64(k + 1)), starts)
                full = np.flatnonzero(n[at])
                if len(full):
                    short = (found >> np.uint64(32)).astype(np.uint32)
                    for k in range(BANDS * ROWS):
                        least = np.minimum.reduceat((short ^ _XORS[k]) * _FACTORS[k], starts[full])
                        band = bands[at, k // ROWS]
                        band[full] = mix(band[full] + least + np.uint64(k + 1))
                    flags = np.zeros((len(starts) - 1, BITS), bool)
                    flags[np.repeat(np.arange(len(starts) - 1), n[at]), (found & np.uint64(BITS - 1)).astype(int)] = True
                    bits[at] = np.packbits(flags, axis=1)
            flat = pa.array(bands.view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * BANDS), flat)
            return [n, *names.view(np.int64), lists, pa.array([x.tobytes() for x in bits], pa.binary())]

        return compute

    columns = "n long, name1 long, name2 long, bands array<long>, bits binary"
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return derive(rows, ["id"], ["text"], columns, start)


class SignatureTree:
    """Texts in order of size, in leaves of ``leaf``; each level above joins two nodes."""

    def __init__(self, n: np.ndarray, bits: np.ndarray, threshold: float, leaf: int = 32) -> None:
        self.n, self.bits, self.leaf = n, bits, leaf
        self.share = threshold / (1 + threshold)  # least overlap as a share of both sizes together
        at = np.arange(0, len(n), leaf)
        level = (np.bitwise_or.reduceat(bits, at), np.bitwise_and.reduceat(bits, at))
        level += (np.minimum.reduceat(n, at), np.maximum.reduceat(n, at))
        self.levels = [level]
        while len(level[0]) > 1:
            at = np.arange(0, len(level[0]), 2)
            joined = (np.bitwise_or, np.bitwise_and, np.minimum, np.maximum)
            level = tuple(f.reduceat(x, at) for f, x in zip(joined, level, strict=True))
            self.levels.append(level)

    def _may_link(self, depth: int, x: int, y: int) -> bool:
        any_bit, all_bits, least, most = self.levels[depth]
        # A bit that all texts of one node have and none of the other costs a token of overlap.
        overlap = min(
            most[x] - int(np.bitwise_count(all_bits[x] & ~any_bit[y]).sum()),
            most[y] - int(np.bitwise_count(all_bits[y] & ~any_bit[x]).sum()),
        )
        return overlap >= self.share * (least[x] + least[y]) - 1e-6

    def leaf_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The texts of every two leaves that may hold a link, leaves paired with themselves included."""
        waiting = [(len(self.levels) - 1, 0, 0)]
        while waiting:
            depth, x, y = waiting.pop()
            if not self._may_link(depth, x, y):
                continue
            if depth == 0:
                of = [np.arange(k * self.leaf, min(len(self.n), (k + 1) * self.leaf)) for k in (x, y)]
                yield of[0], of[1]
                continue
            below = len(self.levels[depth - 1][0])
            for a in (2 * x, 2 * x + 1):
                waiting += [(depth - 1, a, b) for b in (2 * y, 2 * y + 1) if a < below and b < below and a <= b]

    def possible(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Which texts of x may link with which of y."""
        a, b = self.bits[x][:, None], self.bits[y][None]
        left = self.n[x][:, None] - np.bitwise_count(a & ~b).sum(2, dtype=np.int64)
        right = self.n[y][None] - np.bitwise_count(b & ~a).sum(2, dtype=np.int64)
        return np.minimum(left, right) >= self.share * (self.n[x][:, None] + self.n[y][None]) - 1e-6


def _proposals(n: np.ndarray, bits: np.ndarray, group: np.ndarray, threshold: float, connect: bool) -> np.ndarray:
    """Pairs of places in different groups that may link; with ``connect`` just enough to connect all such."""
    tree, group, out = SignatureTree(n, bits, threshold), group.copy(), [np.zeros((0, 2), int)]
    for x, y in tree.leaf_pairs():
        if (group[x] == group[x[0]]).all() and (group[y] == group[x[0]]).all():
            continue
        open_pairs = tree.possible(x, y) & (x[:, None] < y[None])
        if not connect:
            i, j = np.nonzero(open_pairs & (group[x][:, None] != group[y][None]))
            out.append(np.stack([x[i], y[j]], 1))
            continue
        for i in np.flatnonzero(open_pairs.any(1)):
            for j in np.flatnonzero(open_pairs[i]):
                a, b = group[x[i]], group[y[j]]
                if a != b:
                    group[group == b] = a
                    out.append(np.array([[x[i], y[j]]]))
    return np.concatenate(out)


def _candidates(found: DataFrame, cell: list[str], threshold: float, connect: bool) -> DataFrame:
    """Pairs of ids from the rows (cell, id, n, bits, group) of each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, cell):
            ids, n, group = (batch[c].to_numpy() for c in ("id", "n", "group"))
            bits = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
            out = [np.zeros((0, 2), np.int64)]
            for a, b in zip(starts, starts[1:], strict=False):
                if b - a > 1:
                    at = a + np.lexsort((ids[a:b], n[a:b]))
                    out.append(np.sort(ids[at][_proposals(n[at], bits[at], group[at], threshold, connect)], axis=1))
            a, b = np.unique(np.concatenate(out), axis=0).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    rows = found.select(*cell, "id", "n", "bits", "group").repartition(*cell).sortWithinPartitions(*cell)
    return rows.mapInArrow(run, "a long, b long").where("a <> b").distinct()


def _links(pairs: DataFrame, docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    # While the ids are few, the texts needn't be shuffled to pick them out.
    texts = stored(texts.join(broadcast_bounded(wanted), "id", "left_semi"), "compared-texts", BATCH_BYTES)
    both = reduce(lambda df, c: df.join(texts.toDF(c, f"text_{c}"), c), ("a", "b"), pairs)

    def start() -> Callable[[pa.RecordBatch], list]:
        def sets(texts: pa.Array) -> list[np.ndarray]:
            return [x[s:e] for _, x, at in _sets(texts, width) for s, e in zip(at, at[1:], strict=False)]

        def compute(batch: pa.RecordBatch) -> list:
            linked = []
            for x, y in zip(sets(batch["text_a"]), sets(batch["text_b"]), strict=True):
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            return [linked]

        return compute

    return derive(both, ["a", "b"], ["text_a", "text_b"], "linked boolean", start).where("linked").select("a", "b")


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75, cell_size: int = 2000
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, one row per document.

    Two documents link when ``100 * intersection >= percent * union`` holds for their sets
    of ``width``-word shingles; a shorter text is one shingle, a null or empty one has none
    and links with nothing.  The component is the smallest key reachable by links.  Rows
    that repeat a key are one document: links of any of them count for all.  A null key
    stays alone, with a null component.  Cells of more than ``cell_size`` texts are split.
    """
    prints = stored(_fingerprints(docs, key, text, width), "fingerprints", BATCH_BYTES)
    name = ["n", "name1", "name2"]
    copies = prints.where("n > 0 and id is not null").groupBy(*name).agg(F.min("id").alias("text_id"))
    member = stored(prints.select("id", *name).join(copies, name, "left").select("id", "n", "text_id"), "copies")

    texts = prints.where("n > 0").join(copies.select(F.col("text_id").alias("id")).distinct(), "id", "left_semi")
    posts = texts.select("id", F.explode("bands").alias("band"))
    shared = posts.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("band")
    # The shared bands grow with the corpus, so they are never broadcast.
    posts = stored(posts.join(shared.hint("merge"), "band", "left_semi"), "shared-bands")
    posts = posts.join(posts.groupBy("band").agg(F.count("*").alias("size")), "band")
    entries = prints.where("n > 0").select("id", "n", "bits").join(posts.select("id").distinct(), "id", "left_semi")
    entries = stored(entries, "signatures")

    parts = F.ceil(F.col("size") / cell_size)
    part = F.pmod(F.xxhash64("id", "band"), parts)
    found = posts.withColumn("cell", part).join(entries.withColumn("group", F.col("id")), "id")
    pairs = stored(_candidates(found, ["band", "cell"], threshold=percent / 100, connect=True), "pairs", BATCH_BYTES)
    links = _links(pairs, docs, key, text, width, percent)
    # Texts that share a key through their copies belong together.
    same = member.groupBy("id").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).where("a < b")
    links = stored(links.union(same.select("a", "b")), "links", BATCH_BYTES)
    groups = stored(components(links), "groups")

    # Cells with several components: every part of a cell meets every other part.
    labelled = posts.join(groups.withColumnRenamed("node", "id"), "id", "left")
    labelled = labelled.withColumn("group", F.coalesce("component", "id"))
    mixed = labelled.groupBy("band").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b")
    other = F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    found = labelled.join(mixed.select("band"), "band", "left_semi").select("*", part.alias("part"), other)
    found = found.withColumns({"cell": F.least("part", "other"), "cell2": F.greatest("part", "other")})
    found = found.select("band", "cell", "cell2", "id", "group").join(entries, "id")
    more = _candidates(found, ["band", "cell", "cell2"], threshold=percent / 100, connect=False)
    more = more.join(pairs, ["a", "b"], "left_anti")
    more = _links(stored(more, "pairs", BATCH_BYTES), docs, key, text, width, percent)
    more = stored(more, "links", BATCH_BYTES)
    final = components(groups.where("node <> component").toDF("a", "b").union(more))

    out = member.join(final.withColumnRenamed("node", "text_id"), "text_id", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "text_id", "id"))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))
