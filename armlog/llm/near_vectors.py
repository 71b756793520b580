"""Near-duplicate vectors by lattice hashing.

Every table projects the unit vectors to eight random dimensions and decodes the result
to its nearest point of the E8 lattice.  A vector is filed under that point and under
the neighbouring points it lies closest to.  Vectors that share a point are compared by
cosine; each link counts at the smallest point its two vectors share, so it counts once
without a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.llm.batches import whole_groups
from armlog.llm.components import components, roots, stored
from armlog.llm.words import mix

TABLES, NEIGHBOURS, WIDTH = 12, 3, 1.1


def _shortest() -> np.ndarray:
    """The lattice's 240 shortest vectors: the steps from a point to its neighbours."""
    whole = [[s * (k == i) + t * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    half = [x for x in product((0.5, -0.5), repeat=8) if sum(x) % 2 == 0]
    return np.array(whole + half, float)


_STEPS = _shortest()


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    point = np.rint(x)
    rest = x - point
    odd = np.flatnonzero(point.sum(1) % 2)
    at = np.abs(rest[odd]).argmax(1)
    point[odd, at] += np.where(rest[odd, at] > 0, 1, -1)
    return point


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: whole or half numbers whose sum is even."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def _cells(unit: np.ndarray, tables: int, neighbours: int, width: float) -> np.ndarray:
    """A row of hashed lattice points for each unit vector, ``1 + neighbours`` for each table."""
    random = np.random.default_rng(unit.shape[1])
    out = []
    for table in range(tables):
        # Rounded, so that a vector gets the same points in whatever batch it comes.
        x = np.round(unit @ random.normal(size=(unit.shape[1], 8)) / width, 6)
        point = nearest_points(x)
        near = np.argpartition(-((x - point) @ _STEPS.T), neighbours, axis=1)[:, :neighbours]
        for p in (point, *(point + _STEPS[near[:, k]] for k in range(neighbours))):
            code = np.full(len(p), unit.shape[1] * 1000 + table, np.uint64)
            for c in (2 * p).astype(np.int64).astype(np.uint64).T:
                code = mix(code * np.uint64(31) + c)
            out.append(code.view(np.int64))
    return np.stack(out, 1)


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, unit vectors) of the usable ones among the rows."""
    x = vectors.astype(np.float64)
    with np.errstate(all="ignore"):
        x = x / np.abs(x).max(1, keepdims=True)
        x = x / np.sqrt((x * x).sum(1, keepdims=True))
    good = np.flatnonzero(np.isfinite(x).all(1))
    return good, x[good]


def _links(x: np.ndarray, codes: np.ndarray, part: np.ndarray, same: bool, cell: int, least: float) -> np.ndarray:
    """Places of linked pairs that share no smaller cell than this one, in one part or across two."""
    linked = np.triu(x @ x.T >= least, 1)
    linked &= part[:, None] == part[None] if same else part[:, None] != part[None]
    if len(x) == 2:
        return np.array([[0, 1]] if linked[0, 1] and np.intersect1d(*codes)[0] == cell else np.zeros((0, 2)), int)
    smaller, column = np.unique(codes, return_inverse=True)
    has = np.zeros((len(x), len(smaller)), np.float32)
    has[np.repeat(np.arange(len(x)), codes.shape[1]), column.ravel()] = 1
    has = has[:, smaller < cell]
    return np.argwhere(linked & (has @ has.T == 0))


def _close_groups(
    vectors: pa.Array, starts: np.ndarray, least: float, shape: tuple
) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """(unit vectors, their cells, rows) of the groups in which two vectors are close.

    Most cells hold a few vectors that met by chance; all their pairs are tried at once.
    """
    size = np.diff(starts)
    length = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    for d in np.unique(length):
        rows = np.flatnonzero(length == d)
        _, x = _unit(flat[np.repeat(length == d, length)].reshape(-1, d))
        place = np.searchsorted(rows, starts[:-1])
        mine = length[starts[:-1]] == d
        for m in np.unique(size[mine & (size > 1)]):
            left, right = np.triu_indices(m, 1)
            groups = np.flatnonzero(mine & (size == m))
            step = max(1, 50_000 // len(left))
            for k in range(0, len(groups), step):
                some = groups[k : k + step]
                if m > 30:
                    close = np.ones(len(some), bool)
                else:
                    at = place[some][:, None]
                    cosine = np.einsum("ijk,ijk->ij", x[at + left], x[at + right])
                    close = (cosine >= least - 1e-9).any(1)
                if close.any():
                    near = x[place[some[close]][:, None] + np.arange(m)]
                    codes = _cells(near.reshape(-1, d), *shape).reshape(*near.shape[:2], -1)
                    yield from zip(near, codes, (slice(starts[g], starts[g + 1]) for g in some[close]), strict=True)


def link_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    least: float = 0.9,
    tables: int = TABLES,
    neighbours: int = NEIGHBOURS,
    width: float = WIDTH,
    cell_size: int = 1000,
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept``, one row per vector.

    Two vectors of equal length link when their cosine is at least ``least``.  A null or
    zero vector and one with null or non-finite parts links with nothing.  Rows that
    repeat a key are separate vectors.  The component is the smallest key reachable by
    links; ``kept`` marks the vectors whose key it is.

    With the default shape, half a percent of the links at a cosine of exactly 0.9 share
    no lattice point, and fewer the closer the vectors are; more ``tables`` find more.
    Cells of more than ``cell_size`` vectors are split, each two parts being compared in a
    task of their own, so exact link counts cost a group the square of its size in time
    but not in rows.
    """
    shape = (tables, neighbours, width)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of: dict[int, list[tuple[int, list[float]]]] = {}
            for row, x in zip(batch["row"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                if x and None not in x:
                    of.setdefault(len(x), []).append((row, x))
            for found in of.values():
                good, unit = _unit(np.array([x for _, x in found]))
                codes = _cells(unit, *shape)
                row = np.repeat(np.array([r for r, _ in found])[good], codes.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(codes.ravel()), pa.array(row)], names=["cell", "row"])

    posts = stored(rows.select("row", "vector").mapInArrow(file, "cell long, row long"), "lattice-cells")
    sizes = posts.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / cell_size)
    part = F.pmod(F.xxhash64("row"), parts)
    dealt = posts.join(sizes, "cell").select("cell", "row", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    dealt = dealt.select("cell", "row", "part", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    cell = ["cell", "p", "q"]
    cells = dealt.join(rows.select("row", "vector"), "row").repartition(*cell).sortWithinPartitions(*cell)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, cell):
            row, part, p, q, code = (batch[c].to_numpy() for c in ("row", "part", "p", "q", "cell"))
            out = [np.zeros((3, 0), np.int64)]
            for x, codes, at in _close_groups(batch["vector"], starts, least, shape):
                a = at.start
                pairs = _links(x, codes, part[at], p[a] == q[a], code[a], least)
                if len(pairs):
                    left, right = row[at][pairs].T
                    node, root = roots(left, right)
                    n = np.unique(np.concatenate([left, right]), return_counts=True)[1]
                    out.append(np.stack([node, root, n]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(out, 1)], names=["row", "root", "n"])

    found = cells.select(*cell, "row", "part", "vector").mapInArrow(compare, "row long, root long, n long")
    found = stored(found, "vector-links")
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    groups = components(found.select(F.col("row").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "row")
    linked = rows.select("row", "id").join(counts, "row", "left").join(groups, "row", "left")
    smallest = linked.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    component = F.coalesce("smallest", "id")
    return linked.join(smallest, "component", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
