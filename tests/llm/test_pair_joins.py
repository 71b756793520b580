"""Near-duplicate joins against every pair compared one by one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from armlog.llm import near_duplicates, near_vectors
from armlog.llm.components import components


def smallest_connected(nodes, links):
    root = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def made_up_texts():
    random = np.random.default_rng(5)
    letters = ["".join(random.choice(list("abcdefgh"), 4)) for _ in range(300)]
    base = [" ".join(random.choice(letters, n)) for n in (3, 4, 5, 8, 30, 60, 200, 600)]
    rows = [None, "", "  \n", "one", "ONE", "one", *base]
    for text in base * 4:
        words = text.split()
        for _ in range(1 + len(words) // 40):
            words[random.integers(len(words))] = random.choice(letters)
        rows.append(" ".join(words))
    return rows


def test_similar_groups_equal_brute_force(docs):
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    root = smallest_connected(range(len(sets)), links)
    # Tiny cells make the split and the second round do their part.
    for cell_size in (3, 2000):
        found = near_duplicates.similar_groups(docs(enumerate(texts)), cell_size=cell_size).collect()
        assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == {
            i: (len(sets[i]), root[i]) for i in range(len(sets))
        }


def test_similar_groups_of_no_documents(docs):
    assert near_duplicates.similar_groups(docs([])).count() == 0


def test_similar_vectors_equal_brute_force(spark):
    random = np.random.default_rng(6)
    centres = random.normal(size=(12, 16))
    close = [c + random.normal(size=16) * s for c in centres for s in (0.02, 0.05, 0.1, 0.15)]
    vectors = [*centres.tolist(), *(x.tolist() for x in close), centres[0].tolist()]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] * 16, []]
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = np.triu(x @ x.T >= 0.9, 1)
    counts = (linked | linked.T).sum(1)
    root = smallest_connected(range(len(x)), np.argwhere(linked).tolist())
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    expected = {i: (int(counts[i]), root[i]) for i in range(len(x))}
    expected |= {len(x) + k: (0, len(x) + k) for k in range(len(odd))}
    for cell_size in (5, 1000):
        found = near_vectors.link_vectors(table, tables=40, cell_size=cell_size).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_components_of_a_long_path(spark):
    path = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(7)
    assert components(path).select("component").distinct().collect() == [(0,)]
