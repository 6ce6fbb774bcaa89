"""Quantised tile products against all cosines in double precision."""

import numpy as np
import pytest

from brook.llm.embedding_join import close_pairs, similar_embeddings


def expected(rows, least):
    usable = {}
    for i, (_, x, label) in enumerate(rows):
        if label is not None and x and None not in x and np.isfinite(x).all() and np.any(x):
            usable[i] = np.array(x, np.float64)
    links, root = [0] * len(rows), list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in usable.items():
        for j, y in usable.items():
            if j < i and rows[i][2] == rows[j][2] and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[i] += 1
                links[j] += 1
                root[top(i)] = top(j)
    first = {}
    for i, row in enumerate(rows):
        first[top(i)] = min(first.get(top(i), row[0]), row[0])
    return sorted((row[0], links[i], first[top(i)], row[0] == first[top(i)]) for i, row in enumerate(rows))


@pytest.mark.parametrize("tile", [20, 4096])
def test_equals_comparison_of_all_pairs(spark, tile):
    rnd = np.random.default_rng(tile)
    base = rnd.normal(size=(30, 12))
    rows = [(i, [float(v) for v in (base[i % 30] + rnd.normal(size=12) * 0.12).astype(np.float32)], i % 3) for i in range(200)]
    rows += [(300 + i, rows[5][1], rows[5][2]) for i in range(4)] + [rows[7]]
    rows += [(400, None, 1), (401, [], 1), (402, [0.0] * 12, 1), (403, [float("nan")] * 12, 1), (404, [None, 1.0], 1),
             (405, rows[0][1], None), (406, [1.0, 2.0], 1), (407, [2.0, 4.0], 1), (408, [float("inf"), 1.0], 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, node string").repartition(3)
    assert sorted(map(tuple, similar_embeddings(frame, tile=tile).collect())) == expected(rows, 0.98)


def test_empty_table(spark):
    assert similar_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_long_vectors_near_the_threshold():
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(40, 1500))
    y = x + rnd.normal(size=x.shape) * np.linspace(0.15, 0.25, 40)[:, None]
    cosines = (x / np.linalg.norm(x, axis=1)[:, None]) @ (y / np.linalg.norm(y, axis=1)[:, None]).T
    found = {(int(i), int(j)) for a, b in close_pairs(x, y, 0.98) for i, j in zip(a, b)}
    assert found == set(zip(*(k.tolist() for k in np.nonzero(cosines >= 0.98)))) and 0 < len(found) < 40
