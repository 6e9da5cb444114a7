"""Hard-negative mining against scoring every pair of rows."""

import numpy as np

from strata.llm import hardnegatives


def brute_force(ids, labels, vectors, every):
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            out |= {(ids[a], ids[p], n + 1, ids[i], scores[p], scores[i]) for n, i in enumerate(near)}
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hardnegatives, "VECTORS_PER_BLOCK", 150)
    monkeypatch.setattr(hardnegatives, "ANCHORS_PER_BLOCK", 8)
    monkeypatch.setattr(hardnegatives, "ROWS_SCORED", 16)
    chance = np.random.default_rng(2)
    centers = chance.normal(size=(6, 9)) * 2
    real = (centers[chance.integers(0, 6, 500)] + chance.normal(size=(500, 9)) * 0.3).astype(np.float32)
    # Ties, and a group of equal rows.
    real[100:180], real[30] = real[100], 0
    ids, labels = np.arange(500), chance.integers(0, 10, 500)
    rows = [(int(i), [float(x) for x in v], int(n), "x") for i, v, n in zip(ids, real, labels)]
    odd = [(600, None, 1, "x"), (700, [], 1, "x"), (800, [float("nan")] * 9, 1, "x"), (900, [None] * 9, 1, "x"), (1000, [1.0] * 9, None, "x"),
           (None, [1.0] * 9, 1, "x"), (1100, [1.0, 2.0], 1, "x"), rows[0], rows[3], rows[100]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, id string")
    got = [tuple(r) for r in hardnegatives.mine_embeddings(table, every=20).collect()]
    labels = np.where(ids % 7 == 0, (labels + 1) % 10, labels)
    wanted = brute_force(ids, labels, np.floor(real.astype(float) * 256).astype(np.int64), 20)
    assert len(got) == len(set(got)) and len(wanted) > 100
    assert set(got) == wanted


def test_close_cells_end_the_search_early():
    """With tight groups the bounds rule out most cells."""
    chance = np.random.default_rng(4)
    centers = chance.normal(size=(16, 8)) * 1000
    vectors = (centers[np.arange(1600) % 16] + chance.normal(size=(1600, 8))).astype(np.int64)
    cells, best, seen = hardnegatives.Cells(vectors), np.sort(vectors @ vectors[0])[-10], 0
    for highest, _, rows in cells.visit(vectors[0].astype(float)):
        if highest < best:
            break
        seen += len(rows)
    assert 10 <= seen <= 400


def test_empty_table(spark):
    assert hardnegatives.mine_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
