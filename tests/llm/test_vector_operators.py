"""Integer k-means and hard negatives against plain versions that look at every pair."""

import hashlib

import numpy as np
import pytest

from quayside.llm import centroids, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, cluster int, rank string"
ODD = [None, [], [None] * 64, [float("nan")] * 64, [float("inf")] * 64, [1e30] * 64, [0.5] * 63]


def table(spark, vectors, labels, odd=ODD):
    rows = [(i, v, label, 7, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(10_000 + i, v, 1, 7, "x") for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def plain_clusters(points, ids, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centres = [points[i].tolist() for i in order[:k]]
    for last in range(rounds + 1):
        distances = np.array([[sum((a - b) ** 2 for a, b in zip(p.tolist(), c)) for c in centres] for p in points])
        own = distances.argmin(axis=1)
        if last < rounds:
            for j in range(len(centres)):
                if (own == j).any():
                    centres[j] = [int(s) // int((own == j).sum()) for s in points[own == j].sum(axis=0)]
    return own.tolist(), distances.min(axis=1).tolist(), centres


@pytest.mark.parametrize("spread", [0.0, 0.3])
def test_clusters_equal_those_of_full_scans(spark, spread):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(260, 64)) * 0.1 + rng.integers(0, 5, (260, 1)) * spread
    vectors[::3] = vectors[0]  # a third of all rows are the same vector
    found, final = centroids.cluster(table(spark, vectors.tolist(), [0] * len(vectors)), k=9, rounds=4)
    own, distance, centres = plain_clusters(np.floor(vectors * 64).astype(int), list(range(len(vectors))), 9, 4)
    rows = sorted(found.collect())
    assert [tuple(r) for r in rows] == list(zip(range(len(vectors)), own, distance))
    assert final.tolist() == centres


def test_bounds_save_distances_and_never_change_a_cluster():
    rng = np.random.default_rng(6)
    points = np.floor(rng.normal(size=(2000, 8)) * 20 + rng.integers(0, 6, (2000, 1)) * 200)
    history = [points[:12].copy()]
    own, squares = centroids._first_look(points, history[0])
    far, seen, computed = np.sqrt(squares), np.zeros(squares.shape, np.int64), 0
    for _ in range(8):
        history.append(np.array([np.floor(points[own == j].mean(axis=0)) if (own == j).any() else history[-1][j] for j in range(12)]))
        own, n = centroids.reassign(points, own, far, seen, np.array(history))
        computed += n
        assert (own == ((points[:, None] - history[-1]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert computed < 0.5 * 8 * 12 * len(points)


def test_few_and_no_vectors(spark):
    found, final = centroids.cluster(table(spark, [[0.5] * 64, [0.25] * 64], [0, 0]))
    assert sorted(map(tuple, found.collect())) in ([(0, 0, 0), (1, 1, 0)], [(0, 1, 0), (1, 0, 0)]) and len(final) == 2
    found, final = centroids.cluster(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and len(final) == 0


def plain_negatives(points, labels, anchors, positives, negatives):
    out = []
    for a in anchors:
        scores = [sum(x * y for x, y in zip(points[a], p)) for p in points]
        order = sorted((i for i in range(len(points)) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fit[:negatives], 1)]
    return sorted(out)


def test_hard_negatives_equal_a_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "_TILE", 32)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(420, 64)) * 0.1
    vectors[::3] = vectors[1]  # many ties
    labels = [5 if i == 13 else i % 4 for i in range(len(vectors))]
    found = hard_negatives.mine(table(spark, vectors.tolist(), labels), "vec_id % 13 = 0")
    points = np.floor(vectors * 256).astype(int).tolist()
    want = plain_negatives(points, labels, range(0, 420, 13), 5, 3)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 100


def test_hard_negatives_of_small_and_odd_tables(spark):
    rows = [(0, [1.0, 0.0], 1, 0, ""), (1, [1.0, 0.0], 1, 0, ""), (1, [1.0, 0.0], 1, 0, ""), (2, [0.75, 1.0], 2, 0, ""), (3, [0.75, 1.0], None, 0, ""), (None, [0.75, 1.0], 2, 0, ""), (5, [0.0, 0.0], 2, 0, "")]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), "true").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 65536, 49152), (1, 0, 1, 2, 65536, 49152), (5, 2, 1, 0, 0, 0), (5, 2, 2, 1, 0, 0)]
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), "true").count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(8)
    for size in (1, 300, centroids.LARGEST):
        anchors, rows = rng.integers(-size, size + 1, (7, 64)), rng.integers(-size, size + 1, (50, 64))
        assert (hard_negatives.PackedProducts(anchors).scores(rows) == anchors @ rows.T).all()
