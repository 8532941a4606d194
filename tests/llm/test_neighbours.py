"""Vector search against exact search."""

import numpy as np

from quayside.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, part int"


def exact(ids, vectors, query, best):
    scores = (vectors * vectors[ids.tolist().index(query)]).sum(axis=1)
    order = [i for i in np.lexsort([ids, -scores]) if ids[i] != query]
    return [(int(ids[i]), float(scores[i])) for i in order[:best]]


def test_all_candidates_of_a_small_table_are_ranked(spark):
    vectors = [[1.0, 0.0], [0.5, 0.5], [0.5, 0.5], [-1.0, 0.0]]
    odd = [None, [], [0.0, 0.0], [float("nan"), 1.0], [None, 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, 0, 1) for i, v in enumerate(vectors + odd)] + [(None, [1.0, 1.0], 0, 1), (1, [0.5, 0.5], 0, 1)]
    found = neighbours.search(spark.createDataFrame(rows, SCHEMA), "vec_id % 2 = 0", best=20).collect()
    by = {q: [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 2)}
    assert by == {0: [(1, 0.5), (2, 0.5), (3, -1.0)], 2: [(0, 0.5), (1, 0.5), (3, -0.5)]} and len(found) == 6
    assert neighbours.search(spark.createDataFrame([], SCHEMA), "true").count() == 0


def test_recall_and_ties_with_a_crowded_cell(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_VECTORS", 300)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2400, 16)).astype(np.float32).astype(float)
    vectors[::3] = vectors[0]  # a third of all rows are the same vector
    ids = np.arange(len(vectors))
    table = spark.createDataFrame([(int(i), v.tolist(), 0, 1) for i, v in zip(ids, vectors)], SCHEMA)
    found = neighbours.search(table, "vec_id % 20 = 0").toPandas().sort_values(["query_id", "rank"])
    assert found.groupby("query_id").size().tolist() == [20] * 120
    hits = 0
    for query, own in found.groupby("query_id"):
        want = exact(ids, vectors, query, 20)
        hits += len({v for v, _ in want} & set(own.vec_id))
        if query % 3 == 0:  # ties go to the smallest ids
            assert own.vec_id.tolist() == [v for v, _ in want]
    assert hits / (20 * 120) >= 0.9
