"""Caller-supplied functions against plain Python, with nulls, and sketched distinct counts."""

from quayside.operators.udf import user_flat_map, user_map_filter
from quayside.plans import tracking


def test_map_and_filter_keep_the_rows_a_loop_would(spark):
    rows = [(i, None if i % 7 == 0 else i * 1.5, f"n{i}") for i in range(200)]
    frame = spark.createDataFrame(rows, "id long, speed double, name string").repartition(3)
    found = user_map_filter(frame, lambda s: s > 30, "speed", lambda s: s.str.upper(), "name", "label", "string")
    want = [(i, speed, name, name.upper()) for i, speed, name in rows if speed is not None and speed > 30]
    assert sorted(map(tuple, found.collect())) == want


def test_flat_map_gives_any_number_of_rows(spark):
    frame = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c"), (4, "d e f")], "id long, words string").repartition(2)
    split = lambda batch: batch.assign(word=batch.words.str.split()).explode("word").dropna()[["id", "word"]]
    found = user_flat_map(frame, split, "id long, word string").collect()
    assert sorted(map(tuple, found)) == [(1, "a"), (1, "b"), (3, "c"), (4, "d"), (4, "e"), (4, "f")]


def test_distinct_containers_of_a_mega_vessel_are_within_five_percent(spark, monkeypatch):
    """120,000 made-up containers report twice from one vessel, 100 from another."""
    rows = spark.range(240_000).selectExpr("'VSL1' AS vessel_id", "timestamp '2025-10-01 12:00:00' AS ts", "concat('C', id % 120000) AS container_id")
    few = spark.range(300).selectExpr("'VSL2' AS vessel_id", "timestamp '2025-10-01 12:00:00' AS ts", "concat('C', id % 100) AS container_id")
    monkeypatch.setattr(tracking, "history", lambda *_: rows.union(few))
    found = {r.vessel_id: r.containers for r in tracking.distinct_containers_approx(spark, "").collect()}
    assert abs(found["VSL1"] - 120_000) < 6_000 and found["VSL2"] == 100
