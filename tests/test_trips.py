"""Trips and vessel loads under hot keys, against plain loops."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quayside.plans import trips, vessels

KINDS = ["GATE_IN", "LOADED", "IN_TRANSIT", "DISCHARGED", "GATE_OUT", "EMPTY_RETURN", None]


def plain_trips(rows):
    out, known = [], None
    for ts, status in rows:
        if status == "GATE_IN" and known != "GATE_IN":
            out.append({"gate_in": ts, "times": []})
        if out:
            trip = out[-1]
            if len(trip["times"]) < 4 and status == trips.MILESTONES[len(trip["times"])]:
                trip["times"].append(ts)
            trip["last"] = ts
        known = status or known
    return [(t["gate_in"], *t["times"], *[None] * (4 - len(t["times"])), t["last"]) for t in out]


@pytest.mark.parametrize("bucket_s", [3600, 60])
def test_trips_of_an_erratic_tracker_equal_a_loop(spark, bucket_s):
    """Statuses made up for the test: one tracker sends most rows, in any order of states."""
    random.seed(9)
    start = dt.datetime(2025, 10, 1)
    timelines = {}
    for container, n in (("AAAU0000001", 3000), ("AAAU0000002", 40), ("AAAU0000003", 1)):
        at = sorted(random.sample(range(90_000), n))
        stay = random.choices(KINDS, k=n)
        timelines[container] = [(start + dt.timedelta(seconds=s), stay[i - i % 3] if container.endswith("2") else stay[i]) for i, s in enumerate(at)]
    rows = [(c, ts, 10.0, 20.0, status) for c, line in timelines.items() for ts, status in line]
    frame = spark.createDataFrame(rows, "container_id string, ts timestamp, lat double, lon double, status string")
    found = trips.trips(frame, bucket_s).select("container_id", "gate_in_ts", "loaded_ts", "discharged_ts", "gate_out_ts", "empty_return_ts", "last_ts").collect()
    want = sorted(((c, *t) for c, line in timelines.items() for t in plain_trips(line)), key=str)
    assert sorted(map(tuple, found), key=str) == want and len(want) > 300


def test_a_mega_vessel_is_counted_by_several_tasks(spark, monkeypatch):
    positions = spark.range(20_000).selectExpr("'VSL1' AS vessel_id", "timestamp '2025-10-01 12:00:00' AS ts", "concat('C', id % 5000) AS container_id")
    containers = spark.range(4000).selectExpr("concat('C', id) AS container_id", "if(id % 2 = 0, '20GP', '45HC') AS container_type")
    parts = []

    def watched(df, keys, salt_from, buckets, partial, final):
        first = df.groupBy(*keys, F.pmod(F.xxhash64(salt_from), F.lit(buckets)).alias("salt")).agg(*partial)
        parts.append(first.count())
        return first.groupBy(*keys).agg(*final)

    plain = vessels.loads(positions, containers).collect()
    monkeypatch.setattr(vessels, "salted_aggregate", watched)
    assert vessels.loads(positions, containers).collect() == plain and parts == [vessels.SUB_KEYS]
    assert [(r.containers, r.teu) for r in plain] == [(5000, 6000)]
