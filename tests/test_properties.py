"""Properties over generated inputs: islands cover every row, the bucket never admits more
than capacity plus refill, and deduplication and the snapshot upsert are idempotent."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.plans import bookings as bk
from quayside.plans import tracking as tr

T0 = dt.datetime(2025, 10, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

events = st.lists(
    st.tuples(st.sampled_from(["A", "B", "HOT"]), st.integers(0, 5 * 86400), st.sampled_from(["X", "Y", None])),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(events)
def test_islands_cover_every_row(spark, rows):
    df = spark.createDataFrame(
        [(k, T0 + dt.timedelta(seconds=s), v) for k, s, v in rows], "container_id string, ts timestamp, status string"
    )
    runs = tr.status_runs(df, "container_id", "status", "ts").collect()
    assert sum(r.n_events for r in runs) == len(rows)
    by_key: dict = {}
    for k, s, v in sorted(rows, key=lambda r: (r[0], r[1])):
        seq = by_key.setdefault(k, [])
        if not seq or seq[-1] != v:
            seq.append(v)
    assert len(runs) == sum(len(v) for v in by_key.values())


@SETTINGS
@given(st.lists(st.integers(0, 7200), min_size=1, max_size=80, unique=True))
def test_bucket_never_admits_more_than_capacity_plus_refill(spark, seconds):
    df = spark.createDataFrame([("C", T0 + dt.timedelta(seconds=s)) for s in seconds], "container_id string, ts timestamp")
    admitted = sorted(r.ts for r in tr.token_bucket(df, capacity=5, refill_s=600).collect() if r.admitted)
    for i, start in enumerate(admitted):
        for j in range(i, len(admitted)):
            elapsed = (admitted[j] - start).total_seconds()
            assert j - i + 1 <= 5 + elapsed / 600


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 40), st.sampled_from(["k1", "k2", None])), min_size=1, max_size=40, unique_by=lambda r: r[0]))
def test_dedup_keep_lowest_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "booking_id long, request_key string")
    once = bk.dedup_keep_lowest(df, "request_key", "booking_id")
    twice = bk.dedup_keep_lowest(once, "request_key", "booking_id")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("request_key").isNull()).count() == df.where(F.col("request_key").isNull()).count()


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["A", "B"]), st.one_of(st.none(), st.integers(0, 50)), st.integers(0, 1000)),
        min_size=1,
        max_size=30,
        unique_by=lambda r: r[2],
    )
)
def test_snapshot_upsert_is_idempotent(spark, rows):
    data = [
        (c, None if t is None else T0 + dt.timedelta(seconds=t), 1.0, 2.0, T0 + dt.timedelta(seconds=a), 0, a)
        for c, t, a in rows
    ]
    schema = "container_id string, ts timestamp, lat double, lon double, received_at timestamp, partition int, offset long"
    df = spark.createDataFrame(data, schema)
    snap = tr.upsert_if_newer_replay(df)
    # replaying the snapshot's own rows after everything else changes nothing
    again = snap.select(
        "container_id", "ts", "lat", "lon",
        F.lit(T0 + dt.timedelta(days=10)).cast("timestamp").alias("received_at"),
        F.lit(1).alias("partition"), F.lit(0).cast("long").alias("offset"),
    )
    assert sorted(tr.upsert_if_newer_replay(df.unionByName(again)).collect()) == sorted(snap.collect())


def test_containers_needing_attention_are_listed_once(spark, data_root):
    folder = f"{data_root}/odd"
    ids = lambda df: [r.container_id for r in df.select("container_id").collect()]
    parts = [ids(job(spark, folder)) for job in (tr.idle_containers, tr.hazmat_containers, tr.restricted_zone_alerts)]
    found = ids(tr.attention_containers(spark, folder))
    assert len(found) == len(set(found)) < sum(map(len, parts)) and set(found) == set().union(*parts)
