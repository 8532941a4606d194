"""Stream consumers and keyed results equal their batch forms, with input in shuffled order over several micro-batches."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.plans import eventlog as el
from quayside.plans import tracking as tr
from quayside.streaming import saga
from quayside.streaming import tracking as st
from quayside.streaming.recompute import read_results
from tests.compare import same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _equal(got, want):
    ok, a, b = same_rows(_rows(got.select(*want.columns)), _rows(want))
    assert ok, (a, b)


@pytest.fixture(scope="module")
def shuffled(data_root, tmp_path_factory):
    """Both event tables in four files each; the newest rows come first, so most events are late."""
    folder = tmp_path_factory.mktemp("shuffled")
    for name in ("position_events", "event_log"):
        table = pq.read_table(f"{data_root}/odd/{name}.parquet")
        n = table.num_rows
        for at, part in enumerate((3, 1, 2, 0)):
            path = folder / f"{name}-{at}.parquet"
            pq.write_table(table.slice(n * part // 4, n * (part + 1) // 4 - n * part // 4), path)
            os.utime(path, (1_700_000_000 + at * 60, 1_700_000_000 + at * 60))  # the order in which a stream takes files
    return str(folder)


@pytest.mark.parametrize(
    "start, batch",
    [
        (st.start_rate_limit, tr.device_rate_limit),
        (st.start_ingest_metrics, tr.ingest_window_metrics),
    ],
)
def test_keyed_results_equal_batch(spark, data_root, tmp_path, shuffled, start, batch):
    out = str(tmp_path / "out")
    start(spark, shuffled, out, str(tmp_path / "ck"), files_per_batch=1).awaitTermination()
    _equal(read_results(spark, out), batch(spark, f"{data_root}/odd"))


def test_saga_stream_goes_on_after_a_stop(spark, data_root, tmp_path, shuffled):
    """Half of the files, newest events first, then a new start with all of them."""
    out, early = str(tmp_path / "out"), tmp_path / "landed"
    early.mkdir()
    parts = [f"event_log-{i}.parquet" for i in range(4)]
    for added in (parts[:2], parts[2:], []):
        for name in added:
            os.link(f"{shuffled}/{name}", early / name)
        saga.start_booking_saga(spark, str(early), out, str(tmp_path / "ck"), files_per_batch=1).awaitTermination()
    assert len([d for d in os.listdir(f"{out}/states") if d.startswith("batch=")]) == 4
    _equal(saga.read_states(spark, out), el.booking_saga_state(spark, f"{data_root}/odd"))


def test_saga_batches_write_touched_bookings_alone(spark, tmp_path):
    """Bookings made up for the test: one event arrives late and makes the next one legal."""
    event = lambda i, booking, kind, minute: '{"eventId": %d, "bookingId": %d, "type": "%s", "ts": "2025-10-01T10:%02d:00Z"}' % (i, booking, kind, minute)
    files = [[event(1, 7, "CREATED", 0), event(3, 7, "PAID", 2), event(4, 8, "CREATED", 0)], [event(2, 7, "INVENTORY_RESERVED", 1), event(3, 7, "PAID", 2)]]
    out, n = str(tmp_path / "out"), 0
    for i, values in enumerate(files):
        rows = [("booking-events", 0, n + j, "k", v, None) for j, v in enumerate(values)]
        n += len(rows)
        frame = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, ts timestamp")
        frame.coalesce(1).write.parquet(f"{tmp_path}/in/event_log-{i}.parquet")
        saga.start_booking_saga(spark, f"{tmp_path}/in", out, f"{tmp_path}/ck").awaitTermination()
        found = {r.booking_id: (r.state, r.illegal_events) for r in saga.read_states(spark, out).collect()}
        assert found == {7: ("CREATED", 1) if i == 0 else ("PAID", 0), 8: ("CREATED", 0)}
    assert spark.read.parquet(f"{out}/states/batch=1").count() == 1


def test_saga_states_come_from_one_aggregation(spark, tmp_path):
    """Made-up bookings.  No Python call for each; the first copy by log position counts, though it arrives last."""
    event = lambda i, booking, kind: '{"eventId": %d, "bookingId": %d, "type": "%s", "ts": "2025-10-01T10:00:00Z"}' % (i, booking, kind)
    files = [[(9, event(0, 0, "PAID"))] + [(10 + i, event(i, i, "CREATED")) for i in range(1, 300)], [(1, event(0, 0, "CREATED")), (400, event(0, 0, "FAILED"))]]
    out = str(tmp_path / "out")
    for i, records in enumerate(files):
        rows = [("booking-events", 0, offset, "k", value, None) for offset, value in records]
        frame = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, ts timestamp")
        frame.coalesce(1).write.parquet(f"{tmp_path}/in/event_log-{i}.parquet")
        query = saga.start_booking_saga(spark, f"{tmp_path}/in", out, f"{tmp_path}/ck")
        query.awaitTermination()
        assert [o["operatorName"] for o in query.recentProgress[0]["stateOperators"]] == ["stateStoreSave"]
        found = {r.booking_id: (r.state, r.illegal_events) for r in saga.read_states(spark, out).collect()}
        assert found == {0: (None, 1) if i == 0 else ("CREATED", 0)} | {b: ("CREATED", 0) for b in range(1, 300)}


def test_geofence_entries_stream_equals_batch(spark, data_root, tmp_path, shuffled):
    out, data_dir = str(tmp_path / "out"), f"{data_root}/odd"
    st.start_geofence_entries(spark, shuffled, data_dir, out, str(tmp_path / "ck"), files_per_batch=1).awaitTermination()
    _equal(read_results(spark, out), tr.geofence_entries(spark, data_dir))


def test_vessel_enrichment_follows_late_vessel_versions(spark, data_root, tmp_path, shuffled):
    out, data_dir = str(tmp_path / "out"), f"{data_root}/odd"
    st.start_vessel_enrichment(spark, shuffled, out, str(tmp_path / "ck"), files_per_batch=2).awaitTermination()
    vessels = spark.read.parquet(f"{data_dir}/vessels.parquet")
    early = tmp_path / "dims"
    vessels.where(F.col("updated_at") < "2025-10-15").write.parquet(str(early / "vessels.parquet"))
    assert st.read_enriched(spark, out, str(early)).count() > 0
    _equal(st.read_enriched(spark, out, data_dir), tr.position_vessel_enrich(spark, data_dir))


def test_second_report_in_a_later_batch_raises_no_alert(spark, tmp_path):
    """Reports made up for the test: the history keeps the first arrival, outside the restricted zone."""
    low_lat, high_lat, low_lon, high_lon = tr.RESTRICTED_ZONE
    inside, source = ((low_lat + high_lat) / 2, (low_lon + high_lon) / 2), tmp_path / "source"
    at = "timestamp'2025-10-02 10:00:00'"
    for k, (lat, lon, minute) in enumerate([(-60.0, 10.0, 1), (*inside, 2)]):
        row = spark.sql(
            f"""SELECT {k}L event_id, 'ABCU1234567' container_id, 'V1' vessel_id, {at} ts,
            {at} + INTERVAL {minute} MINUTE received_at, double({lat}) lat, double({lon}) lon, double(null) temp_c,
            'LOADED' status, 'iot' source, 1 `partition`, {k}L `offset`, string(null) device_note"""
        )
        row.coalesce(1).write.parquet(str(source / f"position_events-{k}.parquet"))
        st.start_tracking_ingest(spark, str(source), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    assert st.read_history(spark, str(tmp_path / "out")).count() == 1
    assert spark.read.schema("container_id string").parquet(str(tmp_path / "out/alerts")).count() == 0


def test_archive_reads_a_table_stored_as_a_folder(spark, data_root, tmp_path):
    events = spark.read.parquet(f"{data_root}/odd/position_events.parquet")
    events.repartition(3).write.parquet(str(tmp_path / "position_events.parquet"))
    _equal(st.position_archive_hourly(spark, str(tmp_path)), st.position_archive_hourly(spark, f"{data_root}/odd"))


def test_derived_history_follows_new_events(spark, data_root, tmp_path):
    events = spark.read.parquet(f"{data_root}/odd/position_events.parquet")
    path = str(tmp_path / "position_events.parquet")
    events.where("offset % 2 = 0").write.parquet(path)
    before = tr.history(spark, str(tmp_path)).count()
    events.where("offset % 2 = 1").write.mode("append").parquet(path)
    after = tr.history(spark, str(tmp_path)).count()
    assert before < after == tr.tracking_ingest(spark, f"{data_root}/odd").count()


def test_salted_aggregate_matches_plain_grouping(spark):
    from quayside.operators.ordered import salted_aggregate

    rows = [("HOT", i % 7) for i in range(3000)] + [(f"k{i % 5}", i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = salted_aggregate(
        df.withColumn("id", F.monotonically_increasing_id()),
        ["k"],
        "id",
        16,
        [F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"), F.max("v").alias("m")],
        [F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("m").alias("m")],
    )
    want = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"), F.max("v").alias("m"))
    assert sorted(_rows(got)) == sorted(_rows(want))


def test_binary_uploads_hash_and_size_check(spark, tmp_path):
    import hashlib

    folder = tmp_path / "uploads"
    folder.mkdir()
    # file contents made up for the test
    (folder / "a.pdf").write_bytes(b"%PDF bill of lading")
    (folder / "b.pdf").write_bytes(b"%PDF bill of lading")
    (folder / "big.pdf").write_bytes(b"%PDF " + b"x" * 40)
    from quayside.sources.tables import binary_uploads

    rows = {r.object_key.rsplit("/", 1)[-1]: r for r in binary_uploads(spark, str(folder), max_bytes=30).collect()}
    digest = hashlib.md5(b"%PDF bill of lading").hexdigest()
    assert rows["a.pdf"].content_hash == digest == rows["b.pdf"].content_hash
    assert rows["big.pdf"].reject == "TOO_LARGE" and rows["big.pdf"].content_hash is None
