"""Booking intake in several calls, lookups in the stored reference index, and odd lines of the error log."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.plans import errorlog, intake, references
from quayside.plans.bookings import bookings
from quayside.sources.tables import text_lines


def test_taking_in_again_adds_nothing(spark, data_root, tmp_path):
    data_dir, store = f"{data_root}/odd", str(tmp_path / "store")
    table, quoted = bookings(spark, data_dir), intake.booking_quotes(spark, data_dir)
    whole = sorted(map(tuple, intake.take_in(table, quoted, str(tmp_path / "whole")).collect()))
    middle = table.select(F.percentile_approx("created_at", 0.5)).first()[0]
    early, late = table.where(F.col("created_at") <= middle), table.where(F.col("created_at") > middle)
    parts = [r for part in (early, late) for r in map(tuple, intake.take_in(part, quoted, store).collect())]
    assert sorted(parts) == whole  # the second call answers replays from what the first one stored
    events = intake.stored_events(spark, store).count()
    assert events == sum(r[1] == "ACCEPTED" for r in whole) > 0
    assert sorted(map(tuple, intake.take_in(table, quoted, store).collect())) == whole
    assert intake.stored_events(spark, store).count() == events


def test_responses_expire_after_a_day(spark, tmp_path):
    at = dt.datetime(2025, 10, 1)
    row = lambda i, hours: (i, 1, "CREATED", "A", "B", None, at + dt.timedelta(hours=hours), "key")
    schema = "booking_id long, customer_id long, status string, origin string, dest string, total decimal(18,2), created_at timestamp, request_key string"
    quoted = spark.createDataFrame([], "booking_id long, quote_id long, quote_outcome string")
    out = []
    for rows in ([row(1, 0)], [row(2, 24), row(3, 25)], [row(4, 26)]):
        out += intake.take_in(spark.createDataFrame(rows, schema), quoted, str(tmp_path / "store")).collect()
    assert [(r.booking_id, r.outcome, r.answered_by) for r in sorted(out)] == [(1, "ACCEPTED", 1), (2, "REPLAYED", 1), (3, "ACCEPTED", 3), (4, "REPLAYED", 3)]


def test_lookup_reads_one_folder_of_the_index(spark, tmp_path):
    """Uploads made up for the test, with references in odd places."""
    rows = [
        (1, 55, " abcu1234567 ", "CLEAN", '{"bookingNo": 55, "containers": ["ABCU1234567", 7, null, ""], "vessel": "vsl00001"}', "Booking 55x Booking 56\tBooking\n57_ preBooking 58 Booking 59é Booking 60."),
        (2, None, None, "CLEAN", "{broken", "Container ABCU1234567 Container ABCU12345678 Vessel VSL00001, VESSEL VSL00002"),
        (3, 55, None, "INFECTED", None, "Booking 55"),
        (4, None, "", "CLEAN", '["bookingNo"]', None),
    ]
    docs = spark.createDataFrame(rows, "document_id long, booking_id long, container_id string, scan_result string, metadata string, ocr_text string")
    path = str(tmp_path / "index")
    references.store_index(references.document_references(docs), path)
    index = spark.read.parquet(path)
    found = {(r.kind, r.reference, r.document_id, r.in_columns, r.in_metadata, r.in_text) for r in index.collect()}
    assert found == {
        ("BOOKING", "55", 1, True, False, False), ("BOOKING", "56", 1, False, False, True), ("BOOKING", "60", 1, False, False, True),
        ("CONTAINER", "ABCU1234567", 1, True, True, False), ("CONTAINER", "ABCU1234567", 2, False, False, True),
        ("VESSEL", "VSL00001", 1, False, True, False), ("VESSEL", "VSL00001", 2, False, False, True),
    }
    hits = references.find_documents(index, "CONTAINER", "abcu1234567")
    assert sorted(r.document_id for r in hits.collect()) == [1, 2]
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in plan and "bucket" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_error_log_keeps_all_line_endings(spark, tmp_path):
    """Errors made up for the test."""
    rows = [(1, "timeout\r\n\tat a.b(C.java:1)\r  at a.b(C.java:1)\n\n"), (1, "timeout\r\n\tat a.b(C.java:1)\r  at a.b(C.java:1)\n\n"), (2, "timeout"), (3, None), (4, ""), (5, "Timeout\r")]
    errorlog.write_error_log(spark.createDataFrame(rows, "attempt_id long, error string"), str(tmp_path / "log"))
    found = errorlog.frequent_lines(text_lines(spark, str(tmp_path / "log"))).collect()
    assert sorted(map(tuple, found)) == [("Timeout", "ERROR", 1, 2), ("at a.b(C.java:1)", "FRAME", 2, 1), ("timeout", "ERROR", 2, 1)]
