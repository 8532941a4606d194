"""Invoice lines on rows made up for the test: payers, repeated billing and late bills of lading."""

import datetime as dt
from decimal import Decimal

from quayside.plans import invoices

DAY = lambda n: dt.datetime(2025, 10, 1) + dt.timedelta(days=n)


def test_every_period_is_billed_once(spark, tmp_path):
    charges = spark.createDataFrame(
        [("A", "DEMURRAGE", DAY(5), DAY(35), False, Decimal(75)), ("A", "DETENTION", DAY(35), DAY(45), False, Decimal(50)),
         ("B", "DEMURRAGE", DAY(5), DAY(20), False, Decimal(150)), ("C", "DEMURRAGE", DAY(5), DAY(20), False, Decimal(225)),
         ("A", "DEMURRAGE", DAY(60), DAY(92), True, Decimal(75)), ("A", "DETENTION", DAY(70), DAY(71), False, Decimal(0))],
        "container_id string, kind string, start_ts timestamp, end_ts timestamp, open boolean, charge decimal(18,2)",
    )
    bills = [(1, "A", 10, DAY(1), "CLEAN"), (2, "A", 11, DAY(5), "CLEAN"), (3, "A", 12, DAY(5), "CLEAN"), (4, "A", 10, DAY(5), "INFECTED"),
             (5, "A", None, DAY(6), "CLEAN"), (6, "B", 10, DAY(6), "CLEAN"), (7, "C", 99, DAY(1), "CLEAN")]
    uploads = lambda rows: spark.createDataFrame(rows, "document_id long, container_id string, booking_id long, uploaded_at timestamp, scan_result string")
    bookings = spark.createDataFrame([(10, 1), (11, 2), (12, 3)], "booking_id long, customer_id long")
    periods, path = invoices.billable(charges), f"{tmp_path}/lines"
    for _ in range(2):
        invoices.bill(periods, uploads(bills), bookings, path)
        lines = spark.read.parquet(path)
        assert sorted((r.container_id, r.kind, r.customer_id) for r in lines.collect()) == [("A", "DEMURRAGE", 3), ("A", "DETENTION", 3)]
        assert sorted(r.container_id for r in invoices.unassigned(periods, lines).collect()) == ["B", "C"]
    found = invoices.invoices(lines).collect()
    assert [tuple(r) for r in found] == [(3, dt.date(2025, 11, 1), Decimal(75), Decimal(50), Decimal(125), 2)]
    invoices.bill(periods, uploads([*bills, (8, "B", 11, DAY(2), "CLEAN")]), bookings, path)  # a bill that arrives late
    lines = spark.read.parquet(path)
    assert lines.count() == 3 and [r.container_id for r in invoices.unassigned(periods, lines).collect()] == ["C"]
