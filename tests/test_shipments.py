"""The overview of shipments against loops over the tables it is made of."""

from collections import defaultdict

from quayside.plans import documents, eventlog, references, shipments, tracking
from quayside.sources.tables import read_table


def test_overview_equals_loops_over_its_parts(spark, data_root):
    data_dir = f"{data_root}/odd"
    of_booking, boxes = defaultdict(set), defaultdict(set)
    for r in references.bill_reference_index(spark, data_dir).collect():
        if r.kind == "BOOKING":
            of_booking[r.reference].add(r.document_id)
        elif r.kind == "CONTAINER":
            boxes[r.document_id].add(r.reference)
    ready = {r.document_id for r in documents.document_triage(spark, data_dir).collect() if r.outcome == "READY"}
    saga = {r.booking_id: r.state for r in eventlog.booking_saga_state(spark, data_dir).collect()}
    seen = {r.container_id: (r.status, r.ts, r.lat, r.lon, r.vessel_id) for r in tracking.container_snapshot_stream(spark, data_dir).collect()}
    etas = {r.container_id: r.eta for r in tracking.container_eta(spark, data_dir).collect() if r.eta}
    want = []
    for b in read_table(spark, data_dir, "bookings").select("booking_id", "customer_id", "status").collect():
        docs = of_booking[str(b.booking_id)]
        cargo = sorted({c for d in docs for c in boxes[d]})
        listed = [(c, *seen.get(c, (None,) * 5)) for c in cargo]
        want.append((*b, saga.get(b.booking_id), len(docs & ready), listed, max((etas[c] for c in cargo if c in etas), default=None)))
    found = [(*r[:5], [tuple(c) for c in r.containers], r.eta) for r in shipments.shipment_overview(spark, data_dir).collect()]
    assert sorted(found, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
    assert any(r[4] for r in found) and any(len(r[5]) > 1 for r in found) and any(r[6] for r in found)


def test_a_lookup_reads_one_folder(spark, tmp_path):
    row = "id AS booking_id, 7L AS customer_id, 'CONFIRMED' AS status"
    path = str(tmp_path / "overview")
    shipments.store_overview(spark.range(500).selectExpr(*row.split(", ")), path)
    found = shipments.find_booking(spark.read.parquet(path), 321)
    assert [tuple(r) for r in found.collect()] == [(321, 7, "CONFIRMED")]
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().toString()
