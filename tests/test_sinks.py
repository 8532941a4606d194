"""Stored outputs hold what the jobs compute, and appends run twice add nothing."""

from pyspark.sql import functions as F

from quayside.plans import bookings as bk
from quayside.plans import eventlog as el
from quayside.plans import notifications as nt
from quayside.plans import pricing as pr


def test_new_tables(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    bk.store_deduplicated_bookings(spark, d, str(tmp_path / "dedup"))
    assert spark.read.parquet(str(tmp_path / "dedup")).count() == bk.dedup_bookings_by_request(spark, d).count()
    el.store_erased_bookings(spark, d, str(tmp_path / "erased"))
    erased = spark.read.parquet(str(tmp_path / "erased"))
    assert erased.where("erased and customer_email is not null").count() == 0
    el.store_bookings_after_commands(spark, d, str(tmp_path / "after"))
    after = spark.read.parquet(str(tmp_path / "after"))
    assert after.count() == bk.bookings(spark, d).count()
    el.store_retained_log(spark, d, str(tmp_path / "log"))
    assert spark.read.parquet(str(tmp_path / "log")).count() == el.log_retention(spark, d).count()


def test_appends_are_exactly_once(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    for _ in range(2):
        el.append_status_audit(spark, d, str(tmp_path / "audit"))
        nt.store_routing(spark, d, str(tmp_path / "routing"))
        nt.store_dead_letters(spark, d, str(tmp_path / "dlt"))
        pr.append_issued_quotes(spark, d, str(tmp_path / "quotes"))
    assert spark.read.parquet(str(tmp_path / "audit")).count() == el.booking_status_audit(spark, d).count()
    routed = nt.notification_routing(spark, d)
    assert spark.read.parquet(str(tmp_path / "routing/queue")).count() == routed.where("decision = 'SEND'").count()
    assert spark.read.parquet(str(tmp_path / "routing/deferred")).count() == routed.where("decision = 'QUIET'").count()
    dead = nt.notification_retry_schedule(spark, d).where(F.col("outcome") == "DEAD").count()
    assert spark.read.parquet(str(tmp_path / "dlt")).count() == dead
    assert spark.read.parquet(str(tmp_path / "quotes")).count() == pr.quotes(spark, d).count()


def test_bookings_with_outbox_commit_together_once(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    path = str(tmp_path / "bookings_outbox")
    books = bk.bookings(spark, d)
    bk.store_bookings_with_outbox(books.where("booking_id % 2 = 0"), path)
    bk.store_bookings_with_outbox(books, path)  # a rerun over all bookings adds only the missing ones
    bk.store_bookings_with_outbox(books, path)
    stored = spark.read.parquet(path)
    assert stored.count() == books.count() == stored.select("booking_id").distinct().count()
    outbox = bk.read_outbox(spark, path)
    assert outbox.count() == outbox.select("key").distinct().count() == books.count()


def test_mark_idle_update_count(spark, data_root, tmp_path):
    from quayside.plans import tracking as tr

    d = f"{data_root}/odd"
    matched = tr.mark_idle_and_store(spark, d, str(tmp_path / "containers"))
    assert matched == tr.mark_idle_containers(spark, d).where("matched").count()
    stored = spark.read.parquet(str(tmp_path / "containers"))
    assert stored.count() == tr.read_table(spark, d, "containers").count()
    assert stored.where("status = 'IDLE'").count() >= matched
