"""Where every booking stands: one stored row per booking that answers a customer's question in a single lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import documents, eventlog, references, tracking
from quayside.session import scratch_path
from quayside.sources.tables import read_table

BUCKETS = 32
PLACE = ["container_id", "status", "ts", "lat", "lon", "vessel_id"]


def overview(bookings: DataFrame, sagas: DataFrame, named: DataFrame, triaged: DataFrame, positions: DataFrame, etas: DataFrame) -> DataFrame:
    """Bookings with saga state, number of ready documents, containers where they were last seen, and expected arrival.

    ``named`` holds the references of documents.  A booking's containers are those that any of its documents name; it
    arrives with the last of them that has an estimate.  Containers never seen stay in the list with nulls.
    """
    booking = F.col("reference").try_cast("long")
    of_booking = named.where((F.col("kind") == "BOOKING") & (booking.cast("string") == F.col("reference"))).select(booking.alias("booking_id"), "document_id")
    ready = (
        of_booking.join(triaged.where("outcome = 'READY'").select("document_id"), "document_id")
        .groupBy("booking_id").agg(F.count(F.lit(1)).alias("ready_documents"))
    )
    boxes = named.where("kind = 'CONTAINER'").select("document_id", F.col("reference").alias("container_id"))
    carried = of_booking.join(boxes, "document_id").select("booking_id", "container_id").distinct()
    seen = carried.join(positions.select(*PLACE), "container_id", "left").join(etas.select("container_id", "eta"), "container_id", "left")
    cargo = seen.groupBy("booking_id").agg(F.sort_array(F.collect_list(F.struct(*PLACE))).alias("containers"), F.max("eta").alias("eta"))
    none = F.array().cast(cargo.schema["containers"].dataType)
    return (
        bookings.select("booking_id", "customer_id", "status")
        .join(sagas.select("booking_id", F.col("state").alias("saga_state")), "booking_id", "left")
        .join(ready, "booking_id", "left")
        .join(cargo, "booking_id", "left")
        .select(
            "booking_id", "customer_id", "status", "saga_state", F.coalesce("ready_documents", F.lit(0).cast("long")).alias("ready_documents"),
            F.coalesce("containers", none).alias("containers"), "eta",
        )
    )


def _bucket(booking_id: Column) -> Column:
    return F.pmod(F.xxhash64(booking_id), F.lit(BUCKETS)).cast("int")


def store_overview(rows: DataFrame, path: str) -> None:
    """Write the rows to a new folder, by a hash of the booking and sorted by booking within each file."""
    placed = rows.withColumn("bucket", _bucket(F.col("booking_id"))).repartitionByRange("bucket", "booking_id")
    placed.sortWithinPartitions("bucket", "booking_id").write.partitionBy("bucket").parquet(path)


def find_booking(stored: DataFrame, booking_id: int) -> DataFrame:
    """One booking's row, read from its own folder."""
    wanted = F.lit(booking_id).cast("long")
    return stored.where((F.col("bucket") == _bucket(wanted)) & (F.col("booking_id") == wanted)).drop("bucket")


def shipment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work out and store the overview of all bookings, and return its rows."""
    rows = overview(
        read_table(spark, data_dir, "bookings", ["booking_id", "customer_id", "status"]),
        eventlog.booking_saga_state(spark, data_dir),
        references.bill_reference_index(spark, data_dir),
        documents.document_triage(spark, data_dir),
        tracking.container_snapshot_stream(spark, data_dir),
        tracking.container_eta(spark, data_dir),
    )
    path = scratch_path(spark, "shipment-overview")
    store_overview(rows, path)
    return spark.read.schema(rows.schema.add("bucket", "integer")).parquet(path).drop("bucket")
