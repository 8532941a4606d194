"""Notification dispatch as a stream: each request handled once, queued per channel.

Every micro-batch routes and renders its new requests against the current preference and
template tables (re-read per batch, so changes are picked up while the stream runs), then
appends QUEUED messages to a folder partitioned by channel, DEFERRED ones to a folder kept
for a later run, and every decision to a status log.  The ids of handled requests go to a
processed-id table that never expires; a request whose id is already there is skipped, and
every append excludes rows already stored, so a replayed micro-batch queues nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.notifications import dispatch, known_zones, render_routed, route
from quayside.session import exists, use_utc
from quayside.sources import schemas
from quayside.sources.sinks import append_new
from quayside.sources.tables import read_table


def notification_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(schemas.NOTIFICATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir}/notifications*.parquet")  # files, or folders of files


def dispatch_batch(data_dir: str, out_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        requests = batch.dropDuplicates(["notification_id"])
        processed = f"{out_dir}/processed"
        if exists(processed):
            requests = requests.join(spark.read.parquet(processed), "notification_id", "left_anti")
        requests = requests.persist()
        try:
            routed = route(requests, read_table(spark, data_dir, "user_prefs"), known_zones(spark)).persist()
            out = dispatch(render_routed(routed, read_table(spark, data_dir, "templates"))).persist()
            append_new(out.where(F.col("state") == "QUEUED"), f"{out_dir}/queue", ["notification_id", "channel"], ["channel"])
            append_new(out.where(F.col("state") == "DEFERRED"), f"{out_dir}/deferred", ["notification_id", "channel"])
            append_new(
                out.select("notification_id", "channel", "state", "reason").withColumn("batch_id", F.lit(batch_id)),
                f"{out_dir}/status",
                ["notification_id", "channel"],
                ["channel"],
            )
            append_new(requests.select("notification_id"), processed, ["notification_id"])
            out.unpersist()
            routed.unpersist()
        finally:
            requests.unpersist()

    return run


def start_dispatch(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Dispatch requests from ``source_dir``; preferences and templates come from ``data_dir``."""
    return (
        notification_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(dispatch_batch(data_dir, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_dispatched(spark: SparkSession, out_dir: str) -> DataFrame:
    """All decisions with the texts of queued messages, as the batch dispatch reports them."""
    status = spark.read.parquet(f"{out_dir}/status").select("notification_id", "channel", "state", "reason")
    queue = spark.read.parquet(f"{out_dir}/queue").select("notification_id", "channel", "subject", "body")
    return status.join(queue, ["notification_id", "channel"], "left").select(
        "notification_id", "channel", "state", "reason", "subject", "body"
    )
