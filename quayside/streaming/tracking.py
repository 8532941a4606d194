"""The container-events ingest as a Structured Streaming job.

One stream feeds five outputs from every micro-batch (``foreachBatch``):

* ``archive``     every log position once, valid or not, Parquet partitioned by arrival day
                  and hour;
* ``quarantine``  rejected rows with the reason they failed validation;
* ``history``     accepted rows, partitioned by month and sorted by container and time;
* ``snapshot``    the newest position per container, one version folder per micro-batch;
* ``alerts``      ENTERED_RESTRICTED alerts for accepted rows inside the restricted zone.

Exactly-once output on top of at-least-once micro-batches: appends exclude rows already
stored (an anti-join pruned to the partitions the batch touches), so a batch replayed after
a crash adds nothing twice; the snapshot version of batch N is rebuilt from version N-1 and
overwritten.  Progress lives in the checkpoint folder, so a restart resumes after the last
committed batch.  No watermark is used: late events are history too, and the snapshot's
newest-wins merge keeps them from overwriting newer positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.geo import in_box
from quayside.plans.tracking import (
    RESTRICTED_ZONE,
    accepted_filter,
    accepted_history,
    container_fences,
    fence_entries,
    hourly_metrics,
    token_bucket,
    validation_reason,
    with_vessels,
)
from quayside.session import complete_versions, use_utc
from quayside.sources import schemas
from quayside.sources.sinks import append_new
from quayside.sources.tables import read_table
from quayside.streaming.recompute import start_results

REJECTS = ["NULL_TS", "NULL_POSITION", "LAT_RANGE", "LON_RANGE"]


def position_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """``position_events*.parquet`` files in ``source_dir`` read as a stream with a fixed schema."""
    use_utc(spark)
    reader = spark.readStream.schema(schemas.POSITION_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir}/position_events*.parquet")  # files, or folders of files


def _append_new(batch: DataFrame, path: str, keys: list[str], partition_by: list[str]) -> None:
    """Exactly-once append pruned to the partitions this micro-batch touches."""
    sort_by = ["container_id", "ts"] if {"container_id", "ts"} <= set(batch.columns) else None
    append_new(batch, path, keys, partition_by, sort_by)


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame | None:
    versions = complete_versions(f"{out_dir}/snapshot")
    if not versions:
        return None
    return spark.read.parquet(f"{out_dir}/snapshot/v={versions[-1]}")


def merge_snapshot(previous: DataFrame | None, batch_latest: DataFrame) -> DataFrame:
    """Newest-wins merge: a stored row is replaced only by a strictly newer ts, and among equal
    times by the earlier arrival (received_at, partition, offset)."""
    rank = F.struct(
        F.col("ts"), (-F.unix_micros("received_at")).alias("r"), (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o")
    )
    both = batch_latest if previous is None else previous.unionByName(batch_latest)
    cols = ["lat", "lon", "ts", "status", "vessel_id", "received_at", "partition", "offset"]
    return both.groupBy("container_id").agg(F.max(F.struct(rank.alias("k"), *cols)).alias("w")).select(
        "container_id", *[F.col(f"w.{c}").alias(c) for c in cols]
    )


def process_batch(out_dir: str):
    """The foreachBatch function writing all ingest outputs for one micro-batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["partition", "offset"]).persist()
        try:
            archive = rows.withColumn("day", F.to_date("received_at")).withColumn("hour", F.hour("received_at"))
            _append_new(archive, f"{out_dir}/archive", ["day", "hour", "partition", "offset"], ["day", "hour"])

            rejected = (
                rows.withColumn("reason", validation_reason())
                .where(F.col("reason").isin(REJECTS))
                .withColumn("day", F.to_date("received_at"))
            )
            _append_new(rejected, f"{out_dir}/quarantine", ["day", "partition", "offset"], ["day"])

            winners = accepted_history(accepted_filter(rows)).persist()
            history = winners.select(
                "container_id", "ts", "lat", "lon", "status", "vessel_id", "event_id", "received_at", "month",
                "partition", "offset",
            )
            _append_new(history, f"{out_dir}/history", ["month", "partition", "offset"], ["month"])

            lo_lat, hi_lat, lo_lon, hi_lon = RESTRICTED_ZONE
            inside = in_box(F.col("lat"), F.col("lon"), F.lit(lo_lat), F.lit(hi_lat), F.lit(lo_lon), F.lit(hi_lon))
            # Another report of the same container and time may be stored already: the history's winner decides.
            months = [r["month"] for r in winners.select("month").distinct().collect()]
            stored = spark.read.schema(history.schema).parquet(f"{out_dir}/history").where(F.col("month").isin(months))
            rivals = stored.join(winners.select("container_id", "ts"), ["container_id", "ts"], "left_semi")
            alerts = accepted_history(rivals).where(inside).select(
                "container_id", F.lit("ENTERED_RESTRICTED").alias("alert"), "ts", "month", "partition", "offset"
            )
            _append_new(alerts, f"{out_dir}/alerts", ["month", "partition", "offset"], ["month"])

            previous_versions = [v for v in complete_versions(f"{out_dir}/snapshot") if v < batch_id]
            previous = (
                spark.read.parquet(f"{out_dir}/snapshot/v={previous_versions[-1]}") if previous_versions else None
            )
            latest = merge_snapshot(
                None,
                winners.select("container_id", "lat", "lon", "ts", "status", "vessel_id", "received_at", "partition", "offset"),
            )
            merge_snapshot(previous, latest).write.mode("overwrite").parquet(f"{out_dir}/snapshot/v={batch_id}")
            winners.unpersist()
        finally:
            rows.unpersist()

    return run


def start_tracking_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the ingest stream; with ``available_now`` it stops once the input is consumed."""
    stream = position_stream(spark, source_dir, files_per_batch)
    writer = stream.writeStream.foreachBatch(process_batch(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The served history: the stored rows reduced to one winner per (container_id, ts)."""
    stored = spark.read.parquet(f"{out_dir}/history")
    return accepted_history(stored).select(
        "container_id", "ts", "lat", "lon", "status", "vessel_id", "event_id", "received_at", "month"
    )


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts whose report the history still keeps; one that an earlier arrival replaced is withdrawn."""
    alerts = spark.read.parquet(f"{out_dir}/alerts")
    winners = accepted_history(spark.read.parquet(f"{out_dir}/history")).select("month", "partition", "offset")
    return alerts.join(winners, ["month", "partition", "offset"], "left_semi").select("container_id", "alert", "ts")


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/archive").select(
        "partition", "offset", "event_id", "container_id", "ts", "received_at", "lat", "lon", "status", "day", "hour"
    )


def read_snapshot_table(spark: SparkSession, out_dir: str) -> DataFrame:
    snap = read_snapshot(spark, out_dir)
    return snap.select(
        "container_id", "lat", "lon", "ts", "status", "vessel_id", F.col("received_at").alias("updated_at")
    )


def archive_batch(out_dir: str):
    """foreachBatch function writing only the hourly archive."""

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["partition", "offset"])
        archive = rows.withColumn("day", F.to_date("received_at")).withColumn("hour", F.hour("received_at"))
        _append_new(archive, f"{out_dir}/archive", ["day", "hour", "partition", "offset"], ["day", "hour"])

    return run


def position_archive_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive stream over ``position_events`` and return the hourly archive's contents.

    Outputs and progress go to fresh folders under the session's checkpoint location.
    """
    from quayside.session import scratch_path

    out_dir = scratch_path(spark, "position-archive")
    query = (
        position_stream(spark, data_dir)
        .writeStream.foreachBatch(archive_batch(out_dir))
        .option("checkpointLocation", f"{out_dir}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_archive(spark, out_dir)


def store_history_batch(out_dir: str):
    """foreachBatch function that keeps the accepted positions of each micro-batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        winners = accepted_history(batch.dropDuplicates(["partition", "offset"]))
        _append_new(winners, f"{out_dir}/history", ["month", "partition", "offset"], ["month"])

    return run


def start_vessel_enrichment(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Store the positions that :func:`read_enriched` joins with the vessels."""
    return (
        position_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(store_history_batch(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_enriched(spark: SparkSession, out_dir: str, dim_dir: str) -> DataFrame:
    """Stored positions with the vessel version in force at their time.

    The changelog is joined when it is read, so a version that arrives late corrects older positions too.
    """
    return with_vessels(accepted_history(spark.read.parquet(f"{out_dir}/history")), read_table(spark, dim_dir, "vessels"))


def start_geofence_entries(spark: SparkSession, source_dir: str, data_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Fence entries per container, right for positions in any order of arrival."""
    compute = lambda events: fence_entries(accepted_history(events), container_fences(events.sparkSession, data_dir))
    stream = position_stream(spark, source_dir, files_per_batch)
    return start_results(stream, out_dir, checkpoint, "container_id", ["partition", "offset"], compute)


def start_rate_limit(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Token-bucket decisions per container in event time, right for any order of arrival."""
    compute = lambda events: token_bucket(accepted_history(events).select("container_id", "ts"))
    stream = position_stream(spark, source_dir, files_per_batch)
    return start_results(stream, out_dir, checkpoint, "container_id", ["partition", "offset"], compute)


def start_ingest_metrics(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Hourly ingest metrics; an hour is counted anew whenever more of its events arrive."""
    hours = position_stream(spark, source_dir, files_per_batch).withColumn("window_start", F.date_trunc("hour", "received_at"))
    return start_results(hours, out_dir, checkpoint, "window_start", ["partition", "offset"], lambda events: hourly_metrics(events.drop("window_start")))
