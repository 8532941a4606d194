"""Keyed results of a stream that stay equal to the batch result, however late events arrive.

Every micro-batch first adds its events to a stored table, each once.  Then the results of the keys
it touches are computed anew from all their stored events, by the same function that the
batch job uses.  Keys are dealt into buckets; a micro-batch writes new versions of the buckets it
touches, and readers take the newest version of each.  A batch that is replayed after a crash
finds its events stored and overwrites its own version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import exists
from quayside.sources.sinks import append_new

BUCKETS = 16


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def read_results(spark: SparkSession, out_dir: str, below: int | None = None) -> DataFrame | None:
    """The newest results of all keys; ``below`` leaves out versions from that micro-batch on.

    None before the first micro-batch has ended.
    """
    if not exists(f"{out_dir}/versions"):
        return None
    versions = spark.read.schema("bucket int, version long").parquet(f"{out_dir}/versions")
    if below is not None:
        versions = versions.where(F.col("version") < below)
    newest = versions.groupBy("bucket").agg(F.max("version").alias("version"))
    if newest.isEmpty():
        return None
    # One row per bucket at most, so this side is small whatever the stream has read.
    return spark.read.parquet(f"{out_dir}/results").join(F.broadcast(newest), ["bucket", "version"]).drop("bucket", "version")


def keep_results(out_dir: str, key: str, ids: list[str], compute: Callable[[DataFrame], DataFrame]):
    """The foreachBatch function.  ``ids`` name an event; ``compute`` maps events to results, both with ``key``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(ids).withColumn("bucket", _bucket(key)).persist()
        try:
            append_new(rows, f"{out_dir}/events", ["bucket", *ids], ["bucket"])
            touched = rows.select("bucket", key).distinct()
            buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
            stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/events").where(F.col("bucket").isin(buckets))
            events = stored.join(touched.select(key), key, "left_semi").select(*batch.columns)
            results = compute(events)
            previous = read_results(spark, out_dir, below=batch_id)
            if previous is not None:
                others = previous.where(_bucket(key).isin(buckets)).join(touched.select(key), key, "left_anti")
                results = results.unionByName(others.select(*results.columns))
            versioned = results.withColumn("bucket", _bucket(key)).withColumn("version", F.lit(batch_id).cast("long"))
            versioned.write.mode("overwrite").parquet(f"{out_dir}/results/batch={batch_id}")
            marks = spark.createDataFrame([(b, batch_id) for b in buckets], "bucket int, version long")
            append_new(marks, f"{out_dir}/versions", ["bucket", "version"])
        finally:
            rows.unpersist()

    return run


def start_results(stream: DataFrame, out_dir: str, checkpoint: str, key: str, ids: list[str], compute: Callable[[DataFrame], DataFrame]):
    """Run the stream over all input there is and keep its results under ``out_dir``."""
    return (
        stream.writeStream.foreachBatch(keep_results(out_dir, key, ids, compute))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
