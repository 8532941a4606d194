"""Latency percentiles of the services for any period, from summaries stored per hour.

An hour's latencies are stored as a quantile sketch.  Sketches can be merged, so a day, week or month is
answered from its hours' sketches and no event is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.notifications import attempts
from quayside.session import scratch_path
from quayside.sources.tables import read_table

# Size of a sketch: ranks are off by about 0.25% of all values at most, in a sketch of under 50 KB.
SKETCH_SIZE = 2048
QUANTILES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def service_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service, time and latency in whole milliseconds of every position report, quote and delivery attempt.

    Log positions read twice and repeated attempts count once, and missing latencies are left out.  A tracker's clock
    can run ahead, so latencies of position reports can be negative.
    """
    reports = read_table(spark, data_dir, "position_events", ["partition", "offset", "ts", "received_at"]).dropDuplicates(["partition", "offset"])
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("ts")) / 1000)
    rows = lambda df, service, ts, latency: df.select(F.lit(service).alias("service"), F.col(ts).alias("ts"), latency.cast("long").alias("latency_ms"))
    tracking = rows(reports, "TRACKING", "received_at", delay)
    quotes = rows(read_table(spark, data_dir, "quote_log", ["requested_at", "latency_ms"]), "QUOTE", "requested_at", F.col("latency_ms"))
    deliveries = rows(attempts(spark, data_dir), "DELIVERY", "ts", F.col("latency_ms"))
    return tracking.unionByName(quotes).unionByName(deliveries).where("latency_ms IS NOT NULL")


def store_hours(latencies: DataFrame, path: str) -> None:
    """Store a summary of every service and hour in ``latencies``, which holds all events of these hours.

    Summaries of other hours under ``path`` stay as they are, and an hour stored again replaces its earlier summary when read.
    """
    hours = latencies.groupBy("service", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("latency_ms", SKETCH_SIZE).alias("sketch")
    )
    stamped = hours.select("*", F.unix_micros(F.current_timestamp()).alias("stored_at"), F.trunc("hour", "month").alias("month"))
    stamped.repartition("month", "service").write.mode("append").partitionBy("month").parquet(path)


def stored_hours(spark: SparkSession, path: str) -> DataFrame:
    """The latest summary of every service and hour."""
    schema = "service string, hour timestamp, n long, sketch binary, stored_at long, month date"
    latest = F.max_by(F.struct("n", "sketch"), "stored_at").alias("s")
    return spark.read.schema(schema).parquet(path).groupBy("service", "hour").agg(latest).select("service", "hour", "s.*")


def _merged(summaries: DataFrame, start: Column) -> DataFrame:
    """Summaries of longer periods, which begin at ``start``."""
    return summaries.groupBy("service", start.alias("period_start")).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))


def latency_report(hours: DataFrame) -> DataFrame:
    """Number and percentiles of latencies per service and UTC day, week from Monday, and calendar month."""
    periods = {"DAY": F.to_date("hour"), "WEEK": F.to_date(F.date_trunc("week", "hour")), "MONTH": F.trunc("hour", "month")}
    parts = [_merged(hours, start).withColumn("period", F.lit(name)) for name, start in periods.items()]
    all_periods = parts[0].unionByName(parts[1]).unionByName(parts[2])
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return all_periods.select("service", "period", "period_start", "n", *found)


def service_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency percentiles of tracking, pricing and notifications per day, week and month.

    Each percentile is a latency that occurred, within 1% of the exact rank.
    """
    path = scratch_path(spark, "latency-hours")
    store_hours(service_latencies(spark, data_dir), path)
    return latency_report(stored_hours(spark, path))
