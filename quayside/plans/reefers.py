"""Refrigerated containers that were too warm or too cold for their cargo."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.jsonfn import is_json_object
from quayside.operators.ordered import run_ids
from quayside.plans.bookings import iso_utc, relay_outbox
from quayside.plans.tracking import AS_OF, accepted_filter, position_events
from quayside.session import checkpoint_dir, scratch_path
from quayside.sources.tables import read_table

TOLERANCE_C = 3.0
ALERT_TOPIC = "temperature-alerts"


def setpoint(attrs: Column) -> Column:
    """The number ``setpoint_c`` in the object ``reefer`` of a container's attributes; text there is no number."""
    value = F.from_json(attrs, "reefer struct<setpoint_c: double>")["reefer"]["setpoint_c"]
    infinite = F.lit(float("inf"))
    return F.when(is_json_object(attrs) & (value < infinite) & (value > -infinite), value)


def readings(events: DataFrame, containers: DataFrame) -> DataFrame:
    """Temperatures of the accepted history with each container's setpoint.

    Of several reports for one container and time the first to arrive counts; if it has no temperature, neither has that time.
    """
    cooled = containers.select("container_id", setpoint(F.col("attrs")).alias("setpoint_c")).where("setpoint_c IS NOT NULL")
    first = F.min(F.struct("received_at", "partition", "offset", "temp_c"))["temp_c"].alias("temp_c")
    kept = accepted_filter(events).join(cooled, "container_id").groupBy("container_id", "ts", "setpoint_c").agg(first)
    return kept.where("temp_c IS NOT NULL")


def excursions(temperatures: DataFrame, tolerance_c: float = TOLERANCE_C) -> DataFrame:
    """One row per unbroken sequence of readings more than ``tolerance_c`` degrees off the setpoint, up or down."""
    checkpoint_dir(temperatures.sparkSession)
    off = F.abs(F.round(F.col("temp_c") - F.col("setpoint_c"), 2))
    judged = temperatures.withColumn("off_c", off).withColumn("out", F.col("off_c") > tolerance_c).checkpoint()
    runs = run_ids(judged, ["container_id"], ["ts"], F.date_trunc("hour", "ts"), "out").where("out")
    found = runs.groupBy("container_id", "setpoint_c", "run").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.max(F.struct("off_c", "temp_c"))["temp_c"].alias("worst_c"),
    )
    return found.select("container_id", "start_ts", "end_ts", "readings", "setpoint_c", "worst_c")


def publish(found: DataFrame, log_path: str, as_of: dt.datetime = AS_OF) -> None:
    """Append one alert per excursion to a log keyed by container, in order of their start."""
    value = F.to_json(
        F.struct(
            F.col("container_id").alias("containerId"),
            iso_utc("start_ts").alias("startTs"),
            iso_utc("end_ts").alias("endTs"),
            F.col("readings"),
            F.col("setpoint_c").alias("setpointC"),
            F.col("worst_c").alias("worstC"),
        )
    )
    alerts = found.select(
        F.col("container_id").alias("outbox_id"),
        F.lit(ALERT_TOPIC).alias("topic"),
        F.col("container_id").alias("key"),
        value.alias("payload"),
        F.col("start_ts").alias("created_at"),
        F.lit(None).cast("timestamp").alias("processed_at"),
    )
    relay_outbox(alerts, log_path, as_of)


def reefer_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time a refrigerated container was too warm or too cold for its cargo, also published as alerts."""
    columns = ["container_id", "ts", "lat", "lon", "received_at", "partition", "offset", "temp_c"]
    events = position_events(spark, data_dir, columns)
    found = excursions(readings(events, read_table(spark, data_dir, "containers", ["container_id", "attrs"]))).checkpoint()
    publish(found, scratch_path(spark, ALERT_TOPIC))
    return found


# --- reference SQL (DuckDB) over the landed tables, used to test the job above --------------

REEFER_EXCURSIONS_SQL = """
WITH cooled AS (
  SELECT container_id, CAST(json_extract(a, '$.reefer.setpoint_c') AS DOUBLE) AS setpoint_c
  FROM (SELECT container_id, CASE WHEN json_valid(attrs) THEN attrs END AS a FROM containers)
  WHERE json_type(a, '$.reefer.setpoint_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), first AS (
  SELECT container_id, ts AT TIME ZONE 'UTC' AS ts, temp_c FROM position_events
  WHERE ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  QUALIFY ROW_NUMBER() OVER (PARTITION BY container_id, ts ORDER BY received_at, "partition", "offset") = 1
), judged AS (
  SELECT *, abs(round(temp_c - setpoint_c, 2)) AS off_c, off_c > 3 AS out FROM first JOIN cooled USING (container_id) WHERE temp_c IS NOT NULL
), runs AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY container_id ORDER BY ts) - ROW_NUMBER() OVER (PARTITION BY container_id, out ORDER BY ts) AS run
  FROM judged
)
SELECT container_id, MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS readings, setpoint_c,
       FIRST(temp_c ORDER BY off_c DESC, temp_c DESC) AS worst_c
FROM runs WHERE out GROUP BY container_id, setpoint_c, run
"""
