"""Containers standing in each port against those that bookings need there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

FIRST_DAY, LAST_DAY = dt.date(2025, 10, 1), dt.date(2025, 12, 31)
PLACE = ["port", "container_type"]


def stays(voyages: DataFrame) -> DataFrame:
    """First and last day at whose start a container stands in the port it was discharged in; an open stay has no last day.

    A stay ends with the container's next departure.  Of departures at the same time the highest voyage id counts, and a
    discharge that was never recorded, or recorded before the departure, gives no stay.
    """
    newest = voyages.groupBy("container_id", "departed_at").agg(F.max(F.struct("voyage_id", "dest", "discharged_at")).alias("v"))
    following = F.lead("departed_at").over(Window.partitionBy("container_id").orderBy("departed_at"))
    ended = newest.withColumn("next_departure", following).where(F.col("v.discharged_at") > F.col("departed_at"))
    return ended.select(
        "container_id",
        F.upper(F.trim("v.dest")).alias("port"),
        F.date_add(F.to_date("v.discharged_at"), 1).alias("first_day"),
        F.to_date("next_departure").alias("last_day"),
    )


def availability(voyages: DataFrame, containers: DataFrame, bookings: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """One row per port, container type and day with containers standing or booked there.

    A stay adds one container on its first day and takes it away after its last, so a stay costs two rows however
    long it is; running sums over the days of a port and type give the containers in port.
    """
    none, start, end = F.lit(0).cast("long"), F.lit(first_day), F.lit(last_day)
    clipped = (
        stays(voyages)
        .join(containers.select("container_id", "container_type"), "container_id")
        .select(*PLACE, F.greatest("first_day", start).alias("a"), F.least(F.coalesce("last_day", end), end).alias("b"))
        .where("a <= b")
    )
    steps = F.array(F.struct(F.col("a").alias("day"), F.lit(1).alias("change")), F.struct(F.date_add("b", 1).alias("day"), F.lit(-1).alias("change")))
    moves = clipped.select(*PLACE, F.explode(steps).alias("s")).groupBy(*PLACE, F.col("s.day").alias("day")).agg(F.sum("s.change").alias("change"))
    day = F.to_date("etd")
    needed = (
        bookings.where(day.between(start, end) & ~F.col("status").eqNullSafe("CANCELLED"))
        .select(F.upper(F.trim("origin")).alias("port"), day.alias("day"), F.explode("lines").alias("l"))
        .where("l.container_type IS NOT NULL")
        .groupBy("port", F.col("l.container_type").alias("container_type"), "day")
        .agg(F.coalesce(F.sum("l.qty"), F.lit(0)).cast("long").alias("booked"))
    )
    calendar = moves.select(*PLACE).distinct().select(*PLACE, F.explode(F.sequence(start, end)).alias("day"))
    rows = (
        moves.withColumn("booked", none)
        .unionByName(needed.withColumn("change", none))
        .unionByName(calendar.select("*", none.alias("change"), none.alias("booked")))
    )
    daily = rows.groupBy(*PLACE, "day").agg(F.sum("change").alias("change"), F.sum("booked").alias("booked"))
    standing = F.sum("change").over(Window.partitionBy(*PLACE).orderBy("day"))
    found = daily.select(*PLACE, "day", standing.alias("in_port"), "booked").where((F.col("day") <= end) & ((F.col("in_port") > 0) | (F.col("booked") > 0)))
    return found.withColumn("shortage", F.greatest(F.col("booked") - F.col("in_port"), none))


def container_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers in port, containers booked and the shortage per port, container type and day of the last quarter of 2025."""
    return availability(*(read_table(spark, data_dir, t) for t in ("container_voyages", "containers", "bookings")))


# --- reference SQL (DuckDB) over the landed tables, used to test the job above --------------

CONTAINER_AVAILABILITY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-10-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)),
last AS (
  SELECT day, container_id, upper(trim(dest)) AS port, departed_at, discharged_at
  FROM days JOIN container_voyages ON departed_at AT TIME ZONE 'UTC' < day
  QUALIFY ROW_NUMBER() OVER (PARTITION BY day, container_id ORDER BY departed_at DESC, voyage_id DESC) = 1
), standing AS (
  SELECT port, container_type, day, COUNT(*) AS in_port FROM last JOIN containers USING (container_id)
  WHERE discharged_at > departed_at AND discharged_at AT TIME ZONE 'UTC' < day GROUP BY ALL
), needed AS (
  SELECT port, l.container_type AS container_type, day, CAST(SUM(COALESCE(l.qty, 0)) AS BIGINT) AS booked
  FROM (SELECT upper(trim(origin)) AS port, CAST(etd AT TIME ZONE 'UTC' AS DATE) AS day, unnest(lines) AS l
        FROM bookings WHERE status IS DISTINCT FROM 'CANCELLED')
  WHERE l.container_type IS NOT NULL AND day BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY ALL
)
SELECT port, container_type, day, COALESCE(s.in_port, 0) AS in_port, COALESCE(n.booked, 0) AS booked,
       greatest(COALESCE(n.booked, 0) - COALESCE(s.in_port, 0), 0) AS shortage
FROM standing s FULL JOIN needed n USING (port, container_type, day)
WHERE COALESCE(s.in_port, 0) > 0 OR COALESCE(n.booked, 0) > 0
"""
