"""Container trips: one record from gate-in to empty return, with milestones, transit time and distance.

A trip's milestones must come in order, which reads like a loop over its rows.  Here each container's
timeline is cut into hours, and an hour is summed up without knowing what came before: for every number of
milestones that may already be reached, it lists the times of those that follow.  These small functions are
then chained per trip, so that a tracker with a tenth of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.geo import haversine_km
from quayside.plans.tracking import TRACKING_INGEST_SQL, history
from quayside.session import checkpoint_dir

# Milestones of a trip after its gate-in, in the order in which they count.
MILESTONES = ["LOADED", "DISCHARGED", "GATE_OUT", "EMPTY_RETURN"]
_NO_TIMES = "array<timestamp>"


def _with_previous(rows: DataFrame) -> DataFrame:
    """Add each row's distance from the row before it, the last known status before it, and whether it starts a trip."""
    hour, point = ["container_id", "bucket"], F.struct("ts", "lat", "lon")
    inside = Window.partitionBy(*hour).orderBy("ts")
    earlier = Window.partitionBy("container_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last("status", True).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    placed = rows.select("*", F.lag(point).over(inside).alias("_point"), before.alias("_status"))
    ends = rows.groupBy(*hour).agg(F.max(point).alias("p"), F.max(F.when(F.col("status").isNotNull(), F.struct("ts", "status"))).alias("s"))
    carried = ends.select(*hour, F.last("p").over(earlier).alias("_last_point"), F.last("s.status", True).over(earlier).alias("_last_status"))
    joined = placed.join(carried, hour)
    from_, status = F.coalesce("_point", "_last_point"), F.coalesce("_status", "_last_status")
    starts = F.coalesce((F.col("status") == "GATE_IN") & ~status.eqNullSafe("GATE_IN"), F.lit(False))
    return joined.select(
        *hour, "ts", "status", status.alias("prev_status"), starts.alias("starts"),
        F.coalesce(haversine_km(from_["lat"], from_["lon"], F.col("lat"), F.col("lon")), F.lit(0.0)).alias("km"),
    )


def _milestones_after(events: Column) -> Column:
    """For 0 to 3 milestones reached before, the times of those that the events add."""
    add = lambda reached: lambda times, e: F.when(e["kind"] == reached + F.size(times), F.concat(times, F.array(e["ts"]))).otherwise(times)
    return F.transform(F.sequence(F.lit(0), F.lit(len(MILESTONES) - 1)), lambda reached: F.aggregate(events, F.array().cast(_NO_TIMES), add(reached)))


def trips(positions: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """One row per trip of the positions (container_id, ts, lat, lon, status); no time occurs twice for a container."""
    checkpoint_dir(positions.sparkSession)
    hour = ["container_id", "bucket"]
    rows = _with_previous(positions.select("container_id", "ts", "lat", "lon", "status", F.floor(F.unix_seconds("ts") / bucket_s).alias("bucket")))
    so_far = Window.partitionBy(*hour).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kind = F.array_position(F.array(*map(F.lit, MILESTONES)), F.col("status")) - 1
    new = (kind >= 0) & ~F.col("status").eqNullSafe(F.col("prev_status"))  # the first row of each run can be a milestone, no other
    pieces = (
        rows.withColumn("piece", F.sum(F.col("starts").cast("int")).over(so_far))
        .groupBy(*hour, "piece")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("starts").alias("starts"),
            F.sum(F.when(F.col("starts"), 0.0).otherwise(F.col("km"))).alias("km"),
            _milestones_after(F.sort_array(F.collect_list(F.when(new, F.struct("ts", kind.alias("kind")))))).alias("times"),
        )
        .checkpoint()
    )
    # Only an hour's first piece can belong to a trip that began in an earlier hour.
    started = pieces.groupBy(*hour).agg(F.max(F.when(F.col("starts"), F.col("first_ts"))).alias("s"))
    earlier = Window.partitionBy("container_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = started.select(*hour, F.last("s", True).over(earlier).alias("began"))
    gate_in = F.when(F.col("starts"), F.col("first_ts")).otherwise(F.col("began"))
    whole = (
        pieces.join(carried, hour)
        .withColumn("gate_in_ts", gate_in)
        .where("gate_in_ts IS NOT NULL")
        .groupBy("container_id", "gate_in_ts")
        .agg(F.max("last_ts").alias("last_ts"), F.sum("km").alias("km"), F.sort_array(F.collect_list(F.struct("first_ts", "times"))).alias("pieces"))
    )
    reached = F.aggregate("pieces", F.array().cast(_NO_TIMES), lambda times, p: F.concat(times, F.coalesce(F.get(p["times"], F.size(times)), F.array().cast(_NO_TIMES))))
    timed = whole.withColumn("at", reached)
    return timed.select(
        "container_id", "gate_in_ts",
        *[F.get("at", F.lit(i)).alias(f"{m.lower()}_ts") for i, m in enumerate(MILESTONES)],
        "last_ts",
        ((F.unix_micros(F.get("at", F.lit(1))) - F.unix_micros(F.get("at", F.lit(0)))) / 3.6e9).alias("transit_h"),
        "km",
    )


def container_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every container's trips in the accepted position history."""
    return trips(history(spark, data_dir))


# --- reference SQL (DuckDB) over the landed tables, used to test the job above --------------

_NEXT = "(SELECT MIN(r.ts) FROM numbered r WHERE r.container_id = {t}.container_id AND r.trip = {t}.trip AND r.status = '{s}' AND r.ts > {t}.{after})"

CONTAINER_TRIPS_SQL = f"""
WITH positions AS ({TRACKING_INGEST_SQL}),
flagged AS (
  SELECT *, status = 'GATE_IN' AND LAST_VALUE(status IGNORE NULLS) OVER (
           PARTITION BY container_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS DISTINCT FROM 'GATE_IN' AS starts
  FROM positions
), numbered AS (
  SELECT container_id, ts, status, lat, lon,
         SUM(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY container_id ORDER BY ts) AS trip
  FROM flagged
), steps AS (
  SELECT *, LAG(lat) OVER w AS plat, LAG(lon) OVER w AS plon FROM numbered WHERE trip > 0 WINDOW w AS (PARTITION BY container_id, trip ORDER BY ts)
), whole AS (
  SELECT container_id, trip, MIN(ts) AS gate_in_ts, MAX(ts) AS last_ts,
         COALESCE(SUM(CASE WHEN plat IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(LEAST(1.0, pow(sin(radians(lat - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) END), 0) AS km
  FROM steps GROUP BY ALL
), a AS (SELECT *, {_NEXT.format(t='whole', s='LOADED', after='gate_in_ts')} AS loaded_ts FROM whole),
b AS (SELECT *, {_NEXT.format(t='a', s='DISCHARGED', after='loaded_ts')} AS discharged_ts FROM a),
c AS (SELECT *, {_NEXT.format(t='b', s='GATE_OUT', after='discharged_ts')} AS gate_out_ts FROM b),
d AS (SELECT *, {_NEXT.format(t='c', s='EMPTY_RETURN', after='gate_out_ts')} AS empty_return_ts FROM c)
SELECT container_id, gate_in_ts, loaded_ts, discharged_ts, gate_out_ts, empty_return_ts, last_ts,
       epoch_us(discharged_ts - loaded_ts) / 3.6e9 AS transit_h, km
FROM d
"""
