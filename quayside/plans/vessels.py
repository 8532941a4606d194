"""How full each vessel was on each day.

A mega-vessel carries far more containers than others, so its containers are counted through sub-keys made
from the container's id: each sub-key is counted by a task of its own, and the counts are added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.asof import version_intervals
from quayside.operators.ordered import salted_aggregate
from quayside.plans.tracking import TRACKING_INGEST_SQL, history
from quayside.sources.tables import read_table

SUB_KEYS = 64


def container_teu(container_type: F.Column) -> F.Column:
    """Twenty-foot units of a container type: 1 for 20-foot, 2 for 40- and 45-foot ones, 0 for others."""
    size = F.substring(container_type, 1, 2)
    return F.when(size == "20", 1).when(size.isin("40", "45"), 2).otherwise(0).cast("long")


def loads(positions: DataFrame, containers: DataFrame, sub_keys: int = SUB_KEYS) -> DataFrame:
    """Distinct containers and their twenty-foot units by vessel and UTC day of the positions."""
    seen = positions.where(F.col("vessel_id").isNotNull()).select("vessel_id", F.to_date("ts").alias("day"), "container_id").distinct()
    sized = seen.join(containers.select("container_id", container_teu(F.col("container_type")).alias("teu")), "container_id", "left")
    return salted_aggregate(
        sized,
        ["vessel_id", "day"],
        "container_id",
        sub_keys,
        [F.count(F.lit(1)).alias("containers"), F.coalesce(F.sum("teu"), F.lit(0)).alias("teu")],
        [F.sum("containers").alias("containers"), F.sum("teu").alias("teu")],
    )


def vessel_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers, twenty-foot units and load factor of every vessel and day.

    The capacity is that of the vessel's version in force at the end of the day; without one, or with none stated, the
    load is null.
    """
    counted = loads(history(spark, data_dir).select("vessel_id", "ts", "container_id"), read_table(spark, data_dir, "containers"))
    versions = version_intervals(read_table(spark, data_dir, "vessels"), ["vessel_id"], "updated_at", ["capacity_teu"]).alias("v")
    end = F.date_add("day", 1).cast("timestamp")
    in_force = (F.col("c.vessel_id") == F.col("v.vessel_id")) & (F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end))
    load = F.when(F.col("capacity_teu") != 0, F.col("teu") / F.col("capacity_teu"))
    return counted.alias("c").join(versions, in_force, "left").select("c.vessel_id", "day", "containers", "teu", "capacity_teu", load.alias("load"))


# --- reference SQL (DuckDB) over the landed tables, used to test the job above --------------

VESSEL_DAILY_LOAD_SQL = f"""
WITH positions AS ({TRACKING_INGEST_SQL}),
seen AS (
  SELECT DISTINCT vessel_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, container_id FROM positions WHERE vessel_id IS NOT NULL
), loads AS (
  SELECT vessel_id, day, COUNT(*) AS containers,
         CAST(SUM(CASE left(container_type, 2) WHEN '20' THEN 1 WHEN '40' THEN 2 WHEN '45' THEN 2 ELSE 0 END) AS BIGINT) AS teu
  FROM seen LEFT JOIN containers USING (container_id) GROUP BY ALL
), sized AS (
  SELECT l.*, (SELECT arg_max(capacity_teu, updated_at) FROM vessels v
               WHERE v.vessel_id = l.vessel_id AND v.updated_at AT TIME ZONE 'UTC' < l.day + INTERVAL 1 DAY) AS capacity_teu
  FROM loads l
)
SELECT vessel_id, day, containers, teu, capacity_teu, teu / NULLIF(capacity_teu, 0) AS load FROM sized
"""
