"""Outages of the delivery providers, seen in the failure rate of each channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.ordered import top_n
from quayside.operators.sliding import pane_start, sliding_windows
from quayside.plans.notifications import attempts
from quayside.session import checkpoint_dir

WINDOW_S = 6 * 3600
SLIDE_S = 3600
# A window is bad when failures hit this many notifications and are this many times as frequent as usual.
MIN_NOTIFICATIONS = 3
TIMES_USUAL = 2


def failure_panes(att: DataFrame, size_s: int = WINDOW_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Attempts and failures per channel and pane, with the ids of up to ``MIN_NOTIFICATIONS`` notifications that failed.

    More ids would not change whether a window has that many, so a pane stays small however much fails in it.
    """
    failed = F.col("status") == "TRANSIENT_FAILURE"
    placed = att.select("channel", pane_start("ts", size_s, slide_s).alias("pane"), "notification_id", failed.alias("failed"))
    counts = placed.groupBy("channel", "pane").agg(F.count(F.lit(1)).alias("attempts"), F.count_if("failed").alias("failures"))
    hit = placed.where("failed").select("channel", "pane", "notification_id").distinct()
    some = top_n(hit, ["channel", "pane"], [F.col("notification_id")], MIN_NOTIFICATIONS)
    return counts.join(some.groupBy("channel", "pane").agg(F.collect_list("notification_id").alias("hit")), ["channel", "pane"], "left")


def outages(att: DataFrame, size_s: int = WINDOW_S, slide_s: int = SLIDE_S) -> DataFrame:
    """One row per outage: bad windows of a channel that overlap or touch, with the attempts from its start to its end.

    After the panes, the work depends on the number of channels and hours alone.
    """
    checkpoint_dir(att.sparkSession)
    panes = failure_panes(att, size_s, slide_s).checkpoint()
    merge = [F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"), F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).alias("hit")]
    usual = panes.groupBy("channel").agg(F.sum("attempts").alias("all_attempts"), F.sum("failures").alias("all_failures"))
    whole = lambda name: F.col(name).cast("decimal(19,0)")  # products of two counts can exceed a long
    often = whole("failures") * whole("all_attempts") >= TIMES_USUAL * (whole("all_failures") * whole("attempts"))
    bad = sliding_windows(panes, ["channel"], size_s, slide_s, merge).join(usual, "channel").where((F.col("hit") >= MIN_NOTIFICATIONS) & often)
    in_order = Window.partitionBy("channel").orderBy("window_start")
    apart = F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_start").over(in_order)) > size_s
    runs = (
        bad.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("run", F.sum("apart").over(in_order))
        .groupBy("channel", "run")
        .agg(
            F.min("window_start").alias("start_ts"),
            F.timestamp_seconds(F.unix_seconds(F.max("window_start")) + size_s).alias("end_ts"),
            F.max(F.col("failures") / F.col("attempts")).alias("worst_rate"),
        )
        .alias("r")
    )
    inside = (F.col("p.channel") == F.col("r.channel")) & (F.col("pane") >= F.col("start_ts")) & (F.col("pane") < F.col("end_ts"))
    return (
        runs.join(panes.alias("p"), inside)
        .groupBy("r.channel", "start_ts", "end_ts", "worst_rate")
        .agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
        .select("channel", "start_ts", "end_ts", "attempts", "failures", "worst_rate")
    )


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of every channel: six-hour windows in which transient failures are at least twice as frequent as usual."""
    return outages(attempts(spark, data_dir))


# --- reference SQL (DuckDB) over the landed tables, used to test the job above --------------

DELIVERY_OUTAGES_SQL = """
WITH att AS (
  SELECT channel, notification_id, status = 'TRANSIENT_FAILURE' AS failed, ts AT TIME ZONE 'UTC' AS ts FROM delivery_attempts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY attempt_id ORDER BY ts) = 1
), windows AS (
  SELECT channel, date_trunc('hour', ts) - to_hours(k) AS w, COUNT(*) AS attempts, COUNT(*) FILTER (failed) AS failures,
         COUNT(DISTINCT notification_id) FILTER (failed) AS hit
  FROM att, range(6) r(k) GROUP BY ALL
), usual AS (SELECT channel, COUNT(*) AS a, COUNT(*) FILTER (failed) AS f FROM att GROUP BY channel
), bad AS (
  SELECT *, w - LAG(w) OVER (PARTITION BY channel ORDER BY w) > INTERVAL 6 HOUR AS apart
  FROM windows JOIN usual USING (channel) WHERE hit >= 3 AND failures * a >= 2 * f * attempts
), runs AS (SELECT *, COUNT(*) FILTER (apart) OVER (PARTITION BY channel ORDER BY w) AS run FROM bad
), found AS (
  SELECT channel, MIN(w) AS start_ts, MAX(w) + INTERVAL 6 HOUR AS end_ts, MAX(failures / attempts) AS worst_rate
  FROM runs GROUP BY channel, run
)
SELECT f.channel, start_ts, end_ts, COUNT(*) AS attempts, COUNT(*) FILTER (failed) AS failures, worst_rate
FROM found f JOIN att ON att.channel = f.channel AND ts >= start_ts AND ts < end_ts GROUP BY ALL
"""
