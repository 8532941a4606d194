"""Container tracking: validated position history and everything served from it.

The container-events topic lands as ``position_events``: one row per log position
(partition, offset), with exact re-reads, redeliveries, a second source reporting the same
container and time, late and malformed rows.  :func:`accepted_history` is the validated,
deduplicated history every other tracking job reads: one row per (container_id, ts), the
first arrival winning.  It needs a single shuffle on (container_id, ts); re-reads of one log
position are identical rows, so the same aggregation removes them.

Per-container orderings (previous position, status runs) go through
:mod:`quayside.operators.ordered`, which splits each container's timeline into hourly
buckets, so the one malfunctioning tracker that sends a tenth of all rows is spread over
many tasks.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quayside.functions.geo import haversine_km, in_box
from quayside.operators.asof import maybe_broadcast, version_intervals
from quayside.operators.fold import keyed_fold
from quayside.operators.ordered import neighbours, prefix_max, prefix_sum, run_ids, top_n
from quayside.sources.tables import read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 1, 1, tzinfo=UTC)

# Valid container statuses, in lifecycle order.
STATUSES = ["GATE_IN", "LOADED", "IN_TRANSIT", "DISCHARGED", "GATE_OUT", "EMPTY_RETURN"]
# Reasons position_validation gives, in the order they are tested.
REJECT_REASONS = ["NULL_TS", "NULL_POSITION", "LAT_RANGE", "LON_RANGE"]
STALE_AFTER_S = 3600

# The restricted zone of the stateless alert stream: lat -20..30, lon 0..120, inclusive.
RESTRICTED_ZONE = (-20.0, 30.0, 0.0, 120.0)

HISTORY_COLUMNS = [
    "container_id",
    "ts",
    "lat",
    "lon",
    "status",
    "vessel_id",
    "event_id",
    "received_at",
    "month",
]


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def hour_bucket(ts_col: str = "ts"):
    return F.date_trunc("hour", F.col(ts_col))


def clean_status(col):
    return F.upper(F.trim(col))


def position_events(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "position_events", columns)


def log_positions(events: DataFrame) -> DataFrame:
    """Each log position (partition, offset) once; copies of one position are identical."""
    return events.dropDuplicates(["partition", "offset"])


def accepted_filter(events: DataFrame) -> DataFrame:
    return events.where(
        F.col("ts").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").between(-90.0, 90.0)
        & F.col("lon").between(-180.0, 180.0)
    )


def accepted_history(events: DataFrame) -> DataFrame:
    """Validated history: one row per accepted (container_id, ts), first arrival wins.

    The winner has the earliest received_at, then lowest partition, then lowest offset.
    """
    winner = F.min(
        F.struct(
            "received_at", "partition", "offset", "lat", "lon", "status", "vessel_id", "event_id"
        )
    ).alias("w")
    return (
        accepted_filter(events)
        .groupBy("container_id", "ts")
        .agg(winner)
        .select(
            "container_id",
            "ts",
            F.col("w.lat").alias("lat"),
            F.col("w.lon").alias("lon"),
            clean_status(F.col("w.status")).alias("status"),
            F.col("w.vessel_id").alias("vessel_id"),
            F.col("w.event_id").alias("event_id"),
            F.col("w.received_at").alias("received_at"),
            F.trunc(F.to_date("ts"), "month").alias("month"),
            F.col("w.partition").alias("partition"),
            F.col("w.offset").alias("offset"),
        )
    )


def computed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted history computed from the raw events (one shuffle on container and time)."""
    cols = ["container_id", "ts", "lat", "lon", "status", "vessel_id", "event_id", "received_at", "partition", "offset"]
    return accepted_history(position_events(spark, data_dir, cols))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted history as the downstream jobs read it: the stored, month-partitioned table.

    Jobs over the history read it as a table, the way they read the ingest stream's output,
    instead of re-aggregating the raw events (which the bucketed operators would otherwise do
    once per branch).  The table is derived from ``position_events`` once per session and
    source folder (see :func:`history_table`).
    """
    return history_table(spark, data_dir)


def tracking_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated, deduplicated position history (batch form of the ingest stream)."""
    return computed_history(spark, data_dir).select(*HISTORY_COLUMNS)


# --- the month-partitioned history table -------------------------------------------------

def history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history stored as Parquet partitioned by month and sorted by container and time.

    Range reads filter on ``month`` and are pruned to the overlapping partitions.  The table
    is derived from ``position_events`` and follows its changes.
    """
    from quayside.sources.derived import derived_table

    return derived_table(
        spark, "position-history", data_dir, "position_events", lambda: tracking_ingest(spark, data_dir), write_history
    )


def write_history(hist: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (
        hist.repartitionByRange("month", "container_id", "ts")
        .sortWithinPartitions("container_id", "ts")
        .write.mode(mode)
        .partitionBy("month")
        .parquet(path)
    )


def history_range(hist: DataFrame, container_id: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One container's history in ``[start, end)``, in time order; prunes month partitions."""
    first_month = dt.date(start.year, start.month, 1)
    last_instant = end - dt.timedelta(microseconds=1)
    last_month = dt.date(last_instant.year, last_instant.month, 1)
    return (
        hist.where(F.col("month").between(F.lit(first_month), F.lit(last_month)))
        .where((F.col("container_id") == container_id) & (F.col("ts") >= _ts(start)) & (F.col("ts") < _ts(end)))
        .orderBy("ts")
    )


HISTORY_RANGE_CONTAINER = "RJQU6249997"
HISTORY_RANGE_START = dt.datetime(2025, 11, 1, tzinfo=UTC)
HISTORY_RANGE_END = dt.datetime(2025, 12, 1, tzinfo=UTC)


def container_history_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of one container in November 2025, read from the month-partitioned table."""
    return history_range(
        history_table(spark, data_dir), HISTORY_RANGE_CONTAINER, HISTORY_RANGE_START, HISTORY_RANGE_END
    ).select("container_id", "ts", "lat", "lon", "status", "vessel_id")


def history_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 history rows after the cursor 2025-11-15 for one container (keyset paging)."""
    return keyset_page(
        history_table(spark, data_dir),
        HISTORY_RANGE_CONTAINER,
        dt.datetime(2025, 11, 15, tzinfo=UTC),
        50,
    ).select("ts", "lat", "lon", "status", "vessel_id")


def keyset_page(hist: DataFrame, container_id: str, cursor: dt.datetime, limit: int) -> DataFrame:
    first_month = dt.date(cursor.year, cursor.month, 1)
    return (
        hist.where((F.col("month") >= F.lit(first_month)) & (F.col("container_id") == container_id))
        .where(F.col("ts") > _ts(cursor))
        .orderBy("ts")
        .limit(limit)
    )


# --- validation and ingest metrics ---------------------------------------------------------


def validation_reason(cols=None):
    status = clean_status(F.col("status"))
    return (
        F.when(F.col("ts").isNull(), "NULL_TS")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "NULL_POSITION")
        .when(~F.col("lat").between(-90.0, 90.0), "LAT_RANGE")
        .when(~F.col("lon").between(-180.0, 180.0), "LON_RANGE")
        .when(F.col("status").isNull() | ~status.isin(STATUSES), "BAD_STATUS")
        .when(
            F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts")) > STALE_AFTER_S * 1_000_000,
            "STALE",
        )
        .otherwise("OK")
    )


def position_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log position classified OK or with the first reason it is malformed or stale."""
    ev = log_positions(
        position_events(
            spark, data_dir, ["partition", "offset", "event_id", "container_id", "ts", "received_at", "lat", "lon", "status"]
        )
    )
    return ev.select("partition", "offset", "event_id", "container_id", validation_reason().alias("reason"))


def ingest_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ingest volume, rejects and delivery delay by arrival hour, alerting over 1%."""
    ev = log_positions(
        position_events(spark, data_dir, ["partition", "offset", "ts", "received_at", "lat", "lon", "status"])
    )
    return hourly_metrics(ev)


def hourly_metrics(ev: DataFrame) -> DataFrame:
    """Ingest metrics per arrival hour of events that each stand for one log position."""
    reason = validation_reason()
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    agg = ev.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(reason.isin(REJECT_REASONS)).alias("rejects"),
        F.avg(F.when(F.col("ts").isNotNull(), delay)).alias("mean_delay_s"),
    )
    rate = F.col("rejects") / F.col("events")
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "events",
        "rejects",
        rate.alias("reject_rate"),
        "mean_delay_s",
        (rate > 0.01).alias("alert"),
    )


def skewed_keys_report(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Containers and vessels holding more than 1% of all log positions (hot keys to sub-key)."""
    ev = log_positions(position_events(spark, data_dir, ["partition", "offset", "container_id", "vessel_id"]))
    # one number comes back to the driver; the shares are then a plain projection
    n = ev.count()
    by_container = ev.groupBy(F.col("container_id").alias("key")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "kind", F.lit("container")
    )
    by_vessel = (
        ev.where(F.col("vessel_id").isNotNull())
        .groupBy(F.col("vessel_id").alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("kind", F.lit("vessel"))
    )
    counts = by_container.unionByName(by_vessel)
    share = F.col("rows") / F.lit(float(max(n, 1)))
    return counts.select("kind", "key", "rows", share.alias("share")).where(share > min_share)


def duplicate_position_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(container_id, ts) keys carried by more than one log position."""
    ev = log_positions(position_events(spark, data_dir, ["partition", "offset", "container_id", "ts"]))
    return ev.groupBy("container_id", "ts").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


# --- snapshots -----------------------------------------------------------------------------


def latest_per_container(hist: DataFrame) -> DataFrame:
    """Newest history row per container (history is unique per container and ts)."""
    w = F.max(F.struct("ts", "lat", "lon", "status", "vessel_id", "received_at")).alias("w")
    return hist.groupBy("container_id").agg(w).select(
        "container_id",
        F.col("w.lat").alias("lat"),
        F.col("w.lon").alias("lon"),
        F.col("w.ts").alias("ts"),
        F.col("w.status").alias("status"),
        F.col("w.vessel_id").alias("vessel_id"),
        F.col("w.received_at").alias("updated_at"),
    )


def container_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted position per container; late events never replace a newer one."""
    return latest_per_container(history(spark, data_dir))


def upsert_if_newer_replay(events: DataFrame) -> DataFrame:
    """Snapshot left by applying rows in arrival order with insert-or-update-if-strictly-newer.

    The first row of a container inserts it.  A later row wins only with a non-null ts strictly
    above the stored non-null ts, so: if the first row has a null ts it stays; otherwise the
    row with the greatest ts wins, the earliest arrival among equal times.
    """
    arrival = F.struct("received_at", "partition", "offset", "ts", "lat", "lon")
    best = F.min(
        F.when(
            F.col("ts").isNotNull(),
            F.struct(
                (-F.unix_micros("ts")).alias("neg_ts"), "received_at", "partition", "offset", "ts", "lat", "lon"
            ),
        )
    )
    agg = events.groupBy("container_id").agg(F.min(arrival).alias("first"), best.alias("best"))
    keep_first = F.col("first.ts").isNull()

    def pick(c):
        return F.when(keep_first, F.col(f"first.{c}")).otherwise(F.col(f"best.{c}")).alias(c)

    return agg.select("container_id", pick("lat"), pick("lon"), pick("ts"))


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """All position events replayed into a snapshot with the strictly-newer upsert rule."""
    ev = position_events(spark, data_dir, ["container_id", "ts", "lat", "lon", "received_at", "partition", "offset"])
    return upsert_if_newer_replay(ev)


def vessel_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers on each vessel now, judged by each container's latest position."""
    snap = container_snapshot_stream(spark, data_dir).where(F.col("vessel_id").isNotNull())
    return snap.groupBy("vessel_id").agg(
        F.count(F.lit(1)).alias("container_count"),
        F.sort_array(F.collect_list("container_id")).alias("container_ids"),
    )


def idle_containers_from(events: DataFrame, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    last = events.where(F.col("ts").isNotNull()).groupBy("container_id").agg(F.max("ts").alias("last_ts"))
    return last.where(F.col("last_ts") < _ts(as_of - dt.timedelta(days=days)))


def idle_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers last seen strictly more than seven days before 2026-01-01."""
    return idle_containers_from(position_events(spark, data_dir, ["container_id", "ts"]))


# --- zones and fences ----------------------------------------------------------------------


def restricted_zone_alerts_from(hist: DataFrame, zone=RESTRICTED_ZONE) -> DataFrame:
    lo_lat, hi_lat, lo_lon, hi_lon = zone
    inside = in_box(F.col("lat"), F.col("lon"), F.lit(lo_lat), F.lit(hi_lat), F.lit(lo_lon), F.lit(hi_lon))
    return hist.where(inside).select("container_id", F.lit("ENTERED_RESTRICTED").alias("alert"), "ts")


def restricted_zone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ENTERED_RESTRICTED alert for every accepted position inside the restricted zone."""
    return restricted_zone_alerts_from(history(spark, data_dir))


def container_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "containers", ["container_id", "fences"])
    return c.select("container_id", F.explode("fences").alias("f")).select(
        "container_id",
        F.col("f.fence_id").alias("fence_id"),
        F.col("f.kind").alias("kind"),
        F.col("f.min_lat").alias("min_lat"),
        F.col("f.max_lat").alias("max_lat"),
        F.col("f.min_lon").alias("min_lon"),
        F.col("f.max_lon").alias("max_lon"),
    )


def _fence_hit(lat, lon):
    return in_box(lat, lon, F.col("min_lat"), F.col("max_lat"), F.col("min_lon"), F.col("max_lon"))


def geofence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted position matched to every registered fence of its container containing it.

    Fences per container are few, so the join on container_id emits at most that many rows per
    position; AQE's skew join splits the hot container's partition.
    """
    hist = history(spark, data_dir).select("container_id", "ts", "lat", "lon")
    fences = container_fences(spark, data_dir)
    return (
        hist.join(fences, "container_id")
        .where(_fence_hit(F.col("lat"), F.col("lon")))
        .select("container_id", "ts", "fence_id", "kind", "lat", "lon")
    )


def geofence_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts only on a move from outside to inside a registered fence.

    The previous history row of the container decides: an entry is an inside row whose
    predecessor was outside the same fence, or the container's first row.
    """
    return fence_entries(history(spark, data_dir), container_fences(spark, data_dir))


def fence_entries(hist: DataFrame, fences: DataFrame) -> DataFrame:
    """Positions inside a fence of their container whose predecessor was outside it or is missing."""
    hist = hist.select("container_id", "ts", "lat", "lon")
    with_prev = neighbours(hist, ["container_id"], ["ts"], hour_bucket(), prev_cols=["ts", "lat", "lon"])
    was_inside = F.col("prev_ts").isNotNull() & _fence_hit(F.col("prev_lat"), F.col("prev_lon"))
    return (
        with_prev.join(fences, "container_id")
        .where(_fence_hit(F.col("lat"), F.col("lon")) & ~was_inside)
        .select("container_id", "fence_id", "ts", "lat", "lon")
    )


# --- per-container orderings ---------------------------------------------------------------


def position_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted position with the previous and next one, elapsed time and distance."""
    hist = history(spark, data_dir).select("container_id", "ts", "lat", "lon")
    d = neighbours(hist, ["container_id"], ["ts"], hour_bucket(), prev_cols=["ts", "lat", "lon"], next_cols=["ts"])
    gap = F.floor((F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1_000_000)).cast("long")
    return d.select(
        "container_id",
        "ts",
        "prev_ts",
        "prev_lat",
        "prev_lon",
        "next_ts",
        gap.alias("gap_s"),
        haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")).alias("km"),
    )


def status_runs(rows: DataFrame, key: str, status: str, ts: str, tie: list[str] | None = None) -> DataFrame:
    """Gaps and islands: consecutive equal statuses per key collapsed to runs.

    A run ends at its last observation, not at the next run's start; A, B, A is three runs.
    Run numbers come from :func:`run_ids`, which stays parallel under a hot key.
    """
    order = [ts, *(tie or [])]
    d = run_ids(rows, [key], order, F.date_trunc("hour", F.col(ts)), status, "run")
    return d.groupBy(key, "run").agg(
        F.min(F.struct(*order, F.col(status).alias("s"))).alias("first"),
        F.max(ts).alias("end_ts"),
        F.count(F.lit(1)).alias("n_events"),
    )


def container_status_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each container's consecutive equal statuses collapsed to runs with start and end."""
    hist = history(spark, data_dir).where(F.col("status").isNotNull()).select("container_id", "ts", "status")
    runs = status_runs(hist, "container_id", "status", "ts")
    return runs.select(
        "container_id",
        F.col("first.s").alias("status"),
        F.col("first.ts").alias("start_ts"),
        "end_ts",
        "n_events",
    )


# Demurrage and detention tariff: free days and daily rate per period kind.
TARIFF = {"DEMURRAGE": (5, "75.00"), "DETENTION": (4, "50.00")}


def demurrage_from_runs(runs: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Demurrage (discharge to gate-out) and detention (gate-out to empty return) charges."""
    milestones = runs.where(F.col("status").isin("DISCHARGED", "GATE_OUT", "EMPTY_RETURN")).select(
        "container_id", "status", "start_ts"
    )
    # Newest first, so that the minimum over all later milestones is a running one.
    following = Window.partitionBy("container_id").orderBy(F.desc("start_ts")).rowsBetween(Window.unboundedPreceding, -1)

    def next_start(s):
        return F.min(F.when(F.col("status") == s, F.col("start_ts"))).over(following)

    periods = milestones.select(
        "container_id",
        "status",
        "start_ts",
        next_start("GATE_OUT").alias("next_gate_out"),
        next_start("EMPTY_RETURN").alias("next_empty"),
    ).where(F.col("status").isin("DISCHARGED", "GATE_OUT"))
    kind = F.when(F.col("status") == "DISCHARGED", "DEMURRAGE").otherwise("DETENTION")
    closing = F.when(F.col("status") == "DISCHARGED", F.col("next_gate_out")).otherwise(F.col("next_empty"))
    periods = periods.select(
        "container_id",
        kind.alias("kind"),
        "start_ts",
        F.coalesce(closing, _ts(as_of)).alias("end_ts"),
        closing.isNull().alias("open"),
    )
    days = F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(86_400_000_000))
    free = F.when(F.col("kind") == "DEMURRAGE", TARIFF["DEMURRAGE"][0]).otherwise(TARIFF["DETENTION"][0])
    rate = F.when(F.col("kind") == "DEMURRAGE", F.lit(TARIFF["DEMURRAGE"][1])).otherwise(
        F.lit(TARIFF["DETENTION"][1])
    ).cast("decimal(18,2)")
    chargeable = F.greatest(days - free, F.lit(0)).cast("int")
    return periods.select(
        "container_id",
        "kind",
        "start_ts",
        "end_ts",
        "open",
        chargeable.alias("chargeable_days"),
        (chargeable.cast("decimal(10,0)") * rate).cast("decimal(18,2)").alias("charge"),
    )


def demurrage_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chargeable demurrage and detention days and amounts per milestone period."""
    runs = container_status_runs(spark, data_dir)
    return demurrage_from_runs(runs)


def recent_positions_per_container(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Up to three newest accepted positions of every container in the master."""
    master = read_table(spark, data_dir, "containers", ["container_id", "container_type"])
    hist = history(spark, data_dir).select("container_id", "ts", "lat", "lon")
    top = top_n(hist, ["container_id"], [F.col("ts").desc()], n)
    return top.join(master, "container_id").select("container_id", "container_type", "r", "ts", "lat", "lon")


def container_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival estimate from the remaining great-circle distance and the latest speed."""
    hist = history(spark, data_dir).select("container_id", "ts", "lat", "lon")
    last2 = top_n(hist, ["container_id"], [F.col("ts").desc()], 2)
    pair = last2.groupBy("container_id").agg(
        F.max(F.when(F.col("r") == 1, F.struct("ts", "lat", "lon"))).alias("last"),
        F.max(F.when(F.col("r") == 2, F.struct("ts", "lat", "lon"))).alias("prev"),
    )
    dest = read_table(spark, data_dir, "containers", ["container_id", "dest_lat", "dest_lon"]).where(
        F.col("dest_lat").isNotNull() & F.col("dest_lon").isNotNull()
    )
    hours = (F.unix_micros("last.ts") - F.unix_micros("prev.ts")) / F.lit(3.6e9)
    moved = haversine_km(F.col("prev.lat"), F.col("prev.lon"), F.col("last.lat"), F.col("last.lon"))
    d = pair.join(dest, "container_id").select(
        "container_id",
        F.col("last.ts").alias("last_ts"),
        haversine_km(F.col("last.lat"), F.col("last.lon"), F.col("dest_lat"), F.col("dest_lon")).alias("remaining_km"),
        F.try_divide(moved, hours).alias("speed_kmh"),
    )
    # A container that hardly moves would arrive beyond the last timestamp: it has no estimate.
    hours_left = F.when(F.col("speed_kmh") > 0, F.try_divide("remaining_km", "speed_kmh"))
    hours_left = F.when(hours_left < 24 * 365 * 5000, hours_left)
    eta_us = F.unix_micros("last_ts") + F.floor(hours_left * 3.6e9)
    eta_s = F.floor(eta_us / F.lit(1_000_000)).cast("long")
    eta = F.when(F.col("speed_kmh").isNull() | (F.col("speed_kmh") == 0), F.lit(None)).otherwise(
        F.timestamp_seconds(eta_s)
    )
    return d.select("container_id", "last_ts", "remaining_km", "speed_kmh", eta.cast("timestamp").alias("eta"))


def position_vessel_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel name and operator in force at event time for each accepted position on a vessel.

    The vessel changelog becomes disjoint validity intervals; the intervals table is
    broadcast after a size check, so the positions are joined without being regrouped.
    """
    return with_vessels(history(spark, data_dir), read_table(spark, data_dir, "vessels"))


def with_vessels(hist: DataFrame, vessels: DataFrame) -> DataFrame:
    """Positions on a vessel with the changelog's version in force at their time."""
    hist = hist.where(F.col("vessel_id").isNotNull()).select("container_id", "ts", "vessel_id")
    vessels = vessels.select("vessel_id", "name", "operator_code", "updated_at")
    intervals = version_intervals(vessels, ["vessel_id"], "updated_at", ["name", "operator_code"])
    iv = maybe_broadcast(intervals).alias("v")
    h = hist.alias("h")
    cond = (
        (F.col("h.vessel_id") == F.col("v.vessel_id"))
        & (F.col("v.valid_from") <= F.col("h.ts"))
        & (F.col("v.valid_to").isNull() | (F.col("h.ts") < F.col("v.valid_to")))
    )
    return h.join(iv, cond, "left").select(
        F.col("h.container_id").alias("container_id"),
        F.col("h.ts").alias("ts"),
        F.col("h.vessel_id").alias("vessel_id"),
        F.col("v.name").alias("vessel_name"),
        F.col("v.operator_code").alias("operator_code"),
    )


def current_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every vessel from the changelog, with its version count."""
    v = read_table(spark, data_dir, "vessels")
    return v.groupBy("vessel_id").agg(
        F.max(F.struct("updated_at", "name", "operator_code", "capacity_teu", "flag")).alias("w"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "vessel_id",
        F.col("w.name").alias("name"),
        F.col("w.operator_code").alias("operator_code"),
        F.col("w.capacity_teu").alias("capacity_teu"),
        F.col("w.flag").alias("flag"),
        F.col("w.updated_at").alias("updated_at"),
        "versions",
    )


# --- approximate distinct counts -----------------------------------------------------------


# Each sketch holds up to 2^14 hashes (128 KB): exact up to about that many containers, then 0.8% standard error.
DISTINCT_SKETCH_LOG_SIZE = 14


def distinct_containers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct containers reporting per vessel and UTC day.

    Every input partition sums up its rows in sketches, so only sketches are shuffled, however many rows a vessel has.
    """
    hist = history(spark, data_dir).where(F.col("vessel_id").isNotNull())
    sketch = F.theta_sketch_agg("container_id", DISTINCT_SKETCH_LOG_SIZE)
    return hist.groupBy("vessel_id", F.to_date("ts").alias("day")).agg(F.theta_sketch_estimate(sketch).alias("containers"))


# --- keyed folds: token bucket and first unique --------------------------------------------

RATE_LIMIT_CAPACITY = 5
RATE_LIMIT_REFILL_S = 600


def token_bucket_step(capacity: int, refill_s: float):
    """Fold step for a per-key token bucket in event time, in exact integer arithmetic.

    Tokens are counted in units of 1 / (refill_s * 1e6) of a token, i.e. one unit per
    microsecond of refill, so refilling by elapsed microseconds is exact.
    """
    one = int(round(refill_s * 1_000_000))
    full = capacity * one

    def step(cols, new_key, state):
        tokens, last = state if state is not None else (full, None)
        out = []
        for t, fresh in zip(cols["_us"].tolist(), new_key.tolist()):
            if fresh:
                tokens, last = full, None
            if last is not None:
                tokens = min(full, tokens + (t - last))
            last = t
            if tokens >= one:
                tokens -= one
                out.append(True)
            else:
                out.append(False)
        return {"container_id": cols["container_id"], "ts": cols["ts"], "admitted": out}, (tokens, last)

    return step


def token_bucket(
    hist: DataFrame, key: str = "container_id", capacity: int = RATE_LIMIT_CAPACITY, refill_s: float = RATE_LIMIT_REFILL_S
) -> DataFrame:
    """Admit or throttle each (key, ts) event with a per-key token bucket, in event time.

    A gap of at least ``capacity * refill_s`` seconds refills the bucket completely whatever
    it held, so the bucket's history restarts there.  Each key's timeline is cut at those
    gaps (found with the bucketed previous-row operator) and every piece is folded on its
    own: a chatty tracker that pauses now and then is spread over many tasks, and the result
    is exactly the single sequential fold.
    """
    schema = StructType(
        [
            StructField("container_id", StringType()),
            StructField("ts", TimestampType()),
            StructField("admitted", BooleanType()),
        ]
    )
    rows = hist.select(F.col(key).alias("container_id"), "ts", F.unix_micros("ts").alias("_us"))
    full_after_us = int(capacity * refill_s * 1_000_000)
    bucket = F.date_trunc("hour", F.col("ts"))
    rows = neighbours(rows, ["container_id"], ["ts"], bucket, prev_cols=["_us"])
    restart = (F.col("prev__us").isNull() | (F.col("_us") - F.col("prev__us") >= full_after_us)).cast("long")
    rows = prefix_sum(rows, ["container_id"], [F.col("ts")], bucket, restart, "_piece")
    return keyed_fold(
        rows.select("container_id", "_piece", "ts", "_us"),
        ["container_id", "_piece"],
        ["ts"],
        token_bucket_step(capacity, refill_s),
        schema,
    )


def device_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted event admitted or throttled by a per-container token bucket (5, 1/600 s)."""
    return token_bucket(history(spark, data_dir).select("container_id", "ts"))


def first_unique_step(cols, new_key, state):
    """Fold step: after each arrival, the earliest item seen exactly once so far."""
    once, many = state if state is not None else ({}, set())  # insertion-ordered once-seen items
    result = []
    for item, fresh in zip(cols["container_id"].tolist(), new_key.tolist()):
        if fresh:
            once, many = {}, set()
        if item in many:
            pass
        elif item in once:
            del once[item]
            many.add(item)
        else:
            once[item] = True
        result.append(next(iter(once)) if once else None)
    out = {"vessel_id": cols["vessel_id"], "ts": cols["ts"], "container_id": cols["container_id"], "first_unique": result}
    return out, (once, many)


def first_unique(rows: DataFrame) -> DataFrame:
    """After each (vessel_id, ts, container_id) row, the earliest container seen exactly once."""
    schema = StructType(
        [
            StructField("vessel_id", StringType()),
            StructField("ts", TimestampType()),
            StructField("container_id", StringType()),
            StructField("first_unique", StringType()),
        ]
    )
    return keyed_fold(rows, ["vessel_id"], ["ts", "container_id"], first_unique_step, schema)


# Later than any event time: stands for "never" (a container not yet seen twice).
NEVER = dt.datetime(9999, 12, 31, tzinfo=UTC)


def first_unique_segments(rows: DataFrame) -> DataFrame:
    """First-unique answers per vessel without a sequential pass over a vessel's reports.

    Order reports by (ts, container_id).  Container c, first seen at f and seen again at s
    (never, if not), is unique on [f, s).  After a report at position i the answer is the
    container with the earliest f whose [f, s) holds i.  Containers first seen before c
    cover everything from f up to M, the latest of their second sightings, so c is the
    answer exactly on [max(f, M), s); these segments do not overlap.  Each report then takes
    the segment with the latest start at or before it (a bucketed running maximum, parallel
    even for a vessel with most of the reports) and keeps it when it ends after the report.
    """
    order = F.struct("ts", "container_id")
    firsts = top_n(rows.select("vessel_id", "container_id", "ts"), ["vessel_id", "container_id"], [F.col("ts")], 2)
    per = firsts.groupBy("vessel_id", "container_id").agg(
        F.max(F.when(F.col("r") == 1, F.struct("ts", "container_id"))).alias("f"),
        F.max(F.when(F.col("r") == 2, F.struct("ts", "container_id"))).alias("s"),
    )
    never = F.struct(F.lit(NEVER).cast("timestamp").alias("ts"), F.lit("").alias("container_id"))
    per = per.withColumn("s", F.coalesce(F.col("s"), never))
    # containers per vessel are few next to its reports: one window per vessel over them
    earlier = Window.partitionBy("vessel_id").orderBy("f").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("m", F.max("s").over(earlier))
    start = F.when(F.col("m").isNull() | (F.col("m") < F.col("f")), F.col("f")).otherwise(F.col("m"))
    segments = per.select("vessel_id", start.alias("at"), F.col("s").alias("until"), "container_id").where(
        F.col("at") < F.col("until")
    )
    seg_rows = segments.select(
        "vessel_id",
        F.col("at.ts").alias("ts"),
        F.col("at.container_id").alias("tie"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("string").alias("container_id"),
        F.struct(F.col("at").alias("at"), F.col("until").alias("until"), F.col("container_id").alias("c")).alias("seg"),
    )
    rep_rows = rows.select(
        "vessel_id",
        "ts",
        F.col("container_id").alias("tie"),
        F.lit(1).alias("kind"),
        "container_id",
        F.lit(None).cast(seg_rows.schema["seg"].dataType).alias("seg"),
    )
    d = prefix_max(
        seg_rows.unionByName(rep_rows),
        ["vessel_id"],
        [F.col("ts"), F.col("tie"), F.col("kind")],
        F.date_trunc("day", F.col("ts")),
        F.col("seg"),
        "latest",
    )
    here = F.struct(F.col("ts"), F.col("tie").alias("container_id"))
    answer = F.when(F.col("latest").isNotNull() & (here < F.col("latest.until")), F.col("latest.c"))
    return d.where(F.col("kind") == 1).select("vessel_id", "ts", "container_id", answer.alias("first_unique"))


def first_single_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel, after each report, the earliest container that has reported exactly once."""
    hist = history(spark, data_dir).where(F.col("vessel_id").isNotNull()).select("vessel_id", "ts", "container_id")
    return first_unique_segments(hist)


# --- attention list ------------------------------------------------------------------------


def hazmat_flag(attrs):
    from quayside.functions.jsonfn import json_bool_is_true

    return json_bool_is_true(attrs, "hazmat")


def hazmat_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers whose attributes JSON holds hazmat equal to boolean true (type-exact)."""
    c = read_table(spark, data_dir, "containers", ["container_id", "container_type", "attrs"])
    return c.where(hazmat_flag(F.col("attrs")))


def attention_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers that are idle, carry hazmat, or raised a restricted-zone alert."""
    ids = (
        idle_containers(spark, data_dir)
        .select("container_id")
        .unionByName(hazmat_containers(spark, data_dir).select("container_id"))
        .unionByName(restricted_zone_alerts(spark, data_dir).select("container_id"))
    )
    return ids.distinct()


MARK_IDLE_CUTOFF = dt.datetime(2025, 12, 25, tzinfo=UTC)


def mark_idle(containers: DataFrame, cutoff: dt.datetime = MARK_IDLE_CUTOFF) -> DataFrame:
    matched = F.coalesce(F.col("last_seen") < _ts(cutoff), F.lit(False))
    return containers.withColumn("matched", matched).withColumn(
        "status", F.when(F.col("matched"), F.lit("IDLE")).otherwise(F.col("status"))
    )


def mark_idle_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers master with status IDLE set where last_seen is before the cutoff."""
    c = read_table(spark, data_dir, "containers", ["container_id", "status", "last_seen"])
    return mark_idle(c).select("container_id", "status", "last_seen", "matched")


def mark_idle_and_store(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Write the updated containers table to a new folder and return the update count."""
    c = mark_idle(read_table(spark, data_dir, "containers"))
    c.drop("matched").write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).join(
        c.where("matched").select("container_id"), "container_id", "left_semi"
    ).count()



# --- caller-supplied transforms ----------------------------------------------------------


def user_defined_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-container movement summary built from caller-style Python functions.

    The filter keeps events with a known status, the mapper normalises the status text, the
    flat-map emits one (container, status, 1) row per event, and the reduce sums the counts
    per (container, status): the same plumbing a caller uses for their own functions.
    """
    from quayside.operators.udf import user_flat_map, user_map_filter, user_reduce

    ev = log_positions(position_events(spark, data_dir, ["partition", "offset", "container_id", "status"]))
    kept = user_map_filter(
        ev,
        predicate=lambda s: s.notna(),
        predicate_col="status",
        mapper=lambda s: s.str.strip().str.upper(),
        mapper_col="status",
        out="clean_status",
        out_type="string",
    )

    def explode_events(b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"container_id": b["container_id"], "status": b["clean_status"], "events": 1})

    rows = user_flat_map(kept, explode_events, "container_id string, status string, events long")
    return user_reduce(
        rows,
        ["container_id", "status"],
        ["events"],
        "sum",
        "container_id string, status string, events long",
    )


# --- reference SQL (DuckDB) over the landed tables, used to test the jobs above -------------

# Accepted, deduplicated history with times as UTC wall-clock timestamps.
_HISTORY_CTE = """
history AS (
  SELECT container_id, ts AT TIME ZONE 'UTC' AS ts, lat, lon, upper(trim(status)) AS status, vessel_id,
         event_id, received_at AT TIME ZONE 'UTC' AS received_at,
         CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month
  FROM position_events
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  QUALIFY ROW_NUMBER() OVER (PARTITION BY container_id, ts ORDER BY received_at, "partition", "offset") = 1
)"""

_POSITIONS_CTE = """
positions AS (
  SELECT * FROM position_events
  QUALIFY ROW_NUMBER() OVER (PARTITION BY "partition", "offset" ORDER BY event_id) = 1
)"""

TRACKING_INGEST_SQL = f"""
WITH {_HISTORY_CTE}
SELECT container_id, ts, lat, lon, status, vessel_id, event_id, received_at, month FROM history
"""

_REASON = """
  CASE WHEN ts IS NULL THEN 'NULL_TS'
       WHEN lat IS NULL OR lon IS NULL THEN 'NULL_POSITION'
       WHEN lat < -90 OR lat > 90 THEN 'LAT_RANGE'
       WHEN lon < -180 OR lon > 180 THEN 'LON_RANGE'
       WHEN status IS NULL OR upper(trim(status)) NOT IN
            ('GATE_IN', 'LOADED', 'IN_TRANSIT', 'DISCHARGED', 'GATE_OUT', 'EMPTY_RETURN') THEN 'BAD_STATUS'
       WHEN received_at - ts > INTERVAL 1 HOUR THEN 'STALE'
       ELSE 'OK' END"""

POSITION_VALIDATION_SQL = f"""
WITH {_POSITIONS_CTE}
SELECT "partition", "offset", event_id, container_id, {_REASON} AS reason FROM positions
"""

INGEST_WINDOW_METRICS_SQL = f"""
WITH {_POSITIONS_CTE}, r AS (
  SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS window_start, ts, received_at, {_REASON} AS reason
  FROM positions
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE reason IN ('NULL_TS', 'NULL_POSITION', 'LAT_RANGE', 'LON_RANGE')) AS rejects,
       rejects / COUNT(*) AS reject_rate,
       AVG((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS mean_delay_s,
       rejects / COUNT(*) > 0.01 AS alert
FROM r GROUP BY window_start
"""

SKEWED_KEYS_REPORT_SQL = f"""
WITH {_POSITIONS_CTE}, n AS (SELECT COUNT(*) AS n FROM positions), k AS (
  SELECT 'container' AS kind, container_id AS key, COUNT(*) AS rows FROM positions GROUP BY container_id
  UNION ALL
  SELECT 'vessel', vessel_id, COUNT(*) FROM positions WHERE vessel_id IS NOT NULL GROUP BY vessel_id
)
SELECT kind, key, rows, rows / n.n AS share FROM k, n WHERE rows / n.n > 0.01
"""

DUPLICATE_POSITION_KEYS_SQL = f"""
WITH {_POSITIONS_CTE}
SELECT container_id, ts AT TIME ZONE 'UTC' AS ts, COUNT(*) AS n FROM positions
GROUP BY container_id, ts HAVING COUNT(*) > 1
"""

CONTAINER_SNAPSHOT_STREAM_SQL = f"""
WITH {_HISTORY_CTE}
SELECT container_id, lat, lon, ts, status, vessel_id, received_at AS updated_at FROM history
QUALIFY ROW_NUMBER() OVER (PARTITION BY container_id ORDER BY ts DESC) = 1
"""

VESSEL_MANIFEST_SQL = f"""
WITH {_HISTORY_CTE}, snap AS (
  SELECT * FROM history QUALIFY ROW_NUMBER() OVER (PARTITION BY container_id ORDER BY ts DESC) = 1
)
SELECT vessel_id, COUNT(*) AS container_count, list(container_id ORDER BY container_id) AS container_ids
FROM snap WHERE vessel_id IS NOT NULL GROUP BY vessel_id
"""

IDLE_CONTAINERS_SQL = """
SELECT container_id, MAX(ts) AT TIME ZONE 'UTC' AS last_ts FROM position_events WHERE ts IS NOT NULL
GROUP BY container_id HAVING MAX(ts) < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY
"""

RESTRICTED_ZONE_ALERTS_SQL = f"""
WITH {_HISTORY_CTE}
SELECT container_id, 'ENTERED_RESTRICTED' AS alert, ts FROM history
WHERE lat BETWEEN -20 AND 30 AND lon BETWEEN 0 AND 120
"""

_FENCES_CTE = """
fences AS (
  SELECT container_id, f.fence_id, f.kind, f.min_lat, f.max_lat, f.min_lon, f.max_lon
  FROM (SELECT container_id, UNNEST(fences) AS f FROM containers)
)"""


def _inside(lat: str, lon: str) -> str:
    return f"""(min_lat <= {lat} AND {lat} <= max_lat AND
      CASE WHEN min_lon <= max_lon THEN min_lon <= {lon} AND {lon} <= max_lon
           ELSE {lon} >= min_lon OR {lon} <= max_lon END)"""


GEOFENCE_MATCHES_SQL = f"""
WITH {_HISTORY_CTE}, {_FENCES_CTE}
SELECT h.container_id, h.ts, f.fence_id, f.kind, h.lat, h.lon
FROM history h JOIN fences f ON h.container_id = f.container_id
WHERE COALESCE({_inside("h.lat", "h.lon")}, false)
"""

GEOFENCE_ENTRIES_SQL = f"""
WITH {_HISTORY_CTE}, {_FENCES_CTE}, prev AS (
  SELECT container_id, ts, lat, lon,
         LAG(lat) OVER (PARTITION BY container_id ORDER BY ts) AS plat,
         LAG(lon) OVER (PARTITION BY container_id ORDER BY ts) AS plon,
         LAG(ts) OVER (PARTITION BY container_id ORDER BY ts) AS pts
  FROM history
)
SELECT p.container_id, f.fence_id, p.ts, p.lat, p.lon
FROM prev p JOIN fences f ON p.container_id = f.container_id
WHERE COALESCE({_inside("p.lat", "p.lon")}, false)
  AND NOT (p.pts IS NOT NULL AND COALESCE({_inside("p.plat", "p.plon")}, false))
"""

_RUNS_CTE = f"""
{_HISTORY_CTE}, marked AS (
  SELECT container_id, ts, status,
         ROW_NUMBER() OVER (PARTITION BY container_id ORDER BY ts)
       - ROW_NUMBER() OVER (PARTITION BY container_id, status ORDER BY ts) AS grp
  FROM history WHERE status IS NOT NULL
), runs AS (
  SELECT container_id, status, MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS n_events
  FROM marked GROUP BY container_id, status, grp
)"""

CONTAINER_STATUS_RUNS_SQL = f"""
WITH {_RUNS_CTE}
SELECT container_id, status, start_ts, end_ts, n_events FROM runs
"""

DEMURRAGE_CHARGES_SQL = f"""
WITH {_RUNS_CTE}, periods AS (
  SELECT r.container_id,
         CASE WHEN r.status = 'DISCHARGED' THEN 'DEMURRAGE' ELSE 'DETENTION' END AS kind,
         r.start_ts,
         (SELECT MIN(n.start_ts) FROM runs n
          WHERE n.container_id = r.container_id AND n.start_ts > r.start_ts
            AND n.status = CASE WHEN r.status = 'DISCHARGED' THEN 'GATE_OUT' ELSE 'EMPTY_RETURN' END) AS closing
  FROM runs r WHERE r.status IN ('DISCHARGED', 'GATE_OUT')
), days AS (
  SELECT *, COALESCE(closing, TIMESTAMP '2026-01-01 00:00:00') AS end_ts,
         CAST(floor((epoch_us(COALESCE(closing, TIMESTAMP '2026-01-01 00:00:00')) - epoch_us(start_ts)) / 86400000000) AS BIGINT) AS d
  FROM periods
)
SELECT container_id, kind, start_ts, end_ts, closing IS NULL AS open,
       CAST(greatest(d - CASE WHEN kind = 'DEMURRAGE' THEN 5 ELSE 4 END, 0) AS INTEGER) AS chargeable_days,
       CAST(greatest(d - CASE WHEN kind = 'DEMURRAGE' THEN 5 ELSE 4 END, 0)
            * CASE WHEN kind = 'DEMURRAGE' THEN 75.00 ELSE 50.00 END AS DECIMAL(18,2)) AS charge
FROM days
"""

RECENT_POSITIONS_PER_CONTAINER_SQL = f"""
WITH {_HISTORY_CTE}
SELECT c.container_id, c.container_type, CAST(h.r AS INTEGER) AS r, h.ts, h.lat, h.lon
FROM containers c JOIN (
  SELECT container_id, ts, lat, lon, ROW_NUMBER() OVER (PARTITION BY container_id ORDER BY ts DESC) AS r FROM history
) h ON c.container_id = h.container_id
WHERE h.r <= 3
"""

POSITION_VESSEL_ENRICH_SQL = f"""
WITH {_HISTORY_CTE}, v AS (
  SELECT DISTINCT vessel_id, updated_at AT TIME ZONE 'UTC' AS updated_at, name, operator_code FROM vessels
)
SELECT h.container_id, h.ts, h.vessel_id,
       (SELECT name FROM v WHERE v.vessel_id = h.vessel_id AND v.updated_at <= h.ts ORDER BY v.updated_at DESC LIMIT 1) AS vessel_name,
       (SELECT operator_code FROM v WHERE v.vessel_id = h.vessel_id AND v.updated_at <= h.ts ORDER BY v.updated_at DESC LIMIT 1) AS operator_code
FROM history h WHERE h.vessel_id IS NOT NULL
"""

CURRENT_VESSELS_SQL = """
SELECT vessel_id, name, operator_code, capacity_teu, flag, updated_at AT TIME ZONE 'UTC' AS updated_at,
       COUNT(*) OVER (PARTITION BY vessel_id) AS versions
FROM vessels
QUALIFY ROW_NUMBER() OVER (PARTITION BY vessel_id ORDER BY updated_at DESC) = 1
"""

DISTINCT_CONTAINERS_APPROX_SQL = f"""
WITH {_HISTORY_CTE}
SELECT vessel_id, CAST(ts AS DATE) AS day, COUNT(DISTINCT container_id) AS containers
FROM history WHERE vessel_id IS NOT NULL GROUP BY vessel_id, CAST(ts AS DATE)
"""

MARK_IDLE_CONTAINERS_SQL = """
SELECT container_id,
       CASE WHEN last_seen < TIMESTAMPTZ '2025-12-25 00:00:00+00' THEN 'IDLE' ELSE status END AS status,
       last_seen AT TIME ZONE 'UTC' AS last_seen,
       COALESCE(last_seen < TIMESTAMPTZ '2025-12-25 00:00:00+00', false) AS matched
FROM containers
"""

CONTAINER_HISTORY_RANGE_SQL = f"""
WITH {_HISTORY_CTE}
SELECT container_id, ts, lat, lon, status, vessel_id FROM history
WHERE container_id = 'RJQU6249997' AND ts >= TIMESTAMP '2025-11-01' AND ts < TIMESTAMP '2025-12-01'
"""

HISTORY_PAGE_SQL = f"""
WITH {_HISTORY_CTE}
SELECT ts, lat, lon, status, vessel_id FROM history
WHERE container_id = 'RJQU6249997' AND ts > TIMESTAMP '2025-11-15'
ORDER BY ts LIMIT 50
"""

FIRST_SINGLE_REPORT_SQL = f"""
WITH {_HISTORY_CTE}, reports AS (
  SELECT vessel_id, ts, container_id FROM history WHERE vessel_id IS NOT NULL
)
SELECT r.vessel_id, r.ts, r.container_id,
  (SELECT s.container_id
   FROM (SELECT h.container_id, MIN(h.ts) AS first_ts, COUNT(*) AS n
         FROM reports h
         WHERE h.vessel_id = r.vessel_id
           AND (h.ts < r.ts OR (h.ts = r.ts AND h.container_id <= r.container_id))
         GROUP BY h.container_id) s
   WHERE s.n = 1
   ORDER BY s.first_ts, s.container_id
   LIMIT 1) AS first_unique
FROM reports r
"""

# Token bucket in micro-units: one token = 600,000,000 units, one unit refilled per microsecond.
DEVICE_RATE_LIMIT_SQL = f"""
WITH RECURSIVE {_HISTORY_CTE}, seq AS (
  SELECT container_id, ts, epoch_us(ts) AS us,
         ROW_NUMBER() OVER (PARTITION BY container_id ORDER BY ts) AS i
  FROM history
), walk(container_id, i, ts, us, tokens, admitted) AS (
  SELECT container_id, i, ts, us, 3000000000 - 600000000, true FROM seq WHERE i = 1
  UNION ALL
  SELECT s.container_id, s.i, s.ts, s.us,
         least(3000000000, w.tokens + (s.us - w.us))
           - CASE WHEN least(3000000000, w.tokens + (s.us - w.us)) >= 600000000 THEN 600000000 ELSE 0 END,
         least(3000000000, w.tokens + (s.us - w.us)) >= 600000000
  FROM walk w JOIN seq s ON s.container_id = w.container_id AND s.i = w.i + 1
)
SELECT container_id, ts, admitted FROM walk
"""

SNAPSHOT_UPSERT_SQL = """
WITH RECURSIVE arrivals AS (
  SELECT container_id, lat, lon, ts,
         ROW_NUMBER() OVER (PARTITION BY container_id ORDER BY received_at, "partition", "offset") AS i
  FROM (SELECT * FROM position_events
        QUALIFY ROW_NUMBER() OVER (PARTITION BY "partition", "offset" ORDER BY received_at) = 1)
), walk(container_id, i, lat, lon, ts) AS (
  SELECT container_id, i, lat, lon, ts FROM arrivals WHERE i = 1
  UNION ALL
  SELECT a.container_id, a.i,
         CASE WHEN a.ts IS NOT NULL AND w.ts IS NOT NULL AND a.ts > w.ts THEN a.lat ELSE w.lat END,
         CASE WHEN a.ts IS NOT NULL AND w.ts IS NOT NULL AND a.ts > w.ts THEN a.lon ELSE w.lon END,
         CASE WHEN a.ts IS NOT NULL AND w.ts IS NOT NULL AND a.ts > w.ts THEN a.ts ELSE w.ts END
  FROM walk w JOIN arrivals a ON a.container_id = w.container_id AND a.i = w.i + 1
)
SELECT container_id, lat, lon, ts AT TIME ZONE 'UTC' AS ts FROM walk
QUALIFY ROW_NUMBER() OVER (PARTITION BY container_id ORDER BY i DESC) = 1
"""
