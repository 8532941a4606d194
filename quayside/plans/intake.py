"""Booking requests taken in end to end, and bookings reconciled with their events.

A request that repeats an earlier key gets the earlier answer; one whose quote no longer holds is sent back
for a new quote; all others become bookings.  What an intake decides is kept as one row per request, which
holds the response, the booking and its outbox event together, so that all three are stored in one commit or none is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.bookings import BOOKING_REQUEST_REPLAYS_SQL, REPLAY_TTL_US, bookings, outbox_events, request_replays
from quayside.plans.eventlog import BOOKING_SAGA_STATE_SQL, booking_saga_state
from quayside.plans.pricing import QUOTE_REVALIDATION_SQL, quote_revalidation, quotes
from quayside.session import checkpoint_dir, exists, scratch_path
from quayside.sources.sinks import append_new

_OUTBOX = ["outbox_id", "topic", "key", "payload", "created_at", "processed_at"]


def booking_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking's latest quote, and whether it still held when the booking was made."""
    q = quotes(spark, data_dir, ["booking_id", "requested_at", "quote_id"]).where(F.col("booking_id").isNotNull())
    latest = q.groupBy("booking_id").agg(F.max(F.struct("requested_at", "quote_id"))["quote_id"].alias("quote_id"))
    held = quote_revalidation(spark, data_dir).select("quote_id", F.col("outcome").alias("quote_outcome"))
    return latest.join(held, "quote_id", "left")


def decide(requests: DataFrame, quoted: DataFrame, answered: DataFrame | None = None) -> DataFrame:
    """booking_id, outcome, answered_by and quote_id of every request.

    ``answered`` holds earlier requests that were not replays themselves (booking_id, request_key, created_at); their
    answers count for 24 hours.
    """
    columns = ["booking_id", "request_key", "created_at"]
    keyed = requests.select(*columns)
    if answered is not None:
        earlier = answered.select(*columns).join(keyed.select("request_key").distinct(), "request_key", "left_semi")
        keyed = keyed.unionByName(earlier.join(keyed.select("booking_id"), "booking_id", "left_anti"))
    replays = request_replays(keyed).select("booking_id", "answered_by", "replay")
    outcome = F.when(F.col("replay"), "REPLAYED").when(F.col("quote_outcome").isin("EXPIRED", "RATE_CHANGED"), "REQUOTE").otherwise("ACCEPTED")
    joined = requests.select("booking_id").join(replays, "booking_id", "left").join(quoted, "booking_id", "left")
    return joined.select("booking_id", outcome.alias("outcome"), F.coalesce("answered_by", "booking_id").alias("answered_by"), "quote_id")


def take_in(requests: DataFrame, quoted: DataFrame, store: str) -> DataFrame:
    """Decide on booking requests and keep the results under ``store``; returns the decisions.

    The store gets one row per request that is not a replay: its response with the time until which it answers
    replays, and for an accepted one the booking and its outbox event.  Taking in the same requests again adds nothing.
    """
    spark = requests.sparkSession
    checkpoint_dir(spark)
    answered = spark.read.parquet(store) if exists(store) else None
    decided = decide(requests, quoted, answered).checkpoint()
    accepted = F.col("outcome") == "ACCEPTED"
    events = outbox_events(requests).select(F.col("outbox_id").alias("booking_id"), F.struct(*_OUTBOX).alias("event"))
    fresh = requests.select("booking_id", "request_key", "created_at", F.struct(*requests.columns).alias("request")).join(decided.where("outcome != 'REPLAYED'"), "booking_id").join(events, "booking_id")
    rows = fresh.select(
        "booking_id", "request_key", "created_at",
        F.timestamp_micros(F.unix_micros("created_at") + F.lit(REPLAY_TTL_US)).alias("answers_until"),
        "outcome", "quote_id",
        F.when(accepted, F.col("request")).alias("booking"),
        F.when(accepted, F.col("event")).alias("outbox"),
    )
    append_new(rows, store, ["booking_id"])
    return decided


def stored_events(spark: SparkSession, store: str) -> DataFrame:
    """The outbox events of all accepted bookings."""
    return spark.read.parquet(store).where(F.col("outbox").isNotNull()).select("outbox.*")


def booking_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in every booking request and say what became of it."""
    return take_in(bookings(spark, data_dir), booking_quotes(spark, data_dir), scratch_path(spark, "booking-intake"))


def booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and sagas side by side, with the first thing on which they disagree."""
    table = bookings(spark, data_dir, ["booking_id", "status"]).withColumn("booked", F.lit(True))
    sagas = booking_saga_state(spark, data_dir).select("booking_id", F.col("state").alias("saga_state"), F.lit(True).alias("seen"))
    status, saga = F.col("status"), F.col("saga_state")
    conflict = ((status == "CONFIRMED") & saga.isin("FAILED", "COMPENSATING", "CANCELLED")) | ((status == "CANCELLED") & (saga == "CONFIRMED"))
    behind = (status.isNull() | status.isin("CREATED", "PENDING_PAYMENT")) & saga.isin("CONFIRMED", "CANCELLED")
    finding = F.when(F.col("booked").isNull(), "NO_BOOKING").when(F.col("seen").isNull(), "NO_EVENTS").when(conflict, "CONFLICT").when(behind, "BEHIND").otherwise("OK")
    return table.join(sagas, "booking_id", "full_outer").select("booking_id", "status", "saga_state", finding.alias("finding"))


# --- reference SQL (DuckDB) over the landed tables, used to test the jobs above -------------

BOOKING_INTAKE_SQL = f"""
WITH replays AS ({BOOKING_REQUEST_REPLAYS_SQL}), held AS ({QUOTE_REVALIDATION_SQL}),
latest AS (
  SELECT booking_id, quote_id FROM quote_log WHERE booking_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY requested_at DESC, quote_id DESC) = 1
)
SELECT b.booking_id,
       CASE WHEN r.replay THEN 'REPLAYED' WHEN h.outcome IN ('EXPIRED', 'RATE_CHANGED') THEN 'REQUOTE' ELSE 'ACCEPTED' END AS outcome,
       COALESCE(r.answered_by, b.booking_id) AS answered_by, l.quote_id
FROM bookings b LEFT JOIN replays r USING (booking_id) LEFT JOIN latest l USING (booking_id) LEFT JOIN held h ON h.quote_id = l.quote_id
"""

BOOKING_RECONCILIATION_SQL = f"""
WITH sagas AS ({BOOKING_SAGA_STATE_SQL})
SELECT COALESCE(b.booking_id, s.booking_id) AS booking_id, b.status, s.state AS saga_state,
       CASE WHEN b.booking_id IS NULL THEN 'NO_BOOKING'
            WHEN s.booking_id IS NULL THEN 'NO_EVENTS'
            WHEN b.status = 'CONFIRMED' AND s.state IN ('FAILED', 'COMPENSATING', 'CANCELLED')
              OR b.status = 'CANCELLED' AND s.state = 'CONFIRMED' THEN 'CONFLICT'
            WHEN COALESCE(b.status, 'CREATED') IN ('CREATED', 'PENDING_PAYMENT') AND s.state IN ('CONFIRMED', 'CANCELLED') THEN 'BEHIND'
            ELSE 'OK' END AS finding
FROM bookings b FULL JOIN sagas s ON b.booking_id = s.booking_id
"""
