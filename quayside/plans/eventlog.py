"""Jobs over the landed Kafka archive (``event_log``): decoding, sagas, consumers and log care.

Every log position (topic, partition, offset) is one record; exact re-reads of a position are
identical rows and are removed first.  Values are JSON text and are decoded with one fixed
schema per topic; a field that is missing or of the wrong JSON type decodes to null.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quayside.functions.jsonfn import is_json_object, text_field
from quayside.operators.fold import keyed_fold, keyed_fold_summary
from quayside.operators.ordered import global_positions, neighbours, prefix_sum
from quayside.plans.tracking import history, status_runs
from quayside.sources import schemas
from quayside.sources.tables import read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 1, 1, tzinfo=UTC)

BOOKING_EVENTS = "booking-events"
ORDER_EVENTS = "order-events"
BOOKING_COMMANDS = "booking-commands"
ERASURE_REQUESTS = "erasure-requests"

# The booking saga's states.
SAGA_STATES = [
    "CREATED",
    "INVENTORY_RESERVED",
    "PAID",
    "BOL_ISSUED",
    "CONFIRMED",
    "FAILED",
    "COMPENSATING",
    "CANCELLED",
]
# Allowed moves of the saga state machine; None is the start.
SAGA_MOVES = {
    None: {"CREATED"},
    "CREATED": {"INVENTORY_RESERVED", "FAILED"},
    "INVENTORY_RESERVED": {"PAID", "FAILED"},
    "PAID": {"BOL_ISSUED", "FAILED"},
    "BOL_ISSUED": {"CONFIRMED", "FAILED"},
    "FAILED": {"COMPENSATING", "CANCELLED"},
    "COMPENSATING": {"CANCELLED"},
}


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def event_log(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "event_log", columns)


def log_positions(log: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; copies of a position are identical."""
    return log.dropDuplicates(["topic", "partition", "offset"])


def topic_records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """One topic's records, each log position once (the topic filter reaches the scan)."""
    return log_positions(event_log(spark, data_dir).where(F.col("topic") == topic))


def first_per(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """The first row per ``key`` by ``order`` (a hash aggregation with map-side combine)."""
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*order, *[c for c in cols if c not in order and c != key])).alias("_w"))
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in cols if c != key])
    )


# --- booking events and the saga ----------------------------------------------------------


def booking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid booking events, one per eventId, as a table derived once per session."""
    from quayside.sources.derived import derived_table

    return derived_table(spark, "booking-events", data_dir, "event_log", lambda: decoded_booking_events(spark, data_dir))


def decoded_booking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid booking events, one per eventId (first by partition, offset)."""
    return first_booking_events(topic_records(spark, data_dir, BOOKING_EVENTS))


def first_booking_events(rec: DataFrame) -> DataFrame:
    """Valid booking events of landed records, one per eventId (first by partition, offset)."""
    return first_per(valid_booking_events(rec), "event_id", ["partition", "offset"], ["event_id", "partition", "offset", "booking_id", "type", "ts", "reason"])


def valid_booking_events(rec: DataFrame) -> DataFrame:
    """Landed records that hold a valid booking event, decoded; copies of an event all stay."""
    v = F.from_json("value", schemas.BOOKING_EVENT_VALUE)
    d = rec.select("partition", "offset", v.alias("v")).where(
        F.col("v.eventId").isNotNull() & F.col("v.bookingId").isNotNull() & F.col("v.type").isin(SAGA_STATES)
    )
    return d.select(
        "partition",
        "offset",
        F.col("v.eventId").alias("event_id"),
        F.col("v.bookingId").alias("booking_id"),
        F.col("v.type").alias("type"),
        F.col("v.ts").try_cast("timestamp").alias("ts"),
        F.col("v.reason").alias("reason"),
    )


SAGA_SCHEMA = StructType(
    [
        StructField("booking_id", LongType()),
        StructField("state", StringType()),
        StructField("last_event_ts", TimestampType()),
        StructField("failure_reason", StringType()),
        StructField("illegal_events", LongType()),
    ]
)


def _saga_update(state, row):
    cur, last_ts, reason, illegal = state if state is not None else (None, None, None, 0)
    typ, ts, why = row
    if typ in SAGA_MOVES.get(cur, set()):
        cur, last_ts = typ, ts
        if typ == "FAILED":
            reason = None if pd.isna(why) else why
    else:
        illegal += 1
    return cur, last_ts, reason, illegal


def saga_after(events: list[tuple]) -> tuple:
    """State, time of the last legal event, failure reason and illegal events after (type, ts, reason) events in order."""
    state = None
    for event in events:
        state = _saga_update(state, event)
    return state


def saga_fold(events: DataFrame) -> DataFrame:
    """Final saga state per booking from its events in (ts, event_id) order."""
    rows = events.select("booking_id", "ts", "event_id", "type", "reason")
    return keyed_fold_summary(
        rows, ["booking_id"], ["ts", "event_id"], ["type", "ts", "reason"], _saga_update, _saga_row, SAGA_SCHEMA
    )


def _saga_row(key, state) -> dict:
    cur, last_ts, reason, illegal = state
    return {
        "booking_id": int(key[0]),
        "state": cur,
        "last_event_ts": None if cur is None or pd.isna(last_ts) else last_ts,
        "failure_reason": reason,
        "illegal_events": int(illegal),
    }


def booking_saga_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking's saga state after its events, with illegal events counted and skipped."""
    return saga_fold(booking_events(spark, data_dir))


def booking_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One from/to row per change of booking state in the event stream (legal or not)."""
    return status_changes(booking_events(spark, data_dir))


def status_changes(events: DataFrame) -> DataFrame:
    """Events whose type differs from that of their booking's event before, with both types."""
    ev = events.select("booking_id", "event_id", "type", "ts")
    bucket = F.date_trunc("day", F.coalesce(F.col("ts"), F.lit(dt.datetime(1970, 1, 1, tzinfo=UTC)).cast("timestamp")))
    d = neighbours(ev, ["booking_id"], ["ts", "event_id"], bucket, prev_cols=["type"])
    return d.where(~F.col("type").eqNullSafe(F.col("prev_type"))).select(
        "booking_id", "event_id", F.col("prev_type").alias("from_state"), F.col("type").alias("to_state"), "ts"
    )


def booking_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each booking stayed in each saga state: runs of equal consecutive types."""
    ev = booking_events(spark, data_dir).select("booking_id", "event_id", "type", "ts")
    runs = status_runs(ev, "booking_id", "type", "ts", tie=["event_id"])
    return runs.select(
        "booking_id",
        F.col("first.event_id").alias("start_event_id"),
        F.col("first.s").alias("state"),
        F.col("first.ts").alias("start_ts"),
        "end_ts",
        "n_events",
    )


# Compensating actions per failure reason, in the order they run.
COMPENSATIONS = {"PAYMENT": ["RELEASE_CONTAINER"], "BOL": ["REFUND_PAYMENT", "RELEASE_CONTAINER"], "INVENTORY": []}
# Actions for a saga stuck past the timeout; payment is refunded once it was taken.
TIMEOUT_ACTIONS = ["RELEASE_CONTAINER"]
TIMEOUT_ACTIONS_PAID = ["RELEASE_CONTAINER", "REFUND_PAYMENT"]
TIMEOUT_REFUND_STATES = ["PAID", "BOL_ISSUED"]
SAGA_TIMEOUT = dt.timedelta(hours=24)


def compensations_from_states(states: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    failed = states.where(F.col("state").isin("FAILED", "COMPENSATING"))
    actions = F.lit(None).cast("array<string>")
    for reason, steps in COMPENSATIONS.items():
        planned = F.array(*[F.lit(a) for a in steps]).cast("array<string>")
        actions = F.when(F.col("failure_reason") == reason, planned).otherwise(actions)
    by_reason = failed.select(
        "booking_id",
        F.coalesce(actions, F.array().cast("array<string>")).alias("actions"),
        F.concat(F.col("failure_reason"), F.lit("_FAILED")).alias("cause"),
    )
    stuck = states.where(
        F.col("state").isin("INVENTORY_RESERVED", "PAID", "BOL_ISSUED")
        & (F.col("last_event_ts") < _ts(as_of - SAGA_TIMEOUT))
    ).select(
        "booking_id",
        F.when(F.col("state").isin(*TIMEOUT_REFUND_STATES), F.array(*[F.lit(a) for a in TIMEOUT_ACTIONS_PAID]))
        .otherwise(F.array(*[F.lit(a) for a in TIMEOUT_ACTIONS]))
        .alias("actions"),
        F.lit("TIMEOUT").alias("cause"),
    )
    return (
        by_reason.unionByName(stuck)
        .select("booking_id", F.explode("actions").alias("action"), "cause")
    )


def saga_compensations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compensating actions for failed or timed-out booking sagas."""
    return compensations_from_states(booking_saga_state(spark, data_dir))


def event_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new booking events read together; a missing ``source`` defaults to 'unknown'.

    A key that is absent gets the default, while an explicit JSON null stays null, so the
    presence of the key is tested separately from its value.
    """
    rec = topic_records(spark, data_dir, BOOKING_EVENTS).where(is_json_object(F.col("value")))
    v = F.from_json("value", schemas.BOOKING_EVENT_VALUE)
    has_source = F.array_contains(F.json_object_keys("value"), "source")
    return rec.select(
        "partition",
        "offset",
        v["eventId"].alias("event_id"),
        v["bookingId"].alias("booking_id"),
        v["type"].alias("type"),
        v["reason"].alias("reason"),
        v["schemaVersion"].alias("schema_version"),
        F.when(has_source, v["source"]).otherwise(F.lit("unknown")).alias("source"),
    )


# --- commands and erasure ------------------------------------------------------------------


def booking_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = topic_records(spark, data_dir, BOOKING_COMMANDS)
    v = F.from_json("value", schemas.BOOKING_COMMAND_VALUE)
    new_status = text_field(v, F.col("value"), "newStatus")  # a number there makes the command invalid
    d = rec.select("partition", "offset", v.alias("v"), new_status.alias("new_status")).where(
        F.col("v.commandId").isNotNull()
        & F.col("v.bookingId").isNotNull()
        & F.col("v.expectedVersion").isNotNull()
        & F.col("new_status").isNotNull()
    ).select(
        "partition",
        "offset",
        F.col("v.commandId").alias("command_id"),
        F.col("v.bookingId").alias("booking_id"),
        F.col("v.expectedVersion").alias("expected_version"),
        "new_status",
        F.col("v.requestedAt").try_cast("timestamp").alias("requested_at"),
    )
    return first_per(
        d,
        "command_id",
        ["partition", "offset"],
        ["command_id", "partition", "offset", "booking_id", "expected_version", "new_status", "requested_at"],
    )


COMMAND_SCHEMA = StructType(
    [
        StructField("command_id", LongType()),
        StructField("booking_id", LongType()),
        StructField("outcome", StringType()),
        StructField("version_after", IntegerType()),
        StructField("status_after", StringType()),
    ]
)


def _command_step(cols, new_key, state):
    out = {k: [] for k in ["command_id", "booking_id", "outcome", "version_after", "status_after"]}
    rows = zip(
        cols["booking_id"].tolist(),
        cols["command_id"].tolist(),
        cols["expected_version"].tolist(),
        cols["new_status"].tolist(),
        cols["stored_version"].tolist(),
        cols["stored_status"].tolist(),
    )
    for bid, cid, expected, new_status, stored_version, stored_status, fresh in (
        (*r, f) for r, f in zip(rows, new_key.tolist())
    ):
        if fresh or state is None:
            known = not pd.isna(stored_version)
            state = (known, int(stored_version) if known else None, stored_status)
        known, version, status = state
        if not known:
            outcome, after, after_status = "UNKNOWN_BOOKING", None, None
        elif int(expected) == version:
            version, status = version + 1, new_status
            outcome, after, after_status = "APPLIED", version, status
        else:
            outcome, after, after_status = "CONFLICT", version, status
        state = (known, version, status)
        for k, v in zip(out, [cid, bid, outcome, after, after_status]):
            out[k].append(v)
    out["version_after"] = pd.array(out["version_after"], dtype="Int32")
    return out, state


def apply_versioned_commands(commands: DataFrame, table: DataFrame) -> DataFrame:
    """Optimistic locking: a command applies only when its expected version is current."""
    joined = commands.join(
        table.select(
            "booking_id", F.col("version").alias("stored_version"), F.col("status").alias("stored_status")
        ),
        "booking_id",
        "left",
    )
    return keyed_fold(
        joined.select(
            "booking_id", "requested_at", "command_id", "expected_version", "new_status", "stored_version", "stored_status"
        ),
        ["booking_id"],
        ["requested_at", "command_id"],
        _command_step,
        COMMAND_SCHEMA,
    )


def booking_versioned_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every booking change command under optimistic locking."""
    b = read_table(spark, data_dir, "bookings", ["booking_id", "version", "status"])
    return apply_versioned_commands(booking_commands(spark, data_dir), b).select(
        "command_id", "booking_id", "outcome", "version_after"
    )


def bookings_after_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bookings table with status and version after all applied commands."""
    b = read_table(spark, data_dir, "bookings")
    results = apply_versioned_commands(booking_commands(spark, data_dir), b)
    last = results.where(F.col("outcome") == "APPLIED").groupBy("booking_id").agg(
        F.max(F.struct("version_after", "status_after")).alias("_l")
    )
    return (
        b.join(last, "booking_id", "left")
        .withColumn("status", F.coalesce(F.col("_l.status_after"), F.col("status")))
        .withColumn("version", F.coalesce(F.col("_l.version_after"), F.col("version")))
        .drop("_l")
    )


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = topic_records(spark, data_dir, ERASURE_REQUESTS)
    v = F.from_json("value", schemas.ERASURE_REQUEST_VALUE)
    return rec.select(v["customerId"].alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()


def anonymize(table: DataFrame, requests: DataFrame, columns: list[str], key: str = "customer_id") -> DataFrame:
    """Null the personal ``columns`` of rows whose ``key`` asked for erasure; keep the rows."""
    flagged = table.join(requests.select(key).distinct().withColumn("erased", F.lit(True)), key, "left")
    erased = F.coalesce(F.col("erased"), F.lit(False))
    out = []
    for c in table.columns:
        out.append(F.when(erased, F.lit(None).cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c))
    return flagged.select(*out, erased.alias("erased"))


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with personal fields blanked for customers who asked for erasure."""
    b = read_table(spark, data_dir, "bookings", ["booking_id", "customer_id", "customer_name", "customer_email", "total"])
    return anonymize(b, erasure_requests(spark, data_dir), ["customer_name", "customer_email"])


# --- log care ------------------------------------------------------------------------------

LAG_COMMIT_BEFORE = dt.datetime(2025, 12, 31, 23, 0, tzinfo=UTC)


def consumer_lag_report(log: DataFrame, commits: DataFrame, as_of: dt.datetime, alert_s: int = 60) -> DataFrame:
    """Unread records and age of the oldest unread one per partition against committed offsets."""
    # one row per topic partition: a bounded broadcast, so the log is not shuffled on a few keys
    d = log.join(F.broadcast(commits), ["topic", "partition"])
    unread = F.col("offset") >= F.col("next_offset")
    agg = d.groupBy("topic", "partition", "next_offset").agg(
        F.count_if(unread).alias("unread"), F.min(F.when(unread, F.col("ts"))).alias("_oldest")
    )
    age = F.floor((F.unix_micros(_ts(as_of)) - F.unix_micros("_oldest")) / 1_000_000)
    return agg.select(
        "topic",
        "partition",
        "next_offset",
        "unread",
        age.cast("long").alias("oldest_unread_age_s"),
        F.coalesce(age > alert_s, F.lit(False)).alias("lagging"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, records a consumer committed before 23:00 on 2025-12-31 has not read."""
    log = log_positions(event_log(spark, data_dir, ["topic", "partition", "offset", "ts"]))
    commits = log.groupBy("topic", "partition").agg(
        F.coalesce(F.max(F.when(F.col("ts") < _ts(LAG_COMMIT_BEFORE), F.col("offset"))) + 1, F.min("offset")).alias(
            "next_offset"
        )
    )
    return consumer_lag_report(log, commits, AS_OF)


def retention(log: DataFrame, as_of: dt.datetime, max_age: dt.timedelta, max_bytes: int, block: int = 100_000) -> DataFrame:
    """Records kept by age and by a per-partition byte budget counted from the newest offset.

    The newest-first running byte sum is computed per block of offsets, so one busy
    partition does not become one task.
    """
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    d = log.withColumn("bytes", size.cast("long"))
    d = prefix_sum(
        d,
        ["topic", "partition"],
        [F.col("offset").desc()],
        -F.floor(F.col("offset") / F.lit(block)),
        F.col("bytes"),
        "_running",
    )
    return d.where((F.col("ts") >= _ts(as_of - max_age)) & (F.col("_running") <= max_bytes))


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records retained under a 365-day age limit and a 50,000-byte partition budget."""
    log = log_positions(event_log(spark, data_dir))
    kept = retention(log, AS_OF, dt.timedelta(days=365), 50_000)
    return kept.select("topic", "partition", "offset", "bytes")


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a compacted topic keeps: latest record per key; tombstones delete the key."""
    log = event_log(spark, data_dir).where(F.col("key").isNotNull())
    latest = log.groupBy("topic", "partition", "key").agg(F.max(F.struct("offset", "value", "ts")).alias("_l"))
    return latest.where(F.col("_l.value").isNotNull()).select(
        "topic", "partition", "key", F.col("_l.offset").alias("offset"), F.col("_l.value").alias("value"), F.col("_l.ts").alias("ts")
    )


REPLAY_TOPIC = BOOKING_EVENTS
REPLAY_FROM = dt.datetime(2025, 12, 1, tzinfo=UTC)


def replay_from(log: DataFrame, at: dt.datetime) -> DataFrame:
    """Each partition re-read from its first offset whose record time is at or after ``at``."""
    starts = log.where(F.col("ts") >= _ts(at)).groupBy("partition").agg(F.min("offset").alias("_start"))
    # one row per partition: a bounded broadcast
    return log.join(F.broadcast(starts), "partition").where(F.col("offset") >= F.col("_start")).drop("_start")


def log_replay_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """booking-events re-read from 2025-12-01, per partition from the first offset at or after."""
    rec = topic_records(spark, data_dir, REPLAY_TOPIC)
    return replay_from(rec, REPLAY_FROM).select("partition", "offset", "key", "value", "ts")


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """First missing offset of each gap per topic partition (and max offset + 1)."""
    log = event_log(spark, data_dir, ["topic", "partition", "offset"])
    present = log.select("topic", "partition", (F.col("offset") - 1).alias("offset")).distinct()
    return log.join(present, ["topic", "partition", "offset"], "left_anti").select(
        "topic", "partition", (F.col("offset") + 1).alias("gap_start")
    )


# --- decoding ------------------------------------------------------------------------------


def decode_records(rec: DataFrame) -> DataFrame:
    """Typed columns of every record by its topic's schema; wrong types decode to null."""
    be = F.from_json("value", schemas.BOOKING_EVENT_VALUE)
    oe = F.from_json("value", schemas.ORDER_EVENT_VALUE)
    bc = F.from_json("value", schemas.BOOKING_COMMAND_VALUE)
    er = F.from_json("value", schemas.ERASURE_REQUEST_VALUE)
    topic = F.col("topic")

    def by_topic(booking, order, command, erasure):
        return (
            F.when(topic == BOOKING_EVENTS, booking)
            .when(topic == ORDER_EVENTS, order)
            .when(topic == BOOKING_COMMANDS, command)
            .when(topic == ERASURE_REQUESTS, erasure)
        )

    ok = is_json_object(F.col("value"))
    null = F.lit(None)
    return rec.select(
        "topic",
        "partition",
        "offset",
        "key",
        "ts",
        F.when(ok, by_topic(be["eventId"], oe["eventId"], bc["commandId"], er["requestId"])).alias("event_id"),
        F.when(ok, by_topic(be["bookingId"], oe["orderId"], bc["bookingId"], er["customerId"])).alias("entity_id"),
        F.when(ok, by_topic(
            text_field(be, F.col("value"), "type"), text_field(oe, F.col("value"), "type"), text_field(bc, F.col("value"), "newStatus"), null.cast("string")
        )).alias("type"),
        F.when(ok, by_topic(be["ts"], oe["createdAt"], bc["requestedAt"], er["requestedAt"]))
        .try_cast("timestamp")
        .alias("event_ts"),
        ok.alias("decode_ok"),
    )


def event_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record decoded into typed columns by its topic's schema."""
    return decode_records(log_positions(event_log(spark, data_dir)))


# --- order events: dead letters, dedup, consumer -----------------------------------------

ORDER_FIELDS = ["eventId", "orderId", "amount", "currency"]


def classify_orders(rec: DataFrame) -> DataFrame:
    """Order records with ``error`` (null when valid) and decoded fields.

    Poison reasons, first that applies: NULL_VALUE, BAD_JSON, MISSING_FIELD, BAD_AMOUNT,
    BAD_ID.  ``amount`` must be a JSON number (not text) and non-negative; ids must be
    JSON integers.
    """
    ok = is_json_object(F.col("value"))
    keys = F.json_object_keys("value")
    raw = F.from_json("value", "eventId string, orderId string, amount string, currency string")
    typed = F.from_json("value", schemas.ORDER_EVENT_VALUE)
    num = F.from_json("value", "amount double")
    missing = F.lit(False)
    for f in ORDER_FIELDS:
        missing = missing | ~F.array_contains(keys, f) | raw[f].isNull()
    bad_amount = num["amount"].isNull() | (typed["amount"] < 0)
    bad_id = typed["eventId"].isNull() | typed["orderId"].isNull()
    error = (
        F.when(F.col("value").isNull(), "NULL_VALUE")
        .when(~ok, "BAD_JSON")
        .when(missing, "MISSING_FIELD")
        .when(bad_amount, "BAD_AMOUNT")
        .when(bad_id, "BAD_ID")
    )
    return rec.select(
        "partition",
        "offset",
        "key",
        "value",
        "ts",
        error.alias("error"),
        typed["eventId"].alias("event_id"),
        typed["orderId"].alias("order_id"),
        typed["customerId"].alias("customer_id"),
        F.round(typed["amount"], 2).cast("decimal(18,2)").alias("amount"),
        typed["currency"].alias("currency"),
    )


def dead_letters(classified: DataFrame, topic: str = ORDER_EVENTS) -> DataFrame:
    return classified.where(F.col("error").isNotNull()).select(
        F.lit(f"{topic}.DLT").alias("topic"),
        "partition",
        F.col("offset").alias("source_offset"),
        "key",
        "value",
        "error",
    )


def order_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poison order records routed to order-events.DLT with the first error found."""
    return dead_letters(classify_orders(topic_records(spark, data_dir, ORDER_EVENTS)))


def processed_orders(classified: DataFrame) -> DataFrame:
    """Valid order records, once per eventId: the first by (ts, partition, offset)."""
    valid = classified.where(F.col("error").isNull())
    return first_per(
        valid,
        "event_id",
        ["ts", "partition", "offset"],
        ["event_id", "ts", "partition", "offset", "order_id", "customer_id", "amount", "currency"],
    ).select("event_id", "order_id", "customer_id", "amount", "currency", "partition", "offset")


def order_event_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events processed once per event id; poison records go to the dead-letter topic."""
    return processed_orders(classify_orders(topic_records(spark, data_dir, ORDER_EVENTS)))


def order_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order event id handled once, with the count of dropped copies."""
    rec = topic_records(spark, data_dir, ORDER_EVENTS)
    eid = F.from_json("value", "eventId bigint")["eventId"]
    d = rec.select(eid.alias("event_id"), "partition", "offset", "ts").where(F.col("event_id").isNotNull())
    return d.groupBy("event_id").agg(
        F.min(F.struct("ts", "partition", "offset")).alias("_f"), F.count(F.lit(1)).alias("_n")
    ).select(
        "event_id",
        F.col("_f.partition").alias("partition"),
        F.col("_f.offset").alias("offset"),
        F.col("_f.ts").alias("ts"),
        (F.col("_n") - 1).alias("dropped"),
    )


# --- merged timeline ------------------------------------------------------------------------


def merged_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container positions and booking events in one time-ordered timeline, duplicates kept.

    ``seq`` comes from a distributed global sort, not a single-partition window.
    """
    pos = history(spark, data_dir).select(F.lit("POSITION").alias("kind"), F.col("container_id").alias("entity"), "ts")
    rec = topic_records(spark, data_dir, BOOKING_EVENTS)
    v = F.from_json("value", "bookingId bigint, ts string")
    bk = (
        rec.select(v.alias("v"))
        .select(
            F.lit("BOOKING").alias("kind"),
            F.col("v.bookingId").cast("string").alias("entity"),
            F.col("v.ts").try_cast("timestamp").alias("ts"),
        )
        .where(F.col("entity").isNotNull() & F.col("ts").isNotNull())
    )
    both = pos.unionByName(bk)
    return global_positions(both, ["ts", "kind", "entity"], out="seq").select("seq", "kind", "entity", "ts")


# --- reference SQL (DuckDB) over the landed tables, used to test the jobs above -------------

_RECORDS_CTE = """
records AS (
  SELECT * FROM event_log
  QUALIFY ROW_NUMBER() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ts) = 1
)"""

_INT = "('BIGINT', 'UBIGINT')"

_BOOKING_EVENTS_CTE = f"""
{_RECORDS_CTE}, decoded AS (
  SELECT "partition", "offset",
         CAST(json_extract(value, '$.eventId') AS BIGINT) AS event_id,
         CAST(json_extract(value, '$.bookingId') AS BIGINT) AS booking_id,
         json_extract_string(value, '$.type') AS type,
         TRY_CAST(json_extract_string(value, '$.ts') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts
  FROM records
  WHERE topic = 'booking-events' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.eventId') IN {_INT} AND json_type(value, '$.bookingId') IN {_INT}
    AND json_type(value, '$.type') = 'VARCHAR'
    AND json_extract_string(value, '$.type') IN
        ('CREATED', 'INVENTORY_RESERVED', 'PAID', 'BOL_ISSUED', 'CONFIRMED', 'FAILED', 'COMPENSATING', 'CANCELLED')
), events AS (
  SELECT * FROM decoded QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY "partition", "offset") = 1
)"""

BOOKING_STATUS_AUDIT_SQL = f"""
WITH {_BOOKING_EVENTS_CTE}, prev AS (
  SELECT *, LAG(type) OVER (PARTITION BY booking_id ORDER BY ts NULLS FIRST, event_id) AS from_state FROM events
)
SELECT booking_id, event_id, from_state, type AS to_state, ts FROM prev
WHERE from_state IS DISTINCT FROM type
"""

BOOKING_STATUS_PERIODS_SQL = f"""
WITH {_BOOKING_EVENTS_CTE}, marked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY ts NULLS FIRST, event_id)
  - ROW_NUMBER() OVER (PARTITION BY booking_id, type ORDER BY ts NULLS FIRST, event_id) AS grp
  FROM events
)
SELECT booking_id, arg_min(event_id, (ts, event_id)) AS start_event_id, type AS state,
       MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS n_events
FROM marked GROUP BY booking_id, type, grp
"""

EVENT_SCHEMA_UPGRADE_SQL = f"""
WITH {_RECORDS_CTE}
SELECT "partition", "offset",
  CASE WHEN json_type(value, '$.eventId') IN {_INT} THEN CAST(json_extract(value, '$.eventId') AS BIGINT) END AS event_id,
  CASE WHEN json_type(value, '$.bookingId') IN {_INT} THEN CAST(json_extract(value, '$.bookingId') AS BIGINT) END AS booking_id,
  CASE WHEN json_type(value, '$.type') = 'VARCHAR' THEN json_extract_string(value, '$.type') END AS type,
  CASE WHEN json_type(value, '$.reason') = 'VARCHAR' THEN json_extract_string(value, '$.reason') END AS reason,
  CASE WHEN json_type(value, '$.schemaVersion') IN {_INT} THEN CAST(json_extract(value, '$.schemaVersion') AS INTEGER) END AS schema_version,
  CASE WHEN json_type(value, '$.source') IS NULL THEN 'unknown'
       WHEN json_type(value, '$.source') = 'VARCHAR' THEN json_extract_string(value, '$.source') END AS source
FROM records
WHERE topic = 'booking-events' AND json_valid(value) AND json_type(value) = 'OBJECT'
"""

CUSTOMER_ERASURE_SQL = f"""
WITH {_RECORDS_CTE}, req AS (
  SELECT DISTINCT CAST(json_extract(value, '$.customerId') AS BIGINT) AS customer_id FROM records
  WHERE topic = 'erasure-requests' AND json_valid(value) AND json_type(value, '$.customerId') IN {_INT}
)
SELECT b.booking_id, b.customer_id,
       CASE WHEN r.customer_id IS NULL THEN b.customer_name END AS customer_name,
       CASE WHEN r.customer_id IS NULL THEN b.customer_email END AS customer_email,
       b.total, r.customer_id IS NOT NULL AS erased
FROM bookings b LEFT JOIN req r ON b.customer_id = r.customer_id
"""

CONSUMER_LAG_SQL = f"""
WITH {_RECORDS_CTE}, commits AS (
  SELECT topic, "partition",
         COALESCE(MAX("offset") FILTER (WHERE ts < TIMESTAMPTZ '2025-12-31 23:00:00+00') + 1, MIN("offset")) AS next_offset
  FROM records GROUP BY topic, "partition"
), lag AS (
  SELECT c.topic, c."partition", c.next_offset,
         COUNT(*) FILTER (WHERE r."offset" >= c.next_offset) AS unread,
         MIN(r.ts) FILTER (WHERE r."offset" >= c.next_offset) AS oldest
  FROM commits c JOIN records r ON r.topic = c.topic AND r."partition" = c."partition"
  GROUP BY c.topic, c."partition", c.next_offset
)
SELECT topic, "partition", next_offset, unread,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(oldest)) / 1000000) AS BIGINT) AS oldest_unread_age_s,
       COALESCE(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(oldest)) / 1000000) > 60, false) AS lagging
FROM lag
"""

LOG_RETENTION_SQL = f"""
WITH {_RECORDS_CTE}, sized AS (
  SELECT topic, "partition", "offset", ts,
         CAST(COALESCE(octet_length(encode(key)), 0) + COALESCE(octet_length(encode(value)), 0) AS BIGINT) AS bytes
  FROM records
), running AS (
  SELECT *, SUM(bytes) OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM sized
)
SELECT topic, "partition", "offset", bytes FROM running
WHERE ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 365 DAY AND run <= 50000
"""

LOG_COMPACTION_SQL = """
SELECT topic, "partition", key, "offset", value, ts AT TIME ZONE 'UTC' AS ts FROM event_log
WHERE key IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1 AND value IS NOT NULL
"""

LOG_REPLAY_FROM_TIME_SQL = f"""
WITH {_RECORDS_CTE}, starts AS (
  SELECT "partition", MIN("offset") AS s FROM records
  WHERE topic = 'booking-events' AND ts >= TIMESTAMPTZ '2025-12-01 00:00:00+00' GROUP BY "partition"
)
SELECT r."partition", r."offset", r.key, r.value, r.ts AT TIME ZONE 'UTC' AS ts
FROM records r JOIN starts s ON r."partition" = s."partition"
WHERE r.topic = 'booking-events' AND r."offset" >= s.s
"""

OFFSET_GAPS_SQL = """
SELECT a.topic, a."partition", a."offset" + 1 AS gap_start FROM event_log a
WHERE NOT EXISTS (SELECT 1 FROM event_log b
                  WHERE b.topic = a.topic AND b."partition" = a."partition" AND b."offset" = a."offset" + 1)
"""

_TS = "TRY_CAST(json_extract_string(value, '{p}') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"

EVENT_LOG_DECODE_SQL = f"""
WITH {_RECORDS_CTE}, d AS (
  SELECT *, COALESCE(jv IS NOT NULL AND json_type(jv) = 'OBJECT', false) AS ok,
    CASE topic WHEN 'booking-events' THEN '$.eventId' WHEN 'order-events' THEN '$.eventId'
               WHEN 'booking-commands' THEN '$.commandId' WHEN 'erasure-requests' THEN '$.requestId' END AS id_path,
    CASE topic WHEN 'booking-events' THEN '$.bookingId' WHEN 'order-events' THEN '$.orderId'
               WHEN 'booking-commands' THEN '$.bookingId' WHEN 'erasure-requests' THEN '$.customerId' END AS entity_path,
    CASE topic WHEN 'booking-events' THEN '$.type' WHEN 'order-events' THEN '$.type'
               WHEN 'booking-commands' THEN '$.newStatus' END AS type_path,
    CASE topic WHEN 'booking-events' THEN '$.ts' WHEN 'order-events' THEN '$.createdAt'
               WHEN 'booking-commands' THEN '$.requestedAt' WHEN 'erasure-requests' THEN '$.requestedAt' END AS ts_path
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM records)
)
SELECT topic, "partition", "offset", key, ts AT TIME ZONE 'UTC' AS ts,
  CASE WHEN ok AND json_type(jv, id_path) IN {_INT} THEN CAST(json_extract(jv, id_path) AS BIGINT) END AS event_id,
  CASE WHEN ok AND json_type(jv, entity_path) IN {_INT} THEN CAST(json_extract(jv, entity_path) AS BIGINT) END AS entity_id,
  CASE WHEN ok AND json_type(jv, type_path) = 'VARCHAR' THEN json_extract_string(jv, type_path) END AS type,
  CASE WHEN ok AND json_type(jv, ts_path) = 'VARCHAR'
       THEN TRY_CAST(json_extract_string(jv, ts_path) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_ts,
  ok AS decode_ok
FROM d
"""

_ORDERS_CTE = f"""
{_RECORDS_CTE}, orders AS (
  SELECT "partition", "offset", key, value, ts, jv,
    CASE
      WHEN value IS NULL THEN 'NULL_VALUE'
      WHEN jv IS NULL OR json_type(jv) <> 'OBJECT' THEN 'BAD_JSON'
      WHEN json_type(jv, '$.eventId') IS NULL OR json_type(jv, '$.eventId') = 'NULL'
        OR json_type(jv, '$.orderId') IS NULL OR json_type(jv, '$.orderId') = 'NULL'
        OR json_type(jv, '$.amount') IS NULL OR json_type(jv, '$.amount') = 'NULL'
        OR json_type(jv, '$.currency') IS NULL OR json_type(jv, '$.currency') = 'NULL' THEN 'MISSING_FIELD'
      WHEN json_type(jv, '$.amount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR CAST(json_extract(jv, '$.amount') AS DOUBLE) < 0 THEN 'BAD_AMOUNT'
      WHEN json_type(jv, '$.eventId') NOT IN {_INT} OR json_type(jv, '$.orderId') NOT IN {_INT} THEN 'BAD_ID'
    END AS error
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM records WHERE topic = 'order-events')
)"""

ORDER_DEAD_LETTERS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT 'order-events.DLT' AS topic, "partition", "offset" AS source_offset, key, value, error
FROM orders WHERE error IS NOT NULL
"""

ORDER_EVENT_CONSUMER_SQL = f"""
WITH {_ORDERS_CTE}, valid AS (
  SELECT "partition", "offset", ts,
         CAST(json_extract(jv, '$.eventId') AS BIGINT) AS event_id,
         CAST(json_extract(jv, '$.orderId') AS BIGINT) AS order_id,
         CASE WHEN json_type(jv, '$.customerId') IN {_INT} THEN CAST(json_extract(jv, '$.customerId') AS BIGINT) END AS customer_id,
         CAST(ROUND(CAST(json_extract_string(jv, '$.amount') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount,
         json_extract_string(jv, '$.currency') AS currency
  FROM orders WHERE error IS NULL AND json_type(jv, '$.currency') = 'VARCHAR'
)
SELECT event_id, order_id, customer_id, amount, currency, "partition", "offset" FROM valid
QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ts, "partition", "offset") = 1
"""

ORDER_EVENT_DEDUP_SQL = f"""
WITH {_RECORDS_CTE}, ids AS (
  SELECT CAST(json_extract(value, '$.eventId') AS BIGINT) AS event_id, "partition", "offset", ts
  FROM records
  WHERE topic = 'order-events' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.eventId') IN {_INT}
)
SELECT event_id, "partition", "offset", ts AT TIME ZONE 'UTC' AS ts,
       COUNT(*) OVER (PARTITION BY event_id) - 1 AS dropped
FROM ids
QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ts, "partition", "offset") = 1
"""

MERGED_EVENT_TIMELINE_SQL = f"""
WITH {_RECORDS_CTE}, history AS (
  SELECT container_id, ts AT TIME ZONE 'UTC' AS ts FROM position_events
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  QUALIFY ROW_NUMBER() OVER (PARTITION BY container_id, ts ORDER BY received_at, "partition", "offset") = 1
), timeline AS (
  SELECT 'POSITION' AS kind, container_id AS entity, ts FROM history
  UNION ALL
  SELECT 'BOOKING', CAST(CAST(json_extract(value, '$.bookingId') AS BIGINT) AS VARCHAR),
         TRY_CAST(json_extract_string(value, '$.ts') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
  FROM records
  WHERE topic = 'booking-events' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.bookingId') IN {_INT}
    AND TRY_CAST(json_extract_string(value, '$.ts') AS TIMESTAMPTZ) IS NOT NULL
)
SELECT ROW_NUMBER() OVER (ORDER BY ts, kind, entity) AS seq, kind, entity, ts FROM timeline
"""


# --- stored outputs -------------------------------------------------------------------------


def store_erased_bookings(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the bookings table with personal fields of erased customers blanked."""
    from quayside.sources.sinks import write_new_table

    b = read_table(spark, data_dir, "bookings")
    write_new_table(anonymize(b, erasure_requests(spark, data_dir), ["customer_name", "customer_email"]), out_path)


def store_bookings_after_commands(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the bookings table with status and version after the applied commands."""
    from quayside.sources.sinks import write_new_table

    write_new_table(bookings_after_commands(spark, data_dir), out_path)


def store_retained_log(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write a new log folder holding only the retained records, partitioned by topic."""
    from quayside.sources.sinks import write_new_table

    log = log_positions(event_log(spark, data_dir))
    kept = retention(log, AS_OF, dt.timedelta(days=365), 50_000).drop("bytes", "_running")
    write_new_table(kept.select(*log.columns), out_path, ["topic"])


def append_status_audit(spark: SparkSession, data_dir: str, audit_path: str) -> None:
    """Append state changes to the immutable audit table; rows already there are kept as is."""
    from quayside.sources.sinks import append_new

    rows = booking_status_audit(spark, data_dir).withColumn("month", F.trunc(F.to_date("ts"), "month"))
    append_new(rows, audit_path, ["event_id"])

BOOKING_SAGA_STATE_SQL = f"""
WITH RECURSIVE {_BOOKING_EVENTS_CTE}, seq AS (
  SELECT booking_id, type, ts, reason_raw AS reason,
         ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY ts NULLS FIRST, event_id) AS i
  FROM (SELECT e.*, d.reason_raw FROM events e JOIN (
          SELECT "partition", "offset",
                 CASE WHEN json_type(value, '$.reason') = 'VARCHAR' THEN json_extract_string(value, '$.reason') END AS reason_raw
          FROM records WHERE topic = 'booking-events' AND json_valid(value)) d
        ON e."partition" = d."partition" AND e."offset" = d."offset")
), moves(src, dst) AS (
  VALUES (NULL, 'CREATED'), ('CREATED', 'INVENTORY_RESERVED'), ('INVENTORY_RESERVED', 'PAID'),
         ('PAID', 'BOL_ISSUED'), ('BOL_ISSUED', 'CONFIRMED'), ('CREATED', 'FAILED'),
         ('INVENTORY_RESERVED', 'FAILED'), ('PAID', 'FAILED'), ('BOL_ISSUED', 'FAILED'),
         ('FAILED', 'COMPENSATING'), ('FAILED', 'CANCELLED'), ('COMPENSATING', 'CANCELLED')
), walk(booking_id, i, state, last_event_ts, failure_reason, illegal_events) AS (
  SELECT booking_id, i,
         CASE WHEN type = 'CREATED' THEN type END,
         CASE WHEN type = 'CREATED' THEN ts END,
         CAST(NULL AS VARCHAR),
         CAST(CASE WHEN type = 'CREATED' THEN 0 ELSE 1 END AS BIGINT)
  FROM seq WHERE i = 1
  UNION ALL
  SELECT s.booking_id, s.i,
         CASE WHEN m.dst IS NOT NULL THEN s.type ELSE w.state END,
         CASE WHEN m.dst IS NOT NULL THEN s.ts ELSE w.last_event_ts END,
         CASE WHEN m.dst = 'FAILED' THEN s.reason ELSE w.failure_reason END,
         w.illegal_events + CASE WHEN m.dst IS NULL THEN 1 ELSE 0 END
  FROM walk w
  JOIN seq s ON s.booking_id = w.booking_id AND s.i = w.i + 1
  LEFT JOIN moves m ON m.src IS NOT DISTINCT FROM w.state AND m.dst = s.type
)
SELECT booking_id, state, last_event_ts, failure_reason, illegal_events FROM walk
QUALIFY ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY i DESC) = 1
"""

BOOKING_VERSIONED_CHANGES_SQL = f"""
WITH RECURSIVE {_RECORDS_CTE}, cmds AS (
  SELECT CAST(json_extract(jv, '$.commandId') AS BIGINT) AS command_id,
         CAST(json_extract(jv, '$.bookingId') AS BIGINT) AS booking_id,
         CAST(json_extract(jv, '$.expectedVersion') AS INTEGER) AS expected_version,
         TRY_CAST(json_extract_string(jv, '$.requestedAt') AS TIMESTAMPTZ) AS requested_at,
         "partition", "offset"
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM records WHERE topic = 'booking-commands')
  WHERE json_type(jv, '$.commandId') IN {_INT} AND json_type(jv, '$.bookingId') IN {_INT}
    AND json_type(jv, '$.expectedVersion') IN {_INT} AND json_type(jv, '$.newStatus') = 'VARCHAR'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY command_id ORDER BY "partition", "offset") = 1
), seq AS (
  SELECT c.*, b.version AS stored_version, b.booking_id IS NOT NULL AS known,
         ROW_NUMBER() OVER (PARTITION BY c.booking_id ORDER BY c.requested_at NULLS FIRST, c.command_id) AS i
  FROM cmds c LEFT JOIN bookings b ON b.booking_id = c.booking_id
), walk(booking_id, i, command_id, outcome, version) AS (
  SELECT booking_id, i, command_id,
         CASE WHEN NOT known THEN 'UNKNOWN_BOOKING' WHEN expected_version = stored_version THEN 'APPLIED' ELSE 'CONFLICT' END,
         CASE WHEN NOT known THEN NULL WHEN expected_version = stored_version THEN stored_version + 1 ELSE stored_version END
  FROM seq WHERE i = 1
  UNION ALL
  SELECT s.booking_id, s.i, s.command_id,
         CASE WHEN NOT s.known THEN 'UNKNOWN_BOOKING' WHEN s.expected_version = w.version THEN 'APPLIED' ELSE 'CONFLICT' END,
         CASE WHEN NOT s.known THEN NULL WHEN s.expected_version = w.version THEN w.version + 1 ELSE w.version END
  FROM walk w JOIN seq s ON s.booking_id = w.booking_id AND s.i = w.i + 1
)
SELECT command_id, booking_id, outcome, CAST(version AS INTEGER) AS version_after FROM walk
"""
