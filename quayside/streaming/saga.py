"""The booking saga as a stream: each booking's events are kept in Spark's state store.

A micro-batch reads and rewrites the state of the bookings that it touches and nothing else, so its cost
does not grow with what the stream has read before.  The state holds a booking's events, a
few dozen at most; a late event takes its place among them, and the booking's saga is worked out anew.
The events are gathered by Spark's own aggregation and reach Python as many bookings at a time: a call for
each booking costs milliseconds, far more than its saga.  Copies of an event that were landed more than once
stay in the state, since the copy that counts, the first by log position, may arrive last.
The states that a micro-batch changes are stored under its number; readers take each booking's newest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.eventlog import BOOKING_EVENTS, saga_after, valid_booking_events
from quayside.session import exists, scratch_path
from quayside.streaming.eventlog import log_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
NO_TIME = -(1 << 62)  # stands for a null event time, which comes first
_CHANGED = "booking_id long, state string, last_us long, failure_reason string, illegal_events long"


def saga_states(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each booking's state after all its ``events``, which come in the order of the log; the first copy of each counts."""
    for frame in frames:
        states = []
        for booking, events in zip(frame["booking_id"].tolist(), frame["events"]):
            first = {}
            for e in events:
                first.setdefault(e["event_id"], e)
            ordered = sorted(first.values(), key=lambda e: (e["us"], e["event_id"]))
            state, last, reason, illegal = saga_after([(e["type"], e["us"], e["reason"]) for e in ordered])
            states.append((booking, state, None if state is None or last == NO_TIME else last, reason, illegal))
        found = pd.DataFrame(states, columns=["booking_id", "state", "last_us", "failure_reason", "illegal_events"], dtype=object)
        yield found.astype({"booking_id": "int64", "last_us": "Int64", "illegal_events": "int64"})


def store_states(out_dir: str):
    """foreachBatch function; a micro-batch that is run again overwrites what it stored before."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/states/batch={batch_id}")

    return run


def read_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every booking's newest state; an empty frame before the first micro-batch has ended."""
    stored = f"{out_dir}/states"
    rows = spark.read.schema(f"{_CHANGED}, batch long").parquet(stored) if exists(stored) else spark.createDataFrame([], f"{_CHANGED}, batch long")
    newest = rows.groupBy("booking_id").agg(F.max(F.struct("batch", "state", "last_us", "failure_reason", "illegal_events")).alias("s"))
    return newest.select("booking_id", "s.state", F.timestamp_micros("s.last_us").alias("last_event_ts"), "s.failure_reason", "s.illegal_events")


def start_booking_saga(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Read all booking events there are and keep their sagas' states under ``out_dir``.

    Started again with the same checkpoint, it goes on where it stopped.  Copies of an event name the same booking.
    """
    records = log_stream(spark, source_dir, files_per_batch).where(F.col("topic") == BOOKING_EVENTS)
    events = valid_booking_events(records).withColumn("us", F.coalesce(F.unix_micros("ts"), F.lit(NO_TIME))).drop("ts")
    kept = F.collect_set(F.struct("partition", "offset", "event_id", "us", "type", "reason"))
    changed = events.groupBy("booking_id").agg(F.array_sort(kept).alias("events")).mapInPandas(saga_states, _CHANGED)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # keeps state on disk, not in memory; a query keeps the settings it started with
    try:
        return changed.writeStream.outputMode("update").foreachBatch(store_states(out_dir)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def booking_saga_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saga stream over ``event_log`` and return every booking's state."""
    out_dir = scratch_path(spark, "booking-saga")
    start_booking_saga(spark, data_dir, out_dir, f"{out_dir}/_progress").awaitTermination()
    return read_states(spark, out_dir)
