"""Booking reports and table changes over the booking extract.

Groupings are by values exactly as stored (port codes in lower case or with a trailing
space form their own lanes), since these reports audit the data as it is.  Table changes
return the new contents; ``write_*`` helpers store them in a new folder, never over the
folder being read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from quayside.operators.fold import keyed_fold
from quayside.operators.graph import hierarchy_levels
from quayside.operators.ordered import exact_percentile, global_positions, prefix_sum, top_n
from quayside.session import scratch_path
from quayside.sources.tables import read_table

UTC = dt.timezone.utc
MONEY_SUM = "decimal(28,2)"


def bookings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "bookings", columns)


# --- windows and rankings -------------------------------------------------------------------


def nth_highest_booking_total(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Per origin, every booking tied at the n-th highest distinct total (nulls rank first)."""
    b = bookings(spark, data_dir, ["booking_id", "origin", "total"])
    ranked = top_n(b, ["origin"], [F.col("total").desc_nulls_first()], n, out="r", fn=F.dense_rank)
    return ranked.where(F.col("r") == n).select("booking_id", "origin", "total", "r")


def top_bookings_per_origin(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The three largest bookings by total per origin (nulls first, ties by booking_id)."""
    b = bookings(spark, data_dir, ["booking_id", "origin", "total"])
    ranked = top_n(b, ["origin"], [F.col("total").desc_nulls_first(), F.col("booking_id").asc()], n)
    return ranked.select("origin", "r", "booking_id", "total")


def booking_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global running total of booking amounts in (booking_date, booking_id) order.

    Totals are summed inside each booking date, and only the per-date sums (one row per day)
    are accumulated in a single window, so no partition holds all bookings.
    """
    b = bookings(spark, data_dir, ["booking_id", "booking_date", "total"])
    d = prefix_sum(
        b,
        [],
        [F.col("booking_date"), F.col("booking_id")],
        F.col("booking_date"),
        F.col("total"),
        "running",
    )
    return d.select("booking_id", "booking_date", F.col("running").cast(MONEY_SUM).alias("running"))


def daily_booking_totals(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2025, 12, 1),
    end: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    """Daily totals over an inclusive calendar; zero on days without bookings."""
    b = bookings(spark, data_dir, ["booking_date", "total"]).where(
        F.col("booking_date").between(F.lit(start), F.lit(end))
    )
    sums = b.groupBy(F.col("booking_date").alias("day")).agg(F.sum("total").alias("s"))
    # a reversed range is an empty calendar (sequence() would count down)
    days = (
        spark.range(1)
        .select(
            F.explode(
                F.when(F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end))).otherwise(
                    F.array().cast("array<date>")
                )
            ).alias("day")
        )
    )
    return days.join(sums, "day", "left").select(
        "day", F.coalesce(F.col("s"), F.lit(0)).cast(MONEY_SUM).alias("total")
    )


def bookings_above_lane_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose total is strictly above the mean total of their lane.

    The comparison is exact (total * count > sum); the mean is reported as a double.
    """
    b = bookings(spark, data_dir, ["booking_id", "origin", "dest", "total"]).where(
        F.col("origin").isNotNull() & F.col("dest").isNotNull()
    )
    lanes = b.groupBy("origin", "dest").agg(F.sum("total").alias("s"), F.count("total").alias("c"))
    return (
        b.join(lanes, ["origin", "dest"])
        .where(F.col("total").isNotNull() & (F.col("c") > 0) & (F.col("total") * F.col("c") > F.col("s")))
        .select(
            "booking_id",
            "origin",
            "dest",
            "total",
            (F.col("s").cast("double") / F.col("c")).alias("lane_avg"),
        )
    )


def monthly_revenue_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per origin pivoted into October, November and December 2025 columns."""
    b = bookings(spark, data_dir, ["origin", "booking_date", "total"])

    def month_sum(m: int):
        return F.sum(
            F.when((F.year("booking_date") == 2025) & (F.month("booking_date") == m), F.col("total"))
        ).cast(MONEY_SUM)

    return b.groupBy("origin").agg(
        month_sum(10).alias("oct"), month_sum(11).alias("nov"), month_sum(12).alias("dec")
    )


def median_booking_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated median of booking totals."""
    return exact_percentile(bookings(spark, data_dir, ["total"]), "total", 0.5, out="median")


def customer_value_deciles(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Customers split into ten near-equal buckets by total booking value, highest first.

    Positions come from a distributed global sort; the bucket of position p among n rows
    follows ntile: the first n % 10 buckets hold one row more.
    """
    b = bookings(spark, data_dir, ["customer_id", "total"])
    values = b.groupBy("customer_id").agg(F.sum("total").cast(MONEY_SUM).alias("value")).where(
        F.col("value").isNotNull()
    )
    pos = global_positions(values, [F.col("value").desc(), F.col("customer_id").asc()], out="pos")
    n = pos.count()  # one number; the checkpointed positions make this a cheap scan
    q, r = divmod(n, buckets)
    big = r * (q + 1)
    p0 = F.col("pos") - 1
    decile = F.when(p0 < big, F.floor(p0 / (q + 1)) + 1).otherwise(
        F.lit(r) + F.floor((p0 - big) / F.lit(max(q, 1))) + 1
    )
    return pos.select("customer_id", "value", decile.cast("int").alias("decile"))


def busiest_lanes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most booked lanes, ties by origin then dest."""
    b = bookings(spark, data_dir, ["origin", "dest"])
    lanes = b.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("bookings"))
    top = lanes.orderBy(F.col("bookings").desc(), F.col("origin").asc(), F.col("dest").asc()).limit(k)
    w = Window.orderBy(F.col("bookings").desc(), F.col("origin").asc(), F.col("dest").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "origin", "dest", "bookings")


def duplicate_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, exactly as stored, used by more than one booking; nulls form one group."""
    b = bookings(spark, data_dir, ["customer_email"])
    return b.groupBy("customer_email").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def customer_booking_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's booking ids, split into confirmed and other bookings."""
    b = bookings(spark, data_dir, ["customer_id", "booking_id", "status"])
    confirmed = F.coalesce(F.col("status") == "CONFIRMED", F.lit(False))
    return b.groupBy("customer_id", confirmed.alias("confirmed")).agg(
        F.sort_array(F.collect_list("booking_id")).alias("booking_ids")
    )


def booking_line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per container line of a booking, with the booking's id, customer and status."""
    b = bookings(spark, data_dir, ["booking_id", "customer_id", "status", "lines"])
    return b.select("booking_id", "customer_id", "status", F.explode("lines").alias("l")).select(
        "booking_id",
        "customer_id",
        "status",
        F.col("l.line_id").alias("line_id"),
        F.col("l.container_type").alias("container_type"),
        F.col("l.qty").alias("qty"),
        F.col("l.weight_kg").alias("weight_kg"),
    )


def booking_amendment_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amendment chains walked down from original bookings; orphans and cycles left out."""
    b = bookings(spark, data_dir, ["booking_id", "parent_booking_id"])
    return hierarchy_levels(b, "booking_id", "parent_booking_id")


def recent_lanes_per_customer(spark: SparkSession, data_dir: str, capacity: int = 3) -> DataFrame:
    """The lanes an LRU cache of capacity three would hold per customer after all accesses."""
    lane = F.concat(F.col("origin"), F.lit("-"), F.col("dest"))
    b = bookings(spark, data_dir, ["customer_id", "origin", "dest", "created_at"]).select(
        "customer_id", lane.alias("lane"), F.col("created_at").alias("at")
    )
    q = read_table(spark, data_dir, "quote_log", ["customer_id", "origin", "dest", "requested_at"]).select(
        "customer_id", lane.alias("lane"), F.col("requested_at").alias("at")
    )
    last = b.unionByName(q).groupBy("customer_id", "lane").agg(F.max("at").alias("last_used"))
    top = top_n(last, ["customer_id"], [F.col("last_used").desc(), F.col("lane").asc()], capacity)
    return top.select("customer_id", "r", "lane", "last_used")


# --- table changes --------------------------------------------------------------------------


def dedup_keep_lowest(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Drop rows whose non-null ``key`` repeats with a lower ``id_col``; null keys all stay."""
    firsts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(id_col).alias("_first"))
    return (
        df.join(firsts, key, "left")
        .where(F.col(key).isNull() | (F.col(id_col) == F.col("_first")))
        .select(*df.columns)
    )


def dedup_bookings_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings left after deleting repeats of a request key with a higher booking id."""
    b = bookings(spark, data_dir, ["booking_id", "request_key", "customer_id"])
    return dedup_keep_lowest(b, "request_key", "booking_id")


def active_booking_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A narrow copy of confirmed bookings, range-partitioned and sorted by customer."""
    path = scratch_path(spark, "active-booking-index")
    write_active_index(bookings(spark, data_dir), path)
    return spark.read.parquet(path)


def write_active_index(b: DataFrame, path: str) -> None:
    (
        b.where(F.col("status") == "CONFIRMED")
        .select("customer_id", "booking_id", "status", "total")
        .repartitionByRange("customer_id")
        .sortWithinPartitions("customer_id", "booking_id")
        .write.mode("errorifexists")
        .parquet(path)
    )


def iso_utc(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def outbox_events(b: DataFrame, topic: str = "booking-events") -> DataFrame:
    """One pending outbox event per booking, with a JSON payload of the booking's fields."""
    payload = F.to_json(
        F.struct(
            F.col("booking_id").alias("bookingId"),
            F.col("customer_id").alias("customerId"),
            F.col("status").alias("status"),
            F.col("origin").alias("origin"),
            F.col("dest").alias("dest"),
            F.col("total").alias("total"),
            iso_utc(F.col("created_at")).alias("createdAt"),
        ),
        {"ignoreNullFields": "false"},
    )
    return b.select(
        F.col("booking_id").alias("outbox_id"),
        F.lit(topic).alias("topic"),
        F.col("booking_id").cast("string").alias("key"),
        payload.alias("payload"),
        F.col("created_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("processed_at"),
    )


def booking_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbox: one booking-events record per booking, ready for relay."""
    return outbox_events(bookings(spark, data_dir))


def store_bookings_with_outbox(b: DataFrame, path: str) -> None:
    """Write each booking together with its outbox event in one row, so both commit at once.

    Bookings already stored under ``path`` keep their event; a rerun adds events only for
    bookings not yet in the outbox.
    """
    from quayside.sources.sinks import append_new

    ev = outbox_events(b).select(
        F.col("outbox_id").alias("booking_id"),
        F.struct("outbox_id", "topic", "key", "payload", "created_at", "processed_at").alias("outbox"),
    )
    append_new(b.join(ev, "booking_id"), path, ["booking_id"])


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The outbox rows stored with the bookings."""
    return spark.read.parquet(path).select("outbox.*")


RELAY_PARTITIONS = 12


def relay_outbox(
    outbox: DataFrame, log_path: str, as_of: dt.datetime, already_published: DataFrame | None = None
) -> DataFrame:
    """Publish pending outbox rows to a keyed log folder and return the outbox marked processed.

    A key always maps to the same partition (hash of the key), so per-key order holds; within
    a partition records follow created_at, then outbox_id.  Keys present in
    ``already_published`` are not published again, so a restarted relay adds no duplicates.
    Offsets continue after the highest offset already in each partition.
    """
    pending = outbox.where(F.col("processed_at").isNull())
    base = None
    if already_published is not None:
        pending = pending.join(already_published.select("key").distinct(), "key", "left_anti")
        base = already_published.groupBy("partition").agg((F.max("offset") + 1).alias("_base"))
    part = F.pmod(F.xxhash64(F.col("key")), F.lit(RELAY_PARTITIONS)).cast("int")
    rows = pending.select(
        "topic", "key", F.col("payload").alias("value"), "created_at", "outbox_id", part.alias("partition")
    )
    numbered = prefix_sum(
        rows,
        ["partition"],
        [F.col("created_at"), F.col("outbox_id")],
        F.to_date("created_at"),
        F.lit(1).cast("long"),
        "_n",
    )
    if base is not None:
        numbered = numbered.join(F.broadcast(base), "partition", "left")
        offset = F.coalesce(F.col("_base"), F.lit(0)) + F.col("_n") - 1
    else:
        offset = F.col("_n") - 1
    log = numbered.select("topic", "key", "value", "partition", offset.cast("long").alias("offset"))
    (
        log.repartitionByRange("partition", "offset")
        .sortWithinPartitions("partition", "offset")
        .write.mode("append")
        .partitionBy("partition")
        .parquet(log_path)
    )
    return outbox.withColumn(
        "processed_at",
        F.when(F.col("processed_at").isNull(), F.lit(as_of).cast("timestamp")).otherwise(F.col("processed_at")),
    )


def outbox_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed log published by relaying every pending booking outbox row once.

    The outbox rows marked as processed are stored beside the log.
    """
    log_path = scratch_path(spark, "booking-events-log")
    marked = relay_outbox(booking_outbox(spark, data_dir), log_path, dt.datetime(2026, 1, 1, tzinfo=UTC))
    marked.write.parquet(f"{log_path}-outbox")
    return spark.read.parquet(log_path).select("topic", "key", "value", "partition", "offset")


# --- idempotent requests --------------------------------------------------------------------

REPLAY_TTL_US = 24 * 3600 * 1_000_000


def _replay_step(cols, new_key, state):
    stored_id, expiry = state if state is not None else (None, None)
    answered = []
    for bid, at, fresh in zip(cols["booking_id"].tolist(), cols["_us"].tolist(), new_key.tolist()):
        if fresh:
            stored_id, expiry = None, None
        if stored_id is None or at > expiry:
            stored_id, expiry = bid, at + REPLAY_TTL_US
        answered.append(stored_id)
    out = {
        "booking_id": cols["booking_id"],
        "request_key": cols["request_key"],
        "answered_by": answered,
        "replay": [a != b for a, b in zip(answered, cols["booking_id"].tolist())],
    }
    return out, (stored_id, expiry)


def request_replays(requests: DataFrame) -> DataFrame:
    """Requests (booking_id, request_key, created_at) with the booking that answers each; null keys are left out.

    Expiry runs from the stored request and is not extended by replays, so this is a fold in
    created_at order per key rather than a session window.
    """
    b = requests.where(F.col("request_key").isNotNull())
    rows = b.select("request_key", "created_at", "booking_id", F.unix_micros("created_at").alias("_us"))
    schema = StructType(
        [
            StructField("booking_id", LongType()),
            StructField("request_key", StringType()),
            StructField("answered_by", LongType()),
            StructField("replay", BooleanType()),
        ]
    )
    return keyed_fold(rows, ["request_key"], ["created_at", "booking_id"], _replay_step, schema)


def booking_request_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed requests answered by the first booking under the same key within 24 hours."""
    return request_replays(bookings(spark, data_dir, ["booking_id", "request_key", "created_at"]))


# --- reference SQL (DuckDB) over the landed tables, used to test the jobs above -------------

NTH_HIGHEST_BOOKING_TOTAL_SQL = """
SELECT booking_id, origin, total, CAST(r AS INTEGER) AS r
FROM (SELECT booking_id, origin, total,
             DENSE_RANK() OVER (PARTITION BY origin ORDER BY total DESC NULLS FIRST) AS r
      FROM bookings)
WHERE r = 2
"""

TOP_BOOKINGS_PER_ORIGIN_SQL = """
SELECT origin, CAST(r AS INTEGER) AS r, booking_id, total
FROM (SELECT origin, booking_id, total,
             ROW_NUMBER() OVER (PARTITION BY origin ORDER BY total DESC NULLS FIRST, booking_id) AS r
      FROM bookings)
WHERE r <= 3
"""

BOOKING_RUNNING_TOTAL_SQL = """
SELECT booking_id, booking_date,
       CAST(SUM(total) OVER (ORDER BY booking_date, booking_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running
FROM bookings
"""

DAILY_BOOKING_TOTALS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(DATE '2025-12-01', DATE '2025-12-31', INTERVAL 1 DAY) AS t(d)
), sums AS (
  SELECT booking_date AS day, SUM(total) AS s FROM bookings GROUP BY booking_date
)
SELECT days.day, CAST(COALESCE(sums.s, 0) AS DECIMAL(28,2)) AS total
FROM days LEFT JOIN sums ON days.day = sums.day
"""

BOOKINGS_ABOVE_LANE_AVERAGE_SQL = """
WITH lanes AS (
  SELECT origin, dest, SUM(total) AS s, COUNT(total) AS c
  FROM bookings WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
)
SELECT b.booking_id, b.origin, b.dest, b.total, CAST(l.s AS DOUBLE) / l.c AS lane_avg
FROM bookings b JOIN lanes l ON b.origin = l.origin AND b.dest = l.dest
WHERE l.c > 0 AND b.total * l.c > l.s
"""

MONTHLY_REVENUE_BY_ORIGIN_SQL = """
SELECT origin,
  CAST(SUM(total) FILTER (WHERE booking_date >= DATE '2025-10-01' AND booking_date < DATE '2025-11-01') AS DECIMAL(28,2)) AS oct,
  CAST(SUM(total) FILTER (WHERE booking_date >= DATE '2025-11-01' AND booking_date < DATE '2025-12-01') AS DECIMAL(28,2)) AS nov,
  CAST(SUM(total) FILTER (WHERE booking_date >= DATE '2025-12-01' AND booking_date < DATE '2026-01-01') AS DECIMAL(28,2)) AS "dec"
FROM bookings GROUP BY origin
"""

MEDIAN_BOOKING_TOTAL_SQL = """
SELECT CAST(quantile_cont(CAST(total AS DOUBLE), 0.5) AS DOUBLE) AS median FROM bookings
"""

CUSTOMER_VALUE_DECILES_SQL = """
WITH v AS (
  SELECT customer_id, CAST(SUM(total) AS DECIMAL(28,2)) AS value
  FROM bookings GROUP BY customer_id HAVING SUM(total) IS NOT NULL
)
SELECT customer_id, value, CAST(NTILE(10) OVER (ORDER BY value DESC, customer_id) AS INTEGER) AS decile FROM v
"""

BUSIEST_LANES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, origin, dest) AS INTEGER) AS rank, origin, dest, n AS bookings
FROM (SELECT origin, dest, COUNT(*) AS n FROM bookings GROUP BY origin, dest)
QUALIFY rank <= 10
"""

DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT customer_email, COUNT(*) AS n FROM bookings GROUP BY customer_email HAVING COUNT(*) > 1
"""

CUSTOMER_BOOKING_LISTS_SQL = """
SELECT customer_id, COALESCE(status = 'CONFIRMED', false) AS confirmed,
       list(booking_id ORDER BY booking_id) AS booking_ids
FROM bookings GROUP BY customer_id, COALESCE(status = 'CONFIRMED', false)
"""

BOOKING_LINE_ROWS_SQL = """
SELECT booking_id, customer_id, status, l.line_id, l.container_type, l.qty, l.weight_kg
FROM (SELECT booking_id, customer_id, status, UNNEST(lines) AS l FROM bookings)
"""

BOOKING_AMENDMENT_LEVELS_SQL = """
WITH RECURSIVE walk(booking_id, parent_booking_id, level) AS (
  SELECT booking_id, parent_booking_id, 1 FROM bookings WHERE parent_booking_id IS NULL
  UNION ALL
  SELECT b.booking_id, b.parent_booking_id, w.level + 1
  FROM bookings b JOIN walk w ON b.parent_booking_id = w.booking_id
)
SELECT booking_id, parent_booking_id, CAST(level AS INTEGER) AS level FROM walk
"""

RECENT_LANES_PER_CUSTOMER_SQL = """
WITH access AS (
  SELECT customer_id, origin || '-' || dest AS lane, created_at AS touched FROM bookings
  UNION ALL
  SELECT customer_id, origin || '-' || dest AS lane, requested_at AS touched FROM quote_log
), latest AS (
  SELECT customer_id, lane, MAX(touched) AS last_used FROM access GROUP BY customer_id, lane
)
SELECT customer_id, CAST(r AS INTEGER) AS r, lane, last_used AT TIME ZONE 'UTC' AS last_used
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY last_used DESC, lane) AS r FROM latest)
WHERE r <= 3
"""

DEDUP_BOOKINGS_BY_REQUEST_SQL = """
SELECT b.booking_id, b.request_key, b.customer_id FROM bookings b
WHERE NOT EXISTS (SELECT 1 FROM bookings o
                  WHERE o.request_key = b.request_key AND o.booking_id < b.booking_id)
"""

ACTIVE_BOOKING_INDEX_SQL = """
SELECT customer_id, booking_id, status, total FROM bookings WHERE status = 'CONFIRMED'
"""


# --- stored table changes -------------------------------------------------------------------


def store_deduplicated_bookings(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the bookings table without repeats of a request key to a new folder."""
    from quayside.sources.sinks import write_new_table

    write_new_table(dedup_keep_lowest(bookings(spark, data_dir), "request_key", "booking_id"), out_path)

BOOKING_REQUEST_REPLAYS_SQL = """
WITH RECURSIVE keyed AS (
  SELECT booking_id, request_key, created_at,
         ROW_NUMBER() OVER (PARTITION BY request_key ORDER BY created_at, booking_id) AS i
  FROM bookings WHERE request_key IS NOT NULL
), walk(request_key, i, booking_id, stored_id, expiry) AS (
  SELECT request_key, i, booking_id, booking_id, created_at + INTERVAL 24 HOUR FROM keyed WHERE i = 1
  UNION ALL
  SELECT k.request_key, k.i, k.booking_id,
         CASE WHEN k.created_at <= w.expiry THEN w.stored_id ELSE k.booking_id END,
         CASE WHEN k.created_at <= w.expiry THEN w.expiry ELSE k.created_at + INTERVAL 24 HOUR END
  FROM walk w JOIN keyed k ON k.request_key = w.request_key AND k.i = w.i + 1
)
SELECT booking_id, request_key, stored_id AS answered_by, stored_id <> booking_id AS replay FROM walk
"""
