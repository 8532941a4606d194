"""Freight pricing: versioned rate rules, quotes and quote audits.

Rate rules are versioned and may overlap.  :func:`rule_segments` turns them, on the small
side, into disjoint date segments per scope with the winning rule of each (highest version,
then lowest rule_id), so a quote matches at most one segment per rule kind and the quote log
is never regrouped to pick a winner.  The segment table is broadcast after its row count is
checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.asof import effective_segments, in_segment, maybe_broadcast
from quayside.operators.ordered import prefix_max, rank_in_group
from quayside.session import checkpoint_dir
from quayside.sources.tables import read_table

UTC = dt.timezone.utc
RULE_SCOPE = ["kind", "origin", "dest", "container_type", "port", "tier"]
YEARS = (1970, 2100)
QUOTE_TTL = dt.timedelta(hours=24)

# Upper edges of the quote latency histogram in ms; the last bucket is open.
LATENCY_EDGES_MS = [10, 20, 50, 100, 200, 500]


def quotes(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "quote_log", columns)


def rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint validity segments of every rule scope with the rule in force in each."""
    rules = read_table(spark, data_dir, "rate_rules")
    return effective_segments(
        rules,
        RULE_SCOPE,
        "valid_from",
        "valid_to",
        [("version", False), ("rule_id", True)],
        ["rule_id", "version", "amount", "pct"],
    )


def loaded_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule segments computed once per run and broadcast after a size check.

    A job joins them once per rule kind; checkpointing the small segment table (to the
    session's checkpoint folder) means the rule table is read and reduced once, not per join.
    """
    checkpoint_dir(spark)
    return maybe_broadcast(rule_segments(spark, data_dir).checkpoint(eager=True))


def surcharges_by_day(q: DataFrame, segs: DataFrame, kinds: list[str], day: str) -> DataFrame:
    """One row per day that occurs in ``q``, with the rule of each kind in force then.

    These rules hold for all quotes of a day, so they are worked out once per day; quotes then meet them on the day itself.
    """
    days = q.select(day).distinct()
    for kind in kinds:
        days = _lookup(days, segs, kind, {}, day, kind.lower())
    return days


def _year(day) -> F.Column:
    """The year of a day; all earlier and all later years count as the first and the last of ``YEARS``."""
    return F.when(F.col(day).isNotNull() if isinstance(day, str) else day.isNotNull(), F.least(F.greatest(F.year(day), F.lit(YEARS[0])), F.lit(YEARS[1])))


def _lookup(q: DataFrame, segs: DataFrame, kind: str, on: dict, day: str, prefix: str) -> DataFrame:
    """Left-join the rule of ``kind`` in force on ``day`` whose scope matches ``on``.

    Both sides are cut into calendar years, which gives the join an equality key whatever ``on`` holds; a segment counts for
    every year that it touches.
    """
    years = F.sequence(_year("seg_from"), F.coalesce(_year(F.date_sub("seg_to", 1)), F.lit(YEARS[1])))
    s = segs.where(F.col("kind") == kind).select(
        F.explode(years).alias(f"{prefix}_year"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in ["origin", "dest", "container_type", "port", "tier"]],
        F.col("seg_from").alias(f"{prefix}_from"),
        F.col("seg_to").alias(f"{prefix}_to"),
        F.col("rule_id").alias(f"{prefix}_rule_id"),
        F.col("version").alias(f"{prefix}_version"),
        F.col("amount").alias(f"{prefix}_amount"),
        F.col("pct").alias(f"{prefix}_pct"),
    )
    cond = (_year(day) == F.col(f"{prefix}_year")) & in_segment(F.col(day), F.col(f"{prefix}_from"), F.col(f"{prefix}_to"))
    for scope_col, quote_col in on.items():
        cond = cond & (F.col(f"{prefix}_{scope_col}") == quote_col)
    drop = [f"{prefix}_{c}" for c in ["origin", "dest", "container_type", "port", "tier"]] + [
        f"{prefix}_from",
        f"{prefix}_to",
        f"{prefix}_year",
    ]
    return q.join(s, cond, "left").drop(*drop)


def base_rule_in_force(q: DataFrame, segs: DataFrame, day: str, prefix: str = "base") -> DataFrame:
    return _lookup(
        q,
        segs,
        "BASE",
        {"origin": F.col("origin"), "dest": F.col("dest"), "container_type": F.col("container_type")},
        day,
        prefix,
    )


def rule_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote request joined to the BASE rule in force for its lane, type and sailing date."""
    segs = maybe_broadcast(rule_segments(spark, data_dir))
    q = quotes(spark, data_dir, ["quote_id", "origin", "dest", "container_type", "sailing_date"])
    return base_rule_in_force(q, segs, "sailing_date").select(
        "quote_id",
        F.col("base_rule_id").alias("rule_id"),
        F.col("base_version").alias("version"),
        F.col("base_amount").alias("base"),
    )


def _cents(x):
    return F.round(x, 2).cast("decimal(18,2)")


def price_quotes(q: DataFrame, segs: DataFrame) -> DataFrame:
    """Base rate plus surcharges less the tier discount, with a breakdown in fixed order.

    Lines: BASE amount; BAF and CAF as a fraction of base; PSS amount; PORT amount for the
    origin and for the destination port; HAZ amount for hazmat cargo; DISCOUNT as minus a
    fraction of base for the customer's tier.  Each line is rounded half-up to cents; absent
    rules add no line.  Without a base rate (no rule, or a rule without an amount) the quote
    has no total and an empty breakdown.
    """
    d = base_rule_in_force(q, segs, "sailing_date", "base")
    d = d.join(surcharges_by_day(q, segs, ["BAF", "CAF", "PSS", "HAZ"], "sailing_date"), "sailing_date", "left")
    d = _lookup(d, segs, "PORT", {"port": F.col("origin")}, "sailing_date", "porto")
    d = _lookup(d, segs, "PORT", {"port": F.col("dest")}, "sailing_date", "portd")
    d = _lookup(d, segs, "DISCOUNT", {"tier": F.col("customer_tier")}, "sailing_date", "disc")
    base = F.col("base_amount")

    def line(code, amount, present):
        return F.when(present, F.struct(F.lit(code).alias("code"), _cents(amount).alias("amount")))

    lines = F.array(
        line("BASE", base, F.col("base_rule_id").isNotNull()),
        line("BAF", F.col("baf_pct") * base, F.col("baf_rule_id").isNotNull()),
        line("CAF", F.col("caf_pct") * base, F.col("caf_rule_id").isNotNull()),
        line("PSS", F.col("pss_amount"), F.col("pss_rule_id").isNotNull()),
        line("PORT", F.col("porto_amount"), F.col("porto_rule_id").isNotNull()),
        line("PORT", F.col("portd_amount"), F.col("portd_rule_id").isNotNull()),
        line("HAZ", F.col("haz_amount"), F.col("haz_rule_id").isNotNull() & F.coalesce(F.col("hazmat"), F.lit(False))),
        line("DISCOUNT", -(F.col("disc_pct") * base), F.col("disc_rule_id").isNotNull()),
    )
    # a base rule in force without an amount prices nothing; its version is still reported
    has_base = F.col("base_rule_id").isNotNull() & F.col("base_amount").isNotNull()
    breakdown = F.when(has_base, F.filter(lines, lambda x: x.isNotNull())).otherwise(
        F.array().cast("array<struct<code:string,amount:decimal(18,2)>>")
    )
    d = d.withColumn("breakdown", breakdown)
    total = F.when(
        has_base,
        F.aggregate("breakdown", F.lit(0).cast("decimal(18,2)"), lambda acc, x: (acc + x["amount"]).cast("decimal(18,2)")),
    )
    return d.select(
        "quote_id",
        total.cast("decimal(18,2)").alias("total_usd"),
        "breakdown",
        F.col("base_version").alias("rule_version"),
        F.timestamp_micros(F.unix_micros("requested_at") + F.lit(int(QUOTE_TTL.total_seconds() * 1_000_000))).alias(
            "valid_until"
        ),
    )


def freight_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote request priced from the versioned rules in force on its sailing date."""
    segs = loaded_segments(spark, data_dir)
    q = quotes(
        spark,
        data_dir,
        ["quote_id", "customer_tier", "origin", "dest", "container_type", "hazmat", "sailing_date", "requested_at"],
    )
    return price_quotes(q, segs)


def quote_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes that led to a booking classed VALID, EXPIRED or RATE_CHANGED at booking time."""
    segs = loaded_segments(spark, data_dir)
    q = quotes(spark, data_dir, ["quote_id", "booking_id", "origin", "dest", "container_type", "requested_at", "valid_until"])
    b = read_table(spark, data_dir, "bookings", ["booking_id", "created_at"])
    d = q.where(F.col("booking_id").isNotNull()).join(b, "booking_id")
    d = d.withColumn("quoted_day", F.to_date("requested_at")).withColumn("booked_day", F.to_date("created_at"))
    d = base_rule_in_force(d, segs, "quoted_day", "then")
    d = base_rule_in_force(d, segs, "booked_day", "now")
    expired = F.col("valid_until").isNull() | (F.col("created_at") > F.col("valid_until"))
    changed = ~F.col("then_rule_id").eqNullSafe(F.col("now_rule_id"))
    outcome = F.when(expired, "EXPIRED").when(changed, "RATE_CHANGED").otherwise("VALID")
    return d.select("quote_id", "booking_id", outcome.alias("outcome"))


def quote_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking's latest usable quote on its lane at booking time, null once expired.

    Quotes and bookings are merged into one timeline per (customer, origin, dest); a running
    maximum of (requested_at, quote_id) gives every booking the newest earlier quote.  At an
    equal time the quote comes first, so a quote requested at the booking instant counts.
    """
    q = quotes(spark, data_dir, ["quote_id", "customer_id", "origin", "dest", "requested_at", "valid_until", "total_usd", "status"])
    q = q.where(F.col("status").isin("OK", "FALLBACK")).select(
        "customer_id",
        "origin",
        "dest",
        F.col("requested_at").alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("booking_id"),
        F.struct("requested_at", "quote_id", "valid_until", "total_usd").alias("entry"),
    )
    b = read_table(spark, data_dir, "bookings", ["booking_id", "customer_id", "origin", "dest", "created_at"]).select(
        "customer_id",
        "origin",
        "dest",
        F.col("created_at").alias("t"),
        F.lit(1).alias("kind"),
        "booking_id",
        F.lit(None).cast(q.schema["entry"].dataType).alias("entry"),
    )
    keys = ["customer_id", "origin", "dest"]
    d = prefix_max(
        q.unionByName(b), keys, [F.col("t"), F.col("kind"), F.col("booking_id")], F.to_date("t"), F.col("entry"), "latest"
    )
    live = F.col("latest").isNotNull() & ~F.coalesce(F.col("latest.valid_until") < F.col("t"), F.lit(False))
    return d.where(F.col("kind") == 1).select(
        "booking_id",
        F.when(live, F.col("latest.quote_id")).alias("quote_id"),
        F.when(live, F.col("latest.total_usd")).alias("total_usd"),
    )


def quote_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed quote replaced by the customer's last good quote on the same lane and type."""
    q = quotes(
        spark, data_dir, ["quote_id", "customer_id", "origin", "dest", "container_type", "requested_at", "status", "total_usd"]
    ).where(F.col("status").isin("OK", "ERROR"))
    good = F.when(F.col("status") == "OK", F.struct("requested_at", "quote_id", "total_usd"))
    # at an equal time the failed quote sorts first, so only strictly earlier good quotes count
    kind = F.when(F.col("status") == "ERROR", 0).otherwise(1)
    keys = ["customer_id", "origin", "dest", "container_type"]
    d = prefix_max(
        q.withColumn("_k", kind),
        keys,
        [F.col("requested_at"), F.col("_k"), F.col("quote_id")],
        F.to_date("requested_at"),
        good,
        "last_good",
    )
    return d.where(F.col("status") == "ERROR").select(
        "quote_id",
        F.col("last_good.quote_id").alias("fallback_quote_id"),
        F.col("last_good.total_usd").alias("total_usd"),
        F.col("last_good").isNotNull().alias("warning"),
    )


POPULAR_LANES_DAY = dt.date(2026, 1, 1)


def popular_lane_rates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Base rates in force on 2026-01-01 for every container type of the k busiest lanes."""
    q = quotes(spark, data_dir, ["origin", "dest"])
    lanes = (
        q.groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("quotes"))
        .orderBy(F.col("quotes").desc(), F.col("origin").asc(), F.col("dest").asc())
        .limit(k)
    )
    segs = rule_segments(spark, data_dir).where(
        (F.col("kind") == "BASE") & in_segment(F.lit(POPULAR_LANES_DAY), F.col("seg_from"), F.col("seg_to"))
    )
    return lanes.join(segs, ["origin", "dest"]).select(
        "origin", "dest", "container_type", "quotes", "rule_id", F.col("amount").alias("base")
    )


def lane_quote_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote volume, cache hit rate and error rate per lane from the quote audit log."""
    q = quotes(spark, data_dir, ["origin", "dest", "status", "cache_hit"])
    agg = q.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.count_if(F.col("cache_hit")).alias("_hits"),
        F.count("cache_hit").alias("_known"),
    )
    return agg.select(
        "origin",
        "dest",
        "quotes",
        "errors",
        F.try_divide(F.col("_hits").cast("double"), F.col("_known")).alias("hit_rate"),
        (F.col("errors") / F.col("quotes")).alias("error_rate"),
    )


def quote_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50/p95/p99 and a fixed-bucket histogram of quote latency per status.

    ``percentile`` keeps one count per distinct value; latencies are whole milliseconds, so
    its buffer is bounded by the latency range, not by the number of quotes.
    """
    q = quotes(spark, data_dir, ["status", "latency_ms"])
    lat = F.col("latency_ms")
    buckets = []
    lower = None
    for edge in LATENCY_EDGES_MS:
        cond = lat < edge if lower is None else (lat >= lower) & (lat < edge)
        buckets.append(F.count_if(cond))
        lower = edge
    buckets.append(F.count_if(lat >= lower))
    return q.groupBy("status").agg(
        F.percentile(lat, 0.5).alias("p50"),
        F.percentile(lat, 0.95).alias("p95"),
        F.percentile(lat, 0.99).alias("p99"),
        F.array(*buckets).alias("histogram"),
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p95 and p99 of quote latency per lane (rank error about 1/accuracy)."""
    q = quotes(spark, data_dir, ["origin", "dest", "latency_ms"]).where(F.col("latency_ms").isNotNull())
    agg = q.groupBy("origin", "dest").agg(
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p")
    )
    return agg.select(
        "origin", "dest", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99")
    )


def quote_rank_in_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful quotes ranked by total within lane and container type, gaps after ties."""
    q = quotes(spark, data_dir, ["quote_id", "origin", "dest", "container_type", "total_usd", "status"]).where(
        (F.col("status") == "OK") & F.col("total_usd").isNotNull()
    )
    ranked = rank_in_group(
        q.select("quote_id", "origin", "dest", "container_type", "total_usd"),
        ["origin", "dest", "container_type"],
        "total_usd",
        "quote_id",
    )
    return ranked.select("quote_id", "origin", "dest", "container_type", "total_usd", "rnk")


def _port(c: str) -> F.Column:
    return F.upper(F.trim(F.col(c)))


def sailings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures known from bookings: lane (port codes normalised) and departure time."""
    b = read_table(spark, data_dir, "bookings", ["origin", "dest", "etd"])
    return b.groupBy(_port("origin").alias("origin"), _port("dest").alias("dest"), F.col("etd")).agg(
        F.count(F.lit(1)).alias("booked")
    )


def sailing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every quote request, the sailings on its lane departing on the requested date.

    Many searches are answered by one equi-join on (origin, dest, date), not by one scan per
    request.
    """
    s = sailings(spark, data_dir).withColumn("sailing_date", F.to_date("etd"))
    q = quotes(spark, data_dir, ["quote_id", "origin", "dest", "sailing_date"]).select(
        "quote_id",
        F.upper(F.trim(F.col("origin"))).alias("origin"),
        F.upper(F.trim(F.col("dest"))).alias("dest"),
        "sailing_date",
    )
    return q.join(s, ["origin", "dest", "sailing_date"]).select(
        "quote_id", "origin", "dest", "sailing_date", "etd", "booked"
    )


# --- reference SQL (DuckDB) over the landed tables, used to test the jobs above -------------

RULE_IN_FORCE_SQL = """
SELECT q.quote_id, r.rule_id, r.version, r.amount AS base
FROM quote_log q LEFT JOIN (
  SELECT q2.quote_id, r2.rule_id, r2.version, r2.amount
  FROM quote_log q2 JOIN rate_rules r2
    ON r2.kind = 'BASE' AND r2.origin = q2.origin AND r2.dest = q2.dest AND r2.container_type = q2.container_type
   AND r2.valid_from <= q2.sailing_date AND (r2.valid_to IS NULL OR q2.sailing_date < r2.valid_to)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY q2.quote_id ORDER BY r2.version DESC, r2.rule_id) = 1
) r ON q.quote_id = r.quote_id
"""

QUOTE_FALLBACK_SQL = """
SELECT e.quote_id, g.quote_id AS fallback_quote_id, g.total_usd, g.quote_id IS NOT NULL AS warning
FROM quote_log e LEFT JOIN LATERAL (
  SELECT quote_id, total_usd FROM quote_log o
  WHERE o.status = 'OK' AND o.customer_id = e.customer_id AND o.origin = e.origin AND o.dest = e.dest
    AND o.container_type = e.container_type AND o.requested_at < e.requested_at
  ORDER BY o.requested_at DESC, o.quote_id DESC LIMIT 1
) g ON true
WHERE e.status = 'ERROR'
"""

QUOTE_AT_BOOKING_SQL = """
SELECT b.booking_id,
       CASE WHEN q.valid_until IS NULL OR q.valid_until >= b.created_at THEN q.quote_id END AS quote_id,
       CASE WHEN q.valid_until IS NULL OR q.valid_until >= b.created_at THEN q.total_usd END AS total_usd
FROM bookings b LEFT JOIN LATERAL (
  SELECT quote_id, total_usd, valid_until FROM quote_log o
  WHERE o.status IN ('OK', 'FALLBACK') AND o.customer_id = b.customer_id AND o.origin = b.origin
    AND o.dest = b.dest AND o.requested_at <= b.created_at
  ORDER BY o.requested_at DESC, o.quote_id DESC LIMIT 1
) q ON true
"""

POPULAR_LANE_RATES_SQL = """
WITH lanes AS (
  SELECT origin, dest, COUNT(*) AS quotes FROM quote_log GROUP BY origin, dest
  ORDER BY quotes DESC, origin, dest LIMIT 10
)
SELECT l.origin, l.dest, r.container_type, l.quotes, r.rule_id, r.amount AS base
FROM lanes l JOIN rate_rules r ON r.kind = 'BASE' AND r.origin = l.origin AND r.dest = l.dest
 AND r.valid_from <= DATE '2026-01-01' AND (r.valid_to IS NULL OR DATE '2026-01-01' < r.valid_to)
QUALIFY ROW_NUMBER() OVER (PARTITION BY l.origin, l.dest, r.container_type ORDER BY r.version DESC, r.rule_id) = 1
"""

LANE_QUOTE_METRICS_SQL = """
SELECT origin, dest, COUNT(*) AS quotes, COUNT(*) FILTER (WHERE status = 'ERROR') AS errors,
       CASE WHEN COUNT(cache_hit) > 0 THEN (COUNT(*) FILTER (WHERE cache_hit)) / COUNT(cache_hit) END AS hit_rate,
       (COUNT(*) FILTER (WHERE status = 'ERROR')) / COUNT(*) AS error_rate
FROM quote_log GROUP BY origin, dest
"""

QUOTE_LATENCY_PROFILE_SQL = """
SELECT status,
  quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95, quantile_cont(latency_ms, 0.99) AS p99,
  [COUNT(*) FILTER (WHERE latency_ms < 10),
   COUNT(*) FILTER (WHERE latency_ms >= 10 AND latency_ms < 20),
   COUNT(*) FILTER (WHERE latency_ms >= 20 AND latency_ms < 50),
   COUNT(*) FILTER (WHERE latency_ms >= 50 AND latency_ms < 100),
   COUNT(*) FILTER (WHERE latency_ms >= 100 AND latency_ms < 200),
   COUNT(*) FILTER (WHERE latency_ms >= 200 AND latency_ms < 500),
   COUNT(*) FILTER (WHERE latency_ms >= 500)] AS histogram
FROM quote_log GROUP BY status
"""

QUOTE_RANK_IN_LANE_SQL = """
SELECT quote_id, origin, dest, container_type, total_usd,
       CAST(RANK() OVER (PARTITION BY origin, dest, container_type ORDER BY total_usd) AS INTEGER) AS rnk
FROM quote_log WHERE status = 'OK' AND total_usd IS NOT NULL
"""

_BASE_ON = """
  SELECT r.rule_id FROM rate_rules r
  WHERE r.kind = 'BASE' AND r.origin = q.origin AND r.dest = q.dest AND r.container_type = q.container_type
    AND r.valid_from <= {day} AND (r.valid_to IS NULL OR {day} < r.valid_to)
  ORDER BY r.version DESC, r.rule_id LIMIT 1"""

QUOTE_REVALIDATION_SQL = f"""
SELECT q.quote_id, q.booking_id,
  CASE WHEN q.valid_until IS NULL OR b.created_at > q.valid_until THEN 'EXPIRED'
       WHEN ({_BASE_ON.format(day="CAST(q.requested_at AT TIME ZONE 'UTC' AS DATE)")}) IS DISTINCT FROM
            ({_BASE_ON.format(day="CAST(b.created_at AT TIME ZONE 'UTC' AS DATE)")}) THEN 'RATE_CHANGED'
       ELSE 'VALID' END AS outcome
FROM quote_log q JOIN bookings b ON q.booking_id = b.booking_id
"""

SAILING_SEARCH_SQL = """
WITH s AS (
  SELECT upper(trim(origin)) AS origin, upper(trim(dest)) AS dest, etd, COUNT(*) AS booked
  FROM bookings GROUP BY upper(trim(origin)), upper(trim(dest)), etd
)
SELECT q.quote_id, s.origin, s.dest, q.sailing_date, s.etd AT TIME ZONE 'UTC' AS etd, s.booked
FROM quote_log q JOIN s ON upper(trim(q.origin)) = s.origin AND upper(trim(q.dest)) = s.dest
 AND q.sailing_date = CAST(s.etd AT TIME ZONE 'UTC' AS DATE)
"""


def append_issued_quotes(spark: SparkSession, data_dir: str, audit_path: str) -> None:
    """Append priced quotes to the quote audit table, partitioned by request day, once each."""
    from quayside.sources.sinks import append_new

    priced = freight_quote(spark, data_dir)
    days = quotes(spark, data_dir, ["quote_id", "requested_at"]).select(
        "quote_id", F.to_date("requested_at").alias("day")
    )
    append_new(priced.join(days, "quote_id"), audit_path, ["day", "quote_id"], ["day"])
