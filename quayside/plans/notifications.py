"""Notification routing, rendering, retries and delivery metrics.

Requests arrive with redeliveries (same notification_id), channel lists in mixed case with
repeats and unknown channels, and parameters that may carry HTML.  Routing fans a request
out to one row per channel and decides SEND, OPTED_OUT, QUIET or INVALID from the user's
preferences; rendering picks a template and fills ``{{placeholders}}`` with escaped values,
all with built-in expressions.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.asof import maybe_broadcast
from quayside.sources.tables import read_table

CHANNELS = ["EMAIL", "SMS", "PUSH", "WS"]
DEFAULT_LOCALE = "en-GB"
# Waits before retry n (1-based) of a transiently failed delivery, in seconds.
RETRY_WAITS_S = [1, 5, 30, 300, 3600]
# HTML escapes applied to parameter values, in the order they are applied.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each notification request once (redeliveries are identical rows)."""
    return read_table(spark, data_dir, "notifications").dropDuplicates(["notification_id"])


def known_zones(spark: SparkSession) -> DataFrame:
    """The IANA zone names this runtime knows: a bounded table of a few hundred rows."""
    names = sorted(zoneinfo.available_timezones())
    return spark.createDataFrame([(n,) for n in names], "zone string")


def local_seconds(ts, zone) -> F.Column:
    """Seconds after local midnight of ``ts`` in ``zone``."""
    local = F.from_utc_timestamp(ts, zone)
    return F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)


def route(requests: DataFrame, prefs: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per distinct requested channel with its routing decision."""
    channels = F.array_distinct(F.transform("channels", lambda c: F.upper(F.trim(c))))
    fanned = requests.select(
        "notification_id", "user_id", "created_at", "template_id", "params", F.explode(channels).alias("channel")
    )
    p = prefs.select(
        "user_id", "email", "sms", "push", "quiet_from", "quiet_to", "locale", F.col("timezone").alias("zone_name")
    )
    z = F.broadcast(zones.withColumnRenamed("zone", "zone_name").withColumn("zone_ok", F.lit(True)))
    d = fanned.join(p, "user_id", "left").join(z, "zone_name", "left")
    zone = F.when(F.col("zone_ok"), F.col("zone_name")).otherwise(F.lit("UTC"))
    s = local_seconds(F.col("created_at"), zone)
    qf, qt = F.col("quiet_from"), F.col("quiet_to")
    quiet = (
        qf.isNotNull()
        & qt.isNotNull()
        & (qf != qt)
        & F.when(qf < qt, (s >= qf) & (s < qt)).otherwise((s >= qf) | (s < qt))
    )
    flag = (
        F.when(F.col("channel") == "EMAIL", F.col("email"))
        .when(F.col("channel") == "SMS", F.col("sms"))
        .when(F.col("channel") == "PUSH", F.col("push"))
    )
    decision = (
        F.when(~F.col("channel").isin(CHANNELS), "INVALID")
        .when(F.coalesce(flag == F.lit(False), F.lit(False)), "OPTED_OUT")
        .when(F.coalesce(quiet, F.lit(False)), "QUIET")
        .otherwise("SEND")
    )
    return d.select(
        "notification_id", "user_id", "channel", decision.alias("decision"), "template_id", "params", "locale", "created_at"
    )


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    prefs = read_table(spark, data_dir, "user_prefs")
    return route(notifications(spark, data_dir), prefs, known_zones(spark))


def notification_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request fanned out to its channels with SEND, OPTED_OUT, QUIET or INVALID."""
    return _routed(spark, data_dir).select("notification_id", "user_id", "channel", "decision")


def normalize_locale(loc) -> F.Column:
    """'en_gb' or 'DE-de' to 'en-GB' / 'de-DE'; null becomes the default locale."""
    parts = F.split(F.regexp_replace(loc, "_", "-"), "-", 2)
    norm = F.when(
        F.size(parts) == 2, F.concat(F.lower(parts[0]), F.lit("-"), F.upper(parts[1]))
    ).otherwise(F.lower(parts[0]))
    return F.coalesce(norm, F.lit(DEFAULT_LOCALE))


def escape_html(text) -> F.Column:
    out = text
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def fill_placeholders(template, params) -> F.Column:
    """Replace every ``{{ name }}`` in ``template`` by the escaped ``params[name]`` or ''."""
    pieces = F.split(template, r"\{\{")

    def piece(p, i):
        name = F.regexp_extract(p, r"^\s*([^{}\s]+)\s*\}\}", 1)
        rest = F.regexp_replace(p, r"^\s*[^{}\s]+\s*\}\}", "")
        value = F.coalesce(escape_html(F.try_element_at(params, name)), F.lit(""))
        filled = F.when(name != "", F.concat(value, rest)).otherwise(F.concat(F.lit("{{"), p))
        return F.when(i == 0, p).otherwise(filled)

    return F.when(template.isNull(), F.lit(None)).otherwise(
        F.array_join(F.transform(pieces, piece), "")
    )


def render_routed(routed: DataFrame, templates: DataFrame) -> DataFrame:
    """Every routed row with its decision, and template choice and texts for SEND rows.

    Active templates with the request's template_id and channel are looked up in the user's
    locale, else in en-GB; the highest version wins, and its B variant is used for odd
    notification ids when it exists, otherwise A.  No such row gives NO_TEMPLATE.
    """
    send = routed.withColumn("want_locale", normalize_locale(F.col("locale")))
    t = templates.where(F.col("active")).select(
        "template_id", "channel", F.col("locale").alias("t_locale"), "version", "variant", "subject", "body"
    )
    t = maybe_broadcast(t.dropDuplicates(["template_id", "channel", "t_locale", "version", "variant"]))
    # per (template, channel, locale): highest active version and whether A / B exist there
    tops = t.groupBy("template_id", "channel", "t_locale").agg(F.max("version").alias("top"))
    cands = t.join(tops, ["template_id", "channel", "t_locale"]).where(F.col("version") == F.col("top"))
    has_own = cands.select("template_id", "channel", F.col("t_locale").alias("want_locale")).distinct().withColumn(
        "_own", F.lit(True)
    )
    d = send.join(has_own, ["template_id", "channel", "want_locale"], "left")
    d = d.withColumn("use_locale", F.when(F.col("_own"), F.col("want_locale")).otherwise(F.lit(DEFAULT_LOCALE)))
    odd = (F.col("notification_id") % 2) == 1
    variants = cands.groupBy("template_id", "channel", "t_locale").agg(
        F.max(F.when(F.col("variant") == "A", F.struct("version", "subject", "body"))).alias("a"),
        F.max(F.when(F.col("variant") == "B", F.struct("version", "subject", "body"))).alias("b"),
    ).withColumnRenamed("t_locale", "use_locale")
    d = d.join(variants, ["template_id", "channel", "use_locale"], "left")
    use_b = odd & F.col("b").isNotNull()
    chosen = F.when(use_b, F.col("b")).otherwise(F.col("a"))
    variant = F.when(chosen.isNull(), F.lit(None)).when(use_b, F.lit("B")).otherwise(F.lit("A"))
    rendered = chosen.isNotNull() & (F.col("decision") == "SEND")
    return d.select(
        "notification_id",
        "channel",
        "decision",
        F.when(rendered, "RENDERED").otherwise("NO_TEMPLATE").alias("status"),
        F.when(rendered, F.col("use_locale")).otherwise(F.col("want_locale")).alias("locale"),
        F.when(rendered, chosen["version"]).alias("version"),
        F.when(rendered, variant).alias("variant"),
        F.when(rendered, fill_placeholders(chosen["subject"], F.col("params"))).alias("subject"),
        F.when(rendered, fill_placeholders(chosen["body"], F.col("params"))).alias("body"),
    )


def render(routed: DataFrame, templates: DataFrame) -> DataFrame:
    """Template choice and filled texts for each SEND row."""
    return render_routed(routed, templates).where(F.col("decision") == "SEND").drop("decision")


def notification_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template choice and escaped placeholder filling for every SEND decision."""
    return render(_routed(spark, data_dir), read_table(spark, data_dir, "templates"))


def dispatch(rendered: DataFrame) -> DataFrame:
    """QUEUED, DEFERRED or SKIPPED per (notification, channel) with the texts to send.

    ``rendered`` is :func:`render_routed` output: every routed row, rendered where it is SEND.
    """
    d = rendered.withColumnRenamed("status", "r_status")
    queued = (F.col("decision") == "SEND") & (F.col("r_status") == "RENDERED")
    state = F.when(queued, "QUEUED").when(F.col("decision") == "QUIET", "DEFERRED").otherwise("SKIPPED")
    reason = F.when((F.col("decision") == "SEND") & (F.col("r_status") == "NO_TEMPLATE"), "NO_TEMPLATE").otherwise(
        F.col("decision")
    )
    return d.select(
        "notification_id",
        "channel",
        state.alias("state"),
        reason.alias("reason"),
        F.when(queued, F.col("subject")).alias("subject"),
        F.when(queued, F.col("body")).alias("body"),
    )


def notification_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every routed channel message queued, deferred for quiet hours, or skipped with a reason."""
    return dispatch(render_routed(_routed(spark, data_dir), read_table(spark, data_dir, "templates")))


# --- delivery attempts ---------------------------------------------------------------------


def attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery attempts, duplicated rows once."""
    return read_table(spark, data_dir, "delivery_attempts").dropDuplicates(["attempt_id"])


def retry_outcomes(att: DataFrame, waits_s: list[int] = RETRY_WAITS_S) -> DataFrame:
    """Latest attempt per (notification, channel) and the retry or dead-letter decision."""
    latest = att.groupBy("notification_id", "channel").agg(
        F.max(F.struct("attempt_no", "ts", "attempt_id", "status")).alias("l")
    )
    n = F.col("l.attempt_no")
    status = F.col("l.status")
    waits = F.array(*[F.lit(w) for w in waits_s])
    outcome = (
        F.when(status == "SUCCESS", F.lit(None))
        .when(status == "PERMANENT_FAILURE", "DEAD")
        .when((status == "TRANSIENT_FAILURE") & (n >= 1) & (n <= len(waits_s)), "RETRY")
        .when(status == "TRANSIENT_FAILURE", "DEAD")
    )
    due = F.when(
        outcome == "RETRY",
        F.timestamp_micros(F.unix_micros(F.col("l.ts")) + F.try_element_at(waits, n).cast("long") * 1_000_000),
    )
    return latest.select(
        "notification_id", "channel", n.alias("attempts"), outcome.alias("outcome"), due.alias("next_due")
    ).where(F.col("outcome").isNotNull())


def notification_retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next retry time of each failed delivery on the 1 s/5 s/30 s/5 min/1 h schedule, or DEAD."""
    return retry_outcomes(attempts(spark, data_dir))


def notification_attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each notification with its delivery attempts nested (empty when there are none)."""
    n = notifications(spark, data_dir).select("notification_id", "user_id")
    a = attempts(spark, data_dir).groupBy("notification_id").agg(
        F.sort_array(F.collect_list(F.struct("ts", "channel", "attempt_no", "status"))).alias("_a")
    )
    nested = F.transform(
        F.col("_a"),
        lambda x: F.struct(
            x["attempt_no"].alias("attempt_no"), x["channel"].alias("channel"), x["status"].alias("status"), x["ts"].alias("ts")
        ),
    )
    empty = F.array().cast("array<struct<attempt_no:int,channel:string,status:string,ts:timestamp>>")
    return n.join(a, "notification_id", "left").select(
        "notification_id", "user_id", F.coalesce(nested, empty).alias("attempts")
    )


def channel_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: attempts, notifications, success rate, p95 latency, retries, dead rate.

    ``percentile`` keeps one count per distinct latency (whole milliseconds), so its buffer is
    bounded by the latency range.
    """
    att = attempts(spark, data_dir)
    per_note = att.groupBy("channel", "notification_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("attempt_no") > 1).alias("retries"),
        F.max(F.col("status") == "SUCCESS").alias("ok"),
    )
    dead = retry_outcomes(att).where(F.col("outcome") == "DEAD").select(
        "channel", "notification_id", F.lit(True).alias("dead")
    )
    per_note = per_note.join(dead, ["channel", "notification_id"], "left")
    counts = per_note.groupBy("channel").agg(
        F.sum("n").alias("attempts"),
        F.count(F.lit(1)).alias("notifications"),
        F.count_if(F.col("ok")).alias("_ok"),
        F.sum("retries").alias("retries"),
        F.count_if(F.col("dead")).alias("_dead"),
    )
    lat = att.groupBy("channel").agg(F.percentile("latency_ms", 0.95).alias("p95_latency_ms"))
    return counts.join(lat, "channel").select(
        "channel",
        "attempts",
        "notifications",
        (F.col("_ok") / F.col("notifications")).alias("success_rate"),
        "p95_latency_ms",
        F.col("retries").cast("long").alias("retries"),
        (F.col("_dead") / F.col("notifications")).alias("dead_rate"),
    )


# --- reference SQL (DuckDB) over the landed tables, used to test the jobs above -------------

_ATTEMPTS_CTE = """
att AS (SELECT * FROM delivery_attempts QUALIFY ROW_NUMBER() OVER (PARTITION BY attempt_id ORDER BY ts) = 1),
latest AS (
  SELECT * FROM att
  QUALIFY ROW_NUMBER() OVER (PARTITION BY notification_id, channel ORDER BY attempt_no DESC, ts DESC, attempt_id DESC) = 1
),
outcomes AS (
  SELECT notification_id, channel, attempt_no AS attempts,
    CASE WHEN status = 'PERMANENT_FAILURE' THEN 'DEAD'
         WHEN status = 'TRANSIENT_FAILURE' AND attempt_no BETWEEN 1 AND 5 THEN 'RETRY'
         WHEN status = 'TRANSIENT_FAILURE' THEN 'DEAD' END AS outcome,
    CASE WHEN status = 'TRANSIENT_FAILURE' AND attempt_no BETWEEN 1 AND 5
         THEN ts AT TIME ZONE 'UTC' + to_seconds([1, 5, 30, 300, 3600][attempt_no]) END AS next_due
  FROM latest WHERE status <> 'SUCCESS'
)"""

NOTIFICATION_RETRY_SCHEDULE_SQL = f"""
WITH {_ATTEMPTS_CTE}
SELECT notification_id, channel, attempts, outcome, next_due FROM outcomes
"""

NOTIFICATION_ATTEMPT_HISTORY_SQL = """
WITH att AS (SELECT * FROM delivery_attempts QUALIFY ROW_NUMBER() OVER (PARTITION BY attempt_id ORDER BY ts) = 1),
n AS (SELECT DISTINCT notification_id, user_id FROM notifications),
nested AS (
  SELECT notification_id,
         list({'attempt_no': attempt_no, 'channel': channel, 'status': status, 'ts': ts AT TIME ZONE 'UTC'}
              ORDER BY ts, channel, attempt_no) AS attempts
  FROM att GROUP BY notification_id
)
SELECT n.notification_id, n.user_id, COALESCE(nested.attempts, []) AS attempts
FROM n LEFT JOIN nested ON n.notification_id = nested.notification_id
"""

CHANNEL_DELIVERY_METRICS_SQL = f"""
WITH {_ATTEMPTS_CTE}, per AS (
  SELECT channel, COUNT(*) AS attempts, COUNT(DISTINCT notification_id) AS notifications,
         COUNT(DISTINCT notification_id) FILTER (WHERE status = 'SUCCESS') AS ok,
         quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
         COUNT(*) FILTER (WHERE attempt_no > 1) AS retries
  FROM att GROUP BY channel
), dead AS (
  SELECT channel, COUNT(*) AS d FROM outcomes WHERE outcome = 'DEAD' GROUP BY channel
)
SELECT per.channel, per.attempts, per.notifications, per.ok / per.notifications AS success_rate,
       per.p95_latency_ms, per.retries, COALESCE(dead.d, 0) / per.notifications AS dead_rate
FROM per LEFT JOIN dead ON per.channel = dead.channel
"""


# --- stored outputs -------------------------------------------------------------------------


def store_routing(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """SEND rows into one queue folder per channel; QUIET rows kept in a deferred folder."""
    from quayside.sources.sinks import append_new

    routed = notification_routing(spark, data_dir)
    append_new(routed.where(F.col("decision") == "SEND"), f"{out_dir}/queue", ["notification_id", "channel"], ["channel"])
    append_new(routed.where(F.col("decision") == "QUIET"), f"{out_dir}/deferred", ["notification_id", "channel"])


def store_dead_letters(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Deliveries that ran out of retries, appended once to the dead-letter folder."""
    from quayside.sources.sinks import append_new

    dead = notification_retry_schedule(spark, data_dir).where(F.col("outcome") == "DEAD")
    append_new(dead, out_path, ["notification_id", "channel"])

NOTIFICATION_ROUTING_SQL = """
WITH requests AS (
  SELECT * FROM notifications QUALIFY ROW_NUMBER() OVER (PARTITION BY notification_id ORDER BY created_at) = 1
), fanned AS (
  SELECT DISTINCT r.notification_id, r.user_id, r.created_at, upper(trim(c)) AS channel
  FROM requests r, UNNEST(r.channels) AS t(c)
), zones AS (SELECT name FROM pg_timezone_names()
), local AS (
  SELECT f.*, p.email, p.sms, p.push, p.quiet_from, p.quiet_to,
         timezone(COALESCE(z.name, 'UTC'), f.created_at) AS lt
  FROM fanned f
  LEFT JOIN user_prefs p ON p.user_id = f.user_id
  LEFT JOIN zones z ON z.name = p.timezone
), timed AS (
  SELECT *, hour(lt) * 3600 + minute(lt) * 60 + second(lt) AS secs FROM local
)
SELECT notification_id, user_id, channel,
  CASE
    WHEN channel NOT IN ('EMAIL', 'SMS', 'PUSH', 'WS') THEN 'INVALID'
    WHEN (channel = 'EMAIL' AND email = false) OR (channel = 'SMS' AND sms = false)
      OR (channel = 'PUSH' AND push = false) THEN 'OPTED_OUT'
    WHEN quiet_from IS NOT NULL AND quiet_to IS NOT NULL AND quiet_from <> quiet_to AND (
      CASE WHEN quiet_from < quiet_to THEN secs >= quiet_from AND secs < quiet_to
           ELSE secs >= quiet_from OR secs < quiet_to END) THEN 'QUIET'
    ELSE 'SEND'
  END AS decision
FROM timed
"""
