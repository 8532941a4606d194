"""Jobs without reference SQL checked against plain-Python versions on the odd tables."""

import datetime as dt
import html
import json
import math
import re
import zoneinfo
from decimal import Decimal

import pytest

from quayside.plans import bookings as bk
from quayside.plans import notifications as nt
from quayside.plans import pricing as pr
from quayside.plans import tracking as tr
from quayside.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _routing_brute(spark, data_dir):
    prefs = {r.user_id: r for r in read_table(spark, data_dir, "user_prefs").collect()}
    zones = zoneinfo.available_timezones()
    seen, out = set(), {}
    for n in read_table(spark, data_dir, "notifications").collect():
        if n.notification_id in seen:
            continue
        seen.add(n.notification_id)
        p = prefs.get(n.user_id)
        for ch in dict.fromkeys(c.strip().upper() for c in n.channels):
            if ch not in ("EMAIL", "SMS", "PUSH", "WS"):
                decision = "INVALID"
            elif p is not None and {"EMAIL": p.email, "SMS": p.sms, "PUSH": p.push}.get(ch) is False:
                decision = "OPTED_OUT"
            else:
                decision = "SEND"
                if p is not None and p.quiet_from is not None and p.quiet_to is not None and p.quiet_from != p.quiet_to:
                    zone = p.timezone if p.timezone in zones else "UTC"
                    local = n.created_at.replace(tzinfo=dt.timezone.utc).astimezone(zoneinfo.ZoneInfo(zone))
                    s = local.hour * 3600 + local.minute * 60 + local.second
                    if p.quiet_from < p.quiet_to:
                        quiet = p.quiet_from <= s < p.quiet_to
                    else:
                        quiet = s >= p.quiet_from or s < p.quiet_to
                    if quiet:
                        decision = "QUIET"
            out[(n.notification_id, ch)] = (n.user_id, decision, n)
    return out, prefs


def test_notification_routing(spark, odd):
    want, _ = _routing_brute(spark, odd)
    got = {(r.notification_id, r.channel): (r.user_id, r.decision) for r in nt.notification_routing(spark, odd).collect()}
    assert got == {k: v[:2] for k, v in want.items()}
    assert {d for _, d in got.values()} == {"SEND", "OPTED_OUT", "QUIET", "INVALID"}


def _locale(loc):
    if loc is None:
        return "en-GB"
    parts = loc.replace("_", "-").split("-", 1)
    return parts[0].lower() + ("-" + parts[1].upper() if len(parts) == 2 else "")


def _fill(text, params):
    if text is None:
        return None

    def sub(m):
        value = (params or {}).get(m.group(1))
        return html.escape(value, quote=True) if value is not None else ""

    return re.sub(r"\{\{\s*([^{}\s]+)\s*\}\}", sub, text)


def test_notification_render(spark, odd):
    routed, prefs = _routing_brute(spark, odd)
    templates = [t for t in read_table(spark, odd, "templates").collect() if t.active]
    want = {}
    for (nid, ch), (uid, decision, n) in routed.items():
        if decision != "SEND":
            continue
        p = prefs.get(uid)
        loc = _locale(p.locale if p is not None else None)
        rows = [t for t in templates if t.template_id == n.template_id and t.channel == ch and t.locale == loc]
        use = loc
        if not rows:
            use = "en-GB"
            rows = [t for t in templates if t.template_id == n.template_id and t.channel == ch and t.locale == "en-GB"]
        top = max((t.version for t in rows), default=None)
        top_rows = {t.variant: t for t in rows if t.version == top}
        variant = "B" if nid % 2 == 1 and "B" in top_rows else "A"
        t = top_rows.get(variant)
        if t is None:
            want[(nid, ch)] = ("NO_TEMPLATE", loc, None, None, None, None)
        else:
            want[(nid, ch)] = ("RENDERED", use, t.version, variant, _fill(t.subject, n.params), _fill(t.body, n.params))
    got = {
        (r.notification_id, r.channel): (r.status, r.locale, r.version, r.variant, r.subject, r.body)
        for r in nt.notification_render(spark, odd).collect()
    }
    assert got == want


def test_booking_outbox_payloads(spark, odd):
    books = {b.booking_id: b for b in bk.bookings(spark, odd).collect()}
    rows = bk.booking_outbox(spark, odd).collect()
    assert len(rows) == len(books) == len({r.key for r in rows})
    for r in rows:
        b = books[int(r.key)]
        p = json.loads(r.payload)
        assert (r.topic, r.created_at, r.processed_at) == ("booking-events", b.created_at, None)
        assert (p["bookingId"], p["customerId"], p["status"], p["origin"], p["dest"]) == (
            b.booking_id, b.customer_id, b.status, b.origin, b.dest,
        )
        assert (None if p["total"] is None else Decimal(str(p["total"]))) == b.total
        assert dt.datetime.fromisoformat(p["createdAt"].replace("Z", "+00:00")).replace(tzinfo=None) == b.created_at


def test_outbox_relay_keeps_key_order_and_publishes_once(spark, odd, tmp_path):
    log_path = str(tmp_path / "log")
    asof = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    outbox = bk.booking_outbox(spark, odd)
    marked = bk.relay_outbox(outbox, log_path, asof)
    assert marked.where("processed_at is null").count() == 0
    # a restart with the same pending rows publishes nothing new
    bk.relay_outbox(outbox, log_path, asof, already_published=spark.read.parquet(log_path))
    log = spark.read.parquet(log_path).collect()
    assert len(log) == outbox.count() == len({r.key for r in log})
    created = {r.key: (r.created_at, r.outbox_id) for r in outbox.collect()}
    by_part: dict = {}
    for r in log:
        by_part.setdefault(r.partition, []).append(r)
    for part, recs in by_part.items():
        recs.sort(key=lambda r: r.offset)
        assert [r.offset for r in recs] == list(range(len(recs)))
        assert [created[r.key] for r in recs] == sorted(created[r.key] for r in recs)


def test_approx_latency_quantiles_within_one_percent(spark, odd):
    lat: dict = {}
    for q in pr.quotes(spark, odd, ["origin", "dest", "latency_ms"]).collect():
        if q.latency_ms is not None:
            lat.setdefault((q.origin, q.dest), []).append(q.latency_ms)
    got = {(r.origin, r.dest): (r.p50, r.p95, r.p99) for r in pr.approx_latency_quantiles(spark, odd).collect()}
    assert set(got) == set(lat)
    for lane, values in lat.items():
        values.sort()
        n = len(values)
        for p, v in zip([0.5, 0.95, 0.99], got[lane]):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_position_deltas_and_eta(spark, odd):
    hist: dict = {}
    for r in tr.tracking_ingest(spark, odd).collect():
        hist.setdefault(r.container_id, []).append(r)
    deltas = {(r.container_id, r.ts): r for r in tr.position_deltas(spark, odd).collect()}
    assert len(deltas) == sum(len(v) for v in hist.values())
    for c, rows in hist.items():
        rows.sort(key=lambda r: r.ts)
        for i, r in enumerate(rows):
            d = deltas[(c, r.ts)]
            prev = rows[i - 1] if i else None
            assert d.prev_ts == (prev.ts if prev else None)
            assert d.next_ts == (rows[i + 1].ts if i + 1 < len(rows) else None)
            if prev:
                assert d.gap_s == math.floor((r.ts - prev.ts).total_seconds())
                assert d.km == pytest.approx(_haversine(prev.lat, prev.lon, r.lat, r.lon), rel=1e-9, abs=1e-9)
            else:
                assert d.km is None and d.gap_s is None
    dest = {r.container_id: r for r in read_table(spark, odd, "containers").collect()}
    eta = {r.container_id: r for r in tr.container_eta(spark, odd).collect()}
    expected = {c for c, rows in hist.items() if c in dest and dest[c].dest_lat is not None and dest[c].dest_lon is not None}
    assert set(eta) == expected
    for c in expected:
        rows, e = hist[c], eta[c]
        last = rows[-1]
        assert e.last_ts == last.ts
        assert e.remaining_km == pytest.approx(_haversine(last.lat, last.lon, dest[c].dest_lat, dest[c].dest_lon), rel=1e-9)
        if len(rows) == 1:
            assert e.speed_kmh is None and e.eta is None
