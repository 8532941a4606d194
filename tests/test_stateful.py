"""Ordered folds and recurrences checked against plain-Python versions on small built rows."""

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quayside.operators.graph import hierarchy_levels
from quayside.operators.ordered import exact_percentile, global_positions, neighbours, prefix_sum
from quayside.plans import bookings as bk
from quayside.plans import eventlog as el
from quayside.plans import tracking as tr

T0 = dt.datetime(2025, 10, 1)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def brute_bucket(times, capacity, refill_s):
    tokens, last, out = Fraction(capacity), None, []
    for t in times:
        if last is not None:
            tokens = min(Fraction(capacity), tokens + Fraction(t - last) / Fraction(refill_s))
        last = t
        if tokens >= 1:
            tokens -= 1
            out.append(True)
        else:
            out.append(False)
    return out


def test_token_bucket_worked_example(spark):
    rows = [("C1", at(s)) for s in [0, 0.000001, 0.000002, 0.5, 1]]
    # equal times are not allowed in a (container, ts) history, so the first three differ by 1 us
    df = spark.createDataFrame(rows, "container_id string, ts timestamp")
    got = [r.admitted for r in tr.token_bucket(df, capacity=2, refill_s=1).orderBy("ts").collect()]
    assert got == [True, True, False, False, True]


def test_token_bucket_matches_exact_fractions(spark):
    rng = random.Random(7)
    rows = []
    for c in ["HOT", "A", "B"]:
        t = 0.0
        n = 400 if c == "HOT" else 30
        for _ in range(n):
            t += rng.choice([0.5, 1, 30, 120, 599.999999, 600, 3000])
            rows.append((c, at(round(t, 6))))
    df = spark.createDataFrame(rows, "container_id string, ts timestamp")
    got = {(r.container_id, r.ts): r.admitted for r in tr.token_bucket(df).collect()}
    for c in ["HOT", "A", "B"]:
        times = sorted(ts for cc, ts in rows if cc == c)
        secs = [Fraction(int((t - T0).total_seconds() * 1_000_000), 1_000_000) for t in times]
        want = brute_bucket(secs, 5, 600)
        assert [got[(c, t)] for t in times] == want


def test_first_unique_worked_example(spark):
    rows = [("V", at(i), c) for i, c in enumerate(["a", "b", "a", "b", "c"])]
    df = spark.createDataFrame(rows, "vessel_id string, ts timestamp, container_id string")
    got = [r.first_unique for r in tr.first_unique(df).orderBy("ts").collect()]
    assert got == ["a", "a", "b", None, "c"]


def test_first_unique_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [("V1" if rng.random() < 0.7 else "V2", at(i), rng.choice("abcdefgh")) for i in range(300)]
    df = spark.createDataFrame(rows, "vessel_id string, ts timestamp, container_id string")
    got = {(r.vessel_id, r.ts): r.first_unique for r in tr.first_unique(df).collect()}
    for v in ["V1", "V2"]:
        seen: dict = {}
        for _, ts, c in [r for r in rows if r[0] == v]:
            seen[c] = seen.get(c, 0) + 1
            once = [x for x in seen if seen[x] == 1]
            assert got[(v, ts)] == (once[0] if once else None)


def test_neighbours_and_prefix_sum_with_a_hot_key(spark):
    rng = random.Random(5)
    rows = [("HOT" if rng.random() < 0.5 else f"K{rng.randint(1, 5)}", at(i * 97 + rng.random()), rng.randint(-3, 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v long")
    bucket = F.date_trunc("hour", "ts")
    got = neighbours(df, ["k"], ["ts"], bucket, prev_cols=["v"], next_cols=["ts"])
    got = prefix_sum(got, ["k"], [F.col("ts")], bucket, F.col("v"), "run").collect()
    by_key: dict = {}
    for k, ts, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((ts, v))
    want = {}
    for k, seq in by_key.items():
        total = 0
        for i, (ts, v) in enumerate(seq):
            total += v
            prev_v = seq[i - 1][1] if i else None
            next_ts = seq[i + 1][0] if i + 1 < len(seq) else None
            want[(k, ts)] = (prev_v, next_ts, total)
    assert {(r.k, r.ts): (r.prev_v, r.next_ts, r.run) for r in got} == want


def test_global_positions_and_percentile(spark):
    vals = [random.Random(1).randint(0, 50) for _ in range(501)] + [None, None]
    df = spark.createDataFrame([(v,) for v in vals], "x long").repartition(7)
    pos = global_positions(df.where("x is not null"), ["x"], out="p").collect()
    assert sorted(r.p for r in pos) == list(range(1, 502))
    assert [r.x for r in sorted(pos, key=lambda r: r.p)] == sorted(v for v in vals if v is not None)
    clean = sorted(v for v in vals if v is not None)
    for p in [0.0, 0.5, 0.95, 1.0]:
        k = (len(clean) - 1) * p
        lo, hi = clean[int(k // 1)], clean[-(-int(k) // 1) if k == int(k) else int(k) + 1]
        want = lo + (hi - lo) * (k - int(k))
        got = exact_percentile(df, "x", p).collect()[0].value
        assert got == pytest.approx(want)
    two = spark.createDataFrame([(1,), (2,), (None,)], "x long")
    assert exact_percentile(two, "x", 0.5).collect()[0].value == 1.5


def test_hierarchy_levels_skips_orphans_and_cycles(spark):
    # ids: 1 root -> 2 -> 3 -> 4 (deep chain), 10 root, 20 <-> 21 cycle, 22 child of cycle, 30 orphan
    edges = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (10, None), (11, 10),
             (20, 21), (21, 20), (22, 20), (30, 99), (31, 30)]
    df = spark.createDataFrame(edges, "booking_id long, parent_booking_id long")
    got = {r.booking_id: r.level for r in hierarchy_levels(df, "booking_id", "parent_booking_id").collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 10: 1, 11: 2}


def test_hazmat_is_type_exact_and_last_key_wins(spark):
    # attribute documents made up for the test
    attrs = {
        "a": '{"hazmat": true}',
        "b": '{"hazmat": "true"}',
        "c": '{"hazmat": 1}',
        "d": '{"hazmat": [true]}',
        "e": '{"hazmat": false, "hazmat": true}',
        "f": '{"hazmat": true, "hazmat": false}',
        "g": '{"HazMat": true}',
        "h": '{"hazmat": tr',
        "i": None,
        "j": '[{"hazmat": true}]',
        "k": '{"x": {"hazmat": true}}',
    }
    df = spark.createDataFrame(list(attrs.items()), "container_id string, attrs string")
    got = sorted(r.container_id for r in df.where(tr.hazmat_flag(F.col("attrs"))).collect())
    assert got == ["a", "e"]


def brute_replays(rows):
    out, store = {}, {}
    for bid, key, at_s in sorted(rows, key=lambda r: (r[2], r[0])):
        if key in store and at_s <= store[key][1]:
            out[bid] = store[key][0]
        else:
            store[key] = (bid, at_s + 24 * 3600)
            out[bid] = bid
    return out


def test_request_replays_match_brute_force(spark, tmp_path):
    rng = random.Random(11)
    rows = [(i, rng.choice(["k1", "k2", "k3"]), rng.choice([0, 3600, 86400, 86400 * 2, 90000]) + i) for i in range(60)]
    rows.append((100, "k1", 86400))  # exactly at an expiry
    df = spark.createDataFrame(
        [(b, k, at(s)) for b, k, s in rows], "booking_id long, request_key string, created_at timestamp"
    )
    df.write.parquet(str(tmp_path / "bookings.parquet"))
    got = {r.booking_id: r.answered_by for r in bk.booking_request_replays(spark, str(tmp_path)).collect()}
    assert got == brute_replays(rows)


def test_snapshot_upsert_closed_form_matches_replay(spark, data_root):
    data_dir = f"{data_root}/odd"
    ev = tr.position_events(spark, data_dir).collect()
    snap = {}
    for r in sorted(ev, key=lambda r: (r.received_at, r.partition, r.offset)):
        cur = snap.get(r.container_id)
        if cur is None:
            snap[r.container_id] = (r.lat, r.lon, r.ts)
        elif r.ts is not None and cur[2] is not None and r.ts > cur[2]:
            snap[r.container_id] = (r.lat, r.lon, r.ts)
    got = {r.container_id: (r.lat, r.lon, r.ts) for r in tr.snapshot_upsert(spark, data_dir).collect()}
    assert got == snap


def brute_saga(events):
    state, last, reason, illegal = None, None, None, 0
    for _eid, typ, ts, why in events:
        if typ in el.SAGA_MOVES.get(state, set()):
            state, last = typ, ts
            if typ == "FAILED":
                reason = why
        else:
            illegal += 1
    return state, last if state else None, reason, illegal


def test_saga_state_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/odd"
    ev = el.booking_events(spark, data_dir).collect()
    by_booking: dict = {}
    for r in ev:
        by_booking.setdefault(r.booking_id, []).append((r.event_id, r.type, r.ts, r.reason))
    want = {}
    for b, evs in by_booking.items():
        evs.sort(key=lambda e: (e[2] is not None, e[2] or T0, e[0]))
        want[b] = brute_saga(evs)
    got = {
        r.booking_id: (r.state, r.last_event_ts, r.failure_reason, r.illegal_events)
        for r in el.booking_saga_state(spark, data_dir).collect()
    }
    assert got == want


def test_versioned_commands_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/odd"
    cmds = el.booking_commands(spark, data_dir).collect()
    versions = {r.booking_id: r.version for r in bk.bookings(spark, data_dir, ["booking_id", "version"]).collect()}
    want = {}
    for c in sorted(cmds, key=lambda c: (c.booking_id, c.requested_at is not None, c.requested_at or T0, c.command_id)):
        if c.booking_id not in versions:
            want[c.command_id] = ("UNKNOWN_BOOKING", None)
        elif c.expected_version == versions[c.booking_id]:
            versions[c.booking_id] += 1
            want[c.command_id] = ("APPLIED", versions[c.booking_id])
        else:
            want[c.command_id] = ("CONFLICT", versions[c.booking_id])
    got = {r.command_id: (r.outcome, r.version_after) for r in el.booking_versioned_changes(spark, data_dir).collect()}
    assert got == want


def test_user_reduce_matches_plain_sum(spark):
    from quayside.operators.udf import user_reduce

    rng = random.Random(2)
    rows = [("HOT" if rng.random() < 0.4 else f"k{rng.randint(0, 20)}", rng.choice(["A", None]), rng.randint(0, 5)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, s string, v long").repartition(6)
    got = {(r.k, r.s): r.v for r in user_reduce(df, ["k", "s"], ["v"], "sum", "k string, s string, v long").collect()}
    want: dict = {}
    for k, s, v in rows:
        want[(k, s)] = want.get((k, s), 0) + v
    assert got == want


def _cents(x):
    from decimal import ROUND_HALF_UP, Decimal

    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_freight_quote_matches_brute_force(spark, data_root):
    from quayside.plans import pricing as pr

    data_dir = f"{data_root}/odd"
    rules = pr.read_table(spark, data_dir, "rate_rules").collect()
    quotes = pr.quotes(spark, data_dir).collect()

    def in_force(kind, day, **scope):
        cands = [
            r for r in rules
            if r.kind == kind and r.valid_from <= day and (r.valid_to is None or day < r.valid_to)
            and all(getattr(r, k) == v for k, v in scope.items())
        ]
        return min(cands, key=lambda r: (-r.version, r.rule_id)) if cands else None

    want = {}
    for q in quotes:
        d = q.sailing_date
        base = in_force("BASE", d, origin=q.origin, dest=q.dest, container_type=q.container_type)
        if base is None or base.amount is None:
            want[q.quote_id] = (None, [], None if base is None else base.version)
            continue
        lines = [("BASE", _cents(base.amount))]
        for kind in ["BAF", "CAF"]:
            r = in_force(kind, d)
            if r is not None:
                lines.append((kind, _cents(r.pct * base.amount)))
        r = in_force("PSS", d)
        if r is not None:
            lines.append(("PSS", _cents(r.amount)))
        for port in [q.origin, q.dest]:
            r = in_force("PORT", d, port=port)
            if r is not None:
                lines.append(("PORT", _cents(r.amount)))
        r = in_force("HAZ", d)
        if r is not None and q.hazmat:
            lines.append(("HAZ", _cents(r.amount)))
        r = in_force("DISCOUNT", d, tier=q.customer_tier) if q.customer_tier is not None else None
        if r is not None:
            lines.append(("DISCOUNT", -_cents(r.pct * base.amount)))
        want[q.quote_id] = (sum(a for _, a in lines), lines, base.version)
    got = {
        r.quote_id: (r.total_usd, [(b.code, b.amount) for b in r.breakdown], r.rule_version)
        for r in pr.freight_quote(spark, data_dir).collect()
    }
    assert got == want


def test_saga_compensations_follow_the_states(spark, data_root):
    data_dir = f"{data_root}/odd"
    states = el.booking_saga_state(spark, data_dir).collect()
    cutoff = dt.datetime(2026, 1, 1) - dt.timedelta(hours=24)
    want = set()
    for s in states:
        if s.state in ("FAILED", "COMPENSATING"):
            for a in el.COMPENSATIONS.get(s.failure_reason, []):
                want.add((s.booking_id, a, f"{s.failure_reason}_FAILED"))
        elif s.state in ("INVENTORY_RESERVED", "PAID", "BOL_ISSUED") and s.last_event_ts < cutoff:
            want.add((s.booking_id, "RELEASE_CONTAINER", "TIMEOUT"))
            if s.state in ("PAID", "BOL_ISSUED"):
                want.add((s.booking_id, "REFUND_PAYMENT", "TIMEOUT"))
    got = {tuple(r) for r in el.saga_compensations(spark, data_dir).collect()}
    assert got == want


def test_first_unique_segments_match_the_fold(spark, data_root):
    rng = random.Random(9)
    rows = [("V1" if rng.random() < 0.8 else "V2", at(i * 500 + rng.randint(0, 3)), rng.choice("abcdefghij")) for i in range(400)]
    rows = list({(v, t, c): None for v, t, c in rows})
    df = spark.createDataFrame(rows, "vessel_id string, ts timestamp, container_id string")
    got = {(r.vessel_id, r.ts, r.container_id): r.first_unique for r in tr.first_unique_segments(df).collect()}
    want = {(r.vessel_id, r.ts, r.container_id): r.first_unique for r in tr.first_unique(df).collect()}
    assert got == want
    example = spark.createDataFrame(
        [("V", at(i), c) for i, c in enumerate(["a", "b", "a", "b", "c"])], "vessel_id string, ts timestamp, container_id string"
    )
    got = [r.first_unique for r in tr.first_unique_segments(example).orderBy("ts").collect()]
    assert got == ["a", "a", "b", None, "c"]
    data_dir = f"{data_root}/odd"
    hist = tr.history(spark, data_dir).where("vessel_id is not null").select("vessel_id", "ts", "container_id")
    a = {tuple(r) for r in tr.first_unique_segments(hist).collect()}
    b = {tuple(r) for r in tr.first_unique(hist).collect()}
    assert a == b
