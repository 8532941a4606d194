"""Routes with transhipment against a scan of all sailings in order of departure."""

import datetime as dt
import random

import pytest

from quayside.plans import routes
from quayside.sources.tables import read_table


def earliest(sailings, origin, dest, day):
    """Arrival, fewest sailings and direct arrival; arrivals are kept per port and number of sailings."""
    at = {(origin, 0): dt.datetime(day.year, day.month, day.day)}
    known = {origin: {0}}
    for a, b, etd, eta in sailings:
        for n in list(known.get(a, ())):
            if at[a, n] <= etd and eta < at.get((b, n + 1), dt.datetime.max):
                at[b, n + 1] = eta
                known.setdefault(b, set()).add(n + 1)
    found = [(at[dest, n], n) for n in known.get(dest, ())] if origin != dest else []
    return (*min(found, default=(None, None)), at.get((dest, 1)) if found else None)


def is_route(sailings, row):
    now = dt.datetime(row.sailing_date.year, row.sailing_date.month, row.sailing_date.day)
    for a, b in zip(row.ports, row.ports[1:]):
        now = min(eta for x, y, etd, eta in sailings if (x, y) == (a, b) and etd >= now)
    return (row.ports[0], row.ports[-1], now) == (row.origin, row.dest, row.arrival)


def check(found, sailings, searches):
    sailings = sorted({s for s in sailings if s[2] and s[3] and s[3] > s[2]}, key=lambda s: s[2])
    assert sorted((r.origin, r.dest, r.sailing_date) for r in found) == sorted(set(searches))
    for r in found:
        assert (r.arrival, r.sailings, r.direct_arrival) == earliest(sailings, r.origin, r.dest, r.sailing_date), r
        assert r.ports is None if r.arrival is None else len(r.ports) == r.sailings + 1 and is_route(sailings, r)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_sailings_equal_a_scan(spark, seed):
    """Short hops and repeated times, so that routes are long and sailings leave at the minute of an arrival."""
    rng, start = random.Random(seed), dt.datetime(2025, 10, 1)
    ports = [f"P{i}" for i in range(9)]
    sailings = []
    for _ in range(250):
        a = rng.randrange(9)
        etd = start + dt.timedelta(hours=6 * rng.randrange(80))
        sailings.append((ports[a], ports[(a + rng.choice([0, 1, 1, 2])) % 9], etd, etd + dt.timedelta(hours=6 * rng.choice([-1, 0, 1, 2, 9]))))
    sailings += sailings[:20] + [("P1", "P2", start, None)]
    searches = [(rng.choice(ports), rng.choice([*ports, "NOWHERE"]), (start + dt.timedelta(days=rng.randrange(-3, 25))).date()) for _ in range(150)]
    found = routes.routes(
        spark.createDataFrame(searches, "origin string, dest string, sailing_date date"),
        spark.createDataFrame(sailings, "origin string, dest string, etd timestamp, eta timestamp"),
    ).collect()
    check(found, sailings, searches)
    assert max(r.sailings or 0 for r in found) > 3 and any(r.arrival is None for r in found)


def test_no_searches_and_no_sailings(spark):
    searches = spark.createDataFrame([("A", "B", dt.date(2025, 10, 1)), ("A", "A", dt.date(2025, 10, 1))], "origin string, dest string, sailing_date date")
    sailings = spark.createDataFrame([], "origin string, dest string, etd timestamp, eta timestamp")
    assert [r[3:] for r in routes.routes(searches, sailings).collect()] == [(None,) * 4] * 2
    assert routes.routes(searches.limit(0), sailings).collect() == []


def test_searches_of_the_quote_log(spark, data_root):
    data_dir = f"{data_root}/odd"
    clean = lambda p: p.strip(" ").upper()
    sailings = [(clean(r.origin), clean(r.dest), r.etd, r.eta) for r in read_table(spark, data_dir, "bookings").select("origin", "dest", "etd", "eta").collect()]
    searches = [(clean(r.origin), clean(r.dest), r.sailing_date) for r in read_table(spark, data_dir, "quote_log").select("origin", "dest", "sailing_date").collect()]
    check(routes.route_search(spark, data_dir).collect(), sailings, searches)
