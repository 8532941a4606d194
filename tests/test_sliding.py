"""Sliding windows and stored latency summaries against direct counts."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.operators.sliding import pane_start, sliding_windows
from quayside.plans import latency

START = dt.datetime(2025, 10, 1)


@pytest.mark.parametrize("size,slide", [(21_600, 3600), (3600, 3600), (5400, 3600), (600, 1500), (7200, 900)])
def test_windows_from_panes_equal_a_direct_count(spark, size, slide):
    random.seed(size)
    seconds = [random.randrange(200_000) for _ in range(300)] + [0, 3600, 21_600]
    rows = [("a" if s % 3 else None, START + dt.timedelta(seconds=s)) for s in seconds]
    events = spark.createDataFrame(rows, "key string, ts timestamp")
    panes = events.groupBy("key", pane_start("ts", size, slide).alias("pane")).agg(F.count(F.lit(1)).alias("n"))
    found = sliding_windows(panes, ["key"], size, slide, [F.sum("n").alias("n")]).select("key", F.unix_seconds("window_start"), "n")
    want = defaultdict(int)
    for key, ts in rows:
        at = int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
        start = at // slide * slide
        while start > at - size:
            want[key, start] += 1
            start -= slide
    assert {(r[0], r[1]): r[2] for r in found.collect()} == want


def off_by(values, place, value):
    """Places between ``place`` and the nearest one that ``value`` takes in order."""
    held = [i for i, v in enumerate(values, 1) if v == value]
    assert held, "not one of the latencies"
    return max(held[0] - place, place - held[-1], 0)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_latency_report_is_within_one_percent(spark, data_root, folder):
    groups = defaultdict(list)
    for r in latency.service_latencies(spark, f"{data_root}/{folder}").collect():
        day = r.ts.date()
        for period, start in (("DAY", day), ("WEEK", day - dt.timedelta(day.weekday())), ("MONTH", day.replace(day=1))):
            groups[r.service, period, start].append(r.latency_ms)
    found = latency.service_latency_report(spark, f"{data_root}/{folder}").collect()
    assert sorted((r.service, r.period, r.period_start) for r in found) == sorted(groups)
    for r in found:
        values = sorted(groups[r.service, r.period, r.period_start])
        assert r.n == len(values)
        for name, q in latency.QUANTILES.items():
            assert off_by(values, math.ceil(round(q * r.n, 6)), r[name]) <= max(1, r.n / 100), (r, name)


def test_adding_an_hour_changes_that_hour_alone(spark, tmp_path):
    rows = lambda hour, n: [("QUOTE", START + dt.timedelta(hours=hour), i) for i in range(n)]
    frame = lambda r: spark.createDataFrame(r, "service string, ts timestamp, latency_ms long")
    path = f"{tmp_path}/hours"
    latency.store_hours(frame(rows(0, 10) + rows(1, 20)), path)
    before = {r.hour: bytes(r.sketch) for r in latency.stored_hours(spark, path).collect()}
    latency.store_hours(frame(rows(1, 50) + rows(30, 5)), path)
    latency.store_hours(frame(rows(1, 50)), path)  # the same hour again adds nothing
    after = {r.hour: (r.n, bytes(r.sketch)) for r in latency.stored_hours(spark, path).collect()}
    assert [after[k][0] for k in sorted(after)] == [10, 50, 5] and after[START][1] == before[START]
    days = latency.latency_report(latency.stored_hours(spark, path)).where("period = 'DAY'").orderBy("period_start").collect()
    assert [(r.n, r.p50) for r in days] == [(60, 19), (5, 2)]
