"""Sliding windows built from panes.

A window of six hours that starts every hour shares five hours with the next one.  Events are therefore summed up
once, in panes as long as size and slide divide evenly; windows are then put together from panes, so that no event
is copied into every window that holds it.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pane_start(ts: Column | str, size_s: int, slide_s: int) -> Column:
    """Start of the pane that holds ``ts``; panes are counted from 1970-01-01 UTC."""
    length = gcd(size_s, slide_s)
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / length) * length)


def sliding_windows(panes: DataFrame, keys: Sequence[str], size_s: int, slide_s: int, merge: Sequence[Column]) -> DataFrame:
    """Windows of ``size_s`` seconds that start every ``slide_s`` seconds, with the values of ``merge`` over their panes.

    ``panes`` holds the keys, ``pane`` from :func:`pane_start` and whatever ``merge`` aggregates.  A window's start
    is in ``window_start``; windows without panes give no row.
    """
    at, length = F.unix_seconds("pane"), gcd(size_s, slide_s)
    first = F.ceil((at - size_s + length) / slide_s) * slide_s
    last = F.floor(at / slide_s) * slide_s
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide_s).cast("long")))
    dealt = panes.withColumn("window_start", F.explode(starts)).withColumn("window_start", F.timestamp_seconds("window_start"))
    return dealt.groupBy(*keys, "window_start").agg(*merge)
