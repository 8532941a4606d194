"""Ordered operators that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one task.  One
tracker or one log partition can hold a third of all rows, so the operators here split each
key into buckets (an hour of event time, a block of offsets, a day), run the window inside
each (key, bucket), and stitch buckets together through a small per-bucket summary whose
size grows with the number of buckets, not rows:

* :func:`neighbours`  previous / next row values (``lag`` / ``lead``) per key.
* :func:`prefix_sum`  running sum per key (inclusive), used for byte budgets, offsets and
  running totals; :func:`prefix_max` the running maximum, used for as-of lookups.
* :func:`run_ids`  gaps and islands: run numbers of equal consecutive values, in one pass.
* :func:`global_positions`  1-based position of every row in one global order, from a
  range-partitioned sort and per-partition counts; :func:`exact_percentile` and
  :func:`rank_in_group` build on it.
* :func:`top_n`  first N rows per group; Spark inserts a partial group limit before the
  shuffle, so a hot group sends at most N rows per map task.
* :func:`salted_aggregate`  two-stage aggregation through sub-keys for aggregates that
  have no map-side combine of their own.

Orders must be total within a key (add a unique tie-breaker), otherwise ``lag`` and the
bucket summaries may disagree on which row comes first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import checkpoint_dir

_B = "_qs_bucket"


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    prev_cols: Sequence[str] = (),
    next_cols: Sequence[str] = (),
    prefix_prev: str = "prev_",
    prefix_next: str = "next_",
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: values of the row before / after in ``order`` per key.

    ``bucket`` must be non-decreasing along ``order`` within a key (for example the hour of
    the event time when the order starts with that time).  Order columns must be ascending
    and non-null.
    """
    keys, order = _names(keys), _names(order)
    prev_cols, next_cols = list(prev_cols), list(next_cols)
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    marker = F.lit(1)
    d = d.withColumn("_qs_first", F.lag(marker).over(w).isNull()).withColumn(
        "_qs_last", F.lead(marker).over(w).isNull()
    )
    for c in prev_cols:
        d = d.withColumn(f"_qs_lag_{c}", F.lag(c).over(w))
    for c in next_cols:
        d = d.withColumn(f"_qs_lead_{c}", F.lead(c).over(w))

    # the windowed frame is already hash-partitioned on (keys, bucket): no new exchange here
    summary = d.groupBy(*keys, _B).agg(
        F.max(F.struct(*order, *[F.col(c).alias(f"v_{c}") for c in prev_cols])).alias("_qs_lastrow"),
        F.min(F.struct(*order, *[F.col(c).alias(f"v_{c}") for c in next_cols])).alias("_qs_firstrow"),
    )
    w2 = Window.partitionBy(*keys).orderBy(_B)
    summary = summary.select(
        *keys,
        _B,
        F.lag("_qs_lastrow").over(w2).alias("_qs_prevlast"),
        F.lead("_qs_firstrow").over(w2).alias("_qs_nextfirst"),
    )
    d = d.join(summary, on=[*keys, _B], how="left")
    out = [F.col(c) for c in df.columns]
    for c in prev_cols:
        out.append(
            F.when(F.col("_qs_first"), F.col(f"_qs_prevlast.v_{c}"))
            .otherwise(F.col(f"_qs_lag_{c}"))
            .alias(prefix_prev + c)
        )
    for c in next_cols:
        out.append(
            F.when(F.col("_qs_last"), F.col(f"_qs_nextfirst.v_{c}"))
            .otherwise(F.col(f"_qs_lead_{c}"))
            .alias(prefix_next + c)
        )
    return d.select(*out)


def prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` per key in ``order``.

    ``bucket`` must be non-decreasing along ``order``; with no keys the running sum is global
    and only the per-bucket totals (one row per bucket) meet in one window.
    """
    keys = _names(keys)
    d = df.withColumn(_B, bucket).withColumn("_qs_v", value)
    wi = (
        Window.partitionBy(*keys, _B)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_qs_in", F.sum("_qs_v").over(wi))
    totals = d.groupBy(*keys, _B).agg(F.sum("_qs_v").alias("_qs_bt"))  # reuses the window's partitioning
    w2 = Window.orderBy(_B) if not keys else Window.partitionBy(*keys).orderBy(_B)
    w2 = w2.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_qs_before", F.sum("_qs_bt").over(w2)).drop("_qs_bt")
    d = d.join(totals, on=[*keys, _B], how="left")
    running = F.when(
        F.col("_qs_before").isNull(), F.col("_qs_in")
    ).when(F.col("_qs_in").isNull(), F.col("_qs_before")).otherwise(F.col("_qs_before") + F.col("_qs_in"))
    return d.select(*[F.col(c) for c in df.columns], running.alias(out))


def run_ids(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str = "run",
) -> DataFrame:
    """Gaps and islands in one pass: ``out`` numbers the runs of equal ``value`` per key.

    A row starts a run when its value differs (null-safe) from the previous row's.  Inside each
    (key, bucket) window the starts are counted cumulatively; one small per-bucket summary
    (first value, last value, starts after the first row) then tells each bucket whether its
    first row starts a run and how many runs began in earlier buckets.
    """
    keys, order = _names(keys), _names(order)
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    prev = F.lag(value).over(w)
    is_first = F.lag(F.lit(1)).over(w).isNull()
    d = d.withColumn("_qs_first", is_first).withColumn(
        "_qs_start", F.when(F.col("_qs_first"), F.lit(0)).otherwise((~F.col(value).eqNullSafe(prev)).cast("long"))
    )
    d = d.withColumn(
        "_qs_in", F.sum("_qs_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    summary = d.groupBy(*keys, _B).agg(  # reuses the window's partitioning
        F.min(F.struct(*order, F.col(value).alias("v"))).alias("_qs_f"),
        F.max(F.struct(*order, F.col(value).alias("v"))).alias("_qs_l"),
        F.sum("_qs_start").alias("_qs_n"),
    )
    w2 = Window.partitionBy(*keys).orderBy(_B)
    first_starts = (
        F.lag("_qs_l").over(w2).isNull() | ~F.col("_qs_f.v").eqNullSafe(F.lag("_qs_l").over(w2)["v"])
    ).cast("long")
    summary = summary.withColumn("_qs_fs", first_starts).withColumn(
        "_qs_before",
        F.coalesce(
            F.sum(F.col("_qs_n") + F.col("_qs_fs")).over(w2.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select(*keys, _B, "_qs_fs", "_qs_before")
    d = d.join(summary, [*keys, _B], "left")
    return d.select(
        *[F.col(c) for c in df.columns],
        (F.col("_qs_before") + F.col("_qs_fs") + F.col("_qs_in")).alias(out),
    )


def global_positions(df: DataFrame, order: Sequence[Column | str], out: str = "pos") -> DataFrame:
    """Number all rows 1..N in one global ``order`` without a single-partition window.

    The frame is range-partitioned and sorted, checkpointed so every later read sees the same
    partitions, and each row gets the count of rows in earlier partitions plus its index in
    its own.  Only one row per partition meets in one place.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_qs_pid", F.spark_partition_id())
        .withColumn("_qs_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_qs_pid").agg(F.count(F.lit(1)).alias("_qs_n"))
    offsets = counts.select(
        "_qs_pid",
        F.coalesce(
            F.sum("_qs_n").over(Window.orderBy("_qs_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_qs_off"),
    )
    # one row per partition: a bounded broadcast
    joined = sorted_df.join(F.broadcast(offsets), "_qs_pid")
    local = F.col("_qs_mid") - F.shiftleft(F.col("_qs_pid").cast("long"), 33)
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_qs_off") + local + 1).cast("long").alias(out)
    )


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    out: str = "r",
    fn=F.row_number,
) -> DataFrame:
    """Rows ranked ``<= n`` per key with their rank in column ``out``.

    With ``row_number``, ``rank`` or ``dense_rank`` and a ``<= n`` filter, Spark plans a
    partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at most n rows
    per key and a hot key cannot flood one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, fn().over(w)).where(F.col(out) <= n)


def exact_percentile(df: DataFrame, value: str, p: float, out: str = "value") -> DataFrame:
    """Exact continuous percentile of ``value`` (nulls ignored) as a one-row frame.

    Instead of gathering every distinct value into one aggregation buffer, the values are
    numbered in a distributed sort and only the one or two rows at ranks
    ``floor((n-1)p)`` and ``ceil((n-1)p)`` are read back and interpolated linearly.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
    ranked = global_positions(vals, ["_v"], out="_pos")
    n = ranked.count()  # one number from the checkpointed positions
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([(None,)], f"{out} double")
    k = (n - 1) * p
    lo, hi = int(k // 1) + 1, int(-(-k // 1)) + 1
    frac = k - (lo - 1)
    picked = ranked.where(F.col("_pos").isin(lo, hi)).agg(
        F.max(F.when(F.col("_pos") == lo, F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_pos") == hi, F.col("_v"))).alias("_b"),
    )
    return picked.select((F.col("_a") + (F.col("_b") - F.col("_a")) * F.lit(frac)).alias(out))


def prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the running maximum of ``value`` (nulls skipped) per key in ``order``.

    With ``value`` a struct led by a time, this is an as-of lookup: each row sees the latest
    earlier entry of its key.  Buckets keep a hot key spread over many tasks.
    """
    keys = _names(keys)
    d = df.withColumn(_B, bucket).withColumn("_qs_v", value)
    wi = (
        Window.partitionBy(*keys, _B)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_qs_in", F.max("_qs_v").over(wi))
    tops = d.groupBy(*keys, _B).agg(F.max("_qs_v").alias("_qs_bt"))
    w2 = (Window.orderBy(_B) if not keys else Window.partitionBy(*keys).orderBy(_B)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tops = tops.withColumn("_qs_before", F.max("_qs_bt").over(w2)).drop("_qs_bt")
    d = d.join(tops, on=[*keys, _B], how="left")
    return d.select(*[F.col(c) for c in df.columns], F.greatest("_qs_before", "_qs_in").alias(out))


def rank_in_group(df: DataFrame, keys: Sequence[str], value: str, tie: str, out: str = "rnk") -> DataFrame:
    """``rank()`` of ``value`` ascending within ``keys`` (gaps after ties), skew-safe.

    Rows are numbered in one global (keys, value, tie) order from a range-partitioned sort,
    which splits a hot group across tasks; a row's rank is the position of the first row
    with its value minus the position of its group's first row, plus one.
    """
    keys = _names(keys)
    pos = global_positions(df, [*keys, value, tie], out="_qs_pos")
    group_start = pos.groupBy(*keys).agg(F.min("_qs_pos").alias("_qs_g"))
    value_start = pos.groupBy(*keys, value).agg(F.min("_qs_pos").alias("_qs_s"))
    ranked = pos.join(value_start, [*keys, value]).join(group_start, keys)
    return ranked.select(
        *[F.col(c) for c in df.columns], (F.col("_qs_s") - F.col("_qs_g") + 1).cast("int").alias(out)
    )


def salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    salt_from: str,
    buckets: int,
    partial: Sequence[Column],
    final: Sequence[Column],
) -> DataFrame:
    """Two-stage aggregation through ``buckets`` sub-keys per key, for hot keys.

    Rows are first grouped by (keys, pmod(xxhash64(salt_from), buckets)), so a key holding a
    third of all rows is split over ``buckets`` tasks; ``final`` then merges the partial
    results (which must be expressed over the ``partial`` output columns).
    """
    keys = _names(keys)
    salt = F.pmod(F.xxhash64(F.col(salt_from)), F.lit(buckets)).alias("_qs_salt")
    return df.groupBy(*keys, salt).agg(*partial).groupBy(*keys).agg(*final)
