"""As-of and interval joins.

Dimension tables that change over time (vessel versions, versioned rate rules) are turned
into disjoint validity intervals on the small side first.  The large side then needs one
equi-join with a range condition that matches at most one interval per row, so it is never
regrouped.  The small side is broadcast only after its row count is checked against
``max_broadcast_rows``; beyond that the same join runs as a shuffled join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its counted size is within ``max_rows``."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def version_intervals(
    versions: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Changelog rows to ``[valid_from, valid_to)`` intervals per key (last one open)."""
    keys = list(keys)
    d = versions.select(*keys, time_col, *value_cols).dropDuplicates([*keys, time_col])
    w = Window.partitionBy(*keys).orderBy(time_col)
    return d.select(
        *keys,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(w).alias("valid_to"),
        *value_cols,
    )


def effective_segments(
    rules: DataFrame,
    scope: Sequence[str],
    valid_from: str,
    valid_to: str,
    precedence: Sequence[tuple[str, bool]],
    value_cols: Sequence[str],
) -> DataFrame:
    """Disjoint ``[seg_from, seg_to)`` segments per scope with the winning rule of each.

    Rules may overlap; on any day the rule in force that sorts first by ``precedence``
    (pairs of a value column and ascending or not) wins.  Every
    rule endpoint starts a segment, so each rule either covers a whole segment or none of it.
    Segments where no rule is in force are left out.
    """
    scope = list(scope)
    r = rules.select(
        *[F.col(c).alias(f"r_{c}") for c in scope],
        F.col(valid_from).alias("r_from"),
        F.col(valid_to).alias("r_to"),
        *[F.col(c).alias(f"r_{c}") for c in value_cols],
    )
    points = (
        rules.select(*scope, F.col(valid_from).alias("p"))
        .unionByName(rules.where(F.col(valid_to).isNotNull()).select(*scope, F.col(valid_to).alias("p")))
        .distinct()
    )
    w = Window.partitionBy(*scope).orderBy("p")
    segs = points.select(*scope, F.col("p").alias("seg_from"), F.lead("p").over(w).alias("seg_to"))
    cond = [F.col(c).eqNullSafe(F.col(f"r_{c}")) for c in scope] + [
        F.col("r_from") <= F.col("seg_from"),
        F.col("r_to").isNull() | (F.col("seg_from") < F.col("r_to")),
    ]
    joined = segs.join(r, on=_and(cond)).select(
        *scope, "seg_from", "seg_to", *[F.col(f"r_{c}").alias(c) for c in value_cols]
    )
    order = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in precedence]
    wr = Window.partitionBy(*scope, "seg_from").orderBy(*order)
    return (
        joined.withColumn("_qs_rn", F.row_number().over(wr))
        .where("_qs_rn = 1")
        .select(*scope, "seg_from", "seg_to", *value_cols)
    )


def _and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def in_segment(point: Column, seg_from: Column, seg_to: Column) -> Column:
    return (seg_from <= point) & (seg_to.isNull() | (point < seg_to))
