"""Caller-supplied Python logic, applied in Arrow batches.

Built-in column expressions should be used wherever they can state the logic; these
operators are for user code that cannot be written that way:

* :func:`user_map_filter`  a vectorised predicate and value mapper (scalar pandas UDFs).
* :func:`user_flat_map`    one row to many, per Arrow batch (``mapInPandas``).
* :func:`user_reduce`      an associative merge per key, combined map-side first, so a key
  never sends more than one partial row per input partition to the final merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def user_map_filter(
    df: DataFrame,
    predicate: Callable[[pd.Series], pd.Series],
    predicate_col: str,
    mapper: Callable[[pd.Series], pd.Series],
    mapper_col: str,
    out: str,
    out_type: DataType | str,
) -> DataFrame:
    """Keep rows where ``predicate(series)`` is true and add ``out = mapper(series)``."""
    keep = F.pandas_udf(lambda s: predicate(s).astype(bool), "boolean")
    mapped = F.pandas_udf(mapper, out_type)
    return df.where(keep(F.col(predicate_col))).withColumn(out, mapped(F.col(mapper_col)))


def user_flat_map(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """``fn`` turns each batch of rows into any number of rows of ``schema``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = fn(b)
            if len(out):
                yield out

    return df.mapInPandas(run, schema=schema)


def user_reduce(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    merge,
    schema: StructType | str,
) -> DataFrame:
    """Reduce the rows of each key with an associative ``merge``.

    ``merge`` is anything pandas ``GroupBy.agg`` accepts ("sum", "max", a function of a
    Series, or a dict per column); it must give the same result when applied again to its own
    partial results.  It first runs inside every input partition (a map-side combine), then
    once more per key after a shuffle on the keys, so the final step sees at most one partial
    row per input partition for any key, however hot.
    """
    keys, value_cols = list(keys), list(value_cols)

    def reduce_frame(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pdf[keys + value_cols]
        out = pdf.groupby(keys, dropna=False, sort=False)[value_cols].agg(merge)
        return out.reset_index()[keys + value_cols]

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [reduce_frame(b) for b in batches if len(b)]
        if parts:
            yield reduce_frame(pd.concat(parts, ignore_index=True))

    partials = df.select(*keys, *value_cols).mapInPandas(combine, schema=schema)
    return partials.repartition(*keys).mapInPandas(combine, schema=schema)
