"""Ordered per-key folds for recurrences that no window expression can state.

A token bucket, the first-unique tracker or a saga state machine carries state from one row
to the next.  :func:`keyed_fold` hash-partitions the rows by key, sorts each partition by
(key, order) and streams the sorted rows through ``mapInPandas``.  The step function sees one
sorted Arrow batch at a time with the state carried over from the previous batch, so a key with
millions of rows never has to fit in memory at once.  The work of one key still runs in one
task: that is inherent to a sequential recurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Step = Callable[[dict, np.ndarray, object], tuple[dict, object]]


def keyed_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Step,
    schema: StructType | str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Stream each key's rows in ``order`` through ``step`` and return its output rows.

    ``step(cols, new_key, state) -> (out_cols, state)`` gets one sorted Arrow batch as a dict
    of numpy arrays, a boolean array marking rows that start a new key, and the state left by
    the previous batch (whose last key may continue here).  It resets its state wherever
    ``new_key`` is true and returns a dict of output columns for the rows it emits.
    """
    keys, order = list(keys), list(order)
    parts = (
        df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    ).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key = None
        state = None
        for batch in batches:
            if batch.empty:
                continue
            key_frame = batch[keys]
            new_key = (key_frame != key_frame.shift()).any(axis=1).to_numpy()
            first = tuple(key_frame.iloc[0])
            new_key[0] = last_key is None or not _same_key(first, last_key)
            cols = {c: batch[c].to_numpy() for c in batch.columns}
            out, state = step(cols, new_key, state)
            last_key = tuple(key_frame.iloc[-1])
            frame = pd.DataFrame(out)
            if len(frame):
                yield frame

    return parts.mapInPandas(run, schema=schema)


def _same_key(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if pd.isna(x) and pd.isna(y):
            continue
        if pd.isna(x) or pd.isna(y) or x != y:
            return False
    return True


Update = Callable[[object, tuple], object]
Finish = Callable[[tuple, object], dict]


def keyed_fold_summary(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    update: Update,
    finish: Finish,
    schema: StructType | str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Fold each key's rows in order and emit one row per key from its final state.

    ``update(state, row)`` gets the state (None for a key's first row) and a tuple of
    ``value_cols``; ``finish(key, state)`` returns the key's output row as a dict.
    """
    keys, order, value_cols = list(keys), list(order), list(value_cols)
    parts = (
        df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    ).sortWithinPartitions(*keys, *order)
    names = [f.name for f in schema.fields] if isinstance(schema, StructType) else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            if batch.empty:
                continue
            done = []
            key_rows = zip(*[batch[k].tolist() for k in keys])
            value_rows = zip(*[batch[c].tolist() for c in value_cols])
            for key, row in zip(key_rows, value_rows):
                if current is None or not _same_key(key, current):
                    if current is not None:
                        done.append(finish(current, state))
                    current, state = key, None
                state = update(state, row)
            if done:
                yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([finish(current, state)], columns=names)

    return parts.mapInPandas(run, schema=schema)
