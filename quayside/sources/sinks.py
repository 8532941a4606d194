"""Writing job outputs.

Parquet folders are never overwritten while they may be read: table changes are written to a
new folder (:func:`write_new_table`), and appends are made exactly-once by excluding rows
whose key is already stored (:func:`append_new`), reading only the stored partitions the new
rows touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import exists


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = df.repartitionByRange(*partition_by, *(c for c in df.columns if c not in partition_by)).write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(path)


def append_new(
    df: DataFrame,
    path: str,
    keys: list[str],
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> None:
    """Append the rows of ``df`` whose ``keys`` are not stored under ``path`` yet.

    With ``partition_by``, the first partition column's values present in ``df`` (a handful of
    days or months, never rows) are collected to prune the stored table, so the cost of an
    append does not grow with the table.  ``sort_by`` orders rows within each written file.
    Rerunning an append adds nothing.
    """
    spark = df.sparkSession
    fresh = df
    if exists(path):
        stored = spark.read.schema(df.schema).parquet(path)  # an empty write leaves no file to infer it from
        if partition_by:
            first = partition_by[0]
            touched = [r[0] for r in df.select(first).distinct().collect()]
            stored = stored.where(F.col(first).isin(touched))
        fresh = df.join(stored.select(*keys).distinct(), keys, "left_anti").select(*df.columns)
    if partition_by:
        # The row keys split a partition that holds most of the rows among several tasks.
        fresh = fresh.repartitionByRange(*dict.fromkeys([*partition_by, *(sort_by or []), *keys]))
    if sort_by:
        fresh = fresh.sortWithinPartitions(*sort_by)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
