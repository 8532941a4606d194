"""Derived tables written once per state of their source, then read like landed tables.

Several jobs read the same derived data (the validated position history, the decoded booking
events).  Writing it once to the session's checkpoint location and reading it back gives every
job a plain, pruned Parquet scan instead of a recomputation, and lets operators with two
branches over the same input read it twice rather than rebuild it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.session import fingerprint, scratch_path, use_utc
from quayside.sources.tables import table_path

_TABLES: dict[tuple[str, str, str, str], str] = {}


def derived_table(
    spark: SparkSession,
    name: str,
    data_dir: str,
    source: str,
    build: Callable[[], DataFrame],
    write: Callable[[DataFrame, str], None] | None = None,
) -> DataFrame:
    """``build()`` written once and read back as Parquet; written anew when the table ``source`` has changed."""
    use_utc(spark)
    key = (spark.sparkContext.applicationId, name, data_dir, fingerprint(table_path(data_dir, source)))
    path = _TABLES.get(key)
    if path is None:
        path = scratch_path(spark, name)
        df = build()
        if write is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            write(df, path)
        _TABLES[key] = path
    return spark.read.parquet(path)
