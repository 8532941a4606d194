"""Readers for the landed Parquet tables.

Each table sits in ``<data_dir>/<name>.parquet``.  Readers select only the columns a job
names, so the Parquet scan prunes the rest (``ReadSchema`` in the plan), and leave filters
to Catalyst, which pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Read one landed table, optionally pruned to ``columns``."""
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


MAX_UPLOAD_BYTES = 52_428_800  # 50 MiB


def binary_uploads(spark: SparkSession, path: str, glob: str = "*", max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Uploaded files as rows: path, size, modification time, MD5 content hash and the bytes.

    Files over ``max_bytes`` are kept with ``reject`` set and without a hash, so they never
    enter the catalogue.  Spark's binaryFile source lists no row for an empty file; the
    upload audit table (``bol_uploads``) is where empty uploads show up.
    """
    from pyspark.sql import functions as F

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    # the length filter is pushed into the file listing, so rejected files' bytes are never read
    accepted = files.where((F.col("length") > 0) & (F.col("length") <= max_bytes)).select(
        F.col("path").alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("uploaded_at"),
        F.md5("content").alias("content_hash"),
        F.col("content"),
        F.lit(None).cast("string").alias("reject"),
    )
    rejected = files.where(F.col("length") > max_bytes).select(
        F.col("path").alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("uploaded_at"),
        F.lit(None).cast("string").alias("content_hash"),
        F.lit(None).cast("binary").alias("content"),
        F.lit("TOO_LARGE").alias("reject"),
    )
    return accepted.unionByName(rejected)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Large text files as one row per line (column ``value``), split across tasks."""
    return spark.read.text(path)
