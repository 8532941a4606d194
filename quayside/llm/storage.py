"""Intermediate tables and files in the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from quayside.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared scratch folder and read it again.

    This cuts the lineage, survives lost executors, and gives later joins real table sizes.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    schema = df.schema
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files that tasks write themselves; local URIs come as plain paths."""
    path = scratch_path(spark, name)
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if "://" in path:
        from pyarrow import fs

        system, inner = fs.FileSystem.from_uri(path)
        system.create_dir(inner)
    else:
        os.makedirs(path, exist_ok=True)
    return path


def write_bytes(path: str, parts: list) -> None:
    """Write a whole file under a name of its own, then rename it: a repeated task leaves one good file."""
    own = f"{path}.{uuid.uuid4().hex}"
    if "://" in path:
        from pyarrow import fs

        system, inner = fs.FileSystem.from_uri(own)
        with system.open_output_stream(inner) as out:
            for part in parts:
                out.write(part)
        system.move(inner, fs.FileSystem.from_uri(path)[1])
        return
    with open(own, "wb") as out:
        for part in parts:
            out.write(part)
    os.replace(own, path)


def read_bytes(path: str) -> memoryview:
    """A file's contents, memory-mapped where the folder is mounted."""
    import pyarrow as pa

    if "://" in path:
        from pyarrow import fs

        system, inner = fs.FileSystem.from_uri(path)
        with system.open_input_file(inner) as source:
            return memoryview(source.read())
    with pa.memory_map(path) as source:
        return memoryview(source.read_buffer())
