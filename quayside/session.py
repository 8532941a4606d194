"""Session settings the jobs rely on.

All times in the data are UTC, so the session time zone is pinned to UTC before any
timestamp is turned into a date, hour or text.  Checkpoints (used to cut long lineages)
go to the folder the cluster names in ``spark.checkpoint.dir``; only when nothing is set
do we pick a folder under the warehouse directory, which is shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set from configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint location for tables a job writes for itself."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(path: str):
    """Hadoop's file system for a path, whatever its scheme, and the path as Hadoop has it."""
    spark = SparkSession.builder.getOrCreate()
    name = spark._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark._jsc.hadoopConfiguration()), name


def exists(path: str) -> bool:
    files, name = _file_system(path)
    return files.exists(name)


def list_names(path: str) -> list[str]:
    """Names of the entries of a folder; none if there is no such folder."""
    files, name = _file_system(path)
    return [e.getPath().getName() for e in files.listStatus(name)] if files.exists(name) else []


def fingerprint(path: str) -> str:
    """Changes when a file under ``path`` is added, removed or rewritten."""
    files, name = _file_system(path)
    if not files.exists(name):
        return ""
    found, entries = [], files.listFiles(name, True)
    while entries.hasNext():
        e = entries.next()
        found.append(f"{e.getPath()}:{e.getLen()}:{e.getModificationTime()}")
    return "|".join(sorted(found))


def complete_versions(path: str) -> list[int]:
    """Numbers N of the folders ``v=N`` under ``path`` that were written to the end."""
    numbers = [int(n[2:]) for n in list_names(path) if n.startswith("v=") and n[2:].isdigit()]
    return sorted(n for n in numbers if exists(f"{path}/v={n}/_SUCCESS"))
