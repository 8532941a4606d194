"""The streaming ingest equals the batch jobs over several micro-batches, restarts and replays."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.plans import tracking as tr
from quayside.streaming import tracking as st
from tests.compare import same_rows


def _split(src: str, dst: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(dst, f"position_events-{i:02d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(lo, hi - lo), path)
    return paths


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def split_source(tmp_path, data_root):
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _split(f"{data_root}/odd/position_events.parquet", str(staged), 4)
    return tmp_path, paths


def test_stream_equals_batch_with_restart_and_replay(spark, data_root, split_source):
    tmp_path, paths = split_source
    source = tmp_path / "source"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # first run sees two files, one per micro-batch
    for p in paths[:2]:
        os.link(p, source / os.path.basename(p))
    st.start_tracking_ingest(spark, str(source), out, ckpt, files_per_batch=1).awaitTermination()
    # restart with two more files: progress resumes after the committed batches
    for p in paths[2:]:
        os.link(p, source / os.path.basename(p))
    st.start_tracking_ingest(spark, str(source), out, ckpt, files_per_batch=1).awaitTermination()
    # replay the last batch as if its commit had been lost: outputs must not change
    before = sorted(_rows(st.read_archive(spark, out)))
    commits = sorted(os.listdir(os.path.join(ckpt, "commits")), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(os.path.join(ckpt, "commits", commits[-1]))
    crc = os.path.join(ckpt, "commits", f".{commits[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    st.start_tracking_ingest(spark, str(source), out, ckpt, files_per_batch=1).awaitTermination()
    after = sorted(_rows(st.read_archive(spark, out)))
    assert before == after

    data_dir = f"{data_root}/odd"
    batch_history = tr.tracking_ingest(spark, data_dir)
    ok, a, b = same_rows(_rows(st.read_history(spark, out)), _rows(batch_history))
    assert ok, (a, b)
    ok, a, b = same_rows(_rows(st.read_snapshot_table(spark, out)), _rows(tr.container_snapshot_stream(spark, data_dir)))
    assert ok, (a, b)
    ok, a, b = same_rows(
        _rows(st.read_alerts(spark, out)),
        _rows(tr.restricted_zone_alerts(spark, data_dir)),
    )
    assert ok, (a, b)
    positions = tr.log_positions(tr.position_events(spark, data_dir))
    assert len(after) == positions.count()
    quarantined = spark.read.parquet(f"{out}/quarantine")
    expected = tr.position_validation(spark, data_dir).where(F.col("reason").isin(st.REJECTS)).count()
    assert quarantined.count() == expected


def test_archive_is_partitioned_by_arrival_hour(spark, data_root):
    arch = st.position_archive_hourly(spark, f"{data_root}/sf0.001")
    positions = tr.log_positions(tr.position_events(spark, f"{data_root}/sf0.001"))
    assert arch.count() == positions.count()
    bad = arch.where((F.col("day") != F.to_date("received_at")) | (F.col("hour") != F.hour("received_at")))
    assert bad.count() == 0
