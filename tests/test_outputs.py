"""Jobs that write tables: contents agree with the batch results and reruns add nothing."""

from pyspark.sql import functions as F

from quayside.plans import documents as dc
from quayside.plans import notifications as nt
from quayside.streaming import notifications as sn
from tests.compare import same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_dispatch_stream_equals_batch_and_replays_nothing(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    sn.start_dispatch(spark, data_dir, data_dir, out, ck).awaitTermination()
    first = sorted(_rows(sn.read_dispatched(spark, out)))
    # a fresh checkpoint re-reads every request: the processed-id table skips them all
    sn.start_dispatch(spark, data_dir, data_dir, out, str(tmp_path / "ck2")).awaitTermination()
    assert sorted(_rows(sn.read_dispatched(spark, out))) == first
    ok, a, b = same_rows(first, _rows(nt.notification_dispatch(spark, data_dir)))
    assert ok, (a, b)
    channels = {r.channel for r in spark.read.parquet(f"{out}/queue").select("channel").distinct().collect()}
    assert channels <= {"EMAIL", "SMS", "PUSH", "WS"}


def test_document_processing_outputs(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    paths = dc.run_document_processing(spark, data_dir, str(tmp_path / "docs"))
    stages = dc.document_processing(spark, data_dir)
    ready = stages.where(F.col("stage") == "READY").count()
    assert spark.read.parquet(paths["ready_events"]).count() == ready
    assert spark.read.parquet(paths["quarantine"]).count() == stages.where(F.col("stage") == "QUARANTINE").count()
    assert spark.read.parquet(paths["rejected"]).count() == stages.where(F.col("stage") == "REJECTED").count()
    ok, a, b = same_rows(_rows(spark.read.parquet(paths["catalogue"])), _rows(dc.document_catalog(spark, data_dir)))
    assert ok, (a, b)
