"""Physical plans: pruning reaches the scans, top-N limits run before the shuffle, and no
query plans a cartesian product."""

import importlib

import pytest

from quayside.plans import bookings as bk
from quayside.plans import pricing as pr
from quayside.plans import tracking as tr

MODULES = ["tracking", "bookings", "eventlog", "pricing", "notifications", "documents"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_scan_is_pruned_and_filtered(spark, data_root):
    plan = _plan(tr.tracking_ingest(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(lat), IsNotNull(lon)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ["temp_c", "device_note", "source"]:
        assert unused not in read_schema


def test_history_range_prunes_month_partitions(spark, data_root):
    df = tr.container_history_range(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    filters = plan.split("PartitionFilters: ")[1].split("\n")[0]
    assert "month" in filters and filters != "[]"


def test_top_n_limits_before_the_shuffle(spark, data_root):
    plan = _plan(tr.recent_positions_per_container(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan
    plan = _plan(bk.top_bookings_per_origin(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"quayside.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out.append((m, attr[:-4].lower()))
    return out


@pytest.mark.parametrize("module,name", _jobs())
def test_no_cartesian_product(spark, data_root, module, name):
    fn = getattr(importlib.import_module(f"quayside.plans.{module}"), name)
    plan = _plan(fn(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_quotes_meet_surcharges_without_nested_loops(spark, data_root):
    assert "NestedLoop" not in _plan(pr.freight_quote(spark, f"{data_root}/sf0.001"))
