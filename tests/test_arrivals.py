"""Learned arrival times beat the plain estimate on later voyages."""

from quayside.plans import arrivals
from quayside.sources.tables import read_table


def test_error_on_later_voyages(spark, data_root):
    rows = arrivals.eta_learned(spark, f"{data_root}/sf0.1").collect()
    assert rows and rows[0].error_h < 0.8 * rows[0].simple_error_h
    assert all(r.eta > r.departed_at for r in rows)


def test_odd_voyages(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = arrivals.eta_learned(spark, data_dir).collect()
    table = read_table(spark, data_dir, "container_voyages")
    assert len(rows) == table.where("discharged_at IS NULL OR discharged_at <= departed_at").count()
    empty = arrivals.described(table.limit(0), read_table(spark, data_dir, "port_conditions"))
    assert empty.count() == 0
