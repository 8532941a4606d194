"""Every job that has reference SQL returns the same rows as DuckDB on the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and keys).
"""

import importlib

import pytest

from tests.compare import compare

MODULES = ["tracking", "bookings", "eventlog", "pricing", "notifications", "documents", "vessels", "trips", "intake", "references", "errorlog", "outages", "reefers", "invoices", "availability"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"quayside.plans.{m}")
        for attr in sorted(dir(mod)):
            job = getattr(mod, attr[:-4].lower(), None)
            if attr.endswith("_SQL") and getattr(job, "__module__", None) == mod.__name__:  # not what it imports
                out.append((m, attr[:-4].lower(), attr))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,const", _cases())
def test_matches_reference_sql(spark, data_root, folder, module, name, const):
    mod = importlib.import_module(f"quayside.plans.{module}")
    data_dir = f"{data_root}/{folder}"
    ok, msg = compare(getattr(mod, name)(spark, data_dir), data_dir, getattr(mod, const))
    assert ok, msg
