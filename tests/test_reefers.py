"""Temperature excursions on rows made up for the test."""

import datetime as dt
import json

from quayside.plans import reefers

START = dt.datetime(2025, 10, 1)


def test_setpoints_are_numbers_in_whole_json(spark):
    given = ['{"reefer": {"setpoint_c": -18}}', '{"reefer": {"setpoint_c": 2.5}, "hazmat": true}', '{"reefer": {"setpoint_c": "5"}}',
             '{"reefer": {"setpoint_c": "NaN"}}', '{"reefer": {"setpoint_c": 5}', '{"setpoint_c": 5}', '{"reefer": 5}', "", None]
    frame = spark.createDataFrame([(i, a) for i, a in enumerate(given)], "i int, attrs string")
    found = frame.select("i", reefers.setpoint(frame.attrs).alias("s")).orderBy("i").collect()
    assert [r.s for r in found] == [-18.0, 2.5] + [None] * 7


def test_excursions_are_found_and_published(spark, tmp_path):
    """Too warm turning too cold stays one excursion across hours; exactly 3 degrees off is in range."""
    temps = [4.0, 7.0, 7.1, 0.9, 9.0, -1.0, 4.0, 8.0]
    rows = [("AAAU0000001", START + dt.timedelta(minutes=50 * i), 4.0, t) for i, t in enumerate(temps)]
    rows.append(("AAAU0000002", START, -18.0, -18.0))
    found = reefers.excursions(spark.createDataFrame(rows, "container_id string, ts timestamp, setpoint_c double, temp_c double"))
    at = lambda i: START + dt.timedelta(minutes=50 * i)
    want = [("AAAU0000001", at(2), at(5), 4, 4.0, 9.0), ("AAAU0000001", at(7), at(7), 1, 4.0, 8.0)]
    assert [tuple(r) for r in found.orderBy("start_ts").collect()] == want
    reefers.publish(found, f"{tmp_path}/log")
    log = spark.read.parquet(f"{tmp_path}/log").orderBy("offset").collect()
    assert [(r.key, r.offset, json.loads(r.value)["worstC"]) for r in log] == [("AAAU0000001", 0, 9.0), ("AAAU0000001", 1, 8.0)]
