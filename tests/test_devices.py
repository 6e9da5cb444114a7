import datetime as dt

import pytest

from strata.plans import devices
from tests.oracle import assert_same

CASES = [
    ("run_device_5min_series", "DEVICE_5MIN_SERIES_SQL"),
    ("run_device_forward_fill", "DEVICE_FORWARD_FILL_SQL"),
    ("run_device_unit_shift", "DEVICE_UNIT_SHIFT_SQL"),
    ("run_hourly_device_buckets", "HOURLY_DEVICE_BUCKETS_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_devices_match_sql(spark, odd_root, fn, sql):
    assert_same(getattr(devices, fn)(spark, odd_root), odd_root, getattr(devices, sql))


def test_anomalies_flag_injected_spikes(spark):
    start = dt.datetime(2026, 2, 1)
    rows = []
    for i in range(24 * 6):
        t = start + dt.timedelta(hours=i)
        temp = 20.0 + 3.0 * ((i % 24) / 24.0)
        if i in (50, 97):
            temp += 40.0  # made-up spikes for the test
        rows.append(("D1", "S", t, temp, 40.0, t))
    df = spark.createDataFrame(rows, devices_schema())
    flagged = {r.hour for r in devices.anomalies(df).filter("is_anomaly").collect()}
    assert flagged == {start + dt.timedelta(hours=50), start + dt.timedelta(hours=97)}


def devices_schema():
    return "device_id string, site string, ts timestamp, temp double, humidity double, received_at timestamp"
