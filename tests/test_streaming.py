import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import accounts
from strata.streaming import devices, jobs
from tests.oracle import spark_rows


def _same(a, b):
    ka = sorted(spark_rows(a), key=str)
    kb = sorted(spark_rows(b), key=str)
    assert len(ka) == len(kb)
    assert ka == kb


def test_device_streams_equal_batch(spark, data_root):
    readings = devices.on_time(jobs._device_readings(spark, data_root))
    _same(jobs.run_stream_device_sessions(spark, data_root), devices.sessions(readings))
    _same(jobs.run_stream_temperature_alerts(spark, data_root), devices.temperature_alerts(readings))


def test_account_upserts_equal_batch(spark, odd_root):
    _same(jobs.run_stream_upsert_accounts(spark, odd_root), accounts.run_apply_account_changes(spark, odd_root))


def test_interval_join_and_enrichment(spark):
    from strata.streaming.orders import enrich, interval_join
    base = tempfile.mkdtemp(prefix="strata-ij-")
    import datetime as dt
    t = dt.datetime(2026, 3, 1, 12)
    # made-up order and shipment events for the test
    spark.createDataFrame([(1, t), (2, t), (3, t)], "order_id long, placed_at timestamp").write.parquet(base + "/a")
    spark.createDataFrame([(1, t + dt.timedelta(minutes=5)), (2, t + dt.timedelta(hours=3)), (3, t)],
                          "order_id long, shipped_at timestamp").write.parquet(base + "/b")
    a = spark.readStream.schema("order_id long, placed_at timestamp").parquet(base + "/a")
    b = spark.readStream.schema("order_id long, shipped_at timestamp").parquet(base + "/b")
    j = interval_join(a, b, "order_id", "placed_at", "shipped_at", "1 hour", "2 hours")
    regions = spark.createDataFrame([(1, "EAST"), (3, "WEST")], "order_id long, region string")
    out = enrich(j.select(F.col("l.order_id").alias("order_id"), "shipped_at"), regions, "order_id")
    q = out.writeStream.format("memory").queryName("ij_out").option(
        "checkpointLocation", base + "/ckpt").trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted((r.order_id, r.region) for r in spark.table("ij_out").collect())
    assert got == [(1, "EAST"), (3, "WEST")]


def test_sinks_are_idempotent_on_replay(spark):
    from strata.streaming.sinks import AppendSink, KeyedDeltaSink, fan_out
    root = tempfile.mkdtemp(prefix="strata-sinks-")
    every = AppendSink(root + "/all")
    latest = KeyedDeltaSink(root + "/latest", ["k"])
    write = fan_out(every, latest)
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    b1 = spark.createDataFrame([("a", 3)], "k string, v int")
    write(b0, 0)
    write(b1, 1)
    write(b1, 1)
    write(b0, 0)
    assert every.read(spark).count() == 3
    assert sorted(tuple(r) for r in latest.read(spark).collect()) == [("a", 3), ("b", 2)]


def _messages(spark, rows):
    """Invented messages (offset, minute received, order, minute of the event, amount) as the log stores them."""
    start = F.lit(1772366400)
    m = spark.createDataFrame(rows, "log_offset long, received double, order_id long, at double, amount double")
    payload = F.to_json(F.struct("order_id", "amount", (start + F.col("at") * 60).alias("ts")))
    return m.select(F.lit(0).alias("log_partition"), "log_offset", F.lit(None).cast("string").alias("msg_key"), payload.alias("payload"),
                    F.timestamp_micros(((start + F.col("received") * 60) * 1_000_000).cast("long")).alias("received_at"))
