"""Runnable streaming pipelines over one lake folder.

Each job runs its streams with ``availableNow`` (drain what is there, then
stop) under a fresh folder in the session's checkpoint root, finishes any
windows or buffers a finite replay leaves open, and returns the final table.
On a cluster the same functions run continuously by passing
``available_now=False`` to the stream builders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.session import scratch_dir
from strata.streaming import devices
from strata.streaming.accounts import CHANGE_SCHEMA, AccountUpserter, upsert_stream
from strata.streaming.orders import (EVENT_SCHEMA, MESSAGE_SCHEMA, BurstAlerter, OrderEventCleaner,
                                     clean_messages, drain_windows, final_watermark, folder_stream, land_messages,
                                     release_bucket, reorder_stream, running_totals_stream, table_stream,
                                     windowed_revenue_stream)
from strata.streaming.sinks import AppendSink, KeyedDeltaSink, fan_out


class OrderLayers:
    """Raw and clean layers of the order-event stream, each with its own checkpoint."""

    def __init__(self, spark: SparkSession, source: str, work: str, name: str = "order_events",
                 max_files_per_trigger: int | None = None, pattern: str | None = None):
        self.spark = spark
        self.source = source
        self.work = work.rstrip("/")
        self.name = name
        self.max_files = max_files_per_trigger
        self.pattern = pattern
        self.raw_path = f"{self.work}/raw"
        self.cleaner = OrderEventCleaner(f"{self.work}/clean")

    def land(self) -> None:
        stream = table_stream(self.spark, self.source, self.name, MESSAGE_SCHEMA, self.max_files, self.pattern)
        land_messages(stream, self.raw_path, f"{self.work}/_checkpoints/raw").awaitTermination()

    def clean(self) -> None:
        """Takes all that has landed at once: files of one landing batch are in no order, and the watermark must not run ahead of any.

        Messages are dealt out before they are parsed, as one large source file lands as one file too.
        """
        raw = self.spark.readStream.schema(MESSAGE_SCHEMA).parquet(self.raw_path).repartition("log_partition", "log_offset")
        clean_messages(raw, self.cleaner, f"{self.work}/_checkpoints/clean")

    def run(self) -> "OrderLayers":
        self.land()
        self.clean()
        return self

    def raw(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.raw_path)

    def events(self) -> DataFrame:
        return self.cleaner.events(self.spark)

    def event_stream(self) -> DataFrame:
        return folder_stream(self.spark, self.cleaner.clean.root, EVENT_SCHEMA, self.max_files)


def _layers(spark: SparkSession, root: str, label: str) -> OrderLayers:
    return OrderLayers(spark, root, scratch_dir(spark, label)).run()


def run_stream_land_order_events(spark: SparkSession, root: str) -> DataFrame:
    layers = OrderLayers(spark, root, scratch_dir(spark, "stream-land"))
    layers.land()
    return layers.raw()


def run_stream_parse_orders(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root, "stream-parse").events().select("order_id", "event_time", "amount", "region",
                                                                "received_at")


def run_stream_late_events(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root, "stream-late")
    late = layers.cleaner.late.read(spark)
    if late is None:
        return spark.createDataFrame([], "log_partition int, log_offset bigint, order_id bigint, "
                                         "event_time timestamp, received_at timestamp, lateness_seconds double")
    return late


def _windowed(spark: SparkSession, root: str, label: str, size: str, slide: str | None) -> DataFrame:
    layers = _layers(spark, root, label)
    sink = AppendSink(f"{layers.work}/windows")
    q = windowed_revenue_stream(layers.event_stream(), sink, f"{layers.work}/_checkpoints/windows", size, slide)
    q.awaitTermination()
    return drain_windows(sink.read(spark), layers.events(), final_watermark(q), size, slide)


def run_stream_revenue_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return _windowed(spark, root, "stream-minute", "1 minute", None)


def run_stream_hopping_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _windowed(spark, root, "stream-hopping", "10 minutes", "5 minutes")


def run_stream_running_totals(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root, "stream-totals")
    sink = KeyedDeltaSink(f"{layers.work}/totals", ["region"])
    running_totals_stream(layers.event_stream(), sink, f"{layers.work}/_checkpoints/totals").awaitTermination()
    out = sink.read(spark)
    return out.select("region", "revenue", "orders", "last_event_time")


def run_stream_burst_alert(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root, "stream-burst")
    alerter = BurstAlerter(f"{layers.work}/burst", layers.cleaner)
    w = layers.event_stream().select("event_time").writeStream.foreachBatch(alerter).option(
        "checkpointLocation", f"{layers.work}/_checkpoints/burst").trigger(availableNow=True)
    q = w.start()
    q.awaitTermination()
    last = (q.lastProgress or {}).get("batchId", 0)
    alerter.drain(spark, int(last) + 1)
    return alerter.read(spark)


def drain_release(emitted: DataFrame | None, events: DataFrame) -> DataFrame:
    """Released buckets plus the buckets still buffered when a finite replay ended, numbered the same way."""
    b = release_bucket(events)
    if emitted is not None:
        done = emitted.select(F.col("region").alias("_r"), F.col("bucket_start").alias("_b")).distinct()
        b = b.join(done, F.col("region").eqNullSafe(F.col("_r")) & (F.col("bucket_start") == F.col("_b")),
                   "left_anti")
    w = Window.partitionBy("region", "bucket_start").orderBy("event_time", "order_id")
    rest = b.select("region", "bucket_start", F.row_number().over(w).cast("long").alias("seq"), "order_id",
                    "event_time", "amount")
    return rest if emitted is None else emitted.select(*rest.columns).unionByName(rest)


def run_stream_reorder_events(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root, "stream-reorder")
    sink = AppendSink(f"{layers.work}/released")
    reorder_stream(layers.event_stream(), sink, f"{layers.work}/_checkpoints/reorder").awaitTermination()
    return drain_release(sink.read(spark), layers.events())


def run_stream_fan_out_sinks(spark: SparkSession, root: str) -> DataFrame:
    """Parsed events written to three sinks per micro-batch; returns the row count each sink holds."""
    layers = _layers(spark, root, "stream-fan-out")
    every = AppendSink(f"{layers.work}/fan/all_events")
    big = AppendSink(f"{layers.work}/fan/large_orders")
    latest = KeyedDeltaSink(f"{layers.work}/fan/latest_by_order", ["order_id"])

    def large(df, batch_id):
        big(df.filter(F.col("amount") >= 250), batch_id)

    w = layers.event_stream().writeStream.foreachBatch(fan_out(every, large, latest)).option(
        "checkpointLocation", f"{layers.work}/_checkpoints/fan").trigger(availableNow=True)
    w.start().awaitTermination()
    parts = []
    for name, sink in [("all_events", every), ("large_orders", big), ("latest_by_order", latest)]:
        d = sink.read(spark)
        n = 0 if d is None else d.count()
        parts.append((name, n))
    return spark.createDataFrame(parts, "sink string, rows bigint")


def _device_stream(spark: SparkSession, root: str):
    return table_stream(spark, root, "device_readings", devices.READING_SCHEMA)


def _device_readings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(devices.READING_SCHEMA).parquet(f"{root.rstrip('/')}/device_readings.parquet")


def run_stream_device_sessions(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "stream-sessions")
    sink = AppendSink(f"{work}/sessions")
    devices.sessions_stream(_device_stream(spark, root), sink, f"{work}/_checkpoints/sessions").awaitTermination()
    return devices.drain_sessions(sink.read(spark), _device_readings(spark, root))


def run_stream_temperature_alerts(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "stream-alerts")
    sink = AppendSink(f"{work}/alerts")
    q = devices.alerts_stream(_device_stream(spark, root), sink, f"{work}/_checkpoints/alerts")
    q.awaitTermination()
    return devices.drain_alerts(sink.read(spark), _device_readings(spark, root), final_watermark(q))


def run_stream_upsert_accounts(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "stream-accounts")
    upserter = AccountUpserter(f"{work}/state")
    changes = table_stream(spark, root, "account_changes", CHANGE_SCHEMA)
    upsert_stream(changes, upserter, f"{work}/_checkpoints/state").awaitTermination()
    return upserter.current(spark)

