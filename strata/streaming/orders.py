"""Structured Streaming over the order-event message log, in three layers with one checkpoint each.

1. ``land_messages``: the message log, untouched, into an append-only raw
   table (file sink, exactly once through its checkpoint and commit log).
2. The clean layer: each payload is parsed once.  Malformed ones go to quarantine
   with their text, late ones (more than ten minutes after their event time) to a
   side output with a per-batch count, and the others, typed, to a table that the
   deduplication streams from.  Of the copies of an event, one row per (order_id,
   event_time), keyed state holds the earliest received until the watermark says
   that no other copy can still arrive in time; then the row is released and
   forgotten.  State thus covers the last ten minutes, however long the stream runs.
3. Aggregates over the clean events: windowed revenue (append mode emits only
   closed windows), running totals (update mode), burst alerts and an ordered
   release buffer with custom state.

Every sink writes one folder per batch id, so replays after a failure rewrite
instead of duplicating.  For a finite replay (``availableNow``), ``drain``
helpers compute the windows still open when the source runs dry, which append
mode would otherwise withhold.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strata.plans.events import burst_alerts, parse_orders, window_revenue
from strata.session import ship_package
from strata.streaming.sinks import BATCH, AppendSink, KeyedDeltaSink, batch_folder, read_batches

MESSAGE_SCHEMA = "log_partition INT, log_offset BIGINT, msg_key STRING, payload STRING, received_at TIMESTAMP"
PARSED_SCHEMA = "order_id BIGINT, event_time TIMESTAMP, amount DOUBLE, region STRING, received_at TIMESTAMP, log_partition INT, log_offset BIGINT"
EVENT_SCHEMA = "order_id BIGINT, event_time TIMESTAMP, amount DOUBLE, region STRING, received_at TIMESTAMP"
WATERMARK = "10 minutes"


def table_stream(spark: SparkSession, folder: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """Stream one stored table, be it a single file or a folder of files, or the files matching ``pattern``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern is None:
        files = spark.read.schema(schema).parquet(f"{folder}/{name}.parquet").inputFiles()
        if not any(file.endswith(f"/{name}.parquet") for file in files):
            return reader.option("recursiveFileLookup", "true").parquet(f"{folder}/{name}.parquet")
    return reader.option("pathGlobFilter", pattern or f"{name}.parquet").parquet(folder)


def folder_stream(spark: SparkSession, folder: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file below a folder, such as a layer written by an earlier stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("pathGlobFilter", "*.parquet").parquet(folder)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def land_messages(messages: DataFrame, raw_path: str, checkpoint: str, available_now: bool = True,
                  interval: str = "30 seconds") -> StreamingQuery:
    """Append the message log untouched into the raw table; the checkpoint records consumed files."""
    w = (messages.writeStream.format("parquet").option("path", raw_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(w, available_now, interval).start()


def first_copies(parsed: DataFrame) -> DataFrame:
    """The earliest received copy of each event, from the stream of parsed events that arrived in time.

    Events must come in the order they were received; within that order the
    split into micro-batches does not matter.
    """
    first = F.min(F.struct("received_at", "log_partition", "log_offset", "amount", "region")).alias("first")
    return parsed.withWatermark("event_time", WATERMARK).groupBy("order_id", "event_time").agg(first)


def event_rows(first: DataFrame) -> DataFrame:
    return first.select("order_id", "event_time", "first.amount", "first.region", "first.received_at")


class OrderEventCleaner:
    """Sinks of the clean layer: parsed events, quarantine, late messages and released events."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.parsed = AppendSink(f"{self.root}/parsed")
        self.clean = AppendSink(f"{self.root}/clean")
        self.quarantine = AppendSink(f"{self.root}/quarantine")
        self.late = AppendSink(f"{self.root}/late")
        self.late_counts = AppendSink(f"{self.root}/late_counts")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Parsed events and side outputs of one micro-batch of raw messages."""
        p = parse_orders(batch).withColumn("payload", F.when(~F.col("well_formed"), F.col("payload"))).persist()
        try:
            self.parsed(p.filter(F.col("well_formed") & ~F.col("late")).select(
                "order_id", "event_time", "amount", "region", "received_at", "log_partition", "log_offset"), batch_id)
            self.quarantine(p.filter(~F.col("well_formed")).select("log_partition", "log_offset", "received_at",
                                                                   "payload"), batch_id)
            late = p.filter(F.col("well_formed") & F.col("late")).select(
                "log_partition", "log_offset", "order_id", "event_time", "received_at",
                ((F.unix_micros("received_at") - F.unix_micros("event_time")) / 1_000_000.0).alias("lateness_seconds"))
            self.late(late, batch_id)
            self.late_counts(late.agg(F.count(F.lit(1)).alias("late_messages"))
                             .withColumn("batch_id", F.lit(batch_id)), batch_id)
        finally:
            p.unpersist()

    def parsed_stream(self, spark: SparkSession) -> DataFrame:
        """Parsed events as they are written; the pattern allows for a start before the first batch."""
        return folder_stream(spark, f"{self.parsed.root}/{BATCH}=*", PARSED_SCHEMA)

    def release(self, first: DataFrame, batch_id: int) -> None:
        """Events whose copies have all arrived, without those that an earlier finite replay handed out."""
        rows = event_rows(first)
        early = read_batches(first.sparkSession, f"{self.clean.root}/{BATCH}=-*")
        if early is not None:
            rows = rows.join(early.select("order_id", "event_time"), ["order_id", "event_time"], "left_anti")
        self.clean(rows, batch_id)

    def release_rest(self, spark: SparkSession, checkpoint: str) -> None:
        """When a finite replay ends, the events of the last ten minutes are still in state; they become a batch of their own.

        Its negative number keeps it apart from the batches of a later run, which leave these events out.
        Running again without new messages adds nothing.
        """
        last = spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]
        if read_batches(spark, batch_folder(self.clean.root, -1 - last)) is not None:
            return
        rest = spark.read.format("statestore").load(checkpoint)
        value = F.col("value")[rest.schema["value"].dataType[0].name]
        self.release(rest.select("key.order_id", "key.event_time", value.alias("first")), -1 - last)

    def events(self, spark: SparkSession) -> DataFrame:
        out = self.clean.read(spark)
        return out if out is not None else spark.createDataFrame([], EVENT_SCHEMA)


def clean_messages(raw: DataFrame, cleaner: OrderEventCleaner, checkpoint: str, available_now: bool = True,
                   interval: str = "30 seconds") -> list[StreamingQuery]:
    """Starts the clean layer: one query that parses the messages and one, with state, for the events.

    A finite replay awaits the first before it starts the second, and hands out what that still holds.
    """
    messages = raw.writeStream.foreachBatch(cleaner).option("checkpointLocation", f"{checkpoint}/sides")
    queries = [_trigger(messages, available_now, interval).start()]
    if available_now:
        queries[0].awaitTermination()
    events = first_copies(cleaner.parsed_stream(raw.sparkSession)).writeStream.outputMode("append").foreachBatch(cleaner.release)
    queries.append(_trigger(events.option("checkpointLocation", f"{checkpoint}/events"), available_now, interval).start())
    if available_now:
        queries[1].awaitTermination()
        cleaner.release_rest(raw.sparkSession, f"{checkpoint}/events")
    return queries


def windowed_revenue_stream(events: DataFrame, sink, checkpoint: str, size: str, slide: str | None = None,
                            output_mode: str = "append", available_now: bool = True,
                            interval: str = "30 seconds") -> StreamingQuery:
    """Revenue per event-time window and region; append mode emits each window once it has closed."""
    agg = window_revenue(events.withWatermark("event_time", WATERMARK), size, slide)
    w = agg.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def final_watermark(query: StreamingQuery):
    """The event-time watermark a finished query reached, as a timestamp string, or None."""
    progress = query.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")


def drain_windows(emitted: DataFrame | None, events: DataFrame, watermark: str | None, size: str,
                  slide: str | None = None) -> DataFrame:
    """Closed windows already emitted plus the windows still open when a finite replay ended."""
    batch = window_revenue(events, size, slide)
    if watermark is None or emitted is None:
        return batch
    still_open = batch.filter(F.col("window_end") > F.to_timestamp(F.lit(watermark)))
    return emitted.select(*batch.columns).unionByName(still_open)


def running_totals_stream(events: DataFrame, sink: KeyedDeltaSink, checkpoint: str, available_now: bool = True,
                          interval: str = "30 seconds") -> StreamingQuery:
    """Checkpointed running revenue and orders per region in update mode."""
    agg = events.groupBy("region").agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"),
                                       F.max("event_time").alias("last_event_time"))
    w = agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


class BurstAlerter:
    """foreachBatch step: alert on events whose region exceeds ``limit`` events in the trailing span.

    An event is decided once the watermark (greatest event time seen minus the
    lateness bound) has passed it, so every event in its span has arrived.  The
    decision reads clean events of the span only; of the micro-batch itself only
    ``event_time`` is used.  ``drain`` decides the rest when a finite replay ends.
    """

    def __init__(self, root: str, clean: OrderEventCleaner, limit: int = 20, span_seconds: int = 60,
                 lateness_seconds: int = 600):
        self.root = root.rstrip("/")
        self.clean = clean
        self.limit = limit
        self.span = span_seconds
        self.lateness = lateness_seconds
        self.alerts = AppendSink(f"{self.root}/alerts")
        self.progress = AppendSink(f"{self.root}/progress")

    def _decided_until(self, spark: SparkSession, batch_id: int):
        prog = read_batches(spark, self.progress.root)
        if prog is None:
            return None
        return prog.filter(F.col(BATCH) < batch_id).agg(F.max("decided_until")).first()[0]

    def _decide(self, spark: SparkSession, lo, hi, batch_id: int) -> None:
        ev = self.clean.events(spark)
        span = F.expr(f"INTERVAL {self.span} SECONDS")
        window = ev
        if lo is not None:
            window = window.filter(F.col("event_time") > F.lit(lo) - span)
        if hi is not None:
            window = window.filter(F.col("event_time") <= F.lit(hi))
        alerts = burst_alerts(window, self.limit, self.span)
        if lo is not None:
            alerts = alerts.filter(F.col("event_time") > F.lit(lo))
        self.alerts(alerts, batch_id)
        done = hi
        if done is None:
            done = window.agg(F.max("event_time")).first()[0]
        self.progress(spark.createDataFrame([(batch_id, done)], "batch_id long, decided_until timestamp"), batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hi = batch.agg(F.max("event_time") - F.expr(f"INTERVAL {self.lateness} SECONDS")).first()[0]
        if hi is None:
            return
        lo = self._decided_until(spark, batch_id)
        if lo is not None and hi <= lo:
            return
        self._decide(spark, lo, hi, batch_id)

    def drain(self, spark: SparkSession, batch_id: int) -> None:
        self._decide(spark, self._decided_until(spark, batch_id), None, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        out = self.alerts.read(spark)
        return out if out is not None else spark.createDataFrame(
            [], "region string, order_id bigint, event_time timestamp, events_in_window bigint")


RELEASE_SCHEMA = ("region STRING, bucket_start TIMESTAMP, seq LONG, order_id BIGINT, event_time TIMESTAMP, "
                  "amount DOUBLE")
BUFFER_SCHEMA = "order_ids ARRAY<BIGINT>, times ARRAY<LONG>, amounts ARRAY<DOUBLE>"
RELEASE_BUCKET = "1 minute"


def _release(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Buffer one region's events of one event-time bucket; release them in order once the bucket closes.

    A bucket is closed when the watermark passes its end (or its timeout
    fires); its events are then sorted by event time and order id and
    numbered from 1.
    """
    region, bucket = key[0], key[1]
    bucket_end_ms = int(pd.Timestamp(bucket).value // 1_000_000) + 60_000
    parts = []
    if state.exists:
        ids, times, amounts = state.get
        parts.append(pd.DataFrame({"order_id": list(ids), "t": list(times), "amount": list(amounts)}))
    for f in frames:
        if len(f):
            parts.append(pd.DataFrame({"order_id": f["order_id"].astype("int64"),
                                       "amount": f["amount"].astype("float64"),
                                       "t": f["event_time"].astype("int64") // 1000}))
    closed = state.hasTimedOut or state.getCurrentWatermarkMs() >= bucket_end_ms
    if not parts:
        if state.exists and closed:
            state.remove()
        return
    buf = pd.concat(parts, ignore_index=True)
    if not closed:
        state.update(([int(x) for x in buf["order_id"]], [int(x) for x in buf["t"]],
                      [float(x) for x in buf["amount"]]))
        state.setTimeoutTimestamp(bucket_end_ms)
        return
    if state.exists:
        state.remove()
    ready = buf.sort_values(["t", "order_id"], kind="mergesort")
    yield pd.DataFrame({"region": region, "bucket_start": pd.Timestamp(bucket), "seq": range(1, len(ready) + 1),
                        "order_id": ready["order_id"].astype("int64").values,
                        "event_time": pd.to_datetime(ready["t"].astype("int64").values, unit="us"),
                        "amount": ready["amount"].astype("float64").values})


def release_bucket(events: DataFrame) -> DataFrame:
    return events.withColumn("bucket_start", F.window("event_time", RELEASE_BUCKET).start)


def reorder_stream(events: DataFrame, sink, checkpoint: str, available_now: bool = True,
                   interval: str = "30 seconds") -> StreamingQuery:
    """Release each region's events in event-time order, one closed one-minute bucket at a time.

    State is kept per (region, bucket), so a region carrying most of the
    traffic is spread over many small groups, each holding one minute of its
    events until the watermark passes the bucket's end.  A region's order is
    (bucket_start, seq).
    """
    ship_package(events.sparkSession)
    released = (release_bucket(events.withWatermark("event_time", WATERMARK)).groupBy("region", "bucket_start")
                .applyInPandasWithState(_release, RELEASE_SCHEMA, BUFFER_SCHEMA, "append",
                                        GroupStateTimeout.EventTimeTimeout))
    w = released.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def enrich(stream: DataFrame, reference: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Stream-static join: each micro-batch joins the reference table as it is read for that batch.

    File-based reference tables are re-listed per batch, so replacing their
    files refreshes the join without restarting the stream.
    """
    return stream.join(reference, on, how)


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  within: str, lateness: str) -> DataFrame:
    """Match two streams by key where the right event falls within ``within`` after the left one.

    Both sides carry a watermark of ``lateness``; together with the time bound
    in the join condition they let Spark drop buffered rows that can no longer
    match, so state stays bounded.
    """
    l = left.withWatermark(left_time, lateness).alias("l")
    r = right.withWatermark(right_time, lateness).alias("r")
    cond = ((F.col(f"l.{key}") == F.col(f"r.{key}")) & (F.col(f"r.{right_time}") >= F.col(f"l.{left_time}"))
            & (F.col(f"r.{right_time}") <= F.col(f"l.{left_time}") + F.expr(f"INTERVAL {within}")))
    return l.join(r, cond, "inner")
