"""Streaming telemetry: activity sessions and temperature alerts.

Readings more than 30 minutes late (received_at minus ts) are left out by a
row rule; the 30-minute watermark then bounds session and window state
without dropping any reading the rule keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

READING_SCHEMA = "device_id STRING, site STRING, ts TIMESTAMP, temp DOUBLE, humidity DOUBLE, received_at TIMESTAMP"
LATE_LIMIT = "INTERVAL 30 MINUTES"
WATERMARK = "30 minutes"


def on_time(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("received_at") <= F.col("ts") + F.expr(LATE_LIMIT))


def sessions(readings: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Sessions per device closing after ``gap`` idle time (a gap of exactly ``gap`` continues)."""
    g = readings.groupBy("device_id", F.session_window("ts", gap).alias("s")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("readings"),
        F.avg("temp").alias("mean_temp"))
    return g.select("device_id", "session_start", "session_end", "readings", "mean_temp")


def temperature_windows(readings: DataFrame, size: str = "5 minutes") -> DataFrame:
    g = readings.groupBy("device_id", F.window("ts", size).alias("w")).agg(
        F.avg("temp").alias("mean_temp"), F.count("temp").alias("readings"))
    return g.select("device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "mean_temp", "readings")


def temperature_alerts(readings: DataFrame, limit: float = 35.0, size: str = "5 minutes") -> DataFrame:
    return temperature_windows(readings, size).filter(F.col("mean_temp") > limit)


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool, interval: str) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def sessions_stream(readings: DataFrame, sink, checkpoint: str, available_now: bool = True,
                    interval: str = "30 seconds") -> StreamingQuery:
    """Append each session once the watermark shows it can no longer grow."""
    s = sessions(on_time(readings).withWatermark("ts", WATERMARK))
    return _start(s, sink, checkpoint, "append", available_now, interval)


def alerts_stream(readings: DataFrame, sink, checkpoint: str, limit: float = 35.0, available_now: bool = True,
                  interval: str = "30 seconds") -> StreamingQuery:
    """Append each closed five-minute window whose mean temperature exceeds ``limit``."""
    a = temperature_alerts(on_time(readings).withWatermark("ts", WATERMARK), limit)
    return _start(a, sink, checkpoint, "append", available_now, interval)


def drain_sessions(emitted: DataFrame | None, readings: DataFrame) -> DataFrame:
    """Emitted sessions plus those still open when a finite replay ended.

    Emitted sessions are final, so each device's later readings (after its last
    emitted session) are sessionized in batch.
    """
    r = on_time(readings)
    if emitted is None:
        return sessions(r)
    last = emitted.groupBy("device_id").agg(F.max("session_end").alias("_last"))
    rest = r.join(last, "device_id", "left").filter(F.col("_last").isNull() | (F.col("ts") > F.col("_last")))
    return emitted.unionByName(sessions(rest.drop("_last")))


def drain_alerts(emitted: DataFrame | None, readings: DataFrame, watermark: str | None,
                 limit: float = 35.0) -> DataFrame:
    """Emitted alert windows plus alerts among windows still open when a finite replay ended."""
    batch = temperature_alerts(on_time(readings), limit)
    if emitted is None or watermark is None:
        return batch
    return emitted.unionByName(batch.filter(F.col("window_end") > F.to_timestamp(F.lit(watermark))))
