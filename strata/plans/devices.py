"""Device telemetry: regular series, forward fill, unit-shift detection, anomalies and hourly documents.

Per-device ordered work is split by day: a device that reports far more often
than the rest is spread over its days, and only small per-day summaries carry
state across day boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.sources.tables import Lake

BUCKET_SECONDS = 300


def five_minute_series(readings: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every bucket from each device's first to last reading, with counts, mean temperature and a fill flag."""
    step = seconds * 1_000_000
    b = readings.select("device_id", "temp", F.timestamp_micros(F.floor(F.unix_micros("ts") / step) * step)
                        .alias("bucket_start"))
    agg = b.groupBy("device_id", "bucket_start").agg(F.count(F.lit(1)).alias("_n"), F.avg("temp").alias("_mean"))
    span = agg.groupBy("device_id").agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    spine = span.select("device_id", F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {seconds} SECONDS")))
                        .alias("bucket_start"))
    j = spine.join(agg, ["device_id", "bucket_start"], "left")
    return j.select("device_id", "bucket_start", F.coalesce("_n", F.lit(0)).cast("bigint").alias("readings"),
                    F.coalesce("_mean", F.lit(0.0)).alias("mean_temp"), F.col("_n").isNull().alias("filled"))


def forward_fill(readings: DataFrame) -> DataFrame:
    """Each reading with the device's last known temperature carried over missing ones.

    Order per device: ts, received_at, non-null temp first, temp ascending.
    The fill is computed per device and day; the last known value of earlier
    days comes from a one-row-per-day summary.
    """
    order = [F.col("ts"), F.col("received_at"), F.col("temp").asc_nulls_last()]
    d = readings.select("device_id", "ts", "received_at", "temp").withColumn("_day", F.to_date("ts"))
    local = Window.partitionBy("device_id", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.last("temp", ignorenulls=True).over(local))
    key = F.struct(F.col("ts"), F.col("received_at"), F.col("temp"))
    last_known = (d.filter(F.col("temp").isNotNull()).groupBy("device_id", "_day")
                  .agg(F.max_by("temp", key).alias("_day_last")))
    days = d.select("device_id", "_day").distinct().join(last_known, ["device_id", "_day"], "left")
    before = Window.partitionBy("device_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select("device_id", "_day", F.last("_day_last", ignorenulls=True).over(before).alias("_carry"))
    out = d.join(carry, ["device_id", "_day"], "left")
    return out.select("device_id", "ts", "received_at", "temp", F.coalesce("_local", "_carry").alias("temp_filled"))


def unit_shifts(readings: DataFrame, jump: float = 15.0, days: int = 7) -> DataFrame:
    """Device-days whose mean temperature exceeds the mean of the previous ``days`` days' means by ``jump``."""
    daily = (readings.filter(F.col("temp").isNotNull()).groupBy("device_id", F.to_date("ts").alias("day"))
             .agg(F.avg("temp").alias("mean_temp")))
    w = Window.partitionBy("device_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    d = daily.withColumn("baseline", F.avg("mean_temp").over(w))
    shifted = F.coalesce(F.col("mean_temp") - F.col("baseline") > jump, F.lit(False))
    return d.select("device_id", "day", "mean_temp", "baseline", shifted.alias("shifted"))


def hourly_documents(readings: DataFrame) -> DataFrame:
    """One row per device and hour with its readings as an array sorted by ts, then temp (NULL last)."""
    hour = F.date_trunc("hour", "ts")
    item = F.struct(F.col("ts"), F.col("temp").isNull().alias("_null"), F.col("temp"))
    g = readings.groupBy("device_id", hour.alias("hour_start")).agg(
        F.sort_array(F.collect_list(item)).alias("_items"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"))
    arr = F.transform("_items", lambda x: F.struct(x["ts"].alias("ts"), x["temp"].alias("temp")))
    return g.select("device_id", "hour_start", arr.alias("readings"), F.size("_items").alias("reading_count"),
                    "min_temp", "max_temp")


def anomalies(readings: DataFrame, fence: float = 3.0, trend_hours: int = 3, min_spread: float = 1.0) -> DataFrame:
    """Decompose each device's hourly mean temperature and flag outlying hours.

    trend: centred moving median over +/- ``trend_hours`` hours (robust to the
    spikes being looked for); seasonal: median of the detrended value per device
    and hour of day; residual: the rest.  An hour is an anomaly when its
    residual lies outside the device's Tukey fences (quartiles -/+ ``fence``
    times the interquartile range, the range taken as at least ``min_spread``
    degrees so a very regular series does not flag noise).
    """
    hourly = (readings.filter(F.col("temp").isNotNull()).groupBy("device_id", F.date_trunc("hour", "ts").alias("hour"))
              .agg(F.avg("temp").alias("mean_temp")))
    secs = F.unix_seconds("hour")
    w = Window.partitionBy("device_id").orderBy(secs).rangeBetween(-3600 * trend_hours, 3600 * trend_hours)
    h = hourly.withColumn("trend", F.percentile_approx("mean_temp", 0.5, 1000).over(w)).withColumn(
        "_phase", F.hour("hour"))
    h = h.withColumn("_detrended", F.col("mean_temp") - F.col("trend"))
    seasonal = h.groupBy("device_id", "_phase").agg(F.percentile_approx("_detrended", 0.5, 1000).alias("seasonal"))
    h = h.join(seasonal, ["device_id", "_phase"]).withColumn(
        "residual", F.col("mean_temp") - F.col("trend") - F.col("seasonal"))
    q = h.groupBy("device_id").agg(F.percentile_approx("residual", [0.25, 0.75], 1000).alias("_q"))
    h = h.join(q, "device_id")
    iqr = F.greatest(F.col("_q")[1] - F.col("_q")[0], F.lit(min_spread))
    out = (F.col("residual") < F.col("_q")[0] - fence * iqr) | (F.col("residual") > F.col("_q")[1] + fence * iqr)
    return h.select("device_id", "hour", "mean_temp", "trend", "seasonal", "residual", out.alias("is_anomaly"))


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).device_readings


def run_device_5min_series(spark: SparkSession, root: str) -> DataFrame:
    return five_minute_series(_readings(spark, root))


def run_device_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    return forward_fill(_readings(spark, root))


def run_device_unit_shift(spark: SparkSession, root: str) -> DataFrame:
    return unit_shifts(_readings(spark, root))


def run_hourly_device_buckets(spark: SparkSession, root: str) -> DataFrame:
    return hourly_documents(_readings(spark, root))


def run_device_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies(_readings(spark, root))


# ---- reference SQL (DuckDB) over the raw tables registered as views -------------------------

DEVICE_5MIN_SERIES_SQL = """
WITH b AS (SELECT device_id, temp, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', ts)) AS bucket_start
           FROM device_readings),
a AS (SELECT device_id, bucket_start, count(*) AS n, avg(temp) AS m FROM b GROUP BY 1, 2),
s AS (SELECT device_id, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 5 MINUTE))
        AS bucket_start FROM a GROUP BY 1)
SELECT s.device_id, s.bucket_start, coalesce(a.n, 0) AS readings, coalesce(a.m, 0.0) AS mean_temp,
       a.n IS NULL AS filled
FROM s LEFT JOIN a USING (device_id, bucket_start)
"""

DEVICE_FORWARD_FILL_SQL = """
SELECT device_id, ts, received_at, temp,
       last_value(temp IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts, received_at, temp ASC NULLS LAST
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_filled
FROM device_readings
"""

DEVICE_UNIT_SHIFT_SQL = """
WITH d AS (SELECT device_id, CAST(timezone('UTC', ts) AS DATE) AS day, avg(temp) AS mean_temp
           FROM device_readings WHERE temp IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, avg(mean_temp) OVER (PARTITION BY device_id ORDER BY day
                                    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS baseline
      FROM d)
SELECT device_id, day, mean_temp, baseline, coalesce(mean_temp - baseline > 15.0, false) AS shifted FROM b
"""

HOURLY_DEVICE_BUCKETS_SQL = """
SELECT device_id, date_trunc('hour', timezone('UTC', ts)) AS hour_start,
       list(struct_pack(ts := ts, temp := temp) ORDER BY ts, temp ASC NULLS LAST) AS readings,
       count(*)::INT AS reading_count, min(temp) AS min_temp, max(temp) AS max_temp
FROM device_readings GROUP BY 1, 2
"""


def offline_gaps(readings: DataFrame, min_minutes: float = 5.0) -> DataFrame:
    """Periods longer than ``min_minutes`` between a device's consecutive readings.

    Gaps inside a UTC day come from a window over that day's readings; gaps
    across midnight from a one-row-per-day summary of first and last reading,
    so a device reporting far more often than others is spread over its days.
    """
    d = readings.select("device_id", "ts").distinct().withColumn("_day", F.to_date("ts"))
    w = Window.partitionBy("device_id", "_day").orderBy("ts")
    inner = d.withColumn("gap_start", F.lag("ts").over(w)).select("device_id", "gap_start", F.col("ts").alias("gap_end"))
    days = d.groupBy("device_id", "_day").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    dw = Window.partitionBy("device_id").orderBy("_day")
    across = days.select("device_id", F.lag("_last").over(dw).alias("gap_start"), F.col("_first").alias("gap_end"))
    gaps = inner.unionByName(across).filter(F.col("gap_start").isNotNull())
    minutes = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 60_000_000.0
    return gaps.withColumn("gap_minutes", minutes).filter(F.col("gap_minutes") > min_minutes)


def run_device_offline_gaps(spark: SparkSession, root: str) -> DataFrame:
    return offline_gaps(_readings(spark, root))


DEVICE_OFFLINE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT device_id, ts FROM device_readings),
l AS (SELECT device_id, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS gap_start, ts AS gap_end FROM d)
SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM l WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 5.0
"""
