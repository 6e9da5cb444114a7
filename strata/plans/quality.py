"""Data quality, observability and privacy checks over the lake.

Checks return DataFrames of violations or metrics.  Row-level rules on one
table are evaluated in a single aggregation; checks that rewrite data (the
partitioned copy, compaction, erasure) write to new folders under the session's
checkpoint root and prove the result by re-reading it.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.columns import EMAIL_PATTERN, upper_trim
from strata.operators.quality import Expectation, distribution_shifts, expectation_counts
from strata.plans.clean import CLEAN_ORDER_LINES_SQL, order_rules, quarantined_orders
from strata.plans.reports import REGIONS
from strata.plans.star import KEYED_LINES_SQL, Star
from strata.session import scratch_dir
from strata.sources.tables import Lake

MONEY = "decimal(22,2)"


def quarantine_report(raw_orders: DataFrame) -> DataFrame:
    """Every invalid raw order row, repeats kept, with the sorted names of the rules it fails."""
    return quarantined_orders(raw_orders).select("order_id", "order_line_id", "_batch_date", "_source_file", "reasons")


def bad_ratio_per_batch(raw_orders: DataFrame) -> DataFrame:
    """Share of raw order rows per batch that fail at least one rule."""
    bad = F.lit(False)
    for cond in order_rules().values():
        bad = bad | ~F.coalesce(cond, F.lit(False))
    return raw_orders.groupBy("_batch_date").agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad_rows"),
                                                 (F.count_if(bad) / F.count(F.lit(1))).alias("bad_ratio"))


def order_expectations() -> list[Expectation]:
    """Declared expectations on raw order rows with their actions."""
    return [
        Expectation("order_key_present", "fail", F.col("order_id").isNotNull() & F.col("order_line_id").isNotNull()),
        Expectation("amount_valid", "drop", F.col("amount").isNotNull() & (F.col("amount") >= 0)),
        Expectation("quantity_valid", "drop", F.col("quantity").isNotNull() & (F.col("quantity") >= 0)),
        Expectation("region_known", "warn", upper_trim("region").isin(*REGIONS)),
        Expectation("arrived_after_order", "warn", F.col("order_date") <= F.to_date("_batch_date")),
    ]


def load_profile(raw_orders: DataFrame) -> DataFrame:
    """Rows, distinct keys and customers, bad values, date span, files and amount per raw batch."""
    return raw_orders.groupBy("_batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id", "order_line_id").alias("distinct_lines"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
        F.count_if(F.col("region").isNull()).alias("null_regions"),
        F.min("order_date").alias("min_order_date"), F.max("order_date").alias("max_order_date"),
        F.count_distinct("_source_file").alias("files"),
        F.sum("amount").cast(MONEY).alias("total_amount"))


def duplicate_keys(raw_orders: DataFrame) -> DataFrame:
    """Order-line keys delivered more than once and how their copies differ."""
    return (raw_orders.groupBy("order_id", "order_line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("quantity", "amount")).alias("versions"),
        F.count_distinct("_batch_date").alias("batches"),
        F.min("_batch_date").alias("first_batch"), F.max("_batch_date").alias("last_batch"))
        .filter(F.col("copies") > 1))


FRESHNESS_SOURCES = [("order_lines", "_ingest_ts"), ("customer_feed", "_ingest_ts"), ("product_feed", "_ingest_ts"),
                     ("order_events", "received_at"), ("account_changes", "committed_at"),
                     ("device_readings", "received_at")]


def freshness(lake: Lake, as_of: dt.datetime, warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of the newest row in each raw source against warn and error limits."""
    parts = [lake.table(name).agg(F.max(col).alias("newest")).select(F.lit(name).alias("source"), "newest")
             for name, col in FRESHNESS_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.lit(as_of).cast("timestamp").cast("double") - F.col("newest").cast("double")) / 3600.0
    status = (F.when(F.col("newest").isNull(), F.lit("error")).when(F.col("age_hours") > error_hours, F.lit("error"))
              .when(F.col("age_hours") > warn_hours, F.lit("warn")).otherwise(F.lit("ok")))
    return out.withColumn("age_hours", age).withColumn("status", status)


def volume_check(raw_orders: DataFrame, lookback: int = 7, ratio: float = 0.5) -> DataFrame:
    """Daily raw row counts over a gap-free calendar; low when empty or under half the trailing mean.

    The calendar has one row per day of the batch range, so the ordered window
    over it stays small whatever the table size.
    """
    counts = raw_orders.groupBy(F.to_date("_batch_date").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    spine = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    d = spine.join(counts, "day", "left").withColumn("rows", F.coalesce("_n", F.lit(0)).cast("bigint"))
    frame = Window.orderBy("day").rowsBetween(-lookback, -1)
    mean = F.when(F.count(F.lit(1)).over(frame) == lookback, F.avg("rows").over(frame))
    d = d.withColumn("trailing_mean", mean.cast("double"))
    low = (F.col("rows") == 0) | (F.col("trailing_mean").isNotNull() & (F.col("rows") < ratio * F.col("trailing_mean")))
    return d.select("day", "rows", "trailing_mean", F.when(low, F.lit("low")).otherwise(F.lit("ok")).alias("status"))


SCANNED_COLUMNS = {
    "customer_feed": ["name", "city", "email"],
    "account_changes": ["email"],
    "landing_lines": ["line"],
    "job_runs": ["error_message"],
    "order_events": ["payload"],
}


def sensitive_scan(lake: Lake, columns: dict[str, list[str]] = SCANNED_COLUMNS,
                   pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Per scanned column: non-null values and how many contain something shaped like an email address.

    Each table is scanned once with all of its columns counted together.
    """
    parts = []
    for table, cols in columns.items():
        aggs = []
        for c in cols:
            aggs += [F.count(c).alias(f"{c}__n"), F.count_if(F.col(c).rlike(pattern)).alias(f"{c}__m")]
        agg = lake.table(table).agg(*aggs)
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__m").alias("m"))
                for c in cols]
        parts.append(agg.select(F.lit(table).alias("table_name"), F.explode(F.array(*rows)).alias("r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rate = F.when(F.col("r.n") > 0, F.col("r.m") / F.col("r.n"))
    return out.select("table_name", F.col("r.column_name").alias("column_name"), F.col("r.n").alias("values_scanned"),
                      F.col("r.m").alias("matching_values"), rate.cast("double").alias("match_rate"))


def job_health(runs: DataFrame, deadline_hour: int = 8) -> DataFrame:
    """Daily health per job: attempts, failures, on-time share and the duration trend."""
    ok = F.col("status") == "Succeeded"
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 60_000_000.0
    deadline = F.to_timestamp(F.concat(F.col("run_date").cast("string"), F.lit(f" {deadline_hour:02d}:00:00")))
    per_ws = runs.groupBy("job_name", "run_date", "workspace").agg(
        F.count(F.lit(1)).alias("_attempts"), F.count_if(F.col("status") == "Failed").alias("_failed"),
        F.count_if(ok).alias("_ok"), F.min(F.when(ok, F.col("ended_at"))).alias("_first_end"),
        F.sum(F.when(ok, minutes)).alias("_min_sum"), F.count(F.when(ok, minutes)).alias("_min_n"))
    per_ws = per_ws.withColumn("_on_time", F.col("_first_end").isNotNull() & (F.col("_first_end") <= deadline))
    day = per_ws.groupBy("job_name", "run_date").agg(
        F.sum("_attempts").cast("bigint").alias("attempts"), F.sum("_failed").cast("bigint").alias("failed_attempts"),
        F.count(F.lit(1)).alias("workspaces"), F.count_if(F.col("_ok") > 0).alias("succeeded"),
        F.count_if("_on_time").alias("on_time"), F.sum("_min_sum").alias("_ms"), F.sum("_min_n").alias("_mn"))
    day = day.withColumn("mean_minutes", F.when(F.col("_mn") > 0, F.col("_ms") / F.col("_mn")))
    w = Window.partitionBy("job_name").orderBy(F.unix_date("run_date")).rangeBetween(-6, 0)
    return day.select("job_name", "run_date", "attempts", "failed_attempts", "workspaces", "succeeded", "on_time",
                      (F.col("on_time") / F.col("workspaces")).cast("double").alias("on_time_share"), "mean_minutes",
                      F.avg("mean_minutes").over(w).alias("mean_minutes_7d"))


def layer_totals(raw_orders: DataFrame, clean_lines: DataFrame, keyed_lines: DataFrame) -> DataFrame:
    """Per order date: raw rows accounted for by quarantine, superseded copies and clean rows; fact against clean."""
    bad = F.lit(False)
    for cond in order_rules().values():
        bad = bad | ~F.coalesce(cond, F.lit(False))
    raw = raw_orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(bad).alias("bad_rows"))
    clean = clean_lines.groupBy("order_date").agg(F.count(F.lit(1)).alias("clean_rows"),
                                                  F.sum("amount").alias("clean_amount"))
    fact = keyed_lines.groupBy("order_date").agg(F.count(F.lit(1)).alias("fact_rows"),
                                                 F.sum("amount").alias("fact_amount"))
    j = raw.join(clean, "order_date", "left").join(fact, "order_date", "left")
    z = F.lit(0).cast("bigint")
    clean_rows = F.coalesce("clean_rows", z)
    fact_rows = F.coalesce("fact_rows", z)
    ca = F.coalesce("clean_amount", F.lit(0)).cast(MONEY)
    fa = F.coalesce("fact_amount", F.lit(0)).cast(MONEY)
    return j.select("order_date", "raw_rows", "bad_rows", clean_rows.alias("clean_rows"),
                    (F.col("raw_rows") - F.col("bad_rows") - clean_rows).alias("superseded_rows"),
                    fact_rows.alias("fact_rows"), F.col("clean_amount").cast(MONEY).alias("clean_amount"),
                    F.col("fact_amount").cast(MONEY).alias("fact_amount"),
                    ((clean_rows == fact_rows) & (ca == fa)).alias("balanced"))


def table_checksum(df: DataFrame, cols: list[str]) -> F.Column:
    """Order-independent checksum: the exact sum of a 64-bit hash over all columns, as text."""
    return F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")).cast("string")


def partitioned_copy_proof(raw_orders: DataFrame, target: str) -> DataFrame:
    """Write the raw rows partitioned by batch date to ``target`` and prove the copy equals the source."""
    cols = list(raw_orders.columns)
    raw_orders.write.mode("errorifexists").partitionBy("_batch_date").parquet(target)
    copy = raw_orders.sparkSession.read.schema(raw_orders.schema).parquet(target).select(*cols)

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("_batch_date").agg(F.count(F.lit(1)).alias(f"{prefix}_rows"),
                                             F.sum("amount").cast(MONEY).alias(f"{prefix}_amount"),
                                             table_checksum(df, cols).alias(f"{prefix}_checksum"))
    j = side(raw_orders, "source").join(side(copy, "copy"), "_batch_date", "full")
    equal = (F.col("source_rows").eqNullSafe(F.col("copy_rows")) & F.col("source_amount").eqNullSafe(F.col("copy_amount"))
             & F.col("source_checksum").eqNullSafe(F.col("copy_checksum")))
    return j.select("_batch_date", "source_rows", "copy_rows", "source_amount", "copy_amount", "source_checksum",
                    "copy_checksum", F.coalesce(equal, F.lit(False)).alias("equal"))


def compact_files(spark: SparkSession, source: DataFrame, target_root: str,
                  target_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite a file-based table as files near ``target_bytes`` in a new version folder.

    The output file count comes from the input files' sizes (one row per file
    from the ``_metadata`` column).  Readers switch by reading the pointer
    table ``<target_root>/_current``, which is written last.
    """
    sizes = source.select("_metadata.file_path", "_metadata.file_size").distinct()
    total = sizes.agg(F.sum("file_size")).first()[0] or 0
    files = max(1, -(-int(total) // target_bytes))
    version = f"{target_root.rstrip('/')}/v-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    source.repartition(files).write.mode("errorifexists").parquet(version)
    spark.createDataFrame([(version,)], "path string").write.mode("overwrite").parquet(f"{target_root}/_current")
    return version


def current_version(spark: SparkSession, target_root: str) -> DataFrame:
    path = spark.read.parquet(f"{target_root}/_current").first()["path"]
    return spark.read.parquet(path)


def erase(spark: SparkSession, lake: Lake, is_subject, out_root: str) -> DataFrame:
    """Remove subjects from every layer, rewrite each layer and report removed and remaining rows.

    ``is_subject`` maps a customer-id column to a condition.  Removed rows are
    counted while their layer is written.  Clean lines and customer versions are
    layers of their own and feed the fact too, so they are kept on disk until it
    is written.  The old copies are left for the caller to delete once the
    rewritten layers are in place.
    """
    star = Star(spark, lake.root)
    subject = F.coalesce(is_subject(F.col("customer_id")), F.lit(False))
    fact_columns = ["customer_id", "customer_key", "date_key", "product_key", "order_id", "order_line_id", "quantity", "amount", "region"]
    layers = {
        "raw_orders": lake.order_lines,
        "raw_customers": lake.customer_feed,
        "clean_orders": star.clean_lines,
        "clean_customers": star.clean_customers,
        "dim_customer": star.dim_customer,
        # A line's version is one of its own customer, so the customer id also finds the rows with a subject's key.
        "fact_sales": star.keyed_lines().select(*fact_columns),
    }
    shared = [layers[name].persist(StorageLevel.DISK_ONLY) for name in ("clean_orders", "dim_customer")]
    reports = []
    try:
        for name, df in layers.items():
            path = f"{out_root}/{name}"
            removed = Observation()
            df.observe(removed, F.count_if(subject).alias("rows")).filter(~subject).write.mode("overwrite").parquet(path)
            kept = spark.read.parquet(path)
            remaining = kept.filter(subject).count()
            if name == "fact_sales":
                subject_keys = star.dim_customer.filter(subject).select("customer_key")
                remaining += rows_with_keys(kept, subject_keys, "customer_key")
            reports.append((name, removed.get["rows"], remaining))
    finally:
        for df in shared:
            df.unpersist()
    return spark.createDataFrame(reports, "layer string, rows_removed bigint, rows_remaining bigint")


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> int:
    """How many rows have one of the keys; rows are counted per key first, so that only the counts are shuffled."""
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.join(keys, key, "left_semi").agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]


# ---- queries over one lake folder -------------------------------------------------------------

def run_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Lists the invalid rows and stores the share of bad rows per batch beside them."""
    raw = Lake(spark, root).order_lines
    bad_ratio_per_batch(raw).write.parquet(scratch_dir(spark, "bad-row-ratios"))
    return quarantine_report(raw)


def run_expectations_report(spark: SparkSession, root: str) -> DataFrame:
    return expectation_counts(Lake(spark, root).order_lines, order_expectations())


def run_load_profile(spark: SparkSession, root: str) -> DataFrame:
    return load_profile(Lake(spark, root).order_lines)


def run_duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(Lake(spark, root).order_lines)


def run_freshness_check(spark: SparkSession, root: str) -> DataFrame:
    return freshness(Lake(spark, root), dt.datetime(2026, 7, 1, 6, 0, 0))


def run_volume_check(spark: SparkSession, root: str) -> DataFrame:
    return volume_check(Lake(spark, root).order_lines)


def run_sensitive_data_scan(spark: SparkSession, root: str) -> DataFrame:
    return sensitive_scan(Lake(spark, root))


def run_job_run_health(spark: SparkSession, root: str) -> DataFrame:
    return job_health(Lake(spark, root).job_runs)


def run_reconcile_layer_totals(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return layer_totals(star.raw_orders, star.clean_lines, star.keyed_lines())


def run_convert_to_partitioned_copy(spark: SparkSession, root: str) -> DataFrame:
    target = scratch_dir(spark, "orders-by-batch")
    return partitioned_copy_proof(Lake(spark, root).order_lines, target)


def run_compact_small_files(spark: SparkSession, root: str) -> DataFrame:
    target_root = scratch_dir(spark, "order-events-compacted")
    compact_files(spark, Lake(spark, root).order_events, target_root)
    return current_version(spark, target_root)


def ends_with_03(c: F.Column) -> F.Column:
    return c.endswith("03")


def run_erase_customers(spark: SparkSession, root: str) -> DataFrame:
    return erase(spark, Lake(spark, root), ends_with_03, scratch_dir(spark, "erased"))



# ---- reference SQL (DuckDB) over the raw tables registered as views -------------------------

QUARANTINE_REPORT_SQL = """
SELECT order_id, order_line_id, _batch_date, _source_file,
       list_sort(list_filter([CASE WHEN amount IS NULL THEN 'amount_null' END,
                              CASE WHEN amount < 0 THEN 'amount_negative' END,
                              CASE WHEN quantity IS NULL THEN 'quantity_null' END,
                              CASE WHEN quantity < 0 THEN 'quantity_negative' END], lambda x: x IS NOT NULL)) AS reasons
FROM order_lines WHERE amount IS NULL OR amount < 0 OR quantity IS NULL OR quantity < 0
"""

EXPECTATIONS_REPORT_SQL = """
WITH f AS (
  SELECT NOT coalesce(order_id IS NOT NULL AND order_line_id IS NOT NULL, false) AS v1,
         NOT coalesce(amount IS NOT NULL AND amount >= 0, false) AS v2,
         NOT coalesce(quantity IS NOT NULL AND quantity >= 0, false) AS v3,
         NOT coalesce(upper(trim(region)) IN ('EAST', 'WEST', 'NORTH', 'SOUTH', 'CENTRAL'), false) AS v4,
         NOT coalesce(order_date <= CAST(_batch_date AS DATE), false) AS v5
  FROM order_lines),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE v1) AS c1, count(*) FILTER (WHERE v2) AS c2,
             count(*) FILTER (WHERE v3) AS c3, count(*) FILTER (WHERE v4) AS c4, count(*) FILTER (WHERE v5) AS c5,
             count(*) FILTER (WHERE v2 OR v3) AS dropped FROM f)
SELECT 'order_key_present' AS expectation, 'fail' AS action, n AS rows_checked, c1 AS violations, c1 = 0 AS passed,
       NULL::BIGINT AS rows_dropped FROM t
UNION ALL SELECT 'amount_valid', 'drop', n, c2, c2 = 0, dropped FROM t
UNION ALL SELECT 'quantity_valid', 'drop', n, c3, c3 = 0, dropped FROM t
UNION ALL SELECT 'region_known', 'warn', n, c4, c4 = 0, NULL FROM t
UNION ALL SELECT 'arrived_after_order', 'warn', n, c5, c5 = 0, NULL FROM t
"""

LOAD_PROFILE_SQL = """
SELECT _batch_date, count(*) AS rows, count(DISTINCT (order_id, order_line_id)) AS distinct_lines,
       count(DISTINCT customer_id) AS distinct_customers, count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE amount < 0) AS negative_amounts, count(*) FILTER (WHERE region IS NULL) AS null_regions,
       min(order_date) AS min_order_date, max(order_date) AS max_order_date,
       count(DISTINCT _source_file) AS files, sum(amount)::DECIMAL(22,2) AS total_amount
FROM order_lines GROUP BY 1
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT order_id, order_line_id, count(*) AS copies, count(DISTINCT (quantity, amount)) AS versions,
       count(DISTINCT _batch_date) AS batches, min(_batch_date) AS first_batch, max(_batch_date) AS last_batch
FROM order_lines GROUP BY 1, 2 HAVING count(*) > 1
"""

FRESHNESS_CHECK_SQL = """
WITH n AS (
  SELECT 'order_lines' AS source, max(_ingest_ts) AS newest FROM order_lines
  UNION ALL SELECT 'customer_feed', max(_ingest_ts) FROM customer_feed
  UNION ALL SELECT 'product_feed', max(_ingest_ts) FROM product_feed
  UNION ALL SELECT 'order_events', max(received_at) FROM order_events
  UNION ALL SELECT 'account_changes', max(committed_at) FROM account_changes
  UNION ALL SELECT 'device_readings', max(received_at) FROM device_readings),
a AS (SELECT source, newest,
             (epoch_us(TIMESTAMPTZ '2026-07-01 06:00:00+00') - epoch_us(newest)) / 3600000000.0 AS age_hours FROM n)
SELECT source, newest, age_hours,
       CASE WHEN newest IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'ok' END AS status
FROM a
"""

VOLUME_CHECK_SQL = """
WITH c AS (SELECT CAST(_batch_date AS DATE) AS day, count(*) AS n FROM order_lines GROUP BY 1),
s AS (SELECT unnest(generate_series((SELECT min(day) FROM c), (SELECT max(day) FROM c), INTERVAL 1 DAY))::DATE AS day),
d AS (SELECT s.day, coalesce(c.n, 0) AS rows FROM s LEFT JOIN c USING (day)),
w AS (SELECT day, rows, count(*) OVER f AS k, avg(rows) OVER f AS m
      FROM d WINDOW f AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT day, rows, CASE WHEN k = 7 THEN m END AS trailing_mean,
       CASE WHEN rows = 0 OR (k = 7 AND rows < 0.5 * m) THEN 'low' ELSE 'ok' END AS status
FROM w
"""

_EMAIL = "(?i)[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}"


def _scan_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS values_scanned, "
            f"count(*) FILTER (WHERE regexp_matches({column}, '{_EMAIL}')) AS matching_values FROM {table}")


SENSITIVE_DATA_SCAN_SQL = ("SELECT table_name, column_name, values_scanned, matching_values, "
                           "CASE WHEN values_scanned > 0 THEN matching_values::DOUBLE / values_scanned END AS match_rate "
                           "FROM (" + " UNION ALL ".join(_scan_sql(t, c) for t, cs in SCANNED_COLUMNS.items()
                                                         for c in cs) + ")")

JOB_RUN_HEALTH_SQL = """
WITH w AS (
  SELECT job_name, run_date, workspace, count(*) AS a, count(*) FILTER (WHERE status = 'Failed') AS f,
         count(*) FILTER (WHERE status = 'Succeeded') AS s,
         min(ended_at) FILTER (WHERE status = 'Succeeded') AS fe,
         sum((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) FILTER (WHERE status = 'Succeeded') AS ms,
         count(ended_at) FILTER (WHERE status = 'Succeeded') AS mn
  FROM job_runs GROUP BY 1, 2, 3),
d AS (SELECT job_name, run_date, sum(a)::BIGINT AS attempts, sum(f)::BIGINT AS failed_attempts,
             count(*) AS workspaces, count(*) FILTER (WHERE s > 0) AS succeeded,
             count(*) FILTER (WHERE fe IS NOT NULL AND timezone('UTC', fe) <= run_date + INTERVAL 8 HOUR) AS on_time,
             sum(ms) AS ms, sum(mn) AS mn FROM w GROUP BY 1, 2),
m AS (SELECT *, CASE WHEN mn > 0 THEN ms / mn END AS mean_minutes FROM d)
SELECT job_name, run_date, attempts, failed_attempts, workspaces, succeeded, on_time,
       on_time::DOUBLE / workspaces AS on_time_share, mean_minutes,
       avg(mean_minutes) OVER (PARTITION BY job_name ORDER BY run_date
                               RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS mean_minutes_7d
FROM m
"""

RECONCILE_LAYER_TOTALS_SQL = f"""
WITH r AS (SELECT order_date, count(*) AS raw_rows,
                  count(*) FILTER (WHERE amount IS NULL OR amount < 0 OR quantity IS NULL OR quantity < 0) AS bad_rows
           FROM order_lines GROUP BY 1),
c AS (SELECT order_date, count(*) AS clean_rows, sum(amount) AS clean_amount FROM ({CLEAN_ORDER_LINES_SQL}) GROUP BY 1),
f AS (SELECT order_date, count(*) AS fact_rows, sum(amount) AS fact_amount FROM ({KEYED_LINES_SQL}) GROUP BY 1)
SELECT r.order_date, r.raw_rows, r.bad_rows, coalesce(c.clean_rows, 0) AS clean_rows,
       r.raw_rows - r.bad_rows - coalesce(c.clean_rows, 0) AS superseded_rows, coalesce(f.fact_rows, 0) AS fact_rows,
       c.clean_amount::DECIMAL(22,2) AS clean_amount, f.fact_amount::DECIMAL(22,2) AS fact_amount,
       coalesce(c.clean_rows, 0) = coalesce(f.fact_rows, 0)
         AND coalesce(c.clean_amount, 0) = coalesce(f.fact_amount, 0) AS balanced
FROM r LEFT JOIN c USING (order_date) LEFT JOIN f USING (order_date)
"""


def batch_distribution_check(raw_orders: DataFrame, lookback: int = 7, ratio: float = 3.0) -> DataFrame:
    """Per raw order batch: volume, NULL and negative amount rates and mean amount against earlier batches.

    A metric is flagged when it exceeds ``ratio`` times, or falls under
    1/``ratio`` of, its mean over the previous ``lookback`` batches.  The
    profile has one row per batch, so its ordered window stays small.
    """
    prof = raw_orders.groupBy("_batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("amount").isNull()) / F.count(F.lit(1))).alias("null_amount_rate"),
        (F.count_if(F.col("amount") < 0) / F.count(F.lit(1))).alias("negative_amount_rate"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"))
    return distribution_shifts(prof, "_batch_date", ["rows", "null_amount_rate", "negative_amount_rate",
                                                     "mean_amount"], lookback, ratio)


def run_order_batch_distribution_check(spark: SparkSession, root: str) -> DataFrame:
    return batch_distribution_check(Lake(spark, root).order_lines)


def _trailing_sql(m: str) -> str:
    return (f"avg({m}) OVER w AS {m}_trailing, "
            f"CASE WHEN avg({m}) OVER w > 0 THEN {m} > 3.0 * avg({m}) OVER w OR {m} * 3.0 < avg({m}) OVER w "
            f"ELSE false END AS {m}_shifted")


ORDER_BATCH_DISTRIBUTION_CHECK_SQL = f"""
WITH p AS (SELECT _batch_date, count(*) AS rows,
                  count(*) FILTER (WHERE amount IS NULL)::DOUBLE / count(*) AS null_amount_rate,
                  count(*) FILTER (WHERE amount < 0)::DOUBLE / count(*) AS negative_amount_rate,
                  avg(amount::DOUBLE) AS mean_amount
           FROM order_lines GROUP BY 1),
f AS (SELECT *, {_trailing_sql('rows')}, {_trailing_sql('null_amount_rate')},
             {_trailing_sql('negative_amount_rate')}, {_trailing_sql('mean_amount')}
      FROM p WINDOW w AS (ORDER BY _batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(rows_shifted, false) OR coalesce(null_amount_rate_shifted, false)
          OR coalesce(negative_amount_rate_shifted, false) OR coalesce(mean_amount_shifted, false) AS shifted
FROM f
"""
