"""Batch orchestration of the retail lake: landing, daily runs, delivery merges and summary refresh.

Two forms of each job live here.  The stateful runners (``land_batch``,
``DailyBatchRunner``, ``DeliveryMerger``, ``SummaryRefresher``,
``ConfigLoader``) write every layer to new folders and record what they
finished, so a stop and restart or a rerun converges.  The closed forms compute
what those runners leave behind for all batches at once, as one distributed
plan; tests hold the two to the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.dedupe import keep_greatest
from strata.operators.quality import split_good_bad
from strata.plans.clean import (CLEAN_ORDER_LINES_SQL, ORDER_COLUMNS, clean_customers, clean_products,
                                latest_order_rows, normalize_orders, order_rules, quarantined_orders)
from strata.plans.star import (DIM_CUSTOMER_SCD2_SQL, customer_versions, dim_date, dim_product, fact_sales,
                               lines_with_keys, scd2_apply_batch)
from strata.session import scratch_dir
from strata.sources.tables import CUSTOMER_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA, Lake, read_written

MONEY = "decimal(22,2)"
ENTITIES = {"orders": "order_lines", "customers": "customer_feed", "products": "product_feed"}
DECLARED = {"orders": ORDER_SCHEMA, "customers": CUSTOMER_SCHEMA, "products": PRODUCT_SCHEMA}


def business_key(entity: str) -> F.Column:
    if entity == "orders":
        return F.concat_ws("|", F.col("order_id"), F.col("order_line_id").cast("string"))
    return F.col("customer_id") if entity == "customers" else F.col("product_id")


def read_delivery(spark: SparkSession, path: str, entity: str, batch_date: str) -> DataFrame:
    """Read one delivered CSV file with its declared schema and stamp ingest time, source file and batch date."""
    df = spark.read.schema(DECLARED[entity]).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return df.select("*", F.current_timestamp().alias("_ingest_ts"), F.col("_metadata.file_path").alias("_source_file"),
                     F.lit(batch_date).alias("_batch_date"))


def land_batch(deliveries: dict[str, DataFrame], raw_root: str, batch_date: str) -> None:
    """Write one batch date of each entity into raw tables partitioned by batch date.

    Only the partition of ``batch_date`` is replaced, also by an empty delivery, so landing the same batch
    again leaves the raw tables unchanged and other batches untouched.  Rows are
    landed as delivered; later batches may carry extra columns (read the raw
    tables with ``mergeSchema``).
    """
    for entity, df in deliveries.items():
        rows = df.filter(F.col("_batch_date") == batch_date).drop("_batch_date")
        rows.write.mode("overwrite").parquet(f"{raw_root}/{entity}/_batch_date={batch_date}")


def read_raw(spark: SparkSession, raw_root: str, entity: str) -> DataFrame | None:
    return read_written(spark, f"{raw_root}/{entity}", mergeSchema="true")


def landed_rows(spark: SparkSession, raw_root: str, batch_date: str) -> DataFrame:
    parts = []
    for entity in ENTITIES:
        raw = read_raw(spark, raw_root, entity)
        if raw is None:
            continue
        raw = raw.withColumn("_batch_date", F.col("_batch_date").cast("string"))
        parts.append(raw.filter(F.col("_batch_date") == batch_date).select(
            F.lit(entity).alias("entity"), business_key(entity).alias("business_key"), "_source_file", "_batch_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_batch(lake: Lake) -> str:
    """The latest batch date on which all three feeds delivered."""
    orders, customers, products = (t.select("_batch_date").distinct() for t in (
        lake.order_lines, lake.customer_feed, lake.product_feed))
    return orders.intersect(customers).intersect(products).agg(F.max("_batch_date")).first()[0]


def batch_dates(lake: Lake) -> DataFrame:
    """Distinct batch dates across the three feeds: one row per delivery day."""
    return (lake.order_lines.select("_batch_date").unionByName(lake.customer_feed.select("_batch_date"))
            .unionByName(lake.product_feed.select("_batch_date")).distinct())


def batch_totals(lake: Lake) -> DataFrame:
    """What the layers hold after each batch date, for every date at once.

    Raw and quarantine counts accumulate per date.  A clean line appears at its
    first valid row; its quantity and amount change whenever a newer valid row
    wins, so per (line, batch) winners give signed deltas that accumulate over
    dates.  Dimension rows and current customers accumulate by version start.
    """
    dates = batch_dates(lake)
    raw = lake.order_lines
    bad = F.lit(False)
    for cond in order_rules().values():
        bad = bad | ~F.coalesce(cond, F.lit(False))
    raw_counts = raw.groupBy("_batch_date").agg(F.count(F.lit(1)).alias("_ro"), F.count_if(bad).alias("_q"))
    cust_counts = lake.customer_feed.groupBy("_batch_date").agg(F.count(F.lit(1)).alias("_rc"))
    prod_counts = lake.product_feed.groupBy("_batch_date").agg(F.count(F.lit(1)).alias("_rp"))
    good, _ = split_good_bad(normalize_orders(raw), order_rules())
    order = F.struct("_ingest_ts", "_batch_date", "amount", "quantity")
    per = good.groupBy("order_id", "order_line_id", "_batch_date").agg(
        F.max(F.struct(order.alias("o"), "quantity", "amount")).alias("_b"))
    w = Window.partitionBy("order_id", "order_line_id").orderBy("_batch_date")
    per = per.withColumn("_win", F.max("_b").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per = per.withColumn("_prev", F.lag("_win").over(w))
    deltas = per.groupBy("_batch_date").agg(
        F.count_if(F.col("_prev").isNull()).alias("_new"),
        F.sum(F.col("_win.quantity") - F.coalesce(F.col("_prev.quantity"), F.lit(0))).alias("_dq"),
        F.sum(F.col("_win.amount") - F.coalesce(F.col("_prev.amount"), F.lit(0))).alias("_da"))
    versions = customer_versions(lake.customer_feed)
    vcount = versions.groupBy(F.col("valid_from").cast("string").alias("_batch_date")).agg(
        F.count(F.lit(1)).alias("_v"))
    firsts = versions.groupBy("customer_id").agg(F.min("valid_from").alias("_f")).groupBy(
        F.col("_f").cast("string").alias("_batch_date")).agg(F.count(F.lit(1)).alias("_c"))
    j = dates
    for t in [raw_counts, cust_counts, prod_counts, deltas, vcount, firsts]:
        j = j.join(t, "_batch_date", "left")
    upto = Window.orderBy("_batch_date").rowsBetween(Window.unboundedPreceding, 0)

    def cum(c):
        return F.sum(F.coalesce(F.col(c), F.lit(0))).over(upto)
    return j.select(F.col("_batch_date").alias("batch_date"), cum("_ro").cast("bigint").alias("raw_orders"),
                    cum("_rc").cast("bigint").alias("raw_customers"), cum("_rp").cast("bigint").alias("raw_products"),
                    cum("_new").cast("bigint").alias("clean_orders"), cum("_q").cast("bigint").alias("quarantined_orders"),
                    cum("_v").cast("bigint").alias("dim_customer_rows"),
                    cum("_c").cast("bigint").alias("current_customers"), cum("_new").cast("bigint").alias("fact_rows"),
                    cum("_dq").cast("bigint").alias("total_quantity"), cum("_da").cast(MONEY).alias("total_amount"))


class DailyBatchRunner:
    """Run land, clean, dimensions and fact for a list of batch dates in order; resumable.

    Each finished date appends one row of totals to ``<work>/log``; a restart
    skips logged dates, and a date that fails leaves the earlier dates' layers
    and log intact.  Layers are written as new folders per date, never over the
    folder being read.
    """

    def __init__(self, spark: SparkSession, source_root: str, work: str):
        self.spark = spark
        self.lake = Lake(spark, source_root)
        self.work = work.rstrip("/")
        self.raw_root = f"{self.work}/raw"

    def log(self) -> list:
        log = read_written(self.spark, f"{self.work}/log")
        return [] if log is None else sorted(log.collect(), key=lambda r: r["batch_date"])

    def _raw(self, entity: str) -> DataFrame:
        """Landed rows of an entity so far (an empty table before its first delivery)."""
        raw = read_raw(self.spark, self.raw_root, entity)
        source = self.lake.table(ENTITIES[entity])
        if raw is None:
            return self.spark.createDataFrame([], source.schema)
        return raw.withColumn("_batch_date", F.col("_batch_date").cast("string")).select(*source.columns)

    def _layer(self, name: str, date: str) -> str:
        return f"{self.work}/{name}/batch={date}"

    def _previous(self, name: str) -> DataFrame | None:
        done = self.log()
        if not done:
            return None
        return self.spark.read.parquet(self._layer(name, done[-1]["batch_date"]))

    def run(self, dates: list[str]) -> DataFrame:
        finished = {r["batch_date"] for r in self.log()}
        for d in sorted(dates):
            if d in finished:
                continue
            self._run_one(d)
        return self.spark.read.parquet(f"{self.work}/log")

    def _run_one(self, d: str) -> None:
        spark = self.spark
        land_batch({e: self.lake.table(t) for e, t in ENTITIES.items()}, self.raw_root, d)
        raw_orders = self._raw("orders")
        batch_orders = raw_orders.filter(F.col("_batch_date") == d).select(*ORDER_COLUMNS)
        good, _ = split_good_bad(normalize_orders(batch_orders), order_rules())
        prev_clean = self._previous("clean_orders")
        merged = good if prev_clean is None else prev_clean.select(*ORDER_COLUMNS).unionByName(good)
        latest_order_rows(merged).write.mode("overwrite").parquet(self._layer("clean_orders", d))
        quarantined_orders(batch_orders).write.mode("overwrite").parquet(self._layer("quarantine", d))
        raw_customers = self._raw("customers")
        raw_products = self._raw("products")
        cust = clean_customers(raw_customers)
        cust.write.mode("overwrite").parquet(self._layer("clean_customers", d))
        prods = clean_products(raw_products)
        prods.write.mode("overwrite").parquet(self._layer("clean_products", d))
        touched = raw_customers.filter(F.col("_batch_date") == d).select("customer_id").distinct()
        incoming = spark.read.parquet(self._layer("clean_customers", d)).join(touched, "customer_id", "left_semi")
        dim = scd2_apply_batch(self._previous("dim_customer"), incoming, d)
        dim.write.mode("overwrite").parquet(self._layer("dim_customer", d))
        clean = spark.read.parquet(self._layer("clean_orders", d))
        dimc = spark.read.parquet(self._layer("dim_customer", d))
        dimp = dim_product(spark.read.parquet(self._layer("clean_products", d)))
        dim_date(clean).write.mode("overwrite").parquet(self._layer("dim_date", d))
        fact_sales(lines_with_keys(clean, dimp, dimc)).write.mode("overwrite").parquet(self._layer("fact_sales", d))
        fact = spark.read.parquet(self._layer("fact_sales", d))
        quarantined = quarantined_orders(raw_orders).count()
        totals = fact.agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("amount").alias("a")).first()
        row = [(d, raw_orders.count(), raw_customers.count(), raw_products.count(), clean.count(), quarantined,
                dimc.count(), dimc.filter("is_current").count(), totals["n"], int(totals["q"] or 0),
                totals["a"] if totals["a"] is not None else Decimal(0))]
        schema = ("batch_date string, raw_orders bigint, raw_customers bigint, raw_products bigint, clean_orders bigint, "
                  "quarantined_orders bigint, dim_customer_rows bigint, current_customers bigint, fact_rows bigint, "
                  "total_quantity bigint, total_amount decimal(22,2)")
        spark.createDataFrame(row, schema).write.mode("append").parquet(f"{self.work}/log")


class MergeSourceError(Exception):
    pass


def delivery_rows(raw: DataFrame) -> DataFrame:
    """Valid rows of each delivery (rows sharing source file and ingest time), one per key per delivery."""
    good, _ = split_good_bad(normalize_orders(raw), order_rules())
    return keep_greatest(good, ["_source_file", "_ingest_ts", "order_id", "order_line_id"],
                         [F.col("_batch_date"), F.col("amount"), F.col("quantity")]).select(*ORDER_COLUMNS)


def merge_delivery(target: DataFrame | None, source: DataFrame) -> DataFrame:
    """Merge one delivery's reduced rows: new keys are inserted, matched ones updated if the new row is later, others kept.

    A source with a repeated key is rejected, since which copy should win
    would be undefined.
    """
    keys = ["order_id", "order_line_id"]
    dup = source.groupBy(*keys).count().filter("count > 1").limit(1).count()
    if dup:
        raise MergeSourceError("merge source has repeated keys")
    if target is None:
        return source
    return latest_order_rows(target.select(*ORDER_COLUMNS).unionByName(source.select(*ORDER_COLUMNS)))


def merge_all_deliveries(target: DataFrame | None, raw: DataFrame) -> DataFrame:
    """The result of merging every delivery in (ingest time, batch date) order, as one plan.

    Merges where the later delivery wins compose: the outcome per key is the
    row of the last delivery that carries the key, which an aggregation finds
    directly.
    """
    rows = delivery_rows(raw)
    if target is not None:
        rows = target.select(*ORDER_COLUMNS).unionByName(rows)
    return latest_order_rows(rows)


class DeliveryMerger:
    """Apply deliveries one at a time with one write per delivery; a logged delivery is never reapplied."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")

    def applied(self) -> list:
        log = read_written(self.spark, f"{self.work}/log")
        return [] if log is None else log.orderBy("step").collect()

    def target(self) -> DataFrame | None:
        log = self.applied()
        if not log:
            return None
        return self.spark.read.parquet(f"{self.work}/target/step={log[-1]['step']}")

    def apply(self, raw: DataFrame, deliveries: list[tuple[str, object]]) -> None:
        done = {(r["source_file"], r["ingest_ts"]) for r in self.applied()}
        for source_file, ingest_ts in deliveries:
            if (source_file, ingest_ts) in done:
                continue
            batch = raw.filter((F.col("_source_file") == source_file) & (F.col("_ingest_ts") == F.lit(ingest_ts)))
            merged = merge_delivery(self.target(), delivery_rows(batch))
            step = len(self.applied()) + 1
            merged.write.mode("overwrite").parquet(f"{self.work}/target/step={step}")
            self.spark.createDataFrame([(step, source_file, ingest_ts)], "step int, source_file string, ingest_ts timestamp") \
                .write.mode("append").parquet(f"{self.work}/log")


def delivery_order(raw: DataFrame) -> list[tuple[str, object]]:
    """Deliveries in application order (one row per delivery, collected as bounded metadata)."""
    d = raw.groupBy("_source_file", "_ingest_ts").agg(F.min("_batch_date").alias("_b"))
    return [(r["_source_file"], r["_ingest_ts"]) for r in d.orderBy("_ingest_ts", "_b", "_source_file").collect()]


SUMMARY_KEYS = ["order_date", "region"]


def revenue_summary(clean: DataFrame) -> DataFrame:
    """Daily revenue summary by region (NULL region is a group), fully recomputed."""
    return clean.groupBy(*SUMMARY_KEYS).agg(F.sum("amount").cast(MONEY).alias("revenue"),
                                           F.count(F.lit(1)).alias("lines"), F.min("amount").alias("min_amount"),
                                           F.max("amount").alias("max_amount"))


class SummaryRefresher:
    """Keep the revenue summary current per delivery with signed sums and counts.

    For each key a delivery changes, the old clean row leaves its group and the
    new one enters.  Sums and counts move by those deltas; minimum and maximum
    are recomputed only for groups the delivery touched, from the clean rows of
    those groups.  Groups left empty disappear.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.clean: DataFrame | None = None
        self.summary: DataFrame | None = None

    def apply(self, delivery_raw: DataFrame) -> None:
        new_rows = latest_order_rows(delivery_rows(delivery_raw))
        keys = ["order_id", "order_line_id"]
        if self.clean is None:
            self.clean = new_rows.checkpoint()
            self.summary = revenue_summary(self.clean).checkpoint()
            return
        merged = latest_order_rows(self.clean.unionByName(new_rows))
        changed_new = merged.join(self.clean, [*ORDER_COLUMNS], "left_anti")
        old = self.clean.join(changed_new.select(*keys), keys, "left_semi")
        delta = (changed_new.select(*SUMMARY_KEYS, "amount", F.lit(1).alias("_n"))
                 .unionByName(old.select(*SUMMARY_KEYS, (-F.col("amount")).alias("amount"), F.lit(-1).alias("_n"))))
        d = delta.groupBy(*SUMMARY_KEYS).agg(F.sum("amount").alias("_da"), F.sum("_n").alias("_dn"))
        merged = merged.checkpoint()
        touched = d.select(*SUMMARY_KEYS)
        cond = [self.summary[k].eqNullSafe(d[k]) for k in SUMMARY_KEYS]
        s = self.summary.join(d, cond[0] & cond[1], "full").select(
            *[F.coalesce(self.summary[k], d[k]).alias(k) for k in SUMMARY_KEYS],
            (F.coalesce(self.summary.revenue, F.lit(0)) + F.coalesce(d._da, F.lit(0))).cast(MONEY).alias("revenue"),
            (F.coalesce(self.summary.lines, F.lit(0)) + F.coalesce(d._dn, F.lit(0))).cast("bigint").alias("lines"),
            "min_amount", "max_amount")
        s = s.filter(F.col("lines") > 0)
        t = touched.alias("t")
        extremes = (merged.alias("m").join(t, F.col("m.order_date").eqNullSafe(F.col("t.order_date"))
                                           & F.col("m.region").eqNullSafe(F.col("t.region")), "left_semi")
                    .groupBy(*SUMMARY_KEYS).agg(F.min("amount").alias("_mn"), F.max("amount").alias("_mx")))
        e = extremes.alias("e")
        s = s.alias("s").join(e, F.col("s.order_date").eqNullSafe(F.col("e.order_date"))
                              & F.col("s.region").eqNullSafe(F.col("e.region")), "left").select(
            F.col("s.order_date").alias("order_date"), F.col("s.region").alias("region"), "revenue", "lines",
            F.coalesce("_mn", "min_amount").alias("min_amount"), F.coalesce("_mx", "max_amount").alias("max_amount"))
        self.clean = merged
        self.summary = s.checkpoint()


@dataclass(frozen=True)
class LoadSpec:
    """One control-table row: which source, how to load it, its key and high-water-mark column.

    ``latest_by`` orders the rows of a key where that is not the mark itself, and
    ``deleted`` tells rows that stand for a deletion.
    """
    source: str
    mode: str  # 'full' or 'incremental'
    keys: tuple[str, ...]
    order_by: str
    latest_by: tuple[str, ...] = ()
    deleted: str = "false"


CONTROL = [
    LoadSpec("order_lines", "incremental", ("order_id", "order_line_id"), "_ingest_ts"),
    LoadSpec("customer_feed", "full", ("customer_id",), "_ingest_ts"),
    LoadSpec("product_feed", "full", ("product_id",), "_ingest_ts"),
    LoadSpec("account_changes", "incremental", ("account_id",), "committed_at", ("seq", "load_id"), "op = 'D'"),
]


class ConfigLoader:
    """One generic loader driven by a control table: full reloads or high-water-mark upserts.

    A full load keeps the latest row per key; an incremental load takes rows
    from the stored mark on, which includes late rows with just that time, and
    upserts them by the same rule.  Deletions stay in the stored table, so that no
    older row revives them, but ``table`` hides them.  Each run writes a
    new target folder and appends the mark it reached to the source's log.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")

    def _log(self, source: str) -> list:
        log = read_written(self.spark, f"{self.work}/{source}/log")
        return [] if log is None else log.orderBy("run").collect()

    def table(self, spec: LoadSpec, run: int) -> DataFrame:
        """The source's rows after a run, without deleted ones."""
        return self.spark.read.parquet(f"{self.work}/{spec.source}/run={run}").filter(~F.expr(spec.deleted))

    def load(self, lake: Lake, spec: LoadSpec) -> tuple:
        src = lake.table(spec.source)
        log = self._log(spec.source)
        run = len(log) + 1
        mark = log[-1]["mark"] if log and spec.mode == "incremental" else None
        fresh = src if mark is None else src.filter(F.col(spec.order_by) >= F.lit(mark))
        rows = fresh
        if spec.mode == "incremental" and log:
            rows = self.spark.read.parquet(f"{self.work}/{spec.source}/run={run - 1}").unionByName(rows)
        latest = keep_greatest(rows, list(spec.keys), [F.col(c) for c in spec.latest_by or (spec.order_by,)])
        out = f"{self.work}/{spec.source}/run={run}"
        latest.write.mode("overwrite").parquet(out)
        stats = fresh.agg(F.count(F.lit(1)).alias("n"), F.max(spec.order_by).alias("m")).first()
        new_mark = stats["m"] if stats["m"] is not None else mark
        self.spark.createDataFrame([(run, new_mark)], "run int, mark timestamp").write.mode("append").parquet(
            f"{self.work}/{spec.source}/log")
        return spec.source, spec.mode, stats["n"], self.table(spec, run).count(), None if new_mark is None else str(new_mark)

    def run(self, lake: Lake, control: list[LoadSpec] = CONTROL) -> DataFrame:
        report = [self.load(lake, spec) for spec in control]
        return self.spark.createDataFrame(report, "source string, mode string, rows_read bigint, rows_written bigint, "
                                                  "high_water_mark string")


# ---- queries over one lake folder -------------------------------------------------------------

def run_land_raw_batch(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    d = latest_batch(lake)
    raw_root = scratch_dir(spark, "raw")
    land_batch({e: lake.table(t) for e, t in ENTITIES.items()}, raw_root, d)
    return landed_rows(spark, raw_root, d)


def run_run_daily_batches(spark: SparkSession, root: str) -> DataFrame:
    return batch_totals(Lake(spark, root))


def run_merge_order_batches(spark: SparkSession, root: str) -> DataFrame:
    return merge_all_deliveries(None, Lake(spark, root).order_lines)


def run_refresh_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return revenue_summary(merge_all_deliveries(None, Lake(spark, root).order_lines))


def run_config_driven_loads(spark: SparkSession, root: str) -> DataFrame:
    return ConfigLoader(spark, scratch_dir(spark, "config-loads")).run(Lake(spark, root))


# ---- reference SQL (DuckDB) over the raw tables registered as views -------------------------

LAND_RAW_BATCH_SQL = """
WITH d AS (SELECT max(_batch_date) AS d FROM order_lines WHERE _batch_date IN (SELECT _batch_date FROM customer_feed)
           AND _batch_date IN (SELECT _batch_date FROM product_feed))
SELECT 'orders' AS entity, order_id || '|' || CAST(order_line_id AS VARCHAR) AS business_key, _source_file, _batch_date
FROM order_lines WHERE _batch_date = (SELECT d FROM d)
UNION ALL SELECT 'customers', customer_id, _source_file, _batch_date FROM customer_feed
WHERE _batch_date = (SELECT d FROM d)
UNION ALL SELECT 'products', product_id, _source_file, _batch_date FROM product_feed
WHERE _batch_date = (SELECT d FROM d)
"""

MERGE_ORDER_BATCHES_SQL = CLEAN_ORDER_LINES_SQL

REFRESH_REVENUE_SUMMARY_SQL = f"""
SELECT order_date, region, sum(amount)::DECIMAL(22,2) AS revenue, count(*) AS lines, min(amount) AS min_amount,
       max(amount) AS max_amount
FROM ({CLEAN_ORDER_LINES_SQL}) GROUP BY 1, 2
"""

RUN_DAILY_BATCHES_SQL = f"""
WITH dates AS (SELECT DISTINCT _batch_date AS d FROM (SELECT _batch_date FROM order_lines
               UNION SELECT _batch_date FROM customer_feed UNION SELECT _batch_date FROM product_feed)),
good AS (SELECT * FROM order_lines WHERE amount IS NOT NULL AND amount >= 0 AND quantity IS NOT NULL AND quantity >= 0),
w AS (SELECT dates.d, g.quantity, g.amount,
             row_number() OVER (PARTITION BY dates.d, g.order_id, g.order_line_id
                                ORDER BY g._ingest_ts DESC, g._batch_date DESC, g.amount DESC, g.quantity DESC) AS rn
      FROM dates JOIN good g ON g._batch_date <= dates.d),
c AS (SELECT d, count(*) AS clean_orders, sum(quantity) AS q, sum(amount) AS a FROM w WHERE rn = 1 GROUP BY d),
v AS ({DIM_CUSTOMER_SCD2_SQL})
SELECT dates.d AS batch_date,
       (SELECT count(*) FROM order_lines WHERE _batch_date <= dates.d) AS raw_orders,
       (SELECT count(*) FROM customer_feed WHERE _batch_date <= dates.d) AS raw_customers,
       (SELECT count(*) FROM product_feed WHERE _batch_date <= dates.d) AS raw_products,
       coalesce(c.clean_orders, 0) AS clean_orders,
       (SELECT count(*) FROM order_lines WHERE _batch_date <= dates.d
          AND (amount IS NULL OR amount < 0 OR quantity IS NULL OR quantity < 0)) AS quarantined_orders,
       (SELECT count(*) FROM v WHERE CAST(v.valid_from AS VARCHAR) <= dates.d) AS dim_customer_rows,
       (SELECT count(DISTINCT customer_id) FROM v WHERE CAST(v.valid_from AS VARCHAR) <= dates.d) AS current_customers,
       coalesce(c.clean_orders, 0) AS fact_rows, coalesce(c.q, 0)::BIGINT AS total_quantity,
       coalesce(c.a, 0)::DECIMAL(22,2) AS total_amount
FROM dates LEFT JOIN c ON c.d = dates.d
"""
