"""Clean layer of the retail lake: normalize, quarantine, keep the latest row per key.

Raw order lines carry corrections, exact repeats inside a file and whole files
re-sent later.  The clean layer keeps one valid row per order line; invalid rows
go to quarantine and never reach it, even when an older valid row exists (that
older row then survives).  Customer and product sources keep their latest
delivered row per business key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import upper_trim
from strata.operators.dedupe import keep_greatest
from strata.operators.quality import FAILED, split_good_bad, tag_failures
from strata.sources.tables import Lake

ORDER_COLUMNS = ["order_id", "order_line_id", "order_date", "customer_id", "product_id", "quantity", "amount",
                 "region", "_ingest_ts", "_source_file", "_batch_date"]


# What reports use of an order line; leaving out where it came from keeps long file names out of scans and shuffles.
SALES_COLUMNS = ORDER_COLUMNS[:8]

# Columns that decide which of an order line's rows is kept, the greatest first.
LATEST_FIRST = ["_ingest_ts", "_batch_date", "amount", "quantity", "order_date", "customer_id", "product_id", "region", "_source_file"]


def order_rules() -> dict:
    """Rules a usable order row satisfies; zero amounts and quantities are valid."""
    return {
        "amount_null": F.col("amount").isNotNull(),
        "amount_negative": F.col("amount").isNull() | (F.col("amount") >= 0),
        "quantity_null": F.col("quantity").isNotNull(),
        "quantity_negative": F.col("quantity").isNull() | (F.col("quantity") >= 0),
    }


def normalize_orders(raw: DataFrame) -> DataFrame:
    return raw.select(*ORDER_COLUMNS).withColumn("region", upper_trim("region"))


def latest_order_rows(good: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per (order_id, order_line_id): latest ingest, then batch, then greatest amount and quantity.

    Only ``columns`` and what is compared before them are read and shuffled; the
    row kept is the same whichever columns are asked for.
    """
    keys = ["order_id", "order_line_id"]
    compared = LATEST_FIRST[:max(4, *[LATEST_FIRST.index(c) + 1 for c in columns if c not in keys])]
    best = good.groupBy(*keys).agg(F.max(F.struct(*compared)).alias("_best"))
    return best.select(*[F.col(c if c in keys else f"_best.{c}").alias(c) for c in columns])


def clean_order_lines(raw_orders: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """The clean order table: valid rows only, one per order line."""
    good, _ = split_good_bad(normalize_orders(raw_orders), order_rules())
    return latest_order_rows(good, columns)


def quarantined_orders(raw_orders: DataFrame) -> DataFrame:
    """Every invalid raw order row, repeats kept, with the sorted names of the rules it fails."""
    tagged = tag_failures(normalize_orders(raw_orders), order_rules())
    return tagged.filter(F.size(FAILED) > 0).withColumnRenamed(FAILED, "reasons")


def clean_customers(feed: DataFrame) -> DataFrame:
    """Latest delivered row per customer; region upper-cased and trimmed, the rest as delivered."""
    norm = feed.select("customer_id", "name", "city", upper_trim("region").alias("region"), "email",
                       "_ingest_ts", "_batch_date")
    order = [F.col("_ingest_ts"), F.col("_batch_date"), F.col("city"), F.col("email"), F.col("name")]
    return keep_greatest(norm, ["customer_id"], order).select("customer_id", "name", "city", "region", "email",
                                                              "_batch_date")


def clean_products(feed: DataFrame) -> DataFrame:
    """Latest delivered row per product, values kept as delivered."""
    norm = feed.select("product_id", "product_name", "category", "unit_price", "_ingest_ts", "_batch_date")
    order = [F.col("_ingest_ts"), F.col("_batch_date"), F.col("unit_price"), F.col("product_name")]
    return keep_greatest(norm, ["product_id"], order).select("product_id", "product_name", "category",
                                                             "unit_price", "_batch_date")


def write_clean_orders(raw_orders: DataFrame, clean_path: str, quarantine_path: str) -> dict:
    """Write the quarantine (each bad raw row once) and overwrite the clean table; return counts."""
    quarantined_orders(raw_orders).write.mode("overwrite").parquet(quarantine_path)
    clean_order_lines(raw_orders).write.mode("overwrite").parquet(clean_path)
    spark = raw_orders.sparkSession
    return {"clean": spark.read.parquet(clean_path).count(),
            "quarantined": spark.read.parquet(quarantine_path).count()}


def run_clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return clean_order_lines(Lake(spark, root).order_lines)


def run_clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return clean_customers(Lake(spark, root).customer_feed)


def run_clean_products(spark: SparkSession, root: str) -> DataFrame:
    return clean_products(Lake(spark, root).product_feed)


# Reference SQL (DuckDB) for the clean layer, over tables registered as views.
CLEAN_ORDER_LINES_SQL = """
WITH n AS (
  SELECT order_id, order_line_id, order_date, customer_id, product_id, quantity, amount,
         upper(trim(region)) AS region, _ingest_ts, _source_file, _batch_date
  FROM order_lines
), good AS (
  SELECT * FROM n WHERE amount IS NOT NULL AND amount >= 0 AND quantity IS NOT NULL AND quantity >= 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_line_id
     ORDER BY _ingest_ts DESC, _batch_date DESC, amount DESC, quantity DESC, order_date DESC NULLS LAST,
              customer_id DESC NULLS LAST, product_id DESC NULLS LAST, region DESC NULLS LAST,
              _source_file DESC NULLS LAST) AS rn
  FROM good
)
SELECT order_id, order_line_id, order_date, customer_id, product_id, quantity, amount, region,
       _ingest_ts, _source_file, _batch_date
FROM ranked WHERE rn = 1
"""

CLEAN_CUSTOMERS_SQL = """
WITH ranked AS (
  SELECT customer_id, name, city, upper(trim(region)) AS region, email, _batch_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts DESC, _batch_date DESC,
            city DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST, region DESC NULLS LAST) AS rn
  FROM customer_feed
)
SELECT customer_id, name, city, region, email, _batch_date FROM ranked WHERE rn = 1
"""

CLEAN_PRODUCTS_SQL = """
WITH ranked AS (
  SELECT product_id, product_name, category, unit_price, _batch_date,
         row_number() OVER (PARTITION BY product_id ORDER BY _ingest_ts DESC, _batch_date DESC,
            unit_price DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST) AS rn
  FROM product_feed
)
SELECT product_id, product_name, category, unit_price, _batch_date FROM ranked WHERE rn = 1
"""
