"""Sales summaries that later reports and applications read instead of the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import upper_trim
from strata.plans.clean import CLEAN_ORDER_LINES_SQL, CLEAN_PRODUCTS_SQL, SALES_COLUMNS, clean_customers, clean_order_lines, clean_products
from strata.session import scratch_dir
from strata.sources.tables import Lake

MONEY = "decimal(22,2)"
# Distinct counts from sketches of 2 ** 14 registers are off by 0.8 percent on average.
SKETCH_BITS = 14


def with_upper_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    return lines.join(products.select("product_id", upper_trim("category").alias("category")), "product_id", "left")


def daily_grid(lines: DataFrame, products: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Sales per day, region and category, with a row for every combination on every day and a trailing mean.

    The grid comes from the lists of distinct regions and categories and the
    calendar between the first and last sale; NULL is a value like any other.
    """
    axes = ["region", "category"]
    sales = with_upper_category(lines, products).groupBy(F.col("order_date").alias("day"), *axes).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue"))
    values = [F.collect_set(F.struct(c)).alias(c) for c in axes]
    span = sales.agg(F.min("day").alias("first"), F.max("day").alias("last"), *values).select(F.explode(F.sequence("first", "last")).alias("day"), *axes)
    grid = span.repartition("day")
    for axis in axes:
        grid = grid.withColumn(axis, F.explode(axis)).withColumn(axis, F.col(f"{axis}.{axis}"))
    sold = sales.select(F.col("day").alias("_day"), *[F.col(c).alias(f"_{c}") for c in axes], "lines", "revenue")
    same = F.col("day") == F.col("_day")
    for axis in axes:
        same = same & F.col(axis).eqNullSafe(F.col(f"_{axis}"))
    cells = grid.join(sold, same, "left").select("day", *axes, F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                                                 F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
    trailing = Window.partitionBy(*axes).orderBy("day").rowsBetween(1 - trailing_days, 0)
    mean = F.sum("revenue").over(trailing).cast("double") / F.count("revenue").over(trailing)
    return cells.withColumn(f"avg_revenue_{trailing_days}d", mean)


def daily_partials(lines: DataFrame) -> DataFrame:
    """Per day what coarser periods can be computed from: counts, revenue and a sketch of the customers, bounded in size."""
    return lines.groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(MONEY).alias("revenue"),
                                           F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def sales_per_period(partials: DataFrame) -> DataFrame:
    """Weekly and monthly sales from the daily partial results alone; a customer of several days counts once."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "order_date")).alias("period_start"))
                                  for p in ("week", "month")])).alias("_period")
    return partials.select("*", periods).groupBy("_period.period", "_period.period_start").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast(MONEY).alias("revenue"),
        (F.sum("revenue").cast("double") / F.sum("lines")).alias("mean_amount"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))


CUSTOMER_STATEMENT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION customer_statement(customer STRING, month DATE)
RETURNS TABLE (order_id STRING, order_date DATE, lines BIGINT, amount DECIMAL(22,2), running_total DECIMAL(22,2))
RETURN
  WITH orders AS (
    SELECT order_id, order_date, count(*) AS lines, sum(amount) AS amount FROM clean_order_lines
    WHERE customer_id = customer_statement.customer AND order_date >= trunc(customer_statement.month, 'MM')
      AND order_date < add_months(trunc(customer_statement.month, 'MM'), 1)
    GROUP BY order_id, order_date
  ), days AS (
    SELECT order_date AS day, sum(sum(amount)) OVER (ORDER BY order_date) - sum(amount) AS before FROM orders GROUP BY order_date
  )
  SELECT order_id, order_date, lines, CAST(amount AS DECIMAL(22,2)),
         CAST(before + sum(amount) OVER (PARTITION BY order_date ORDER BY order_id) AS DECIMAL(22,2))
  FROM orders JOIN days ON order_date = day
"""


def provide_customer_statement(lines: DataFrame) -> None:
    """Registers ``customer_statement(customer, month)``, a table function for any query of the session.

    It gives the customer's orders of that month with a running total.  The total
    is summed within each day and the days' totals are added, so no task orders a whole month.
    """
    lines.createOrReplaceTempView("clean_order_lines")
    lines.sparkSession.sql(CUSTOMER_STATEMENT_FUNCTION)


def customer_profiles(lines: DataFrame, customers: DataFrame, products: DataFrame, recent: int = 5) -> DataFrame:
    """One row per customer for point reads: master data, totals, favourite category and last products.

    Customers known only from the master data or only from order lines are included.
    """
    totals = lines.groupBy("customer_id", "order_id").agg(
        F.sum("amount").alias("amount"), F.min("order_date").alias("first"), F.max("order_date").alias("last")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"), F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"))
    per_product = lines.groupBy("customer_id", "product_id").agg(F.sum("amount").alias("amount"), F.max("order_date").alias("last"))
    last_first = Window.partitionBy("customer_id").orderBy(F.col("last").desc(), "product_id")
    bought = per_product.withColumn("place", F.row_number().over(last_first)).filter(F.col("place") <= recent).groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "product_id")))["product_id"].alias("recent_products"))
    spent = with_upper_category(per_product, products).filter(F.col("category").isNotNull()).groupBy("customer_id", "category").agg(F.sum("amount").alias("amount"))
    most_first = Window.partitionBy("customer_id").orderBy(F.col("amount").desc(), "category")
    top = spent.withColumn("place", F.row_number().over(most_first)).filter("place = 1").select("customer_id", F.col("category").alias("top_category"))
    master = customers.select("customer_id", "name", "city", "region", "email")
    out = master.join(totals, "customer_id", "full").join(top, "customer_id", "left").join(bought, "customer_id", "left")
    return out.select(*master.columns, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
                      "first_order_date", "last_order_date", "top_category", F.coalesce("recent_products", F.array().cast("array<string>")).alias("recent_products"))


# ---- queries over one lake folder -------------------------------------------------------------

def _lines_and_products(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    lake = Lake(spark, root)
    return clean_order_lines(lake.order_lines, SALES_COLUMNS), clean_products(lake.product_feed)


def run_daily_sales_grid(spark: SparkSession, root: str) -> DataFrame:
    return daily_grid(*_lines_and_products(spark, root))


def run_customers_per_week_and_month(spark: SparkSession, root: str) -> DataFrame:
    """Stores one partial result per day and rolls the stored ones up."""
    path = scratch_dir(spark, "daily-sales-partials")
    daily_partials(clean_order_lines(Lake(spark, root).order_lines, SALES_COLUMNS)).write.parquet(path)
    return sales_per_period(spark.read.parquet(path))


def run_customer_statement(spark: SparkSession, root: str) -> DataFrame:
    """Statement of the busiest customer for March 2026."""
    provide_customer_statement(clean_order_lines(Lake(spark, root).order_lines, SALES_COLUMNS))
    return spark.sql("SELECT * FROM customer_statement('C0000000042', DATE'2026-03-01')")


def run_customer_360(spark: SparkSession, root: str) -> DataFrame:
    """Writes one JSON document per customer for the serving store and returns the rows."""
    lines, products = _lines_and_products(spark, root)
    profiles = customer_profiles(lines, clean_customers(Lake(spark, root).customer_feed), products)
    path = scratch_dir(spark, "customer-profiles")
    profiles.write.option("ignoreNullFields", "false").json(path)
    return spark.read.schema(profiles.schema).json(path)


# Reference SQL (DuckDB) over the raw tables registered as views.
DAILY_SALES_GRID_SQL = f"""
WITH l AS ({CLEAN_ORDER_LINES_SQL}), p AS ({CLEAN_PRODUCTS_SQL}),
s AS (SELECT l.order_date, l.region, upper(trim(p.category)) AS category, l.amount FROM l LEFT JOIN p USING (product_id)),
g AS (
  SELECT * FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
                (SELECT DISTINCT region FROM s), (SELECT DISTINCT category FROM s)
), c AS (
  SELECT day, g.region, g.category, count(s.order_date) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue
  FROM g LEFT JOIN s ON order_date = day AND s.region IS NOT DISTINCT FROM g.region AND s.category IS NOT DISTINCT FROM g.category GROUP BY ALL
)
SELECT *, CAST(avg(revenue) OVER (PARTITION BY region, category ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) AS avg_revenue_7d FROM c
"""

CUSTOMER_STATEMENT_SQL = f"""
WITH l AS ({CLEAN_ORDER_LINES_SQL}),
o AS (SELECT order_id, order_date, count(*) AS lines, CAST(sum(amount) AS DECIMAL(22,2)) AS amount FROM l
      WHERE customer_id = 'C0000000042' AND order_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' GROUP BY ALL)
SELECT *, CAST(sum(amount) OVER (ORDER BY order_date, order_id) AS DECIMAL(22,2)) AS running_total FROM o
"""

CUSTOMER_360_SQL = f"""
WITH l AS ({CLEAN_ORDER_LINES_SQL}), p AS ({CLEAN_PRODUCTS_SQL}),
c AS (SELECT customer_id, name, city, upper(trim(region)) AS region, email, row_number() OVER (PARTITION BY customer_id
        ORDER BY _ingest_ts DESC, _batch_date DESC, city DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST) AS rn FROM customer_feed),
t AS (SELECT customer_id, count(DISTINCT order_id) AS orders, sum(amount) AS revenue, min(order_date) AS first_order_date,
             max(order_date) AS last_order_date FROM l GROUP BY 1),
k AS (SELECT customer_id, upper(trim(category)) AS category, sum(amount) AS amount FROM l JOIN p USING (product_id)
      WHERE category IS NOT NULL GROUP BY ALL),
top AS (SELECT customer_id, category AS top_category FROM k QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, category) = 1),
b AS (SELECT customer_id, product_id, max(order_date) AS last FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last DESC, product_id) AS n FROM b),
rp AS (SELECT customer_id, list(product_id ORDER BY n) AS recent_products FROM r WHERE n <= 5 GROUP BY 1)
SELECT customer_id, name, city, region, email, coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue,
       first_order_date, last_order_date, top_category, coalesce(recent_products, []) AS recent_products
FROM (SELECT * FROM c WHERE rn = 1) c FULL JOIN t USING (customer_id) LEFT JOIN top USING (customer_id) LEFT JOIN rp USING (customer_id)
"""
