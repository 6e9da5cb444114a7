"""Star schema of the retail lake: date, product and type-2 customer dimensions and the sales fact.

The type-2 customer dimension is rebuilt in closed form from the whole feed:
for each batch date a customer's incoming row is its latest delivered row so
far, and a version opens whenever the incoming city differs (NULL-safely) from
the open version's.  Replaying a batch or rebuilding gives the same rows.
``scd2_apply_batch`` is the same rule applied one batch at a time, used by the
daily batch runner.

The fact joins clean order lines to the customer version valid on the order
date with a point-in-time join that spreads hot customers over sub-keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.columns import differs, stable_bigint_key, upper_trim, yyyymmdd_key
from strata.operators.dedupe import ascending, keep_greatest
from strata.operators.joins import hot_keys, point_in_time_join, skew_safe_join
from strata.plans.clean import (CLEAN_ORDER_LINES_SQL, CLEAN_PRODUCTS_SQL, clean_customers, clean_order_lines,
                                clean_products, order_rules)
from strata.session import scratch_dir
from strata.sources.tables import Lake

CUSTOMER_ATTRS = ["name", "city", "region", "email"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "name", "city", "region", "email", "valid_from", "valid_to",
                        "is_current"]
FACT_COLUMNS = ["date_key", "customer_key", "product_key", "order_id", "order_line_id", "quantity", "amount", "region"]


def dim_date(clean_lines: DataFrame) -> DataFrame:
    """Distinct order dates with their yyyyMMdd key and calendar parts."""
    d = clean_lines.select("order_date").distinct()
    return d.select("order_date", yyyymmdd_key("order_date").alias("date_key"),
                    F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                    F.dayofmonth("order_date").alias("day"))


def dim_product(clean_prods: DataFrame) -> DataFrame:
    """Type-1 product dimension; the key depends on product_id alone."""
    return clean_prods.select(stable_bigint_key("product_id").alias("product_key"), "product_id", "product_name",
                              "category", "unit_price")


def _customer_rows(feed: DataFrame) -> DataFrame:
    return feed.select("customer_id", "name", "city", upper_trim("region").alias("region"), "email", "_ingest_ts",
                       "_batch_date")


def _latest_struct() -> F.Column:
    """Ordering of customer rows: ingest time, batch date, then (city, email, name), NULL lowest."""
    return F.struct(F.col("_ingest_ts").alias("t"), F.col("_batch_date").alias("b"), F.col("city").alias("c"),
                    F.col("email").alias("e"), F.col("name").alias("n"),
                    F.struct(*[F.col(c) for c in CUSTOMER_ATTRS]).alias("row"))


def customer_versions(feed: DataFrame, tracked: tuple[str, ...] = ("city",)) -> DataFrame:
    """Type-2 versions of customers over batch dates; a change to a ``tracked`` column opens a version.

    Per customer and batch date the rows are reduced first (an aggregation, so
    repeats collapse map-side); a running maximum over the customer's batch
    dates then gives the incoming row at each date.  Untracked attributes are
    those of the row that opened the version.
    """
    rows = _customer_rows(feed)
    per_batch = rows.groupBy("customer_id", "_batch_date").agg(F.max(_latest_struct()).alias("_b"))
    w = Window.partitionBy("customer_id").orderBy("_batch_date")
    incoming = per_batch.withColumn("_in", F.max("_b").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    incoming = incoming.select("customer_id", "_batch_date", *[F.col(f"_in.row.{c}").alias(c) for c in CUSTOMER_ATTRS])
    first = F.lag("_batch_date").over(w).isNull()
    change = F.lit(False)
    for c in tracked:
        change = change | differs(c, F.lag(c).over(w))
    opened = incoming.withColumn("_open", first | change).filter("_open")
    v = Window.partitionBy("customer_id").orderBy("_batch_date")
    out = (opened.withColumn("valid_from", F.to_date("_batch_date"))
           .withColumn("valid_to", F.lead(F.to_date("_batch_date")).over(v)))
    return out.select(stable_bigint_key("customer_id", "valid_from").alias("customer_key"), "customer_id",
                      *CUSTOMER_ATTRS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def scd2_apply_batch(dim: DataFrame | None, incoming: DataFrame, at: str) -> DataFrame:
    """One type-2 step: close changed open versions at ``at`` and open new ones, in one result.

    ``incoming`` has one row per customer (its latest row so far); customers
    absent from it keep their open version.  Applying the same batch twice
    changes nothing, because an unchanged city opens nothing.
    """
    day = F.to_date(F.lit(at))
    inc = incoming.select("customer_id", *CUSTOMER_ATTRS)
    if dim is None:
        opened = inc.withColumn("valid_from", day).withColumn("valid_to", F.lit(None).cast("date"))
        return opened.select(stable_bigint_key("customer_id", "valid_from").alias("customer_key"), "customer_id",
                             *CUSTOMER_ATTRS, "valid_from", "valid_to", F.lit(True).alias("is_current"))
    open_rows = dim.filter(F.col("valid_to").isNull()).select("customer_id", F.col("city").alias("_open_city"),
                                                              F.col("valid_from").alias("_open_from"))
    cmp = inc.join(open_rows, "customer_id", "left")
    changed = cmp.filter(F.col("_open_from").isNull() | (differs("city", "_open_city") & (F.col("_open_from") < day)))
    closing = changed.filter(F.col("_open_from").isNotNull()).select("customer_id", "_open_from")
    closed = (dim.join(closing, (dim.customer_id == closing.customer_id) & (dim.valid_from == closing._open_from)
                       & dim.valid_to.isNull(), "left")
              .withColumn("_close", F.col("_open_from").isNotNull())
              .select("customer_key", dim.customer_id, *CUSTOMER_ATTRS, "valid_from",
                      F.when(F.col("_close"), day).otherwise(F.col("valid_to")).alias("valid_to")))
    opened = changed.select("customer_id", *CUSTOMER_ATTRS).withColumn("valid_from", day).withColumn(
        "valid_to", F.lit(None).cast("date"))
    opened = opened.select(stable_bigint_key("customer_id", "valid_from").alias("customer_key"), "customer_id",
                           *CUSTOMER_ATTRS, "valid_from", "valid_to")
    both = closed.unionByName(opened)
    return both.withColumn("is_current", F.col("valid_to").isNull()).select(*DIM_CUSTOMER_COLUMNS)


def lines_with_keys(clean_lines: DataFrame, products: DataFrame, customers: DataFrame,
                    hot: DataFrame | None = None) -> DataFrame:
    """Clean lines with date, product and point-in-time customer keys plus the matched attributes.

    The product dimension is bounded by the catalogue, so Catalyst may
    broadcast it; the customer join is an equi-join with a range residual whose
    hot customers are spread over sub-keys.
    """
    prod = products.select("product_id", "product_key", "product_name", "category")
    with_prod = clean_lines.join(prod, "product_id", "left")
    versions = customers.select("customer_id", "customer_key", F.col("city").alias("customer_city"),
                                F.col("region").alias("customer_region"), F.col("valid_from").alias("_vf"),
                                F.col("valid_to").alias("_vt"))
    if hot is None:
        hot = hot_keys(clean_lines, ["customer_id"])
    joined = skew_safe_join(with_prod, versions, ["customer_id"], how="left", hot=hot,
                            spread_by=["order_id", "order_line_id"],
                            extra=(F.col("_s._vf") <= F.col("_b.order_date"))
                            & (F.col("_s._vt").isNull() | (F.col("_b.order_date") < F.col("_s._vt"))))
    return joined.drop("_vf", "_vt").withColumn("date_key", yyyymmdd_key("order_date"))


def fact_sales(keyed: DataFrame) -> DataFrame:
    return keyed.select(*FACT_COLUMNS)


class Star:
    """The star schema built from one lake folder; each part is a lazy DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        lake = Lake(spark, root)
        self.raw_orders = lake.order_lines
        self.clean_lines = clean_order_lines(self.raw_orders)
        self.clean_customers = clean_customers(lake.customer_feed)
        self.clean_products = clean_products(lake.product_feed)
        self.dim_date = dim_date(self.clean_lines)
        self.dim_product = dim_product(self.clean_products)
        self.dim_customer = customer_versions(lake.customer_feed)
        self.hot_customers = hot_keys(self.raw_orders, ["customer_id"])

    def keyed_lines(self) -> DataFrame:
        return lines_with_keys(self.clean_lines, self.dim_product, self.dim_customer, hot=self.hot_customers)

    def fact(self) -> DataFrame:
        return fact_sales(self.keyed_lines())


def with_unknown_member(fact: DataFrame) -> DataFrame:
    """Point unresolved customer and product keys at the reserved -1 member."""
    return (fact.withColumn("customer_key", F.coalesce("customer_key", F.lit(-1).cast("bigint")))
            .withColumn("product_key", F.coalesce("product_key", F.lit(-1).cast("bigint"))))


def add_unknown_row(dim: DataFrame, key: str, label: str) -> DataFrame:
    """The dimension plus one reserved row with key -1 and label 'Unknown'."""
    fields = {f.name: f.dataType for f in dim.schema.fields}
    row = dim.sparkSession.range(1).select(*[
        (F.lit(-1).cast(fields[c]) if c == key else F.lit("Unknown").cast(fields[c]) if c == label
         else F.lit(None).cast(fields[c])).alias(c) for c in dim.columns])
    return dim.unionByName(row)


def write_dimensions(star: Star, target: str) -> None:
    """Stores the product and customer dimensions, each with the reserved row that unresolved keys point at."""
    for name, dim, key, label in (("dim_product", star.dim_product, "product_key", "product_name"), ("dim_customer", star.dim_customer, "customer_key", "name")):
        add_unknown_row(dim, key, label).write.mode("overwrite").parquet(f"{target}/{name}")


def replace_placeholders(placeholders: DataFrame, versions: DataFrame) -> DataFrame:
    """Placeholder members after real versions have arrived: each ends where its customer's first version starts.

    A placeholder that a version covers from its first day on is gone.
    """
    first = versions.groupBy("customer_id").agg(F.min("valid_from").alias("_first"))
    left = placeholders.join(first, "customer_id", "left").withColumn("valid_to", F.least("valid_to", "_first"))
    return left.filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))).select("customer_id", "valid_from", "valid_to")


def sales_wide(keyed: DataFrame) -> DataFrame:
    """One denormalized row per sale for self-service reporting."""
    return keyed.select("order_id", "order_line_id", "order_date", F.year("order_date").alias("year"),
                        F.month("order_date").alias("month"), "customer_id", "customer_city", "customer_region",
                        "product_id", "product_name", "category", "quantity", "amount", "region")


def revenue_by_city(keyed: DataFrame) -> DataFrame:
    """Revenue per customer city as it was on each order date."""
    city = F.when(F.col("customer_key").isNotNull(), F.col("customer_city"))
    return keyed.groupBy(city.alias("city")).agg(F.sum("amount").alias("revenue"),
                                                 F.count(F.lit(1)).alias("order_lines"))


def scd3(versions: DataFrame) -> DataFrame:
    """Current city plus the one previous city per customer."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    v = versions.withColumn("previous_city", F.lag("city").over(w)).withColumn(
        "_has_prev", F.lag("valid_from").over(w).isNotNull())
    cur = v.filter("is_current")
    return cur.select("customer_id", "name", "region", "email", F.col("city").alias("current_city"),
                      F.when(F.col("_has_prev"), F.col("previous_city")).alias("previous_city"),
                      F.when(F.col("_has_prev"), F.col("valid_from")).alias("city_changed_on"))


def scd4(versions: DataFrame) -> DataFrame:
    """Current table and history table of displaced versions, as one tagged row set."""
    tag = F.when(F.col("is_current"), F.lit("current")).otherwise(F.lit("history"))
    return versions.select(tag.alias("table_name"), "customer_id", *CUSTOMER_ATTRS, "valid_from", "valid_to")


def write_scd4(versions: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Writes the current and the history table below ``target`` in one pass and returns both."""
    tagged = scd4(versions)
    tagged.write.mode("overwrite").partitionBy("table_name").parquet(target)
    read = versions.sparkSession.read.schema(tagged.drop("table_name").schema)
    return read.parquet(f"{target}/table_name=current"), read.parquet(f"{target}/table_name=history")


def scd6(versions: DataFrame) -> DataFrame:
    """Type-2 versions each carrying the current and the previous city."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return versions.select("customer_id", *CUSTOMER_ATTRS, "valid_from", "valid_to", "is_current",
                           F.max(F.when(F.col("is_current"), F.struct(F.col("city").alias("c")))).over(full)
                           .getField("c").alias("current_city"),
                           F.lag("city").over(w).alias("previous_city"))


def interval_problems(versions: DataFrame) -> DataFrame:
    """Gaps, overlaps and extra current rows among each customer's versions."""
    w = Window.partitionBy("customer_id").orderBy("valid_from", "valid_to")
    prev_to = F.lag("valid_to").over(w)
    has_prev = F.lag("valid_from").over(w).isNotNull()
    cur_flag = F.col("is_current") | F.col("valid_to").isNull()
    v = versions.select("customer_id", "valid_from", "valid_to", cur_flag.alias("_cur"),
                        has_prev.alias("_has_prev"), prev_to.alias("_prev_to"))
    overlap = v.filter(F.col("_has_prev") & (F.col("_prev_to").isNull() | (F.col("valid_from") < F.col("_prev_to"))))
    gap = v.filter(F.col("_has_prev") & F.col("_prev_to").isNotNull() & (F.col("valid_from") > F.col("_prev_to")))
    cw = Window.partitionBy("customer_id").orderBy("valid_from", "valid_to")
    multi = (v.filter("_cur").withColumn("_n", F.row_number().over(cw)).filter("_n = 2"))
    return (overlap.select("customer_id", F.lit("overlap").alias("issue"), "valid_from")
            .unionByName(gap.select("customer_id", F.lit("gap").alias("issue"), "valid_from"))
            .unionByName(multi.select("customer_id", F.lit("multiple_current").alias("issue"), "valid_from")))


def fanout_lines(clean_lines: DataFrame, versions: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Clean lines matching more than one customer version on the order date."""
    v = versions.select("customer_id", F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"))
    lines = clean_lines.select("order_id", "order_line_id", "customer_id", "order_date")
    matched = point_in_time_join(lines, v, "customer_id", "order_date", "_vf", "_vt", how="inner",
                                 spread_by=["order_id", "order_line_id"], hot=hot)
    return (matched.groupBy("order_id", "order_line_id", "customer_id").agg(F.count(F.lit(1)).alias("matches"))
            .filter("matches > 1"))


def inferred_members(clean_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Placeholder versions for customers whose lines precede their first version, or who have none.

    Lines are first reduced to counts per (customer, date), so a hot customer
    becomes at most one row per day before the join.
    """
    per_day = clean_lines.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    first_version = versions.groupBy("customer_id").agg(F.min("valid_from").alias("_first"))
    j = per_day.join(first_version, "customer_id", "left")
    agg = j.groupBy("customer_id").agg(F.min("order_date").alias("valid_from"), F.first("_first").alias("valid_to"),
                                       F.sum(F.when(F.col("_first").isNull() | (F.col("order_date") < F.col("_first")),
                                                    F.col("_n")).otherwise(0)).alias("lines_covered"))
    return agg.filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))).select(
        "customer_id", "valid_from", "valid_to", F.col("lines_covered").cast("bigint"))


def original_values(feed: DataFrame) -> DataFrame:
    """Type-0 attributes: the first delivered values per customer, never overwritten."""
    rows = _customer_rows(feed)
    order = [ascending(F.col("_ingest_ts"), "timestamp"), ascending(F.to_date("_batch_date"), "date"),
             F.col("city"), F.col("email"), F.col("name")]
    first = keep_greatest(rows, ["customer_id"], order)
    return first.select("customer_id", *CUSTOMER_ATTRS, F.col("_batch_date").alias("first_batch_date"))


# ---- queries over one lake folder -------------------------------------------------------------

def run_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return dim_date(clean_order_lines(Lake(spark, root).order_lines))


def run_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return dim_product(clean_products(Lake(spark, root).product_feed))


def run_dim_customer_scd2(spark: SparkSession, root: str) -> DataFrame:
    return customer_versions(Lake(spark, root).customer_feed)


def run_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact()


def run_fact_with_unknown_member(spark: SparkSession, root: str) -> DataFrame:
    """Writes the dimensions with their unknown member and returns the fact that points to it."""
    star = Star(spark, root)
    target = scratch_dir(spark, "star-with-unknown")
    write_dimensions(star, target)
    return with_unknown_member(star.fact())


def run_sales_wide_table(spark: SparkSession, root: str) -> DataFrame:
    return sales_wide(Star(spark, root).keyed_lines())


def run_revenue_by_city_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_city(Star(spark, root).keyed_lines())


def run_dim_customer_scd3(spark: SparkSession, root: str) -> DataFrame:
    return scd3(customer_versions(Lake(spark, root).customer_feed))


def run_dim_customer_scd4(spark: SparkSession, root: str) -> DataFrame:
    """Writes both tables and returns their rows together."""
    tables = write_scd4(customer_versions(Lake(spark, root).customer_feed), scratch_dir(spark, "customers-scd4"))
    current, history = (rows.select(F.lit(name).alias("table_name"), "*") for name, rows in zip(("current", "history"), tables))
    return current.unionByName(history)


def run_dim_customer_scd6(spark: SparkSession, root: str) -> DataFrame:
    return scd6(customer_versions(Lake(spark, root).customer_feed))


def run_dimension_interval_check(spark: SparkSession, root: str) -> DataFrame:
    return interval_problems(customer_versions(Lake(spark, root).customer_feed))


def run_fact_fanout_check(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return fanout_lines(clean_order_lines(lake.order_lines), customer_versions(lake.customer_feed),
                        hot_keys(lake.order_lines, ["customer_id"]))


def run_inferred_customer_members(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return inferred_members(clean_order_lines(lake.order_lines), customer_versions(lake.customer_feed))


def run_customer_original_values(spark: SparkSession, root: str) -> DataFrame:
    return original_values(Lake(spark, root).customer_feed)


# ---- reference SQL (DuckDB) over the raw tables registered as views -------------------------


DIM_DATE_SQL = f"""
SELECT order_date, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key, year(order_date)::INT AS year,
       month(order_date)::INT AS month, day(order_date)::INT AS day
FROM (SELECT DISTINCT order_date FROM ({CLEAN_ORDER_LINES_SQL}))
"""

DIM_PRODUCT_SQL = f"""
SELECT ('0x' || substr(sha256(length(product_id) || ':' || product_id), 1, 15))::BIGINT AS product_key,
       product_id, product_name, category, unit_price
FROM ({CLEAN_PRODUCTS_SQL})
"""

DIM_CUSTOMER_SCD2_SQL = """
WITH n AS (
  SELECT customer_id, name, city, upper(trim(region)) AS region, email, _ingest_ts, _batch_date FROM customer_feed
), b AS (SELECT DISTINCT customer_id, _batch_date FROM n),
inc AS (
  SELECT b.customer_id, b._batch_date, n.name, n.city, n.region, n.email,
         row_number() OVER (PARTITION BY b.customer_id, b._batch_date
            ORDER BY n._ingest_ts DESC, n._batch_date DESC, n.city DESC NULLS LAST, n.email DESC NULLS LAST,
                     n.name DESC NULLS LAST, n.region DESC NULLS LAST) AS rn
  FROM b JOIN n ON n.customer_id = b.customer_id AND n._batch_date <= b._batch_date
), step AS (
  SELECT customer_id, _batch_date, name, city, region, email,
         lag(_batch_date) OVER (PARTITION BY customer_id ORDER BY _batch_date) AS prev_b,
         lag(city) OVER (PARTITION BY customer_id ORDER BY _batch_date) AS prev_city
  FROM inc WHERE rn = 1
), opened AS (
  SELECT * FROM step WHERE prev_b IS NULL OR city IS DISTINCT FROM prev_city
), v AS (
  SELECT customer_id, name, city, region, email, CAST(_batch_date AS DATE) AS valid_from,
         lead(CAST(_batch_date AS DATE)) OVER (PARTITION BY customer_id ORDER BY _batch_date) AS valid_to
  FROM opened
)
SELECT ('0x' || substr(sha256(length(customer_id) || ':' || customer_id || '|' || '10:'
        || CAST(valid_from AS VARCHAR)), 1, 15))::BIGINT AS customer_key,
       customer_id, name, city, region, email, valid_from, valid_to, valid_to IS NULL AS is_current
FROM v
"""

KEYED_LINES_SQL = f"""
SELECT cl.*, CAST(strftime(cl.order_date, '%Y%m%d') AS INTEGER) AS date_key, dc.customer_key,
       dc.city AS customer_city, dc.region AS customer_region, dp.product_key, dp.product_name, dp.category
FROM ({CLEAN_ORDER_LINES_SQL}) cl
LEFT JOIN ({DIM_PRODUCT_SQL}) dp ON dp.product_id = cl.product_id
LEFT JOIN ({DIM_CUSTOMER_SCD2_SQL}) dc ON dc.customer_id = cl.customer_id AND dc.valid_from <= cl.order_date
      AND (dc.valid_to IS NULL OR cl.order_date < dc.valid_to)
"""

FACT_SALES_SQL = f"""
SELECT date_key, customer_key, product_key, order_id, order_line_id, quantity, amount, region
FROM ({KEYED_LINES_SQL})
"""

FACT_WITH_UNKNOWN_MEMBER_SQL = f"""
SELECT date_key, coalesce(customer_key, -1) AS customer_key, coalesce(product_key, -1) AS product_key,
       order_id, order_line_id, quantity, amount, region
FROM ({KEYED_LINES_SQL})
"""

SALES_WIDE_TABLE_SQL = f"""
SELECT order_id, order_line_id, order_date, year(order_date)::INT AS year, month(order_date)::INT AS month,
       customer_id, customer_city, customer_region, product_id, product_name, category, quantity, amount, region
FROM ({KEYED_LINES_SQL})
"""

REVENUE_BY_CITY_AT_ORDER_TIME_SQL = f"""
SELECT CASE WHEN customer_key IS NOT NULL THEN customer_city END AS city, sum(amount) AS revenue,
       count(*) AS order_lines
FROM ({KEYED_LINES_SQL}) GROUP BY 1
"""

DIM_CUSTOMER_SCD3_SQL = f"""
WITH v AS (
  SELECT *, lag(city) OVER (PARTITION BY customer_id ORDER BY valid_from) AS prev_city,
         lag(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS prev_from
  FROM ({DIM_CUSTOMER_SCD2_SQL})
)
SELECT customer_id, name, region, email, city AS current_city,
       CASE WHEN prev_from IS NOT NULL THEN prev_city END AS previous_city,
       CASE WHEN prev_from IS NOT NULL THEN valid_from END AS city_changed_on
FROM v WHERE is_current
"""

DIM_CUSTOMER_SCD4_SQL = f"""
SELECT CASE WHEN is_current THEN 'current' ELSE 'history' END AS table_name, customer_id, name, city, region,
       email, valid_from, valid_to
FROM ({DIM_CUSTOMER_SCD2_SQL})
"""

DIM_CUSTOMER_SCD6_SQL = f"""
SELECT customer_id, name, city, region, email, valid_from, valid_to, is_current,
       max(CASE WHEN is_current THEN city END) OVER (PARTITION BY customer_id) AS current_city,
       lag(city) OVER (PARTITION BY customer_id ORDER BY valid_from) AS previous_city
FROM ({DIM_CUSTOMER_SCD2_SQL})
"""

FACT_FANOUT_CHECK_SQL = f"""
SELECT cl.order_id, cl.order_line_id, cl.customer_id, count(*) AS matches
FROM ({CLEAN_ORDER_LINES_SQL}) cl
JOIN ({DIM_CUSTOMER_SCD2_SQL}) dc ON dc.customer_id = cl.customer_id AND dc.valid_from <= cl.order_date
      AND (dc.valid_to IS NULL OR cl.order_date < dc.valid_to)
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

INFERRED_CUSTOMER_MEMBERS_SQL = f"""
WITH cl AS ({CLEAN_ORDER_LINES_SQL}),
fv AS (SELECT customer_id, min(valid_from) AS first_from FROM ({DIM_CUSTOMER_SCD2_SQL}) GROUP BY 1),
e AS (SELECT cl.customer_id, min(cl.order_date) AS earliest, any_value(fv.first_from) AS first_from,
             count(*) FILTER (WHERE fv.first_from IS NULL OR cl.order_date < fv.first_from) AS covered
      FROM cl LEFT JOIN fv USING (customer_id) GROUP BY 1)
SELECT customer_id, earliest AS valid_from, first_from AS valid_to, covered AS lines_covered
FROM e WHERE first_from IS NULL OR earliest < first_from
"""

CUSTOMER_ORIGINAL_VALUES_SQL = """
WITH ranked AS (
  SELECT customer_id, name, city, upper(trim(region)) AS region, email, _batch_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts ASC, CAST(_batch_date AS DATE) ASC,
            city DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST, upper(trim(region)) DESC NULLS LAST)
            AS rn
  FROM customer_feed
)
SELECT customer_id, name, city, region, email, _batch_date AS first_batch_date FROM ranked WHERE rn = 1
"""


def order_line_lifecycle(raw_orders: DataFrame) -> DataFrame:
    """Accumulating snapshot per order line: when it was first seen, first valid and last delivered.

    One aggregation over the raw rows with a milestone per column; copies and
    invalid copies are counted alongside.
    """
    bad = F.lit(False)
    for cond in order_rules().values():
        bad = bad | ~F.coalesce(cond, F.lit(False))
    g = raw_orders.groupBy("order_id", "order_line_id").agg(
        F.min("_batch_date").alias("first_seen_batch"),
        F.min(F.when(~bad, F.col("_batch_date"))).alias("first_valid_batch"),
        F.max("_batch_date").alias("last_seen_batch"),
        F.count(F.lit(1)).alias("copies"), F.count_if(bad).alias("invalid_copies"))
    return g.withColumn("days_to_valid", F.datediff(F.to_date("first_valid_batch"), F.to_date("first_seen_batch")))


def run_order_line_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return order_line_lifecycle(Lake(spark, root).order_lines)


ORDER_LINE_LIFECYCLE_SQL = """
SELECT order_id, order_line_id, min(_batch_date) AS first_seen_batch,
       min(_batch_date) FILTER (WHERE amount IS NOT NULL AND amount >= 0 AND quantity IS NOT NULL AND quantity >= 0)
         AS first_valid_batch,
       max(_batch_date) AS last_seen_batch, count(*) AS copies,
       count(*) FILTER (WHERE amount IS NULL OR amount < 0 OR quantity IS NULL OR quantity < 0) AS invalid_copies,
       (CAST(min(_batch_date) FILTER (WHERE amount IS NOT NULL AND amount >= 0 AND quantity IS NOT NULL
                                      AND quantity >= 0) AS DATE) - CAST(min(_batch_date) AS DATE))::INT
         AS days_to_valid
FROM order_lines GROUP BY 1, 2
"""
