"""Revenue reports over the clean order lines.

Every report aggregates before it ranks or joins, so per-customer or per-order
work never carries a hot customer's raw rows into one task: running totals are
split by month (``running_by_key``), table-wide ranks use range partitions
(``global_row_number``), and enrichment joins spread hot keys over sub-keys.
"""

from __future__ import annotations

import datetime as dt
import secrets
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.columns import SECRET_PATTERN, keyed_token, lower_trim, mask_email, month_start
from strata.operators.aggregates import distinct_count_salted, exact_percentiles
from strata.operators.joins import hot_keys, point_in_time_join, skew_safe_join
from strata.operators.windows import date_runs, equal_buckets, global_row_number, running_by_key
from strata.plans.clean import (CLEAN_CUSTOMERS_SQL, CLEAN_ORDER_LINES_SQL, CLEAN_PRODUCTS_SQL, SALES_COLUMNS, clean_customers,
                                clean_order_lines, clean_products)
from strata.sources.tables import Lake

MONEY = "decimal(22,2)"
REDACTED = "spark.sql.redaction.string.regex"
REGIONS = ["EAST", "WEST", "NORTH", "SOUTH", "CENTRAL"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return clean_order_lines(Lake(spark, root).order_lines, SALES_COLUMNS)


def lines_with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines left-joined to clean products; category lower-cased and trimmed.

    The product side has one row per catalogue entry, so Catalyst may broadcast it.
    """
    prod = products.select("product_id", lower_trim("category").alias("category"))
    return lines.join(prod, "product_id", "left")


def revenue_rollup(lines_cat: DataFrame) -> DataFrame:
    """Revenue and line counts at (region, category, month), (region, category), (region) and total."""
    d = lines_cat.withColumn("month", month_start("order_date"))
    levels = {0: 0, 1: 1, 3: 2, 7: 3}
    level = F.lit(None).cast("int")
    for gid, lvl in levels.items():
        level = F.when(F.col("_gid") == gid, F.lit(lvl)).otherwise(level)
    return (d.rollup("region", "category", "month")
            .agg(F.grouping_id().alias("_gid"), F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
            .select("region", "category", "month", level.alias("level"), "revenue", "lines"))


def monthly_region_pivot(lines: DataFrame) -> DataFrame:
    """Monthly revenue with one column per sales region and one for the rest."""
    bucket = F.when(F.col("region").isin(*REGIONS), F.lower("region")).otherwise(F.lit("other_regions"))
    names = [r.lower() for r in REGIONS] + ["other_regions"]
    p = (lines.select(month_start("order_date").alias("month"), bucket.alias("_bucket"), "amount")
         .groupBy("month").pivot("_bucket", names).agg(F.sum("amount")))
    return p.select("month", *[F.coalesce(F.col(n), F.lit(0)).cast(MONEY).alias(n) for n in names])


def amount_percentiles(lines_cat: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of line amount per category (linear interpolation)."""
    return exact_percentiles(lines_cat, ["category"], "amount", {"median_amount": 0.5, "p90_amount": 0.9}, rows="lines")


def approx_daily_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog estimate of distinct customers per day (bounded memory)."""
    return lines.groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"),
                                           F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def top_products(lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Best ``k`` products by revenue per category, ties sharing a rank (gaps after them)."""
    prod = products.select("product_id", lower_trim("category").alias("category")).filter(
        F.col("category").isNotNull())
    rev = lines.join(prod, "product_id", "inner").groupBy("category", "product_id").agg(
        F.sum("amount").alias("revenue"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc())
    return rev.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def customer_running_revenue(lines: DataFrame) -> DataFrame:
    """Each customer's orders in sequence with running revenue and days since the previous order."""
    orders = lines.groupBy("customer_id", "order_id").agg(F.sum("amount").alias("order_total"),
                                                         F.min("order_date").alias("order_date"))
    orders = orders.withColumn("_month", month_start("order_date"))
    r = running_by_key(orders, "customer_id", "_month", [F.col("order_date"), F.col("order_id")],
                       "order_total", "order_date")
    return r.select("customer_id", "order_id", "order_date", "order_total", F.col("_seq").alias("order_seq"),
                    F.col("_running").cast(MONEY).alias("running_total"),
                    F.col("_gap_days").alias("days_since_previous"))


def customer_streaks(lines: DataFrame) -> DataFrame:
    """Longest run of consecutive order days per customer, its first day and the order-day count."""
    days = lines.select("customer_id", "order_date").distinct()
    runs = date_runs(days, "customer_id", "order_date")
    best = F.max(F.struct(F.col("run_days").alias("n"), (-F.unix_date("run_start")).alias("s")))
    agg = runs.groupBy("customer_id").agg(best.alias("_b"), F.sum("run_days").alias("order_days"))
    return agg.select("customer_id", F.col("_b.n").cast("int").alias("longest_streak"),
                      F.date_from_unix_date(-F.col("_b.s")).alias("streak_start"),
                      F.col("order_days").cast("bigint"))


def region_month_over_month(lines: DataFrame) -> DataFrame:
    """Monthly revenue per region against the same region's previous calendar month."""
    m = lines.groupBy("region", month_start("order_date").alias("month")).agg(F.sum("amount").alias("revenue"))
    prev = m.select(F.col("region").alias("_pr"), F.add_months("month", 1).alias("_pm"),
                    F.col("revenue").alias("previous_revenue"))
    j = m.join(prev, m.region.eqNullSafe(prev._pr) & (m.month == prev._pm), "left")
    change = F.col("revenue") - F.col("previous_revenue")
    pct = F.when(F.col("previous_revenue") != 0,
                 change.cast("double") / F.col("previous_revenue").cast("double") * 100)
    return j.select("region", "month", "revenue", "previous_revenue", change.alias("change"), pct.alias("change_pct"))


def revenue_ytd(lines: DataFrame) -> DataFrame:
    """Monthly revenue over a gap-free month spine with year-to-date and prior-year figures."""
    m = lines.groupBy(month_start("order_date").alias("month")).agg(F.sum("amount").alias("_rev"))
    spine = m.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"), "lo")
    s = spine.join(m, "month", "left").withColumn("revenue", F.coalesce("_rev", F.lit(0)).cast(MONEY))
    ytd = F.sum("revenue").over(Window.partitionBy(F.year("month")).orderBy("month")
                                .rowsBetween(Window.unboundedPreceding, 0))
    prior = s.select(F.add_months("month", 12).alias("month"), F.col("revenue").alias("prior_year_revenue"))
    j = s.withColumn("ytd_revenue", ytd.cast(MONEY)).join(prior, "month", "left")
    growth = F.when(F.col("prior_year_revenue") != 0,
                    (F.col("revenue") - F.col("prior_year_revenue")).cast("double")
                    / F.col("prior_year_revenue").cast("double") * 100)
    return j.select("month", "revenue", "ytd_revenue", "prior_year_revenue", growth.alias("yoy_growth_pct"))


def customer_deciles(lines: DataFrame) -> DataFrame:
    """Table-wide revenue position, decile and revenue share per customer.

    Positions come from range partitions, never a single-partition window;
    only two scalars (customer count and total revenue) reach the driver.
    """
    rev = lines.groupBy("customer_id").agg(F.sum("amount").alias("revenue"))
    totals = rev.agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("t")).first()
    n, total = totals["n"], totals["t"]
    ranked = global_row_number(rev, [F.col("revenue").desc(), F.col("customer_id").asc()])
    share = (F.col("revenue").cast("double") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return ranked.select("customer_id", "revenue", F.col("position").cast("bigint"),
                         equal_buckets(F.col("position"), F.lit(n), 10).alias("decile"),
                         share.alias("revenue_share"))


def co_purchased(lines: DataFrame, k: int = 5, hot: DataFrame | None = None) -> DataFrame:
    """Per product, the ``k`` partners found in the most orders together with it.

    Each order's distinct products are paired once (smaller id first); hot
    orders are spread over sub-keys, counts are combined map-side, and both
    directions are restored only after counting.
    """
    op = lines.select("order_id", "product_id").distinct()
    right = op.select("order_id", F.col("product_id").alias("partner_id"))
    pairs = skew_safe_join(op, right, ["order_id"], how="inner", extra=F.col("_b.product_id") < F.col("_s.partner_id"),
                           spread_by=["product_id"], hot=hot)
    counts = pairs.groupBy("product_id", "partner_id").agg(F.count(F.lit(1)).alias("orders_together"))
    both = counts.unionByName(counts.select(F.col("partner_id").alias("product_id"),
                                            F.col("product_id").alias("partner_id"), "orders_together"))
    w = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), F.col("partner_id").asc())
    return both.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def lines_with_current_customer(lines: DataFrame, customers: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Every clean line with its customer's current city and region; hot customers spread over sub-keys."""
    cust = customers.select("customer_id", F.col("city").alias("customer_city"),
                            F.col("region").alias("customer_region"))
    left = lines.select("order_id", "order_line_id", "customer_id", "amount")
    return skew_safe_join(left, cust, ["customer_id"], how="left", hot=hot, spread_by=["order_id", "order_line_id"])


def category_share(lines_cat: DataFrame) -> DataFrame:
    """Each category's revenue as a share of its region's revenue."""
    rev = lines_cat.groupBy("region", "category").agg(F.sum("amount").alias("revenue"))
    w = Window.partitionBy("region")
    rr = rev.withColumn("region_revenue", F.sum("revenue").over(w).cast(MONEY))
    share = F.when(F.col("region_revenue") != 0,
                   F.col("revenue").cast("double") / F.col("region_revenue").cast("double"))
    return rr.select("region", "category", "revenue", "region_revenue", share.alias("share"))


def size_tiers(spark: SparkSession) -> DataFrame:
    """Order size tiers: lower bound inclusive, upper bound exclusive (NULL is unbounded)."""
    from decimal import Decimal
    bounds = [("small", Decimal(0), Decimal(50)), ("medium", Decimal(50), Decimal(200)), ("large", Decimal(200), None)]
    return spark.createDataFrame(bounds, "tier string, lo decimal(22,2), hi decimal(22,2)")


def order_size_bands(lines: DataFrame, tiers: DataFrame) -> DataFrame:
    """Orders and revenue per size tier by range lookup; every tier appears even when empty.

    The tier table is a handful of rows, so the range join broadcasts it.
    """
    totals = lines.groupBy("order_id").agg(F.sum("amount").alias("total"))
    t = F.broadcast(tiers)
    cond = (totals.total >= t.lo) & (t.hi.isNull() | (totals.total < t.hi))
    banded = totals.join(t, cond, "inner").groupBy("tier").agg(F.count(F.lit(1)).alias("orders"),
                                                                F.sum("total").alias("revenue"))
    return (t.select("tier").join(banded, "tier", "left")
            .select("tier", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue")))


def price_history(product_feed: DataFrame) -> DataFrame:
    """Per product and batch date the latest row of that batch, valid until the product's next batch date."""
    rows = product_feed.select("product_id", "_batch_date", "unit_price", "product_name", "_ingest_ts")
    best = F.max(F.struct("_ingest_ts", "unit_price", "product_name"))
    per = rows.groupBy("product_id", "_batch_date").agg(best.alias("_b"))
    w = Window.partitionBy("product_id").orderBy("_batch_date")
    return per.select("product_id", F.col("_batch_date").alias("price_batch_date"),
                      F.col("_b.unit_price").alias("unit_price"),
                      F.to_date("_batch_date").alias("_pfrom"), F.lead(F.to_date("_batch_date")).over(w).alias("_pto"))


def price_as_of_order(lines: DataFrame, history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Each clean line with the product's list price in force on its order date."""
    left = lines.select("order_id", "order_line_id", "product_id", "order_date", "quantity")
    j = point_in_time_join(left, history, "product_id", "order_date", "_pfrom", "_pto", how="left",
                           spread_by=["order_id", "order_line_id"], hot=hot)
    return j.select("order_id", "order_line_id", "product_id", "order_date", "unit_price", "price_batch_date",
                    (F.col("quantity") * F.col("unit_price")).alias("list_amount"))


def orphan_references(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines whose customer or product key has no row in the clean source.

    Lines are reduced per key first, so the anti-join sees one row per key.
    """
    def one(ref: str, parent: DataFrame) -> DataFrame:
        per = (lines.filter(F.col(ref).isNotNull()).groupBy(ref)
               .agg(F.count(F.lit(1)).alias("lines"), F.min("order_date").alias("first_order_date")))
        missing = per.join(parent.select(ref), ref, "left_anti")
        return missing.select(F.lit(ref).alias("reference"), F.col(ref).alias("missing_key"), "lines",
                              "first_order_date")
    return one("customer_id", customers).unionByName(one("product_id", products))


def entitled_rows(lines: DataFrame, entitlements: DataFrame, principal: str) -> DataFrame:
    """Only the rows and columns a principal may see; NULL region never matches."""
    allowed = F.broadcast(entitlements.filter(F.col("principal") == principal).select("region").distinct())
    return (lines.join(allowed, "region", "left_semi")
            .select("order_id", "order_line_id", "order_date", "region", "amount"))


def tokenized_lines(lines: DataFrame, secret: str) -> DataFrame:
    """Clean lines with customer ids replaced by keyed tokens that still join."""
    return lines.select("order_id", "order_line_id", keyed_token("customer_id", secret).alias("customer_token"),
                        "order_date", "amount")


def masked_customers(customers: DataFrame) -> DataFrame:
    """Customer view with names hidden and emails masked but for the first character and domain."""
    return customers.select("customer_id", F.when(F.col("name").isNotNull(), F.lit("****")).alias("name_masked"),
                            mask_email("email").alias("email_masked"), "city", "region")


def month_spine(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """First days of the months from ``first`` to ``last`` (a parameter range, a few rows)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")))
                                 .alias("month"))


def silent_customers(lines: DataFrame, feed: DataFrame, months: DataFrame) -> DataFrame:
    """Per month: customers known by then, those who ordered, the silent rest and unknown buyers."""
    first = feed.groupBy("customer_id").agg(F.min(F.to_date("_batch_date")).alias("_known"))
    known_per_month = (first.groupBy(month_start("_known").alias("_km")).agg(F.count(F.lit(1)).alias("_n")))
    mb = F.broadcast(months)
    known = (mb.join(F.broadcast(known_per_month), F.col("_km") <= F.col("month"), "left")
             .groupBy("month").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("known_customers")))
    buyers = lines.select("customer_id", month_start("order_date").alias("month")).distinct()
    b = buyers.join(first, "customer_id", "left").withColumn(
        "_is_known", F.col("_known").isNotNull() & (F.col("_known") <= F.last_day("month")))
    counts = b.groupBy("month").agg(F.count_if("_is_known").alias("ordering_customers"),
                                    F.count_if(~F.col("_is_known")).alias("unknown_buyers"))
    out = known.join(counts, "month", "left")
    ordering = F.coalesce("ordering_customers", F.lit(0)).cast("bigint")
    return out.select("month", "known_customers", ordering.alias("ordering_customers"),
                      (F.col("known_customers") - ordering).alias("silent_customers"),
                      F.coalesce("unknown_buyers", F.lit(0)).cast("bigint").alias("unknown_buyers"))


# ---- queries over one lake folder -------------------------------------------------------------

def _lines_cat(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return lines_with_category(_lines(spark, root), clean_products(lake.product_feed))


def run_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return revenue_rollup(_lines_cat(spark, root))


def run_monthly_revenue_by_region_pivot(spark: SparkSession, root: str) -> DataFrame:
    return monthly_region_pivot(_lines(spark, root))


def run_amount_percentiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return amount_percentiles(_lines_cat(spark, root))


def run_approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_customers(_lines(spark, root))


def run_top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return top_products(_lines(spark, root), clean_products(lake.product_feed)).select(
        "category", "product_id", "revenue", "rank")


def run_customer_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return customer_running_revenue(_lines(spark, root))


def run_customer_order_streaks(spark: SparkSession, root: str) -> DataFrame:
    return customer_streaks(_lines(spark, root))


def run_region_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return region_month_over_month(_lines(spark, root))


def run_revenue_ytd_and_prior_year(spark: SparkSession, root: str) -> DataFrame:
    return revenue_ytd(_lines(spark, root))


def run_customer_revenue_deciles(spark: SparkSession, root: str) -> DataFrame:
    return customer_deciles(_lines(spark, root))


def run_co_purchased_products(spark: SparkSession, root: str) -> DataFrame:
    raw = Lake(spark, root).order_lines
    hot = hot_keys(raw, ["order_id"])
    return co_purchased(clean_order_lines(raw, SALES_COLUMNS), hot=hot).select("product_id", "partner_id", "orders_together", "rank")


def run_lines_with_current_customer(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    hot = hot_keys(lake.order_lines, ["customer_id"])
    return lines_with_current_customer(_lines(spark, root), clean_customers(lake.customer_feed), hot)


def run_category_share_of_region(spark: SparkSession, root: str) -> DataFrame:
    return category_share(_lines_cat(spark, root))


def run_order_size_bands(spark: SparkSession, root: str) -> DataFrame:
    return order_size_bands(_lines(spark, root), size_tiers(spark))


def run_product_price_as_of_order(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    hot = hot_keys(lake.order_lines, ["product_id"])
    return price_as_of_order(_lines(spark, root), price_history(lake.product_feed), hot=hot)


def run_orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return orphan_references(_lines(spark, root), clean_customers(lake.customer_feed),
                             clean_products(lake.product_feed))


def entitlements_of(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(pairs, "principal string, region string")


ANALYST_EAST = [("analyst_east", "EAST"), ("analyst_east", "CENTRAL")]


def run_entitled_region_sales(spark: SparkSession, root: str) -> DataFrame:
    return entitled_rows(_lines(spark, root), entitlements_of(spark, ANALYST_EAST), "analyst_east")


def token_secret(spark: SparkSession) -> str:
    """The tokenization secret from the session setting ``strata.token.secret``.

    ``explain`` and logs show plans with the secret blanked out.  Without the setting the session gets a random secret: its tokens join among
    themselves, but not with those of another session.
    """
    if spark.conf.get("strata.token.secret", None) is None:
        warnings.warn("strata.token.secret is not set: tokens of this session will not match those of any other", stacklevel=2)
        spark.conf.set("strata.token.secret", secrets.token_hex(32))
    hidden = spark.conf.get(REDACTED, None)
    if SECRET_PATTERN not in (hidden or ""):
        spark.conf.set(REDACTED, f"{hidden}|{SECRET_PATTERN}" if hidden else SECRET_PATTERN)
    return spark.conf.get("strata.token.secret")


def run_tokenize_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    return tokenized_lines(_lines(spark, root), token_secret(spark))


def run_mask_customer_pii(spark: SparkSession, root: str) -> DataFrame:
    return masked_customers(clean_customers(Lake(spark, root).customer_feed))


def run_silent_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    months = month_spine(spark, dt.date(2025, 1, 1), dt.date(2026, 6, 1))
    return silent_customers(_lines(spark, root), lake.customer_feed, months)


# ---- reference SQL (DuckDB) over the raw tables registered as views -------------------------

_CL = f"({CLEAN_ORDER_LINES_SQL})"
_CP = f"({CLEAN_PRODUCTS_SQL})"
_CC = f"({CLEAN_CUSTOMERS_SQL})"
_LC = f"""(SELECT cl.*, lower(trim(cp.category)) AS category FROM {_CL} cl LEFT JOIN {_CP} cp USING (product_id))"""

REVENUE_ROLLUP_SQL = f"""
SELECT region, category, month,
       CASE grouping(region, category, month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level,
       sum(amount) AS revenue, count(*) AS lines
FROM (SELECT region, category, date_trunc('month', order_date)::DATE AS month, amount FROM {_LC})
GROUP BY ROLLUP (region, category, month)
"""

MONTHLY_REVENUE_BY_REGION_PIVOT_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS month,
  coalesce(sum(amount) FILTER (WHERE region = 'EAST'), 0)::DECIMAL(22,2) AS east,
  coalesce(sum(amount) FILTER (WHERE region = 'WEST'), 0)::DECIMAL(22,2) AS west,
  coalesce(sum(amount) FILTER (WHERE region = 'NORTH'), 0)::DECIMAL(22,2) AS north,
  coalesce(sum(amount) FILTER (WHERE region = 'SOUTH'), 0)::DECIMAL(22,2) AS south,
  coalesce(sum(amount) FILTER (WHERE region = 'CENTRAL'), 0)::DECIMAL(22,2) AS central,
  coalesce(sum(amount) FILTER (WHERE region IS NULL OR region NOT IN ('EAST','WEST','NORTH','SOUTH','CENTRAL')), 0)
      ::DECIMAL(22,2) AS other_regions
FROM {_CL} GROUP BY 1
"""

AMOUNT_PERCENTILES_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS lines, quantile_cont(amount::DOUBLE, 0.5) AS median_amount,
       quantile_cont(amount::DOUBLE, 0.9) AS p90_amount
FROM {_LC} GROUP BY 1
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH r AS (
  SELECT lower(trim(cp.category)) AS category, cl.product_id, sum(cl.amount) AS revenue
  FROM {_CL} cl JOIN {_CP} cp USING (product_id)
  WHERE cp.category IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (SELECT category, product_id, revenue,
                      rank() OVER (PARTITION BY category ORDER BY revenue DESC)::INT AS rank FROM r)
WHERE rank <= 3
"""

CUSTOMER_RUNNING_REVENUE_SQL = f"""
WITH o AS (
  SELECT customer_id, order_id, sum(amount) AS order_total, min(order_date) AS order_date
  FROM {_CL} GROUP BY 1, 2
)
SELECT customer_id, order_id, order_date, order_total,
       row_number() OVER w::INT AS order_seq,
       sum(order_total) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(22,2) AS running_total,
       (order_date - lag(order_date) OVER w)::INT AS days_since_previous
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

CUSTOMER_ORDER_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, order_date FROM {_CL}),
i AS (SELECT customer_id, order_date,
             order_date - (row_number() OVER (PARTITION BY customer_id ORDER BY order_date))::INT AS island FROM d),
runs AS (SELECT customer_id, min(order_date) AS run_start, count(*) AS run_days FROM i GROUP BY customer_id, island)
SELECT customer_id, arg_max(run_days, (run_days, -epoch(run_start)))::INT AS longest_streak,
       arg_max(run_start, (run_days, -epoch(run_start))) AS streak_start, sum(run_days)::BIGINT AS order_days
FROM runs GROUP BY customer_id
"""

REGION_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT region, date_trunc('month', order_date)::DATE AS month, sum(amount) AS revenue
           FROM {_CL} GROUP BY 1, 2)
SELECT a.region, a.month, a.revenue, b.revenue AS previous_revenue, a.revenue - b.revenue AS change,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE * 100 END AS change_pct
FROM m a LEFT JOIN m b ON a.region IS NOT DISTINCT FROM b.region AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
"""

REVENUE_YTD_AND_PRIOR_YEAR_SQL = f"""
WITH m AS (SELECT date_trunc('month', order_date)::DATE AS month, sum(amount) AS rev FROM {_CL} GROUP BY 1),
s AS (SELECT unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE
        AS month),
r AS (SELECT s.month, coalesce(m.rev, 0)::DECIMAL(22,2) AS revenue FROM s LEFT JOIN m USING (month))
SELECT a.month, a.revenue,
       sum(a.revenue) OVER (PARTITION BY year(a.month) ORDER BY a.month)::DECIMAL(22,2) AS ytd_revenue,
       b.revenue AS prior_year_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE * 100 END AS yoy_growth_pct
FROM r a LEFT JOIN r b ON b.month = (a.month - INTERVAL 12 MONTH)::DATE
"""

CUSTOMER_REVENUE_DECILES_SQL = f"""
WITH r AS (SELECT customer_id, sum(amount) AS revenue FROM {_CL} GROUP BY 1)
SELECT customer_id, revenue, row_number() OVER w AS position, ntile(10) OVER w::INT AS decile,
       revenue::DOUBLE / (SELECT sum(revenue) FROM r)::DOUBLE AS revenue_share
FROM r WINDOW w AS (ORDER BY revenue DESC, customer_id ASC)
"""

CO_PURCHASED_PRODUCTS_SQL = f"""
WITH op AS (SELECT DISTINCT order_id, product_id FROM {_CL}),
c AS (SELECT a.product_id, b.product_id AS partner_id, count(*) AS orders_together
      FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT * FROM (SELECT product_id, partner_id, orders_together,
  row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_id ASC)::INT AS rank FROM c)
WHERE rank <= 5
"""

LINES_WITH_CURRENT_CUSTOMER_SQL = f"""
SELECT cl.order_id, cl.order_line_id, cl.customer_id, cl.amount, cc.city AS customer_city,
       cc.region AS customer_region
FROM {_CL} cl LEFT JOIN {_CC} cc USING (customer_id)
"""

CATEGORY_SHARE_OF_REGION_SQL = f"""
WITH r AS (SELECT region, category, sum(amount) AS revenue FROM {_LC} GROUP BY 1, 2)
SELECT region, category, revenue, sum(revenue) OVER (PARTITION BY region) AS region_revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY region) <> 0
            THEN revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY region))::DOUBLE END AS share
FROM r
"""

ORDER_SIZE_BANDS_SQL = f"""
WITH t AS (SELECT order_id, sum(amount) AS total FROM {_CL} GROUP BY 1),
tiers(tier, lo, hi) AS (VALUES ('small', 0, 50), ('medium', 50, 200), ('large', 200, NULL)),
b AS (SELECT tier, count(*) AS orders, sum(total) AS revenue FROM t JOIN tiers
      ON t.total >= tiers.lo AND (tiers.hi IS NULL OR t.total < tiers.hi) GROUP BY 1)
SELECT tiers.tier, coalesce(b.orders, 0)::BIGINT AS orders, coalesce(b.revenue, 0)::DECIMAL(22,2) AS revenue
FROM tiers LEFT JOIN b USING (tier)
"""

PRODUCT_PRICE_AS_OF_ORDER_SQL = f"""
WITH h AS (
  SELECT product_id, _batch_date, unit_price FROM (
    SELECT product_id, _batch_date, unit_price, row_number() OVER (PARTITION BY product_id, _batch_date
      ORDER BY _ingest_ts DESC, unit_price DESC NULLS LAST, product_name DESC NULLS LAST) AS rn FROM product_feed)
  WHERE rn = 1
), j AS (
  SELECT cl.order_id, cl.order_line_id, cl.product_id, cl.order_date, cl.quantity, h.unit_price, h._batch_date,
         row_number() OVER (PARTITION BY cl.order_id, cl.order_line_id ORDER BY CAST(h._batch_date AS DATE) DESC)
           AS rn
  FROM {_CL} cl LEFT JOIN h ON h.product_id = cl.product_id AND CAST(h._batch_date AS DATE) <= cl.order_date
)
SELECT order_id, order_line_id, product_id, order_date, unit_price, _batch_date AS price_batch_date,
       (quantity * unit_price)::DECIMAL(23,2) AS list_amount
FROM j WHERE rn = 1
"""

ORPHAN_REFERENCE_REPORT_SQL = f"""
SELECT 'customer_id' AS reference, customer_id AS missing_key, count(*) AS lines, min(order_date) AS first_order_date
FROM {_CL} cl WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_feed)
GROUP BY 1, 2
UNION ALL
SELECT 'product_id', product_id, count(*), min(order_date)
FROM {_CL} cl WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_feed)
GROUP BY 1, 2
"""

ENTITLED_REGION_SALES_SQL = f"""
SELECT order_id, order_line_id, order_date, region, amount FROM {_CL} WHERE region IN ('EAST', 'CENTRAL')
"""

MASK_CUSTOMER_PII_SQL = f"""
SELECT customer_id, CASE WHEN name IS NOT NULL THEN '****' END AS name_masked,
       CASE WHEN strpos(lower(trim(email)), '@') > 0 THEN substr(lower(trim(email)), 1, 1) || '***@'
            || split_part(lower(trim(email)), '@', -1) END AS email_masked, city, region
FROM {_CC}
"""

SILENT_CUSTOMERS_BY_MONTH_SQL = f"""
WITH months AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month),
f AS (SELECT customer_id, min(CAST(_batch_date AS DATE)) AS known FROM customer_feed GROUP BY 1),
b AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM {_CL}),
k AS (SELECT months.month, (SELECT count(*) FROM f WHERE f.known <= last_day(months.month)) AS known_customers
      FROM months),
o AS (SELECT b.month, count(*) FILTER (WHERE f.known IS NOT NULL AND f.known <= last_day(b.month)) AS ordering,
             count(*) FILTER (WHERE f.known IS NULL OR f.known > last_day(b.month)) AS unknown
      FROM b LEFT JOIN f USING (customer_id) GROUP BY 1)
SELECT k.month, k.known_customers, coalesce(o.ordering, 0) AS ordering_customers,
       k.known_customers - coalesce(o.ordering, 0) AS silent_customers, coalesce(o.unknown, 0) AS unknown_buyers
FROM k LEFT JOIN o USING (month)
"""


def distinct_products_per_customer(lines: DataFrame) -> DataFrame:
    """Clean lines and exact distinct products per customer, counted in hash-split parts per customer."""
    n = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    d = distinct_count_salted(lines, ["customer_id"], "product_id", name="distinct_products")
    return n.join(d, "customer_id", "left").select(
        "customer_id", "lines", F.coalesce("distinct_products", F.lit(0)).cast("bigint").alias("distinct_products"))


def price_changes(history: DataFrame) -> DataFrame:
    """Batches in which a product's list price differs (NULL-safely) from its previous batch's price."""
    w = Window.partitionBy("product_id").orderBy("price_batch_date")
    d = history.select("product_id", F.col("price_batch_date").alias("_batch_date"), "unit_price",
                       F.lag("unit_price").over(w).alias("previous_price"),
                       F.lag("price_batch_date").over(w).isNotNull().alias("_has_prev"))
    return d.filter(F.col("_has_prev") & ~F.col("unit_price").eqNullSafe(F.col("previous_price"))).select(
        "product_id", "_batch_date", "previous_price", "unit_price")


def run_customer_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return distinct_products_per_customer(_lines(spark, root))


def run_product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return price_changes(price_history(Lake(spark, root).product_feed))


CUSTOMER_DISTINCT_PRODUCTS_SQL = f"""
SELECT customer_id, count(*) AS lines, count(DISTINCT product_id) AS distinct_products FROM {_CL} GROUP BY 1
"""

PRODUCT_PRICE_CHANGES_SQL = """
WITH h AS (
  SELECT product_id, _batch_date, unit_price FROM (
    SELECT product_id, _batch_date, unit_price, row_number() OVER (PARTITION BY product_id, _batch_date
      ORDER BY _ingest_ts DESC, unit_price DESC NULLS LAST, product_name DESC NULLS LAST) AS rn FROM product_feed)
  WHERE rn = 1),
l AS (SELECT product_id, _batch_date, lag(unit_price) OVER w AS previous_price, unit_price,
             lag(_batch_date) OVER w AS pb FROM h WINDOW w AS (PARTITION BY product_id ORDER BY _batch_date))
SELECT product_id, _batch_date, previous_price, unit_price FROM l
WHERE pb IS NOT NULL AND unit_price IS DISTINCT FROM previous_price
"""
