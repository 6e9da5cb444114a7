"""Documents: nested order documents (flatten, upgrade between schema versions, nest and allocate)
and word counts over text documents.

Array work stays in the JVM with higher-order functions (``transform``,
``filter``, ``aggregate``); documents are never shipped to Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.aggregates import word_count
from strata.sources.tables import Lake

MONEY = "decimal(22,2)"
PRICE = "decimal(12,2)"


def flatten(docs: DataFrame) -> DataFrame:
    """One row per item with its 1-based position; orders without items keep one row of NULL item fields."""
    d = docs.select("*", F.posexplode_outer("items").alias("_pos", "_item"))
    return d.select("order_id", "schema_version", F.col("customer.id").alias("customer_id"),
                    F.col("customer.city").alias("customer_city"), (F.col("_pos") + 1).cast("int").alias("item_pos"),
                    F.col("_item.sku").alias("sku"), F.col("_item.qty").alias("qty"),
                    F.col("_item.price").alias("price"), F.col("_item.price_cents").alias("price_cents"),
                    F.size("tags").alias("tag_count"), "placed_at")


def upgrade(docs: DataFrame) -> DataFrame:
    """Both schema versions in one shape: decimal unit price, clean tags and an order total."""
    v1 = F.col("schema_version") == 1

    def item(x):
        unit = F.when(v1, x["price"].cast(PRICE)).otherwise(
            (x["price_cents"].cast("decimal(20,0)") / 100).cast(PRICE))
        return F.struct(x["sku"].alias("sku"), x["qty"].alias("qty"), unit.alias("unit_price"))

    items = F.transform(F.coalesce("items", F.array()), item)
    clean = F.filter(F.transform("tags", lambda t: F.lower(F.trim(t))), lambda t: t.isNotNull() & (t != ""))
    tags = F.array_sort(F.array_distinct(clean))
    total = F.aggregate(items, F.lit(0).cast(MONEY),
                        lambda acc, x: (acc + F.coalesce(x["qty"] * x["unit_price"], F.lit(0))).cast(MONEY))
    return docs.select("order_id", F.col("customer.id").alias("customer_id"), F.col("customer.city").alias("city"),
                       items.alias("items"), tags.alias("tags"), total.alias("order_total"), "placed_at")


def nest_latest(docs: DataFrame, k: int = 3) -> DataFrame:
    """One document per customer with its latest ``k`` orders, total order count and overflow flag.

    The rank filter lets Spark keep only the top ``k`` rows per customer
    before the shuffle, so a customer with very many orders never gathers them.
    """
    d = docs.filter(F.col("customer").isNotNull() & F.col("customer.id").isNotNull()).select(
        F.col("customer.id").alias("customer_id"), "order_id", "placed_at",
        F.coalesce(F.size("items"), F.lit(0)).alias("item_count"))
    d = d.withColumn("item_count", F.when(F.col("item_count") < 0, 0).otherwise(F.col("item_count")).cast("int"))
    w = Window.partitionBy("customer_id").orderBy(F.col("placed_at").desc(), F.col("order_id").desc())
    top = d.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    latest = top.groupBy("customer_id").agg(F.sort_array(F.collect_list(
        F.struct("_rn", "order_id", "placed_at", "item_count"))).alias("_l"))
    latest = latest.select("customer_id", F.transform("_l", lambda x: F.struct(
        x["order_id"].alias("order_id"), x["placed_at"].alias("placed_at"),
        x["item_count"].alias("item_count"))).alias("latest_orders"))
    counts = d.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return latest.join(counts, "customer_id").select("customer_id", "latest_orders", "order_count",
                                                     (F.col("order_count") > k).alias("has_more"))


def tag_allocation(upgraded: DataFrame) -> DataFrame:
    """Each order's total split equally over its tags; untagged orders go to tag NULL."""
    k = F.size("tags")
    d = upgraded.select("order_total", F.explode_outer("tags").alias("tag"),
                        F.when(k > 0, 1.0 / k).otherwise(F.lit(1.0)).alias("_w"))
    return d.groupBy("tag").agg(F.count(F.lit(1)).alias("orders"),
                                F.sum(F.col("order_total").cast("double") * F.col("_w")).alias("allocated_revenue"))


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).order_docs


def run_flatten_order_docs(spark: SparkSession, root: str) -> DataFrame:
    return flatten(_docs(spark, root))


def run_upgrade_order_docs(spark: SparkSession, root: str) -> DataFrame:
    return upgrade(_docs(spark, root))


def run_nest_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    return nest_latest(_docs(spark, root))


def run_tag_revenue_allocation(spark: SparkSession, root: str) -> DataFrame:
    return tag_allocation(upgrade(_docs(spark, root)))


# ---- reference SQL (DuckDB) over the raw tables registered as views -------------------------

FLATTEN_ORDER_DOCS_SQL = """
WITH pos AS (SELECT order_id, unnest(range(1, len(items) + 1)) AS p FROM order_docs WHERE len(items) > 0)
SELECT d.order_id, d.schema_version, d.customer.id AS customer_id, d.customer.city AS customer_city,
       pos.p::INT AS item_pos, d.items[pos.p].sku AS sku, d.items[pos.p].qty AS qty, d.items[pos.p].price AS price,
       d.items[pos.p].price_cents AS price_cents, len(d.tags)::INT AS tag_count, d.placed_at
FROM order_docs d LEFT JOIN pos USING (order_id)
"""

_UPGRADED = """(
  SELECT order_id, customer.id AS customer_id, customer.city AS city,
         list_transform(coalesce(items, []), lambda x: struct_pack(sku := x.sku, qty := x.qty,
            unit_price := CASE WHEN schema_version = 1 THEN CAST(CAST(x.price AS VARCHAR) AS DECIMAL(12,2))
                               ELSE CAST(CAST(x.price_cents AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2)) END)) AS items,
         list_sort(list_distinct(list_filter(list_transform(tags, lambda t: lower(trim(t))),
                                             lambda t: t IS NOT NULL AND t <> ''))) AS tags,
         placed_at
  FROM order_docs)"""

UPGRADE_ORDER_DOCS_SQL = f"""
SELECT order_id, customer_id, city, items, tags,
       CAST(coalesce(list_sum(list_transform(items, lambda x: coalesce(x.qty * x.unit_price, 0))), 0)
            AS DECIMAL(22,2)) AS order_total,
       placed_at
FROM {_UPGRADED}
"""

NEST_CUSTOMER_ORDERS_SQL = """
WITH d AS (SELECT customer.id AS customer_id, order_id, placed_at, coalesce(len(items), 0)::INT AS item_count
           FROM order_docs WHERE customer IS NOT NULL AND customer.id IS NOT NULL)
SELECT customer_id,
       list(struct_pack(order_id := order_id, placed_at := placed_at, item_count := item_count)
            ORDER BY placed_at DESC, order_id DESC)[1:3] AS latest_orders,
       count(*) AS order_count, count(*) > 3 AS has_more
FROM d GROUP BY 1
"""

TAG_REVENUE_ALLOCATION_SQL = f"""
WITH u AS ({UPGRADE_ORDER_DOCS_SQL}),
t AS (SELECT order_total, unnest(tags) AS tag, 1.0 / len(tags) AS w FROM u WHERE len(tags) > 0
      UNION ALL SELECT order_total, NULL, 1.0 FROM u WHERE len(tags) = 0)
SELECT tag, count(*) AS orders, sum(order_total::DOUBLE * w) AS allocated_revenue FROM t GROUP BY 1
"""


def document_word_counts(documents: DataFrame) -> DataFrame:
    """Occurrences of each whitespace-separated token over the whole text of every document.

    Tokens are counted as written (case kept); counts combine map-side, so a
    very common word never gathers in one task.
    """
    return word_count(documents, "text", lower=False)


def run_document_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return document_word_counts(Lake(spark, root).table("documents"))


DOCUMENT_WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '\\s+')) AS word FROM documents) WHERE word <> ''
GROUP BY 1
"""
