"""Customer history from the delivery feed: vault hub, link and satellite, audits and snapshot diffs.

A customer's deliveries are ordered by ingest time, then batch date, with ties
ordered so the row the clean layer would keep comes last.  Exact repeats
count once.  Comparisons are NULL-safe and sensitive to case and spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.columns import differs, lower_trim, sorted_name_array, stable_text_key, upper_trim
from strata.operators.joins import pairs_sharing, shortened
from strata.plans.clean import clean_customers
from strata.sources.tables import Lake

ATTRS = ["name", "city", "region", "email"]


def delivery_history(feed: DataFrame) -> DataFrame:
    """Distinct delivered customer rows with region normalized, plus the previous row's attributes."""
    rows = feed.select("customer_id", "name", "city", upper_trim("region").alias("region"), "email", "_ingest_ts",
                       "_batch_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("_ingest_ts", "_batch_date", F.col("city").asc_nulls_first(),
                                                  F.col("email").asc_nulls_first(), F.col("name").asc_nulls_first(),
                                                  F.col("region").asc_nulls_first())
    prev = {c: F.lag(c).over(w).alias(f"_prev_{c}") for c in ATTRS}
    return rows.select("*", *prev.values(), F.lag("_ingest_ts").over(w).isNotNull().alias("_has_prev"))


def attribute_changes(feed: DataFrame) -> DataFrame:
    """Old and new value of every real attribute change between consecutive deliveries."""
    h = delivery_history(feed).filter("_has_prev")
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"_prev_{c}").alias("old_value"),
                      F.col(c).alias("new_value"), differs(c, f"_prev_{c}").alias("_changed")) for c in ATTRS]
    e = h.select("customer_id", "_batch_date", F.explode(F.array(*items)).alias("x")).filter("x._changed")
    return e.select("customer_id", "x.column_name", "x.old_value", "x.new_value", "_batch_date")


def satellite(feed: DataFrame) -> DataFrame:
    """A row for a customer's first delivery and for each delivery whose attributes changed."""
    h = delivery_history(feed)
    changed = F.lit(False)
    for c in ATTRS:
        changed = changed | differs(c, f"_prev_{c}")
    return h.filter(~F.col("_has_prev") | changed).select(
        "customer_id", F.col("_ingest_ts").alias("load_ts"), "_batch_date", *ATTRS)


def hub(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Business keys from both sources with a key hash, first-seen batch and the source that showed it first."""
    seen = (feed.select("customer_id", "_batch_date", F.lit(0).alias("_src"))
            .unionByName(orders.select("customer_id", "_batch_date", F.lit(1).alias("_src"))))
    first = seen.groupBy("customer_id").agg(F.min(F.struct("_batch_date", "_src")).alias("_f"))
    source = F.when(F.col("_f._src") == 0, F.lit("customer_feed")).otherwise(F.lit("order_lines"))
    return first.select("customer_id", stable_text_key("customer_id").alias("hub_key"),
                        F.col("_f._batch_date").alias("first_seen_batch"), source.alias("record_source"))


def append_new_keys(existing: DataFrame | None, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-only load: the rows of ``candidates`` whose keys are not yet present."""
    if existing is None:
        return candidates
    return candidates.join(existing.select(*keys), keys, "left_anti")


def links(orders: DataFrame) -> DataFrame:
    """Distinct (order, customer, product) relationships with a link hash and first-seen batch."""
    g = orders.groupBy("order_id", "customer_id", "product_id").agg(F.min("_batch_date").alias("first_seen_batch"))
    return g.select("order_id", "customer_id", "product_id",
                    stable_text_key("order_id", "customer_id", "product_id").alias("link_key"), "first_seen_batch")


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Inserts, updates and deletes turning snapshot ``old`` into ``new``, with the changed columns."""
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(key, *cols, F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full")
    change = (F.when(F.col("_in_old").isNull(), F.lit("insert")).when(F.col("_in_new").isNull(), F.lit("delete"))
              .otherwise(F.lit("update")))
    diff = sorted_name_array({c: differs(c, f"_o_{c}") for c in cols})
    both = F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull()
    out = j.select(key, change.alias("change"),
                   F.when(both, diff).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.filter((F.col("change") != "update") | (F.size("changed_columns") > 0))


def customer_snapshots_diff(feed: DataFrame, a: str, b: str) -> DataFrame:
    old = clean_customers(feed.filter(F.col("_batch_date") <= a))
    new = clean_customers(feed.filter(F.col("_batch_date") <= b))
    return snapshot_diff(old, new, "customer_id", ATTRS)


def possible_duplicates(customers: DataFrame) -> DataFrame:
    """Pairs of customers with the same email address, or the same city and names at most one letter apart.

    Two names one edit apart become equal when each loses at most one letter, so
    pairs meet on the city and a shortened name; only those are compared.  Letter
    case and surrounding white space don't matter, NULL and empty values match nothing.
    """
    known = customers.select("customer_id", *[F.nullif(lower_trim(c), F.lit("")).alias(c) for c in ("name", "city", "email")])
    same_email = pairs_sharing(known.select("customer_id", "email"), ["email"], "customer_id").select(
        "customer_id", "other_id", F.lit(True).alias("same_email"), F.lit(False).alias("similar_name"))
    forms = known.dropna(subset=["name", "city"]).select("customer_id", "name", "city", F.explode(shortened(F.col("name"), 1)).alias("form"))
    name, other = F.col("name"), F.col("other_name")
    # Equal names share all their shortened forms; one of them is enough.
    similar = pairs_sharing(forms, ["city", "form"], "customer_id").filter(
        F.when(name == other, F.col("form") == name).otherwise(F.levenshtein(name, other) <= 1)).select(
        "customer_id", "other_id", F.lit(False).alias("same_email"), F.lit(True).alias("similar_name"))
    return same_email.unionByName(similar).groupBy("customer_id", "other_id").agg(
        F.max("same_email").alias("same_email"), F.max("similar_name").alias("similar_name"))


def run_possible_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    return possible_duplicates(clean_customers(Lake(spark, root).customer_feed))


def run_customer_hub(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return hub(lake.customer_feed, lake.order_lines)


def run_order_links(spark: SparkSession, root: str) -> DataFrame:
    return links(Lake(spark, root).order_lines)


def run_customer_satellite(spark: SparkSession, root: str) -> DataFrame:
    return satellite(Lake(spark, root).customer_feed)


def run_audit_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    return attribute_changes(Lake(spark, root).customer_feed)


def run_customer_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return customer_snapshots_diff(Lake(spark, root).customer_feed, "2025-12-31", "2026-06-30")


# ---- reference SQL (DuckDB) over the raw tables registered as views -------------------------

_HISTORY = """(
  SELECT *, lag(name) OVER w AS p_name, lag(city) OVER w AS p_city, lag(region) OVER w AS p_region,
         lag(email) OVER w AS p_email, lag(_ingest_ts) OVER w IS NOT NULL AS has_prev
  FROM (SELECT DISTINCT customer_id, name, city, upper(trim(region)) AS region, email, _ingest_ts, _batch_date
        FROM customer_feed)
  WINDOW w AS (PARTITION BY customer_id ORDER BY _ingest_ts, _batch_date, city ASC NULLS FIRST,
               email ASC NULLS FIRST, name ASC NULLS FIRST, region ASC NULLS FIRST))"""

AUDIT_CUSTOMER_CHANGES_SQL = f"""
WITH h AS {_HISTORY}
SELECT customer_id, 'name' AS column_name, p_name AS old_value, name AS new_value, _batch_date FROM h
WHERE has_prev AND name IS DISTINCT FROM p_name
UNION ALL SELECT customer_id, 'city', p_city, city, _batch_date FROM h WHERE has_prev AND city IS DISTINCT FROM p_city
UNION ALL SELECT customer_id, 'region', p_region, region, _batch_date FROM h
WHERE has_prev AND region IS DISTINCT FROM p_region
UNION ALL SELECT customer_id, 'email', p_email, email, _batch_date FROM h
WHERE has_prev AND email IS DISTINCT FROM p_email
"""

CUSTOMER_SATELLITE_SQL = f"""
WITH h AS {_HISTORY}
SELECT customer_id, _ingest_ts AS load_ts, _batch_date, name, city, region, email FROM h
WHERE NOT has_prev OR name IS DISTINCT FROM p_name OR city IS DISTINCT FROM p_city
   OR region IS DISTINCT FROM p_region OR email IS DISTINCT FROM p_email
"""

CUSTOMER_HUB_SQL = """
WITH s AS (SELECT customer_id, _batch_date, 0 AS src FROM customer_feed
           UNION ALL SELECT customer_id, _batch_date, 1 FROM order_lines),
f AS (SELECT customer_id, min(_batch_date) AS first_seen_batch FROM s GROUP BY 1),
r AS (SELECT f.customer_id, f.first_seen_batch, min(s.src) AS src FROM f
      JOIN s ON s.customer_id = f.customer_id AND s._batch_date = f.first_seen_batch GROUP BY 1, 2)
SELECT customer_id, sha256(length(customer_id) || ':' || customer_id) AS hub_key, first_seen_batch,
       CASE WHEN src = 0 THEN 'customer_feed' ELSE 'order_lines' END AS record_source
FROM r
"""

_TEXT_KEY = """CASE WHEN {c} IS NULL THEN '~' ELSE length({c}) || ':' || {c} END"""

ORDER_LINKS_SQL = f"""
SELECT order_id, customer_id, product_id,
       sha256({_TEXT_KEY.format(c='order_id')} || '|' || {_TEXT_KEY.format(c='customer_id')} || '|'
              || {_TEXT_KEY.format(c='product_id')}) AS link_key,
       min(_batch_date) AS first_seen_batch
FROM order_lines GROUP BY 1, 2, 3
"""


def _snapshot_sql(cut: str) -> str:
    return f"""(SELECT customer_id, name, city, region, email FROM (
  SELECT customer_id, name, city, upper(trim(region)) AS region, email,
         row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_ts DESC, _batch_date DESC,
            city DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST, upper(trim(region)) DESC NULLS LAST)
           AS rn
  FROM customer_feed WHERE _batch_date <= '{cut}') WHERE rn = 1)"""


CUSTOMER_SNAPSHOT_DIFF_SQL = f"""
WITH a AS {_snapshot_sql('2025-12-31')}, b AS {_snapshot_sql('2026-06-30')},
j AS (SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
             CASE WHEN a.customer_id IS NULL THEN 'insert' WHEN b.customer_id IS NULL THEN 'delete' ELSE 'update' END
               AS change,
             CASE WHEN a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL THEN list_sort(list_filter(
               [CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
                CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
                CASE WHEN a.region IS DISTINCT FROM b.region THEN 'region' END,
                CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END], lambda x: x IS NOT NULL))
             ELSE []::VARCHAR[] END AS changed_columns
      FROM a FULL JOIN b ON a.customer_id = b.customer_id)
SELECT * FROM j WHERE change <> 'update' OR len(changed_columns) > 0
"""
