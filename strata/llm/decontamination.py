"""Benchmark decontamination: short test items found inside documents of any length.

Items are partitioned by their number of shingles.  Each partition has a
MinHash sketch size: the smallest hashes of an item, one more than the shingles
that an item of that partition may lack at the wanted containment.  A document that
contains the item therefore holds at least one hash of its sketch, however
long it is, so the candidate search misses nothing.  Candidates are verified by
exact containment of the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import shingles, small_side, table, text_key

WORDS = 5
CONTAINMENT = 0.8


def sketch_items(items: DataFrame, key: str, n: int, containment: float) -> DataFrame:
    """Distinct shingles of each item and its sketch, sized for the upper end of the item's size partition (a power of two)."""
    sets = items.select(F.col(key).alias("_item"), F.array_sort(F.array_distinct(shingles(F.col("text"), n))).alias("_set"))
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("_set").cast("double"))) + 1) - 1
    lacking = F.floor(largest * F.lit(1 - containment) + F.lit(1e-9)).cast("int")
    return sets.filter(F.size("_set") > 0).withColumn("_sketch", F.slice("_set", F.lit(1), lacking + 1))


def find_leaks(documents: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", n: int = WORDS,
               containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of document and test item where the document holds at least ``containment`` of the item's n-word shingles.

    Items and documents with fewer than n words, or NULL text, match nothing.
    Repeated rows of a document or item give one pair.
    """
    sketched = sketch_items(items, item_key, n, containment).checkpoint()
    sketches = sketched.select(F.explode("_sketch").alias("_hash"), "_item").distinct().checkpoint()
    texts = documents.select(F.col(key).alias("_doc"), "text").filter(F.col("text").isNotNull())
    hashed = texts.select("_doc", F.explode(shingles(F.col("text"), n)).alias("_hash"))
    candidates = hashed.join(small_side(sketches), "_hash").select("_doc", "_item").distinct().checkpoint()
    wanted = small_side(candidates.groupBy("_doc").agg(F.collect_set("_item").alias("_items")).checkpoint())
    found = (texts.join(wanted, "_doc").select("_doc", "_items", F.array_distinct(shingles(F.col("text"), n)).alias("_all"))
             .select("_doc", "_all", F.explode("_items").alias("_item"))
             .join(small_side(sketched.select("_item", "_set"), 10_000), "_item")
             .select("_doc", "_item", F.size("_set").alias("n_shingles"),
                     F.size(F.array_intersect("_set", "_all")).alias("n_found")))
    return (found.filter(F.col("n_found") >= F.col("n_shingles") * containment - 1e-9).distinct()
            .select(F.col("_doc").alias(key), F.col("_item").alias(item_key), "n_shingles", "n_found",
                    (F.col("n_found") / F.col("n_shingles")).alias("containment")))


def remove_leaked(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no test item; every text is judged, also under a NULL or repeated id."""
    rows = documents.withColumn("_row", text_key())
    leaked = find_leaks(rows, items, "_row").select("_row").distinct().checkpoint()
    return rows.join(small_side(leaked), "_row", "left_anti").drop("_row")


def run_find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
