"""Balanced sharding: groups that must stay together go, largest first, to the least-loaded shard."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.llm.text import table

# Groups above this part of a shard's fair share are scheduled one by one; smaller ones travel in as many bundles.
UNITS_PER_SHARD = 1024


def least_loaded(sizes: dict, shards: int) -> dict:
    """Longest-processing-time schedule: unit to shard, largest unit first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0])):
        load, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_by_size(df: DataFrame, group: str, size: str, shards: int, units_per_shard: int = UNITS_PER_SHARD,
                  name: str = "shard") -> DataFrame:
    """Adds the shard of each row; rows with equal ``group`` share a shard, and shard sizes are near equal.

    Group sizes are summed by Spark.  At most ``shards * units_per_shard``
    groups can exceed that fraction of the total, and they are scheduled as
    they are; all others are dealt into as many bundles by the hash of their
    key, and the bundles are scheduled with them.  The driver thus sees a bounded
    number of sizes whatever the input.  One group larger than a fair share
    fills a shard of its own.  NULL groups form one group, NULL sizes count 0.
    """
    spark, units = df.sparkSession, shards * units_per_shard
    groups = df.groupBy(F.col(group).alias("_g")).agg(F.sum(F.coalesce(F.col(size), F.lit(0))).alias("_s")).checkpoint()
    total = groups.agg(F.sum("_s")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("_g"), F.lit(units)).cast("int")
    large = F.col("_s") * F.lit(units) > F.lit(total)
    heavy = groups.filter(large).select("_g", "_s").collect()
    light = groups.filter(~large).groupBy(bundle.alias("_b")).agg(F.sum("_s").alias("_s")).collect()
    sizes = {(0, r["_b"]): r["_s"] for r in light}
    sizes.update({(1, i): r["_s"] for i, r in enumerate(heavy)})
    placed = least_loaded(sizes, shards)
    kind = df.schema[group].dataType.simpleString()
    alone = spark.createDataFrame([(r["_g"], placed[1, i]) for i, r in enumerate(heavy)], f"_g {kind}, _alone int")
    bundles = spark.createDataFrame([(b, s) for (k, b), s in placed.items() if k == 0], "_b int, _shared int")
    keyed = df.withColumn("_b", F.pmod(F.xxhash64(group), F.lit(units)).cast("int"))
    return (keyed.join(F.broadcast(alone), F.col(group).eqNullSafe(F.col("_g")), "left")
            .join(F.broadcast(bundles), "_b", "left")
            .withColumn(name, F.coalesce("_alone", "_shared"))
            .drop("_b", "_g", "_alone", "_shared"))


def number_within(df: DataFrame, group: str, order: Sequence[str], groups: int, name: str = "slot") -> DataFrame:
    """Numbers the rows of each of a bounded number of groups from 0 without gaps, spread over many tasks.

    Each group is dealt into parts by the hash of the order columns; parts are
    numbered on their own and shifted by the rows of the parts before them.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
               .select(F.col(group).alias("_g"), F.col("_part").alias("_p"),
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    numbered = dealt.withColumn("_row", F.row_number().over(inside) - 1)
    return (numbered.join(offsets, (F.col(group) == F.col("_g")) & (F.col("_part") == F.col("_p")))
            .withColumn(name, (F.col("_before") + F.col("_row")).cast("long"))
            .drop("_part", "_g", "_p", "_before", "_row"))


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Shards and slots of documents of near equal bytes per shard; equal texts share a shard.

    A document's size is its UTF-8 length plus one; a NULL text has length 0 and
    a NULL checksum, and all NULL texts stay together.
    """
    raw = F.col("text").cast("binary")
    sized = documents.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"), F.unhex(F.md5(raw)).alias("_text")).checkpoint()
    placed = shard_by_size(sized, "_text", "size", shards)
    return number_within(placed, "shard", ["doc_id", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def run_shard_documents(spark: SparkSession, root: str) -> DataFrame:
    return shard_documents(table(spark, root, "documents"))
