"""Aggregations Spark does not combine map-side on its own, and re-aggregation of stored summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def distinct_count_salted(df: DataFrame, keys: Sequence[str], value: str, salts: int = 32,
                          name: str = "distinct_count") -> DataFrame:
    """Exact distinct count of ``value`` per key, in two stages.

    Values are split by a hash of the value into ``salts`` disjoint parts; each
    (key, part) is counted on its own, then parts are summed.  A key holding a
    third of the rows is spread over the parts instead of one task.
    """
    part = F.pmod(F.xxhash64(F.col(value)), F.lit(salts))
    stage = (df.filter(F.col(value).isNotNull()).select(*keys, value, part.alias("_part")).distinct()
             .groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n")))
    return stage.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias(name))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, fractions: dict[str, float], rows: str = "rows") -> DataFrame:
    """Exact percentiles of ``value`` per key, with linear interpolation between the closest ranks.

    Distinct values are counted first and range-partitioned, so a key holding most
    of the rows is spread over many tasks.  Running counts within each partition
    plus the counts of earlier ones give every value's ranks; only the two values
    around each wanted rank are kept.  Adds the number of non-NULL values as ``rows``.
    """
    checkpoint_root(df.sparkSession)
    group = F.struct(*[F.col(k) for k in keys]).alias("_group")
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(tasks, "_group", "_value").withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy("_group", "_part").agg(F.sum("_n").alias("_n"))
    by_part = Window.partitionBy("_group").orderBy("_part")
    offsets = parts.select("_group", "_part", (F.sum("_n").over(by_part) - F.col("_n")).alias("_offset"),
                           F.sum("_n").over(Window.partitionBy("_group")).alias("_total"))
    within = Window.partitionBy("_group", "_part").orderBy("_value")
    ranks = ranged.withColumn("_upto", F.sum("_n").over(within)).join(offsets, ["_group", "_part"]).select(
        "_group", "_value", "_total", (F.col("_offset") + F.col("_upto") - F.col("_n")).alias("_first"), (F.col("_offset") + F.col("_upto")).alias("_next"))
    around = []
    for name, fraction in fractions.items():
        at = F.lit(fraction) * (F.col("_total") - 1)
        for end, rank in (("low", F.floor(at)), ("high", F.ceil(at))):
            here = (F.col("_first") <= rank) & (rank < F.col("_next"))
            around.append(F.max(F.when(here, F.col("_value").cast("double"))).alias(f"{name}_{end}"))
    found = ranks.groupBy("_group").agg(F.max("_total").alias(rows), *around)
    out = []
    for name, fraction in fractions.items():
        at = F.lit(fraction) * (F.col(rows) - 1)
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        out.append(F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high).alias(name))
    return found.select(*[F.col(f"_group.{k}").alias(k) for k in keys], rows, *out)


def reaggregate(summary: DataFrame, keys: Sequence[str], sums: Sequence[str], counts: Sequence[str],
                averages: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Roll a stored summary up to coarser keys: add sums and counts, divide last for averages."""
    aggs = [F.sum(c).alias(c) for c in [*sums, *counts]]
    out = summary.groupBy(*keys).agg(*aggs)
    for name, (total, count) in (averages or {}).items():
        out = out.withColumn(name, F.when(F.col(count) != 0, F.col(total).cast("double") / F.col(count)))
    return out


def word_count(df: DataFrame, text: str, lower: bool = True) -> DataFrame:
    """Count whitespace-separated tokens over whole texts; partial counts combine map-side."""
    t = F.lower(F.col(text)) if lower else F.col(text)
    words = df.select(F.explode(F.split(t, r"\s+")).alias("word")).filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def conditional_measures(df: DataFrame, by: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Several filtered measures in one pass, e.g. ``{"late": F.count_if(...), "total": F.sum(...)}``."""
    return df.groupBy(*by).agg(*[m.alias(n) for n, m in measures.items()])
