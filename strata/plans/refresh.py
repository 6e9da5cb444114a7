"""Which parts of the later layers a daily order batch touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import any_differs
from strata.operators.quality import split_good_bad
from strata.plans.clean import normalize_orders, order_rules
from strata.sources.tables import Lake

KEY = ["order_id", "order_line_id"]
VALUES = ["order_date", "customer_id", "product_id", "quantity", "amount", "region"]


def line_states(raw_orders: DataFrame) -> DataFrame:
    """Clean state of every order line after each batch that delivered it, with the state ``before``.

    The clean layer keeps the greatest row by its order, so the state after a
    batch is a running maximum.  Rows are reduced to one per line and batch first:
    no line has more rows than there are batches, however often it was sent.
    """
    good, _ = split_good_bad(normalize_orders(raw_orders), order_rules())
    row = F.struct("_ingest_ts", "_batch_date", "amount", "quantity", F.struct(
        "order_date", "customer_id", "product_id", "quantity", "amount", "region", "_source_file").alias("row"))
    per_batch = good.groupBy(*KEY, F.col("_batch_date").alias("batch_date")).agg(F.max(row).alias("best"))
    by_batch = Window.partitionBy(*KEY).orderBy("batch_date")
    upto, earlier = (by_batch.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    return per_batch.select(*KEY, "batch_date", F.max("best").over(upto)["row"].alias("now"), F.max("best").over(earlier)["row"].alias("before"))


def dates_to_refresh(raw_orders: DataFrame) -> DataFrame:
    """Per batch and order date: lines added and changed, and by how much they moved the date's revenue.

    A line that moved to another date counts as changed on both.  Adding up the
    revenue changes of a date over all batches gives its clean revenue.
    """
    states = line_states(raw_orders)
    added = F.col("before").isNull()
    changed = any_differs([(f"now.{c}", f"before.{c}") for c in VALUES])
    money = F.lit(0).cast("decimal(12,2)")
    now, before = (F.struct(F.col(f"{side}.order_date").alias("order_date"), (F.coalesce(F.col(f"{side}.amount"), money) * sign).alias("revenue"),
                            F.lit(side == "now").alias("is_now")) for side, sign in (("now", 1), ("before", -1)))
    moves = states.filter(added | changed).select(
        "batch_date", added.alias("added"), (~added & F.col("now.order_date").eqNullSafe(F.col("before.order_date"))).alias("stays"),
        F.inline(F.when(added, F.array(now)).otherwise(F.array(now, before))))
    # A changed line that keeps its date has two amounts there, but is one line.
    return moves.groupBy("batch_date", "order_date").agg(
        F.count_if("added").alias("added_lines"), F.count_if(~F.col("added") & (F.col("is_now") | ~F.col("stays"))).alias("changed_lines"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue_change"))


def run_order_dates_to_refresh(spark: SparkSession, root: str) -> DataFrame:
    return dates_to_refresh(Lake(spark, root).order_lines)
