"""Ordered computations that never put a whole table, or a whole hot key, in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                      name: str = "position") -> DataFrame:
    """Table-wide 1-based position under ``order`` without a single-partition window.

    Rows are range-partitioned on the full sort order (so ties of the first
    column still split on the next ones), sorted within each partition and
    numbered locally.  The numbered rows are checkpointed so both passes see the
    same partitioning; per-partition counts (one row per partition) become
    offsets that are broadcast back.
    """
    spark: SparkSession = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_part").cast("bigint"), ROW_BITS) + 1)
                .checkpoint(eager=True))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def equal_buckets(position: Column, total: Column, buckets: int) -> Column:
    """Bucket (1..buckets) of a 1-based position when n rows are split into equal-count buckets.

    Earlier buckets take one extra row when n is not a multiple of ``buckets``,
    as SQL ``NTILE`` does.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = q + 1
    head = r * big
    return F.when(position <= head, F.floor((position - 1) / big) + 1).otherwise(
        r + F.floor((position - head - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def running_by_key(df: DataFrame, key: str, chunk: str, order: Sequence[Column], value: str,
                   date_col: str) -> DataFrame:
    """Per-key sequence number, running sum and gap in days, split by ``chunk``.

    ``chunk`` is a coarse column that rises with ``order`` inside a key (such as
    the month of the date).  Each (key, chunk) is numbered in its own task; a
    small summary per (key, chunk) supplies the counts, sums and last date of
    earlier chunks.  A key holding a third of the rows is thus spread over its
    chunks instead of one sort.  Adds ``_seq``, ``_running`` and ``_gap_days``.
    """
    local = Window.partitionBy(key, chunk).orderBy(*order)
    d = (df.withColumn("_lseq", F.row_number().over(local))
         .withColumn("_lsum", F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_lprev", F.lag(date_col).over(local)))
    summary = df.groupBy(key, chunk).agg(F.count(F.lit(1)).alias("_cn"), F.sum(value).alias("_cs"),
                                         F.max(date_col).alias("_clast"))
    before = Window.partitionBy(key).orderBy(chunk)
    prior = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, chunk,
                             F.coalesce(F.sum("_cn").over(prior), F.lit(0)).alias("_off_n"),
                             F.sum("_cs").over(prior).alias("_off_s"),
                             F.lag("_clast").over(before).alias("_prev_last"))
    out = d.join(summary, [key, chunk])
    return (out.withColumn("_seq", (F.col("_off_n") + F.col("_lseq")).cast("int"))
            .withColumn("_running", F.when(F.col("_off_s").isNull(), F.col("_lsum"))
                        .otherwise(F.col("_off_s") + F.col("_lsum")))
            .withColumn("_gap_days", F.datediff(F.col(date_col), F.coalesce("_lprev", "_prev_last")))
            .drop("_lseq", "_lsum", "_lprev", "_off_n", "_off_s", "_prev_last"))


def date_runs(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Maximal runs of consecutive dates per key from distinct (key, date) rows.

    Dates minus their rank inside the key are constant along a run (the
    classic gaps-and-islands step).  Returns key, run_start, run_days.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    islands = df.withColumn("_island", F.date_sub(F.col(date_col), F.row_number().over(w).cast("int")))
    return islands.groupBy(key, "_island").agg(F.min(date_col).alias("run_start"),
                                               F.count(F.lit(1)).alias("run_days")).drop("_island")


def qualify(df: DataFrame, window_expr: Column, cond) -> DataFrame:
    """Filter on a window result, as SQL ``QUALIFY`` does: compute, filter, drop."""
    return df.withColumn("_q", window_expr).filter(cond(F.col("_q"))).drop("_q")


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    ties: str = "row_number") -> DataFrame:
    """Best ``n`` rows per group; ``ties`` picks row_number (exactly n), rank or dense_rank.

    Filtering directly on the rank lets Spark keep only the top rows of each
    group before the shuffle.
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[ties]
    return qualify(df, fn().over(Window.partitionBy(*by).orderBy(*order)), lambda r: r <= n)


def top_k_with_ties(df: DataFrame, col: str, k: int, descending: bool = True) -> DataFrame:
    """The best ``k`` rows by ``col`` plus every row tied with the k-th.

    Only the k-th value travels: ``k`` sort keys are taken without a full sort
    and the threshold is applied as a filter.
    """
    order = F.col(col).desc() if descending else F.col(col).asc()
    top = df.select(col).filter(F.col(col).isNotNull()).orderBy(order).limit(k)
    edge = top.agg((F.min(col) if descending else F.max(col)).alias("_edge")).first()["_edge"]
    if edge is None:
        return df.limit(0)
    return df.filter(F.col(col) >= F.lit(edge)) if descending else df.filter(F.col(col) <= F.lit(edge))


def nth_highest(df: DataFrame, col: str, n: int, by: Sequence[str] = ()) -> DataFrame:
    """The n-th highest distinct value of ``col``, overall or per group (absent when fewer exist)."""
    distinct = df.select(*by, col).filter(F.col(col).isNotNull()).distinct()
    w = Window.partitionBy(*by).orderBy(F.col(col).desc()) if by else Window.orderBy(F.col(col).desc())
    if not by:
        distinct = distinct.orderBy(F.col(col).desc()).limit(n)
    return qualify(distinct, F.row_number().over(w), lambda r: r == n)


def sessionize(df: DataFrame, key: str, time: str, gap_seconds: int, name: str = "session_id") -> DataFrame:
    """Number each key's sessions from 1; a gap strictly above ``gap_seconds`` opens a new one."""
    w = Window.partitionBy(key).orderBy(time)
    gap = F.unix_micros(time) - F.unix_micros(F.lag(time).over(w))
    new = F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    d = df.withColumn("_new", new)
    return d.withColumn(name, F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def event_gaps(df: DataFrame, key: str, time: str, name: str = "gap_seconds") -> DataFrame:
    """Seconds since the key's previous event (NULL for the first)."""
    w = Window.partitionBy(key).orderBy(time)
    return df.withColumn(name, (F.unix_micros(time) - F.unix_micros(F.lag(time).over(w))) / 1_000_000.0)


def value_runs(df: DataFrame, key: str, order: Sequence[Column], col: str, min_length: int) -> DataFrame:
    """Runs of the same value in consecutive rows of a key, at least ``min_length`` long.

    A change flag and its running sum number the runs; each run is reported
    with its value, length and the positions it spans.
    """
    w = Window.partitionBy(key).orderBy(*order)
    d = df.withColumn("_pos", F.row_number().over(w))
    same = F.lag(col).over(w).eqNullSafe(F.col(col)) & F.lag("_pos").over(w).isNotNull()
    d = d.withColumn("_chg", F.when(same, 0).otherwise(1))
    d = d.withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = d.groupBy(key, "_run").agg(F.first(col).alias(col), F.count(F.lit(1)).alias("length"),
                                      F.min("_pos").alias("first_pos"), F.max("_pos").alias("last_pos"))
    return runs.filter(F.col("length") >= min_length).drop("_run")


def share_of_total(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Each row's value as a share of its group's total (or of the grand total, one broadcast scalar)."""
    if by:
        total = F.sum(value).over(Window.partitionBy(*by))
    else:
        grand = df.agg(F.sum(value).alias("_t")).first()["_t"]
        total = F.lit(grand)
    return df.withColumn(name, F.when(total != 0, F.col(value).cast("double") / total.cast("double")))


def period_change(df: DataFrame, value: str, by: Sequence[str], period: str, months: int = 1) -> DataFrame:
    """Absolute and percent change against the same group ``months`` calendar months earlier.

    A self-join on the shifted period (not ``lag``) so a missing month gives
    NULL instead of comparing with an older one.
    """
    prev = df.select(*[F.col(c).alias(f"_p_{c}") for c in by], F.add_months(period, months).alias("_p_period"),
                     F.col(value).alias("previous"))
    cond = F.col(period) == F.col("_p_period")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    j = df.join(prev, cond, "left")
    change = F.col(value) - F.col("previous")
    pct = F.when(F.col("previous") != 0, change.cast("double") / F.col("previous").cast("double") * 100)
    return j.select(*df.columns, "previous", change.alias("change"), pct.alias("change_pct"))


def groups_frame(df: DataFrame, by: Sequence[str], order: str, preceding: int, following: int, value: str,
                 name: str) -> DataFrame:
    """Sum over a frame counted in groups of tied rows (SQL ``GROUPS BETWEEN``).

    Tied rows share a dense rank, so a range frame over that rank spans whole
    groups of peers.
    """
    w = Window.partitionBy(*by).orderBy(order)
    d = df.withColumn("_grp", F.dense_rank().over(w))
    frame = Window.partitionBy(*by).orderBy("_grp").rangeBetween(-preceding, following)
    return d.withColumn(name, F.sum(value).over(frame)).drop("_grp")
