"""Joins that stay balanced when one key holds a large share of the rows.

Spark's adaptive execution already splits skewed sort-merge partitions at run
time.  ``skew_safe_join`` makes the split explicit and independent of that
setting: the hottest keys of the large side are found from a sample, their rows
are spread over ``salts`` sub-keys, and only the matching rows of the other
side are copied once per sub-key.  Keys not in the hot list join normally, so
the result is exactly the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

SALT = "_salt"
HOT = "_hot"


def hot_keys(df: DataFrame, keys: Sequence[str], sample_fraction: float = 0.01, max_keys: int = 64,
             min_count: int = 2, seed: int = 7) -> DataFrame:
    """The most frequent keys in a sample of ``df``: at most ``max_keys`` rows.

    The bounded size makes the result safe to broadcast.  The sample only
    chooses which keys get spread; it never drops rows from a join, and a key
    spread without need costs only a few copied rows of the small side.
    """
    sample = df.select(*keys).sample(fraction=sample_fraction, seed=seed)
    counted = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return (counted.filter(F.col("_n") >= min_count)
            .orderBy(F.col("_n").desc(), *keys).limit(max_keys)
            .select(*keys, F.lit(True).alias(HOT)))


def skew_safe_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
                   extra: Column | None = None, salts: int = 16, hot: DataFrame | None = None,
                   spread_by: Sequence[str] | None = None) -> DataFrame:
    """Equi-join on ``keys`` (plus an optional residual condition ``extra``).

    ``big`` is the side that may carry hot keys; ``how`` is 'inner' or 'left'
    (all rows of ``big`` kept).  ``extra`` refers to columns by their names,
    which must be distinct between the sides apart from ``keys``.
    ``spread_by`` names the ``big`` columns that pick a row's sub-key; they
    should tell its rows apart (the row's own key).  The output has the
    columns of ``big`` followed by the non-key columns of ``small``.

    Pass ``hot`` when ``big`` is derived (deduplicated, joined): sampling a
    derived table recomputes it, while sampling the raw key column is a cheap
    scan of one column.
    """
    if hot is None:
        hot = hot_keys(big, keys)
    hot = F.broadcast(hot)
    spread = [F.col(c) for c in (spread_by or big.columns)]
    b = (big.join(hot, on=list(keys), how="left")
         .withColumn(SALT, F.when(F.col(HOT), F.pmod(F.xxhash64(*spread), F.lit(salts))).otherwise(F.lit(0)))
         .drop(HOT))
    s = (small.join(hot, on=list(keys), how="left")
         .withColumn(SALT, F.explode(F.when(F.col(HOT), F.sequence(F.lit(0), F.lit(salts - 1)))
                                     .otherwise(F.array(F.lit(0)))))
         .drop(HOT))
    bk = b.alias("_b")
    sk = s.alias("_s")
    cond = None
    for k in [*keys, SALT]:
        c = F.col(f"_b.{k}") == F.col(f"_s.{k}")
        cond = c if cond is None else cond & c
    if extra is not None:
        cond = cond & extra
    small_cols = [c for c in small.columns if c not in keys]
    out = bk.join(sk, on=cond, how=how)
    return out.select(*[F.col(f"_b.{c}").alias(c) for c in big.columns],
                      *[F.col(f"_s.{c}").alias(c) for c in small_cols])


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str,
                       valid_to: str, how: str = "left", salts: int = 16,
                       spread_by: Sequence[str] | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Attach to each fact the version of its key valid at ``at``: ``valid_from <= at < valid_to``.

    A NULL ``valid_to`` means the version is still open.  Versions of one key
    must not overlap, so each fact matches at most one version and a left join
    keeps the fact count.  Hot keys of the fact side are spread as in
    ``skew_safe_join``.
    """
    in_range = ((F.col(f"_s.{valid_from}") <= F.col(f"_b.{at}"))
                & (F.col(f"_s.{valid_to}").isNull() | (F.col(f"_b.{at}") < F.col(f"_s.{valid_to}"))))
    return skew_safe_join(facts, versions, [key], how=how, extra=in_range, salts=salts, spread_by=spread_by,
                          hot=hot)


def validity_ranges(versions: DataFrame, key: str, start: str, valid_from: str = "_from",
                    valid_to: str = "_to") -> DataFrame:
    """Turn time-stamped rows into half-open ranges ending where the key's next row starts."""
    w = Window.partitionBy(key).orderBy(start)
    return versions.withColumn(valid_from, F.col(start)).withColumn(valid_to, F.lead(start).over(w))


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              spread_by: Sequence[str] | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Each left row with the latest right row of its key at or before its time (left join).

    The right rows of a key become half-open ranges, so each left row matches
    at most one of them through an equi-join with a range residual; no union
    and sort of both sides by key is needed.  Right rows sharing a time must be
    reduced first.
    """
    r = validity_ranges(right, key, right_time, "_asof_from", "_asof_to")
    out = point_in_time_join(left, r, key, left_time, "_asof_from", "_asof_to", how="left", spread_by=spread_by,
                             hot=hot)
    return out.drop("_asof_from", "_asof_to")


def _bins(lo: Column, hi: Column, size: float) -> Column:
    return F.sequence(F.floor(lo / size).cast("bigint"), F.floor(hi / size).cast("bigint"))


def range_join(points: DataFrame, intervals: DataFrame, point: str, lo: str, hi: str, bin_size: float,
               how: str = "inner") -> DataFrame:
    """Pairs where ``lo <= point <= hi``, for a large interval table.

    Intervals are copied into every bin they cover and points land in one
    bin, so the join is an equi-join on the bin plus an exact filter; the cost
    grows with interval length over ``bin_size``, which the caller picks from
    the data.  Column names must differ between the sides.
    """
    p = points.withColumn("_bin", F.floor(F.col(point) / bin_size).cast("bigint"))
    i = intervals.withColumn("_bin", F.explode(_bins(F.col(lo), F.col(hi), bin_size)))
    cond = (p["_bin"] == i["_bin"]) & (p[point] >= i[lo]) & (p[point] <= i[hi])
    return p.join(i, cond, how).drop("_bin")


def overlap_join(left: DataFrame, right: DataFrame, bounds_left: tuple[str, str], bounds_right: tuple[str, str],
                 bin_size: float) -> DataFrame:
    """Pairs of overlapping closed intervals, each pair emitted once.

    Both sides are binned; a pair meets in every bin both cover, and is kept
    only in the bin holding the later of the two starts.
    """
    llo, lhi = bounds_left
    rlo, rhi = bounds_right
    a = left.withColumn("_bin", F.explode(_bins(F.col(llo), F.col(lhi), bin_size)))
    b = right.withColumn("_bin", F.explode(_bins(F.col(rlo), F.col(rhi), bin_size)))
    cond = (a["_bin"] == b["_bin"]) & (a[llo] <= b[rhi]) & (b[rlo] <= a[lhi])
    j = a.join(b, cond)
    first_shared = F.floor(F.greatest(a[llo], b[rlo]) / bin_size).cast("bigint")
    return j.filter(a["_bin"] == first_shared).drop("_bin")


def unmatched_rows(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keys present on exactly one side, with a ``side`` column ('left' or 'right')."""
    keys = list(on)
    lk = left.select(*keys).distinct().withColumn("_l", F.lit(True))
    rk = right.select(*keys).distinct().withColumn("_r", F.lit(True))
    j = lk.join(rk, keys, "full")
    return j.filter(F.col("_l").isNull() | F.col("_r").isNull()).select(
        *keys, F.when(F.col("_l").isNull(), F.lit("right")).otherwise(F.lit("left")).alias("side"))


def join_at_grain(left: DataFrame, right: DataFrame, on: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregate the many side to the join key first, so left rows are never repeated and totals not doubled."""
    rolled = right.groupBy(*on).agg(*aggs)
    return left.join(rolled, list(on), "left")


def shortened(name: Column, letters: int) -> Column:
    """All strings left after deleting up to ``letters`` characters of a name."""
    found = F.array(name)
    for _ in range(letters):
        cut = F.transform(found, lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
            lambda i: F.concat(s.substr(F.lit(1), i - 1), s.substr(i + 1, F.length(s)))))
        found = F.array_distinct(F.concat(found, F.flatten(cut)))
    return found


def fuzzy_match(names: DataFrame, lookup: DataFrame, col: str, ref: str, max_distance: int) -> DataFrame:
    """Map each name to its closest reference value within ``max_distance`` edits, letter case aside.

    Two strings within that distance become equal after deleting at most as
    many characters from each, so the join on shortened forms misses no match
    and compares only plausible pairs.  Ties go to the smaller reference value.
    """
    n = names.select(col).distinct().withColumn("_form", F.explode(shortened(F.lower(col), max_distance)))
    r = lookup.select(F.col(ref).alias("_ref")).distinct().withColumn(
        "_form", F.explode(shortened(F.lower("_ref"), max_distance)))
    pairs = n.join(r, "_form").select(col, "_ref").distinct().withColumn("_d", F.levenshtein(F.lower(col), F.lower("_ref")))
    best = pairs.filter(F.col("_d") <= max_distance).groupBy(col).agg(F.min(F.struct("_d", "_ref")).alias("_b"))
    return names.join(best.select(col, F.col("_b._ref").alias("match"), F.col("_b._d").alias("distance")), col, "left")


def pairs_sharing(rows: DataFrame, keys: Sequence[str], key_id: str, other: str = "other_id", rows_per_task: int = 1000) -> DataFrame:
    """Every pair of rows with equal non-NULL ``keys``, the smaller ``key_id`` first, once per shared key.

    The pairs of a large group are spread: its rows are dealt into parts of about
    ``rows_per_task`` and each part meets the whole group on its own.  Other
    columns of the second row come back with the prefix ``other_``.
    """
    known = rows.dropna(subset=list(keys))
    sizes = known.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows_per_task).cast("int").alias("_parts")).filter(F.col("_parts") > 1)
    sized = known.join(sizes, list(keys), "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    dealt = sized.withColumn("_part", F.pmod(F.xxhash64(key_id), F.col("_parts")).cast("int")).drop("_parts")
    copied = sized.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    named = copied.select(*keys, "_part", F.col(key_id).alias(other),
                          *[F.col(c).alias(f"other_{c}") for c in rows.columns if c not in (*keys, key_id)])
    return dealt.join(named, [*keys, "_part"]).filter(F.col(key_id) < F.col(other)).drop("_part")
