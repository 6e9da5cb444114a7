"""Physical layout: co-locate values that are filtered together so Parquet min/max statistics skip more."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 10


def _rank_bucket(df: DataFrame, col: str, bits: int) -> Column:
    """A column's approximate quantile bucket in [0, 2^bits), from bounded boundary metadata."""
    n = 1 << bits
    cuts = df.select(F.percentile_approx(F.col(col).cast("double"), [i / n for i in range(1, n)], 1000)).first()[0]
    cuts = sorted(set(c for c in (cuts or []) if c is not None))
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    v = F.col(col).cast("double")
    return F.coalesce(F.size(F.filter(arr, lambda c: c < v)), F.lit(0))


def interleaved_key(df: DataFrame, cols: Sequence[str], bits: int = BITS) -> Column:
    """Z-order key: the bits of each column's quantile bucket interleaved into one BIGINT."""
    buckets = [_rank_bucket(df, c, bits) for c in cols]
    key = F.lit(0).cast("bigint")
    k = len(cols)
    for b in range(bits):
        for j, bucket in enumerate(buckets):
            bit = F.shiftright(bucket.cast("bigint"), b).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, b * k + j))
    return key


def cluster_layout(df: DataFrame, cols: Sequence[str], files: int, bits: int = BITS) -> DataFrame:
    """Rows range-partitioned and sorted by the interleaved key, ready to write as ``files`` files."""
    key = interleaved_key(df, cols, bits)
    return df.withColumn("_z", key).repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z")
