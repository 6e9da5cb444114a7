"""Idempotent sinks for micro-batch output.

Structured Streaming gives each micro-batch an id that stays the same when a
batch is replayed after a failure.  Every sink here writes one folder per batch
id with overwrite, so a replay rewrites the same folder and never duplicates
rows.  ``KeyedDeltaSink`` serves upserted results (update-mode aggregates,
merged current state): readers take, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_written

BATCH = "_batch"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; replays overwrite the same folder."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows written so far, with the ``_batch`` column; None before the first batch."""
    return read_written(spark, root)


class AppendSink:
    """Append-only output: the union of all batch folders."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.root, batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        out = read_batches(spark, self.root)
        return None if out is None else out.drop(BATCH)


class KeyedDeltaSink:
    """Upserted output kept as per-batch deltas and merged on read.

    Each batch writes only the rows it changed.  Reading takes, per key, the
    row from the greatest batch id, computed as an aggregation so hot keys
    combine map-side.
    """

    def __init__(self, root: str, keys: Sequence[str]):
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.root, batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        d = read_batches(spark, self.root)
        if d is None:
            return None
        values = [c for c in d.columns if c not in self.keys and c != BATCH]
        best = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH))
        return d.groupBy(*self.keys).agg(best.alias("_v")).select(*self.keys, *[F.col(f"_v.{c}").alias(c)
                                                                                for c in values])


def fan_out(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One micro-batch to several sinks.  Each is idempotent on replay; they are not atomic together."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for sink in sinks:
                sink(df, batch_id)
        finally:
            df.unpersist()
    return write
