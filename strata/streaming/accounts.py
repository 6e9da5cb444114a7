"""Streaming upsert of the account change feed into a current-state table.

Each micro-batch is reduced per account, merged with the stored state of just
the accounts it touches (tombstones included, so a late update cannot revive a
deleted key), and the merged rows are written as that batch's delta.  A
replayed batch reads only deltas of earlier batches and rewrites its own
folder, so replays converge to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.accounts import account_state, live, valid_changes
from strata.streaming.sinks import BATCH, KeyedDeltaSink, read_batches

CHANGE_SCHEMA = ("seq BIGINT, op STRING, account_id BIGINT, email STRING, tier STRING, balance DECIMAL(12,2), "
                 "committed_at TIMESTAMP, load_id INT")
STATE_COLUMNS = ["seq", "account_id", "op", "email", "tier", "balance", "committed_at", "load_id"]


class AccountUpserter:
    """foreachBatch merge of account changes into a keyed state of per-batch deltas."""

    def __init__(self, root: str):
        self.sink = KeyedDeltaSink(root, ["account_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = valid_changes(batch).select(*STATE_COLUMNS)
        touched = incoming.select("account_id").distinct()
        prior = read_batches(spark, self.sink.root)
        rows = incoming
        if prior is not None:
            before = prior.filter(F.col(BATCH) < batch_id).join(touched, "account_id", "left_semi")
            values = [c for c in STATE_COLUMNS if c != "account_id"]
            latest = before.groupBy("account_id").agg(
                F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")).select(
                "account_id", *[F.col(f"_v.{c}").alias(c) for c in values])
            rows = rows.unionByName(latest.select(*STATE_COLUMNS))
        merged = account_state(rows).select(*STATE_COLUMNS)
        self.sink(merged, batch_id)

    def state(self, spark: SparkSession) -> DataFrame | None:
        d = self.sink.read(spark)
        if d is None:
            return None
        return d.withColumn("deleted", F.col("op") == "D")

    def current(self, spark: SparkSession) -> DataFrame:
        st = self.state(spark)
        if st is None:
            return spark.createDataFrame([], "account_id bigint, email string, tier string, "
                                             "balance decimal(12,2), seq bigint")
        return live(st)


def upsert_stream(changes: DataFrame, upserter: AccountUpserter, checkpoint: str, available_now: bool = True,
                  interval: str = "30 seconds") -> StreamingQuery:
    w = changes.writeStream.foreachBatch(upserter).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()
