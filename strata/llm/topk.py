"""Exact top-k inner products by aggregating sorted lists without random access.

Each dimension of a block of vectors is a list sorted by value.  Lists are read
from the end that raises a query's score.  What has been read gives every
vector a lower and an upper bound: an unread value is at most the last one read
and at least the list's other end.  Reading stops once few vectors can
still reach the k-th best lower bound; only their final scores are resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.llm.text import table

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512
# Shares of the sorted lists after which the bounds are compared.
DEPTHS = (0.125, 0.35, 1.0)


def aggregate_lists(queries: np.ndarray, vectors: np.ndarray, k: int, skip: np.ndarray | None = None) -> list[np.ndarray]:
    """Per query, the rows of all vectors that can be among its k best; ``skip`` names one row to leave out (-1: none).

    Bounds of all open queries are computed at once, as products with the read part of the lists.
    """
    rising = np.sort(vectors, axis=0)
    lowest, highest = rising[0], rising[-1]
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    possible: list[np.ndarray] = [np.arange(0)] * len(queries)
    open_queries, rows = np.arange(len(queries)), len(vectors)
    for depth in DEPTHS:
        read = max(1, int(rows * depth))
        top, bottom = rising[rows - read], rising[read - 1]
        upper = up[open_queries] @ np.maximum(vectors, top).T + down[open_queries] @ np.minimum(vectors, bottom).T
        lower = (up[open_queries] @ np.where(vectors >= top, vectors, lowest).T
                 + down[open_queries] @ np.where(vectors <= bottom, vectors, highest).T)
        if skip is not None:
            own = np.flatnonzero(skip[open_queries] >= 0)
            upper[own, skip[open_queries][own]] = lower[own, skip[open_queries][own]] = -np.inf
        least = np.partition(lower, rows - k, axis=1)[:, rows - k] if rows > k else np.full(len(lower), -np.inf)
        able = (upper >= least[:, None]) & (upper > -np.inf)
        closed = (able.sum(axis=1) <= max(8 * k, rows // 32)) | (read == rows)
        for i in np.flatnonzero(closed):
            possible[open_queries[i]] = np.flatnonzero(able[i])
        open_queries = open_queries[~closed]
        if not len(open_queries):
            break
    return possible


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of one block for each query, as (query id, row id, score); ties go to the smaller id."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    exact = largest < 2 ** 53
    order = np.argsort(ids, kind="stable")
    at = np.searchsorted(ids[order], query_ids)
    found = (at < len(ids)) & (ids[order][np.minimum(at, len(ids) - 1)] == query_ids)
    skip = np.where(found, order[np.minimum(at, len(ids) - 1)], -1)
    # Sums beyond 2**53 are not exact in floating point, so there every row stays possible and integers decide.
    possible = (aggregate_lists(queries.astype(np.float64), vectors.astype(np.float64), k, skip) if exact else
                [np.flatnonzero(np.arange(len(ids)) != own) for own in skip])
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i, rows in enumerate(possible):
        scores = vectors[rows] @ queries[i]
        best = np.lexsort((ids[rows], -scores))[:k]
        out.append((np.full(len(best), query_ids[i]), ids[rows][best], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*out))


def in_blocks(vectors: DataFrame, size: int, prefix: str) -> tuple[DataFrame, int]:
    """Vectors (id, values) gathered into rows of about ``size`` vectors of one length each, and the number of blocks."""
    blocks = max(1, -(-vectors.count() // size))
    packed = (vectors.groupBy(F.size("values").alias("_dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(f"{prefix}_block"))
              .agg(F.collect_list(F.struct("id", "values")).alias("_rows")))
    return packed.select("_dims", f"{prefix}_block", F.col("_rows.id").alias(f"{prefix}_ids"),
                         F.flatten("_rows.values").alias(f"{prefix}_values")), blocks


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k rows of ``vectors`` with the highest integer inner product for each row of ``queries``, itself left out.

    Both have columns (id long, values array<long>); only vectors of a query's
    own length are compared.  Queries and vectors travel in blocks, the queries being
    copied to the blocks of vectors; each pair of blocks returns k rows per query at most.
    """
    asked, _ = in_blocks(queries, QUERIES_PER_BLOCK, "query")
    offered, vector_blocks = in_blocks(vectors, VECTORS_PER_BLOCK, "vector")
    asked = asked.withColumn("vector_block", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1)).cast("array<long>")))
    # A fixed number of partitions keeps small inputs from being put together into one task.
    tasks, place = max(vector_blocks, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))), ["_dims", "vector_block"]
    pairs = offered.repartition(tasks, *place).join(asked.repartition(tasks, *place).hint("merge"), place).select(
        "query_ids", "query_values", "vector_ids", "vector_values")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                query_ids, query_values, ids, values = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in range(4))
                best = best_of_block(query_ids, query_values.reshape(len(query_ids), -1), ids, values.reshape(len(ids), -1), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_embeddings(embeddings: DataFrame, k: int = 10, every: int = 100, scale: int = 1024) -> DataFrame:
    """Top k for every vector whose id is divisible by ``every``, on components scaled and floored to integers.

    NULL vectors, empty ones and those with NULL or non-finite components take no part.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = (embeddings.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~broken)
               .select(F.col("vec_id").cast("long").alias("id"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("values")))
    return top_k(vectors, vectors.filter(F.col("id") % every == 0), k)


def run_search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return search_embeddings(table(spark, root, "embeddings"))
