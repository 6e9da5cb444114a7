"""Hard negatives for contrastive training, found through an inverted multi-index.

Vectors are split into two halves with a codebook each, and every pair of codes is a
cell.  The inner product of an anchor with any vector of a cell is at most the sum of
two half scores: anchor half times centroid, plus the anchor half's length times the
code's radius.  A heap visits the cells in falling order of these bounds, so a search
ends as soon as no later cell can change what it found.

Vectors lie in blocks of bounded size, each with its own small index, and every block
of anchors meets every block of vectors; Spark merges the blocks' best rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import stored, table

VECTORS_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 512
CODES = 16
ROUNDS = 4
# Rows gathered from the first cells before they are scored together; later rounds take twice as many each.
ROWS_SCORED = 512


def codebook(half: np.ndarray, codes: int = CODES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centroids of one half of the vectors, the code of each row and the radius of each code."""
    centroids = half[np.linspace(0, len(half) - 1, min(codes, len(half))).astype(int)]
    for step in range(rounds + 1):
        nearest = np.argmin((centroids ** 2).sum(axis=1) - 2 * half @ centroids.T, axis=1)
        if step < rounds:
            sizes = np.bincount(nearest, minlength=len(centroids))
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, half)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    radii = np.zeros(len(centroids))
    np.maximum.at(radii, nearest, np.sqrt(((half - centroids[nearest]) ** 2).sum(axis=1)))
    return centroids, nearest, radii


class Cells:
    """The rows of one block of vectors by pair of codes."""

    def __init__(self, vectors: np.ndarray):
        self.whole, self.real = vectors, vectors.astype(np.float64)
        self.largest = float(np.abs(self.real).max(initial=0)) * vectors.shape[1]
        self.middle = (vectors.shape[1] + 1) // 2
        self.books = [codebook(half) for half in (self.real[:, :self.middle], self.real[:, self.middle:])]
        (_, one, _), (_, two, radii) = self.books
        cell = one * len(radii) + two
        self.order = np.argsort(cell, kind="stable")
        self.bounds = np.searchsorted(cell[self.order], np.arange(len(self.books[0][2]) * len(radii) + 1))

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products: in floating point where every sum stays below 2**53, else in whole numbers."""
        if self.largest * float(np.abs(anchor.astype(np.float64)).max(initial=0)) < 2 ** 53:
            return self.real[rows] @ anchor.astype(np.float64)
        return self.whole[rows] @ anchor

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, float, np.ndarray]]:
        """Cells in falling order of the highest score possible in them, with the lowest one possible and the rows."""
        highest, lowest, codes = [], [], []
        for part, (centroids, _, radii) in zip((anchor[:self.middle], anchor[self.middle:]), self.books):
            near, reach = centroids @ part, np.sqrt(part @ part) * radii
            # Rounding must not make a bound too tight.
            reach = reach + 1e-9 * (np.abs(near) + reach) + 1e-6
            codes.append(np.argsort(-(near + reach)))
            highest.append((near + reach)[codes[-1]])
            lowest.append((near - reach)[codes[-1]])
        heap = [(-(highest[0][0] + highest[1][0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(codes[1]):
                heapq.heappush(heap, (-(highest[0][i] + highest[1][j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(codes[0]):
                heapq.heappush(heap, (-(highest[0][i + 1] + highest[1][0]), i + 1, 0))
            cell = codes[0][i] * len(codes[1]) + codes[1][j]
            rows = self.order[self.bounds[cell]:self.bounds[cell + 1]]
            if len(rows):
                yield -bound, lowest[0][i] + lowest[1][j], rows


def best_in_windows(cells: Cells, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
                    windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
    """Per window of scores (both ends included) the k best allowed rows as (score, id); ties go to the smaller id.

    A window is certain once k of its rows beat every bound still to come, or once those bounds lie below it.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    open_windows = list(range(len(windows)))
    waiting: list[np.ndarray] = []

    def score_waiting() -> None:
        rows = np.concatenate(waiting)
        waiting.clear()
        rows = rows[allowed[rows]]
        scores = cells.scores(rows, anchor)
        for w in open_windows:
            low, high = windows[w]
            if len(found[w]) == k:
                low = max(low, -found[w][-1][0])
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) > k:
                inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
            best = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
            found[w] = sorted(found[w] + [(-int(scores[i]), int(ids[rows[i]])) for i in best])[:k]

    size, wanted = 0, ROWS_SCORED
    for highest, lowest, rows in cells.visit(anchor.astype(np.float64)):
        if size >= wanted:
            score_waiting()
            size, wanted = 0, 2 * wanted
        if not size:
            open_windows = [w for w in open_windows if highest >= windows[w][0] and (len(found[w]) < k or highest >= -found[w][-1][0])]
            if not open_windows:
                break
        if lowest <= max(windows[w][1] for w in open_windows):
            waiting.append(rows)
            size += len(rows)
    if waiting:
        score_waiting()
    return [[(-score, row) for score, row in best] for best in found]


LONGEST = np.iinfo(np.int64)


def search_blocks(k: int, same_label: bool):
    """Task that searches each block of vectors for each block of anchors that travels with it."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cells = None, None
        for batch in batches:
            for r in range(len(batch)):
                block = tuple(batch.column(c)[r].as_py() for c in (0, 1))
                if block != held:
                    rows = batch.column(2)[r].values
                    ids, labels = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                    vectors = rows.field("values").flatten().to_numpy().reshape(len(ids), -1)
                    # Rows are sorted, so a repeated id keeps its first row.
                    once = np.unique(ids, return_index=True)[1]
                    ids, labels, vectors = ids[once], labels[once], vectors[once]
                    held, cells = block, Cells(vectors)
                anchors = batch.column(3)[r].values
                anchor_ids, anchor_labels = (anchors.field(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                anchor_vectors = anchors.field("values").flatten().to_numpy().reshape(len(anchor_ids), -1)
                out: list[tuple[int, int, int, int]] = []
                for a in np.unique(anchor_ids, return_index=True)[1]:
                    allowed = (labels == anchor_labels[a]) == same_label
                    if same_label:
                        allowed &= ids != anchor_ids[a]
                        windows = [(0, LONGEST.min, LONGEST.max)]
                    else:
                        windows = [(w["positive_id"], w["low"], w["high"]) for w in anchors.field("windows")[int(a)].as_py()]
                    best = best_in_windows(cells, ids, allowed, anchor_vectors[a], [w[1:] for w in windows], k)
                    out += [(int(anchor_ids[a]), w[0], row, score) for w, rows_found in zip(windows, best) for score, row in rows_found]
                yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.int64()) for i in range(4)],
                                                 ["anchor_id", "positive_id", "found_id", "score"])
    return search


def in_blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows with ``id`` and ``values`` gathered into sorted arrays of about ``size`` rows, and the number of blocks."""
    blocks = max(1, -(-rows.count() // size))
    return (rows.groupBy(F.size("values").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(f"{name}_block"))
            .agg(F.array_sort(F.collect_list(F.struct(*rows.columns))).alias(name))), blocks


def search(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Rows found for each anchor, k at most from every block of vectors, as anchor_id, positive_id, found_id and score.

    The anchors are copied to the vectors' blocks, never the other way round: they are the smaller side.
    """
    offered, vector_blocks = in_blocks(vectors, VECTORS_PER_BLOCK, "vectors")
    asked, _ = in_blocks(anchors, ANCHORS_PER_BLOCK, "anchors")
    asked = asked.withColumn("vectors_block", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))))
    tasks = max(vector_blocks, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = (offered.repartition(tasks, "dims", "vectors_block").join(asked.repartition(tasks, "dims", "vectors_block").hint("merge"), ["dims", "vectors_block"])
             .select("dims", "vectors_block", "vectors", "anchors"))
    return pairs.mapInArrow(search_blocks(k, same_label), "anchor_id long, positive_id long, found_id long, score long")


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        lowest: int = 30, highest: int = 90) -> DataFrame:
    """The best-scoring rows of other labels for every anchor and each of its best rows of the same label.

    Both tables have id, label and ``values``, an array of whole numbers.  A negative
    scores between ``lowest`` and ``highest`` percent of its positive, both included.
    Ties go to the smaller id.  Only vectors of an anchor's own length are compared;
    rows that share an id count once.  An empty table gives no rows.
    """
    near = stored(ranked(search(vectors, anchors, positives, True), ["anchor_id"], positives)
                  .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def share(percent: int) -> Column:
        return F.col("positive_score").cast("decimal(20,0)") * percent / 100

    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct(
        "positive_id", F.ceil(share(lowest)).cast("long").alias("low"), F.floor(share(highest)).cast("long").alias("high")))).alias("windows"))
    possible = windows.withColumn("windows", F.filter("windows", lambda w: w["low"] <= w["high"])).filter(F.size("windows") > 0)
    found = ranked(search(vectors, anchors.join(possible, "id"), negatives, False), ["anchor_id", "positive_id"], negatives)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_embeddings(embeddings: DataFrame, every: int = 100, scale: int = 256, shifted: int = 7, labels: int = 10) -> DataFrame:
    """Hard negatives for every embedding whose id is divisible by ``every``, on components scaled and floored to integers.

    Rows whose id is divisible by ``shifted`` first move on to the next of ``labels``
    labels.  Rows with a NULL id or label, and vectors that are NULL, empty or hold
    NULL or non-finite components, take no part; further columns are ignored.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    label = F.when(F.col("vec_id") % shifted == 0, (F.col("label") + 1) % labels).otherwise(F.col("label"))
    vectors = (embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~broken)
               .select(F.col("vec_id").cast("long").alias("id"), label.cast("long").alias("label"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("values")))
    return mine_hard_negatives(vectors, vectors.filter(F.col("id") % every == 0))


def run_mine_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return mine_embeddings(table(spark, root, "embeddings"))
