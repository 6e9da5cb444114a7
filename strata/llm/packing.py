"""Packing documents into training sequences of several permitted lengths, by best fit."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import table

LENGTHS = (512, 1024, 2048, 4096)
# Pieces packed together in one task, at most about.
PIECES_PER_GROUP = 20_000
# Cost of a sequence: its length, attention that grows with the square, and a fixed part per sequence.
SEQUENCE_COST = 128
ATTENTION_SCALE = 16_384


def sequence_cost(length: int) -> float:
    return SEQUENCE_COST + length * (1 + length / ATTENTION_SCALE)


def choose_length(piece: int, remaining: int, lengths: Sequence[int]) -> int:
    """The permitted length with the least cost per token, if what remains to be packed (the piece included) fills it."""
    return min((c for c in lengths if c >= piece), key=lambda c: (sequence_cost(c) / min(c, remaining), c))


def best_fit(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, start in the bin, and final bin length for each piece.

    Pieces go longest first into the open bin that they leave the least room
    in.  If none has room, a bin of the least-cost length opens.  At the end
    each bin shrinks to the shortest permitted length that holds its contents.
    """
    lengths = sorted(lengths)
    bins, starts = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: dict[int, list[int]] = {}
    spaces: list[int] = []
    opened: list[int] = []
    used: list[int] = []
    remaining = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        at = bisect_left(spaces, size)
        if at < len(spaces):
            space = spaces[at]
            chosen = room[space].pop()
            if not room[space]:
                del room[space], spaces[at]
        else:
            chosen, space = len(opened), choose_length(size, remaining, lengths)
            opened.append(space)
            used.append(0)
        bins[i], starts[i] = chosen, used[chosen]
        used[chosen] += size
        remaining -= size
        if space > size:
            if space - size not in room:
                room[space - size] = []
                insort(spaces, space - size)
            room[space - size].append(chosen)
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return bins, starts, final[bins]


def pack(documents: DataFrame, tokens: Column, key: str = "doc_id", lengths: Sequence[int] = LENGTHS,
         pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Places every token of every document in exactly one sequence.

    A document longer than the longest permitted length is cut into pieces of
    that length and a rest.  Pieces are dealt by hash into groups of bounded
    size, each packed in one task.  ``first_token`` is the piece's place in its
    document, ``sequence_start`` its place in the sequence.  A document without
    tokens keeps one row with no sequence.
    """
    longest = max(lengths)
    counted = documents.select(F.col(key).alias("_key"), F.coalesce(tokens, F.lit(0)).cast("long").alias("_n"))
    pieces = (counted.withColumn("piece", F.explode(F.sequence(
                  F.lit(0), F.greatest(F.floor((F.col("_n") - 1) / longest), F.lit(0)).cast("int"))))
              .withColumn("first_token", F.col("piece").cast("long") * longest)
              .withColumn("n_tokens", F.least(F.col("_n") - F.col("first_token"), F.lit(longest)).cast("int"))
              .drop("_n").checkpoint())
    groups = max(1, -(-pieces.count() // pieces_per_group))
    kind = documents.schema[key].dataType.simpleString()

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_key", "piece"]).reset_index(drop=True)
        bins, starts, final = best_fit(group["n_tokens"].to_numpy(), lengths)
        return group.assign(sequence_id=group["_group"].astype("int64") * (1 << 32) + bins, sequence_length=final,
                            sequence_start=starts).drop(columns="_group")

    columns = "_key {0}, piece int, first_token long, n_tokens int".format(kind)
    packed = (pieces.filter("n_tokens > 0").withColumn("_group", F.pmod(F.xxhash64("_key", "piece"), F.lit(groups)))
              .groupBy("_group").applyInPandas(fit, f"{columns}, sequence_id long, sequence_length int, sequence_start int"))
    return packed.unionByName(pieces.filter("n_tokens = 0"), allowMissingColumns=True).withColumnRenamed("_key", key)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Documents packed by their number of words."""
    return pack(documents, F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+")))


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    return pack_documents(table(spark, root, "documents"))
