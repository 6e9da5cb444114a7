"""Language-model scores by context-tree weighting over bytes.

Every next byte is eight binary decisions.  Each decision has Krichevsky-Trofimov
estimates in the contexts of the last 0 to ``depth`` bytes.  A context's weight is
its own block probability against the product of its extensions', so the
corpus decides for every context how deep to look; a context never seen in training leaves
the decision to the next shorter one.

The model is a table of byte sequences with their counts, which grows with the
corpus and never sits in one place.  Documents are dealt into blocks of bounded
size.  A block's distinct sequences are counted, scored where their contexts are,
and come back to their block, which then adds up its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import CHUNK_BYTES, crc_remainder, row_chunks, string_buffers, table, word_hashes
from strata.session import scratch_dir

DEPTH = 5
BLOCK_BYTES = 24 << 20
# Contexts of this length and more are weighed in the tasks; shorter ones are at most 65,536 and are weighed in the driver.
LOCAL_DEPTH = 2

Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5."""
    shift = np.zeros_like(x)
    for i in range(6):
        shift += np.log(x + i)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shift


# Logarithms of gamma(n + 0.5) and gamma(n + 1) for the counts that nearly all contexts have.
HALF_GAMMAS, WHOLE_GAMMAS = (log_gamma(np.arange(1 << 14) + shift) for shift in (0.5, 1.0))


def log_gammas(counts: np.ndarray, known: np.ndarray, shift: float) -> np.ndarray:
    """log_gamma(counts + shift), read from ``known`` where that holds it."""
    result = known[np.minimum(counts, len(known) - 1)]
    large = np.flatnonzero(counts >= len(known))
    result[large] = log_gamma(counts[large] + shift)
    return result


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a binary sequence with these counts."""
    return (log_gammas(zeros, HALF_GAMMAS, 0.5) + log_gammas(ones, HALF_GAMMAS, 0.5)
            - log_gammas(zeros + ones, WHOLE_GAMMAS, 1.0) - np.log(np.pi))


def nodes_of(keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """First key of every node of decision k, and each sorted key's node."""
    nodes = keys >> np.uint64(8 - k)
    opens = np.ones(len(keys), dtype=bool)
    opens[1:] = nodes[1:] != nodes[:-1]
    return np.flatnonzero(opens), np.cumsum(opens) - 1


def weigh_level(keys: np.ndarray, counts: np.ndarray, below: list | None, shorter: np.ndarray, up: np.ndarray
                ) -> tuple[Level, list]:
    """One depth of the tree for sorted keys (context bytes, then the next byte).

    ``below`` has, per decision, the summed log weight of the extensions of every
    node of this depth; it is None at the deepest level.  ``up`` is the place of
    every key in ``shorter``, the keys of the next shorter contexts.  Returns keys
    with stopping weight, estimate and whether the node was seen, each per
    decision and key, and the sums for the next shorter contexts.
    """
    stop, estimate, seen = (np.empty((8, len(keys))) for _ in range(3))
    above = []
    for k in range(8):
        first, of = nodes_of(keys, k)
        bit = ((keys >> np.uint64(7 - k)) & np.uint64(1)).astype(np.int64)
        total, ones = np.add.reduceat(counts, first), np.add.reduceat(counts * bit, first)
        own = block_probability(total - ones, ones)
        if below is None:
            whole, halt = own, np.ones(len(first))
        else:
            whole = np.logaddexp(own, below[k]) - np.log(2)
            halt = np.exp(own - np.log(2) - whole)
        _, parents = nodes_of(shorter, k)
        above.append(np.bincount(parents[up[first]], whole))
        stop[k], seen[k] = halt[of], (total > 0)[of]
        estimate[k] = (np.where(bit > 0, ones[of], (total - ones)[of]) + 0.5) / (total[of] + 1)
    return (keys, stop, estimate, seen), above


def weigh_contexts(keys: np.ndarray, counts: np.ndarray, deepest: int, shallowest: int, below: list | None = None
                   ) -> tuple[list[Level], list, tuple[np.ndarray, np.ndarray]]:
    """Levels from the deepest to the shallowest depth, and the sums, keys and counts of the contexts above them."""
    levels = []
    keys, counts = add_counts([(keys, counts)])
    for depth in range(deepest, shallowest - 1, -1):
        shorter, up = np.unique(keys & np.uint64((1 << 8 * max(depth, 1)) - 1), return_inverse=True)
        level, below = weigh_level(keys, counts, below, shorter, up)
        levels.append(level)
        keys, counts = shorter, np.bincount(up, counts).astype(np.int64)
    return levels, below, (keys, counts)


def mix_levels(keys: np.ndarray, levels: list[Level], deepest: int) -> np.ndarray:
    """log10 probability of each key's last byte after the bytes before it, mixed over all levels."""
    mixed = known = None
    for depth, (own, stop, estimate, seen) in zip(range(deepest, -1, -1), levels):
        at = np.searchsorted(own, keys & np.uint64((1 << 8 * (depth + 1)) - 1))
        here = estimate[:, at]
        mixed = here if mixed is None else np.where(known > 0, stop[:, at] * here + (1 - stop[:, at]) * mixed, here)
        known = seen[:, at]
    return np.log10(mixed.prod(axis=0))


def normalised(column: pa.Array, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, bytes, row offsets).

    A text becomes its lower-cased words, each with a blank after it, then a line
    end; ``depth`` line ends before it are its first context.
    """
    first = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        data, offsets = string_buffers(part)
        for start, end in row_chunks(offsets):
            raw = data[offsets[start]:offsets[end]].tobytes()
            base = offsets[start]
            rows = []
            for i in range(start, end):
                words = raw[offsets[i] - base:offsets[i + 1] - base].lower().split()
                rows.append(b"\n" * depth + b" ".join(words) + (b" \n" if words else b"\n"))
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
            yield first + start, np.frombuffer(b"".join(rows), np.uint8), bounds
        first += len(part)


def sequences(data: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each byte with the ``depth`` bytes before it as one integer, in slices of bounded size: (first byte's place, values)."""
    for start in range(depth, len(data), CHUNK_BYTES):
        end = min(len(data), start + CHUNK_BYTES)
        values = np.zeros(end - start, dtype=np.uint64)
        for back in range(depth, -1, -1):
            values = (values << np.uint64(8)) | data[start - back:end - back]
        yield start, values


def add_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sums the counts of equal keys."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first).astype(np.int64) if len(first) else counts.astype(np.int64)


def collect_counts(parts: list[tuple[np.ndarray, np.ndarray]], values: np.ndarray, weight: int) -> None:
    """Adds the distinct values to ``parts``, whose last entries are summed up as soon as they are of similar size."""
    keys, counts = np.unique(values, return_counts=True)
    parts.append((keys, counts * weight))
    while len(parts) > 1 and len(parts[-2][0]) < 2 * len(parts[-1][0]):
        parts[-2:] = [add_counts(parts[-2:])]


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in sorted keys; looking them up in order reads ``keys`` once from start to end."""
    order = np.argsort(wanted)
    places = np.empty(len(wanted), np.int64)
    places[order] = np.searchsorted(keys, wanted[order])
    return places


def first_bytes(offsets: np.ndarray, depth: int) -> np.ndarray:
    """Places of the context bytes in front of every row, which are not part of its text."""
    return (offsets[:-1, None] + np.arange(depth)).reshape(-1)


def count_block(group: pa.Table, depth: int) -> pa.Table:
    """Distinct words and byte sequences of a block, with their counts in its training rows."""
    found: dict[bool, list] = {True: [], False: []}
    tokens = 0
    for train in (True, False):
        rows = group.filter(group["_train"] if train else pc.invert(group["_train"]))
        for _, data, offsets in normalised(rows["text"], depth):
            tokens += (len(offsets) - 1) * train
            unused = np.zeros(len(data), dtype=bool)
            unused[first_bytes(offsets, depth)] = True
            collect_counts(found[True], word_hashes(data, offsets)[0], train)
            for start, values in sequences(data, depth):
                collect_counts(found[False], values[~unused[start:start + len(values)]], train)
    columns = []
    for is_word, parts in found.items():
        keys, counts = add_counts(parts)
        columns.append(pa.table({"is_word": np.full(len(keys), is_word), "key": keys.astype(np.int64), "n": counts}))
    ends = pa.table({"is_word": pa.array([None], pa.bool_()), "key": pa.array([0], pa.int64()), "n": pa.array([tokens], pa.int64())})
    result = pa.concat_tables([*columns, ends])
    return result.add_column(0, "_block", pa.array(np.full(len(result), group["_block"][0].as_py()), pa.int64()))


def weigh_sequences(counts: DataFrame, depth: int) -> DataFrame:
    """log10 probability (key, value) of the last byte of every sequence, from counts (key, n) of all sequences.

    Contexts that end in the same two bytes are weighed together.  Of the shorter
    contexts there are few, so their sums are completed in the driver.
    """
    groups = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ending = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    dealt = counts.withColumn("_group", F.pmod(F.xxhash64(ending), F.lit(groups)))

    def sum_up(group: pa.Table) -> pa.Table:
        keys, n = group["key"].to_numpy().astype(np.uint64), group["n"].to_numpy()
        _, sums, (pairs, totals) = weigh_contexts(keys, n, depth, LOCAL_DEPTH)
        parts = [(k, pairs[nodes_of(pairs, k)[0]] >> np.uint64(8 - k), sums[k]) for k in range(8)] + [(8, pairs, totals)]
        return pa.table({"decision": np.concatenate([np.full(len(i), k) for k, i, _ in parts]).astype(np.int32),
                         "node": np.concatenate([i for _, i, _ in parts]).astype(np.int64),
                         "value": np.concatenate([v for _, _, v in parts]).astype(np.float64)})

    rows = (dealt.groupBy("_group").applyInArrow(sum_up, "decision int, node long, value double")
            .groupBy("decision", "node").agg(F.sum("value").alias("value")).orderBy("decision", "node").toPandas())
    sums = [rows[rows["decision"] == k]["value"].to_numpy(np.float64) for k in range(9)]
    pairs = rows[rows["decision"] == 8]["node"].to_numpy(np.uint64)
    short = weigh_contexts(pairs, sums[8].astype(np.int64), LOCAL_DEPTH - 1, 0, sums[:8])[0] if len(rows) else []

    def score(group: pa.Table) -> pa.Table:
        keys, n = add_counts([(group["key"].to_numpy().astype(np.uint64), group["n"].to_numpy())])
        levels, _, _ = weigh_contexts(keys, n, depth, LOCAL_DEPTH)
        return pa.table({"key": keys.astype(np.int64), "value": mix_levels(keys, levels + short, depth)})

    return dealt.groupBy("_group").applyInArrow(score, "key long, value double")


def score_block(group: pa.Table, known: pa.Table, depth: int) -> pa.Table:
    """Adds up the word and byte scores of a block's documents from what the corpus tells of its words and sequences."""
    lookup = []
    for is_word in (True, False):
        rows = known.filter(known["is_word"] if is_word else pc.invert(known["is_word"]))
        keys, values = rows["key"].to_numpy().astype(np.uint64), rows["value"].to_numpy()
        order = np.argsort(keys)
        lookup.append((keys[order], values[order]))
    (words, counts), (contexts, scores) = lookup
    out = np.zeros((5, len(group)))
    for first, data, offsets in normalised(group["text"], depth):
        rows = slice(first, first + len(offsets) - 1)
        hashes, bounds = word_hashes(data, offsets)
        count = np.zeros(len(hashes) + 1)
        if len(words):
            at = np.minimum(find(words, hashes), len(words) - 1)
            count[:-1] = np.where(words[at] == hashes, counts[at], 0)
        has = np.diff(bounds) > 0
        for column, values in ((1, count > 0), (2, np.log10(count + 1))):
            total = np.add.reduceat(values.astype(np.float64), np.minimum(bounds[:-1], len(hashes)))
            out[column, rows] = np.where(has, total, 0)
        out[0, rows] = np.diff(bounds)
        value = np.zeros(len(data))
        for start, keys in sequences(data, depth):
            value[start:start + len(keys)] = scores[find(contexts, keys) % len(contexts)]
        value[first_bytes(offsets, depth)] = 0
        out[3, rows] = np.add.reduceat(value, offsets[:-1])
        out[4, rows] = np.diff(offsets) - depth
    return pa.table({"_key": group["_key"], "_train": group["_train"], "words": out[0].astype(np.int64),
                     "known": out[1].astype(np.int64), "log_counts": out[2], "score": out[3], "bytes": out[4].astype(np.int64)})


def score_texts(documents: DataFrame, train: Column, key: str = "doc_id", depth: int = DEPTH,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores all texts by a context-tree model of the rows where ``train`` holds, beside a word-frequency baseline.

    ``score`` is the log10 probability of the normalised text (lower-cased
    words and an end), ``bits_per_byte`` its code length.  ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over words and the end.  A NULL text is an empty one.
    """
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    blocks = total // block_bytes + 1
    kind = documents.schema[key].dataType.simpleString()
    dealt = documents.select(F.col(key).alias("_key"), "text", F.coalesce(train, F.lit(False)).alias("_train"),
                             F.pmod(F.xxhash64(key, F.length("text")), F.lit(blocks)).alias("_block"))
    path = scratch_dir(spark, "sequences")
    dealt.groupBy("_block").applyInArrow(
        lambda group: count_block(group, depth), "_block long, is_word boolean, key long, n long").write.parquet(path)
    found = spark.read.parquet(path)
    corpus = found.filter("is_word").groupBy("key").agg(F.sum("n").cast("double").alias("value")).filter("value > 0")
    sequence_counts = found.filter("not is_word").groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    ends = found.filter("is_word is null").agg(F.sum("n")).first()[0] or 0
    seen, distinct = corpus.agg(F.coalesce(F.sum("value"), F.lit(0.0)).cast("long"), F.count(F.lit(1))).first()
    tokens, vocabulary = seen + ends, distinct + (ends > 0)
    told = [found.filter(F.col("is_word") == is_word).select("_block", "is_word", "key").join(values, "key")
            for is_word, values in ((True, corpus), (False, weigh_sequences(sequence_counts, depth)))]
    scored = dealt.groupBy("_block").cogroup(told[0].unionByName(told[1]).groupBy("_block")).applyInArrow(
        lambda group, known: score_block(group, known, depth),
        f"_key {kind}, _train boolean, words long, known long, log_counts double, score double, bytes long")
    size = F.log10(F.lit(float(tokens + vocabulary + 1)))
    return scored.select(
        F.col("_key").alias(key), (F.col("words") + 1).alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.log10(F.lit(ends + 1.0)) - (F.col("words") + 1) * size).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"))


def score_documents(documents: DataFrame) -> DataFrame:
    """Scores of all documents, learned from those whose id has a CRC remainder other than 2 by 7."""
    held_out = crc_remainder(F.col("doc_id"), 7) == 2
    return score_texts(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def run_score_language_model(spark: SparkSession, root: str) -> DataFrame:
    return score_documents(table(spark, root, "documents"))
