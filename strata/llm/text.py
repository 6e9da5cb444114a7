"""Shared text handling: native word columns and vectorised hashing of Arrow string batches.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; only A-Z are lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root, scratch_dir, ship_package
from strata.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE = r"[ \t\n\x0B\f\r]+"

# Bytes of one Arrow batch sent to a Python worker; very long texts then travel nearly alone.
BATCH_BYTES = 8 << 20
# Bytes hashed at a time, which bounds the temporary arrays.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15


def prepare(spark: SparkSession) -> None:
    """Session settings that operators with Python tasks need."""
    checkpoint_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ship_package(spark)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def words(text: Column) -> Column:
    """Lower-cased words of a text as an array; NULL and blank texts give an empty array."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.filter(F.split(lowered, WHITE), lambda w: w != "")


def text_key() -> Column:
    """Id and text hash of a document in one string, for verdicts on texts; never NULL, also without an id."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))


def crc_remainder(doc_id: Column, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text, for fixed train and held-out splits."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(divisor)


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of an Arrow string column; NULL rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(bounds) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES):
    """Consecutive row ranges of about ``limit`` bytes each; a longer row forms its own range."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(rows, max(end, start + 1))
        yield start, end
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    white = np.zeros(256, dtype=bool)
    white[[32, 9, 10, 11, 12, 13]] = True
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))[lower]
    codes[white] = 0
    return white, codes


IS_WHITE, _CODES = _byte_tables()
_POWERS: dict[str, np.ndarray] = {}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64, grown on demand."""
    if len(_POWERS.get("up", ())) < length:
        size = max(length, CHUNK_BYTES)
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word in a run of rows, and the first word's index of each row (plus the end)."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~IS_WHITE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[-1]]
    begins[row_starts] = inside[row_starts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), bounds
    up, down = _powers(len(data))
    sums = np.add.reduceat(_CODES[data] * up[:len(data)], starts)
    return mix(sums * down[starts]), bounds


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words per row, with row bounds; a shorter row gives one for its whole sequence."""
    counts = np.diff(bounds)
    made = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    rows = np.repeat(np.arange(len(counts)), made)
    first = bounds[:-1][rows] + (np.arange(out_bounds[-1]) - out_bounds[:-1][rows])
    length = np.minimum(counts[rows], n)
    total = mix(length.astype(np.uint64))
    for k in range(n):
        at = np.minimum(first + k, max(len(hashes) - 1, 0))
        part = mix(hashes[at] + np.uint64((k + 1) * 0x632BE59BD9B4E019 % (1 << 64))) if len(hashes) else total
        total = np.where(k < length, total * np.uint64(_MULTIPLIER) + part, total)
    return mix(total), out_bounds


# Rows of a few numbers each that may be broadcast; larger sides are joined by a shuffle.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame, name: str, files: int | None = None) -> DataFrame:
    """Writes an intermediate table to the shared folder, in at most ``files`` files, and reads it back.

    Loops use this instead of checkpoints, whose plans remember conditions and grow with every round.
    """
    path = scratch_dir(df.sparkSession, name)
    (df.coalesce(files) if files else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a materialised side of a join for broadcast if it has at most ``limit`` rows."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


# Bits of a bitmap for each key in it, and at most in all (32 MB).
KEY_BITS = 16
MOST_BITS = 1 << 28


def likely_wanted(rows: DataFrame, wanted: DataFrame, key: str, count: int) -> DataFrame:
    """All rows whose key is among the ``count`` keys of ``wanted`` and a few others, by a broadcast bitmap of hashed keys."""
    place = F.pmod(F.xxhash64(key), F.lit(min(KEY_BITS * count, MOST_BITS)))
    bucket, bit = F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place)
    marks = wanted.groupBy(bucket).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("_bucket", bucket).join(F.broadcast(marks), "_bucket").filter(
        F.getbit(byte, (bit % 8).cast("int")) == 1).drop("_bucket", "_marks")


def join_wanted(rows: DataFrame, wanted: DataFrame, key: str, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Inner join of large rows with a materialised list of those wanted, without a shuffle of all rows."""
    count = wanted.count()
    if count <= limit:
        return rows.join(F.broadcast(wanted), key)
    return likely_wanted(rows, wanted, key, count).join(wanted, key)


def shingles(text: Column, n: int) -> Column:
    """Hashes of every n consecutive words of a text as an array, repeats included; fewer than n words give none."""
    def of(tokens: Column) -> Column:
        last = F.greatest(F.size(tokens) - n, F.lit(-1))
        return F.when(last >= 0, F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(n)]))
        ).otherwise(F.array().cast("array<bigint>"))
    # The one-element array makes Spark split the text once instead of once per use.
    return F.flatten(F.transform(F.array(words(text)), of))
