"""Audit of a corpus's sources: which of them differ in their choice of words, and by which words.

Terms are counted by sorting pointers.  Each Arrow batch of texts is one shard: a
pointer marks the start of every term in the batch's own buffer, and the pointers
are sorted by the terms they point at, eight bytes at a time, only those that are
still equal going on to the next eight.  A run of equal terms then gives its count
and, its pointers being in text order, the number of documents.  Spark adds up the
shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import row_chunks, stored, string_buffers, table

# Documents of a language that must hold a term for it to be compared.
LEAST_DOCUMENTS = 30
# Added to every count, so that absent terms have a share too.
SMOOTHING = 5
# Shares are whole numbers of this part of 1.
UNIT = 1_000_000_000
TERMS_SHOWN = 50

SLICE = 8


def _term_bytes() -> tuple[np.ndarray, np.ndarray]:
    """Bytes of terms (letters and everything beyond ASCII) and the lower case of A-Z."""
    inside = np.ones(256, dtype=bool)
    inside[:128] = False
    inside[ord("A"):ord("Z") + 1] = inside[ord("a"):ord("z") + 1] = True
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    return inside, lower


IN_TERM, LOWER = _term_bytes()


def term_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and row of every term in a run of rows."""
    inside = IN_TERM[data]
    borders = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[borders] = inside[borders]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[borders - 1] = inside[borders - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1 - first, np.searchsorted(offsets, first, side="right") - 1


def equal_runs(data: np.ndarray, first: np.ndarray, length: np.ndarray, group: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pointers sorted by group and term, and where each run of equal ones begins; one part per term length in slices."""
    padded = np.concatenate([data, np.zeros(SLICE, np.uint8)])
    # A view of the eight bytes from every position on, as one number that sorts like the bytes.
    slices = np.ndarray(len(data) + 1, dtype=">u8", buffer=padded, strides=(1,))
    rest, run, depth = np.arange(len(first)), group.astype(np.int64), 0
    while len(rest):
        left = length[rest] - depth
        beyond = (8 * np.clip(SLICE - left, 0, SLICE - 1)).astype(np.uint64)
        key = slices[first[rest] + depth].astype(np.uint64) >> beyond << beyond
        # Terms that end here can only equal each other; they sort apart from longer ones.
        ended = left <= SLICE
        order = np.lexsort((key, run * 2 + ended))
        rest, run, key, ended = rest[order], run[order], key[order], ended[order]
        begins = np.ones(len(rest), dtype=bool)
        begins[1:] = (run[1:] != run[:-1]) | (key[1:] != key[:-1]) | (ended[1:] != ended[:-1])
        yield rest[ended], np.flatnonzero(begins[ended])
        rest, run, depth = rest[~ended], np.cumsum(begins)[~ended], depth + SLICE


def term_strings(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> pa.Array:
    """The terms at the given pointers as an Arrow string column."""
    ends = np.cumsum(length)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - length), length)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[at].tobytes())]
                                 ).cast(pa.string())


def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term of each language and source, shard by shard."""
    for batch in batches:
        langs, sources = (batch.column(c).dictionary_encode() for c in (1, 2))
        groups = langs.indices.to_numpy().astype(np.int64) * max(1, len(sources.dictionary)) + sources.indices.to_numpy()
        everything, bounds = string_buffers(batch.column(0))
        for low, high in row_chunks(bounds, limit=8 << 20):
            data = LOWER[everything[bounds[low]:bounds[high]]]
            first, length, row = term_pointers(data, bounds[low:high + 1] - bounds[low])
            for pointers, begins in equal_runs(data, first, length, groups[low:high][row]):
                if not len(begins):
                    continue
                rows, heads = row[pointers], pointers[begins]
                new_row = np.ones(len(rows), dtype=np.int64)
                new_row[1:] = rows[1:] != rows[:-1]
                new_row[begins] = 1
                of = row[heads] + low
                yield pa.RecordBatch.from_arrays(
                    [pc.take(langs.dictionary, langs.indices.take(pa.array(of))), pc.take(sources.dictionary, sources.indices.take(pa.array(of))),
                     term_strings(data, first[heads], length[heads]), pa.array(np.diff(np.append(begins, len(rows)))),
                     pa.array(np.add.reduceat(new_row, begins))], ["lang", "source", "term", "n", "docs"])


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term per language and source; NULL columns count as empty text."""
    empty = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    shards = empty.mapInArrow(count_shard, "lang string, source string, term string, n long, docs long")
    return shards.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole units, at least 1; computed in decimals, so it is exact at any size."""
    def whole(c: Column) -> Column:
        return c.cast("decimal(20,0)")

    above = F.lit(UNIT).cast("decimal(10,0)") * (whole(count) + F.lit(SMOOTHING))
    return F.lit(1) + F.call_function("div", above, whole(total) + whole(terms) * F.lit(SMOOTHING))


def pair_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, the summed differences between all its sources over the terms of a batch; a row holds one term's shares."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        codes = langs.indices.to_numpy()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = pa.array(np.flatnonzero(codes == code))
            shares = batch.column(1).take(rows).flatten().to_numpy().reshape(len(rows), -1)
            size = shares.shape[1]
            sums = np.stack([np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(size)])
            one, two = np.divmod(np.arange(size * size), size)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * size * size, pa.string()), pa.array(one.astype(np.int32)),
                                              pa.array(two.astype(np.int32)), pa.array(sums.ravel())], ["lang", "one", "two", "value"])


def audit_sources(documents: DataFrame, least: int = LEAST_DOCUMENTS, shown: int = TERMS_SHOWN) -> DataFrame:
    """How far each source of a language is from the others, and the terms it uses more than the language does.

    Part ``pair`` ranks the other sources by the summed difference of all term
    shares; part ``term`` ranks the terms with the largest surplus over the whole
    language, ``shown`` at most.  Ties go to the smaller name.  Texts without terms
    still give their source a row per other source; repeated rows count each time;
    an empty table gives no rows, and further columns are ignored.
    """
    counts = stored(count_terms(documents), "source-terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least)
    kept = stored(kept.select("lang", "term", "lang_n"), "kept-terms")
    in_groups = counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n")
    totals = in_groups.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    names = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = stored(names.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")]), "source-totals")

    surplus = in_groups.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (share(F.col("n"), F.col("total"), F.col("terms")) - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value"))

    # Per language all its sources in a fixed order; as many as the result has rows per source.
    listed = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.first("terms").alias("terms"))
    of_term = in_groups.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
    shares = of_term.join(listed, "lang").select("lang", F.transform("sources", lambda s: share(
        F.coalesce(F.try_element_at("by_source", s["source"]), F.lit(0)), s["total"], F.col("terms"))).alias("shares"))
    sums = shares.mapInArrow(pair_distances, "lang string, one int, two int, value long").groupBy("lang", "one", "two").agg(F.sum("value").alias("value"))
    placed = listed.select("lang", F.posexplode("sources.source").alias("one", "source"))
    others = placed.select("lang", F.col("one").alias("two"), F.col("source").alias("item"))
    pairs = (placed.join(others, "lang").filter(F.col("one") != F.col("two")).join(sums, ["lang", "one", "two"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = surplus.filter(F.col("value") > 0).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= shown)
    return ranked.unionByName(pairs.withColumn("rank", F.row_number().over(order)))


def run_audit_sources(spark: SparkSession, root: str) -> DataFrame:
    return audit_sources(table(spark, root, "documents"))
