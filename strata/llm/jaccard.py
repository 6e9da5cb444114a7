"""Near-duplicate classes by an exact Jaccard join on word n-grams with adaptive multi-match prefixes.

Equal sets are merged first.  The shingles of a set are ordered from rare to
frequent.  Two similar sets then share at least one shingle among the first few of
each, and at least m if every prefix is m - 1 longer.  Each document chooses the m that
makes its estimated number of candidates cheapest, and a pair is a candidate only if it
shares as many prefix shingles as the less demanding side asks for.  Every candidate
is verified on the full sets.

Classes need links, not all pairs: in each round every set meets the one pivot it shares
most with, and sets that already are in one class never meet again.  What is left
between different classes is compared in full: pair by pair where shingles lead to few
candidates, and in blocks of sets, which a task compares all at once, where they lead to many.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from strata.llm.text import join_wanted, row_chunks, shingle_hashes, small_side, stored, string_buffers, table, word_hashes

WORDS = 4
PERCENT = 85
# Counters of the frequency sketch; its size does not depend on the input.
SKETCH_BITS = 20
SKETCH_SLICES = 32
MOST_MATCHES = 16
# Work of verifying one candidate, in prefix shingles read.
VERIFY_COST = 50
# A prefix shingle in more sets than this has its sets compared in blocks, where that costs less than pairs.
PAIRED_SETS = 128
# Shingles of all sets in one block, about.
BLOCK_SHINGLES = 250_000
# Shingles compared at a time.
BLOCK_COLUMNS = 2048
# Rows of a few numbers each that one task writes to one file, about.
FILE_ROWS = 100_000
# Other documents expected to hold a shingle that the sketch does not show as frequent.
CHANCE_REPEATS = 0.2


def distinct_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text."""
    data, offsets = string_buffers(column)
    for start, end in row_chunks(offsets):
        base = offsets[start]
        hashes, bounds = shingle_hashes(*word_hashes(data[base:offsets[end]], offsets[start:end + 1] - base), n)
        for i in range(end - start):
            yield start + i, np.unique(hashes[bounds[i]:bounds[i + 1]])


def set_identity(hashes: np.ndarray) -> int:
    """One 64-bit hash for a whole set."""
    mixed = np.bitwise_xor.reduce(hashes * np.uint64(0xD6E8FEB86659FD93) ^ (hashes >> np.uint64(29)))
    return int((mixed ^ hashes.sum()).astype(np.int64))


def describe_sets(documents: DataFrame, key: str, n: int) -> tuple[DataFrame, np.ndarray]:
    """Size and identity of every document's set, and a sketch of how many documents hold each shingle."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        names = ["_doc", "n_shingles", "_set", "_slice", "_counts"]
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            sizes, sets, held = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), []
            for row, hashes in distinct_sets(batch.column(1), n):
                if len(hashes):
                    sizes[row], sets[row] = len(hashes), set_identity(hashes)
                    held.append(hashes >> np.uint64(64 - SKETCH_BITS))
            if held:
                counters += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(counters))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(sets, mask=sizes == 0), pa.nulls(len(batch), pa.int32()),
                 pa.nulls(len(batch), pa.binary())], names)
        if counters.any():
            parts = counters.astype(np.int32).reshape(SKETCH_SLICES, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(parts), kind), pa.nulls(len(parts), pa.int64()), pa.nulls(len(parts), pa.int64()),
                 pa.array(range(len(parts)), pa.int32()), pa.array([zlib.compress(p.tobytes(), 1) for p in parts])], names)

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(c), np.int32).astype(np.int64) for c in group["_counts"])
        return pd.DataFrame({"_slice": group["_slice"].iloc[:1], "_counts": [total.tobytes()]})

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(key, "text").mapInArrow(
        describe, f"_doc {kind}, n_shingles long, _set long, _slice int, _counts binary").checkpoint()
    slices = (rows.filter("_slice is not null").select("_slice", "_counts").groupBy("_slice")
              .applyInPandas(add, "_slice int, _counts binary").collect())
    counters = np.zeros((SKETCH_SLICES, (1 << SKETCH_BITS) // SKETCH_SLICES), dtype=np.int64)
    for part, counts in slices:
        counters[part] = np.frombuffer(counts, np.int64)
    return rows.filter("_slice is null").select("_doc", "n_shingles", "_set"), counters.reshape(-1)


def choose_prefix(hashes: np.ndarray, counters: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set and the matches it asks for, by the least estimated cost.

    A load well above what chance gives to a counter shows a frequent shingle;
    the excess estimates its frequency and orders the shingles, by powers of two.
    """
    size = len(hashes)
    load = counters[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
    excess = (load - usual) / (4 * np.sqrt(usual) + 2)
    level = np.ceil(np.log2(np.maximum(excess, 1))).astype(np.int64)
    repeats = np.where(level > 0, load - usual, CHANCE_REPEATS)
    if level.any():
        order = np.argsort(level, kind="stable")
        hashes, repeats = hashes[order], repeats[order]
    shortest = size - -(-percent * size // 100) + 1
    lengths = np.arange(shortest, min(size, shortest + MOST_MATCHES - 1) + 1)
    met = np.cumsum(repeats)[lengths - 1]
    matches = int(np.argmin(met + lengths + VERIFY_COST * met / np.arange(1, len(lengths) + 1))) + 1
    return hashes[:shortest + matches - 1], matches


def prefixes(documents: DataFrame, counters: np.ndarray, n: int, percent: int) -> DataFrame:
    """Prefix shingles of every set: _token, _set, _size, _matches."""
    usual = float(np.median(counters))
    small = np.minimum(counters, np.iinfo(np.int32).max).astype(np.int32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in batches:
            tokens, about = [], []
            for _, hashes in distinct_sets(batch.column(0), n):
                if len(hashes) and (identity := set_identity(hashes)) not in done:
                    done.add(identity)
                    prefix, matches = choose_prefix(hashes, small, usual, percent)
                    tokens.append(prefix)
                    about.append((identity, len(hashes), matches))
            if tokens:
                repeat = [len(t) for t in tokens]
                columns = [np.repeat(np.array(c, dtype=kind), repeat)
                           for c, kind in zip(zip(*about), (np.int64, np.int32, np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).astype(np.int64)), *map(pa.array, columns)],
                    ["_token", "_set", "_size", "_matches"])

    return documents.select("text").mapInArrow(cut, "_token long, _set long, _size int, _matches int")


def shared_prefixes(documents: DataFrame, counters: np.ndarray, n: int, percent: int) -> DataFrame:
    """Sets with those prefix shingles (_tokens) that occur in the prefixes of at least two different sets.

    Most prefix shingles occur once, so they are the bulk of the join and are shuffled one time only.
    """
    same = Window.partitionBy("_token")
    rows = prefixes(documents, counters, n, percent).withColumns({"_a": F.min("_set").over(same), "_b": F.max("_set").over(same)})
    return stored(rows.filter("_a <> _b").groupBy("_set", "_size", "_matches").agg(
        F.collect_set("_token").alias("_tokens")), "shared-prefixes")


def sets_of(documents: DataFrame, wanted: DataFrame, key: str, n: int) -> DataFrame:
    """``wanted`` (_doc and more) with the full sets of its documents (_hashes as sorted 64-bit integers) instead of _doc."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [hashes.tobytes() for _, hashes in distinct_sets(batch.column(0), n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(packed, pa.binary())], [*batch.schema.names[1:], "_hashes"])

    rows = join_wanted(documents.select(F.col(key).alias("_doc"), "text"), wanted, "_doc").select("text", *wanted.drop("_doc").columns)
    return rows.mapInArrow(collect, StructType([*rows.schema[1:], StructField("_hashes", BinaryType())]))


def similar(pairs: DataFrame, fetch: Callable[[DataFrame], DataFrame], percent: int, files: int | None = None) -> DataFrame:
    """The pairs (_a, _b) of sets whose intersection is at least ``percent`` hundredths of their union.

    ``fetch`` adds the full sets to a list of sets.  Sets are large, so each goes
    straight from its text to where its partners (_to) are.
    """
    pairs = stored(pairs, "pairs", files)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = np.zeros(len(batch), dtype=bool)
            for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(one, two, assume_unique=True))
                passed[i] = 100 * common >= percent * (len(one) + len(two) - common)
            yield batch.select([0, 1]).filter(pa.array(passed))

    one = fetch(pairs.groupBy(F.col("_a").alias("_set")).agg(F.collect_list("_b").alias("_to"))).select(
        F.col("_set").alias("_a"), F.explode("_to").alias("_b"), F.col("_hashes").alias("_first"))
    two = fetch(pairs.select(F.col("_b").alias("_set")).distinct()).select(F.col("_set").alias("_b"), F.col("_hashes").alias("_second"))
    return one.join(two, "_b").select("_a", "_b", "_first", "_second").mapInArrow(verify, "_a long, _b long")


def classes_of(links: DataFrame, files: int | None = None) -> DataFrame:
    """Class (smallest set) of every linked set, as _set and _class.

    Each round gives every set the smallest class among its neighbours and itself, then that class's own class,
    so chains shrink by half or more.  Tables are stored each round, so Spark knows their sizes and shuffles only large ones.
    """
    ends = F.array(*[F.struct(F.col(a).alias("_set"), F.col(b).alias("_near")) for a in ("_a", "_b") for b in ("_a", "_b")])
    edges = stored(links.select(F.inline(ends)).distinct(), "edges", files)
    near = edges.groupBy("_set").agg(F.min("_near").alias("_class"), F.col("_set").alias("_old"))
    while True:
        near = stored(near, "near-classes", files)
        if near.filter("_class <> _old").isEmpty():
            return near.select("_set", "_class")
        own = near.select(F.col("_set").alias("_class"), F.col("_class").alias("_next"))
        classes = stored(near.join(own, "_class").select(
            F.col("_set").alias("_near"), F.col("_next").alias("_class")), "classes", files)
        near = edges.join(classes, "_near").groupBy("_set").agg(
            F.min("_class").alias("_class"), F.max(F.when(F.col("_set") == F.col("_near"), F.col("_class"))).alias("_old"))


def fits(size: str, other: str, percent: int):
    """Whether two set sizes allow the wanted similarity."""
    return (F.col(size) * 100 >= F.col(other) * percent) & (F.col(other) * 100 >= F.col(size) * percent)


def open_sets(shared: DataFrame, classes: DataFrame | None, files: int | None = None) -> DataFrame:
    """Sets that may still be similar to one of another class, with the prefix shingles that lead there.

    A shingle within one class leads nowhere.  A partner that asks for m matches needs m
    shingles in prefixes that ask for m or fewer, so a set goes if it has too few for every m.
    Each entry of _open holds a shingle, the least matches asked for there, its sets (_all) and pairs between classes per set.
    """
    sets = shared.withColumn("_class", F.col("_set")) if classes is None else (
        shared.join(classes, "_set", "left").withColumn("_class", F.coalesce("_class", "_set")))
    rows = sets.select("_set", "_size", "_matches", "_class", F.explode("_tokens").alias("_token"))
    met = (rows.groupBy("_token", "_class").agg(F.count(F.lit(1)).alias("_n"), F.min("_matches").alias("_least"))
           .groupBy("_token").agg(F.sum("_n").alias("_all"), F.sum(F.col("_n") * F.col("_n")).alias("_within"),
                                  F.min("_least").alias("_least"))
           .select("_token", "_least", "_all",
                   ((F.col("_all") * F.col("_all") - F.col("_within")) / (2 * F.col("_all"))).alias("_pairs")))
    found = rows.join(met.filter("_pairs > 0"), "_token").groupBy("_set", "_size", "_matches", "_class").agg(
        F.sort_array(F.collect_list(F.struct("_least", "_token", "_all", "_pairs"))).alias("_open"),
        F.sum("_pairs").alias("_partners"))
    enough = F.exists(F.transform("_open", lambda x, i: F.least(x["_least"], "_matches") <= i + 1), lambda x: x)
    return stored(found.filter(enough), "open-sets", files)


def pivot_pairs(sets: DataFrame, percent: int, seed: int) -> DataFrame:
    """For every set the pivot it shares most prefix shingles with.

    Each shingle's pivot is the set with the most partners over all its shingles:
    the original of a group of edited copies, if it is there.  After the first round chance weighs in.
    """
    weight = F.lit(1.0) if seed == 0 else F.pmod(F.xxhash64("_set", F.lit(seed)), F.lit(1000)) / 2000 + 0.5
    rows = sets.select("_set", "_size", "_matches", "_class", (F.col("_partners") * weight).alias("_rank"),
                       F.explode("_open._token").alias("_token"))
    pivots = rows.groupBy("_token").agg(F.max(F.struct(
        "_rank", F.col("_set").alias("_b"), F.col("_size").alias("_size_b"),
        F.col("_matches").alias("_matches_b"), F.col("_class").alias("_class_b"))).alias("_p")).select("_token", "_p.*")
    return (rows.drop("_rank").join(pivots.drop("_rank"), "_token")
            .filter((F.col("_class") != F.col("_class_b")) & fits("_size", "_size_b", percent))
            .groupBy(F.col("_set").alias("_a"), "_b")
            .agg(F.count(F.lit(1)).alias("_n"), F.min(F.least("_matches", "_matches_b")).alias("_need")).filter("_n >= _need")
            .groupBy("_a").agg(F.max(F.struct("_n", "_b")).alias("_best")).select("_a", "_best._b"))


def open_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets of different classes that share as many prefix shingles as they need to."""
    one, two = (rows.select("_token", *[F.col(c).alias(c + side) for c in ("_set", "_size", "_matches", "_class")])
                for side in ("_a", "_b"))
    return (one.join(two, "_token").filter((F.col("_set_a") < F.col("_set_b")) & (F.col("_class_a") != F.col("_class_b"))
                                           & fits("_size_a", "_size_b", percent))
            .groupBy(F.col("_set_a").alias("_a"), F.col("_set_b").alias("_b"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min(F.least("_matches_a", "_matches_b")).alias("_need"))
            .filter("_n >= _need").select("_a", "_b"))


def common_shingles(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set of ``one`` has in common with each set of ``two``."""
    common = np.zeros((len(one), len(two)), dtype=np.float32)
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])) for sets in (one, two)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    places = []
    for values, rows in sides:
        at = np.searchsorted(shared, values)
        held = at < len(shared)
        held[held] = shared[at[held]] == values[held]
        order = np.argsort(at[held], kind="stable")
        places.append((at[held][order], rows[held][order]))
    for start in range(0, len(shared), BLOCK_COLUMNS):
        width = min(BLOCK_COLUMNS, len(shared) - start)
        tables = []
        for (at, rows), sets in zip(places, (one, two)):
            part = slice(*np.searchsorted(at, [start, start + width]))
            marks = np.zeros((len(sets), width), dtype=np.float32)
            marks[rows[part], at[part] - start] = 1
            tables.append(marks)
        common += tables[0] @ tables[1].T
    return common


def compare_blocks(group: pa.Table, percent: int) -> pa.Table:
    """Links between the sets of two blocks, or within one: each set with the first set that it is similar to, both ways."""
    first = pc.equal(group["_block"], group["_one"])
    one = group.filter(first)
    two = one if group["_one"][0] == group["_two"][0] else group.filter(pc.invert(first))
    names = [side["_set"].to_numpy() for side in (one, two)]
    links = []
    if len(one) and len(two):
        sets = [[np.frombuffer(x.as_buffer(), np.uint64) for x in side["_hashes"]] for side in (one, two)]
        sizes = [np.array([len(x) for x in side]) for side in sets]
        common = common_shingles(*sets).astype(np.int64)
        linked = 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)
        label = np.arange(len(two))
        while True:
            # The smallest label among all sets of two that a set of one is linked to, and back, until nothing changes.
            met = np.where(linked, label, len(two)).min(axis=1)
            new = np.minimum(label, np.where(linked, met[:, None], len(two)).min(axis=0))
            if (new == label).all():
                break
            label = new
        links = [(names[0][met < len(two)], names[1][met[met < len(two)]]), (names[1], names[1][label])]
    a, b = (np.concatenate([x[i] for x in links] or [np.zeros(0, np.int64)]) for i in (0, 1))
    return pa.table({"_a": a[a != b], "_b": b[a != b]})


def connected_groups(rows: DataFrame, files: int | None = None) -> DataFrame:
    """Group of every set (_set, _group) by the shingles in ``rows``, and whether pairs cost less there than blocks (_paired).

    Blocks send every set once for each block that it meets, pairs once for each
    candidate.  Wide groups held together by single passages have few candidates.
    """
    hubs = rows.groupBy("_token").agg(F.min("_set").alias("_b"))
    groups = classes_of(rows.join(hubs, "_token").select(F.col("_set").alias("_a"), "_b"), files).withColumnRenamed(
        "_class", "_group")
    candidates = rows.groupBy("_set", "_size").agg(F.sum(F.col("_pairs") / F.col("_matches")).alias("_met"))
    cost = candidates.join(groups, "_set").groupBy("_group").agg(
        F.sum("_met").alias("_met"), (F.count(F.lit(1)) * F.sum("_size") / (2 * BLOCK_SHINGLES)).alias("_sent"))
    cheaper = cost.select("_group", (F.col("_met") < F.col("_sent")).alias("_paired"))
    return stored(groups.join(cheaper, "_group"), "groups", files)


def links_in_blocks(rows: DataFrame, fetch: Callable[[DataFrame], DataFrame], percent: int, files: int | None = None) -> DataFrame:
    """Links between all sets of different classes that are in one ``_group``.

    A class that fills a block has blocks of its own, which are not compared with each other.
    """
    members = stored(rows.select("_set", "_size", F.col("_class").alias("_part"), "_group").distinct(), "members", files)
    whole = members.groupBy("_group", "_part").agg(F.sum("_size").alias("_total"))
    large = whole.filter(F.col("_total") > BLOCK_SHINGLES).select("_group", "_part", F.col("_part").alias("_own"))
    dealt = members.join(large, ["_group", "_part"], "left").withColumn("_own", F.coalesce("_own", F.lit(0)))
    blocks = dealt.groupBy("_group", "_own").agg(F.ceil(F.sum("_size") / BLOCK_SHINGLES).alias("_blocks"))
    placed = stored(dealt.join(blocks, ["_group", "_own"]).withColumn(
        "_block", F.xxhash64("_group", "_own", F.pmod(F.xxhash64("_set"), F.col("_blocks")))).select(
        "_set", "_group", "_own", "_block"), "placed", files)
    one, two = (placed.select("_group", F.col("_own").alias(f"_own{side}"), F.col("_block").alias(side)).distinct()
                for side in ("_one", "_two"))
    meetings = one.join(two, "_group").filter(
        (F.col("_one") <= F.col("_two")) & ((F.col("_own_one") != F.col("_own_two")) | (F.col("_own_one") == 0)))
    sides = meetings.select("_one", "_two", F.explode(F.array_distinct(F.array("_one", "_two"))).alias("_block"))
    sent = stored(placed.select("_set", "_block").join(sides, "_block"), "sent", files)
    sets = fetch(sent.select("_set").distinct())
    return sent.join(sets, "_set").groupBy("_one", "_two").applyInArrow(
        lambda group: compare_blocks(group, percent), "_a long, _b long")


def link_sets(shared: DataFrame, fetch: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame | None:
    """Classes of all sets that are linked through pairs of enough similarity; None without any shared shingle.

    Pivot rounds go on while each closes a tenth of the open pairs and more than a few pairs per shingle of a set
    are left.  Each round reads only the sets that the one before left open.
    """
    count = shared.agg(F.sum(F.size("_tokens"))).first()[0] or 0
    files = max(shared.sparkSession.sparkContext.defaultParallelism, count // FILE_ROWS)
    links, classes, before = None, None, float("inf")
    for seed in itertools.count():
        sets = open_sets(shared, classes, files)
        shared = sets.select("_set", "_size", "_matches", F.col("_open._token").alias("_tokens"))
        rows = sets.select("_set", "_size", "_matches", "_class", F.inline("_open"))
        pairs, count = rows.agg(F.sum("_pairs"), F.count(F.lit(1))).first()
        if not count:
            return classes
        if pairs <= 2 * count or pairs > 0.9 * before:
            break
        before = pairs
        found = similar(pivot_pairs(sets, percent, seed), fetch, percent, files)
        links = stored(found if links is None else links.unionByName(found), "links", files)
        if links.isEmpty():
            links = None
            break
        classes = classes_of(links, files)
    paired, frequent = rows.filter(F.col("_all") <= PAIRED_SETS), rows.filter(F.col("_all") > PAIRED_SETS)
    if frequent.isEmpty():
        found = similar(open_pairs(paired, percent), fetch, percent, files)
    else:
        # All frequent shingles of a set are in one group, so every pair is either counted or compared in full.
        grouped = frequent.join(connected_groups(frequent, files), "_set")
        paired = paired.unionByName(grouped.filter("_paired").select(rows.columns))
        found = similar(open_pairs(paired, percent), fetch, percent, files).unionByName(
            links_in_blocks(grouped.filter("not _paired"), fetch, percent, files))
    return classes_of(stored(found if links is None else links.unionByName(found), "links", files), files)


def similarity_classes(documents: DataFrame, key: str = "doc_id", n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Number of distinct n-word shingles and class of every document.

    Documents are linked if ``100 * intersection >= percent * union``; the class
    is the smallest key reachable by links.  A text with fewer than n words
    has one shingle, its whole sequence.  A NULL or blank text has none and
    forms a class of its own.  Rows repeated under one key count as one document.
    """
    described, counters = describe_sets(documents, key, n)
    sets = stored(described.filter("_set is not null").groupBy("_set").agg(F.min("_doc").alias("_doc")), "first-documents")
    shared = shared_prefixes(documents, counters, n, percent)

    def fetch(wanted: DataFrame) -> DataFrame:
        return sets_of(documents, stored(sets.join(wanted, "_set"), "wanted"), key, n)

    classes = link_sets(shared, fetch, percent)
    if classes is None:
        members = sets.select("_set", F.col("_doc").alias("component_id"))
    else:
        labelled = sets.join(classes, "_set", "left").withColumn("_class", F.coalesce("_class", "_set"))
        first = labelled.groupBy("_class").agg(F.min("_doc").alias("component_id"))
        members = labelled.join(first, "_class").select("_set", "component_id")
    return described.join(members, "_set", "left").select(
        F.col("_doc").alias(key), "n_shingles", F.coalesce("component_id", "_doc").alias("component_id"))


def keep_one_of_each(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Documents without those similar to one with a smaller id; of rows with one id, or none, each is a document.

    Rows without an id come last.  Their numbers are stored, so that they stay the same when a task runs again.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = stored(documents.withColumn("_row", row), "rows")
    later = similarity_classes(rows, "_row", n, percent).filter("_row <> component_id").select("_row")
    return rows.join(small_side(later.checkpoint()), "_row", "left_anti").drop("_row")


def run_link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    return similarity_classes(table(spark, root, "documents"))
