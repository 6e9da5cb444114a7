"""Removal of repeated passages, exact to the word.

A word goes if it lies in ``passage_words`` words in a row that also occur earlier, in an
earlier document or further up; sentences and lines play no part.  Comparing the passages
at all places would need a row per word, so places are thinned out without losing any:

Of the first words in a passage, the one with the smallest hash begins its anchor.  Equal
passages have equal anchors, and neighbouring passages mostly share one; they form a
segment.  An anchor whose words occur only once rules its whole segment out.  A
segment that occurs earlier as a whole goes as a whole.  Only in the first copies of segments
whose anchor leads to different ones, at the edges of copied text, is every passage compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import BROADCAST_ROWS, likely_wanted, small_side, stored, table

PASSAGE_WORDS = 50
_BLANKS = " \t\n\x0b\f\r"
_WORD_START = r"(?<=[ \t\n\x0B\f\r])(?=[^ \t\n\x0B\f\r])"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hash_words(text: Column) -> Column:
    """Hashes of all words of a text."""
    for blank in "\n\t\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.transform(F.array_remove(F.split(text, " "), ""), lambda word: F.xxhash64(word))


def find_segments(texts: DataFrame, passage_words: int) -> DataFrame:
    """Runs of passages with one anchor: first passage (_start), their number, hash of all their words and of the anchor's."""
    anchor_words = min(passage_words, max(passage_words // 2, 2))
    width = passage_words - anchor_words + 1
    start = F.col("_start")
    hashed = texts.select("_doc", "_text", hash_words(F.col("text")).alias("_words"))
    passages = F.size("_words") - passage_words + 1
    every = hashed.select("*", F.explode(F.when(passages > 0, F.sequence(F.lit(0), passages - 1))).alias("_start"))
    # The anchor begins at the first of the smallest words: a run ends where that leaves or a smaller one comes in.
    between = F.array_min(F.slice("_words", start + 1, width - 1)) if width > 1 else F.lit(None)
    changed = (F.get("_words", start - 1) <= between) | (F.get("_words", start + (width - 1)) < between)
    window = F.slice("_words", start + 1, width)
    runs = every.filter((start == 0) | F.coalesce(changed, F.lit(True))).select(
        "_doc", "_text", "_start", (passages - start).alias("_left"), F.array_min(window).alias("_least"),
        F.array_position(window, F.array_min(window)).cast("int").alias("_at"),
        F.slice("_words", start + 1, width + passage_words - 1).alias("_near"))
    coming = F.slice("_near", width + 1, F.col("_at") - 1)
    # Most anchors stay until they leave; only for the others are the words that come in compared one by one.
    smaller = F.when(F.array_min(coming) < F.col("_least"), F.array_position(
        F.transform(coming, lambda word: word < F.col("_least")), True).cast("int"))
    counted = runs.withColumn("_count", F.least("_left", "_at", smaller))
    return counted.select("_doc", "_text", "_start", "_count",
                          F.xxhash64(F.slice("_near", 1, F.col("_count") + passage_words - 1)).alias("_segment"),
                          F.xxhash64(F.slice("_near", F.col("_at"), anchor_words)).alias("_anchor"))


def likely_repeated(rows: DataFrame, content: str) -> DataFrame:
    """All rows whose content occurs more than once and a few others; only the content itself is shuffled."""
    repeated = rows.groupBy(content).count().filter("count > 1").select(content).checkpoint()
    count = repeated.count()
    return rows.join(F.broadcast(repeated), content) if count <= BROADCAST_ROWS else likely_wanted(rows, repeated, content, count)


def first_copies(rows: DataFrame, content: str, *others: str) -> DataFrame:
    """The earliest place of every content, with the ``others`` that belong to it."""
    first = F.min(F.struct("_doc", "_text", "_start", "_count", *others)).alias("_first")
    return rows.groupBy(content).agg(first).select("_first.*")


def later_copies(rows: DataFrame, first: DataFrame) -> DataFrame:
    """Per document, the runs of passages in ``rows`` that are not among the first copies: _later, sorted."""
    # First passage and number of passages in one number.
    run = F.shiftleft(F.col("_start").cast("long"), 32) + F.col("_count")
    both = rows.select("_doc", "_text", run.alias("_run"), F.lit(None).cast("long").alias("_kept")).union(
        first.select("_doc", "_text", F.lit(None).cast("long"), run))
    return both.groupBy("_doc", "_text").agg(F.array_except(F.collect_set("_run"), F.collect_set("_kept")).alias("_later")).filter(
        F.size("_later") > 0)


def find_repeats(documents: DataFrame, key: str = "doc_id", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Per document, the passages that occur earlier: _doc, _text (hash), _gone with runs of first words (start, last).

    Documents are ordered by key.
    """
    texts = documents.filter(F.col("text").isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_doc"), F.xxhash64("text").alias("_text"), "text")
    found = likely_repeated(stored(find_segments(texts, passage_words), "segments"), "_anchor")
    first = stored(first_copies(found, "_segment", "_anchor"), "first")

    edges = likely_repeated(first, "_anchor").groupBy("_doc", "_text").agg(
        F.collect_set(F.struct("_start", "_count")).alias("_open")).checkpoint()
    run, start = F.col("_run"), F.col("_start")
    passages = texts.join(small_side(edges), ["_doc", "_text"]).select(
        "_doc", "_text", hash_words(F.col("text")).alias("_words"), "_open").select("*", F.explode("_open").alias("_run")).select(
        "_doc", "_text", "_words", F.explode(F.sequence(run["_start"], run["_start"] + run["_count"] - 1)).alias("_start")).select(
        "_doc", "_text", "_start", F.xxhash64(F.slice("_words", start + 1, passage_words)).alias("_passage"), F.lit(1).alias("_count"))
    single = likely_repeated(stored(passages, "passages"), "_passage")

    gone = later_copies(found, first).union(later_copies(single, first_copies(single, "_passage")))
    first_word, count = (lambda run: F.shiftright(run, 32).cast("int")), (lambda run: run.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"))
    return gone.groupBy("_doc", "_text").agg(F.transform(F.sort_array(F.flatten(F.collect_list("_later"))), lambda run: F.struct(
        first_word(run).alias("start"), (first_word(run) + count(run) - 1).alias("last"))).alias("_gone"))


def cut_words(text: Column, gone: Column, passage_words: int) -> Column:
    """The text without the passages in ``gone``, and the number of words cut; a word goes with the blanks after it."""
    body = F.ltrim(text, F.lit(_BLANKS))

    def cut(words: Column) -> Column:
        def between(i: Column) -> Column:
            start = F.coalesce(F.get(gone, i - 1)["last"] + passage_words, F.lit(0))
            end = F.coalesce(F.get(gone, i)["start"], F.size(words))
            return F.slice(words, start + 1, F.greatest(end - start, F.lit(0)))

        return bind(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), between)), lambda kept: F.struct(
            F.concat(F.left(text, F.length(text) - F.length(body)), F.array_join(kept, "")).alias("text"),
            (F.size(words) - F.size(kept)).alias("removed")))

    return bind(F.split(body, _WORD_START, -1), cut)


def remove_repeats(documents: DataFrame, key: str = "doc_id", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Documents with later copies of repeated passages cut from ``text``, and ``removed_words``.

    The first copy of every passage stays.  NULL texts and rows with a NULL key are
    unchanged; repeated rows of one document are treated alike.
    """
    gone = find_repeats(documents, key, passage_words).checkpoint()
    joined = documents.withColumn("_hash", F.xxhash64("text")).join(
        small_side(gone), (F.col(key) == F.col("_doc")) & (F.col("_hash") == F.col("_text")), "left")
    changed = joined.withColumn("_cut", F.when(
        F.col("_gone").isNotNull(), cut_words(F.col("text"), F.col("_gone"), passage_words)))
    return changed.withColumn("removed_words", F.coalesce("_cut.removed", F.lit(0))).withColumn(
        "text", F.coalesce("_cut.text", "text")).drop("_hash", "_doc", "_text", "_gone", "_cut")


def run_remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    return remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
