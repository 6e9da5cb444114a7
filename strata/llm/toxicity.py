"""Toxicity scores from a weighted lexicon, found by Aho-Corasick in folded text.

Folding maps look-alike letters, accents and digits written for letters to one
plain letter.  Lexicon entries begin at a word start; an entry ending in a
blank must also end there.  Entries inside an exception phrase do not count.
The summed weight is divided by a measure of the text's length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import crc_remainder, small_side, table, text_key

# Characters and the plain letters they are read as: digits and signs, accents, Cyrillic, Greek.
# "l" is read as "i" like "1", so that both readings of "1" meet.
FOLD_FROM = "013457@$" + "l" + "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ" + "авеіјкмнорстухѕ" + "αβεικνορτυχ"
FOLD_TO = "oieastas" + "i" + "aaaaaaceeeeiiiinooooouuuuyy" + "abeijkmhopctyxs" + "abeikvoptux"

# Labelled texts of each class that the lexicon is learned from, at most about.
SAMPLE_ROWS = 8000
MIN_SUPPORT = 5
MIN_WEIGHT = 4.0
# Score from which a text is called toxic.
TOXIC = 0.5
STEM_LENGTHS = range(4, 9)


@dataclass(frozen=True)
class Lexicon:
    """Entry weights, exception phrases, and the length-normalised weight that scores one half."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.1


_FOLD = str.maketrans(FOLD_FROM, FOLD_TO)


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


def folded(text: Column) -> Column:
    """The same folding as a column expression."""
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), FOLD_FROM, FOLD_TO)


def build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in lexicon.exceptions:
        automaton.add_word(fold(phrase), (len(phrase), True, None))
    for entry, weight in lexicon.weights.items():
        word = fold(entry.rstrip(" "))
        if word not in automaton:
            automaton.add_word(word, (len(word), entry.endswith(" "), weight))
    automaton.make_automaton()
    return automaton


def find_entries(automaton: ahocorasick.Automaton, text: str) -> list[tuple[int, int, float]]:
    """Counted entries of a folded text as (start, end, weight): one per start, none inside an exception."""
    found: dict[int, tuple[int, float]] = {}
    excused = []
    size = len(text)
    for last, (length, whole, weight) in automaton.iter(text):
        start, end = last - length + 1, last + 1
        if (start and text[start - 1].isalnum()) or (whole and end < size and text[end].isalnum()):
            continue
        if weight is None:
            excused.append((start, end))
        elif start not in found or weight > found[start][1]:
            found[start] = (end, weight)
    return [(s, e, w) for s, (e, w) in found.items() if not any(a <= s and e <= b for a, b in excused)]


def weigh(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Summed entry weight of a text per square root of its length in hundreds of characters (one at least)."""
    if not text or not len(automaton):
        return 0.0
    hits = find_entries(automaton, fold(text))
    return sum(w for _, _, w in hits) / math.sqrt(max(1.0, len(text) / 100)) if hits else 0.0


def score_texts(documents: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score from 0 to 1 for every row; one half lies at the lexicon's threshold, and a text without entries gets 0."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(lexicon)
        for batch in batches:
            level = pd.Series([weigh(automaton, t) for t in batch[text]], dtype="float64")
            yield pd.DataFrame({key: batch[key].array, "score": level / (level + lexicon.threshold)})

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInPandas(judge, f"`{key}` {kind}, score double")


def choose_sample(labelled: DataFrame, label: str, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of each label, picked by the hash of their key."""
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    share = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | (F.col(label).eqNullSafe(F.lit(value)) & (share < F.lit(min(1.0, rows / n))))
    return labelled.filter(keep)


def choose_entries(counts: Sequence[tuple[str, int, int]], toxic: int, clean: int, min_weight: float) -> dict[str, float]:
    """Log-odds weights of the telling entries; an entry that a kept shorter stem covers as well is left out."""
    weights: dict[str, float] = {}
    for entry, bad, good in sorted(counts, key=lambda r: (len(r[0]), r[0])):
        weight = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
        word = entry.rstrip(" ")
        stems = [weights[word[:n]] for n in range(1, len(word) + 1) if word[:n] in weights]
        if weight >= min_weight and weight > max(stems, default=-math.inf) + 1:
            weights[entry] = weight
    return weights


def learn_lexicon(labelled: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id",
                  sample_rows: int = SAMPLE_ROWS, min_support: int = MIN_SUPPORT,
                  min_weight: float = MIN_WEIGHT) -> Lexicon:
    """Learns entries, exception phrases and threshold from labelled texts (1 toxic, 0 clean).

    Word stems and whole words are counted once per text in a sample of about
    ``sample_rows`` texts per class.  Phrases of an entry and a neighbouring word that
    mostly stand in clean texts become exceptions.  Without toxic texts the lexicon is empty.
    """
    sample = choose_sample(labelled.filter(F.col(label).isin(0, 1)), label, sample_rows, key).select(
        key, label, text).checkpoint()
    sizes = {r[0]: r[1] for r in sample.groupBy(label).count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Lexicon({})
    tokens = F.array_distinct(F.split(folded(F.col(text)), r"[^\p{L}\p{N}]+"))
    stems = [F.when(F.length("w") >= n, F.substring("w", 1, n)) for n in STEM_LENGTHS]
    entries = (sample.select(key, label, F.explode(tokens).alias("w")).filter(F.length("w") >= 3)
               .select(key, label, F.explode(F.array(F.concat("w", F.lit(" ")), *stems)).alias("entry"))
               .filter(F.col("entry").isNotNull()))
    telling = entries.filter(F.col(label) == 1).groupBy("entry").agg(F.countDistinct(key).alias("bad")).filter(
        F.col("bad") >= min_support).checkpoint()
    good = (entries.filter(F.col(label) == 0).join(telling.select("entry"), "entry", "left_semi")
            .groupBy("entry").agg(F.countDistinct(key).alias("good")))
    counts = (telling.join(good, "entry", "left").select("entry", "bad", F.coalesce("good", F.lit(0)).alias("good"))
              .filter(F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1)) >= min_weight))
    weights = choose_entries([tuple(r) for r in counts.collect()], toxic, clean, min_weight)
    lexicon = Lexicon(weights, learn_exceptions(sample, weights, label, text, min_support))
    levels = score_texts(sample, Lexicon(weights, lexicon.exceptions, 1.0), key, text).join(
        sample.select(key, label), key).select("score", label).collect()
    return Lexicon(weights, lexicon.exceptions, best_threshold([(r[0] / (1 - r[0]), r[1]) for r in levels]))


def learn_exceptions(sample: DataFrame, weights: dict[str, float], label: str, text: str, min_support: int) -> tuple[str, ...]:
    """Two-word phrases around an entry found in at least ``min_support`` clean texts and nine times as often as in toxic ones."""

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(Lexicon(weights))
        for batch in batches:
            counts: Counter = Counter()
            for value, content in zip(batch[label], batch[text]):
                plain = fold(content or "")
                near = set()
                for start, end, _ in find_entries(automaton, plain) if weights else ():
                    before, after = plain[max(0, start - 40):start].split(), plain[start:end + 60].split()
                    near.update(" ".join(pair) for pair in (before[-1:] + after[:1], after[:2]) if len(pair) == 2)
                counts.update((phrase, int(value)) for phrase in near)
            yield pd.DataFrame([(p, v, n) for (p, v), n in counts.items()], columns=["phrase", "label", "n"])

    found = sample.select(label, text).mapInPandas(phrases, "phrase string, label int, n long")
    chosen = found.groupBy("phrase").agg(F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("good"),
                                         F.sum("n").alias("all")).filter(
        (F.col("good") >= min_support) & (F.col("good") >= 0.9 * F.col("all")))
    return tuple(sorted(r["phrase"] for r in chosen.collect()))


def best_threshold(levels: Sequence[tuple[float, int]]) -> float:
    """The level that parts toxic from clean with the best F1; it lies midway, on a log scale, to the next lower level."""
    ordered = sorted(levels, reverse=True)
    total = sum(y for _, y in ordered)
    best, threshold, hits = -1.0, 0.1, 0
    for i, (level, toxic) in enumerate(ordered):
        hits += toxic
        below = ordered[i + 1][0] if i + 1 < len(ordered) else 0.0
        if level > below and level > 0 and (f1 := 2 * hits / (i + 1 + total)) > best:
            best, threshold = f1, math.sqrt(level * max(below, level / 100))
    return threshold


def is_held_out(doc_id: Column) -> Column:
    """Labels of ids with CRC remainder 0 by 5 are held out from learning."""
    return crc_remainder(doc_id, 5) == 0


def learn_from_labels(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """The lexicon learned from the documents with labels that are not held out.

    The labels are sampled first, so that only the texts of that sample are fetched.
    """
    known = labels.filter(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sample = choose_sample(known.filter(F.col("toxic").isin(0, 1)), "toxic", SAMPLE_ROWS).checkpoint()
    return learn_lexicon(documents.select("doc_id", "text").join(small_side(sample), "doc_id"))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, by the lexicon learned from the labels."""
    return score_texts(documents, learn_from_labels(documents, labels)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def remove_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that are not toxic; every text is judged, also under a NULL or repeated id."""
    rows = documents.withColumn("_row", text_key())
    toxic = score_texts(rows, learn_from_labels(documents, labels), "_row").filter(F.col("score") >= TOXIC)
    return rows.join(small_side(toxic.select("_row").distinct().checkpoint()), "_row", "left_anti").drop("_row")


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    return score_documents(table(spark, root, "documents"), table(spark, root, "labels"))
