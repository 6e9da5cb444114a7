"""Language identification: nearest of several TF-IDF centroids per language, by cosine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import crc_remainder, row_chunks, string_buffers, table
from strata.llm.toxicity import choose_sample

UNKNOWN = "und"
# Hashed three-byte sequences; the vector length.
FEATURES = 1 << 13
CENTROIDS = 4
# Texts per language, at most about, that the centroids are clustered from.
SAMPLE_ROWS = 600
# A text further from its centroid than this multiple of the language's usual distance is rejected.
REJECT_FACTOR = 1.5


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, unit centroids with their language, and each centroid's usual distance."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radius: np.ndarray


def _letters() -> np.ndarray:
    plain = np.full(256, 32, dtype=np.uint32)
    for low in range(97, 123):
        plain[low] = plain[low - 32] = low
    plain[128:] = np.arange(128, 256)
    return plain


_PLAIN = _letters()


def gram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of rows as (first row, matrix of hashed three-byte counts); anything but letters reads as a blank."""
    data, offsets = string_buffers(column)
    for start, end in row_chunks(offsets):
        base = offsets[start]
        letters = _PLAIN[data[base:offsets[end]]]
        codes = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:] if len(letters) > 2 else letters[:0]
        codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        for low in range(start, end, 256):
            high = min(end, low + 256)
            counts = np.zeros((high - low, FEATURES), dtype=np.float32)
            for i in range(low, high):
                a, b = offsets[i] - base, offsets[i + 1] - base - 2
                if b > a:
                    counts[i - low] = np.bincount(codes[a:b], minlength=FEATURES)
            yield low, counts


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=vectors, where=norms > 0)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Texts that hold each feature, plus the number of texts as the last value."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for _, counts in gram_counts(batch.column(0)):
                total[:-1] += (counts > 0).sum(axis=0)
                total[-1] += len(counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["feature", "n"])

    rows = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    total = np.zeros(FEATURES + 1)
    for feature, n in rows:
        total[feature] = n
    return total


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of up to k clusters by cosine; the first is near the mean, the next are the least covered rows."""
    centre = vectors.mean(axis=0)
    centroids = [vectors[int(np.argmax(vectors @ centre))]]
    while len(centroids) < min(k, len(vectors)):
        centroids.append(vectors[int(np.argmin((vectors @ np.array(centroids).T).max(axis=1)))])
    centres = np.array(centroids)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.array([vectors[nearest == j].sum(axis=0) if (nearest == j).any() else centres[j] for j in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def learn_languages(texts: DataFrame, label: str = "lang", key: str = "doc_id", centroids: int = CENTROIDS,
                    sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Frequencies over all given texts, and centroids from about ``sample_rows`` texts of each language."""
    texts = texts.filter(F.col(label).isNotNull() & F.col("text").rlike(r"\p{L}"))
    frequencies = document_frequencies(texts)
    idf = (np.log((frequencies[-1] + 1) / (frequencies[:-1] + 1)) + 1).astype(np.float32)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values(key)
        vectors = np.concatenate([unit_vectors(c, idf) for _, c in gram_counts(pa.array(ordered["text"], pa.string()))])
        centres = cluster(vectors, centroids)
        closeness = vectors @ centres.T
        nearest = np.argmax(closeness, axis=1)
        usual = [float(np.quantile(1 - closeness[nearest == j, j], 0.99)) if (nearest == j).any() else 0.0
                 for j in range(len(centres))]
        return pd.DataFrame({"lang": ordered[label].iloc[0], "centre": [c.astype(np.float32).tobytes() for c in centres],
                             "radius": usual})

    sample = choose_sample(texts, label, sample_rows, key).select(key, label, "text")
    rows = sorted(sample.groupBy(label).applyInPandas(fit, "lang string, centre binary, radius double").collect())
    return LanguageModel(idf, np.array([np.frombuffer(r["centre"], np.float32) for r in rows]).reshape(-1, FEATURES),
                         tuple(r["lang"] for r in rows), np.array([r["radius"] for r in rows]))


def identify(documents: DataFrame, model: LanguageModel, key: str = "doc_id", reject_factor: float = REJECT_FACTOR) -> DataFrame:
    """Nearest language, its cosine as the score, and whether the text is close enough to be accepted.

    A NULL text, one without letters, or a model without languages gives ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best = np.full(len(batch), len(names) - 1)
            score, accepted = np.zeros(len(batch)), np.zeros(len(batch), dtype=bool)
            lettered = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for low, counts in gram_counts(batch.column(1)) if len(names) > 1 else ():
                closeness = unit_vectors(counts, model.idf) @ model.centroids.T
                nearest = np.argmax(closeness, axis=1)
                value = closeness[np.arange(len(nearest)), nearest]
                rows = slice(low, low + len(nearest))
                best[rows], score[rows] = nearest, np.clip(value, 0, 1)
                accepted[rows] = 1 - value <= model.radius[nearest] * reject_factor
            best[~lettered] = len(names) - 1
            known = best < len(names) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(np.where(known, score, 0.0)),
                 pa.array(accepted & known)], [key, "lang_pred", "score", "accepted"])

    kind = documents.schema[key].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered")
    return documents.select(key, "text", lettered).mapInArrow(
        predict, f"`{key}` {kind}, lang_pred string, score double, accepted boolean")


def identify_documents(documents: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from those whose id has a CRC remainder other than 1 by 3."""
    held_out = crc_remainder(F.col("doc_id"), 3) == 1
    model = learn_languages(documents.select("doc_id", "text", "lang").filter(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    return identify_documents(table(spark, root, "documents"))
