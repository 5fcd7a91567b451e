"""Language of a text by its nearest centroid.

A text becomes a normalised TF-IDF vector of its letter n-grams (one to three
letters, hashed into a fixed number of features).  Each language has several
centroids, clustered from a bounded sample of labelled texts, so that one language
may have several kinds of text.  A text gets the language of the centroid with the
largest cosine, and is rejected where it lies farther away than labelled texts of
that language and about that length do.  Short texts lie farther from any centroid, so
the labelled ones are also measured cut to every length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, remainder

FEATURES = 1 << 12
#: Labelled texts per language that clustering sees, on average; the only sample taken.
SAMPLE_PER_LANGUAGE = 600
CENTROIDS = 4
#: A text is rejected below this part of the cosine that all but LOWEST of its language's sample reach at its length.
MARGIN = 0.6
LOWEST = 0.01
#: Length classes: each has texts with up to twice as many different n-grams as the one before.
LENGTHS = FEATURES.bit_length()
UNDETERMINED = "und"
SEGMENT = 1 << 20


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Code point -> lower-case code point of a letter, 0 for anything else."""
    letters = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            letters[i] = ord(c.lower()[0])
    return letters


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed letter n-grams of a whole text; runs of other characters count as one gap."""
    counts = np.zeros(FEATURES, np.int64)
    if not text:
        return counts
    codes = letter_table()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[0], codes[(codes != 0) | np.r_[True, codes[:-1] != 0]], [0]]).astype(np.uint32)
    if not codes.any():
        return counts
    for start in range(0, len(codes), SEGMENT):  # bounds the memory of very long texts
        c = codes[start : start + SEGMENT + 2]
        own = c[:SEGMENT]
        one = own * np.uint32(0x9E3779B1)
        two = (one[: len(c) - 1] ^ c[1 : len(own) + 1]) * np.uint32(0x85EBCA77)
        three = (two[: len(c) - 2] ^ c[2 : len(own) + 2]) * np.uint32(0xC2B2AE3D)
        for grams in (one[own != 0], two, three):
            counts += np.bincount(grams >> np.uint32(20), minlength=FEATURES)
    return counts


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of counts as unit TF-IDF vectors with logarithmic term frequency."""
    v = (np.log1p(counts) * idf).astype(np.float32)
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


def length_class(counts: np.ndarray) -> np.ndarray:
    """The length class of each row of n-gram counts, by its different n-grams: repetition adds no likeness."""
    return np.log2(np.maximum(np.count_nonzero(counts, axis=1), 1)).astype(int).clip(0, LENGTHS - 1)


@dataclass(frozen=True)
class Model:
    """Fixed-size model: feature weights, and per centroid a language, a direction and the least cosine of each length class."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray


def clustered(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """The centroids of spherical k-means from evenly spread starting rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[nearest == i].sum(axis=0) for i in range(len(centres))])
        kept = np.linalg.norm(sums, axis=1) > 0
        centres = sums[kept] / np.linalg.norm(sums[kept], axis=1, keepdims=True)
    return centres[np.unique((rows @ centres.T).argmax(axis=1))]


def least_cosines(texts: list[str], whole: list[np.ndarray], centres: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """For each length class the cosine that nearly all texts reach, cut to lengths all over the class.

    ``whole`` has the n-gram counts of the uncut texts.  A class that fewer than half of the texts are
    long enough for takes the value of the one before."""
    classes, cosines = [], []
    for i, text in enumerate(texts):
        ends = (2 ** (np.arange(LENGTHS + 2) + i / len(texts))).astype(int)
        counts = np.stack([ngram_counts(text[:end]) for end in ends[ends < len(text)]] + [whole[i]])
        counts = counts[counts.any(axis=1)]
        classes.append(length_class(counts))
        cosines.append((vectors(counts, idf) @ centres.T).max(axis=1))
    classes, cosines = np.concatenate(classes), np.concatenate(cosines)
    least = np.zeros(LENGTHS)
    for c in range(LENGTHS):
        seen = cosines[classes == c]
        least[c] = np.quantile(seen, LOWEST) if 2 * len(seen) >= len(texts) else least[max(c - 1, 0)]
    return least


def fit(
    docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> Model:
    """Learn from the rows where ``training`` holds and text and language are set.

    Feature weights come from all of them.  Clustering sees about
    ``SAMPLE_PER_LANGUAGE`` texts of each language, drawn row by row, so that equal rows are
    not all in or all out."""
    rows = docs.where(training).select(
        F.col(text_column).cast("string").alias("text"),
        F.col(lang_column).alias("lang"),
        (F.pmod(F.xxhash64(id_column, text_column, F.monotonically_increasing_id()), F.lit(1 << 20)) / (1 << 20)).alias("draw"),
    )
    rows = rows.where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, seen = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += ngram_counts(text.as_py()) > 0
                n += 1
        if n:
            counts = pa.array([n, *seen.tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(range(-1, FEATURES), pa.int32()), counts], ["feature", "n"])

    seen = rows.select("text").mapInArrow(frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = np.zeros(FEATURES + 1)
    for r in seen.collect():  # one number per feature
        found[r["feature"] + 1] = r["n"]
    idf = np.log((1 + found[0]) / (1 + found[1:])) + 1

    # One row per language, fewer than the model's centroids.
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    sample = rows.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("n") < SAMPLE_PER_LANGUAGE).select("lang", "text")

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        counted = [(t, c) for t in texts["text"].sort_values() if (c := ngram_counts(t)).any()]
        if not counted:
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        lettered, counts = zip(*counted)
        centres = clustered(vectors(np.stack(counts), idf), CENTROIDS)
        least = least_cosines(lettered, counts, centres, idf).tolist()
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": [c.tolist() for c in centres], "least": [least] * len(centres)})

    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, least array<double>").collect()
    found.sort(key=lambda r: (r["lang"], r["centroid"]))
    if not found:
        return Model(idf, [], np.zeros((0, FEATURES), np.float32), np.zeros((0, LENGTHS)))
    return Model(idf, [r["lang"] for r in found], np.array([r["centroid"] for r in found], np.float32),
                 np.array([r["least"] for r in found]))


def identify(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_rejected`` behind its columns.

    ``lang_score`` is the cosine to the nearest centroid, from 0 to 1.  A text that is
    NULL, empty or without a letter, and any text if the model knows no language, is
    ``und`` with score 0 and rejected.  Only the text is read; rows keep their order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        m, parts = shared.value, []
        for start in range(0, len(texts), 512):
            counts = np.stack([ngram_counts(t) for t in texts.iloc[start : start + 512]])
            lettered = counts.any(axis=1) & bool(m.languages)
            cosines = vectors(counts, m.idf) @ m.centroids.T if m.languages else np.zeros((len(counts), 1))
            best = cosines.argmax(axis=1)
            score = np.where(lettered, cosines.max(axis=1), 0).clip(0, 1).astype(float)
            names = np.array(m.languages or [UNDETERMINED], object)[best]
            least = m.least[best, length_class(counts)] if m.languages else np.ones(len(counts))
            parts.append(pd.DataFrame({"lang": np.where(lettered, names, UNDETERMINED), "score": score,
                                       "rejected": ~lettered | (score < MARGIN * least)}))
        return pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": [], "rejected": []})

    found = docs.withColumn("lang_found", nearest(F.col(text_column).cast("string")))
    return found.select(
        *(found[c] for c in docs.columns),
        F.col("lang_found.lang").alias("lang_pred"),
        F.col("lang_found.score").alias("lang_score"),
        F.col("lang_found.rejected").alias("lang_rejected"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents; a fifth of them, by checksum of the id, is held out of training."""
    docs = documents(spark, root)
    held_out = remainder("doc_id", 5) == 0
    found = identify(docs.select("doc_id", "text"), fit(docs, ~held_out))
    return found.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )
