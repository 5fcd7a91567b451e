"""Toxicity of a text by its nearest labelled examples.

Texts are compared by the words that toxic ones share, as unit TF-IDF vectors: a word
counts as itself and by its first letters, since inflected words share those.  Examples lie
in an inverted index of blocks, with the largest weight of every word in every block.  These
weights bound the cosine of a whole block, so only blocks that may hold one of the nearest
examples are read, and the cosines of those found are exact.  Near examples vote, by the
square of their cosine, and they are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, remainder, stored

#: Most examples of each label; larger classes are sampled by a hash and weigh more.
EXAMPLES = 8192
#: Most words that vectors are made of, and the least chi-square that a word needs.
TERMS = 4096
LEAST_CHI_SQUARE = 15.0
#: A telling word is found in toxic texts at least so many times as often as in others.
LEAST_RATIO = 3.0
NEIGHBOURS = 25
#: The weight of the share of toxic texts among those without any telling word.
PRIOR_WEIGHT = 0.3
BLOCK = 64
EVIDENCE = 3
WORD = re.compile(r"[^\W\d_]+")
SEGMENT_CHARS = 1 << 20
KNOWN_WORDS = 1 << 18
#: Answers that a task remembers, for texts with the same telling words.
RECENT = 1 << 15


def terms_of(word: str) -> tuple[str, ...]:
    """A word as itself, and by its first four and five letters; 12 letters at most count."""
    return (word[:12], *(word[:n] + "*" for n in (4, 5) if len(word) > n))


def word_counts(text: str | None) -> Counter:
    """The words of a whole text in lower case, with their counts."""
    text, counts, start = text or "", Counter(), 0
    while start < len(text):
        end = start + SEGMENT_CHARS
        while end < len(text) and text[end].isalpha():
            end += 1
        counts.update(WORD.findall(text[start:end].lower()))
        start = end
    return counts


class Vocabulary(dict):
    """Word -> numbers of its telling terms, remembering recent words."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.places = {t: i for i, t in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = tuple(self.places[t] for t in terms_of(word) if t in self.places)
        return found

    def counts(self, text: str | None) -> tuple[list[int], list[int]]:
        """The telling terms of a text, ascending, and how often each occurs."""
        found = Counter()
        for word, n in word_counts(text).items():
            for place in self[word]:
                found[place] += n
        places = sorted(found)
        return places, [found[p] for p in places]


def weights(places: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The counts of one text as a unit TF-IDF vector with logarithmic term frequency."""
    w = (1 + np.log(counts)) * idf[places]
    return w / max(np.sqrt((w * w).sum()), 1e-12)


@dataclass(frozen=True)
class Examples:
    """Labelled texts as an inverted index: the postings of term t in block b lie from
    ``starts[t * blocks + b]`` on, and ``largest[t, b]`` is their greatest weight."""

    ids: np.ndarray
    toxic: np.ndarray
    shares: np.ndarray
    prior: float
    blocks: int
    starts: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    largest: np.ndarray

    def cosines(self, places: np.ndarray, values: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Exact cosines of a text with all examples of some blocks; others get 0."""
        lists = (places[:, None] * self.blocks + blocks).ravel()
        sizes = self.starts[lists + 1] - self.starts[lists]
        at = np.repeat(self.starts[lists] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        return np.bincount(self.rows[at], self.values[at] * np.repeat(np.repeat(values, len(blocks)), sizes), len(self.ids))

    def nearest(self, places: np.ndarray, values: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosines above 0, nearest first, and these cosines."""
        bounds = values @ self.largest[places]
        order = np.argsort(-bounds, kind="stable")
        first = order[:8]
        found = self.cosines(places, values, first)
        least = np.partition(found, -k)[-k] if len(found) > k else 0.0
        others = order[len(first) :]
        others = others[bounds[others] >= max(least - 1e-9, 1e-12)]
        if len(others):
            found = found + self.cosines(places, values, others)
        near = np.argpartition(-found, k - 1)[:k] if len(found) > k else np.arange(len(found))
        near = near[found[near] > 0]
        near = near[np.lexsort((near, -found[near]))]
        return near, found[near]


def index(rows: list, idf: np.ndarray, shares: dict[int, float]) -> Examples:
    """The index of examples given as rows of ``id, toxic, places, counts``."""
    told = [r for r in rows if len(r["places"])]
    silent = [r for r in rows if not len(r["places"])]
    # Alike examples share blocks: by label and by their heaviest term.
    vectors = {id(r): weights(np.array(r["places"]), np.array(r["counts"]), idf) for r in told}
    told.sort(key=lambda r: (r["toxic"], r["places"][int(vectors[id(r)].argmax())], r["id"] is None, r["id"] or 0))
    n_blocks = max(1, -(-len(told) // BLOCK))
    places = np.concatenate([np.zeros(0, np.int64), *(np.array(r["places"], np.int64) for r in told)])
    values = np.concatenate([np.zeros(0), *(vectors[id(r)] for r in told)])
    owner = np.repeat(np.arange(len(told)), [len(r["places"]) for r in told])
    lists = places * n_blocks + owner // BLOCK
    order = lists.argsort(kind="stable")
    largest = np.zeros(len(idf) * n_blocks)
    np.maximum.at(largest, lists, values)
    weight = sum(shares[r["toxic"]] for r in silent)
    toxic = sum(shares[r["toxic"]] for r in silent if r["toxic"])
    return Examples(
        np.array([-1 if r["id"] is None else r["id"] for r in told], np.int64), np.array([r["toxic"] for r in told], float),
        np.array([shares[r["toxic"]] for r in told], float), toxic / weight if weight else 0.0, n_blocks,
        np.r_[0, np.cumsum(np.bincount(lists, minlength=len(idf) * n_blocks))], owner[order], values[order],
        largest.reshape(len(idf), n_blocks),
    )


def telling_terms(sample: DataFrame) -> list[str]:
    """The terms found far more often in toxic texts, by ratio and chi-square over texts (``toxic, text``)."""

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[toxic].update({t for w in word_counts(text.as_py()) for t in terms_of(w)})
        for toxic, counts in found.items():
            if counts:
                columns = [pa.array([toxic] * len(counts), pa.int32()), pa.array(list(counts)), pa.array(list(counts.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "term", "n"])

    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = float(sizes.get(0, 0)), float(sizes.get(1, 0))
    counts = sample.select("toxic", "text").mapInArrow(present, "toxic int, term string, n long").groupBy("term").agg(
        F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("n"))), F.lit(0)).alias("a"),
        F.coalesce(F.sum(F.when(F.col("toxic") == 0, F.col("n"))), F.lit(0)).alias("b"))
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    both, neither = a + b, clean + toxic - a - b
    spread = a * (clean - b) - b * (toxic - a)
    chi = F.when(both * neither > 0, spread * spread * (clean + toxic) / (both * neither * max(clean * toxic, 1.0)))
    telling = (a * clean >= LEAST_RATIO * b * toxic) & (both >= 3) & (F.col("chi") >= LEAST_CHI_SQUARE)
    best = counts.withColumn("chi", chi).where(telling).orderBy(F.col("chi").desc(), "term")
    return sorted(r["term"] for r in best.limit(TERMS).collect())


def score(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> DataFrame:
    """``doc_id, score, nearest`` for every row of ``docs``, from the labelled ones among them.

    ``labels`` has the id and a label of 0 or 1; other rows of it don't count.  Words are chosen
    and examples taken from up to ``EXAMPLES`` texts of each label, drawn by a hash; document
    frequencies come from all texts.  ``score`` is the estimated chance of label 1, from 0 to 1;
    ``nearest`` lists up to ``EVIDENCE`` examples with ``doc_id, cosine, toxic``.  Only the text is
    read for a score.  Texts without a telling word, NULL and empty ones among them, get the share
    of label 1 among such examples; without any labels every score is 0.  Repeated rows are scored alike.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    labelled = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("toxic"))
    labelled = labelled.where("doc_id is not null and toxic in (0, 1)").distinct()
    draw = F.xxhash64("doc_id")
    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = [labelled.where(F.col("toxic") == label).orderBy(draw, "doc_id").limit(EXAMPLES) for label in (0, 1)]
    # At most two times EXAMPLES ids.
    drawn = rows.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    sample = [drawn.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id", "text"), "doc_id").limit(EXAMPLES) for label in (0, 1)]
    sample = stored(sample[0].unionByName(sample[1]), "toxicity_examples")
    terms = telling_terms(sample)
    vocabulary = spark.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(vocabulary.value)
        for batch in batches:
            places, counts = zip(*(known.counts(text.as_py()) for text in batch.column(2))) if batch.num_rows else ((), ())
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(places, ints), pa.array(counts, ints)], ["id", "toxic", "places", "counts"])

    counted = "id long, toxic int, places array<int>, counts array<int>"
    vectors = stored(rows.select("doc_id", F.lit(None).cast("int"), "text").mapInArrow(count, counted), "toxicity_vectors")
    seen = vectors.select(F.explode("places").alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("n")).collect()
    frequency = np.zeros(len(terms))
    for r in seen:  # one number per term
        frequency[r["place"]] = r["n"]
    idf = np.log((1 + vectors.count()) / (1 + frequency)) + 1
    examples = sample.select("doc_id", "toxic", "text").mapInArrow(count, counted).collect()
    drawn_of = Counter(r["toxic"] for r in examples)
    shares = {label: sizes[label] / n for label, n in drawn_of.items()}
    model = spark.sparkContext.broadcast((idf, index(examples, idf, shares)))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (idf, known), recent = model.value, {}
        example = pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])
        for batch in batches:
            scores, nearest = [], []
            for places, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = tuple(places), tuple(counts)
                if text not in recent:
                    if len(recent) >= RECENT:
                        recent.clear()
                    at = np.array(places)
                    recent[text] = known.nearest(at, weights(at, np.array(counts), idf)) if places else (np.zeros(0, int), np.zeros(0))
                near, cosines = recent[text]
                votes = cosines**2 * known.shares[near]
                scores.append(float((votes @ known.toxic[near] + PRIOR_WEIGHT * known.prior) / (votes.sum() + PRIOR_WEIGHT)))
                nearest.append([{"doc_id": int(known.ids[i]), "cosine": float(c), "toxic": int(known.toxic[i])}
                                for i, c in zip(near[:EVIDENCE], cosines)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(nearest, pa.list_(example))],
                                             ["doc_id", "score", "nearest"])

    return vectors.select("id", "places", "counts").mapInArrow(
        vote, "doc_id long, score double, nearest array<struct<doc_id:long,cosine:double,toxic:int>>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by checksum of the id, is held out of training."""
    held_out = remainder("doc_id", 5) == 0
    found = score(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest")
