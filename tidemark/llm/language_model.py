"""Log-probability of texts from n-gram counts held in a Bloom filter.

Words and word pairs of the training texts are counted exactly, over a shuffle of
packed counts.  The filter then holds, for a gram seen c times, the pairs (gram, 1) to
(gram, q), where q grows with the logarithm of c.  Workers ask for level after level
until one is missing, which gives the quantised count, and smooth it into a
probability.  The filter is as large as the corpus needs, but workers hold a bounded
part of it at a time: a larger one is broadcast in parts, and the texts are read once
for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, remainder, stored, word_segments
from tidemark.session import default_partitions

#: The token that ends every text, and precedes its first word.
END = np.uint64(0x9E3779B97F4A7C15)
LEVEL_BASE = 1.5
BITS_PER_ENTRY = 10
PROBES = 4
#: Most bytes of the filter that a worker holds at a time.
FILTER_BYTES = 256 << 20
#: Words at least this share of all tokens are looked up on the workers; there can't be more than 2^23 of them.
FREQUENT = 2.0**-23
CHUNK_TOKENS = 1 << 19
#: Training text behind a bucket of hashes, at most.
BUCKET_BYTES = 64 << 20
CACHED_WORDS = 1 << 19


class WordHashes(dict):
    """Word -> 64-bit hash, remembering recent words."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = xxh64_intdigest(word)
        return found


def token_hashes(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """The hashed words of a whole text and its end."""
    parts = [np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)) for words in word_segments(text)]
    return np.concatenate([*parts, [END]])


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it, as a hash; a text's first word follows an end."""
    return scrambled(np.r_[END, tokens[:-1]] * np.uint64(3) + scrambled(tokens))


def chunks(texts: pa.Array, hashes: WordHashes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts with about ``CHUNK_TOKENS`` tokens: the first text, where each begins, all tokens."""
    first, held, n = 0, [], 0
    for i, text in enumerate(texts):
        held.append(token_hashes(text.as_py(), hashes))
        n += len(held[-1])
        if n >= CHUNK_TOKENS or i == len(texts) - 1:
            yield first, np.cumsum([0, *map(len, held)])[:-1], np.concatenate(held)
            first, held, n = i + 1, [], 0


def levels_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


#: Level -> the smallest and the largest count that it stands for.
LEAST_OF = np.array([0.0, *(np.ceil(LEVEL_BASE ** (j - 1) - 1e-9) for j in range(1, 200))])
MOST_OF = np.array([0.0, *(np.ceil(LEVEL_BASE**j - 1e-9) - 1 for j in range(1, 200))])


def places(grams: np.ndarray, level: int | np.ndarray, bits: int | np.ndarray) -> Iterator[np.ndarray]:
    """The bits that hold (gram, level) in a filter segment of ``bits`` bits."""
    mixed = scrambled(grams + np.asarray(level, np.uint64) * END)
    start, step = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    for i in range(PROBES):
        yield (start + np.uint64(i) * step) % np.asarray(bits, np.uint64)


def segment(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter bytes for ``grams``."""
    levels = levels_of(counts)
    size = -(-max(int(levels.sum()) * BITS_PER_ENTRY, 64) // 8) * 8
    flags = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place in places(grams[levels >= level], level, size):
            flags[place] = True
    return np.packbits(flags, bitorder="little")


@dataclass(frozen=True)
class Filter:
    """Some segments of the filter: where each bucket's bytes start, and how many bits it has (0: not here)."""

    data: np.ndarray
    starts: np.ndarray
    bits: np.ndarray

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The highest level in a row from 1 that the filter holds for each gram."""
        unique, inverse = np.unique(grams, return_inverse=True)
        bucket = (unique >> np.uint64(64 - int(np.log2(len(self.bits))))).astype(np.int64)
        starts, bits = self.starts[bucket], self.bits[bucket]
        found = np.zeros(len(unique), np.uint8)
        alive, level = np.flatnonzero(bits), 0
        while len(alive):
            level += 1
            held = np.ones(len(alive), bool)
            for place in places(unique[alive], level, bits[alive]):
                held &= (self.data[starts[alive] + (place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1) == 1
            alive = alive[held]
            found[alive] = level
        return found[inverse]


def train(texts: DataFrame) -> DataFrame:
    """Count the grams of a table of one text column.

    One stored row per bucket of hashes: its words with exact counts, its filter
    segment, and totals."""
    size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    buckets = max(4 * default_partitions(texts.sparkSession), size // BUCKET_BYTES)
    bits = max(3, (buckets - 1).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for _, _, tokens in chunks(batch.column(0), hashes):
                for order, grams in ((1, tokens), (2, pairs(tokens))):
                    unique, n = np.unique(grams, return_counts=True)
                    cuts = np.searchsorted(unique, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
                    parts = [(b, order, g.tobytes(), c.astype("<u4").tobytes())
                             for b, (g, c) in enumerate(zip(np.split(unique, cuts), np.split(n, cuts))) if len(g)]
                    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*parts), kinds)], ["bucket", "n_words", "grams", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        orders, grams, sums = table["n_words"].to_numpy(), [], []
        for order in (1, 2):
            chosen = np.flatnonzero(orders == order)
            part = table.take(pa.array(chosen, pa.int64()))
            keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_py(), np.uint64) for x in part["grams"])])
            n = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x.as_py(), "<u4") for x in part["counts"])])
            unique, inverse = np.unique(keys, return_inverse=True)
            total = np.zeros(len(unique), np.int64)
            np.add.at(total, inverse, n.astype(np.int64))
            grams.append(unique)
            sums.append(total)
        row = {
            "bucket": table["bucket"][0].as_py(), "words": grams[0].tobytes(), "counts": sums[0].tobytes(),
            "filter": segment(np.concatenate(grams), np.concatenate(sums)).tobytes(),
            "n_tokens": int(sums[0].sum()), "n_distinct": len(grams[0]), "n_single_pairs": int((sums[1] == 1).sum()),
        }
        return pa.Table.from_pylist([row])

    packed = texts.mapInArrow(count, "bucket long, n_words int, grams binary, counts binary")
    schema = "bucket long, words binary, counts binary, filter binary, n_tokens long, n_distinct long, n_single_pairs long"
    model = packed.groupBy("bucket").applyInArrow(merge, schema)
    return stored(model.withColumn("buckets", F.lit(1 << bits)), "language_model")


def word_counts(model: DataFrame, chosen) -> DataFrame:
    """``word`` (its hash) and ``count`` of the words for whose counts ``chosen`` is true."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(batch.column(0), batch.column(1)):
                w, c = np.frombuffer(words.as_py(), np.int64), np.frombuffer(counts.as_py(), np.int64)
                kept = chosen(c)
                yield pa.RecordBatch.from_arrays([pa.array(w[kept]), pa.array(c[kept])], ["word", "count"])

    return model.select("words", "counts").mapInArrow(unpack, "word long, count long")


def filter_parts(model: DataFrame) -> Iterator[Filter]:
    """The filter in parts of at most ``FILTER_BYTES``, or one segment if that is larger."""
    sizes = sorted((r["bucket"], r["n"], r["buckets"]) for r in model.select("bucket", F.length("filter").alias("n"), "buckets").collect())
    start = 0
    while start < len(sizes):
        end, held = start, 0
        while end < len(sizes) and (end == start or held + sizes[end][1] <= FILTER_BYTES):
            held += sizes[end][1]
            end += 1
        rows = model.where(F.col("bucket").between(sizes[start][0], sizes[end - 1][0])).select("bucket", "filter")
        starts, bits, data, at = np.zeros(sizes[0][2], np.int64), np.zeros(sizes[0][2], np.int64), np.empty(held, np.uint8), 0
        for bucket, part in rows.toLocalIterator():  # the driver holds the part once, and a task's segments beside it
            starts[bucket], bits[bucket] = at, 8 * len(part)
            data[at : at + len(part)] = np.frombuffer(part, np.uint8)
            at += len(part)
        yield Filter(data, starts, bits)
        start = end


@dataclass(frozen=True)
class Totals:
    """Totals of the training texts, their frequent words, and the chance of a new word pair."""

    tokens: int
    distinct: int
    unseen: float
    texts: int
    words: np.ndarray
    counts: np.ndarray


def log_probabilities(totals: Totals, words: np.ndarray, grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """log10 of each token's probability, from its own level and its pair's.

    Pairs get what is left beside the chance of a new pair (the share of pairs seen
    once), which falls back to the token's own frequency.  Shares are taken from the
    smallest count of a level and the largest one of its context, so that the chances of
    all tokens after any other never add up to more than 1."""
    own = LEAST_OF[words]
    before = np.r_[0.0, MOST_OF[words][:-1]]
    before[begins] = totals.texts
    alone = (own + 1) / (totals.tokens + totals.distinct + 1)
    follows = np.minimum(LEAST_OF[grams] / np.maximum(before, 1), 1)
    return np.log10(np.where(before > 0, (1 - totals.unseen) * follows + totals.unseen * alone, alone))


def score(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model of the texts where ``training`` holds.

    Returns ``doc_id, in_training, n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens, base_score`` (log10 probability from exact
    add-one word frequencies) and ``score`` (from the filter).  NULL and empty texts are
    one end token; repeated rows are scored alike; without training texts nothing is known
    and every token gets probability 1.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(training, F.lit(False)).alias("in_training"),
        F.col(text_column).cast("string").cast("binary").alias("text"),
    )
    model = train(rows.where("in_training").select("text"))
    sums = model.agg(F.sum("n_tokens"), F.sum("n_distinct"), F.sum("n_single_pairs")).first()
    n, distinct, single = (x or 0 for x in sums)
    least = max(1, int(np.ceil(n * FREQUENT)))
    frequent = word_counts(model, lambda c: c >= least).toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    order = words.argsort()
    words, counts = words[order], frequent["count"].to_numpy()[order]
    texts = int(counts[words == END].sum()) or 1
    shared = docs.sparkSession.sparkContext.broadcast(
        Totals(n, distinct, float(np.clip(single / max(n, 1), 0.01, 0.99)), texts, words, counts))

    parts = filter_parts(model)
    rows = rows.withColumn("levels", F.lit(None).cast("binary"))
    held = next(parts, Filter(np.zeros(1, np.uint8), np.zeros(2, np.int64), np.zeros(2, np.int64)))
    while (following := next(parts, None)) is not None:
        rows = stored(rows.mapInArrow(add_levels(docs.sparkSession.sparkContext.broadcast(held)), rows.schema), "levels")
        held = following
    found = stored(rows.mapInArrow(last_levels(docs.sparkSession.sparkContext.broadcast(held), shared), SCORED), "scores")

    rare = found.select("row", F.explode("rare").alias("word")).join(word_counts(model, lambda c: c < least), "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("count") + 1.0)).alias("more"))
    both = found.join(rare, "row", "left")
    return both.select(
        "doc_id", "in_training", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
        "score",
    )


SCORED = "row long, doc_id long, in_training boolean, n_tokens long, n_known long, log_counts double, score double, rare array<long>"


def levels_with(held: Filter, tokens: np.ndarray, earlier: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Levels of the tokens and of their pairs, joined with those found in earlier parts of the filter."""
    own, both = held.levels(tokens), held.levels(pairs(tokens))
    if earlier[0] is not None:
        before = np.frombuffer(b"".join(earlier), np.uint8).reshape(-1, 2)
        own, both = np.maximum(own, before[:, 0]), np.maximum(both, before[:, 1])
    return own, both


def add_levels(part):
    """Rows with the levels that one part of the filter knows, two bytes a token."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for first, begins, tokens in chunks(batch.column(2), hashes):
                rows = batch.slice(first, len(begins))
                levels = np.column_stack(levels_with(part.value, tokens, rows.column(3).to_pylist()))
                blobs = [x.tobytes() for x in np.split(levels, begins[1:])]
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(blobs, pa.binary())], batch.schema.names)

    return add


def last_levels(part, shared):
    """Rows scored once the last part of the filter has been asked."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, row, totals = WordHashes(), TaskContext.get().partitionId() << 40, shared.value
        for batch in batches:
            for first, begins, tokens in chunks(batch.column(2), hashes):
                rows = batch.slice(first, len(begins))
                own, both = levels_with(part.value, tokens, rows.column(3).to_pylist())
                logs = log_probabilities(totals, own, both, begins)
                at = np.minimum(np.searchsorted(totals.words, tokens), max(len(totals.words) - 1, 0))
                known = totals.words[at] == tokens if len(totals.words) else np.zeros(len(tokens), bool)
                counted = np.where(known, np.log10((totals.counts[at] if len(totals.words) else np.zeros(len(tokens))) + 1.0), 0)
                ends = np.r_[begins[1:], len(tokens)]
                cuts = np.r_[0, np.cumsum(~known)][np.r_[begins, len(tokens)]]
                columns = [
                    pa.array(np.arange(row, row + len(begins))), rows.column(0), rows.column(1), pa.array(ends - begins),
                    pa.array(np.add.reduceat(known.astype(np.int64), begins)), pa.array(np.add.reduceat(counted, begins)),
                    pa.array(np.add.reduceat(logs, begins)),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(tokens[~known].view(np.int64))),
                ]
                row += len(begins)
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "in_training", "n_tokens", "n_known", "log_counts", "score", "rare"])

    return scored


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by checksum of the id, is held out of training."""
    return score(documents(spark, root), remainder("doc_id", 7) != 2).select(
        "doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
