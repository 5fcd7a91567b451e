"""Phrases whose words stand together far more often than apart.

Texts become blocks of word codes.  Words too rare for any phrase drop out, and the
others get dense ids, so that a phrase is a number of few bits.  Each block counts its
phrases in counting quotient filters: an invertible permutation spreads the packed ids
evenly, the high bits of the result (the quotient) are kept as two bits an entry, the
others (the remainder) in full, so that nothing is lost.  The sorted filters of all
blocks are merged shard by shard, and phrases are read back out of the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import documents, stored, text_segments
from tidemark.operators.ids import dense_ids

LEAST_COUNT = 10
UNDETERMINED = "und"
#: Characters that end a piece of text; no phrase crosses them.
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes(range(65, 91))
FOLDED = bytes.maketrans(LETTERS + SEPARATORS, LETTERS.lower() + b"." * len(SEPARATORS))
#: Words of a block, which a task holds at a time; more only where a single text has more.
BLOCK_WORDS = 1 << 22
#: Phrases of a shard, roughly, before equal ones are added up.
SHARD_PHRASES = 1 << 20
ROUND_KEYS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
SALTS = 32


class Codes(dict):
    """The codes of one language's words in a block; a separator is 0."""

    def __init__(self, lang: str, entries: list[tuple[str, bytes]]):
        super().__init__({b".": 0})
        self.lang, self.entries = lang, entries

    def __missing__(self, word: bytes) -> int:
        self.entries.append((self.lang, word))
        found = self[word] = len(self.entries)
        return found


def coded_blocks(texts: DataFrame) -> DataFrame:
    """Texts (``lang, text`` as bytes) as stored blocks: a code for every word in order, 0
    between pieces, and the language, word and count behind each code from 1."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        entries, by_lang, codes, size = [], {}, [], 0

        def row():
            line = np.concatenate(codes)
            langs, words = zip(*entries) if entries else ((), ())
            counts = np.bincount(line, minlength=len(entries) + 1)[1:]
            columns = [pa.array([block]), pa.array([line.tobytes()], pa.binary()), pa.array([langs], pa.list_(pa.string())),
                       pa.array([words], pa.list_(pa.binary())), pa.array([counts], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["block", "codes", "langs", "words", "counts"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                known = by_lang.get(lang) or by_lang.setdefault(lang, Codes(lang, entries))
                for part in text_segments(text.as_py()):
                    words = part.translate(FOLDED).replace(b".", b" . ").split()
                    codes.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                    size += len(words)
                codes.append(np.zeros(1, np.int32))
                if size >= BLOCK_WORDS:
                    yield row()
                    entries, by_lang, codes, size = [], {}, [], 0
                    block += 1
        if codes:
            yield row()

    schema = "block long, codes binary, langs array<string>, words array<binary>, counts array<long>"
    return stored(texts.mapInArrow(code, schema), "word_blocks")


def mixed(x: np.ndarray, key: np.uint64, bits: int) -> np.ndarray:
    x = (x ^ key) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)


def packed(words: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Two or three ids of ``width`` bits (even) as the two halves of one number, permuted."""
    w = [x.astype(np.uint64) for x in words]
    left, right = w[0], w[-1]
    if len(w) == 3:  # the middle word is shared out
        half = np.uint64(width // 2)
        left, right = left << half | w[1] >> half, (w[1] & (np.uint64(1) << half) - np.uint64(1)) << np.uint64(width) | right
    for key in ROUND_KEYS:
        left, right = right, left ^ mixed(right, key, len(w) * width // 2)
    return left, right


def unpacked(left: np.ndarray, right: np.ndarray, n_words: int, width: int) -> list[np.ndarray]:
    """The ids that ``packed`` made the halves from."""
    for key in ROUND_KEYS[::-1]:
        left, right = right ^ mixed(left, key, n_words * width // 2), left
    if n_words == 2:
        return [left, right]
    half, low = np.uint64(width // 2), (np.uint64(1) << np.uint64(width // 2)) - np.uint64(1)
    return [left >> half, (left & low) << half | right >> np.uint64(width), right & (np.uint64(1) << np.uint64(width)) - np.uint64(1)]


def summed(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers in ascending order, each once, with the sum of their counts (1 each if not given)."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])][: len(left)])
    if counts is None:
        total = np.diff(np.r_[first, len(left)])
    else:
        total = np.add.reduceat(counts[order], first) if len(first) else counts
    return left[first], right[first], total


def cut_bytes(x: np.ndarray, bits: int) -> bytes:
    """The low ``bits`` of each number, in whole bytes."""
    return x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def read_bytes(data: bytes, n: int, bits: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, : -(-bits // 8)] = np.frombuffer(data, np.uint8).reshape(n, -(-bits // 8))
    return out.view("<u8")[:, 0].astype(np.uint64)


def filter_of(left: np.ndarray, right: np.ndarray, counts: np.ndarray, free: int, half: int) -> tuple:
    """A counting quotient filter of sorted numbers whose left half has ``free`` bits that differ.

    The quotient of entry j sets bit quotient + j, so that runs of equal quotients lie side
    by side.  A count of 255 or more stands in a list of its own."""
    n, quotient_bits = len(left), min(free, max(len(left) - 1, 0).bit_length())
    rest = free - quotient_bits
    own = left & (np.uint64(1) << np.uint64(free)) - np.uint64(1)
    marks = np.zeros(n + (1 << quotient_bits), bool)
    marks[(own >> np.uint64(rest)).astype(np.int64) + np.arange(n)] = True
    large = counts[counts >= 255].astype("<i8").tobytes()
    return (n, np.packbits(marks).tobytes(), cut_bytes(own & (np.uint64(1) << np.uint64(rest)) - np.uint64(1), rest),
            cut_bytes(right, half), np.minimum(counts, 255).astype(np.uint8).tobytes(), large)


def entries_of(n: int, marks: bytes, lefts: bytes, rights: bytes, counts: bytes, large: bytes, free: int, half: int):
    """The numbers (without the shard's own high bits) and counts that ``filter_of`` was given."""
    rest = free - min(free, max(n - 1, 0).bit_length())
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(marks, np.uint8))) - np.arange(n)
    total = np.frombuffer(counts, np.uint8).astype(np.int64)
    total[total == 255] = np.frombuffer(large, "<i8")
    return quotients.astype(np.uint64) << np.uint64(rest) | read_bytes(lefts, n, rest), read_bytes(rights, n, half), total


FILTERS = "n_words int, shard long, n long, marks binary, lefts binary, rights binary, counts binary, large binary"


def phrase_counts(blocks: DataFrame, ids: DataFrame, n_ids: int, n_words: int, least: int) -> DataFrame:
    """``w1, w2, w3, a``: phrases of two (w3 = 0) and three ids that occur ``least`` times or more.

    ``ids`` has ``of_block, code, id``.  The number of shards follows ``n_words``, the words of all blocks."""
    width = max(2, n_ids.bit_length() + n_ids.bit_length() % 2)
    shard_bits = min(width, max(n_words // SHARD_PHRASES, 1).bit_length())
    names = [c.split()[0] for c in FILTERS.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int64()] + [pa.binary()] * 5

    def count(block: pa.Table, known: pa.Table) -> pa.Table:
        rows = []
        for codes in block["codes"]:
            codes = np.frombuffer(codes.as_py(), np.int32)
            id_of = np.zeros(codes.max() + 1, np.int64)
            id_of[known["code"].to_numpy()] = known["id"].to_numpy()
            line = id_of[codes]
            for n in (2, 3):
                starts = np.flatnonzero(np.logical_and.reduce([line[i : len(line) - n + 1 + i] > 0 for i in range(n)]))
                left, right, total = summed(*packed([line[starts + i] for i in range(n)], width))
                half = n * width // 2
                shards = (left >> np.uint64(half - shard_bits)).astype(np.int64)
                cuts = np.r_[np.flatnonzero(np.diff(shards, prepend=-1)), len(shards)]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    rows.append((n, int(shards[a]), *filter_of(left[a:b], right[a:b], total[a:b], half - shard_bits, half)))
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 8, kinds)], names)

    def merge(filters: pa.Table) -> pa.Table:
        n, shard = filters["n_words"][0].as_py(), filters["shard"][0].as_py()
        half = n * width // 2
        found = [entries_of(*(x.as_py() for x in row), half - shard_bits, half) for row in zip(*(filters[c] for c in names[2:]))]
        left, right, total = summed(*map(np.concatenate, zip(*found)))
        kept = total >= least
        left = left[kept] | np.uint64(shard << half - shard_bits)
        words = unpacked(left, right[kept], n, width) + [np.zeros(kept.sum(), np.int64)]
        return pa.table([*(w.astype(np.int64) for w in words[:3]), total[kept]], names=["w1", "w2", "w3", "a"])

    filters = blocks.select("block", "codes").groupBy("block").cogroup(ids.groupBy("of_block")).applyInArrow(count, FILTERS)
    return filters.groupBy("n_words", "shard").applyInArrow(merge, "w1 long, w2 long, w3 long, a long")


def score(l: str, r: str):
    """Millionths of a * a / (l * r), rounded down; exact beyond 64 bits."""
    return F.expr(f"(cast(a as decimal(18)) * cast(a as decimal(18)) * 1000000) div (cast({l} as decimal(18)) * cast({r} as decimal(18)))")


def collocations(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of two and three words of each language with their association.

    A-Z count in lower case; words are split at spaces and tabs, and phrases stay within
    pieces of text between punctuation and line ends.  Returns for every phrase that occurs
    ``least`` (at least 1) times: ``lang, phrase, a`` (its occurrences), ``l, r`` (those of its
    parts at the loosest cut), ``n`` (all words of the language), ``score`` and ``covered``: at
    least half of its occurrences lie within one longer phrase of the table.  A NULL language is
    ``und``; NULL and empty texts have no words; repeated rows count as often as they occur; an
    empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                        F.col(text_column).cast("string").cast("binary").alias("text"))
    blocks = coded_blocks(texts)
    words = blocks.select("block", F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("place", "entry")).select(
        "block", (F.col("place") + 1).alias("code"), F.col("entry.langs").alias("lang"), F.col("entry.words").alias("word"),
        F.col("entry.counts").alias("n"))
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "language_words")
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    frequent = stored(words.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least), "frequent_words")
    ids = stored(dense_ids(frequent, ["lang", "word"], "id"), "word_ids")
    known = words.join(ids, ["lang", "word"]).select(F.col("block").alias("of_block"), "code", "id")
    grams = stored(phrase_counts(blocks, known, ids.count(), n_words, least), "phrase_counts")

    pairs, triples = grams.where("w3 = 0").drop("w3"), grams.where("w3 > 0")
    inside = triples.select(F.inline(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))))
    longest = inside.groupBy("w1", "w2").agg(F.max("a").alias("longest"))
    word = lambda i: ids.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("f").alias(f"f{i}"),
                                *(["lang"] if i == 1 else []))
    two = pairs.join(longest, ["w1", "w2"], "left").join(word(1), "w1").join(word(2), "w2").select(
        "lang", F.concat_ws(" ", F.col("t1").cast("string"), F.col("t2").cast("string")).alias("phrase"), "a",
        F.col("f1").alias("l"), F.col("f2").alias("r"), score("f1", "f2").alias("score"),
        F.coalesce(2 * F.col("longest") >= F.col("a"), F.lit(False)).alias("covered"))
    part = lambda a, b: pairs.select(F.col("w1").alias(f"w{a}"), F.col("w2").alias(f"w{b}"), F.col("a").alias(f"f{a}{b}"))
    three = triples.join(part(1, 2), ["w1", "w2"]).join(part(2, 3), ["w2", "w3"]).join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
    # The smaller score wins, then the earlier cut.
    cuts = F.least(F.struct(score("f1", "f23").alias("score"), F.lit(1).alias("k"), F.col("f1").alias("l"), F.col("f23").alias("r")),
                   F.struct(score("f12", "f3").alias("score"), F.lit(2).alias("k"), F.col("f12").alias("l"), F.col("f3").alias("r")))
    three = three.withColumn("cut", cuts).select(
        "lang", F.concat_ws(" ", *(F.col(f"t{i}").cast("string") for i in (1, 2, 3))).alias("phrase"), "a",
        "cut.l", "cut.r", "cut.score", F.lit(False).alias("covered"))
    return two.unionByName(three).join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score", "covered")


def strongest(phrases: DataFrame, k: int) -> DataFrame:
    """The ``k`` phrases of each language with the highest score, ties by count and text, that no
    longer phrase covers; ``rank`` counts from 1.

    Phrases are ranked within hash buckets first, so that no task sorts a whole language."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    salted = phrases.where("not covered").withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    best = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= k)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str, k: int = 2000) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    found = strongest(collocations(documents(spark, root)), k)
    return found.withColumn("rank", F.col("rank").cast("long"))
