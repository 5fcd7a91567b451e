"""Near-duplicate documents by SimHash, compared on bit planes.

Distinct fingerprints that differ in at most two bits agree in at least six of
their eight bytes.  Each fingerprint is therefore filed once for every pair of
bytes left out, and compared within its file only, which can hold no more than
65,536 different fingerprints.  There the 16 open bits are stored as vertical bit
planes: one XOR per plane compares thousands of pairs, carry-save counters add the
differing bits, and a block is given up once every pair exceeds the radius.
Links are merged into components with star contraction over shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, stored, word_segments

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
FLUSH_ROWS = 1 << 17


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text: each bit set in over half the hashed shingles."""
    from xxhash import xxh64_intdigest

    ones, n, tail = np.zeros(64, np.int64), 0, []
    for words in word_segments(text):
        words = tail + words
        tail = words[-(shingle_words - 1) :] if shingle_words > 1 else []
        if len(words) < shingle_words:
            continue
        shingles = words if shingle_words == 1 else map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        size = len(words) - shingle_words + 1
        hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += size
    if not n and tail:
        return xxh64_intdigest(b" ".join(tail), HASH_SEED)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0]) if n else 0


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    return columns.mapInArrow(hashed, "doc_id long, fingerprint long")


def as_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def close_pairs(planes: list[int], shift: int, alive: int, max_bits: int) -> int:
    """Of the rows in ``alive``, those that differ from the row ``shift`` places on in at
    most ``max_bits`` planes.

    The counters start so high that one difference too many carries out of them."""
    width = (max_bits + 1).bit_length()
    counters = [alive if (1 << width) - 1 - max_bits >> b & 1 else 0 for b in range(width)]
    for plane in planes:
        carry = (plane ^ (plane >> shift)) & alive
        for b in range(width):
            counters[b], carry = counters[b] ^ carry, counters[b] & carry
        alive &= ~carry
        if not alive:
            break
    return alive


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each a row number, the smallest of its component) after linking rows a and b."""
    parents = np.arange(len(labels))
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parents, np.maximum(x, y), np.minimum(x, y))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        labels = parents[labels]
    return labels


def linked_in_files(files: np.ndarray, open_bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by file: the first row of each row's component within its file."""
    labels = np.arange(len(files))
    rows = labels
    shift = 1
    while True:
        # Rows whose file has further rows, and isn't one component yet.
        f = files[rows]
        starts = np.flatnonzero(np.r_[True, f[1:] != f[:-1]])
        sizes = np.diff(np.r_[starts, len(f)])
        whole = np.minimum.reduceat(labels[rows], starts) == np.maximum.reduceat(labels[rows], starts) if len(f) else starts
        rows = rows[np.repeat((sizes > shift) & ~whole, sizes)] if len(f) else rows
        if not len(rows):
            return labels
        f, values = files[rows], open_bits[rows]
        planes = [as_bits(values >> b & 1) for b in range(16)]
        for shift in range(shift, 2 * shift):  # then rows that are done are left out
            same = np.zeros(len(rows), bool)
            same[: max(len(rows) - shift, 0)] = f[shift:] == f[:-shift]
            found = close_pairs(planes, shift, as_bits(same), max_bits)
            if found:
                at = np.flatnonzero(np.unpackbits(np.frombuffer(found.to_bytes(len(rows) // 8 + 1, "little"), np.uint8), bitorder="little"))
                labels = merged(labels, rows[at], rows[at + shift])
        shift += 1


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b), a > b, that connect distinct fingerprints as all pairs within ``max_bits`` (at most 2) do."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: six of eight bytes must agree")
    shifted = lambda byte: F.shiftrightunsigned("fingerprint", 8 * byte).bitwiseAND(F.lit(255))
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    files = F.array(*(
        F.struct(
            F.lit(t).cast("tinyint").alias("left_out"),
            F.col("fingerprint").bitwiseAND(F.lit(signed(~(255 << 8 * i | 255 << 8 * j) & (1 << 64) - 1))).alias("file"),
            (shifted(i) * 256 + shifted(j)).cast("int").alias("open"),
        )
        for t, (i, j) in enumerate(combinations(range(8), 2))
    ))
    filed = prints.select("fingerprint", F.inline(files)).repartition("left_out", "file").sortWithinPartitions("left_out", "file", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows):
            prints, numbers, bits = rows
            first = prints[linked_in_files(numbers, bits, max_bits)]
            apart = first != prints
            pair = [np.maximum(prints, first)[apart], np.minimum(prints, first)[apart]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in pair], ["a", "b"])

        held, last, number = None, None, 0
        for batch in batches:
            prints, left_out, file, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            if not len(prints):
                continue
            new = np.r_[last != (left_out[0], file[0]), (file[1:] != file[:-1]) | (left_out[1:] != left_out[:-1])]
            numbers = number + np.cumsum(new)
            last, number = (left_out[-1], file[-1]), numbers[-1]
            rows = [prints, numbers, bits]
            held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            if len(held[0]) >= FLUSH_ROWS:
                cut = np.searchsorted(held[1], number)  # the last file may go on
                yield linked([x[:cut] for x in held])
                held = [x[cut:] for x in held]
        if held is not None:
            yield linked(held)

    return filed.mapInArrow(compare, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of every node in links (a, b), a > b.

    Alternates large and small stars: each node hands its neighbours to the smallest
    one it knows, until every component is a star.  Each round is stored."""
    edges = stored(edges, "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        # A star forest: no node has two links, and no root is linked on.
        open_nodes = after.groupBy("a").count().where("count > 1").select("a").union(after.select("a").intersect(after.select("b")))
        if open_nodes.isEmpty():
            roots = after.select(F.col("b").alias("node")).distinct()
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
        edges = after


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every row.

    The component is the smallest id reachable over fingerprints that differ in at
    most ``max_bits`` bits.  NULL and blank texts have fingerprint 0 and are linked like
    any other; repeated rows share their component; a NULL id counts only where a
    component has no other.  An empty input gives no rows.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(smallest.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = smallest.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = stored(rooted, "roots")
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of all documents."""
    found = near_duplicates(documents(spark, root))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
