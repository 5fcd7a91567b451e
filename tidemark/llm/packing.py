"""Packing by concatenating and cutting.

All documents stand one after another on one line of tokens, which is cut every
``window`` tokens; only the last sequence can be short.  Each document is encoded
once.  A first pass stores its ids and its place among its task's tokens; prefix
sums over the tasks' totals then place every document globally, and cutting is a
projection that writes one boundary record per document and window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import documents, stored
from tidemark.llm.encode import END_ID, broadcast_vocabulary, encoder_of

WINDOW = 4096
ID_BYTES = 4
FLUSH_BYTES = 16 << 20


def encode_in_order(docs: DataFrame, id_column: str, text_column: str, path: str | None) -> DataFrame:
    """Per document: its ids (little-endian unsigned 32 bit, the end token last), the
    task that encoded it and the tokens before it in that task.

    The result is stored, so each task's order is fixed once, also if it ran again."""
    vocabulary = broadcast_vocabulary(docs, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = encoder_of(vocabulary.value), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4")
        names = ["doc_id", "part", "before", "doc_tokens", "ids"]

        def rows(keys, places, sizes, blobs):
            columns = [keys, pa.array([part] * len(sizes), pa.int32()), pa.array(places, pa.int64()),
                       pa.array(sizes, pa.int64()), pa.array(blobs, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            first, places, sizes, blobs, held = 0, [], [], [], 0
            for ids in encoder.encode(batch.column(1)):
                blob = np.concatenate([ids.astype("<u4", copy=False), end]).tobytes()
                places.append(before)
                sizes.append(len(blob) // ID_BYTES)
                blobs.append(blob)
                before += sizes[-1]
                held += len(blob)
                if held >= FLUSH_BYTES:
                    yield rows(batch.column(0).slice(first, len(sizes)), places, sizes, blobs)
                    first, places, sizes, blobs, held = first + len(sizes), [], [], [], 0
            if sizes:
                yield rows(batch.column(0).slice(first, len(sizes)), places, sizes, blobs)

    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = "doc_id long, part int, before long, doc_tokens long, ids binary"
    return stored(columns.mapInArrow(encode, schema), "encoded")


def pack(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, path: str | None = None
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (its document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian unsigned 32 bit).  NULL and empty texts are packed as
    their end token; repeated rows and NULL ids are packed like any other row; an
    empty input gives no rows.  Other columns are ignored.
    """
    encoded = encode_in_order(docs, id_column, text_column, path)
    # One row per task of the first pass; only these totals are summed in order.
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_start"))
    first = F.col("part_start") + F.col("before")
    last = first + F.col("doc_tokens") - 1
    cut = encoded.join(F.broadcast(offsets), "part").select(
        "doc_id", "doc_tokens", "ids", first.alias("first"),
        F.explode(F.sequence(F.floor(first / window), F.floor(last / window))).alias("sequence_id"),
    )
    begin = F.greatest(F.col("first"), F.col("sequence_id") * window)
    end = F.least(F.col("first") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * window)
    return cut.select(
        "doc_id",
        (begin - F.col("first")).alias("start"),
        (end - begin).alias("length"),
        "doc_tokens",
        "sequence_id",
        (begin - F.col("sequence_id") * window).alias("offset"),
        F.substring("ids", ((begin - F.col("first")) * ID_BYTES + 1).cast("int"), ((end - begin) * ID_BYTES).cast("int")).alias("ids"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The packing plan of all documents: every piece with a checksum of its ids."""
    return pack(documents(spark, root)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
