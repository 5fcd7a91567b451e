"""Token ids written in training order.

Packed sequences are numbered 0 to n - 1.  A keyed Feistel permutation, walked
until it lands below n, gives each sequence its slot in the shuffled order
without sorting random numbers or keeping a table.  Slots are range-partitioned
into shards of a fixed number of sequences of a fixed number of bytes, so a
reader finds any slot by arithmetic and resumes anywhere.  Pieces travel
compressed, as the ids are most of what moves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, stored
from tidemark.llm.encode import id_bytes
from tidemark.llm.packing import pack
from tidemark.session import work_folder

SEQUENCE_TOKENS = 4096
SHARD_SEQUENCES = 1024
FEISTEL_ROUNDS = 4
PAD_ID = 0
#: Most tasks that write shards; beyond, each writes a run of them.
SHARD_TASKS = 20_000


def feistel_slots(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A permutation of 0 .. n - 1, chosen by ``key``, applied to ``index``.

    The network permutes the smallest even-bit domain that holds n (less than
    four times n); values at or above n are sent through it again until they
    fall below n, which keeps the map one to one."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.SeedSequence(key).generate_state(FEISTEL_ROUNDS, np.uint64)
    slots, walking = index.astype(np.uint64), np.arange(len(index))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slots[walking] = (left << half) | right
        walking = walking[slots[walking] >= n]
    return slots.astype(np.int64)


def resized(ids: bytes, width: int) -> bytes:
    """32-bit ids in ``width`` bytes each."""
    wide = np.frombuffer(ids, "<u4")
    if width < 4 and len(wide) and int(wide.max()) >> 8 * width:
        raise ValueError(f"id {wide.max()} needs more than {width} bytes")
    return wide.astype(f"<u{width}").tobytes()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder URI (file, hdfs, s3, gs) or absolute path."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:", "file://", 1))


def write_in_training_order(
    pieces: DataFrame,
    target: str,
    key: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    width: int = 4,
) -> DataFrame:
    """Write packed pieces as shards of raw little-endian ids of ``width`` bytes (2 or 4) in ``target``.

    Sequence ids must be dense from 0, as ``pack`` makes them.  Slot s lies in
    file ``shard-<s // shard_sequences>.bin`` at byte ``s % shard_sequences *
    sequence_tokens * width``; a short sequence is padded with ``PAD_ID``.  Returns
    the stored index: ``slot, sequence_id, shard, byte_offset, n_tokens,
    ids_crc32`` (of the bytes before the padding), one row per sequence.  Each shard
    is written under a name of its own attempt and then moved into place, so a
    repeated task leaves the same file.  An empty input writes nothing.
    """
    n = (pieces.agg(F.max("sequence_id")).first()[0] or 0) + 1
    stride = sequence_tokens * width

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            slots = feistel_slots(batch.column(0).to_numpy(), n, key)
            ids = [packer.compress(resized(x.as_py(), width)) for x in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(slots), pa.array(slots // shard_sequences), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["sequence_id", "offset", "slot", "shard", "ids"])

    placed = pieces.select("sequence_id", F.col("offset").cast("long"), "ids").mapInArrow(
        place, "sequence_id long, offset long, slot long, shard long, ids binary"
    )
    shards = -(-n // shard_sequences)
    run = -(-shards // SHARD_TASKS)
    ordered = placed.repartitionById(-(-shards // run), F.floor(F.col("shard") / run).cast("int")).sortWithinPartitions("slot", "offset")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        files, folder = open_folder(target)
        unpack = zstandard.ZstdDecompressor().decompress
        out, shard, attempt, slot = None, None, "", None
        ids, sequence, index = [], None, []

        def end_sequence():
            blob = b"".join(ids)
            out.write(blob + PAD_ID.to_bytes(width, "little") * ((stride - len(blob)) // width))
            index.append((slot, sequence, shard, slot % shard_sequences * stride, len(blob) // width, zlib.crc32(blob)))

        def end_shard():
            out.close()
            files.move(attempt, f"{folder}/shard-{shard:08d}.bin")

        def rows():
            names = ["slot", "sequence_id", "shard", "byte_offset", "n_tokens", "ids_crc32"]
            columns = [pa.array(c, pa.int64()) for c in zip(*index)]
            index.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for s, q, k, blob in zip(*(batch.column(c).to_pylist() for c in ("slot", "sequence_id", "shard", "ids"))):
                if s != slot:
                    if slot is not None:
                        end_sequence()
                    if k != shard:
                        if out:
                            end_shard()
                        files.create_dir(folder, recursive=True)
                        attempt = f"{folder}/attempt-{uuid.uuid4().hex}"
                        out = files.open_output_stream(attempt)
                    slot, sequence, shard, ids = s, q, k, []
                ids.append(unpack(blob))
            if index:
                yield rows()
        if slot is not None:
            end_sequence()
            end_shard()
            yield rows()

    schema = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, ids_crc32 long"
    return stored(ordered.select("slot", "sequence_id", "shard", "ids").mapInArrow(write, schema), "training_index")


def read_slots(
    target: str, first: int, count: int, sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, width: int = 4
) -> Iterator[np.ndarray]:
    """The sequences of slots ``first`` to ``first + count - 1``, read sequentially from
    their shards; a training run resumes by naming the next slot."""
    files, folder = open_folder(target)
    stride, slot, end = sequence_tokens * width, first, first + count
    while slot < end:
        shard = slot // shard_sequences
        with files.open_input_file(f"{folder}/shard-{shard:08d}.bin") as f:
            f.seek(slot % shard_sequences * stride)
            while slot < min(end, (shard + 1) * shard_sequences):
                yield np.frombuffer(f.read(stride), f"<u{width}")
                slot += 1


def training_order(spark: SparkSession, root: str, key: int = 20240229) -> DataFrame:
    """All documents, packed and written as token-id shards in shuffled order; returns the index."""
    return write_in_training_order(pack(documents(spark, root)), work_folder(spark, "training_order"), key, width=id_bytes())
