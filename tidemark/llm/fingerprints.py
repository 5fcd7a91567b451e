"""Fingerprints of documents as sums over their paragraphs.

A fingerprint is a wide vector: the sum of one vector hashed from each paragraph.
Sums don't depend on order, and a paragraph is inserted or deleted by adding or
subtracting its vector.  The first lanes, modulo 2^64, decide equality.  The others,
modulo 2^32, count hashed pieces of the paragraphs with random signs; their inner
product estimates how much text two documents share.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.common import SEGMENT_BYTES

EQUALITY_LANES = 8
LIKENESS_LANES = 256
PIECE_BYTES = 12
BREAK = b"\n"


class Fingerprint:
    """The vector sum of a multiset of paragraphs."""

    def __init__(self, text: str | bytes | None = b""):
        """The fingerprint of a whole text, whose paragraphs end at line breaks; NULL counts as empty."""
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
        self.exact = np.zeros(EQUALITY_LANES, np.uint64)
        for paragraph in data.split(BREAK):
            self.exact += np.frombuffer(hashlib.blake2b(paragraph, digest_size=8 * EQUALITY_LANES).digest(), np.uint64)
        self.pieces = piece_counts(data)

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return self._with(self.exact + other.exact, self.pieces + other.pieces)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return self._with(self.exact - other.exact, self.pieces - other.pieces)

    @classmethod
    def _with(cls, exact: np.ndarray, pieces: np.ndarray) -> Fingerprint:
        made = cls.__new__(cls)
        made.exact, made.pieces = exact, pieces
        return made

    def __str__(self) -> str:
        return base64.b64encode(self.exact.tobytes() + self.pieces.tobytes()).decode()

    @classmethod
    def parse(cls, text: str) -> Fingerprint:
        data = base64.b64decode(text)
        return cls._with(np.frombuffer(data[: 8 * EQUALITY_LANES], np.uint64), np.frombuffer(data[8 * EQUALITY_LANES :], np.uint32))

    def likeness(self, other: Fingerprint) -> float:
        """About twice the shared pieces over all pieces: 1 for equal multisets of paragraphs, 0 if nothing is shared."""
        if (self.exact == other.exact).all():
            return 1.0
        a, b = self.pieces.view(np.int32).astype(float), other.pieces.view(np.int32).astype(float)
        both = a @ a + b @ b
        return float(np.clip(2 * (a @ b) / both, 0, 1)) if both else 0.0


def piece_counts(data: bytes) -> np.ndarray:
    """Signed counts, modulo 2^32, of all ``PIECE_BYTES`` long pieces of each paragraph.

    Zero bytes after each paragraph keep pieces from crossing into the next one."""
    padded = np.frombuffer(data.replace(BREAK, bytes(PIECE_BYTES)) + bytes(PIECE_BYTES), np.uint8)
    signs = np.zeros(2 * LIKENESS_LANES, np.int64)
    # By segment, since hashing takes many times the memory of the text.
    for start in range(0, len(padded) - PIECE_BYTES, SEGMENT_BYTES):
        part = padded[start : start + SEGMENT_BYTES + PIECE_BYTES]
        n = len(part) - PIECE_BYTES
        head = np.ndarray(n, "<u8", part, strides=(1,))
        tail = np.ndarray(n, "<u4", part, offset=8, strides=(1,))
        mixed = (head ^ (tail * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        lanes = (mixed >> np.uint64(55)).astype(np.int64)[part[:n] != 0]
        signs += np.bincount(lanes, minlength=len(signs))
    signs = signs.reshape(-1, 2)
    return (signs[:, 0] - signs[:, 1]).astype(np.uint32)


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of each whole text, as text."""

    def made(texts: pa.Array) -> pa.Array:
        return pa.array([str(Fingerprint(t.as_py())) for t in texts], pa.string())

    return F.arrow_udf(made, "string")(text)


def likeness(left: str | Column, right: str | Column) -> Column:
    """How much text two fingerprinted documents share, from 0 to 1."""

    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        parse = Fingerprint.parse
        return pa.array([parse(x.as_py()).likeness(parse(y.as_py())) for x, y in zip(a, b)], pa.float64())

    return F.arrow_udf(compared, "double")(left, right)
