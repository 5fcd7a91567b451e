"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared work folder and read back, so
    that later steps neither recompute it nor depend on any executor."""
    folder = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def remainder(id_column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; a NULL id counts as ''."""
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % modulus


SEGMENT_BYTES = 1 << 20


def text_segments(text: bytes | None) -> Iterator[bytes]:
    """A whole text in parts of about a megabyte, cut at ASCII white space, so a huge
    text needs little memory."""
    text, start = text or b"", 0
    while start < len(text):
        end = start + SEGMENT_BYTES
        if end < len(text):
            while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
                end += 1
        yield text[start:end]
        start = end


def word_segments(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a whole text between ASCII white space, A-Z in lower case, by segment."""
    for part in text_segments(text):
        words = part.lower().split()
        if words:
            yield words
