"""Tables laid out so that searches by any of several columns open few of their files.

Rows are ordered along a space-filling curve: each column's value is replaced by its place
among all rows, and the bits of the places are interleaved, so rows close in every column
share a file.  An index beside the rows keeps the smallest and largest value of each column
per file; a search reads it first and opens only the files that may hold rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ids import dense_ids

PLACE_BITS = 12


def place_in_order(rows: DataFrame, column: str, total: int) -> DataFrame:
    """Each distinct value of ``column`` with its ``__place``, from 0 to 2^PLACE_BITS - 1: the share of rows below it."""
    counted = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    numbered = dense_ids(counted, [column], "__first", weight="__n", start=0)
    return numbered.select(column, F.floor(F.col("__first") * 2**PLACE_BITS / max(total, 1)).cast("long").alias("__place"))


def on_curve(places: Sequence[Column]) -> Column:
    """One number out of the bits of all places, the highest bits of each first."""
    key = F.lit(0).cast("long")
    for bit in range(PLACE_BITS):
        for i, place in enumerate(places):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(place, bit).bitwiseAND(1), bit * len(places) + len(places) - 1 - i))
    return key


def write_clustered(rows: DataFrame, uri: str, columns: Sequence[str], rows_per_file: int = 1_000_000, least_files: int = 64) -> None:
    """Write ``rows`` under ``uri`` clustered by up to five ``columns``, with the index of its files.

    A value that many rows share doesn't fill a file of its own: its rows are divided by the
    other columns, then by all their values.  NULLs come first."""
    if len(columns) * PLACE_BITS > 63:
        raise ValueError(f"at most {63 // PLACE_BITS} columns")
    total = rows.count()
    placed = rows
    for i, column in enumerate(columns):
        places = place_in_order(rows, column, total).withColumnRenamed("__place", f"__place{i}")
        placed = placed.join(places, column, "left")
    key = on_curve([F.coalesce(f"__place{i}", F.lit(0).cast("long")) for i in range(len(columns))])
    files = max(least_files, -(-total // rows_per_file))
    ordered = placed.withColumn("__key", key).repartitionByRange(files, "__key", *columns, F.xxhash64(*rows.columns))
    ordered.select(*rows.columns).write.mode("errorifexists").parquet(f"{uri}/rows")
    spark = rows.sparkSession
    stored = spark.read.schema(rows.schema).parquet(f"{uri}/rows").select("_metadata.file_name", *columns)
    ranges = [f(c).alias(f"{name}_{c}") for c in columns for f, name in ((F.min, "min"), (F.max, "max"))]
    index = stored.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"), *ranges)
    # One row per file.
    index.coalesce(1).write.parquet(f"{uri}/files")


def search(spark: SparkSession, uri: str, between: Mapping[str, tuple]) -> tuple[DataFrame, int, int]:
    """The rows with each column of ``between`` inside its bounds, both included; also the number
    of files of the table and of those opened."""
    index = spark.read.parquet(f"{uri}/files")
    inside, possible = F.lit(True), F.lit(True)
    for column, (low, high) in between.items():
        inside &= F.col(column).between(low, high)
        possible &= (F.col(f"max_{column}") >= low) & (F.col(f"min_{column}") <= high)
    names = [r["file_name"] for r in index.where(possible).select("file_name").collect()]
    table = spark.read.parquet(f"{uri}/rows")
    opened = spark.read.schema(table.schema).parquet(*(f"{uri}/rows/{n}" for n in names)) if names else table.limit(0)
    return opened.where(inside), index.count(), len(names)
