"""Current-state table maintained by merging one day of rows at a time.

A day's rows are reduced to one row per key and stored as a new part of the
table.  Reading merges the parts: keys new to the table are inserted, known keys
keep whichever row ranks first.  So merging a day costs as much as the day, not as
much as the table.  Whenever ``FANOUT`` parts that hold equally many merges have
come together, they are merged into one, which keeps the parts few and writes a
row again only a few times.  Parts that were joined stay in the folder, so that a
reader who has opened them can finish.  Ranking with ``min`` over a struct and tracking first
and last days with ``min`` and ``max`` make a merge idempotent: merging a day again
changes nothing, nor does a part that a stopped run left beside its sources.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import iso_date

KEY = "listing_id"
FANOUT = 16


class Part(NamedTuple):
    """A folder with the rows of the merges ``first`` to ``last``, one row per key."""

    first: int
    last: int
    uri: str


def _rank(df: DataFrame) -> list:
    day = iso_date("change_date")
    return [day.isNull(), -F.unix_date(day), -F.unix_date(F.col("feed_date")), F.col("listing_tech_id")]


def candidates(rows: DataFrame) -> DataFrame:
    """One row per key: the best row of ``rows`` with its first and last feed dates."""
    others = [c for c in rows.columns if c not in (KEY, "listing_tech_id", "feed_date")]
    best = F.min(F.struct(*[r.alias(f"__r{i}") for i, r in enumerate(_rank(rows))], "listing_tech_id", *others, "feed_date"))
    return rows.groupBy(KEY).agg(
        best.alias("__best"),
        F.min("feed_date").alias("first_feed_date"),
        F.max("feed_date").alias("last_feed_date"),
    )


def table_parts(spark: SparkSession, target: str) -> list[Part]:
    """The complete parts that make up the table at ``target``, oldest first."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(target)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in files.listStatus(folder) if files.exists(folder) else []:
        path = status.getPath()
        if files.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            first, last, _ = path.getName().split("-")
            found.append(Part(int(first), int(last), path.toString()))
    parts: list[Part] = []
    for part in sorted(found, key=lambda p: (p.first, -p.last)):
        if not parts or part.last > parts[-1].last:
            parts.append(part)
    return parts


def write_part(rows: DataFrame, target: str, first: int, last: int) -> Part:
    part = Part(first, last, f"{target.rstrip('/')}/{first:08d}-{last:08d}-{uuid.uuid4().hex}")
    rows.write.mode("errorifexists").parquet(part.uri)
    return part


def merged(spark: SparkSession, parts: list[Part]) -> DataFrame:
    """The rows of ``parts`` with one row per key."""
    schema = spark.read.parquet(parts[0].uri).schema
    rows = spark.read.schema(schema).parquet(*[p.uri for p in parts])
    if len(parts) == 1:
        return rows
    return rows.groupBy(KEY).agg(
        F.min("__best").alias("__best"),
        F.min("first_feed_date").alias("first_feed_date"),
        F.max("last_feed_date").alias("last_feed_date"),
    )


def join_parts(spark: SparkSession, parts: list[Part], target: str) -> Part:
    """Store neighbouring ``parts`` as one."""
    return write_part(merged(spark, parts), target, parts[0].first, parts[-1].last)


def upsert_day(spark: SparkSession, day_rows: DataFrame, target: str, parts: list[Part] | None = None) -> list[Part]:
    """Merge one day's rows into the state table at ``target``; returns the table's parts.
    A caller that merges several days passes them on, which saves listing the table."""
    parts = table_parts(spark, target) if parts is None else parts
    number = parts[-1].last + 1 if parts else 1
    parts = [*parts, write_part(candidates(day_rows), target, number, number)]
    while len(parts) >= FANOUT and len({p.last - p.first for p in parts[-FANOUT:]}) == 1:
        parts = [*parts[:-FANOUT], join_parts(spark, parts[-FANOUT:], target)]
    return parts


def upsert_days(spark: SparkSession, rows: DataFrame, target: str, day_column: str = "feed_date") -> DataFrame:
    """Merge ``rows`` into the state at ``target`` one ``day_column`` value at a
    time, in ascending order, and return the state flattened to its columns.
    In the end the stored table is a single part, with one row per key.

    ``rows`` should be cheap to filter by day (for instance a table
    partitioned by it), since each day reads only its own rows.
    """
    # One entry per calendar day present: a short work list, not data.
    days = [r[0] for r in rows.select(day_column).distinct().orderBy(day_column).collect()]
    parts = table_parts(spark, target)
    for day in days:
        day_rows = rows.where(F.col(day_column) == F.lit(day))
        if day_column != "feed_date":
            day_rows = day_rows.withColumn("feed_date", F.col(day_column))
        parts = upsert_day(spark, day_rows, target, parts)
    if len(parts) > 1:
        join_parts(spark, parts, target)
    return read_state(spark, target)


def read_state(spark: SparkSession, target: str) -> DataFrame:
    state = merged(spark, table_parts(spark, target))
    fields = [f.name for f in state.schema["__best"].dataType.fields if not f.name.startswith("__r")]
    return state.select(KEY, *[F.col(f"__best.{f}").alias(f) for f in fields], "first_feed_date", "last_feed_date")
