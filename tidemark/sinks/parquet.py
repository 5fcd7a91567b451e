"""Partitioned Parquet writes.

The default replaces only the partitions present in the written rows
(dynamic partition overwrite), so loading one date never erases the others;
a static full overwrite stays available.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(
    df: DataFrame,
    uri: str,
    partition_by: Sequence[str] = ("eventdate",),
    mode: str = "overwrite",
    dynamic: bool = True,
    files_per_partition: int | None = None,
    columns: Sequence[str] | None = None,
    rebalance: bool = False,
) -> None:
    """Write ``df`` as Parquet under ``uri``, partitioned by ``partition_by`` (outer
    first).

    ``mode`` is any save mode; with ``overwrite`` and ``dynamic`` only the
    written partitions are replaced.  ``files_per_partition`` bounds the files
    in each partition directory: rows are spread over that many hash buckets
    per partition value, and each bucket is written by one task.  ``columns``
    selects the written columns (partition columns included).

    ``rebalance`` asks AQE to regroup rows by the partition columns before the
    write, splitting large partition values and merging small ones into
    reasonably sized files.  Use it when rows of many partition values are
    spread over the input tasks, where every task would otherwise write a
    small file per value it holds; it costs one shuffle, so a write of a
    single partition value (a daily load) goes without it.
    """
    out = df.select(*columns) if columns else df
    missing = [p for p in partition_by if p not in out.columns]
    if missing:
        raise ValueError(f"partition columns not in the written columns: {missing}")
    if files_per_partition:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in out.columns]), F.lit(files_per_partition))
        out = out.repartition(*[F.col(p) for p in partition_by], salt)
    elif rebalance:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.partitionBy(*partition_by).parquet(uri)


def stamp_date(df: DataFrame, day: str, column: str = "eventdate") -> DataFrame:
    """Add (or replace) the load-date column with a literal yyyy-MM-dd text."""
    return df.withColumn(column, F.lit(day))
