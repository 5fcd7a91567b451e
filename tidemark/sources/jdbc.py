"""Parallel reads of relational tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Minimum and maximum of a numeric column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    lower: int | None = None,
    upper: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on the numeric
    ``column``.  Bounds only shape the ranges (rows outside them are still
    read, by the first and last range); missing bounds are asked from the
    database first."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if lower is None or upper is None:
        lower, upper = column_bounds(spark, url, table, column, props)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=max(upper, lower + 1),
        numPartitions=num_partitions, properties=props,
    )
