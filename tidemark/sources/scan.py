"""Generic scan: any Spark format with options, an optional declared schema,
then a projection and a filter that Catalyst pushes into the reader."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.operators.cleansing import select_and_filter


def scan(
    spark: SparkSession,
    uri: str | Sequence[str] | None = None,
    format: str = "csv",
    options: Mapping[str, object] | None = None,
    schema: str | StructType | None = None,
    columns: Mapping[str, object] | None = None,
    filter_on: str | None = None,
) -> DataFrame:
    """Read ``uri`` (one path, several paths read as one table, or none for
    path-less connectors such as JDBC) with ``format`` and ``options``.

    With ``schema`` (a DDL string or a StructType) the declared types are used
    and nothing is inferred; unparseable CSV fields become NULL.  Without it,
    ``options`` may ask for ``inferSchema``.  ``columns`` and ``filter_on`` are
    applied as in :func:`select_and_filter`.
    """
    reader = spark.read.format(format)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    if uri is None:
        df = reader.load()
    elif isinstance(uri, str):
        df = reader.load(uri)
    else:
        df = reader.load(list(uri))
    return select_and_filter(df, columns, filter_on)
