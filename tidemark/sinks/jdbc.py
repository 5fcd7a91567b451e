"""Truncate-and-reload publish of related tables to a relational database.

Spark has no multi-table transaction, so related tables are reloaded in an
order that keeps foreign keys valid at every step: constraints are checked on
the DataFrames first, children are emptied before their parents, and parents
are loaded before their children.  Truncation keeps each table's definition,
constraints and indexes; rows are appended in parallel by the tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def _jdbc_writer(df: DataFrame, columns: Sequence[str] | None, batch_size: int, partitions: int | None):
    out = df.select(*columns) if columns else df
    if partitions:
        out = out.coalesce(partitions)
    return out.write.option("batchsize", str(batch_size))


def truncate_table(spark, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Empty ``table`` through the JDBC driver, keeping its definition."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(f"DELETE FROM {table}")
        stmt.close()
    finally:
        conn.close()


def reload_tables(
    tables: Mapping[str, DataFrame],
    order: Sequence[str],
    url: str,
    properties: Mapping[str, str],
    columns: Mapping[str, Sequence[str]] | None = None,
    batch_size: int = 10_000,
    partitions: int | None = None,
) -> None:
    """Replace the rows of each table of ``order`` (parents first) with ``tables``.

    Children are emptied first (reverse order) so no foreign key is left
    dangling, then every table is appended in order.  ``columns`` selects the
    written columns per table; ``partitions`` bounds concurrent connections.
    """
    props = dict(properties)
    first = next(iter(tables.values()))
    spark = first.sparkSession
    for name in reversed(list(order)):
        truncate_table(spark, url, name, props)
    for name in order:
        writer = _jdbc_writer(tables[name], (columns or {}).get(name), batch_size, partitions)
        writer.mode("append").jdbc(url, name, properties=props)


def overwrite_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 10_000) -> None:
    """Overwrite one table by truncation, keeping its definition (Spark's
    ``truncate`` option)."""
    df.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size)).jdbc(
        url, table, properties=dict(properties)
    )
