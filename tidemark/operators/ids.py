"""Dense, deterministic row numbering that never moves a table into one partition.

``row_number()`` over an unpartitioned window sends every row to one task.  At
scale we instead range-partition the distinct keys (Spark samples the keys to
balance the ranges), number rows inside each range with
``monotonically_increasing_id``, store them in the shared work folder so that
the numbering is computed exactly once, and add each range's offset from a
table with one row per range.  Repeated keys are first reduced to one row with
a multiplicity, so a hot key costs one row, and expanded again in bounded
chunks when the caller needs one id per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import default_partitions, work_folder

EXPAND_CHUNK = 100_000


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def dense_ids(
    keys: DataFrame,
    order_by: Sequence[str],
    id_column: str,
    weight: str | None = None,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``keys`` (distinct in ``order_by``) in ascending order.

    Without ``weight`` the ids are ``start, start+1, ...``.  With ``weight`` (a
    positive count column) a row's id is the first of a block of ``weight`` ids,
    as if each row stood for that many rows.  NULLs sort first; strings compare
    by UTF-8 bytes.  The result does not depend on partitioning.
    """
    reserved = {"__dense_part", "__dense_pos", "__dense_w", "__dense_offset", "__dense_size"}
    if id_column in reserved or reserved & set(keys.columns):
        raise ValueError(f"column names {sorted(reserved)} are used internally")
    w = F.col(weight) if weight else F.lit(1)
    ranges = [partitions] if partitions else []
    ranged = (
        keys.repartitionByRange(*ranges, *_order(order_by))
        .sortWithinPartitions(*_order(order_by))
        .withColumn("__dense_part", F.spark_partition_id())
        .withColumn("__dense_pos", F.monotonically_increasing_id())
        .withColumn("__dense_w", w.cast("bigint"))
    )
    folder = work_folder(keys.sparkSession, "dense_ids")
    ranged.write.parquet(folder)
    ranged = keys.sparkSession.read.schema(ranged.schema).parquet(folder)
    per_part = ranged.groupBy("__dense_part").agg(F.sum("__dense_w").alias("__dense_size"))
    offsets = per_part.withColumn(
        "__dense_offset",
        F.coalesce(F.sum("__dense_size").over(Window.orderBy("__dense_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__dense_part", "__dense_offset")
    # One row per range partition.
    joined = ranged.join(F.broadcast(offsets), "__dense_part")
    if weight:
        local = Window.partitionBy("__dense_part").orderBy("__dense_pos").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("__dense_w").over(local), F.lit(0))
    else:
        before = F.col("__dense_pos") - F.shiftleft(F.col("__dense_part").cast("bigint"), 33)
    return joined.withColumn(id_column, (F.col("__dense_offset") + before + F.lit(start)).cast("bigint")).drop(
        "__dense_part", "__dense_pos", "__dense_w", "__dense_offset"
    )


def number_rows(df: DataFrame, order_by: Sequence[str], id_column: str, **kwargs) -> DataFrame:
    """One id per row of ``df``, numbered 1..n in the order of ``order_by``.

    Rows equal in ``order_by`` are interchangeable and get consecutive ids.  The
    output holds the ``order_by`` columns and the id.  Equal rows are counted
    with a partial aggregation first, so a key held by a large share of the
    rows never lands in one task; blocks are expanded in chunks of at most
    ``EXPAND_CHUNK`` rows.
    """
    counted = df.groupBy(*order_by).agg(F.count(F.lit(1)).alias("__n"))
    numbered = dense_ids(counted, order_by, "__first", weight="__n", **kwargs)
    return expand_blocks(numbered, "__first", "__n", id_column).select(*order_by, id_column)


def expand_blocks(df: DataFrame, first: str, size: str, id_column: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Expand each row into ``size`` rows with ids ``first .. first + size - 1``.

    A block is first split into chunks of at most ``chunk`` ids, and the
    chunks are spread over partitions before the rows are generated, so one
    big block never produces all of its rows in a single task.
    """
    chunks = df.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(size) - 1) / chunk).cast("bigint")))
    )
    chunks = chunks.repartition(default_partitions(df.sparkSession), *df.columns, "__chunk")
    lo = F.col(first) + F.col("__chunk") * chunk
    hi = F.least(F.col(first) + F.col(size) - 1, lo + chunk - 1)
    return chunks.withColumn(id_column, F.explode(F.sequence(lo, hi))).drop("__chunk", first, size)
