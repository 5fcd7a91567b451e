"""Sequence operators over entity histories that stay balanced under skew.

``lag`` over ``Window.partitionBy(entity)`` sorts each entity in one task, so
an entity holding a large share of the rows becomes one huge task.  Here the
rows are numbered globally in (entity, order) with distributed dense ids, and
a row's neighbour is found by an equi-join on ``id - 1`` (or ``id + 1``),
which Spark spreads evenly because the ids are unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ids import dense_ids
from tidemark.session import work_folder


def with_neighbour(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    direction: int = -1,
    prefix: str = "prev_",
    **kwargs,
) -> DataFrame:
    """Add the ``carry`` columns of the previous (``direction=-1``) or next
    (``direction=1``) row of the same entity, NULL for the first (last) row.

    ``df`` must be distinct in ``entity + order``.
    """
    keys = list(entity) + list(order)
    numbered = dense_ids(df, keys, "__seq", **kwargs)
    other = numbered.select(
        (F.col("__seq") - F.lit(direction)).alias("__seq"),
        *[F.col(e).alias(f"__n_{e}") for e in entity],
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
    )
    joined = numbered.join(other, "__seq", "left")
    same = F.lit(True)
    for e in entity:
        same = same & F.col(e).eqNullSafe(F.col(f"__n_{e}"))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in carry],
    )
    return out


def as_of(rows: DataFrame, states: DataFrame, entity: str, time: str, since: str, carry: Sequence[str]) -> DataFrame:
    """``rows`` with the ``carry`` columns of their entity's latest state at ``time``: the one
    with the largest ``since`` not after it, NULL if there is none yet.

    Both tables are sorted together by entity and time over ranges, so an entity with a large
    share of the rows is spread over tasks.  The latest state is carried down each range, and
    from range to range by a table with one row per range.  ``states`` must be distinct in
    ``entity`` and ``since``; ``rows`` may repeat, and their NULL entities or times find nothing.
    """
    state = F.struct(F.col(entity).alias("entity"), *(F.col(c) for c in carry))
    empty = F.lit(None).cast(states.select(state.alias("s")).schema["s"].dataType)
    marks = states.select(F.col(entity).alias("__entity"), F.col(since).alias("__time"), F.lit(0).alias("__kind"), state.alias("__state"),
                          F.lit(None).cast(rows.select(F.struct("*").alias("r")).schema["r"].dataType).alias("__row"))
    asked = rows.select(F.col(entity).alias("__entity"), F.col(time).alias("__time"), F.lit(1).alias("__kind"), empty.alias("__state"),
                        F.struct("*").alias("__row"))
    order = ["__entity", "__time", "__kind"]
    ranged = marks.unionByName(asked).repartitionByRange(*order, F.xxhash64("__row")).sortWithinPartitions(*order)
    ranged = ranged.withColumn("__range", F.spark_partition_id()).withColumn("__place", F.monotonically_increasing_id())
    folder = work_folder(rows.sparkSession, "as_of")
    ranged.write.parquet(folder)
    ranged = rows.sparkSession.read.schema(ranged.schema).parquet(folder)
    last = ranged.where("__kind = 0").groupBy("__range").agg(F.max_by("__state", "__place").alias("__last"))
    ranges = ranged.select("__range").distinct().join(last, "__range", "left")
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    ranges = ranges.select("__range", F.last("__last", ignorenulls=True).over(earlier).alias("__before"))
    down = Window.partitionBy("__range").orderBy("__place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranged.withColumn("__state", F.last("__state", ignorenulls=True).over(down)).where("__kind = 1")
    found = found.join(F.broadcast(ranges), "__range").withColumn("__state", F.coalesce("__state", "__before"))
    known = (F.col("__state.entity") == F.col("__entity")) & F.col("__time").isNotNull()
    return found.select("__row.*", *(F.when(known, F.col(f"__state.{c}")).alias(c) for c in carry))
