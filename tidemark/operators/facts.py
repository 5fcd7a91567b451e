"""Fact tables: latest observation per entity, per-row facts and price history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ids import dense_ids, expand_blocks


def latest_per_key(df: DataFrame, key: str, rank: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``key`` keep the single row that is smallest in ``rank`` and then in the
    remaining columns left to right (NULLs first).

    This is one ``min`` over a struct, so Spark aggregates partially before the
    shuffle and a key held by a large share of the rows costs one buffer per
    task rather than one huge group.
    """
    names = list(columns or [c for c in df.columns if c != key])
    ranked = [r.alias(f"__r{i}") for i, r in enumerate(rank)]
    best = df.groupBy(key).agg(F.min(F.struct(*ranked, *[F.col(c) for c in names])).alias("__best"))
    return best.select(F.col(key), *[F.col(f"__best.{c}").alias(c) for c in names]).select(
        *[c for c in df.columns if c == key or c in names]
    )


def latest_first(date_column: Column) -> list[Column]:
    """Ranking terms that put the latest date first and NULL dates last."""
    return [date_column.isNull(), -F.unix_date(date_column)]


def attach_ids(facts: DataFrame, dimensions) -> DataFrame:
    """Replace labels by dimension ids through inner joins.

    ``dimensions`` is a list of ``(dimension, {fact column: dimension column},
    id column)``.  A fact row whose labels find no id is dropped.  Dimensions
    are small; AQE broadcasts them once their size is known at run time.
    """
    out = facts
    for dimension, on, id_column in dimensions:
        renamed = dimension.select(*[F.col(d).alias(f) for f, d in on.items()], F.col(id_column))
        out = out.join(renamed, list(on), "inner")
    return out


def price_history(
    observations: DataFrame,
    entity_ids: DataFrame,
    key: str,
    entity_id: str,
    date: str,
    price: str,
    id_column: str,
    **kwargs,
) -> DataFrame:
    """Attach each (date, price) observation to its entity id and number the rows
    1..n by (entity id, date, price).

    Equal observations are counted first, so the join and the numbering work on
    distinct triples; the repeated rows are generated again at the end.
    """
    counted = observations.groupBy(key, date, price).agg(F.count(F.lit(1)).alias("__n"))
    with_ids = counted.join(entity_ids.select(key, entity_id), key, "inner").drop(key)
    numbered = dense_ids(with_ids, [entity_id, date, price], "__first", weight="__n", **kwargs)
    return expand_blocks(numbered, "__first", "__n", id_column).select(id_column, entity_id, date, price)
