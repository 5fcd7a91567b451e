"""Dictionary and child dimensions with dense ids in label order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ids import dense_ids


def dictionary_dimension(df: DataFrame, label: str, id_column: str, label_column: str | None = None, **kwargs) -> DataFrame:
    """One row per distinct value of ``label``, numbered 1..n in ascending order
    (UTF-8 byte order for text, NULL first).  Repeated rows add nothing."""
    keys = df.select(F.col(label)).distinct()
    numbered = dense_ids(keys, [label], id_column, **kwargs)
    return numbered.select(F.col(id_column).cast("int").alias(id_column), F.col(label).alias(label_column or label))


def child_dimension(
    df: DataFrame,
    child: str,
    parent: str,
    parent_dimension: DataFrame,
    parent_label: str,
    parent_id: str,
    id_column: str,
    child_label: str,
    **kwargs,
) -> DataFrame:
    """One id per distinct (child, parent) pair, numbered by child then parent,
    carrying the parent's id from ``parent_dimension``.  A child found under two
    parents gives two rows with different ids."""
    pairs = df.select(child, parent).distinct()
    numbered = dense_ids(pairs, [child, parent], id_column, **kwargs)
    parents = parent_dimension.select(F.col(parent_label).alias(parent), F.col(parent_id))
    return numbered.join(parents, parent, "inner").select(
        F.col(id_column).cast("int").alias(id_column),
        F.col(child).alias(child_label),
        F.col(parent_id),
    )


def extend_child_dimension(
    existing: DataFrame,
    df: DataFrame,
    child: str,
    parent: str,
    id_column: str,
    **kwargs,
) -> DataFrame:
    """Keep every (child, parent) pair of ``existing`` with its id and number the
    pairs new in ``df`` from the existing maximum id + 1, by child then parent.

    ``existing`` holds ``id_column``, ``child`` and ``parent``.  The result adds
    ``is_new`` to tell the pairs of this load apart.
    """
    pairs = df.select(child, parent).distinct()
    fresh = pairs.join(existing.select(child, parent), [child, parent], "left_anti")
    top = existing.agg(F.coalesce(F.max(id_column), F.lit(0)).alias("__top"))
    base = top.first()["__top"]
    numbered = dense_ids(fresh, [child, parent], id_column, start=int(base) + 1, **kwargs)
    return existing.select(F.col(id_column).cast("int"), child, parent, F.lit(False).alias("is_new")).unionByName(
        numbered.select(F.col(id_column).cast("int"), child, parent, F.lit(True).alias("is_new"))
    )
