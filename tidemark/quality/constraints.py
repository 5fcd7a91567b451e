"""Key and referential constraints of the gold star, checked before publishing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def key_violations(df: DataFrame, keys: Sequence[str], not_null: bool = True) -> DataFrame:
    """Rows with a NULL key part (when ``not_null``) or whose key occurs more than
    once; every row of a repeated key counts.  One grouping: rows with a NULL
    part form groups of their own, counted in full.  One row, ``violation_count``."""
    any_null = None
    for k in keys:
        part = F.col(k).isNull()
        any_null = part if any_null is None else (any_null | part)
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    repeated = ~any_null & (F.col("__n") > 1)
    bad = (any_null | repeated) if not_null else repeated
    return groups.agg(F.coalesce(F.sum(F.when(bad, F.col("__n"))), F.lit(0)).cast("bigint").alias("violation_count"))


def orphan_violations(child: DataFrame, keys: Mapping[str, str], parent: DataFrame) -> DataFrame:
    """Child rows with a NULL key or a key absent from ``parent`` ({child col: parent col})."""
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in keys.items()]).distinct()
    cond = None
    for c in keys:
        part = F.col(c).isNull()
        cond = part if cond is None else (cond | part)
    nulls = child.where(cond).select(*keys)
    present = child
    for c in keys:
        present = present.where(F.col(c).isNotNull())
    orphans = present.select(*keys).join(parent_keys, list(keys), "left_anti")
    return nulls.unionByName(orphans).agg(F.count(F.lit(1)).cast("bigint").alias("violation_count"))


def null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = None
    for c in columns:
        part = F.col(c).isNull()
        cond = part if cond is None else (cond | part)
    return df.agg(F.count(F.when(cond, 1)).cast("bigint").alias("violation_count"))


def child_violations(child: DataFrame, foreign_keys, not_null=()) -> DataFrame:
    """Foreign-key and not-null violations of one child table in a single pass.

    ``foreign_keys`` is a list of ``(name, {child col: parent col}, parent)``.
    Each parent's distinct keys are left-joined with a marker (AQE broadcasts
    the marker when its measured size is under the broadcast threshold), and
    one aggregation counts the child rows
    whose key is NULL or unmatched, per constraint, and the rows with a NULL
    in each ``(name, columns)`` of ``not_null``.  One row, a column per
    constraint.
    """
    out = child
    aggs = []
    for i, (name, keys, parent) in enumerate(foreign_keys):
        marker = parent.select(*[F.col(p).alias(f"__k{i}_{j}") for j, p in enumerate(keys.values())]).distinct()
        marker = marker.withColumn(f"__m{i}", F.lit(True))
        cond = None
        for j, c in enumerate(keys):
            part = out[c] == marker[f"__k{i}_{j}"]
            cond = part if cond is None else (cond & part)
        out = out.join(marker, cond, "left")
        missing = F.col(f"__m{i}").isNull()
        for c in keys:
            missing = missing | F.col(c).isNull()
        aggs.append(F.count(F.when(missing, 1)).cast("bigint").alias(name))
    for name, columns in not_null:
        cond = None
        for c in columns:
            part = F.col(c).isNull()
            cond = part if cond is None else (cond | part)
        aggs.append(F.count(F.when(cond, 1)).cast("bigint").alias(name))
    return out.agg(*aggs)


def star_violations(gold: Mapping[str, DataFrame]) -> DataFrame:
    """One row per constraint of the star with its violation count.

    Primary and unique keys take one grouping each; all foreign keys and
    not-null columns of a child table are counted in one pass over it.
    """
    tt, it, ist = gold["transaction_type"], gold["item_type"], gold["item_sub_type"]
    prop, hist = gold["property"], gold["historique_price"]
    keys = [
        ("pk_transaction_type", key_violations(tt, ["id_transaction_type"])),
        ("pk_item_type", key_violations(it, ["id_item_type"])),
        ("pk_item_sub_type", key_violations(ist, ["id_item_sub_type"])),
        ("pk_property", key_violations(prop, ["id_property"])),
        ("pk_historique_price", key_violations(hist, ["id_historique_price"])),
        ("uq_item_sub_type", key_violations(ist, ["id_item_type", "libelle_item_sub_type"], not_null=False)),
    ]
    children = [
        child_violations(ist, [("fk_item_sub_type_item_type", {"id_item_type": "id_item_type"}, it)]),
        child_violations(
            prop,
            [
                ("fk_property_transaction_type", {"id_transaction_type": "id_transaction_type"}, tt),
                ("fk_property_item_type", {"id_item_type": "id_item_type"}, it),
                ("fk_property_item_sub_type", {"id_item_sub_type": "id_item_sub_type"}, ist),
            ],
        ),
        child_violations(
            hist,
            [("fk_historique_price_property", {"id_property": "id_property"}, prop)],
            [("nn_historique_price", ["change_date", "change_price"])],
        ),
    ]
    frames = [df.select(F.lit(name).alias("constraint_name"), "violation_count") for name, df in keys]
    for row in children:
        frames.append(
            row.select(
                F.inline(F.array(*[F.struct(F.lit(c).alias("constraint_name"), F.col(c).alias("violation_count")) for c in row.columns]))
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raise_on_violations(violations: DataFrame) -> None:
    """Raise when any constraint has violations; used to block a publish."""
    bad = violations.where(F.col("violation_count") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['constraint_name']}={r['violation_count']}" for r in bad)
        raise ValueError(f"gold constraints violated: {detail}")
