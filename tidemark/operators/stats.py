"""Exact order statistics computed as distributed aggregations.

Values are first counted per (group, value) with a partial aggregation, so the
work is proportional to distinct values, not rows.  The distinct (group,
value) pairs are then numbered globally in sorted order with weighted dense
ids, which never sorts a group in a single task; a value's rank within its
group is its global position minus the group's first position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ids import dense_ids


def _ranked(df: DataFrame, groups: Sequence[str], value: str, times: str | None = None, **kwargs) -> DataFrame:
    """Distinct (group, value) with ``__n`` rows, ``__start`` (1-based rank of the
    value's first row within its group) and ``__total`` (the group's rows).  Each row
    of ``df`` stands for as many as its column ``times`` says."""
    if not groups:
        raise ValueError("at least one group column is needed; use a constant column for the whole table")
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg((F.sum(times) if times else F.count(F.lit(1))).alias("__n"))
    numbered = dense_ids(counted, [*groups, value], "__pos", weight="__n", **kwargs)
    firsts = numbered.groupBy(*groups).agg(F.min("__pos").alias("__first"), F.sum("__n").alias("__total"))
    joined = numbered.join(firsts, [numbered[g].eqNullSafe(firsts[g]) for g in groups])
    for g in groups:
        joined = joined.drop(firsts[g])
    return joined.withColumn("__start", F.col("__pos") - F.col("__first") + 1)


def _value_at(rank: Column, value: str) -> Column:
    """The value whose block of rows holds 1-based ``rank``."""
    inside = (F.col("__start") <= rank) & (rank < F.col("__start") + F.col("__n"))
    return F.max(F.when(inside, F.col(value)))


def exact_median(df: DataFrame, groups: Sequence[str], value: str, out: str = "median", times: str | None = None, **kwargs) -> DataFrame:
    """Median of the non-NULL ``value`` per group, as double: the middle value, or
    the mean of the two middle values when the count is even.  Groups without
    a value are absent; join back with a left join to keep them as NULL.  ``times``
    names a column with how often each row counts, for values counted beforehand."""
    ranked = _ranked(df, groups, value, times, **kwargs)
    lo = _value_at(F.floor((F.col("__total") + 1) / 2), value)
    hi = _value_at(F.floor(F.col("__total") / 2) + 1, value)
    return ranked.groupBy(*groups).agg(((lo.cast("double") + hi.cast("double")) / 2).alias(out))


def rank_within(df: DataFrame, groups: Sequence[str], value: str, ranks: Mapping[str, Column]) -> DataFrame:
    """The value at given 1-based ranks (column expressions over ``__total``, the
    group's count) of the ascending non-NULL values per group, plus ``__total``."""
    ranked = _ranked(df, groups, value)
    aggs = [F.first("__total").alias("__total")]
    for name, rank in ranks.items():
        aggs.append(_value_at(rank, value).alias(name))
    return ranked.groupBy(*groups).agg(*aggs)
