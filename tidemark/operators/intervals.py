"""Medians over overlapping periods, without pairing the rows that overlap.

The rows of a group are sorted by value and cut into blocks.  For each distinct period of
the group every block counts its rows that overlap the period; running sums over the blocks
tell which one holds the middle, and only that block is searched for it.  The work grows
with the rows and the distinct periods, never with the overlapping pairs, and a group with
a large share of the rows is spread over many blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_folder

ROWS_PER_BLOCK = 1 << 18


class PeriodBlock:
    """Rows with a first and a last day and a value, sorted by value."""

    def __init__(self, first: np.ndarray, last: np.ndarray, values: np.ndarray):
        order = values.argsort(kind="stable")
        self.values, first, last = values[order], first[order], last[order]
        self.by_first, self.by_last = first.argsort(kind="stable"), last.argsort(kind="stable")
        self.first, self.last = first[self.by_first], last[self.by_last]

    def bounds(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many rows end before each period, and how many don't start after it."""
        return self.last.searchsorted(first, "left"), self.first.searchsorted(last, "right")

    def count(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """How many rows share a day with each period."""
        ended, started = self.bounds(first, last)
        return started - ended

    def smallest(self, first: np.ndarray, last: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The ``k``-th smallest value (from 0) among the rows that share a day with each period.

        Those rows are the ones that have started, less the ones that have ended.  Both are
        beginnings of a sorted array, so the place of the value is found bit by bit: each
        array is split by one bit of its rows' places at a time, highest first, and running
        counts tell how many of a beginning have a 0 there."""
        ended, started = self.bounds(first, last)
        a, b, k = self.by_first, self.by_last, k.copy()
        a_low, b_low = np.zeros_like(started), np.zeros_like(ended)
        place = np.zeros(len(k), np.int64)
        for bit in reversed(range(len(self.values).bit_length())):
            (a, a_zeros), (b, b_zeros) = split(a, bit), split(b, bit)
            zeros = a_zeros[started] - a_zeros[a_low] - b_zeros[ended] + b_zeros[b_low]
            one = k >= zeros
            k -= np.where(one, zeros, 0)
            place |= one.astype(np.int64) << bit
            move = lambda at, z: np.where(one, z[-1] + at - z[at], z[at])
            a_low, started, b_low, ended = move(a_low, a_zeros), move(started, a_zeros), move(b_low, b_zeros), move(ended, b_zeros)
        return self.values[place]


def split(places: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """``places`` with those that have a 0 at ``bit`` first, else in order; and how many such stood before each index."""
    ones = (places >> bit & 1).astype(bool)
    return np.concatenate([places[~ones], places[ones]]), np.concatenate([[0], np.cumsum(~ones)])


def numbered(*tables: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """First and last days of each table as numbers that also order by group.

    With them one search serves all groups of a block: rows of earlier groups count as
    started and as ended, and so drop out."""
    groups = pd.factorize(pd.concat([t["__group"] for t in tables]))[0].astype(np.int64) << 32
    parts = np.split(groups, np.cumsum([len(t) for t in tables])[:-1])
    return [(g + t["__first"].to_numpy(np.int64), g + t["__last"].to_numpy(np.int64)) for g, t in zip(parts, tables)]


def overlap_medians(rows: DataFrame, group: Sequence[str], first: str, last: str, value: str,
                    rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``rows`` with ``others``, the number of other rows of the same group whose period shares
    a day with the row's own, and ``others_median``, the median of their ``value``.

    ``first`` and ``last`` are dates, both inside the period.  The median is the mean of the
    two middle values if their number is even, NULL if there are none.  Groups compare by
    all ``group`` columns, NULL equal to NULL; equal rows count each by itself.  ``value`` and
    the dates must not be NULL.  A task holds one block and the distinct periods of its
    group, whose number the calendar bounds.
    """
    spark = rows.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        folder = work_folder(spark, name)
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    # As text, a group is one column whatever its parts are.
    key = F.to_json(F.struct(*(F.col(c).cast("string").alias(str(i)) for i, c in enumerate(group))))
    days = {"__first": F.unix_date(first), "__last": F.unix_date(last), "__value": F.col(value).cast("double"),
            "__row": F.monotonically_increasing_id()}
    keyed = stored(rows.withColumns({"__group": key, **days}), "overlap_rows")
    blocks = max(1, -(-keyed.count() // rows_per_block))
    narrow = keyed.select("__group", "__first", "__last", "__value", "__row")
    ranged = narrow.repartitionByRange(blocks, "__group", "__value", "__row").drop("__row")
    ranged = stored(ranged.withColumn("__block", F.spark_partition_id()), "overlap_blocks")

    # A group's blocks follow each other.
    spans = ranged.groupBy("__group").agg(F.min("__block").alias("a"), F.max("__block").alias("b"))
    periods = narrow.select("__group", "__first", "__last").distinct().withColumn("period", F.monotonically_increasing_id())
    periods = stored(periods.join(spans, "__group"), "overlap_periods")
    asked = periods.withColumn("__block", F.explode(F.sequence("a", "b"))).drop("a", "b")
    held = ranged.groupBy("__block")

    def count(block: pd.DataFrame, periods: pd.DataFrame) -> pd.DataFrame:
        (first, last), asked = numbered(block, periods)
        return periods.assign(n=PeriodBlock(first, last, block["__value"].to_numpy()).count(*asked))

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        (first, last), asked = numbered(block, wanted)
        values = PeriodBlock(first, last, block["__value"].to_numpy()).smallest(*asked, wanted["k"].to_numpy(np.int64))
        return pd.DataFrame({"period": wanted["period"], "i": wanted["i"], "value": values})

    schema = "__group string, __first int, __last int, period long, __block int, n long"
    counts = stored(held.cogroup(asked.groupBy("__block")).applyInPandas(count, schema), "overlap_counts")
    in_order = Window.partitionBy("period").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(in_order), F.lit(0)))
    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy("period")))
    # Without the row itself the middle lies at one of three places in a row.
    wanted = counts.withColumn("i", F.explode(F.array(*map(F.lit, range(3)))))
    wanted = wanted.withColumn("k", F.floor((F.col("total") - 2) / 2) + F.col("i") - F.col("before"))
    wanted = wanted.where("total > 1 and k >= 0 and k < n").select("__group", "__block", "__first", "__last", "period", "i", "k")
    found = held.cogroup(wanted.groupBy("__block")).applyInPandas(search, "period long, i int, value double")
    middle = found.groupBy("period").agg(*(F.max(F.when(F.col("i") == i, F.col("value"))).alias(f"__v{i}") for i in range(3)))
    totals = counts.groupBy("period").agg((F.sum("n") - 1).alias("others"))
    answers = periods.join(totals, "period").join(middle, "period", "left").drop("period", "a", "b")
    # Leaving out a row moves up what stands behind it.
    without = lambda i: F.when(F.col("__value") > F.col(f"__v{i}"), F.col(f"__v{i}")).otherwise(F.col(f"__v{i + 1}"))
    median = F.when(F.col("others") % 2 == 1, without(0)).otherwise((without(0) + without(1)) / 2)
    joined = keyed.join(answers, ["__group", "__first", "__last"])
    return joined.select(*rows.columns, "others", F.when(F.col("others") > 0, median).alias("others_median"))
