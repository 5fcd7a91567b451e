"""Aggregate rules: statistics, cardinality, value sets, order and distribution.

Statistic and cardinality rules add aggregate expressions to the suite's one
aggregation over the table.  Exact medians and quantiles, order rules and
distribution rules need their own shuffle each and are evaluated beside it.
Each rule yields an observed value (as text) and a success flag.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.history import with_neighbour
from tidemark.operators.stats import rank_within
from tidemark.quality.rules import Rule

STATISTICS = {
    "expect_column_min_to_be_between": lambda c: F.min(c),
    "expect_column_max_to_be_between": lambda c: F.max(c),
    "expect_column_mean_to_be_between": lambda c: F.avg(c.cast("double")),
    "expect_column_sum_to_be_between": lambda c: F.sum(c),
    "expect_column_stdev_to_be_between": lambda c: F.stddev_samp(c.cast("double")),
    "expect_column_unique_value_count_to_be_between": lambda c: F.count_distinct(c),
    "expect_column_proportion_of_unique_values_to_be_between": lambda c: F.when(
        F.count(c) > 0, F.count_distinct(c) / F.count(c)
    ),
}
SETS = {
    "expect_column_distinct_values_to_be_in_set",
    "expect_column_distinct_values_to_contain_set",
    "expect_column_distinct_values_to_equal_set",
}
RANKED = {"expect_column_median_to_be_between", "expect_column_quantile_values_to_be_between"}
ORDERED = {"expect_column_values_to_be_increasing", "expect_column_values_to_be_decreasing"}
DISTRIBUTION = {"expect_column_kl_divergence_to_be_less_than", "expect_column_chisquare_to_be_less_than"}
FUSED_RULES = set(STATISTICS) | SETS
MODE = {"expect_column_most_common_value_to_be_in_set"}
SIDE_RULES = RANKED | ORDERED | DISTRIBUTION | MODE
AGGREGATE_RULES = FUSED_RULES | SIDE_RULES


def _within(value: Column, kwargs) -> Column:
    ok = F.lit(True)
    lo, hi = kwargs.get("min_value"), kwargs.get("max_value")
    if lo is not None:
        ok = ok & ((value > F.lit(lo)) if kwargs.get("strict_min") else (value >= F.lit(lo)))
    if hi is not None:
        ok = ok & ((value < F.lit(hi)) if kwargs.get("strict_max") else (value <= F.lit(hi)))
    return F.coalesce(ok, F.lit(True))


def fused_aggregates(rule: Rule, i: int) -> list[Column]:
    """Aggregate expressions this rule adds to the suite's aggregation."""
    c = F.col(rule.column)
    if rule.expectation_type in STATISTICS:
        return [STATISTICS[rule.expectation_type](c).alias(f"__a{i}")]
    # The values of the set that occur, and one value that isn't in it: bounded by the rule, not by the column.
    text, wanted = c.cast("string"), [str(v) for v in rule.kwargs.get("value_set", [])]
    listed = text.isin(wanted)
    return [
        F.array_sort(F.collect_set(F.when(listed, text))).alias(f"__a{i}"),
        F.min(F.when(~listed, text)).alias(f"__o{i}"),
    ]


def fused_result(rule: Rule, i: int) -> tuple[Column, Column]:
    """(observed text, success) from the aggregation row.  Set rules observe the values
    of their set that occur, and the smallest other value if there is one."""
    v = F.col(f"__a{i}")
    name, kw = rule.expectation_type, rule.kwargs
    if name in STATISTICS:
        return v.cast("string"), _within(v, kw)
    none_other = F.col(f"__o{i}").isNull()
    all_found = F.size(v) == len({str(x) for x in kw.get("value_set", [])})
    if name == "expect_column_distinct_values_to_be_in_set":
        ok = none_other
    elif name == "expect_column_distinct_values_to_contain_set":
        ok = all_found
    else:
        ok = none_other & all_found
    return F.to_json(F.concat(v, F.array_compact(F.array(f"__o{i}")))), ok


def side_metric(df: DataFrame, rule: Rule) -> DataFrame:
    """One row (observed text, success) for a rule needing its own shuffle."""
    name, kw = rule.expectation_type, rule.kwargs
    if name in RANKED:
        qs = [0.5] if name == "expect_column_median_to_be_between" else list(kw["quantile_ranges"]["quantiles"])
        return _quantiles(df, rule, qs)
    if name in ORDERED:
        return _ordered(df, rule)
    if name in MODE:
        return _mode(df, rule)
    return _distribution(df, rule)


def _ranked_first(df: DataFrame, column: str) -> DataFrame:
    """``value`` and ``n``: the values that most rows hold, and how many do.  NULLs are ignored."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.join(F.broadcast(counts.agg(F.max("n").alias("n"))), "n")


def most_common(df: DataFrame, column: str, value_set) -> DataFrame:
    """One row: the most common values of ``column`` (all that tie, in byte order), the
    rows that hold each, and whether all are in ``value_set``.  NULLs are ignored.

    The row grows with the ties, so this is for columns of few values."""
    return _ranked_first(df, column).agg(
        F.array_sort(F.collect_list("value")).alias("observed_values"),
        F.coalesce(F.max("n"), F.lit(0)).alias("value_count"),
        F.coalesce(F.min(F.col("value").isin([str(v) for v in value_set])), F.lit(True)).alias("success"),
    )


def _mode(df: DataFrame, rule: Rule) -> DataFrame:
    """Whether all most common values are in the set.  Observed are those of the set, and the
    smallest other one: bounded by the rule, however many values tie."""
    listed = F.col("value").isin([str(v) for v in rule.kwargs["value_set"]])
    found = _ranked_first(df, rule.column).agg(
        F.collect_set(F.when(listed, F.col("value"))).alias("inside"), F.min(F.when(~listed, F.col("value"))).alias("outside")
    )
    observed = F.array_sort(F.concat("inside", F.array_compact(F.array("outside"))))
    return found.select(F.to_json(observed).alias("observed_value"), F.col("outside").isNull().alias("table_success"))


def _quantiles(df: DataFrame, rule: Rule, qs) -> DataFrame:
    """Exact quantiles (nearest rank; the median averages the two middle values)."""
    total = F.col("__total")
    ranks = {}
    for j, q in enumerate(qs):
        if rule.expectation_type == "expect_column_median_to_be_between":
            ranks["__lo"] = F.floor((total + 1) / 2)
            ranks["__hi"] = F.floor(total / 2) + 1
        else:
            ranks[f"__q{j}"] = F.greatest(F.lit(1), F.ceil(total * F.lit(q)))
    values = rank_within(df.withColumn("__g", F.lit(1)), ["__g"], rule.column, ranks)
    if rule.expectation_type == "expect_column_median_to_be_between":
        median = (F.col("__lo").cast("double") + F.col("__hi").cast("double")) / 2
        out = values.select(median.cast("string").alias("observed_value"), _within(median, rule.kwargs).alias("table_success"))
    else:
        bounds = rule.kwargs["quantile_ranges"]["value_ranges"]
        ok = F.lit(True)
        for j, (lo, hi) in enumerate(bounds):
            ok = ok & _within(F.col(f"__q{j}"), {"min_value": lo, "max_value": hi})
        observed = F.to_json(F.array(*[F.col(f"__q{j}").cast("double") for j in range(len(qs))]))
        out = values.select(observed.alias("observed_value"), ok.alias("table_success"))
    empty = df.sparkSession.createDataFrame([(None, True)], "observed_value string, table_success boolean")
    return out.unionByName(empty).agg(F.max("observed_value").alias("observed_value"), F.min("table_success").alias("table_success"))


def _ordered(df: DataFrame, rule: Rule) -> DataFrame:
    """Values must not decrease (or increase) from one row to the next within each
    group of ``partition_by`` in ``order_by`` order; strictness via ``strictly``."""
    kw = rule.kwargs
    groups = list(kw.get("partition_by", []))
    order = list(kw["order_by"])
    rows = df.select(*groups, *order, F.col(rule.column).alias("__v")).where(F.col("__v").isNotNull())
    rows = rows.groupBy(*groups, *order).agg(
        F.min("__v").alias("__min"), F.max("__v").alias("__max")
    )
    paired = with_neighbour(rows, groups or [], order, ["__min", "__max"])
    increasing = rule.expectation_type == "expect_column_values_to_be_increasing"
    strict = bool(kw.get("strictly"))
    if increasing:
        bad = (F.col("__min") <= F.col("prev___max")) if strict else (F.col("__min") < F.col("prev___max"))
    else:
        bad = (F.col("__max") >= F.col("prev___min")) if strict else (F.col("__max") > F.col("prev___min"))
    counts = paired.agg(F.count(F.when(bad, 1)).alias("__bad"))
    return counts.select(F.col("__bad").cast("string").alias("observed_value"), (F.col("__bad") == 0).alias("table_success"))


def _distribution(df: DataFrame, rule: Rule) -> DataFrame:
    """KL divergence or chi-square of a column's value mix against expected weights;
    values not listed, and NULLs, fall into ``other_bucket`` when it is given.  Without it
    NULLs are ignored and any other value fails the rule.  There are at most as many
    buckets as weights, and one more."""
    kw = rule.kwargs
    weights = dict(kw["weights"])
    other = kw.get("other_bucket")
    named = [k for k in weights if k != other]
    col = F.col(rule.column).cast("string")
    rows = df if other else df.where(col.isNotNull())
    counts = rows.groupBy(F.when(col.isin(named), col).otherwise(F.lit(other)).alias("bucket")).agg(F.count(F.lit(1)).alias("o"))
    spark = df.sparkSession
    expected = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "bucket string, weight double")
    both = expected.join(counts, "bucket", "full")
    both = both.withColumn("o", F.coalesce("o", F.lit(0)))
    scored = both.agg(F.collect_list(F.struct("bucket", "weight", "o")).alias("b"))
    n = F.aggregate("b", F.lit(0).cast("bigint"), lambda acc, x: acc + x["o"])
    if rule.expectation_type == "expect_column_kl_divergence_to_be_less_than":
        stat = F.aggregate(
            "b", F.lit(0.0),
            lambda acc, x: acc + F.when(x["o"] > 0, (x["o"] / n) * F.log((x["o"] / n) / x["weight"])).otherwise(0.0),
        )
    else:
        stat = F.aggregate(
            "b", F.lit(0.0), lambda acc, x: acc + F.pow(x["o"] - n * x["weight"], 2) / (n * x["weight"])
        )
    threshold = float(kw.get("threshold", math.inf))
    return scored.select(stat.cast("string").alias("observed_value"), F.coalesce(stat < threshold, F.lit(False)).alias("table_success"))
