"""A rule suite evaluated for each group of a table as if the group were a table of its own.

All row rules and row counts of all groups come from one aggregation, so a table of many
delivered files is read once, however many files it holds.  Uniqueness rules add one
shuffle on (group, rule, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.quality.rules import ROW_RULES, TABLE_RULES, UNIQUE_RULES, Rule, enough_pass, row_test, validate_rule
from tidemark.quality.suite import _missing_column, _table_metric, _value_counts


def grouped_results(df: DataFrame, rules: Sequence[Rule], group: str) -> DataFrame:
    """One row per value of ``group`` and rule: ``rule_key`` (the rule's position, from 0),
    ``element_count, evaluated_count, unexpected_count`` and ``success``.

    Row, table and uniqueness rules are known; a statistic of a column can't be asked per
    group.  A column rule without a column fails.  Without rules the result is empty.
    """
    rules = list(rules)
    for r in rules:
        validate_rule(r)
        if r.predicate is None and r.expectation_type not in ROW_RULES | TABLE_RULES | UNIQUE_RULES:
            raise ValueError(f"not a rule for groups: {r.expectation_type}")
    aggs, results, uniques = [F.count(F.lit(1)).alias("rows")], [], {}
    metric = lambda key, evaluated, unexpected, success: F.struct(
        F.lit(key).alias("rule_key"), evaluated.cast("bigint").alias("evaluated_count"),
        unexpected.cast("bigint").alias("unexpected_count"), success.alias("success"))
    none = F.lit(None)
    for i, r in enumerate(rules):
        if r.predicate is None and (_missing_column(r) or r.expectation_type in TABLE_RULES):
            results.append(metric(i, none, none, _table_metric(df, r, F.col("rows"))["s"]))
        elif r.predicate is None and r.expectation_type in UNIQUE_RULES:
            uniques[i] = r
        else:
            t = row_test(r, df)
            aggs += [F.count(F.when(t.evaluated, 1)).alias(f"e{i}"), F.count(F.when(t.evaluated & t.unexpected, 1)).alias(f"u{i}")]
            results.append(metric(i, F.col(f"e{i}"), F.col(f"u{i}"), enough_pass(F.col(f"e{i}"), F.col(f"u{i}"), F.lit(r.share))))
    counted = df.groupBy(group).agg(*aggs)
    shape = "array<struct<rule_key:int,evaluated_count:bigint,unexpected_count:bigint,success:boolean>>"
    found = counted.select(group, F.col("rows").alias("element_count"), F.inline(F.array(*results).cast(shape)))
    if not uniques:
        return found
    values = _value_counts(df, [], list(uniques.values()), {id(r): i for i, r in uniques.items()}, [group])
    repeated = values.groupBy(group, "rule_key").agg(
        F.sum("count").alias("e"), F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0)).alias("u"))
    keys = counted.select(F.col(group).alias("__group"), F.col("rows").alias("element_count"), F.explode(F.array(*map(F.lit, uniques))).alias("__key"))
    joined = keys.join(repeated, keys["__group"].eqNullSafe(repeated[group]) & (keys["__key"] == repeated["rule_key"]), "left")
    share = F.element_at(F.create_map(*(F.lit(x) for i, r in uniques.items() for x in (i, r.share))), F.col("__key"))
    e, u = F.coalesce("e", F.lit(0)), F.coalesce("u", F.lit(0))
    return found.unionByName(joined.select(
        F.col("__group").alias(group), "element_count", F.col("__key").alias("rule_key"),
        e.alias("evaluated_count"), u.alias("unexpected_count"), enough_pass(e, u, share).alias("success")))
