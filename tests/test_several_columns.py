"""Rules over several columns, the mode rule and JSON structures."""

import pytest
from pyspark.sql import functions as F

from tidemark.quality.checks import rule_results
from tidemark.quality.rules import Rule, has_json_structure, rules_for_columns

CASES = [
    ("expect_column_pair_values_to_be_equal", {"column_A": "a", "column_B": "b"}, 3, 2),
    ("expect_column_pair_values_A_to_be_greater_than_B", {"column_A": "a", "column_B": "b"}, 3, 2),
    ("expect_column_pair_values_A_to_be_greater_than_B", {"column_A": "a", "column_B": "b", "or_equal": True}, 3, 1),
    ("expect_column_pair_values_to_be_in_set", {"column_A": "a", "column_B": "b", "value_pairs_set": [[1, 1], [2, 1]]}, 3, 1),
    ("expect_multicolumn_sum_to_equal", {"column_list": ["a", "b"], "sum_total": 3}, 3, 1),
    ("expect_multicolumn_sum_to_equal", {"column_list": ["a", "b"], "sum_total": "t"}, 2, 0),
    ("expect_select_column_values_to_be_unique_within_record", {"column_list": ["a", "b"]}, 3, 1),
]


def table(spark):
    return spark.createDataFrame([(1, 1, 2), (2, 1, 3), (1, 2, None), (None, 2, 5)], "a int, b int, t int")


@pytest.mark.parametrize("name, kwargs, evaluated, unexpected", CASES)
def test_rules_over_several_columns(spark, name, kwargs, evaluated, unexpected):
    row = rule_results(table(spark), [Rule(name, None, kwargs)], names=["r"]).first()
    assert (row.evaluated_count, row.unexpected_count, row.success) == (evaluated, unexpected, unexpected == 0)


@pytest.mark.parametrize("values, allowed, observed, success", [
    ("aab", ["a"], '["a"]', True), ("aabb", ["a"], '["a","b"]', False), ("", ["a"], "[]", True)])
def test_mode(spark, values, allowed, observed, success):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 5, "c string")
    row = rule_results(df, [Rule("expect_column_most_common_value_to_be_in_set", "c", {"value_set": allowed})]).first()
    assert (row.observed_value, row.success) == (observed, success)


def test_mode_of_unique_values_stays_small(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("c"))
    row = rule_results(df, [Rule("expect_column_most_common_value_to_be_in_set", "c", {"value_set": ["7", "x"]})]).first()
    assert (row.observed_value, row.success) == ('["0","7"]', False)


def test_json_structure(spark):
    good = ['{}', '{"n": 5}', '{"n": 5.5, "x": [1]}', '{"n": null, "l": null}', '{"l": ["a", "b"]}', '{"l": []}', '{"N": "x"}', ' {"s": "a"} ']
    bad = ['{"n": "5"}', '{"l": "a"}', '{"l": [1]}', "[]", "5", "", "{", '{"n": 1} x', '{"n": 1}{}', "{'n': 1}", '{"s": 1}']
    df = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, want boolean")
    found = df.withColumn("got", has_json_structure(F.col("t"), {"n": "number", "s": "string", "l": "strings"})).collect()
    assert [r.t for r in found if r.got != r.want] == []


def test_share_that_must_pass(spark):
    df = spark.range(100).select(F.when(F.col("id") < 55, 1).alias("c"))
    name = "expect_column_values_to_not_be_null"
    rules = [Rule(name, "c", mostly=0.55), Rule(name, "c", mostly=0.56), Rule(name, "c", mostly=0),
             *rules_for_columns(name, "c", "x", mostly=0.5), Rule(name, "c")]
    found = {i: r.success for i, r in zip(range(5), rule_results(df, rules, names=list("01234")).orderBy("name").collect())}
    assert found == {0: True, 1: False, 2: True, 3: True, 4: False}


def test_closing_dollar_accepts_no_line_break(spark):
    df = spark.createDataFrame([("75001",), ("75001\n",)], "z string")
    row = rule_results(df, [Rule("expect_column_values_to_match_regex", "z", {"regex": r"^\d{5}$"})]).first()
    assert row.unexpected_count == 1
