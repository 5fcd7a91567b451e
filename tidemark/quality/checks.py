"""Check suites of the listing jobs and a compact per-rule result table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.quality.rules import Rule, enough_pass, parse_kwargs, rules_for_columns
from tidemark.quality.suite import rule_metrics
from tidemark.schemas import RAW_LISTING_COLUMNS

# Raw columns the listing jobs require to be present (all but the subtype and the description).
REQUIRED_COLUMNS = [c for c in RAW_LISTING_COLUMNS if c not in ("item_subtype", "description_fr")]


def raw_listing_suite() -> list[Rule]:
    """The raw feed's checks: not-null on required columns, unique id, zipcode prefix."""
    return (
        rules_for_columns("expect_column_values_to_not_be_null", REQUIRED_COLUMNS, "check_null_values")
        + rules_for_columns("expect_column_values_to_be_unique", ["listing_id"], "check_duplicate_values")
        + rules_for_columns(
            "expect_column_values_to_match_regex", ["zipcode"], "check_zip_code_values", regex=r"^\d{5}"
        )
    )


def silver_listing_suite() -> list[Rule]:
    """The gold job's checks on silver: not-null on the key and required columns,
    uniqueness of each id separately."""
    return rules_for_columns(
        "expect_column_values_to_not_be_null", ["listing_tech_id"] + REQUIRED_COLUMNS, "check_null_values"
    ) + rules_for_columns("expect_column_values_to_be_unique", ["listing_tech_id", "listing_id"], "check_duplicate_values")


def catalogue_rules(catalogue: DataFrame, dataset: str) -> list[Rule]:
    """Rules of one dataset from the rule catalogue (a small configuration table).

    An unknown rule name is an error when the suite is evaluated."""
    rows = catalogue.where(F.col("dataset") == dataset).orderBy("rule_id").collect()
    return [
        Rule(
            r["rule"],
            r["column_name"],
            parse_kwargs(r["rule_kwargs"]),
            mostly=r["mostly"],
            check=r["check_name"],
            rule_id=r["rule_id"],
        )
        for r in rows
    ]


def rule_results(df: DataFrame, rules: Sequence[Rule], names: Sequence[str] | None = None) -> DataFrame:
    """Per rule (in a column ``name``, default the column name): element, evaluated
    and unexpected counts, the percentage over evaluated rows and success."""
    rules = list(rules)
    metrics, _ = rule_metrics(df, rules)
    spark = df.sparkSession
    labels = names or [r.column for r in rules]
    info = spark.createDataFrame(
        [(i, label, r.expectation_type, r.column, r.share) for i, (r, label) in enumerate(zip(rules, labels))],
        "rule_key int, name string, expectation_type string, column_name string, mostly double",
    )
    e, u = F.col("evaluated_count"), F.col("unexpected_count")
    return info.join(metrics, "rule_key").select(
        "name",
        "expectation_type",
        "column_name",
        "element_count",
        "evaluated_count",
        "unexpected_count",
        F.when(e > 0, 100.0 * u / e).alias("unexpected_percent"),
        F.coalesce(F.col("table_success"), enough_pass(e, u, F.col("mostly"))).alias("success"),
        "observed_value",
    )
