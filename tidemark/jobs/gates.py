"""Jobs that act on quality results: files held back by their own checks, and rules derived
from earlier deliveries."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.loads import read_snapshot
from tidemark.jobs.silver import raw_listings, today
from tidemark.plans.listing import to_silver
from tidemark.quality.checks import catalogue_rules, rule_results
from tidemark.quality.groups import grouped_results
from tidemark.schemas import EVENT_SCHEMA
from tidemark.session import work_folder
from tidemark.sinks.parquet import write_partitioned
from tidemark.sources.tables import read_table


def group_events(results: DataFrame, rules, group: str, dataset: str, run_id: str) -> DataFrame:
    """Quality events of a suite evaluated per group, with the group's value; without samples."""
    info = results.sparkSession.createDataFrame(
        [(i, r.check, r.expectation_type, r.column) for i, r in enumerate(rules)],
        "rule_key int, check_name string, expectation_type string, column_name string")
    joined = results.join(F.broadcast(info), "rule_key")
    checks = joined.groupBy(F.col(group).alias("__group"), F.col("check_name").alias("__check")).agg(F.min("success").alias("success_overall"))
    joined = joined.join(checks, joined[group].eqNullSafe(checks["__group"]) & (joined["check_name"] == checks["__check"]))
    percent = 100.0 * F.col("unexpected_count") / F.col("evaluated_count")
    events = joined.withColumn("checked_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(microsecond=0))).withColumns({
        "run_id": F.lit(run_id), "dataset": F.lit(dataset), "unexpected_percent": F.when(F.col("evaluated_count") > 0, percent)})
    fields = [F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA]
    return events.select(group, "check_name", *fields)


def gate_files(raw: DataFrame, rules, load_date: str, target: str) -> DataFrame:
    """Check each delivery file of ``raw`` by itself and send its rows on by the outcome.

    Under ``target``, ``silver`` gets the silver rows of files that pass all rules,
    ``quarantine`` the unchanged rows of the others, and ``quality_events`` an event per file
    and rule as NDJSON.  Returns the decision and the rows of each file."""
    spark = raw.sparkSession
    results = grouped_results(raw, rules, "file_id").persist()
    failed = group_events(results, rules, "file_id", "listing_raw", str(uuid.uuid4())).persist()
    try:
        failed.write.mode("errorifexists").option("ignoreNullFields", False).partitionBy("check_name").json(f"{target}/quality_events")
        names = failed.where("not success").groupBy("file_id").agg(F.sort_array(F.collect_set("check_name")).alias("failed_checks"))
        rows = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("row_count")).join(names, "file_id", "left")
        rows.write.mode("errorifexists").parquet(f"{target}/decisions")
    finally:
        failed.unpersist()
        results.unpersist()
    decisions = spark.read.parquet(f"{target}/decisions")
    rejected = decisions.where("failed_checks is not null").select("file_id")
    write_partitioned(to_silver(raw.join(rejected, "file_id", "left_anti"), load_date), f"{target}/silver", ["eventdate"])
    raw.join(rejected, "file_id", "left_semi").select(*raw.columns).write.mode("errorifexists").parquet(f"{target}/quarantine")
    silver = read_snapshot(spark, f"{target}/silver", load_date).groupBy("file_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    accepted = F.col("failed_checks").isNull()
    return decisions.join(silver, "file_id", "left").select(
        "file_id", "row_count", accepted.alias("accepted"),
        F.coalesce("failed_checks", F.array().cast("array<string>")).alias("failed_checks"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        F.when(accepted, F.lit(0)).otherwise(F.col("row_count")).cast("bigint").alias("quarantined_rows"),
    )


def file_quality_gate(spark: SparkSession, root: str, load_date: str | None = None, target: str | None = None) -> DataFrame:
    """Files that miss a catalogue threshold go to quarantine as a whole, the others to silver."""
    catalogue = read_table(spark, root, "check_rule").where("mostly is not null")
    return gate_files(raw_listings(spark, root), catalogue_rules(catalogue, "listing_raw"), load_date or today(), target or work_folder(spark, "file_gate"))


RANGE_COLUMNS = ["price", "site_area", "floor", "room_count", "balcony_count", "terrace_count", "build_year", "terrace_area"]
SET_COLUMNS = ["transaction_type", "item_type", "item_subtype", "has_garden", "has_passenger_lift", "is_new_construction", "has_cellar",
               "is_furnished"]
BETWEEN, IN_SET = "expect_column_values_to_be_between", "expect_column_values_to_be_in_set"


def derive_rules(reference: DataFrame, ranges: list[str], sets: list[str], dataset: str) -> DataFrame:
    """Rules that ``reference`` itself passes, in the form of the rule catalogue.

    A number must lie between the smallest and largest value seen, a label among those seen.
    A column without values gets an empty set, which no value meets."""
    seen = reference.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ranges for f in (F.min, F.max)),
                         *(F.sort_array(F.collect_set(c)).alias(c) for c in sets)).first()
    rules = []
    for c in ranges:
        low, high = seen[f"min_{c}"], seen[f"max_{c}"]
        given = {"value_set": []} if low is None else {"min_value": float(low), "max_value": float(high)}
        rules.append((IN_SET if low is None else BETWEEN, c, given))
    rules += [(IN_SET, c, {"value_set": seen[c]}) for c in sets]
    return reference.sparkSession.createDataFrame(
        [(i, "check_earlier_values", dataset, rule, c, json.dumps(given), None) for i, (rule, c, given) in enumerate(rules, 1)],
        "rule_id int, check_name string, dataset string, rule string, column_name string, rule_kwargs string, mostly double")


def derived_rule_suite(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rules derived from the files of 2024, stored for later runs, and how those of 2025 meet them."""
    days = read_table(spark, root, "feed_file").select("file_id", F.year("feed_date").alias("year"))
    raw = raw_listings(spark, root).select("file_id", *RANGE_COLUMNS, *SET_COLUMNS).join(days, "file_id")
    folder = target or work_folder(spark, "derived_rules")
    derive_rules(raw.where("year = 2024"), RANGE_COLUMNS, SET_COLUMNS, "listing_raw").coalesce(1).write.mode("errorifexists").parquet(folder)
    rules = catalogue_rules(spark.read.parquet(folder), "listing_raw")
    bounds = [(r.column, BETWEEN if r.column in RANGE_COLUMNS else IN_SET, r.kwargs.get("min_value"), r.kwargs.get("max_value"),
               None if r.column in RANGE_COLUMNS else r.kwargs["value_set"]) for r in rules]
    given = spark.createDataFrame(bounds, "column_name string, expectation_type string, min_value double, max_value double, value_set array<string>")
    results = rule_results(raw.where("year = 2025"), rules).drop("expectation_type")
    return given.join(results, "column_name").select(
        "expectation_type", "column_name", F.col("min_value").cast("decimal(14,2)"), F.col("max_value").cast("decimal(14,2)"), "value_set",
        "evaluated_count", "unexpected_count", "unexpected_percent", (F.col("unexpected_count") == 0).alias("success"))


_DAYS = "d AS (SELECT r.*, year(f.feed_date) AS y FROM listing_raw r JOIN feed_file f ON f.file_id = r.file_id)"
_RANGE = """SELECT '{t}' AS expectation_type, '{c}' AS column_name, CAST(lo AS DECIMAL(14,2)) AS min_value, CAST(hi AS DECIMAL(14,2)) AS max_value,
  CAST(NULL AS VARCHAR[]) AS value_set, e, CASE WHEN lo IS NULL THEN e ELSE u END AS u
FROM (SELECT min({c}) AS lo, max({c}) AS hi FROM d WHERE y = 2024),
  LATERAL (SELECT count({c}) AS e, count(*) FILTER (WHERE {c} < lo OR {c} > hi) AS u FROM d WHERE y = 2025)"""
_SET = """SELECT '{t}', '{c}', NULL, NULL, coalesce((SELECT list(v ORDER BY v) FROM (SELECT DISTINCT {c} AS v FROM d WHERE y = 2024 AND {c} IS NOT NULL)), []),
  count({c}), count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM d WHERE y = 2024 AND {c} IS NOT NULL)) FROM d WHERE y = 2025"""
DERIVED_RULE_SUITE_SQL = f"WITH {_DAYS}, r AS (" + " UNION ALL ".join(
    [_RANGE.format(t=BETWEEN, c=c) for c in RANGE_COLUMNS] + [_SET.format(t=IN_SET, c=c) for c in SET_COLUMNS]
) + ") SELECT expectation_type, column_name, min_value, max_value, value_set, e, u, CASE WHEN e > 0 THEN 100.0 * u / e END, u = 0 FROM r"
