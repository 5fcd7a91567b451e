"""File gates and derived rules."""

import pytest
from pyspark.sql import functions as F

from comparison import assert_same
from tidemark.jobs import gates
from tidemark.jobs.loads import read_snapshot
from tidemark.jobs.silver import raw_listings
from tidemark.plans.listing import to_silver
from tidemark.quality.checks import rule_results
from tidemark.quality.groups import grouped_results
from tidemark.quality.rules import Rule
from tidemark.sources.tables import read_table

RULES = [
    Rule("expect_column_values_to_be_between", "price", {"min_value": 1, "max_value": 10**6}, mostly=0.95, check="price"),
    Rule("expect_column_values_to_be_unique", "listing_id", mostly=0.5, check="ids"),
    Rule("expect_column_values_to_not_be_null", "zipcode", check="zip"),
    Rule("expect_table_row_count_to_be_between", None, {"min_value": 40}, check="size"),
    Rule("expect_column_values_to_not_be_null", None, check="no column"),
]


def test_each_group_counts_as_a_table(spark, odd):
    raw = raw_listings(spark, odd).persist()
    got = {(r.file_id, r.rule_key): (r.evaluated_count, r.unexpected_count, r.success) for r in grouped_results(raw, RULES, "file_id").collect()}
    files = [r.file_id for r in raw.select("file_id").distinct().collect()]
    assert len(got) == len(files) * len(RULES)
    for f in sorted(files)[:3]:
        want = rule_results(raw.where(F.col("file_id") == f), RULES, [str(i) for i in range(len(RULES))]).collect()
        assert {int(r.name): (r.evaluated_count, r.unexpected_count, r.success) for r in want} == {i: got[f, i] for i in range(len(RULES))}
    with pytest.raises(ValueError):
        grouped_results(raw, [Rule("expect_column_mean_to_be_between", "price")], "file_id")


@pytest.mark.parametrize("extra", [[], [Rule("expect_table_row_count_to_be_between", None, {"max_value": 4000}, check="size")]])
def test_rejected_files_leave_no_row_in_silver(spark, odd, scratch, extra):
    raw = raw_listings(spark, odd)
    if extra:
        rules, got = extra, gates.gate_files(raw, extra, "2026-02-03", f"{scratch}/gate").collect()
    else:
        rules = gates.catalogue_rules(read_table(spark, odd, "check_rule").where("mostly is not null"), "listing_raw")
        got = gates.file_quality_gate(spark, odd, "2026-02-03", f"{scratch}/gate").collect()
    failed = {}
    for r in grouped_results(raw, rules, "file_id").where("not success").collect():
        failed.setdefault(r.file_id, set()).add(rules[r.rule_key].check)
    sizes = {r.file_id: r["count"] for r in raw.groupBy("file_id").count().collect()}
    silver = {r.file_id: r["count"] for r in to_silver(raw, None).groupBy("file_id").count().collect()}
    assert failed and (not extra or len(failed) < len(sizes))
    assert {r.file_id: tuple(r[1:]) for r in got} == {
        f: (n, False, sorted(failed[f]), 0, n) if f in failed else (n, True, [], silver.get(f, 0), 0) for f, n in sizes.items()}
    held = spark.read.parquet(f"{scratch}/gate/quarantine")
    assert held.exceptAll(raw).count() == 0 and held.count() == sum(sizes[f] for f in failed)
    assert read_snapshot(spark, f"{scratch}/gate/silver", "2026-02-03").count() == sum(n for f, n in silver.items() if f not in failed)
    assert spark.read.json(f"{scratch}/gate/quality_events").count() == len(sizes) * len(rules)


def test_without_rules_every_file_passes(spark, odd, scratch):
    raw = raw_listings(spark, odd)
    assert all(r.accepted for r in gates.gate_files(raw, [], "2026-02-03", f"{scratch}/gate").collect())


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_derived_rules(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(gates.derived_rule_suite(spark, root), gates.DERIVED_RULE_SUITE_SQL, root)


def test_a_column_without_earlier_values_fails(spark, scratch):
    earlier = spark.createDataFrame([], "price decimal(14,2), city string")
    gates.derive_rules(earlier, ["price"], ["city"], "listing_raw").write.parquet(f"{scratch}/rules")
    rules = gates.catalogue_rules(spark.read.parquet(f"{scratch}/rules"), "listing_raw")
    now = spark.createDataFrame([(1.0, "a"), (None, None)], "price double, city string").select(F.col("price").cast("decimal(14,2)"), "city")
    assert [(r.evaluated_count, r.unexpected_count, r.success) for r in rule_results(now, rules).collect()] == [(1, 1, False)] * 2
