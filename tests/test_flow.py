"""SQL steps, function steps, the declarative flow and the job runner."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import flow as flowjobs
from tidemark.plans.flow import function_step, run_flow, sql_step
from tidemark.plans.runner import Job, run_jobs
from tidemark.quality.rules import Rule


def test_sql_step_views_are_scoped(spark):
    t = spark.createDataFrame([(1,), (2,), (3,)], "x bigint")
    assert sql_step(spark, "SELECT sum(x) AS s FROM t", {"t": t}).first()["s"] == 6
    assert not spark.catalog.tableExists("t")
    spark.createDataFrame([(9,)], "x bigint").createOrReplaceTempView("keep")
    out = sql_step(spark, "SELECT count(*) AS n FROM keep WHERE x RLIKE '^[0-9]{1}$'", {"keep": t})
    assert out.first()["n"] == 3
    assert spark.table("keep").first()["x"] == 9
    spark.catalog.dropTempView("keep")


def test_function_step_shapes(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    assert function_step(spark, lambda df, k: df.withColumn("k", F.lit(k)), a, {"k": 5}).first()["k"] == 5
    assert function_step(spark, lambda left, right: left.unionByName(right), {"left": a, "right": b}).count() == 2
    assert function_step(spark, lambda s, n: s.range(n), None, {"n": 4}).count() == 4


def test_flow_branches_merges_and_writes(spark, scratch):
    src = os.path.join(scratch, "src.csv")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("name,age,city\nAlice,30,Paris\nBob,40,Lyon\n")
    flow = {
        "inputs": [{"name": "people", "uri": src, "options": {"header": True}, "schema": "name string, age int, city string"}],
        "checks": [{"name": "ages", "input": "adults", "rules": [Rule("expect_column_values_to_be_between", "age", {"min_value": 18})]}],
        "steps": [
            {"name": "adults", "inputs": {"p": "people"}, "sql": "SELECT * FROM p WHERE age >= 18"},
            {"name": "paris", "inputs": "adults", "function": lambda df: df.where("city = 'Paris'")},
            {"name": "merged", "inputs": {"a": "adults", "b": "paris"},
             "sql": "SELECT a.name, b.name IS NOT NULL AS in_paris FROM a LEFT JOIN b ON a.name = b.name"},
        ],
        "outputs": [{"name": "merged", "input": "merged", "uri": os.path.join(scratch, "out")}],
    }
    relations = run_flow(spark, flow)
    assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "out")).collect()) == [("Alice", True), ("Bob", False)]
    assert relations["check:ages"].first()["success"] is True
    bad = dict(flow, checks=[{"name": "c", "input": "people", "raise_on_failure": True,
                              "rules": [Rule("expect_column_values_to_be_between", "age", {"max_value": 35})]}], outputs=[])
    with pytest.raises(ValueError):
        run_flow(spark, bad)


def test_runner_order_enabled_and_errors():
    seen = []
    jobs = [Job("b", lambda: seen.append("b"), True, 2), Job("a", lambda: seen.append("a"), True, 1),
            Job("off", lambda: seen.append("off"), False, 0)]
    reports = run_jobs(jobs)
    assert seen == ["a", "b"] and [r.name for r in reports] == ["a", "b"]

    def boom():
        raise RuntimeError("stop")

    with pytest.raises(RuntimeError):
        run_jobs([Job("x", boom, True, 1), Job("y", lambda: seen.append("y"), True, 2)])
    assert "y" not in seen


def test_listing_flow_job(spark, odd):
    report = flowjobs.config_flow_run(spark, odd, load_date="2026-01-01").collect()
    raw = spark.read.parquet(f"{odd}/listing_raw.parquet").where("listing_id > 0").count()
    assert sum(r.silver_rows for r in report) == raw
    steps = flowjobs.function_step(spark, odd)
    assert steps.count() == raw and "feed_date" in steps.columns


def test_multi_relation_check_reconciles(spark):
    files = spark.createDataFrame([(1, 2), (2, 1)], "file_id int, declared int")
    rows = spark.createDataFrame([(1,), (1,), (2,), (2,)], "file_id int")
    flow = {
        "steps": [
            {"name": "files", "function": lambda s: files},
            {"name": "rows", "function": lambda s: rows},
        ],
        "checks": [{
            "name": "reconcile", "input": {"f": "files", "r": "rows"},
            "sql": "SELECT f.file_id, f.declared, count(r.file_id) AS received FROM f LEFT JOIN r USING (file_id) "
                   "GROUP BY f.file_id, f.declared",
            "rules": [Rule("declared_matches_received", None, predicate="declared = received")],
        }],
    }
    event = run_flow(spark, flow)["check:reconcile"].first()
    assert (event.unexpected_count, event.success) == (1, False)


def test_cached_steps_are_released(spark):
    flow = {
        "steps": [{"name": "once", "function": lambda s: s.range(5), "cache": True},
                  {"name": "twice", "inputs": {"o": "once"}, "sql": "SELECT id * 2 AS id FROM o", "cache": True}],
        "checks": [{"name": "ids", "input": "twice", "rules": [Rule("expect_column_values_to_not_be_null", "id")]}],
    }
    relations = run_flow(spark, flow)
    assert not any(r.storageLevel.useMemory for r in relations.values())
    assert relations["twice"].count() == 5 and relations["check:ids"].first().success
