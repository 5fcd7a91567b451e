"""Plan shapes: pushdown, no shuffle in the silver projection, one scan for fused
rules and no Python evaluation."""

from tidemark.plans.listing import to_silver
from tidemark.quality.checks import raw_listing_suite
from tidemark.quality.suite import _fused_counts
from tidemark.quality.rules import ROW_RULES
from tidemark.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_projection_pushes_filter_and_has_no_shuffle(spark, odd):
    plan = _plan(to_silver(read_table(spark, odd, "listing_raw"), "2026-01-01"))
    assert "Exchange" not in plan
    assert "GreaterThan(listing_id,0)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fused_row_rules_scan_once(spark, odd):
    raw = read_table(spark, odd, "listing_raw")
    rules = [r for r in raw_listing_suite() if r.expectation_type in ROW_RULES]
    plan = _plan(_fused_counts(raw, rules))
    assert plan.count("FileScan parquet") == 1


def test_column_pruning_reaches_scan(spark, odd):
    raw = read_table(spark, odd, "listing_raw").select("listing_id", "zipcode").where("zipcode IS NOT NULL")
    plan = _plan(raw)
    assert "ReadSchema: struct<listing_id:bigint,zipcode:string>" in plan
    assert "IsNotNull(zipcode)" in plan


def test_latest_row_aggregates_partially_before_the_shuffle(spark, odd):
    from tidemark.plans.listing import latest_listing_rows

    silver = to_silver(read_table(spark, odd, "listing_raw"), None)
    plan = _plan(latest_listing_rows(silver))
    assert "partial_min" in plan


def _window_partitions(plan: str) -> list[str]:
    """The partition columns of each Window node.  Spark prints
    'Window [exprs], [partition], [order]', leaving out the partition group
    when there is none (then '' is returned for that node)."""
    import re

    found = []
    for line in plan.split("\n"):
        if "Window [" not in line:
            continue
        groups = re.findall(r"\[([^\[\]]*)\]", line.split("Window ", 1)[1])
        found.append(groups[1] if len(groups) >= 3 else "")
    return found


def test_price_changes_use_no_window_per_listing(spark, odd):
    from tidemark.jobs import history

    plan = _plan(history.listing_price_changes(spark, odd))
    partitions = _window_partitions(plan)
    assert partitions, "the small-input numbering window should be present"
    assert all("listing_id" not in p for p in partitions)


def test_window_parser_sees_partitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 2)], "listing_id bigint, v int")
    plan = _plan(df.withColumn("r", F.row_number().over(Window.partitionBy("listing_id").orderBy("v"))))
    assert any("listing_id" in p for p in _window_partitions(plan))


def test_hot_key_results_stay_whole(spark):
    """A third of the rows belong to one listing; every operator keeps all of them."""
    from pyspark.sql import functions as F

    from tidemark.operators.facts import latest_first, latest_per_key
    from tidemark.operators.history import with_neighbour
    from tidemark.operators.ids import number_rows

    hot = [(1, f"2024-01-{d:02d}", d * 10) for d in range(1, 29)] * 20
    cold = [(i, "2024-02-01", i) for i in range(2, 1122)]
    df = spark.createDataFrame(hot + cold, "listing_id bigint, day string, price int")
    latest = latest_per_key(df, "listing_id", latest_first(F.to_date("day")), ["day", "price"])
    assert latest.count() == 1121
    assert latest.where("listing_id = 1").first()["day"] == "2024-01-28"
    numbered = number_rows(df, ["listing_id", "day", "price"], "id", partitions=6)
    assert numbered.count() == len(hot) + len(cold)
    assert numbered.select("id").distinct().count() == len(hot) + len(cold)
    distinct = df.distinct()
    paired = with_neighbour(distinct, ["listing_id"], ["day"], ["price"], partitions=6)
    first_hot = paired.where("listing_id = 1 AND day = '2024-01-01'").first()
    assert first_hot["prev_price"] is None
    assert paired.where("listing_id = 1 AND day = '2024-01-02'").first()["prev_price"] == 10
    assert paired.where("listing_id > 1").where(F.col("prev_price").isNotNull()).count() == 0
