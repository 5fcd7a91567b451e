"""Sinks: dated Parquet overwrite, layout control and NDJSON quality events."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from tidemark.quality.rules import Rule
from tidemark.quality.suite import rule_events
from tidemark.schemas import EVENT_COLUMNS
from tidemark.sinks.events import read_events, write_events
from tidemark.sinks.parquet import stamp_date, write_partitioned


def test_dynamic_overwrite_keeps_other_dates(spark, scratch):
    uri = os.path.join(scratch, "t")
    day1 = stamp_date(spark.createDataFrame([(1,), (2,)], "v int"), "2024-01-01")
    day2 = stamp_date(spark.createDataFrame([(3,)], "v int"), "2024-01-02")
    write_partitioned(day1, uri)
    write_partitioned(day2, uri)
    write_partitioned(day2, uri)
    back = spark.read.schema("v int, eventdate string").parquet(uri)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-02")]
    write_partitioned(day2, uri, dynamic=False)
    assert spark.read.parquet(uri).count() == 1


def test_layout_nesting_file_bound_and_modes(spark, scratch):
    uri = os.path.join(scratch, "layout")
    df = spark.range(2000).select(
        F.col("id"), (F.col("id") % 3).cast("string").alias("kind"), F.lit("2024-01-01").alias("eventdate"), F.lit("x").alias("junk")
    ).repartition(16)
    write_partitioned(df, uri, ["kind", "eventdate"], files_per_partition=2, columns=["id", "kind", "eventdate"])
    for kind in ("0", "1", "2"):
        files = glob.glob(os.path.join(uri, f"kind={kind}", "eventdate=2024-01-01", "*.parquet"))
        assert 1 <= len(files) <= 2
    back = spark.read.parquet(uri)
    assert back.count() == 2000 and "junk" not in back.columns
    write_partitioned(df, uri, ["kind", "eventdate"], mode="append", columns=["id", "kind", "eventdate"])
    assert spark.read.parquet(uri).count() == 4000


def test_events_round_trip_with_explicit_nulls(spark, scratch):
    df = spark.createDataFrame([("a",), (None,), ("a",)], "v string")
    rules = [
        Rule("expect_column_values_to_be_unique", "v", check="dup"),
        Rule("expect_table_row_count_to_be_between", None, {"min_value": 1}, check="rows"),
    ]
    events = rule_events(df, rules, "t", checked_at=dt.datetime(2024, 1, 1, 12, 0, 0)).persist()
    paths = write_events(events, scratch)
    assert len(paths) == 2 and all(p.startswith(os.path.join(scratch, "t")) for p in paths)
    for path in paths:
        for name in glob.glob(os.path.join(path, "*.json")):
            with open(name, encoding="utf-8") as fh:
                for line in fh:
                    assert set(json.loads(line)) == set(EVENT_COLUMNS)
    back = read_events(spark, paths)
    want = sorted(tuple(r) for r in events.select(*EVENT_COLUMNS).collect())
    assert sorted(tuple(r) for r in back.collect()) == want
    again = write_events(rule_events(df, rules, "t"), scratch)
    assert set(again).isdisjoint(paths)
