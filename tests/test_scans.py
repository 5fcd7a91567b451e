"""Scans: declared and inferred CSV schemas, several paths as one table, snapshots."""

import os

from pyspark.sql import functions as F

from tidemark.jobs import feeds
from tidemark.sources.scan import scan


def _people(scratch, name, rows):
    path = os.path.join(scratch, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("name,age,city\n")
        for row in rows:
            fh.write(",".join(row) + "\n")
    return path


def test_declared_schema_turns_bad_fields_into_null(spark, scratch):
    path = _people(scratch, "a.csv", [("Alice", "30", "Paris"), ("Bob", "forty", "Lyon")])
    df = scan(spark, path, "csv", {"header": True}, schema="name string, age int, city string")
    assert sorted(tuple(r) for r in df.collect()) == [("Alice", 30, "Paris"), ("Bob", None, "Lyon")]
    inferred = scan(spark, path, "csv", {"header": True, "inferSchema": True})
    assert dict(inferred.dtypes)["age"] == "string"


def test_several_paths_read_as_one_table_with_duplicates(spark, scratch):
    a = _people(scratch, "a.csv", [("Alice", "30", "Paris")])
    b = _people(scratch, "b.csv", [("Alice", "30", "Paris"), ("Bob", "40", "Lyon")])
    df = scan(spark, [a, b], "csv", {"header": True}, schema="name string, age int, city string",
              columns={"type": "include", "list": ["name", "age + 1 AS next_age"]}, filter_on="city = 'Paris'")
    assert sorted(tuple(r) for r in df.collect()) == [("Alice", 31), ("Alice", 31)]


def test_agency_files_round_trip_through_csv_reader(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/listing_csv.parquet")
    folder = os.path.join(scratch, "files")
    feeds.write_csv_files(lines, folder)
    declared = feeds.declared_schema_csv_scan(spark, folder)
    assert "listing_id" in declared.columns and declared.count() > 0
    per_file = {r.file_id: r["count"] for r in declared.groupBy("file_id").count().collect()}
    assert set(per_file) <= {r.file_id for r in lines.select("file_id").distinct().collect()}
    assert declared.where(F.col("file_id").isNull()).count() == 0
