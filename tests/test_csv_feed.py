"""Agency CSV parsing against a brute-force parse with Python's csv module."""

import csv
import io
import re
from collections import Counter
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tidemark.jobs import feeds
from tidemark.schemas import RAW_LISTING_COLUMNS, RAW_LISTING_FIELDS
from tidemark.sources.csv_feed import assemble_records, classify_records, good_records, quarantine

HEADER = ",".join(RAW_LISTING_COLUMNS)


def _convert(value, kind):
    if kind in ("bigint", "int"):
        if not re.fullmatch(r"-?[0-9]+", value):
            raise ValueError(value)
        number = int(value)
        limit = 2**63 if kind == "bigint" else 2**31
        if not -limit <= number < limit:
            raise ValueError(value)
        return number
    if kind.startswith("decimal"):
        precision, scale = map(int, kind[8:-1].split(","))
        pattern = r"-?[0-9]+" if scale == 0 else rf"-?[0-9]+(\.[0-9]{{1,{scale}}})?"
        if not re.fullmatch(pattern, value):
            raise ValueError(value)
        if len(value.lstrip("-").split(".")[0].lstrip("0")) > precision - scale:
            raise ValueError(value)
        return Decimal(value).quantize(Decimal(1).scaleb(-scale))
    return value


def brute_force(lines: pd.DataFrame):
    good, records = [], 0
    for file_id, group in lines.sort_values(["file_id", "line_no"]).groupby("file_id"):
        text = []
        for line_no, line in zip(group.line_no, group.line):
            line = line[:-1] if line.endswith("\r") else line
            if line_no == 1 and line.startswith("\ufeff"):
                line = line[1:]
            text.append(line)
        rows = list(csv.reader(io.StringIO("\n".join(text), newline=""), quotechar='"', doublequote=True))
        header_ok = bool(rows) and ",".join(rows[0]) == HEADER
        for row in rows[1:]:
            records += 1
            if not header_ok or len(row) != 23:
                continue
            try:
                values = [None if v == "" else _convert(v, k) for v, (_, k) in zip(row, RAW_LISTING_FIELDS)]
            except ValueError:
                continue
            good.append(tuple(values) + (int(file_id),))
    return good, records


def _row(values):
    return ",".join(values)


def test_small_dirty_files(spark):
    base = ["7", "TRANSACTION_TYPE.SELL", "ITEM_TYPE.HOUSE", "", "2024-01-01", "2024-02-01", "100.50", " 64 ",
            "", "2", "3", "", "0", "true", "Paris", "75001", "false", "true", "1990", "", "", "false"]
    # Made-up agency files for the test: BOM and CR endings, a quoted line break
    # with escaped quotes, a short record, NaN in a decimal, a bad id and a
    # semicolon-separated file whose header does not match.
    file1 = ["\ufeff" + HEADER + "\r", _row(base + ['"a ""b"" c']), 'd, e"\r', _row(base[:-1] + ["x"]),
             _row(["8"] + base[1:6] + ["NaN"] + base[7:] + ["y"]), _row(["x9"] + base[1:] + ["z"])]
    file2 = [HEADER.replace(",", ";"), ";".join(base + ["w"])]
    rows = [(1, i + 1, line) for i, line in enumerate(file1)] + [(2, i + 1, line) for i, line in enumerate(file2)]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no int, line string")
    classified = classify_records(assemble_records(lines), lines).persist()
    good = good_records(classified).collect()
    bad = quarantine(classified).collect()
    assert len(good) == 1
    assert good[0]["area"] == " 64 " and good[0]["price"] == Decimal("100.50") and good[0]["item_subtype"] is None
    assert good[0]["description_fr"] == 'a "b" c\nd, e'
    reasons = sorted(r["reason"] for r in bad)
    assert len(bad) == 4
    assert any(r.startswith("expected 23 fields") for r in reasons)
    assert "bad decimal(14,2) in price" in reasons and "bad bigint in listing_id" in reasons
    assert "header mismatch" in reasons
    assert {r["line_no"] for r in bad if r["file_id"] == 1} == {4, 5, 6}


def test_matches_brute_force(spark, odd):
    lines = spark.read.parquet(f"{odd}/listing_csv.parquet")
    want, records = brute_force(lines.toPandas())
    got = [tuple(r) for r in feeds.csv_feed_ingest(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert assemble_records(lines).where("record_no > 1").count() == records


def test_record_assembly_is_independent_of_chunk_size(spark, odd):
    lines = spark.read.parquet(f"{odd}/listing_csv.parquet")
    a = assemble_records(lines, chunk=4096).select("file_id", "line_no", "text").collect()
    b = assemble_records(lines, chunk=7).select("file_id", "line_no", "text").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_reconciliation_counts_agency_records(spark, odd):
    lines = spark.read.parquet(f"{odd}/listing_csv.parquet")
    _, records = brute_force(lines.toPandas())
    rows = feeds.feed_reconciliation(spark, odd).collect()
    assert sum(r.actual_rows for r in rows if r.channel == "agency") == records
    raw = spark.read.parquet(f"{odd}/listing_raw.parquet")
    assert sum(r.actual_rows for r in rows if r.channel == "bulk") == raw.join(
        spark.read.parquet(f"{odd}/feed_file.parquet").where("channel = 'bulk'"), "file_id", "left_semi").count()
    for r in rows:
        assert r.matches is None if r.declared_rows is None else r.matches == (r.declared_rows == r.actual_rows)


def test_multi_channel_and_inferred_scans(spark, odd):
    both = feeds.multi_channel_scan(spark, odd)
    raw = spark.read.parquet(f"{odd}/listing_raw.parquet").count()
    agency = feeds.csv_feed_ingest(spark, odd).count()
    counts = {r.channel: r["count"] for r in both.groupBy("channel").count().collect()}
    assert counts == {"bulk": raw, "agency": agency}
    inferred = feeds.inferred_schema_csv_scan(spark, odd)
    assert "file_id" in inferred.columns and inferred.count() > 0


def test_quarantine_summary_accounts_for_every_bad_record(spark, odd):
    lines = spark.read.parquet(f"{odd}/listing_csv.parquet")
    want, records = brute_force(lines.toPandas())
    summary = feeds.csv_quarantine_summary(spark, odd).collect()
    assert sum(r.records for r in summary) == records - len(want)
    assert all(r.reason for r in summary)


def test_a_record_with_very_many_escaped_quotes(spark):
    text = '"' + '""' * 200_000 + '"'
    record = ",".join(["5"] + [""] * 21 + [text])
    lines = spark.createDataFrame([(1, 1, HEADER), (1, 2, record), (1, 3, record + ",one too many")], "file_id long, line_no int, line string")
    rows = classify_records(assemble_records(lines), lines).orderBy("line_no").collect()
    assert rows[0].reason is None and rows[0].description_fr == '"' * 200_000
    assert rows[1].reason == "expected 23 fields, found 24"


def test_semicolon_files_leave_the_quarantine(spark, scratch):
    # Made-up files: semicolons with a comma and a quoted semicolon in texts, a bad price, a short record; another file with commas.
    row = lambda i, price, text: ";".join([str(i)] + [""] * 5 + [price] + [""] * 15 + [text])
    one = ["\ufeff" + HEADER.replace(",", ";") + "\r", row(1, "5.50", "a, b"), row(2, "6", '"c; ""d""'), 'e"', row(3, "x", ""), "4;5", row(6, "7", '"open')]
    two = [HEADER, row(1, "5", "").replace(";", ","), row(2, "5", "")]
    table = [(f, i + 1, line) for f, file in ((1, one), (2, two)) for i, line in enumerate(file)]
    lines = spark.createDataFrame(table, "file_id bigint, line_no bigint, line string")
    lines.write.parquet(f"{scratch}/listing_csv.parquet")
    want = [(1, Decimal("5.50"), "a, b", 1), (2, Decimal("6.00"), 'c; "d"\ne', 1)]
    good = feeds.quarantine_replay(spark, scratch, f"{scratch}/records")
    assert sorted(map(tuple, good.select("listing_id", "price", "description_fr", "file_id").collect())) == want
    for _ in range(2):
        stored = feeds.read_classified(spark, f"{scratch}/records").collect()
        assert {(r.file_id, r.line_no, r.reason) for r in stored} == {
            (1, 2, None), (1, 3, None), (1, 5, "bad decimal(14,2) in price"), (1, 6, "expected 23 fields, found 2"), (1, 7, "unterminated quote"),
            (2, 2, None), (2, 3, "expected 23 fields, found 1")}
        assert len(stored) == 7
        feeds.replay_quarantine(spark, lines, f"{scratch}/records")


def test_replay_reads_what_the_ingest_reads_with_other_separators(spark, odd, scratch):
    # Commas and semicolons are exchanged to make semicolon files of all comma files.
    lines = spark.read.parquet(f"{odd}/listing_csv.parquet")
    lines.withColumn("line", F.translate("line", ",;", ";,")).write.parquet(f"{scratch}/listing_csv.parquet")
    ingested = feeds.csv_feed_ingest(spark, odd)
    texts = {name: F.translate(name, ",;", ";,") for name, kind in ingested.dtypes if kind == "string"}
    replayed = feeds.quarantine_replay(spark, scratch, f"{scratch}/records")
    want = Counter(map(tuple, ingested.withColumns(texts).select(*replayed.columns).collect()))
    assert len(want) > 1000 and Counter(map(tuple, replayed.collect())) == want


def test_replay_moves_no_records_to_find_those_of_a_file(spark, scratch):
    # A made-up file with semicolons.
    table = [(1, 1, HEADER.replace(",", ";")), (1, 2, "5" + ";" * 22)]
    spark.createDataFrame(table, "file_id bigint, line_no bigint, line string").write.parquet(f"{scratch}/listing_csv.parquet")
    # Joins are shuffled here as they are for large tables, which would gather each file's records in one task.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        replayed = feeds.quarantine_replay(spark, scratch, f"{scratch}/records")
        assert "SortMergeJoin" not in replayed._jdf.queryExecution().executedPlan().toString()
        assert [r.listing_id for r in replayed.collect()] == [5]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
