"""Loads: restartable file loads, date-scoped rewrites, idempotent merges and the
silver-to-gold publish."""

import pytest
from pyspark.sql import functions as F

from comparison import duck_rows, normalise
from tidemark.jobs import history, loads, operations
from tidemark.plans import journal as J
from tidemark.sinks import parquet as P


def test_restart_after_failure_loses_and_repeats_nothing(spark, odd, scratch, monkeypatch):
    raw = spark.read.parquet(f"{odd}/listing_raw.parquet")
    files = spark.read.parquet(f"{odd}/feed_file.parquet")
    given = spark.read.parquet(f"{odd}/load_journal.parquet").select(*[c.split()[0] for c in J.JOURNAL_DDL.split(", ")])
    journal_uri, silver_uri = f"{scratch}/journal", f"{scratch}/silver"
    original = P.write_partitioned

    def crash(*args, **kwargs):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(loads, "write_partitioned", crash)
    with pytest.raises(RuntimeError):
        loads.load_pending_files(spark, raw, files, given, journal_uri, silver_uri, "2026-01-01", "run-1")
    statuses = {r.status for r in spark.read.parquet(journal_uri).collect()}
    assert statuses == {"running", "failed"}
    monkeypatch.setattr(loads, "write_partitioned", original)
    done = loads.load_pending_files(spark, raw, files, given.unionByName(J.read_journal(spark, journal_uri)), journal_uri,
                                    silver_uri, "2026-01-01", "run-2")
    again = loads.load_pending_files(spark, raw, files, given.unionByName(J.read_journal(spark, journal_uri)), journal_uri,
                                     silver_uri, "2026-01-01", "run-3")
    done = [r.file_id for r in done.collect()]
    assert done and again.isEmpty()
    written = spark.read.parquet(silver_uri)
    expected = raw.where(F.col("file_id").isin(done) & (F.col("listing_id") > 0)).count()
    assert written.count() == expected


def test_rewriting_one_feed_date_leaves_table_equal(spark, odd, scratch):
    uri = f"{scratch}/silver"
    loads.write_silver_by_feed_date(spark, odd, uri)
    before = normalise(loads.read_silver(spark, uri).collect())
    day = loads.latest_feed_day(spark, odd)
    loads.write_silver_by_feed_date(spark, odd, uri, day=day)
    loads.write_silver_by_feed_date(spark, odd, uri, day=day)
    assert normalise(loads.read_silver(spark, uri).collect()) == before
    snapshot = loads.read_snapshot(spark, uri, day)
    assert "eventdate" not in snapshot.columns
    assert loads.read_snapshot(spark, uri, "1999-01-01").count() == 0
    plan = snapshot._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "eventdate" in plan


def test_upsert_is_idempotent(spark, odd, scratch):
    target = f"{scratch}/state"
    first = normalise(history.property_upsert_by_day(spark, odd, table=target).collect())
    again = normalise(history.property_upsert_by_day(spark, odd, table=target).collect())
    assert first == again
    assert first == normalise(duck_rows(history.PROPERTY_UPSERT_BY_DAY_SQL, odd))


def test_silver_to_gold_publishes_consistent_star(spark, odd, scratch):
    gold_uri = f"{scratch}/gold"
    silver = loads.L.to_silver(spark.read.parquet(f"{odd}/listing_raw.parquet"), None)
    spark.catalog.clearCache()
    counts = {r.table_name: r.row_count for r in loads.publish_gold(spark, silver, gold_uri, block_on_violations=True).collect()}
    again = {r.table_name: r.row_count for r in loads.publish_gold(spark, silver, gold_uri).collect()}
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert counts == again and list(counts) == loads.L.GOLD_TABLES
    assert counts["property"] == silver.select("listing_id").distinct().count()


def test_daily_run_reports_outputs(spark, odd, scratch):
    rows = {r.table_name: r.row_count for r in loads.listing_daily_run(spark, odd, "2026-01-01", work=f"{scratch}/run").collect()}
    assert set(rows) == {"silver", "transaction_type", "item_type", "item_sub_type", "property", "historique_price"}
    assert rows["silver"] == spark.read.parquet(f"{odd}/listing_raw.parquet").where("listing_id > 0").count()
    timings = spark.read.parquet(f"{scratch}/run/job_timings").collect()
    assert sorted(r.job for r in timings) == ["raw_to_silver", "silver_to_gold"]
    only_silver = loads.listing_daily_run(spark, odd, "2026-01-02", work=f"{scratch}/run2", enabled={"silver_to_gold": False})
    assert [r.table_name for r in only_silver.collect()] == ["silver"]


def test_layout_write_round_trip(spark, odd):
    back = loads.silver_layout_write(spark, odd, load_date="2026-01-01")
    assert back.count() == spark.read.parquet(f"{odd}/listing_raw.parquet").where("listing_id > 0").count()
    assert back.columns == loads.LAYOUT_COLUMNS


def test_layout_write_keeps_blank_labels(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/listing_raw.parquet")
    raw = raw.withColumn("transaction_type", F.when(F.col("listing_id") % 2 == 0, "").otherwise(F.col("transaction_type")))
    raw.write.parquet(f"{scratch}/listing_raw.parquet")
    back = loads.silver_layout_write(spark, scratch, load_date="2026-01-01", uri=f"{scratch}/layout")
    silver = loads.L.to_silver(loads.raw_listings(spark, scratch), "2026-01-01").select(*loads.LAYOUT_COLUMNS)
    assert back.where("transaction_type = ''").count() > 0
    assert normalise(back.collect()) == normalise(silver.collect())


def test_retry_on_a_later_day_after_a_stop_before_the_journal(spark, odd, scratch, monkeypatch):
    """The run dies after its rows are committed; the next day's run repeats nothing,
    and the journal jobs agree with what was loaded."""
    for name in ("listing_raw", "feed_file"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([], J.JOURNAL_DDL).write.parquet(f"{scratch}/load_journal.parquet")
    state, end = f"{scratch}/state", loads.end_attempts

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(loads, "end_attempts", stop)
    with pytest.raises(KeyboardInterrupt):
        loads.file_restart_load(spark, scratch, "2026-01-01", state)
    monkeypatch.setattr(loads, "end_attempts", end)
    rows = loads.file_restart_load(spark, scratch, "2026-01-02", state)
    bulk = spark.read.parquet(f"{odd}/feed_file.parquet").where("channel = 'bulk'").select("file_id").distinct()
    expected = spark.read.parquet(f"{odd}/listing_raw.parquet").where("listing_id > 0").join(bulk, "file_id", "left_semi").count()
    assert rows.count() == expected and {r[0] for r in rows.select("eventdate").distinct().collect()} == {"2026-01-01"}

    J.read_journal(spark, f"{state}/journal").write.parquet(f"{scratch}/after/load_journal.parquet")
    spark.read.parquet(f"{odd}/feed_file.parquet").write.parquet(f"{scratch}/after/feed_file.parquet")
    spark.read.parquet(f"{odd}/listing_raw.parquet").write.parquet(f"{scratch}/after/listing_raw.parquet")
    assert operations.pending_file_loads(spark, f"{scratch}/after").where("channel = 'bulk'").isEmpty()
    assert operations.stalled_load_runs(spark, f"{scratch}/after").isEmpty()
    assert loads.file_restart_load(spark, f"{scratch}/after", "2026-01-03").isEmpty()


def test_failed_checks_block_only_when_asked(spark, odd, scratch):
    rows = loads.raw_to_silver(spark, odd, load_date="2026-03-01", silver_uri=f"{scratch}/s1", events_root=f"{scratch}/e1")
    assert rows.count() > 0
    with pytest.raises(ValueError, match="quality checks failed"):
        loads.raw_to_silver(spark, odd, load_date="2026-03-01", silver_uri=f"{scratch}/s2", events_root=f"{scratch}/e2",
                            raise_on_failed_checks=True)
    import os

    assert not os.path.exists(f"{scratch}/s2")


def test_two_load_dates_coexist_and_rerun_is_idempotent(spark, odd, scratch):
    uri, events = f"{scratch}/silver", f"{scratch}/events"
    first = loads.raw_to_silver(spark, odd, "2026-04-01", uri, events).count()
    loads.raw_to_silver(spark, odd, "2026-04-02", uri, events)
    loads.raw_to_silver(spark, odd, "2026-04-01", uri, events)
    by_day = {r.eventdate: r["count"] for r in loads.read_silver(spark, uri).groupBy("eventdate").count().collect()}
    assert by_day == {"2026-04-01": first, "2026-04-02": first}
