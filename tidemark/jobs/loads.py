"""Load jobs: raw feed to silver, silver snapshots and layouts, restartable file
loads, and the silver-to-gold publish."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.silver import raw_listings, today
from tidemark.jobs.sql import SILVER_CTE
from tidemark.plans import listing as L
from tidemark.plans.journal import begin_attempts, end_attempts, pending_files, read_journal
from tidemark.plans.runner import Job, run_jobs
from tidemark.quality.checks import raw_listing_suite, silver_listing_suite
from tidemark.quality.constraints import raise_on_violations, star_violations
from tidemark.quality.suite import raise_on_failure, rule_events
from tidemark.schemas import SILVER_COLUMNS, SILVER_DDL
from tidemark.session import checkpoint_root, path_exists, work_folder
from tidemark.sinks.clustered import search, write_clustered
from tidemark.sinks.events import write_events
from tidemark.sinks.parquet import write_partitioned
from tidemark.sinks.versions import new_version, open_tables, switch_readers, write_tables
from tidemark.sources.tables import read_table


def read_silver(spark: SparkSession, uri: str) -> DataFrame:
    """The silver table at ``uri`` with its declared schema (eventdate as text)."""
    return spark.read.schema(SILVER_DDL).parquet(uri)


def read_snapshot(spark: SparkSession, uri: str, day: str) -> DataFrame:
    """One eventdate partition of silver, without the partition column.  The
    filter on the partition column prunes every other date's files."""
    return read_silver(spark, uri).where(F.col("eventdate") == F.lit(day)).drop("eventdate")


def load_silver(spark: SparkSession, raw: DataFrame, silver_uri: str, load_date: str, events_root: str | None = None,
                raise_on_failed_checks: bool = False) -> DataFrame:
    """Check the raw feed, then write its silver rows as the ``load_date``
    partition of ``silver_uri``, replacing only that partition."""
    events = rule_events(raw, raw_listing_suite(), "listing_raw").persist()
    if events_root:
        write_events(events, events_root)
    if raise_on_failed_checks:
        raise_on_failure(events)
    write_partitioned(L.to_silver(raw, load_date), silver_uri, ["eventdate"])
    events.unpersist()
    return read_silver(spark, silver_uri).where(F.col("eventdate") == F.lit(load_date))


def raw_to_silver(spark: SparkSession, root: str, load_date: str | None = None, silver_uri: str | None = None,
                  events_root: str | None = None, raise_on_failed_checks: bool = False) -> DataFrame:
    """The raw-to-silver job: checks with NDJSON events (reporting only, unless
    asked to raise), then the load date's partition."""
    day = load_date or today()
    target = silver_uri or work_folder(spark, "silver")
    events = events_root or work_folder(spark, "quality_events")
    return load_silver(spark, raw_listings(spark, root), target, day, events, raise_on_failed_checks)


def silver_by_feed_date_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows stamped with their file's feed date as eventdate."""
    feeds = read_table(spark, root, "feed_file").select("file_id", F.date_format("feed_date", "yyyy-MM-dd").alias("eventdate"))
    return L.to_silver(raw_listings(spark, root), None).join(feeds, "file_id").select(*SILVER_COLUMNS)


def write_silver_by_feed_date(spark: SparkSession, root: str, silver_uri: str, day: str | None = None,
                              dynamic: bool = True) -> None:
    """Write silver partitioned by feed date; with ``day`` only that date is
    written, and with dynamic overwrite only the written dates are replaced."""
    rows = silver_by_feed_date_rows(spark, root)
    if day is not None:
        rows = rows.where(F.col("eventdate") == F.lit(day))
    write_partitioned(rows, silver_uri, ["eventdate"], dynamic=dynamic, rebalance=day is None)


def silver_by_feed_date(spark: SparkSession, root: str, silver_uri: str | None = None) -> DataFrame:
    """Silver partitioned by each file's feed date, read back whole."""
    target = silver_uri or work_folder(spark, "silver_by_feed_date")
    write_silver_by_feed_date(spark, root, target)
    return read_silver(spark, target)


def latest_feed_day(spark: SparkSession, root: str) -> str:
    """The latest feed date of the bulk channel, the default snapshot to read."""
    feeds = read_table(spark, root, "feed_file").where(F.col("channel") == "bulk")
    row = feeds.agg(F.max("feed_date").alias("d")).first()
    return row["d"].isoformat() if row["d"] is not None else today()


def silver_snapshot_scan(spark: SparkSession, root: str, day: str | None = None, silver_uri: str | None = None) -> DataFrame:
    """One daily snapshot (default: the latest feed date) of the feed-date silver table."""
    target = silver_uri or work_folder(spark, "silver_by_feed_date")
    write_silver_by_feed_date(spark, root, target)
    return read_snapshot(spark, target, day or latest_feed_day(spark, root))


LAYOUT_COLUMNS = ["listing_tech_id", "listing_id", "city", "price", "transaction_type", "eventdate"]


def silver_layout_write(spark: SparkSession, root: str, load_date: str | None = None, uri: str | None = None,
                        files_per_partition: int | None = None, mode: str = "overwrite") -> DataFrame:
    """Silver written with a column subset, partitioned by transaction_type then
    eventdate, at most ``files_per_partition`` files each if given; read back."""
    day = load_date or today()
    target = uri or work_folder(spark, "silver_layout")
    silver = L.to_silver(raw_listings(spark, root), day)
    write_partitioned(silver, target, ["transaction_type", "eventdate"], mode=mode,
                      files_per_partition=files_per_partition, columns=LAYOUT_COLUMNS, rebalance=True)
    back = spark.read.schema(
        "listing_tech_id string, listing_id bigint, city string, price decimal(14,2), transaction_type string, eventdate string"
    ).parquet(target)
    # A directory can't be named by a blank label, so it comes back as NULL; silver labels are never NULL.
    return back.withColumn("transaction_type", F.coalesce("transaction_type", F.lit(""))).select(*LAYOUT_COLUMNS)


SEARCHES = {
    "zipcode": {"zipcode": ("75000", "79999")},
    "change_date": {"change_date": ("2025-01-01", "2025-03-31")},
    "both": {"zipcode": ("75000", "79999"), "change_date": ("2025-01-01", "2025-03-31")},
}


def silver_search_layout(spark: SparkSession, root: str, uri: str | None = None, **layout) -> DataFrame:
    """Silver clustered by zipcode and change date: the rows that three searches find, and how many files they open."""
    target = uri or work_folder(spark, "clustered_silver")
    write_clustered(L.to_silver(raw_listings(spark, root), None), target, ["zipcode", "change_date"], **layout)
    counts = []
    for name, between in SEARCHES.items():
        found, files, opened = search(spark, target, between)
        counts.append((name, found.count(), files, opened))
    return spark.createDataFrame(counts, "search string, row_count bigint, files bigint, files_read bigint")


def load_pending_files(spark: SparkSession, raw: DataFrame, files: DataFrame, journal: DataFrame, journal_uri: str,
                       silver_uri: str, load_date: str, run_id: str | None = None) -> DataFrame:
    """Load the bulk files that have no successful silver load yet; returns their ids.

    Each file's attempt is journaled as running before the write and as ok only
    after the rows are committed; on error it is journaled as failed and the error
    propagates.  Rows go to partitions (eventdate, file_id), and a file whose rows a
    stopped run left in silver keeps that load date, so a retry replaces them.
    """
    todo = pending_files(files.where(F.col("channel") == "bulk").select("file_id"), journal, "silver")
    entries = begin_attempts(todo, journal_uri, run_id or str(uuid.uuid4()), "silver")
    ids = entries.select("file_id")
    if ids.isEmpty():
        return ids
    try:
        rows = L.to_silver(raw.join(ids, "file_id", "left_semi"), load_date)
        if path_exists(spark, silver_uri):
            checkpoint_root(spark)
            dates = read_silver(spark, silver_uri).groupBy("file_id").agg(F.min("eventdate").alias("kept_date"))
            dates = dates.join(ids, "file_id", "left_semi").checkpoint()
            kept = F.coalesce("kept_date", "eventdate")
            rows = rows.join(dates, "file_id", "left").withColumn("eventdate", kept).select(*SILVER_COLUMNS)
        write_partitioned(rows, silver_uri, ["eventdate", "file_id"])
    except Exception:
        end_attempts(entries, journal_uri, "failed")
        raise
    end_attempts(entries, journal_uri, "ok")
    return ids


def file_restart_load(spark: SparkSession, root: str, load_date: str | None = None, state_uri: str | None = None) -> DataFrame:
    """Restartable load of the bulk files not yet in silver; returns their silver rows."""
    day = load_date or today()
    state = state_uri or work_folder(spark, "file_load")
    journal_uri, silver_uri = f"{state}/journal", f"{state}/silver"
    given = read_table(spark, root, "load_journal").select(
        "run_id", "file_id", "layer", "status", "started_at", "finished_at"
    )
    files = read_table(spark, root, "feed_file")
    pending_at_start = pending_files(files.where(F.col("channel") == "bulk").select("file_id"), given, "silver")
    journal = given.unionByName(read_journal(spark, journal_uri))
    load_pending_files(spark, raw_listings(spark, root), files, journal, journal_uri, silver_uri, day)
    if not path_exists(spark, silver_uri):
        return spark.createDataFrame([], SILVER_DDL).select(*SILVER_COLUMNS)
    return read_silver(spark, silver_uri).join(pending_at_start, "file_id", "left_semi").select(*SILVER_COLUMNS)


def publish_gold(spark: SparkSession, silver: DataFrame, gold_uri: str, events_root: str | None = None,
                 block_on_violations: bool = False) -> DataFrame:
    """Check silver, build the star once, optionally block on constraint
    violations, then write the tables parents first (dimensions, property,
    history), each replacing its previous contents.  Returns the row count of
    each table as written."""
    events = rule_events(silver, silver_listing_suite(), "listing_silver").persist()
    if events_root:
        write_events(events, events_root)
    gold = L.build_gold(silver, persist=True)

    def publish(name: str) -> tuple[str, int]:
        path = f"{gold_uri.rstrip('/')}/{name}"
        gold[name].write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    written = {}
    try:
        if block_on_violations:
            raise_on_violations(star_violations(gold))
        # Parents before children; tables of one phase do not reference each other.
        for phase in L.PUBLISH_PHASES:
            with ThreadPoolExecutor(max_workers=len(phase)) as pool:
                written.update(pool.map(publish, phase))
    finally:
        L.release(gold)
        events.unpersist()
    counts = [(name, written[name]) for name in L.GOLD_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def silver_to_gold(spark: SparkSession, root: str, load_date: str | None = None, gold_uri: str | None = None,
                   block_on_violations: bool = False) -> DataFrame:
    """The silver-to-gold job on one silver snapshot: checks, star, five writes;
    with ``block_on_violations`` a broken key stops the publish."""
    day = load_date or today()
    work = work_folder(spark, "listing_job")
    silver_uri = f"{work}/silver"
    write_partitioned(L.to_silver(raw_listings(spark, root), day), silver_uri, ["eventdate"])
    snapshot = read_snapshot(spark, silver_uri, day)
    return publish_gold(spark, snapshot, gold_uri or f"{work}/gold", f"{work}/quality_events", block_on_violations)


def publish_star(spark: SparkSession, silver: DataFrame, place: str, only: int | None = None) -> None:
    """Build the star of ``silver`` and publish its five tables in ``place`` as one unit.

    With ``only`` the publish breaks off after so many tables, as a lost job would; readers
    keep what they had."""
    gold = L.build_gold(silver, persist=True)
    version = new_version(spark, place)
    try:
        for written, _ in enumerate(write_tables(gold, place, version), 1):
            if written == only:
                return
    finally:
        L.release(gold)
    switch_readers(spark, place, version)


def gold_atomic_publish(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """What a reader finds after three publishes to one place: the star of the files of 2024, that
    of all files stopped halfway, and the latter again to its end."""
    target = place or work_folder(spark, "published_star")
    silver = L.to_silver(raw_listings(spark, root), None)
    first = read_table(spark, root, "feed_file").where(F.year("feed_date") == 2024).select("file_id")
    counts = []
    for name, rows, only in [("first", silver.join(first, "file_id", "left_semi"), None), ("stopped", silver, 3), ("repeated", silver, None)]:
        publish_star(spark, rows, target, only)
        counts += [(name, table, df.count()) for table, df in open_tables(spark, target, L.GOLD_TABLES).items()]
    return spark.createDataFrame(counts, "publish string, table_name string, row_count bigint")


def listing_daily_run(spark: SparkSession, root: str, load_date: str | None = None, work: str | None = None,
                      enabled: dict | None = None) -> DataFrame:
    """Run the enabled listing jobs in order (raw to silver, then silver to gold)
    for one load date and report the rows written per output."""
    day = load_date or today()
    folder = work or work_folder(spark, "listing_daily_run")
    silver_uri, gold_uri, events_root = f"{folder}/silver", f"{folder}/gold", f"{folder}/quality_events"
    switches = {"raw_to_silver": True, "silver_to_gold": True, **(enabled or {})}
    outputs = {}

    def silver_job():
        written = load_silver(spark, raw_listings(spark, root), silver_uri, day, events_root)
        outputs["silver"] = written.count()

    def gold_job():
        counts = publish_gold(spark, read_snapshot(spark, silver_uri, day), gold_uri, events_root)
        outputs.update({r["table_name"]: r["row_count"] for r in counts.collect()})

    reports = run_jobs(
        [
            Job("raw_to_silver", silver_job, switches["raw_to_silver"], 1),
            Job("silver_to_gold", gold_job, switches["silver_to_gold"], 2),
        ]
    )
    spark.createDataFrame([(r.name, r.seconds) for r in reports], "job string, seconds double").coalesce(1).write.mode(
        "append"
    ).parquet(f"{folder}/job_timings")
    rows = [(name, int(count)) for name, count in outputs.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


RAW_TO_SILVER_SQL = f"WITH {SILVER_CTE} SELECT *, '{{load_date}}' AS eventdate FROM silver"

SILVER_BY_FEED_DATE_SQL = f"""
WITH {SILVER_CTE}
SELECT s.*, strftime(f.feed_date, '%Y-%m-%d') AS eventdate FROM silver s JOIN feed_file f ON f.file_id = s.file_id
"""

SILVER_SNAPSHOT_SCAN_SQL = f"""
WITH {SILVER_CTE}
SELECT s.* FROM silver s JOIN feed_file f ON f.file_id = s.file_id
WHERE f.feed_date = (SELECT max(feed_date) FROM feed_file WHERE channel = 'bulk')
"""

FILE_RESTART_LOAD_SQL = f"""
WITH {SILVER_CTE}
SELECT s.*, '{{load_date}}' AS eventdate FROM silver s
JOIN feed_file f ON f.file_id = s.file_id AND f.channel = 'bulk'
WHERE s.file_id NOT IN (SELECT file_id FROM load_journal WHERE layer = 'silver' AND status = 'ok')
"""
