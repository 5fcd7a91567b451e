"""Operations jobs over the delivery log, the load journal and the history of
quality events: restart work lists, stalled runs, lateness and quality trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import iso_date
from tidemark.jobs.silver import raw_listings
from tidemark.operators.history import with_neighbour
from tidemark.operators.stats import exact_median
from tidemark.plans.journal import attempts
from tidemark.sources.tables import read_table

EVENT_KEY = ["run_id", "expectation_type", "column_name"]


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """Quality events with repeated appends removed: rows equal in run, rule and
    column are copies of one event."""
    return read_table(spark, root, "quality_event").dropDuplicates(EVENT_KEY)


def pending_file_loads(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files without a successful silver load, with their last attempt."""
    files = read_table(spark, root, "feed_file").select("file_id", "channel", "feed_date")
    journal = attempts(read_table(spark, root, "load_journal").where(F.col("layer") == "silver"))
    by_file = journal.groupBy("file_id").agg(
        F.count_distinct("run_id").alias("attempts"),
        F.max(F.struct("started_at", "run_id", "status")).alias("__last"),
        F.max((F.col("status") == "ok").cast("int")).alias("__ok"),
    )
    joined = files.join(by_file, "file_id", "left").where(F.coalesce(F.col("__ok"), F.lit(0)) == 0)
    return joined.select(
        "file_id",
        "channel",
        "feed_date",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("__last.status").alias("last_status"),
        F.col("__last.started_at").alias("last_started_at"),
    )


def stalled_load_runs(spark: SparkSession, root: str) -> DataFrame:
    """Attempts left running and never followed by a later successful load of the
    same file and layer."""
    journal = attempts(read_table(spark, root, "load_journal"))
    running = journal.where((F.col("status") == "running") & F.col("finished_at").isNull()).select(
        "run_id", "file_id", "layer", "started_at"
    )
    last_ok = journal.where(F.col("status") == "ok").groupBy("file_id", "layer").agg(F.max("started_at").alias("__ok"))
    joined = running.join(last_ok, ["file_id", "layer"], "left")
    return joined.where(F.col("__ok").isNull() | (F.col("__ok") <= F.col("started_at"))).select(
        "run_id", "file_id", "layer", "started_at"
    )


def feed_arrival_lateness(spark: SparkSession, root: str, late_hours: float = 48.0) -> DataFrame:
    """Arrival delay after the feed date per channel and feed month."""
    files = read_table(spark, root, "feed_file")
    # Midnight UTC of the feed date, in microseconds since the epoch: no session time zone involved.
    start = F.unix_date(F.col("feed_date")).cast("bigint") * F.lit(86_400_000_000)
    delay = (F.unix_micros(F.col("received_at")) - start) / F.lit(3_600_000_000.0)
    rows = files.select("channel", F.date_format("feed_date", "yyyy-MM").alias("feed_month"), delay.alias("delay"))
    return rows.groupBy("channel", "feed_month").agg(
        F.count(F.lit(1)).alias("files"),
        F.avg("delay").alias("avg_delay_hours"),
        F.max("delay").alias("max_delay_hours"),
        F.count(F.when(F.col("delay") > late_hours, 1)).alias("late_files"),
    )


def late_observation_rows(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per delivered bulk file: rows, dated rows and rows dated more than ``days``
    before the file's feed date.  Rows are counted per (file, change date)
    before the join, so the join sees one row per distinct date."""
    raw = raw_listings(spark, root)
    per_day = raw.groupBy("file_id", iso_date("change_date").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    feeds = read_table(spark, root, "feed_file").select("file_id", "feed_date")
    joined = per_day.join(feeds, "file_id", "left")
    late = F.col("d").isNotNull() & (F.datediff(F.col("feed_date"), F.col("d")) > days)
    return joined.groupBy("file_id").agg(
        F.first("feed_date", ignorenulls=True).alias("feed_date"),
        F.sum("n").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("d").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("dated_rows"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_rows"),
    )


def quality_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """The most recent result of every rule and column per dataset."""
    events = read_table(spark, root, "quality_event")
    latest = events.groupBy("dataset", "expectation_type", "column_name").agg(
        F.max(F.struct("checked_at", "run_id", "success", "unexpected_count", "unexpected_percent")).alias("__e")
    )
    return latest.select(
        "dataset",
        "expectation_type",
        "column_name",
        F.col("__e.run_id").alias("run_id"),
        F.col("__e.checked_at").alias("last_run_at"),
        F.col("__e.success").alias("success"),
        F.col("__e.unexpected_count").alias("unexpected_count"),
        F.col("__e.unexpected_percent").alias("unexpected_percent"),
    )


def quality_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Runs, failed runs and mean and worst unexpected percentage per UTC day and rule."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("checked_at") / F.lit(86_400_000_000)).cast("int"))
    events = distinct_events(spark, root).withColumn("day", utc_day)
    return events.groupBy("day", "dataset", "expectation_type", "column_name").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(~F.col("success"), F.col("run_id"))).alias("failed_runs"),
        F.avg("unexpected_percent").alias("avg_unexpected_percent"),
        F.max("unexpected_percent").alias("max_unexpected_percent"),
    )


def rule_status_flips(spark: SparkSession, root: str) -> DataFrame:
    """Events whose success differs from the previous event of the same rule and column."""
    events = distinct_events(spark, root).select(
        "dataset", "expectation_type", "column_name", "checked_at", "run_id", "success"
    )
    # The previous event of the same rule comes from a join on globally numbered
    # events, so a rule with a long history is not sorted in a single task.
    marked = with_neighbour(events, ["dataset", "expectation_type", "column_name"], ["checked_at", "run_id"], ["success"])
    marked = marked.withColumnRenamed("prev_success", "previous_success")
    flips = marked.where(F.col("previous_success").isNotNull() & (F.col("previous_success") != F.col("success")))
    return flips.select(
        "dataset",
        "expectation_type",
        "column_name",
        "run_id",
        "checked_at",
        "previous_success",
        "success",
        F.when(~F.col("success"), "failed").otherwise("recovered").alias("direction"),
    )


def offending_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Sampled offending values summed across runs, with the runs they appear in."""
    events = distinct_events(spark, root)
    entries = events.select("dataset", "column_name", "run_id", F.explode("partial_unexpected_counts").alias("e"))
    return entries.groupBy("dataset", "column_name", F.col("e.value").alias("value")).agg(
        F.sum("e.count").cast("bigint").alias("total_count"), F.count_distinct("run_id").alias("runs")
    )


def load_recovery_times(spark: SparkSession, root: str) -> DataFrame:
    """How long files wait for a successful load after their first failed or stopped one,
    per layer and UTC month in which the wait begins."""
    journal = attempts(read_table(spark, root, "load_journal"))
    begun = journal.where(F.col("status").isin("failed", "running")).groupBy("file_id", "layer").agg(F.min("started_at").alias("begin"))
    ok = journal.where(F.col("status") == "ok").select("file_id", "layer", F.col("started_at").alias("ok_at"))
    waits = begun.join(ok, ["file_id", "layer"], "left").groupBy("file_id", "layer", "begin").agg(
        F.min(F.when(F.col("ok_at") > F.col("begin"), F.col("ok_at"))).alias("end")
    )
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("begin") / F.lit(86_400_000_000)).cast("int"))
    hours = (F.unix_micros("end") - F.unix_micros("begin")) / F.lit(3_600_000_000.0)
    waits = waits.select("layer", F.date_format(utc_day, "yyyy-MM").alias("month"), hours.alias("hours"))
    counts = waits.groupBy("layer", "month").agg(
        F.count(F.lit(1)).alias("incidents"), F.count("hours").alias("recovered"), F.max("hours").alias("max_hours")
    )
    medians = exact_median(waits, ["layer", "month"], "hours", "median_hours")
    return counts.join(medians, ["layer", "month"], "left").select(
        "layer", "month", "incidents", "recovered", "median_hours", "max_hours"
    )


DISTINCT_EVENTS_CTE = """
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, expectation_type, column_name) AS rn
                      FROM quality_event) WHERE rn = 1)"""

PENDING_FILE_LOADS_SQL = """
WITH j AS (SELECT DISTINCT run_id, file_id, status, started_at FROM load_journal WHERE layer = 'silver'),
a AS (SELECT file_id, count(DISTINCT run_id) AS attempts, max(status = 'ok') AS ok,
        arg_max(status, (started_at, run_id)) AS last_status, max(started_at) AS last_started_at FROM j GROUP BY 1)
SELECT f.file_id, f.channel, f.feed_date, coalesce(a.attempts, 0) AS attempts, a.last_status, a.last_started_at
FROM feed_file f LEFT JOIN a ON a.file_id = f.file_id WHERE coalesce(a.ok, false) = false
"""

STALLED_LOAD_RUNS_SQL = """
SELECT DISTINCT r.run_id, r.file_id, r.layer, r.started_at FROM load_journal r
WHERE r.status = 'running' AND r.finished_at IS NULL AND NOT EXISTS (
  SELECT 1 FROM load_journal o WHERE o.file_id = r.file_id AND o.layer = r.layer AND o.status = 'ok'
    AND o.started_at > r.started_at)
"""

FEED_ARRIVAL_LATENESS_SQL = """
WITH d AS (SELECT channel, strftime(feed_date, '%Y-%m') AS feed_month,
  (epoch_us(received_at) - epoch_us(CAST(feed_date AS TIMESTAMP))) / 3600000000.0 AS delay FROM feed_file)
SELECT channel, feed_month, count(*) AS files, avg(delay) AS avg_delay_hours, max(delay) AS max_delay_hours,
  count(*) FILTER (WHERE delay > 48) AS late_files FROM d GROUP BY 1, 2
"""

LATE_OBSERVATION_ROWS_SQL = r"""
WITH r AS (SELECT file_id,
  CASE WHEN length(change_date) = 10 AND regexp_matches(change_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    THEN CAST(try_strptime(change_date, '%Y-%m-%d') AS DATE) END AS d FROM listing_raw)
SELECT r.file_id, f.feed_date, count(*) AS total_rows, count(d) AS dated_rows,
  count(*) FILTER (WHERE d IS NOT NULL AND f.feed_date - d > 30) AS late_rows
FROM r LEFT JOIN feed_file f ON f.file_id = r.file_id GROUP BY r.file_id, f.feed_date
"""

QUALITY_LATEST_STATUS_SQL = """
SELECT dataset, expectation_type, column_name, run_id, checked_at AS last_run_at, success, unexpected_count,
  unexpected_percent FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, expectation_type, column_name ORDER BY checked_at DESC, run_id DESC) AS rn
  FROM quality_event) WHERE rn = 1
"""

QUALITY_TREND_DAILY_SQL = f"""
WITH {DISTINCT_EVENTS_CTE}
SELECT CAST(checked_at AS DATE) AS day, dataset, expectation_type, column_name, count(DISTINCT run_id) AS runs,
  count(DISTINCT run_id) FILTER (WHERE NOT success) AS failed_runs, avg(unexpected_percent) AS avg_unexpected_percent,
  max(unexpected_percent) AS max_unexpected_percent
FROM ev GROUP BY 1, 2, 3, 4
"""

RULE_STATUS_FLIPS_SQL = f"""
WITH {DISTINCT_EVENTS_CTE},
p AS (SELECT *, lag(success) OVER (PARTITION BY dataset, expectation_type, column_name ORDER BY checked_at, run_id) AS prev FROM ev)
SELECT dataset, expectation_type, column_name, run_id, checked_at, prev AS previous_success, success,
  CASE WHEN NOT success THEN 'failed' ELSE 'recovered' END AS direction
FROM p WHERE prev IS NOT NULL AND prev <> success
"""

OFFENDING_VALUE_HISTORY_SQL = f"""
WITH {DISTINCT_EVENTS_CTE},
e AS (SELECT dataset, column_name, run_id, unnest(partial_unexpected_counts) AS x FROM ev)
SELECT dataset, column_name, x.value AS value, sum(x.count) AS total_count, count(DISTINCT run_id) AS runs
FROM e GROUP BY 1, 2, 3
"""

LOAD_RECOVERY_TIMES_SQL = """
WITH b AS (SELECT file_id, layer, min(started_at) AS t FROM load_journal WHERE status IN ('failed', 'running') GROUP BY 1, 2),
w AS (
  SELECT b.layer, strftime(b.t, '%Y-%m') AS month, (epoch_us(min(o.started_at)) - epoch_us(b.t)) / 3600000000.0 AS hours
  FROM b LEFT JOIN load_journal o ON o.file_id = b.file_id AND o.layer = b.layer AND o.status = 'ok' AND o.started_at > b.t
  GROUP BY b.file_id, b.layer, b.t)
SELECT layer, month, count(*) AS incidents, count(hours) AS recovered, median(hours) AS median_hours, max(hours) AS max_hours
FROM w GROUP BY 1, 2
"""
