"""Feed jobs: parsing the agency CSV channel, scanning both channels as one raw
table and reconciling delivered counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import iso_date
from tidemark.jobs.history import price_validity_intervals
from tidemark.jobs.silver import raw_listings
from tidemark.operators.history import as_of
from tidemark.schemas import LISTING_TABLE_COLUMNS, LISTING_TABLE_DDL
from tidemark.session import work_folder
from tidemark.sinks.parquet import write_partitioned
from tidemark.sources.csv_feed import (
    assemble_records, classify_records, clean_lines, good_records, has_header, quarantined_records, records_of_files,
    records_per_file,
)
from tidemark.sources.scan import scan
from tidemark.sources.tables import read_table


def ingest_csv_feed(spark: SparkSession, lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines into good typed rows and a quarantine, written in one pass
    under ``target`` (``status=good`` and ``status=bad``), and read back."""
    classified = classify_records(assemble_records(lines), lines)
    status = F.when(F.col("reason").isNull(), "good").otherwise("bad")
    classified.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(target)
    stored = spark.read.parquet(target)
    good = stored.where(F.col("status") == "good").select(*LISTING_TABLE_COLUMNS)
    bad = stored.where(F.col("status") == "bad").select("file_id", "line_no", "text", "reason")
    return good, bad


def csv_feed_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Good records of the agency CSV files, typed with the declared listing schema."""
    good, _ = ingest_csv_feed(spark, read_table(spark, root, "listing_csv"), target or work_folder(spark, "csv_feed"))
    return good


def multi_channel_scan(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bulk rows and parsed agency records as one raw table, duplicates kept."""
    bulk = raw_listings(spark, root).withColumn("channel", F.lit("bulk"))
    good, _ = ingest_csv_feed(spark, read_table(spark, root, "listing_csv"), target or work_folder(spark, "csv_feed"))
    return bulk.unionByName(good.withColumn("channel", F.lit("agency")))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Declared versus received records per delivered file, across both channels."""
    files = read_table(spark, root, "feed_file").select("file_id", "channel", "declared_rows")
    bulk = raw_listings(spark, root).groupBy("file_id").agg(F.count(F.lit(1)).alias("__bulk"))
    agency = records_per_file(assemble_records(read_table(spark, root, "listing_csv"))).withColumnRenamed(
        "records", "__agency"
    )
    joined = files.join(bulk, "file_id", "left").join(agency, "file_id", "left")
    actual = F.coalesce(
        F.when(F.col("channel") == "bulk", F.col("__bulk")).when(F.col("channel") == "agency", F.col("__agency")), F.lit(0)
    ).cast("bigint")
    return joined.select(
        "file_id",
        "channel",
        "declared_rows",
        actual.alias("actual_rows"),
        (F.col("declared_rows") == actual).alias("matches"),
    )


def write_csv_files(lines: DataFrame, target: str) -> None:
    """Write each file's lines, in order, as one text file per file_id folder."""
    ordered = lines.repartition("file_id").sortWithinPartitions("file_id", "line_no")
    ordered.select("file_id", "line").write.mode("errorifexists").partitionBy("file_id").text(target)


def inferred_schema_csv_scan(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The agency files read by Spark's CSV reader with a header and schema
    inference; the file's id comes back as the partition column."""
    folder = target or work_folder(spark, "csv_files")
    write_csv_files(read_table(spark, root, "listing_csv"), folder)
    return scan(spark, folder, "csv", {"header": True, "inferSchema": True, "multiLine": True, "encoding": "UTF-8"})


def declared_schema_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files read with the declared listing schema; unparseable fields are NULL."""
    return scan(spark, folder, "csv", {"header": True, "multiLine": True}, schema=LISTING_TABLE_DDL)


def csv_quarantine_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bad agency CSV records per file and reason, with the first offending line,
    so a sender can be told what to fix."""
    _, bad = ingest_csv_feed(spark, read_table(spark, root, "listing_csv"), target or work_folder(spark, "csv_feed"))
    return bad.groupBy("file_id", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("line_no").alias("first_line_no")
    )


def replay_quarantine(spark: SparkSession, lines: DataFrame, records_uri: str, separator: str = ";") -> DataFrame:
    """Read the quarantined records of files whose header uses ``separator`` again, by that separator.

    ``records_uri`` holds classified records partitioned by file.  Records that are good now leave
    the quarantine, the others stay there with their new reason.  Only files with quarantined
    records are rewritten, each as a whole, so a record is never in both places and another
    replay changes nothing.  Returns the ids of the files that use the separator."""
    headers = clean_lines(lines.where(F.col("line_no") == 1))
    files = headers.where(has_header(F.col("line"), separator)).select("file_id").distinct()
    records = read_classified(spark, records_uri)
    held = records_of_files(records.where("reason is not null"), files).select("file_id").distinct()
    touched = records_of_files(records, held)
    again = classify_records(quarantined_records(touched), lines, separator)
    rewritten = touched.where("reason is null").unionByName(again)
    # Stored first, since the write replaces the files that are read here.
    folder = work_folder(spark, "replayed_records")
    rewritten.write.parquet(folder)
    write_partitioned(spark.read.schema(rewritten.schema).parquet(folder), records_uri, ["file_id"], rebalance=True)
    return files


CLASSIFIED_DDL = f"line_no bigint, text string, reason string, {LISTING_TABLE_DDL}"


def read_classified(spark: SparkSession, records_uri: str) -> DataFrame:
    """Good and bad records stored by file, with the declared types."""
    return spark.read.schema(CLASSIFIED_DDL).parquet(records_uri)


def quarantine_replay(spark: SparkSession, root: str, records_uri: str | None = None) -> DataFrame:
    """Agency records that were in quarantine only because their file uses semicolons."""
    lines = read_table(spark, root, "listing_csv").withColumn("line_no", F.col("line_no").cast("bigint"))
    target = records_uri or work_folder(spark, "classified_records")
    write_partitioned(classify_records(assemble_records(lines), lines), target, ["file_id"], rebalance=True)
    files = replay_quarantine(spark, lines, target)
    return good_records(records_of_files(read_classified(spark, target), files))


def price_conflicts(rows: DataFrame) -> DataFrame:
    """Listings of ``rows`` (both channels) whose current prices differ between the channels.

    A channel's current price is the one of its latest change date, the smallest if there are several."""
    priced = rows.where((F.col("listing_id") > 0) & F.col("price").isNotNull()).select(
        "listing_id", "channel", iso_date("change_date").alias("day"), (-F.col("price")).alias("minus_price")
    )
    current = lambda channel: F.max(F.when(F.col("channel") == channel, F.struct("day", "minus_price"))).alias(channel)
    both = priced.where("day is not null").groupBy("listing_id").agg(current("bulk"), current("agency"))
    price = lambda channel: (-F.col(f"{channel}.minus_price")).cast("decimal(14,2)")
    gap = F.when(price("bulk") != 0, price("agency").cast("double") / price("bulk").cast("double") - 1)
    return both.where(price("bulk") != price("agency")).select(
        "listing_id", F.col("bulk.day").alias("bulk_date"), price("bulk").alias("bulk_price"),
        F.col("agency.day").alias("agency_date"), price("agency").alias("agency_price"), gap.alias("price_gap"),
    )


def channel_price_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Listings delivered in bulk and by agencies whose current prices disagree."""
    return price_conflicts(multi_channel_scan(spark, root))


def prices_as_of(agency: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each distinct agency price beside the bulk price valid on its change date.

    ``intervals`` are validity intervals per listing, without gaps until the last, open one."""
    asked = agency.where((F.col("listing_id") > 0) & F.col("price").isNotNull())
    asked = asked.select("listing_id", iso_date("change_date").alias("change_date"), "price").where("change_date is not null").distinct()
    states = intervals.select("listing_id", "valid_from", F.col("price").alias("bulk_price"), F.col("valid_from").alias("bulk_valid_from"))
    found = as_of(asked, states, "listing_id", "change_date", "valid_from", ["bulk_price", "bulk_valid_from"])
    gap = F.when(F.col("bulk_price") != 0, F.col("price").cast("double") / F.col("bulk_price").cast("double") - 1)
    return found.withColumn("price_gap", gap)


def agency_prices_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every agency price against the bulk price valid on the same day."""
    return prices_as_of(csv_feed_ingest(spark, root), price_validity_intervals(spark, root))


FEED_RECONCILIATION_SQL = r"""
WITH l AS (
  SELECT file_id, line_no,
    length(regexp_replace(line, '[^"]', '', 'g')) AS q
  FROM listing_csv),
p AS (
  SELECT file_id, line_no,
    coalesce(sum(q) OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0
      AS starts
  FROM l),
agency AS (SELECT file_id, count(*) FILTER (WHERE starts) - 1 AS n FROM p GROUP BY file_id),
bulk AS (SELECT file_id, count(*) AS n FROM listing_raw GROUP BY file_id)
SELECT f.file_id, f.channel, f.declared_rows,
  CAST(coalesce(CASE WHEN f.channel = 'bulk' THEN b.n WHEN f.channel = 'agency' THEN a.n END, 0) AS BIGINT) AS actual_rows,
  f.declared_rows = coalesce(CASE WHEN f.channel = 'bulk' THEN b.n WHEN f.channel = 'agency' THEN a.n END, 0) AS matches
FROM feed_file f LEFT JOIN bulk b ON b.file_id = f.file_id LEFT JOIN agency a ON a.file_id = f.file_id
"""
