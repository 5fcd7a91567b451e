"""Flow jobs: the listing silver build described declaratively, and single SQL and
function steps over named relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.silver import today
from tidemark.plans import listing as L
from tidemark.plans.flow import function_step as run_function_step
from tidemark.plans.flow import run_flow
from tidemark.plans.flow import sql_step as run_sql_step
from tidemark.quality.checks import raw_listing_suite
from tidemark.schemas import LISTING_TABLE_DDL
from tidemark.session import work_folder
from tidemark.sources.tables import read_table, table_path

FILE_SUMMARY_SQL = """
SELECT f.file_id, f.channel, f.feed_date, count(l.file_id) AS rows, sum(l.price) AS total_price
FROM files f LEFT JOIN listings l ON l.file_id = f.file_id
GROUP BY f.file_id, f.channel, f.feed_date
"""


def sql_step(spark: SparkSession, root: str) -> DataFrame:
    """Rows and total price per delivered file, as one SQL step over two aliases."""
    return run_sql_step(
        spark,
        FILE_SUMMARY_SQL,
        {"files": read_table(spark, root, "feed_file"), "listings": read_table(spark, root, "listing_raw")},
    )


SQL_STEP_SQL = FILE_SUMMARY_SQL.replace("FROM files f LEFT JOIN listings l", "FROM feed_file f LEFT JOIN listing_raw l")


def with_feed_dates(listings: DataFrame, files: DataFrame, column: str = "feed_date") -> DataFrame:
    """A table function of two relations: each listing row with its file's feed date."""
    return listings.join(files.select("file_id", F.col("feed_date").alias(column)), "file_id", "left")


def function_step(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the raw feed built by a function step, then a two-relation
    function step attaching each row's feed date."""
    silver = run_function_step(spark, L.to_silver, read_table(spark, root, "listing_raw"), {"load_date": None})
    return run_function_step(
        spark, with_feed_dates, {"listings": silver, "files": read_table(spark, root, "feed_file")}, {"column": "feed_date"}
    )


def listing_flow(root: str, work: str, load_date: str) -> dict:
    """The raw-to-silver job as a flow over the listing tables, with a branch that
    counts silver rows per feed date and a merge with the delivery log."""
    return {
        "inputs": [
            {"name": "raw", "uri": table_path(root, "listing_raw"), "format": "parquet", "schema": LISTING_TABLE_DDL},
            {"name": "files", "uri": table_path(root, "feed_file"), "format": "parquet"},
        ],
        "checks": [
            {"name": "raw_suite", "input": "raw", "dataset": "listing_raw", "rules": raw_listing_suite(),
             "events_root": f"{work}/quality_events"},
        ],
        "steps": [
            {"name": "silver", "function": L.to_silver, "inputs": "raw", "parameters": {"load_date": load_date}},
            {"name": "per_file", "inputs": {"s": "silver"},
             "sql": "SELECT file_id, count(*) AS silver_rows FROM s GROUP BY file_id"},
            {"name": "file_report", "inputs": {"p": "per_file", "f": "files"},
             "sql": "SELECT f.file_id, f.channel, f.feed_date, f.declared_rows, coalesce(p.silver_rows, 0) AS silver_rows "
                    "FROM f LEFT JOIN p ON p.file_id = f.file_id"},
        ],
        "outputs": [
            {"name": "silver", "input": "silver", "uri": f"{work}/silver", "partition_by": ["eventdate"]},
            {"name": "file_report", "input": "file_report", "uri": f"{work}/file_report"},
        ],
    }


def config_flow_run(spark: SparkSession, root: str, load_date: str | None = None) -> DataFrame:
    """Run the declarative listing flow and return its per-file report as written."""
    work = work_folder(spark, "listing_flow")
    run_flow(spark, listing_flow(root, work, load_date or today()))
    return spark.read.parquet(f"{work}/file_report")
