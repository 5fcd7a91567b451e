"""Load journal: one row per load attempt of a file into a layer, appended as
attempts start and finish, kept as an append-only Parquet folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JOURNAL_DDL = (
    "run_id string, file_id bigint, layer string, status string, started_at timestamp, finished_at timestamp"
)


def begin_attempts(files: DataFrame, journal_uri: str, run: str, layer: str) -> DataFrame:
    """Append a running attempt per file and return those entries as written: the
    work list of this run, whatever the journal says later."""
    entries = files.select(
        F.concat(F.lit(f"{run}-"), F.col("file_id")).alias("run_id"), "file_id", F.lit(layer).alias("layer"),
        F.lit("running").alias("status"), F.lit(dt.datetime.now(dt.timezone.utc)).alias("started_at"),
        F.lit(None).cast("timestamp").alias("finished_at"),
    )
    entries.write.mode("append").parquet(journal_uri)
    written = read_journal(files.sparkSession, journal_uri)
    return written.where(F.col("run_id").startswith(f"{run}-") & (F.col("status") == "running"))


def end_attempts(entries: DataFrame, journal_uri: str, status: str) -> None:
    """Append the end of each attempt under its own run id."""
    ended = entries.withColumn("status", F.lit(status)).withColumn("finished_at", F.lit(dt.datetime.now(dt.timezone.utc)))
    ended.write.mode("append").parquet(journal_uri)


def attempts(journal: DataFrame) -> DataFrame:
    """One row per attempt (run id): its end where the journal has one, else its start."""
    names = [c.split()[0] for c in JOURNAL_DDL.split(", ")]
    last = F.max(F.struct("finished_at", *[c for c in names if c not in ("finished_at", "run_id")])).alias("last")
    return journal.groupBy("run_id").agg(last).select(*[F.col(c if c == "run_id" else f"last.{c}") for c in names])


def read_journal(spark: SparkSession, journal_uri: str) -> DataFrame:
    from tidemark.session import path_exists

    if not path_exists(spark, journal_uri):
        return spark.createDataFrame([], JOURNAL_DDL)
    return spark.read.schema(JOURNAL_DDL).parquet(journal_uri)


def loaded_files(journal: DataFrame, layer: str) -> DataFrame:
    """Files with at least one successful load into ``layer``."""
    return journal.where((F.col("layer") == layer) & (F.col("status") == "ok")).select("file_id").distinct()


def pending_files(files: DataFrame, journal: DataFrame, layer: str) -> DataFrame:
    """Files without a successful load into ``layer``; failed, running and absent
    attempts all count as pending, and repeated journal rows change nothing."""
    return files.join(loaded_files(journal, layer), "file_id", "left_anti")
