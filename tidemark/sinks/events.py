"""Quality events as NDJSON: one new file set per check run, every field present."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import EVENT_COLUMNS, EVENT_SCHEMA


def event_path(root: str, dataset: str, check: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{dataset}/{check}/{run_id}"


def write_events(events: DataFrame, root: str, parallel: int = 8) -> list[str]:
    """Write each check's events under ``root/dataset/check/run_id`` as UTF-8 NDJSON,
    NULL fields written as ``null``.  A run id names a new folder, so earlier
    runs are never overwritten.  ``events`` carries ``check_name``; the set of
    (dataset, check, run) triples is small (one per check of the suite), and
    their writes are independent, so up to ``parallel`` of them are submitted
    at once from driver threads."""
    runs = events.select("dataset", "check_name", "run_id").distinct().collect()

    def write(run) -> str:
        dataset, check, run_id = run
        path = event_path(root, dataset, check, run_id)
        part = events.where(
            (F.col("dataset") == dataset) & (F.col("check_name") == check) & (F.col("run_id") == run_id)
        ).select(*EVENT_COLUMNS)
        part.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).option(
            "encoding", "UTF-8"
        ).json(path)
        return path

    if len(runs) <= 1 or parallel <= 1:
        return [write(r) for r in runs]
    with ThreadPoolExecutor(max_workers=min(parallel, len(runs))) as pool:
        return list(pool.map(write, runs))


def read_events(spark: SparkSession, paths) -> DataFrame:
    """Read event files back with the fixed event schema."""
    return spark.read.schema(EVENT_SCHEMA).json(list(paths) if not isinstance(paths, str) else paths)
