"""Tables that readers see change together.

Each publish writes its tables to a folder of its own.  Readers are led there by a mark, an
empty file created in one step once all tables are complete, and the newest mark counts.  So a
stopped publish stays unseen, and a reader that opened an older version can read it to the end.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession


def _marks(spark: SparkSession, place: str):
    """The file system and folder of the marks of ``place``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{place.rstrip('/')}/published")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def published_versions(spark: SparkSession, place: str) -> list[str]:
    """The published versions, oldest first."""
    files, folder = _marks(spark, place)
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def new_version(spark: SparkSession, place: str) -> str:
    """A name for the next version; it sorts behind those published so far."""
    versions = published_versions(spark, place)
    return f"{int(versions[-1].split('-')[0]) + 1 if versions else 1:012d}-{uuid.uuid4().hex}"


def write_tables(tables: Mapping[str, DataFrame], place: str, version: str) -> Iterator[str]:
    """Write the tables of a version one by one; yields each name once it is written."""
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{place.rstrip('/')}/versions/{version}/{name}")
        yield name


def switch_readers(spark: SparkSession, place: str, version: str) -> None:
    """From now on readers get ``version``; call it once all its tables are written."""
    files, folder = _marks(spark, place)
    files.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, version), False).close()


def open_tables(spark: SparkSession, place: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """All tables of the newest published version, for one reader."""
    versions = published_versions(spark, place)
    if not versions:
        raise FileNotFoundError(f"nothing is published in {place}")
    return {name: spark.read.parquet(f"{place.rstrip('/')}/versions/{versions[-1]}/{name}") for name in names}
