"""Listing files read as a stream."""

import os
from datetime import date

from pyspark.sql import functions as F
from tidemark.schemas import LISTING_TABLE_DDL
from tidemark.streaming.ingest import read_stream_table, start_silver_ingest


def ingest(spark, feeds, landing, target, **options):
    """Listing ids and dates of the silver rows, and the number of micro-batches."""
    start_silver_ingest(spark, landing, feeds, f"{target}/silver", f"{target}/checkpoint", **options).awaitTermination()
    batches = [name for name in os.listdir(f"{target}/checkpoint/commits") if name.isdigit()]
    rows = read_stream_table(spark, f"{target}/silver").select("listing_id", "eventdate").collect()
    return sorted(map(tuple, rows)), len(batches)


def test_small_files_share_a_batch(spark, scratch):
    ids = spark.range(1, 51, numPartitions=5).select(F.col("id").alias("listing_id"), (F.col("id") % 2).alias("file_id"))
    empty = spark.createDataFrame([], LISTING_TABLE_DDL)
    rows = ids.select(*[F.col(f.name) if f.name in ids.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in empty.schema])
    rows.write.parquet(f"{scratch}/landing/1")
    feeds = spark.createDataFrame([(0, date(2024, 1, 1)), (1, date(2024, 1, 2))], "file_id bigint, feed_date date")
    want = [(i, f"2024-01-0{i % 2 + 1}") for i in range(1, 51)]
    assert ingest(spark, feeds, f"{scratch}/landing", f"{scratch}/together") == (want, 1)
    assert ingest(spark, feeds, f"{scratch}/landing", f"{scratch}/alone", batch_bytes=1) == (want, 5)
