"""Streaming jobs over folders that receive delivery files.

Each job reads new files with a declared schema, keeps its progress (and any
state) in a checkpoint folder the caller gives, and writes through a sink
that commits each micro-batch once, so a stop at any point followed by a
restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.plans.listing import to_silver
from tidemark.schemas import EVENT_SCHEMA, LISTING_TABLE_COLUMNS, LISTING_TABLE_DDL, SILVER_COLUMNS, SILVER_DDL

ALERT_KEY = ["run_id", "expectation_type", "column_name"]


def _trigger(writer, once: bool, interval: str | None):
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def file_stream(spark: SparkSession, landing: str, schema: str | StructType, batch_bytes: int = 1 << 30) -> DataFrame:
    """New files under ``landing`` (one folder per delivery), oldest first.

    A micro-batch takes files up to ``batch_bytes`` together, and at least one, so that
    they are read in parallel and the number of batches follows the size, not the files."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{landing.rstrip('/')}/*")


def start_silver_ingest(spark: SparkSession, landing: str, feed_files: DataFrame, target: str, checkpoint: str,
                        once: bool = True, interval: str | None = None, batch_bytes: int = 1 << 30) -> StreamingQuery:
    """Silver rows of arriving listing files, stamped with their file's feed date and
    appended to a Parquet table partitioned by eventdate.  The file sink's
    commit log makes each batch visible exactly once."""
    feeds = feed_files.select("file_id", F.date_format("feed_date", "yyyy-MM-dd").alias("eventdate"))
    rows = to_silver(file_stream(spark, landing, LISTING_TABLE_DDL, batch_bytes), None).join(feeds, "file_id").select(*SILVER_COLUMNS)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("eventdate")
    return _trigger(writer, once, interval).start(target)


def read_stream_table(spark: SparkSession, target: str, schema: str = SILVER_DDL) -> DataFrame:
    """A streaming file sink's table: only files of committed batches."""
    return spark.read.schema(schema).parquet(target)


def start_null_counts(spark: SparkSession, landing: str, target: str, checkpoint: str, once: bool = True,
                      interval: str | None = None) -> StreamingQuery:
    """Running row and NULL counts per listing column, kept in the query's state.

    Every batch writes the complete counts to its own folder
    ``target/batch=<id>``; a batch replayed after a restart rewrites only its
    own folder with the same counts, so readers, which take the newest
    complete folder, never see a half-written result."""
    stream = file_stream(spark, landing, LISTING_TABLE_DDL)
    counts = stream.agg(
        F.count(F.lit(1)).alias("element_count"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in LISTING_TABLE_COLUMNS],
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id:012d}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, once, interval).start()


def latest_batch(spark: SparkSession, target: str) -> str:
    """The newest batch folder under ``target`` that finished writing."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(name)
    if not done:
        raise FileNotFoundError(f"no complete batch under {target}")
    return f"{target.rstrip('/')}/{max(done)}"


def null_counts_result(spark: SparkSession, target: str) -> DataFrame:
    """The newest published counts as one not-null rule result per column."""
    counts = spark.read.parquet(latest_batch(spark, target))
    rows = counts.select(
        F.col("element_count"),
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("unexpected_count")) for c in LISTING_TABLE_COLUMNS])
        ),
    )
    e, u = F.col("element_count"), F.col("unexpected_count")
    return rows.select(
        "column_name",
        e.cast("bigint").alias("element_count"),
        u.cast("bigint").alias("unexpected_count"),
        F.when(e > 0, 100.0 * u / e).alias("unexpected_percent"),
        (u == 0).alias("success"),
    )


def start_quality_alerts(spark: SparkSession, landing: str, target: str, checkpoint: str, once: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Failure alerts from arriving quality events, one per (run, rule, column).

    De-duplication keeps the keys seen so far in the checkpointed state, so an
    event arriving again, however late, is dropped, also across restarts."""
    events = file_stream(spark, landing, EVENT_SCHEMA)
    alerts = events.where(~F.col("success")).dropDuplicates(ALERT_KEY).select(
        "run_id", "checked_at", "dataset", "expectation_type", "column_name", "unexpected_count", "unexpected_percent"
    )
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, once, interval).start(target)


ALERT_DDL = (
    "run_id string, checked_at timestamp, dataset string, expectation_type string, column_name string, "
    "unexpected_count bigint, unexpected_percent double"
)
