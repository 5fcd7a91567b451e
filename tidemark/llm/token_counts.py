"""Exact token counts for every context limit from a length histogram.

Documents are aggregated by encoded length; suffix sums over the distinct
lengths then answer, for any limit, how many documents fit, how many tokens
remain after truncation, and every quantile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import documents, stored
from tidemark.llm.encode import encoded_lengths

BLOCK = 4096


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents per ``n_tokens``, with suffix sums.

    One row per distinct length, read as a context limit ``n_tokens``:
    ``documents`` of exactly that length, ``longer_documents`` above it,
    ``tokens_within`` (all tokens of documents that fit), ``truncated_tokens``
    (all tokens left when every document is cut at the limit), ``total_tokens``
    and ``quantile`` (the share of documents that fit).  An empty input gives no
    rows.  Sums run within blocks of lengths and over the block totals, so no
    task sees more than the blocks or one block's lengths.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    # Read twice below; stored, so that the texts are encoded once.
    counts = stored(counts.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "lengths")
    blocks = counts.groupBy("block").agg(
        F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("n_tokens")).alias("t")
    )
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(every).alias("d_all"),
        F.sum("t").over(every).alias("t_all"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("d_above") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    longer_tokens = F.col("t_above") + F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(within), F.lit(0))
    return (
        counts.join(blocks, "block")
        .withColumn("longer_documents", longer)
        .withColumn("tokens_within", F.col("t_all") - longer_tokens)
        .select(
            "n_tokens",
            "documents",
            "longer_documents",
            "tokens_within",
            (F.col("tokens_within") + F.col("longer_documents") * F.col("n_tokens")).alias("truncated_tokens"),
            F.col("t_all").alias("total_tokens"),
            (1 - F.col("longer_documents") / F.col("d_all")).alias("quantile"),
        )
    )


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """Tokens left when every document is cut at ``limit``, for any limit: one row."""
    cut = F.least(F.col("n_tokens"), F.lit(limit)) * F.col("documents")
    return histogram.agg(F.coalesce(F.sum(cut), F.lit(0)).alias("truncated_tokens"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest encoded length that at least ``share`` of the documents don't exceed: one row."""
    return histogram.where(F.col("quantile") >= share - 1e-12).agg(F.min("n_tokens").alias("n_tokens"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The length histogram of all documents, each encoded whole with an end token."""
    return length_histogram(encoded_lengths(documents(spark, root)))
