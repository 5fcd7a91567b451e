"""Jobs that answer from small stored summaries of earlier deliveries instead of reading them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import iso_date
from tidemark.jobs.silver import silver_rows
from tidemark.jobs.sql import SILVER_CTE, iso_date_sql
from tidemark.session import path_exists, work_folder
from tidemark.sources.tables import read_table

KEY_INDEX = "listing_tech_id string, first_day date"


def check_days(spark: SparkSession, rows: DataFrame, index: str) -> DataFrame:
    """Look up the keys of one or more delivery days (``feed_date, listing_tech_id``) among all earlier days.

    ``index`` holds every key under the day that first brought it, and only the index is read
    for what came before.  The days' own new keys are then added; a day checked again replaces
    its part, so nothing changes, and a day that arrives late is filed in its place.  Returns
    per day its rows, distinct keys, and the keys and rows seen before.
    """
    folder = work_folder(spark, "checked_days")
    rows.groupBy("feed_date", "listing_tech_id").agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)
    keys = spark.read.parquet(folder)
    days = keys.select("feed_date").distinct()
    earlier = spark.createDataFrame([], KEY_INDEX)
    if path_exists(spark, index):
        stored = spark.read.schema(KEY_INDEX).parquet(index)
        earlier = stored.join(F.broadcast(days), stored["first_day"] == days["feed_date"], "left_anti")
    firsts = earlier.unionByName(keys.select("listing_tech_id", F.col("feed_date").alias("first_day")))
    firsts = firsts.groupBy("listing_tech_id").agg(F.min("first_day").alias("first_day"))
    keys.join(firsts, "listing_tech_id").withColumn("seen", F.col("first_day") < F.col("feed_date")).write.parquet(f"{folder}-seen")
    found = spark.read.parquet(f"{folder}-seen")
    new = found.where("not seen").select("listing_tech_id", "first_day").hint("rebalance", "first_day")
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("first_day").parquet(index)
    return found.groupBy("feed_date").agg(
        F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("day_keys"), F.count_if("seen").alias("seen_keys"),
        F.coalesce(F.sum(F.when(F.col("seen"), F.col("n"))), F.lit(0)).alias("seen_rows"))


def keys_seen_before(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Per delivery day, how many of its technical keys came on an earlier day already.

    The history is indexed at once, and the latest day is then checked against the index."""
    target = index or work_folder(spark, "key_index")
    days = read_table(spark, root, "feed_file").select("file_id", "feed_date").where("feed_date is not null")
    rows = silver_rows(spark, root).select("file_id", "listing_tech_id").join(days, "file_id")
    latest = rows.agg(F.max("feed_date")).first()[0]
    history = check_days(spark, rows.where(F.col("feed_date") < F.lit(latest)), target)
    return history.unionByName(check_days(spark, rows.where(F.col("feed_date") == F.lit(latest)), target))


KEYS_SEEN_BEFORE_SQL = f"""
WITH {SILVER_CTE},
k AS (SELECT f.feed_date, s.listing_tech_id, count(*) AS n FROM silver s JOIN feed_file f ON f.file_id = s.file_id GROUP BY 1, 2),
m AS (SELECT *, min(feed_date) OVER (PARTITION BY listing_tech_id) < feed_date AS seen FROM k)
SELECT feed_date, CAST(sum(n) AS BIGINT), count(*), count(*) FILTER (WHERE seen), CAST(coalesce(sum(n) FILTER (WHERE seen), 0) AS BIGINT)
FROM m GROUP BY feed_date
"""

#: Sizes of the sketches: about 0.8 % error of distinct counts, and well below 1 % of ranks.
DISTINCT_LG_K = 14
RANK_K = 800


def daily_sale_summaries(silver: DataFrame, target: str) -> None:
    """Store one summary per change date: the priced sale observations, a sketch of their
    listings and one of their prices.  A summary's size doesn't grow with its day's rows."""
    priced = silver.where((F.col("transaction_type") == "SELL") & (F.col("price") > 0)).select(
        iso_date("change_date").alias("day"), "listing_id", F.col("price").cast("double").alias("price"))
    priced.where("day is not null").groupBy("day").agg(
        F.count(F.lit(1)).alias("observations"), F.hll_sketch_agg("listing_id", F.lit(DISTINCT_LG_K)).alias("listings"),
        F.kll_sketch_agg_double("price", F.lit(RANK_K)).alias("prices"),
    ).write.mode("errorifexists").parquet(target)


def period_figures(summaries: DataFrame, period: str) -> DataFrame:
    """Observations, distinct listings and median price of each ``period`` (a column of the
    summaries), from the summaries of its days alone."""
    merged = summaries.groupBy(F.col(period).alias("period")).agg(
        F.sum("observations").alias("observations"), F.hll_union_agg("listings").alias("listings"),
        F.kll_merge_agg_double("prices").alias("prices"))
    return merged.select(
        "period", "observations", F.hll_sketch_estimate("listings").cast("double").alias("approx_listings"),
        F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).cast("decimal(14,2)").alias("approx_median_price"))


def sale_figures_any_period(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Homes priced for sale and their median price, for every calendar month and year."""
    folder = target or work_folder(spark, "daily_sales")
    daily_sale_summaries(silver_rows(spark, root), folder)
    days = spark.read.parquet(folder)
    return period_figures(days.withColumn("month", F.date_format("day", "yyyy-MM")), "month").unionByName(
        period_figures(days.withColumn("year", F.date_format("day", "yyyy")), "year"))


#: Exact figures of the same periods, with the prices of each in order.
SALE_PRICES_BY_PERIOD_SQL = f"""
WITH {SILVER_CTE},
s AS (SELECT {iso_date_sql('change_date')} AS day, listing_id, price FROM silver WHERE transaction_type = 'SELL' AND price > 0),
p AS (SELECT strftime(day, '%Y-%m') AS period, * FROM s WHERE day IS NOT NULL UNION ALL SELECT strftime(day, '%Y'), * FROM s WHERE day IS NOT NULL)
SELECT period, count(*), count(DISTINCT listing_id), list(price ORDER BY price) FROM p GROUP BY period
"""
