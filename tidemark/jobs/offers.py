"""Homes for sale beside similar ones on offer at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import iso_date
from tidemark.jobs.silver import silver_rows
from tidemark.jobs.sql import CONFORMED_CTE, SILVER_CTE
from tidemark.operators.cleansing import conform_types
from tidemark.operators.intervals import overlap_medians
from tidemark.plans import listing as L


def sale_offers(silver: DataFrame) -> DataFrame:
    """Each home for sale with its price per square metre, its market (type, rooms and city)
    and the days of its first and last observation."""
    day = iso_date("change_date")
    periods = silver.groupBy("listing_id").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    homes = conform_types(L.latest_listing_rows(silver)).where(
        "transaction_type = 'SELL' and price > 0 and area > 0 and room_count is not null and city <> 'unknown'")
    price = F.col("price").cast("double") / F.col("area").cast("double")
    homes = homes.select("listing_id", "item_type", "room_count", F.lower(F.trim("city")).alias("city"), price.alias("price_per_sqm"))
    return homes.join(periods.where("first_day is not null"), "listing_id")


def comparable_offers(spark: SparkSession, root: str) -> DataFrame:
    """Each home for sale with the number and the median price per square metre of homes of its
    type, rooms and city that were on offer on one of its days."""
    found = overlap_medians(sale_offers(silver_rows(spark, root)), ["item_type", "room_count", "city"], "first_day", "last_day", "price_per_sqm")
    return found.select("listing_id", "price_per_sqm", F.col("others").alias("comparables"), F.col("others_median").alias("median_price_per_sqm"))


COMPARABLE_OFFERS_SQL = f"""
WITH {SILVER_CTE}, {CONFORMED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY change_day IS NULL, change_day DESC, listing_tech_id,
    transaction_type NULLS FIRST, item_type NULLS FIRST, item_subtype NULLS FIRST, start_date NULLS FIRST,
    change_date NULLS FIRST, price NULLS FIRST, area NULLS FIRST, site_area NULLS FIRST, floor NULLS FIRST,
    room_count NULLS FIRST, balcony_count NULLS FIRST, terrace_count NULLS FIRST, has_garden NULLS FIRST, city NULLS FIRST) AS rn,
    min(change_day) OVER (PARTITION BY listing_id) AS first_day, max(change_day) OVER (PARTITION BY listing_id) AS last_day
  FROM conformed),
offers AS (
  SELECT listing_id, item_type, room_count, lower(trim(city)) AS city, first_day, last_day,
    CAST(price AS DOUBLE) / CAST(area_value AS DOUBLE) AS price_per_sqm
  FROM ranked WHERE rn = 1 AND transaction_type = 'SELL' AND price > 0 AND area_value > 0 AND room_count IS NOT NULL
    AND city <> 'unknown' AND first_day IS NOT NULL)
SELECT a.listing_id, any_value(a.price_per_sqm) AS price_per_sqm, count(b.listing_id) AS comparables,
  median(b.price_per_sqm) AS median_price_per_sqm
FROM offers a LEFT JOIN offers b ON a.item_type = b.item_type AND a.room_count = b.room_count AND a.city = b.city
  AND a.listing_id <> b.listing_id AND a.first_day <= b.last_day AND b.first_day <= a.last_day
GROUP BY a.listing_id
"""
