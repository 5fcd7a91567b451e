"""Enrichment with reference data and derived market measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_postal_area(properties: DataFrame, postal: DataFrame, zipcode: str = "zipcode", city: str = "city") -> DataFrame:
    """Attach the postal area whose zipcode equals the trimmed property zipcode and
    whose city equals the trimmed property city ignoring case; with several
    matches the smallest area_id wins, with none the postal fields are NULL.

    The reference table is reduced to one row per match key first, so the
    join is a left join with at most one partner per property.
    """
    best = (
        postal.groupBy(F.col("zipcode").alias("__zip"), F.lower(F.col("city")).alias("__city"))
        .agg(F.min(F.struct("area_id", "department_code", "department_name", "population")).alias("__a"))
        .select("__zip", "__city", "__a.*")
    )
    keyed = properties.withColumn("__zip", F.trim(F.col(zipcode))).withColumn("__city", F.lower(F.trim(F.col(city))))
    return keyed.join(best, ["__zip", "__city"], "left").drop("__zip", "__city")
