"""Gold-layer jobs: the listing star schema and the measures built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import iso_date, plain_decimal
from tidemark.jobs.silver import silver_rows
from tidemark.jobs.sql import CONFORMED_CTE, SILVER_CTE
from tidemark.operators.enrichment import match_postal_area
from tidemark.operators.stats import exact_median
from tidemark.plans import listing as L
from tidemark.quality.constraints import star_violations
from tidemark.sources.tables import read_table


def _dimensions(silver: DataFrame):
    return L.label_dimensions(silver)


def gold_transaction_type(spark: SparkSession, root: str) -> DataFrame:
    """Transaction type dimension: distinct silver labels numbered in byte order."""
    return L.transaction_type_dimension(silver_rows(spark, root))


def gold_item_type(spark: SparkSession, root: str) -> DataFrame:
    """Item type dimension: distinct silver item types numbered in byte order."""
    return L.item_type_dimension(silver_rows(spark, root))


def gold_item_sub_type(spark: SparkSession, root: str) -> DataFrame:
    """Item subtype dimension: one id per (subtype, item type) pair with the parent's id."""
    return _dimensions(silver_rows(spark, root))[2]


def gold_property(spark: SparkSession, root: str) -> DataFrame:
    """Property fact: the latest observation of each listing, typed, labels as ids."""
    silver = silver_rows(spark, root)
    return L.property_fact(silver, *_dimensions(silver)).drop("listing_id")


def gold_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price history: each dated, priced observation attached to its property id."""
    silver = silver_rows(spark, root)
    properties = L.property_fact(silver, *_dimensions(silver))
    return L.price_history_rows(silver, properties)


def property_fact_per_row(spark: SparkSession, root: str) -> DataFrame:
    """The fact at one row per silver row, numbered by the rows' values, so the ids
    don't depend on how the feed is stored."""
    silver = silver_rows(spark, root)
    return L.property_fact_per_row(silver, *_dimensions(silver))


def listing_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Observation count and total price per transaction type and item type label."""
    silver = silver_rows(spark, root)
    transaction_types, item_types, item_sub_types = _dimensions(silver)
    facts = L.typed_fact_rows(silver, transaction_types, item_types, item_sub_types)
    return (
        facts.join(transaction_types, "id_transaction_type")
        .join(item_types, "id_item_type")
        .groupBy("libelle_transaction_type", "libelle_item_ty")
        .agg(F.count(F.lit(1)).alias("listing_count"), F.sum("price").alias("total_price"))
    )


def star_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Primary, unique, not-null and foreign key violations of the built star."""
    gold = L.build_gold(silver_rows(spark, root), persist=True)
    try:
        # One row per constraint.
        violations = star_violations(gold)
        return spark.createDataFrame(violations.collect(), violations.schema)
    finally:
        L.release(gold)


def property_postal_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each gold property with its postal area, department and population."""
    properties = gold_property(spark, root).select("id_property", "zipcode", "city")
    postal = read_table(spark, root, "postal_area")
    return match_postal_area(properties, postal).select(
        "id_property", "zipcode", "city", "area_id", "department_code", "department_name", "population"
    )


def department_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Properties, sale properties and median sale price per department."""
    silver = silver_rows(spark, root)
    transaction_types, item_types, item_sub_types = _dimensions(silver)
    properties = L.property_fact(silver, transaction_types, item_types, item_sub_types)
    postal = read_table(spark, root, "postal_area")
    enriched = match_postal_area(properties, postal).join(transaction_types, "id_transaction_type")
    is_sale = F.col("libelle_transaction_type") == "SELL"
    counts = enriched.groupBy("department_code").agg(
        F.count(F.lit(1)).alias("properties"), F.count(F.when(is_sale, 1)).alias("sale_properties")
    )
    sales = enriched.where(is_sale).select("department_code", "price")
    medians = exact_median(sales, ["department_code"], "price", "median_sale_price")
    return counts.join(medians, counts["department_code"].eqNullSafe(medians["department_code"]), "left").select(
        counts["department_code"], "properties", "sale_properties", "median_sale_price"
    )


def price_per_sqm_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    """Median sale price per square metre per city (trimmed, upper-cased) and month."""
    silver = silver_rows(spark, root)
    area = plain_decimal("area", 10, 2)
    day = iso_date("change_date")
    rows = silver.where(
        (F.col("transaction_type") == "SELL")
        & (F.col("price") > 0)
        & (area > 0)
        & day.isNotNull()
        & (F.col("city") != "unknown")
    ).select(
        F.upper(F.trim(F.col("city"))).alias("city"),
        F.date_format(day, "yyyy-MM").alias("month"),
        (F.col("price").cast("double") / area.cast("double")).alias("price_per_sqm"),
    )
    counts = rows.groupBy("city", "month").agg(F.count(F.lit(1)).alias("observations"))
    medians = exact_median(rows, ["city", "month"], "price_per_sqm", "median_price_per_sqm")
    return counts.join(medians, ["city", "month"], "left")


GOLD_CTES = f"""
WITH {SILVER_CTE}, {CONFORMED_CTE},
tt AS (
  SELECT CAST(row_number() OVER (ORDER BY transaction_type) AS INTEGER) AS id_transaction_type,
    transaction_type AS libelle_transaction_type
  FROM (SELECT DISTINCT transaction_type FROM silver)),
it AS (
  SELECT CAST(row_number() OVER (ORDER BY item_type) AS INTEGER) AS id_item_type, item_type AS libelle_item_ty
  FROM (SELECT DISTINCT item_type FROM silver)),
ist AS (
  SELECT CAST(row_number() OVER (ORDER BY p.item_subtype, p.item_type) AS INTEGER) AS id_item_sub_type,
    p.item_subtype AS libelle_item_sub_type, it.id_item_type, p.item_type
  FROM (SELECT DISTINCT item_subtype, item_type FROM silver) p JOIN it ON it.libelle_item_ty = p.item_type),
latest AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY listing_id ORDER BY change_day IS NULL, change_day DESC,
      listing_tech_id, transaction_type NULLS FIRST, item_type NULLS FIRST, item_subtype NULLS FIRST,
      start_date NULLS FIRST, change_date NULLS FIRST, price NULLS FIRST, area NULLS FIRST,
      site_area NULLS FIRST, floor NULLS FIRST, room_count NULLS FIRST, balcony_count NULLS FIRST,
      terrace_count NULLS FIRST, has_garden NULLS FIRST, city NULLS FIRST, zipcode NULLS FIRST,
      has_passenger_lift NULLS FIRST, is_new_construction NULLS FIRST, build_year NULLS FIRST,
      terrace_area NULLS FIRST, has_cellar NULLS FIRST, is_furnished NULLS FIRST,
      description_fr NULLS FIRST, file_id NULLS FIRST) AS rn
    FROM conformed c) WHERE rn = 1),
prop AS (
  SELECT CAST(row_number() OVER (ORDER BY l.listing_id) AS BIGINT) AS id_property, l.listing_id,
    l.start_day AS start_date, l.price, l.area_value AS area, l.site_area, l.floor_value AS floor,
    l.room_count, l.balcony_count, l.terrace_count, l.has_garden, l.city, l.zipcode, l.has_passenger_lift,
    l.is_new_construction, l.build_year, l.terrace_area, l.has_cellar,
    tt.id_transaction_type, it.id_item_type, ist.id_item_sub_type
  FROM latest l
  JOIN tt ON tt.libelle_transaction_type = l.transaction_type
  JOIN it ON it.libelle_item_ty = l.item_type
  JOIN ist ON ist.libelle_item_sub_type = l.item_subtype AND ist.id_item_type = it.id_item_type),
hist AS (
  SELECT CAST(row_number() OVER (ORDER BY p.id_property, c.change_day, c.price) AS BIGINT) AS id_historique_price,
    p.id_property, c.change_day AS change_date, c.price AS change_price
  FROM conformed c JOIN prop p ON p.listing_id = c.listing_id
  WHERE c.change_day IS NOT NULL AND c.price IS NOT NULL),
per_row AS (
  SELECT c.price, tt.libelle_transaction_type, it.libelle_item_ty
  FROM conformed c
  JOIN tt ON tt.libelle_transaction_type = c.transaction_type
  JOIN it ON it.libelle_item_ty = c.item_type
  JOIN ist ON ist.libelle_item_sub_type = c.item_subtype AND ist.id_item_type = it.id_item_type)
"""

PROPERTY_COLUMNS_SQL = (
    "id_property, start_date, price, area, site_area, floor, room_count, balcony_count, terrace_count, "
    "has_garden, city, zipcode, has_passenger_lift, is_new_construction, build_year, terrace_area, "
    "has_cellar, id_transaction_type, id_item_type, id_item_sub_type"
)

GOLD_TRANSACTION_TYPE_SQL = GOLD_CTES + "SELECT * FROM tt"
GOLD_ITEM_TYPE_SQL = GOLD_CTES + "SELECT * FROM it"
GOLD_ITEM_SUB_TYPE_SQL = GOLD_CTES + "SELECT id_item_sub_type, libelle_item_sub_type, id_item_type FROM ist"
GOLD_PROPERTY_SQL = GOLD_CTES + f"SELECT {PROPERTY_COLUMNS_SQL} FROM prop"
GOLD_PRICE_HISTORY_SQL = GOLD_CTES + "SELECT * FROM hist"
LISTING_COUNTS_BY_TYPE_SQL = GOLD_CTES + """
SELECT libelle_transaction_type, libelle_item_ty, count(*) AS listing_count, sum(price) AS total_price
FROM per_row GROUP BY 1, 2
"""
STAR_INTEGRITY_CHECK_SQL = """
SELECT * FROM (VALUES ('pk_transaction_type', 0), ('pk_item_type', 0), ('pk_item_sub_type', 0),
  ('pk_property', 0), ('pk_historique_price', 0), ('uq_item_sub_type', 0), ('fk_item_sub_type_item_type', 0),
  ('fk_property_transaction_type', 0), ('fk_property_item_type', 0), ('fk_property_item_sub_type', 0),
  ('fk_historique_price_property', 0), ('nn_historique_price', 0)) AS t(constraint_name, violation_count)
"""
POSTAL_MATCH_CTE = """,
postal_best AS (
  SELECT zipcode AS pz, lower(city) AS pc, min(area_id) AS area_id FROM postal_area GROUP BY 1, 2),
enriched AS (
  SELECT p.*, a.area_id, a.department_code, a.department_name, a.population
  FROM prop p
  LEFT JOIN postal_best b ON b.pz = trim(p.zipcode) AND b.pc = lower(trim(p.city))
  LEFT JOIN postal_area a ON a.area_id = b.area_id)
"""
PROPERTY_POSTAL_ENRICHMENT_SQL = GOLD_CTES + POSTAL_MATCH_CTE + """
SELECT id_property, zipcode, city, area_id, department_code, department_name, population FROM enriched
"""
DEPARTMENT_MARKET_SUMMARY_SQL = GOLD_CTES + POSTAL_MATCH_CTE + """
SELECT department_code, count(*) AS properties,
  count(*) FILTER (WHERE tt.libelle_transaction_type = 'SELL') AS sale_properties,
  median(CAST(price AS DOUBLE)) FILTER (WHERE tt.libelle_transaction_type = 'SELL') AS median_sale_price
FROM enriched e JOIN tt ON tt.id_transaction_type = e.id_transaction_type
GROUP BY department_code
"""
PRICE_PER_SQM_BY_CITY_MONTH_SQL = f"""
WITH {SILVER_CTE}, {CONFORMED_CTE}
SELECT upper(trim(city)) AS city, strftime(change_day, '%Y-%m') AS month, count(*) AS observations,
  median(CAST(price AS DOUBLE) / CAST(area_value AS DOUBLE)) AS median_price_per_sqm
FROM conformed
WHERE transaction_type = 'SELL' AND price > 0 AND area_value > 0 AND change_day IS NOT NULL AND city <> 'unknown'
GROUP BY 1, 2
"""
