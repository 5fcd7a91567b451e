"""Silver-layer jobs over the raw listing feed: keys, cleansing, scans and the
raw-to-silver load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import strip_enum_prefix, technical_key
from tidemark.jobs.sql import CONFORMED_CTE, SILVER_CTE, strip_sql
from tidemark.operators.cleansing import add_audit_columns, conform_types, fill_nulls, keep_valid_ids, select_and_filter
from tidemark.operators.ids import dense_ids
from tidemark.plans.listing import to_silver
from tidemark.schemas import LABEL_COLUMNS, LISTING_NULL_DEFAULTS, TECH_KEY_PARTS
from tidemark.sources.tables import read_table


def raw_listings(spark: SparkSession, root: str) -> DataFrame:
    """The raw listing feed, read with its declared schema."""
    return read_table(spark, root, "listing_raw")


def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the whole raw feed, not stamped with a load date."""
    return to_silver(raw_listings(spark, root), None)


def today() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def listing_tech_key(spark: SparkSession, root: str) -> DataFrame:
    """The technical hash key of every raw row from id, start date, change date and price."""
    raw = raw_listings(spark, root)
    kinds = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        *TECH_KEY_PARTS, technical_key(TECH_KEY_PARTS, [kinds[c] for c in TECH_KEY_PARTS]).alias("listing_tech_id")
    )


LISTING_TECH_KEY_SQL = """
SELECT listing_id, start_date, change_date, price,
  md5(concat_ws('^',
    CASE WHEN trim(CAST(listing_id AS VARCHAR)) <> '' THEN CAST(listing_id AS VARCHAR) END,
    CASE WHEN trim(start_date) <> '' THEN start_date END,
    CASE WHEN trim(change_date) <> '' THEN change_date END,
    CASE WHEN trim(CAST(price AS VARCHAR)) <> '' THEN CAST(price AS VARCHAR) END)) AS listing_tech_id
FROM listing_raw
"""


def listing_null_fill(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with the silver NULL defaults: -1 for the id, 'unknown' for text."""
    return fill_nulls(raw_listings(spark, root), LISTING_NULL_DEFAULTS)


LISTING_NULL_FILL_SQL = """
SELECT coalesce(listing_id, -1) AS listing_id,
  coalesce(transaction_type, 'unknown') AS transaction_type, coalesce(item_type, 'unknown') AS item_type,
  coalesce(item_subtype, 'unknown') AS item_subtype, coalesce(start_date, 'unknown') AS start_date,
  coalesce(change_date, 'unknown') AS change_date, price, area, site_area, floor, room_count,
  balcony_count, terrace_count, coalesce(has_garden, 'unknown') AS has_garden,
  coalesce(city, 'unknown') AS city, coalesce(zipcode, 'unknown') AS zipcode,
  coalesce(has_passenger_lift, 'unknown') AS has_passenger_lift,
  coalesce(is_new_construction, 'unknown') AS is_new_construction, build_year, terrace_area,
  coalesce(has_cellar, 'unknown') AS has_cellar, coalesce(is_furnished, 'unknown') AS is_furnished,
  coalesce(description_fr, 'unknown') AS description_fr, file_id
FROM listing_raw
"""


def valid_id_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a strictly positive listing_id, all columns unchanged."""
    return keep_valid_ids(raw_listings(spark, root), "listing_id")


VALID_ID_FILTER_SQL = "SELECT * FROM listing_raw WHERE listing_id > 0"


def enum_prefix_strip(spark: SparkSession, root: str) -> DataFrame:
    """The three label columns with enumeration prefixes stripped, per raw row."""
    raw = raw_listings(spark, root)
    return raw.select("listing_id", "file_id", *[strip_enum_prefix(c).alias(c) for c in LABEL_COLUMNS])


ENUM_PREFIX_STRIP_SQL = f"""
SELECT listing_id, file_id,
  {strip_sql('transaction_type', fill=False)} AS transaction_type,
  {strip_sql('item_type', fill=False)} AS item_type,
  {strip_sql('item_subtype', fill=False)} AS item_subtype
FROM listing_raw
"""

AUDIT_TIME = "2025-06-01 12:00:00"


def utc_day_text(column: str) -> str:
    """SQL for the UTC calendar day of a timestamp as yyyy-MM-dd, whatever the
    session time zone."""
    return f"date_format(date_from_unix_date(CAST(floor(unix_micros({column}) / 86400000000) AS INT)), 'yyyy-MM-dd')"


def audit_columns(spark: SparkSession, root: str, ingested_at: str | dt.datetime = AUDIT_TIME) -> DataFrame:
    """Raw rows with audit columns added in order: the ingestion time (a UTC
    instant), then the UTC load date computed from it."""
    if isinstance(ingested_at, str):
        ingested_at = dt.datetime.fromisoformat(ingested_at)
    if ingested_at.tzinfo is None:
        ingested_at = ingested_at.replace(tzinfo=dt.timezone.utc)
    raw = raw_listings(spark, root).select("listing_id", "file_id")
    return add_audit_columns(
        raw,
        {
            "ingested_at": F.lit(ingested_at),
            "load_date": utc_day_text("ingested_at"),
        },
    )


AUDIT_COLUMNS_SQL = f"""
SELECT listing_id, file_id, TIMESTAMP '{AUDIT_TIME}' AS ingested_at,
  strftime(TIMESTAMP '{AUDIT_TIME}', '%Y-%m-%d') AS load_date
FROM listing_raw
"""


def listing_select_filter(spark: SparkSession, root: str) -> DataFrame:
    """Include projection of SQL expressions with a predicate on unprojected columns."""
    return select_and_filter(
        raw_listings(spark, root),
        {"type": "include", "list": ["listing_id", "upper(city) AS city_upper", "price"]},
        "item_type = 'ITEM_TYPE.HOUSE' AND price > 100000",
    )


LISTING_SELECT_FILTER_SQL = """
SELECT listing_id, upper(city) AS city_upper, price FROM listing_raw
WHERE item_type = 'ITEM_TYPE.HOUSE' AND price > 100000
"""


def stable_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """A dense bigint id per distinct technical key, in key order."""
    keys = listing_tech_key(spark, root).select("listing_tech_id").distinct()
    return dense_ids(keys, ["listing_tech_id"], "row_id").select("listing_tech_id", "row_id")


STABLE_ROW_IDS_SQL = f"""
WITH k AS ({LISTING_TECH_KEY_SQL})
SELECT listing_tech_id, CAST(row_number() OVER (ORDER BY listing_tech_id) AS BIGINT) AS row_id
FROM (SELECT DISTINCT listing_tech_id FROM k)
"""


def gold_type_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows cast to gold types; unparseable values become NULL."""
    return conform_types(silver_rows(spark, root)).select(
        "listing_tech_id", "listing_id", "start_date", "change_date", "price", "area", "floor", "build_year"
    )


GOLD_TYPE_CONFORMANCE_SQL = f"""
WITH {SILVER_CTE}, {CONFORMED_CTE}
SELECT listing_tech_id, listing_id, start_day AS start_date, change_day AS change_date,
  price, area_value AS area, floor_value AS floor, build_year
FROM conformed
"""

RAW_TO_SILVER_SQL = f"""
WITH {SILVER_CTE}
SELECT *, '{{load_date}}' AS eventdate FROM silver
"""

