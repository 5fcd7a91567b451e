"""Listing history jobs: price changes, validity intervals, daily upserts and
dimension ids kept stable across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import iso_date
from tidemark.jobs.loads import read_silver, write_silver_by_feed_date
from tidemark.jobs.silver import raw_listings, silver_rows
from tidemark.jobs.sql import CONFORMED_CTE, SILVER_CTE
from tidemark.operators.cleansing import conform_types
from tidemark.operators.dimensions import extend_child_dimension
from tidemark.operators.history import with_neighbour
from tidemark.plans import listing as L
from tidemark.schemas import LABEL_COLUMNS, SILVER_COLUMNS
from tidemark.session import work_folder
from tidemark.sources.tables import read_table
from tidemark.plans.upsert import upsert_days


def priced_observations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (listing_id, change_date, price) of positive ids with a price and an ISO date."""
    raw = raw_listings(spark, root)
    return (
        raw.where((F.col("listing_id") > 0) & F.col("price").isNotNull())
        .select("listing_id", iso_date("change_date").alias("change_date"), "price")
        .where(F.col("change_date").isNotNull())
        .distinct()
    )


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each observed price that differs from the listing's previous observed price."""
    triples = priced_observations(spark, root)
    paired = with_neighbour(triples, ["listing_id"], ["change_date", "price"], ["price"])
    changed = paired.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
    return changed.select(
        "listing_id",
        "change_date",
        "price",
        F.col("prev_price").alias("previous_price"),
        F.when(F.col("prev_price") != 0, F.col("price").cast("double") / F.col("prev_price").cast("double") - 1).alias(
            "change_ratio"
        ),
    )


TYPO_FACTOR = 50.0


def suspected_price_typos(spark: SparkSession, root: str, factor: float = TYPO_FACTOR) -> DataFrame:
    """Price changes by a factor of at least ``factor`` up or down (a misplaced
    decimal point gives 100), for review before the history is published."""
    changes = listing_price_changes(spark, root).where(F.col("previous_price") > 0)
    ratio = F.col("price").cast("double") / F.col("previous_price").cast("double")
    flagged = changes.withColumn("factor", ratio).where((F.col("factor") >= factor) | (F.col("factor") <= 1.0 / factor))
    return flagged.select("listing_id", "change_date", "price", "previous_price", "factor")


def price_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per listing, runs of days with the same price as validity intervals."""
    days = priced_observations(spark, root).groupBy("listing_id", "change_date").agg(F.min("price").alias("price"))
    paired = with_neighbour(days, ["listing_id"], ["change_date"], ["price"])
    starts = paired.where(F.col("prev_price").isNull() | (F.col("prev_price") != F.col("price"))).select(
        "listing_id", "price", F.col("change_date").alias("valid_from")
    )
    bounded = with_neighbour(starts, ["listing_id"], ["valid_from"], ["valid_from"], direction=1, prefix="next_")
    return bounded.select(
        "listing_id",
        "price",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        F.col("next_valid_from").isNull().alias("is_current"),
    )


def property_upsert_by_day(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge each feed day's silver rows into a persisted current-state table, in
    feed-date order, and return the final state.

    Silver is first written partitioned by feed date, so each day's merge reads
    only that day's partition instead of the whole feed.
    """
    target = table or work_folder(spark, "listing_state")
    daily = f"{target}_silver_by_feed_date"
    write_silver_by_feed_date(spark, root, daily)
    rows = read_silver(spark, daily).withColumn("feed_date", F.to_date("eventdate")).drop("eventdate")
    state = upsert_days(spark, rows, f"{target}/state", day_column="feed_date")
    return state.select("listing_id", "listing_tech_id", "change_date", "price", "city", "first_feed_date", "last_feed_date")


def stable_dimension_ids(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The item subtype dimension after two loads: 2024 files, then all files.
    Known pairs keep their ids; new pairs are numbered after the maximum."""
    silver = silver_rows(spark, root)
    feeds = read_table(spark, root, "feed_file").select("file_id", "feed_date")
    first = silver.join(feeds.where(F.year("feed_date") == 2024), "file_id")
    target = table or work_folder(spark, "item_sub_type_dimension")
    load1 = L.item_sub_type_dimension(first, L.item_type_dimension(first))
    item_types_1 = L.item_type_dimension(first)
    stored = load1.join(item_types_1, "id_item_type").select(
        "id_item_sub_type", F.col("libelle_item_sub_type").alias("item_subtype"), F.col("libelle_item_ty").alias("item_type")
    )
    stored.write.mode("errorifexists").parquet(f"{target}/load=1")
    existing = spark.read.parquet(f"{target}/load=1")
    extended = extend_child_dimension(existing, silver, "item_subtype", "item_type", "id_item_sub_type")
    extended.write.mode("errorifexists").parquet(f"{target}/load=2")
    current = spark.read.parquet(f"{target}/load=2")
    item_types = L.item_type_dimension(silver)
    return current.join(item_types, current["item_type"] == item_types["libelle_item_ty"], "left").select(
        F.col("id_item_sub_type").cast("int"),
        F.col("item_subtype").alias("libelle_item_sub_type"),
        "item_type",
        "id_item_type",
        F.when(F.col("is_new"), 2).otherwise(1).cast("int").alias("first_load"),
    )


PROPERTY_STATE = [
    "start_date", "price", "area", "site_area", "floor", "room_count", "balcony_count", "terrace_count", "has_garden", "city",
    "zipcode", "has_passenger_lift", "is_new_construction", "build_year", "terrace_area", "has_cellar", *LABEL_COLUMNS,
]


def property_versions(rows: DataFrame) -> DataFrame:
    """Every state that the property table had for each listing, with the feed dates it held.

    ``rows`` are silver rows with their ``feed_date``.  Each day's rows of a listing are first
    reduced to the best one, so the window over a listing holds one row per feed date at most."""
    names = [c for c in SILVER_COLUMNS if c in PROPERTY_STATE or c == "change_date"]
    best = F.min(F.struct(*L.latest_listing_rank(), *names)).alias("best")
    days = rows.groupBy("listing_id", "feed_date").agg(best)
    in_order = Window.partitionBy("listing_id").orderBy("feed_date")
    so_far = days.withColumn("best", F.min("best").over(in_order))
    states = conform_types(so_far.select("listing_id", "feed_date", *(f"best.{c}" for c in names)))
    states = states.select("listing_id", F.col("feed_date").alias("valid_from"), F.struct(*PROPERTY_STATE).alias("state"))
    in_order = Window.partitionBy("listing_id").orderBy("valid_from")
    # The first day has no state before it; later ones are never NULL as a whole.
    changed = states.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    valid_to = F.lead("valid_from").over(in_order)
    return changed.select("listing_id", "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), "state.*")


def gold_property_versions(spark: SparkSession, root: str) -> DataFrame:
    """The property table as it stood on any delivery day: one row per listing and state."""
    feeds = read_table(spark, root, "feed_file").where("feed_date is not null").select("file_id", "feed_date")
    return property_versions(silver_rows(spark, root).join(feeds, "file_id"))


PRICED_CTE = r"""
t AS (
  SELECT DISTINCT listing_id, CAST(try_strptime(change_date, '%Y-%m-%d') AS DATE) AS change_date, price
  FROM listing_raw
  WHERE listing_id > 0 AND price IS NOT NULL AND length(change_date) = 10
    AND regexp_matches(change_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(change_date, '%Y-%m-%d') IS NOT NULL)"""

LISTING_PRICE_CHANGES_SQL = f"""
WITH {PRICED_CTE},
p AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY change_date, price) AS previous_price FROM t)
SELECT listing_id, change_date, price, previous_price,
  CASE WHEN previous_price <> 0 THEN CAST(price AS DOUBLE) / CAST(previous_price AS DOUBLE) - 1 END AS change_ratio
FROM p WHERE previous_price IS NOT NULL AND price <> previous_price
"""

PRICE_VALIDITY_INTERVALS_SQL = f"""
WITH {PRICED_CTE},
d AS (SELECT listing_id, change_date, min(price) AS price FROM t GROUP BY 1, 2),
p AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY change_date) AS prev FROM d),
s AS (SELECT listing_id, price, change_date AS valid_from FROM p WHERE prev IS NULL OR prev <> price)
SELECT listing_id, price, valid_from, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS valid_to,
  lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) IS NULL AS is_current
FROM s
"""

PROPERTY_UPSERT_BY_DAY_SQL = f"""
WITH {SILVER_CTE},
j AS (SELECT s.*, f.feed_date,
  CASE WHEN length(s.change_date) = 10 AND regexp_matches(s.change_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    THEN CAST(try_strptime(s.change_date, '%Y-%m-%d') AS DATE) END AS cd
  FROM silver s JOIN feed_file f ON f.file_id = s.file_id),
r AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY cd IS NULL, cd DESC, feed_date DESC, listing_tech_id,
  transaction_type NULLS FIRST, item_type NULLS FIRST, item_subtype NULLS FIRST, start_date NULLS FIRST,
  change_date NULLS FIRST, price NULLS FIRST, area NULLS FIRST, site_area NULLS FIRST, floor NULLS FIRST,
  room_count NULLS FIRST, balcony_count NULLS FIRST, terrace_count NULLS FIRST, has_garden NULLS FIRST,
  city NULLS FIRST, zipcode NULLS FIRST, has_passenger_lift NULLS FIRST, is_new_construction NULLS FIRST,
  build_year NULLS FIRST, terrace_area NULLS FIRST, has_cellar NULLS FIRST, is_furnished NULLS FIRST,
  description_fr NULLS FIRST, file_id NULLS FIRST) AS rn,
  min(feed_date) OVER (PARTITION BY listing_id) AS first_feed_date,
  max(feed_date) OVER (PARTITION BY listing_id) AS last_feed_date FROM j)
SELECT listing_id, listing_tech_id, change_date, price, city, first_feed_date, last_feed_date FROM r WHERE rn = 1
"""

STABLE_DIMENSION_IDS_SQL = f"""
WITH {SILVER_CTE},
first_load AS (
  SELECT DISTINCT s.item_subtype, s.item_type FROM silver s JOIN feed_file f ON f.file_id = s.file_id
  WHERE year(f.feed_date) = 2024),
d1 AS (SELECT CAST(row_number() OVER (ORDER BY item_subtype, item_type) AS INTEGER) AS id, item_subtype, item_type FROM first_load),
fresh AS (SELECT DISTINCT item_subtype, item_type FROM silver EXCEPT SELECT item_subtype, item_type FROM first_load),
d2 AS (SELECT CAST((SELECT coalesce(max(id), 0) FROM d1) + row_number() OVER (ORDER BY item_subtype, item_type) AS INTEGER) AS id,
  item_subtype, item_type FROM fresh),
it AS (SELECT CAST(row_number() OVER (ORDER BY item_type) AS INTEGER) AS id_item_type, item_type
  FROM (SELECT DISTINCT item_type FROM silver)),
d AS (SELECT id, item_subtype, item_type, 1 AS first_load FROM d1 UNION ALL SELECT id, item_subtype, item_type, 2 FROM d2)
SELECT d.id AS id_item_sub_type, d.item_subtype AS libelle_item_sub_type, d.item_type, it.id_item_type, d.first_load
FROM d LEFT JOIN it ON it.item_type = d.item_type
"""

SUSPECTED_PRICE_TYPOS_SQL = f"""
WITH c AS ({LISTING_PRICE_CHANGES_SQL})
SELECT listing_id, change_date, price, previous_price, CAST(price AS DOUBLE) / CAST(previous_price AS DOUBLE) AS factor
FROM c WHERE previous_price > 0
  AND (CAST(price AS DOUBLE) / CAST(previous_price AS DOUBLE) >= 50.0
       OR CAST(price AS DOUBLE) / CAST(previous_price AS DOUBLE) <= 1.0 / 50.0)
"""

GOLD_PROPERTY_VERSIONS_SQL = f"""
WITH {SILVER_CTE}, {CONFORMED_CTE},
j AS (SELECT s.* EXCLUDE (description_fr), f.feed_date FROM conformed s JOIN feed_file f ON f.file_id = s.file_id WHERE f.feed_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY change_day IS NULL, change_day DESC, listing_tech_id,
  transaction_type NULLS FIRST, item_type NULLS FIRST, item_subtype NULLS FIRST, start_date NULLS FIRST,
  change_date NULLS FIRST, price NULLS FIRST, area NULLS FIRST, site_area NULLS FIRST, floor NULLS FIRST,
  room_count NULLS FIRST, balcony_count NULLS FIRST, terrace_count NULLS FIRST, has_garden NULLS FIRST,
  city NULLS FIRST, zipcode NULLS FIRST, has_passenger_lift NULLS FIRST, is_new_construction NULLS FIRST,
  build_year NULLS FIRST, terrace_area NULLS FIRST, has_cellar NULLS FIRST) AS place FROM j),
days AS (SELECT listing_id, feed_date, min(min(place)) OVER (PARTITION BY listing_id ORDER BY feed_date) AS place
  FROM r GROUP BY listing_id, feed_date),
states AS (SELECT d.listing_id, d.feed_date, {{'start_date': start_day, 'price': price, 'area': area_value, 'site_area': site_area,
  'floor': floor_value, 'room_count': room_count, 'balcony_count': balcony_count, 'terrace_count': terrace_count,
  'has_garden': has_garden, 'city': city, 'zipcode': zipcode, 'has_passenger_lift': has_passenger_lift,
  'is_new_construction': is_new_construction, 'build_year': build_year, 'terrace_area': terrace_area, 'has_cellar': has_cellar,
  'transaction_type': transaction_type, 'item_type': item_type, 'item_subtype': item_subtype}} AS state
  FROM days d JOIN r ON r.place = d.place),
p AS (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS n FROM states WINDOW w AS (PARTITION BY listing_id ORDER BY feed_date))
SELECT listing_id, feed_date AS valid_from, lead(feed_date) OVER w AS valid_to, lead(feed_date) OVER w IS NULL AS is_current, unnest(state)
FROM p WHERE n = 1 OR state IS DISTINCT FROM before WINDOW w AS (PARTITION BY listing_id ORDER BY feed_date)
"""
