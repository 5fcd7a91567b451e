"""Market jobs: homes listed twice, price index, prices around an area, repaired
addresses, and the changes between two published property states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import iso_date, plain_decimal
from tidemark.jobs.silver import raw_listings, silver_rows
from tidemark.jobs.sql import CONFORMED_CTE, SILVER_CTE
from tidemark.operators.cleansing import conform_types
from tidemark.operators.enrichment import match_postal_area
from tidemark.operators.stats import exact_median
from tidemark.plans import listing as L
from tidemark.session import work_folder
from tidemark.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
BLANKS = "[ \u00a0\t\r\n]+"


def plain_text(column: str) -> Column:
    """Text in lower case with each run of white space as one space and none around it."""
    return F.trim(F.lower(F.regexp_replace(column, BLANKS, " ")))


def relisted_homes(spark: SparkSession, root: str) -> DataFrame:
    """Listings that offer the same home as another listing, with the home's smallest listing id.

    A home is known by its types, city, area, rooms and description; listings that
    lack one of these are left out.  Descriptions travel as digests."""
    latest = L.latest_listing_rows(silver_rows(spark, root)).withColumn("area", plain_decimal("area", 10, 2))
    known = latest.where("city <> 'unknown' and description_fr <> 'unknown' and area is not null and room_count is not null")
    listings = known.select(
        "listing_id", "transaction_type", "item_type", plain_text("city").alias("city"), "area", "room_count",
        F.sha2(plain_text("description_fr"), 256).alias("description"),
    )
    home = [c for c in listings.columns if c != "listing_id"]
    homes = listings.groupBy(*home).agg(F.min("listing_id").alias("home_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return listings.join(homes, home).select("listing_id", "home_id")


def repeat_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sale price index from listings priced in two months in a row.

    The mean change of the same listings is chained from 100 in the first month, so
    a changing mix of homes doesn't move it."""
    day = iso_date("change_date")
    sales = silver_rows(spark, root).where((F.col("transaction_type") == "SELL") & (F.col("price") > 0) & day.isNotNull())
    month = (F.year("day") * 12 + F.month("day") - 1).alias("month")
    last = sales.select("listing_id", "price", day.alias("day")).groupBy("listing_id", month).agg(
        F.max(F.struct("day", (-F.col("price")).alias("minus_price"))).alias("last")
    )
    prices = last.select("listing_id", "month", (-F.col("last.minus_price")).cast("double").alias("price"))
    before = prices.select("listing_id", (F.col("month") + 1).alias("month"), F.col("price").alias("price_before"))
    changes = prices.join(before, ["listing_id", "month"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("matched_listings"), F.avg(F.log(F.col("price") / F.col("price_before"))).alias("change")
    )
    months = prices.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(F.explode(F.sequence("a", "b")).alias("month"))
    # One row per calendar month from here on.
    so_far = F.sum(F.coalesce("change", F.lit(0.0))).over(Window.orderBy("month"))
    return months.join(changes, "month", "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
        F.coalesce("matched_listings", F.lit(0)).alias("matched_listings"),
        F.exp("change").alias("monthly_ratio"),
        (100 * F.exp(so_far)).alias("price_index"),
    )


def near_areas(postal: DataFrame, km: float) -> DataFrame:
    """Pairs (``area_id``, ``near_id``) of areas at most ``km`` apart, each area with itself.

    Areas meet only those of their own and the two adjacent bands of latitude, each ``km`` wide."""
    band = F.floor(F.radians("latitude") * EARTH_RADIUS_KM / km)
    left = postal.select("area_id", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"),
                         F.explode(F.array(band - 1, band, band + 1)).alias("band"))
    right = postal.select(F.col("area_id").alias("near_id"), F.radians("latitude").alias("lat2"),
                          F.radians("longitude").alias("lon2"), band.alias("band"))
    half = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(
        F.sin((F.col("lon2") - F.col("lon")) / 2), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return left.join(right, "band").where((distance <= km) | (F.col("area_id") == F.col("near_id"))).select("area_id", "near_id")


def nearby_sale_prices(spark: SparkSession, root: str, km: float = 30.0) -> DataFrame:
    """Per postal area the sales in it and within ``km``, and their median price per square metre.

    Sales are counted per area and price before they are copied to the areas near by."""
    postal = read_table(spark, root, "postal_area")
    properties = conform_types(L.latest_listing_rows(silver_rows(spark, root)))
    sales = match_postal_area(properties, postal).where(
        "transaction_type = 'SELL' and price > 0 and area > 0 and area_id is not null"
    ).select(F.col("area_id").alias("near_id"), (F.col("price").cast("double") / F.col("area").cast("double")).alias("price_per_sqm"))
    sales = sales.groupBy("near_id", "price_per_sqm").agg(F.count(F.lit(1)).alias("sales"))
    around = near_areas(postal, km).join(sales, "near_id")
    counts = around.groupBy("area_id").agg(
        F.sum(F.when(F.col("area_id") == F.col("near_id"), F.col("sales"))).alias("own_sales"), F.sum("sales").alias("nearby_sales")
    )
    medians = exact_median(around, ["area_id"], "price_per_sqm", "median_price_per_sqm", times="sales")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return postal.select("area_id").join(counts, "area_id", "left").join(medians, "area_id", "left").select(
        "area_id", zero("own_sales"), zero("nearby_sales"), "median_price_per_sqm"
    )


def clean_addresses(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Delivered (zipcode, city) with their ``row_count``, and the postal areas, both with
    ``clean_zipcode`` and ``clean_city`` to compare them by."""
    zipcode = F.trim("zipcode")
    clean = {
        "clean_zipcode": F.nullif(F.when(zipcode.rlike(r"^[0-9]{4}\z"), F.concat(F.lit("0"), zipcode)).otherwise(zipcode), F.lit("")),
        "clean_city": F.nullif(F.lower(F.trim("city")), F.lit("")),
    }
    pairs = raw_listings(spark, root).groupBy("zipcode", "city").agg(F.count(F.lit(1)).alias("row_count")).withColumns(clean)
    return pairs, read_table(spark, root, "postal_area").select("area_id", "zipcode", "city").withColumns(clean)


def listing_address_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered (zipcode, city) with the postal area's spelling, where one is certain.

    Both parts may name an area; else the one that is known must name a single partner
    for the one that isn't."""
    pairs, areas = clean_addresses(spark, root)
    area = F.min(F.struct("area_id", "zipcode", "city"))
    both = areas.groupBy("clean_zipcode", "clean_city").agg(area.alias("both"))
    by_city = areas.groupBy("clean_city").agg(area.alias("of_city"), F.count_distinct("clean_zipcode").alias("zipcodes"))
    by_zipcode = areas.groupBy("clean_zipcode").agg(area.alias("of_zipcode"), F.count_distinct("clean_city").alias("cities"))
    found = pairs.join(both, ["clean_zipcode", "clean_city"], "left").join(by_city, "clean_city", "left").join(by_zipcode, "clean_zipcode", "left")
    match = (
        F.when(F.col("both").isNotNull(), "both")
        .when(F.col("of_zipcode").isNull() & (F.col("zipcodes") == 1), "city")
        .when(F.col("of_city").isNull() & (F.col("cities") == 1), "zipcode")
        .otherwise("none")
    )
    fixed = F.when(match == "both", F.col("both")).when(match == "city", F.col("of_city")).when(match == "zipcode", F.col("of_zipcode"))
    return found.select("zipcode", "city", "row_count", match.alias("match"),
                        fixed["zipcode"].alias("fixed_zipcode"), fixed["city"].alias("fixed_city"))


STATE_COLUMNS = [
    "start_date", "price", "area", "site_area", "floor", "room_count", "balcony_count", "terrace_count", "has_garden", "city",
    "zipcode", "has_passenger_lift", "is_new_construction", "build_year", "terrace_area", "has_cellar", "transaction_type",
    "item_type", "item_subtype",
]


def one_left_out(column: str):
    """The text and all texts with one of its characters left out.  Two texts that are one
    inserted, removed or replaced character apart have one of these in common."""
    return F.expr(f"array_distinct(concat(array({column}), if(length({column}) = 0, array(), "
                  f"transform(sequence(1, length({column})), i -> concat(left({column}, i - 1), substr({column}, i + 1))))))")


def within_one_change(left: DataFrame, right: DataFrame, same: str, changed: str) -> DataFrame:
    """Rows of both tables that are equal in ``same`` and one character apart in ``changed``.

    Texts longer than any of ``right`` (a small reference) by more than one can't match and are left out first."""
    longest = right.agg(F.max(F.length(changed)).alias("longest"))
    short = left.join(F.broadcast(longest), F.length(changed) <= F.col("longest") + 1).drop("longest")
    keyed = short.withColumn("key", F.explode(one_left_out(changed)))
    other = right.select(F.col(same), F.col(changed).alias("other"), "area", F.explode(one_left_out(changed)).alias("key"))
    return keyed.join(other, [same, "key"]).where(F.levenshtein(changed, "other") == 1).drop("key", "other")


def misspelt_address_match(spark: SparkSession, root: str) -> DataFrame:
    """The postal area meant by each delivered address that is one typing error away from a known one.

    ``candidates`` counts the different addresses within one error; only a single one is taken."""
    pairs, areas = clean_addresses(spark, root)
    named = ["clean_zipcode", "clean_city"]
    unknown = pairs.where("clean_zipcode is not null and clean_city is not null").join(areas, named, "left_anti")
    known = areas.groupBy(*named).agg(F.min(F.struct("area_id", "zipcode", "city")).alias("area"))
    near = within_one_change(unknown, known, *named).unionByName(within_one_change(unknown, known, *named[::-1]))
    # Stored forms may share a clean one, so rows are told apart by both.
    found = near.groupBy("zipcode", "city").agg(F.count_distinct("area").alias("n"), F.min("area").alias("area"))
    only = lambda c: F.when(F.col("n") == 1, F.col(f"area.{c}")).alias(f"fixed_{c}")
    return unknown.select("zipcode", "city", "row_count").join(found, ["zipcode", "city"], "left").select(
        "zipcode", "city", "row_count", F.coalesce("n", F.lit(0)).alias("candidates"), only("zipcode"), only("city"))


def property_state(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Each listing's latest observation among the files of one feed year, with its labels."""
    files = read_table(spark, root, "feed_file").where(F.year("feed_date") == year).select("file_id")
    silver = silver_rows(spark, root)
    # The order of the columns decides ties between observations, and a join moves its key.
    rows = silver.join(files, "file_id", "left_semi").select(*silver.columns)
    return conform_types(L.latest_listing_rows(rows)).select("listing_id", *STATE_COLUMNS)


def state_changes(published: DataFrame, new: DataFrame) -> DataFrame:
    """Listings to insert, update or delete to turn ``published`` into ``new``."""
    old = published.select("listing_id", F.struct(*STATE_COLUMNS).alias("old"))
    both = old.join(new.select("listing_id", F.struct(*STATE_COLUMNS).alias("new")), "listing_id", "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(STATE_COLUMNS)]
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    names = F.when(action == "update", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    changes = both.select("listing_id", action.alias("action"), names.alias("changed_columns"))
    return changes.where((F.col("action") != "update") | (F.size("changed_columns") > 0))


def apply_changes(published: DataFrame, changes: DataFrame, new: DataFrame) -> DataFrame:
    """``published`` after the changes; applying them again alters nothing."""
    written = changes.where("action <> 'delete'")
    return published.join(changes, "listing_id", "left_anti").unionByName(new.join(written, "listing_id", "left_semi"))


def gold_change_set(spark: SparkSession, root: str, target: str | None = None, published_year: int = 2024, new_year: int = 2025) -> DataFrame:
    """Publish properties by their changes since the last state, and return these changes.

    ``target`` gets the state before (``state/version=1``), the changes, and the state after
    them (``state/version=2``)."""
    folder = target or work_folder(spark, "property_changes")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    published = kept(property_state(spark, root, published_year), "state/version=1")
    new = kept(property_state(spark, root, new_year), "new")
    changes = kept(state_changes(published, new), "changes")
    kept(apply_changes(published, changes, new), "state/version=2")
    return changes


RANKED_COLUMNS = (
    "listing_tech_id, transaction_type, item_type, item_subtype, start_date, change_date, price, area, site_area, floor, room_count, "
    "balcony_count, terrace_count, has_garden, city, zipcode, has_passenger_lift, is_new_construction, build_year, terrace_area, "
    "has_cellar, is_furnished, description_fr, file_id"
)
LATEST_FIRST = "change_day IS NULL, change_day DESC, " + ", ".join(f"c.{c} NULLS FIRST" for c in RANKED_COLUMNS.split(", "))
LATEST_CTES = f"""
WITH {SILVER_CTE}, {CONFORMED_CTE},
latest AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY listing_id ORDER BY {LATEST_FIRST}) AS rn FROM conformed c) WHERE rn = 1)
"""

PLAIN_TEXT_SQL = "trim(lower(regexp_replace({}, '" + BLANKS + "', ' ', 'g')))"
RELISTED_HOMES_SQL = LATEST_CTES + f""",
h AS (
  SELECT listing_id, min(listing_id) OVER home AS home_id, count(*) OVER home AS n FROM latest
  WHERE city <> 'unknown' AND description_fr <> 'unknown' AND area_value IS NOT NULL AND room_count IS NOT NULL
  WINDOW home AS (PARTITION BY transaction_type, item_type, {PLAIN_TEXT_SQL.format('city')}, area_value, room_count,
    {PLAIN_TEXT_SQL.format('description_fr')}))
SELECT listing_id, home_id FROM h WHERE n > 1
"""

REPEAT_PRICE_INDEX_SQL = f"""
WITH {SILVER_CTE}, {CONFORMED_CTE},
p AS (
  SELECT listing_id, date_trunc('month', change_day) AS m, CAST(arg_min(price, (-epoch(change_day), price)) AS DOUBLE) AS price
  FROM conformed WHERE transaction_type = 'SELL' AND price > 0 AND change_day IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT a.m, count(*) AS n, avg(ln(a.price / b.price)) AS change
  FROM p a JOIN p b ON b.listing_id = a.listing_id AND b.m + INTERVAL 1 MONTH = a.m GROUP BY 1),
months AS (SELECT unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM p)
SELECT strftime(months.m, '%Y-%m') AS month, coalesce(n, 0) AS matched_listings, exp(change) AS monthly_ratio,
  100 * exp(sum(coalesce(change, 0)) OVER (ORDER BY months.m)) AS price_index
FROM months LEFT JOIN r ON r.m = months.m
"""

NEARBY_SALE_PRICES_SQL = LATEST_CTES + """,
postal_best AS (SELECT zipcode AS pz, lower(city) AS pc, min(area_id) AS area_id FROM postal_area GROUP BY 1, 2),
sales AS (
  SELECT b.area_id, CAST(price AS DOUBLE) / CAST(area_value AS DOUBLE) AS v
  FROM latest l JOIN postal_best b ON b.pz = trim(l.zipcode) AND b.pc = lower(trim(l.city))
  WHERE transaction_type = 'SELL' AND price > 0 AND area_value > 0),
near AS (
  SELECT a.area_id, b.area_id AS near_id FROM postal_area a JOIN postal_area b ON a.area_id = b.area_id OR
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
      * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 30)
SELECT n.area_id, count(v) FILTER (WHERE n.area_id = n.near_id) AS own_sales, count(v) AS nearby_sales, median(v) AS median_price_per_sqm
FROM near n LEFT JOIN sales s ON s.area_id = n.near_id GROUP BY 1
"""

CLEAN_ADDRESS_SQL = """nullif(CASE WHEN regexp_full_match(trim(zipcode), '[0-9]{4}') THEN '0' || trim(zipcode) ELSE trim(zipcode) END, '') AS cz,
  nullif(lower(trim(city)), '') AS cc"""
LISTING_ADDRESS_REPAIR_SQL = f"""
WITH a AS (SELECT area_id, zipcode, city, {CLEAN_ADDRESS_SQL} FROM postal_area),
p AS (SELECT zipcode, city, count(*) AS row_count, {CLEAN_ADDRESS_SQL} FROM listing_raw GROUP BY zipcode, city),
m AS (
  SELECT p.*, CASE
    WHEN EXISTS (SELECT 1 FROM a WHERE a.cz = p.cz AND a.cc = p.cc) THEN 'both'
    WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.cz = p.cz) AND (SELECT count(DISTINCT a.cz) FROM a WHERE a.cc = p.cc) = 1 THEN 'city'
    WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.cc = p.cc) AND (SELECT count(DISTINCT a.cc) FROM a WHERE a.cz = p.cz) = 1 THEN 'zipcode'
    ELSE 'none' END AS match FROM p),
f AS (
  SELECT m.*, CASE match
    WHEN 'both' THEN (SELECT min(area_id) FROM a WHERE a.cz = m.cz AND a.cc = m.cc)
    WHEN 'city' THEN (SELECT min(area_id) FROM a WHERE a.cc = m.cc)
    WHEN 'zipcode' THEN (SELECT min(area_id) FROM a WHERE a.cz = m.cz) END AS fixed FROM m)
SELECT f.zipcode, f.city, row_count, match, b.zipcode AS fixed_zipcode, b.city AS fixed_city
FROM f LEFT JOIN postal_area b ON b.area_id = f.fixed
"""

STATE_SQL_COLUMNS = {"start_date": "start_day", "area": "area_value", "floor": "floor_value"}
GOLD_CHANGE_SET_SQL = f"""
WITH {SILVER_CTE}, {CONFORMED_CTE},
s AS (
  SELECT * FROM (SELECT c.*, year(f.feed_date) AS y,
      row_number() OVER (PARTITION BY year(f.feed_date), listing_id ORDER BY {LATEST_FIRST}) AS rn
    FROM conformed c JOIN feed_file f ON f.file_id = c.file_id) WHERE rn = 1),
j AS (
  SELECT coalesce(a.listing_id, b.listing_id) AS listing_id,
    CASE WHEN a.listing_id IS NULL THEN 'insert' WHEN b.listing_id IS NULL THEN 'delete' ELSE 'update' END AS action,
    list_filter([{", ".join(f"CASE WHEN a.{STATE_SQL_COLUMNS.get(c, c)} IS DISTINCT FROM b.{STATE_SQL_COLUMNS.get(c, c)} THEN '{c}' END"
                            for c in sorted(STATE_COLUMNS))}], lambda x: x IS NOT NULL) AS names
  FROM (SELECT * FROM s WHERE y = 2024) a FULL JOIN (SELECT * FROM s WHERE y = 2025) b ON a.listing_id = b.listing_id)
SELECT listing_id, action, CASE WHEN action = 'update' THEN names ELSE [] END AS changed_columns
FROM j WHERE action <> 'update' OR len(names) > 0
"""

MISSPELT_ADDRESS_MATCH_SQL = f"""
WITH a AS (SELECT area_id, zipcode, city, {CLEAN_ADDRESS_SQL} FROM postal_area),
p AS (SELECT zipcode, city, count(*) AS row_count, {CLEAN_ADDRESS_SQL} FROM listing_raw GROUP BY zipcode, city),
u AS (SELECT * FROM p WHERE cz IS NOT NULL AND cc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a WHERE a.cz = p.cz AND a.cc = p.cc)),
k AS (SELECT DISTINCT u.cz, u.cc, a.cz AS az, a.cc AS ac, u.cz || '|' || u.cc AS l, a.cz || '|' || a.cc AS r FROM u JOIN a ON a.cz = u.cz OR a.cc = u.cc),
n AS (SELECT cz, cc, az, ac FROM k WHERE abs(length(l) - length(r)) <= 1
  AND EXISTS (SELECT 1 FROM range(0, 100) t(i) WHERE left(l, i) = left(r, i)
    AND substr(l, i + 1 + (length(l) >= length(r))::INT) = substr(r, i + 1 + (length(r) >= length(l))::INT)))
SELECT u.zipcode, u.city, row_count, (SELECT count(*) FROM n WHERE n.cz = u.cz AND n.cc = u.cc) AS candidates, b.zipcode, b.city
FROM u LEFT JOIN postal_area b ON (SELECT count(*) FROM n WHERE n.cz = u.cz AND n.cc = u.cc) = 1
  AND b.area_id = (SELECT min(a.area_id) FROM n JOIN a ON a.cz = n.az AND a.cc = n.ac WHERE n.cz = u.cz AND n.cc = u.cc)
"""
