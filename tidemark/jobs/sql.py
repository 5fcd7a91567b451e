"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect)."""

# Silver rows of listing_raw, without the load date.
SILVER_ROWS = r"""
silver AS (
  SELECT
    md5(concat_ws('^',
      CASE WHEN trim(CAST(listing_id AS VARCHAR)) <> '' THEN CAST(listing_id AS VARCHAR) END,
      CASE WHEN trim(start_date) <> '' THEN start_date END,
      CASE WHEN trim(change_date) <> '' THEN change_date END,
      CASE WHEN trim(CAST(price AS VARCHAR)) <> '' THEN CAST(price AS VARCHAR) END)) AS listing_tech_id,
    listing_id,
    {transaction_type} AS transaction_type,
    {item_type} AS item_type,
    {item_subtype} AS item_subtype,
    coalesce(start_date, 'unknown') AS start_date,
    coalesce(change_date, 'unknown') AS change_date,
    price, area, site_area, floor, room_count, balcony_count, terrace_count,
    coalesce(has_garden, 'unknown') AS has_garden,
    coalesce(city, 'unknown') AS city,
    coalesce(zipcode, 'unknown') AS zipcode,
    coalesce(has_passenger_lift, 'unknown') AS has_passenger_lift,
    coalesce(is_new_construction, 'unknown') AS is_new_construction,
    build_year, terrace_area,
    coalesce(has_cellar, 'unknown') AS has_cellar,
    coalesce(is_furnished, 'unknown') AS is_furnished,
    coalesce(description_fr, 'unknown') AS description_fr,
    file_id
  FROM listing_raw
  WHERE listing_id > 0
)"""


def strip_sql(column: str, fill: bool = True) -> str:
    value = f"coalesce({column}, 'unknown')" if fill else column
    return (
        f"CASE WHEN regexp_matches({value}, '^(ITEM_TYPE|TRANSACTION_TYPE)\\..+', 's') "
        f"THEN regexp_extract({value}, '[^.]*$') ELSE {value} END"
    )


def iso_date_sql(column: str) -> str:
    return (
        f"CASE WHEN length({column}) = 10 AND regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({column}, '%Y-%m-%d') AS DATE) END"
    )


def plain_decimal_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_matches({column}, '^ *-?[0-9]+(\\.[0-9]+)? *$') "
        f"THEN TRY_CAST(trim({column}) AS DECIMAL(10,2)) END"
    )


SILVER_CTE = SILVER_ROWS.format(
    transaction_type=strip_sql("transaction_type"),
    item_type=strip_sql("item_type"),
    item_subtype=strip_sql("item_subtype"),
)

# Gold-typed silver rows.
CONFORMED_CTE = f"""
conformed AS (
  SELECT s.*,
    {iso_date_sql('start_date')} AS start_day,
    {iso_date_sql('change_date')} AS change_day,
    {plain_decimal_sql('area')} AS area_value,
    CAST(trunc(floor) AS INTEGER) AS floor_value
  FROM silver s
)"""
