"""Declared schemas of the listing data model: raw feed, silver, quality events, gold."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 raw listing columns, in feed order, with their declared types.
RAW_LISTING_FIELDS = [
    ("listing_id", "bigint"),
    ("transaction_type", "string"),
    ("item_type", "string"),
    ("item_subtype", "string"),
    ("start_date", "string"),
    ("change_date", "string"),
    ("price", "decimal(14,2)"),
    ("area", "string"),
    ("site_area", "decimal(12,2)"),
    ("floor", "decimal(10,0)"),
    ("room_count", "int"),
    ("balcony_count", "int"),
    ("terrace_count", "int"),
    ("has_garden", "string"),
    ("city", "string"),
    ("zipcode", "string"),
    ("has_passenger_lift", "string"),
    ("is_new_construction", "string"),
    ("build_year", "int"),
    ("terrace_area", "decimal(10,2)"),
    ("has_cellar", "string"),
    ("is_furnished", "string"),
    ("description_fr", "string"),
]
RAW_LISTING_COLUMNS = [name for name, _ in RAW_LISTING_FIELDS]

# Raw rows as stored: the 23 listing columns plus the delivery file.
LISTING_TABLE_FIELDS = RAW_LISTING_FIELDS + [("file_id", "bigint")]
LISTING_TABLE_COLUMNS = [name for name, _ in LISTING_TABLE_FIELDS]


def ddl(fields) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


RAW_LISTING_DDL = ddl(RAW_LISTING_FIELDS)
LISTING_TABLE_DDL = ddl(LISTING_TABLE_FIELDS)

# Silver: the technical key first, then the raw columns, then the load date partition.
SILVER_FIELDS = [("listing_tech_id", "string")] + LISTING_TABLE_FIELDS + [("eventdate", "string")]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
SILVER_DDL = ddl(SILVER_FIELDS)

# Columns the silver job replaces NULL in, and the values used.
LISTING_NULL_DEFAULTS = {
    "listing_id": -1,
    "transaction_type": "unknown",
    "item_type": "unknown",
    "item_subtype": "unknown",
    "start_date": "unknown",
    "change_date": "unknown",
    "has_garden": "unknown",
    "city": "unknown",
    "zipcode": "unknown",
    "has_passenger_lift": "unknown",
    "is_new_construction": "unknown",
    "has_cellar": "unknown",
    "is_furnished": "unknown",
    "description_fr": "unknown",
}

# Label columns whose enumeration prefixes are stripped in silver.
LABEL_COLUMNS = ["transaction_type", "item_type", "item_subtype"]
ENUM_PREFIXES = ["ITEM_TYPE", "TRANSACTION_TYPE"]

# Parts of the technical key, in order.
TECH_KEY_PARTS = ["listing_id", "start_date", "change_date", "price"]

# Quality event record, one per (rule, column).
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("checked_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("success_overall", T.BooleanType()),
        T.StructField("expectation_type", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("unexpected_percent", T.DoubleType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("partial_unexpected_list", T.ArrayType(T.StringType())),
        T.StructField(
            "partial_unexpected_counts",
            T.ArrayType(
                T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])
            ),
        ),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Gold tables: (name, columns in order) as published.
GOLD_PROPERTY_FIELDS = [
    ("id_property", "bigint"),
    ("start_date", "date"),
    ("price", "decimal(14,2)"),
    ("area", "decimal(10,2)"),
    ("site_area", "decimal(12,2)"),
    ("floor", "int"),
    ("room_count", "int"),
    ("balcony_count", "int"),
    ("terrace_count", "int"),
    ("has_garden", "string"),
    ("city", "string"),
    ("zipcode", "string"),
    ("has_passenger_lift", "string"),
    ("is_new_construction", "string"),
    ("build_year", "int"),
    ("terrace_area", "decimal(10,2)"),
    ("has_cellar", "string"),
    ("id_transaction_type", "int"),
    ("id_item_type", "int"),
    ("id_item_sub_type", "int"),
]
GOLD_PROPERTY_COLUMNS = [name for name, _ in GOLD_PROPERTY_FIELDS]
