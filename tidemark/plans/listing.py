"""The listing model: raw feed to silver, and silver to the gold star schema.

Silver is one shuffle-free projection and filter over the raw feed.  Gold builds
three label dimensions once, a property fact with one row per listing (its
latest observation) and the price history, all with dense ids that do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import iso_date
from tidemark.operators.cleansing import add_technical_keys, clean_labels, conform_types, fill_nulls, keep_valid_ids
from tidemark.operators.dimensions import child_dimension, dictionary_dimension
from tidemark.operators.facts import attach_ids, latest_first, latest_per_key, price_history
from tidemark.operators.ids import dense_ids, number_rows
from tidemark.schemas import (
    ENUM_PREFIXES,
    GOLD_PROPERTY_COLUMNS,
    LABEL_COLUMNS,
    LISTING_NULL_DEFAULTS,
    LISTING_TABLE_COLUMNS,
    TECH_KEY_PARTS,
)

GOLD_TABLES = ["transaction_type", "item_type", "item_sub_type", "property", "historique_price"]
# Publish order: each phase only references tables of earlier phases.
PUBLISH_PHASES = [["transaction_type", "item_type"], ["item_sub_type"], ["property"], ["historique_price"]]


def to_silver(raw: DataFrame, load_date: str | None, keep=()) -> DataFrame:
    """Silver rows of the raw feed: technical key from the raw values, NULL
    defaults, positive ids only, enum prefixes stripped, stamped with
    ``eventdate = load_date``.  Repeated rows stay.  Columns named in ``keep``
    are carried along after the silver columns.

    The id filter runs first so it reaches the Parquet scan; a NULL id would
    be filled with -1 and dropped anyway.
    """
    rows = keep_valid_ids(raw.select(*LISTING_TABLE_COLUMNS, *keep), "listing_id")
    keyed = add_technical_keys(rows, {"listing_tech_id": TECH_KEY_PARTS})
    filled = fill_nulls(keyed, LISTING_NULL_DEFAULTS)
    cleaned = clean_labels(filled, LABEL_COLUMNS, ENUM_PREFIXES)
    if load_date is None:
        return cleaned
    return cleaned.withColumn("eventdate", F.lit(load_date))


def transaction_type_dimension(silver: DataFrame, **kwargs) -> DataFrame:
    return dictionary_dimension(silver, "transaction_type", "id_transaction_type", "libelle_transaction_type", **kwargs)


def item_type_dimension(silver: DataFrame, **kwargs) -> DataFrame:
    return dictionary_dimension(silver, "item_type", "id_item_type", "libelle_item_ty", **kwargs)


def item_sub_type_dimension(silver: DataFrame, item_types: DataFrame, **kwargs) -> DataFrame:
    return child_dimension(
        silver,
        child="item_subtype",
        parent="item_type",
        parent_dimension=item_types,
        parent_label="libelle_item_ty",
        parent_id="id_item_type",
        id_column="id_item_sub_type",
        child_label="libelle_item_sub_type",
        **kwargs,
    )


def label_dimensions(silver: DataFrame, **kwargs):
    """The three label dimensions from one pass over silver.

    The distinct (transaction_type, item_type, item_subtype) combinations are
    gathered once with a partial aggregation and cached (they are few), and
    each dimension is numbered from that small table, so silver is scanned
    once instead of three times.
    """
    labels = silver.select(*LABEL_COLUMNS).distinct().persist()
    transaction_types = transaction_type_dimension(labels, **kwargs)
    item_types = item_type_dimension(labels, **kwargs)
    item_sub_types = item_sub_type_dimension(labels, item_types, **kwargs)
    labels.unpersist()
    return transaction_types, item_types, item_sub_types


def _with_label_ids(rows: DataFrame, transaction_types, item_types, item_sub_types) -> DataFrame:
    return attach_ids(
        rows,
        [
            (transaction_types, {"transaction_type": "libelle_transaction_type"}, "id_transaction_type"),
            (item_types, {"item_type": "libelle_item_ty"}, "id_item_type"),
            (item_sub_types, {"item_subtype": "libelle_item_sub_type", "id_item_type": "id_item_type"}, "id_item_sub_type"),
        ],
    )


def latest_listing_rank() -> list[Column]:
    """What puts a listing's latest observation first; ties go to the smallest other columns."""
    return latest_first(iso_date("change_date")) + [F.col("listing_tech_id")]


def latest_listing_rows(silver: DataFrame) -> DataFrame:
    """Per listing_id the observation with the latest valid change_date (NULL
    last), ties to the smallest listing_tech_id, then to the smallest other
    columns left to right, NULLs first."""
    others = [c for c in silver.columns if c not in ("listing_id", "listing_tech_id")]
    return latest_per_key(
        silver,
        "listing_id",
        latest_listing_rank(),
        ["listing_tech_id"] + others,
    )


def property_fact(silver: DataFrame, transaction_types, item_types, item_sub_types, **kwargs) -> DataFrame:
    """One property per listing: its latest observation typed for gold, labels as
    ids, numbered 1..n by listing_id.  The result keeps ``listing_id`` so the
    price history can find its property."""
    latest = conform_types(latest_listing_rows(silver))
    typed = _with_label_ids(latest, transaction_types, item_types, item_sub_types)
    numbered = dense_ids(typed, ["listing_id"], "id_property", **kwargs)
    return numbered.select("listing_id", *GOLD_PROPERTY_COLUMNS)


def typed_fact_rows(silver: DataFrame, transaction_types, item_types, item_sub_types) -> DataFrame:
    """Silver rows typed for gold with labels replaced by ids (inner lookups), no
    row id: enough for aggregates over the per-row fact."""
    return _with_label_ids(conform_types(silver), transaction_types, item_types, item_sub_types)


def property_fact_per_row(silver: DataFrame, transaction_types, item_types, item_sub_types, **kwargs) -> DataFrame:
    """The fact at one row per silver row: labels as ids through inner lookups, rows
    numbered by their values, equal rows getting consecutive ids."""
    typed = typed_fact_rows(silver, transaction_types, item_types, item_sub_types)
    value_columns = [c for c in GOLD_PROPERTY_COLUMNS if c != "id_property"]
    numbered = number_rows(typed.select("listing_tech_id", *value_columns), ["listing_tech_id", *value_columns], "id_property", **kwargs)
    return numbered.select(*GOLD_PROPERTY_COLUMNS)


def price_history_rows(silver: DataFrame, properties: DataFrame, **kwargs) -> DataFrame:
    """Every silver observation with a valid change_date and a price, attached to
    its property and numbered by (id_property, change_date, change_price)."""
    observations = silver.select(
        "listing_id", iso_date("change_date").alias("change_date"), F.col("price").alias("change_price")
    ).where(F.col("change_date").isNotNull() & F.col("change_price").isNotNull())
    return price_history(
        observations,
        properties,
        key="listing_id",
        entity_id="id_property",
        date="change_date",
        price="change_price",
        id_column="id_historique_price",
        **kwargs,
    )


def build_gold(silver: DataFrame, persist: bool = False, **kwargs) -> dict[str, DataFrame]:
    """The five gold tables of one silver snapshot, each dimension built once and
    reused by the fact.

    With ``persist`` the tables are kept (memory, spilling to disk) so that
    several writes and checks share one computation; release them with
    :func:`release`.  A lost cached block is recomputed from its lineage.
    """
    transaction_types, item_types, item_sub_types = label_dimensions(silver, **kwargs)
    with_listing = property_fact(silver, transaction_types, item_types, item_sub_types, **kwargs)
    history = price_history_rows(silver, with_listing, **kwargs)
    properties = with_listing.drop("listing_id")
    if persist:
        properties = properties.persist()
    if persist:
        history = history.persist()
    return {
        "transaction_type": transaction_types,
        "item_type": item_types,
        "item_sub_type": item_sub_types,
        "property": properties,
        "historique_price": history,
    }


def release(tables: dict[str, DataFrame]) -> None:
    """Unpersist tables kept by :func:`build_gold`."""
    for df in tables.values():
        df.unpersist()
