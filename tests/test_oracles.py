"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from comparison import assert_same
from tidemark.jobs import feeds, flow, gold, history, loads, market, operations, quality, silver

JOBS = [
    (silver, "listing_tech_key"), (silver, "listing_null_fill"), (silver, "valid_id_filter"),
    (silver, "enum_prefix_strip"), (silver, "stable_row_ids"), (silver, "audit_columns"),
    (silver, "gold_type_conformance"), (silver, "listing_select_filter"),
    (gold, "gold_transaction_type"), (gold, "gold_item_type"), (gold, "gold_item_sub_type"), (gold, "gold_property"),
    (gold, "gold_price_history"), (gold, "listing_counts_by_type"), (gold, "star_integrity_check"),
    (gold, "property_postal_enrichment"), (gold, "department_market_summary"), (gold, "price_per_sqm_by_city_month"),
    (history, "listing_price_changes"), (history, "price_validity_intervals"), (history, "property_upsert_by_day"),
    (loads, "silver_by_feed_date"), (loads, "silver_snapshot_scan"),
    (operations, "pending_file_loads"), (operations, "stalled_load_runs"), (operations, "feed_arrival_lateness"),
    (operations, "late_observation_rows"), (operations, "quality_latest_status"), (operations, "quality_trend_daily"),
    (operations, "rule_status_flips"), (operations, "offending_value_history"),
    (quality, "not_null_rule"), (quality, "unique_rule"), (quality, "zipcode_regex_rule"),
    (quality, "offending_value_samples"), (quality, "table_level_rules"), (quality, "schema_rules"),
    (quality, "cardinality_rules"), (quality, "custom_predicate_rule"), (quality, "composite_key_rule"),
    (quality, "zipcode_reference_rule"), (quality, "value_domain_rules"), (quality, "format_rules"),
    (quality, "cross_column_rules"), (quality, "zip_city_pair_rule"), (quality, "statistic_rules"),
    (quality, "change_date_order_rule"), (quality, "item_type_distribution_rule"), (quality, "duplicate_row_rule"),
    (flow, "sql_step"), (feeds, "feed_reconciliation"),
    (history, "stable_dimension_ids"), (quality, "repeated_rows_by_feed_month"),
    (history, "suspected_price_typos"), (operations, "load_recovery_times"),
    (market, "relisted_homes"), (market, "repeat_price_index"), (market, "nearby_sale_prices"),
    (market, "listing_address_repair"), (market, "gold_change_set"), (market, "misspelt_address_match"),
    (history, "gold_property_versions"),
]


@pytest.mark.parametrize("module, name", JOBS, ids=[n for _, n in JOBS])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_job_matches_reference_sql(spark, request, folder, module, name):
    root = request.getfixturevalue(folder)
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("job, sql", [(loads.raw_to_silver, loads.RAW_TO_SILVER_SQL), (loads.file_restart_load, loads.FILE_RESTART_LOAD_SQL)])
def test_dated_loads(spark, odd, job, sql):
    assert_same(job(spark, odd, load_date="2026-02-03"), sql.replace("{load_date}", "2026-02-03"), odd)
