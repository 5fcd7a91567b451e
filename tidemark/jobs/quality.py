"""Data-quality jobs over the raw and silver listings: rule suites, events and
single-rule reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import iso_date
from tidemark.jobs import feeds
from tidemark.jobs.loads import read_snapshot
from tidemark.jobs.silver import raw_listings, silver_rows, today
from tidemark.plans.listing import to_silver
from tidemark.sinks.parquet import write_partitioned
from tidemark.operators.stats import exact_median
from tidemark.quality.checks import catalogue_rules, raw_listing_suite, rule_results, silver_listing_suite
from tidemark.quality.aggregates import most_common
from tidemark.quality.rules import Rule, has_json_structure
from tidemark.quality.suite import evaluated, events_only, rule_events, top_values
from tidemark.schemas import LISTING_TABLE_COLUMNS, RAW_LISTING_COLUMNS
from tidemark.session import work_folder
from tidemark.sinks.events import read_events, write_events
from tidemark.sources.tables import read_table


def check_events(df, rules, dataset, root=None, run_ids=None, checked_at=None, spark=None):
    """Evaluate ``rules``, write each check's events as NDJSON under ``root`` (when
    given) and return the events with their check names."""
    events = evaluated(rule_events(df, rules, dataset, run_ids=run_ids, checked_at=checked_at))
    if root is not None:
        write_events(events, root)
    return events


def raw_check_events(spark: SparkSession, root: str, events_root: str | None = None, run_ids=None, checked_at=None) -> DataFrame:
    """The raw feed's check suite as quality events, written as NDJSON per check."""
    target = events_root or work_folder(spark, "quality_events")
    events = check_events(raw_listings(spark, root), raw_listing_suite(), "listing_raw", target, run_ids, checked_at)
    return events_only(events)


def silver_check_events(spark: SparkSession, root: str, events_root: str | None = None, run_ids=None, checked_at=None,
                        load_date: str | None = None) -> DataFrame:
    """The gold job's check suite as quality events, on one silver snapshot: the
    silver rows of the whole feed are written as the ``load_date`` partition
    (default today, UTC) and that partition is read back and checked."""
    day = load_date or today()
    work = work_folder(spark, "silver_checks")
    write_partitioned(to_silver(raw_listings(spark, root), day), f"{work}/silver", ["eventdate"])
    snapshot = read_snapshot(spark, f"{work}/silver", day)
    target = events_root or f"{work}/quality_events"
    events = check_events(snapshot, silver_listing_suite(), "listing_silver", target, run_ids, checked_at)
    return events_only(events)


def event_ndjson_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Raw check events written as NDJSON and read back with the event schema."""
    target = work_folder(spark, "quality_events")
    events = evaluated(rule_events(raw_listings(spark, root), raw_listing_suite(), "listing_raw"))
    paths = write_events(events, target)
    return read_events(spark, paths)


def rule_suite_from_catalogue(spark: SparkSession, root: str, events_root: str | None = None) -> DataFrame:
    """Every catalogue rule of the raw dataset evaluated on the raw feed, one event per rule row."""
    rules = catalogue_rules(read_table(spark, root, "check_rule"), "listing_raw")
    target = events_root or work_folder(spark, "quality_events")
    events = check_events(raw_listings(spark, root), rules, "listing_raw", target)
    return events.select(
        "rule_id",
        "check_name",
        "dataset",
        "success_overall",
        "expectation_type",
        "column_name",
        "success",
        "unexpected_count",
        "unexpected_percent",
        "element_count",
        "partial_unexpected_list",
        "partial_unexpected_counts",
    )


def silver_rule_suite_from_catalogue(spark: SparkSession, root: str, events_root: str | None = None) -> DataFrame:
    """Every catalogue rule of the silver dataset evaluated on silver rows, one event per rule row."""
    rules = catalogue_rules(read_table(spark, root, "check_rule"), "listing_silver")
    target = events_root or work_folder(spark, "quality_events")
    events = check_events(silver_rows(spark, root), rules, "listing_silver", target)
    return events.select(
        "rule_id", "check_name", "dataset", "success_overall", "expectation_type", "column_name", "success",
        "unexpected_count", "unexpected_percent", "element_count", "partial_unexpected_list", "partial_unexpected_counts",
    )


def repeated_rows_by_feed_month(spark: SparkSession, root: str) -> DataFrame:
    """Per feed month of the delivered bulk files: rows received, rows that repeat
    an earlier row of the same file exactly, and their share, to see whether
    re-sending is getting better or worse."""
    raw = raw_listings(spark, root)
    copies = raw.groupBy(*LISTING_TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_file = copies.groupBy("file_id").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated_rows")
    )
    feeds = read_table(spark, root, "feed_file").select("file_id", F.date_format("feed_date", "yyyy-MM").alias("feed_month"))
    monthly = per_file.join(feeds, "file_id", "left").groupBy("feed_month").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("repeated_rows").cast("bigint").alias("repeated_rows"),
    )
    return monthly.withColumn("repeated_share", F.col("repeated_rows") / F.col("rows"))


def repeated_rows_by_sender(spark: SparkSession, root: str) -> DataFrame:
    """Per sender of the bulk files: rows, rows that repeat an earlier row of the same
    file exactly, and their share.  Files without a known sender count together."""
    copies = raw_listings(spark, root).groupBy(*LISTING_TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_file = copies.groupBy("file_id").agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated"))
    by_sender = per_file.join(read_table(spark, root, "feed_sender").dropDuplicates(["file_id"]), "file_id", "left").groupBy("sender")
    totals = by_sender.agg(F.sum("rows").alias("total_rows"), F.sum("repeated").alias("repeated_rows"))
    return totals.withColumn("repeated_share", F.col("repeated_rows") / F.col("total_rows"))


def multi_column_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules over several columns: declared against received rows in both channels, and
    areas, type pairs and labels of silver rows."""
    counts = feeds.feed_reconciliation(spark, root)
    pair = lambda name, a, b, **kw: Rule(name, None, {"column_A": a, "column_B": b, **kw})
    results = [
        rule_results(counts.where("channel = 'bulk'"), [pair("expect_column_pair_values_to_be_equal", "declared_rows", "actual_rows")]),
        rule_results(counts.where("channel = 'agency'"), [Rule("expect_multicolumn_sum_to_equal", None, {
            "column_list": ["actual_rows"], "sum_total": "declared_rows"})]),
        rule_results(silver_rows(spark, root), [
            pair("expect_column_pair_values_A_to_be_greater_than_B", "site_area", "terrace_area"),
            pair("expect_column_pair_values_to_be_in_set", "transaction_type", "is_furnished", value_pairs_set=[
                ("SELL", "false"), ("RENT", "true"), ("RENT", "false"), ("LIFE_ANNUITY", "false")]),
            Rule("expect_select_column_values_to_be_unique_within_record", None, {
                "column_list": ["transaction_type", "item_type", "item_subtype"]}),
        ]),
    ]
    columns = ["expectation_type", "evaluated_count", "unexpected_count", "unexpected_percent", "success"]
    return results[0].unionByName(results[1]).unionByName(results[2]).select(*columns)


USUAL_VALUES = {
    "transaction_type": ["TRANSACTION_TYPE.SELL", "TRANSACTION_TYPE.RENT"],
    "item_type": ["ITEM_TYPE.APARTMENT", "ITEM_TYPE.HOUSE"],
    "has_garden": ["true", "false"],
}


def mode_in_set_rule(spark: SparkSession, root: str) -> DataFrame:
    """The most common raw label or flag of three columns against the usual ones."""
    raw = raw_listings(spark, root)
    found = [most_common(raw, c, usual).select(F.lit(c).alias("column_name"), "*") for c, usual in USUAL_VALUES.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


PARAMETER_STRUCTURE = {
    "min_value": "number", "max_value": "number", "regex": "string", "strftime_format": "string", "value_set": "strings",
}


def json_struct_rule(spark: SparkSession, root: str) -> DataFrame:
    """Per rule of the catalogue: parameter texts that aren't a JSON object of the declared structure."""
    given = read_table(spark, root, "check_rule").where(F.col("rule_kwargs").isNotNull())
    bad = F.count_if(~has_json_structure(F.col("rule_kwargs"), PARAMETER_STRUCTURE))
    rows = given.groupBy("rule").agg(F.count(F.lit(1)).alias("evaluated_count"), bad.alias("unexpected_count"))
    return rows.withColumn("success", F.col("unexpected_count") == 0)


def not_null_rule(spark: SparkSession, root: str) -> DataFrame:
    """Not-null counts of every raw column from one aggregation."""
    rules = [Rule("expect_column_values_to_not_be_null", c) for c in LISTING_TABLE_COLUMNS]
    results = rule_results(raw_listings(spark, root), rules)
    e, u = F.col("element_count"), F.col("unexpected_count")
    return results.select(
        "column_name",
        "element_count",
        "unexpected_count",
        F.when(e > 0, 100.0 * u / e).alias("unexpected_percent"),
        (u == 0).alias("success"),
    )


def unique_rule(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of listing_id and of description_fr, each column separately."""
    rules = [Rule("expect_column_values_to_be_unique", c) for c in ("listing_id", "description_fr")]
    results = rule_results(raw_listings(spark, root), rules)
    return results.select(
        "column_name", "element_count", "evaluated_count", "unexpected_count", "unexpected_percent",
        (F.col("unexpected_count") == 0).alias("success"),
    )


ZIP_PATTERNS = [r"^\d{5}", r"^\d{5}$"]


def zipcode_regex_rule(spark: SparkSession, root: str) -> DataFrame:
    """Zipcodes against the prefix-only and the strict five-digit patterns."""
    rules = [Rule("expect_column_values_to_match_regex", "zipcode", {"regex": p}) for p in ZIP_PATTERNS]
    results = rule_results(raw_listings(spark, root), rules, names=ZIP_PATTERNS)
    return results.select(
        F.col("name").alias("pattern"), "element_count", "evaluated_count", "unexpected_count", "unexpected_percent",
        (F.col("unexpected_count") == 0).alias("success"),
    )


def offending_value_samples(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most frequent zipcodes failing the strict five-digit pattern, at most ``k``."""
    raw = raw_listings(spark, root)
    bad = raw.where(F.col("zipcode").isNotNull() & ~F.col("zipcode").rlike(r"^\d{5}\z"))
    counts = bad.groupBy(F.lit("zipcode").alias("rule"), F.col("zipcode").alias("value")).agg(
        F.count(F.lit(1)).alias("value_count")
    )
    top = top_values(counts, "rule", "value", "value_count", k=k)
    return top.select(F.col("rank").cast("int").alias("rank"), "value", "value_count")


def table_level_rules(spark: SparkSession, root: str) -> DataFrame:
    """Row count at least 1 and a column count of 24."""
    rules = [
        Rule("expect_table_row_count_to_be_between", None, {"min_value": 1, "max_value": None}),
        Rule("expect_table_column_count_to_equal", None, {"value": 24}),
    ]
    results = rule_results(raw_listings(spark, root), rules)
    return results.select("expectation_type", F.col("observed_value").cast("bigint").alias("observed_value"), "success")


def schema_rules(spark: SparkSession, root: str) -> DataFrame:
    """Presence of each listing column, the ordered column list and two type rules."""
    raw = spark.read.parquet(f"{root.rstrip('/')}/listing_raw.parquet")
    wanted = RAW_LISTING_COLUMNS + ["file_id"]
    rules = [Rule("expect_column_to_exist", c) for c in wanted]
    rules.append(Rule("expect_table_columns_to_match_ordered_list", None, {"column_list": wanted}))
    rules.append(Rule("expect_column_values_to_be_in_type_list", "price", {"type_list": ["decimal(14,2)"]}))
    rules.append(Rule("expect_column_values_to_be_in_type_list", "listing_id", {"type_list": ["bigint", "int"]}))
    return rule_results(raw.limit(0), rules).select("expectation_type", "column_name", "success")


TRANSACTION_TYPES = ["TRANSACTION_TYPE.SELL", "TRANSACTION_TYPE.RENT", "TRANSACTION_TYPE.LIFE_ANNUITY"]


def cardinality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Distinct city count, share of unique listing ids and the transaction type set."""
    raw = raw_listings(spark, root)
    one = raw.agg(
        F.count_distinct("city").alias("cities"),
        F.count_distinct("listing_id").alias("ids"),
        F.count("listing_id").alias("id_rows"),
    )
    values = (
        raw.where(F.col("transaction_type").isNotNull())
        .groupBy("transaction_type")
        .agg(F.lit(1).alias("__x"))
        .agg(F.array_sort(F.collect_list("transaction_type")).alias("values"))
    )
    ratio = F.when(F.col("id_rows") > 0, F.col("ids") / F.col("id_rows"))
    allowed = F.array(*[F.lit(v) for v in TRANSACTION_TYPES])
    rows = one.unionByName(values, allowMissingColumns=True).agg(
        F.max("cities").alias("cities"), F.max("ids").alias("ids"), F.max("id_rows").alias("id_rows"),
        F.max("values").alias("values"),
    )
    rows = rows.withColumn("values", F.coalesce("values", F.array().cast("array<string>")))
    empty_count = F.lit(None).cast("bigint")
    empty_ratio = F.lit(None).cast("double")
    empty_values = F.lit(None).cast("array<string>")
    r = ratio
    return rows.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("expect_column_unique_value_count_to_be_between").alias("expectation_type"),
                    F.lit("city").alias("column_name"),
                    F.col("cities").cast("bigint").alias("observed_count"),
                    empty_ratio.alias("observed_ratio"),
                    empty_values.alias("observed_values"),
                    F.col("cities").between(1, 5000).alias("success"),
                ),
                F.struct(
                    F.lit("expect_column_proportion_of_unique_values_to_be_between").alias("expectation_type"),
                    F.lit("listing_id").alias("column_name"),
                    empty_count.alias("observed_count"),
                    r.alias("observed_ratio"),
                    empty_values.alias("observed_values"),
                    F.coalesce(r.between(0.5, 1.0), F.lit(False)).alias("success"),
                ),
                F.struct(
                    F.lit("expect_column_distinct_values_to_be_in_set").alias("expectation_type"),
                    F.lit("transaction_type").alias("column_name"),
                    empty_count.alias("observed_count"),
                    empty_ratio.alias("observed_ratio"),
                    F.col("values").alias("observed_values"),
                    (F.size(F.array_except("values", allowed)) == 0).alias("success"),
                ),
            )
        )
    )


def approx_distinct_listings_by_city(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listing ids per city (relative error ``rsd``)."""
    raw = raw_listings(spark, root).where(F.col("city").isNotNull())
    return raw.groupBy("city").agg(F.approx_count_distinct("listing_id", rsd).cast("double").alias("approx_listings"))


RENT_RULE = "expect_rent_price_below_20000"
RENT_PREDICATE = "transaction_type <> 'TRANSACTION_TYPE.RENT' OR price < 20000"


def custom_predicate_rule(spark: SparkSession, root: str) -> DataFrame:
    """A custom row rule given as a SQL predicate, evaluated with the suite."""
    rules = [Rule(RENT_RULE, None, predicate=RENT_PREDICATE)]
    results = rule_results(raw_listings(spark, root), rules)
    return results.select(
        "expectation_type", "element_count", "evaluated_count", "unexpected_count", "unexpected_percent",
        (F.col("unexpected_count") == 0).alias("success"),
    )


def composite_key_rule(spark: SparkSession, root: str) -> DataFrame:
    """Primary key on (listing_id, change_date): no NULL part and no repeated pair."""
    raw = raw_listings(spark, root)
    keys = ["listing_id", "change_date"]
    nulls = raw.agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count(F.when(F.col("listing_id").isNull() | F.col("change_date").isNull(), 1)).alias("null_rows"),
    )
    repeated = (
        raw.where(F.col("listing_id").isNotNull() & F.col("change_date").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated_rows"))
    )
    both = nulls.unionByName(repeated, allowMissingColumns=True).agg(
        F.max("element_count").alias("element_count"),
        (F.coalesce(F.max("null_rows"), F.lit(0)) + F.coalesce(F.max("repeated_rows"), F.lit(0))).alias("u"),
    )
    e, u = F.col("element_count"), F.col("u")
    return both.select(
        e.cast("bigint").alias("element_count"),
        u.cast("bigint").alias("unexpected_count"),
        F.when(e > 0, 100.0 * u / e).alias("unexpected_percent"),
        (u == 0).alias("success"),
    )


def zipcode_reference_rule(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Listing zipcodes absent from the postal reference: counts and commonest orphans."""
    raw = raw_listings(spark, root)
    known = read_table(spark, root, "postal_area").select("zipcode").distinct()
    per_zip = raw.groupBy("zipcode").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_zip.where(F.col("zipcode").isNotNull()).join(known, "zipcode", "left_anti")
    top = top_values(orphans.withColumn("__g", F.lit(1)), "__g", "zipcode", "n", k=k)
    top_list = top.groupBy("__g").agg(F.array_sort(F.collect_list(F.struct("rank", "zipcode"))).alias("t")).select(
        F.transform("t", lambda x: x["zipcode"]).alias("top_orphans")
    )
    totals = per_zip.agg(
        F.sum("n").alias("element_count"),
        F.sum(F.when(F.col("zipcode").isNotNull(), F.col("n"))).alias("evaluated_count"),
    )
    unexpected = orphans.agg(F.sum("n").alias("unexpected_count"))
    out = totals.unionByName(unexpected, allowMissingColumns=True).unionByName(top_list, allowMissingColumns=True).agg(
        F.coalesce(F.max("element_count"), F.lit(0)).cast("bigint").alias("element_count"),
        F.coalesce(F.max("evaluated_count"), F.lit(0)).cast("bigint").alias("evaluated_count"),
        F.coalesce(F.max("unexpected_count"), F.lit(0)).cast("bigint").alias("unexpected_count"),
        F.max("top_orphans").alias("top_orphans"),
    )
    e, u = F.col("evaluated_count"), F.col("unexpected_count")
    return out.select(
        "element_count", "evaluated_count", "unexpected_count",
        F.when(e > 0, 100.0 * u / e).alias("unexpected_percent"),
        F.coalesce("top_orphans", F.array().cast("array<string>")).alias("top_orphans"),
    )


def value_domain_rules(spark: SparkSession, root: str) -> DataFrame:
    """Price range, strict build-year range, garden flag set and zipcode length."""
    rules = [
        Rule("expect_column_values_to_be_between", "price", {"min_value": 1, "max_value": 100000000}),
        Rule(
            "expect_column_values_to_be_between",
            "build_year",
            {"min_value": 1700, "max_value": 2027, "strict_min": True, "strict_max": True},
        ),
        Rule("expect_column_values_to_be_in_set", "has_garden", {"value_set": ["true", "false"]}),
        Rule("expect_column_value_lengths_to_be_between", "zipcode", {"min_value": 5, "max_value": 5}),
    ]
    results = rule_results(raw_listings(spark, root), rules)
    return results.select(
        "expectation_type", "column_name", "evaluated_count", "unexpected_count",
        (F.col("unexpected_count") == 0).alias("success"),
    )


def format_rules(spark: SparkSession, root: str) -> DataFrame:
    """ISO dates in the feed and JSON-object rule parameters in the catalogue."""
    date_rules = [
        Rule("expect_column_values_to_match_strftime_format", c, {"strftime_format": "%Y-%m-%d"})
        for c in ("start_date", "change_date")
    ]
    dates = rule_results(raw_listings(spark, root), date_rules).withColumn("table_name", F.lit("listing_raw"))
    json_rule = [Rule("expect_column_values_to_be_json_object", "rule_kwargs")]
    params = rule_results(read_table(spark, root, "check_rule"), json_rule).withColumn("table_name", F.lit("check_rule"))
    return dates.unionByName(params).select(
        "table_name", "column_name", "evaluated_count", "unexpected_count", (F.col("unexpected_count") == 0).alias("success")
    )


def cross_column_rules(spark: SparkSession, root: str) -> DataFrame:
    """A change cannot precede the start; a terrace area needs a terrace."""
    raw = raw_listings(spark, root)
    start, change = iso_date("start_date"), iso_date("change_date")
    checks = {
        "change_after_start": (start.isNotNull() & change.isNotNull(), change < start),
        "terrace_area_needs_terrace": (
            (F.col("terrace_area") > 0) & F.col("terrace_count").isNotNull(),
            F.col("terrace_count") <= 0,
        ),
    }
    aggs = []
    for name, (evaluated, bad) in checks.items():
        aggs += [F.count(F.when(evaluated, 1)).alias(f"{name}_e"), F.count(F.when(evaluated & bad, 1)).alias(f"{name}_u")]
    one = raw.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("rule_name"),
                        F.col(f"{name}_e").cast("bigint").alias("evaluated_count"),
                        F.col(f"{name}_u").cast("bigint").alias("unexpected_count"),
                        (F.col(f"{name}_u") == 0).alias("success"),
                    )
                    for name in checks
                ]
            )
        )
    )


def zip_city_pair_rule(spark: SparkSession, root: str) -> DataFrame:
    """Listing (zipcode, city) pairs unknown to the postal reference, with row counts."""
    raw = raw_listings(spark, root).where(F.col("zipcode").isNotNull() & F.col("city").isNotNull())
    pairs = raw.groupBy("zipcode", "city").agg(F.count(F.lit(1)).alias("row_count"))
    known = read_table(spark, root, "postal_area").select("zipcode", "city").distinct()
    return pairs.join(known, ["zipcode", "city"], "left_anti")


STAT_BOUNDS = [
    ("min", 1, None),
    ("max", None, 100000000),
    ("mean", 50000, 2000000),
    ("stddev_samp", None, 10000000),
    ("median", 50000, 2000000),
]


def statistic_rules(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean, sample standard deviation and exact median of sale prices,
    each checked against its bounds."""
    raw = raw_listings(spark, root)
    sales = raw.where((F.col("transaction_type") == "TRANSACTION_TYPE.SELL") & F.col("price").isNotNull())
    price = F.col("price").cast("double")
    simple = sales.agg(
        F.min(price).alias("min"), F.max(price).alias("max"), F.avg(price).alias("mean"),
        F.stddev_samp(price).alias("stddev_samp"),
    )
    median = exact_median(sales.withColumn("__g", F.lit(1)), ["__g"], "price", "median").drop("__g")
    stats = simple.unionByName(median, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c, _, _ in STAT_BOUNDS]
    )
    structs = []
    for name, lo, hi in STAT_BOUNDS:
        v = F.col(name)
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (v >= lo)
        if hi is not None:
            ok = ok & (v <= hi)
        structs.append(
            F.struct(F.lit(name).alias("statistic"), v.cast("double").alias("observed_value"), F.coalesce(ok, F.lit(True)).alias("success"))
        )
    return stats.select(F.inline(F.array(*structs)))


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of prices per raw transaction type label (NULL its own group)."""
    raw = raw_listings(spark, root)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = raw.groupBy("transaction_type").agg(F.count("price").alias("price_count"), q.alias("__q"))
    return out.select(
        "transaction_type",
        F.col("price_count").cast("bigint").alias("price_count"),
        *[F.col("__q")[i].cast("decimal(14,2)").alias(n) for i, n in enumerate(["q25", "q50", "q75"])],
    )


def change_date_order_rule(spark: SparkSession, root: str) -> DataFrame:
    """Per listing, the latest change date per feed date must not go backwards."""
    raw = raw_listings(spark, root).where(F.col("listing_id").isNotNull())
    feeds = read_table(spark, root, "feed_file").select("file_id", "feed_date")
    dated = raw.select("listing_id", "file_id", iso_date("change_date").alias("d")).where(F.col("d").isNotNull())
    latest = dated.join(feeds, "file_id").groupBy("listing_id", "feed_date").agg(F.max("d").alias("d"))
    prev = F.lag("d").over(Window.partitionBy("listing_id").orderBy("feed_date"))
    marked = latest.withColumn("__prev", prev)
    return marked.agg(
        F.count(F.when(F.col("__prev").isNotNull(), 1)).cast("bigint").alias("evaluated_count"),
        F.count(F.when(F.col("d") < F.col("__prev"), 1)).cast("bigint").alias("unexpected_count"),
    ).withColumn("success", F.col("unexpected_count") == 0)


ITEM_TYPE_WEIGHTS = {
    "ITEM_TYPE.APARTMENT": 0.55,
    "ITEM_TYPE.HOUSE": 0.35,
    "ITEM_TYPE.PARKING": 0.05,
    "ITEM_TYPE.LAND": 0.03,
    "other": 0.02,
}


def item_type_distribution_rule(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """KL divergence and chi-square of the item type mix against expected weights."""
    raw = raw_listings(spark, root)
    named = [k for k in ITEM_TYPE_WEIGHTS if k != "other"]
    bucket = F.when(F.col("item_type").isin(named), F.col("item_type")).otherwise(F.lit("other"))
    counts = raw.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("observed"))
    weights = spark.createDataFrame(list(ITEM_TYPE_WEIGHTS.items()), "bucket string, weight double")
    both = weights.join(counts, "bucket", "left").withColumn("observed", F.coalesce("observed", F.lit(0)))
    total = F.sum("observed").over(Window.partitionBy())
    scored = both.withColumn("n", total).withColumn("p", F.col("observed") / F.col("n")).withColumn(
        "expected", F.col("n") * F.col("weight")
    )
    return scored.agg(
        F.coalesce(F.sum(F.when(F.col("p") > 0, F.col("p") * F.log(F.col("p") / F.col("weight")))), F.lit(0.0)).alias(
            "kl_divergence"
        ),
        F.sum(F.pow(F.col("observed") - F.col("expected"), 2) / F.col("expected")).alias("chi_square"),
    ).withColumn("success", F.col("kl_divergence") < threshold)


def duplicate_row_rule(spark: SparkSession, root: str) -> DataFrame:
    """Per file, rows delivered more than once: copy groups and the extra rows."""
    raw = raw_listings(spark, root)
    groups = raw.groupBy(*LISTING_TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return groups.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("copy_groups"), F.sum(F.col("n") - 1).cast("bigint").alias("repeated_rows")
    )


def _not_null_union() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE {c} IS NULL) AS unexpected_count FROM listing_raw"
        for c in LISTING_TABLE_COLUMNS
    ]
    return " UNION ALL ".join(parts)


NOT_NULL_RULE_SQL = f"""
SELECT column_name, element_count, unexpected_count,
  CASE WHEN element_count > 0 THEN 100.0 * unexpected_count / element_count END AS unexpected_percent,
  unexpected_count = 0 AS success
FROM ({_not_null_union()})
"""

UNIQUE_RULE_SQL = """
WITH v AS (
  SELECT 'listing_id' AS column_name, CAST(listing_id AS VARCHAR) AS value FROM listing_raw
  UNION ALL SELECT 'description_fr', description_fr FROM listing_raw),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
t AS (SELECT column_name, count(*) AS element_count FROM v GROUP BY 1)
SELECT t.column_name, t.element_count, coalesce(sum(c.n), 0) AS evaluated_count,
  coalesce(sum(c.n) FILTER (WHERE c.n > 1), 0) AS unexpected_count,
  CASE WHEN sum(c.n) > 0 THEN 100.0 * coalesce(sum(c.n) FILTER (WHERE c.n > 1), 0) / sum(c.n) END AS unexpected_percent,
  coalesce(sum(c.n) FILTER (WHERE c.n > 1), 0) = 0 AS success
FROM t LEFT JOIN c ON c.column_name = t.column_name GROUP BY t.column_name, t.element_count
"""

ZIPCODE_REGEX_RULE_SQL = r"""
WITH p(pattern) AS (VALUES ('^\d{5}'), ('^\d{5}$')),
r AS (
  SELECT p.pattern, count(*) AS element_count, count(zipcode) AS evaluated_count,
    count(*) FILTER (WHERE zipcode IS NOT NULL AND NOT regexp_matches(zipcode,
      CASE WHEN p.pattern = '^\d{5}' THEN '^[0-9]{5}' ELSE '^[0-9]{5}$' END)) AS unexpected_count
  FROM listing_raw, p GROUP BY p.pattern)
SELECT pattern, element_count, evaluated_count, unexpected_count,
  CASE WHEN evaluated_count > 0 THEN 100.0 * unexpected_count / evaluated_count END AS unexpected_percent,
  unexpected_count = 0 AS success
FROM r
"""

OFFENDING_VALUE_SAMPLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, n AS value_count
FROM (SELECT zipcode AS value, count(*) AS n FROM listing_raw
      WHERE zipcode IS NOT NULL AND NOT regexp_matches(zipcode, '^[0-9]{5}$') GROUP BY 1)
ORDER BY n DESC, value LIMIT 20
"""

TABLE_LEVEL_RULES_SQL = """
SELECT 'expect_table_row_count_to_be_between' AS expectation_type, count(*) AS observed_value, count(*) >= 1 AS success
FROM listing_raw
UNION ALL SELECT 'expect_table_column_count_to_equal', 24, true
"""

SCHEMA_RULES_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(f"('expect_column_to_exist', '{c}', true)" for c in RAW_LISTING_COLUMNS + ["file_id"])
    + ", ('expect_table_columns_to_match_ordered_list', NULL, true)"
    + ", ('expect_column_values_to_be_in_type_list', 'price', true)"
    + ", ('expect_column_values_to_be_in_type_list', 'listing_id', true)"
    + ") AS t(expectation_type, column_name, success)"
)

CARDINALITY_RULES_SQL = """
WITH a AS (SELECT count(DISTINCT city) AS cities, count(DISTINCT listing_id) AS ids, count(listing_id) AS id_rows FROM listing_raw),
v AS (SELECT list_sort(list(DISTINCT transaction_type) FILTER (WHERE transaction_type IS NOT NULL)) AS vals FROM listing_raw)
SELECT 'expect_column_unique_value_count_to_be_between' AS expectation_type, 'city' AS column_name,
  cities AS observed_count, CAST(NULL AS DOUBLE) AS observed_ratio, CAST(NULL AS VARCHAR[]) AS observed_values,
  cities BETWEEN 1 AND 5000 AS success FROM a
UNION ALL
SELECT 'expect_column_proportion_of_unique_values_to_be_between', 'listing_id', NULL,
  CASE WHEN id_rows > 0 THEN ids / id_rows END, NULL,
  coalesce(CASE WHEN id_rows > 0 THEN ids / id_rows END BETWEEN 0.5 AND 1, false) FROM a
UNION ALL
SELECT 'expect_column_distinct_values_to_be_in_set', 'transaction_type', NULL, NULL, coalesce(vals, []),
  len(list_filter(coalesce(vals, []), lambda x: x NOT IN ('TRANSACTION_TYPE.SELL', 'TRANSACTION_TYPE.RENT', 'TRANSACTION_TYPE.LIFE_ANNUITY'))) = 0
FROM v
"""

CUSTOM_PREDICATE_RULE_SQL = """
WITH p AS (SELECT (transaction_type <> 'TRANSACTION_TYPE.RENT' OR price < 20000) AS ok FROM listing_raw)
SELECT 'expect_rent_price_below_20000' AS expectation_type, count(*) AS element_count,
  count(ok) AS evaluated_count, count(*) FILTER (WHERE NOT ok) AS unexpected_count,
  CASE WHEN count(ok) > 0 THEN 100.0 * count(*) FILTER (WHERE NOT ok) / count(ok) END AS unexpected_percent,
  count(*) FILTER (WHERE NOT ok) = 0 AS success
FROM p
"""

COMPOSITE_KEY_RULE_SQL = """
WITH c AS (SELECT count(*) AS n FROM listing_raw WHERE listing_id IS NOT NULL AND change_date IS NOT NULL GROUP BY listing_id, change_date),
u AS (SELECT (SELECT count(*) FROM listing_raw WHERE listing_id IS NULL OR change_date IS NULL)
        + (SELECT coalesce(sum(n), 0) FROM c WHERE n > 1) AS u, (SELECT count(*) FROM listing_raw) AS e)
SELECT e AS element_count, u AS unexpected_count, CASE WHEN e > 0 THEN 100.0 * u / e END AS unexpected_percent, u = 0 AS success FROM u
"""

ZIPCODE_REFERENCE_RULE_SQL = """
WITH o AS (SELECT zipcode, count(*) AS n FROM listing_raw WHERE zipcode IS NOT NULL
           AND zipcode NOT IN (SELECT zipcode FROM postal_area) GROUP BY 1),
t AS (SELECT list(zipcode ORDER BY n DESC, zipcode) AS l FROM (SELECT * FROM o ORDER BY n DESC, zipcode LIMIT 20))
SELECT (SELECT count(*) FROM listing_raw) AS element_count, (SELECT count(zipcode) FROM listing_raw) AS evaluated_count,
  (SELECT coalesce(sum(n), 0) FROM o) AS unexpected_count,
  CASE WHEN (SELECT count(zipcode) FROM listing_raw) > 0
    THEN 100.0 * (SELECT coalesce(sum(n), 0) FROM o) / (SELECT count(zipcode) FROM listing_raw) END AS unexpected_percent,
  coalesce((SELECT l FROM t), []) AS top_orphans
"""

VALUE_DOMAIN_RULES_SQL = """
SELECT 'expect_column_values_to_be_between' AS expectation_type, 'price' AS column_name, count(price) AS evaluated_count,
  count(*) FILTER (WHERE price < 1 OR price > 100000000) AS unexpected_count,
  count(*) FILTER (WHERE price < 1 OR price > 100000000) = 0 AS success FROM listing_raw
UNION ALL SELECT 'expect_column_values_to_be_between', 'build_year', count(build_year),
  count(*) FILTER (WHERE build_year <= 1700 OR build_year >= 2027),
  count(*) FILTER (WHERE build_year <= 1700 OR build_year >= 2027) = 0 FROM listing_raw
UNION ALL SELECT 'expect_column_values_to_be_in_set', 'has_garden', count(has_garden),
  count(*) FILTER (WHERE has_garden NOT IN ('true', 'false')),
  count(*) FILTER (WHERE has_garden NOT IN ('true', 'false')) = 0 FROM listing_raw
UNION ALL SELECT 'expect_column_value_lengths_to_be_between', 'zipcode', count(zipcode),
  count(*) FILTER (WHERE length(zipcode) <> 5), count(*) FILTER (WHERE length(zipcode) <> 5) = 0 FROM listing_raw
"""

FORMAT_RULES_SQL = r"""
WITH d AS (
  SELECT 'start_date' AS column_name, start_date AS v FROM listing_raw
  UNION ALL SELECT 'change_date', change_date FROM listing_raw)
SELECT 'listing_raw' AS table_name, column_name, count(v) AS evaluated_count,
  count(*) FILTER (WHERE v IS NOT NULL AND NOT (length(v) = 10 AND regexp_matches(v, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_strptime(v, '%Y-%m-%d') IS NOT NULL)) AS unexpected_count,
  count(*) FILTER (WHERE v IS NOT NULL AND NOT (length(v) = 10 AND regexp_matches(v, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_strptime(v, '%Y-%m-%d') IS NOT NULL)) = 0 AS success
FROM d GROUP BY column_name
UNION ALL
SELECT 'check_rule', 'rule_kwargs', count(rule_kwargs),
  count(*) FILTER (WHERE rule_kwargs IS NOT NULL AND NOT (json_valid(rule_kwargs) AND json_type(rule_kwargs) = 'OBJECT')),
  count(*) FILTER (WHERE rule_kwargs IS NOT NULL AND NOT (json_valid(rule_kwargs) AND json_type(rule_kwargs) = 'OBJECT')) = 0
FROM check_rule
"""

CROSS_COLUMN_RULES_SQL = r"""
WITH d AS (
  SELECT CASE WHEN length(start_date) = 10 AND regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN length(change_date) = 10 AND regexp_matches(change_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN CAST(try_strptime(change_date, '%Y-%m-%d') AS DATE) END AS c,
         terrace_area, terrace_count FROM listing_raw)
SELECT 'change_after_start' AS rule_name, count(*) FILTER (WHERE s IS NOT NULL AND c IS NOT NULL) AS evaluated_count,
  count(*) FILTER (WHERE c < s) AS unexpected_count, count(*) FILTER (WHERE c < s) = 0 AS success FROM d
UNION ALL
SELECT 'terrace_area_needs_terrace', count(*) FILTER (WHERE terrace_area > 0 AND terrace_count IS NOT NULL),
  count(*) FILTER (WHERE terrace_area > 0 AND terrace_count <= 0),
  count(*) FILTER (WHERE terrace_area > 0 AND terrace_count <= 0) = 0 FROM d
"""

ZIP_CITY_PAIR_RULE_SQL = """
SELECT zipcode, city, count(*) AS row_count FROM listing_raw l
WHERE zipcode IS NOT NULL AND city IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM postal_area p WHERE p.zipcode = l.zipcode AND p.city = l.city)
GROUP BY 1, 2
"""

STATISTIC_RULES_SQL = """
WITH s AS (SELECT CAST(price AS DOUBLE) AS p FROM listing_raw WHERE transaction_type = 'TRANSACTION_TYPE.SELL' AND price IS NOT NULL),
a AS (SELECT min(p) AS mn, max(p) AS mx, avg(p) AS av, stddev_samp(p) AS sd, median(p) AS md FROM s)
SELECT 'min' AS statistic, mn AS observed_value, coalesce(mn >= 1, true) AS success FROM a
UNION ALL SELECT 'max', mx, coalesce(mx <= 100000000, true) FROM a
UNION ALL SELECT 'mean', av, coalesce(av BETWEEN 50000 AND 2000000, true) FROM a
UNION ALL SELECT 'stddev_samp', sd, coalesce(sd <= 10000000, true) FROM a
UNION ALL SELECT 'median', md, coalesce(md BETWEEN 50000 AND 2000000, true) FROM a
"""

CHANGE_DATE_ORDER_RULE_SQL = r"""
WITH d AS (
  SELECT l.listing_id, f.feed_date,
    max(CAST(try_strptime(l.change_date, '%Y-%m-%d') AS DATE)) AS d
  FROM listing_raw l JOIN feed_file f ON f.file_id = l.file_id
  WHERE l.listing_id IS NOT NULL AND length(l.change_date) = 10
    AND regexp_matches(l.change_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(l.change_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2),
o AS (SELECT d, lag(d) OVER (PARTITION BY listing_id ORDER BY feed_date) AS prev FROM d)
SELECT count(prev) AS evaluated_count, count(*) FILTER (WHERE d < prev) AS unexpected_count,
  count(*) FILTER (WHERE d < prev) = 0 AS success FROM o
"""

ITEM_TYPE_DISTRIBUTION_RULE_SQL = """
WITH w(bucket, weight) AS (VALUES ('ITEM_TYPE.APARTMENT', 0.55), ('ITEM_TYPE.HOUSE', 0.35), ('ITEM_TYPE.PARKING', 0.05),
  ('ITEM_TYPE.LAND', 0.03), ('other', 0.02)),
c AS (SELECT CASE WHEN item_type IN ('ITEM_TYPE.APARTMENT', 'ITEM_TYPE.HOUSE', 'ITEM_TYPE.PARKING', 'ITEM_TYPE.LAND')
  THEN item_type ELSE 'other' END AS bucket, count(*) AS o FROM listing_raw GROUP BY 1),
j AS (SELECT w.bucket, w.weight, coalesce(c.o, 0) AS o, sum(coalesce(c.o, 0)) OVER () AS n FROM w LEFT JOIN c USING (bucket))
SELECT coalesce(sum(CASE WHEN o > 0 THEN (o / n) * ln((o / n) / weight) END), 0.0) AS kl_divergence,
  sum((o - n * weight) * (o - n * weight) / (n * weight)) AS chi_square,
  coalesce(sum(CASE WHEN o > 0 THEN (o / n) * ln((o / n) / weight) END), 0.0) < 0.01 AS success
FROM j
"""

DUPLICATE_ROW_RULE_SQL = f"""
WITH g AS (SELECT file_id, count(*) AS n FROM listing_raw GROUP BY ALL HAVING count(*) > 1)
SELECT file_id, count(*) AS copy_groups, sum(n - 1) AS repeated_rows FROM (
  SELECT {', '.join(LISTING_TABLE_COLUMNS)}, count(*) AS n FROM listing_raw
  GROUP BY {', '.join(LISTING_TABLE_COLUMNS)} HAVING count(*) > 1) GROUP BY file_id
"""

REPEATED_ROWS_BY_FEED_MONTH_SQL = f"""
WITH c AS (SELECT file_id, count(*) AS n FROM listing_raw GROUP BY {", ".join(LISTING_TABLE_COLUMNS)}),
f AS (SELECT file_id, sum(n) AS rows, sum(n - 1) AS repeated_rows FROM c GROUP BY file_id)
SELECT strftime(ff.feed_date, '%Y-%m') AS feed_month, count(*) AS files, CAST(sum(rows) AS BIGINT) AS rows,
  CAST(sum(repeated_rows) AS BIGINT) AS repeated_rows, sum(repeated_rows) / sum(rows) AS repeated_share
FROM f LEFT JOIN feed_file ff ON ff.file_id = f.file_id GROUP BY 1
"""
