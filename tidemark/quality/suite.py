"""Evaluate a rule suite on a table and report one quality event per rule.

All row rules, table rules and statistics of a table share one aggregation
(one scan).  Uniqueness rules and the offending-value samples of row rules
share one more scan and one shuffle: the needed values are unpivoted into
(rule, value) pairs, after dropping rows no rule needs, and counted
together.  Samples are bounded: they are cut to the top 20 per rule by a
salted two-stage ranking, so no rule's values are gathered in a single task.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.quality import aggregates as A
from tidemark.quality.rules import ROW_RULES, SEVERAL_COLUMNS, TABLE_RULES, UNIQUE_RULES, Rule, enough_pass, row_test, validate_rule
from tidemark.schemas import EVENT_COLUMNS

SAMPLE_SIZE = 20
SALT_BUCKETS = 32

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("rule_key", T.IntegerType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("evaluated_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("observed_value", T.StringType()),
        T.StructField("table_success", T.BooleanType()),
    ]
)


def _columns(rule: Rule) -> list[str]:
    if rule.column is None:
        return list(rule.kwargs.get("column_list", []))
    return [rule.column]


def top_values(counts: DataFrame, group: str, value: str, count: str, k: int = SAMPLE_SIZE, salt: int = SALT_BUCKETS) -> DataFrame:
    """The ``k`` rows per ``group`` with the highest ``count``, ties by ``value``
    ascending, ranked 1..k in column ``rank``.

    Ranking runs first within (group, hash bucket of the value), which keeps
    at most ``k`` candidates per bucket, then over those candidates per group;
    a group with many distinct values is spread over ``salt`` tasks.
    """
    order = [F.col(count).desc(), F.col(value).asc()]
    bucketed = counts.withColumn("__salt", F.pmod(F.xxhash64(F.col(value)), F.lit(salt)))
    first = bucketed.withColumn("__r", F.row_number().over(Window.partitionBy(group, "__salt").orderBy(*order)))
    candidates = first.where(F.col("__r") <= k).drop("__r", "__salt")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def _fused_counts(df: DataFrame, rules: Sequence[Rule], aggregate_rules: Sequence[Rule] = ()) -> DataFrame:
    """One aggregation over the table: the row count, per row rule evaluated and
    unexpected counts, and the statistics of aggregate rules.  A single row."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, r in enumerate(rules):
        t = row_test(r, df)
        aggs.append(F.count(F.when(t.evaluated, 1)).alias(f"__e{i}"))
        aggs.append(F.count(F.when(t.evaluated & t.unexpected, 1)).alias(f"__u{i}"))
    for i, r in enumerate(aggregate_rules):
        aggs.extend(A.fused_aggregates(r, i))
    return df.agg(*aggs)


def _row_metric(key: int | str, element: str, evaluated: str, unexpected: str) -> Column:
    """A metric struct from column names, as one SQL expression (one call to build)."""
    return F.expr(
        f"named_struct('rule_key', {key}, 'element_count', CAST({element} AS BIGINT), "
        f"'evaluated_count', CAST({evaluated} AS BIGINT), 'unexpected_count', CAST({unexpected} AS BIGINT), "
        "'observed_value', CAST(NULL AS STRING), 'table_success', CAST(NULL AS BOOLEAN))"
    )


def _metric(key, element, evaluated, unexpected, observed, success) -> Column:
    return F.struct(
        F.lit(key).alias("rule_key"),
        element.cast("bigint").alias("element_count"),
        evaluated.cast("bigint").alias("evaluated_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        observed.cast("string").alias("observed_value"),
        success.cast("boolean").alias("table_success"),
    )


def _value_counts(df: DataFrame, row_rules: Sequence[Rule], unique_rules: Sequence[Rule], pos, groups: Sequence[str] = ()) -> DataFrame | None:
    """Row counts per (``groups``, rule, value text) for the offending values of row rules and
    for every non-NULL value of uniqueness rules, from one scan and one
    grouping.  Rows that neither rule kind needs are dropped before the
    values are unpivoted, so a clean table with no uniqueness rule costs
    almost nothing here."""
    needed = None
    entries = []
    for r in row_rules:
        t = row_test(r, df)
        if not (t.samples and r.column is not None):
            continue
        bad = t.evaluated & t.unexpected & F.col(r.column).isNotNull()
        needed = bad if needed is None else (needed | bad)
        entries.append(F.when(bad, F.struct(F.lit(pos[id(r)]).alias("rule_key"), F.col(r.column).cast("string").alias("value"))))
    for r in unique_rules:
        cols = _columns(r)
        if len(cols) == 1:
            text = F.col(cols[0]).cast("string")
        else:
            text = F.to_json(F.struct(*[F.col(c) for c in cols]))
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        needed = present if needed is None else (needed | present)
        entries.append(F.when(present, F.struct(F.lit(pos[id(r)]).alias("rule_key"), text.alias("value"))))
    if not entries:
        return None
    values = (
        df.where(needed)
        .select(*groups, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("__e"))
        .select(*groups, "__e.*")
    )
    return values.groupBy(*groups, "rule_key", "value").agg(F.count(F.lit(1)).alias("count"))


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def _missing_column(rule: Rule) -> bool:
    if rule.predicate is not None or rule.expectation_type in SEVERAL_COLUMNS:
        return False
    if rule.expectation_type in ROW_RULES or rule.expectation_type in A.AGGREGATE_RULES:
        return rule.column is None
    if rule.expectation_type in UNIQUE_RULES:
        return rule.column is None and not rule.kwargs.get("column_list")
    return False


def _table_metric(df: DataFrame, rule: Rule, row_count: Column) -> Column:
    """observed value (text) and success of a table or schema rule, as a struct."""
    kw, name = rule.kwargs, rule.expectation_type
    columns = df.columns
    if _missing_column(rule):
        return F.struct(F.lit("no column given").alias("o"), F.lit(False).alias("s"))
    if name in ("expect_table_row_count_to_be_between", "expect_table_row_count_to_equal"):
        observed = row_count
        if name == "expect_table_row_count_to_equal":
            ok = observed == F.lit(kw["value"])
        else:
            ok = F.lit(True)
            if kw.get("min_value") is not None:
                ok = ok & (observed >= F.lit(kw["min_value"]))
            if kw.get("max_value") is not None:
                ok = ok & (observed <= F.lit(kw["max_value"]))
        return F.struct(observed.cast("string").alias("o"), ok.alias("s"))
    if name == "expect_table_column_count_to_equal":
        return F.struct(F.lit(str(len(columns))).alias("o"), F.lit(len(columns) == kw["value"]).alias("s"))
    if name == "expect_table_column_count_to_be_between":
        lo, hi = kw.get("min_value"), kw.get("max_value")
        ok = (lo is None or len(columns) >= lo) and (hi is None or len(columns) <= hi)
        return F.struct(F.lit(str(len(columns))).alias("o"), F.lit(ok).alias("s"))
    if name == "expect_table_columns_to_match_ordered_list":
        return F.struct(F.lit(",".join(columns)).alias("o"), F.lit(list(kw["column_list"]) == columns).alias("s"))
    if name == "expect_table_columns_to_match_set":
        wanted = set(kw["column_set"])
        ok = wanted == set(columns) if kw.get("exact_match", True) else wanted <= set(columns)
        return F.struct(F.lit(",".join(sorted(columns))).alias("o"), F.lit(ok).alias("s"))
    if name == "expect_column_to_exist":
        return F.struct(F.lit(str(rule.column in columns)).alias("o"), F.lit(rule.column in columns).alias("s"))
    if name in ("expect_column_values_to_be_of_type", "expect_column_values_to_be_in_type_list"):
        wanted = [kw["type_"]] if name == "expect_column_values_to_be_of_type" else list(kw["type_list"])
        actual = _type_name(df.schema[rule.column].dataType) if rule.column in columns else None
        return F.struct(F.lit(actual).alias("o"), F.lit(actual is not None and actual in wanted).alias("s"))
    raise ValueError(f"unknown table rule: {name}")


#: The key of the row count, which no rule has.  Joins drop NULL keys anyway, so no filter sets the plans of
#: repeated values and of offending values apart, and Spark computes them once.
ROWS_KEY = "CAST(NULL AS INT)"


def rule_metrics(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Per rule: element, evaluated and unexpected counts (or an observed value for
    table rules), and the offending values with their row counts.

    The row rules, table rules and the row count come from one aggregation;
    uniqueness rules add one shuffle for all of them together.
    """
    rules = list(rules)
    for r in rules:
        validate_rule(r)
    # Rules are identified by their position in ``rules``.
    pos = {}
    for i, r in enumerate(rules):
        pos.setdefault(id(r), i)
    spark = df.sparkSession
    # A column rule configured without a column cannot be evaluated; it is
    # reported as a failed rule instead of stopping the whole suite.
    misconfigured = [r for r in rules if _missing_column(r)]
    row_rules = [r for r in rules if not _missing_column(r) and (r.predicate is not None or r.expectation_type in ROW_RULES)]
    unique_rules = [r for r in rules if not _missing_column(r) and r.predicate is None and r.expectation_type in UNIQUE_RULES]
    table_rules = [r for r in rules if r.predicate is None and r.expectation_type in TABLE_RULES] + misconfigured
    fused_rules = [r for r in rules if not _missing_column(r) and r.predicate is None and r.expectation_type in A.FUSED_RULES]
    side_rules = [r for r in rules if not _missing_column(r) and r.predicate is None and r.expectation_type in A.SIDE_RULES]

    one = _fused_counts(df, row_rules, fused_rules)
    rows = F.col("__rows")
    none = F.lit(None)
    structs = [_row_metric(ROWS_KEY, "__rows", "NULL", "NULL")]
    for i, r in enumerate(row_rules):
        structs.append(_row_metric(pos[id(r)], "__rows", f"__e{i}", f"__u{i}"))
    for r in table_rules:
        m = _table_metric(df, r, rows)
        structs.append(_metric(pos[id(r)], rows, none, none, m["o"], m["s"]))
    for i, r in enumerate(fused_rules):
        observed, ok = A.fused_result(r, i)
        structs.append(_metric(pos[id(r)], rows, none, none, observed, ok))
    metrics = one.select(F.inline(F.array(*structs)))
    for r in side_rules:
        side = A.side_metric(df, r).select(
            F.lit(pos[id(r)]).alias("rule_key"),
            F.lit(None).cast("bigint").alias("element_count"),
            F.lit(None).cast("bigint").alias("evaluated_count"),
            F.lit(None).cast("bigint").alias("unexpected_count"),
            F.col("observed_value").cast("string"),
            F.col("table_success").cast("boolean"),
        )
        metrics = metrics.unionByName(side)

    counts = _value_counts(df, row_rules, unique_rules, pos)
    unique_keys = [pos[id(r)] for r in unique_rules]
    if unique_rules:
        # Not filtered by rule: the filter would move below the grouping, and the values be counted twice.
        per_rule = counts.groupBy("rule_key").agg(
            F.sum("count").cast("bigint").alias("evaluated_count"),
            F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("bigint").alias("unexpected_count"),
        )
        keys = spark.createDataFrame([(k,) for k in unique_keys], "rule_key int")
        filled = keys.join(per_rule, "rule_key", "left").select(
            "rule_key",
            F.lit(None).cast("bigint").alias("element_count"),
            F.coalesce("evaluated_count", F.lit(0)).cast("bigint").alias("evaluated_count"),
            F.coalesce("unexpected_count", F.lit(0)).cast("bigint").alias("unexpected_count"),
            F.lit(None).cast("string").alias("observed_value"),
            F.lit(None).cast("boolean").alias("table_success"),
        )
        metrics = metrics.unionByName(filled)
    # The metrics table has one row per rule, so a window over all of it is small.
    total = F.max("element_count").over(Window.partitionBy())
    metrics = metrics.withColumn("element_count", F.coalesce("element_count", total)).where(F.col("rule_key").isNotNull())
    if counts is None:
        return metrics, spark.createDataFrame([], "rule_key int, value string, count bigint")
    # Offending values: every counted value of a row rule, repeated values of a uniqueness rule.
    offending = counts.where(~F.col("rule_key").isin(unique_keys) | (F.col("count") > 1)) if unique_keys else counts
    return metrics, offending


def rule_events(
    df: DataFrame,
    rules: Sequence[Rule],
    dataset: str,
    run_ids: Mapping[str, str] | None = None,
    checked_at: dt.datetime | Mapping[str, dt.datetime] | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """One quality event per rule, with the rule's check name and id.

    ``run_ids`` and ``checked_at`` are given per check name (or one time for
    all); missing run ids are new UUIDs and a missing time is the current
    time.  ``success_overall`` holds for a check when all its rules succeed.
    """
    spark = df.sparkSession
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    checks = sorted({r.check for r in rules})
    run_ids = dict(run_ids or {})
    for c in checks:
        run_ids.setdefault(c, str(uuid.uuid4()))
    if isinstance(checked_at, Mapping):
        times = {c: checked_at.get(c, now) for c in checks}
    else:
        times = {c: checked_at or now for c in checks}
    rules = list(rules)
    info = spark.createDataFrame(
        [
            (
                i,
                r.rule_id,
                r.check,
                r.expectation_type,
                r.column,
                r.share,
                r.expectation_type == "expect_column_values_to_not_be_null" and r.predicate is None,
                run_ids[r.check],
                times[r.check],
            )
            for i, r in enumerate(rules)
        ],
        "rule_key int, rule_id int, check_name string, expectation_type string, column_name string, "
        "mostly double, empty_lists boolean, run_id string, checked_at timestamp",
    )
    metrics, sample_rows = rule_metrics(df, rules)
    top = top_values(sample_rows, "rule_key", "value", "count", k=sample_size)
    lists = top.groupBy("rule_key").agg(
        F.array_sort(F.collect_list(F.struct("rank", "value", "count"))).alias("__s")
    ).select(
        "rule_key",
        F.transform("__s", lambda e: e["value"]).alias("partial_unexpected_list"),
        F.transform("__s", lambda e: F.struct(e["value"].alias("value"), e["count"].alias("count"))).alias(
            "partial_unexpected_counts"
        ),
    )
    e, u = F.col("evaluated_count"), F.col("unexpected_count")
    row_success = enough_pass(e, u, F.col("mostly"))
    success = F.coalesce(F.col("table_success"), row_success)
    is_table = F.col("table_success").isNotNull()
    empty = F.array().cast("array<string>")
    empty_counts = F.array().cast("array<struct<value:string,count:bigint>>")
    joined = info.join(metrics, "rule_key").join(lists, "rule_key", "left")
    events = joined.select(
        "checked_at",
        "run_id",
        F.lit(dataset).alias("dataset"),
        "expectation_type",
        "column_name",
        success.alias("success"),
        F.when(~is_table, u).alias("unexpected_count"),
        F.when(~is_table & (e > 0), 100.0 * u.cast("double") / e.cast("double")).alias("unexpected_percent"),
        F.col("element_count").cast("bigint").alias("element_count"),
        F.when(is_table, F.lit(None)).otherwise(F.coalesce("partial_unexpected_list", empty)).alias(
            "partial_unexpected_list"
        ),
        F.when(is_table, F.lit(None)).otherwise(F.coalesce("partial_unexpected_counts", empty_counts)).alias(
            "partial_unexpected_counts"
        ),
        "rule_id",
        "check_name",
        "evaluated_count",
        "observed_value",
    )
    overall = F.min(F.col("success").cast("int")).over(Window.partitionBy("check_name")) == 1
    return events.withColumn("success_overall", overall).select(*EVENT_COLUMNS, "rule_id", "check_name", "evaluated_count", "observed_value")


def evaluated(events: DataFrame) -> DataFrame:
    """The events as values, so that writing and reading them runs the suite once and
    leaves nothing cached.  There is one row per rule, with at most ``SAMPLE_SIZE`` samples."""
    return events.sparkSession.createDataFrame(events.collect(), events.schema)


def events_only(events: DataFrame) -> DataFrame:
    """The 12 event fields, without the rule id and check name."""
    return events.select(*EVENT_COLUMNS)


def raise_on_failure(events: DataFrame) -> None:
    """Raise when any rule failed; used when a check must block the job."""
    failed = events.where(~F.col("success")).select("check_name", "expectation_type", "column_name").collect()
    if failed:
        detail = ", ".join(f"{r[0]}:{r[1]}({r[2]})" for r in failed[:20])
        raise ValueError(f"quality checks failed: {detail}")
