"""Rule semantics on small tables built here, including odd rows."""

import datetime as dt

import pytest

from tidemark.quality.checks import raw_listing_suite, rule_results
from tidemark.quality.constraints import key_violations, orphan_violations, raise_on_violations, star_violations
from tidemark.quality.rules import Rule, parse_kwargs
from tidemark.quality.suite import raise_on_failure, rule_events, top_values

TS = dt.datetime(2025, 1, 2, 3, 4, 5)


def _one(results, **match):
    rows = [r for r in results.collect() if all(r[k] == v for k, v in match.items())]
    assert len(rows) == 1
    return rows[0]


def test_unique_counts_every_repeated_row(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "v bigint")
    r = _one(rule_results(df, [Rule("expect_column_values_to_be_unique", "v")]))
    assert (r.element_count, r.evaluated_count, r.unexpected_count) == (4, 3, 2)
    assert round(r.unexpected_percent, 2) == 66.67 and r.success is False


def test_regex_is_a_search_and_ignores_nulls(spark):
    df = spark.createDataFrame([("75001",), ("750011",), ("750",), (None,)], "z string")
    r = _one(rule_results(df, [Rule("expect_column_values_to_match_regex", "z", {"regex": r"^\d{5}"})]))
    assert (r.evaluated_count, r.unexpected_count) == (3, 1)


def test_not_null_over_all_rows_and_blank_is_not_null(spark):
    df = spark.createDataFrame([("",), (" ",), (None,)], "s string")
    r = _one(rule_results(df, [Rule("expect_column_values_to_not_be_null", "s")]))
    assert (r.element_count, r.evaluated_count, r.unexpected_count) == (3, 3, 1)


def test_mostly(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 500]], "v int")
    loose = Rule("expect_column_values_to_be_between", "v", {"min_value": 0, "max_value": 10}, mostly=0.8)
    strict = Rule("expect_column_values_to_be_between", "v", {"min_value": 0, "max_value": 10}, mostly=0.81)
    res = rule_results(df, [loose, strict]).orderBy("unexpected_count").collect()
    assert sorted(r.success for r in res) == [False, True]


def test_empty_table_gives_one_event_per_rule(spark):
    df = spark.createDataFrame([], "listing_id bigint, zipcode string, " + ", ".join(
        f"`{c}` string" for c in ["transaction_type", "item_type", "start_date", "change_date", "price", "area",
                                  "site_area", "floor", "room_count", "balcony_count", "terrace_count", "has_garden",
                                  "city", "has_passenger_lift", "is_new_construction", "build_year", "terrace_area",
                                  "has_cellar", "is_furnished"]))
    rules = raw_listing_suite()
    events = rule_events(df, rules, "listing_raw", checked_at=TS).collect()
    assert len(events) == len(rules) == 23
    assert all(e.success for e in events)
    assert all(e.unexpected_percent is None for e in events if e.expectation_type != "expect_column_values_to_not_be_null")
    assert all(e.element_count == 0 for e in events)


def test_events_samples_and_overall(spark):
    df = spark.createDataFrame([("1",), ("1",), ("2",), ("3",), ("3",), ("3",), (None,)], "v string")
    rules = [Rule("expect_column_values_to_be_unique", "v", check="dup"), Rule("expect_column_values_to_not_be_null", "v", check="nn")]
    events = {e.check_name: e for e in rule_events(df, rules, "t", run_ids={"dup": "r1"}, checked_at=TS).collect()}
    dup = events["dup"]
    assert dup.partial_unexpected_list == ["3", "1"]
    assert [(c.value, c["count"]) for c in dup.partial_unexpected_counts] == [("3", 3), ("1", 2)]
    assert dup.run_id == "r1" and dup.checked_at == TS and dup.success_overall is False
    assert events["nn"].partial_unexpected_list == [] and events["nn"].success is False


def test_samples_are_bounded_and_ordered(spark):
    rows = [(f"v{i:03d}",) for i in range(60) for _ in range(1 + i % 4)]
    df = spark.createDataFrame(rows, "v string")
    rule = Rule("expect_column_values_to_match_regex", "v", {"regex": "^x"})
    event = rule_events(df, [rule], "t", checked_at=TS).first()
    assert len(event.partial_unexpected_list) == 20
    counts = [(c["count"], c.value) for c in event.partial_unexpected_counts]
    assert counts == sorted(counts, key=lambda x: (-x[0], x[1]))


def test_top_values_spread_over_salt_buckets(spark):
    counts = spark.createDataFrame([("g", f"v{i}", i % 7) for i in range(500)], "g string, v string, n bigint")
    top = top_values(counts, "g", "v", "n", k=5, salt=16).orderBy("rank").collect()
    brute = sorted(((i % 7, f"v{i}") for i in range(500)), key=lambda x: (-x[0], x[1]))[:5]
    assert [(r.n, r.v) for r in top] == brute


def test_unknown_rule_raises_and_kwargs(spark):
    df = spark.createDataFrame([(1,)], "v int")
    with pytest.raises(ValueError, match="unknown rule"):
        rule_results(df, [Rule("expect_something_else", "v")])
    assert parse_kwargs(None) == {} and parse_kwargs(" ") == {} and parse_kwargs('{"a": 1}') == {"a": 1}
    with pytest.raises(ValueError):
        parse_kwargs("[1]")


def test_raise_on_failure(spark):
    df = spark.createDataFrame([(None,)], "v int")
    events = rule_events(df, [Rule("expect_column_values_to_not_be_null", "v")], "t")
    with pytest.raises(ValueError, match="quality checks failed"):
        raise_on_failure(events)


def test_table_and_schema_rules(spark):
    df = spark.createDataFrame([(1, "a")], "a int, b string")
    rules = [
        Rule("expect_table_row_count_to_be_between", None, {"min_value": 2}),
        Rule("expect_table_column_count_to_equal", None, {"value": 2}),
        Rule("expect_table_columns_to_match_ordered_list", None, {"column_list": ["b", "a"]}),
        Rule("expect_column_to_exist", "c"),
        Rule("expect_column_values_to_be_in_type_list", "a", {"type_list": ["int"]}),
    ]
    got = [r.success for r in rule_results(df, rules).orderBy("expectation_type").collect()]
    assert sorted(got) == [False, False, False, True, True]


def test_custom_predicate_null_is_not_evaluated(spark):
    df = spark.createDataFrame([("RENT", 30000), ("RENT", None), ("SELL", 5)], "t string, p int")
    r = _one(rule_results(df, [Rule("rent_cap", None, predicate="t <> 'RENT' OR p < 20000")]))
    assert (r.element_count, r.evaluated_count, r.unexpected_count) == (3, 2, 1)


def test_format_and_json_rules(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), (" ",), ("05/01/2024",), ('{"a": 1}',), (None,)], "v string")
    date = Rule("expect_column_values_to_match_strftime_format", "v", {"strftime_format": "%Y-%m-%d"})
    obj = Rule("expect_column_values_to_be_json_object", "v")
    res = {r.expectation_type: r for r in rule_results(df, [date, obj]).collect()}
    assert res[date.expectation_type].unexpected_count == 4
    assert res[obj.expectation_type].unexpected_count == 4


def test_constraints(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    child = spark.createDataFrame([(1,), (3,), (None,)], "pid int")
    assert key_violations(parent, ["id"]).first()[0] == 3
    assert orphan_violations(child, {"pid": "id"}, parent).first()[0] == 2


def test_star_violations_block_publish(spark):
    tt = spark.createDataFrame([(1, "A"), (1, "B")], "id_transaction_type int, libelle_transaction_type string")
    it = spark.createDataFrame([(1, "H")], "id_item_type int, libelle_item_ty string")
    ist = spark.createDataFrame([(1, "S", 1), (2, "S", 1)], "id_item_sub_type int, libelle_item_sub_type string, id_item_type int")
    prop = spark.createDataFrame([(1, 1, 1, 9)], "id_property bigint, id_transaction_type int, id_item_type int, id_item_sub_type int")
    hist = spark.createDataFrame([(1, 1, None, None), (2, 5, None, None)],
                                 "id_historique_price bigint, id_property bigint, change_date date, change_price decimal(14,2)")
    v = {r[0]: r[1] for r in star_violations({"transaction_type": tt, "item_type": it, "item_sub_type": ist,
                                               "property": prop, "historique_price": hist}).collect()}
    assert v["pk_transaction_type"] == 2 and v["uq_item_sub_type"] == 2 and v["fk_property_item_sub_type"] == 1
    assert v["fk_historique_price_property"] == 1 and v["nn_historique_price"] == 2 and v["pk_property"] == 0
    with pytest.raises(ValueError):
        raise_on_violations(star_violations({"transaction_type": tt, "item_type": it, "item_sub_type": ist,
                                             "property": prop, "historique_price": hist}))


def test_aggregate_rules(spark):
    rows = [(i, "a" if i % 3 else "b", i % 4, float(i)) for i in range(1, 101)] + [(None, None, None, None)]
    df = spark.createDataFrame(rows, "v int, s string, g int, d double")
    rules = [
        Rule("expect_column_min_to_be_between", "v", {"min_value": 1}),
        Rule("expect_column_max_to_be_between", "v", {"max_value": 99}),
        Rule("expect_column_mean_to_be_between", "v", {"min_value": 50, "max_value": 51}),
        Rule("expect_column_sum_to_be_between", "v", {"min_value": 5050, "max_value": 5050}),
        Rule("expect_column_stdev_to_be_between", "d", {"max_value": 30}),
        Rule("expect_column_unique_value_count_to_be_between", "s", {"min_value": 2, "max_value": 2}),
        Rule("expect_column_proportion_of_unique_values_to_be_between", "v", {"min_value": 1.0}),
        Rule("expect_column_distinct_values_to_be_in_set", "s", {"value_set": ["a"]}),
        Rule("expect_column_distinct_values_to_contain_set", "s", {"value_set": ["a"]}),
        Rule("expect_column_distinct_values_to_equal_set", "s", {"value_set": ["a", "b"]}),
        Rule("expect_column_median_to_be_between", "v", {"min_value": 50.5, "max_value": 50.5}),
        Rule("expect_column_quantile_values_to_be_between", "v",
             {"quantile_ranges": {"quantiles": [0.25, 0.75], "value_ranges": [[25, 25], [75, 75]]}}),
        Rule("expect_column_values_to_be_increasing", "v", {"order_by": ["d"]}),
        Rule("expect_column_values_to_be_decreasing", "v", {"order_by": ["d"], "partition_by": ["g"]}),
        Rule("expect_column_kl_divergence_to_be_less_than", "s", {"weights": {"a": 0.67, "b": 0.33}, "threshold": 0.01}),
    ]
    got = {r.expectation_type + (r.column_name or ""): (r.success, r.observed_value) for r in rule_results(df, rules).collect()}
    assert got["expect_column_min_to_be_betweenv"][0] is True
    assert got["expect_column_max_to_be_betweenv"] == (False, "100")
    assert got["expect_column_mean_to_be_betweenv"][0] is True
    assert got["expect_column_sum_to_be_betweenv"][0] is True
    assert got["expect_column_stdev_to_be_betweend"][0] is True
    assert got["expect_column_unique_value_count_to_be_betweens"][0] is True
    assert got["expect_column_proportion_of_unique_values_to_be_betweenv"][0] is True
    assert got["expect_column_distinct_values_to_be_in_sets"][0] is False
    assert got["expect_column_distinct_values_to_contain_sets"][0] is True
    assert got["expect_column_distinct_values_to_equal_sets"][0] is True
    assert got["expect_column_median_to_be_betweenv"] == (True, "50.5")
    assert got["expect_column_quantile_values_to_be_betweenv"][0] is True
    assert got["expect_column_values_to_be_increasingv"] == (True, "0")
    assert got["expect_column_values_to_be_decreasingv"][0] is False
    assert got["expect_column_kl_divergence_to_be_less_thans"][0] is True


def test_silver_catalogue_suite_agrees_with_silver_checks(spark, odd):
    from tidemark.jobs import quality as Q

    catalogue = {(r.expectation_type, r.column_name): (r.unexpected_count, r.success)
                 for r in Q.silver_rule_suite_from_catalogue(spark, odd).collect()}
    checks = {(r.expectation_type, r.column_name): (r.unexpected_count, r.success)
              for r in Q.silver_check_events(spark, odd).collect()}
    assert catalogue == checks


def _brute_force_events(raw):
    import re as _re

    from tidemark.quality.checks import REQUIRED_COLUMNS

    n = len(raw)
    out = {}
    for c in REQUIRED_COLUMNS:
        u = int(raw[c].isna().sum())
        out[("expect_column_values_to_not_be_null", c)] = (u, 100.0 * u / n if n else None, u == 0, [])
    ids = raw.listing_id.dropna().astype("int64").astype(str)
    counts = ids.value_counts()
    rep = counts[counts > 1]
    u = int(rep.sum())
    samples = sorted(rep.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    out[("expect_column_values_to_be_unique", "listing_id")] = (u, 100.0 * u / len(ids) if len(ids) else None, u == 0, samples)
    z = raw.zipcode.dropna()
    bad = z[[not _re.match(r"[0-9]{5}", v) for v in z]]
    bc = bad.value_counts()
    samples = sorted(bc.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    u = int(bc.sum())
    out[("expect_column_values_to_match_regex", "zipcode")] = (u, 100.0 * u / len(z) if len(z) else None, u == 0, samples)
    return out


def test_raw_check_events_match_brute_force(spark, odd, scratch):
    from tidemark.jobs import quality as Q

    raw = spark.read.parquet(f"{odd}/listing_raw.parquet").toPandas()
    want = _brute_force_events(raw)
    events = Q.raw_check_events(spark, odd, events_root=scratch).collect()
    assert len(events) == len(want) == 23
    overall = {}
    for e in events:
        u, pct, ok, samples = want[(e.expectation_type, e.column_name)]
        assert e.unexpected_count == u and e.success == ok and e.element_count == len(raw)
        assert (e.unexpected_percent is None) == (pct is None) and (pct is None or abs(e.unexpected_percent - pct) < 1e-9)
        assert [(c.value, c["count"]) for c in e.partial_unexpected_counts] == [(v, int(k)) for v, k in samples]
        assert e.partial_unexpected_list == [v for v, _ in samples]
        overall.setdefault(e.run_id, set()).add(e.success_overall)
    assert len(overall) == 3 and all(len(v) == 1 for v in overall.values())


def _catalogue_brute_force(raw, rule, column, kwargs, mostly):
    import math
    import re as _re
    from datetime import date

    n = len(raw)
    if rule == "expect_table_row_count_to_be_between":
        lo, hi = kwargs.get("min_value"), kwargs.get("max_value")
        return None, (lo is None or n >= lo) and (hi is None or n <= hi)
    values = raw[column]
    present = values.dropna()
    if rule == "expect_column_values_to_not_be_null":
        evaluated, bad = n, int(values.isna().sum())
    else:
        evaluated = len(present)
        if rule == "expect_column_values_to_be_unique":
            counts = present.astype(str).value_counts()
            bad = int(counts[counts > 1].sum())
        elif rule == "expect_column_values_to_match_regex":
            pattern = kwargs["regex"].replace("\\d", "[0-9]")
            bad = sum(1 for v in present if not _re.search(pattern, v))
        elif rule == "expect_column_values_to_be_between":
            bad = sum(1 for v in present if float(v) < kwargs["min_value"] or float(v) > kwargs["max_value"])
        elif rule == "expect_column_values_to_be_in_set":
            bad = sum(1 for v in present if v not in kwargs["value_set"])
        elif rule == "expect_column_values_to_match_strftime_format":
            def ok(v):
                if not _re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                    return False
                try:
                    date.fromisoformat(v)
                    return True
                except ValueError:
                    return False
            bad = sum(1 for v in present if not ok(v))
        elif rule == "expect_column_value_lengths_to_be_between":
            bad = sum(1 for v in present if not kwargs["min_value"] <= len(v) <= kwargs["max_value"])
        else:
            raise AssertionError(rule)
    share = 1.0 if mostly is None or (isinstance(mostly, float) and math.isnan(mostly)) else mostly
    success = evaluated == 0 or (evaluated - bad) >= share * evaluated
    return bad, success


def test_catalogue_suite_matches_brute_force(spark, sf001):
    import json

    from tidemark.jobs import quality as Q

    raw = spark.read.parquet(f"{sf001}/listing_raw.parquet").toPandas()
    rules = spark.read.parquet(f"{sf001}/check_rule.parquet").where("dataset = 'listing_raw'").toPandas()
    events = {e.rule_id: e for e in Q.rule_suite_from_catalogue(spark, sf001).collect()}
    assert set(events) == set(rules.rule_id)
    by_check = {}
    for r in rules.itertuples():
        kwargs = json.loads(r.rule_kwargs) if r.rule_kwargs else {}
        bad, success = _catalogue_brute_force(raw, r.rule, r.column_name, kwargs, r.mostly)
        e = events[r.rule_id]
        assert (e.unexpected_count, e.success) == (bad, success), r.rule_id
        by_check.setdefault(r.check_name, []).append(success)
    for e in events.values():
        assert e.success_overall == all(by_check[e.check_name])


def test_unlisted_values_fail_set_and_distribution_rules(spark):
    df = spark.createDataFrame([("a",)] * 60 + [("b",)] * 40 + [(f"x{i}",) for i in range(3)] + [(None,)], "s string")
    weights = {"a": 0.6, "b": 0.4}
    rules = [
        Rule("expect_column_distinct_values_to_be_in_set", "s", {"value_set": ["a", "b", "c"]}),
        Rule("expect_column_distinct_values_to_equal_set", "s", {"value_set": ["a", "b"]}),
        Rule("expect_column_kl_divergence_to_be_less_than", "s", {"weights": weights, "threshold": 0.1}),
        Rule("expect_column_chisquare_to_be_less_than", "s", {"weights": weights, "threshold": 10}),
    ]
    got = [(r.success, r.observed_value) for r in rule_results(df, rules).orderBy("expectation_type").collect()]
    assert got == [(False, None), (False, '["a","b","x0"]'), (False, '["a","b","x0"]'), (False, None)]
    listed = rule_results(df.where("s is null or s in ('a', 'b')"), rules).collect()
    assert all(r.success for r in listed)


def test_events_read_the_table_twice(spark, sf0001):
    """Once for all counts, once for repeated and offending values together."""
    from tidemark.quality.checks import raw_listing_suite
    from tidemark.quality.suite import rule_events

    events = rule_events(spark.read.parquet(f"{sf0001}/listing_raw.parquet"), raw_listing_suite(), "listing_raw")
    events.collect()
    plan = events._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 2
