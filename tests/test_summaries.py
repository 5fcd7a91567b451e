"""Answers from stored summaries against the whole data."""

from bisect import bisect_left, bisect_right
from math import ceil

import pytest

from comparison import assert_same, duck_rows, normalise
from tidemark.jobs import summaries


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_keys_seen_before(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(summaries.keys_seen_before(spark, root), summaries.KEYS_SEEN_BEFORE_SQL, root)


def test_days_may_come_twice_and_late(spark, scratch):
    day = lambda d, keys: spark.createDataFrame([(d, k) for k in keys], "d string, listing_tech_id string").selectExpr(
        "cast(d as date) as feed_date", "listing_tech_id")
    check = lambda d, keys: tuple(summaries.check_days(spark, day(d, keys), f"{scratch}/index").first())[1:]
    assert check("2025-01-01", "aab") == (3, 2, 0, 0)
    assert check("2025-01-03", "abbcd") == (5, 4, 2, 3)
    assert check("2025-01-03", "abbcd") == (5, 4, 2, 3)
    assert check("2025-01-02", "ce") == (2, 2, 0, 0)  # late
    assert check("2025-01-03", "abbcd") == (5, 4, 3, 4)
    kept = normalise(spark.read.parquet(f"{scratch}/index").selectExpr("listing_tech_id", "string(first_day)").collect())
    assert kept == [("a", "2025-01-01"), ("b", "2025-01-01"), ("c", "2025-01-02"), ("d", "2025-01-03"), ("e", "2025-01-02")]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_sale_figures(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r.period: r for r in summaries.sale_figures_any_period(spark, root).collect()}
    want = duck_rows(summaries.SALE_PRICES_BY_PERIOD_SQL, root)
    assert set(got) == {r[0] for r in want} and want
    for period, n, listings, prices in want:
        r = got[period]
        assert r.observations == n and abs(r.approx_listings - listings) <= 0.05 * listings
        low, high = bisect_left(prices, r.approx_median_price) + 1, bisect_right(prices, r.approx_median_price)
        assert low <= high, "not one of the prices"
        assert low - 0.02 * n - 1 <= ceil(n / 2) <= high + 0.02 * n + 1
