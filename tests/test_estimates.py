"""Approximate monitoring queries against exact brute-force answers."""

import math

from tidemark.jobs import quality


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.city: r.approx_listings for r in quality.approx_distinct_listings_by_city(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/listing_raw.parquet").toPandas()
    exact = raw[raw.city.notna()].groupby("city").listing_id.nunique()
    assert set(got) == set(exact.index)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n


def test_approx_quartiles_within_rank_tolerance(spark, odd):
    got = {r.transaction_type: r for r in quality.approx_price_quantiles(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/listing_raw.parquet").toPandas()
    groups = raw.groupby(raw.transaction_type.fillna("\x00null"), dropna=False)
    assert len(got) == len(groups)
    for key, group in groups:
        prices = sorted(p for p in group.price if p is not None and p == p)
        row = got[None if key == "\x00null" else key]
        assert row.price_count == len(prices)
        n = len(prices)
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            if n == 0:
                assert q is None
                continue
            ranks = [i + 1 for i, v in enumerate(prices) if v == q]
            target = math.ceil(p * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
