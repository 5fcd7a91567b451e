"""The latest state at a time, against a plain search."""

import random
from decimal import Decimal

from tidemark.jobs.feeds import agency_prices_as_of, csv_feed_ingest
from tidemark.jobs.history import price_validity_intervals
from tidemark.operators.history import as_of


def test_latest_state(spark):
    rng = random.Random(3)
    # One listing holds most rows.
    entity = lambda: 7 if rng.random() < 0.6 else rng.randrange(30)
    states = {(entity(), rng.randrange(200)): rng.randrange(1000) for _ in range(900)}
    states[5, 50] = None
    rows = [(entity(), rng.randrange(-5, 220), rng.randrange(3)) for _ in range(3000)] + [(None, 5, 1), (7, None, 1), (99, 5, 1)]
    got = as_of(spark.createDataFrame(rows, "id int, day int, n int").repartition(7),
                spark.createDataFrame([(*k, v) for k, v in states.items()], "id int, day int, value int"), "id", "day", "day", ["value"])
    want = []
    for i, day, n in rows:
        earlier = [d for j, d in states if j == i and day is not None and d <= day]
        want.append((i, day, n, states[i, max(earlier)] if earlier else None))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_agency_prices(spark, odd):
    intervals = [tuple(r) for r in price_validity_intervals(spark, odd).select("listing_id", "valid_from", "valid_to", "price").collect()]
    by_id = {}
    for i, *rest in intervals:
        by_id.setdefault(i, []).append(rest)
    got = agency_prices_as_of(spark, odd).collect()
    asked = csv_feed_ingest(spark, odd).where(
        "listing_id > 0 and price is not null and length(change_date) = 10 and try_to_date(change_date, 'yyyy-MM-dd') is not null")
    assert len(got) == asked.select("listing_id", "change_date", "price").distinct().count() > 0
    for r in got:
        valid = [(p, a) for a, b, p in by_id.get(r.listing_id, []) if a <= r.change_date and (b is None or r.change_date < b)]
        assert (r.bulk_price, r.bulk_valid_from) == (valid[0] if valid else (None, None))
        assert (r.price_gap is None) == (r.bulk_price in (None, Decimal(0)))
