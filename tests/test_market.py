"""Publishing by changes, and price conflicts between the channels."""

from decimal import Decimal

from comparison import normalise
from tidemark.jobs import feeds, market


def test_changes_lead_to_the_new_state(spark, odd, scratch):
    changes = market.gold_change_set(spark, odd, f"{scratch}/changes")
    before, after, new = (spark.read.parquet(f"{scratch}/changes/{p}") for p in ("state/version=1", "state/version=2", "new"))
    assert changes.count() > 0
    assert normalise(after.collect()) == normalise(new.collect()) != normalise(before.collect())
    assert normalise(market.apply_changes(after, changes, new).collect()) == normalise(new.collect())
    assert market.state_changes(after, new).isEmpty()


def test_price_conflicts(spark):
    rows = [
        (1, "bulk", "2024-01-01", 100), (1, "bulk", "2024-02-01", 90), (1, "bulk", "2024-02-01", 80), (1, "agency", "2023-01-01", 100),
        (2, "bulk", "2024-01-01", 5), (2, "agency", "2024-03-01", 5), (3, "bulk", "2024-01-01", 5), (4, "bulk", "2024-01-01", 0),
        (4, "agency", "2024-01-01", 7), (5, "bulk", "01/02/2024", 1), (5, "agency", "2024-01-01", 7), (None, "bulk", None, None),
    ]
    rows = [(i, c, d, None if p is None else Decimal(p)) for i, c, d, p in rows]
    table = spark.createDataFrame(rows * 2, "listing_id long, channel string, change_date string, price decimal(14,2)")
    found = {r.listing_id: (r.bulk_price, r.agency_price, r.price_gap) for r in feeds.price_conflicts(table).collect()}
    assert found == {1: (80, 100, 0.25), 4: (0, 7, None)}
