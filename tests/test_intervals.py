"""Overlapping periods against all pairs."""

import datetime as dt
import random
from statistics import median

import pytest

from comparison import assert_same
from tidemark.jobs import offers
from tidemark.operators.intervals import overlap_medians

SCHEMA = "id int, kind string, rooms int, first date, last date, value double"


def test_medians_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    rows = []
    for i in range(1500):
        start = rng.randrange(60)
        # One group holds most rows and fills several blocks; values repeat.
        kind, rooms = ("a", 1) if rng.random() < 0.7 else (rng.choice(["b", None, "c"]), rng.choice([None, 2]))
        rows.append((i, kind, rooms, day(start), day(start + rng.choice([0, 1, 5, 30])), float(rng.randrange(200))))
    rows.append((5000, "alone", 1, day(0), day(9), 1.0))
    got = overlap_medians(spark.createDataFrame(rows, SCHEMA).repartition(5), ["kind", "rooms"], "first", "last", "value", 200).collect()
    assert len(got) == len(rows)
    by_id = {r.id: (r.others, r.others_median) for r in got}
    for i, kind, rooms, a, b, _ in rows:
        near = [v for j, k, r, c, d, v in rows if j != i and (k, r) == (kind, rooms) and a <= d and c <= b]
        assert by_id[i] == (len(near), median(near) if near else None)


def test_no_rows(spark):
    assert overlap_medians(spark.createDataFrame([], SCHEMA), ["kind"], "first", "last", "value").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_comparable_offers(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(offers.comparable_offers(spark, root), offers.COMPARABLE_OFFERS_SQL, root)
