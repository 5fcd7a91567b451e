"""The current-state table, merged one day at a time."""

import glob
from datetime import date

from comparison import normalise
from tidemark.plans import upsert

DDL = "listing_id bigint, listing_tech_id string, change_date string, price int, feed_date date"


def day_rows(spark, day, listings):
    return spark.createDataFrame([(i, f"{i}-{day}", f"2024-01-{day:02d}", day, date(2024, 1, day)) for i in listings], DDL)


def test_a_merge_writes_only_the_rows_of_its_day(spark, scratch):
    table = f"{scratch}/state"
    upsert.upsert_day(spark, day_rows(spark, 1, range(1, 101)), table)
    before = set(glob.glob(f"{table}/**/*.parquet", recursive=True))
    upsert.upsert_day(spark, day_rows(spark, 2, [7]), table)
    new = set(glob.glob(f"{table}/**/*.parquet", recursive=True)) - before
    assert spark.read.parquet(*new).count() == 1
    state = {r.listing_id: r for r in upsert.read_state(spark, table).collect()}
    assert len(state) == 100 and state[7].price == 2 and state[8].price == 1
    assert (state[7].first_feed_date, state[7].last_feed_date) == (date(2024, 1, 1), date(2024, 1, 2))


def test_parts_stay_few_and_hold_one_row_per_listing(spark, scratch, monkeypatch):
    table = f"{scratch}/state"
    monkeypatch.setattr(upsert, "FANOUT", 3)
    parts = None
    for day in range(1, 12):
        parts = upsert.upsert_day(spark, day_rows(spark, day, [0, day % 4 + 1]), table, parts)
    assert [(p.first, p.last) for p in parts] == [(1, 9), (10, 10), (11, 11)]
    assert [p[:2] for p in upsert.table_parts(spark, table)] == [p[:2] for p in parts]
    state = normalise(upsert.read_state(spark, table).collect())
    assert {r.listing_id: r.price for r in upsert.read_state(spark, table).collect()} == {0: 11, 1: 8, 2: 9, 3: 10, 4: 11}
    again = upsert.upsert_days(spark, day_rows(spark, 5, [0, 2]), table)
    assert normalise(again.collect()) == state
    assert len(upsert.table_parts(spark, table)) == 1
