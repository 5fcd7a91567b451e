"""Tables published as one unit."""

import pytest

from tidemark.jobs import loads
from tidemark.plans.listing import GOLD_TABLES, PUBLISH_PHASES
from tidemark.sinks.versions import new_version, open_tables, published_versions, switch_readers, write_tables


def test_readers_switch_to_all_tables_at_once(spark, scratch):
    place = f"{scratch}/place"
    with pytest.raises(FileNotFoundError):
        open_tables(spark, place, ["a"])
    old, new = ({name: spark.range(n) for name in "ab"} for n in (3, 5))
    sizes = lambda: [t.count() for t in open_tables(spark, place, "ab").values()]
    first = new_version(spark, place)
    assert list(write_tables(old, place, first)) == ["a", "b"]
    switch_readers(spark, place, first)
    reader = open_tables(spark, place, "ab")
    next(write_tables(new, place, new_version(spark, place)))  # stopped between two tables
    assert sizes() == [3, 3]
    again = new_version(spark, place)
    for _ in write_tables(new, place, again):
        assert sizes() == [3, 3]
    switch_readers(spark, place, again)
    assert sizes() == [5, 5] and [t.count() for t in reader.values()] == [3, 3]
    assert published_versions(spark, place) == [first, again]


def test_star(spark, odd):
    got = {}
    for r in loads.gold_atomic_publish(spark, odd).collect():
        got.setdefault(r.publish, {})[r.table_name] = r.row_count
    whole = {r.table_name: r.row_count for r in loads.silver_to_gold(spark, odd).collect()}
    assert set(whole) == set(GOLD_TABLES) == {t for phase in PUBLISH_PHASES for t in phase}
    assert got["repeated"] == whole and got["stopped"] == got["first"] != whole


def test_a_star_without_rows_has_five_tables(spark, odd, scratch):
    silver = loads.L.to_silver(loads.raw_listings(spark, odd).limit(0), None)
    loads.publish_star(spark, silver, f"{scratch}/star")
    assert [t.count() for t in open_tables(spark, f"{scratch}/star", GOLD_TABLES).values()] == [0] * 5
