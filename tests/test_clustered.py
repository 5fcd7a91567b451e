"""The clustered layout: all rows kept, searches right and most files left alone."""

import random

from comparison import normalise
from tidemark.jobs import loads
from tidemark.jobs.silver import silver_rows
from tidemark.sinks.clustered import search, write_clustered


def test_searches_by_either_column(spark, scratch):
    rng = random.Random(2)
    # A third of the rows share one town.
    rows = [("m" if rng.random() < 0.33 else rng.choice("abcdefghijklmnopqrstuvwxyz"), rng.randrange(1000), i) for i in range(6000)]
    rows += [(None, 5, -1), ("c", None, -2), (None, None, -3), (None, None, -3)]
    write_clustered(spark.createDataFrame(rows, "town string, day int, id int"), scratch + "/t", ["town", "day"], rows_per_file=60)
    assert normalise(spark.read.parquet(scratch + "/t/rows").collect()) == normalise(rows)
    for between in ({"town": ("c", "d")}, {"day": (100, 180)}, {"town": ("m", "m"), "day": (100, 180)}, {"town": ("x", "y"), "day": (0, 9)}, {"day": (2000, 3000)}):
        found, files, opened = search(spark, scratch + "/t", between)
        value = lambda r, c: r[("town", "day").index(c)]
        want = [r for r in rows if all(value(r, c) is not None and a <= value(r, c) <= b for c, (a, b) in between.items())]
        assert normalise(found.collect()) == normalise(want)
        assert files >= 90 and opened <= files * 0.3 ** len(between)


def test_no_rows(spark, scratch):
    write_clustered(spark.createDataFrame([], "a int, b string"), scratch + "/t", ["a", "b"])
    assert search(spark, scratch + "/t", {"a": (1, 2)})[0].count() == 0


def test_silver_layout(spark, odd, scratch):
    found = {r["search"]: r for r in loads.silver_search_layout(spark, odd, scratch + "/t").collect()}
    silver = silver_rows(spark, odd)
    assert normalise(spark.read.parquet(scratch + "/t/rows").collect()) == normalise(silver.collect())
    zipcode, day = "zipcode between '75000' and '79999'", "change_date between '2025-01-01' and '2025-03-31'"
    for name, condition in (("zipcode", zipcode), ("change_date", day), ("both", f"{zipcode} and {day}")):
        assert found[name].row_count == silver.where(condition).count()
        assert found[name].files_read < found[name].files / 2
    assert found["both"].files_read <= min(found["zipcode"].files_read, found["change_date"].files_read)
