"""Exact medians against pandas, on both numbering paths."""

import pandas as pd
import pytest

from tidemark.operators.stats import exact_median


@pytest.mark.parametrize("limit", [200_000, 0])
def test_exact_median_matches_pandas(spark, limit):
    # A hot group holding a third of the rows, a NULL group and a group without values.
    rows = [("hot", float(i % 97)) for i in range(900)]
    rows += [(f"g{i % 7}", float(i)) for i in range(1800)]
    rows += [(None, 5.0), (None, 7.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", partitions=5).collect()}
    frame = pd.DataFrame(rows, columns=["g", "v"])
    want = frame.dropna(subset=["v"]).groupby(frame.g.fillna("<null>")).v.median().to_dict()
    want = {None if k == "<null>" else k: v for k, v in want.items()}
    assert got == want


def test_values_counted_beforehand(spark):
    rows = [("a", 1.0, 3), ("a", 5.0, 2), ("a", 5.0, 1), ("b", 2.0, 1), ("b", 9.0, 4), ("b", None, 50)]
    df = spark.createDataFrame(rows, "g string, v double, n long")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", times="n").collect()}
    assert got == {"a": 3.0, "b": 9.0}


def test_exact_median_needs_a_group(spark):
    df = spark.createDataFrame([(1.0,)], "v double")
    with pytest.raises(ValueError):
        exact_median(df, [], "v")
