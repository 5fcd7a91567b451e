"""Property-based checks of the key and label rules against plain Python."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.functions import strip_enum_prefix, technical_key

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list(" \tabcXY.^é_0")), max_size=6),
    st.sampled_from(["ITEM_TYPE.", "ITEM_TYPE.A", "TRANSACTION_TYPE.SELL", "ITEM_TYPE.A.B", " ITEM_TYPE.X", "item_type.x"]),
)


def python_key(parts):
    kept = [p for p in parts if p is not None and p.strip(" ") != ""]
    return hashlib.md5("^".join(kept).encode("utf-8")).hexdigest()


def python_strip(value):
    if value is not None and re.match(r"^(ITEM_TYPE|TRANSACTION_TYPE)\..+", value, re.S):
        return value.rsplit(".", 1)[1]
    return value


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=8))
def test_technical_key_matches_rule(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(technical_key(["a", "b", "c"])).collect()]
    assert got == [python_key(r) for r in rows]


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_enum_strip_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_enum_prefix("v")).collect()]
    assert got == [python_strip(v) for v in values]
