"""Column functions and row-level cleansing on small hand-made rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import iso_date, plain_decimal, strip_enum_prefix, technical_key, truncate_to_int
from tidemark.operators.cleansing import (
    add_audit_columns,
    add_technical_keys,
    clean_labels,
    conform_types,
    fill_nulls,
    keep_valid_ids,
    preprocess,
    select_and_filter,
)


def test_technical_key_known_values(spark):
    df = spark.createDataFrame(
        [("X", "Y"), (None, "Y"), ("Y", None), (" ", "Y"), (None, None), ("\t", "Y"), (" X", "Y")], "a string, b string"
    )
    keys = [r[0] for r in df.select(technical_key(["a", "b"])).collect()]
    assert keys[0] == "88bbaa44993de7a23b87d66b9c3e3cad"
    assert keys[1] == keys[2] == keys[3] == "57cec4137b614c87cb4e24a3d003a3e0"
    assert keys[4] == "d41d8cd98f00b204e9800998ecf8427e"
    assert keys[5] not in (keys[1], keys[0])
    assert keys[6] != keys[0]


def test_technical_key_renders_numbers_plainly(spark):
    df = spark.createDataFrame([(-5, Decimal("200.00"))], "i bigint, p decimal(14,2)")
    got = df.select(technical_key(["i", "p"], [f.dataType for f in df.schema.fields])).first()[0]
    want = df.select(F.md5(F.lit("-5^200.00"))).first()[0]
    assert got == want


def test_null_placeholder_keeps_positions(spark):
    df = spark.createDataFrame([(None, "Y"), ("Y", None)], "a string, b string")
    keys = [r[0] for r in df.select(technical_key(["a", "b"], null_placeholder="\\N")).collect()]
    assert keys[0] != keys[1]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("TRANSACTION_TYPE.SELL", "SELL"),
        ("ITEM_TYPE.A.B", "B"),
        ("ITEM_TYPE.SUB.LOFT", "LOFT"),
        ("ITEM_TYPE.", "ITEM_TYPE."),
        ("OTHER.X", "OTHER.X"),
        ("unknown", "unknown"),
        (" TRANSACTION_TYPE.SELL", " TRANSACTION_TYPE.SELL"),
        ("transaction_type.rent", "transaction_type.rent"),
        (None, None),
    ],
)
def test_strip_enum_prefix(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(strip_enum_prefix("v")).first()[0] == expected


def test_clean_labels_accepts_name_or_list_and_rejects_unknown(spark):
    df = spark.createDataFrame([("ITEM_TYPE.HOUSE", "TRANSACTION_TYPE.RENT")], "a string, b string")
    assert clean_labels(df, "a").first() == ("HOUSE", "TRANSACTION_TYPE.RENT")
    assert clean_labels(df, ["a", "b"]).first() == ("HOUSE", "RENT")
    with pytest.raises(ValueError):
        clean_labels(df, ["nope"])


def test_valid_ids(spark):
    df = spark.createDataFrame([(None,), (-1,), (0,), (7,)], "listing_id bigint")
    assert [r[0] for r in keep_valid_ids(df).collect()] == [7]


def test_fill_nulls(spark):
    df = spark.createDataFrame([(None, None, None), (2, "x", float("nan"))], "i bigint, s string, d double")
    out = fill_nulls(df, {"i": -1, "s": "unknown", "d": 0.0}).collect()
    assert out[0] == (-1, "unknown", 0.0)
    assert out[1] == (2, "x", 0.0)
    assert fill_nulls(df, {}) is df
    with pytest.raises(ValueError):
        fill_nulls(df, {"missing": 1})


def test_conformance_values(spark):
    df = spark.createDataFrame(
        [("n/a", "unknown", Decimal("2.9")), (" 64 ", "2024-02-29", Decimal("-2.9")), ("64,5", "2024-02-30", None),
         ("64 m²", "05/01/2024", None), ("64.5", "2024-01-05T00:00:00", None)],
        "area string, d string, f decimal(10,0)",
    )
    rows = df.select(plain_decimal("area"), iso_date("d"), truncate_to_int(F.col("f"))).collect()
    assert rows[0][0] is None and rows[0][1] is None
    assert rows[1][0] == Decimal("64.00") and str(rows[1][1]) == "2024-02-29"
    assert rows[2][0] is None and rows[2][1] is None
    assert rows[3][0] is None and rows[3][1] is None
    assert rows[4][0] == Decimal("64.50") and rows[4][1] is None
    f = spark.createDataFrame([(Decimal("2.9"),), (Decimal("-2.9"),)], "f decimal(10,1)")
    assert [r[0] for r in f.select(truncate_to_int("f")).collect()] == [2, -2]


def test_conformance_strict_raises(spark):
    df = spark.createDataFrame([("n/a", "2024-01-01", None, None, None, None, None)],
                               "area string, start_date string, change_date string, price decimal(14,2), "
                               "site_area decimal(12,2), floor decimal(10,0), terrace_area decimal(10,2)")
    assert conform_types(df).first()["area"] is None
    with pytest.raises(Exception, match="cannot convert area"):
        conform_types(df, strict=True).collect()


def test_audit_columns_see_earlier_ones(spark):
    df = spark.createDataFrame([(1,)], "a bigint")
    out = add_audit_columns(df, {"ts": "TIMESTAMP'2024-05-06 23:30:00'", "day": "date_format(ts, 'yyyy-MM-dd')", "skip": None})
    row = out.first()
    assert row["day"] == "2024-05-06" and "skip" not in out.columns


def test_keys_first_and_preprocess(spark):
    df = spark.createDataFrame([("1", "2")], "a string, b string")
    out = add_technical_keys(df, {"k1": ["a"], "k2": ["a", "b"]})
    assert out.columns == ["k1", "k2", "a", "b"]
    assert add_technical_keys(df, {}) is df
    pre = preprocess(df, {"k": ["a", "b"]}, "a = '1'", {"ts": "current_timestamp()"})
    assert pre.columns[0] == "k" and pre.count() == 1


def test_select_and_filter(spark):
    df = spark.createDataFrame([("Alice", 30, "Paris"), ("Bob", 40, "Lyon")], "name string, age int, city string")
    inc = select_and_filter(df, {"type": "include", "list": ["name", "upper(city) AS c"]}, "age > 35")
    assert inc.collect() == [("Bob", "LYON")]
    exc = select_and_filter(df, {"type": "exclude", "list": "age"})
    assert exc.columns == ["name", "city"]
    assert select_and_filter(df, {"type": "exclude", "list": ["age", "city"]}).columns == ["name"]
    assert select_and_filter(df, None, "city = 'Paris'").count() == 1
    assert select_and_filter(df, None, "age > NULL").count() == 0
    with pytest.raises(ValueError):
        select_and_filter(df, {"type": "other", "list": []})
