"""JDBC read and publish logic, with Spark's JDBC calls replaced by recorders
(no database is used): range bounds, reload order and column selection."""

from pyspark.sql import DataFrameReader, DataFrameWriter

from tidemark.sinks import jdbc as sink
from tidemark.sources import jdbc as source

URL = "jdbc:example://gold"  # made-up address for the test; nothing connects to it


def test_partitioned_read_passes_ranges(spark, monkeypatch):
    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None, **kw):
        calls.append((url, table, column, lowerBound, upperBound, numPartitions, dict(properties or {})))
        return spark.createDataFrame([(1,)], "id_property bigint")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = source.read_partitioned(spark, URL, "property", "id_property", 8, {"user": "u"}, lower=1, upper=1000)
    assert df.count() == 1
    assert calls == [(URL, "property", "id_property", 1, 1000, 8, {"user": "u", "fetchsize": "10000"})]


def test_partitioned_read_asks_bounds_when_missing(spark, monkeypatch):
    monkeypatch.setattr(source, "column_bounds", lambda *a, **k: (5, 5))
    seen = {}

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None, **kw):
        seen.update(lower=lowerBound, upper=upperBound)
        return spark.createDataFrame([], "id_property bigint")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    source.read_partitioned(spark, URL, "property", "id_property", 4)
    assert seen == {"lower": 5, "upper": 6}


def test_reload_empties_children_first_and_loads_parents_first(spark, monkeypatch):
    events = []
    monkeypatch.setattr(sink, "truncate_table", lambda s, url, table, props: events.append(("truncate", table)))

    def fake_write(self, url, table, mode=None, properties=None):
        events.append(("append", table))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_write)
    tables = {
        "item_type": spark.createDataFrame([(1, "H")], "id_item_type int, libelle_item_ty string"),
        "property": spark.createDataFrame([(1, 1, "x")], "id_property bigint, id_item_type int, junk string"),
    }
    sink.reload_tables(tables, ["item_type", "property"], URL, {"user": "u"}, columns={"property": ["id_property", "id_item_type"]})
    assert events == [("truncate", "property"), ("truncate", "item_type"), ("append", "item_type"), ("append", "property")]
