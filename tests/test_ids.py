"""Dense ids: the distributed path equals a global row_number and does not depend
on partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.ids import dense_ids, expand_blocks, number_rows


def _keys(spark):
    rows = [(f"k{i % 97:03d}", i % 5 if i % 11 else None) for i in range(3000)]
    return spark.createDataFrame(rows, "a string, b int").distinct()


def test_distributed_ids_equal_global_row_number(spark):
    keys = _keys(spark)
    want = keys.withColumn("want", F.row_number().over(Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())))
    small = dense_ids(keys, ["a", "b"], "id")
    big = dense_ids(keys.repartition(7), ["a", "b"], "id", partitions=5)
    for got in (small, big):
        joined = got.join(want, [got.a.eqNullSafe(want.a), got.b.eqNullSafe(want.b)])
        assert joined.where(F.col("id") != F.col("want")).count() == 0
        assert joined.count() == keys.count()


def test_ids_independent_of_partitioning(spark):
    keys = _keys(spark)
    a = dense_ids(keys.repartition(3), ["a", "b"], "id", partitions=4).collect()
    b = dense_ids(keys.repartition(11, "b"), ["a", "b"], "id", partitions=9).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_weighted_ids_and_expansion(spark):
    df = spark.createDataFrame([("x",)] * 5 + [("y",)] * 2 + [("w",)], "k string")
    for parts in (1, 3):
        rows = number_rows(df, ["k"], "id", partitions=parts).orderBy("id").collect()
        assert [r["id"] for r in rows] == list(range(1, 9))
        assert [r["k"] for r in rows] == ["w"] + ["x"] * 5 + ["y"] * 2


def test_expand_blocks_splits_big_blocks(spark):
    df = spark.createDataFrame([(1, 25), (26, 3)], "first bigint, size bigint")
    ids = [r[0] for r in expand_blocks(df, "first", "size", "id", chunk=4).collect()]
    assert sorted(ids) == list(range(1, 29))


def test_equal_firsts_are_spread(spark):
    df = spark.createDataFrame([(1, 3, i) for i in range(400)], "first bigint, size bigint, k bigint")
    parts = expand_blocks(df, "first", "size", "id").groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 8 and max(r["count"] for r in parts) < 300


def test_per_row_fact_ids_do_not_depend_on_files(spark, odd, scratch):
    """The same rows in one file and in several give the same ids."""
    from tidemark.jobs import gold

    raw = spark.read.parquet(f"{odd}/listing_raw.parquet")
    raw.coalesce(1).write.parquet(f"{scratch}/one/listing_raw.parquet")
    raw.repartition(7).write.parquet(f"{scratch}/many/listing_raw.parquet")
    one, many = (gold.property_fact_per_row(spark, f"{scratch}/{d}").collect() for d in ("one", "many"))
    assert sorted(map(repr, one)) == sorted(map(repr, many))
    assert len({r.id_property for r in one}) == len(one) == raw.where("listing_id > 0").count()
