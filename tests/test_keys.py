import datetime as dt

from pyspark.sql import functions as F

from ledgerhouse.functions.keys import hash_key, load_timestamp

# (parts, key): keys of the documented encoding; the values are fixed forever.
KEY_VECTORS = [
    (("840",), 851241680173220145),
    (("-1",), 308806363734939549),
    ((None,), 637755260495936586),
    (("978", "840", "2022-10-02"), 543955929690174999),
    ((None, "a"), 539613000970582889),
    (("a", None), 204523381727304169),
]


def test_key_vectors(spark):
    for parts, expected in KEY_VECTORS:
        cols = [F.lit(p).cast("string") for p in parts]
        got = spark.range(1).select(hash_key(*cols).alias("k")).first().k
        assert got == expected, parts


def test_keys_depend_on_position_and_nulls(spark):
    row = spark.range(1).select(
        hash_key(F.lit(None).cast("string"), F.lit("a")).alias("a"),
        hash_key(F.lit("a"), F.lit(None).cast("string")).alias("b"),
        hash_key(F.lit("a|b")).alias("c"),
        hash_key(F.lit("a"), F.lit("b")).alias("d"),
        hash_key(F.lit(1)).alias("e"),
        hash_key(F.lit("1")).alias("f"),
    ).first()
    assert row.a != row.b
    assert row.c != row.d
    assert row.e == row.f


def test_keys_are_distinct_over_many_values(spark):
    keys = spark.range(200_000).select(hash_key(F.col("id").cast("string")).alias("k"))
    assert keys.distinct().count() == 200_000


def test_load_timestamp_is_wall_clock(spark):
    got = spark.range(1).select(load_timestamp("2022-11-07 00:00:00").alias("t")).first().t
    assert got == dt.datetime(2022, 11, 7)
    got = spark.range(1).select(load_timestamp(dt.datetime(2022, 11, 8, 1, 2, 3)).alias("t")).first().t
    assert got == dt.datetime(2022, 11, 8, 1, 2, 3)
