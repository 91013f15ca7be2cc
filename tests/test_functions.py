import math

from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.parse import parse_double, parse_int, parse_long, strip_control


def test_bitmap_offsets_match_the_documented_values(spark):
    df = spark.createDataFrame([(1,), (12,), (543462,), (-7,), (9223372036854775807,)], "u bigint")
    got = [r[0] for r in df.select(bitmap_offset(F.col("u"))).collect()]
    assert got == [49, 3039, 398203944, 2800, 206843804]


def test_bitmap_offset_with_64_bits_collides_users_10_and_23(spark):
    df = spark.createDataFrame([(10,), (23,)], "u bigint")
    got = [r[0] for r in df.select(bitmap_offset(F.col("u"), 64)).collect()]
    assert got == [29, 29]


def test_strip_removes_tabs_and_spaces_only_at_the_edges(spark):
    df = spark.createDataFrame([(" \t a b\t ",), (" x",)], "s string")
    assert [r[0] for r in df.select(strip_control(F.col("s"))).collect()] == ["a b", " x"]


def test_strict_number_parsing(spark):
    rows = [("+5",), ("-12",), ("5 ",), ("9O",), ("99999999999999999999",), ("",)]
    df = spark.createDataFrame(rows, "s string")
    assert [r[0] for r in df.select(parse_long(F.col("s"))).collect()] == [5, -12, None, None, None, None]
    assert [r[0] for r in df.select(parse_int(F.col("s"))).collect()] == [5, -12, None, None, None, None]
    d = spark.createDataFrame([("32",), ("NaN",), ("-Infinity",), ("1e-4",), ("n/a",), ("0x10",), ("1.5d",)], "s string")
    got = [r[0] for r in d.select(parse_double(F.col("s"))).collect()]
    assert got[0] == 32.0 and math.isnan(got[1]) and got[2] == -math.inf and got[3] == 1e-4
    assert got[4:] == [None, None, None]
