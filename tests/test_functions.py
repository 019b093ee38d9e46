"""Scalar helpers against golden values."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.text import binary_hex, classic_datetime, fold, quote_name, wall_clock
from fleetlens.plans.traces import fingerprint


def one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], schema).select(col.alias("x")).collect()[0].x


def test_classic_datetime(spark):
    s = "t timestamp_ntz"
    assert one(spark, classic_datetime("t"), dt.datetime(2016, 2, 3, 9, 4), s) == "Feb  3 2016  9:04AM"
    assert one(spark, classic_datetime("t"), dt.datetime(2026, 12, 25, 0, 5), s) == "Dec 25 2026 12:05AM"
    assert one(spark, classic_datetime("t"), dt.datetime(2026, 2, 13, 23, 59), s) == "Feb 13 2026 11:59PM"


def test_hex_quote_fold(spark):
    assert one(spark, binary_hex("b"), bytes([0, 255]), "b binary") == "0x00FF"
    assert one(spark, binary_hex("b"), b"", "b binary") == "0x"
    assert one(spark, binary_hex("b"), None, "b binary") is None
    assert one(spark, quote_name("s"), "a]b", "s string") == "[a]]b]"
    assert one(spark, fold("s"), "  Smith  ", "s string") == "  smith"


def test_wall_clock_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = spark.range(1).select(wall_clock(dt.datetime(2026, 2, 20, 12)).alias("x")).collect()[0].x
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2026, 2, 20, 12)


def test_fingerprint(spark):
    same = ["SELECT * FROM t1 WHERE id = 42 AND name = N'Anørö'",
            "select *  from T1\r\nwhere ID = 7 and NAME = 'it''s'"]
    got = {one(spark, fingerprint(F.col("s")), s, "s string") for s in same}
    assert got == {"select * from t1 where id = ? and name = ?"}
    assert one(spark, fingerprint(F.col("s")), "x IN (1, 2,3) AND y IN ('a','b')", "s string") \
        == "x in (?) and y in (?)"
