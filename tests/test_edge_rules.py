"""Hand-written cases for rules that ordinary data seldom touches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.text import like_ci
from fleetlens.operators.graph import walk_from
from fleetlens.operators.layout import layout_rebuild
from fleetlens.operators.profile import approx_column_stats
from fleetlens.operators.tables import append_new
from fleetlens.plans.backups import restore_chain
from fleetlens.plans.traces import fingerprint


def test_fingerprint_replaces_every_literal(spark):
    cases = {
        "select * from t where flag = 'N' and name = N'O''Brien'": "select * from t where flag = ? and name = ?",
        "set x = .5, y = 1e5, z = 0x1F, w = -2.75": "set x = ?, y = ?, z = ?, w = -?",
        "select col1 from t2 where a in (1, 2, 3)": "select col1 from t2 where a in (?)",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.f for r in df.select("t", fingerprint("t").alias("f")).collect()} == cases


def test_fingerprint_tells_names_from_numbers(spark):
    cases = {"é5 = 5.": "é5 = ?", "x > $5": "x > ?", "x > $.5 + a$5": "x > ? + a$5", "e\u03015, t1.c2": "e\u03015, t1.c2"}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.f for r in df.select("t", fingerprint("t").alias("f")).collect()} == cases


def test_backslash_in_a_pattern_stands_for_itself(spark):
    df = spark.createDataFrame([("D:\\Data\\a.mdf",), ("D:data",)], "p string")
    assert [r.p for r in df.where(like_ci("p", "d:\\data%")).collect()] == ["D:\\Data\\a.mdf"]


def test_sketches_count_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "c string")
    assert approx_column_stats(df, "t").first()["approx_distinct"] == 3


def test_append_matches_null_keys_and_reads_only_the_days_it_needs(spark, scratch):
    rows = spark.createDataFrame([(1, None), (2, dt.date(2026, 2, 1))], "k long, day date")
    for _ in range(2):
        append_new(rows, f"{scratch}/t", ["k"], ["day"])
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_a_walk_in_a_circle_is_an_error(spark):
    edges = spark.createDataFrame([("s", 1, 2), ("s", 2, 1)], "g string, a long, b long")
    with pytest.raises(ValueError, match="cycle"):
        walk_from(edges.select("g", "a").limit(1), edges, ["g"], "a", "b")


def test_restore_chain_ends_on_an_empty_log_backup(spark, sf_dir):
    history = spark.read.parquet(f"{sf_dir}/backup_history.parquet")
    at = dt.datetime(2026, 2, 1)
    base = history.limit(1).withColumns({"is_copy_only": F.lit(0), "physical_device_name": F.lit("x"), "database_backup_lsn": F.lit(10).cast("decimal(25,0)"),
                                         "checkpoint_lsn": F.lit(10).cast("decimal(25,0)")})

    def backup(n, kind, first, last):
        return base.withColumns({"backup_set_id": F.lit(n).cast("long"), "type": F.lit(kind),
                                 "first_lsn": F.lit(first).cast("decimal(25,0)"), "last_lsn": F.lit(last).cast("decimal(25,0)"),
                                 "backup_finish_date": F.lit(str(at + dt.timedelta(hours=n))).cast("timestamp_ntz")})

    made = backup(1, "D", 10, 20).unionByName(backup(2, "L", 10, 30)).unionByName(backup(3, "L", 30, 30))
    chain = restore_chain(made, at + dt.timedelta(days=2)).collect()
    assert sorted(r["backup_set_id"] for r in chain) == [1, 2, 3]


def test_reorganize_keeps_files_without_keys(spark, scratch):
    for name, keys in (("a", [1, 5]), ("b", [3, 9]), ("c", [None]), ("d", [20])):
        spark.createDataFrame([(k, name) for k in keys], "people_id long, v string").coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    out = layout_rebuild(spark, f"{scratch}/t", "people_id", f"{scratch}/new", "reorganize")
    key = lambda r: (r.people_id or 0, r.v)
    assert sorted(map(tuple, sorted(out.collect(), key=key)), key=str) == sorted(
        map(tuple, spark.read.parquet(f"{scratch}/t").collect()), key=str)
