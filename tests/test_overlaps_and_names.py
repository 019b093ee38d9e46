"""Overlapping spans, accent-free names, version history, unique keys and marked nulls on small made-up rows."""

import datetime as dt
import random
import unicodedata

from pyspark.sql import functions as F

from fleetlens.functions.text import without_accents
from fleetlens.operators import changes, tables
from fleetlens.operators.intervals import join_overlapping, micros
from fleetlens.sources.delimited import bulk_export, bulk_import
from fleetlens.sources.tables import read_table


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    lengths = [0, 1, 10 ** 6, 2 ** 28, 10 ** 9, 10 ** 12, 10 ** 14, -5 * 10 ** 8]
    spans = [(i, i % 2, s, s + rng.choice(lengths)) for i in range(300) for s in [rng.randrange(-10 ** 12, 10 ** 13)]]
    few = [(i, i % 2, s, s + rng.randrange(10 ** 10)) for i in range(40) for s in [rng.randrange(-10 ** 12, 10 ** 13)]]
    few.append((99, 0, spans[0][3], spans[0][3]))
    pairs = join_overlapping(spark.createDataFrame(spans, "a long, k int, start_us long, end_us long"),
                             spark.createDataFrame(few, "b long, k int, from_us long, to_us long"), ["k"])
    assert "CartesianProduct" not in pairs._jdf.queryExecution().toString()
    got = [(r.a, r.b) for r in pairs.collect()]
    want = {(a, b) for a, k, s, e in spans for b, j, f, t in few if k == j and s <= t and e >= f}
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_microseconds_do_not_depend_on_the_time_zone(spark):
    times = [dt.datetime(2026, 3, 29, 2, 30, 5, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 999999)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert [r[0] for r in rows.select(micros("t")).collect()] == [
        (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for t in times]


def test_accents_are_dropped_however_they_are_written(spark):
    words = ["é", "e\u0301", "ø", "Ås", "A\u030as", "ǖ", "\u212b", "ñandú", "", None, "한"]
    got = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string").select(without_accents("w")).collect()]
    assert got == ["e", "e", "ø", "As", "As", "u", "A", "nandu", "", None, "한"]
    every = [chr(c) for c in range(0xC0, 0x2000) if unicodedata.category(chr(c))[0] == "L"]
    got = spark.createDataFrame([(w,) for w in every], "w string").select(
        "w", without_accents("w").alias("p")).collect()
    assert all(r.p == "".join(x for x in unicodedata.normalize("NFD", r.w) if unicodedata.category(x)[0] != "M") for r in got)


def test_current_versions_are_the_replayed_table(spark, sf_dir):
    base, log = read_table(spark, sf_dir, "people"), read_table(spark, sf_dir, "change_log")
    current = changes.version_history(base, log, "people_id").where("is_current").select(*base.columns)
    want = changes.apply_changes(base, log, "people_id")
    assert current.exceptAll(want).isEmpty() and want.exceptAll(current).isEmpty()


def test_rows_that_share_a_unique_key(spark):
    rows = [(1, "a", "x"), (2, "a", "x"), (3, "a", None), (4, "a", None), (5, "A", "x"), (None, "a", "x")]
    people = spark.createDataFrame(rows, "people_id long, lname string, phone string")
    found = tables.constraint_violations(people, "people_id", [], {"lname": 9}, ["lname", "phone"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("unique", "lname,phone", i, 3) for i in (1, 2, None)], key=str)


def test_text_that_looks_like_a_null_survives_export(spark, scratch):
    rows = [(0, None), (1, "\\N"), (2, "\\\\N"), (3, ""), (4, "N"), (5, "\\N\n"), (6, "a\\N"), (7, "\\"), (8, "\\E")]
    table = spark.createDataFrame(rows, "i int, t string")
    bulk_export(table, f"{scratch}/quoted")
    assert sorted(map(tuple, bulk_import(spark, f"{scratch}/quoted", table.schema).collect())) == rows
    plain = table.where(F.col("i") != 5)
    bulk_export(plain, f"{scratch}/plain", quoting=False)
    got = bulk_import(spark, f"{scratch}/plain", table.schema, quoting=False)
    assert sorted(map(tuple, got.collect())) == [r for r in rows if r[0] != 5]
