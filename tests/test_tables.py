"""Table jobs: laws (round trips, diffs, rebuilds), golden cases and failure modes."""

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import changes as ch
from fleetlens.operators import layout, profile, tables
from fleetlens.operators.numbering import dense_rank_within, ordinal
from fleetlens.plans import backups, catalog, people
from fleetlens.sources.delimited import bulk_export, bulk_import, bulk_import_rejects
from fleetlens.sources.tables import PEOPLE_DDL


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-"), name)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_people(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "people.parquet"))


@pytest.fixture(scope="module")
def tricky(spark):
    # Values made up for the test: terminators, quotes, spaces, empties, nulls, Unicode.
    data = [(1, "a\tb", "line\nbreak", ' "quoted" ', "", None, "ñandú", "  ", "x,y"),
            (2, None, "", "", "", "", "", "", ""), (3, "O'Brien", "trail  ", " lead", "c", "s", "z",
                                                     "Ísland", "+1 (555)")]
    return spark.createDataFrame(data, PEOPLE_DDL)


def test_bulk_round_trip(spark, tricky, odd_people):
    for df in (tricky, odd_people):
        for sep, eol in (("\t", "\n"), ("|", "\r")):
            path = fresh("export")
            bulk_export(df, path, sep, eol)
            assert rows(bulk_import(spark, path, df.schema, sep, eol)) == rows(df)


def test_unquoted_export_refuses_terminators(spark, tricky):
    with pytest.raises(ValueError):
        bulk_export(tricky, fresh("export"), "\t", "\n", quoting=False)
    clean = tricky.where("people_id = 3")
    path = fresh("export")
    bulk_export(clean, path, "\t", "\n", quoting=False)
    assert rows(bulk_import(spark, path, clean.schema, "\t", "\n", quoting=False)) == rows(clean)


def test_rejects_and_limit(spark):
    path = fresh("lines")
    # Lines made up for the test: one good, one with a damaged id, one too short.
    with open(path, "w") as f:
        f.write("1\ta\tb\tc\td\te\tf\tg\th\nx2\ta\tb\tc\td\te\tf\tg\th\n3\tshort\n")
    schema = spark.createDataFrame([], PEOPLE_DDL).schema
    out = bulk_import_rejects(spark, path, schema, "people_id", 5, fresh("t"), fresh("r"))
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, True, 1, None), (2, False, None, "bad people_id"), (3, False, None, "field count")]
    target = fresh("t")
    with pytest.raises(ValueError):
        bulk_import_rejects(spark, path, schema, "people_id", 1, target, fresh("r"))
    assert not os.path.exists(target)


def test_select_into_fails_when_target_exists(spark, odd_people):
    target = fresh("t")
    tables.select_into(odd_people, target)
    with pytest.raises(Exception):
        tables.select_into(odd_people.limit(1), target)
    assert rows(spark.read.parquet(target)) == rows(odd_people)


def test_new_version_never_overwrites_its_input(spark, odd_people):
    src = fresh("src")
    odd_people.write.parquet(src)
    with pytest.raises(ValueError):
        tables.write_new_version(spark.read.parquet(src), src, src)
    with pytest.raises(ValueError):
        tables.write_new_version(spark.read.parquet(src), src, src + "/inner")


def test_truncate_reload_empty_list_keeps_schema(spark, odd_people):
    table = fresh("t")
    odd_people.write.parquet(table + "/v=0")
    out = tables.truncate_reload(spark, table, odd_people.where(F.col("country").isin([])))
    assert out.count() == 0 and out.schema == odd_people.schema
    assert rows(tables.read_current(spark, table)) == Counter()
    assert rows(spark.read.parquet(table + "/v=0")) == rows(odd_people)


def test_update_and_delete_treat_null_condition_as_false(spark, tricky):
    cond = F.col("state") == "s"  # null for row 1
    upd = tables.update_where(tricky, {"city": F.lit("C")}, cond)
    assert {r.people_id: r.city for r in upd.collect()} == {1: "", 2: "", 3: "C"}
    assert {r.people_id for r in tables.delete_where(tricky, cond).collect()} == {1, 2}


def test_diff_law_and_replay(spark, odd_dir, odd_people):
    log = spark.read.parquet(os.path.join(odd_dir, "change_log.parquet"))
    current = ch.apply_changes(odd_people, log, "people_id")
    diff = ch.table_diff(odd_people, current, "people_id")
    assert rows(ch.apply_diff(odd_people, diff, "people_id")) == rows(current)
    # Replaying the same changes again changes nothing (the last change per key wins).
    assert rows(ch.apply_changes(current, log, "people_id")) == rows(current)


def test_point_in_time_counts_match_replay(spark, odd_dir, odd_people):
    log = spark.read.parquet(os.path.join(odd_dir, "change_log.parquet"))
    got = {r.day: r.live_rows for r in ch.point_in_time_counts(odd_people, log, "people_id").collect()}
    for day in sorted(got)[:: max(1, len(got) // 4)]:
        stop = dt.datetime.combine(day + dt.timedelta(days=1), dt.time()) - dt.timedelta(microseconds=1)
        assert ch.apply_changes(odd_people, log, "people_id", stop).count() == got[day]


def test_identity_is_dense_and_partition_independent(spark, odd_dir, odd_people):
    log = spark.read.parquet(os.path.join(odd_dir, "change_log.parquet"))
    a = people.identities_for_inserts(odd_people, log)
    got = sorted((r.lsn, r.new_id) for r in a.collect())
    seed = odd_people.agg(F.max("people_id")).collect()[0][0] + 1
    assert [i for _, i in got] == list(range(seed, seed + len(got)))
    small = ordinal(log.select("lsn").distinct(), [F.col("lsn")], "k", partitions=3)
    big = ordinal(log.select("lsn").distinct(), [F.col("lsn")], "k", partitions=17)
    assert rows(small) == rows(big)


def test_dense_rank_matches_window(spark, sf_dir):
    from pyspark.sql import Window
    t = spark.read.parquet(os.path.join(sf_dir, "trace_events.parquet")).select(
        "server_name", "event_sequence", "start_time").distinct()
    ours = dense_rank_within(t, ["server_name"], "start_time", True, "r")
    ref = t.withColumn("r", F.dense_rank().over(Window.partitionBy("server_name").orderBy(F.desc("start_time"))))
    assert rows(ours.select(*ref.columns)) == rows(ref)


def test_restore_chain_golden(spark):
    # A database's backup sets made up for the test: full, logs, differentials,
    # a tail log; a second database whose chain stops before a log sent to NUL.
    from decimal import Decimal
    t0 = dt.datetime(2026, 2, 1)

    def b(i, g, typ, first, last, ckpt, base, hours, dev="disk"):
        lsn = [Decimal(x) for x in (first, last, ckpt, base)]
        return (i, "S", "db" + g, g, typ, 0, i, t0 + dt.timedelta(hours=hours - 1),
                t0 + dt.timedelta(hours=hours), *lsn, 1, 1, dev, "FULL", "u")

    data = [b(1, "A", "D", 10, 20, 15, 0, 1), b(2, "A", "L", 10, 30, 15, 15, 2),
            b(3, "A", "L", 30, 40, 15, 15, 3), b(4, "A", "I", 40, 45, 42, 15, 4),
            b(5, "A", "L", 40, 50, 15, 15, 5), b(6, "A", "L", 50, 60, 15, 15, 6),
            b(7, "A", "I", 60, 65, 62, 15, 7), b(8, "A", "L", 60, 70, 15, 15, 8),
            b(9, "A", "L", 70, 80, 15, 15, 9),
            b(20, "B", "D", 10, 20, 15, 0, 1), b(21, "B", "L", 10, 30, 15, 15, 2),
            b(22, "B", "L", 30, 40, 15, 15, 3, "NUL"), b(23, "B", "L", 40, 50, 15, 15, 4)]
    schema = ("backup_set_id bigint, server_name string, database_name string, database_guid string, "
              "type string, is_copy_only int, position int, backup_start_date timestamp_ntz, "
              "backup_finish_date timestamp_ntz, first_lsn decimal(25,0), last_lsn decimal(25,0), "
              "checkpoint_lsn decimal(25,0), database_backup_lsn decimal(25,0), backup_size bigint, "
              "compressed_backup_size bigint, physical_device_name string, recovery_model string, "
              "user_name string")
    df = spark.createDataFrame(data, schema)
    out = backups.restore_chain(df, t0 + dt.timedelta(hours=9))
    got = {}
    for r in out.orderBy("database_guid", "step").collect():
        got.setdefault(r.database_guid, []).append((r.backup_set_id, r.reaches_stop_at))
    assert [i for i, _ in got["A"]] == [1, 7, 8, 9] and all(x for _, x in got["A"])
    assert [i for i, _ in got["B"]] == [20, 21] and not any(x for _, x in got["B"])


def test_fragmentation_golden(spark):
    # Index rows made up for the test.
    rows_ = [("S", dt.datetime(2026, 2, 1), 5, 1, i, f"ix{i}", "dbo", "T", p)
             for i, p in enumerate([0.2, 5.0, 30.0, 99.6], start=1)]
    df = spark.createDataFrame(rows_, "server_name string, sample_ts timestamp_ntz, database_id int, "
                                      "object_id bigint, index_id int, index_name string, "
                                      "schema_name string, object_name string, avg_fragmentation_pct double") \
        .withColumn("database_name", F.lit("db"))
    got = [r.advice for r in catalog.fragmentation_advice(df).orderBy("index_id").collect()]
    assert got == ["NONE", "NONE", "REORGANIZE", "REBUILD"]


def test_deny_wins_and_hex(spark):
    from fleetlens.plans import security
    # Principals and grants made up for the test.
    p = spark.createDataFrame(
        [("S", "D", 5, "u", "S", "SQL_USER", bytes([0, 255]), ["r"]),
         ("S", "D", 6, "r", "R", "DATABASE_ROLE", None, None)],
        "server_name string, database_name string, principal_id int, name string, type string, "
        "type_desc string, sid binary, member_of array<string>")
    g = spark.createDataFrame(
        [("S", "D", "OBJECT_OR_COLUMN", 9, 0, 5, "SELECT", "GRANT"),
         ("S", "D", "OBJECT_OR_COLUMN", 9, 0, 6, "SELECT", "DENY")],
        "server_name string, database_name string, class_desc string, major_id bigint, "
        "minor_id int, grantee_principal_id int, permission_name string, state_desc string")
    r = security.effective_permissions(p, g).collect()
    assert [(x.verdict, x.sources) for x in r] == [("DENY", 2)]
    assert security.sid_hex_listing(p.withColumn("database_name", F.lit(None).cast("string"))) \
        .where("name = 'u'").collect()[0].sid_hex == "0x00FF"


def test_layout_rebuild_and_reorganize(spark, odd_people):
    src = fresh("scattered")
    odd_people.repartition(6).write.parquet(src)
    assert layout.layout_fragmentation(spark, src).collect()[0].overlapping_files > 0
    rebuilt = layout.layout_rebuild(spark, src, "people_id", fresh("rebuilt"), "rebuild")
    assert rows(rebuilt) == rows(odd_people)
    # Sorted pieces next to overlapping ones: reorganize rewrites only the overlap.
    mixed = fresh("mixed")
    odd_people.where("people_id < 500").orderBy("people_id").coalesce(1).write.parquet(mixed + "/a")
    odd_people.where("people_id >= 500").repartition(3).write.parquet(mixed + "/b")
    out = fresh("reorganized")
    reorganized = layout.layout_rebuild(spark, mixed, "people_id", out, "reorganize")
    assert rows(reorganized) == rows(odd_people)
    assert layout.layout_fragmentation(spark, out).collect()[0].overlapping_files == 0
    # The file that overlaps nothing is shared by both versions.
    file = "_metadata.file_path"
    alone = {r[0] for r in spark.read.parquet(mixed + "/a").select(file).distinct().collect()}
    assert alone == {r[0] for r in reorganized.where("people_id < 500").select(file).distinct().collect()}


def test_reorganize_keeps_files_without_a_key_apart(spark, odd_people):
    src = fresh("keyless")
    no_key = odd_people.withColumn("people_id", F.lit(None).cast("bigint"))
    no_key.repartition(4).write.parquet(src + "/a")
    odd_people.orderBy("people_id").coalesce(1).write.parquet(src + "/b")
    out = layout.layout_rebuild(spark, src, "people_id", fresh("reorganized"), "reorganize")
    assert rows(out) == rows(no_key.unionByName(odd_people))
    assert out.where("people_id is null").select("_metadata.file_path").distinct().count() == 4


def test_covering_lookup_equals_scan(spark, odd_people):
    copy = layout.covering_copy(odd_people, "lname", "lname_key", "people_id", ["fname", "phone"],
                                fresh("narrow"))
    for name in [r.lname for r in odd_people.select("lname").distinct().limit(20).collect() if r.lname]:
        a = layout.covering_lookup(copy, "lname_key", name.upper() + "  ").select(
            "people_id", "lname", "fname", "phone")
        b = people.people_name_lookup(odd_people, name).select("people_id", "lname", "fname", "phone")
        assert rows(a) == rows(b)


def test_histogram_brute_force(spark, odd_people):
    vals = sorted(r.lname for r in odd_people.collect() if r.lname is not None)
    steps = 17
    got = [tuple(r) for r in profile.column_histogram(odd_people, "lname", steps).orderBy("step").collect()]
    counts = Counter(vals)
    distinct = sorted(counts)
    total, cum, ends = len(vals), 0, []
    cums = []
    for v in distinct:
        cum += counts[v]
        cums.append(cum)
    for s in range(1, steps + 1):
        target = math.ceil(s * total / steps)
        i = next(i for i, c in enumerate(cums) if c >= target)
        if not ends or ends[-1] != i:
            ends.append(i)
    want, prev = [], -1
    for k, i in enumerate(ends, start=1):
        rng = distinct[prev + 1:i]
        want.append((k, distinct[i], counts[distinct[i]], sum(counts[v] for v in rng), len(rng)))
        prev = i
    assert got == want


def test_approx_stats_within_bound(spark, sf_dir):
    t = spark.read.parquet(os.path.join(sf_dir, "trace_events.parquet"))
    exact = {c: t.select(c).where(F.col(c).isNotNull()).distinct().count() for c in t.columns}
    for r in profile.approx_column_stats(t, "trace_events").collect():
        e = exact[r.column_name]
        assert abs(r.approx_distinct - e) <= 0.05 * e, (r.column_name, r.approx_distinct, e)


def test_counter_pivot_matches_long_form(spark, odd_dir):
    from fleetlens.plans import counters
    samples = spark.read.parquet(os.path.join(odd_dir, "perf_counter_samples.parquet"))
    wide = counters.counter_pivot(samples)
    cols = [c for c in wide.columns if c not in ("server_name", "sample_ts")]
    long = wide.select("server_name", "sample_ts", F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in cols]), F.array(*[F.col(f"`{c}`") for c in cols]))).alias("k", "v")) \
        .where(F.col("v").isNotNull())
    s = counters.clean_counters(samples).where(F.col("value").isNotNull()).select(
        "server_name", "sample_ts",
        F.lower(F.concat_ws("\\", F.regexp_extract("object_name", r"([^:]*)$", 1), "counter_name")).alias("k"),
        "value").groupBy("server_name", "sample_ts", "k").agg(F.max("value").alias("v"))
    assert rows(long) == rows(s.select("server_name", "sample_ts", "k", "v"))


def test_key_advisor_prefers_selective_equality_columns(spark, odd_people):
    wl = profile.workload_frame(spark, {"lname": ["equality", "equality"], "country": ["equality"],
                                        "phone": ["select"]})
    got = {r.column_name: (r.role, r.key_rank) for r in profile.key_advisor(odd_people, wl).collect()}
    assert got["lname"] == ("key", 1)
    assert got["country"][0].startswith("rejected")
    assert got["phone"][0] == "include"
