"""Jobs on a replicated table (``people``) and its change log.

The table-maintenance half of the library: lookups, ordered top-n, table
changes written as new versions, identity assignment, rule checks, profiling,
sorted layouts, snapshots, and change replay, diff and merge. Each job reads
the table and the log from a folder and writes its new versions under the
session's shared scratch space.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import fold, without_accents
from fleetlens.operators import changes as ch
from fleetlens.operators import layout, profile, tables
from fleetlens.operators.relational import distinct_by
from fleetlens.session import scratch_path
from fleetlens.sources.delimited import bulk_export, bulk_import
from fleetlens.sources.tables import PEOPLE_COLUMNS, read_table, table_path

KEY = "people_id"
# Declared rules of the people table: a unique key, required columns and maximum lengths.
UNIQUE = ["fname", "lname", "phone"]
NOT_NULL = ["people_id", "lname"]
MAX_LENGTH = {"fname": 20, "lname": 20, "address1": 100, "city": 50, "state": 50, "zip": 10,
              "country": 50, "phone": 20}
# Default site priority for merging replicas, highest first.
SITE_PRIORITY = ["HQ", "EAST", "WEST"]


def people_name_lookup(people: DataFrame, name: str) -> DataFrame:
    """People whose last name equals ``name`` ignoring case and trailing spaces."""
    return people.where(fold("lname") == fold(F.lit(name))).select(*PEOPLE_COLUMNS)


PEOPLE_NAME_LOOKUP_SQL = """
SELECT * FROM people WHERE lower(rtrim(lname)) = lower(rtrim('Epelvel  '))
"""


def top_n(people: DataFrame, n: int) -> DataFrame:
    """The first ``n`` people by (lname, fname, people_id), nulls first, with their rank."""
    order = [F.col("lname").asc_nulls_first(), F.col("fname").asc_nulls_first(),
             F.col(KEY).asc_nulls_first()]
    first = people.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                        KEY, "fname", "lname", "city")


TOP_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lname NULLS FIRST, fname NULLS FIRST, people_id) AS BIGINT) AS rank,
       people_id, fname, lname, city
FROM people ORDER BY lname NULLS FIRST, fname NULLS FIRST, people_id LIMIT 25
"""


def new_people_from_log(people: DataFrame, change_log: DataFrame) -> DataFrame:
    """Committed inserts of keys the table lacks, the lowest lsn per key."""
    ins = distinct_by(change_log.where((F.col("op") == "I") & F.coalesce(F.col("committed"), F.lit(False))),
                      ["lsn"], columns=[KEY, "fname", "lname"])
    ins = ins.join(people.select(KEY), KEY, "left_anti")
    first = ins.groupBy(KEY).agg(F.min_by(F.struct("fname", "lname"), "lsn").alias("r"))
    return first.select(KEY, "r.fname", "r.lname")


INSERT_ROWS_SQL = """
SELECT * FROM people
UNION ALL
SELECT people_id, fname, lname, NULL, NULL, NULL, NULL, 'Unknown', NULL
FROM (SELECT DISTINCT ON (lsn) * FROM change_log WHERE op = 'I' AND committed)
WHERE people_id NOT IN (SELECT people_id FROM people)
QUALIFY row_number() OVER (PARTITION BY people_id ORDER BY lsn) = 1
"""

UPDATE_WHERE_SQL = """
SELECT people_id, fname, lname, address1,
       CASE WHEN people_id BETWEEN 100 AND 2000 AND state = 'WR' THEN upper(city) ELSE city END AS city,
       state, zip, country,
       CASE WHEN people_id BETWEEN 100 AND 2000 AND state = 'WR' THEN NULL ELSE phone END AS phone
FROM people
"""

DELETE_WHERE_SQL = """
SELECT * FROM people WHERE NOT coalesce(people_id BETWEEN 1000 AND 1999, false)
"""

TRUNCATE_RELOAD_SQL = """
SELECT * FROM people WHERE country IN ('Mexico', 'Spain')
"""

SELECT_INTO_SQL = """
SELECT * FROM people WHERE country = 'Canada'
"""

ASSIGN_IDENTITY_SQL = """
SELECT lsn, people_id,
       CAST((SELECT max(people_id) + 1 FROM people) + row_number() OVER (ORDER BY lsn) - 1 AS BIGINT) AS new_id
FROM (SELECT DISTINCT ON (lsn) * FROM change_log WHERE op = 'I' AND committed)
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'primary_key' AS rule, 'people_id' AS column_name, people_id, count(*) AS bad_count
FROM people WHERE people_id IS NOT NULL GROUP BY people_id HAVING count(*) > 1
UNION ALL SELECT 'not_null', 'people_id', people_id, 1 FROM people WHERE people_id IS NULL
UNION ALL SELECT 'not_null', 'lname', people_id, 1 FROM people WHERE lname IS NULL
UNION ALL SELECT 'max_length', 'fname', people_id, length(fname) FROM people WHERE length(fname) > 20
UNION ALL SELECT 'max_length', 'lname', people_id, length(lname) FROM people WHERE length(lname) > 20
UNION ALL SELECT 'max_length', 'address1', people_id, length(address1) FROM people WHERE length(address1) > 100
UNION ALL SELECT 'max_length', 'city', people_id, length(city) FROM people WHERE length(city) > 50
UNION ALL SELECT 'max_length', 'state', people_id, length(state) FROM people WHERE length(state) > 50
UNION ALL SELECT 'max_length', 'zip', people_id, length(zip) FROM people WHERE length(zip) > 10
UNION ALL SELECT 'max_length', 'country', people_id, length(country) FROM people WHERE length(country) > 50
UNION ALL SELECT 'max_length', 'phone', people_id, length(phone) FROM people WHERE length(phone) > 20
UNION ALL SELECT 'unique', 'fname,lname,phone', people_id, n
FROM (SELECT *, count(*) OVER (PARTITION BY fname, lname, phone) AS n FROM people
      WHERE fname IS NOT NULL AND lname IS NOT NULL AND phone IS NOT NULL) WHERE n > 1
"""

PEOPLE_HISTORY_SQL = """
WITH s AS (
  SELECT people_id, NULL AS lsn, NULL AS commit_ts, '' AS op, fname, lname, address1, city, state, zip, country, phone
  FROM people UNION ALL
  SELECT people_id, lsn, commit_ts, op, fname, lname, address1, city, state, zip, country, phone
  FROM (SELECT DISTINCT ON (lsn) * FROM change_log WHERE committed AND op IN ('I', 'U', 'D'))),
n AS (SELECT *, lead(lsn) OVER w AS to_lsn, lead(commit_ts) OVER w AS valid_to FROM s
      WINDOW w AS (PARTITION BY people_id ORDER BY lsn NULLS FIRST))
SELECT people_id, row_number() OVER (PARTITION BY people_id ORDER BY lsn NULLS FIRST) AS version, lsn AS from_lsn,
       to_lsn, commit_ts AS valid_from, valid_to, to_lsn IS NULL AS is_current,
       fname, lname, address1, city, state, zip, country, phone
FROM n WHERE op <> 'D'
"""

PEOPLE_DUPLICATES_SQL = """
WITH k AS (SELECT *, trim(strip_accents(lower(fname)), ' ') AS f, trim(strip_accents(lower(lname)), ' ') AS l,
                  trim(strip_accents(lower(city)), ' ') AS c FROM people)
SELECT people_id, min(people_id) OVER w AS group_id, count(*) OVER w AS group_size, fname, lname, address1, city, phone
FROM k WHERE f <> '' AND l <> '' AND c <> ''
WINDOW w AS (PARTITION BY f, l, c) QUALIFY count(*) OVER w > 1
"""

COLUMN_STATS_SQL = """
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(DISTINCT value) AS distinct_values,
       CASE WHEN count(DISTINCT value) = 0 THEN NULL ELSE 1.0 / count(DISTINCT value) END AS density,
       avg(length(value)) AS avg_length
FROM (SELECT unnest(['people_id', 'fname', 'lname', 'address1', 'city', 'state', 'zip', 'country', 'phone']) AS column_name,
             unnest([CAST(people_id AS VARCHAR), fname, lname, address1, city, state, zip, country, phone]) AS value
      FROM people)
GROUP BY column_name
"""

COLUMN_HISTOGRAM_SQL = """
WITH vc AS (SELECT lname AS v, count(*) AS cnt FROM people WHERE lname IS NOT NULL GROUP BY lname),
acc AS (SELECT v, cnt, sum(cnt) OVER (ORDER BY v) AS cum, row_number() OVER (ORDER BY v) AS ord,
               sum(cnt) OVER () AS total FROM vc),
ends AS (SELECT * FROM acc WHERE (cum * 200) // total > ((cum - cnt) * 200) // total)
SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS step, v AS upper_key, cnt AS eq_rows,
       CAST(cum - cnt - coalesce(lag(cum) OVER (ORDER BY v), 0) AS BIGINT) AS range_rows,
       CAST(ord - coalesce(lag(ord) OVER (ORDER BY v), 0) - 1 AS BIGINT) AS distinct_range_values
FROM ends
"""

APPLY_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (lsn) * FROM change_log WHERE committed AND op IN ('I', 'U', 'D')),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY people_id ORDER BY lsn DESC) = 1)
SELECT people_id, fname, lname, address1, city, state, zip, country, phone FROM people
WHERE people_id NOT IN (SELECT people_id FROM w)
UNION ALL
SELECT people_id, fname, lname, address1, city, state, zip, country, phone FROM w WHERE op <> 'D'
"""

TABLE_DIFF_SQL = """
WITH cur AS (""" + APPLY_CHANGES_SQL + """)
SELECT coalesce(c.people_id, b.people_id) AS people_id,
       CASE WHEN b.people_id IS NULL THEN 'insert' WHEN c.people_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       c.fname, c.lname, c.address1, c.city, c.state, c.zip, c.country, c.phone
FROM people b FULL OUTER JOIN cur c ON b.people_id = c.people_id
WHERE b.people_id IS NULL OR c.people_id IS NULL
   OR (b.fname IS DISTINCT FROM c.fname OR b.lname IS DISTINCT FROM c.lname
       OR b.address1 IS DISTINCT FROM c.address1 OR b.city IS DISTINCT FROM c.city
       OR b.state IS DISTINCT FROM c.state OR b.zip IS DISTINCT FROM c.zip
       OR b.country IS DISTINCT FROM c.country OR b.phone IS DISTINCT FROM c.phone)
"""

UNDO_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (lsn) * FROM change_log WHERE committed AND op IN ('I', 'U', 'D')),
kept AS (SELECT * FROM c WHERE NOT coalesce(site = 'WEST' AND commit_ts >= TIMESTAMP '2026-02-10'
                                            AND commit_ts < TIMESTAMP '2026-02-17', false)),
images AS (SELECT -1 AS lsn, 'I' AS op, people_id, fname, lname, address1, city, state, zip, country, phone FROM people),
a AS (SELECT people_id, arg_max(op, lsn) AS op,
             arg_max(row(fname, lname, address1, city, state, zip, country, phone), lsn) AS image
      FROM (SELECT * FROM images UNION ALL BY NAME
            SELECT lsn, op, people_id, fname, lname, address1, city, state, zip, country, phone FROM c) GROUP BY people_id),
b AS (SELECT people_id, arg_max(op, lsn) AS op, max(lsn) AS lsn
      FROM (SELECT lsn, op, people_id FROM images UNION ALL SELECT lsn, op, people_id FROM kept) GROUP BY people_id),
r AS (SELECT b.people_id, b.op, x.* EXCLUDE (lsn, op, people_id),
             row(x.fname, x.lname, x.address1, x.city, x.state, x.zip, x.country, x.phone) AS image
      FROM b JOIN (SELECT * FROM images UNION ALL BY NAME
                   SELECT lsn, op, people_id, fname, lname, address1, city, state, zip, country, phone FROM kept) x
      ON x.people_id = b.people_id AND x.lsn = b.lsn WHERE b.op <> 'D'),
cur AS (SELECT * FROM a WHERE op <> 'D')
SELECT coalesce(r.people_id, cur.people_id) AS people_id,
       CASE WHEN cur.people_id IS NULL THEN 'insert' WHEN r.people_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       r.fname, r.lname, r.address1, r.city, r.state, r.zip, r.country, r.phone
FROM cur FULL OUTER JOIN r ON cur.people_id = r.people_id
WHERE cur.people_id IS NULL OR r.people_id IS NULL OR cur.image IS DISTINCT FROM r.image
"""

MERGE_REPLICAS_SQL = """
WITH c AS (SELECT DISTINCT ON (lsn) * FROM change_log WHERE committed AND op IN ('I', 'U', 'D'))
SELECT people_id,
       arg_max(lsn, (coalesce(commit_ts, TIMESTAMP '0001-01-01'), CASE site WHEN 'HQ' THEN 3 WHEN 'EAST' THEN 2 WHEN 'WEST' THEN 1 ELSE 0 END, lsn)) AS lsn,
       arg_max(site, (coalesce(commit_ts, TIMESTAMP '0001-01-01'), CASE site WHEN 'HQ' THEN 3 WHEN 'EAST' THEN 2 WHEN 'WEST' THEN 1 ELSE 0 END, lsn)) AS site,
       arg_max(op, (coalesce(commit_ts, TIMESTAMP '0001-01-01'), CASE site WHEN 'HQ' THEN 3 WHEN 'EAST' THEN 2 WHEN 'WEST' THEN 1 ELSE 0 END, lsn)) AS op,
       count(DISTINCT site) AS sites, count(DISTINCT site) > 1 AS conflict
FROM c GROUP BY people_id
"""

POINT_IN_TIME_COUNTS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(CAST(commit_ts AS DATE)), max(CAST(commit_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
              FROM change_log WHERE committed AND commit_ts IS NOT NULL),
c AS (SELECT DISTINCT ON (lsn) * FROM change_log WHERE committed AND op IN ('I', 'U', 'D') AND commit_ts IS NOT NULL),
w AS (SELECT d.day, c.people_id, arg_max(c.op, c.lsn) AS op
      FROM days d JOIN c ON c.commit_ts < d.day + INTERVAL 1 DAY GROUP BY d.day, c.people_id)
SELECT d.day, CAST((SELECT count(*) FROM people)
   - (SELECT count(*) FROM w JOIN people p USING (people_id) WHERE w.day = d.day)
   + (SELECT count(*) FROM w WHERE w.day = d.day AND w.op <> 'D') AS BIGINT) AS live_rows
FROM days d
"""

SNAPSHOT_REVERT_SQL = "SELECT * FROM people"
CLUSTERED_WRITE_SQL = "SELECT *, lower(rtrim(lname)) AS lname_key FROM people"
LAYOUT_REBUILD_SQL = "SELECT * FROM people"
BULK_EXPORT_SQL = "SELECT * FROM people"
BULK_IMPORT_SQL = "SELECT * FROM people"
COVERING_LOOKUP_SQL = """
SELECT people_id, lname, fname, phone FROM people WHERE lower(rtrim(lname)) = lower(rtrim('Epelvel  '))
"""


def default_workload(spark: SparkSession) -> DataFrame:
    """Column uses of the lookups and reports this library runs against the table."""
    return profile.workload_frame(spark, {
        "lname": ["equality", "equality", "order"],
        "fname": ["order", "select"],
        "people_id": ["equality", "range", "range", "order"],
        "state": ["equality"],
        "zip": ["equality"],
        "country": ["equality", "equality"],
        "city": ["select"],
        "phone": ["select"],
    })


# --------------------------------------------------------------------------- jobs over a folder

def people_duplicates(people: DataFrame) -> DataFrame:
    """People with the same name in the same city, whatever the case, accents or surrounding spaces.

    The group's id is its smallest key. A person without a first name, last name or city matches nobody.
    """
    same = ["__fname", "__lname", "__city"]
    keyed = people.select(KEY, "fname", "lname", "address1", "city", "phone",
                          *[F.trim(without_accents(F.lower(k[2:]))).alias(k) for k in same])
    keyed = keyed.where(" AND ".join(f"{k} <> ''" for k in same))
    groups = keyed.groupBy(*same).agg(F.min(KEY).alias("group_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return keyed.join(groups, same).select(KEY, "group_id", "group_size", "fname", "lname", "address1", "city", "phone")


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_log")


def _working_copy(spark: SparkSession, folder: str, name: str) -> str:
    """A writable copy of the people table under scratch space (the source stays read-only)."""
    target = scratch_path(spark, name)
    _people(spark, folder).write.mode("errorifexists").parquet(target)
    return target


def run_people_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return people_name_lookup(_people(spark, folder), "Epelvel  ")


def run_top_n(spark: SparkSession, folder: str) -> DataFrame:
    return top_n(_people(spark, folder), 25)


def run_insert_rows(spark: SparkSession, folder: str) -> DataFrame:
    target = _working_copy(spark, folder, "people-insert")
    rows = new_people_from_log(spark.read.parquet(target), _log(spark, folder))
    return tables.append_rows(spark, target, rows, {"country": "Unknown"})


def update_people(people: DataFrame, lo: str, hi: str, state: str = "WR") -> DataFrame:
    cond = F.col(KEY).between(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint")) & (F.col("state") == state)
    return tables.update_where(people, {"phone": F.lit(None), "city": F.upper("city")}, cond)


def delete_people(people: DataFrame, lo: str, hi: str, zip_is_blank: bool = False) -> DataFrame:
    if zip_is_blank:
        return tables.delete_where(people, F.trim(F.col("zip")) == "")
    return tables.delete_where(people, F.col(KEY).between(F.lit(lo).cast("bigint"),
                                                          F.lit(hi).cast("bigint")))


def run_update_where(spark: SparkSession, folder: str) -> DataFrame:
    src = table_path(folder, "people")
    return tables.write_new_version(update_people(_people(spark, folder), "100", "2000"), src,
                                    scratch_path(spark, "people-update"))


def run_delete_where(spark: SparkSession, folder: str) -> DataFrame:
    src = table_path(folder, "people")
    return tables.write_new_version(delete_people(_people(spark, folder), "1000", "1999"), src,
                                    scratch_path(spark, "people-delete"))


def run_truncate_reload(spark: SparkSession, folder: str) -> DataFrame:
    table = scratch_path(spark, "people-reload")
    _people(spark, folder).write.mode("errorifexists").parquet(f"{table}/v=0")
    query = _people(spark, folder).where(F.col("country").isin("Mexico", "Spain"))
    return tables.truncate_reload(spark, table, query)


def run_select_into(spark: SparkSession, folder: str) -> DataFrame:
    query = _people(spark, folder).where(F.col("country") == "Canada")
    return tables.select_into(query, scratch_path(spark, "people-canada"))


def identities_for_inserts(people: DataFrame, change_log: DataFrame, step: int = 1) -> DataFrame:
    ins = distinct_by(change_log.where((F.col("op") == "I") & F.coalesce(F.col("committed"), F.lit(False))),
                      ["lsn"], columns=[KEY])
    seed = people.agg((F.max(KEY) + 1).alias("__seed"))
    return tables.assign_identity(ins, [F.col("lsn").asc()], seed, step).select("lsn", KEY, "new_id")


def run_assign_identity(spark: SparkSession, folder: str) -> DataFrame:
    return identities_for_inserts(_people(spark, folder), _log(spark, folder))


def run_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return tables.constraint_violations(_people(spark, folder), KEY, NOT_NULL, MAX_LENGTH, UNIQUE)


def run_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_stats(_people(spark, folder))


def run_approx_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_column_stats(_people(spark, folder), "people").unionByName(
        profile.approx_column_stats(read_table(spark, folder, "trace_events"), "trace_events"))


def run_column_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_histogram(_people(spark, folder), "lname", 200)


def run_key_advisor(spark: SparkSession, folder: str) -> DataFrame:
    return profile.key_advisor(_people(spark, folder), default_workload(spark))


def run_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    result = ch.apply_changes(_people(spark, folder), _log(spark, folder), KEY)
    return tables.write_new_version(result, [table_path(folder, "people"), table_path(folder, "change_log")],
                                    scratch_path(spark, "people-replayed"))


def run_people_history(spark: SparkSession, folder: str) -> DataFrame:
    return ch.version_history(_people(spark, folder), _log(spark, folder), KEY)


def run_people_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return people_duplicates(_people(spark, folder))


def run_table_diff(spark: SparkSession, folder: str) -> DataFrame:
    people = _people(spark, folder)
    return ch.table_diff(people, ch.apply_changes(people, _log(spark, folder), KEY), KEY)


def run_undo_changes(spark: SparkSession, folder: str, site: str = "WEST", since: dt.datetime = dt.datetime(2026, 2, 10),
                     until: dt.datetime = dt.datetime(2026, 2, 17)) -> DataFrame:
    """Store the table as if a site's faulty changes had never come, and list the rows this repairs."""
    people, log = _people(spark, folder), _log(spark, folder)
    repaired = tables.write_new_version(
        ch.apply_changes(people, ch.without_changes_of(log, site, since, until), KEY),
        [table_path(folder, "people"), table_path(folder, "change_log")], scratch_path(spark, "people-repaired"))
    return ch.table_diff(ch.apply_changes(people, log, KEY), repaired, KEY)


def run_merge_replicas(spark: SparkSession, folder: str) -> DataFrame:
    return ch.merge_replicas(_log(spark, folder), KEY, SITE_PRIORITY)


def run_point_in_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ch.point_in_time_counts(_people(spark, folder), _log(spark, folder), KEY)


def run_snapshot_revert(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the table, move the live copy on by the change log, read the snapshot back."""
    people = _people(spark, folder)
    snap_path = scratch_path(spark, "people-snapshot")
    tables.take_snapshot(people, snap_path)
    live = tables.write_new_version(ch.apply_changes(spark.read.parquet(snap_path), _log(spark, folder), KEY),
                                    snap_path, scratch_path(spark, "people-live"))
    live.count()
    return spark.read.schema(people.schema).parquet(snap_path)


def run_clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    keyed = layout.add_lookup_key(_people(spark, folder))
    return layout.clustered_write(keyed, ["lname_key", KEY], scratch_path(spark, "people-clustered"))


def run_covering_lookup(spark: SparkSession, folder: str, name: str = "Epelvel  ",
                        include: Sequence[str] = ("fname", "phone")) -> DataFrame:
    copy = layout.covering_copy(_people(spark, folder), "lname", "lname_key", KEY, include,
                                scratch_path(spark, "people-covering"))
    return layout.covering_lookup(copy, "lname_key", name).select(KEY, "lname", *include)


def run_layout_fragmentation(spark: SparkSession, folder: str) -> DataFrame:
    return layout.layout_fragmentation(spark, table_path(folder, "people"), KEY)


def run_layout_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return layout.layout_rebuild(spark, table_path(folder, "people"), KEY,
                                 scratch_path(spark, "people-rebuilt"), "rebuild")


def run_bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the table as tab-separated text and return the rows read back from the files."""
    people = _people(spark, folder)
    path = scratch_path(spark, "people-export")
    bulk_export(people, path)
    return bulk_import(spark, path, people.schema)


def run_bulk_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import exported text files into a new table with the declared schema."""
    people = _people(spark, folder)
    path = scratch_path(spark, "people-export")
    bulk_export(people, path)
    loaded = bulk_import(spark, path, people.schema)
    target = scratch_path(spark, "people-imported")
    loaded.write.mode("errorifexists").parquet(target)
    return spark.read.schema(people.schema).parquet(target)
