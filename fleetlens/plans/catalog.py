"""Catalog, index and storage audits over the fleet's sampled catalogs.

Index catalogs are sampled per server and day; each (server_name, sample_ts,
database_id, object_id, index_id) is one index at one sample. File I/O samples
are cumulative counters per database file, turned into rates with a per-file
``lag`` (a file's samples are bounded by the sampling interval, so the window
never holds more than one file's history).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import like_ci, quote_name, wall_clock
from fleetlens.operators.relational import distinct_by
from fleetlens.sources.tables import read_table

INDEX_KEY = ["server_name", "sample_ts", "database_id", "object_id", "index_id"]
FILE_KEY = ["server_name", "database_id", "file_id"]
IO_COUNTERS = ["num_of_reads", "num_of_bytes_read", "io_stall_read_ms", "num_of_writes",
               "num_of_bytes_written", "io_stall_write_ms"]
# System databases excluded from fleet-wide listings, by exact name.
SYSTEM_DATABASES = ["master", "tempdb", "model", "msdb"]


def catalog_search(indexes: DataFrame, pattern: str) -> DataFrame:
    """Objects whose name matches a LIKE pattern (case ignored), with schema and type."""
    cols = ["server_name", "database_name", "schema_name", "object_name", "object_type"]
    return (indexes.where(like_ci("object_name", pattern)).select(*cols).distinct()
                   .orderBy("object_name", "server_name"))


CATALOG_SEARCH_SQL = """
SELECT DISTINCT server_name, database_name, schema_name, object_name, object_type
FROM index_usage_samples WHERE object_name ILIKE '%order%'
ORDER BY object_name, server_name
"""


def empty_tables(indexes: DataFrame) -> DataFrame:
    """User tables holding no rows (heap or clustered index), per sample."""
    base = F.col("index_id").isin(0, 1)
    g = (indexes.where(F.col("object_type") == "U")
                .groupBy("server_name", "sample_ts", "database_id", "object_id")
                .agg(F.sum(F.when(base, F.col("row_count"))).alias("rows"),
                     F.count(F.when(base, F.lit(1))).alias("base_rows"),
                     F.first("database_name").alias("database_name"),
                     F.first("schema_name").alias("schema_name"),
                     F.first("object_name").alias("object_name")))
    return g.where((F.col("base_rows") > 0) & (F.col("rows") == 0)).select(
        "server_name", "sample_ts", "database_id", "database_name", "object_id", "schema_name",
        "object_name")


EMPTY_TABLES_SQL = """
SELECT server_name, sample_ts, database_id, any_value(database_name) AS database_name, object_id,
       any_value(schema_name) AS schema_name, any_value(object_name) AS object_name
FROM index_usage_samples WHERE object_type = 'U'
GROUP BY server_name, sample_ts, database_id, object_id
HAVING count(*) FILTER (WHERE index_id IN (0, 1)) > 0
   AND sum(row_count) FILTER (WHERE index_id IN (0, 1)) = 0
"""


def index_usage(indexes: DataFrame, user_only: bool = True, skip_heaps: bool = True) -> DataFrame:
    """Reads and writes per index from usage counters, most scanned first."""
    x = indexes.where(F.col("user_seeks").isNotNull())
    if user_only:
        x = x.where((F.col("object_type") == "U") & (F.col("is_ms_shipped") == 0)
                    & (F.col("database_id") > 4))
    if skip_heaps:
        x = x.where(F.col("index_id") > 0)
    return (x.select("server_name", "sample_ts", "database_id", "database_name", "object_id",
                     "object_name", "index_id", "index_name", "user_seeks", "user_scans",
                     "user_lookups",
                     (F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")).alias("reads"),
                     F.col("user_updates").alias("writes"), "last_user_scan", "last_user_update")
             .orderBy(F.col("user_scans").desc()))


INDEX_USAGE_SQL = """
SELECT server_name, sample_ts, database_id, database_name, object_id, object_name, index_id,
       index_name, user_seeks, user_scans, user_lookups, user_seeks + user_scans + user_lookups AS reads,
       user_updates AS writes, last_user_scan, last_user_update
FROM index_usage_samples
WHERE user_seeks IS NOT NULL AND object_type = 'U' AND is_ms_shipped = 0 AND database_id > 4
  AND index_id > 0
ORDER BY user_scans DESC
"""


def unused_indexes(indexes: DataFrame, database_id: int | None = None) -> DataFrame:
    """Indexes of user tables with no usage row at all (all-zero counters count as used)."""
    x = indexes.where((F.col("object_type") == "U") & (F.col("is_ms_shipped") == 0)
                      & F.col("user_seeks").isNull() & F.col("user_scans").isNull()
                      & F.col("user_lookups").isNull() & F.col("user_updates").isNull())
    if database_id is not None:
        x = x.where(F.col("database_id") == database_id)
    return x.select("server_name", "sample_ts", "database_id", "database_name", "object_id",
                    "object_name", "index_id", "index_name", "index_type")


UNUSED_INDEXES_SQL = """
SELECT server_name, sample_ts, database_id, database_name, object_id, object_name, index_id,
       index_name, index_type
FROM index_usage_samples
WHERE object_type = 'U' AND is_ms_shipped = 0 AND user_seeks IS NULL AND user_scans IS NULL
  AND user_lookups IS NULL AND user_updates IS NULL
"""


def fragmentation_advice(indexes: DataFrame) -> DataFrame:
    """Nothing, reorganize (above 5%) or rebuild (above 30%), with the maintenance command."""
    x = indexes.where(F.col("avg_fragmentation_pct").isNotNull())
    pct = F.col("avg_fragmentation_pct")
    advice = F.when(pct > 30, "REBUILD").when(pct > 5, "REORGANIZE").otherwise("NONE")
    cmd = F.concat(F.lit("ALTER INDEX "), quote_name("index_name"), F.lit(" ON "),
                   quote_name("schema_name"), F.lit("."), quote_name("object_name"),
                   F.lit(" "), advice)
    return x.select("server_name", "sample_ts", "database_id", "object_id", "index_id",
                    "database_name", "index_name", "avg_fragmentation_pct",
                    advice.alias("advice"),
                    F.when((advice == "NONE") | (F.col("index_id") == 0), None)
                     .otherwise(cmd).alias("command"))


FRAGMENTATION_ADVICE_SQL = """
SELECT server_name, sample_ts, database_id, object_id, index_id, database_name, index_name,
       avg_fragmentation_pct, advice,
       CASE WHEN advice = 'NONE' OR index_id = 0 THEN NULL
            ELSE 'ALTER INDEX [' || replace(index_name, ']', ']]') || '] ON [' || replace(schema_name, ']', ']]')
                 || '].[' || replace(object_name, ']', ']]') || '] ' || advice END AS command
FROM (SELECT *, CASE WHEN avg_fragmentation_pct > 30 THEN 'REBUILD'
                     WHEN avg_fragmentation_pct > 5 THEN 'REORGANIZE' ELSE 'NONE' END AS advice
      FROM index_usage_samples WHERE avg_fragmentation_pct IS NOT NULL)
"""


def index_key_overlap(indexes: DataFrame) -> DataFrame:
    """Nonclustered indexes whose keys are a leading prefix of another index's keys.

    Every index contributes one row per leading prefix of its key list (at most
    the key-column limit), and a covered index joins the prefixes equal to its
    own keys - an equi-join, so no table's indexes are paired all against all.
    """
    scope = ["server_name", "sample_ts", "database_id", "object_id"]
    prefixes = indexes.select(*scope, F.col("index_id").alias("covering_index_id"),
                              F.col("index_name").alias("covering_index_name"),
                              F.explode(F.sequence(F.lit(1), F.greatest(F.size("key_columns"), F.lit(1))))
                               .alias("k"), "key_columns") \
        .where(F.size("key_columns") >= F.col("k")) \
        .select(*scope, "covering_index_id", "covering_index_name",
                F.slice("key_columns", 1, F.col("k")).alias("keys"))
    covered = indexes.where((F.col("index_id") > 1) & (F.size("key_columns") > 0)) \
        .select(*scope, "index_id", "index_name", F.col("key_columns").alias("keys"))
    j = covered.join(prefixes, [*scope, "keys"]).where(F.col("index_id") != F.col("covering_index_id"))
    return j.select(*scope, "index_id", "covering_index_id", "index_name", "covering_index_name") \
            .select("server_name", "sample_ts", "database_id", "object_id", "index_id",
                    "covering_index_id", "index_name", "covering_index_name")


INDEX_KEY_OVERLAP_SQL = """
SELECT a.server_name, a.sample_ts, a.database_id, a.object_id, a.index_id,
       b.index_id AS covering_index_id, a.index_name, b.index_name AS covering_index_name
FROM index_usage_samples a JOIN index_usage_samples b
  ON a.server_name = b.server_name AND a.sample_ts = b.sample_ts AND a.database_id = b.database_id
 AND a.object_id = b.object_id AND a.index_id <> b.index_id
WHERE a.index_id > 1 AND len(a.key_columns) > 0 AND len(a.key_columns) <= len(b.key_columns)
  AND b.key_columns[1:len(a.key_columns)] = a.key_columns
"""


def recovery_models(databases: DataFrame) -> DataFrame:
    """Recovery model and state of every non-system database."""
    return databases.where(~F.col("name").isin(SYSTEM_DATABASES)).select(
        "server_name", "name", "recovery_model_desc", "state_desc")


RECOVERY_MODELS_SQL = """
SELECT server_name, name, recovery_model_desc, state_desc FROM server_databases
WHERE name NOT IN ('master', 'tempdb', 'model', 'msdb')
"""


def policy_violations(databases: DataFrame) -> DataFrame:
    """Violations of the auto-shrink policy, by flag and by status bits, one row per rule."""
    d = databases.where(F.col("database_id") > 4)
    flag = (F.col("is_auto_shrink_on") == 1) & (F.col("state_desc") == "ONLINE")
    bits = ((F.col("status").bitwiseAND(F.lit(4194304)) != 0)
            & (F.col("status").bitwiseAND(F.lit(512)) == 0))
    rules = F.array(F.when(F.coalesce(flag, F.lit(False)), F.lit("auto_shrink_flag")),
                    F.when(F.coalesce(bits, F.lit(False)), F.lit("auto_shrink_status")))
    return (d.select("server_name", "database_guid", "name", F.explode(rules).alias("rule"))
             .where(F.col("rule").isNotNull()))


POLICY_VIOLATIONS_SQL = """
SELECT server_name, database_guid, name, 'auto_shrink_flag' AS rule FROM server_databases
WHERE database_id > 4 AND is_auto_shrink_on = 1 AND state_desc = 'ONLINE'
UNION ALL
SELECT server_name, database_guid, name, 'auto_shrink_status' FROM server_databases
WHERE database_id > 4 AND (status & 4194304) <> 0 AND (status & 512) = 0
"""


def name_lookup(io_samples: DataFrame, databases: DataFrame) -> DataFrame:
    """Catalog name of each (server, database id) seen in file samples; null if unknown."""
    triples = io_samples.select("server_name", "database_id", "database_name").distinct()
    cat = databases.select("server_name", "database_id", F.col("name").alias("catalog_name"))
    j = triples.join(cat, ["server_name", "database_id"], "left")
    return j.select("server_name", "database_id", "database_name", "catalog_name",
                    F.coalesce(F.col("catalog_name") == F.col("database_name"), F.lit(False))
                     .alias("name_matches"))


NAME_LOOKUP_SQL = """
SELECT t.server_name, t.database_id, t.database_name, d.name AS catalog_name,
       coalesce(d.name = t.database_name, false) AS name_matches
FROM (SELECT DISTINCT server_name, database_id, database_name FROM file_io_samples) t
LEFT JOIN server_databases d ON d.server_name = t.server_name AND d.database_id = t.database_id
"""


def space_usage(io_samples: DataFrame) -> DataFrame:
    """Data and log size and percent of log used per database, from each file's latest sample."""
    latest = io_samples.groupBy(*FILE_KEY).agg(F.max_by(
        F.struct("database_name", "file_type", "size_pages", "used_pages"), "sample_ts").alias("r")) \
        .select(*FILE_KEY, "r.*")
    rows, log = F.col("file_type") == "ROWS", F.col("file_type") == "LOG"
    g = latest.groupBy("server_name", "database_id").agg(
        F.first("database_name").alias("database_name"),
        F.coalesce(F.sum(F.when(rows, F.col("size_pages"))), F.lit(0)).alias("data_pages"),
        F.coalesce(F.sum(F.when(log, F.col("size_pages"))), F.lit(0)).alias("log_pages"),
        F.sum(F.when(log, F.col("used_pages"))).alias("log_used"),
        F.count(F.when(log, F.lit(1))).alias("log_files"),
        F.count(F.when(log & F.col("used_pages").isNull(), F.lit(1))).alias("log_unknown"))
    pct = F.when((F.col("log_files") == 0) | (F.col("log_unknown") > 0), None).otherwise(
        F.try_divide(F.col("log_used") * 100.0, F.col("log_pages")))
    return g.select("server_name", "database_id", "database_name",
                    (F.col("data_pages") * 8 / 1024.0).alias("data_mb"),
                    (F.col("log_pages") * 8 / 1024.0).alias("log_mb"),
                    pct.alias("log_used_pct"))


SPACE_USAGE_SQL = """
WITH latest AS (SELECT * FROM file_io_samples
                QUALIFY row_number() OVER (PARTITION BY server_name, database_id, file_id
                                           ORDER BY sample_ts DESC) = 1)
SELECT server_name, database_id, any_value(database_name) AS database_name,
       coalesce(sum(size_pages) FILTER (WHERE file_type = 'ROWS'), 0) * 8 / 1024.0 AS data_mb,
       coalesce(sum(size_pages) FILTER (WHERE file_type = 'LOG'), 0) * 8 / 1024.0 AS log_mb,
       CASE WHEN count(*) FILTER (WHERE file_type = 'LOG') = 0
              OR count(*) FILTER (WHERE file_type = 'LOG' AND used_pages IS NULL) > 0 THEN NULL
            WHEN sum(size_pages) FILTER (WHERE file_type = 'LOG') = 0 THEN NULL
            ELSE 100.0 * sum(used_pages) FILTER (WHERE file_type = 'LOG')
                 / sum(size_pages) FILTER (WHERE file_type = 'LOG') END AS log_used_pct
FROM latest GROUP BY server_name, database_id
"""


def file_growth_forecast(io_samples: DataFrame, trace: DataFrame, volumes: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Days until each file's volume is full, if all files on it go on growing as in the last ``days``.

    Growth is taken from the grow and shrink events of the trace. The days are null where the
    volume doesn't grow or has no sample.
    """
    end = wall_clock(as_of)
    files = io_samples.where(F.col("sample_ts") <= end).groupBy(*FILE_KEY).agg(F.max_by(
        F.struct("database_name", "logical_name", "size_pages", F.substring("physical_name", 1, 2).alias("volume")),
        "sample_ts").alias("f")).select(*FILE_KEY, "f.*")
    recent = (F.col("start_time") >= end - F.make_dt_interval(F.lit(days))) & (F.col("start_time") < end)
    resized = distinct_by(trace.where(recent & F.col("event_class").isin(92, 93, 94, 95)), ["server_name", "event_sequence"],
                          columns=["database_id", "file_name", "event_class", "integer_data"])
    pages = F.coalesce("integer_data", F.lit(0))
    grown = resized.groupBy("server_name", "database_id", F.col("file_name").alias("logical_name")).agg(
        F.sum(F.when(F.col("event_class") <= 93, pages).otherwise(-pages)).alias("pages"))
    files = files.join(grown, ["server_name", "database_id", "logical_name"], "left").fillna(0, ["pages"])
    on_volume = files.groupBy("server_name", "volume").agg(F.sum("pages").alias("volume_pages"))
    free = volumes.where(F.col("sample_ts") <= end).groupBy("server_name", "volume").agg(
        F.max_by("available_bytes", "sample_ts").alias("free"))

    def per_day(c):
        return F.col(c) * 8 / 1024 / days

    return (files.join(on_volume.join(free, ["server_name", "volume"], "left"), ["server_name", "volume"])
            .select(*FILE_KEY, "database_name", "logical_name", "volume", (F.col("size_pages") * 8 / 1024).alias("size_mb"),
                    per_day("pages").alias("growth_mb_per_day"), per_day("volume_pages").alias("volume_growth_mb_per_day"),
                    F.when(F.col("volume_pages") > 0, F.col("free") / 1048576 / per_day("volume_pages")).alias("days_to_full")))


FILE_GROWTH_FORECAST_SQL = """
WITH f AS (SELECT *, physical_name[:2] AS volume FROM file_io_samples WHERE sample_ts <= '2026-03-03'
           QUALIFY row_number() OVER (PARTITION BY server_name, database_id, file_id ORDER BY sample_ts DESC) = 1),
v AS (SELECT * FROM volume_samples WHERE sample_ts <= '2026-03-03'
      QUALIFY row_number() OVER (PARTITION BY server_name, volume ORDER BY sample_ts DESC) = 1),
e AS (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events
      WHERE start_time >= '2026-02-01' AND start_time < '2026-03-03' AND event_class BETWEEN 92 AND 95),
g AS (SELECT f.*, coalesce((SELECT sum(CASE WHEN event_class < 94 THEN integer_data ELSE -integer_data END) FROM e
        WHERE e.server_name = f.server_name AND e.database_id = f.database_id AND e.file_name = f.logical_name), 0) AS pages FROM f),
t AS (SELECT *, pages * 8 / 1024 / 30 AS growth,
             sum(pages) OVER (PARTITION BY server_name, volume) * 8 / 1024 / 30 AS on_volume FROM g)
SELECT t.server_name, database_id, file_id, database_name, logical_name, t.volume, size_pages * 8 / 1024 AS size_mb,
       growth AS growth_mb_per_day, on_volume AS volume_growth_mb_per_day,
       CASE WHEN on_volume > 0 THEN available_bytes / 1048576 / on_volume END AS days_to_full
FROM t LEFT JOIN v ON v.server_name = t.server_name AND v.volume = t.volume
"""


def file_io_rates(io_samples: DataFrame) -> DataFrame:
    """Read/write throughput and mean latency between consecutive samples of each file."""
    s = distinct_by(io_samples, [*FILE_KEY, "sample_ts"])
    w = Window.partitionBy(*FILE_KEY).orderBy("sample_ts")
    prev = {c: F.lag(c).over(w) for c in [*IO_COUNTERS, "sample_ts"]}
    d = s.select(*FILE_KEY, "database_name", "file_type", "sample_ts",
                 *[(F.col(c) - prev[c]).alias(f"d_{c}") for c in IO_COUNTERS],
                 prev["sample_ts"].alias("prev_ts"))
    ok = F.col("prev_ts").isNotNull()
    for c in IO_COUNTERS:
        ok = ok & (F.col(f"d_{c}") >= 0)
    d = d.where(ok)
    interval = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("sample_ts")) / 1e6
    mb = 1048576.0
    return d.select(
        *FILE_KEY, "database_name", "file_type", "sample_ts", interval.alias("interval_s"),
        F.try_divide(F.col("d_num_of_bytes_read") / mb, interval).alias("read_mb_per_s"),
        F.try_divide(F.col("d_num_of_bytes_written") / mb, interval).alias("write_mb_per_s"),
        F.when(F.col("d_num_of_reads") == 0, None)
         .otherwise(F.col("d_io_stall_read_ms") / F.col("d_num_of_reads")).alias("avg_read_ms"),
        F.when(F.col("d_num_of_writes") == 0, None)
         .otherwise(F.col("d_io_stall_write_ms") / F.col("d_num_of_writes")).alias("avg_write_ms"))


FILE_IO_RATES_SQL = """
WITH s AS (SELECT DISTINCT ON (server_name, database_id, file_id, sample_ts) * FROM file_io_samples),
d AS (
  SELECT server_name, database_id, file_id, database_name, file_type, sample_ts,
         lag(sample_ts) OVER w AS prev_ts,
         num_of_reads - lag(num_of_reads) OVER w AS dr,
         num_of_bytes_read - lag(num_of_bytes_read) OVER w AS dbr,
         io_stall_read_ms - lag(io_stall_read_ms) OVER w AS dsr,
         num_of_writes - lag(num_of_writes) OVER w AS dw,
         num_of_bytes_written - lag(num_of_bytes_written) OVER w AS dbw,
         io_stall_write_ms - lag(io_stall_write_ms) OVER w AS dsw
  FROM s WINDOW w AS (PARTITION BY server_name, database_id, file_id ORDER BY sample_ts))
SELECT server_name, database_id, file_id, database_name, file_type, sample_ts,
       (epoch_us(sample_ts) - epoch_us(prev_ts)) / 1e6 AS interval_s,
       dbr / 1048576.0 / ((epoch_us(sample_ts) - epoch_us(prev_ts)) / 1e6) AS read_mb_per_s,
       dbw / 1048576.0 / ((epoch_us(sample_ts) - epoch_us(prev_ts)) / 1e6) AS write_mb_per_s,
       CASE WHEN dr = 0 THEN NULL ELSE dsr / dr END AS avg_read_ms,
       CASE WHEN dw = 0 THEN NULL ELSE dsw / dw END AS avg_write_ms
FROM d
WHERE prev_ts IS NOT NULL AND dr >= 0 AND dbr >= 0 AND dsr >= 0 AND dw >= 0 AND dbw >= 0 AND dsw >= 0
"""


def index_growth(indexes: DataFrame) -> DataFrame:
    """Change in rows and pages of every index between consecutive samples.

    A window per index (its few sample days) pairs each sample with the one
    before; the first sample of an index has no row.
    """
    key = ["server_name", "database_id", "object_id", "index_id"]
    w = Window.partitionBy(*key).orderBy("sample_ts")
    x = indexes.select(*key, "sample_ts", "database_name", "object_name", "index_name",
                       "row_count", "page_count",
                       F.lag("sample_ts").over(w).alias("prev_ts"),
                       F.lag("row_count").over(w).alias("prev_rows"),
                       F.lag("page_count").over(w).alias("prev_pages"))
    days = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("sample_ts")) / 86_400_000_000
    return x.where(F.col("prev_ts").isNotNull()).select(
        *key, "sample_ts", "database_name", "object_name", "index_name", days.alias("days"),
        (F.col("row_count") - F.col("prev_rows")).alias("rows_change"),
        (F.col("page_count") - F.col("prev_pages")).alias("pages_change"),
        F.try_divide((F.col("page_count") - F.col("prev_pages")) * 8 / 1024.0, days).alias("mb_per_day"))


INDEX_GROWTH_SQL = """
SELECT server_name, database_id, object_id, index_id, sample_ts, database_name, object_name, index_name,
       days, row_count - prev_rows AS rows_change, page_count - prev_pages AS pages_change,
       CASE WHEN days = 0 THEN NULL ELSE (page_count - prev_pages) * 8 / 1024.0 / days END AS mb_per_day
FROM (SELECT *, lag(sample_ts) OVER w AS prev_ts, lag(row_count) OVER w AS prev_rows,
             lag(page_count) OVER w AS prev_pages,
             (epoch_us(sample_ts) - epoch_us(lag(sample_ts) OVER w)) / 86400000000.0 AS days
      FROM index_usage_samples
      WINDOW w AS (PARTITION BY server_name, database_id, object_id, index_id ORDER BY sample_ts))
WHERE prev_ts IS NOT NULL
"""


# --------------------------------------------------------------------------- jobs over a folder

def _idx(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "index_usage_samples")


def run_catalog_search(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_search(_idx(spark, folder), "%order%")


def run_empty_tables(spark: SparkSession, folder: str) -> DataFrame:
    return empty_tables(_idx(spark, folder))


def run_index_usage(spark: SparkSession, folder: str) -> DataFrame:
    return index_usage(_idx(spark, folder))


def run_unused_indexes(spark: SparkSession, folder: str) -> DataFrame:
    return unused_indexes(_idx(spark, folder))


def run_fragmentation_advice(spark: SparkSession, folder: str) -> DataFrame:
    return fragmentation_advice(_idx(spark, folder))


def run_index_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return index_key_overlap(_idx(spark, folder))


def run_recovery_models(spark: SparkSession, folder: str) -> DataFrame:
    return recovery_models(read_table(spark, folder, "server_databases"))


def run_policy_violations(spark: SparkSession, folder: str) -> DataFrame:
    return policy_violations(read_table(spark, folder, "server_databases"))


def run_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return name_lookup(read_table(spark, folder, "file_io_samples"),
                       read_table(spark, folder, "server_databases"))


def run_space_usage(spark: SparkSession, folder: str) -> DataFrame:
    return space_usage(read_table(spark, folder, "file_io_samples"))


def run_file_growth_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return file_growth_forecast(*[read_table(spark, folder, t) for t in ("file_io_samples", "trace_events", "volume_samples")],
                                as_of="2026-03-03 00:00:00")


def run_file_io_rates(spark: SparkSession, folder: str) -> DataFrame:
    return file_io_rates(read_table(spark, folder, "file_io_samples"))


def run_index_growth(spark: SparkSession, folder: str) -> DataFrame:
    return index_growth(_idx(spark, folder))
