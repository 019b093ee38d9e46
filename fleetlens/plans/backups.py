"""Backup, restore and availability reports over the fleet's catalogs.

Backup history is matched to databases on ``database_guid``, which stays
unique across servers (names and ids do not). Restore chains follow log
backups link by link (``first_lsn`` = previous ``last_lsn``) with distributed
pointer jumping, so a long log chain costs a logarithmic number of joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import quote_name, wall_clock
from fleetlens.operators.graph import walk_from
from fleetlens.operators.tables import write_new_version
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table, table_path

HISTORY_COLUMNS = ["backup_set_id", "server_name", "database_name", "database_guid", "type",
                   "is_copy_only", "position", "backup_start_date", "backup_finish_date",
                   "first_lsn", "last_lsn", "checkpoint_lsn", "database_backup_lsn",
                   "backup_size", "compressed_backup_size", "physical_device_name",
                   "recovery_model", "user_name"]


def _to_nul(c="physical_device_name"):
    return F.coalesce(F.upper(F.col(c)) == "NUL", F.lit(False))


def latest_backup(databases: DataFrame, history: DataFrame) -> DataFrame:
    """Most recent backup set of every database (except tempdb), or a flag that it has none."""
    last = history.groupBy("database_guid").agg(F.max_by(
        F.struct("backup_set_id", "type", "position", "backup_finish_date"),
        "backup_set_id").alias("b"))
    d = databases.where(F.col("name") != "tempdb")
    j = d.join(last, "database_guid", "left")
    return j.select("server_name", "database_guid", F.col("name").alias("database_name"),
                    F.col("b").isNotNull().alias("has_backup"),
                    F.col("b.backup_set_id"), F.col("b.type"), F.col("b.position"),
                    F.col("b.backup_finish_date"))


LATEST_BACKUP_SQL = """
SELECT d.server_name, d.database_guid, d.name AS database_name, b.backup_set_id IS NOT NULL AS has_backup,
       b.backup_set_id, b.type, b.position, b.backup_finish_date
FROM server_databases d
LEFT JOIN (SELECT * FROM backup_history
           QUALIFY row_number() OVER (PARTITION BY database_guid ORDER BY backup_set_id DESC) = 1) b
  ON b.database_guid = d.database_guid
WHERE d.name <> 'tempdb'
"""


def backup_history_report(history: DataFrame, since=None, until=None) -> DataFrame:
    """Backups finished in a period with duration, sizes, compression ratio and device."""
    h = history
    if since is not None:
        h = h.where(F.col("backup_finish_date") >= wall_clock(since))
    if until is not None:
        h = h.where(F.col("backup_finish_date") <= wall_clock(until))
    mib = F.lit(1048576.0)
    return (h.select(
                "backup_set_id", "server_name", "database_name", "type", "is_copy_only",
                "backup_finish_date",
                (F.timestamp_diff("MICROSECOND", F.col("backup_start_date"),
                                  F.col("backup_finish_date")) / 1e6).alias("duration_s"),
                (F.col("backup_size") / mib).alias("size_mb"),
                (F.col("compressed_backup_size") / mib).alias("compressed_mb"),
                F.when(F.col("compressed_backup_size") == 0, None)
                 .otherwise(F.col("backup_size") / F.col("compressed_backup_size"))
                 .alias("compression_ratio"),
                "physical_device_name", _to_nul().alias("to_nul"))
              .orderBy("server_name", "database_name", "backup_finish_date"))


BACKUP_HISTORY_REPORT_SQL = """
SELECT backup_set_id, server_name, database_name, type, is_copy_only, backup_finish_date,
       (epoch_us(backup_finish_date) - epoch_us(backup_start_date)) / 1e6 AS duration_s,
       backup_size / 1048576.0 AS size_mb, compressed_backup_size / 1048576.0 AS compressed_mb,
       CASE WHEN compressed_backup_size = 0 THEN NULL
            ELSE backup_size / compressed_backup_size END AS compression_ratio,
       physical_device_name, coalesce(upper(physical_device_name) = 'NUL', false) AS to_nul
FROM backup_history
WHERE backup_finish_date >= TIMESTAMP '2026-02-08 00:00:00'
  AND backup_finish_date <= TIMESTAMP '2026-02-22 23:59:59'
ORDER BY server_name, database_name, backup_finish_date
"""


def restore_chain(history: DataFrame, stop_at) -> DataFrame:
    """Backups that restore each database to ``stop_at``: full, differential, then logs."""
    stop = wall_clock(stop_at)
    h = history.select(*HISTORY_COLUMNS)

    def pick(df, keys):
        latest = F.max_by(F.struct(*HISTORY_COLUMNS),
                          F.struct("backup_finish_date", "backup_set_id"))
        return df.groupBy(*keys).agg(latest.alias("r")).select("r.*")

    full = pick(h.where((F.col("type") == "D") & (F.col("is_copy_only") == 0)
                        & (F.col("backup_finish_date") <= stop)), ["database_guid"])
    diff_c = h.where((F.col("type") == "I") & (F.col("backup_finish_date") <= stop)).alias("i") \
        .join(full.select("database_guid", F.col("checkpoint_lsn").alias("f_ckpt")), "database_guid") \
        .where(F.col("database_backup_lsn") == F.col("f_ckpt")).drop("f_ckpt")
    diff = pick(diff_c, ["database_guid"])
    base_last = (full.select("database_guid", F.col("last_lsn").alias("fl"))
                     .join(diff.select("database_guid", F.col("last_lsn").alias("dl")),
                           "database_guid", "left")
                     .select("database_guid", F.coalesce("dl", "fl").alias("base_last")))
    logs = h.where(F.col("type") == "L")
    # The log that starts the chain: it spans the base's last LSN (highest id wins).
    first_c = logs.join(base_last, "database_guid").where(
        (F.col("first_lsn") <= F.col("base_last")) & (F.col("base_last") < F.col("last_lsn")))
    first = first_c.groupBy("database_guid").agg(
        F.max_by(F.struct(*HISTORY_COLUMNS), "backup_set_id").alias("r")).select("r.*") \
        .where(~_to_nul())
    # Each log's successor: the highest-id log starting where it ends, unless that
    # one was discarded to NUL; a log finishing at or after stop_at ends the chain.
    chosen = logs.groupBy("database_guid", "first_lsn").agg(
        F.max_by(F.struct("backup_set_id", "physical_device_name", "backup_finish_date"), "backup_set_id").alias("c")) \
        .where(F.coalesce(F.upper(F.col("c.physical_device_name")) != "NUL", F.lit(True))) \
        .select("database_guid", F.col("first_lsn").alias("last_lsn"),
                F.col("c.backup_set_id").alias("next_id"), F.col("c.backup_finish_date").alias("next_finish"))
    # Only logs past the base can be on its chain, and only those finishing before
    # stop_at can lead further.
    edges = (logs.where(F.col("backup_finish_date") < stop)
                 .join(base_last, "database_guid")
                 .where(F.col("last_lsn") > F.col("base_last"))
                 .select("database_guid", "last_lsn", "backup_set_id", "backup_finish_date")
                 .join(chosen, ["database_guid", "last_lsn"])
                 # An empty log starts where it ends; a later log follows, never itself.
                 .where(F.struct("next_finish", "next_id") > F.struct("backup_finish_date", "backup_set_id"))
                 .select("database_guid", "backup_set_id", "next_id"))
    walk = walk_from(first.select("database_guid", "backup_set_id"), edges,
                     ["database_guid"], "backup_set_id", "next_id")
    chain_logs = walk.join(h, ["database_guid", "backup_set_id"]) \
        .select(*HISTORY_COLUMNS, (F.col("pos") + 3).alias("ord"))
    parts = (full.withColumn("ord", F.lit(1).cast("long"))
                 .unionByName(diff.withColumn("ord", F.lit(2).cast("long")))
                 .unionByName(chain_logs))
    steps = parts.withColumn("step", F.row_number().over(
        Window.partitionBy("database_guid").orderBy("ord")))
    last = steps.groupBy("database_guid").agg(
        F.max_by("backup_finish_date", "step").alias("__last_finish"))
    out = steps.join(last, "database_guid")
    return out.select("database_guid", F.col("step").cast("int"), "server_name", "database_name",
                      "backup_set_id", "type", "first_lsn", "last_lsn", "backup_finish_date",
                      "physical_device_name", (F.col("__last_finish") >= stop).alias("reaches_stop_at"))


RESTORE_CHAIN_SQL = """
WITH RECURSIVE h AS (SELECT * FROM backup_history),
full_b AS (SELECT * FROM h WHERE type = 'D' AND is_copy_only = 0
             AND backup_finish_date <= TIMESTAMP '2026-02-20 12:00:00'
           QUALIFY row_number() OVER (PARTITION BY database_guid
                                      ORDER BY backup_finish_date DESC, backup_set_id DESC) = 1),
diff_b AS (SELECT i.* FROM h i JOIN full_b f ON f.database_guid = i.database_guid
             AND i.database_backup_lsn = f.checkpoint_lsn
           WHERE i.type = 'I' AND i.backup_finish_date <= TIMESTAMP '2026-02-20 12:00:00'
           QUALIFY row_number() OVER (PARTITION BY i.database_guid
                                      ORDER BY i.backup_finish_date DESC, i.backup_set_id DESC) = 1),
base AS (SELECT f.database_guid, coalesce(d.last_lsn, f.last_lsn) AS base_last
         FROM full_b f LEFT JOIN diff_b d USING (database_guid)),
first_log AS (SELECT l.* FROM h l JOIN base b USING (database_guid)
              WHERE l.type = 'L' AND l.first_lsn <= b.base_last AND b.base_last < l.last_lsn
              QUALIFY row_number() OVER (PARTITION BY l.database_guid ORDER BY l.backup_set_id DESC) = 1),
chosen AS (SELECT * FROM h WHERE type = 'L'
           QUALIFY row_number() OVER (PARTITION BY database_guid, first_lsn ORDER BY backup_set_id DESC) = 1),
chain AS (
  SELECT f.*, 3 AS ord FROM first_log f WHERE coalesce(upper(f.physical_device_name) <> 'NUL', true)
  UNION ALL
  SELECT c.*, ch.ord + 1 FROM chain ch JOIN chosen c ON c.database_guid = ch.database_guid
    AND c.first_lsn = ch.last_lsn
  WHERE ch.backup_finish_date < TIMESTAMP '2026-02-20 12:00:00'
    AND coalesce(upper(c.physical_device_name) <> 'NUL', true)),
parts AS (SELECT *, 1 AS ord FROM full_b UNION ALL SELECT *, 2 AS ord FROM diff_b
          UNION ALL SELECT * FROM chain),
steps AS (SELECT *, row_number() OVER (PARTITION BY database_guid ORDER BY ord) AS step FROM parts)
SELECT database_guid, CAST(step AS INTEGER) AS step, server_name, database_name, backup_set_id, type,
       first_lsn, last_lsn, backup_finish_date, physical_device_name,
       (last_value(backup_finish_date) OVER (PARTITION BY database_guid ORDER BY step
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) >= TIMESTAMP '2026-02-20 12:00:00'
         AS reaches_stop_at
FROM steps
"""


def replica_readiness(databases: DataFrame, history: DataFrame) -> DataFrame:
    """Which user databases can seed a replica: full recovery and a full backup."""
    fulls = history.where((F.col("type") == "D") & (F.col("is_copy_only") == 0)) \
        .select("database_guid").distinct().withColumn("has_full_backup", F.lit(True))
    d = databases.where(F.col("database_id") > 4).join(fulls, "database_guid", "left") \
        .withColumn("has_full_backup", F.coalesce("has_full_backup", F.lit(False)))
    reason = (F.when(F.coalesce(F.col("recovery_model_desc") != "FULL", F.lit(True)),
                     "not full recovery")
               .when(~F.col("has_full_backup"), "no full backup").otherwise("ready"))
    return d.select("database_guid", "server_name", "name", "recovery_model_desc",
                    "has_full_backup", (reason == "ready").alias("ready"), reason.alias("reason"))


REPLICA_READINESS_SQL = """
SELECT d.database_guid, d.server_name, d.name, d.recovery_model_desc,
       coalesce(f.has_full, false) AS has_full_backup,
       CASE WHEN coalesce(d.recovery_model_desc <> 'FULL', true) THEN 'not full recovery'
            WHEN NOT coalesce(f.has_full, false) THEN 'no full backup' ELSE 'ready' END = 'ready' AS ready,
       CASE WHEN coalesce(d.recovery_model_desc <> 'FULL', true) THEN 'not full recovery'
            WHEN NOT coalesce(f.has_full, false) THEN 'no full backup' ELSE 'ready' END AS reason
FROM server_databases d
LEFT JOIN (SELECT DISTINCT database_guid, true AS has_full FROM backup_history
           WHERE type = 'D' AND is_copy_only = 0) f USING (database_guid)
WHERE d.database_id > 4
"""


def backup_compliance(databases: DataFrame, history: DataFrame, as_of,
                      full_max_hours: int = 168, log_max_hours: int = 4) -> DataFrame:
    """Online user databases whose last full or log backup is older than allowed."""
    t = wall_clock(as_of)
    h = history.where(F.col("backup_finish_date") <= t)
    last = h.groupBy("database_guid").agg(
        F.max(F.when(F.col("type") == "D", F.col("backup_finish_date"))).alias("last_full"),
        F.max(F.when(F.col("type") == "I", F.col("backup_finish_date"))).alias("last_diff"),
        F.max(F.when(F.col("type") == "L", F.col("backup_finish_date"))).alias("last_log"))
    d = databases.where((F.col("database_id") > 4) & (F.col("state_desc") == "ONLINE")) \
        .join(last, "database_guid", "left")
    full_limit = F.timestamp_add("HOUR", F.lit(-full_max_hours), t)
    log_limit = F.timestamp_add("HOUR", F.lit(-log_max_hours), t)
    full_late = F.col("last_full").isNull() | (F.col("last_full") < full_limit)
    logged = F.coalesce(F.col("recovery_model_desc").isin("FULL", "BULK_LOGGED"), F.lit(False))
    log_late = logged & (F.col("last_log").isNull() | (F.col("last_log") < log_limit))
    return d.select("database_guid", "server_name", "name", "recovery_model_desc", "last_full",
                    "last_diff", "last_log", full_late.alias("full_late"),
                    log_late.alias("log_late"))


BACKUP_COMPLIANCE_SQL = """
WITH last AS (
  SELECT database_guid,
         max(backup_finish_date) FILTER (WHERE type = 'D') AS last_full,
         max(backup_finish_date) FILTER (WHERE type = 'I') AS last_diff,
         max(backup_finish_date) FILTER (WHERE type = 'L') AS last_log
  FROM backup_history WHERE backup_finish_date <= TIMESTAMP '2026-03-01 00:00:00'
  GROUP BY database_guid)
SELECT d.database_guid, d.server_name, d.name, d.recovery_model_desc, l.last_full, l.last_diff, l.last_log,
       l.last_full IS NULL OR l.last_full < TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 168 HOUR AS full_late,
       coalesce(d.recovery_model_desc IN ('FULL', 'BULK_LOGGED'), false)
         AND (l.last_log IS NULL OR l.last_log < TIMESTAMP '2026-03-01 00:00:00' - INTERVAL 4 HOUR) AS log_late
FROM server_databases d LEFT JOIN last l USING (database_guid)
WHERE d.database_id > 4 AND d.state_desc = 'ONLINE'
"""


def log_shipping_status(databases: DataFrame, as_of) -> DataFrame:
    """Log shipping state per database and how far backups and restores lag ``as_of``."""
    d = databases.where(F.col("log_shipping_role").isNotNull())
    prim = F.upper("log_shipping_role") == "PRIMARY"
    sec = F.upper("log_shipping_role") == "SECONDARY"
    t = wall_clock(as_of)

    def only(cond, c):
        return F.when(cond, c)

    def mins(c):
        return (F.timestamp_diff("MICROSECOND", F.col(c), t) / 60_000_000).cast("bigint")

    return d.select(
        "database_guid", "server_name", "name", "log_shipping_role", "log_shipping_partner",
        only(prim, F.col("last_backup_file")).alias("last_backup_file"),
        only(prim, F.col("last_backup_date")).alias("last_backup_date"),
        only(prim, mins("last_backup_date")).alias("backup_age_minutes"),
        only(sec, F.col("last_copied_file")).alias("last_copied_file"),
        only(sec, F.col("last_restored_file")).alias("last_restored_file"),
        only(sec, F.col("last_restored_date")).alias("last_restored_date"),
        only(sec, mins("last_restored_date")).alias("restore_age_minutes"),
        only(sec, F.col("last_restored_file") != F.col("last_copied_file")).alias("restore_behind"))


LOG_SHIPPING_STATUS_SQL = """
SELECT database_guid, server_name, name, log_shipping_role, log_shipping_partner,
  CASE WHEN upper(log_shipping_role) = 'PRIMARY' THEN last_backup_file END AS last_backup_file,
  CASE WHEN upper(log_shipping_role) = 'PRIMARY' THEN last_backup_date END AS last_backup_date,
  CASE WHEN upper(log_shipping_role) = 'PRIMARY' THEN
    CAST(trunc((epoch_us(TIMESTAMP '2026-03-01 00:00:00') - epoch_us(last_backup_date)) / 60000000) AS BIGINT) END AS backup_age_minutes,
  CASE WHEN upper(log_shipping_role) = 'SECONDARY' THEN last_copied_file END AS last_copied_file,
  CASE WHEN upper(log_shipping_role) = 'SECONDARY' THEN last_restored_file END AS last_restored_file,
  CASE WHEN upper(log_shipping_role) = 'SECONDARY' THEN last_restored_date END AS last_restored_date,
  CASE WHEN upper(log_shipping_role) = 'SECONDARY' THEN
    CAST(trunc((epoch_us(TIMESTAMP '2026-03-01 00:00:00') - epoch_us(last_restored_date)) / 60000000) AS BIGINT) END AS restore_age_minutes,
  CASE WHEN upper(log_shipping_role) = 'SECONDARY' THEN last_restored_file <> last_copied_file END AS restore_behind
FROM server_databases WHERE log_shipping_role IS NOT NULL
"""


def mirroring_status(databases: DataFrame) -> DataFrame:
    """Mirrored databases with role, state, safety, partner, queue and endpoint state."""
    d = databases.where(F.col("mirroring_state_desc").isNotNull())

    def flag(c, v):
        return F.coalesce(F.col(c) == v, F.lit(False))

    return d.select("database_guid", "server_name", "name", "mirroring_role_desc",
                    "mirroring_state_desc", "mirroring_safety_level_desc",
                    "mirroring_partner_name", "mirroring_partner_instance",
                    "mirroring_redo_queue_kb", "mirroring_endpoint_state",
                    flag("mirroring_safety_level_desc", "FULL").alias("is_synchronous"),
                    flag("mirroring_safety_level_desc", "OFF").alias("is_asynchronous"),
                    flag("mirroring_state_desc", "SYNCHRONIZED").alias("is_synchronized"))


MIRRORING_STATUS_SQL = """
SELECT database_guid, server_name, name, mirroring_role_desc, mirroring_state_desc,
       mirroring_safety_level_desc, mirroring_partner_name, mirroring_partner_instance,
       mirroring_redo_queue_kb, mirroring_endpoint_state,
       coalesce(mirroring_safety_level_desc = 'FULL', false) AS is_synchronous,
       coalesce(mirroring_safety_level_desc = 'OFF', false) AS is_asynchronous,
       coalesce(mirroring_state_desc = 'SYNCHRONIZED', false) AS is_synchronized
FROM server_databases WHERE mirroring_state_desc IS NOT NULL
"""


def mirroring_actions(databases: DataFrame) -> DataFrame:
    """Mirroring actions each principal qualifies for, with the command text (not run)."""
    d = databases.where(F.col("mirroring_role_desc") == "PRINCIPAL")
    safety, state = F.col("mirroring_safety_level_desc"), F.col("mirroring_state_desc")
    rules = [("set_async", safety == "FULL", "SAFETY OFF"),
             ("set_sync", safety == "OFF", "SAFETY FULL"),
             ("suspend", state != "SUSPENDED", "SUSPEND"),
             ("resume", state == "SUSPENDED", "RESUME"),
             ("failover", (safety == "FULL") & (state == "SYNCHRONIZED"), "FAILOVER")]
    prefix = F.concat(F.lit("ALTER DATABASE "), quote_name("name"), F.lit(" SET PARTNER "))
    options = F.array(*[F.when(F.coalesce(cond, F.lit(False)),
                               F.struct(F.lit(a).alias("action"),
                                        F.concat(prefix, F.lit(sfx)).alias("command")))
                        for a, cond, sfx in rules])
    return (d.select("database_guid", "server_name", "name", F.explode(options).alias("o"))
             .where(F.col("o").isNotNull())
             .select("database_guid", "server_name", "name", "o.action", "o.command"))


MIRRORING_ACTIONS_SQL = """
WITH d AS (SELECT *, 'ALTER DATABASE [' || replace(name, ']', ']]') || '] SET PARTNER ' AS p
           FROM server_databases WHERE mirroring_role_desc = 'PRINCIPAL')
SELECT database_guid, server_name, name, 'set_async' AS action, p || 'SAFETY OFF' AS command FROM d WHERE mirroring_safety_level_desc = 'FULL'
UNION ALL SELECT database_guid, server_name, name, 'set_sync', p || 'SAFETY FULL' FROM d WHERE mirroring_safety_level_desc = 'OFF'
UNION ALL SELECT database_guid, server_name, name, 'suspend', p || 'SUSPEND' FROM d WHERE mirroring_state_desc <> 'SUSPENDED'
UNION ALL SELECT database_guid, server_name, name, 'resume', p || 'RESUME' FROM d WHERE mirroring_state_desc = 'SUSPENDED'
UNION ALL SELECT database_guid, server_name, name, 'failover', p || 'FAILOVER' FROM d
  WHERE mirroring_safety_level_desc = 'FULL' AND mirroring_state_desc = 'SYNCHRONIZED'
"""


def backup_size_trend(history: DataFrame) -> DataFrame:
    """Full backups of each database over time: size, duration and growth since the previous one.

    Copy-only backups are left out, as they are not part of the regular series.
    """
    full = history.where((F.col("type") == "D") & (F.col("is_copy_only") == 0))
    w = Window.partitionBy("database_guid").orderBy("backup_finish_date", "backup_set_id")
    mb = F.col("backup_size") / 1048576.0
    prev = F.lag(mb).over(w)
    return full.select(
        "database_guid", "server_name", "database_name", "backup_set_id", "backup_finish_date",
        mb.alias("size_mb"),
        (F.timestamp_diff("MICROSECOND", F.col("backup_start_date"), F.col("backup_finish_date"))
         / 1e6).alias("duration_s"),
        prev.alias("previous_size_mb"),
        F.when(prev.isNull() | (prev == 0), None).otherwise(100.0 * (mb - prev) / prev)
         .alias("growth_pct"))


BACKUP_SIZE_TREND_SQL = """
SELECT database_guid, server_name, database_name, backup_set_id, backup_finish_date,
       backup_size / 1048576.0 AS size_mb,
       (epoch_us(backup_finish_date) - epoch_us(backup_start_date)) / 1e6 AS duration_s,
       lag(backup_size / 1048576.0) OVER w AS previous_size_mb,
       CASE WHEN coalesce(lag(backup_size) OVER w, 0) = 0 THEN NULL
            ELSE 100.0 * (backup_size / 1048576.0 - lag(backup_size / 1048576.0) OVER w)
                 / (lag(backup_size / 1048576.0) OVER w) END AS growth_pct
FROM backup_history WHERE type = 'D' AND is_copy_only = 0
WINDOW w AS (PARTITION BY database_guid ORDER BY backup_finish_date, backup_set_id)
"""


def history_cleanup(history: DataFrame, cutoff=None, database_name: str | None = None) -> DataFrame:
    """Backup history without rows older than ``cutoff`` or belonging to one database."""
    drop = F.lit(False)
    if cutoff is not None:
        drop = drop | F.coalesce(F.col("backup_finish_date") < wall_clock(cutoff),
                                 F.lit(False))
    if database_name is not None:
        drop = drop | F.coalesce(F.col("database_name") == F.lit(database_name), F.lit(False))
    return history.where(~drop).select(*HISTORY_COLUMNS)


HISTORY_CLEANUP_SQL = """
SELECT backup_set_id, server_name, database_name, database_guid, type, is_copy_only, position,
       backup_start_date, backup_finish_date, first_lsn, last_lsn, checkpoint_lsn,
       database_backup_lsn, backup_size, compressed_backup_size, physical_device_name,
       recovery_model, user_name
FROM backup_history
WHERE NOT (coalesce(backup_finish_date < TIMESTAMP '2026-02-10 00:00:00', false)
           OR coalesce(database_name = 'Portal', false))
"""


def write_cleaned_history(spark: SparkSession, source: str, target: str, cutoff=None,
                          database_name: str | None = None) -> DataFrame:
    """Write the cleaned history as a new table version at ``target`` and read it back."""
    cleaned = history_cleanup(spark.read.parquet(source), cutoff, database_name)
    return write_new_version(cleaned, source, target)


# --------------------------------------------------------------------------- jobs over a folder

AS_OF = dt.datetime(2026, 3, 1)
STOP_AT = dt.datetime(2026, 2, 20, 12)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def run_latest_backup(spark: SparkSession, folder: str) -> DataFrame:
    return latest_backup(_t(spark, folder, "server_databases"), _t(spark, folder, "backup_history"))


def run_backup_history_report(spark: SparkSession, folder: str) -> DataFrame:
    return backup_history_report(_t(spark, folder, "backup_history"),
                                 dt.datetime(2026, 2, 8), dt.datetime(2026, 2, 22, 23, 59, 59))


def run_restore_chain(spark: SparkSession, folder: str) -> DataFrame:
    return restore_chain(_t(spark, folder, "backup_history"), STOP_AT)


def run_replica_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return replica_readiness(_t(spark, folder, "server_databases"),
                             _t(spark, folder, "backup_history"))


def run_backup_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return backup_compliance(_t(spark, folder, "server_databases"),
                             _t(spark, folder, "backup_history"), AS_OF)


def run_log_shipping_status(spark: SparkSession, folder: str) -> DataFrame:
    return log_shipping_status(_t(spark, folder, "server_databases"), AS_OF)


def run_mirroring_status(spark: SparkSession, folder: str) -> DataFrame:
    return mirroring_status(_t(spark, folder, "server_databases"))


def run_mirroring_actions(spark: SparkSession, folder: str) -> DataFrame:
    return mirroring_actions(_t(spark, folder, "server_databases"))


def run_history_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    return write_cleaned_history(spark, table_path(folder, "backup_history"),
                                 scratch_path(spark, "backup_history"),
                                 dt.datetime(2026, 2, 10), "Portal")


def run_backup_size_trend(spark: SparkSession, folder: str) -> DataFrame:
    return backup_size_trend(_t(spark, folder, "backup_history"))
