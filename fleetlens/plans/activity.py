"""Reports over activity snapshots: sessions, requests, waits and blocking.

A snapshot is all rows of one (server_name, sample_ts); repeated rows of a
session in a snapshot are identical copies and count once. Blocking is a
functional graph inside each snapshot (every session waits on at most one
blocker), resolved with distributed pointer doubling rather than a per-snapshot
loop, so long chains and cycles cost a logarithmic number of join rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import iso_seconds
from fleetlens.operators.graph import follow_pointers
from fleetlens.operators.relational import distinct_by
from fleetlens.sources.tables import read_table

SNAPSHOT = ["server_name", "sample_ts"]
SESSION_KEY = ["server_name", "sample_ts", "session_id"]

# Long-running maintenance commands whose progress the engine reports, exactly as
# they appear in the command column.
PROGRESS_COMMANDS = ["RESTORE VERIFYON", "RESTORE DATABASE", "BACKUP DATABASE", "RESTORE LOG",
                     "BACKUP LOG", "RESTORE HEADERON", "DbccFilesCompact"]


def clean_snapshots(snapshots: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per session per snapshot, with the given columns."""
    return distinct_by(snapshots, SESSION_KEY, columns=columns)


def _blocked():
    b = F.col("blocking_session_id")
    return (b > 0) & (b != F.col("session_id"))


def _dec2(x) -> F.Column:
    return F.round(x, 2).cast("decimal(10,2)")


def operation_progress(snapshots: DataFrame,
                       commands: Sequence[str] = tuple(PROGRESS_COMMANDS)) -> DataFrame:
    """Progress of backup, restore and file-compact commands seen in snapshots."""
    s = clean_snapshots(snapshots, ["command", "percent_complete", "total_elapsed_ms",
                                    "estimated_completion_ms"]) \
        .where(F.col("command").isin(list(commands)))

    def ms(c):
        return F.col(c).cast("decimal(20,0)")

    finish = F.timestamp_add("MILLISECOND", F.col("estimated_completion_ms"), F.col("sample_ts"))
    return s.select(
        "server_name", "sample_ts", "session_id", "command",
        _dec2(F.col("percent_complete")).alias("percent_done"),
        _dec2(ms("total_elapsed_ms") / 60000).alias("elapsed_minutes"),
        iso_seconds(finish).alias("estimated_finish"),
        _dec2(ms("estimated_completion_ms") / 60000).alias("minutes_left"),
        _dec2(ms("estimated_completion_ms") / 3600000).alias("hours_left"))


OPERATION_PROGRESS_SQL = """
SELECT server_name, sample_ts, session_id, command,
       CAST(round(percent_complete, 2) AS DECIMAL(10,2)) AS percent_done,
       CAST(round(CAST(total_elapsed_ms AS DECIMAL(38,10)) / 60000, 2) AS DECIMAL(10,2)) AS elapsed_minutes,
       strftime(sample_ts + to_milliseconds(estimated_completion_ms), '%Y-%m-%d %H:%M:%S') AS estimated_finish,
       CAST(round(CAST(estimated_completion_ms AS DECIMAL(38,10)) / 60000, 2) AS DECIMAL(10,2)) AS minutes_left,
       CAST(round(CAST(estimated_completion_ms AS DECIMAL(38,10)) / 3600000, 2) AS DECIMAL(10,2)) AS hours_left
FROM (SELECT DISTINCT ON (server_name, sample_ts, session_id) * FROM activity_snapshots)
WHERE command IN ('RESTORE VERIFYON', 'RESTORE DATABASE', 'BACKUP DATABASE', 'RESTORE LOG',
                  'BACKUP LOG', 'RESTORE HEADERON', 'DbccFilesCompact')
"""


def connection_summary(snapshots: DataFrame, min_count: int = 1) -> DataFrame:
    """User connections per snapshot by client address, host and program."""
    s = clean_snapshots(snapshots, ["is_user_process", "client_net_address", "host_name",
                                    "program_name"]).where(F.col("is_user_process") == 1)
    # After de-duplication a session appears once per snapshot, so counting rows
    # counts distinct sessions without a distinct aggregation.
    g = s.groupBy("server_name", "sample_ts", "client_net_address", "host_name", "program_name") \
         .agg(F.count(F.lit(1)).alias("connections"))
    return g.where(F.col("connections") >= min_count)


CONNECTION_SUMMARY_SQL = """
SELECT server_name, sample_ts, client_net_address, host_name, program_name,
       count(DISTINCT session_id) AS connections
FROM (SELECT DISTINCT ON (server_name, sample_ts, session_id) * FROM activity_snapshots)
WHERE is_user_process = 1
GROUP BY ALL
HAVING count(DISTINCT session_id) >= 1
"""


def session_last_statement(snapshots: DataFrame, program_prefix: str | None) -> DataFrame:
    """Latest snapshot row of each session, for programs starting with a prefix."""
    cols = ["sample_ts", "login_name", "host_name", "program_name", "client_net_address",
            "last_sql_text"]
    latest = (snapshots.groupBy("server_name", "session_id")
                       .agg(F.max_by(F.struct(*cols), "sample_ts").alias("r"))
                       .select("server_name", "session_id", *[F.col(f"r.{c}").alias(c) for c in cols]))
    if program_prefix is not None:
        latest = latest.where(F.lower("program_name").startswith(program_prefix.lower()))
    return latest


SESSION_LAST_STATEMENT_SQL = """
SELECT server_name, session_id, sample_ts, login_name, host_name, program_name,
       client_net_address, last_sql_text
FROM (SELECT *, row_number() OVER (PARTITION BY server_name, session_id ORDER BY sample_ts DESC) AS rn
      FROM activity_snapshots)
WHERE rn = 1 AND starts_with(lower(program_name), 'ledger')
"""


def blocking_pairs(snapshots: DataFrame) -> DataFrame:
    """Each blocked session with its blocker in the same snapshot and both statements."""
    s = clean_snapshots(snapshots, ["blocking_session_id", "database_name", "wait_type",
                                    "wait_time_ms", "lock_mode", "wait_resource", "login_name",
                                    "last_sql_text"])
    waiters = s.where(_blocked())
    blockers = s.select(*SNAPSHOT, F.col("session_id").alias("blocking_session_id"),
                        F.col("login_name").alias("blocker_login"),
                        F.col("last_sql_text").alias("blocker_text"))
    # Every session may be a blocker. Their texts take little room in files, where most are
    # repeats, but would be sent in full to the driver and every task if the side were broadcast.
    j = waiters.join(blockers.hint("merge"), [*SNAPSHOT, "blocking_session_id"])
    return j.select("server_name", "sample_ts", F.col("session_id").alias("waiter_session_id"),
                    F.col("blocking_session_id").alias("blocker_session_id"), "database_name",
                    "wait_type", "wait_time_ms", "lock_mode", "wait_resource",
                    F.col("login_name").alias("waiter_login"),
                    F.col("last_sql_text").alias("waiter_text"), "blocker_login", "blocker_text")


BLOCKING_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT ON (server_name, sample_ts, session_id) * FROM activity_snapshots)
SELECT w.server_name, w.sample_ts, w.session_id AS waiter_session_id,
       w.blocking_session_id AS blocker_session_id, w.database_name, w.wait_type, w.wait_time_ms,
       w.lock_mode, w.wait_resource, w.login_name AS waiter_login, w.last_sql_text AS waiter_text,
       b.login_name AS blocker_login, b.last_sql_text AS blocker_text
FROM s w JOIN s b ON b.server_name = w.server_name AND b.sample_ts = w.sample_ts
                 AND b.session_id = w.blocking_session_id
WHERE w.blocking_session_id > 0 AND w.blocking_session_id <> w.session_id
"""


def blocking_walks(snapshots: DataFrame) -> DataFrame:
    """Where each blocked session's chain of blockers leads, per snapshot."""
    edges = clean_snapshots(snapshots, ["blocking_session_id"]).where(_blocked()) \
        .select(*SNAPSHOT, "session_id", "blocking_session_id")
    return follow_pointers(edges, SNAPSHOT, "session_id", "blocking_session_id")


def head_blockers_from_walks(walks: DataFrame) -> DataFrame:
    cyc = F.col("cycling")
    return walks.select(*SNAPSHOT, "session_id",
                        F.when(cyc, None).otherwise(F.col("end")).cast("int").alias("head_session_id"),
                        F.when(cyc, None).otherwise(F.col("steps")).cast("int").alias("depth"),
                        cyc.alias("leads_to_cycle"))


def deadlock_cycles_from_walks(walks: DataFrame) -> DataFrame:
    # A walk that cycles ends on its cycle; every cycle member is such an end, and a
    # member's own walk has covered its whole cycle, so its cycle_min names the cycle.
    ends = walks.where("cycling").select(*SNAPSHOT, F.col("end").alias("session_id")).distinct()
    members = walks.join(ends, [*SNAPSHOT, "session_id"], "left_semi") \
                   .select(*SNAPSHOT, "session_id", F.col("cycle_min").alias("cycle_id"))
    size = Window.partitionBy(*SNAPSHOT, "cycle_id")
    return members.select(*SNAPSHOT, F.col("session_id").cast("int"),
                          F.col("cycle_id").cast("int"),
                          F.count(F.lit(1)).over(size).cast("int").alias("cycle_size"))


def head_blockers(snapshots: DataFrame) -> DataFrame:
    """Head of each blocked session's chain and its distance, or a flag for cycles."""
    return head_blockers_from_walks(blocking_walks(snapshots))


def deadlock_cycles(snapshots: DataFrame) -> DataFrame:
    """Sessions on a blocking cycle, labelled by the smallest session id of the cycle."""
    return deadlock_cycles_from_walks(blocking_walks(snapshots))


_WALK_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT ON (server_name, sample_ts, session_id) * FROM activity_snapshots),
b AS (SELECT server_name, sample_ts, session_id, blocking_session_id AS blocker FROM s
      WHERE blocking_session_id > 0 AND blocking_session_id <> session_id),
n AS (SELECT server_name, sample_ts, count(*) AS lim FROM b GROUP BY ALL),
walk AS (
  SELECT b.server_name, b.sample_ts, b.session_id, b.blocker AS cur, 1 AS depth FROM b
  UNION ALL
  SELECT w.server_name, w.sample_ts, w.session_id, b.blocker, w.depth + 1
  FROM walk w JOIN b ON b.server_name = w.server_name AND b.sample_ts = w.sample_ts
                     AND b.session_id = w.cur
  JOIN n ON n.server_name = w.server_name AND n.sample_ts = w.sample_ts
  WHERE w.depth < n.lim + 1)
"""

HEAD_BLOCKERS_SQL = _WALK_SQL + """
, heads AS (
  SELECT w.server_name, w.sample_ts, w.session_id, w.cur AS head, w.depth FROM walk w
  WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.server_name = w.server_name
                    AND b.sample_ts = w.sample_ts AND b.session_id = w.cur))
SELECT b.server_name, b.sample_ts, b.session_id, CAST(h.head AS INTEGER) AS head_session_id,
       CAST(h.depth AS INTEGER) AS depth, h.head IS NULL AS leads_to_cycle
FROM b LEFT JOIN heads h USING (server_name, sample_ts, session_id)
"""

DEADLOCK_CYCLES_SQL = _WALK_SQL + """
, on_cycle AS (SELECT DISTINCT server_name, sample_ts, session_id FROM walk WHERE cur = session_id)
SELECT w.server_name, w.sample_ts, CAST(w.session_id AS INTEGER) AS session_id,
       CAST(min(w.cur) AS INTEGER) AS cycle_id, CAST(count(DISTINCT w.cur) AS INTEGER) AS cycle_size
FROM walk w JOIN on_cycle USING (server_name, sample_ts, session_id)
GROUP BY 1, 2, 3
"""


def wait_summary(snapshots: DataFrame) -> DataFrame:
    """Waiting tasks and wait time per server and wait type across all snapshots."""
    s = clean_snapshots(snapshots, ["wait_type", "wait_time_ms"]) \
        .where(F.col("wait_type").isNotNull())
    return s.groupBy("server_name", "wait_type").agg(
        F.count(F.lit(1)).alias("waiting_tasks"),
        F.coalesce(F.sum("wait_time_ms"), F.lit(0)).cast("bigint").alias("total_wait_ms"),
        F.max("wait_time_ms").alias("max_wait_ms"),
        F.count_distinct("sample_ts").alias("snapshots"))


WAIT_SUMMARY_SQL = """
SELECT server_name, wait_type, count(*) AS waiting_tasks,
       CAST(coalesce(sum(wait_time_ms), 0) AS BIGINT) AS total_wait_ms,
       max(wait_time_ms) AS max_wait_ms, count(DISTINCT sample_ts) AS snapshots
FROM (SELECT DISTINCT ON (server_name, sample_ts, session_id) * FROM activity_snapshots)
WHERE wait_type IS NOT NULL GROUP BY ALL
"""


def blocking_daily_summary(snapshots: DataFrame) -> DataFrame:
    """Per server and day: snapshots, blocking, deepest chain, longest wait and cycles."""
    s = clean_snapshots(snapshots, ["blocking_session_id", "wait_time_ms"]) \
        .withColumn("day", F.to_date("sample_ts"))
    walks = blocking_walks(snapshots)
    heads = head_blockers_from_walks(walks).withColumn("day", F.to_date("sample_ts"))
    cycles = deadlock_cycles_from_walks(walks).withColumn("day", F.to_date("sample_ts"))
    blocked = _blocked()
    base = s.groupBy("server_name", "day").agg(
        F.count_distinct("sample_ts").alias("snapshots"),
        F.count_distinct(F.when(blocked, F.col("sample_ts"))).alias("blocked_snapshots"),
        F.count(F.when(blocked, F.lit(1))).alias("blocked_sessions"),
        F.max(F.when(blocked, F.col("wait_time_ms"))).alias("max_wait_ms"))
    depth = heads.groupBy("server_name", "day").agg(F.max("depth").alias("max_depth"))
    cyc = cycles.groupBy("server_name", "day").agg(F.count(F.lit(1)).alias("cycle_sessions"))
    out = base.join(depth, ["server_name", "day"], "left").join(cyc, ["server_name", "day"], "left")
    return out.select("server_name", "day", "snapshots", "blocked_snapshots", "blocked_sessions",
                      F.col("max_depth").cast("int"), "max_wait_ms",
                      F.coalesce("cycle_sessions", F.lit(0)).cast("bigint").alias("cycle_sessions"))


BLOCKING_DAILY_SUMMARY_SQL = _WALK_SQL + """
, heads AS (
  SELECT w.server_name, w.sample_ts, w.depth FROM walk w
  WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.server_name = w.server_name
                    AND b.sample_ts = w.sample_ts AND b.session_id = w.cur)),
cyc AS (SELECT DISTINCT server_name, sample_ts, session_id FROM walk WHERE cur = session_id),
base AS (
  SELECT server_name, CAST(sample_ts AS DATE) AS day, count(DISTINCT sample_ts) AS snapshots,
         count(DISTINCT CASE WHEN blocking_session_id > 0 AND blocking_session_id <> session_id
                             THEN sample_ts END) AS blocked_snapshots,
         count(*) FILTER (WHERE blocking_session_id > 0 AND blocking_session_id <> session_id) AS blocked_sessions,
         max(wait_time_ms) FILTER (WHERE blocking_session_id > 0 AND blocking_session_id <> session_id) AS max_wait_ms
  FROM s GROUP BY ALL),
d AS (SELECT server_name, CAST(sample_ts AS DATE) AS day, max(depth) AS max_depth FROM heads GROUP BY ALL),
c AS (SELECT server_name, CAST(sample_ts AS DATE) AS day, count(*) AS cycle_sessions FROM cyc GROUP BY ALL)
SELECT base.server_name, base.day, snapshots, blocked_snapshots, blocked_sessions,
       CAST(d.max_depth AS INTEGER) AS max_depth, max_wait_ms,
       CAST(coalesce(c.cycle_sessions, 0) AS BIGINT) AS cycle_sessions
FROM base LEFT JOIN d USING (server_name, day) LEFT JOIN c USING (server_name, day)
"""


def blocking_chain_history(snapshots: DataFrame) -> DataFrame:
    """Head blockers that recur across snapshots, by server, login and program.

    Every blocked session is charged to the head of its chain (cycles have no
    head and are left out); the head's login, program and statement come from
    its own row in the same snapshot (null when the head is absent from it).
    """
    s = clean_snapshots(snapshots, ["blocking_session_id", "wait_time_ms", "login_name",
                                    "program_name", "last_sql_text"])
    heads = head_blockers_from_walks(blocking_walks(snapshots)).where(~F.col("leads_to_cycle"))
    waits = s.select(*SNAPSHOT, "session_id", "wait_time_ms")
    head_rows = s.select(*SNAPSHOT, F.col("session_id").alias("head_session_id"),
                         F.col("login_name").alias("head_login"),
                         F.col("program_name").alias("head_program"),
                         F.col("last_sql_text").alias("head_text"))
    # Both sides hold every session, so neither is broadcast, however small its files are.
    j = heads.join(waits.hint("merge"), [*SNAPSHOT, "session_id"]) \
             .join(head_rows.hint("merge"), [*SNAPSHOT, "head_session_id"], "left")
    return j.groupBy("server_name", "head_login", "head_program").agg(
        F.count_distinct("sample_ts").alias("snapshots"),
        F.count(F.lit(1)).alias("blocked_sessions"),
        F.coalesce(F.sum("wait_time_ms"), F.lit(0)).cast("bigint").alias("total_wait_ms"),
        F.min("sample_ts").alias("first_seen"), F.max("sample_ts").alias("last_seen"),
        F.min("head_text").alias("sample_text"))


BLOCKING_CHAIN_HISTORY_SQL = _WALK_SQL + """
, heads AS (
  SELECT w.server_name, w.sample_ts, w.session_id, w.cur AS head FROM walk w
  WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.server_name = w.server_name
                    AND b.sample_ts = w.sample_ts AND b.session_id = w.cur))
SELECT h.server_name, hr.login_name AS head_login, hr.program_name AS head_program,
       count(DISTINCT h.sample_ts) AS snapshots, count(*) AS blocked_sessions,
       CAST(coalesce(sum(ws.wait_time_ms), 0) AS BIGINT) AS total_wait_ms,
       min(h.sample_ts) AS first_seen, max(h.sample_ts) AS last_seen, min(hr.last_sql_text) AS sample_text
FROM heads h
JOIN s ws ON ws.server_name = h.server_name AND ws.sample_ts = h.sample_ts AND ws.session_id = h.session_id
LEFT JOIN s hr ON hr.server_name = h.server_name AND hr.sample_ts = h.sample_ts AND hr.session_id = h.head
GROUP BY h.server_name, hr.login_name, hr.program_name
"""


def session_top_n(snapshots: DataFrame, n: int) -> DataFrame:
    """The ``n`` longest-running active requests per server.

    ``row_number() <= n`` over a per-server window is planned with a partial
    window-group limit before the shuffle, so a server with most of the rows
    sends only its top ``n`` rows per input partition.
    """
    s = clean_snapshots(snapshots, ["command", "total_elapsed_ms", "login_name",
                                    "last_sql_text"]) \
        .where(F.col("command").isNotNull() & F.col("total_elapsed_ms").isNotNull())
    w = Window.partitionBy("server_name").orderBy(
        F.col("total_elapsed_ms").desc(), F.col("sample_ts").desc(), F.col("session_id").asc())
    ranked = s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("server_name", F.col("rank").cast("int"), "sample_ts", "session_id",
                         "command", "total_elapsed_ms", "login_name", "last_sql_text")


SESSION_TOP_N_SQL = """
SELECT server_name, CAST(rank AS INTEGER) AS rank, sample_ts, session_id, command,
       total_elapsed_ms, login_name, last_sql_text
FROM (SELECT *, row_number() OVER (PARTITION BY server_name
        ORDER BY total_elapsed_ms DESC, sample_ts DESC, session_id) AS rank
      FROM (SELECT DISTINCT ON (server_name, sample_ts, session_id) * FROM activity_snapshots)
      WHERE command IS NOT NULL AND total_elapsed_ms IS NOT NULL)
WHERE rank <= 10
"""


# --------------------------------------------------------------------------- jobs over a folder

def _snap(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "activity_snapshots")


def run_operation_progress(spark: SparkSession, folder: str) -> DataFrame:
    return operation_progress(_snap(spark, folder))


def run_connection_summary(spark: SparkSession, folder: str) -> DataFrame:
    return connection_summary(_snap(spark, folder), 1)


def run_session_last_statement(spark: SparkSession, folder: str) -> DataFrame:
    return session_last_statement(_snap(spark, folder), "Ledger")


def run_blocking_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return blocking_pairs(_snap(spark, folder))


def run_head_blockers(spark: SparkSession, folder: str) -> DataFrame:
    return head_blockers(_snap(spark, folder))


def run_deadlock_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return deadlock_cycles(_snap(spark, folder))


def run_wait_summary(spark: SparkSession, folder: str) -> DataFrame:
    return wait_summary(_snap(spark, folder))


def run_blocking_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return blocking_daily_summary(_snap(spark, folder))


def run_session_top_n(spark: SparkSession, folder: str) -> DataFrame:
    return session_top_n(_snap(spark, folder), 10)


def run_blocking_chain_history(spark: SparkSession, folder: str) -> DataFrame:
    return blocking_chain_history(_snap(spark, folder))
