"""Reports that combine several telemetry sources of a server.

For the daily health row, each source is reduced to (server_name, day) aggregates on its own - a partial
aggregate before any shuffle - and the small per-day results are then joined
with full outer joins, so no source's rows are ever joined to another's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.intervals import join_overlapping, micros, series_start
from fleetlens.operators.relational import distinct_by
from fleetlens.plans.agent import failed_runs
from fleetlens.plans.counters import COUNTER_THRESHOLDS_SQL, DEFAULT_RULES, SAMPLE_KEY, counter_thresholds
from fleetlens.plans.events import EVENT_KEY, deadlock_report
from fleetlens.plans.traces import ERROR_CLASSES, STATEMENT_CLASSES, clean_trace
from fleetlens.sources.tables import read_table

KEY = ["server_name", "day"]


def server_health_daily(trace: DataFrame, counters: DataFrame, snapshots: DataFrame,
                        history: DataFrame) -> DataFrame:
    t = distinct_by(trace, ["server_name", "event_sequence"],
                    columns=["start_time", "event_class", "severity"]).groupBy(
        "server_name", F.to_date("start_time").alias("day")).agg(
        F.count(F.when(F.col("event_class").isin(10, 12, 41), 1)).alias("statements"),
        F.count(F.when(F.col("event_class").isin(22, 33) & (F.col("severity") >= 17), 1))
         .alias("severe_errors"))
    c = distinct_by(counters, SAMPLE_KEY).groupBy(
        "server_name", F.to_date("sample_ts").alias("day")).agg(
        F.max(F.when(F.lower("counter_name") == "% processor time", F.col("value"))).alias("max_cpu_pct"),
        F.min(F.when(F.lower("counter_name") == "page life expectancy", F.col("value"))).alias("min_ple"))
    blocked = (F.col("blocking_session_id") > 0) & (F.col("blocking_session_id") != F.col("session_id"))
    a = distinct_by(snapshots, ["server_name", "sample_ts", "session_id"],
                    columns=["blocking_session_id"]).groupBy(
        "server_name", F.to_date("sample_ts").alias("day")).agg(
        F.count(F.when(blocked, 1)).alias("blocked_rows"))
    b = distinct_by(history, ["backup_set_id"],
                    columns=["server_name", "backup_finish_date"]).groupBy(
        "server_name", F.to_date("backup_finish_date").alias("day")).agg(
        F.count(F.lit(1)).alias("backups"))
    j = t.join(c, KEY, "full").join(a, KEY, "full").join(b, KEY, "full")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return j.select("server_name", "day", zero("statements"), zero("severe_errors"),
                    "max_cpu_pct", "min_ple", zero("blocked_rows"), zero("backups"))


SIGNALS = {"bottleneck": "bottlenecks", "deadlock": "deadlocks", "error": "errors", "job": "failed_jobs"}


def incident_timeline(signals: DataFrame, gap_minutes: float = 10) -> DataFrame:
    """Incidents of each server: alarms that follow one another by at most ``gap_minutes``.

    ``signals`` has ``server_name``, the time ``at`` and the ``kind`` (a key of ``SIGNALS``).
    Signals without a time don't count. Of those that came first together, the first by name leads.
    """
    timed = signals.where("at is not null").groupBy("server_name", "at").agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(name) for kind, name in SIGNALS.items()],
        F.min("kind").alias("kind")).withColumn("t", micros("at"))
    return series_start(timed, "server_name", round(gap_minutes * 60_000_000)).groupBy("server_name", "start_us").agg(
        F.min("at").alias("start_ts"), F.max("at").alias("end_ts"),
        *[F.sum(name).alias(name) for name in ("errors", "deadlocks", "failed_jobs", "bottlenecks")],
        F.min_by("kind", "t").alias("first_signal")).drop("start_us")


def alarm_signals(trace: DataFrame, records: DataFrame, jobs: DataFrame, counters: DataFrame,
                  offset_minutes: int = 0) -> DataFrame:
    """Severe errors, deadlocks, failed job runs and processor bottlenecks, with server and time."""
    errors = clean_trace(trace, ["event_class", "severity", "start_time"]).where(
        F.col("event_class").isin(ERROR_CLASSES) & F.col("severity").between(17, 25))
    deadlocks = deadlock_report(records).select("server_name", "event_time_utc", *EVENT_KEY).distinct()
    found = {"error": errors.select("server_name", F.col("start_time").alias("at")),
             "deadlock": deadlocks.select("server_name", F.timestamp_add(
                 "MINUTE", F.lit(offset_minutes), F.col("event_time_utc")).alias("at")),
             "job": failed_runs(jobs).select("server_name", F.col("run_start").alias("at")),
             "bottleneck": counter_thresholds(counters).where("bottleneck").select("server_name", F.col("start_ts").alias("at"))}
    return reduce(DataFrame.unionByName, [df.withColumn("kind", F.lit(kind)) for kind, df in found.items()])


def run_incident_timeline(spark: SparkSession, folder: str) -> DataFrame:
    tables = [read_table(spark, folder, t) for t in ("trace_events", "xevent_records", "agent_jobs", "perf_counter_samples")]
    return incident_timeline(alarm_signals(*tables))


SERVER_HEALTH_DAILY_SQL = """
WITH t AS (SELECT server_name, CAST(start_time AS DATE) AS day,
                  count(*) FILTER (WHERE event_class IN (10, 12, 41)) AS statements,
                  count(*) FILTER (WHERE event_class IN (22, 33) AND severity >= 17) AS severe_errors
           FROM (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events) GROUP BY ALL),
c AS (SELECT server_name, CAST(sample_ts AS DATE) AS day,
             max(value) FILTER (WHERE lower(counter_name) = '% processor time') AS max_cpu_pct,
             min(value) FILTER (WHERE lower(counter_name) = 'page life expectancy') AS min_ple
      FROM (SELECT DISTINCT ON (server_name, object_name, counter_name, instance_name, sample_ts) *
            FROM perf_counter_samples) GROUP BY ALL),
a AS (SELECT server_name, CAST(sample_ts AS DATE) AS day,
             count(*) FILTER (WHERE blocking_session_id > 0 AND blocking_session_id <> session_id) AS blocked_rows
      FROM (SELECT DISTINCT ON (server_name, sample_ts, session_id) * FROM activity_snapshots) GROUP BY ALL),
b AS (SELECT server_name, CAST(backup_finish_date AS DATE) AS day, count(*) AS backups
      FROM backup_history GROUP BY ALL),
k AS (SELECT server_name, day FROM t UNION SELECT server_name, day FROM c
      UNION SELECT server_name, day FROM a UNION SELECT server_name, day FROM b)
SELECT k.server_name, k.day, CAST(coalesce(statements, 0) AS BIGINT) AS statements,
       CAST(coalesce(severe_errors, 0) AS BIGINT) AS severe_errors, max_cpu_pct, min_ple,
       CAST(coalesce(blocked_rows, 0) AS BIGINT) AS blocked_rows, CAST(coalesce(backups, 0) AS BIGINT) AS backups
FROM k LEFT JOIN t USING (server_name, day) LEFT JOIN c USING (server_name, day)
LEFT JOIN a USING (server_name, day) LEFT JOIN b USING (server_name, day)
"""


def bottleneck_causes(counters: DataFrame, trace: DataFrame) -> DataFrame:
    """Which applications' statements ran during each sustained processor bottleneck, and their CPU time.

    Redelivered copies are dropped after the join, when only statements of a bottleneck are left,
    and the text of each top statement is fetched last.
    """
    episodes = counter_thresholds(counters, rules=[r for r in DEFAULT_RULES if r.name == "cpu"]).select(
        "server_name", "start_ts", "end_ts", micros("start_ts").alias("from_us"), micros("end_ts").alias("to_us")).distinct()
    statements = trace.where(F.col("event_class").isin(STATEMENT_CLASSES)).select(
        "server_name", "event_sequence", "application_name", "cpu_ms", micros("start_time").alias("start_us"),
        (micros("start_time") + F.coalesce("duration_us", F.lit(0))).alias("end_us"))
    episode = ["server_name", "start_ts", "end_ts"]
    during = join_overlapping(statements, episodes, ["server_name"]).select(
        *episode, "event_sequence", "application_name", "cpu_ms").distinct()
    causes = during.groupBy(*episode, "application_name").agg(
        F.count(F.lit(1)).alias("statements"), F.coalesce(F.sum("cpu_ms"), F.lit(0)).alias("cpu_ms"),
        F.max_by("event_sequence", F.struct("cpu_ms", -F.col("event_sequence"))).alias("event_sequence"))
    total = F.sum("cpu_ms").over(Window.partitionBy(*episode))
    shares = causes.withColumn("cpu_share", F.try_divide(F.col("cpu_ms").cast("double"), total))
    texts = trace.select("server_name", "event_sequence", F.col("text_data").alias("top_statement"))
    return shares.join(texts, ["server_name", "event_sequence"]).select(
        *episode, "application_name", "statements", "cpu_ms", "cpu_share", "top_statement").distinct()


BOTTLENECK_CAUSES_SQL = f"""
WITH episodes AS (SELECT DISTINCT server_name, start_ts, end_ts FROM ({COUNTER_THRESHOLDS_SQL}) WHERE rule = 'cpu'),
s AS (SELECT DISTINCT ON (server_name, event_sequence) *, start_time + to_microseconds(coalesce(duration_us, 0)) AS done
      FROM trace_events WHERE event_class IN (10, 12, 41)),
g AS (SELECT e.*, application_name, count(*) AS statements, CAST(coalesce(sum(cpu_ms), 0) AS BIGINT) AS cpu_ms,
             first(text_data ORDER BY cpu_ms DESC NULLS LAST, event_sequence) AS top_statement
      FROM episodes e JOIN s ON s.server_name = e.server_name AND start_time <= end_ts AND done >= start_ts
      GROUP BY ALL)
SELECT server_name, start_ts, end_ts, application_name, statements, cpu_ms,
       cpu_ms / nullif(sum(cpu_ms) OVER (PARTITION BY server_name, start_ts, end_ts), 0) AS cpu_share, top_statement
FROM g
"""


def run_bottleneck_causes(spark: SparkSession, folder: str) -> DataFrame:
    return bottleneck_causes(read_table(spark, folder, "perf_counter_samples"),
                             read_table(spark, folder, "trace_events"))


def run_server_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    return server_health_daily(read_table(spark, folder, "trace_events"),
                               read_table(spark, folder, "perf_counter_samples"),
                               read_table(spark, folder, "activity_snapshots"),
                               read_table(spark, folder, "backup_history"))
