"""Reports over server-side trace events.

Trace rows arrive from rolled-over trace files, with whole chunks redelivered.
Every report first keeps one row per (server_name, event_sequence) - the copies
are identical - and then filters, projects and aggregates with built-in
expressions. Grouped reports rely on partial aggregation, so a hot application
or statement text is combined on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import classic_datetime, fold, like_ci, wall_clock
from fleetlens.operators.numbering import dense_rank_within
from fleetlens.operators.relational import distinct_by
from fleetlens.sources.tables import read_table

TRACE_KEY = ["server_name", "event_sequence"]
STATEMENT_CLASSES = [10, 12, 41]      # RPC done, batch done, statement done
FILE_SIZE_CLASSES = [92, 93, 94, 95]  # data/log file grow, data/log file shrink
ERROR_CLASSES = [22, 33]              # error log, exception
SCHEMA_CHANGE = {46: "CREATE", 47: "DROP", 164: "ALTER"}


def clean_trace(trace: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per traced event (redelivered copies removed), with the given columns."""
    return distinct_by(trace, TRACE_KEY, columns=columns)


# --------------------------------------------------------------------------- file growth

def file_growth_report(trace: DataFrame, databases: Sequence[str] | None = None) -> DataFrame:
    """Auto-grow and auto-shrink events of data and log files, newest first per database."""
    ev = clean_trace(trace, ["event_class", "database_name", "file_name", "duration_us",
                             "start_time", "integer_data"]) \
        .where(F.col("event_class").isin(FILE_SIZE_CLASSES))
    if databases is not None:
        ev = ev.where(F.col("database_name").isin(list(databases)))
    mb = F.expr("CAST(ROUND(CAST(integer_data AS DECIMAL(30,0)) * 8 / 1024, 2) AS DECIMAL(19,2))")
    return (ev.select(
                F.col("server_name").alias("sql_instance"),
                "event_sequence", "event_class", "database_name",
                F.col("file_name").alias("logical_file_name"),
                F.expr("duration_us div 1000").cast("bigint").alias("duration_ms"),
                "start_time",
                classic_datetime("start_time").alias("start_time_text"),
                mb.alias("change_in_size_mb"))
              .orderBy(F.col("database_name").asc(), F.col("start_time").desc()))


FILE_GROWTH_REPORT_SQL = """
SELECT server_name AS sql_instance, event_sequence, event_class, database_name,
       file_name AS logical_file_name,
       CAST(trunc(duration_us / 1000) AS BIGINT) AS duration_ms, start_time,
       strftime(start_time, '%b ') || lpad(CAST(day(start_time) AS VARCHAR), 2, ' ')
         || strftime(start_time, ' %Y ')
         || lpad(CAST(CASE WHEN hour(start_time) % 12 = 0 THEN 12 ELSE hour(start_time) % 12 END AS VARCHAR), 2, ' ')
         || strftime(start_time, ':%M') || CASE WHEN hour(start_time) < 12 THEN 'AM' ELSE 'PM' END
         AS start_time_text,
       CAST(round(CAST(integer_data AS DECIMAL(30,7)) * 8 / 1024, 2) AS DECIMAL(19,2)) AS change_in_size_mb
FROM (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events)
WHERE event_class IN (92, 93, 94, 95)
ORDER BY database_name, start_time DESC
"""


def dense_rank_band(trace: DataFrame) -> DataFrame:
    """Rank file-size events per server by recency; alternate bands share equal times."""
    ev = clean_trace(trace, ["event_class", "start_time"]) \
        .where(F.col("event_class").isin(FILE_SIZE_CLASSES)) \
        .select("server_name", "event_sequence", "start_time")
    ranked = dense_rank_within(ev, ["server_name"], "start_time", descending=True,
                               name="time_rank")
    return ranked.select("server_name", "event_sequence", "start_time",
                         F.col("time_rank").cast("bigint").alias("time_rank"),
                         (F.col("time_rank") % 2).cast("int").alias("band"))


DENSE_RANK_BAND_SQL = """
SELECT server_name, event_sequence, start_time,
       CAST(dense_rank() OVER (PARTITION BY server_name ORDER BY start_time DESC) AS BIGINT) AS time_rank,
       CAST(dense_rank() OVER (PARTITION BY server_name ORDER BY start_time DESC) % 2 AS INTEGER) AS band
FROM (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events)
WHERE event_class IN (92, 93, 94, 95)
"""


# --------------------------------------------------------------------------- statements

def long_running_queries(trace: DataFrame, pattern: str, min_us: int) -> DataFrame:
    """Statements matching a LIKE pattern (case ignored) that ran longer than ``min_us``."""
    ev = clean_trace(trace, ["start_time", "database_name", "login_name", "text_data",
                             "duration_us"]).where(
        like_ci("text_data", pattern) & (F.col("duration_us") > F.lit(min_us)))
    return ev.select("server_name", "event_sequence", "start_time", "database_name",
                     "login_name", "text_data", "duration_us",
                     F.expr("duration_us div 1000000").cast("bigint").alias("duration_s"))


LONG_RUNNING_QUERIES_SQL = """
SELECT server_name, event_sequence, start_time, database_name, login_name, text_data,
       duration_us, CAST(trunc(duration_us / 1000000) AS BIGINT) AS duration_s
FROM (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events)
WHERE text_data ILIKE '%select%' AND duration_us > 100000
"""


def audit_trail(trace: DataFrame, login: str, pattern: str, n: int) -> DataFrame:
    """The ``n`` most recent statements of one login whose text matches a pattern."""
    ev = clean_trace(trace, ["start_time", "login_name", "host_name", "application_name",
                             "database_name", "text_data"]).where(
        (fold("login_name") == fold(F.lit(login))) & like_ci("text_data", pattern))
    return (ev.select("server_name", "event_sequence", "start_time", "login_name",
                      "host_name", "application_name", "database_name", "text_data")
              .orderBy(F.col("start_time").desc(), "server_name", "event_sequence")
              .limit(n))


AUDIT_TRAIL_SQL = """
SELECT server_name, event_sequence, start_time, login_name, host_name, application_name,
       database_name, text_data
FROM (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events)
WHERE lower(rtrim(login_name)) = 'sa' AND text_data ILIKE '%delete%'
ORDER BY start_time DESC, server_name, event_sequence
LIMIT 50
"""


def _statements(trace: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    return clean_trace(trace, ["event_class", "text_data", *columns]).where(
        F.col("event_class").isin(STATEMENT_CLASSES) & F.col("text_data").isNotNull())


def expensive_queries(trace: DataFrame, n: int) -> DataFrame:
    """Statement texts ranked by total CPU, with rate, reads and mean duration."""
    g = _statements(trace, ["cpu_ms", "reads", "duration_us", "start_time"]) \
        .groupBy("server_name", "text_data").agg(
        F.count(F.lit(1)).alias("executions"),
        F.coalesce(F.sum("cpu_ms"), F.lit(0)).cast("bigint").alias("total_cpu_ms"),
        F.coalesce(F.sum("reads"), F.lit(0)).cast("bigint").alias("total_reads"),
        F.avg("duration_us").alias("avg_duration_us"),
        F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("last")) / F.lit(60_000_000.0)
    per_min = F.col("executions") / F.when(minutes < 1, F.lit(1.0)).otherwise(minutes)
    return (g.select("server_name", "text_data", "executions",
                     per_min.alias("executions_per_minute"), "total_cpu_ms", "total_reads",
                     "avg_duration_us")
             .orderBy(F.col("total_cpu_ms").desc(), "server_name", "text_data")
             .limit(n))


EXPENSIVE_QUERIES_SQL = """
SELECT server_name, text_data, executions,
       executions / CASE WHEN minutes < 1 THEN 1.0 ELSE minutes END AS executions_per_minute,
       total_cpu_ms, total_reads, avg_duration_us
FROM (
  SELECT server_name, text_data, count(*) AS executions,
         CAST(coalesce(sum(cpu_ms), 0) AS BIGINT) AS total_cpu_ms,
         CAST(coalesce(sum(reads), 0) AS BIGINT) AS total_reads,
         avg(duration_us) AS avg_duration_us,
         (epoch_us(max(start_time)) - epoch_us(min(start_time))) / 60000000.0 AS minutes
  FROM (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events)
  WHERE event_class IN (10, 12, 41) AND text_data IS NOT NULL
  GROUP BY server_name, text_data)
ORDER BY total_cpu_ms DESC, server_name, text_data
LIMIT 20
"""


# Steps that turn a statement into its literal-free fingerprint, applied in order
# after lower-casing: string literals, the N before such a literal, numbers that
# are not part of a name (also hexadecimal, with an exponent or a currency sign, or without
# digits on one side of the point), lists of placeholders, then white space.
FINGERPRINT_STEPS = [
    (r"'[^']*+(?:''[^']*+)*+'", "?"),
    (r"(^|[^\p{L}\p{M}0-9_@#$])n\?", "$1?"),
    (r"(^|[^\p{L}\p{M}0-9_@#$.])[$]?(?:0x[0-9a-f]*+|(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:e[+-]?[0-9]++)?)", "$1?"),
    (r"\([\s?,]*\?[\s?,]*\)", "(?)"),
    (r"\s+", " "),
]


def fingerprint(c) -> "F.Column":
    """Literal-free, case-folded, space-normalized form of a statement text."""
    x = F.lower(F.col(c) if isinstance(c, str) else c)
    for pattern, repl in FINGERPRINT_STEPS:
        x = F.regexp_replace(x, pattern, repl)
    return F.trim(x)


def statement_fingerprints(trace: DataFrame) -> DataFrame:
    """Executions, distinct texts, CPU, reads and peak duration per statement fingerprint."""
    st = _statements(trace, ["cpu_ms", "reads", "duration_us"]) \
        .withColumn("fingerprint", fingerprint("text_data"))
    return st.groupBy("server_name", "fingerprint").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_distinct("text_data").alias("distinct_texts"),
        F.coalesce(F.sum("cpu_ms"), F.lit(0)).cast("bigint").alias("total_cpu_ms"),
        F.coalesce(F.sum("reads"), F.lit(0)).cast("bigint").alias("total_reads"),
        F.max("duration_us").alias("max_duration_us"))


def workload_regression(trace: DataFrame, split_at: dt.datetime) -> DataFrame:
    """What each statement costs before ``split_at`` and from then on: slower, new and gone ones.

    Statements are told apart by fingerprint, so other literals or another case don't matter.
    """
    st = _statements(trace, ["cpu_ms", "duration_us", "start_time"]).withColumn("fingerprint", fingerprint("text_data"))
    periods = {"baseline": F.col("start_time") < wall_clock(split_at), "later": F.col("start_time") >= wall_clock(split_at)}
    costs = ["cpu_ms", "duration_us"]
    g = st.groupBy("server_name", "fingerprint").agg(
        *[F.count(F.when(held, 1)).alias(f"{period}_executions") for period, held in periods.items()],
        *[F.avg(F.when(held, F.col(c))).alias(f"{period}_{c}") for c in costs for period, held in periods.items()])
    return g.select("server_name", "fingerprint", "baseline_executions", "later_executions",
                    "baseline_cpu_ms", "later_cpu_ms", F.try_divide("later_cpu_ms", "baseline_cpu_ms").alias("cpu_ratio"),
                    "baseline_duration_us", "later_duration_us",
                    F.try_divide("later_duration_us", "baseline_duration_us").alias("duration_ratio"))


_FINGERPRINTED_SQL = """
WITH st AS (
  SELECT *, trim(
    regexp_replace(
      regexp_replace(
        regexp_replace(
          regexp_replace(
            regexp_replace(lower(text_data), '''[^'']*(''''[^'']*)*''', '?', 'g'),
            '(^|[^\\p{L}\\p{M}0-9_@#$])n\\?', '\\1?', 'g'),
          '(^|[^\\p{L}\\p{M}0-9_@#$.])[$]?(0x[0-9a-f]*|([0-9]+(\\.[0-9]*)?|\\.[0-9]+)(e[+-]?[0-9]+)?)', '\\1?', 'g'),
        '\\([\\s?,]*\\?[\\s?,]*\\)', '(?)', 'g'),
      '\\s+', ' ', 'g')) AS fingerprint
  FROM (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events)
  WHERE event_class IN (10, 12, 41) AND text_data IS NOT NULL)
"""

STATEMENT_FINGERPRINTS_SQL = _FINGERPRINTED_SQL + """
SELECT server_name, fingerprint, count(*) AS executions,
       count(DISTINCT text_data) AS distinct_texts,
       CAST(coalesce(sum(cpu_ms), 0) AS BIGINT) AS total_cpu_ms,
       CAST(coalesce(sum(reads), 0) AS BIGINT) AS total_reads,
       max(duration_us) AS max_duration_us
FROM st GROUP BY server_name, fingerprint
"""

WORKLOAD_REGRESSION_SQL = _FINGERPRINTED_SQL + """,
g AS (SELECT server_name, fingerprint,
             count(*) FILTER (start_time < TIMESTAMP '2026-02-15') AS baseline_executions,
             count(*) FILTER (start_time >= TIMESTAMP '2026-02-15') AS later_executions,
             avg(cpu_ms) FILTER (start_time < TIMESTAMP '2026-02-15') AS baseline_cpu_ms,
             avg(cpu_ms) FILTER (start_time >= TIMESTAMP '2026-02-15') AS later_cpu_ms,
             avg(duration_us) FILTER (start_time < TIMESTAMP '2026-02-15') AS baseline_duration_us,
             avg(duration_us) FILTER (start_time >= TIMESTAMP '2026-02-15') AS later_duration_us
      FROM st GROUP BY server_name, fingerprint)
SELECT server_name, fingerprint, baseline_executions, later_executions, baseline_cpu_ms, later_cpu_ms,
       later_cpu_ms / nullif(baseline_cpu_ms, 0) AS cpu_ratio, baseline_duration_us, later_duration_us,
       later_duration_us / nullif(baseline_duration_us, 0) AS duration_ratio
FROM g
"""


# --------------------------------------------------------------------------- errors, logins, DDL

def error_log_search(trace: DataFrame, term1: str | None, term2: str | None,
                     since=None, until=None) -> DataFrame:
    """Error-log and exception messages containing every given term, ignoring case."""
    ev = clean_trace(trace, ["start_time", "event_class", "error", "severity", "text_data"]) \
        .where(F.col("event_class").isin(ERROR_CLASSES) & F.col("text_data").isNotNull())
    for term in (term1, term2):
        if term is not None:
            ev = ev.where(F.lower("text_data").contains(F.lower(F.lit(term))))
    if since is not None:
        ev = ev.where(F.col("start_time") >= wall_clock(since))
    if until is not None:
        ev = ev.where(F.col("start_time") <= wall_clock(until))
    return (ev.select("server_name", "event_sequence", "start_time", "event_class",
                      "error", "severity", "text_data")
              .orderBy("start_time"))


ERROR_LOG_SEARCH_SQL = """
SELECT server_name, event_sequence, start_time, event_class, error, severity, text_data
FROM (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events)
WHERE event_class IN (22, 33) AND contains(lower(text_data), 'duplicate')
  AND contains(lower(text_data), 'key')
ORDER BY start_time
"""


def login_failure_report(trace: DataFrame) -> DataFrame:
    """Failed logins per server, folded login name and day, with the client addresses seen."""
    ev = clean_trace(trace, ["event_class", "login_name", "start_time", "text_data"]) \
        .where(F.col("event_class") == 20)
    addr = F.nullif(F.regexp_extract("text_data", r"\[CLIENT: ([^\]]*)\]", 1), F.lit(""))
    return (ev.select("server_name", fold("login_name").alias("login"),
                      F.to_date("start_time").alias("day"), "start_time",
                      addr.alias("client"))
              .groupBy("server_name", "login", "day")
              .agg(F.count(F.lit(1)).alias("failures"),
                   F.min("start_time").alias("first_failure"),
                   F.max("start_time").alias("last_failure"),
                   F.array_sort(F.collect_set("client")).alias("clients")))


LOGIN_FAILURE_REPORT_SQL = """
SELECT server_name, lower(rtrim(login_name)) AS login, CAST(start_time AS DATE) AS day,
       count(*) AS failures, min(start_time) AS first_failure, max(start_time) AS last_failure,
       coalesce(list_sort(list_distinct(list(nullif(regexp_extract(text_data, '\\[CLIENT: ([^\\]]*)\\]', 1), '')))), []) AS clients
FROM (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events)
WHERE event_class = 20
GROUP BY 1, 2, 3
"""


def schema_change_audit(trace: DataFrame) -> DataFrame:
    """Object creations, drops and alterations, with who made them and from where."""
    ev = clean_trace(trace, ["event_class", "start_time", "database_name", "object_name",
                             "login_name", "host_name", "application_name"]) \
        .where(F.col("event_class").isin(list(SCHEMA_CHANGE)))
    change = F.when(F.col("event_class") == 46, "CREATE") \
              .when(F.col("event_class") == 47, "DROP").otherwise("ALTER")
    return (ev.select("server_name", "event_sequence", "start_time", "database_name",
                      "object_name", change.alias("change"), "login_name", "host_name",
                      "application_name")
              .orderBy("start_time"))


SCHEMA_CHANGE_AUDIT_SQL = """
SELECT server_name, event_sequence, start_time, database_name, object_name,
       CASE event_class WHEN 46 THEN 'CREATE' WHEN 47 THEN 'DROP' ELSE 'ALTER' END AS change,
       login_name, host_name, application_name
FROM (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events)
WHERE event_class IN (46, 47, 164)
ORDER BY start_time
"""


# --------------------------------------------------------------------------- approximate reports

def approx_duration_percentiles(trace: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50/p95/p99 statement durations per server and application (rank error 1/accuracy)."""
    st = clean_trace(trace, ["event_class", "application_name", "duration_us"]) \
        .where(F.col("event_class").isin(STATEMENT_CLASSES) & F.col("duration_us").isNotNull())
    q = F.percentile_approx("duration_us", [0.5, 0.95, 0.99], accuracy)
    g = st.groupBy("server_name", "application_name").agg(
        F.count(F.lit(1)).alias("statements"), q.alias("q"))
    return g.select("server_name", "application_name", "statements",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95"),
                    F.col("q")[2].cast("bigint").alias("p99"))


def approx_top_statements(trace: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent statement texts across the fleet.

    Counting is done on two independent 64/32-bit hashes of the text, so the
    shuffle carries fixed-size keys instead of statement texts that can run to
    tens of kilobytes; only the ``k`` winners are joined back to fetch their text.
    """
    st = _statements(trace).select(
        "text_data", F.xxhash64("text_data").alias("h1"), F.hash("text_data").alias("h2"))
    top = (st.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("est_count"))
             .orderBy(F.col("est_count").desc(), "h1", "h2").limit(k))
    texts = (st.join(F.broadcast(top), ["h1", "h2"])
               .groupBy("h1", "h2", "est_count").agg(F.min("text_data").alias("text_data")))
    return texts.select("text_data", "est_count").orderBy(F.col("est_count").desc(), "text_data")


def approx_distinct_logins(trace: DataFrame, lg_k: int = 14) -> DataFrame:
    """Events, and estimated distinct logins and hosts, per server and day.

    HyperLogLog sketches (2^lg_k buckets, about 0.8% standard error at the
    default) merge on the map side; an all-null group estimates exactly 0. A sketch
    skips empty text, so every value gets a character before it.
    """
    ev = clean_trace(trace, ["start_time", "login_name", "host_name"]) \
        .withColumn("day", F.to_date("start_time"))

    def estimate(c):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.lower(c)), lg_k)), F.lit(0))

    return ev.groupBy("server_name", "day").agg(
        F.count(F.lit(1)).alias("events"),
        estimate("login_name").alias("logins"),
        estimate("host_name").alias("hosts"))


# --------------------------------------------------------------------------- jobs over a folder

def _trace(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trace_events")


def run_file_growth_report(spark: SparkSession, folder: str) -> DataFrame:
    return file_growth_report(_trace(spark, folder))


def run_dense_rank_band(spark: SparkSession, folder: str) -> DataFrame:
    return dense_rank_band(_trace(spark, folder))


def run_long_running_queries(spark: SparkSession, folder: str) -> DataFrame:
    return long_running_queries(_trace(spark, folder), "%select%", 100_000)


def run_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    return audit_trail(_trace(spark, folder), "sa", "%delete%", 50)


def run_expensive_queries(spark: SparkSession, folder: str) -> DataFrame:
    return expensive_queries(_trace(spark, folder), 20)


def run_workload_regression(spark: SparkSession, folder: str,
                            split_at: dt.datetime = dt.datetime(2026, 2, 15)) -> DataFrame:
    return workload_regression(read_table(spark, folder, "trace_events"), split_at)


def run_statement_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return statement_fingerprints(_trace(spark, folder))


def run_error_log_search(spark: SparkSession, folder: str) -> DataFrame:
    return error_log_search(_trace(spark, folder), "duplicate", "key")


def run_login_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return login_failure_report(_trace(spark, folder))


def run_schema_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    return schema_change_audit(_trace(spark, folder))


def run_approx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_duration_percentiles(_trace(spark, folder))


def run_approx_top_statements(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_statements(_trace(spark, folder), 20)


def run_approx_distinct_logins(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_logins(_trace(spark, folder))
