"""Performance-counter reports: thresholds, baselines, rollups and percentiles.

A series is (server_name, object_name, counter_name, instance_name), a null
instance being a value of its own. Repeated samples are copies and count once.
Counter names are matched ignoring case, and objects by the part after their
last ``:`` so that default and named instances (``DBEngine:…``, ``DBE$INST1:…``)
share one rule.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import wall_clock
from fleetlens.operators.relational import distinct_by, dynamic_pivot
from fleetlens.sources.tables import read_table

SERIES = ["server_name", "object_name", "counter_name", "instance_name"]
SAMPLE_KEY = [*SERIES, "sample_ts"]


def clean_counters(samples: DataFrame) -> DataFrame:
    return distinct_by(samples, SAMPLE_KEY)


def hour_of(c) -> F.Column:
    """Truncate a zone-less timestamp to its hour without going through the session zone."""
    t = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def _object_kind(c="object_name") -> F.Column:
    return F.regexp_extract(F.col(c), r"([^:]*)$", 1)


def _instance_prefix(c="object_name") -> F.Column:
    return F.regexp_extract(F.col(c), r"^(.*):[^:]*$", 1)


@dataclass(frozen=True)
class Rule:
    """A threshold on one counter, optionally relative to another counter at the same time."""
    name: str
    object_kind: str
    counter: str
    op: str
    threshold: float
    sustained: bool = False
    per_object_kind: str | None = None
    per_counter: str | None = None


# Default rules: breach conditions on well-known engine and OS counters. A
# ratio rule compares its counter with ``threshold`` times the other counter.
DEFAULT_RULES = [
    Rule("cpu", "Processor", "% Processor Time", ">", 80, sustained=True),
    Rule("queue", "System", "Processor Queue Length", ">=", 2, sustained=True),
    Rule("cache", "Buffer Manager", "Buffer cache hit ratio", "<", 90),
    Rule("ple", "Buffer Manager", "Page life expectancy", "<", 300),
    Rule("disk_read", "PhysicalDisk", "Avg. Disk sec/Read", ">", 0.030),
    Rule("disk_write", "PhysicalDisk", "Avg. Disk sec/Write", ">", 0.030),
    Rule("compiles", "SQL Statistics", "SQL Compilations/sec", ">", 0.1,
         per_object_kind="SQL Statistics", per_counter="Batch Requests/sec"),
    Rule("splits", "Access Methods", "Page Splits/sec", ">=", 0.2,
         per_object_kind="SQL Statistics", per_counter="Batch Requests/sec"),
    Rule("locks", "Locks", "Lock Waits/sec", ">", 0),
    Rule("blocked", "General Statistics", "Processes blocked", ">", 0),
]
CPU_BOTTLENECK_PCT = 90


def _compare(x: F.Column, op: F.Column, y: F.Column) -> F.Column:
    return (F.when(op == ">", x > y).when(op == ">=", x >= y)
             .when(op == "<", x < y).when(op == "<=", x <= y))


def counter_thresholds(samples: DataFrame, run_length: int = 3,
                       rules: list[Rule] | None = None) -> DataFrame:
    """Episodes of rule breaches per server: maximal runs of consecutive breaching samples.

    One pass over the samples: each sample is tagged with the rule its counter
    feeds (a small rules table broadcast by value), ratio rules find their
    denominator with a window over the same server, time and instance, and a
    single window per series numbers the runs.
    """
    rules = rules or DEFAULT_RULES
    used = {c.lower() for r in rules for c in (r.counter, r.per_counter) if c}
    s = (clean_counters(samples.where(F.lower("counter_name").isin(*used)))
         .withColumn("__kind", _object_kind())
         .withColumn("__ctr", F.lower("counter_name"))
         .withColumn("__prefix", _instance_prefix()))
    spark = samples.sparkSession
    table = spark.createDataFrame(
        [(r.name, r.object_kind, r.counter.lower(), r.op, float(r.threshold), r.sustained,
          r.per_object_kind, r.per_counter.lower() if r.per_counter else None) for r in rules],
        "rule string, __kind string, __ctr string, op string, threshold double, "
        "sustained boolean, per_kind string, per_ctr string")
    tagged = s.join(F.broadcast(table), ["__kind", "__ctr"], "left")
    is_base = F.lit(False)
    for kind, ctr in {(r.per_object_kind, r.per_counter.lower()) for r in rules if r.per_counter}:
        is_base = is_base | ((F.col("__kind") == kind) & (F.col("__ctr") == ctr))
    # Denominator of ratio rules: the base counter's value at the same server, time
    # and instance prefix (one exchange on those keys).
    at_time = Window.partitionBy("server_name", "sample_ts", "__prefix")
    with_base = tagged.withColumn("__base", F.max(F.when(is_base, F.col("value"))).over(at_time))
    rows = with_base.where(F.col("rule").isNotNull())
    limit = F.when(F.col("per_ctr").isNotNull(), F.col("threshold") * F.col("__base")) \
             .otherwise(F.col("threshold"))
    rows = rows.withColumn("meets", F.coalesce(_compare(F.col("value"), F.col("op"), limit),
                                               F.lit(False)))
    key = ["rule", *SERIES]
    # Gaps and islands: within a run of breaching samples the two row numbers
    # advance together, so their difference names the run.
    run = (F.row_number().over(Window.partitionBy(*key).orderBy("sample_ts"))
           - F.row_number().over(Window.partitionBy(*key, "meets").orderBy("sample_ts")))
    runs = (rows.withColumn("__run", run).where("meets")
                .groupBy(*key, "sustained", "__run")
                .agg(F.min("sample_ts").alias("start_ts"), F.max("sample_ts").alias("end_ts"),
                     F.count(F.lit(1)).cast("int").alias("samples"),
                     F.max("value").alias("peak_value")))
    runs = runs.where(~F.col("sustained") | (F.col("samples") >= run_length))
    return runs.select("server_name", "rule", "start_ts", "end_ts", "samples", "peak_value",
                       ((F.col("rule") == "cpu") & (F.col("peak_value") >= CPU_BOTTLENECK_PCT))
                       .alias("bottleneck"))


def counter_baseline(samples: DataFrame, baseline_start, baseline_end) -> DataFrame:
    """Each series' baseline mean and peak, and how later samples compare with them."""
    s = clean_counters(samples).where(F.col("value").isNotNull())
    start, end = wall_clock(baseline_start), wall_clock(baseline_end)
    inb = (F.col("sample_ts") >= start) & (F.col("sample_ts") < end)
    later = F.col("sample_ts") >= end
    g = s.groupBy(*SERIES).agg(
        F.avg(F.when(inb, F.col("value"))).alias("baseline_mean"),
        F.max(F.when(inb, F.col("value"))).alias("baseline_peak"),
        F.count(F.when(inb, F.lit(1))).alias("baseline_samples"),
        F.avg(F.when(later, F.col("value"))).alias("later_mean"),
        F.max(F.when(later, F.col("value"))).alias("later_peak"),
        F.count(F.when(later, F.lit(1))).alias("later_samples"))
    change = F.when(F.col("later_mean").isNull() | (F.col("baseline_mean") == 0), None).otherwise(
        100.0 * (F.col("later_mean") - F.col("baseline_mean")) / F.col("baseline_mean"))
    return g.where(F.col("baseline_samples") > 0).select(
        *SERIES, "baseline_mean", "baseline_peak", "baseline_samples", "later_mean", "later_peak",
        "later_samples", change.alias("mean_change_pct"))


COUNTER_BASELINE_SQL = """
WITH s AS (SELECT DISTINCT ON (server_name, object_name, counter_name, instance_name, sample_ts) *
           FROM perf_counter_samples),
g AS (
  SELECT server_name, object_name, counter_name, instance_name,
    avg(value) FILTER (WHERE sample_ts >= TIMESTAMP '2026-02-01' AND sample_ts < TIMESTAMP '2026-02-08') AS baseline_mean,
    max(value) FILTER (WHERE sample_ts >= TIMESTAMP '2026-02-01' AND sample_ts < TIMESTAMP '2026-02-08') AS baseline_peak,
    count(value) FILTER (WHERE sample_ts >= TIMESTAMP '2026-02-01' AND sample_ts < TIMESTAMP '2026-02-08') AS baseline_samples,
    avg(value) FILTER (WHERE sample_ts >= TIMESTAMP '2026-02-08') AS later_mean,
    max(value) FILTER (WHERE sample_ts >= TIMESTAMP '2026-02-08') AS later_peak,
    count(value) FILTER (WHERE sample_ts >= TIMESTAMP '2026-02-08') AS later_samples
  FROM s GROUP BY ALL)
SELECT *, CASE WHEN later_mean IS NULL OR baseline_mean = 0 THEN NULL
               ELSE 100.0 * (later_mean - baseline_mean) / baseline_mean END AS mean_change_pct
FROM g WHERE baseline_samples > 0
"""


def counter_hourly_rollup(samples: DataFrame) -> DataFrame:
    """Hourly minimum, mean, maximum and sample count per series."""
    s = clean_counters(samples).withColumn("hour", hour_of("sample_ts"))
    return s.groupBy(*SERIES, "hour").agg(
        F.min("value").alias("min_value"), F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"), F.count("value").alias("samples"))


COUNTER_HOURLY_ROLLUP_SQL = """
SELECT server_name, object_name, counter_name, instance_name, date_trunc('hour', sample_ts) AS hour,
       min(value) AS min_value, avg(value) AS avg_value, max(value) AS max_value, count(value) AS samples
FROM (SELECT DISTINCT ON (server_name, object_name, counter_name, instance_name, sample_ts) *
      FROM perf_counter_samples)
GROUP BY ALL
"""


def approx_counter_percentiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50/p95/p99 of each series per day, within a rank error of 1/accuracy."""
    s = clean_counters(samples).where(F.col("value").isNotNull()) \
        .withColumn("day", F.to_date("sample_ts"))
    g = s.groupBy(*SERIES, "day").agg(
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("q"),
        F.count(F.lit(1)).alias("samples"))
    return g.select(*SERIES, "day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"), "samples")


def counter_pivot(samples: DataFrame, names=None) -> DataFrame:
    """One row per server and sample time, one column per counter (``object\\counter``).

    Counters are named by object kind and counter, folded to lower case, so the
    default and named instances of a server share columns; a cell holds the
    largest value of the instances sampled at that time.
    """
    s = clean_counters(samples).withColumn(
        "counter", F.concat_ws("\\", _object_kind(), F.col("counter_name")))
    return dynamic_pivot(s, ["server_name", "sample_ts"], "counter", "value", names)


# --------------------------------------------------------------------------- jobs over a folder

def _pc(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "perf_counter_samples")


def run_counter_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return counter_thresholds(_pc(spark, folder), 3)


def run_counter_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return counter_baseline(_pc(spark, folder), dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 8))


def run_counter_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return counter_hourly_rollup(_pc(spark, folder))


def run_approx_counter_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_counter_percentiles(_pc(spark, folder))


COUNTER_THRESHOLDS_SQL = """
WITH s AS (SELECT DISTINCT ON (server_name, object_name, counter_name, instance_name, sample_ts) *,
                  regexp_extract(object_name, '([^:]*)$', 1) AS kind, lower(counter_name) AS ctr,
                  regexp_extract(object_name, '^(.*):[^:]*$', 1) AS prefix
           FROM perf_counter_samples),
base AS (SELECT server_name, sample_ts, prefix, max(value) AS b FROM s
         WHERE kind = 'SQL Statistics' AND ctr = 'batch requests/sec' GROUP BY ALL),
r AS (SELECT s.*, CASE
        WHEN kind = 'Processor' AND ctr = '% processor time' THEN 'cpu'
        WHEN kind = 'System' AND ctr = 'processor queue length' THEN 'queue'
        WHEN kind = 'Buffer Manager' AND ctr = 'buffer cache hit ratio' THEN 'cache'
        WHEN kind = 'Buffer Manager' AND ctr = 'page life expectancy' THEN 'ple'
        WHEN kind = 'PhysicalDisk' AND ctr = 'avg. disk sec/read' THEN 'disk_read'
        WHEN kind = 'PhysicalDisk' AND ctr = 'avg. disk sec/write' THEN 'disk_write'
        WHEN kind = 'SQL Statistics' AND ctr = 'sql compilations/sec' THEN 'compiles'
        WHEN kind = 'Access Methods' AND ctr = 'page splits/sec' THEN 'splits'
        WHEN kind = 'Locks' AND ctr = 'lock waits/sec' THEN 'locks'
        WHEN kind = 'General Statistics' AND ctr = 'processes blocked' THEN 'blocked' END AS rule,
        base.b
      FROM s LEFT JOIN base USING (server_name, sample_ts, prefix)),
m AS (SELECT *, coalesce(CASE rule
        WHEN 'cpu' THEN value > 80 WHEN 'queue' THEN value >= 2 WHEN 'cache' THEN value < 90
        WHEN 'ple' THEN value < 300 WHEN 'disk_read' THEN value > 0.030
        WHEN 'disk_write' THEN value > 0.030 WHEN 'compiles' THEN value > 0.1 * b
        WHEN 'splits' THEN value >= 0.2 * b WHEN 'locks' THEN value > 0
        WHEN 'blocked' THEN value > 0 END, false) AS meets
      FROM r WHERE rule IS NOT NULL),
g AS (SELECT *, row_number() OVER (PARTITION BY rule, server_name, object_name, counter_name, instance_name ORDER BY sample_ts)
              - row_number() OVER (PARTITION BY rule, server_name, object_name, counter_name, instance_name, meets ORDER BY sample_ts) AS grp
      FROM m),
e AS (SELECT server_name, rule, min(sample_ts) AS start_ts, max(sample_ts) AS end_ts,
             CAST(count(*) AS INTEGER) AS samples, max(value) AS peak_value
      FROM g WHERE meets GROUP BY server_name, rule, object_name, counter_name, instance_name, grp)
SELECT *, rule = 'cpu' AND peak_value >= 90 AS bottleneck FROM e
WHERE rule NOT IN ('cpu', 'queue') OR samples >= 3
"""


def run_counter_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return counter_pivot(_pc(spark, folder))
