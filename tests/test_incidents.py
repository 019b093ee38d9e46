"""Incidents against a plain walk over all signals in time order."""

import datetime as dt
import random

from fleetlens.plans import health

COUNTS = ["errors", "deadlocks", "failed_jobs", "bottlenecks"]


def walk(signals, gap):
    """Incidents as (server, start, end, counts, first kind)."""
    found = []
    for server, at, kind in sorted((s for s in signals if s[1] is not None)):
        if not found or found[-1][0] != server or at - found[-1][2] > gap:
            found.append([server, at, at, dict.fromkeys(COUNTS, 0), kind])
        found[-1][2] = at
        found[-1][3][health.SIGNALS[kind]] += 1
    return sorted((s, a, b, *n.values(), k) for s, a, b, n, k in found)


def listed(df):
    return sorted((r.server_name, r.start_ts, r.end_ts, *[r[c] for c in COUNTS], r.first_signal) for r in df.collect())


def test_incidents_equal_a_walk(spark):
    rng = random.Random(3)
    day = dt.datetime(2026, 2, 1)
    signals = [(rng.choice("ab"), day + dt.timedelta(minutes=rng.randrange(6000)), rng.choice(list(health.SIGNALS))) for _ in range(900)]
    # One server with alarms all through three days, one with exactly the gap between two alarms.
    signals += [("c", day + dt.timedelta(minutes=9 * n), "job") for n in range(480)] + [("a", None, "error")]
    signals += [("d", day, "job"), ("d", day, "error"), ("d", day + dt.timedelta(minutes=10), "job"),
                ("d", day + dt.timedelta(minutes=20, microseconds=1), "deadlock")]
    df = spark.createDataFrame(signals, "server_name string, at timestamp_ntz, kind string")
    assert listed(health.incident_timeline(df)) == walk(signals, dt.timedelta(minutes=10))
    assert health.incident_timeline(df.limit(0)).collect() == []


def test_every_signal_lies_in_one_incident(spark, sf_dir):
    tables = [health.read_table(spark, sf_dir, t) for t in ("trace_events", "xevent_records", "agent_jobs", "perf_counter_samples")]
    signals = [tuple(r) for r in health.alarm_signals(*tables).select("server_name", "at", "kind").collect()]
    assert {kind for _, _, kind in signals} == set(health.SIGNALS)
    assert listed(health.run_incident_timeline(spark, sf_dir)) == walk(signals, dt.timedelta(minutes=10))
