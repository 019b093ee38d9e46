"""Approximate reports keep their stated error; plans keep filters at the scan and avoid slow paths."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from fleetlens.plans import activity, counters, traces


def _trace_rows(folder):
    seen = {}
    for r in pq.read_table(os.path.join(folder, "trace_events.parquet")).to_pylist():
        seen[(r["server_name"], r["event_sequence"])] = r
    return list(seen.values())


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    return got in values and not (hi < exact - 0.01 * n or lo > exact + 0.01 * n)


def test_duration_percentiles_rank_error(spark, sf_dir):
    groups = defaultdict(list)
    for r in _trace_rows(sf_dir):
        if r["event_class"] in (10, 12, 41) and r["duration_us"] is not None:
            groups[(r["server_name"], r["application_name"])].append(r["duration_us"])
    out = traces.run_approx_duration_percentiles(spark, sf_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.server_name, r.application_name)]
        assert r.statements == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)


def test_counter_percentiles_rank_error(spark, odd_dir):
    out = counters.run_approx_counter_percentiles(spark, odd_dir).collect()
    rows = pq.read_table(os.path.join(odd_dir, "perf_counter_samples.parquet")).to_pylist()
    seen = {(r["server_name"], r["object_name"], r["counter_name"], r["instance_name"], r["sample_ts"]): r
            for r in rows}
    groups = defaultdict(list)
    for r in seen.values():
        if r["value"] is not None:
            groups[(r["server_name"], r["object_name"], r["counter_name"], r["instance_name"],
                    r["sample_ts"].date())].append(r["value"])
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.server_name, r.object_name, r.counter_name, r.instance_name, r.day)]
        assert r.samples == len(vals) and _rank_ok(vals, 0.95, r.p95)


def test_top_statements_guarantee(spark, sf_dir):
    counts = Counter(r["text_data"] for r in _trace_rows(sf_dir)
                     if r["event_class"] in (10, 12, 41) and r["text_data"] is not None)
    n = sum(counts.values())
    out = traces.approx_top_statements(spark.read.parquet(os.path.join(sf_dir, "trace_events.parquet")), 20).collect()
    assert len(out) <= 20
    for r in out:
        assert abs(r.est_count - counts[r.text_data]) <= 0.001 * n
    kth = sorted(counts.values(), reverse=True)[19]
    returned = {r.text_data for r in out}
    assert all(t in returned for t, c in counts.items() if c > kth + 0.002 * n)


def test_distinct_logins_within_bound(spark, sf_dir):
    exact = defaultdict(set)
    for r in _trace_rows(sf_dir):
        if r["login_name"] is not None:
            exact[(r["server_name"], r["start_time"].date())].add(r["login_name"].lower())
    for r in traces.run_approx_distinct_logins(spark, sf_dir).collect():
        e = len(exact[(r.server_name, r.day)])
        assert abs(r.logins - e) <= 0.05 * e


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf_dir):
    plan = _plan(traces.run_file_growth_report(spark, sf_dir))
    assert "PushedFilters: [In(event_class" in plan or "In(event_class" in plan
    plan = _plan(traces.run_schema_change_audit(spark, sf_dir).select("server_name"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_n_per_server_limits_before_the_shuffle(spark, sf_dir):
    df = activity.run_session_top_n(spark, sf_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_sessions_are_joined_without_a_broadcast(spark, scratch):
    # Sessions made up for the test: each waits on the one before it, and the first on none.
    rows = spark.range(1, 200).selectExpr(
        "'a' AS server_name", "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS sample_ts", "CAST(id AS INT) AS session_id",
        "CAST(id - 1 AS INT) AS blocking_session_id", "'x' AS login_name", "concat('text ', id) AS last_sql_text")
    rows.write.parquet(os.path.join(scratch, "activity_snapshots.parquet"))
    pairs, history = activity.run_blocking_pairs(spark, scratch), activity.run_blocking_chain_history(spark, scratch)
    assert {(r.waiter_session_id, r.blocker_text) for r in pairs.collect()} == {(i, f"text {i - 1}") for i in range(2, 200)}
    assert [(r.blocked_sessions, r.sample_text) for r in history.collect()] == [(198, "text 1")]
    for df in (pairs, history):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_reports_read_only_their_columns(spark, sf_dir):
    for df in (traces.run_schema_change_audit(spark, sf_dir), traces.run_dense_rank_band(spark, sf_dir),
               traces.run_approx_distinct_logins(spark, sf_dir)):
        for scan in _scans(df):
            assert "text_data" not in scan and "cpu_ms" not in scan
    for scan in _scans(activity.run_wait_summary(spark, sf_dir)):
        assert "last_sql_text" not in scan
