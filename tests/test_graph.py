"""Blocking chains, cycles and role closure against brute-force walks."""

import datetime as dt
import random

from fleetlens.plans import activity, security

TS = dt.datetime(2026, 2, 1, 12)


def snapshots(spark, edges, present=None):
    """Activity rows for (session, blocker) pairs made up for the test."""
    present = set(present or []) | {s for s, _ in edges}
    blockers = dict(edges)
    rows = [("S1", TS, s, 1, "ACTIVE", blockers.get(s, 0)) for s in sorted(present)]
    return spark.createDataFrame(rows, "server_name string, sample_ts timestamp_ntz, session_id int, "
                                       "is_user_process int, status string, blocking_session_id int")


def brute(edges):
    b = {s: p for s, p in edges if p > 0 and p != s}
    heads, cycles = {}, {}
    for s in b:
        seen, cur, d = [s], b[s], 1
        while cur in b and cur not in seen:
            seen.append(cur)
            cur, d = b[cur], d + 1
        if cur in b:
            heads[s] = (None, None, True)
        else:
            heads[s] = (cur, d, False)
    for s in b:
        cur, path = b[s], [s]
        while cur in b and cur not in path:
            path.append(cur)
            cur = b[cur]
        if cur == s:
            cycles[s] = (min(path), len(path))
    return heads, cycles


def check(spark, edges, present=None):
    df = snapshots(spark, edges, present)
    heads, cycles = brute(edges)
    got = {r.session_id: (r.head_session_id, r.depth, r.leads_to_cycle)
           for r in activity.head_blockers(df).collect()}
    assert got == heads
    got_c = {r.session_id: (r.cycle_id, r.cycle_size) for r in activity.deadlock_cycles(df).collect()}
    assert got_c == cycles


def test_chain_tree_cycle_and_self_block(spark):
    edges = [(2, 1), (3, 2), (4, 2), (5, 9), (7, 8), (8, 7), (6, 7), (10, 10), (11, -2),
             (20, 21), (21, 22), (22, 20), (23, 20)]
    check(spark, edges, present=[1])


def test_long_chain_without_cap(spark):
    n = 700
    edges = [(i, i - 1) for i in range(2, n + 1)] + [(1000 + i, 1000 + (i + 1) % 40) for i in range(40)]
    check(spark, edges, present=[1])
    heads = {r.session_id: r.depth for r in activity.head_blockers(snapshots(spark, edges, [1])).collect()}
    assert heads[n] == n - 1


def test_random_graphs(spark):
    rnd = random.Random(7)
    edges = [(s, rnd.randint(1, 60)) for s in range(1, 61) if rnd.random() < 0.8]
    check(spark, edges)


def test_role_closure_with_cycle(spark):
    # Principals and role memberships made up for the test.
    rows = [("S", "D", "u1", "U", ["r1"]), ("S", "D", "r1", "R", ["r2"]),
            ("S", "D", "r2", "R", ["r1", "r3"]), ("S", "D", "u2", "U", None)]
    df = spark.createDataFrame(rows, "server_name string, database_name string, name string, "
                                     "type string, member_of array<string>")
    got = {(r.principal_name, r.role_name, r.depth) for r in security.role_closure(df).collect()}
    assert got == {("u1", "r1", 1), ("u1", "r2", 2), ("u1", "r3", 3), ("r1", "r2", 1),
                   ("r1", "r1", 2), ("r1", "r3", 2), ("r2", "r1", 1), ("r2", "r3", 1),
                   ("r2", "r2", 2)}
