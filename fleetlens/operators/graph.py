"""Graph walks over edge DataFrames, distributed and without a depth cap.

``follow_pointers`` resolves, for every node of a functional graph (each node
has at most one successor), where following successors leads: to a terminal
node (one without a successor) and how many steps away, or into a cycle. It
uses pointer doubling: each round joins the frame with itself so that every
pointer jumps twice as far, so a chain of length L needs about log2(L) rounds.
A walk that has taken at least as many steps as its scope has nodes without
ending must be cycling; it is frozen there, which bounds the rounds by
log2(largest scope) + 1 even when cycles exist. Every round is checkpointed to
the shared checkpoint folder, which keeps the plan short and survives the loss
of executors.

``reachability`` computes the closure of a small relation by semi-naive
iteration with the fewest number of edges to each reachable node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def follow_pointers(edges: DataFrame, scope: Sequence[str], node: str, succ: str) -> DataFrame:
    """Resolve where following successors leads, for every node that has one.

    ``edges`` holds one row per (scope, node) with its successor ``succ``.
    Returns (scope, node, end, steps, cycling, cycle_min) where ``end`` is the
    terminal node reached after ``steps`` steps when ``cycling`` is false; when it
    is true, ``end`` is a node on the cycle the walk entered and ``cycle_min`` is
    the smallest node id on the walk's first ``steps`` nodes (for a node on a
    cycle, the smallest id of its cycle).
    """
    scope = list(scope)
    sizes = edges.groupBy(*scope).agg(F.count(F.lit(1)).alias("__limit"))
    state = (edges.join(sizes, scope)
                  .select(*scope, F.col(node).alias("n"), F.col(succ).alias("p"),
                          F.lit(1).cast("long").alias("d"), F.col(node).alias("m"), "__limit"))
    state = _checkpoint(state)
    while True:
        q = state.select(*[F.col(c).alias(f"q_{c}") for c in scope],
                         F.col("n").alias("q_n"), F.col("p").alias("q_p"),
                         F.col("d").alias("q_d"), F.col("m").alias("q_m"))
        cond = [state[c] == q[f"q_{c}"] for c in scope] + [state["p"] == q["q_n"]]
        j = state.join(q, cond, "left")
        advance = F.col("q_n").isNotNull() & (F.col("d") < F.col("__limit"))
        step = j.select(
            *scope, "n",
            F.when(advance, F.col("q_p")).otherwise(F.col("p")).alias("p"),
            F.when(advance, F.col("d") + F.col("q_d")).otherwise(F.col("d")).alias("d"),
            F.when(advance, F.least("m", "q_m")).otherwise(F.col("m")).alias("m"),
            "__limit",
            advance.alias("__moved"),
            F.col("q_n").isNotNull().alias("__open"))
        step = _checkpoint(step)
        moved = step.where("__moved").limit(1).count() > 0
        state = step.drop("__moved", "__open")
        if not moved:
            final = step
            break
    return final.select(*scope, F.col("n").alias(node), F.col("p").alias("end"),
                        F.col("d").alias("steps"), F.col("__open").alias("cycling"),
                        F.col("m").alias("cycle_min"))


def reachability(edges: DataFrame, scope: Sequence[str], src: str, dst: str) -> DataFrame:
    """All (scope, src, dst) pairs connected by one or more edges, with the fewest edges.

    Semi-naive: each round extends only the pairs found in the previous round,
    and pairs already known are removed, so cycles end the search.
    """
    scope = list(scope)
    e = edges.select(*scope, F.col(src).alias("s"), F.col(dst).alias("t")).distinct()
    e = _checkpoint(e)
    known = e.withColumn("depth", F.lit(1))
    frontier = known
    depth = 1
    while True:
        depth += 1
        nxt = (frontier.select(*scope, "s", F.col("t").alias("via"))
                       .join(e.withColumnRenamed("s", "via"), [*scope, "via"])
                       .select(*scope, "s", "t").distinct())
        new = nxt.join(known.select(*scope, "s", "t"), [*scope, "s", "t"], "left_anti")
        new = _checkpoint(new.withColumn("depth", F.lit(depth)))
        if new.limit(1).count() == 0:
            break
        known = _checkpoint(known.unionByName(new))
        frontier = new
    return known.select(*scope, F.col("s").alias(src), F.col("t").alias(dst), "depth")


def walk_from(starts: DataFrame, edges: DataFrame, scope: Sequence[str], node: str,
              succ: str) -> DataFrame:
    """Every node on the walk from each scope's start node, with its position.

    ``starts`` holds one start node per scope; ``edges`` at most one successor per
    node. Jump tables J_k (the node 2^k steps ahead) are built by doubling, then
    the walk is expanded from the start by adding, for k from high to low, the
    nodes 2^k ahead of every node found so far. Both phases take about
    log2(longest walk) joins, and walks of any length come out whole.
    """
    scope = list(scope)
    j0 = _checkpoint(edges.select(*scope, F.col(node).alias("n"), F.col(succ).alias("s")))
    jumps = [j0]
    links = j0.count()
    while True:
        if 1 << (len(jumps) - 1) > max(links, 1):
            raise ValueError("the walk never ends: its links form a cycle")
        prev = jumps[-1]
        nxt = (prev.alias("a").join(prev.alias("b"),
                                    [F.col(f"a.{c}") == F.col(f"b.{c}") for c in scope]
                                    + [F.col("a.s") == F.col("b.n")])
                   .select(*[F.col(f"a.{c}") for c in scope], F.col("a.n"), F.col("b.s")))
        nxt = _checkpoint(nxt)
        if nxt.limit(1).count() == 0:
            break
        jumps.append(nxt)
    found = _checkpoint(starts.select(*scope, F.col(node).alias("n"),
                                      F.lit(0).cast("long").alias("pos")))
    for k in range(len(jumps) - 1, -1, -1):
        ahead = (found.join(jumps[k], [*scope, "n"])
                      .select(*scope, F.col("s").alias("n"),
                              (F.col("pos") + F.lit(1 << k)).alias("pos")))
        found = _checkpoint(found.unionByName(ahead))
    return found.select(*scope, F.col("n").alias(node), "pos")
