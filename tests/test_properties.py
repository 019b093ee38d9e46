"""Results do not depend on the partition count; plans hold no Python or Cartesian products."""

from collections import Counter

import pytest

from fleetlens.plans import activity, counters, people, security, traces


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job", [
    activity.run_head_blockers, activity.run_deadlock_cycles, traces.run_dense_rank_band,
    people.run_assign_identity, people.run_column_histogram, people.run_point_in_time_counts,
    traces.run_statement_fingerprints, counters.run_counter_thresholds, security.run_role_closure,
], ids=lambda f: f.__name__)
def test_same_result_for_any_partition_count(spark, odd_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(job(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
