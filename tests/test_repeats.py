"""Thinning repeats against a plain walk in time order."""

import datetime as dt
import random

import pytest

from fleetlens.operators.repeats import drop_repeats


@pytest.mark.parametrize("delay_s", [0, 7.5, 600])
def test_drop_repeats_equals_a_walk(spark, delay_s):
    rng = random.Random(5)
    start = dt.datetime(1969, 12, 31, 23, 59)
    rows = [(rng.choice(["a", "b", None]), i, start + dt.timedelta(seconds=rng.choice([rng.randrange(200), rng.randrange(9000)])))
            for i in range(400)] + [("a", 1000, None), ("a", 1001, None), ("c", 1002, None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "kind string, id long, at timestamp_ntz")
    want, last = [], {}
    for kind, i, at in sorted(rows, key=lambda r: (r[2] or dt.datetime.min, r[1])):
        if delay_s == 0 or at is None or kind not in last or (at - last[kind]).total_seconds() > delay_s:
            want.append(i)
            if at is not None:
                last[kind] = at
    assert sorted(r.id for r in drop_repeats(df, ["kind"], "at", ["id"], delay_s).collect()) == sorted(want)


def test_drop_repeats_of_nothing(spark):
    df = spark.createDataFrame([], "kind string, id long, at timestamp_ntz")
    assert drop_repeats(df, ["kind"], "at", ["id"], 60).collect() == []
