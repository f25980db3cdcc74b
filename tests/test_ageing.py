"""Drift and staleness on small tables against plain Python. All loads are made up for the test."""

import datetime as dt
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from lanecast.operators.distributions import RunningCounts
from lanecast.operators.drift import input_drift
from lanecast.operators.splits import up_to
from lanecast.operators.staleness import staleness
from lanecast.plans.ageing import MONTH_ENDS

from helpers import loads


def distance(a, b):
    """The largest gap between two empirical distributions, by trying every value."""
    return max(abs(np.mean([x <= v for x in a]) - np.mean([x <= v for x in b])) for v in [*a, *b]) if a and b else None


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_running_counts_of_hot_keys_and_ties(spark, partitions):
    rng = np.random.default_rng(1)
    rows = [(k if k else None, float(v), int(a), int(b)) for k, v, a, b in zip(rng.choice(["hot", "hot", "cold", ""], 400).tolist(), rng.integers(-5, 40, 400), rng.integers(0, 3, 400), rng.integers(0, 2, 400))]
    rows += [("none", 1.0, 0, 2), ("none", None, 5, 5)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        table = spark.createDataFrame([(k, v, a, b) for k, v, a, b in rows], "key string, value double, a long, b long")
        running = RunningCounts.of(table, ["key"], ["a", "b"])
        got = {r.key: r for r in running.per_key(a=running.median("a"), b=running.median("b"), ks=running.distance("a", "b")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for key in {r[0] for r in rows}:
        a, b = ([v for k, v, *n in rows if k == key and v is not None for _ in range(n[i])] for i in (0, 1))
        assert got[key].a == (statistics.median(a) if a else None) and got[key].b == statistics.median(b)
        assert got[key].ks == (pytest.approx(distance(a, b)) if a else None)


def test_drift_of_equal_scaled_and_missing_inputs(spark):
    day = dt.date(2025, 5, 1)
    train = loads(spark, [{"distance": float(i), "weight": None, "date": day} for i in (1, 2, 2, 9)])
    new = loads(spark, [{"distance": float(i), "weight": 5.0} for i in (2, 9, 1, 2)])
    late = loads(spark, [{"distance": 7.0 * i} for i in (1, 2, 2, 4)])
    periods = {"all": F.lit(True), "none": F.col("date") < "2000-01-01"}
    found = {(r.feature, r.period): r for r in input_drift(train, new, periods, ["distance", "weight"]).collect()}
    assert len(found) == 4
    assert tuple(found["distance", "all"])[2:] == (0.0, 0.0, 2.0, 2.0, 0.0)
    assert tuple(found["weight", "all"])[2:] == (1.0, 0.0, None, 5.0, None)
    assert tuple(found["distance", "none"])[2:] == (None, 0.0, None, 2.0, None)
    ks = lambda factor: input_drift(*(t.withColumn("distance", F.col("distance") * factor) for t in (train, late)), {"all": F.lit(True)}, ["distance"]).first().ks
    assert ks(1.0) == ks(1000.0) == pytest.approx(distance([1, 2, 2, 9], [7, 14, 14, 28]))
    empty = input_drift(train.limit(0), new.limit(0), {"all": F.lit(True)}, ["distance"]).collect()
    assert [tuple(r) for r in empty] == [("distance", "all", None, None, None, None, None)]


def test_a_cutoff_without_prices_gives_no_rows(spark):
    rows = [{"date": dt.date(2025, 3, 5), "posted_rate": 100.0, "distance": 50.0}, {"date": dt.date(2025, 4, 5), "posted_rate": 90.0, "distance": 50.0}]
    got = [tuple(r) for r in staleness(loads(spark, rows), MONTH_ENDS[1:4]).collect()]
    assert got == [(dt.date(2025, 3, 31), dt.date(2025, 4, 1), 1, 1, 10.0, 10.0)]
    assert staleness(loads(spark, rows).limit(0), MONTH_ENDS).collect() == []
