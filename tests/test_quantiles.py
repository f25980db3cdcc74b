"""Quantiles of groups too large for one task. All values are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanecast.operators import quantiles
from lanecast.operators.quantiles import grouped_quantiles

PROBS = {"low": 0.0, "middle": 0.5, "most": 0.99, "high": 1.0}


def _values(spark, rows):
    """Two thirds of all rows have no key; one value in seven occurs many times."""
    number = (F.col("id") * 7_919) % rows
    return spark.range(rows).select(
        F.when(F.col("id") % 3 == 0, "a").alias("k"), F.when(F.col("id") % 7 == 0, 5.0).otherwise(number / 3.0).alias("v")
    )


@pytest.mark.parametrize("by", [[], ["k"]])
def test_large_groups_have_exact_quantiles(spark, by):
    df = _values(spark, 50_000)
    rows = df.toPandas()
    got = {r["k"] if by else None: r for r in grouped_quantiles(df, "v", PROBS, by, band_rows=20_000).collect()}
    assert set(got) == ({None, "a"} if by else {None})
    for key, found in got.items():
        values = rows[rows["k"].isna() if key is None else rows["k"] == key]["v"] if by else rows["v"]
        assert found["n"] == len(values)
        assert np.allclose([found[p] for p in PROBS], np.quantile(values, list(PROBS.values())), rtol=1e-12)


def test_rows_of_large_groups_stay_where_they_are(spark):
    """The few groups go to the rows, so that no task gets all rows of one key."""
    groups = spark.createDataFrame([("a",), (None,)], "k string")
    joined = quantiles._join_groups(_values(spark, 1_000), groups, ["k"], "inner")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert joined.count() == 1_000
