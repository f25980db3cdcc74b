"""How far the inputs of the loads to price have moved from the loads a model was trained on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.operators.distributions import RunningCounts

NEW = "holdout"


def input_drift(train: DataFrame, holdout: DataFrame, periods: Mapping[str, Column], inputs: Sequence[str]) -> DataFrame:
    """Each numeric input's null shares, medians and distance between ``holdout`` and each period of ``train``.

    ``periods`` names conditions on ``train``; a row may lie in several. Values count as they stand, repeated rows
    each. ``ks`` is the largest difference between the two sides' shares of values up to any value. A side without
    rows has a null share, one without values a null median, and then ``ks`` is null.
    """
    sides = [*periods, NEW]

    def tall(df: DataFrame, member: Mapping[str, Column]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in inputs])
        flags = [F.coalesce(member.get(s, F.lit(False)), F.lit(False)).cast("long").alias(s) for s in sides]
        return df.select(F.explode(values).alias("_"), *flags).select("_.*", *sides)

    both = tall(train, periods).unionByName(tall(holdout, {NEW: F.lit(True)}))
    counts = both.groupBy("feature", "value").agg(*[F.sum(s).alias(s) for s in sides])
    running = RunningCounts.of(counts, ["feature"], sides)
    found = running.per_key(
        **{f"median_{s}": running.median(s) for s in sides}, **{f"ks_{p}": running.distance(p, NEW) for p in periods}
    )
    missing = F.col("value").isNull()
    shares = both.groupBy("feature").agg(
        *[F.try_divide(F.sum(F.when(missing, F.col(s)).otherwise(0)), F.sum(s)).alias(f"null_{s}") for s in sides]
    )
    names = _one_row_each(holdout, inputs)
    wide = names.join(shares, "feature", "left").join(found, "feature", "left")
    rows = [
        F.struct(
            F.lit(p).alias("period"),
            F.col(f"null_{p}").alias("train_null_share"),
            F.col(f"null_{NEW}").alias("holdout_null_share"),
            F.col(f"median_{p}").alias("train_median"),
            F.col(f"median_{NEW}").alias("holdout_median"),
            F.col(f"ks_{p}").alias("ks"),
        )
        for p in periods
    ]
    return wide.select("feature", F.explode(F.array(*rows)).alias("_")).select("feature", "_.*")


def _one_row_each(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature, so that inputs without any value are reported too."""
    return df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
