"""How a fitted rate per mile ages: its error in every month after the last day it was trained on."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.operators.distributions import RunningCounts
from lanecast.session import fresh_path


def rates_at_cutoffs(loads: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Median rate per mile of the loads up to each cutoff: ``equipment`` and ``rate_0``, ``rate_1``, ... in order.

    The row with ``everything`` true covers all equipment. One table of sorted rates serves all cutoffs, since
    each training window holds the ones before it.
    """
    d, names = F.col("distance"), [f"upto{i}" for i in range(len(cutoffs))]
    priced = loads.where(F.col("posted_rate").isNotNull() & d.isNotNull() & (d != 0))
    within = [(F.col("date") <= F.lit(c)).cast("long").alias(n) for c, n in zip(cutoffs, names)]
    scope = F.explode(F.when(F.col("equipment").isNull(), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False))))
    rows = priced.select("equipment", (F.col("posted_rate") / d).alias("value"), *within, scope.alias("everything"))
    rows = rows.withColumn("equipment", F.when(~F.col("everything"), F.col("equipment")))
    running = RunningCounts.of(rows, ["everything", "equipment"], names)
    return running.per_key(**{f"rate_{i}": running.median(n) for i, n in enumerate(names)})


def staleness(loads: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Error of the rate-per-mile model of each cutoff in every later calendar month.

    One row per cutoff and month with priced loads: ``months_ahead``, ``rows``, ``mae`` and ``bias``, the mean of
    prediction less price. All models price all loads in one pass.
    """
    path = fresh_path(loads.sparkSession, "rates")
    rates_at_cutoffs(loads, cutoffs).write.parquet(path)
    rates = loads.sparkSession.read.parquet(path)
    columns = [f"rate_{i}" for i in range(len(cutoffs))]
    overall = rates.where("everything").first()
    own = rates.where(~F.col("everything")).select(F.col("equipment").alias("_equipment"), *columns)
    month = F.trunc("date", "month")
    labelled = loads.where(F.col("posted_rate").isNotNull()).select("equipment", "distance", "posted_rate", month.alias("month"))
    joined = labelled.join(own, F.col("equipment") == F.col("_equipment"), "left")
    sums = []
    for i, cutoff in enumerate(cutoffs):
        rate = F.coalesce(F.col(columns[i]), F.lit(overall[columns[i]] if overall else None).cast("double"))
        later = F.col("month") > F.lit(cutoff)
        error = F.when(later, F.col("distance") * rate - F.col("posted_rate"))
        sums += [F.count(error).alias(f"rows_{i}"), F.avg(F.abs(error)).alias(f"mae_{i}"), F.avg(error).alias(f"bias_{i}")]
    wide = joined.groupBy("month").agg(*sums)
    rows = [
        F.struct(F.lit(c).alias("cutoff"), *[F.col(f"{n}_{i}").alias(n) for n in ("rows", "mae", "bias")])
        for i, c in enumerate(cutoffs)
    ]
    tall = wide.select("month", F.explode(F.array(*rows)).alias("_")).where(F.col("_.rows") > 0)
    ahead = F.months_between("month", F.trunc("_.cutoff", "month")).cast("int")
    return tall.select("_.cutoff", "month", ahead.alias("months_ahead"), "_.rows", "_.mae", "_.bias")
