"""How posted prices move: per lane and month, with late arrival, and between postings of one load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.operators.quantiles import grouped_quantiles
from lanecast.sources.tables import rated_loads

MICROS_A_DAY = 86_400_000_000


def lane_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Median rate per mile per lane and month, and its change against the calendar month before.

    A lane is the exact pickup and delivery text. The change is null after a month without loads.
    """
    d = F.col("distance")
    rows = rated_loads(spark, root).where(F.col("posted_rate").isNotNull() & d.isNotNull() & (d != 0))
    rated = rows.select("pickup", "delivery", F.trunc("date", "month").alias("month"), (F.col("posted_rate") / d).alias("rate"))
    keys = ["pickup", "delivery", "month"]
    medians = grouped_quantiles(rated, "rate", {"median_rate_per_mile": 0.5}, keys, count_col="loads")
    lane = Window.partitionBy("pickup", "delivery").orderBy("month")
    before = F.when(F.lag("month").over(lane) == F.add_months("month", -1), F.lag("median_rate_per_mile").over(lane))
    return medians.select(*keys, F.col("loads").cast("long").alias("loads"), "median_rate_per_mile", (F.col("median_rate_per_mile") - before).alias("change"))


def late_arrival_profile(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per load date, rows received more than ``days`` days late, and their median price against that of the others.

    Days are counted in UTC, whatever the session's time zone.
    """
    received = F.floor(F.unix_micros("posted_at") / MICROS_A_DAY)
    rows = rated_loads(spark, root).select("date", "posted_rate", (received - F.unix_date("date") > days).alias("late"))
    counts = rows.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows"))
    medians = grouped_quantiles(rows.where(F.col("posted_rate").isNotNull()), "posted_rate", {"m": 0.5}, ["date", "late"], count_col=None)
    sides = medians.groupBy("date").agg(
        F.max(F.when(F.col("late"), F.col("m"))).alias("late_median_rate"),
        F.max(F.when(~F.col("late"), F.col("m"))).alias("on_time_median_rate"),
    )
    difference = F.col("late_median_rate") - F.col("on_time_median_rate")
    return counts.join(sides, "date", "left").withColumn("difference", difference)


def repost_revisions(spark: SparkSession, root: str) -> DataFrame:
    """First and last price of every load that was posted more than once. Copies of a posting count as one."""
    loads = rated_loads(spark, root).select("load_id", "posted_at", "posted_rate")
    postings = loads.groupBy("load_id", "posted_at").agg(F.max("posted_rate").alias("rate"))
    return (
        postings.groupBy("load_id")
        .agg(
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
            F.min_by("rate", "posted_at").alias("first_rate"),
            F.max_by("rate", "posted_at").alias("last_rate"),
            (F.count(F.lit(1)) - 1).alias("revisions"),
        )
        .where("revisions > 0")
        .withColumn("change", F.col("last_rate") - F.col("first_rate"))
    )
