"""Per-day data-quality counts of labelled loads, kept up to date as rows stream in.

Counts are grouped by the load's own date, with no watermark: a row that
arrives long after its date still adds to that date, and no row is dropped.
The state holds one small record per distinct date. Every micro-batch
publishes the complete table as a new version, so readers always find one, a
batch replayed after a restart changes nothing, and the checkpoint keeps
every count exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.schema import RATED_LOADS
from lanecast.session import fresh_path
from lanecast.streaming import versions
from lanecast.streaming.sources import folder as _folder
from lanecast.sources.tables import conform, table_path

OUTPUT_SCHEMA = (
    "date date, rows bigint, null_weight bigint, negative_weight bigint, "
    "null_market_index bigint, null_posted_rate bigint"
)


def daily_quality(loads: DataFrame) -> DataFrame:
    """Counts per load date; the same expression serves batch and streaming frames."""
    return loads.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("weight").isNull()).alias("null_weight"),
        F.count_if(F.col("weight") < 0).alias("negative_weight"),
        F.count_if(F.col("market_index").isNull()).alias("null_market_index"),
        F.count_if(F.col("posted_rate").isNull()).alias("null_posted_rate"),
    )


def start_quality(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True):
    raw = spark.readStream.schema(RATED_LOADS).parquet(_folder(source))
    counts = daily_quality(conform(raw, RATED_LOADS))

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.publish(batch, output, batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streaming_data_quality(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream every labelled load through the daily counts and return the final table."""
    work = work_dir or fresh_path(spark, "stream-quality")
    output, checkpoint = os.path.join(work, "daily"), os.path.join(work, "checkpoint")
    query = start_quality(spark, table_path(root, "rated_loads"), output, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return versions.newest(spark, output, OUTPUT_SCHEMA)
