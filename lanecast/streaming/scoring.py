"""Continuous pricing of open loads with the equipment rate-per-mile model.

The model is fitted once, in batch, on labelled loads to 2025-10-31; its state
is a small literal map, so pricing a micro-batch is a stateless projection.
Rows are appended to a Parquet table by the file sink, whose metadata log and
the query's checkpoint make a stop and restart resume exactly where it left
off: no input row is skipped or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.operators.baselines import EquipmentRatePerMile
from lanecast.operators.splits import training_cutoff
from lanecast.schema import OPEN_LOADS
from lanecast.session import fresh_path
from lanecast.streaming.sources import folder as _folder
from lanecast.sources.tables import conform, rated_loads, table_path

OUTPUT_COLUMNS = ["load_id", "posted_at", "equipment", "distance", "rate_per_mile", "predicted_rate"]


def price_open_loads(model: EquipmentRatePerMile, loads: DataFrame) -> DataFrame:
    """Rate per mile and price of each load; works on batch and streaming frames alike."""
    priced = model.with_rate(loads.select("load_id", "posted_at", "equipment", "distance"))
    return priced.withColumn("predicted_rate", F.col("distance") * F.col("rate_per_mile"))


def open_load_stream(spark: SparkSession, source: str) -> DataFrame:
    """Open loads read as a stream of Parquet files with the declared schema."""
    raw = spark.readStream.schema(OPEN_LOADS).parquet(_folder(source))
    return conform(raw, OPEN_LOADS)


def start_scoring(
    spark: SparkSession,
    model: EquipmentRatePerMile,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the pricing stream from ``source`` into the Parquet table ``output``."""
    priced = price_open_loads(model, open_load_stream(spark, source))
    writer = (
        priced.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streaming_holdout_scoring(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Fit the rate-per-mile model once, stream every open load through it, return the priced table."""
    model = EquipmentRatePerMile().fit(training_cutoff(rated_loads(spark, root)))
    work = work_dir or fresh_path(spark, "stream-scoring")
    output, checkpoint = os.path.join(work, "priced"), os.path.join(work, "checkpoint")
    query = start_scoring(spark, model, table_path(root, "open_loads"), output, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(price_open_loads(model, spark.createDataFrame([], OPEN_LOADS)).schema).parquet(output)
