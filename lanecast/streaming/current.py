"""Every labelled load in its latest posting, kept up to date as postings stream in.

The stream's state holds one posting per load, in Spark's state store. A posting that is late,
repeated or older than the one kept changes nothing, and no watermark ever drops one. Each
micro-batch publishes only the loads that changed. After ``FOLD`` batches all changes are folded
into a whole table, from which readers start, so neither a batch nor a reader touches more than
it must. For many millions of loads, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.schema import RATED_LOADS
from lanecast.session import fresh_path
from lanecast.sources.tables import conform, table_path
from lanecast.streaming import versions
from lanecast.streaming.sources import folder

#: Batches of changes between two whole tables.
FOLD = 20


def latest_postings(loads: DataFrame) -> DataFrame:
    """One row per load: its posting with the latest ``posted_at``, taken whole; the same for batches and streams.

    Copies of a posting are one. Should two differ in spite of equal times, the one with the greater values stays,
    so the order of arrival never matters.
    """
    columns = ["posted_at", *[c for c in loads.columns if c not in ("load_id", "posted_at")]]
    newest = loads.groupBy("load_id").agg(F.max(F.struct(*columns)).alias("_"))
    return newest.select("load_id", "_.*").select(loads.columns)


def current_loads(spark: SparkSession, table: str) -> DataFrame:
    """The loads as they stand now. May be read at any time while the stream runs."""
    last = max(versions.finished(spark, f"{table}/whole"), default=-1)
    base = versions.newest(spark, f"{table}/whole", RATED_LOADS)
    changes = [folder for v, folder in versions.finished(spark, f"{table}/changes").items() if v > last]
    return latest_postings(base.unionByName(versions.read(spark, changes, RATED_LOADS))) if changes else base


def start_current_loads(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None):
    """Start or resume the stream from ``source`` into ``table``; ``checkpoint`` holds its progress and state."""
    reader = spark.readStream.schema(RATED_LOADS)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
    postings = latest_postings(conform(reader.parquet(folder(source)), RATED_LOADS))

    def publish(batch: DataFrame, number: int) -> None:
        versions.publish(batch, f"{table}/changes", number)
        if number % FOLD == FOLD - 1:
            versions.publish(current_loads(batch.sparkSession, table), f"{table}/whole", number)

    writer = postings.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streaming_current_loads(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream every labelled posting and return the loads as they then stand."""
    work = work_dir or fresh_path(spark, "stream-current")
    table = os.path.join(work, "loads")
    query = start_current_loads(spark, table_path(root, "rated_loads"), table, os.path.join(work, "checkpoint"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_loads(spark, table)
