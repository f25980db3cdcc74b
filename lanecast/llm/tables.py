"""Tables that the corpus jobs write on their way, and joins with small sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.session import fresh_path

#: Up to this many rows the small side of a join is sent to every executor.
BROADCAST_ROWS = 200_000


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The columns of the ``documents`` table in ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, kept when executors are lost."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_if_so(df: DataFrame) -> DataFrame:
    """A written table of short rows, marked for broadcast when its row count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
