"""Tables that a stream keeps up to date while others read them.

Every micro-batch writes a folder of its own and no folder is ever changed again, so a reader
always finds a whole table. A batch that is repeated after a restart finds its version finished
and leaves it, or writes another folder if the first was cut short.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def finished(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of each finished version of ``table``, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = sorted(s.getPath().getParent().getName() for s in found or [])
    numbers = {int(f.partition("=")[2].partition("-")[0]): f"{table}/{f}" for f in reversed(folders)}
    return dict(sorted(numbers.items()))


def publish(df: DataFrame, table: str, version: int) -> None:
    """Write ``df`` as a version of ``table``, unless that version is there already."""
    if version not in finished(df.sparkSession, table):
        df.write.parquet(f"{table}/version={version}-{uuid.uuid4().hex[:8]}")


def read(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    """The rows of some versions together; none give an empty table."""
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def newest(spark: SparkSession, table: str, schema) -> DataFrame:
    """The newest finished version of ``table``."""
    return read(spark, list(finished(spark, table).values())[-1:], schema)
