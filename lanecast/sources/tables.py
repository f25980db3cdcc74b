"""Readers for the load tables: declared schemas, binding by name, NaN to null."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanecast.schema import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def nan_to_null(col: Column) -> Column:
    """NaN becomes null, so medians, comparisons and counts skip it."""
    return F.nanvl(col, F.lit(None).cast("double"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by name and cast each to its declared type.

    A declared column that is missing fails the read; extra columns are dropped.
    Doubles have NaN replaced with null.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{present[f.name.lower()]}`").cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of the freight data model with its declared schema."""
    schema = TABLES[name]
    return conform(spark.read.parquet(table_path(root, name)), schema)


def rated_loads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rated_loads")


def open_loads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "open_loads")


def load_template(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_template")


def submitted_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "submitted_rates")


def scenario_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scenario_specs")


def scenario_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scenario_rates")


def load_scan(spark: SparkSession, root: str) -> DataFrame:
    """Labelled loads with the declared schema, columns bound by name, NaN turned into null."""
    return rated_loads(spark, root)
