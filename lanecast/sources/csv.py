"""Delimited text files of loads: read as text, bound by header name, cast to the declared types.

An explicit CSV schema would bind columns by position, so every column is read
as text and cast by name instead. Cells holding a missing-value token become
null before the cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanecast.functions.columns import MISSING_TOKENS, strip
from lanecast.schema import TABLES
from lanecast.session import fresh_path
from lanecast.sources.tables import conform, rated_loads

# Cell texts read as missing, besides an empty cell.
NA_TOKENS = MISSING_TOKENS + ("NULL", "None", "#N/A", "-NaN", "-nan", "<NA>")

# Quotes inside a cell are doubled, and a quoted cell may hold line breaks.
QUOTING = {"quote": '"', "escape": '"', "multiLine": True}


def _typed(text, data_type: T.DataType):
    t = strip(text)
    missing = t.isNull() | (t == "") | t.isin(*NA_TOKENS)
    if isinstance(data_type, T.StringType):
        return F.when(~missing, text)
    if isinstance(data_type, T.DateType):
        return F.when(~missing, F.to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    if isinstance(data_type, T.TimestampType):
        return F.when(~missing, F.to_timestamp(t))
    return F.when(~missing, t.cast(data_type))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, rejects: str | None = None) -> DataFrame:
    """Read a CSV file or folder with a header into ``schema``, binding columns by name.

    A row with more cells than the header ends the job that reads it. With ``rejects``, such rows are written to
    that new folder instead, as text with the first surplus cell in ``beyond``, and left out. Missing cells are null.
    """
    options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, **QUOTING}
    names = spark.read.options(**options).csv(path).columns
    beyond = next(n for n in ("beyond", "_beyond", "__beyond") if n not in names)
    cells = T.StructType([T.StructField(n, T.StringType()) for n in [*names, beyond]])
    read = spark.read.schema(cells).options(**options).csv(path)
    fits = F.col(beyond).isNull()
    if rejects:
        read.where(~fits).write.parquet(rejects)
        raw = read.where(fits).drop(beyond)
    else:
        surplus = F.concat(F.lit(f"a row of {path} has more cells than the header; the first is: "), beyond)
        raw = read.where(F.when(fits, True).otherwise(F.raise_error(surplus).cast("boolean"))).drop(beyond)
    present = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; found {raw.columns}")
    typed = raw.select(*[_typed(F.col(f"`{present[f.name.lower()]}`"), f.dataType).alias(f.name) for f in schema.fields])
    return conform(typed, schema)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header; the path must not exist yet.

    White space inside cells is kept and timestamps keep their microseconds.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**QUOTING)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def csv_scan_loads(spark: SparkSession, root: str) -> DataFrame:
    """Labelled loads written as CSV under the checkpoint folder and read back by name.

    The columns are written in reverse order, so the read shows that binding
    goes by header name and not by position.
    """
    loads = rated_loads(spark, root)
    path = fresh_path(spark, "rated-loads-csv")
    write_csv_table(loads.select(*reversed(loads.columns)), path)
    return read_csv_table(spark, path, TABLES["rated_loads"])
