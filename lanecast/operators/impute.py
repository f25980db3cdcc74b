"""Imputers fitted on a training fold: weight by equipment, market index by month.

Both learn exact interpolated medians per key and over all valid rows, and fill
a missing value with the key's median when the key was seen, else the global
median. A flag column records which rows were filled. Fitting reads only the
rows it is given, so validation rows can never change the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.operators.lookup_values import KeyedValues
from lanecast.operators.quantiles import grouped_quantiles
from lanecast.session import fresh_path


def fit_median_lookup(df: DataFrame, value: str, key_expr, key_name: str = "_key") -> KeyedValues:
    """Exact median of ``value`` per non-null key and over all rows with a value.

    Each row is counted once for its key and once for the global scope, so
    both come out of one grouped quantile pass.
    """
    keyed = df.select(key_expr.alias(key_name), F.col(value).alias("_val"))
    key_type = keyed.schema[key_name].dataType
    scoped = keyed.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("_scope"), F.col(key_name).alias("_k")),
                F.struct(F.lit(1).alias("_scope"), F.lit(None).cast(key_type).alias("_k")),
            )
        ).alias("s"),
        "_val",
    ).select("s._scope", "s._k", "_val")
    scoped = scoped.where((F.col("_scope") == 1) | F.col("_k").isNotNull())
    path = fresh_path(df.sparkSession, "medians")
    grouped_quantiles(scoped, "_val", {"m": 0.5}, ["_scope", "_k"], count_col=None).write.parquet(path)
    medians = df.sparkSession.read.parquet(path)
    overall = medians.where("_scope = 1").first()
    return KeyedValues.of(medians.where("_scope = 0").select(F.col("_k").alias("key"), F.col("m").alias("value")), overall and overall["m"])


@dataclass
class WeightImputer:
    """Flags null or negative weights and fills them from the training fold."""

    equipment_col: str = "equipment"
    weight_col: str = "weight"

    def fit(self, train: DataFrame) -> "WeightImputerModel":
        w = F.col(self.weight_col)
        valid = train.where(w.isNotNull() & (w >= 0))
        state = fit_median_lookup(valid, self.weight_col, F.col(self.equipment_col))
        return WeightImputerModel(self.equipment_col, self.weight_col, state)


@dataclass
class WeightImputerModel:
    equipment_col: str
    weight_col: str
    state: KeyedValues

    def transform(self, df: DataFrame) -> DataFrame:
        w = F.col(self.weight_col)
        bad = w.isNull() | (w < 0)
        filled = self.state.attach(df, F.col(self.equipment_col), "_fill")
        return filled.withColumns(
            {
                "weight_is_missing": bad.cast("int"),
                self.weight_col: F.when(bad, F.col("_fill")).otherwise(w),
            }
        ).drop("_fill")


@dataclass
class MarketIndexImputer:
    """Flags null market indexes and fills them with the month-of-year median."""

    value_col: str = "market_index"
    date_col: str = "date"

    def fit(self, train: DataFrame) -> "MarketIndexImputerModel":
        state = fit_median_lookup(train, self.value_col, F.month(self.date_col))
        return MarketIndexImputerModel(self.value_col, self.date_col, state)


@dataclass
class MarketIndexImputerModel:
    value_col: str
    date_col: str
    state: KeyedValues

    def transform(self, df: DataFrame) -> DataFrame:
        v = F.col(self.value_col)
        filled = self.state.attach(df, F.month(self.date_col), "_fill")
        return filled.withColumns(
            {
                "market_index_is_missing": v.isNull().cast("int"),
                self.value_col: F.coalesce(v, F.col("_fill")),
            }
        ).drop("_fill")
