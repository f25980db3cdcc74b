"""Pricing models that are written to storage with all they learned, and priced from there later.

A saved model is a folder: one table for each table that it holds, and its numbers in ``numbers``,
which is written last, so a folder that can be loaded is whole.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanecast.operators.baselines import EquipmentRatePerMile
from lanecast.operators.cities import backfill_coordinates, city_coordinates
from lanecast.operators.features import FeaturePipeline, FeaturePipelineModel
from lanecast.operators.impute import MarketIndexImputerModel, WeightImputerModel
from lanecast.operators.lookup_values import KeyedValues
from lanecast.operators.ridge import Ridge, RidgeModel


def write_parts(spark: SparkSession, path: str, numbers: dict, tables: dict[str, DataFrame]) -> None:
    """Write a model's tables and numbers to the new folder ``path``."""
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    spark.createDataFrame([(json.dumps(numbers),)], "json string").coalesce(1).write.parquet(f"{path}/numbers")


def read_numbers(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.parquet(f"{path}/numbers").first()[0])


def save_rate_per_mile(model: EquipmentRatePerMile, path: str) -> None:
    table = model.state.table
    write_parts(table.sparkSession, path, {"fallback": model.state.fallback}, {"rates": table})


def load_rate_per_mile(spark: SparkSession, path: str) -> EquipmentRatePerMile:
    return EquipmentRatePerMile(state=KeyedValues.of(spark.read.parquet(f"{path}/rates"), read_numbers(spark, path)["fallback"]))


@dataclass
class RidgePricer:
    """Ridge regression on cleaned features, with all that prepares a load for it.

    ``transform`` takes loads as they arrive: incomplete coordinates are filled from the training
    cities, then features are derived with the training period's medians.
    """

    cities: DataFrame
    features: FeaturePipelineModel
    ridge: RidgeModel

    @classmethod
    def fit(cls, train: DataFrame, feature_set: str = "full", alpha: float = 10.0) -> RidgePricer:
        features = FeaturePipeline().fit(train)
        return cls(city_coordinates(train), features, Ridge(feature_set, alpha).fit(features.transform(train)))

    def transform(self, loads: DataFrame, out: str = "predicted_rate") -> DataFrame:
        return self.ridge.transform(self.features.transform(backfill_coordinates(loads, self.cities)), out)

    def save(self, path: str) -> None:
        medians = {"weight": self.features.weight.state, "market_index": self.features.market.state}
        numbers = {
            "intercept": self.ridge.intercept,
            "slopes": self.ridge.slopes,
            "categorical": list(self.ridge.coefficients),
            "fallbacks": {name: values.fallback for name, values in medians.items()},
        }
        tables = {"cities": self.cities} | {f"median_{name}": values.table for name, values in medians.items()}
        tables |= {f"coefficient_{c}": table for c, table in self.ridge.coefficients.items()}
        write_parts(self.cities.sparkSession, path, numbers, tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RidgePricer:
        numbers, table = read_numbers(spark, path), lambda name: spark.read.parquet(f"{path}/{name}")
        weight, market = (KeyedValues.of(table(f"median_{n}"), numbers["fallbacks"][n]) for n in ("weight", "market_index"))
        features = FeaturePipelineModel(
            WeightImputerModel("equipment", "weight", weight), MarketIndexImputerModel("market_index", "date", market)
        )
        coefficients = {c: table(f"coefficient_{c}") for c in numbers["categorical"]}
        return cls(table("cities"), features, RidgeModel(numbers["intercept"], numbers["slopes"], coefficients))
