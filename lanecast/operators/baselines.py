"""Business baselines: medians, least-squares lines and rate per mile.

Each baseline is fitted with one or two aggregations over the training fold.
Values fitted per equipment are tables (``KeyedValues``), joined when rows are priced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.operators.impute import fit_median_lookup
from lanecast.operators.lookup_values import KeyedValues
from lanecast.operators.quantiles import grouped_quantiles
from lanecast.session import fresh_path

TARGET = "posted_rate"


def _labelled(df: DataFrame, label: str = TARGET) -> DataFrame:
    return df.where(F.col(label).isNotNull())


class Baseline:
    name = "baseline"

    def fit(self, train: DataFrame) -> "Baseline":
        raise NotImplementedError

    def transform(self, df: DataFrame, out: str = "predicted_rate") -> DataFrame:
        """``df`` with the price of every row as ``out``."""
        raise NotImplementedError


@dataclass
class GlobalMedian(Baseline):
    """Predicts the median training price for every row."""

    label: str = TARGET
    median: float | None = None
    name = "global_median"

    def fit(self, train):
        row = grouped_quantiles(_labelled(train, self.label), self.label, {"m": 0.5}).first()
        self.median = row["m"] if row else None
        return self

    def transform(self, df, out="predicted_rate"):
        return df.withColumn(out, F.lit(self.median).cast("double"))


@dataclass
class EquipmentMedian(Baseline):
    """The median price of the row's equipment, else the global median."""

    label: str = TARGET
    state: KeyedValues | None = None
    name = "equipment_median"

    def fit(self, train):
        self.state = fit_median_lookup(_labelled(train, self.label), self.label, F.col("equipment"))
        return self

    def transform(self, df, out="predicted_rate"):
        return self.state.attach(df, F.col("equipment"), out)


@dataclass
class DistanceLine(Baseline):
    """Ordinary least squares of price on distance, with an intercept."""

    label: str = TARGET
    intercept: float | None = None
    slope: float | None = None
    name = "distance_linear"

    def fit(self, train):
        rows = train.where(F.col(self.label).isNotNull() & F.col("distance").isNotNull())
        r = rows.agg(
            F.regr_intercept(self.label, F.col("distance")).alias("a"),
            F.regr_slope(self.label, F.col("distance")).alias("b"),
        ).first()
        self.intercept, self.slope = r["a"], r["b"]
        return self

    def transform(self, df, out="predicted_rate"):
        return df.withColumn(out, F.lit(self.intercept) + F.lit(self.slope) * F.col("distance"))


@dataclass
class DistanceEquipmentLine(Baseline):
    """Least squares on distance plus one indicator per equipment category.

    With an intercept the design is singular; its minimum-norm solution has one
    shared slope b = sum(n * cov) / sum(n * var) over categories (population
    moments) and an intercept per category c = mean(y) - b * mean(x). An
    unseen category takes the unweighted mean of all intercepts. Null equipment
    is a category of its own.
    """

    label: str = TARGET
    slope: float | None = None
    intercepts: KeyedValues | None = None
    name = "distance_equipment_linear"

    def fit(self, train):
        rows = train.where(F.col(self.label).isNotNull() & F.col("distance").isNotNull())
        x, y = F.col("distance"), F.col(self.label)
        path = fresh_path(train.sparkSession, "equipment-moments")
        rows.groupBy("equipment").agg(
            (F.count("*") * F.covar_pop(x, y)).alias("xy"),
            (F.count("*") * F.var_pop(x)).alias("xx"),
            F.avg(x).alias("x"),
            F.avg(y).alias("y"),
        ).write.parquet(path)
        moments = train.sparkSession.read.parquet(path)
        xy, xx, mean_x, mean_y = moments.agg(F.sum("xy"), F.sum("xx"), F.avg("x"), F.avg("y")).first()
        self.slope = xy / xx if xx else 0.0
        unseen = None if mean_y is None else mean_y - self.slope * mean_x
        own = F.col("y") - F.lit(self.slope) * F.col("x")
        self.intercepts = KeyedValues.of(moments.select(F.col("equipment").alias("key"), own.alias("value")), unseen)
        return self

    def transform(self, df, out="predicted_rate"):
        line = F.col(out) + F.lit(self.slope) * F.col("distance")
        return self.intercepts.attach(df, F.col("equipment"), out).withColumn(out, line)


def rate_per_mile(label: str = TARGET, distance: str = "distance") -> Column:
    return F.col(label) / F.col(distance)


@dataclass
class EquipmentRatePerMile(Baseline):
    """Distance times the equipment's median price per mile, else the global one.

    Rows with a null or zero distance do not enter the medians.
    """

    label: str = TARGET
    state: KeyedValues | None = None
    name = "equipment_distance_rate"

    def fit(self, train):
        d = F.col("distance")
        rows = train.where(F.col(self.label).isNotNull() & d.isNotNull() & (d != 0)).withColumn(
            "_rpm", rate_per_mile(self.label)
        )
        self.state = fit_median_lookup(rows, "_rpm", F.col("equipment"))
        return self

    def with_rate(self, df: DataFrame, out: str = "rate_per_mile") -> DataFrame:
        """``df`` with each row's price per mile as ``out``."""
        return self.state.attach(df, F.col("equipment"), out)

    def transform(self, df, out="predicted_rate"):
        return self.with_rate(df, out).withColumn(out, F.col("distance") * F.col(out))


BASELINES = {
    "global_median": GlobalMedian,
    "equipment_median": EquipmentMedian,
    "distance_linear": DistanceLine,
    "distance_equipment_linear": DistanceEquipmentLine,
    "equipment_distance_rate": EquipmentRatePerMile,
}

