"""Any price model, fitted on the log of the price."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class LogTarget:
    """Fits ``estimator`` on ln(1 + price) and gives exp(prediction) - 1, without bias correction.

    ``estimator`` is anything whose ``fit`` takes a table with ``label`` and returns a model with
    ``transform(df, out)``. Training prices of -1 or less are refused.
    """

    estimator: object
    label: str = "posted_rate"

    def fit(self, train: DataFrame) -> LogTargetModel:
        bad = train.agg(F.count_if(F.col(self.label) <= -1)).first()[0]
        if bad:
            raise ValueError(f"{bad} training targets are <= -1; log1p is undefined for them")
        return LogTargetModel(self.estimator.fit(train.withColumn(self.label, F.log1p(self.label))))


@dataclass
class LogTargetModel:
    model: object

    def transform(self, df: DataFrame, out: str = "predicted_rate") -> DataFrame:
        return self.model.transform(df, out).withColumn(out, F.expm1(out))
