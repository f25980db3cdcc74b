"""Jobs that tell when to retrain: drift of the inputs, and the error of models as they age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.operators.drift import input_drift
from lanecast.operators.staleness import staleness
from lanecast.schema import FINAL_TRAIN_END, SPLITS
from lanecast.sources.tables import open_loads, rated_loads

#: Numeric inputs as they arrive, before any cleaning.
RAW_NUMERICS = ("pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon", "distance", "weight", "market_index", "quote_signal")
#: The last days of January to October 2025.
MONTH_ENDS = [dt.date(2025, m + 1, 1) - dt.timedelta(days=1) for m in range(1, 11)]


def holdout_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of each numeric input of the open loads from the training period and from its last two months."""
    day, recent = F.col("date"), SPLITS["primary"]
    periods = {
        "full": day <= F.lit(FINAL_TRAIN_END),
        "recent": day.between(F.lit(recent.val_start), F.lit(recent.val_end)),
    }
    return input_drift(rated_loads(spark, root), open_loads(spark, root), periods, RAW_NUMERICS)


def price_model_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Error of the rate-per-mile model, trained up to each month's end, in every month after it."""
    return staleness(rated_loads(spark, root), MONTH_ENDS)
