"""Baseline pricing jobs: fit on a chronological training fold, score the validation fold.

Every baseline scores as a column expression, so all five are evaluated on
both splits in a single scan of the labelled table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.operators.baselines import (
    BASELINES,
    DistanceEquipmentLine,
    DistanceLine,
    EquipmentMedian,
    EquipmentRatePerMile,
    GlobalMedian,
)
from lanecast.operators.log_target import LogTarget
from lanecast.operators.metrics import regression_metrics, segment_errors
from lanecast.operators.models import run_concurrently
from lanecast.operators.splits import between, up_to, validation_fold
from lanecast.schema import SPLITS, get_split
from lanecast.sources.tables import rated_loads


def score_validation(model, loads: DataFrame, split: str, cols) -> DataFrame:
    return model.transform(validation_fold(loads, split)).select(*cols, "predicted_rate")


def equipment_rate_per_mile_mae(spark: SparkSession, root: str) -> DataFrame:
    """MAE per equipment of the rate-per-mile baseline on the primary split.

    Fitted on loads to 2025-08-31, scored on 2025-09-01..2025-10-31; rows
    without a price or a prediction are left out; null equipment is its own row.
    """
    loads = rated_loads(spark, root)
    model = EquipmentRatePerMile().fit(up_to(loads, SPLITS["primary"].train_end))
    scored = model.transform(validation_fold(loads, "primary"))
    return regression_metrics(scored, ["equipment"], rmse=False).select(
        "equipment", F.col("rows").cast("long"), "mae"
    )


_SCORE_COLS = ["load_id", "posted_at"]


def baseline_global_median(spark: SparkSession, root: str, split: str = "primary") -> DataFrame:
    loads = rated_loads(spark, root)
    model = GlobalMedian().fit(up_to(loads, get_split(split).train_end))
    return score_validation(model, loads, split, _SCORE_COLS + ["posted_rate"])


def baseline_equipment_median(spark: SparkSession, root: str, split: str = "primary") -> DataFrame:
    loads = rated_loads(spark, root)
    model = EquipmentMedian().fit(up_to(loads, get_split(split).train_end))
    return score_validation(model, loads, split, _SCORE_COLS + ["equipment", "posted_rate"])


def baseline_distance_linear(spark: SparkSession, root: str, split: str = "primary") -> DataFrame:
    loads = rated_loads(spark, root)
    model = DistanceLine().fit(up_to(loads, get_split(split).train_end))
    return score_validation(model, loads, split, _SCORE_COLS + ["distance", "posted_rate"])


def baseline_distance_equipment(spark: SparkSession, root: str, split: str = "primary") -> DataFrame:
    loads = rated_loads(spark, root)
    model = DistanceEquipmentLine().fit(up_to(loads, get_split(split).train_end))
    return score_validation(model, loads, split, _SCORE_COLS + ["equipment", "distance", "posted_rate"])


def baseline_rate_per_mile(spark: SparkSession, root: str, split: str = "primary") -> DataFrame:
    loads = rated_loads(spark, root)
    model = EquipmentRatePerMile().fit(up_to(loads, get_split(split).train_end))
    return score_validation(model, loads, split, _SCORE_COLS + ["equipment", "distance", "posted_rate"])


def log_target_distance_line(spark: SparkSession, root: str, split: str = "primary") -> DataFrame:
    """The distance line fitted on log1p of the price, predictions mapped back with expm1."""
    loads = rated_loads(spark, root)
    model = LogTarget(DistanceLine()).fit(up_to(loads, get_split(split).train_end))
    return score_validation(model, loads, split, _SCORE_COLS + ["distance", "posted_rate"])


def _all_baseline_predictions(loads: DataFrame, splits=("primary", "sensitivity")) -> DataFrame:
    """Validation rows of every split with one (model, prediction) row per baseline.

    The models of all splits are fitted first, side by side; all of them then price the loads in one scan.
    """
    labelled = loads.where(F.col("posted_rate").isNotNull())
    names = [(split, name) for split in splits for name in BASELINES]
    train = {split: up_to(labelled, get_split(split).train_end) for split in splits}
    fitted = run_concurrently([lambda s=s, n=n: BASELINES[n]().fit(train[s]) for s, n in names], workers=5)
    first, last = (f(getattr(get_split(s), end) for s in splits) for f, end in ((min, "val_start"), (max, "val_end")))
    priced = between(labelled, first, last).select("load_id", "posted_at", "date", "equipment", "distance", "posted_rate")
    prices = []
    for i, ((split, name), model) in enumerate(zip(names, fitted)):
        s, priced = get_split(split), model.transform(priced, f"price_{i}")
        price = F.struct(F.lit(split).alias("split"), F.lit(name).alias("model"), F.col(f"price_{i}").alias("predicted_rate"))
        prices.append(F.when(F.col("date").between(F.lit(s.val_start), F.lit(s.val_end)), price))
    tagged = priced.select("load_id", "posted_at", "posted_rate", F.explode(F.array_compact(F.array(*prices))).alias("_"))
    return tagged.select("_.split", "_.model", "load_id", "posted_at", "posted_rate", "_.predicted_rate")


def baseline_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """MAE of the five business baselines on both splits, ranked within each split."""
    scored = _all_baseline_predictions(rated_loads(spark, root))
    metrics = regression_metrics(scored, ["model", "split"], rmse=False)
    w = Window.partitionBy("split").orderBy("mae")
    return metrics.select(
        "model", "split", F.col("rows").cast("long"), "mae", F.rank().over(w).cast("int").alias("rank")
    )


def regression_metrics_by_split(spark: SparkSession, root: str) -> DataFrame:
    """MAE and RMSE of the rate-per-mile baseline on each split's validation fold."""
    loads = rated_loads(spark, root)
    parts = []
    for split in ("primary", "sensitivity"):
        model = EquipmentRatePerMile().fit(up_to(loads, get_split(split).train_end))
        parts.append(model.transform(validation_fold(loads, split)).withColumn("split", F.lit(split)))
    scored = parts[0].unionByName(parts[1])
    return regression_metrics(scored, ["split"]).select("split", F.col("rows").cast("long"), "mae", "rmse")


def segment_errors_primary(spark: SparkSession, root: str) -> DataFrame:
    """Error and bias of the rate-per-mile baseline on hard segments of the primary split."""
    loads = rated_loads(spark, root)
    model = EquipmentRatePerMile().fit(up_to(loads, SPLITS["primary"].train_end))
    return segment_errors(model.transform(validation_fold(loads, "primary")))
