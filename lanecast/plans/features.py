"""Feature jobs over labelled loads: projections, splits, cleaning and derived columns.

Every job fits its statistics on the training fold (loads dated on or before
2025-08-31 unless stated) and applies them to every row as one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions import columns as fx
from lanecast.operators import splits
from lanecast.operators.features import DesignMatrix, FeaturePipeline, Vocabulary
from lanecast.operators.impute import MarketIndexImputer, WeightImputer
from lanecast.schema import FINAL_TRAIN_END, RAW_FEATURES, SPLITS, get_feature_set
from lanecast.sources.tables import open_loads, rated_loads

PRIMARY_TRAIN_END = SPLITS["primary"].train_end
KEYS = ["load_id", "posted_at"]


def _fit_rows(loads: DataFrame) -> DataFrame:
    return splits.up_to(loads, PRIMARY_TRAIN_END)


def training_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Loads of the final training period (to 2025-10-31); fails when none remain."""
    out = splits.training_cutoff(rated_loads(spark, root), FINAL_TRAIN_END)
    return out.select("load_id", "posted_at", "date", "posted_rate")


def date_split(spark: SparkSession, root: str, train_end=None, val_start=None, val_end=None) -> DataFrame:
    """Training fold to ``train_end`` and validation fold between two dates, tagged by fold."""
    p = SPLITS["primary"]
    out = splits.date_split(
        rated_loads(spark, root), train_end or p.train_end, val_start or p.val_start, val_end or p.val_end
    )
    return out.select("load_id", "posted_at", "date", "fold")


def named_splits(spark: SparkSession, root: str, names=("primary", "sensitivity")) -> DataFrame:
    """Loads tagged with every named split and fold they belong to."""
    return splits.named_splits(rated_loads(spark, root), names).select("load_id", "posted_at", "date", "split", "fold")


def feature_label_projection(spark: SparkSession, root: str) -> DataFrame:
    """The id, the twelve raw features in their fixed order and the target."""
    return rated_loads(spark, root).select("load_id", *RAW_FEATURES, "posted_rate")


def weight_impute(spark: SparkSession, root: str) -> DataFrame:
    loads = rated_loads(spark, root)
    model = WeightImputer().fit(_fit_rows(loads))
    return model.transform(loads).select(*KEYS, "equipment", "weight", "weight_is_missing")


def market_index_impute(spark: SparkSession, root: str) -> DataFrame:
    loads = rated_loads(spark, root)
    model = MarketIndexImputer().fit(_fit_rows(loads))
    return model.transform(loads).select(*KEYS, "date", "market_index", "market_index_is_missing")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Equipment of open loads as indicators over the training fold's categories."""
    vocab = Vocabulary.fit(_fit_rows(rated_loads(spark, root)), "equipment")
    return open_loads(spark, root).select(
        *KEYS, "equipment", vocab.label_array().alias("categories"), vocab.one_hot().alias("equipment_vector")
    )


def _engineered(spark: SparkSession, root: str, fit_end=PRIMARY_TRAIN_END, rows_end=None) -> DataFrame:
    loads = rated_loads(spark, root)
    model = FeaturePipeline().fit(splits.up_to(loads, fit_end))
    target = loads if rows_end is None else splits.up_to(loads, rows_end)
    return model.transform(target)


ENGINEERED_OUTPUT = [
    "load_id",
    "posted_at",
    "pickup",
    "delivery",
    "route",
    "equipment",
    "distance",
    "log_distance",
    "distance_bin",
    "weight",
    "weight_is_missing",
    "market_index",
    "market_index_is_missing",
    "market_index_x_month",
    "quote_signal",
    "month",
    "day_of_week",
    "day_of_month",
    "week_of_year",
    "quarter",
    "pickup_lat",
    "pickup_lon",
    "delivery_lat",
    "delivery_lon",
    "haversine_miles",
    "distance_vs_haversine",
    "weight_per_mile",
]


def engineered_features(spark: SparkSession, root: str) -> DataFrame:
    """The whole cleaning and feature chain fitted on the training fold, applied to every load."""
    return _engineered(spark, root).select(*ENGINEERED_OUTPUT)


def design_matrix(spark: SparkSession, root: str, feature_set: str = "full") -> DataFrame:
    """Model input of a feature set: unscaled numerics, then sparse one-hot positions."""
    loads = rated_loads(spark, root)
    train = _fit_rows(loads)
    pipe = FeaturePipeline().fit(train)
    design = DesignMatrix.fit(pipe.transform(train), feature_set)
    return design.attach_indices(pipe.transform(loads)).select(
        *KEYS,
        design.numerics().alias("numerics"),
        design.onehot_index().alias("onehot_index"),
        F.lit(design.width).alias("width"),
    )


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return rated_loads(spark, root).select(*KEYS, "date", *fx.calendar_columns("date"))


def haversine_features(spark: SparkSession, root: str) -> DataFrame:
    h = fx.haversine_miles()
    return rated_loads(spark, root).select(
        *KEYS, h.alias("haversine_miles"), (F.col("distance") - h).alias("distance_vs_haversine")
    )


def route_key(spark: SparkSession, root: str) -> DataFrame:
    return rated_loads(spark, root).select(*KEYS, fx.route_key().alias("route"))


def weight_per_mile(spark: SparkSession, root: str) -> DataFrame:
    loads = rated_loads(spark, root)
    cleaned = WeightImputer().fit(_fit_rows(loads)).transform(loads)
    return cleaned.select(*KEYS, "weight", "distance", fx.weight_per_mile().alias("weight_per_mile"))


def log_distance(spark: SparkSession, root: str) -> DataFrame:
    return rated_loads(spark, root).select(*KEYS, "distance", fx.log_distance().alias("log_distance"))


def distance_bin(spark: SparkSession, root: str) -> DataFrame:
    return rated_loads(spark, root).select(*KEYS, "distance", fx.distance_bin().alias("distance_bin"))


def market_month_interaction(spark: SparkSession, root: str) -> DataFrame:
    loads = rated_loads(spark, root)
    cleaned = MarketIndexImputer().fit(_fit_rows(loads)).transform(loads)
    m = fx.month("date").cast("int")
    return cleaned.select(
        *KEYS, "market_index", m.alias("month"), (F.col("market_index") * m).alias("market_index_x_month")
    )


def feature_set_select(spark: SparkSession, root: str, feature_set: str = "Q") -> DataFrame:
    """Engineered rows of the final period projected to a named feature set, numerics first."""
    fs = get_feature_set(feature_set)
    rows = _engineered(spark, root, fit_end=FINAL_TRAIN_END, rows_end=FINAL_TRAIN_END)
    return rows.select("load_id", *fs.numeric, *fs.categorical)
