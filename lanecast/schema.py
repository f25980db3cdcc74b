"""Table schemas, fixed dates and feature-set definitions for freight load pricing.

Every table is declared here as a flat ``StructType``. Readers bind columns by
name against these declarations, so the physical column order of a file never
matters.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import types as T

# Raw load attributes used as model inputs, in their fixed order.
RAW_FEATURES = (
    "pickup",
    "delivery",
    "pickup_lat",
    "pickup_lon",
    "delivery_lat",
    "delivery_lon",
    "distance",
    "equipment",
    "weight",
    "date",
    "market_index",
    "quote_signal",
)
TARGET = "posted_rate"
ID = "load_id"

_LOAD_FIELDS = [
    ("load_id", T.StringType()),
    ("pickup", T.StringType()),
    ("delivery", T.StringType()),
    ("pickup_lat", T.DoubleType()),
    ("pickup_lon", T.DoubleType()),
    ("delivery_lat", T.DoubleType()),
    ("delivery_lon", T.DoubleType()),
    ("distance", T.DoubleType()),
    ("equipment", T.StringType()),
    ("weight", T.DoubleType()),
    ("date", T.DateType()),
    ("market_index", T.DoubleType()),
    ("quote_signal", T.DoubleType()),
]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RATED_LOADS = _struct(_LOAD_FIELDS + [("posted_rate", T.DoubleType()), ("posted_at", T.TimestampType())])
OPEN_LOADS = _struct(_LOAD_FIELDS + [("posted_at", T.TimestampType())])
LOAD_TEMPLATE = _struct([("load_id", T.StringType()), ("ordinal", T.LongType())])
SUBMITTED_RATES = _struct(
    [("line_no", T.LongType()), ("load_id", T.StringType()), ("predicted_rate", T.StringType())]
)
SCENARIO_SPECS = _struct(
    [
        ("scenario_id", T.LongType()),
        ("pickup", T.StringType()),
        ("delivery", T.StringType()),
        ("distance", T.DoubleType()),
        ("equipment", T.StringType()),
        ("weight", T.DoubleType()),
        ("first_day", T.DateType()),
        ("last_day", T.DateType()),
    ]
)
SCENARIO_RATES = _struct(
    [
        ("line_no", T.LongType()),
        ("scenario_id", T.LongType()),
        ("pickup", T.StringType()),
        ("delivery", T.StringType()),
        ("equipment", T.StringType()),
        ("distance", T.DoubleType()),
        ("weight", T.DoubleType()),
        ("date", T.StringType()),
        ("predicted_rate", T.StringType()),
    ]
)

TABLES = {
    "rated_loads": RATED_LOADS,
    "open_loads": OPEN_LOADS,
    "load_template": LOAD_TEMPLATE,
    "submitted_rates": SUBMITTED_RATES,
    "scenario_specs": SCENARIO_SPECS,
    "scenario_rates": SCENARIO_RATES,
}

# Last day of the labelled period used to train the final model.
FINAL_TRAIN_END = _dt.date(2025, 10, 31)


@dataclass(frozen=True)
class Split:
    """A chronological split: train on date <= train_end, validate on [val_start, val_end]."""

    name: str
    train_end: _dt.date
    val_start: _dt.date
    val_end: _dt.date


# The two named backtests: primary and sensitivity.
SPLITS = {
    "primary": Split("primary", _dt.date(2025, 8, 31), _dt.date(2025, 9, 1), _dt.date(2025, 10, 31)),
    "sensitivity": Split("sensitivity", _dt.date(2025, 9, 30), _dt.date(2025, 10, 1), _dt.date(2025, 10, 31)),
}


def get_split(name: str) -> Split:
    try:
        return SPLITS[name]
    except KeyError:
        raise ValueError(f"unknown split {name!r}; expected one of {sorted(SPLITS)}") from None


# Right-closed distance bands in miles: [0,300], (300,600], (600,1200], (1200,2000], (2000,5000].
DISTANCE_BIN_EDGES = (0.0, 300.0, 600.0, 1200.0, 2000.0, 5000.0)
# Mean earth radius in miles used by the great-circle distance.
EARTH_RADIUS_MILES = 3958.8


@dataclass(frozen=True)
class FeatureSet:
    name: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]


# Building blocks of the named feature sets.
_BASE = ("distance", "weight", "weight_is_missing")
_DIST = ("log_distance", "distance_bin")
_MKT = ("market_index", "market_index_is_missing")
_QS = ("quote_signal",)
_CAL = ("month", "day_of_week", "day_of_month", "week_of_year", "quarter")
_GEO = (
    "pickup_lat",
    "pickup_lon",
    "delivery_lat",
    "delivery_lon",
    "haversine_miles",
    "distance_vs_haversine",
    "weight_per_mile",
)
_EQ = ("equipment",)
_LANE = ("equipment", "pickup", "delivery", "route")


FEATURE_SETS = {
    fs.name: fs
    for fs in [
        FeatureSet("A", ("distance",), ()),
        FeatureSet("B", ("distance",), _EQ),
        FeatureSet("C", _BASE, _EQ),
        FeatureSet("C2", _BASE + ("log_distance",), _EQ),
        FeatureSet("C3", _BASE + ("distance_bin",), _EQ),
        FeatureSet("C4", _BASE + _DIST, _EQ),
        FeatureSet("D", _BASE + _MKT + _QS, _EQ),
        FeatureSet("E", _BASE + _DIST + _CAL, _EQ),
        FeatureSet("F", _BASE + _MKT + _QS + _CAL, _LANE),
        FeatureSet("G", _BASE + _DIST + _GEO, _LANE),
        FeatureSet("R", _BASE + _DIST, _LANE),
        FeatureSet("M", _BASE + _DIST + _MKT, _EQ),
        FeatureSet("Q", _BASE + _DIST + _QS, _EQ),
        FeatureSet("MC", _BASE + _DIST + _MKT + _CAL, _EQ),
        FeatureSet("FULL", _BASE + _DIST + _MKT + _QS + _CAL + _GEO, _LANE),
        FeatureSet("full", ("distance",) + _DIST + ("weight", "weight_is_missing") + _MKT + _QS + _CAL + _GEO, _LANE),
        FeatureSet("C_MI", _BASE + _MKT, _EQ),
        FeatureSet("C_Q", _BASE + _QS, _EQ),
        FeatureSet("C_MI_Q", _BASE + _MKT + _QS, _EQ),
        FeatureSet("C_MI_CAL", _BASE + _MKT + _CAL, _EQ),
        FeatureSet("C_MI_MONTH", _BASE + _MKT + ("market_index_x_month",), _EQ),
        FeatureSet("C_Q_CAL", _BASE + _QS + _CAL, _EQ),
    ]
}

# Sets compared by the ridge ablation, in report order.
ABLATION_SETS = ("A", "B", "C", "D", "E", "F", "G")
# Sets that isolate the market index and the quote signal on top of set C.
SIGNAL_SETS = ("C", "C_MI", "C_Q", "C_MI_Q", "C_MI_CAL", "C_MI_MONTH", "C_Q_CAL")
# Sets compared with squared-loss boosting.
BOOSTING_SETS = ("C", "C2", "C3", "C4", "E", "R", "G", "M", "Q", "MC", "FULL")
# The final model's feature set.
FINAL_FEATURE_SET = "Q"


def get_feature_set(name: str) -> FeatureSet:
    try:
        return FEATURE_SETS[name]
    except KeyError:
        raise ValueError(f"unknown feature set {name!r}; expected one of {sorted(FEATURE_SETS)}") from None
