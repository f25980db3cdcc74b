import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lanecast.functions import columns as fx
from lanecast.operators import  splits
from lanecast.operators.features import Vocabulary
from lanecast.operators.impute import MarketIndexImputer, WeightImputer
from lanecast.operators.quantiles import grouped_quantiles

from helpers import loads

D = dt.date


def test_weight_imputer_medians_and_flags(spark):
    train = loads(
        spark,
        [
            {"equipment": "Van", "weight": 0.0},
            {"equipment": "Van", "weight": 10.0},
            {"equipment": "Van", "weight": -5.0},
            {"equipment": "Van", "weight": None},
            {"equipment": "Reefer", "weight": 40.0},
        ],
    )
    model = WeightImputer().fit(train)
    assert {r.key: r.value for r in model.state.table.collect()}["Van"] == 5.0
    assert model.state.fallback == 10.0
    out = model.transform(train).select("weight", "weight_is_missing").collect()
    assert [r["weight_is_missing"] for r in out] == [0, 0, 1, 1, 0]
    assert [r["weight"] for r in out] == [0.0, 10.0, 5.0, 5.0, 40.0]
    unseen = loads(spark, [{"equipment": "Tanker", "weight": None}, {"equipment": None, "weight": -1.0}])
    assert [r["weight"] for r in model.transform(unseen).collect()] == [10.0, 10.0]


def test_market_imputer_months_and_fallback(spark):
    train = loads(
        spark,
        [
            {"date": D(2025, 1, 3), "market_index": 1.0},
            {"date": D(2025, 1, 9), "market_index": 2.0},
            {"date": D(2025, 2, 3), "market_index": 6.0},
            {"date": D(2025, 1, 20), "market_index": None},
        ],
    )
    model = MarketIndexImputer().fit(train)
    score = loads(spark, [{"date": D(2025, 1, 5), "market_index": None}, {"date": D(2025, 11, 5), "market_index": None}])
    out = model.transform(score).collect()
    assert [r["market_index"] for r in out] == [1.5, 2.0]
    assert [r["market_index_is_missing"] for r in out] == [1, 1]


def test_one_hot_unseen_is_all_zeros(spark):
    train = loads(spark, [{"equipment": e} for e in ("Reefer", "Dry Van", "Flatbed")])
    vocab = Vocabulary.fit(train, "equipment")
    score = loads(spark, [{"equipment": "Reefer"}, {"equipment": "Tanker"}])
    got = [r[0] for r in score.select(vocab.one_hot()).collect()]
    assert got == [[0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]


def test_calendar_of_iso_week_boundary(spark):
    row = loads(spark, [{"date": D(2025, 12, 29)}]).select(*fx.calendar_columns("date")).first()
    assert tuple(row) == (12, 0, 29, 1, 4)


def test_haversine_and_lane_text(spark):
    df = loads(
        spark,
        [
            {"pickup_lat": 0.0, "pickup_lon": 0.0, "delivery_lat": 0.0, "delivery_lon": 1.0, "pickup": None, "delivery": "B"},
            {"pickup_lat": 5.0, "pickup_lon": 5.0, "delivery_lat": 5.0, "delivery_lon": 5.0},
        ],
    )
    rows = df.select(fx.haversine_miles().alias("h"), fx.route_key().alias("r")).collect()
    assert round(rows[0]["h"], 4) == 69.0941
    assert rows[1]["h"] == 0.0
    assert rows[0]["r"] == "nan->B"


def test_distance_edge_values(spark):
    values = [-1.0, 0.0, 300.0, 300.5, 600.0, 2000.0, 5000.0, 5001.0, None]
    df = loads(spark, [{"distance": v, "weight": 10.0} for v in values])
    rows = df.select(
        fx.distance_bin().alias("b"), fx.log_distance().alias("l"), fx.weight_per_mile().alias("w")
    ).collect()
    assert [r["b"] for r in rows] == [None, 0.0, 0.0, 1.0, 1.0, 3.0, 4.0, None, None]
    assert rows[1]["l"] == 0.0 and rows[1]["w"] is None
    assert rows[-1]["l"] is None and rows[-1]["w"] is None


def test_date_split_bounds_and_overlap(spark):
    df = loads(spark, [{"date": d} for d in (D(2025, 8, 31), D(2025, 9, 1), D(2025, 10, 31), D(2025, 11, 1))])
    got = [r["fold"] for r in splits.date_split(df).orderBy("date").collect()]
    assert got == ["train", "validation", "validation"]
    with pytest.raises(ValueError):
        splits.date_split(df, D(2025, 9, 1), D(2025, 9, 1), D(2025, 10, 31))


def test_rate_text_parsing(spark):
    # Made-up price texts, including broken ones.
    texts = ["12", " 1.2e+03 ", "-3.5", "", "n/a", "NaN", "inf", None, "1e400", ".5", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "predicted_rate string")
    got = [r[0] for r in df.select(fx.parse_rate()).collect()]
    assert got == [12.0, 1200.0, -3.5, None, None, None, None, None, None, 0.5, 5.0]


def _scenario(spark, days, distance="360", ids=1):
    spec = spark.createDataFrame(
        [(ids, "L", "F", 360.0, "Dry Van", 32000.0, D(2025, 12, 1), D(2025, 12, 31))],
        "scenario_id long, pickup string, delivery string, distance double, equipment string, weight double, first_day date, last_day date",
    )
    rates = spark.createDataFrame(
        [(i, ids, "L", "F", "Dry Van", float(distance), 32000.0, d, "815.5") for i, d in enumerate(days)],
        "line_no long, scenario_id long, pickup string, delivery string, equipment string, distance double, weight double, date string, predicted_rate string",
    )
    return rates, spec


def test_quantile_selection_matches_percentile(spark):
    # Forcing tiny bands exercises the distributed selection path.
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), F.when(F.col("id") % 11 == 0, None).otherwise((F.col("id") * 7919) % 1013 / 7.0).alias("v")
    )
    probs = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.99, "e": 1.0}
    exact = {r["g"]: r for r in grouped_quantiles(df, "v", probs, ["g"]).collect()}
    narrow = {r["g"]: r for r in grouped_quantiles(df, "v", probs, ["g"], band_rows=50).collect()}
    for g in exact:
        for k in probs:
            assert math.isclose(exact[g][k], narrow[g][k], rel_tol=0, abs_tol=1e-9)
