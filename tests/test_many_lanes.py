"""Designs over more lanes than any literal in a plan could hold. All loads are made up for the test."""

from pyspark.sql import functions as F

from lanecast.operators.features import DesignMatrix, FeaturePipeline
from lanecast.plans import features
from lanecast.schema import FeatureSet

from helpers import loads

LANES, CITIES = 60_000, 7


def many_lanes(spark):
    """One load for each of ``LANES`` pickups, in no order, to one of ``CITIES`` cities."""
    number = F.pmod(F.col("id") * 7_919, F.lit(LANES))
    one = loads(spark, [{}]).drop("pickup", "delivery", "posted_rate", "load_id")
    return spark.range(LANES).select(number.alias("n")).crossJoin(F.broadcast(one)).select(
        "*",
        F.format_string("TR-%010d", "n").alias("load_id"),
        F.format_string("P%06d, ST", "n").alias("pickup"),
        F.format_string("D%d, ST", F.col("n") % CITIES).alias("delivery"),
        (F.col("n") % CITIES * 100.0 + 500).alias("posted_rate"),
    )


def test_design_matrix_places_every_lane(spark, scratch_dir):
    many_lanes(spark).drop("n").repartition(5).write.parquet(f"{scratch_dir}/rated_loads.parquet")
    n = F.substring("load_id", 4, 10).cast("int")
    pickup = 20 + 1 + n
    delivery = 20 + 1 + LANES + n % CITIES
    expected = F.array(F.lit(20), pickup, delivery, 20 + 1 + LANES + CITIES + n)
    out = features.design_matrix(spark, scratch_dir)
    got = out.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("onehot_index") == expected.cast("array<int>")).alias("right"),
        F.collect_set("width").alias("widths"),
    ).first()
    assert got["rows"] == got["right"] == LANES
    assert got["widths"] == [20 + 1 + LANES + CITIES + LANES]


def test_design_matrix_places_null_last_and_unseen_nowhere(spark):
    train = FeaturePipeline().fit(loads(spark, [{}])).transform(
        loads(spark, [{"equipment": e} for e in ("b", None, "a", "B", "b")])
    )
    design = DesignMatrix.fit(train, FeatureSet("equipment only", ("distance",), ("equipment",)))
    rows = loads(spark, [{"load_id": str(e), "equipment": e} for e in ("B", "a", "b", None, "c")])
    got = {r[0]: r[1] for r in design.attach_indices(rows).select("load_id", design.onehot_index()).collect()}
    assert design.width == 5
    assert got == {"B": [1], "a": [2], "b": [3], "None": [4], "c": []}
