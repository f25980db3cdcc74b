"""Values per equipment where equipment is free text and one text is on a third of all loads. All loads are made up."""

import statistics

import pytest
from pyspark.sql import functions as F

from lanecast.operators import lookup_values
from lanecast.operators.baselines import BASELINES
from lanecast.operators.impute import WeightImputer

from helpers import loads

TEXTS = 100_000


@pytest.fixture(scope="module")
def table(spark):
    """``TEXTS`` equipment texts once each, and one text on half as many loads again."""
    n = F.when(F.col("id") < TEXTS, F.col("id")).otherwise(F.lit(-1))
    one = loads(spark, [{}]).drop("equipment", "posted_rate", "weight")
    price = F.when(n < 0, 700.0).otherwise(n % 50 + 100.0)
    return spark.range(TEXTS * 3 // 2).select(n.alias("n"), price.alias("posted_rate"), price.alias("weight")).crossJoin(F.broadcast(one)).select(
        "*", F.format_string("truck %06d", "n").alias("equipment")
    )


@pytest.mark.parametrize("limit", [lookup_values.BROADCAST_BYTES, 1000])
@pytest.mark.parametrize("name", ["equipment_median", "distance_equipment_linear", "equipment_distance_rate", "weight"])
def test_every_text_keeps_its_own_value(table, monkeypatch, limit, name):
    monkeypatch.setattr(lookup_values, "BROADCAST_BYTES", limit)
    if name == "weight":
        asked = table.withColumn("weight", F.lit(-1.0))
        priced = WeightImputer().fit(table).transform(asked).withColumn("predicted_rate", F.col("weight"))
    else:
        priced = BASELINES[name]().fit(table).transform(table)
    same = F.count_if(F.abs(F.col("predicted_rate") - F.col("posted_rate")) < 1e-6)
    assert tuple(priced.agg(F.count("*"), same).first()) == (TEXTS * 3 // 2,) * 2


def test_large_tables_deal_a_hot_key_over_several_tasks(spark, table, monkeypatch):
    monkeypatch.setattr(lookup_values, "BROADCAST_BYTES", 0)
    model = BASELINES["equipment_median"]().fit(table)
    priced = model.transform(table.withColumn("distance", F.rand(1))).where("n = -1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in priced.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == TEXTS // 2 and max(sizes) < sum(sizes) / 2


def test_unseen_and_missing_equipment(spark):
    train = loads(spark, [{"equipment": e, "posted_rate": p} for e, p in (("a", 1.0), ("a", 3.0), ("b", 9.0), (None, 50.0))])
    ask = loads(spark, [{"load_id": str(e), "equipment": e} for e in ("a", "b", "c", None)])
    got = {r.load_id: r.predicted_rate for r in BASELINES["equipment_median"]().fit(train).transform(ask).collect()}
    middle = statistics.median([1, 3, 9, 50])
    assert got == {"a": 2.0, "b": 9.0, "c": middle, "None": middle}
    assert BASELINES["equipment_median"]().fit(train.limit(0)).transform(ask).where("predicted_rate is null").count() == 4
