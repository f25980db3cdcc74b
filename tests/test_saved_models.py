"""Models read back from storage price loads as they did before. Loads with odd values are made up for the test."""

import datetime as dt
import os

import pytest

from lanecast.operators.baselines import EquipmentRatePerMile
from lanecast.operators.saved_models import RidgePricer, load_rate_per_mile, save_rate_per_mile
from lanecast.operators.splits import training_cutoff
from lanecast.sources.csv import read_csv_table
from lanecast.sources.tables import open_loads, rated_loads
from lanecast.schema import RATED_LOADS


def prices(model, loads):
    return sorted((tuple(r) for r in model.transform(loads).select("load_id", "posted_at", "predicted_rate").collect()), key=str)


def test_loaded_models_give_the_same_prices(spark, sf0001, scratch_dir):
    train, new = training_cutoff(rated_loads(spark, sf0001)), open_loads(spark, sf0001)
    rate, ridge = EquipmentRatePerMile().fit(train), RidgePricer.fit(train)
    save_rate_per_mile(rate, f"{scratch_dir}/rate")
    ridge.save(f"{scratch_dir}/ridge")
    assert prices(load_rate_per_mile(spark, f"{scratch_dir}/rate"), new) == prices(rate, new)
    loaded = RidgePricer.load(spark, f"{scratch_dir}/ridge")
    assert prices(loaded, new) == prices(ridge, new)
    some = new.limit(7).cache()  # a price depends on its own load alone
    assert set(prices(loaded, some)) <= set(prices(loaded, new))


def test_rows_with_surplus_cells_are_reported(spark, scratch_dir):
    names = [f.name for f in RATED_LOADS.fields]
    row = lambda i, *more: ",".join([i, *[""] * (len(names) - 1), *more])
    os.makedirs(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/loads.csv", "w") as f:
        f.write("\n".join([",".join(names), row("TR-1"), row("TR-2", "too", "many"), "TR-3,short"]) + "\n")
    with pytest.raises(Exception, match="more cells than the header"):
        read_csv_table(spark, f"{scratch_dir}/csv", RATED_LOADS).count()
    kept = read_csv_table(spark, f"{scratch_dir}/csv", RATED_LOADS, rejects=f"{scratch_dir}/rejects")
    assert sorted(r.load_id for r in kept.collect()) == ["TR-1", "TR-3"]
    assert [(r.load_id, r.beyond) for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()] == [("TR-2", "too")]
