import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lanecast.operators.baselines import EquipmentRatePerMile
from lanecast.operators.features import FeaturePipeline
from lanecast.operators.splits import up_to
from lanecast.schema import SPLITS
from lanecast.sources.tables import rated_loads


def test_validation_rows_never_change_fitted_state(spark, sf001):
    loads = rated_loads(spark, sf001)
    end = SPLITS["primary"].train_end
    # Made-up corruption of every row after the training fold.
    changed = loads.withColumn(
        "weight", F.when(F.col("date") > F.lit(end), F.lit(-1.0)).otherwise(F.col("weight"))
    ).withColumn("posted_rate", F.when(F.col("date") > F.lit(end), F.lit(1e9)).otherwise(F.col("posted_rate")))
    a = FeaturePipeline().fit(up_to(loads, end))
    b = FeaturePipeline().fit(up_to(changed, end))
    rates = [EquipmentRatePerMile().fit(up_to(t, end)).state for t in (loads, changed)]
    for one, other in ((a.weight.state, b.weight.state), (a.market.state, b.market.state), rates):
        assert one.fallback == other.fallback
        assert sorted(one.table.collect(), key=str) == sorted(other.table.collect(), key=str)


def test_csv_scan_binds_by_name(spark, sf0001):
    from lanecast.sources.csv import csv_scan_loads

    back = csv_scan_loads(spark, sf0001)
    direct = rated_loads(spark, sf0001)
    assert back.columns == direct.columns
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_csv_missing_tokens_become_null(spark):
    from lanecast.sources.csv import read_csv_table
    from pyspark.sql import types as T

    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t.csv")
    with open(folder, "w") as fh:
        # Made-up rows: a header out of schema order and missing-value tokens.
        fh.write("b,a\nNA,1.5\n2.0,\n, n/a \n")
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType())])
    rows = [tuple(r) for r in read_csv_table(spark, folder, schema).collect()]
    assert rows == [(1.5, None), (None, 2.0), (None, None)]
