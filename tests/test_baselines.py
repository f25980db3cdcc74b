from lanecast.plans import baselines as jobs
from lanecast.plans.sql import statement

from oracle import assert_matches


def test_equipment_rate_per_mile_mae_matches_oracle(spark, sf001):
    df = jobs.equipment_rate_per_mile_mae(spark, sf001)
    assert df.columns == ["equipment", "rows", "mae"]
    assert_matches(df, sf001, statement("equipment_rate_per_mile_mae"))
