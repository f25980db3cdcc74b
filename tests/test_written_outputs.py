"""Tables that jobs write, and gates that end in failure."""

import os

import pytest
from lanecast.plans import features, reports
from lanecast.schema import OPEN_LOADS
from lanecast.sources import csv

from helpers import open_rows


def test_csv_keeps_commas_quotes_and_line_breaks(spark, scratch_dir):
    cities = ['A "quoted", ST', "two\nlines, ST", "plain, ST"]
    path = os.path.join(scratch_dir, "csv")
    csv.write_csv_table(open_rows(spark, [{"load_id": f"{i}", "pickup": c} for i, c in enumerate(cities)]), path)
    back = csv.read_csv_table(spark, path, OPEN_LOADS).orderBy("load_id").collect()
    assert [r.pickup for r in back] == cities


@pytest.mark.parametrize("job", [features.date_split, features.named_splits, reports.split_summary])
def test_date_bound_reaches_the_scan(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(date,2025-10-31)" in plan
