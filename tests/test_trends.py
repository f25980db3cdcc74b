"""Price trends on a few loads, against values worked out by hand."""

import datetime as dt
import os

from helpers import loads

from lanecast.plans import trends


def day(m, d, hour=0):
    return dt.datetime(2025, m, d, hour, tzinfo=dt.timezone.utc)


def table(spark, scratch_dir, rows):
    loads(spark, rows).write.parquet(os.path.join(scratch_dir, "rated_loads.parquet"))
    return scratch_dir


def test_lane_rate_trend(spark, scratch_dir):
    rates = [(1, 100.0), (1, 300.0), (2, 500.0), (4, 700.0), (4, None)]
    rows = [{"date": dt.date(2025, m, 9), "posted_rate": r, "distance": 100.0} for m, r in rates]
    got = trends.lane_rate_trend(spark, table(spark, scratch_dir, rows + [{"distance": 0.0}])).orderBy("month").collect()
    assert [(r.month.month, r.loads, r.median_rate_per_mile, r.change) for r in got] == [(1, 2, 2.0, None), (2, 1, 5.0, 3.0), (4, 1, 7.0, None)]


def test_late_arrival_profile(spark, scratch_dir):
    first = dt.date(2025, 3, 1)
    rows = [{"date": first, "posted_at": day(3, d, 23), "posted_rate": r} for d, r in ((8, 10.0), (9, 40.0), (9, None), (1, 20.0))]
    rows.append({"date": dt.date(2025, 3, 2), "posted_at": day(3, 1), "posted_rate": None})
    got = trends.late_arrival_profile(spark, table(spark, scratch_dir, rows)).orderBy("date").collect()
    assert [tuple(r)[1:] for r in got] == [(4, 2, 40.0, 15.0, 25.0), (1, 0, None, None, None)]


def test_repost_revisions(spark, scratch_dir):
    posts = [("a", 1, 5.0), ("a", 1, 5.0), ("a", 3, None), ("b", 1, 1.0), ("b", 1, 1.0), ("c", 2, 4.0), ("c", 1, 3.0), ("c", 5, 9.0)]
    rows = [{"load_id": i, "posted_at": day(1, d), "posted_rate": r} for i, d, r in posts]
    got = trends.repost_revisions(spark, table(spark, scratch_dir, rows)).orderBy("load_id").collect()
    assert [(r.load_id, r.first_rate, r.last_rate, r.revisions, r.change) for r in got] == [("a", 5.0, None, 1, None), ("c", 3.0, 9.0, 2, 6.0)]
