"""Small tables built inside tests. Every value is made up for the test."""

from __future__ import annotations

import datetime as dt

from lanecast.schema import OPEN_LOADS, RATED_LOADS

DEFAULTS = {
    "load_id": "TR-1",
    "pickup": "A, ST",
    "delivery": "B, ST",
    "pickup_lat": 40.0,
    "pickup_lon": -80.0,
    "delivery_lat": 41.0,
    "delivery_lon": -81.0,
    "distance": 100.0,
    "equipment": "Dry Van",
    "weight": 1000.0,
    "date": dt.date(2025, 1, 15),
    "market_index": 1.0,
    "quote_signal": 2.0,
    "posted_rate": 500.0,
    "posted_at": dt.datetime(2025, 1, 15, 8, 0, 0),
}


def loads(spark, rows, schema=RATED_LOADS):
    """A loads table with every unspecified column at its default."""
    names = [f.name for f in schema.fields]
    data = [tuple(r.get(n, DEFAULTS.get(n)) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def open_rows(spark, rows):
    return loads(spark, rows, OPEN_LOADS)
