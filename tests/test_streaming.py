import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest

from lanecast.operators.baselines import EquipmentRatePerMile
from lanecast.operators.splits import training_cutoff
from lanecast.sources.tables import open_loads, rated_loads
from lanecast.streaming import current, versions
from lanecast.streaming.quality import OUTPUT_SCHEMA, daily_quality, start_quality
from lanecast.streaming.scoring import price_open_loads, start_scoring

import helpers


def _pieces(df, parts):
    """``df`` cut into ``parts`` pieces that arrive one after another."""
    return df.randomSplit([1.0] * parts, seed=7)


def _arrive(piece, folder, i):
    """Write one piece with Spark, then copy its single file into the watched folder."""
    staging = tempfile.mkdtemp(prefix="staging-")
    piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "piece"))
    (part,) = glob.glob(os.path.join(staging, "piece", "*.parquet"))
    shutil.copy(part, os.path.join(folder, f"arrival-{i}.parquet"))


def test_scoring_stream_resumes_without_gaps_or_repeats(spark, sf0001):
    model = EquipmentRatePerMile().fit(training_cutoff(rated_loads(spark, sf0001)))
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for i, piece in enumerate(_pieces(open_loads(spark, sf0001), 2)):
        _arrive(piece, source, i)
        # Each start resumes from the checkpoint left by the stopped query before it.
        start_scoring(spark, model, source, out, ckpt).awaitTermination()
    streamed = spark.read.parquet(out)
    batch = price_open_loads(model, open_loads(spark, sf0001))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_quality_stream_counts_late_rows(spark, sf0001):
    loads = rated_loads(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    previous = {}
    for i, piece in enumerate(_pieces(loads, 3)):
        _arrive(piece, source, i)
        start_quality(spark, source, out, ckpt).awaitTermination()
        now = {r["date"]: r["rows"] for r in versions.newest(spark, out, OUTPUT_SCHEMA).collect()}
        assert all(now[d] >= n for d, n in previous.items())
        previous = now
    final = versions.newest(spark, out, OUTPUT_SCHEMA)
    expected = daily_quality(loads)
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("backwards", [False, True])
def test_current_loads_in_any_order_and_after_restarts(spark, odd, monkeypatch, backwards):
    monkeypatch.setattr(current, "FOLD", 2)
    loads = rated_loads(spark, odd)
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    table, ckpt = os.path.join(work, "loads"), os.path.join(work, "ckpt")
    pieces = _pieces(loads, 3)[:: -1 if backwards else 1]
    before = {}
    for i, piece in enumerate([*pieces, pieces[0]]):  # the first piece is delivered twice
        _arrive(piece, source, i)
        current.start_current_loads(spark, source, table, ckpt).awaitTermination()
        now = {r.load_id: r.posted_at for r in current.current_loads(spark, table).select("load_id", "posted_at").collect()}
        assert all(now[k] >= t for k, t in before.items())
        before = now
    found = current.current_loads(spark, table)
    assert found.columns == loads.columns
    assert _same(found, current.latest_postings(loads))
    assert list(versions.finished(spark, f"{table}/whole")) == [1, 3]


def test_latest_posting_is_taken_whole(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    rows = [{"posted_at": day(1), "posted_rate": 5.0}, {"posted_at": day(3), "posted_rate": None, "equipment": None}, {"posted_at": day(2), "posted_rate": 9.0}, {"posted_at": day(3), "posted_rate": None, "equipment": None}]
    (row,) = current.latest_postings(helpers.loads(spark, rows)).collect()
    assert (row.posted_at, row.posted_rate, row.equipment) == (day(3), None, None)


def test_unfinished_versions_are_never_read(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    assert versions.newest(spark, table, "n int").collect() == []
    versions.publish(spark.createDataFrame([(1,)], "n int"), table, 0)
    os.makedirs(f"{table}/version=1-short")  # a batch that was cut short
    assert [r.n for r in versions.newest(spark, table, "n int").collect()] == [1]
    versions.publish(spark.createDataFrame([(2,)], "n int"), table, 1)
    versions.publish(spark.createDataFrame([(3,)], "n int"), table, 1)  # repeated after a restart
    assert [r.n for r in versions.newest(spark, table, "n int").collect()] == [2]
