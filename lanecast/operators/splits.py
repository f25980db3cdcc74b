"""Chronological filters and splits of labelled loads.

Dates are compared as whole dates on the bare ``date`` column, so the filters
reach the Parquet scan as pushed predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.schema import FINAL_TRAIN_END, SPLITS, Split, get_split


def _lit_date(d: dt.date):
    return F.lit(d).cast("date")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no row; a cheap one-row probe, not a count."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
    return df


def up_to(df: DataFrame, end: dt.date, col: str = "date") -> DataFrame:
    return df.where(F.col(col) <= _lit_date(end))


def between(df: DataFrame, start: dt.date, end: dt.date, col: str = "date") -> DataFrame:
    return df.where((F.col(col) >= _lit_date(start)) & (F.col(col) <= _lit_date(end)))


def training_cutoff(loads: DataFrame, end: dt.date = FINAL_TRAIN_END, check: bool = True) -> DataFrame:
    """Loads dated on or before ``end``; fails when none remain."""
    out = up_to(loads, end)
    return require_rows(out, f"training period up to {end}") if check else out


def date_split(
    loads: DataFrame,
    train_end: dt.date = SPLITS["primary"].train_end,
    val_start: dt.date = SPLITS["primary"].val_start,
    val_end: dt.date = SPLITS["primary"].val_end,
    check: bool = True,
) -> DataFrame:
    """Tag rows 'train' (date <= train_end) or 'validation' (val_start..val_end); drop the rest.

    Overlapping folds and an empty fold fail.
    """
    if val_start <= train_end:
        raise ValueError(f"validation start {val_start} overlaps training end {train_end}")
    d = F.col("date")
    fold = F.when(d <= _lit_date(train_end), "train").when(
        (d >= _lit_date(val_start)) & (d <= _lit_date(val_end)), "validation"
    )
    # The plain bound on the date reaches the scan; the fold test does not.
    out = up_to(loads, val_end).withColumn("fold", fold).where(F.col("fold").isNotNull())
    if check:
        require_rows(up_to(loads, train_end), "training fold")
        require_rows(between(loads, val_start, val_end), "validation fold")
    return out


def validation_fold(loads: DataFrame, split: Split | str) -> DataFrame:
    s = get_split(split) if isinstance(split, str) else split
    return between(loads, s.val_start, s.val_end)


def named_splits(loads: DataFrame, names=("primary", "sensitivity")) -> DataFrame:
    """One row per load and named split it falls in, tagged with split and fold.

    The two splits are one ``Expand``-style explode, so the table is scanned once.
    """
    splits = [get_split(n) for n in names]
    d = F.col("date")
    tags = []
    for s in splits:
        fold = F.when(d <= _lit_date(s.train_end), "train").when(
            (d >= _lit_date(s.val_start)) & (d <= _lit_date(s.val_end)), "validation"
        )
        tags.append(F.struct(F.lit(s.name).alias("split"), fold.alias("fold")))
    within = up_to(loads, max(s.val_end for s in splits))
    out = within.withColumn("_tag", F.explode(F.array(*tags))).select("*", "_tag.split", "_tag.fold").drop("_tag")
    return out.where(F.col("fold").isNotNull())
