"""Exact and approximate grouped quantiles that stay bounded on hot groups.

Spark's exact ``percentile`` keeps one counter per distinct value of a group in a
single task. That is fine for groups of modest size but not for a key that holds
a third of a 100 TB table. ``grouped_quantiles`` therefore works in two regimes:

* groups with at most ``band_rows`` values use ``percentile`` directly (one
  aggregation with map-side combine);
* larger groups are narrowed first: a mergeable sketch of fixed size
  (``percentile_approx``) gives a narrow band of values around each wanted rank.
  One more pass counts the values below the band and each distinct value in it,
  which settles the rank exactly. Rows are never shuffled or sorted: tasks
  exchange sketches and the counts of a band, about a 2,500th of the group.

Quantiles interpolate linearly at position ``p * (n - 1)`` of the sorted
values, counting from 0, like ``numpy.quantile`` and Spark's ``percentile``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BAND_ROWS = 100_000
_ACCURACY = 10_000


def grouped_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    *,
    count_col: str | None = "n",
    band_rows: int = DEFAULT_BAND_ROWS,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group of ``by``.

    Null values are skipped. Groups whose values are all null are absent.
    Returns the ``by`` columns, the count of values (as ``count_col``) and one
    column per entry of ``probs``.
    """
    by = list(by)
    points = [float(p) for p in probs.values()]
    data = df.select(*[F.col(k) for k in by], F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    sizes = data.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    # At most one row for every ``band_rows`` values.
    large = sizes.where(F.col("_n") > band_rows).collect()
    rest = data
    if large:
        groups = data.sparkSession.createDataFrame(large, sizes.schema)
        rest = _join_groups(data, groups.select(*by), by, "left_anti") if by else data.limit(0)
    out = rest.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile("_v", F.array(*[F.lit(p) for p in points])).alias("_q")
    )
    if large:
        out = out.where(F.col("_n") > 0).unionByName(_large_group_quantiles(data, groups, by, points, band_rows))
    cols = [F.col(k) for k in by]
    if count_col:
        cols.append(F.col("_n").alias(count_col))
    cols += [F.col("_q")[i].alias(k) for i, k in enumerate(probs)]
    return out.select(*cols)


def _join_groups(data: DataFrame, groups: DataFrame, by: Sequence[str], how: str) -> DataFrame:
    """``data`` joined to a small table of groups, which is sent to every task; null keys match."""
    keys = {k: f"_group_{k}" for k in by}
    same = F.lit(True)
    for k, renamed in keys.items():
        same = same & F.col(k).eqNullSafe(F.col(renamed))
    return data.join(F.broadcast(groups.withColumnsRenamed(keys)), same, how).drop(*keys.values())


def _large_group_quantiles(
    data: DataFrame, groups: DataFrame, by: list[str], points: list[float], least: int
) -> DataFrame:
    """``by``, ``_n`` and the quantiles ``_q`` of ``groups`` (``by``, ``_n``), without holding a group in one task.

    Each group has more than ``least`` values.
    """
    members = _join_groups(data, groups.select(*by), by, "left_semi") if by else data
    # The sketch's error, and room for the two values that a quantile may lie between.
    margin = 2 / _ACCURACY + 2 / least
    while True:
        ends = [min(max(p + side, 0.0), 1.0) for p in points for side in (-margin, margin)]
        sketch = members.groupBy(*by).agg(
            F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", ends, _ACCURACY).alias("_ends")
        )
        bands = F.array(
            *[
                F.struct(F.lit(i).alias("_i"), F.col("_ends")[2 * i].alias("_low"), F.col("_ends")[2 * i + 1].alias("_high"))
                for i in range(len(points))
            ]
        )
        placed = _join_groups(data, sketch.select(*by, "_n", F.inline(bands)), by, "inner")
        # All values below a band count as one null, which sorts first.
        seen = F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v")
        counted = placed.where(F.col("_v") <= F.col("_high")).groupBy(*by, "_n", "_i", seen).agg(F.count(F.lit(1)).alias("_c"))
        up_to_here = Window.partitionBy(*by, "_i").orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, 0)
        ranked = counted.withColumn("_end", F.sum("_c").over(up_to_here))

        def at(i: int, rank):
            here = (F.col("_i") == i) & (F.col("_end") > rank) & (F.col("_end") - F.col("_c") <= rank)
            return F.max(F.when(here, F.col("_v")))

        places = [F.lit(p) * (F.col("_n") - 1) for p in points]
        found = ranked.groupBy(*by, "_n").agg(
            F.array(*[at(i, f(place)) for i, place in enumerate(places) for f in (F.floor, F.ceil)]).alias("_at")
        ).collect()
        if margin >= 1 or all(v is not None for r in found for v in r["_at"]):
            break
        # The sketch was off by more than it promises: look in wider bands.
        margin *= 10
    rows = [(*r[:-1], [_between(r["_at"][2 * i : 2 * i + 2], p * (r["_n"] - 1)) for i, p in enumerate(points)]) for r in found]
    schema = T.StructType([*groups.schema.fields, T.StructField("_q", T.ArrayType(T.DoubleType()))])
    return data.sparkSession.createDataFrame(rows, schema)


def _between(neighbours: Sequence[float], place: float) -> float:
    """The value at ``place``, given those at the whole places around it."""
    low, high = neighbours
    return low if low == high else (math.ceil(place) - place) * low + (place - math.floor(place)) * high


def approx_quantiles(
    df: DataFrame, value: str, probs: Mapping[str, float], by: Sequence[str] = (), accuracy: int = 100_000
) -> DataFrame:
    """Approximate quantiles from a mergeable sketch: rank error at most n / accuracy.

    Each result is one of the group's values. Memory per group is fixed by
    ``accuracy``, whatever the group size.
    """
    names = list(probs)
    q = F.percentile_approx(F.col(value), [float(probs[k]) for k in names], accuracy)
    out = df.groupBy(*by).agg(q.alias("_q"))
    return out.select(*[F.col(k) for k in by], *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
