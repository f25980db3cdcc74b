"""Running counts over sorted values: exact medians and distances of several samples at once.

Equal values are counted first. The distinct values are then range-partitioned by key and
value, so neither a hot key nor a frequent value ends up in one task, and counts run within a
partition on top of those before it. One such table answers for every sample counted in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.session import fresh_path


@dataclass
class RunningCounts:
    """Per key the sorted distinct values, with the number of values up to each, per sample.

    ``table`` has the keys, ``value``, and for each sample ``upto_<sample>`` and ``all_<sample>``,
    its values up to this one and altogether.
    """

    keys: list[str]
    samples: list[str]
    table: DataFrame

    @classmethod
    def of(cls, counts: DataFrame, keys: Sequence[str], samples: Sequence[str]) -> RunningCounts:
        """From ``counts``: the keys, ``value`` and each sample's count in any number of rows. Null values are left out."""
        keys, samples = list(keys), list(samples)
        distinct = counts.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(*[F.sum(s).alias(s) for s in samples])
        path = fresh_path(counts.sparkSession, "distinct-values")
        distinct.repartitionByRange(*keys, "value").withColumn("_part", F.spark_partition_id()).write.parquet(path)
        values = counts.sparkSession.read.parquet(path)
        parts = values.groupBy(*keys, "_part").agg(*[F.sum(s).alias(f"_{s}") for s in samples])
        earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy(*keys)
        at = [*keys, "_part"]
        before = parts.select(
            *[F.col(k).alias(f"of_{k}") for k in at],
            *[F.coalesce(F.sum(f"_{s}").over(earlier), F.lit(0)).alias(f"before_{s}") for s in samples],
            *[F.sum(f"_{s}").over(whole).alias(f"all_{s}") for s in samples],
        )
        joined = values.join(before, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in at])
        upto = Window.partitionBy(*keys, "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        running = [(F.sum(s).over(upto) + F.col(f"before_{s}")).alias(f"upto_{s}") for s in samples]
        return cls(keys, samples, joined.select(*keys, "value", *running, *[f"all_{s}" for s in samples]))

    def median(self, sample: str) -> Column:
        """Aggregate: the sample's median, the mean of the two middle values of an even number; null without values."""
        n, upto = F.col(f"all_{sample}"), F.col(f"upto_{sample}")
        lower = F.min(F.when(upto > F.floor((n - 1) / 2), F.col("value")))
        upper = F.min(F.when(upto > F.floor(n / 2), F.col("value")))
        return F.when(F.max(n) > 0, lower / 2 + upper / 2)

    def distance(self, a: str, b: str) -> Column:
        """Aggregate: the largest difference between the shares of two samples up to any value (Kolmogorov-Smirnov)."""
        share = lambda s: F.try_divide(F.col(f"upto_{s}"), F.col(f"all_{s}"))
        return F.max(F.abs(share(a) - share(b)))

    def per_key(self, **aggregates: Column) -> DataFrame:
        """One row per key with the given aggregates."""
        return self.table.groupBy(*self.keys).agg(*[a.alias(name) for name, a in aggregates.items()])
