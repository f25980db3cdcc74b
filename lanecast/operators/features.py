"""The fitted feature chain: cleaning, derived columns, one-hot vocabularies, design matrix.

``FeaturePipeline.fit`` learns the imputers' medians from the training fold
only; ``transform`` is then a single projection over any table of loads. The
one-hot vocabularies are learned the same way, kept as tables and joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.functions import columns as fx
from lanecast.operators.impute import MarketIndexImputer, WeightImputer
from lanecast.schema import FeatureSet, get_feature_set
from lanecast.session import fresh_path

WEIGHT_COLUMNS = {"weight", "weight_is_missing", "weight_per_mile"}
MARKET_COLUMNS = {"market_index", "market_index_is_missing", "market_index_x_month"}


@dataclass
class FeaturePipeline:
    """Weight and market-index imputers, then calendar, interaction, geometry, lane and distance features."""

    needs: Sequence[str] | None = None

    def fit(self, train: DataFrame) -> "FeaturePipelineModel":
        needed = set(self.needs) if self.needs is not None else WEIGHT_COLUMNS | MARKET_COLUMNS
        weight = WeightImputer().fit(train) if needed & WEIGHT_COLUMNS else None
        market = MarketIndexImputer().fit(train) if needed & MARKET_COLUMNS else None
        return FeaturePipelineModel(weight, market)


@dataclass
class FeaturePipelineModel:
    weight: object | None
    market: object | None

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        if self.weight is not None:
            out = self.weight.transform(out)
        if self.market is not None:
            out = self.market.transform(out)
        derived = {name: col for name, col in zip(fx.CALENDAR_FIELDS, fx.calendar_columns("date"))}
        out = out.withColumns(derived)
        extra = {
            "haversine_miles": fx.haversine_miles(),
            "route": fx.route_key(),
            "log_distance": fx.log_distance(),
            "distance_bin": fx.distance_bin(),
        }
        if self.market is not None:
            extra["market_index_x_month"] = F.col("market_index") * F.col("month")
        out = out.withColumns(extra)
        more = {"distance_vs_haversine": F.col("distance") - F.col("haversine_miles")}
        if self.weight is not None:
            more["weight_per_mile"] = fx.weight_per_mile("weight", "distance")
        return out.withColumns(more)


# ------------------------------------------------------------------ vocabularies


@dataclass
class Vocabulary:
    """Categories of one text column seen in training, numbered by code point, null last if seen.

    ``table`` (``category``, ``place``) is written to the shared folder, so lanes
    may grow with the loads: no step holds all categories at once but ``labels``.
    """

    column: str
    table: DataFrame
    size: int

    @classmethod
    def fit(cls, train: DataFrame, column: str, min_rows: int = 1) -> "Vocabulary":
        """Categories of ``column`` in ``train``; with ``min_rows`` only those seen that often."""
        seen = train.groupBy(F.col(column).alias("category")).agg(F.count(F.lit(1)).alias("n"))
        ordered = seen.where(F.col("n") >= min_rows).orderBy(F.asc_nulls_last("category"))
        path = fresh_path(train.sparkSession, "categories")
        ordered.select("category", F.monotonically_increasing_id().alias("id")).write.parquet(path)
        table = train.sparkSession.read.schema("category string, id long").parquet(path)
        # The upper bits of an id name the block of the sort, the lower ones count within it.
        block = F.shiftright("id", 33)
        size, gaps = 0, []
        for number, rows in sorted(table.groupBy(block).count().collect()):
            gaps += [F.lit(number), F.lit((number << 33) - size)]
            size += rows
        place = F.col("id") - F.try_element_at(F.create_map(*gaps), block) if gaps else F.lit(None)
        return cls(column, table.select("category", place.cast("int").alias("place")), size)

    @cached_property
    def labels(self) -> list:
        """All categories in order; for columns with few of them, such as equipment."""
        return [r["category"] for r in self.table.orderBy("place").collect()]

    def label_array(self) -> Column:
        return F.array(*[F.lit(c) for c in self.labels]).cast("array<string>")

    def attach(self, df: DataFrame, out: str) -> DataFrame:
        """Add the category's place as column ``out``; null for a value unseen in training."""
        places = self.table.select(F.col("category").alias("_category"), F.col("place").alias(out))
        return df.join(places, F.col(self.column).eqNullSafe(F.col("_category")), "left").drop("_category")

    def one_hot(self) -> Column:
        """Dense indicator array over ``labels``: 1.0 at the row's category, zeros for an unseen value."""
        return F.transform(self.label_array(), lambda c: c.eqNullSafe(F.col(self.column)).cast("double"))


def fit_vocabularies(train: DataFrame, columns: Sequence[str]) -> list[Vocabulary]:
    return [Vocabulary.fit(train, c) for c in columns]


@dataclass
class DesignMatrix:
    """Numerics in feature-set order followed by one-hot blocks of the categoricals."""

    feature_set: FeatureSet
    vocabularies: list[Vocabulary]

    @classmethod
    def fit(cls, engineered_train: DataFrame, feature_set: str | FeatureSet = "full") -> "DesignMatrix":
        fs = get_feature_set(feature_set) if isinstance(feature_set, str) else feature_set
        return cls(fs, fit_vocabularies(engineered_train, fs.categorical))

    @property
    def numeric(self) -> list[str]:
        return list(self.feature_set.numeric)

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(v.size for v in self.vocabularies)

    def numerics(self) -> Column:
        return F.array(*[F.col(c).cast("double") for c in self.numeric])

    def index_columns(self) -> list[str]:
        return [f"_idx_{v.column}" for v in self.vocabularies]

    def attach_indices(self, df: DataFrame) -> DataFrame:
        """Add one category-index column per categorical of the feature set."""
        for v, name in zip(self.vocabularies, self.index_columns()):
            df = v.attach(df, name)
        return df

    def onehot_index(self) -> Column:
        """Ascending positions of the ones in the whole vector, numerics counted first.

        Needs the columns added by ``attach_indices``.
        """
        offset = len(self.numeric)
        parts = []
        for v, name in zip(self.vocabularies, self.index_columns()):
            parts.append(F.col(name) + F.lit(offset))
            offset += v.size
        if not parts:
            return F.array().cast("array<int>")
        return F.filter(F.array(*parts), lambda x: x.isNotNull())
