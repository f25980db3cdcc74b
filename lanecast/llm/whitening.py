"""Whitening of embeddings from exact cross-products, counted on bit planes.

Components are put on a whole-number grid. Each batch of vectors is shifted so
that every dimension starts at zero, and bit b of a dimension is packed across the
rows into machine words. The cross-product of two dimensions is then a weighted sum
of set bits in ANDed words: whole numbers, whatever the number of rows. They are
added up by Spark, centred as whole numbers, and only then turned into floating
point for the eigenvectors. What comes to the driver grows with the dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Grid steps per unit, and what is added so that usual components are positive.
STEPS, OFFSET = 64, 1_000_000
#: Larger components count as this many grid steps.
FARTHEST = 2**50
#: So many components are packed at once.
CELLS = 4_000_000


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def on_grid(vectors: pd.Series, width: int) -> np.ndarray:
    """Grid steps of each component, without the offset. Shorter vectors are continued with zeros."""
    steps = np.zeros((len(vectors), width), "int64")
    for i, v in enumerate(vectors):
        steps[i, : len(v)] = np.clip(np.floor(np.asarray(v, "float64") * STEPS), -FARTHEST, FARTHEST)
    return steps


def cross_products(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums over the rows, as Python integers: of products of any two columns, and of each column."""
    n, width = steps.shape
    low = steps.min(0)
    above = steps - low
    planes = []
    for b in range(int(above.max(initial=0)).bit_length()):
        packed = np.packbits((above >> b & 1).astype(bool), axis=0).T
        planes.append(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).copy().view("uint64"))
    products, sums = np.zeros((width, width), object), np.zeros(width, object)
    for a, left in enumerate(planes):
        sums += np.bitwise_count(left).sum(1, dtype="int64").astype(object) << a
        for b, right in enumerate(planes[a:], a):
            ones = np.array([np.bitwise_count(row & right).sum(1, dtype="int64") for row in left]).astype(object)
            products += (ones << 2 * a) if a == b else (ones + ones.T) << a + b
    low = low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low), sums + n * low


def scatter(vectors: DataFrame, vector: str, width: int) -> DataFrame:
    """Sums of products of dimensions ``i`` <= ``j``; ``i`` = -1 stands for the constant one, so (-1, -1) counts rows."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, products, sums = 0, np.zeros((width, width), object), np.zeros(width, object)
        waiting: list[pd.Series] = []

        def pack() -> None:
            nonlocal n, products, sums
            rows = pd.concat(waiting)
            waiting.clear()
            p, s = cross_products(on_grid(rows, width))
            n, products, sums = n + len(rows), products + p, sums + s

        for batch in batches:
            waiting.append(batch[vector])
            if sum(map(len, waiting)) * width >= CELLS:
                pack()
        if sum(map(len, waiting)):
            pack()
        if n:
            yield pd.DataFrame({"i": [-1], "j": [-1], "total": [Decimal(n)]})
            yield pd.DataFrame({"i": -1, "j": range(width), "total": [Decimal(s) for s in sums]})
            for i in range(width):
                yield pd.DataFrame({"i": i, "j": range(i, width), "total": [Decimal(p) for p in products[i, i:]]})

    parts = vectors.select(vector).mapInPandas(summed, "i int, j int, total decimal(38,0)")
    return parts.groupBy("i", "j").agg(F.sum("total").alias("total"))


@dataclass
class Whitening:
    """Fitted components: unit eigenvectors of the covariance by falling eigenvalue."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float

    @classmethod
    def fit(cls, vectors: DataFrame, vector: str, components: int) -> Whitening | None:
        """Components of all usable ``vectors``; None when there are none, or all are empty."""
        width = vectors.agg(F.max(F.size(vector))).first()[0]
        if not width:
            return None
        totals = {(r.i, r.j): int(r.total) for r in scatter(vectors, vector, width).collect()}
        n, sums = totals[-1, -1], [totals[-1, j] for j in range(width)]
        covariance = np.zeros((width, width))
        for i in range(width):
            for j in range(i, width):  # centred while whole, then one rounding
                covariance[i, j] = covariance[j, i] = (n * totals[i, j] - sums[i] * sums[j]) / n**2
        values, directions = np.linalg.eigh(covariance)
        values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
        varies = values > max(values[0], 0) * width * np.finfo(float).eps
        trace = np.trace(covariance)
        scaled = directions[:, varies] / np.sqrt(values[varies])
        error = np.abs(scaled.T @ covariance @ scaled - np.eye(varies.sum())).max(initial=0)
        return cls(n, sums, np.where(varies, values, 0), directions, np.where(varies, values, 0) / (trace or 1), float(error))

    def transform(self, vector: Column | str) -> Column:
        """Struct of ``deviation`` and the array ``whitened``, one value a component.

        ``deviation`` is the squared length of n times the vector minus the sums: exact, and null beyond the long
        range. Components along which nothing varies give null.
        """
        n, width = self.n, len(self.sums)
        mean = np.array([s // n for s in self.sums], "int64")
        rest = np.array([s % n for s in self.sums], "int64")
        varies = self.eigenvalues > 0
        scaled = self.directions[:, varies] / np.sqrt(self.eigenvalues[varies])

        @F.pandas_udf("deviation long, whitened array<double>")
        def apply(vectors: pd.Series) -> pd.DataFrame:
            above = on_grid(vectors, width) - mean
            centred = above - rest / n
            # Whole numbers wrap around, which cancels out when the true total fits.
            total = ((above * n - rest) ** 2).sum(1)
            fits = ((centred * n) ** 2).sum(1) < 2.0**62
            whitened = np.full((len(above), len(varies)), None, object)
            whitened[:, varies] = centred @ scaled
            return pd.DataFrame({"deviation": pd.Series(total).astype("Int64").where(fits), "whitened": list(whitened)})

        return apply(vector)


def whitened(vectors: DataFrame, vector: str, *keep: str, components: int = 32) -> DataFrame:
    """One row per usable vector and component, up to ``components``: the columns ``keep`` as ``row``, then

    ``component`` (from 1), ``n`` (vectors that were fitted), ``deviation`` and ``whitened`` (see ``transform``),
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the covariance of the
    whitened values is from the identity). Vectors that are null or hold null or non-finite entries are left out.
    Equal rows each count.
    """
    good = vectors.where(usable(vector))
    fit = Whitening.fit(good, vector, components)
    if fit is None:
        fit, good = Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0), good.where("false")
        values = F.struct(F.lit(None).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    else:
        values = fit.transform(vector)
    shares = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    each = good.select(F.struct(*keep).alias("row"), values.alias("_")).select("row", "_.deviation", F.posexplode("_.whitened").alias("at", "whitened"))
    return each.select(
        "row",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 strongest components, each scaled to unit variance."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return whitened(vectors, "embedding", "vec_id").select(
        "row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    )
