"""Exact top-k by inner product, as a join over Voronoi cells.

Queries and data are grouped around the same pivots. Each cell is summed up by its
pivot, its radius, its greatest norm and its size. For queries within r of pivot p,
and vectors x within s of pivot c, every product q.x lies within |p|s + r|x| of p.c.
These bounds tell which score each query of a group is sure to reach, and whole cells
that can't reach it are skipped. In the cells that are left, the closer bound
p.x - r|x| <= q.x <= p.x + r|x| decides for every vector whether the group needs it.
What a group needs is cut into slices that are solved on their own, and the slices'
best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.llm.tables import written

#: Queries of one cell on average, cells at most, and queries and vectors that one task compares.
GROUP, GROUPS, BLOCK, SLICE = 128, 1_024, 4_096, 20_000
SCALE = 1024
#: Added to bounds, since they are rounded.
SLACK = 1e-9


def whole_numbers(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v``: components times ``SCALE``, rounded down. Rows with a null or non-finite part are left out."""
    usable = F.col(key).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v")
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


@dataclass
class Cells:
    """Queries and data around the same pivots. Arrays have one entry for each pivot."""

    pivots: np.ndarray
    query_radius: np.ndarray
    #: The score that every query of the cell is sure to reach.
    least: np.ndarray
    #: Which cells of data (columns) may hold neighbours of which queries (rows).
    meets: np.ndarray

    def pairs(self, batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each data cell of ``batch``: its row numbers, the groups it meets, and the products' lower and upper bounds."""
        m = _matrix(batch["v"], self.pivots.shape[1])
        for cell, rows in batch.reset_index(drop=True).groupby("cell").indices.items():
            groups = np.flatnonzero(self.meets[:, cell])
            if len(groups):
                middle = m[rows] @ self.pivots[groups].T
                reach = np.linalg.norm(m[rows], axis=1)[:, None] * (self.query_radius[groups] + SLACK * np.linalg.norm(self.pivots[groups], axis=1))
                yield rows, groups, middle - reach, middle + reach


def in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with a ``row`` number, the nearest pivot as ``cell``, the distance to it, and the norm."""

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            m = _matrix(b["v"], pivots.shape[1])
            cell = ((pivots**2).sum(1) - 2 * m @ pivots.T).argmin(1)
            yield b.assign(cell=cell, far=np.linalg.norm(m - pivots[cell], axis=1), norm=np.linalg.norm(m, axis=1))

    rows = vectors.select("id", "v", F.monotonically_increasing_id().alias("row"))
    return rows.mapInPandas(nearest, "id long, v array<double>, row long, cell int, far double, norm double")


def summed_up(data: DataFrame, queries: DataFrame, pivots: np.ndarray, k: int) -> Cells:
    """What the summaries of the cells, and then the bounds of single vectors, tell about each group of queries."""
    size, radius, norm, asked = np.zeros((4, len(pivots)))
    for r in data.groupBy("cell").agg(F.count("row").alias("n"), F.max("far").alias("far"), F.max("norm").alias("norm")).collect():
        size[r.cell], radius[r.cell], norm[r.cell] = r.n, r.far, r.norm
    present = np.zeros(len(pivots), bool)
    for r in queries.groupBy("cell").agg(F.max("far").alias("far")).collect():
        asked[r.cell], present[r.cell] = r.far, True
    length = np.linalg.norm(pivots, axis=1)
    middle, reach = pivots @ pivots.T, length[:, None] * (radius + SLACK * length) + (asked + SLACK * length)[:, None] * norm

    def meeting(least: np.ndarray) -> np.ndarray:
        return (middle + reach >= least[:, None]) & present[:, None] & (size > 0)

    # One vector more than k, since a query is no neighbour of itself.
    least = np.full(len(pivots), -np.inf)
    for g in np.flatnonzero(present):
        order = np.argsort(reach[g] - middle[g])
        if (enough := np.searchsorted(np.cumsum(size[order]), k + 1)) < len(order):
            least[g] = (middle - reach)[g, order[enough]] - 1
    cells = Cells(pivots, asked, least, meeting(least))

    def sure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((len(pivots), k + 1), -np.inf)
        for b in batches:
            for _, groups, low, _ in cells.pairs(b):
                best[groups] = np.sort(np.concatenate([best[groups], low.T], axis=1), axis=1)[:, -k - 1 :]
        group, place = np.nonzero(best > -np.inf)
        yield pd.DataFrame({"cell": group, "score": best[group, place]})

    # At most k + 1 scores a group and task, of which the last one counts.
    order = Window.partitionBy("cell").orderBy(F.desc("score"))
    reached = data.mapInPandas(sure, "cell int, score double").withColumn("n", F.row_number().over(order)).where(F.col("n") == k + 1)
    for r in reached.collect():
        least[r.cell] = max(least[r.cell], r.score - 1)
    return Cells(pivots, asked, least, meeting(least))


def needed(data: DataFrame, cells: Cells) -> DataFrame:
    """Every vector once for each ``group`` of queries that needs it."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for rows, groups, _, high in cells.pairs(b):
                row, group = np.nonzero(high >= cells.least[groups])
                yield b[["id", "v", "row"]].iloc[rows[row]].assign(group=groups[group])

    return data.mapInPandas(send, "id long, v array<double>, row long, group int")


def top_k(vectors: DataFrame, asks: str, k: int = 10, group: int = GROUP) -> DataFrame:
    """The ``k`` highest inner products of every row that meets the SQL condition ``asks``, with all other rows.

    ``vectors`` has a long ``id`` and ``v``, an array of whole numbers. Ties go to
    the smaller id. Shorter vectors count as ending in zeros. Equal rows ask once, and
    are neighbours of each other.
    """
    spark = vectors.sparkSession
    width, n_queries = vectors.agg(F.max(F.size("v")), F.count_if(F.expr(asks))).first()
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = vectors.where(asks).orderBy(F.xxhash64("id", "v")).limit(max(1, min(GROUPS, n_queries // group))).collect()
    pivots = _matrix(pd.Series([r.v for r in chosen]), width or 1)
    data = written(in_cells(vectors, pivots), "vectors")
    firsts = [F.min(c).alias(c) for c in ("row", "cell", "far")]
    queries = written(data.where(asks).groupBy("id", "v").agg(*firsts), "queries")
    cells = summed_up(data, queries, pivots, k)

    # Tasks compare one block of a group's queries with one slice of what the group needs.
    sent = needed(data, cells)
    asked = queries.select("id", "v", "row", F.col("cell").alias("group"))
    blocks = asked.groupBy("group").agg(F.ceil(F.count("row") / BLOCK).alias("blocks"))
    slices = sent.groupBy("group").agg(F.ceil(F.count("row") / SLICE).alias("slices"))
    # At most one row for each pivot.
    parts = F.broadcast(written(blocks.join(slices, "group"), "parts"))

    def every(parts: str, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)).alias(name)

    def one(parts: str, name: str) -> Column:
        return F.pmod(F.xxhash64("row"), F.col(parts)).alias(name)

    left = asked.join(parts, "group").select("id", "v", "row", "group", one("blocks", "block"), every("slices", "slice"))
    right = sent.join(parts, "group").select("id", "v", "row", "group", every("blocks", "block"), one("slices", "slice"))

    def solve(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        x = x.sort_values("id")
        ids, rows, data, out = x["id"].to_numpy(), x["row"].to_numpy(), _matrix(x["v"], width).T, []
        for own, query, v in zip(q["row"], q["id"], _matrix(q["v"], width)):
            scores = np.where(rows == own, -np.inf, v @ data)
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            at = np.flatnonzero((scores >= least) & (scores > -np.inf))
            at = at[np.argsort(-scores[at], kind="stable")[:k]]
            out.append(pd.DataFrame({"query": own, "query_id": query, "vec_id": ids[at], "score": scores[at].astype("int64")}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})

    task = ["group", "block", "slice"]
    near = left.groupBy(*task).cogroup(right.groupBy(*task)).applyInPandas(solve, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = whole_numbers(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return top_k(vectors, "id % 100 = 0")
