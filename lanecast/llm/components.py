"""Connected components of a graph held in tables."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.tables import written


#: Links that one task thins out at a time.
TASK_LINKS = 200_000


def forest(links: DataFrame) -> DataFrame:
    """Links of a written table without those that close a circle among the links of one task.

    What was connected stays connected. A dense group with many links for each
    node keeps about one a node and task.
    """

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        above: dict[str, str] = {}

        def top(x: str) -> str:
            while (up := above.get(x, x)) != x:
                above[x] = x = above.get(up, up)
            return x

        for batch in batches:
            kept = []
            for a, b in zip(batch["a"], batch["b"]):
                if (x := top(a)) != (y := top(b)):
                    above[max(x, y)] = min(x, y)
                    kept.append((a, b))
            yield pd.DataFrame(kept, columns=["a", "b"])

    return links.coalesce(-(-links.count() // TASK_LINKS) or 1).mapInPandas(thin, "a string, b string")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (text; the smallest node reachable) for every node of ``links`` (columns ``a`` and ``b``).

    Each pass takes the smallest label among a node's neighbours, then the label
    of that label, so chains shrink by half. Every pass is a table in the shared
    folder, and nothing but a count comes to the driver.
    """
    thinned = written(forest(written(links.select("a", "b").where("a != b"), "links")), "forest")
    edges = written(thinned.union(thinned.select("b", "a")).distinct(), "edges")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component"))
    labels = written(labels, "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("m"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.least("component", "m").alias("component"), F.col("component").alias("old"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("top"))
        after = lower.join(above, "component", "left").select("node", F.least("component", "top").alias("component"), "old")
        after = written(after, "labels")
        if not after.where("component != old").limit(1).count():
            return after.select("node", "component")
        labels = after.select("node", "component")
