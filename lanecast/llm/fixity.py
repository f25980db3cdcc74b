"""Fixity audit of web archives by Merkle trees over offset ranges.

Each record is hashed, and so is each range of offsets, from the hashes within it
in order. Ranges double as nodes of a tree: ``FANOUT`` neighbours make the next
larger range, up to one root per archive file. Two replicas agree when their roots
do. Where they don't, only the ranges below unequal ones are compared, down to the
records that were changed or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.tables import written

#: Bytes of a lowest range, and ranges that make the next larger one.
SPAN, FANOUT = 1 << 16, 16


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset`` and ``hash`` of records with a ``body``. A null body has a hash of its own."""
    body = F.coalesce(F.sha2("body", 256), F.lit("none"))
    return records.select("archive", "offset", body.alias("hash"))


def tree(hashes: DataFrame, levels: int) -> DataFrame:
    """All nodes: ``level`` 0 for the lowest ranges, ``node`` counted from the start of the archive, and ``hash``.

    Records at one place are ordered by their hashes, so copies don't disturb.
    """

    def joined(df: DataFrame, place: str, divisor: int) -> DataFrame:
        node = F.floor(F.col(place) / divisor).alias("node")
        inside = F.sort_array(F.collect_list(F.struct(F.col(place), F.col("hash"))))
        digest = F.sha2(F.array_join(F.transform(inside, lambda x: F.concat_ws(":", x[place], x["hash"])), ","), 256)
        return df.groupBy("archive", node).agg(digest.alias("hash"))

    level = written(joined(hashes, "offset", SPAN), "fixity")
    nodes = level.select(F.lit(0).alias("level"), "archive", "node", "hash")
    for k in range(1, levels):
        level = written(joined(level, "node", FANOUT), "fixity")
        nodes = nodes.union(level.select(F.lit(k).alias("level"), "archive", "node", "hash"))
    return nodes


def unequal(ours: DataFrame, theirs: DataFrame, *place: str) -> DataFrame:
    """Places whose hashes differ or that one side lacks."""
    a = ours.select(*place, F.col("hash").alias("ours"))
    b = theirs.select(*place, F.col("hash").alias("theirs"))
    return a.join(b, list(place), "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """One row per archive of two replicas (``archive``, ``offset``, ``body``): records, roots, and what is damaged.

    ``damaged`` lists offset and state of every record that is ``changed``,
    ``missing`` in the second replica, or ``extra`` there. Archives are never null;
    a record without archive or offset cannot be placed and is left out.
    """
    placed = F.col("archive").isNotNull() & F.col("offset").isNotNull()
    a, b = (written(record_hashes(r.where(placed)), "record-hashes") for r in (ours, theirs))
    last = a.union(b).agg(F.max("offset")).first()[0] or 0
    levels = 1
    while last // (SPAN * FANOUT ** (levels - 1)):
        levels += 1
    tree_a, tree_b = tree(a, levels), tree(b, levels)
    at = lambda nodes, k: nodes.where(F.col("level") == k).drop("level")

    roots = at(tree_a, levels - 1).select("archive", F.col("hash").alias("root")).join(
        at(tree_b, levels - 1).select("archive", F.col("hash").alias("replica_root")), "archive", "full"
    )
    suspects = written(unequal(at(tree_a, levels - 1), at(tree_b, levels - 1), "archive", "node").select("archive", "node"), "suspects")
    for k in range(levels - 2, -1, -1):
        parents = suspects.withColumnRenamed("node", "parent")
        below = [at(t, k).withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "left_semi") for t in (tree_a, tree_b)]
        suspects = written(unequal(*below, "archive", "node").select("archive", "node"), "suspects")
    within = [r.withColumn("node", F.floor(F.col("offset") / SPAN)).join(suspects, ["archive", "node"], "left_semi") for r in (a, b)]
    one_each = [r.groupBy("archive", "offset").agg(F.array_join(F.sort_array(F.collect_list("hash")), ",").alias("hash")) for r in within]
    state = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    damaged = unequal(*one_each, "archive", "offset").select("archive", F.struct("offset", state.alias("state")).alias("d"))
    lists = damaged.groupBy("archive").agg(F.sort_array(F.collect_list("d")).alias("damaged"))
    counted = a.groupBy("archive").agg(F.count(F.lit(1)).alias("records"))
    none = F.array().cast("array<struct<offset:bigint,state:string>>")
    return (
        roots.join(counted, "archive", "left")
        .join(lists, "archive", "left")
        .select(
            "archive",
            F.coalesce("records", F.lit(0)).alias("records"),
            "root",
            "replica_root",
            F.coalesce(F.col("root") == F.col("replica_root"), F.lit(False)).alias("intact"),
            F.coalesce("damaged", none).alias("damaged"),
        )
    )
