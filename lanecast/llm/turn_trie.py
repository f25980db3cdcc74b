"""The trie of conversation prefixes: who shares which first turns, and what sharing them would save.

A conversation is the chain of its turns' digests, 32 characters a turn, so that a
prefix of turns is a prefix of the text. Distinct chains are sorted over the cluster
and cut into blocks. In a block, the turns that each chain shares with the one before
form an array with a sparse table of range minima. Every prefix finds the first and
last chain that has it by two binary searches of its own, and all figures of a node
are differences of running sums over that interval. Only prefixes that reach over the
edge of a block are put together from several blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.llm.tables import small_if_so, written

#: Characters of a turn's digest.
TURN = 32
#: About so many turns go into one block, and so many ids into one piece of a list of ids.
BLOCK_TURNS, IDS = 500_000, 65_536
NODE = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node string, parent string"
)


def turn_chains(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``: per turn its ``digest`` and length ``chars``, ordered by turn number, null first.

    Null roles and texts count as empty. Equal turn numbers are ordered by role, then text. Texts are not shuffled,
    but for those of repeated turn numbers.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.length(text).alias("chars"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
    )
    several = written(rows.groupBy("conv_id", "turn").count().where("count > 1").select(F.col("conv_id").alias("_c"), F.col("turn").alias("_t")), "repeated-turns")
    same = (F.col("conv_id") == F.col("_c")) & F.col("turn").eqNullSafe(F.col("_t"))
    place = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    once = rows.join(small_if_so(several), same, "left_anti").withColumn("place", F.lit(1))
    often = rows.join(small_if_so(several), same, "left_semi").withColumn("place", place)
    turn = F.struct("turn", "place", "digest", "chars")
    both = once.unionByName(often).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return both.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("turns"))


def with_shared_openings(chains: DataFrame, every: int = 100, most: int = 5) -> DataFrame:
    """Chains whose first h turns come from the conversation that opens their run of ``every`` ids.

    h is the CRC-32 of the id's decimal digits modulo ``most`` + 1. The opening is as long as that conversation
    allows, and empty where it is missing; the conversation's own turns after its first h follow.
    """
    opens = chains.where(F.col("conv_id") % every == 0).select(F.col("conv_id").alias("_opens"), F.slice("turns", 1, most).alias("_turns"))
    h = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).cast("int")
    opening = F.coalesce(F.slice("_turns", F.lit(1), h), F.array().cast(chains.schema["turns"].dataType))
    own = F.slice("turns", h + 1, F.size("turns"))
    joined = chains.join(opens, F.col("conv_id") - F.col("conv_id") % every == F.col("_opens"), "left")
    return joined.select("conv_id", F.concat(opening, own).alias("turns"))


def _id_digests(members: DataFrame) -> DataFrame:
    """Per ``chain`` digest, the SHA-256 of its ascending ``conv_id`` joined by commas, read piece by piece."""
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = members.groupBy("chain", F.floor(F.col("conv_id") / IDS).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chain, sha = None, None
        for batch in batches:
            done = []
            for c, text in zip(batch["chain"], batch["ids"]):
                if c == chain:
                    sha.update(b"," + text.encode())
                    continue
                if chain is not None:
                    done.append((chain, sha.hexdigest()))
                chain, sha = c, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=["chain", "ends"])
        if chain is not None:
            yield pd.DataFrame([(chain, sha.hexdigest())], columns=["chain", "ends"])

    return pieces.repartition("chain").sortWithinPartitions("chain", "piece").mapInPandas(hashed, "chain string, ends string")


def shared_turns(a: str, b: str) -> int:
    """How many first turns two chains have in common."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low * TURN : middle * TURN] == b[low * TURN : middle * TURN] else (low, middle - 1)
    return low


class RangeMinimum:
    """A sparse table: the minima of all runs whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (step := 1 << len(self.levels)) <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[: len(values) - step + 1], last[step // 2 :]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The smallest value from ``first`` to ``last``, both included."""
        level = np.log2(last - first + 1).astype(int)
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, way: int) -> np.ndarray:
        """How many values in a row, from ``start`` up (``way`` 1) or down (-1), are at least ``least``."""
        n, gone = len(self.levels[0]), np.zeros(len(start), int)
        for k in reversed(range(len(self.levels))):
            size = 1 << k
            low = start + gone if way > 0 else start - gone - size + 1
            inside = (low >= 0) & (low + size <= n)
            gone[inside] += size * (self.levels[k][low[inside]] >= least[inside])
        return gone


def block_nodes(block: pd.DataFrame) -> pd.DataFrame:
    """The trie nodes of one block of distinct chains.

    ``before`` and ``after`` are the chains next to the block, null at either end of all. Nodes that those share
    carry their digest as ``node``, and children of such nodes carry it as ``parent``.
    """
    block = block.sort_values("chain", ignore_index=True)
    chains, n = block["chain"].tolist(), len(block)
    size = np.array([len(c) // TURN for c in chains])
    before, after = block["before"].iloc[0], block["after"].iloc[0]
    shared = np.array([-1 if before is None else shared_turns(before, chains[0]), *map(shared_turns, chains, chains[1:])])
    shared_after = -1 if after is None else shared_turns(chains[-1], after)
    lcp, first_ids = RangeMinimum(shared[1:]), RangeMinimum(block["first_id"].to_numpy())

    # Each prefix is looked up at the first chain of the block that has it.
    known = np.concatenate([[-1], shared[1:]])
    count = size - known
    start = np.cumsum(count) - count
    at = np.repeat(np.arange(n), count)
    depth = np.arange(count.sum()) - start[at] + known[at] + 1
    first = at - lcp.reach(at - 1, depth, -1)
    last = at + lcp.reach(at, depth, 1)

    # The parent lies one turn up, at the first chain that has that prefix.
    up = np.maximum(depth - 1, 0)
    top = at - lcp.reach(at - 1, up, -1)
    parent = start[top] + up - known[top] - 1

    def summed(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[last + 1] - total[first]

    lengths = [np.concatenate([[0], np.cumsum(np.asarray(c, "int64"))]) for c in block["chars"]]
    offset = np.cumsum(size + 1) - size - 1
    upto = np.concatenate(lengths)  # characters of the first turns of each chain
    whole = upto[offset + size]
    members = block["members"].to_numpy()
    convs = summed(members)
    leaf = np.append(shared[1:], shared_after) < size
    new = np.maximum(shared, 0)  # turns that nodes of chains before have
    own = whole - upto[offset + new]
    above = upto[offset[at] + up]
    # Characters of all members from this turn on, less those of each node once.
    saved = summed(members * whole) - convs * above - (summed(own) - own[first] + whole[first] - upto[offset[first] + np.maximum(up, new[first])])
    children = np.zeros(len(depth), int)
    fresh = (depth > 0) & (depth > shared[at])
    np.add.at(children, parent[fresh], 1)

    out = pd.DataFrame({"conv_id": first_ids.of(first, last), "depth": depth, "n_convs": convs, "n_children": children, "n_leaves": summed(leaf), "saved_tokens": saved})
    out["parent_conv_id"] = pd.Series(out["conv_id"].to_numpy()[parent]).astype("Int64").where(depth > 0)
    ends = block["ends"].to_numpy()
    out["ends_sha256"] = np.where(depth == size[at], ends[at], None)
    edge = (first == 0) & (depth <= shared[0]) | (last == n - 1) & (depth <= shared_after)
    names = np.full(len(depth), None, object)
    for i in np.unique(at[edge]):
        digest, done = hashlib.md5(), 0
        for k in np.flatnonzero(edge[start[i] : start[i] + count[i]]) + start[i]:
            digest.update(chains[i][done * TURN : depth[k] * TURN].encode())
            done = depth[k]
            names[k] = f"{done}:{digest.hexdigest()}"
    out["node"], out["parent"] = names, np.where(depth > 0, names[parent], None)
    return out[[c.split()[0] for c in NODE.split(", ")]]


def prefix_trie(chains: DataFrame) -> DataFrame:
    """All nodes of the trie of ``chains`` (``conv_id``, unique, and ``turns`` as ``turn_chains`` gives them).

    A node is a distinct sequence of first turns, and its members are the conversations that start with it.
    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the node one turn up. ``n_convs``,
    ``n_children`` and ``n_leaves`` count members, child nodes and childless nodes in the subtree. ``saved_tokens``
    are the characters saved by keeping each turn of the subtree once, and ``ends_sha256`` names the conversations
    that end here. Without conversations there is no node. A chain must fit a task: 36 bytes a turn.
    """
    rebuilt = written(chains.select("conv_id", F.array_join("turns.digest", "").alias("text"), F.col("turns.chars").alias("chars")), "chains")
    groups = rebuilt.groupBy(F.col("text").alias("chain")).agg(
        F.count("*").alias("members"), F.min("conv_id").alias("first_id"), F.first("chars").alias("chars")
    )
    ends = _id_digests(rebuilt.select(F.md5("text").alias("chain"), "conv_id"))
    turns = rebuilt.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    sorted_chains = groups.repartitionByRange(max(1, -(-turns // BLOCK_TURNS)), "chain").withColumn("block", F.spark_partition_id())
    blocks = written(sorted_chains, "sorted-chains")
    # One row a block: the chains on either side of it.
    order = Window.orderBy("block")
    beside = blocks.groupBy("block").agg(F.min("chain").alias("low"), F.max("chain").alias("high")).select(
        "block", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after")
    )
    full = blocks.join(ends.withColumnRenamed("chain", "_digest"), F.md5("chain") == F.col("_digest")).drop("_digest")
    nodes = written(full.join(beside, "block").groupBy("block").applyInPandas(block_nodes, NODE), "nodes")

    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    edges = written(
        nodes.where("node is not null").groupBy("node", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), *totals, F.max("ends_sha256").alias("ends_sha256")),
        "edge-nodes",
    )
    inner = nodes.where("node is null")
    parents = small_if_so(edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    beyond = inner.where("parent is not null").unionByName(edges, allowMissingColumns=True)
    found = beyond.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("_above"))
    return inner.where("parent is null").select(columns).unionByName(found.select(columns)).fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations, each opened by the first turns of the one that leads its hundred."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
    return prefix_trie(with_shared_openings(turn_chains(turns)))
