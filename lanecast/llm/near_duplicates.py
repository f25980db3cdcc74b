"""Near-duplicate documents by an LSH forest: groups of texts whose shingle sets overlap by a share or more.

Texts with equal shingle sets are one class from the start, so copies cost nothing
more. Each class has a MinHash signature, and the forest holds several orders of
all classes, each sorted by another stretch of the signature. Classes that share
the first ``DEPTH`` values of a stretch form a region. In a sparse region every
class meets all others; in a crowded one it first meets those with the most equal
values. Candidates are confirmed on their full sets, and links are followed to
whole groups. Where a crowded region is then still in several groups, all classes
of different groups are compared on their full sets, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.components import components
from lanecast.llm.tables import documents, small_if_so, written

#: Values of a signature, orders of the forest, and values that a region shares.
VALUES, TREES, DEPTH = 128, 20, 3
#: A region with more than so many others for each class is crowded.
NEAR = 8
#: In a crowded region, rows before a class that are looked at, and the most alike that it meets at first.
LOOK_BACK, MEETS = 4096, 3
#: Hashes of the sets in one block of a crowded region, about.
BLOCK = 2**18
#: Candidates have at least this share less of equal values than the similarity asked for.
SLACK = 0.16
_FACTORS = np.random.default_rng(7).integers(1, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(8).integers(0, 2**32, VALUES, dtype=np.uint32)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, or of the whole if it has fewer.

    Words are what stands between ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known = {w: xxhash.xxh3_64_intdigest(w) for w in set(words)}
    h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = min(size, len(words))
    mixed = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        mixed = (mixed ^ h[k : len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``VALUES`` permutations."""
    low = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)
    out = np.full(VALUES, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 4096):
        np.minimum(out, (low[i : i + 4096, None] * _FACTORS + _SHIFTS).min(axis=0), out=out)
    return out


def stretch(tree: int) -> np.ndarray:
    """The places of the signature by which an order is sorted."""
    return (np.arange(16) + tree * DEPTH * 2) % VALUES


def sketches(texts: DataFrame, text: str, *keep: str, words: int) -> DataFrame:
    """For each row its columns ``keep`` as ``row``, its set's size and address, its signature and its regions."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for t in batch["text"]:
                h = shingles(t, words)
                s = signature(h)
                regions = [xxhash.xxh3_64_intdigest(s[stretch(k)[:DEPTH]].tobytes(), k) >> 1 for k in range(TREES)]
                out.append((len(h), xxhash.xxh3_128_hexdigest(h.tobytes()), s.astype(">u4").tobytes(), regions))
            frame = pd.DataFrame(out, columns=["size", "set", "signature", "regions"], index=batch.index)
            yield pd.concat([batch[["row"]], frame], axis=1)

    rows = texts.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInPandas(sketch, f"row {kind}, size long, set string, signature binary, regions array<long>")


def candidates(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a`` and ``b`` of sets that may be similar, from members of regions in the order of their stretch."""

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"region": [], "set": [], "signature": []})], ignore_index=True)
        if len(rows) < 2:
            return
        region, name = rows["region"].to_numpy(), rows["set"].to_numpy()
        values = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(len(rows), VALUES)
        least = (similarity - SLACK) * VALUES
        starts = np.flatnonzero(np.r_[True, region[1:] != region[:-1]])
        sizes = np.diff(np.r_[starts, len(rows)])
        sparse = np.repeat(sizes <= NEAR + 1, sizes)
        for lag in range(1, min(NEAR, len(rows) - 1) + 1):
            i = np.flatnonzero((region[lag:] == region[:-lag]) & sparse[lag:])
            alike = np.concatenate([(values[j] == values[j + lag]).sum(axis=1) for j in np.array_split(i, len(i) // 4096 + 1)])
            i = i[alike >= least]
            yield pd.DataFrame({"a": name[i], "b": name[i + lag]})
        for first, end in zip(starts[sizes > NEAR + 1], (starts + sizes)[sizes > NEAR + 1]):
            for i in range(first, end, 256):
                j, low = min(i + 256, end), max(first, i - LOOK_BACK)
                alike = np.zeros((j - i, j - low), np.int16)
                for k in range(VALUES):
                    alike += values[i:j, k, None] == values[None, low:j, k]
                alike[np.arange(j - low) + low >= np.arange(i, j)[:, None]] = -1  # only rows before it
                best = np.argpartition(-alike, min(MEETS, j - low - 1), axis=1)[:, :MEETS]
                x, y = np.nonzero(np.take_along_axis(alike, best, axis=1) >= least)
                yield pd.DataFrame({"a": name[i + x], "b": name[low + best[x, y]]})

    pairs = members.mapInPandas(meet, "a string, b string")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def blocks(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Crowded regions in more than one group, as blocks ``region``, ``p`` and ``q`` of bounded size.

    A row that ``asks`` is outside the largest group of its region. It is in one
    block with every other member, so any two members of different groups meet.
    """
    label = F.coalesce("component", "set").alias("component")
    crowded = written(members.where("crowded").join(linked, "set", "left").select("region", "set", "size", label), "crowded")
    parts = crowded.groupBy("region", "component").agg(F.sum("size").alias("n"))
    regions = parts.groupBy("region").agg(F.max_by("component", "n").alias("main"), F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("others"))
    split = crowded.join(small_if_so(written(regions.where("others > 0"), "split")), "region")

    asks, drawn = F.col("component") != F.col("main"), F.xxhash64("set")
    across, down = (F.ceil(F.col(c) / BLOCK) for c in ("n", "others"))
    p, q = F.pmod(drawn, down), F.pmod(drawn, across)
    met = F.transform(F.sequence(F.lit(0), down - 1), lambda i: F.struct(i.cast("long").alias("p"), q.alias("q")))
    asked = F.transform(F.sequence(F.lit(0), across - 1), lambda i: F.struct(p.alias("p"), i.cast("long").alias("q")))
    dealt = split.select("region", "set", "component", asks.alias("asks"), p.alias("own"), F.explode(F.when(asks, F.array_union(met, asked)).otherwise(met)).alias("at"))
    return dealt.select("region", "at.p", "at.q", "set", "component", (F.col("asks") & (F.col("own") == F.col("at.p"))).alias("asks"))


def links_between(rows: DataFrame, similarity: float) -> DataFrame:
    """Links ``a`` and ``b`` of groups with similar sets in one block. ``rows``: blocks with the ``hashes`` of each set."""

    def meet(block: pa.Table) -> pa.Table:
        hashes = block["hashes"].combine_chunks()
        sizes = hashes.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        values = np.unique(hashes.flatten().to_numpy(), return_inverse=True)[1]
        names, group = np.unique(block["component"].to_numpy().astype(str), return_inverse=True)
        held, found = np.zeros(len(values), np.int32), []
        for i in np.flatnonzero(block["asks"].to_numpy()):
            own = values[starts[i] : starts[i] + sizes[i]]
            held[own] = 1
            common = np.add.reduceat(held[values], starts)
            held[own] = 0
            alike = common >= similarity * (sizes + sizes[i] - common) - 1e-9
            for other in np.unique(group[alike & (group != group[i])]):
                found.append((names[group[i]], names[other]))
                group[group == other] = group[i]
        return pa.table({"a": pa.array([str(a) for a, _ in found], pa.string()), "b": pa.array([str(b) for _, b in found], pa.string())})

    return rows.groupBy("region", "p", "q").applyInArrow(meet, "a string, b string")


def groups(texts: DataFrame, text: str, key: str, *, words: int, similarity: float = 0.8) -> DataFrame:
    """For each row its ``key``, ``n_shingles`` and ``component_id``: the smallest key in its group of near duplicates.

    Texts without words are linked with nothing. A row without key is in the
    group of its text, but never names it.
    """
    every = written(sketches(texts, text, key, words=words), "sketches").withColumn("key", F.col(f"row.{key}"))
    classes = every.where("size > 0").groupBy("set").agg(
        F.first("size").alias("size"), F.first("signature").alias("signature"), F.first("regions").alias("regions"), F.min("key").alias("key")
    )
    placed = classes.select("set", "size", F.posexplode("regions").alias("tree", "region"))
    shared = placed.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("region", (F.col("n") > NEAR + 1).alias("crowded"))
    members = written(placed.join(shared, "region"), "regions")
    contenders = written(members.groupBy("set").agg(F.lit(1).alias("_")).join(classes, "set").select("set", "key", "signature"), "contenders")

    at = F.col("tree") * (DEPTH * 2 * 4) + 1
    order = F.substring(F.concat("signature", "signature"), at, F.lit(64))
    rows = members.join(contenders, "set").select("region", "crowded", order.alias("order"), "set", "signature")
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    within = [F.when(F.col("crowded"), F.col(c)) for c in ("order", "set")]  # only crowded regions are cut
    dealt = rows.repartitionByRange(tasks, "region", *within).sortWithinPartitions("region", "order", "set")
    pairs = written(candidates(dealt.select("region", "set", "signature"), similarity), "candidates")

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            names = [xxhash.xxh3_128_hexdigest(h.tobytes()) for h in sets]
            yield pd.DataFrame({"set": names, "hashes": [h.view(np.int64) for h in sets]})

    def hashed(sets: DataFrame) -> DataFrame:
        asked = sets.groupBy("set").agg(F.lit(1).alias("_")).join(contenders, "set").select("key")
        asked = small_if_so(written(asked, "asked"))
        chosen = texts.select(F.col(key).alias("of"), F.col(text).alias("text")).join(asked, F.col("of").eqNullSafe(F.col("key")), "left_semi")
        return written(chosen.select("text").mapInPandas(full, "set string, hashes array<long>").dropDuplicates(["set"]), "sets")

    sets = hashed(pairs.select(F.explode(F.array("a", "b")).alias("set")))
    a, b = (sets.select(F.col("set").alias(x), F.col("hashes").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    enough = common >= similarity * (F.size("of_a") + F.size("of_b") - common) - 1e-9
    links = pairs.join(a, "a").join(b, "b").where(enough).select("a", "b")
    linked = components(links).select(F.col("node").alias("set"), "component")

    apart = written(blocks(members, linked), "blocks")
    more = components(links_between(apart.join(hashed(apart), "set"), similarity)).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    grouped = classes.select("set", "key").join(linked, "set", "left").withColumn("component", F.coalesce("component", "set"))
    grouped = grouped.join(more, "component", "left").select("set", "key", F.coalesce("joined", "component").alias("component"))
    first = grouped.groupBy("component").agg(F.min("key").alias("component_id"))
    named = grouped.join(first, "component").select("set", "component_id")
    out = every.select("key", "size", "set").join(named, "set", "left")
    return out.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document by pairs of words, and whether it is the one to keep."""
    found = groups(documents(spark, folder, "doc_id", "text"), "text", "doc_id", words=2)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
