"""Best-fit packing of documents into training sequences, in a tree of rounds.

Each task packs its items into as few sequences as it can, by best fit with the
longest first. A sequence that is nearly full, or too full for the shortest one that
is left, is final. The others go on as items of the next round, which has as many
tasks as they need, until one task has packed the last of them or no two fit together.
So no task sees more than its share, and the space lost at the edges of tasks is won
back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm import byte_bpe
from lanecast.llm.tables import documents, written
from lanecast.llm.tokenize import LONG, vocabulary_file

LENGTH = 2048
#: Items that one task packs.
TASK_ITEMS = 40_000
#: Tokens that a sequence may leave free and still count as full.
NEARLY = 2
PIECES = "piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, and the fill of every bin. Items come longest first.

    Bins are kept by their free space, and one bit for each free space tells
    which occur, so the tightest bin that fits is found at once.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_spaces, fills = 0, []
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        fitting = free_spaces >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            b = open_bins[free].pop()
            if not open_bins[free]:
                free_spaces ^= 1 << free
        else:
            free, b = capacity, len(fills)
            fills.append(0)
        bins[i], offsets[i] = b, fills[b]
        fills[b] += n
        if left := free - n:
            open_bins[left].append(b)
            free_spaces |= 1 << left
    return bins, offsets, np.array(fills, np.int64)


def pack(items: DataFrame, capacity: int = LENGTH, task_items: int = TASK_ITEMS) -> DataFrame:
    """``items`` (a unique long ``item``, its ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    The offsets of a sequence have no gaps. An empty table gives an empty one.
    """
    left, level, rounds = items.count(), 0, []
    rest = items.select("item", "length")
    while True:
        tasks = max(1, -(-left // task_items))

        def fit(batches: Iterator[pd.DataFrame], level: int = level) -> Iterator[pd.DataFrame]:
            own = pd.concat(list(batches) or [pd.DataFrame({"item": [], "length": []})]).astype("int64")
            own = own.sort_values(["length", "item"], ascending=[False, True])
            bins, offsets, fills = best_fit(own["length"].to_numpy(), capacity)
            ids = (np.int64(level) << 56) | (np.int64(TaskContext.get().partitionId()) << 32) | bins
            yield pd.DataFrame({"item": own["item"], "bin": ids, "offset": offsets, "fill": fills[bins]})

        placed = written(rest.repartition(tasks).mapInPandas(fit, "item long, bin long, offset long, fill long"), "packed")
        rounds.append(placed)
        # At most one count for each length.
        bins = {r.fill: r["count"] for r in placed.where("offset = 0").groupBy("fill").count().collect()}
        room = min(capacity - min(bins, default=capacity), capacity - NEARLY - 1)
        merged, left = left - sum(bins.values()), sum(n for fill, n in bins.items() if fill <= room)
        if tasks == 1 or not merged or left < 2:
            break
        rest = placed.where((F.col("offset") == 0) & (F.col("fill") <= room)).select(F.col("bin").alias("item"), F.col("fill").alias("length"))
        level += 1
    out = rounds[0].select("item", "bin", "offset")
    for placed in rounds[1:]:
        outer = placed.select(F.col("item").alias("bin"), F.col("bin").alias("outer"), F.col("offset").alias("at"))
        out = out.join(outer, "bin", "left").select(
            "item", F.coalesce("outer", "bin").alias("bin"), (F.col("offset") + F.coalesce("at", F.lit(0))).alias("offset")
        )
    return out.select("item", F.col("bin").alias("sequence_id"), "offset")


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Pieces of a document's ids: number, start, length and checksum. What doesn't fill a sequence comes first."""
    first = len(ids) % capacity or capacity
    starts = [0, *range(first, len(ids), capacity)]
    ends = [*starts[1:], len(ids)]
    return [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(starts, ends))]


def token_pieces(texts: DataFrame, text: str, *keep: str, vocabulary: str, capacity: int = LENGTH) -> DataFrame:
    """The token pieces of every row, its columns ``keep`` as ``row``. A document ends with id 0; null counts as empty."""

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe.load(vocabulary)
        for batch in batches:
            rows, out = [], []
            for i, t in enumerate(batch["text"]):
                pieces = cut(np.append(bpe.encode_in_halves(t, LONG), 0).astype("<u4"), capacity)
                rows += [i] * len(pieces)
                out += pieces
            frame = pd.DataFrame(out, columns=["piece", "start", "length", "ids_crc32"])
            yield pd.concat([batch[["row"]].iloc[rows].reset_index(drop=True), frame], axis=1)

    rows = texts.select(F.struct(*keep).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInPandas(tokens, f"row {rows.schema['row'].dataType.simpleString()}, {PIECES}")


def packed_documents(texts: DataFrame, text: str, *keep: str, vocabulary: str, capacity: int = LENGTH) -> DataFrame:
    """Every piece of every row with its place in a sequence."""
    pieces = token_pieces(texts, text, *keep, vocabulary=vocabulary, capacity=capacity)
    pieces = written(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces, capacity), "item").drop("item")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most ``LENGTH`` tokens."""
    out = packed_documents(documents(spark, folder, "doc_id", "text"), "text", "doc_id", vocabulary=vocabulary_file())
    return out.select("row.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
