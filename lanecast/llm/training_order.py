"""Token shards in training order, for readers that only read forward.

All texts are cut into sequences of ``ROW`` ids, each text ending with the end
token. A keyed Feistel permutation gives every sequence a slot in the global order:
no sort by random numbers, and the same key gives the same order again. Every shard
holds the next ``PER_SHARD`` slots, the last one what is left, and all sequences have
the same number of bytes. So ``place`` tells where any sequence starts, and a reader
resumes there.

Shards are written by Spark's text writer, which commits files whole and reaches
every store that Spark does. It ends each sequence with a line feed, which counts as
part of it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.llm import byte_bpe
from lanecast.llm.tables import documents, small_if_so, written
from lanecast.llm.tokenize import LONG, vocabulary_file
from lanecast.session import fresh_path

#: Ids of a sequence, sequences of a shard, and the key of the order.
ROW, PER_SHARD, KEY = 2048, 4096, 20_240_229
#: Sequences that are taken out of a shard at a time.
READ = 256


def id_type(vocabulary: str) -> np.dtype:
    """How ids are stored: 16 bits where all ids of the vocabulary fit, else 32. The greatest value is padding."""
    bpe = byte_bpe.load(vocabulary)
    return np.dtype("<u2" if bpe.greatest < 0xFFFF else "<u4")


def place(sequence: int, vocabulary: str, per_shard: int = PER_SHARD) -> tuple[int, int]:
    """The shard of a sequence of the global order, and the byte of the shard at which it starts."""
    return sequence // per_shard, sequence % per_shard * _stride(id_type(vocabulary))


def _stride(kind: np.dtype) -> int:
    return ROW * kind.itemsize + 1


def permuted(index: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """A permutation of 0 to ``size`` - 1, applied to ``index``.

    Four Feistel rounds permute the next power of four; what lands outside the
    range is permuted again until it lies inside (cycle-walking).
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(index, np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(rounds):
            mixed = (right + np.uint64((key * 4 + r) & (2**64 - 1))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def sequences(texts: DataFrame, text: str, vocabulary: str) -> DataFrame:
    """All texts as sequences of ``ROW`` ids: the task that made it, its number there, and its compressed ids.

    A null text counts as empty. The last sequence of a task is padded.
    """
    kind = id_type(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, packer, task = byte_bpe.load(vocabulary), zstandard.ZstdCompressor(), TaskContext.get().partitionId()
        end, n, held = max(bpe.special.values()), 0, np.empty(0, kind)

        def frame(ids: np.ndarray) -> pd.DataFrame:
            rows = [packer.compress(row.tobytes()) for row in ids.reshape(-1, ROW)]
            return pd.DataFrame({"task": task, "n": np.arange(n, n + len(rows)), "ids": rows})

        for b in batches:
            held = np.concatenate([held, *(np.append(bpe.encode_in_halves(t, LONG), end).astype(kind) for t in b["text"])])
            whole = len(held) // ROW * ROW
            yield frame(held[:whole])
            n, held = n + whole // ROW, held[whole:].copy()
        if len(held):
            yield frame(np.pad(held, (0, ROW - len(held)), constant_values=np.iinfo(kind).max))

    return texts.select(F.coalesce(text, F.lit("")).alias("text")).mapInPandas(cut, "task int, n long, ids binary")


def write_shards(texts: DataFrame, text: str, path: str, vocabulary: str, key: int = KEY, per_shard: int = PER_SHARD) -> None:
    """Write all texts as shards under ``path``. An empty table gives no shard.

    The order depends on the key and on how Spark splits the input, which is the same for the same files and settings.
    """
    cut = written(sequences(texts, text, vocabulary), "sequences")
    size = cut.count()

    @F.pandas_udf("long")
    def slot(i: pd.Series) -> pd.Series:
        return pd.Series(permuted(i.to_numpy(), size, key))

    # One row a task, so a single window over all of them is small.
    before = F.sum("made").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = cut.groupBy("task").agg(F.count("n").alias("made")).select("task", F.coalesce(before, F.lit(0)).alias("first"))
    placed = cut.join(small_if_so(written(tasks, "tasks")), "task").select(slot(F.col("first") + F.col("n")).alias("slot"), "ids")

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        for b in batches:
            yield b.assign(ids=[unpack.decompress(ids) for ids in b["ids"]])

    dealt = placed.withColumn("shard", F.floor(F.col("slot") / per_shard)).repartition("shard")
    ordered = dealt.mapInPandas(unpacked, "slot long, ids binary, shard long").sortWithinPartitions("shard", "slot")
    ordered.select("shard", F.col("ids").cast("string").alias("value")).write.partitionBy("shard").option("compression", "none").text(path)


def read_shards(spark: SparkSession, path: str, vocabulary: str) -> DataFrame:
    """One row for each sequence: its ``shard``, ``row`` there, ids without padding and their checksum."""
    kind = id_type(vocabulary)
    stride = _stride(kind)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for shard, content in zip(b["shard"], b["content"]):
                if len(content) % stride:
                    raise ValueError(f"shard {shard} has {len(content)} bytes, which is no multiple of {stride}")
                rows = np.frombuffer(content, np.uint8).reshape(-1, stride)
                for first in range(0, len(rows), READ):
                    ids = rows[first : first + READ, :-1].copy().view(kind)
                    kept = [row[row != np.iinfo(kind).max] for row in ids]
                    yield pd.DataFrame(
                        {
                            "shard": shard,
                            "row": np.arange(first, first + len(ids)),
                            "n_tokens": [len(x) for x in kept],
                            "ids_crc32": [zlib.crc32(x.tobytes()) for x in kept],
                            "ids": [x.astype("int32") for x in kept],
                        }
                    )

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    shard = F.regexp_extract("path", r"shard=(\d+)", 1).cast("long").alias("shard")
    return files.select(shard, "content").mapInPandas(split, "shard long, row long, n_tokens long, ids_crc32 long, ids array<int>")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token shards in training order, read back: every sequence's place, length and checksum."""
    path = fresh_path(spark, "shards")
    write_shards(documents(spark, folder, "text"), "text", path, vocabulary_file())
    return read_shards(spark, path, vocabulary_file()).drop("ids")
