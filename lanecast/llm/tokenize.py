"""Exact byte-level BPE of whole documents, long ones in halves on many tasks.

A text longer than ``LONG`` code points is halved until its pieces are short
enough, the pieces are encoded as rows of their own, and the halves' ids are
joined as a tree. Where a cut fell inside a word, growing windows around it are
encoded again until both sides agree (see ``byte_bpe``).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm import byte_bpe
from lanecast.llm.tables import documents

LONG = 32_768
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def vocabulary_file(path: str | None = None) -> str:
    """The vocabulary to use: ``path``, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digests(bpe: byte_bpe.ByteBpe, ids: np.ndarray) -> tuple[int, str, str]:
    """Number and digest of the ids, and the digest of the text that they decode to."""
    decoded = bpe.decode(ids).encode()
    return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()


def round_trips(texts: DataFrame, text: str, *keep: str, vocabulary: str, longest: int = LONG) -> DataFrame:
    """For each row its columns ``keep`` as ``row``, its token count, and digests of its ids and of the decoded text.

    A null text counts as empty. Equal long texts are encoded once.
    """
    at = F.coalesce(text, F.lit(""))
    rows = texts.select(F.struct(*keep).alias("row"), at.alias("text"))

    def short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe.load(vocabulary)
        for batch in batches:
            out = pd.DataFrame([digests(bpe, bpe.encode(t)) for t in batch["text"]], columns=["n", "ids", "decoded"])
            yield pd.concat([batch[["row"]], out.set_index(batch.index)], axis=1)

    def halved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        special = byte_bpe.load(vocabulary).special
        for batch in batches:
            for blob, t in zip(batch["blob"], batch["text"]):
                parts = byte_bpe.pieces(t, longest, special)
                yield pd.DataFrame([(blob, i, glued, part) for i, (part, glued) in enumerate(parts)], columns=["blob", "part", "glued", "text"])

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe.load(vocabulary)
        for batch in batches:
            yield batch[["blob", "part", "glued"]].assign(ids=[bpe.encode(t).astype("<u4").tobytes() for t in batch["text"]])

    def joined(parts: pd.DataFrame) -> pd.DataFrame:
        bpe = byte_bpe.load(vocabulary)
        parts = parts.sort_values("part")
        ids = bpe.join_all([(np.frombuffer(i, "<u4"), g) for i, g in zip(parts["ids"], parts["glued"])])
        return pd.DataFrame([(parts["blob"].iloc[0], *digests(bpe, ids))], columns=["blob", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = rows.schema["row"].dataType.simpleString()
    is_long = F.length("text") > longest
    near = rows.where(~is_long).mapInPandas(short, f"row {kind}, {DIGESTS}".replace("n_tokens", "n").replace("ids_sha256", "ids").replace("decoded_sha256", "decoded"))
    long = rows.where(is_long).withColumn("blob", F.sha2("text", 256))
    parts = long.groupBy("blob").agg(F.first("text").alias("text")).mapInPandas(halved, "blob string, part int, glued boolean, text string")
    whole = (
        parts.repartition("blob", "part")
        .mapInPandas(encoded, "blob string, part int, glued boolean, ids binary")
        .groupBy("blob")
        .applyInPandas(joined, f"blob string, {DIGESTS}")
    )
    far = long.select("row", "blob").join(whole, "blob").drop("blob")
    return near.toDF(*far.columns).unionByName(far)


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    docs = documents(spark, folder, "doc_id", "text")
    out = round_trips(docs, "text", "doc_id", vocabulary=vocabulary_file())
    return out.select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
