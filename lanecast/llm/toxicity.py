"""Toxicity by compression distance: how much shorter does a text get when toxic text is known as well?

Two zstandard dictionaries are trained: one on passages of ordinary text, one on the
phrases of toxic text that hold a word which marks it, since most of a toxic document
reads like any other. Every window of a document is compressed with the
ordinary dictionary alone and with both. The ordinary part lies nearest to the
window in either case, so plain text compresses alike and only toxic phrases make a
difference. How far, how often and how densely windows differ is turned into a
probability by a logistic curve, calibrated on documents that trained no dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.tables import documents, written

#: Labelled documents that the classifier learns from, at most: the sample's bound.
SAMPLE = 20_000
#: Passages that a dictionary is trained on, at most; code points of an ordinary one and words of a toxic one.
PASSAGES, PASSAGE, PHRASE = 60_000, 400, 4
#: Bytes of the two dictionaries.
ORDINARY_BYTES, TOXIC_BYTES = 512_000, 32_768
#: Words of one window, and the compression level.
WINDOW, LEVEL = 16, 7
#: A word marks toxic text when its share of toxic documents is so many times that of ordinary ones.
TELLING = 6
#: Documents that hold it, times the logarithm of that ratio, must reach this, so that chance words do not count.
SURPRISE = 20


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").split()


def dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary of ``size`` bytes; of few samples, the samples themselves."""
    whole = b"".join(samples)
    if len(whole) < 10 * size or len(samples) < 100:
        return whole
    return zstandard.train_dictionary(size, samples, k=32, d=6).as_bytes()


@dataclass
class Distance:
    """Compression lengths of windows with and without the toxic dictionary."""

    ordinary: bytes
    toxic: bytes

    def __post_init__(self):
        self._plain, self._both = self._compressor(self.ordinary), self._compressor(self.toxic + self.ordinary)

    def __reduce__(self):
        return Distance, (self.ordinary, self.toxic)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            LEVEL,
            source_size=64,
            dict_size=len(content),
            min_match=3,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=0,
            write_dict_id=0,
        )
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if content else None
        return zstandard.ZstdCompressor(dict_data=known, compression_params=parameters)

    def features(self, text: str) -> list[float]:
        """Bytes saved by the toxic dictionary: most, mean of the three highest, windows over 2 and 4, share, mean."""
        words = words_of(text)
        windows = [b" " + b" ".join(words[i : i + WINDOW]) + b" " for i in range(0, len(words), WINDOW)] or [b""]
        saved = np.array([len(self._plain.compress(w)) - len(self._both.compress(w)) for w in windows])
        top = np.sort(saved)[::-1]
        over = (saved >= 2).sum()
        return [
            float(x)
            for x in (top[0], top[:3].mean(), np.log1p(over), np.log1p((saved >= 4).sum()), over / len(saved), saved.mean(), np.log1p(len(saved)))
        ]


@dataclass
class ToxicityModel:
    """A fitted classifier. ``curve`` is None when the labels held one class only, whose share is ``constant``."""

    distance: Distance
    curve: object
    constant: float

    def score(self, texts: DataFrame, text: str, *keep: str) -> DataFrame:
        """For each row its columns ``keep`` as ``row`` and ``score``, from 0 to 1. A null text counts as empty."""
        rows = texts.select(F.struct(*keep).alias("row"), compared(F.col(text), self.distance).alias("features"))
        if self.curve is None:
            return rows.select("row", F.lit(self.constant).alias("score"))
        weights = [float(w) for w in self.curve.coefficients]
        total = sum((F.get("features", F.lit(i)) * w for i, w in enumerate(weights)), F.lit(float(self.curve.intercept)))
        return rows.select("row", (1 / (1 + F.exp(-total))).alias("score"))


def compared(text: Column, distance: Distance) -> Column:
    """The compression features of every text. Only the text itself goes through Python."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([distance.features(t) for t in texts])

    # Measured once a row, whatever is computed from it.
    return features.asNondeterministic()(F.coalesce(text, F.lit("")))


def fit(texts: DataFrame, text: str, toxic: str, key: str) -> ToxicityModel:
    """Learn from the labelled rows of ``texts`` (``toxic`` is 0 or 1); their ``key`` only decides who trains what."""
    labelled = texts.where(F.col(toxic).isNotNull()).select(
        F.coalesce(text, F.lit("")).alias("text"), (F.col(toxic) == 1).alias("toxic"), F.pmod(F.xxhash64(key), F.lit(4)).alias("part")
    )
    sample = written(labelled, "toxicity-sample")
    n_toxic, n = (int(x or 0) for x in sample.agg(F.count_if("toxic"), F.count(F.lit(1))).first())
    if n_toxic in (0, n):
        return ToxicityModel(Distance(b"", b""), None, n_toxic / n if n else 0.0)
    trains = sample.where(F.col("part") > 0)
    size = trains.groupBy().agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("o")).first()

    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PASSAGE))
    passages = trains.where(~F.col("toxic")).select(F.explode(F.transform(starts, lambda i: F.substring("text", i, F.lit(PASSAGE)))).alias("p"))
    ordinary = [r.p.lower().encode("utf-8", "replace") for r in passages.orderBy(F.xxhash64("p"), "p").limit(PASSAGES).collect()]

    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")
    counts = trains.select("toxic", word).groupBy("word").agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("o"))
    ratio = (F.col("t") / max(size.t, 1)) / ((F.col("o") + 1) / max(size.o, 1))
    telling = counts.where((F.length("word").between(1, 64)) & (F.col("t") >= 3) & (ratio >= TELLING) & (F.col("t") * F.log(ratio) >= SURPRISE))
    marks = {r.word.encode("utf-8", "replace") for r in telling.select("word").collect()}

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for words in map(words_of, b["text"]):
                cut = [words[i : i + PHRASE] for i in range(0, len(words), PHRASE)]
                yield pd.DataFrame({"p": [b" " + b" ".join(c) + b" " for c in cut if not marks.isdisjoint(c)]}, dtype=object)

    marked = trains.where("toxic").select("text").mapInPandas(phrases, "p binary")
    toxic_text = [bytes(r.p) for r in marked.orderBy(F.xxhash64("p"), "p").limit(PASSAGES).collect()]
    np.random.default_rng(0).shuffle(toxic_text)  # equal phrases came together

    distance = Distance(dictionary(ordinary, ORDINARY_BYTES), dictionary(toxic_text, TOXIC_BYTES))
    held = sample.where("part = 0") if size.t < n_toxic and size.o < n - n_toxic else sample
    rows = held.select(compared(F.col("text"), distance).alias("features"), F.col("toxic").cast("double").alias("label"))
    points = rows.select(array_to_vector("features").alias("features"), "label")
    curve = LogisticRegression(regParam=1e-4, maxIter=100).fit(written(points, "toxicity-points"))
    return ToxicityModel(distance, curve, n_toxic / n)


def training_share(key: str) -> Column:
    """True for rows that a model may learn from; the other fifth is held out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 != 0


def fit_on_labels(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """A model of the ``labels`` table in ``folder``, fitted on at most ``SAMPLE`` labelled rows of ``docs`` that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(training_share("doc_id") & F.col("toxic").isNotNull())
    chosen = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit(labelled, "text", "toxic", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document, and whether its label was held out. A row without doc_id was."""
    docs = documents(spark, folder, "doc_id", "text")
    scored = fit_on_labels(spark, docs, folder).score(docs, "text", "doc_id")
    held_out = ~F.coalesce(training_share("doc_id"), F.lit(False))
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
