"""The corpus pipeline: from the ``documents`` table to packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, secrets
are masked, and what is left is packed. Each stage works on all that the one
before it kept, through a table in the shared folder.

Ids may be missing or repeated and texts null, which count as empty. Further columns
stay as they are until the last stage. Empty tables give empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm import near_duplicates, packing, secret_scan, toxicity
from lanecast.llm.tables import small_if_so, written
from lanecast.llm.tokenize import vocabulary_file

#: Runs of so many words are compared for near duplicates.
SHINGLE_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below one half, by a model of the labels in ``folder``.

    Equal texts stay or go together.
    """
    model = toxicity.fit_on_labels(spark, docs, folder)
    return model.score(docs, "text", *docs.columns).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the smallest id, then the first row; rows without id come last.

    Rows are told apart by a number of their own, since ids can be missing or repeated.
    """
    numbered = written(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    rows = numbered.select("number", "row.doc_id", "row.text")
    found = written(near_duplicates.groups(rows, "text", "number", words=SHINGLE_WORDS), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    kept = found.join(rows.select("number", "doc_id"), "number").groupBy("component_id").agg(F.min(order)["number"].alias("number"))
    repeated = written(found.select("number").join(kept, "number", "left_anti"), "repeated")
    return numbered.join(small_if_so(repeated), "number", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, every secret in them replaced by its kind. A null text stays null."""
    ledger = secret_scan.Ledger.new(spark)
    ledger.scan_unseen(docs, "text")
    found = ledger.findings(docs, "text", *docs.columns)
    columns = {c: F.col("version")[c] for c in docs.columns}
    columns["text"] = secret_scan.masked(columns["text"], F.col("findings"))
    if "n_chars" in docs.columns:
        length = F.length(columns["text"]).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.size("findings") > 0, length).otherwise(columns["n_chars"])
    return found.select(*[value.alias(c) for c, value in columns.items()])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of all documents and their places in training sequences.

    A document without text is its end mark alone. Repeated rows are packed as often as they occur.
    """
    placed = packing.packed_documents(docs, "text", "doc_id", vocabulary=vocabulary_file())
    return placed.select("row.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
