"""Incremental scan for secrets in every version of every file, by content.

Each version's text is addressed by its SHA-256. A ledger table holds what was
found for each pair of blob and rule version, so a text is scanned once however
many paths and versions hold it, and again only when the rules change. Findings
are then joined back to all paths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.tables import documents, small_if_so
from lanecast.session import fresh_path


@dataclass(frozen=True)
class Rule:
    """One kind of secret. ``least``: length that ``group`` of a match must have, else the match is dropped."""

    kind: str
    pattern: str
    least: int
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0),
)
#: The kinds whose spans are counted and digested one by one.
BASE = ("assign", "access", "hex")
FINDINGS = "array<struct<kind:string,start:int,end:int>>"


def version_of(rules: tuple[Rule, ...]) -> str:
    """Changes with any rule."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def scan(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """Spans of all secrets in a text, by start, then in the order of the rules. Offsets count code points."""
    spans = []
    for k, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, re.ASCII):
            if len(m[rule.group]) >= rule.least:
                spans.append((m.start(), k, m.end(), rule.kind))
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(spans)]


class Ledger:
    """Findings by blob and rule version, as a table that only grows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def new(cls, spark: SparkSession) -> Ledger:
        """An empty ledger in the shared folder."""
        ledger = cls(spark, fresh_path(spark, "secret-ledger"))
        spark.createDataFrame([], f"blob string, rules string, findings {FINDINGS}").write.parquet(ledger.path)
        return ledger

    def entries(self, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        return self.spark.read.parquet(self.path).where(F.col("rules") == version_of(rules)).drop("rules")

    def scan_unseen(self, versions: DataFrame, text: str, rules: tuple[Rule, ...] = RULES) -> None:
        """Scan the texts of ``versions`` that these rules have not seen, and enter what they hold.

        Copies are merged on the map side already, so one text that fills much of
        the table does not meet in one task.
        """
        texts = versions.select(blob_of(text).alias("blob"), F.coalesce(text, F.lit("")).alias("text"))
        blobs = texts.groupBy("blob").agg(F.first("text").alias("text"))
        unseen = blobs.join(self.entries(rules).select("blob"), "blob", "left_anti")

        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"blob": batch["blob"], "findings": [scan(t, rules) for t in batch["text"]]})

        scanned = unseen.mapInPandas(found, f"blob string, findings {FINDINGS}")
        scanned.select("blob", F.lit(version_of(rules)).alias("rules"), "findings").write.mode("append").parquet(self.path)

    def findings(self, versions: DataFrame, text: str, *keep: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """One row for each row of ``versions``: its columns ``keep`` as ``version``, and its findings."""
        rows = versions.select(F.struct(*keep).alias("version"), blob_of(text).alias("blob"))
        # Two runs at once may both have entered a blob.
        hits = self.entries(rules).where(F.size("findings") > 0).groupBy("blob").agg(F.first("findings").alias("findings"))
        found = rows.join(small_if_so(hits), "blob", "left")
        return found.select("version", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def blob_of(text: str) -> Column:
    """The address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, findings: Column) -> Column:
    """The text with every finding replaced by its kind in angle brackets, the last first so that offsets hold.

    Findings that overlap are replaced together, under the kind of the first.
    """

    def join(groups: Column, s: Column) -> Column:
        last = F.try_element_at(groups, F.lit(-1))
        longer = F.struct(last["kind"].alias("kind"), last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(groups) > 0) & (s["start"] < last["end"]), F.concat(F.slice(groups, 1, F.size(groups) - 1), F.array(longer))).otherwise(
            F.concat(groups, F.array(s))
        )

    def cut(rest: Column, s: Column) -> Column:
        after = F.substring(rest, s["end"] + 1, F.length(rest))
        return F.concat(F.substring(rest, F.lit(1), s["start"]), F.lit("<"), s["kind"], F.lit(">"), after)

    groups = F.aggregate(findings, F.array().cast(FINDINGS), join)
    return F.when(F.size(findings) > 0, F.aggregate(F.reverse(groups), text, cut)).otherwise(text)


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document, through a new ledger."""
    docs = documents(spark, folder, "doc_id", "text")
    ledger = Ledger.new(spark)
    ledger.scan_unseen(docs, "text")
    found = ledger.findings(docs, "text", "doc_id")
    of = lambda *kinds: F.filter("findings", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "version.doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(as_text(of(*BASE)), 256).alias("base_sha256"),
        as_text(F.col("findings")).alias("spans"),
    )
