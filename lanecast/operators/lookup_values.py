"""Fitted values per key, kept as a table and joined to the rows that need them.

Keys such as equipment are free text, so their number can grow with the loads. The table is
broadcast only while its measured size allows it. Beyond that, every key is dealt over several
tasks, so that one key on a third of all rows doesn't end up in one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to so many bytes of keys and values are sent to every executor.
BROADCAST_BYTES = 8_000_000
#: Tasks that share the rows of one key where the table is larger.
SHARES = 16


@dataclass
class KeyedValues:
    """A double per key, and one for all other keys. ``table`` has ``key`` and ``value``."""

    table: DataFrame
    fallback: float | None
    small: bool

    @classmethod
    def of(cls, values: DataFrame, fallback: float | None) -> KeyedValues:
        """From columns of a written table with one row per ``key``, whose size is measured here."""
        table = values.select("key", F.col("value").cast("double"))
        size = table.agg(F.sum(F.coalesce(F.octet_length(F.col("key").cast("string")), F.lit(0)) + 32)).first()[0] or 0
        return cls(table, fallback, size <= BROADCAST_BYTES)

    def attach(self, df: DataFrame, key: Column, out: str) -> DataFrame:
        """``df`` with the value of each row's ``key`` as the column ``out``. A null key is a key like others."""
        of, value, share = f"_{out}_key", f"_{out}_value", f"_{out}_share"
        table = self.table.toDF(of, value)
        if self.small:
            joined = df.join(F.broadcast(table), key.eqNullSafe(F.col(of)), "left")
        else:
            shared = df.withColumn(share, F.pmod(F.xxhash64(*df.columns), F.lit(SHARES)))
            table = table.select("*", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<long>")).alias(f"{share}_of"))
            joined = shared.join(table, key.eqNullSafe(F.col(of)) & (F.col(share) == F.col(f"{share}_of")), "left")
        filled = F.coalesce(F.col(value), F.lit(self.fallback).cast("double"))
        return joined.withColumn(out, filled).drop(of, value, share, f"{share}_of")
