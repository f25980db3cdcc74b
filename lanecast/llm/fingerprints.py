"""Document fingerprints that scale with the text, for comparing documents of very unequal length.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range.
Fingerprints can be merged by taking their union, and the share of one that is
found in another estimates containment whatever the lengths. Texts too short to
have ``LEAST`` hashes below the fraction keep their ``LEAST`` smallest ones, so
that short texts are compared exactly. All work is SQL expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.llm.tables import documents

WORDS = 5
#: One in so many shingle hashes is kept.
ONE_IN = 8
LEAST = 64
RANGE = 2**62
#: Neighbours are found in bands of about so many rows, at most so many bands.
BAND_ROWS = 64
MOST_BANDS = 50_000


def shingle_hashes(words: Column) -> Column:
    """Distinct hashes, sorted, of all runs of ``WORDS`` hashed words; fewer words are one shingle."""
    several = F.transform(
        F.sequence(F.lit(0), F.size(words) - WORDS),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)]).bitwiseAND(F.lit(RANGE - 1)),
    )
    one = F.array(F.xxhash64(words).bitwiseAND(F.lit(RANGE - 1)))
    none = F.array().cast("array<bigint>")
    return F.sort_array(
        F.array_distinct(F.when(F.size(words) >= WORDS, several).when(F.size(words) > 0, one).otherwise(none))
    )


def hashed_words(text: Column) -> Column:
    """A hash for each word of the text: lower case, split at white space."""
    parts = F.split(F.lower(text), r"\s+")
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def sketch(hashes: Column) -> Column:
    """``hashes``: those kept of a sorted array; ``limit``: all hashes up to it are among them."""
    below = F.size(F.filter(hashes, lambda h: h < RANGE // ONE_IN))
    n = F.greatest(below, F.lit(LEAST))
    kept = F.slice(hashes, F.lit(1), n)
    limit = (
        F.when(F.size(hashes) <= n, F.lit(RANGE))
        .when(below >= LEAST, F.lit(RANGE // ONE_IN))
        .otherwise(F.get(hashes, F.lit(LEAST - 1)))
    )
    return F.struct(kept.alias("hashes"), limit.alias("limit"))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together: all hashes up to the lower limit."""
    limit = F.least(a["limit"], b["limit"])
    both = F.sort_array(F.array_union(a["hashes"], b["hashes"]))
    return F.struct(F.filter(both, lambda h: h <= limit).alias("hashes"), limit.alias("limit"))


def _shared(a: Column, b: Column) -> tuple[Column, Column, Column]:
    limit = F.least(a["limit"], b["limit"])
    size = lambda s: F.size(F.filter(s["hashes"], lambda h: h <= limit))
    both = F.size(F.filter(F.array_intersect(a["hashes"], b["hashes"]), lambda h: h <= limit))
    return both, size(a), size(b)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 for two empty ones."""
    both, n_a, n_b = _shared(a, b)
    union = n_a + n_b - both
    return F.when(union == 0, F.lit(1.0)).otherwise(both / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    both, n_a, _ = _shared(a, b)
    return F.when(n_a == 0, F.lit(1.0)).otherwise(both / n_a)


def fingerprint_text(s: Column) -> Column:
    return F.array_join(F.transform(s["hashes"], F.hex), " ")


def with_next(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """``rows`` with ``next_<column>`` of the row that has the next higher ``key``; the first follows the last.

    Rows are dealt to bands of neighbouring keys, and the first row of each band
    also visits the band before it, so no task sees more than a few bands. Rows
    with equal keys follow each other in the order of ``columns``. A row without
    key has no next row, and null there.
    """
    n, low = rows.agg(F.count(key), F.min(key)).first()
    bands = max(1, min(MOST_BANDS, n // BAND_ROWS))
    cuts = rows.agg(F.percentile_approx(key, [i / bands for i in range(1, bands)] or [0.5], 4 * bands + 100)).first()[0] or []
    cuts = sorted({float(c) for c in cuts if c > low}) if n else []
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    numbered = Bucketizer(splits=splits, inputCol="_at", outputCol="_band", handleInvalid="keep").transform(
        rows.withColumn("_at", F.col(key).cast("double"))
    )
    firsts = numbered.where(F.col(key).isNotNull()).groupBy("_band").agg(F.min(key).alias("_first"))
    before = F.coalesce(F.lag("_band").over(Window.orderBy("_band")), F.max("_band").over(Window.partitionBy()))
    visits = firsts.select("_first", before.alias("_visited"))  # at most MOST_BANDS rows
    own = F.struct(F.col("_band").alias("band"), F.lit(False).alias("visitor"))
    visitor = F.struct(F.col("_visited").alias("band"), F.lit(True).alias("visitor"))
    dealt = (
        numbered.join(F.broadcast(visits), F.col(key) == F.col("_first"), "left")
        .withColumn("_", F.explode(F.when(F.col("_visited").isNull(), F.array(own)).otherwise(F.array(own, visitor))))
        .drop("_at", "_band", "_first", "_visited")
    )
    # Rows without key are spread over bands of their own.
    band = F.when(F.col(key).isNull(), -1 - F.pmod(F.xxhash64(*columns), F.lit(bands))).otherwise(F.col("_.band"))
    order = Window.partitionBy("_band").orderBy(F.col("_.visitor"), key, *columns)
    return (
        dealt.withColumn("_band", band)
        .withColumns({f"next_{c}": F.when(F.col(key).isNotNull(), F.lead(c).over(order)) for c in columns})
        .where(~F.col("_.visitor"))
        .drop("_band", "_")
    )


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half comes from the next document.

    A null text counts as empty.
    """
    texts = documents(spark, folder, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    half = F.floor(F.length("text") / 2).cast("int")
    beside = with_next(texts, "doc_id", "text").withColumn("next_text", F.coalesce("next_text", F.lit("")))
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    words = beside.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        hashed_words(F.col("text")).alias("own"),
        hashed_words(edited).alias("edited"),
        hashed_words(F.col("next_text")).alias("next"),
    )
    texts_of = ("own", "edited", "next")
    hashes = words.withColumns({c: shingle_hashes(F.col(c)) for c in texts_of})
    sketches = hashes.withColumns({c: sketch(F.col(c)) for c in texts_of})
    return sketches.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
