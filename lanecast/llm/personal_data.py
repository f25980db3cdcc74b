"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

All work is SQL expressions on each row: no shuffle, and no Python. Patterns use
possessive repeats and start only where a run of their characters starts, so
the time is linear in the text however long such runs are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.tables import documents

#: Code points before and after a span that are searched for context words.
CONTEXT = 48


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``digits``: how many a span must have; ``prior``: score without context."""

    name: str
    pattern: str
    words: tuple[str, ...]
    prior: float
    digits: tuple[int, int] | None = None
    checksum: str | None = None


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("mail", "contact", "write"),
        0.9,
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ("ip", "host", "server", "address"), 0.6, None, "octets"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", ("card", "visa", "credit", "pay"), 0.7, (13, 19), "luhn"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", ("call", "phone", "tel", "mobile"), 0.6, (9, 15)),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}+(?![A-Za-z0-9])", ("iban", "bank", "account"), 0.9, None, "mod97"),
)
#: The kinds whose spans are counted and digested one by one.
BASE = ("email", "ip", "card", "phone")


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        return total + F.when(i % 2 == 0, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international account number leaves 1 when its digits are divided by 97."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        c = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(c < 58, (rest * 10 + c - 48) % 97).otherwise((rest * 100 + c - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def confirmed(kind: Kind, match: Column) -> Column:
    """Whether a match has the digits and the checksum of its kind."""
    ok = F.lit(True)
    if kind.digits:
        ok = F.length(digits_of(match)).between(*kind.digits)
    if kind.checksum == "luhn":
        return F.when(ok, passes_luhn(digits_of(match))).otherwise(False)
    if kind.checksum == "mod97":
        return passes_mod97(match)
    if kind.checksum == "octets":
        parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return ok


def _located(kind: Kind, text: Column, matches: Column) -> Column:
    """Start, end and text of every match, from the lengths of the matches and of what stands between them."""
    between = F.transform(F.split(text, kind.pattern, -1), F.length)
    steps = F.arrays_zip(matches.alias("text"), F.slice(between, F.lit(1), F.size(matches)).alias("gap"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,text:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["text"])
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), x["text"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(steps, start, step, lambda s: s["spans"])).otherwise(none)


def find(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with one array column ``found_<kind>`` for each kind: kind, start, end, text and score.

    Offsets count code points, the end is exclusive. Spans of one kind do not
    overlap; spans of different kinds may. A null text has no spans. Columns of
    ``texts`` that have such a name are replaced.
    """
    at = F.coalesce(F.col(text), F.lit(""))
    matched = texts.withColumns({f"found_{k.name}": F.regexp_extract_all(at, F.lit(k.pattern), F.lit(0)) for k in KINDS})
    located = matched.withColumns({f"found_{k.name}": _located(k, at, F.col(f"found_{k.name}")) for k in KINDS})

    def scored(kind: Kind) -> Column:
        def score(s: Column) -> Column:
            first = F.greatest(F.lit(1), s["start"] + 1 - CONTEXT)
            near = F.lower(F.substring(at, first, s["end"] - first + 1 + CONTEXT))
            hit = F.greatest(*[near.contains(w) for w in kind.words])
            return F.when(hit, kind.prior + (1 - kind.prior) / 2).otherwise(F.lit(kind.prior))

        spans = F.filter(f"found_{kind.name}", lambda s: confirmed(kind, s["text"]))
        return F.transform(spans, lambda s: s.withField("score", score(s)))

    return located.withColumns({f"found_{k.name}": scored(k) for k in KINDS})


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the personal data in every document, with each span's place and score."""
    found = find(documents(spark, folder, "doc_id", "text")).drop("text")
    base = F.concat(*[F.col(f"found_{k}") for k in BASE])
    every = F.concat(*[F.col(f"found_{k.name}") for k in KINDS])
    return found.select(
        "doc_id",
        *[F.size(f"found_{k}").cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(as_text(base), 256).alias("base_sha256"),
        as_text(every).alias("spans"),
        F.transform(every, lambda s: s["score"]).alias("scores"),
    )
