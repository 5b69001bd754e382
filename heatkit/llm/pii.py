"""Personal data in texts, found with SQL functions alone.

Regular expressions propose spans, checksums and value ranges confirm them, and words nearby move
their score. Offsets count code points: the pieces of a text between matches, and the matches,
have lengths that add up to each match's start.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT = 40
#: Spans at or above this score are masked.
LEAST_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, which matches stay, and how sure a match is without
    and with one of the words nearby."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    words: str
    alone: float
    near: float


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _between(value: Column, low: int, high: int) -> Column:
    return (F.length(value) >= low) & (F.length(value) <= high)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.reverse(digits)

    def worth(i: Column) -> Column:
        digit = F.substr(backwards, i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number without blanks has the remainder 1: the first four characters go
    to the end, and letters count from 10."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(moved, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


# A pattern may start only where a run of its first characters starts, or right after the last
# match; the leftmost matches are the same, and long runs without a match are read once.
OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        "mail|contact|write",
        0.9,
        1.0,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: F.regexp_like(match, F.lit(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
        r"\bip\b|host|server|address|login",
        0.6,
        0.9,
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda match: F.when(_between(_digits(match), 14, 19), luhn(_digits(match))).otherwise(False),
        "card|visa|credit|payment",
        0.8,
        1.0,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: _between(_digits(match), 10, 15),
        "phone|call|tel|mobile",
        0.7,
        0.95,
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda match: mod97(F.regexp_replace(match, " ", "")),
        "iban|account|bank|transfer",
        0.9,
        1.0,
    ),
    # Digits in groups can be any number; only words nearby make them a phone number.
    Kind(
        "local_phone",
        r"(?<![0-9A-Za-z+.,(/-])\(?0[0-9]{1,4}\)?(?:[ /-][0-9]{2,8}+){1,4}(?![0-9A-Za-z])",
        lambda match: _between(_digits(match), 9, 12),
        r"phone|\bcall|\btel\b|mobile",
        0.3,
        0.7,
    ),
)


def _located(text: Column, kind: Kind) -> Column:
    """An array of ``(start, rank, end, kind, score)`` of the valid matches of a non-null text."""
    rank = [k.name for k in KINDS].index(kind.name)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"), found.alias("match"))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def placed(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        # The last piece has no match after it.
        spans = F.when(pair["match"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    def scored(span: Column) -> Column:
        before = F.greatest(span["start"] - CONTEXT, F.lit(0))
        near = F.lower(F.substr(text, before + 1, span["end"] + CONTEXT - before))
        score = F.when(F.regexp_like(near, F.lit(kind.words)), kind.near).otherwise(kind.alone)
        return F.struct(span["start"], F.lit(rank).alias("rank"), span["end"], F.lit(kind.name).alias("kind"), score.alias("score"))

    # Every step copies the spans before it, so they are collected in short runs.
    def run(state: Column, part: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), none.alias("spans"))
        spans = F.aggregate(part, begin, placed)
        return F.struct(spans["at"].alias("at"), F.concat(state["runs"], F.array(spans["spans"])).alias("runs"))

    def in_runs(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(RUN)), lambda first: F.slice(pairs, first, F.lit(RUN)))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,match:string>>>").alias("runs"))
    # An array of one, so that the matches are found once and not for every run.
    runs = F.flatten(F.transform(F.array(pairs), in_runs))
    spans = F.aggregate(runs, begin, run, lambda state: F.flatten(state["runs"]))
    valid = F.transform(F.filter(spans, lambda span: kind.valid(span["match"])), scored)
    return F.when(F.regexp_like(text, F.lit(kind.pattern)), valid).otherwise(F.array().cast(SPANS))


#: Matches whose places are summed up together.
RUN = 64
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``pii`` to ``docs``: the spans of all kinds by start, then in the order of ``KINDS``,
    each with its code-point range (end exclusive) and score. A null or empty text has none. A
    column of that name is replaced; all rows and other columns stay."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("pii", F.array_sort(F.flatten(F.array(*[_located(text, kind).cast(SPANS) for kind in KINDS]))))


def sure_of(spans: Column) -> Column:
    return F.filter(spans, lambda span: span["score"] >= LEAST_SCORE)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with spans of at least ``LEAST_SCORE`` replaced by their kind in angle brackets;
    overlapping spans become one, named for the first."""

    def step(state: Column, span: Column) -> Column:
        name = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        new = F.concat(state["out"], F.substr(text, state["at"] + 1, span["start"] - state["at"]), name)
        apart = span["start"] >= state["at"]
        return F.struct(F.when(apart, new).otherwise(state["out"]).alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    sure = sure_of(spans)
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    replaced = F.aggregate(sure, start, step, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))
    return F.when(F.size(sure) > 0, replaced).otherwise(text)


def of_kinds(spans: Column, *names: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*names))


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts and spans of personal data with their scores, and a hash of the spans of
    the four kinds that need no account number. Spans that would not be masked are left out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).drop("text").withColumn("pii", sure_of(F.col("pii")))
    base = ["email", "ip", "card", "phone"]
    counts = [F.size(of_kinds(F.col("pii"), name)).cast("long").alias(f"n_{name}") for name in base]
    plain = of_kinds(F.col("pii"), *base)
    scores = F.transform("pii", lambda span: span["score"]).alias("scores")
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"), scores)
