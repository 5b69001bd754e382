"""Quality rules: word and repetition limits per text, and lines that many documents share.

Boilerplate shows across documents, not within one. Every distinct normalised line of a document
counts once for its host; lines in too many of the host's documents are removed, and a document
that keeps too little of itself is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.session import materialize

#: A line is boilerplate when more than this many of a host's documents hold it ...
LEAST_DOCUMENTS = 20
#: ... and more than this share of them.
LEAST_SHARE = 0.02
#: A document is depleted when less than this share of its words is left.
KEPT_SHARE = 0.2
SYMBOLS = b"#*$%&|<>"
WINDOW = 5


def normalised_line(line: bytes) -> bytes:
    """Lower-case ASCII, digits as 0, and single blanks between words."""
    return re.sub(rb"[0-9]", b"0", b" ".join(line.lower().split()))


def line_key(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(normalised_line(line)) - (1 << 63)


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``. Words
    are runs without ASCII white space; a repeated word lies in a five-word window that the text
    holds at least twice."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    # Continuation bytes of UTF-8 are not characters.
    joined = b"".join(words)
    chars = len(joined) if joined.isascii() else len(joined.decode())
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        hit = bytearray(n)
        for i, window in enumerate(windows):
            first = seen.setdefault(window, i)
            if first != i:
                hit[first : first + WINDOW] = hit[i : i + WINDOW] = b"\x01" * WINDOW
        repeated = sum(hit)
    return n, chars, symbols, len(lines) - len(set(lines)), repeated


def _measured(docs: DataFrame) -> DataFrame:
    schema = pa.schema(
        [(name, pa.int64()) for name in ("row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        + [("host", pa.string()), ("lines", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int32()))]
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, doc_id, host, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found: dict[int, int] = {}
                for line in (text or "").encode().split(b"\n"):
                    if words := len(line.split()):
                        key = line_key(line)
                        found[key] = found.get(key, 0) + words
                rows.append((row, doc_id, *text_measures(text), host, list(found), list(found.values())))
            columns = list(zip(*rows, strict=True)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    columns = "row long, doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    named = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "source", "text")
    return named.mapInArrow(measure, f"{columns}, host string, lines array<long>, line_words array<int>")


def shared_lines(measured: DataFrame, least_documents: int, least_share: float) -> DataFrame:
    """``host`` and ``line`` of lines above both limits."""
    hosts = measured.groupBy("host").agg(F.count("*").alias("documents"))
    held = measured.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("holders"))
    common = held.where(F.col("holders") > least_documents).alias("c")
    limits = hosts.withColumnRenamed("host", "of")
    return common.join(limits, F.col("host").eqNullSafe(F.col("of"))).where(F.col("holders") > F.col("documents") * least_share).select("host", "line")


def judge_documents(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    least_share: float = LEAST_SHARE,
    kept_share: float = KEPT_SHARE,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``source``, ``text``; more columns are left out):
    the measures of its text, ``base_failed`` (fewer than ten words, or over a fifth repeated),
    ``shared_words`` (words in lines that are removed), ``removed_lines`` (their keys, see
    ``text_without``) and ``kept``. Null texts have no words; documents without a source form a
    host of their own; repeated rows count as documents."""
    measured = materialize(_measured(docs))
    shared = shared_lines(measured, least_documents, least_share).withColumnRenamed("host", "of").withColumnRenamed("line", "shared")
    lines = measured.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select("row", "host", "l.lines", "l.line_words")
    removed = (
        lines.join(shared, (F.col("lines") == F.col("shared")) & F.col("host").eqNullSafe(F.col("of")))
        .groupBy("row")
        .agg(F.sum("line_words").alias("shared_words"), F.collect_list("lines").alias("removed_lines"))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("shared_words")
    return (
        measured.drop("lines", "line_words", "host")
        .join(removed, "row", "left")
        .withColumn("shared_words", F.coalesce("shared_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= 10) & (left >= F.col("n_words") * kept_share))
        .drop("row")
    )


def text_without(text: str | None, removed: list[int] | None) -> str | None:
    """``text`` without the lines whose keys ``judge_documents`` lists."""
    if not text or not removed:
        return text
    gone = set(removed)
    return "\n".join(line for line in text.split("\n") if line_key(line.encode()) not in gone)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every document of the ``documents`` table."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "shared_words"]
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).select(columns)
