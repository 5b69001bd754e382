"""Benchmark decontamination: passages of test items found in training documents.

A window is ten words in a row of a test item; a shorter item is one window. Each shard of documents
gets an FM-index over the words that the benchmark uses, in runs long enough to hold a window, and
all windows are searched in it at once. Hits that touch or overlap merge into spans to remove.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.llm.fm_index import FMIndex

WINDOW = 10
#: Words in a shard of documents, about.
SHARD_WORDS = 1_000_000
#: A larger benchmark is searched in parts of this many bytes of text.
BENCHMARK_BYTES = 32 << 20
#: Digits, letters in lower case and bytes of other characters stay; the rest are blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class Windows:
    """The benchmark's words with their numbers, and its windows by length, with their items."""

    numbers: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]


def benchmark_windows(items: list[tuple[str, str | None]]) -> Windows:
    numbers: dict[bytes, int] = {}
    found: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        row = [numbers.setdefault(w, len(numbers) + 2) for w in words_of(text)]
        width = min(WINDOW, len(row))
        for i in range(len(row) - width + 1 if row else 0):
            found[width][tuple(row[i : i + width])].add(item)
    return Windows(numbers, {n: (np.array(list(w), "i8"), [sorted(x) for x in w.values()]) for n, w in found.items()})


def hits_in(documents: list[list[bytes]], windows: Windows) -> list[tuple[np.ndarray, set[str]]]:
    """Per document of a shard, which words are hit, and the items whose windows occur."""
    found = [(np.zeros(len(words), bool), set()) for words in documents]
    if not windows.by_length:
        return found
    sizes = np.array([len(words) for words in documents])
    starts = np.append(0, np.cumsum(sizes + 1))
    # Number 1 stands for any other word, and ends each document.
    text = np.ones(int(starts[-1]), "i8")
    number = windows.numbers.get
    for start, words in zip(starts.tolist(), documents, strict=False):
        text[start : start + len(words)] = [number(w, 1) for w in words]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], text == 1, [True]]).astype("i1")))
    runs = edges.reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= min(windows.by_length)]
    if not len(runs):
        return found
    # A run keeps the foreign word after it, so that no window spans two runs.
    kept = np.concatenate([np.arange(a, b + 1) for a, b in runs.tolist()])
    index = FMIndex(text[kept])
    for length, (rows, items) in windows.by_length.items():
        which, places = index.find(rows)
        at = kept[places]
        docs = np.searchsorted(starts, at, side="right") - 1
        for row, doc in set(zip(which.tolist(), docs.tolist(), strict=True)):
            found[doc][1].update(items[row])
        for doc, start in set(zip(docs.tolist(), (at - starts[docs]).tolist(), strict=True)):
            found[doc][0][start : start + length] = True
    return found


def spans_of(hit: np.ndarray) -> list[list[int]]:
    """Runs of hit words as ``[first, end]``, end exclusive."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype("i1"))).reshape(-1, 2).tolist()


def text_without_spans(text: str | None, spans: list[list[int]]) -> str | None:
    """``text`` without the words of the spans and what stands between them."""
    if not text or not spans:
        return text
    data = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(WORD_BYTES))]
    parts, at = [], 0
    for first, end in spans:
        parts.append(data[at : words[first][0]])
        at = words[end - 1][1]
    return b"".join([*parts, data[at:]]).decode()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds to ``docs`` (with a ``text``): ``n_words``, ``leak_items`` (ids of the items with windows
    in it, as sorted strings), ``leak_spans`` (pairs of word numbers, end exclusive). Columns of
    those names are replaced; all rows and other columns stay. ``benchmark`` has ``item_id`` and
    ``text``. Null texts have no words; items without words or id are skipped; repeated items count
    once."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // BENCHMARK_BYTES) or 1
    docs = docs.drop("n_words", "leak_items", "leak_spans")
    docs = docs.withColumns({"n_words": F.lit(0).cast("long"), "leak_items": F.array().cast("array<string>"), "leak_spans": F.array().cast("array<array<int>>")})
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()
        docs = _searched(docs, benchmark_windows([(r["item"], r["text"]) for r in own]))
    return docs


def _searched(docs: DataFrame, windows: Windows) -> DataFrame:
    """Adds the hits of one part of the benchmark to those of earlier parts."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    text_at = docs.columns.index("text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                documents, words = [], 0
                while at + len(documents) < batch.num_rows and words < SHARD_WORDS:
                    documents.append(words_of(batch.column(text_at)[at + len(documents)].as_py()))
                    words += len(documents[-1])
                part = batch.slice(at, len(documents))
                at += len(documents)
                items, spans = [], []
                old = zip(part.column(part.num_columns - 2).to_pylist(), part.column(part.num_columns - 1).to_pylist(), strict=True)
                for (hit, found), (had, removed) in zip(hits_in(documents, shared.value), old, strict=True):
                    for first, end in removed:
                        hit[first:end] = True
                    items.append(sorted(found.union(had)))
                    spans.append(spans_of(hit))
                added = [pa.array([len(d) for d in documents], pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(pa.list_(pa.int32())))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-3], *added], batch.schema.names)

    return docs.mapInArrow(search, docs.schema)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the ``benchmark`` table, and how many of their words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("leak_spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.col("leak_spans").alias("spans"),
    )
