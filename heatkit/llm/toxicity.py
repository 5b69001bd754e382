"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all their character five-grams. A gram weighs more the more often toxic
examples hold it than others do, as a few words make a text toxic whatever its subject; none weighs
nothing. A text is compared with every example: through a matrix for the most frequent grams and
through postings for all others, so the neighbours are exact. They vote with their similarity, each
for as many labelled texts as it was picked from, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled texts, about, that serve as examples: of each class, picked by hash.
EXAMPLES_PER_CLASS = 4000
GRAM = 5
BUCKETS = 1 << 20
NEIGHBOURS = 15
#: So many of the most frequent grams are a matrix of grams and examples; the others have postings.
FREQUENT = 6144
#: Texts that are compared at a time.
BATCH = 128
#: Weight of the examples' overall share of toxic texts against the neighbours' votes.
PRIOR_WEIGHT = 0.5
CHUNK = 1 << 20
#: ASCII letters to lower case, other ASCII to blanks; bytes of other characters stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed five-grams of the whole text and their counts."""
    data = b" " + b" ".join((text or "").encode().translate(LETTERS).split()) + b" "
    found = []
    for at in range(0, len(data) - GRAM + 1, CHUNK):
        codes = np.frombuffer(data[at : at + CHUNK + GRAM - 1], "u1").astype("u8")
        n = len(codes) - GRAM + 1
        keys = codes[:n]
        for i in range(1, GRAM):
            keys = keys << np.uint64(8) | codes[i : n + i]
        found.append((keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype("i4"))
    return np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, "i4"), np.empty(0, "i8"))


@dataclass
class ExampleIndex:
    """The weight of each gram, its postings (examples and how often they hold it) between its
    ``starts``, and the length of each example's vector. Weights are worked out where the index is
    used, as they take several times the room."""

    idf: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    ids: np.ndarray
    prior: float

    @cached_property
    def weighted(self) -> tuple[np.ndarray, ...]:
        """The row of each frequent gram (else -1) in a matrix of examples' weights, that matrix, and
        starts, examples and weights of the other grams' postings."""
        sizes = np.diff(self.starts)
        most = np.argsort(-sizes, kind="stable")[:FREQUENT]
        most = most[sizes[most] > 0]
        row_of, matrix = np.full(BUCKETS, -1, "i4"), np.zeros((len(most), len(self.ids)), "f4")
        row_of[most] = np.arange(len(most))
        weights = (1 + np.log(self.counts, dtype="f4")) * np.repeat(self.idf.astype("f4"), sizes) / self.lengths.astype("f4")[self.examples]
        rows = np.repeat(row_of, sizes)
        frequent = rows >= 0
        matrix[rows[frequent], self.examples[frequent]] = weights[frequent]
        starts = np.append(0, np.cumsum(np.where(row_of < 0, sizes, 0)))
        return row_of, matrix, starts, self.examples[~frequent].astype("i4"), weights[~frequent]

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        terms, counts = grams(text)
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / max(float(np.linalg.norm(weights)), 1e-9)

    def _nearest(self, texts: list[str | None], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        row_of, matrix, starts, examples, held = self.weighted
        # Always of the same size, so that sums don't depend on the other texts.
        vectors, frequent = [self.vector(t) for t in texts], np.zeros((BATCH, len(matrix)), "f4")
        for i, (terms, weights) in enumerate(vectors):
            rows = row_of[terms]
            frequent[i, rows[rows >= 0]] = weights[rows >= 0]
        for (terms, weights), score in zip(vectors, frequent @ matrix, strict=False):
            first = starts[terms]
            sizes = starts[terms + 1] - first
            ends = np.cumsum(sizes)
            at = np.repeat(first - ends + sizes, sizes)
            at += np.arange(len(at))
            score = score + np.bincount(examples[at], np.repeat(weights, sizes) * held[at], minlength=len(score))
            least = np.partition(score, -k)[-k] if len(score) > k else 0.0
            found = np.flatnonzero((score > 0) & (score >= least - 1e-6))
            found = found[np.lexsort((found, -np.round(score[found], 6)))[:k]]
            yield found, score[found]

    def nearest(self, text: str | None, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples of positive similarity, and their cosines. Ties go to
        the example that comes first."""
        return next(self._nearest([text], k))

    def scores(self, texts: list[str | None]) -> Iterator[tuple[float, list[int]]]:
        """For each text, the probability of the toxic label and the examples that it rests on. A text
        without a gram of any example has the share of toxic texts."""
        for at in range(0, len(texts), BATCH):
            for found, likeness in self._nearest(texts[at : at + BATCH], NEIGHBOURS):
                votes = likeness * self.votes[found]
                toxic = float(votes @ self.labels[found]) + PRIOR_WEIGHT * self.prior
                yield toxic / (float(votes.sum()) + PRIOR_WEIGHT), self.ids[found].tolist()

    def score(self, text: str | None) -> tuple[float, list[int]]:
        return next(self.scores([text]))


def build_index(texts: list[str | None], labels: list[int], ids: list[int], stands_for: list[float] | None = None) -> ExampleIndex:
    """Indexes labelled texts. ``stands_for`` says how many labelled texts each was picked from (one
    without it). Without texts, every text scores 0."""
    label, n = np.array(labels, "i8"), len(texts)
    votes = np.ones(n) if stands_for is None else np.array(stands_for, "f8")
    # The class that was thinned least has votes of 1 at any size of the table.
    votes /= votes.min(initial=np.inf) if n else 1.0
    held = [(keys, counts.astype("i4")) for keys, counts in map(grams, texts)]
    toxic, other, every = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    for (keys, _), y, vote in zip(held, labels, votes, strict=True):
        (toxic if y else other)[keys] += 1
        every[keys] += vote
    share = every / max(1.0, float(votes.sum()))
    ratio = (toxic + 0.5) / (label.sum() + 1) * (n - label.sum() + 1) / (other + 0.5)
    idf = np.log(1 + n / (1 + n * share)) * np.log2(2 + ratio)
    lengths = np.array([max(float(np.linalg.norm((1 + np.log(counts)) * idf[keys])), 1e-9) for keys, counts in held])
    order = np.argsort(np.concatenate([keys for keys, _ in held] or [np.empty(0, "i4")]), kind="stable")
    examples = np.repeat(np.arange(n, dtype=np.min_scalar_type(n)), [len(keys) for keys, _ in held])[order]
    counts = np.concatenate([c for _, c in held] or [np.empty(0, "i4")])[order]
    counts = counts.astype(np.min_scalar_type(counts.max(initial=1)))
    starts = np.append(0, np.cumsum(toxic + other)).astype("i8")
    prior = float(votes @ label / max(1.0, votes.sum()))
    return ExampleIndex(idf, starts, examples, counts, lengths, label, votes, np.array(ids, "i8"), prior)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Indexes texts of ``docs`` (``doc_id``, ``text``) with about ``EXAMPLES_PER_CLASS`` labels of
    each class of ``labels`` (``doc_id``, ``toxic``), picked by a hash of the id. Each stands for its
    share of the class. Rows without an id or a label are skipped."""
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    sizes = labels.groupBy("toxic").count().withColumnRenamed("toxic", "of")
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < 1_000_000 * EXAMPLES_PER_CLASS
    examples = labels.join(F.broadcast(sizes), F.col("toxic") == F.col("of")).where(picked)
    examples = examples.select("doc_id", "toxic", F.greatest(F.lit(1.0), F.col("count") / EXAMPLES_PER_CLASS).alias("stands_for"))
    # The number of examples is bounded, so their labels go to the texts.
    rows = docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id").collect()
    rows.sort(key=lambda r: (r["toxic"], r["doc_id"]))
    return build_index(*([r[name] for r in rows] for name in ("text", "toxic", "doc_id", "stands_for")))


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id``, ``score`` and ``evidence`` (ids of the nearest examples) of every row of ``docs``
    (``doc_id``, ``text``; more columns are left out). Null texts count as empty."""

    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.scores(batch.column(1).to_pylist()))
            columns = [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, evidence array<long>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document of the ``documents`` table. The ``labels`` of four fifths of the
    documents, by a checksum of their id, are the examples; the rest is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    index = fit_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs, index)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
