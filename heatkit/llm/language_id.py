"""Language identification by the nearest of several clustered centroids per language.

A text becomes a normalised TF-IDF vector of its byte two- and three-grams, hashed to a fixed
number of dimensions. Each language is a handful of centroids, so that prose, headings and lists
need not share one mean. A text far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.llm.storage import release_memory

DIMENSIONS = 8192
CENTROIDS = 4
#: Labelled texts of each language, about, that its centroids are fitted on; picked by hash.
TEXTS_PER_LANGUAGE = 800
#: A text is rejected below this share of the similarity that the centroid's own texts have.
LEAST_SIMILARITY = 0.15
SHARPNESS = 25.0
UNKNOWN = "und"
CHUNK = 1 << 20
#: ASCII letters to lower case, other ASCII to blanks; bytes of other characters stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text."""
    data = b" " + b" ".join(text.encode().translate(LETTERS).split()) + b" "
    counts = np.zeros(DIMENSIONS)
    for at in range(0, len(data) - 2, CHUNK):
        codes = np.frombuffer(data[at : at + CHUNK + 2], "u1").astype("u4")
        pairs = codes[:-1] << 8 | codes[1:]
        triples = pairs[:-1] << 8 | codes[2:]
        for grams, seed in ((pairs[: len(triples)], 0x9E3779B1), (triples, 0x85EBCA6B)):
            counts += np.bincount((grams * np.uint32(seed)) >> 19, minlength=DIMENSIONS)
    return counts


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF rows; a text without n-grams is a zero row."""
    rows = np.empty((len(texts), DIMENSIONS), "f4")
    for row, text in zip(rows, texts):
        row[:] = np.log1p(gram_counts(text)) * idf
        row /= max(float(np.linalg.norm(row)), 1e-9)
    return rows


def clustered(rows: np.ndarray, k: int, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids by spherical k-means, and the median similarity of their members.
    The first centroid is the mean's nearest row, each further one the row least like those."""
    chosen = [int(np.argmax(rows @ rows.mean(axis=0)))]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(np.argmin((rows @ rows[chosen].T).max(axis=1))))
    centres = rows[chosen]
    for _ in range(steps):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = np.stack([rows[nearest == j].mean(axis=0) for j in range(len(centres)) if (nearest == j).any()])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    likeness = rows @ centres.T
    nearest = np.argmax(likeness, axis=1)
    kept = [j for j in range(len(centres)) if (nearest == j).any()]
    return centres[kept], np.array([np.median(likeness[nearest == j, j]) for j in kept])


@dataclass
class LanguageModel:
    """Centroid rows with their language and typical similarity, and the n-gram weights."""

    languages: list[str]
    centres: np.ndarray
    typical: np.ndarray
    idf: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """``(language, score, rejected)`` of each text. Null texts and texts without a letter are
        unknown with score 0; the score is the language's share of the similarities."""
        known = [i for i, t in enumerate(texts) if t and (t.encode().translate(LETTERS).strip() and any(map(str.isalpha, t)))]
        found: list[tuple[str, float, bool]] = [(UNKNOWN, 0.0, True)] * len(texts)
        names = sorted(set(self.languages))
        if not known or not names:
            return found
        likeness = vectors([texts[i] for i in known], self.idf) @ self.centres.T
        best = np.stack([likeness[:, [x == name for x in self.languages]].max(axis=1) for name in names], axis=1)
        share = np.exp(SHARPNESS * (best - best.max(axis=1, keepdims=True)))
        share /= share.sum(axis=1, keepdims=True)
        far = (likeness < LEAST_SIMILARITY * self.typical).all(axis=1)
        for row, i in enumerate(known):
            top = int(np.argmax(best[row]))
            found[i] = (names[top], float(share[row, top]), bool(far[row]))
        return found


def language_sample(labelled: DataFrame) -> DataFrame:
    """About ``TEXTS_PER_LANGUAGE`` distinct texts of each language, fewer where texts repeat."""
    sizes = labelled.groupBy("lang").count().withColumnRenamed("lang", "of")
    picked = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("count") < 1_000_000 * TEXTS_PER_LANGUAGE
    return labelled.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where(picked).select("text", "lang").distinct()


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learns from ``labelled`` (``text``, ``lang``; more columns are left out). Rows with a null
    in either are skipped. The weights count every text; the centroids are fitted on about
    ``TEXTS_PER_LANGUAGE`` distinct texts of each language. Without rows, every text is unknown."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(DIMENSIONS, "i8"), 0
        for batch in batches:
            for text in batch.column(0):
                held += gram_counts(text.as_py()) > 0
                n += 1
        if n:
            columns = [pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(n, held))]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "texts"])
        release_memory()

    counted = labelled.select("text").mapInArrow(frequencies, "gram long, texts long")
    held = {r[0]: r[1] for r in counted.groupBy("gram").agg(F.sum("texts")).collect()}
    idf = np.array([np.log((1 + held.get(-1, 0)) / (1 + held.get(i, 0))) + 0.1 for i in range(DIMENSIONS)])

    def centroids(texts: pd.DataFrame) -> pd.DataFrame:
        # In order, as the first of equally good rows becomes a centroid.
        centres, typical = clustered(vectors(sorted(texts["text"]), idf), CENTROIDS)
        release_memory()
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centre": list(centres), "typical": typical})

    fitted = language_sample(labelled).groupBy("lang").applyInPandas(centroids, "lang string, centre array<float>, typical double").collect()
    fitted.sort(key=lambda r: (r["lang"], r["centre"]))
    centres = np.array([r["centre"] for r in fitted], "f4").reshape(-1, DIMENSIONS)
    return LanguageModel([r["lang"] for r in fitted], centres, np.array([r["typical"] for r in fitted]), idf)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` and ``lang_rejected`` to ``docs``, from ``text`` alone.
    Columns of those names are replaced."""
    kept = docs.drop("lang_pred", "lang_score", "lang_rejected")

    @F.pandas_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        rows = [r for at in range(0, len(texts), 256) for r in model.predict(texts.iloc[at : at + 256].tolist())]
        release_memory()
        return pd.DataFrame(rows, columns=["lang_pred", "lang_score", "lang_rejected"])

    # Called once a row: a filter on the result must not predict again, in further Python workers.
    found = kept.withColumn("_found", predicted.asNondeterministic()("text"))
    return found.select(*[F.col(f"`{c}`") for c in kept.columns], "_found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of every document. Two thirds of the documents, by a checksum of
    their id, teach the model; the rest is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")
