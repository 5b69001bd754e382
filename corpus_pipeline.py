"""Prepares a corpus for training: from raw documents to the ids of sampled pieces.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the columns they
came with; the last one returns their piece ids. ``run`` writes every stage as Parquet and gives the
next one the written table, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatkit.llm import decontamination, language_id, near_duplicates, pii, sampled_pieces
from heatkit.session import new_run_dir, state_path


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all other columns as one, so that none of them can clash with a column that an
    operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with ``changed`` ones replaced. A new text also gives a new ``n_chars``."""
    if "text" in changed:
        changed["n_chars"] = F.length(changed["text"]).cast("long")
    own = {c: F.col("text") if c == "text" else F.col("document").getField(c) for c in docs.columns}
    return rows.select(*[changed.get(c, own[c]).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that are far from every language of the labelled ones, or without a
    letter. A null ``lang`` is filled in."""
    found = language_id.identify(_packed(docs), language_id.fit_languages(docs)).where(~F.col("lang_rejected"))
    return _unpacked(found, docs, lang=F.coalesce("document.lang", "lang_pred"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates. Repeated rows of
    that document stay, as do documents without an id."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of the ``benchmark`` table out of the texts; a document of nothing else goes."""
    found = decontamination.find_leaks(_packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    cut = F.udf(decontamination.text_without_spans, "string")("text", "leak_spans")
    hit = F.size("leak_spans") > 0
    cleaned = found.withColumn("leak_text", F.when(hit, cut).otherwise(F.col("text")))
    return _unpacked(cleaned.where(~hit | (F.trim("leak_text") != "")), docs, text=F.col("leak_text"))


def masked_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind in angle brackets."""
    found = pii.find_personal_data(_packed(docs))
    masked = found.withColumn("pii_text", F.when(F.size("pii") > 0, pii.masked(F.col("text"), F.col("pii"))).otherwise(F.col("text")))
    return _unpacked(masked, docs, text=F.col("pii_text"))


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return sampled_pieces.encode_pieces(docs, sampled_pieces.default_model())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("personal data", masked_personal_data),
    ("pieces", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = new_run_dir(state_path(spark, "corpus"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{base}/{number}")
        docs = spark.read.parquet(path)
    return docs
