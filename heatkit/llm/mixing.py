"""Mixes sources to target weights, to the word.

Every source gets a budget of words. Its documents are put in an order by a hash of their content and
id, the words before each document are summed up, and the source is cut where the budget ends, in the
middle of a document if need be. A budget above the source's size takes the whole source several times
first. Hash keys spread evenly, so equal ranges of them hold about equal numbers of documents: each
range is summed up on its own and adds the sums of the ranges before it. SQL functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatkit.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
#: Documents that one range of hash keys holds, about.
DOCUMENTS_PER_RANGE = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to ``sizes`` (one row per ``source``, with ``source_size``). The sources share the sum
    of all sizes by ``weights``, given out in turn by code point order of the names, null last. No target
    is above ``repeats`` times its source's size; what that leaves over goes to the other sources by their
    weights.

    Sources reach their limit in the order of limit over weight. What each full one leaves over lifts the
    share of the others, up to the first source that stays below its limit: that share is the highest."""
    name = F.col("source").asc_nulls_last()
    turn = (F.row_number().over(Window.orderBy(name)) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    weighed = weighed.withColumn("most", F.lit(repeats) * F.col("source_size"))
    every = Window.partitionBy()
    full = Window.orderBy(F.col("most") / F.col("weight"), name).rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(full), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    shares = weighed.withColumn("share", words_left / weight_left).withColumn("share", F.max("share").over(every))
    return shares.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("share") * F.col("weight")).alias("target"))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``source``, ``text``; more columns are left out): its ``size`` in words,
    its source's ``source_size`` and ``target``, and ``taken``, the words that the mix takes of it, counting
    repeats. A source's ``taken`` add up to its target, rounded to a word. A document is taken whole as
    often as the budget holds its source, and once more if it lies before the cut.

    The order depends on ``seed``, id and text alone, so reruns agree. Null texts have no words, null is
    a source of its own, and rows alike in id and text follow each other. An empty table gives none."""
    order = F.xxhash64(F.lit(seed), "doc_id", "text").alias("order")
    rows = stored(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), order), "mixing")
    spark = docs.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // DOCUMENTS_PER_RANGE)
    # Keys are spread over -2 ** 63 to 2 ** 63.
    place = F.floor((F.col("order") / 2.0**64 + 0.5) * ranges).cast("int")
    # A label without nulls to join by.
    rows = rows.withColumns({"range": place, "label": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))})

    parts = rows.groupBy("label", "source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, repeats)
    earlier = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    parts = parts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("source", "of", "words")

    within = Window.partitionBy("label", "range").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(parts, ["label", "range"])
    budget, size, whole = F.round("target").cast("long"), F.col("size"), F.col("source_size")
    times = F.when(whole > 0, F.floor(budget / whole)).otherwise(0)
    rest = F.least(F.greatest(budget - times * whole - F.col("before") - F.col("start"), F.lit(0)), size)
    return placed.select("doc_id", "source", "size", "source_size", "target", (times * size + rest).cast("long").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents, sources weighing 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixed(docs).select("doc_id", "size", "source_size", "target", "taken")
