"""Groups spelling variants: rare words one letter away from a far more frequent one.

Words that differ by one inserted, deleted or replaced letter have letter multisets that differ in at
most two places. A multiset is a binary vector, with a place for a letter's first copy, one for its
second and so on. The places are dealt into ``PARTS`` parts. Two differences leave all but two parts
alike, so two such words agree on some choice of ``PARTS - 2`` parts: each choice is a signature.

Words built from the same syllables share their letters without being alike. One changed letter also
leaves the first or the second half of the shorter word as it was, so a signature holds such a half
too. An equi-join on signatures finds all candidates and compares the words inside the join: only true
neighbours leave it, none is missed, and no word meets the whole vocabulary.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatkit.llm.storage import stored

LEAST_LENGTH, LEAST_COUNT = 7, 2
#: Runs of Latin letters, and of the two signs between them in Latin-1, that are long enough.
WORD = re.compile(f"[A-Za-zÀ-ÿ]{{{LEAST_LENGTH},}}")
#: A word's variants are at least so many times rarer.
DOMINANCE = 10
#: Parts that the places of a letter multiset are dealt into; two of them may differ.
PARTS = 4
#: Different words that a task counts before it hands them on.
HELD_WORDS = 500_000


def small(text: str) -> str:
    """``text`` with A-Z in lower case, and no other letter: bytes know no more."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts (``text``) of ``docs``, for the words of ``LEAST_LENGTH``
    letters that occur ``LEAST_COUNT`` times. A-Z become small. Null texts have no words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(map(re.Match.group, WORD.finditer(small(text.as_py() or ""))))
                if len(held) > HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(held), "string"), "n": pa.array(list(held.values()), "int64")})

    rows = docs.select("text").mapInArrow(counted, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def multisets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letter multiset of each word: as 64 bits, which differ in at most as many places as the
    multisets do, and for every choice of ``PARTS - 2`` parts as a number for the letters in them."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "u4").astype("u8")
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    order = np.lexsort((letters, word))
    letters, at = letters[order], np.arange(len(letters))
    first = np.r_[True, (letters[1:] != letters[:-1]) | (word[1:] != word[:-1])]
    places = letters << np.uint64(32) | (at - np.maximum.accumulate(np.where(first, at, 0))).astype("u8")
    for shift, factor in ((29, 0x9E3779B97F4A7C15), (32, 0xBF58476D1CE4E5B9)):
        places = places * np.uint64(factor)
        places ^= places >> np.uint64(shift)
    sums = np.zeros((len(words), PARTS), "u8")
    np.add.at(sums, (word, (places % np.uint64(PARTS)).astype("i8")), places)
    bits = np.zeros(len(words), "u8")
    np.bitwise_xor.at(bits, word, np.uint64(1) << (places >> np.uint64(58)))
    # The choice's number keeps the same letters in different parts apart.
    left_out = [sums[:, a] + sums[:, b] + np.uint64(i) for i, (a, b) in enumerate(combinations(range(PARTS), 2))]
    return bits.view("i8"), (sums.sum(axis=1, dtype="u8")[:, None] - np.stack(left_out, axis=1)).view("i8")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``), in both orders, of different words in ``words`` (one column, each word
    once) that are one inserted, deleted or replaced letter apart."""

    def choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, found = multisets(batch.column(0).to_pylist())
            offsets = pa.array(np.arange(len(found) + 1) * found.shape[1], "int32")
            columns = [batch.column(0), pa.array(bits), pa.ListArray.from_arrays(offsets, found.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "bits", "choices"])

    # Stored, so that both sides of the join are one shuffle.
    chosen = stored(words.select("word").where("word <> ''").mapInArrow(choices, "word string, bits long, choices array<long>"), "spelling")
    # The shorter word of a pair is as long as this one, or one letter shorter.
    halves = []
    for length in (F.length("word"), F.length("word") - 1):
        half = F.floor(length / 2).cast("int")
        halves += [F.struct(length.alias("of"), F.lit(0).alias("side"), F.substring("word", F.lit(1), half).alias("text"))]
        halves += [F.struct(length.alias("of"), F.lit(1).alias("side"), F.substring("word", half - length, length - half).alias("text"))]
    every = F.flatten(F.transform(F.array(*halves), lambda half: F.transform("choices", lambda choice: F.xxhash64(half, choice))))
    one = chosen.select("word", "bits", F.explode(every).alias("signature"))
    # Joined under two names, not with renamed columns, so that Spark sees that both sides are the same.
    a, b = (lambda name: F.col(f"a.{name}")), (lambda name: F.col(f"b.{name}"))
    alike = (F.bit_count(a("bits").bitwiseXOR(b("bits"))) <= 2) & (a("word") < b("word")) & (F.levenshtein(a("word"), b("word"), 1) == 1)
    pairs = one.alias("a").join(one.alias("b"), (a("signature") == b("signature")) & alike)
    pairs = pairs.select(a("word").alias("word"), b("word").alias("near")).distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("pair")).select("pair.*")


def variants(counts: DataFrame) -> DataFrame:
    """Per word of ``counts`` (``word``, ``n``; each word once): ``form``, its near word of largest ``n`` (on ties
    the first in code-point order) if that is at least ``DOMINANCE`` times ``n``, else null; ``root``, the end of
    the chain of forms, the word itself without one; ``n_near``, the number of near words; and ``form_n``."""
    counts = stored(counts.select("word", "n"), "spelling")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    found = counts.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "word", "left")
    strong = -F.col("best.less") >= DOMINANCE * F.col("n")
    form = [F.when(strong, F.col("best.near")).alias("form"), F.when(strong, -F.col("best.less")).alias("form_n")]
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *form), "spelling")

    links = found.where("form is not null").select("word", "form")
    following = links.select(F.col("word").alias("root"), F.col("form").alias("next"))
    ends = links.withColumnRenamed("form", "root")
    # Every step of a chain multiplies the count, so the largest one bounds the steps.
    largest = found.agg(F.max("form_n")).first()[0] or 1
    for _ in range(int(math.log(largest / LEAST_COUNT + 1, DOMINANCE))):
        ends = ends.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
