"""Exact nearest earlier candidates over many features, without scoring every pair.

A feature's term is ``|c - q| / c`` with the candidate's signed value as divisor: left out if a value is
null or both are 0, infinite if only ``c`` is 0. Candidates rank by the fewest infinite terms, then by
the smallest sum of the others, then by ordinal. With many features nearly every pair has an infinite
term, so how many there are matters most, and it follows from where the zeros lie.

Rows are therefore put into blocks with similar zeros, and each block keeps a bit per value for those and
the range of every feature. From these follows, per query, how near any candidate of the block can be at
best, without reading the values. The most
promising blocks are scored first; a further block is scored only with the queries of which it can still
hold one of the ``k`` nearest. Bounds cost one row per pair of blocks, scores ``block_size`` squared.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatkit.session import materialize

log = logging.getLogger(__name__)

#: Blocks whose rows are sorted together; bounds the window that sorts them.
BLOCKS_PER_SEGMENT = 32
#: Zero patterns are compared in so many features, those that split the rows most evenly.
SORTED_FEATURES = 24
#: Blocks of candidates that each block of queries is scored with before any is skipped.
FIRST_BLOCKS = 3
#: Digits of a sum that count; sums alike in these tie.
TIE_DIGITS = 12


class Candidates:
    """A block of candidates, one row of ``c`` each (null is NaN), laid out for many blocks of queries."""

    def __init__(self, c: np.ndarray):
        zero = c == 0
        # a candidate's null or zero adds |0 - q| / inf = 0
        out = zero | np.isnan(c)
        self.zero = np.ascontiguousarray(zero.T, "f4")
        self.above, self.below = [np.ascontiguousarray(x.T) for x in (np.where(out, 0.0, c), np.where(out, np.inf, c))]

    def infinite_terms(self, q: np.ndarray) -> np.ndarray:
        """How many terms are infinite, for every row of ``q`` with every candidate."""
        return ((q != 0) & ~np.isnan(q)).astype("f4") @ self.zero

    def finite_sums(self, q: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The sum of the finite terms for every row of ``q`` with every candidate, if ``wanted``; else infinity.
        Most pairs of long rows are told apart by their infinite terms, so few sums are wanted."""
        asked, unknown = np.ascontiguousarray(q.T), np.isnan(q.T)
        few = 2 * np.count_nonzero(wanted) < wanted.size
        at_q, at_c = np.nonzero(wanted) if few else (np.arange(len(q))[:, None], slice(None))
        sums = np.zeros(len(at_q) if few else wanted.shape)
        for f in range(q.shape[1]):
            term = self.above[f][at_c] - asked[f][at_q]
            np.abs(term, out=term)
            np.divide(term, self.below[f][at_c], out=term)
            if unknown[f].any():
                term[unknown[f][at_q] if few else unknown[f]] = 0.0
            sums += term
        if not few:
            return np.where(wanted, sums, np.inf)
        total = np.full(wanted.shape, np.inf)
        total[wanted] = sums
        return total


def ranges_of(c: np.ndarray) -> np.ndarray:
    """Per feature of a block: lowest and highest positive value, lowest and highest negative value (NaN if
    none), and whether a null or zero leaves a term out of the sum."""
    above, below = np.where(c > 0, c, np.nan), np.where(c < 0, c, np.nan)
    with np.errstate(all="ignore"):
        ends = [np.fmin.reduce(above), np.fmax.reduce(above), np.fmin.reduce(below), np.fmax.reduce(below)]
    return np.stack([*ends, (np.isnan(c) | (c == 0)).any(axis=0)])


def least_distances(q: np.ndarray, zeros: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``q``: no candidate of the block has fewer infinite terms or a smaller sum than this.
    ``zeros`` marks the zeros of every candidate, so the first is exact."""
    low, high, far, close, skips = ranges
    with np.errstate(all="ignore"):
        # For c > 0 the term grows away from q. For c < 0 it is negative, and least at an end of the range.
        above = np.where(q > high, q / high - 1, np.where(q >= low, 0.0, np.where(q >= 0, 1 - q / low, 1 - q / high)))
        above = np.where(np.isnan(high), np.nan, above)
        below = -np.fmax(np.abs(1 - q / far), np.abs(1 - q / close))
        least = np.fmin(np.fmin(above, below), np.where(skips > 0, 0.0, np.nan))
    unknown = np.isnan(q)
    infinite = ((q != 0) & ~unknown).astype("f4") @ zeros.T.astype("f4")
    return infinite.min(axis=1).astype("i4"), np.where(unknown | np.isnan(least), 0.0, least).sum(axis=1)


def significant(values: np.ndarray) -> np.ndarray:
    """``values`` to ``TIE_DIGITS`` digits of their own size."""
    scale = 10.0 ** np.floor(np.log10(np.where((values == 0) | np.isinf(values), 1.0, np.abs(values))))
    return np.round(values / scale, TIE_DIGITS) * scale


def first_of_each(row: np.ndarray, keys: Sequence[np.ndarray], k: int) -> np.ndarray:
    """Positions of each row's first ``k`` entries, ordered by the first key, then the next ones."""
    order = np.lexsort((*reversed(keys), row))
    ordered = row[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def blocks_of(rows: DataFrame, ordinal: str, is_candidate: str, features: Sequence[str], block_size: int) -> DataFrame:
    """One row per ``block``: ``ordinals``, ``candidate`` flags and ``values`` (row by row, null as NaN)."""
    numbers = [F.col(f"`{f}`").cast("double") for f in features]
    shares = rows.agg(*[F.avg(F.coalesce((c == 0).cast("double"), F.lit(0.0))).alias(f"_{i}") for i, c in enumerate(numbers)]).first()
    even = sorted(range(len(numbers)), key=lambda i: (abs((shares[i] or 0.0) - 0.5), i))[:SORTED_FEATURES]
    pattern = F.concat(*[F.when(numbers[i] == 0, "0").otherwise("1") for i in even])
    values = F.array(*[F.coalesce(c, F.lit(float("nan"))) for c in numbers])
    packed = rows.select(F.col(ordinal).alias("ordinal"), F.col(is_candidate).alias("candidate"), values.alias("values"), pattern.alias("pattern"))
    segment = F.floor(F.col("ordinal") / (block_size * BLOCKS_PER_SEGMENT))
    place = F.row_number().over(Window.partitionBy("segment").orderBy("pattern", "ordinal")) - 1
    placed = packed.withColumn("segment", segment).withColumn("place", F.floor(place / block_size))
    held = F.sort_array(F.collect_list(F.struct("ordinal", "candidate", "values"))).alias("held")
    blocks = placed.groupBy((F.col("segment") * BLOCKS_PER_SEGMENT + F.col("place")).cast("long").alias("block")).agg(held)
    return blocks.select("block", F.col("held.ordinal").alias("ordinals"), F.col("held.candidate").alias("candidate"), F.flatten("held.values").alias("values"))


def _matrix(values: np.ndarray, n: int) -> np.ndarray:
    return np.asarray(values, "f8").reshape(n, -1)


def _scored(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest candidates, within each pair of blocks, of the queries that ``asked`` names."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                asked = np.isin(r.ordinals, r.asked)
                q, c, at = _matrix(r.values, len(r.ordinals))[asked], Candidates(_matrix(r.c_values, len(r.c_ordinals))), r.ordinals[asked]
                infinite = c.infinite_terms(q)
                infinite[r.c_ordinals >= at[:, None]] = np.inf
                # a pair with more infinite terms than the k-th fewest is not among the k nearest
                last = min(k, len(r.c_ordinals)) - 1
                wanted = np.isfinite(infinite) & (infinite <= np.partition(infinite, last, axis=1)[:, last:last + 1])
                row, near = np.nonzero(wanted)
                found = {"ordinal": at[row], "near": r.c_ordinals[near], "infinite": infinite[wanted].astype("i4"), "distance": significant(c.finite_sums(q, wanted)[wanted])}
                best = first_of_each(row, [found["infinite"], found["distance"], found["near"]], k)
                yield pd.DataFrame({name: values[best] for name, values in found.items()})

    return pairs.mapInPandas(score, "ordinal long, near long, infinite int, distance double")


def pruned_prior_neighbours(
    rows: DataFrame, ordinal: str, is_candidate: str, features: Sequence[str], k: int = 10, warm_up: int = 0, block_size: int = 128
) -> DataFrame:
    """For each row with ``ordinal >= warm_up`` (ordinals are unique): its ``k`` nearest candidates of smaller
    ordinal, as ``ordinal``, ``near`` (the candidate's), ``rank`` from 1, ``infinite`` and ``distance``. Equals a
    search of all pairs. How many pairs of rows were scored is logged."""
    blocks = materialize(blocks_of(rows, ordinal, is_candidate, features, block_size))
    queries = blocks.where(F.array_max("ordinals") >= warm_up).select("block", "ordinals", "values")
    n = len(features)

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                chosen = np.asarray(r.candidate, bool)
                if chosen.any():
                    values = _matrix(r.values, len(chosen))[chosen]
                    row = {"c_block": r.block, "c_ordinals": r.ordinals[chosen], "c_values": values.ravel()}
                    row |= {"zeros": np.packbits(values == 0).tobytes(), "ranges": ranges_of(values).ravel()}
                    yield pd.DataFrame([row])

    held = materialize(blocks.mapInPandas(candidates, "c_block long, c_ordinals array<long>, c_values array<double>, zeros binary, ranges array<double>"))

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                zeros = np.unpackbits(np.frombuffer(r.zeros, "u1"), count=r.n_zeros * n).reshape(-1, n)
                infinite, total = least_distances(_matrix(r.values, len(r.ordinals)), zeros, r.ranges.reshape(-1, n))
                yield pd.DataFrame([{"block": r.block, "c_block": r.c_block, "infinite": infinite, "least": total, "hope": infinite.mean() * 1e9 + total.mean()}])

    # Only blocks with an earlier row can matter; an equi-join on the query block, never a nested loop.
    last = blocks.agg(F.max("block")).first()[0]
    first_segment = F.floor(F.col("c_block") / BLOCKS_PER_SEGMENT) * BLOCKS_PER_SEGMENT
    summaries = held.select("c_block", "zeros", F.size("c_ordinals").alias("n_zeros"), "ranges", F.array_min("c_ordinals").alias("from"), F.explode(F.sequence(first_segment, F.lit(last or 0))).alias("block"))
    near = queries.join(summaries, "block").where(F.array_max("ordinals") > F.col("from"))
    bounded = near.mapInPandas(bounds, "block long, c_block long, infinite array<int>, least array<double>, hope double")
    order = F.row_number().over(Window.partitionBy("block").orderBy("hope", "c_block"))
    bounded = materialize(bounded.withColumn("turn", order))

    def with_values(pairs: DataFrame) -> DataFrame:
        return pairs.select("block", "c_block", "asked").join(queries, "block").join(held.drop("zeros", "ranges"), "c_block")

    past_warm_up = F.filter("ordinals", lambda at: at >= warm_up)
    to_score = bounded.where(F.col("turn") <= FIRST_BLOCKS).join(queries.select("block", past_warm_up.alias("asked")), "block")
    first = materialize(_scored(with_values(to_score), k))
    best = Window.partitionBy("ordinal").orderBy("infinite", "distance", "near")
    ranked = first.withColumn("rank", F.row_number().over(best))
    limits = ranked.where(F.col("rank") == k).select("ordinal", F.struct("infinite", "distance").alias("limit"))
    # A query without k candidates so far has no limit yet; one before the warm-up needs none.
    per_query = bounded.where(F.col("turn") > FIRST_BLOCKS).join(queries.select("block", "ordinals"), "block")
    per_query = per_query.select("block", "c_block", F.explode(F.arrays_zip("ordinals", "infinite", "least")).alias("at")).select("block", "c_block", "at.*")
    per_query = per_query.where(F.col("ordinals") >= warm_up).join(limits, F.col("ordinals") == F.col("ordinal"), "left")
    # Bounds and scores add up in different ways: leave room for rounding.
    slack = F.abs("least") * 1e-9 + 1e-9
    hopeful = F.col("limit").isNull() | (F.struct("infinite", (F.col("least") - slack).alias("distance")) <= F.col("limit"))
    further = materialize(per_query.where(hopeful).groupBy("block", "c_block").agg(F.collect_list("ordinals").alias("asked")))
    sizes = held.select("c_block", F.size("c_ordinals").alias("size"))
    scored = to_score.select("c_block", "asked").unionByName(further.select("c_block", "asked")).join(sizes, "c_block").agg(F.sum(F.size("asked") * F.col("size")))
    pairs = bounded.join(sizes, "c_block").agg(F.sum(F.size("least") * F.col("size")))
    log.info("scored %d of %d pairs of rows", scored.first()[0] or 0, pairs.first()[0] or 0)
    every = first.unionByName(_scored(with_values(further), k)).where(F.col("ordinal") >= warm_up)
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
