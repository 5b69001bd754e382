"""Exact k-nearest earlier candidates under an asymmetric relative distance.

The distance from a query ``q`` to a candidate ``c`` is ``sum_f |c_f - q_f| / c_f`` with the
candidate's signed value as divisor. A term is skipped when either value is null or when both
``|c - q|`` and ``c`` are 0; any other zero divisor makes the term, and the distance, +inf.
Such a distance is neither symmetric nor a metric, so no index or LSH family reproduces it;
the search is exact.

Rows carry a global ``ordinal``; candidates occupy ordinals ``0 .. n_candidates - 1`` (they
are stacked first) and a query at ordinal ``o`` may use candidates below ``o`` (optionally only
the ``lookback`` latest of them). Rows are packed into at most ``BLOCKS`` blocks of consecutive ordinals, and a
task scores one block of queries with one block of candidates, of which only the ``k`` best per query leave it.
A row is thus sent once per block, not once per row that it is compared with.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatkit.operators.pruned_neighbours import Candidates, first_of_each, significant
from heatkit.session import materialize

INF = float("inf")
#: Blocks that the rows are cut into, as long as none gets more than ``MOST_ROWS``.
BLOCKS, MOST_ROWS = 48, 8192
#: Pairs scored at a time; bounds a task's memory.
PAIRS_AT_ONCE = 262_144


def relative_term(c: Column, q: Column) -> Column:
    """One feature's contribution ``|c - q| / c``; 0 when skipped, +inf for ``c = 0 != q``."""
    d = F.abs(c - q)
    return (
        F.when(c.isNull() | q.isNull(), F.lit(0.0))
        .when(c == 0, F.when(d == 0, F.lit(0.0)).otherwise(F.lit(INF)))
        .otherwise(d / c)
    )


def relative_distance(features: Sequence[str], c_prefix: str = "c_", q_prefix: str = "q_") -> Column:
    """Sum of ``relative_term`` over ``features``, added left to right."""
    total = None
    for f in features:
        t = relative_term(F.col(f"`{c_prefix}{f}`").cast("double"), F.col(f"`{q_prefix}{f}`").cast("double"))
        total = t if total is None else total + t
    return total


def prior_neighbours(
    rows: DataFrame,
    key: str,
    ordinal: str,
    is_candidate: str,
    features: Sequence[str],
    carry: Sequence[str] = (),
    k: int = 10,
    warm_up: int = 0,
    lookback: int | None = None,
    block_size: int | None = None,
    tie_digits: int = 12,
    query_keys: DataFrame | None = None,
) -> DataFrame:
    """For each row with ``ordinal >= warm_up``: its ``k`` nearest candidates among those with a
    smaller ordinal (the ``lookback`` latest only, if given). Returns ``key``, ``rank`` (1..k),
    ``neighbour_<key>``, ``distance`` and the candidate's ``carry`` columns as
    ``neighbour_<col>``. Distances equal to ``tie_digits`` decimals count as ties and go to the
    smaller candidate ordinal. ``query_keys`` (one column ``key``) limits the queries."""
    features = list(features)
    numbers = F.array(*[F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(float("nan"))) for f in features])
    rows = materialize(rows.select(F.col(key).alias("_key"), F.col(ordinal).alias("at"), F.col(is_candidate).alias("_candidate"), numbers.alias("v"), *[F.col(f"`{x}`").alias(f"neighbour_{x}") for x in carry]))
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_candidate"), 1)).alias("n_c")).first()
    n, n_c = int(counts["n"]), int(counts["n_c"])
    b = block_size or min(MOST_ROWS, max(64, -(-n // BLOCKS)))
    back = n if lookback is None else int(lookback)

    def packed(part: DataFrame, side: str) -> DataFrame:
        held = F.sort_array(F.collect_list(F.struct("at", "v")))
        blocks = part.groupBy(F.floor(F.col("at") / b).cast("long").alias(f"{side}_block")).agg(held.alias("held"))
        return blocks.select(f"{side}_block", F.col("held.at").alias(f"{side}_at"), F.flatten("held.v").alias(f"{side}_v"))

    asked = rows.where(F.col("at") >= warm_up)
    if query_keys is not None:
        asked = asked.join(query_keys.select(F.col(key).alias("_key")), "_key", "left_semi")
    # candidates of a query: from the first to the last that it may use
    last = F.least(F.array_max("q_at"), F.lit(n_c)) - 1
    first = F.greatest(F.least(F.array_min("q_at"), F.lit(n_c)) - back, F.lit(0))
    queries = packed(asked, "q").where(last >= first).withColumn("c_block", F.explode(F.sequence(F.floor(first / b).cast("long"), F.floor(last / b).cast("long"))))
    pairs = queries.join(packed(rows.where("_candidate"), "c"), "c_block").repartition("q_block", "c_block")
    k_nearest = pairs.mapInPandas(lambda batches: _nearest_in_blocks(batches, len(features), n_c, back, k), "q_at long, at long, distance double")
    best = Window.partitionBy("q_at").orderBy(_significant(F.col("distance"), tie_digits), "at")
    top = k_nearest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    named = top.join(rows.drop("v", "_candidate").withColumnRenamed("_key", f"neighbour_{key}"), "at")
    named = named.join(rows.select(F.col("at").alias("q_at"), F.col("_key").alias(key)), "q_at")
    return materialize(named.select(key, F.col("rank").cast("int").alias("rank"), f"neighbour_{key}", "distance", *[f"neighbour_{x}" for x in carry]))


def _nearest_in_blocks(batches: Iterator[pd.DataFrame], width: int, n_candidates: int, back: int, k: int) -> Iterator[pd.DataFrame]:
    """For every query of a pair of blocks, its ``k`` nearest allowed candidates of the other block."""
    for batch in batches:
        for r in batch.itertuples():
            q, c = np.reshape(r.q_v, (-1, width)), np.reshape(r.c_v, (-1, width))
            found, step, candidates = [], max(1, PAIRS_AT_ONCE // len(c)), Candidates(c)
            for start in range(0, len(q), step):
                at = r.q_at[start : start + step]
                end = np.minimum(at, n_candidates)[:, None]
                allowed = (r.c_at < end) & (r.c_at >= end - back)
                total = candidates.finite_sums(q[start : start + step], allowed & (candidates.infinite_terms(q[start : start + step]) == 0))
                total[~allowed] = np.nan
                # NaN sorts last; ties with the k-th are kept for the exact order
                kth = np.partition(total, min(k, len(c)) - 1, axis=1)[:, min(k, len(c)) - 1]
                limit = np.where(np.isfinite(kth), kth + np.abs(kth) * 1e-11, np.finfo("f8").max)
                close, short = total <= limit[:, None], ~np.isfinite(kth)
                # fewer than k at a finite distance: the earliest of the others follow
                others = np.isposinf(total[short])
                close[short] |= others & (np.cumsum(others, axis=1) <= k)
                row, near = np.nonzero(close)
                best = first_of_each(row, [significant(total[close]), near], k)
                found.append((at[row[best]], r.c_at[near[best]], total[close][best]))
            yield pd.DataFrame(dict(zip(("q_at", "at", "distance"), map(np.concatenate, zip(*found)))))


def _significant(value: Column, digits: int) -> Column:
    """``value`` rounded relative to its own size, so that nearly equal distances tie at any scale."""
    scale = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(value))))
    return F.when(value == 0, F.lit(0.0)).otherwise(F.round(value / scale, digits) * scale)


def _top_k(scored: DataFrame, key: str, carry: Sequence[str], k: int, tie_digits: int) -> DataFrame:
    w = Window.partitionBy("q_key").orderBy(_significant(F.col("distance"), tie_digits), F.col("c_ord"))
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(
        F.col("q_key").alias(key),
        F.col("rank").cast("int").alias("rank"),
        F.col("c_key").alias(f"neighbour_{key}"),
        "distance",
        *[F.col(f"carry_{x}").alias(f"neighbour_{x}") for x in carry],
    )


def _empty(rows: DataFrame, key: str, carry: Sequence[str]) -> DataFrame:
    return rows.select(
        F.col(key).alias(key),
        F.lit(0).cast("int").alias("rank"),
        F.col(key).alias(f"neighbour_{key}"),
        F.lit(0.0).alias("distance"),
        *[F.col(f"`{x}`").alias(f"neighbour_{x}") for x in carry],
    ).where(F.lit(False))


def median_of_neighbours(neighbours: DataFrame, key: str, labels: Sequence[str], suffix: str = "_SIMILAR") -> DataFrame:
    """Per query: the median of each neighbour label (mean of the two middle values for an even
    count), null if any neighbour's label is null."""
    aggs = []
    for y in labels:
        col = F.col(f"neighbour_{y}")
        aggs.append(F.when(F.count(col) == F.count(F.lit(1)), F.median(col)).alias(f"{y}{suffix}"))
    return neighbours.groupBy(key).agg(*aggs)


def _signed_log(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def approx_prior_neighbours(
    rows: DataFrame,
    key: str,
    ordinal: str,
    is_candidate: str,
    features: Sequence[str],
    carry: Sequence[str] = (),
    k: int = 10,
    warm_up: int = 0,
    n_projections: int = 4,
    bucket_size: int = 128,
    seed: int = 7,
    tie_digits: int = 12,
) -> DataFrame:
    """Approximate ``prior_neighbours``: the same output, distance and rules, but each query
    scores only candidates that lie close to it along a few random projections.

    Features are mapped to a signed log scale (the distance is relative, so ratios matter, not
    differences) and standardised; nulls sit at the mean. Each projection is cut at approximate
    quantiles into ranges of about ``bucket_size`` heats, and a query meets the candidates of its
    own and the two adjacent ranges through an equi-join on (projection, range). Work is linear in
    the number of heats: at most ``3 * bucket_size * n_projections`` candidates per query. A query
    that gathers fewer than ``k`` earlier candidates this way, while at least ``k`` exist, is
    answered by the exact blocked search instead, so no query is left short. Only the feature
    means and deviations and the range boundaries, both bounded by the number of features and
    ranges, reach the driver."""
    import math

    import numpy as np
    from pyspark.ml.feature import Bucketizer

    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(is_candidate), 1)).alias("n_c")).collect()[0]
    n, n_c = int(counts["n"]), int(counts["n_c"])
    if n == 0 or n_c == 0:
        return _empty(rows, key, carry)
    logs = [_signed_log(F.col(f"`{f}`").cast("double")) for f in features]
    moments = rows.agg(
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(logs)],
        *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(logs)],
    ).collect()[0]
    zs = []
    for i, x in enumerate(logs):
        m = float(moments[f"m{i}"] or 0.0)
        sd = float(moments[f"s{i}"] or 0.0) or 1.0
        zs.append(F.coalesce((x - F.lit(m)) / F.lit(sd), F.lit(0.0)))
    weights = np.random.default_rng(seed).normal(size=(n_projections, len(features)))
    base = rows.select(
        F.col(key).alias("_key"),
        F.col(ordinal).alias("_ord"),
        F.col(is_candidate).alias("_cand"),
        *[F.col(f"`{f}`").alias(f"_f{i}") for i, f in enumerate(features)],
        *[F.col(f"`{x}`").alias(f"carry_{x}") for x in carry],
        *[sum((F.lit(float(w)) * z for w, z in zip(weights[p], zs)), F.lit(0.0)).alias(f"_p{p}") for p in range(n_projections)],
    )
    n_ranges = max(1, -(-n // int(bucket_size)))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cell_cols = []
    if probs:
        # range boundaries of every projection from one aggregation; n_ranges - 1 values each
        q_row = base.agg(*[F.percentile_approx(f"_p{p}", probs, 10000).alias(f"q{p}") for p in range(n_projections)]).collect()[0]
        splits = [[-math.inf, *sorted({float(x) for x in (q_row[f"q{p}"] or [])}), math.inf] for p in range(n_projections)]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=[f"_p{p}" for p in range(n_projections)],
            outputCols=[f"_c{p}" for p in range(n_projections)],
            handleInvalid="keep",
        )
        bucketed = bucketizer.transform(base.select("_key", "_ord", "_cand", *[f"_p{p}" for p in range(n_projections)]))
        cell_cols = [F.struct(F.lit(p).alias("_proj"), F.col(f"_c{p}").cast("int").alias("_cell")) for p in range(n_projections)]
    else:
        bucketed = base.select("_key", "_ord", "_cand")
        cell_cols = [F.struct(F.lit(p).alias("_proj"), F.lit(0).alias("_cell")) for p in range(n_projections)]
    cells = bucketed.select("_key", "_ord", "_cand", F.explode(F.array(*cell_cols)).alias("_pc")).select(
        "_key", "_ord", "_cand", "_pc._proj", "_pc._cell"
    )

    q = cells.where(F.col("_ord") >= warm_up).select(F.col("_key").alias("q_key"), F.col("_ord").alias("q_ord"), "_proj", "_cell")
    c = cells.where(F.col("_cand")).select(
        F.col("_key").alias("c_key"),
        F.col("_ord").alias("c_ord"),
        "_proj",
        F.explode(F.array(F.col("_cell") - 1, F.col("_cell"), F.col("_cell") + 1)).alias("_cell"),
    )
    pairs = q.join(c, ["_proj", "_cell"], "inner").where(F.col("c_ord") < F.col("q_ord")).select("q_key", "c_key", "c_ord").distinct()
    qf = base.select(F.col("_key").alias("q_key"), *[F.col(f"_f{i}").alias(f"q_f{i}") for i in range(len(features))])
    cf = base.select(
        F.col("_key").alias("c_key"),
        *[F.col(f"_f{i}").alias(f"c_f{i}") for i in range(len(features))],
        *[F.col(f"carry_{x}") for x in carry],
    )
    scored = pairs.join(qf, "q_key").join(cf, "c_key").select(
        "q_key", "c_key", "c_ord", relative_distance([f"f{i}" for i in range(len(features))]).alias("distance"),
        *[F.col(f"carry_{x}") for x in carry],
    )
    approx = _top_k(scored, key, carry, k, tie_digits)

    found = approx.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    queries = rows.where(F.col(ordinal) >= warm_up).select(F.col(key), F.least(F.col(ordinal), F.lit(n_c)).alias("_avail"))
    short = queries.join(found, key, "left").where(
        F.coalesce(F.col("_n"), F.lit(0)) < F.least(F.col("_avail"), F.lit(k))
    ).select(key)
    exact = prior_neighbours(
        rows, key, ordinal, is_candidate, features, carry, k=k, warm_up=warm_up, tie_digits=tie_digits, query_keys=short
    )
    return approx.join(short, key, "left_anti").unionByName(exact)
